"""Incremental, exactly-once ingestion of files, responses and readings into silver."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake import schemas
from meteolake.functions.nested import with_string_leaves
from meteolake.operators.joins import null_safe_join
from meteolake.operators.normalize import (
    current_readings,
    normalize_current,
    normalize_history,
)
from meteolake.operators.responses import ACCEPTED, decode_responses
from meteolake.sources import filesystem
from meteolake.sources.ledger import FILES_PER_LOAD, Load, pending_loads
from meteolake.sources.raw import decoded_for_loading, read_files, read_raw
from meteolake.sources.scratch import cached
from meteolake.sources.silver import append_silver, read_silver
from meteolake.sources.tables import (
    BUCKET,
    BUCKETS,
    LOAD,
    AppendTable,
    prepare_change,
    touched_rows,
    with_bucket,
)
from meteolake.streaming.runner import for_each_batch, run_periodically


def ingest_new(
    spark: SparkSession,
    raw: str,
    silver: str,
    checkpoint: str,
    multi_line: bool = True,
    every: str | None = None,
    files_per_load: int = FILES_PER_LOAD,
) -> None:
    """Append the current-feed files that have landed since the last run, as ``schemas.TRACED_SILVER``.

    Files are tracked by path, so each must have a unique path and be written atomically. ``doc_id`` comes from
    the document and is null if absent. If ``multi_line`` is false, files are read with ``read_raw``.
    Silver is plain Parquet and may be compacted between runs.
    """
    schema = schemas.concat(
        schemas.struct(doc_id=schemas.LONG), schemas.CURRENT_DOCUMENT
    )

    def append_documents(load: Load, documents: DataFrame) -> None:
        _append_idempotently(
            normalize_current(documents, at=load.started_at, keep=["doc_id"]),
            load,
            silver,
        )

    def process_load(load: Load) -> None:
        if multi_line:
            with decoded_for_loading(
                read_files(spark, load.paths), schema
            ) as documents:
                append_documents(load, documents)
        else:
            append_documents(load, read_raw(spark, load.paths, schema))

    _for_each_load(spark, raw, silver, checkpoint, every, files_per_load, process_load)


def ingest_new_history(
    spark: SparkSession,
    raw: str,
    silver: str,
    checkpoint: str,
    every: str | None = None,
    fmt: str | None = None,
    files_per_load: int = FILES_PER_LOAD,
) -> None:
    """Append the history exports that have landed since the last run, as ``schemas.TRACED_HISTORY``.

    Values are read as strings and then cast, so schema drift in later files cannot change a column's
    type. ``file_id`` is the number in a file name such as ``1042.json``, or null.
    """

    def process_load(load: Load) -> None:
        file_id = F.substring_index("file_name", ".", 1).try_cast("bigint")
        files = read_files(spark, load.paths).withColumn("file_id", file_id)
        with decoded_for_loading(
            files, with_string_leaves(schemas.HISTORY_DOCUMENT), ["file_id"]
        ) as documents:
            _append_idempotently(
                normalize_history(documents, fmt, load.started_at, keep=["file_id"]),
                load,
                silver,
            )

    _for_each_load(spark, raw, silver, checkpoint, every, files_per_load, process_load)


def ingest_response_stream(
    responses: DataFrame,
    silver: str,
    quarantine: str,
    checkpoint: str,
    every: str | None = None,
) -> DataFrame:
    """Append accepted responses to silver, quarantine the rest with their ``outcome``, and return silver.

    Silver is partitioned by day and batch. Also partitioning by city would create many small files per batch.
    """
    spark = responses.sparkSession
    decoded = decode_responses(responses)

    def normalize_accepted(batch: DataFrame) -> DataFrame:
        return normalize_current(
            batch.filter(F.col("outcome") == ACCEPTED), keep=["response_id"]
        )

    def select_rejected(batch: DataFrame) -> DataFrame:
        return batch.filter(F.col("outcome") != ACCEPTED).select(
            *responses.columns, "outcome"
        )

    silver_table = AppendTable(
        spark, silver, normalize_accepted(decoded).schema, [c.DAY]
    )
    quarantine_table = AppendTable(spark, quarantine, select_rejected(decoded).schema)

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        with cached(batch):
            silver_table.append(normalize_accepted(batch), batch_name)
            quarantine_table.append(select_rejected(batch), batch_name)

    for_each_batch(decoded, write_batch, checkpoint, every)
    return silver_table.read().drop(LOAD)


def append_distinct_readings(
    documents: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Deduplicate and append the readings that have a timestamp, and return the table.

    Duplicates have the same day and place, so each batch is compared only with existing rows in its own day
    and hash bucket partitions. This catches arbitrarily late duplicates without keeping readings in the state store.
    """
    timestamped = current_readings(documents).filter(F.col(c.MEASURED_AT).isNotNull())
    readings = with_bucket(timestamped, c.PLACE, path, buckets)
    table = AppendTable(documents.sparkSession, path, readings.schema, [c.DAY, BUCKET])

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        deduplicated = batch.distinct()
        with touched_rows(table, deduplicated) as existing:
            # A semi join lets Spark broadcast a small batch and avoid shuffling the existing rows.
            duplicates = null_safe_join(
                existing.filter(F.col(LOAD) != batch_name),
                deduplicated,
                readings.columns,
                "left_semi",
            )
            table.append(
                null_safe_join(deduplicated, duplicates, readings.columns, "left_anti"),
                batch_name,
            )

    for_each_batch(readings, write_batch, checkpoint, every)
    return table.read().drop(BUCKET, LOAD)


def _for_each_load(
    spark: SparkSession,
    raw: str,
    silver: str,
    checkpoint: str,
    every: str | None,
    files_per_load: int,
    process_load: Callable[[Load], None],
) -> None:
    def process_pending_loads() -> None:
        # Complete any interrupted compaction first; recovering it later would overwrite the new rows.
        prepare_change(spark, silver, c.CITY_DAY)
        filesystem.make_folder(spark, silver)
        for load in pending_loads(spark, raw, checkpoint, files_per_load):
            process_load(load)

    run_periodically(spark, process_pending_loads, every)


def _append_idempotently(rows: DataFrame, load: Load, silver: str) -> None:
    """Append a load to silver, skipping rows written by an earlier attempt, identified by the load timestamp."""
    if load.is_resumed:
        existing = read_silver(rows.sparkSession, silver, rows.schema)
        rows = rows.exceptAll(existing.filter(F.col(c.LOADED_AT) == load.started_at))
    append_silver(rows, silver)
