"""Merge late, duplicate and corrected documents into silver without a full rebuild."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake.functions.times import parse_export_time, utc_date
from meteolake.operators.joins import lookup
from meteolake.operators.normalize import (
    city_name,
    current_readings,
    has_reading_key,
    history_readings,
    normalize_current,
)
from meteolake.operators.ranking import get_latest_records
from meteolake.sources.silver import append_silver, replace_partitions
from meteolake.sources.tables import (
    BUCKET,
    BUCKETS,
    AppendTable,
    MergeTable,
    prepare_change,
    with_bucket,
)

# When documents share a reading key, the one that sorts last by these columns is kept.
ARRIVAL_ORDER = ("landed_at", "doc_id")


def append_current(documents: DataFrame, silver_path: str) -> None:
    """Append documents to silver as new files. Unlike the other jobs, this is not idempotent: reruns add duplicates."""
    # Recover any interrupted compaction first; resuming it later would overwrite the new rows.
    prepare_change(documents.sparkSession, silver_path, c.CITY_DAY)
    append_silver(normalize_current(documents), silver_path)


def reload_affected_partitions(
    documents: DataFrame, since: datetime, silver_path: str, at: datetime | None = None
) -> None:
    """Rebuild the city-day partitions that received a document at or after ``since``, using all ``documents``.

    Other partitions' files are untouched. The reload is idempotent when ``at`` is fixed.
    """
    prepare_change(documents.sparkSession, silver_path, c.CITY_DAY)
    affected_partitions = (
        current_readings(documents.filter(F.col("landed_at") >= since))
        .select(*c.CITY_DAY)
        .distinct()
    )
    readings = normalize_current(documents, at=at, keep=["doc_id"])
    replace_partitions(
        lookup(readings, affected_partitions, c.CITY_DAY, "left_semi"), silver_path
    )


def upsert_current(
    documents: DataFrame,
    batch_id: str,
    table_path: str,
    quarantine_path: str,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Upsert a batch into a table keyed by place and reading time, and return the table.

    The last document to land replaces the entire row, regardless of batch order. Rows missing a place or
    time go to ``quarantine_path`` under ``batch_id``. The table is partitioned by UTC day and a hash bucket
    of the place, and only the partitions affected by the batch are rewritten.
    """
    readings = current_readings(documents, keep=ARRIVAL_ORDER)
    readings = readings.select(
        *readings.drop(*ARRIVAL_ORDER).columns, "doc_id", "landed_at"
    )
    AppendTable(readings.sparkSession, quarantine_path, readings.schema).append(
        readings.filter(~has_reading_key()), batch_id
    )
    return _upsert_latest(
        readings.filter(has_reading_key()), c.PLACE, c.MEASURED_AT, table_path, buckets
    )


def merge_exports(
    documents: DataFrame,
    batch_id: str,
    table_path: str,
    quarantine_path: str,
    time_format: str | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Upsert a batch of history documents into a table, and return it with one row per weather condition.

    The table stores the latest document per site and hour with its conditions nested. A re-export therefore
    replaces all of them at once, and one without conditions still supersedes older documents. Documents
    without a valid timestamp in ``time_format`` go to ``quarantine_path`` under ``batch_id``.
    """
    event_time = parse_export_time(F.col("dt_iso"), time_format)
    AppendTable(documents.sparkSession, quarantine_path, documents.schema).append(
        documents.filter(event_time.isNull()), batch_id
    )
    valid_documents = documents.filter(event_time.isNotNull()).withColumns(
        {c.HISTORY_TIME: event_time, "city_name": city_name(F.col("city_name"))}
    )
    latest_documents = _upsert_latest(
        valid_documents,
        ["city_name", "lat", "lon"],
        c.HISTORY_TIME,
        table_path,
        buckets,
    )
    # Earlier batches may have used another format, so use the stored timestamp instead of reparsing the string.
    readings = history_readings(
        latest_documents.withColumnRenamed(c.HISTORY_TIME, "time"),
        ["doc_id", "condition_position", "time"],
    )
    return readings.withColumn(c.HISTORY_TIME, F.col("time")).drop("time")


def _upsert_latest(
    df: DataFrame,
    place_columns: Sequence[str],
    time_column: str,
    path: str,
    buckets: int,
) -> DataFrame:
    # The partition must depend only on the merge key. The silver day also depends on the timestamp's text form.
    bucketed = with_bucket(
        df.withColumn(c.UTC_DAY, utc_date(F.col(time_column))),
        place_columns,
        path,
        buckets,
    )
    merge_key = [*place_columns, time_column]
    table = MergeTable(df.sparkSession, path, bucketed.schema, [c.UTC_DAY, BUCKET])
    table.merge(
        bucketed,
        lambda combined: get_latest_records(combined, merge_key, ARRIVAL_ORDER),
        key=merge_key,
    )
    return table.read().drop(*table.partition_by)
