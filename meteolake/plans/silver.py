"""Full loads from the raw layer to silver, partitioned by city and day or, with ``by_day``, by day only."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake import schemas
from meteolake.functions.nested import prune_schema, with_string_leaves
from meteolake.operators.normalize import (
    current_readings,
    history_readings,
    normalize_current,
    normalize_history,
)
from meteolake.sources.raw import (
    decode_files,
    decoded_for_loading,
    infer_schema,
    read_files,
    read_json,
    require_rows,
)
from meteolake.sources.silver import read_silver, write_silver, write_silver_by_day

log = logging.getLogger(__name__)

UNIFIED_SCHEMA = schemas.struct(
    doc_id=schemas.LONG,
    ciudad=schemas.STRING,
    region=schemas.STRING,
    pais=schemas.STRING,
    latitud=schemas.DOUBLE,
    longitud=schemas.DOUBLE,
    fecha_hora_medicion=schemas.TIMESTAMP,
    fecha_analisis=schemas.DATE,
    temperatura_celsius=schemas.DOUBLE,
    humedad_porcentaje=schemas.LONG,
    presion_milibares=schemas.DOUBLE,
    descripcion_clima=schemas.STRING,
    condicion_clima_principal=schemas.STRING,
)


def load_current(
    spark: SparkSession,
    raw: str,
    silver: str,
    multi_line: bool = True,
    by_day: bool = False,
) -> int:
    """Overwrite silver with the current-feed JSON files at ``raw`` and return the row count."""
    if not multi_line:
        return store_current(
            read_json(spark, raw, schemas.CURRENT_DOCUMENT, multi_line),
            silver,
            by_day=by_day,
        )
    files = read_files(spark, raw)
    require_rows(decode_files(files, schemas.CURRENT_DOCUMENT), "the current feed")
    with decoded_for_loading(files, schemas.CURRENT_DOCUMENT) as documents:
        return _write_and_count(normalize_current(documents), silver, by_day)


def store_current(
    documents: DataFrame,
    silver: str,
    source: str = c.CURRENT_FEED,
    at: datetime | None = None,
    keep: Sequence[str] = (),
    by_day: bool = False,
) -> int:
    """Overwrite silver with current-feed documents and return the row count.

    Empty input fails before the table is modified. Rows are counted during the write so that the input
    is parsed only once; stage retries can inflate the count.
    """
    require_rows(documents, "the current feed")
    return _write_and_count(
        normalize_current(documents, source, at, keep), silver, by_day
    )


def load_history(
    spark: SparkSession,
    raw: str,
    silver: str,
    infer: bool = True,
    by_day: bool = False,
    fmt: str | None = None,
) -> None:
    """Overwrite the silver history table with the exports at ``raw``, one row per reading and weather condition.

    Schema inference scans every file first, so an unreadable file fails the job before any write.
    ``infer=False`` skips that scan and reads only the known fields, producing the same rows.
    ``fmt`` is the timestamp format; see ``parse_export_time``.
    """
    files = read_files(spark, raw)
    expected_schema = schemas.HISTORY_DOCUMENT
    # Spark column names are case-insensitive, so an extra "Lat" alongside "lat" must be pruned from the schema.
    schema = (
        prune_schema(infer_schema(files), expected_schema)
        if infer
        else with_string_leaves(expected_schema)
    )
    write = write_silver_by_day if by_day else write_silver
    with decoded_for_loading(files, schema) as documents:
        write(normalize_history(documents, fmt), silver)


def write_unified_current(documents: DataFrame, table: str) -> None:
    """Overwrite the current feed's partition of the unified table."""
    _replace_feed(current_readings(documents, keep=["doc_id"]), table, "current")


def write_unified_history(documents: DataFrame, table: str) -> None:
    """Overwrite the history feed's partition of the unified table."""
    column_mapping = {c.HISTORY_TIME: c.MEASURED_AT, c.HISTORY_PRESSURE: c.PRESSURE}
    _replace_feed(
        history_readings(documents, keep=["doc_id"]).withColumnsRenamed(column_mapping),
        table,
        "history",
    )


def read_unified(spark: SparkSession, table: str) -> DataFrame:
    """Read both feeds with the unified schema and a ``feed`` column. Columns missing from a feed are null."""
    return read_silver(
        spark,
        table,
        schemas.concat(schemas.struct(feed=schemas.STRING), UNIFIED_SCHEMA),
    )


def _write_and_count(df: DataFrame, silver: str, by_day: bool) -> int:
    metrics = Observation()
    write = write_silver_by_day if by_day else write_silver
    write(df.observe(metrics, F.count("*").alias("rows")), silver)
    log.info("Stored %d readings in %s", metrics.get["rows"], silver)
    return metrics.get["rows"]


def _replace_feed(df: DataFrame, table: str, feed: str) -> None:
    columns = [
        (F.col(field.name) if field.name in df.columns else F.lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in UNIFIED_SCHEMA
    ]
    write_silver_by_day(df.select(*columns), f"{table}/feed={feed}")
