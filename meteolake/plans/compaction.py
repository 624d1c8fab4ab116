"""Compact many small files into a few large ones without changing the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from meteolake import columns as c
from meteolake import schemas
from meteolake.functions.json_text import (
    extract_document_texts,
    wrap_in_envelope,
    is_blank,
)
from meteolake.functions.times import utc_date
from meteolake.operators.joins import lookup, null_safe_join
from meteolake.sources.raw import is_empty, read_json, write_lines
from meteolake.sources.scratch import materialize
from meteolake.sources.silver import (
    FILE_SLOT,
    FULL_NAME,
    repartition_for_write,
    read_with_metadata,
    stored_schema,
    with_full_names,
)
from meteolake.sources.tables import MergeTable, Partitions, prepare_change

TARGET_FILE_BYTES = 128 * 2**20

COMPACTED_RAW_SCHEMA = schemas.struct(
    file_id=schemas.LONG,
    doc_position=schemas.INT,
    landed_date=schemas.DATE,
    document=schemas.STRING,
)

_SUMMARY_COLUMNS = (
    *c.CITY_DAY,
    "row_count",
    "first_reading",
    "last_reading",
    "files_before",
    "files_after",
)
_PARTITION_SCHEMA = StructType([schemas.SILVER[name] for name in c.CITY_DAY])
_BINARY_FILE_SCHEMA = schemas.struct(
    path=schemas.STRING,
    modificationTime=schemas.TIMESTAMP,
    length=schemas.LONG,
    content=BinaryType(),
)


def compact_raw(
    files: DataFrame, compacted_path: str, unreadable_path: str
) -> DataFrame:
    """Overwrite ``compacted_path`` with the documents of archived ``files`` as JSON Lines, and return them.

    The output is partitioned by landing date, and each line records its document's source file and position.
    Files that are blank or cannot be fully parsed are written unchanged to ``unreadable_path``.
    """
    decoded = files.withColumn("documents", extract_document_texts(F.col("content")))
    is_fully_parsed = F.forall("documents", F.isnotnull).eqNullSafe(True)
    documents = decoded.select(
        "file_id",
        utc_date(F.col("landed_at")).alias("landed_date"),
        F.posexplode(F.when(is_fully_parsed, F.col("documents"))).alias(
            "doc_position", "document"
        ),
    )
    lines = documents.select(
        "landed_date", wrap_in_envelope(F.col("document"), "file_id", "doc_position")
    )
    write_lines(
        repartition_for_write(lines, ["landed_date"]), compacted_path, ["landed_date"]
    )
    decoded.filter(~is_fully_parsed | is_blank(F.col("content"))).drop(
        "documents"
    ).write.parquet(unreadable_path, "overwrite")
    return files.sparkSession.read.json(compacted_path, COMPACTED_RAW_SCHEMA).select(
        *COMPACTED_RAW_SCHEMA.names
    )


def read_compacted(
    spark: SparkSession, compacted_path: str, schema: StructType
) -> DataFrame:
    """Read the documents written by ``compact_raw``, parsing them with ``schema``."""
    return read_json(
        spark, compacted_path, schemas.struct(document=schema), multi_line=False
    ).select("document.*")


def compact_partitions(
    spark: SparkSession,
    silver_path: str,
    schema: StructType | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact only the city-day partitions that have more files than their size requires.

    Returns one row per partition with its row count, time range and file counts before and after.
    Passing ``schema`` skips schema inference over every file, but it must include all stored columns.
    """
    prepare_change(spark, silver_path, c.CITY_DAY)
    table = MergeTable(
        spark,
        silver_path,
        stored_schema(schema or _infer_stored_schema(spark, silver_path)),
        c.CITY_DAY,
    )
    stored = read_with_metadata(spark, silver_path, table.schema)
    if is_empty(stored):
        return (
            _summarize_partitions(stored)
            .withColumn("files_before", F.col("files_after"))
            .select(*_SUMMARY_COLUMNS)
        )
    sizes_before = materialize(_get_partition_sizes(spark, silver_path), "folder-sizes")

    target_file_count = F.ceil(F.col("bytes") / file_bytes)
    fragmented = sizes_before.filter(F.col("files_before") > target_file_count).select(
        *c.CITY_DAY, "bytes", target_file_count.alias("needed")
    )
    rows = stored.filter(Partitions.of(fragmented, c.DAY).holds_row())
    # Hashing the file name and row index spreads even duplicate rows evenly and is deterministic across retries.
    rows = rows.withColumn(
        FILE_SLOT, F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    # Byte size is enough to identify large partitions; counting their rows would open every file again.
    rows = lookup(
        rows.drop("_metadata"), fragmented, c.CITY_DAY, "inner", counted="bytes"
    )
    table.rewrite(
        rows.withColumn(FILE_SLOT, F.pmod(FILE_SLOT, "needed")).drop("bytes", "needed")
    )

    summary_after = _summarize_partitions(
        read_with_metadata(spark, silver_path, table.schema)
    )
    return with_full_names(
        null_safe_join(summary_after, sizes_before, c.CITY_DAY)
    ).select(*_SUMMARY_COLUMNS)


def _get_partition_sizes(spark: SparkSession, silver_path: str) -> DataFrame:
    """Return the file count and total bytes of each city-day partition without opening its files."""
    files = read_with_metadata(
        spark,
        silver_path,
        schemas.concat(_BINARY_FILE_SCHEMA, _PARTITION_SCHEMA),
        fmt="binaryFile",
    )
    return files.groupBy(*c.CITY_DAY).agg(
        F.count("*").alias("files_before"), F.sum("length").alias("bytes")
    )


def _infer_stored_schema(spark: SparkSession, silver_path: str) -> StructType:
    file_schema = (
        spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        .parquet(silver_path)
        .schema
    )
    return schemas.concat(file_schema, _PARTITION_SCHEMA)


def _summarize_partitions(stored: DataFrame) -> DataFrame:
    time_column = c.MEASURED_AT if c.MEASURED_AT in stored.columns else c.HISTORY_TIME
    rows = stored.select(*c.CITY_DAY, FULL_NAME, time_column, "_metadata.file_name")
    file_stats = rows.groupBy(*c.CITY_DAY, FULL_NAME, "file_name").agg(
        F.count("*").alias("rows"),
        F.min(time_column).alias("first"),
        F.max(time_column).alias("last"),
    )
    return file_stats.groupBy(*c.CITY_DAY, FULL_NAME).agg(
        F.sum("rows").alias("row_count"),
        F.min("first").alias("first_reading"),
        F.max("last").alias("last_reading"),
        F.count("*").alias("files_after"),
    )
