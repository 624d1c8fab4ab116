"""The lake's input tables: one Parquet file or directory each, named ``<table>.parquet``."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from meteolake import schemas
from meteolake.sources import filesystem
from meteolake.sources.silver import read_silver, stored_columns

TABLE_SCHEMAS = {
    "api_responses": schemas.RESPONSE,
    "current_files": schemas.ARCHIVED_FILE,
    "current_docs": schemas.concat(schemas.DELIVERY, schemas.CURRENT_DOCUMENT),
    "history_files": schemas.ARCHIVED_FILE,
    "history_docs": schemas.concat(schemas.DELIVERY, schemas.HISTORY_DOCUMENT),
    "readings": schemas.SILVER,
}

# Approximate micro-batch size when processing a backlog.
BYTES_PER_BATCH = 256 * 2**30


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_silver(
        spark, f"{data_dir}/{table_name}.parquet", TABLE_SCHEMAS[table_name]
    )


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the declared types and column order of ``table_name``.

    Raises ``ValueError`` if a column is missing. Spark would otherwise fill it with nulls, and a job run
    against the wrong table would silently publish nothing.
    """
    if not filesystem.exists(spark, path) or filesystem.find_data_file(spark, path):
        actual_cols = stored_columns(spark, path)
        if missing_cols := [
            column
            for column in TABLE_SCHEMAS[table_name].names
            if column not in actual_cols
        ]:
            raise ValueError(
                f"{path} is not a table like {table_name}: it lacks {', '.join(missing_cols)}."
            )
    return read_silver(spark, path, TABLE_SCHEMAS[table_name])


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir`` as a stream."""
    return stream_with_schema(spark, f"{data_dir}/{table_name}.parquet", table_name)


def stream_with_schema(
    spark: SparkSession,
    path: str,
    table_name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet data at ``path`` with the declared schema of ``table_name``, reading each file once."""
    if filesystem.is_file(spark, path):
        # The streaming file source only accepts a single file through a glob pattern.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = file_stream_reader(spark).options(maxBytesPerTrigger=bytes_per_batch)
    return (
        reader.schema(TABLE_SCHEMAS[table_name])
        .parquet(path)
        .select(*TABLE_SCHEMAS[table_name].names)
    )


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader for unprocessed files of any age. By default Spark skips files over a week late."""
    return spark.readStream.options(maxFileAge="36500d")


def split_by_time(
    df: DataFrame, time_col: str, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split ``df`` into chronological batches: one before each cutoff, and one from the last cutoff onward.

    ``time_col`` must not contain nulls.
    """
    batches = []
    for cutoff in sorted(cutoffs):
        batches.append(df.filter(F.col(time_col) < cutoff))
        df = df.filter(F.col(time_col) >= cutoff)
    return [*batches, df]
