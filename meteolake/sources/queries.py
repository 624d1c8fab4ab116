"""Queries that run the readers and writers on a directory of lake tables. Writes round-trip through scratch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake import schemas
from meteolake.operators.normalize import normalize_history
from meteolake.operators.potential import daily_potential, with_potential
from meteolake.sources.gold import read_report, write_report
from meteolake.sources.lake import read_table
from meteolake.sources.raw import read_raw, require_rows, write_raw
from meteolake.sources.scratch import scratch_path
from meteolake.sources.silver import read_silver, write_silver


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the readings table with the silver schema."""
    return read_silver(spark, f"{data_dir}/readings.parquet")


def count_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current-feed documents, raising ``EmptyInputError`` if there are none."""
    documents = require_rows(
        read_table(spark, data_dir, "current_docs"), "the current feed"
    )
    return documents.agg(F.count("*").alias("row_count"))


def sink_json_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current-feed documents as raw-layer JSON Lines and read them back."""
    documents = read_table(spark, data_dir, "current_docs")
    path = scratch_path(spark, "raw")
    write_raw(documents, path)
    return read_raw(spark, path, documents.schema)


def sink_parquet_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the normalized history documents as a silver table partitioned by city and day, and read it back."""
    path = scratch_path(spark, "silver")
    write_silver(normalize_history(read_table(spark, data_dir, "history_docs")), path)
    return read_silver(spark, path, schemas.HISTORY_SILVER)


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily means as a CSV report and read it back."""
    daily_means = daily_potential(
        with_potential(read_table(spark, data_dir, "readings"))
    )
    path = scratch_path(spark, "report")
    write_report(daily_means, path)
    return read_report(spark, path, daily_means.schema)
