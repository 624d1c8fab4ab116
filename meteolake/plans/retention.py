"""Data retention: limit table growth by rolling up expired readings into archived daily summaries.

A summary holds counts and the sum of potential per place, day, condition and source. The three reports need
nothing else, so the table and its archive produce the same results as the full set of readings.

Each change is fully staged in the archive directory before it is applied. Its steps are then idempotent, and the
next change completes any that were interrupted. Both tables assume a single writer that uses these functions.
"""

from collections.abc import Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake import schemas
from meteolake.operators.potential import (
    CONDITION_DAY_KEYS,
    roll_up_totals,
    potential_totals,
    with_mean,
    with_potential,
)
from meteolake.plans.gold import build_reports_from_totals, write_reports
from meteolake.sources import filesystem
from meteolake.sources.lake import read_with_schema
from meteolake.sources.raw import is_empty
from meteolake.sources.silver import (
    FULL_NAME,
    append_silver,
    get_partition_columns,
    read_silver,
    write_silver,
)
from meteolake.sources.tables import (
    LOAD,
    AppendTable,
    Partitions,
    validate_name,
    prepare_change,
)

SUMMARY_KEYS = (*CONDITION_DAY_KEYS, c.SOURCE)
SUMMARY_SCHEMA = schemas.struct(
    **{name: schemas.SILVER[name].dataType for name in SUMMARY_KEYS},
    row_count=schemas.LONG,
    scored_count=schemas.LONG,
    potential_sum=schemas.DOUBLE,
)

_FILE = "_file"


def load_readings(readings: DataFrame, name: str, table: str, archive: str) -> None:
    """Append a named load to the table. An already applied ``name`` is skipped, even if its rows have since expired."""
    spark = readings.sparkSession
    partition_columns = _recover_and_get_layout(spark, table, archive)
    if not filesystem.exists(spark, f"{archive}/_applied/{validate_name(name)}"):
        existing_files = _read_matching_days(table, readings).select(_FILE).distinct()
        _commit_change(
            name,
            table,
            archive,
            partition_columns,
            added=readings,
            earlier_files=existing_files,
        )


def expire_readings(
    spark: SparkSession, table: str, archive: str, cutoff: date
) -> None:
    """Roll up readings dated before ``cutoff`` into the archive. Readings with a null day never expire.

    The table is overwritten with the retained rows, preserving all their columns and the partitioning.
    """
    partition_columns = _recover_and_get_layout(spark, table, archive)
    stored = _read_stored_rows(spark, table)
    is_expired = F.col(c.DAY) < cutoff
    if not is_empty(stored.filter(is_expired)):
        summaries = potential_totals(
            with_potential(stored.filter(is_expired)), SUMMARY_KEYS
        )
        _commit_change(
            uuid4().hex,
            table,
            archive,
            partition_columns,
            summaries=summaries,
            kept=stored.filter(~is_expired | F.isnull(c.DAY)),
        )


def read_tiers(spark: SparkSession, table: str, archive: str) -> DataFrame:
    """Union both tables, labeled by ``tier``: one "silver" row per reading and one "archive" row per summary."""
    summaries = roll_up_totals(
        _get_archive_table(spark, archive).read(), SUMMARY_KEYS
    ).withColumn("tier", F.lit("archive"))
    readings = _readings_to_totals(read_silver(spark, table)).withColumn(
        "tier", F.lit("silver")
    )
    combined = with_mean(readings.unionByName(summaries, allowMissingColumns=True))
    return combined.select(
        "tier", *SUMMARY_KEYS, c.MEASURED_AT, "row_count", "scored_count", c.DAILY_MEAN
    )


def publish_retained(
    spark: SparkSession,
    table: str,
    archive: str,
    root: str,
    observed: str = c.OBSERVED,
    predicted: str = c.PREDICTED,
) -> dict[str, str]:
    """Rebuild the three reports under ``root`` from the table and its archive, and return their paths keyed by name."""
    _recover_and_get_layout(spark, table, archive)
    totals = _readings_to_totals(read_silver(spark, table)).drop(c.MEASURED_AT)
    totals = totals.unionByName(_get_archive_table(spark, archive).read().drop(LOAD))
    return write_reports(build_reports_from_totals(totals, observed, predicted), root)


def _readings_to_totals(readings: DataFrame) -> DataFrame:
    return with_potential(readings).select(
        *SUMMARY_KEYS,
        c.MEASURED_AT,
        F.lit(1).cast("long").alias("row_count"),
        F.isnotnull(c.POTENTIAL).cast("long").alias("scored_count"),
        F.col(c.POTENTIAL).alias("potential_sum"),
    )


def _get_archive_table(spark: SparkSession, archive: str) -> AppendTable:
    return AppendTable(spark, archive, SUMMARY_SCHEMA)


def _read_stored_rows(spark: SparkSession, table: str) -> DataFrame:
    """Read the table, including any columns in its files that are not in the silver schema."""
    readings = read_with_schema(spark, table, "readings")
    if not filesystem.find_data_file(spark, table):
        return readings
    extra_columns_df = (
        spark.read.options(recursiveFileLookup=True)
        .parquet(table)
        .drop(FULL_NAME, *readings.columns)
    )
    return read_silver(
        spark, table, schemas.concat(readings.schema, extra_columns_df.schema)
    )


def _read_matching_days(table: str, readings: DataFrame) -> DataFrame:
    stored = read_silver(readings.sparkSession, table, readings.schema)
    return stored.filter(Partitions.of(readings, c.DAY).holds_row()).withColumn(
        _FILE, F.input_file_name()
    )


def _commit_change(
    name: str,
    table: str,
    archive: str,
    partition_columns: Sequence[str],
    **datasets: DataFrame,
) -> None:
    spark = next(iter(datasets.values())).sparkSession
    folder = filesystem.WorkFolder(spark, f"{archive}/_pending", name)
    for dataset_name, df in datasets.items():
        df.write.parquet(f"{folder.path}/{dataset_name}")
    filesystem.touch(spark, f"{folder.path}/_layout/{','.join(partition_columns)}")
    _apply_staged_change(spark, folder.path, name, table, archive, is_resumed=False)
    folder.remove()


def _apply_staged_change(
    spark: SparkSession,
    folder: str,
    name: str,
    table: str,
    archive: str,
    is_resumed: bool,
) -> None:
    """Apply a staged change, unless it was already applied or only partially staged."""
    layout_markers = filesystem.list_children(spark, f"{folder}/_layout")
    if not layout_markers or filesystem.exists(spark, f"{archive}/_applied/{name}"):
        return
    if filesystem.exists(spark, f"{folder}/added"):
        new_rows = spark.read.parquet(f"{folder}/added")
        if is_resumed:
            already_written = _read_matching_days(table, new_rows).join(
                spark.read.parquet(f"{folder}/earlier_files"), _FILE, "left_anti"
            )
            new_rows = new_rows.exceptAll(already_written.drop(_FILE))
        append_silver(new_rows, table, layout_markers[0].split(","))
    else:
        _get_archive_table(spark, archive).append(
            spark.read.parquet(f"{folder}/summaries"), name
        )
        write_silver(
            spark.read.parquet(f"{folder}/kept"),
            table,
            layout_markers[0].split(","),
            is_stored=True,
        )
    filesystem.touch(spark, f"{archive}/_applied/{name}")


def _recover_and_get_layout(spark: SparkSession, table: str, archive: str) -> list[str]:
    """Complete pending changes from interrupted runs, and return the table's partition columns."""
    for pending in filesystem.list_children(spark, f"{archive}/_pending"):
        _apply_staged_change(
            spark,
            f"{archive}/_pending/{pending}",
            pending.rpartition(".")[0],
            table,
            archive,
            is_resumed=True,
        )
    filesystem.make_folder(spark, table)
    partition_columns = get_partition_columns(spark, table, default=[c.DAY])
    if c.DAY not in partition_columns:
        raise ValueError(f"{table} has no folder per {c.DAY}.")
    prepare_change(spark, table, partition_columns)
    return partition_columns
