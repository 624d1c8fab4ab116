"""Standalone queries that run individual silver and gold steps against a directory of lake tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake.functions import measures, times
from meteolake.operators import normalize, places, potential, reports, spellings, units
from meteolake.sources.lake import read_table


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the current feed's nested fields into silver columns, without converting values."""
    return normalize.flatten(
        read_table(spark, data_dir, "current_docs"),
        normalize.CURRENT_FIELDS,
        ["doc_id"],
    )


def explode_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode history documents into one row per weather condition."""
    conditions = normalize.explode_conditions(
        read_table(spark, data_dir, "history_docs")
    )
    return conditions.select("doc_id", "condition_position", "condition.*")


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current document's raw timestamp string and its parsed timestamp."""
    raw_timestamp = F.col("current.last_updated")
    documents = read_table(spark, data_dir, "current_docs")
    return documents.select(
        "doc_id",
        raw_timestamp,
        times.parse_timestamp(raw_timestamp).alias(c.MEASURED_AT),
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current document's raw timestamp string and its partition date."""
    raw_timestamp = F.col("current.last_updated")
    return read_table(spark, data_dir, "current_docs").select(
        "doc_id", raw_timestamp, times.parse_date(raw_timestamp).alias(c.DAY)
    )


def cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each current document's temperature and humidity to double."""
    double_cols = [
        measures.to_double(F.col(name)).alias(name)
        for name in (c.TEMPERATURE, c.HUMIDITY)
    ]
    return flatten_struct(spark, data_dir).select("doc_id", *double_cols)


def round_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current document's raw and rounded temperature."""
    raw_temp = F.col("current.temp_c")
    documents = read_table(spark, data_dir, "current_docs")
    return documents.select(
        "doc_id", raw_temp, measures.round_temperature(raw_temp).alias(c.TEMPERATURE)
    )


def tag_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each current document with its source for lineage."""
    return normalize.tag_source(
        read_table(spark, data_dir, "current_docs").select("doc_id"), c.CURRENT_FEED
    )


def audit_timestamp(
    spark: SparkSession, data_dir: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Add the same load timestamp to every current document in the run."""
    return normalize.with_audit_time(
        read_table(spark, data_dir, "current_docs").select("doc_id", "landed_at"),
        loaded_at,
    )


def score_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the energy potential to every stored reading."""
    return potential.with_potential(read_table(spark, data_dir, "readings"))


def daily_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean potential per place, day and weather condition."""
    return potential.daily_potential(score_readings(spark, data_dir))


def source_daily_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean potential per place, day and source, for all sources."""
    return potential.source_daily_potential(score_readings(spark, data_dir))


def sort_daily_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all daily means from best to worst."""
    return reports.sort_days(daily_potential(spark, data_dir))


def daily_potential_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the daily means from best to worst across all places."""
    return reports.daily_ranking(daily_potential(spark, data_dir))


def rank_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day and condition within its place, both best first and worst first."""
    return reports.rank_days(daily_potential(spark, data_dir))


def rank_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each place's days from best to worst."""
    return rank_days(spark, data_dir).drop("rank_worst")


def rank_worst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each place's days from worst to best."""
    return rank_days(spark, data_dir).drop("rank_best")


def filter_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only each place's best and worst days."""
    return reports.filter_extreme_days(rank_days(spark, data_dir))


def label_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each place's extreme days as best or worst, keeping their ranks."""
    return reports.label_extremes(filter_extremes(spark, data_dir))


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the published report columns from the labelled extreme days."""
    return label_day_type(spark, data_dir).select(*reports.EXTREME_DAY_COLUMNS)


def condition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum daily potential per condition and country."""
    return reports.condition_stats(daily_potential(spark, data_dir))


def source_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed and predicted daily means in columns named by source, with their difference."""
    by_source = source_daily_potential(spark, data_dir)
    return reports.with_difference(
        reports.pivot_sources(by_source, [c.OBSERVED, c.PREDICTED])
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed and predicted daily means and their difference, using the report column names."""
    return reports.rename_source_columns(source_difference(spark, data_dir))


def pivot_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the comparison with a dynamic pivot: one column per source in the data."""
    return reports.compare_all_sources(source_daily_potential(spark, data_dir))


def match_history_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each history site to its nearest place and country."""
    history, readings = (
        read_table(spark, data_dir, name) for name in ("history_docs", "readings")
    )
    return places.match_sites(history, readings)


def place_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each place's region and coordinates, with validity periods."""
    return places.build_place_versions(read_table(spark, data_dir, "current_docs"))


def place_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map city name variants, which split a place across partitions, to their canonical spelling."""
    return spellings.place_spellings(read_table(spark, data_dir, "readings"))


def condition_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map weather condition variants, which split a condition across report rows, to their canonical spelling."""
    return spellings.condition_spellings(read_table(spark, data_dir, "readings"))


def repair_history_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver history readings with kelvin exports converted to Celsius."""
    documents = units.convert_to_celsius(read_table(spark, data_dir, "history_docs"))
    return normalize.history_readings(
        documents, keep=["doc_id", "condition_position", "was_kelvin"]
    )
