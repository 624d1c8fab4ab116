"""Data quality queries over a directory of lake tables. All writes go to scratch storage."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from meteolake.operators.normalize import normalize_current
from meteolake.quality import (
    agreement,
    deliveries,
    profiles,
    raw_files,
    reconciliation,
    sensors,
    validation,
)
from meteolake.sources.lake import read_table, split_by_time
from meteolake.sources.scratch import scratch_path
from meteolake.sources.silver import read_silver, write_silver_by_day


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which current-feed files are empty, malformed, off-schema or duplicates, and which pass the empty-input check."""
    return raw_files.audit_files(read_table(spark, data_dir, "current_files"))


def silver_value_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current-feed values that become null in silver, per column and day."""
    return raw_files.find_lost_values(read_table(spark, data_dir, "current_files"))


def history_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields in the history feed's files and when each appeared or changed type."""
    return raw_files.detect_schema_drift(read_table(spark, data_dir, "history_files"))


def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each place's scheduled fetches that succeeded on the first attempt, succeeded on retry or failed."""
    return deliveries.fetch_reliability(read_table(spark, data_dir, "api_responses"))


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges to backfill for each place."""
    return deliveries.backfill_plan(read_table(spark, data_dir, "readings"))


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingestion lag per country and day."""
    return deliveries.ingest_lag(read_table(spark, data_dir, "current_docs"))


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency, size and delay of the provider's temperature revisions, per country and day."""
    return deliveries.reading_revisions(read_table(spark, data_dir, "current_docs"))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour ranges to re-export for each history site."""
    return deliveries.history_gaps(read_table(spark, data_dir, "history_docs"))


def reconcile_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the history readings dropped or duplicated by exploding weather conditions."""
    return deliveries.reconcile_history(read_table(spark, data_dir, "history_docs"))


def audit_silver(
    spark: SparkSession,
    data_dir: str,
    loaded_at: datetime = datetime(2024, 3, 30, tzinfo=timezone.utc),
) -> DataFrame:
    """Build silver as of ``loaded_at`` and reconcile each city-day against all documents."""
    documents = read_table(spark, data_dir, "current_docs")
    silver_path = scratch_path(spark, "silver")
    snapshot, _ = split_by_time(documents, "landed_at", [loaded_at])
    write_silver_by_day(normalize_current(snapshot, at=loaded_at), silver_path)
    return reconciliation.audit_silver(documents, read_silver(spark, silver_path))


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the readings into clean and quarantine tables, and return the quarantined rows with failure reasons."""
    _, quarantine = validation.validate(
        read_table(spark, data_dir, "readings"), scratch_path(spark, "validated")
    )
    return quarantine


def profile_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count and numeric range of every column, per source."""
    return profiles.profile_columns(read_table(spark, data_dir, "readings"))


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct readings per load date, per month and overall from stored daily sketches."""
    sketches = profiles.build_daily_sketches(
        read_table(spark, data_dir, "readings"), scratch_path(spark, "sketches")
    )
    return profiles.estimate_distinct(sketches)


def approx_heavy_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities with a disproportionate share of the readings."""
    return profiles.find_skewed_cities(read_table(spark, data_dir, "readings"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive readings with identical temperature and humidity, per place."""
    return sensors.find_stuck_runs(read_table(spark, data_dir, "readings"))


def temperature_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a station's temperature changed implausibly fast."""
    return sensors.temperature_jumps(read_table(spark, data_dir, "readings"))


def station_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's temperature bias relative to the other stations in the same place."""
    return sensors.station_offsets(read_table(spark, data_dir, "readings"))


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each place's daily potential with that of nearby places."""
    return sensors.neighbour_check(read_table(spark, data_dir, "readings"))


def feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two providers' temperatures for the same city and hour."""
    current, history = (
        read_table(spark, data_dir, name) for name in ("current_docs", "history_docs")
    )
    return agreement.feed_agreement(current, history)
