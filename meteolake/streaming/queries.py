"""Run the streaming jobs to completion on a folder of lake tables, with outputs and checkpoints in scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from meteolake.sources.lake import stream_table
from meteolake.sources.scratch import scratch_path
from meteolake.streaming import ingest, monitoring, potential


def stream_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream API responses directly into silver and quarantine the rejected ones."""
    silver, checkpoint = _table_and_checkpoint(spark)
    responses = stream_table(spark, data_dir, "api_responses")
    return ingest.ingest_response_stream(
        responses, silver, scratch_path(spark, "quarantine"), checkpoint
    )


def stream_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings across repeated polls and redelivered documents."""
    documents = stream_table(spark, data_dir, "current_docs")
    return ingest.append_distinct_readings(documents, *_table_and_checkpoint(spark))


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather conditions and energy potential for each place."""
    documents = stream_table(spark, data_dir, "current_docs")
    return potential.track_latest_conditions(documents, *_table_and_checkpoint(spark))


def stream_daily_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean potential that feeds the gold reports."""
    readings = stream_table(spark, data_dir, "readings")
    return potential.track_daily_potential(readings, *_table_and_checkpoint(spark))


def stream_sliding_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate potential per place over 24-hour windows that slide every 6 hours."""
    readings = stream_table(spark, data_dir, "readings")
    return potential.track_sliding_potential(readings, *_table_and_checkpoint(spark))


def stream_prediction_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and predicted potential per place and hour."""
    documents, readings = (
        stream_table(spark, data_dir, name) for name in ("current_docs", "readings")
    )
    return potential.match_predictions(
        documents, readings, *_table_and_checkpoint(spark)
    )


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each place's readings into sessions separated by inactivity gaps."""
    documents = stream_table(spark, data_dir, "current_docs")
    return monitoring.track_reporting_sessions(documents, *_table_and_checkpoint(spark))


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count provider response outcomes per hour, flagging hours in which most responses failed."""
    responses = stream_table(spark, data_dir, "api_responses")
    return monitoring.watch_fetch_health(responses, *_table_and_checkpoint(spark))


def _table_and_checkpoint(spark: SparkSession) -> tuple[str, str]:
    return scratch_path(spark, "table"), scratch_path(spark, "checkpoint")
