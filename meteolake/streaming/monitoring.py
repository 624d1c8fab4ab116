"""Streaming jobs that monitor provider API health and reporting activity per place."""

import logging
from collections.abc import Sequence
from datetime import timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake.functions.times import period_number, utc_date, utc_hour
from meteolake.operators import responses as outcomes
from meteolake.operators.normalize import current_readings, has_reading_key
from meteolake.operators.ranking import get_latest_records
from meteolake.sources.scratch import cached
from meteolake.sources.tables import MergeTable
from meteolake.streaming.runner import aggregate_into_table, for_each_batch

log = logging.getLogger(__name__)

SILENCE_MINUTES = 200

# Every state store writes files on every batch, and a few stores are enough for one row per hour.
_HEALTH_STATE_STORES = 2


def watch_fetch_health(
    responses: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> DataFrame:
    """Maintain response outcome counts per UTC hour, and log an alert when the acceptance rate is below 50%.

    The state is only one row per hour, so it can be retained indefinitely without a watermark.
    """
    outcome = F.col("outcome")
    hourly_counts = (
        responses.select(
            utc_hour(F.col("fetched_at")).alias("hour_start"),
            outcomes.outcome().alias("outcome"),
        )
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("responses"),
            F.count_if(outcome == outcomes.NO_RESPONSE).alias("no_response"),
            F.count_if(outcome == outcomes.HTTP_ERROR).alias("http_errors"),
            F.count_if(outcome.isin(outcomes.EMPTY_BODY, outcomes.BAD_JSON)).alias(
                "bad_bodies"
            ),
            F.count_if(outcome == outcomes.ACCEPTED).alias("accepted"),
        )
        .withColumn("alert", 2 * F.col("accepted") < F.col("responses"))
    )
    day = utc_date(F.col("hour_start"))
    table = MergeTable(
        responses.sparkSession,
        path,
        hourly_counts.withColumn(c.UTC_DAY, day).schema,
        [c.UTC_DAY],
    )

    def get_latest_counts(rows: DataFrame) -> DataFrame:
        # Hourly counts only increase, so the row with the most responses is the latest.
        return get_latest_records(rows, ["hour_start"], by=["responses"])

    def upsert_batch(batch: DataFrame, batch_name: str) -> None:
        with cached(batch):
            _log_alerts(batch)
            table.merge(batch.withColumn(c.UTC_DAY, day), get_latest_counts, batch_name)

    for_each_batch(hourly_counts, upsert_batch, checkpoint, every, _HEALTH_STATE_STORES)
    return table.read().drop(c.UTC_DAY)


def track_reporting_sessions(
    documents: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    silence_minutes: int = SILENCE_MINUTES,
) -> DataFrame:
    """Sessionize each place's readings, starting a new session after a gap longer than ``silence_minutes``.

    Stored sessions are split at UTC midnight, so a late reading rewrites only its own day partition, even
    if it connects multi-day sessions. The returned DataFrame merges sessions across days.
    """
    gap_seconds = silence_minutes * 60
    event_time = F.col(c.MEASURED_AT)
    place_day_keys = [*c.PLACE, c.UTC_DAY]
    events = (
        current_readings(documents)
        .filter(has_reading_key())
        .select(
            *c.PLACE,
            utc_date(event_time).alias(c.UTC_DAY),
            event_time.alias("session_start"),
            event_time.alias("session_end"),
            F.lit(1).alias("deliveries"),
        )
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        # Readings in the same gap-sized time bucket always belong to one session, so no sort is needed.
        return _span(
            batch.withColumn(
                "part", period_number(F.col("session_start"), gap_seconds)
            ),
            place_day_keys,
        )

    daily_sessions = aggregate_into_table(
        events,
        aggregate_batch,
        lambda df: _merge_intervals(df, place_day_keys, gap_seconds),
        c.UTC_DAY,
        path,
        checkpoint,
        every,
    )
    return _merge_intervals(daily_sessions, c.PLACE, gap_seconds)


def _log_alerts(hourly_counts: DataFrame) -> None:
    for row in hourly_counts.filter("alert").collect():
        start = row.hour_start.astimezone(timezone.utc)
        log.warning(
            "Only %d of %d responses accepted in the hour from %s",
            row.accepted,
            row.responses,
            start,
        )


def _merge_intervals(
    intervals: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """For each key, merge intervals that overlap or are at most ``gap_seconds`` apart."""
    window = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        F.unix_micros("session_start") - F.unix_micros(max_previous_end)
        > gap_seconds * 1_000_000
    )
    return _span(
        intervals.withColumn("opens", is_new_session).withColumn(
            "part", F.count_if("opens").over(window)
        ),
        keys,
    )


def _span(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    merged = intervals.groupBy(*keys, "part").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("deliveries").alias("deliveries"),
    )
    return merged.drop("part")
