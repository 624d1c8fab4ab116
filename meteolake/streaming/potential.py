"""Streaming jobs that maintain the energy potential tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake.functions.times import HOUR_SECONDS, period_start, utc_date, utc_hour
from meteolake.operators.normalize import (
    CURRENT_FIELDS,
    current_readings,
    has_reading_key,
    tag_source,
)
from meteolake.operators.observations import observations, sound_readings
from meteolake.operators.potential import (
    CONDITION_DAY_KEYS,
    roll_up_totals,
    potential_totals,
    with_mean,
    with_potential,
)
from meteolake.operators.ranking import get_latest_records
from meteolake.sources.tables import BUCKET, BUCKETS, with_bucket
from meteolake.streaming.runner import aggregate_into_table


def track_daily_potential(
    readings: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> DataFrame:
    """Maintain the daily means that feed the gold reports. Late readings update the day they belong to."""
    table = aggregate_into_table(
        with_potential(readings).select(*CONDITION_DAY_KEYS, c.POTENTIAL),
        lambda batch: with_mean(potential_totals(batch, CONDITION_DAY_KEYS)),
        lambda totals: with_mean(roll_up_totals(totals, CONDITION_DAY_KEYS)),
        c.DAY,
        path,
        checkpoint,
        every,
    )
    return table.drop("potential_sum")


def track_latest_conditions(
    documents: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Upsert the latest reading for each place. Corrections replace it; older readings that arrive late do not."""
    readings = current_readings(documents, keep=["doc_id", "landed_at"]).filter(
        has_reading_key()
    )

    def get_latest_readings(rows: DataFrame) -> DataFrame:
        return get_latest_records(
            rows, c.PLACE, by=[c.MEASURED_AT, "landed_at", "doc_id"]
        )

    bucketed = with_bucket(with_potential(readings), c.PLACE, path, buckets)
    table = aggregate_into_table(
        bucketed,
        get_latest_readings,
        get_latest_readings,
        BUCKET,
        path,
        checkpoint,
        every,
    )
    return table.select(*CURRENT_FIELDS, c.POTENTIAL, "doc_id")


def track_sliding_potential(
    readings: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    slide_hours: int = 6,
    slides_per_window: int = 4,
) -> DataFrame:
    """Aggregate observed potential per place over sliding windows (by default 24 hours, sliding every 6 hours)."""
    window_keys = [*c.PLACE, "window_start", "window_end"]

    def combine(partial_stats: DataFrame) -> DataFrame:
        return (
            _roll_up_potential_stats(partial_stats, window_keys)
            .withColumn(
                "mean_potential", F.col("potential_sum") / F.col("observations")
            )
            .withColumn(c.UTC_DAY, utc_date(F.col("window_start")))
        )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        # Pre-aggregate by slide interval so only the aggregates are replicated across overlapping windows.
        windows = F.window(
            "slide", f"{slide_hours * slides_per_window} hours", f"{slide_hours} hours"
        )
        windowed = _roll_up_potential_stats(batch, [*c.PLACE, "slide"]).withColumn(
            "window", windows
        )
        return combine(
            windowed.withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
        )

    partial_stats = observations(readings, c.MEASURED_AT).select(
        *c.PLACE,
        period_start(F.col(c.MEASURED_AT), slide_hours * HOUR_SECONDS).alias("slide"),
        F.lit(1).alias("observations"),
        *(
            F.col(c.POTENTIAL).alias(name)
            for name in ("potential_sum", "min_potential", "max_potential")
        ),
    )
    table = aggregate_into_table(
        partial_stats, aggregate_batch, combine, c.UTC_DAY, path, checkpoint, every
    )
    return table.select(
        *window_keys, "observations", "mean_potential", "min_potential", "max_potential"
    )


def match_predictions(
    documents: DataFrame,
    readings: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
) -> DataFrame:
    """Compare the current feed with the predictions in ``readings``, per place and observed hour.

    Both streams are aggregated into the same stored row per place and hour, so arrival order does not
    matter and no many-to-many join between observations and predictions is needed.
    """
    place_hour_keys = [*c.PLACE, "hour_start", c.UTC_DAY]
    sum_columns = ("observations", "predictions", "observed_sum", "predicted_sum")
    observed_readings = tag_source(current_readings(documents), c.OBSERVED)
    all_readings = observed_readings.unionByName(
        readings.filter(F.col(c.SOURCE) == c.PREDICTED).drop(c.LOADED_AT)
    )
    is_observed = F.col(c.SOURCE) == c.OBSERVED
    partial_sums = sound_readings(all_readings, c.MEASURED_AT).select(
        *c.PLACE,
        utc_hour(F.col(c.MEASURED_AT)).alias("hour_start"),
        utc_date(F.col(c.MEASURED_AT)).alias(c.UTC_DAY),
        is_observed.cast("int").alias("observations"),
        (~is_observed).cast("int").alias("predictions"),
        F.when(is_observed, F.col(c.POTENTIAL)).alias("observed_sum"),
        F.when(~is_observed, F.col(c.POTENTIAL)).alias("predicted_sum"),
    )

    def sum_by_place_hour(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*place_hour_keys).agg(
            *(F.sum(name).alias(name) for name in sum_columns)
        )

    table = aggregate_into_table(
        partial_sums,
        sum_by_place_hour,
        sum_by_place_hour,
        c.UTC_DAY,
        path,
        checkpoint,
        every,
    )
    observed = F.try_divide("observed_sum", "observations")
    predicted = F.try_divide("predicted_sum", "predictions")
    return table.filter("observations > 0").select(
        *c.PLACE,
        "hour_start",
        "observations",
        "predictions",
        observed.alias("observed"),
        predicted.alias("predicted"),
        (observed - predicted).alias("difference"),
    )


def _roll_up_potential_stats(
    partial_stats: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return partial_stats.groupBy(*keys).agg(
        F.sum("observations").alias("observations"),
        F.sum("potential_sum").alias("potential_sum"),
        F.min("min_potential").alias("min_potential"),
        F.max("max_potential").alias("max_potential"),
    )
