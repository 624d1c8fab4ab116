"""Time series of potential per place.

All windows run over daily or hourly means, so partition size is bounded by the date range rather than by how
often a place reports.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake.functions.measures import nine_decimals
from meteolake.functions.times import HOUR_SECONDS, period_number
from meteolake.operators.observations import MEAN_POTENTIAL, daily_means, observations

# A low-potential day is one in the bottom quintile for its place.
LOW_DAY_NTILES = 5

# Minimum baseline size and standard deviation required to compute a z-score.
MIN_BASELINE_DAYS = 10
MIN_BASELINE_DEVIATION = 1e-6


def rolling_potential(readings: DataFrame) -> DataFrame:
    """Return daily potential with its day-over-day change, 7-day mean and z-score against the previous 30 days.

    Windows span calendar days. Days without observations are skipped, not filled.
    """
    day_window = Window.partitionBy(*c.PLACE).orderBy("day_number")
    prior_day, trailing_7d, prior_30d = (
        day_window.rangeBetween(*bounds) for bounds in ((-1, -1), (-6, 0), (-30, -1))
    )
    baseline = F.avg(MEAN_POTENTIAL).over(prior_30d)
    stddev = F.stddev_samp(MEAN_POTENTIAL).over(prior_30d)
    has_valid_baseline = (F.count("*").over(prior_30d) >= MIN_BASELINE_DAYS) & (
        stddev >= MIN_BASELINE_DEVIATION
    )
    return (
        daily_means(readings)
        .withColumn("day_number", F.unix_date(c.DAY))
        .select(
            *c.PLACE_DAY,
            MEAN_POTENTIAL,
            (F.col(MEAN_POTENTIAL) - F.max(MEAN_POTENTIAL).over(prior_day)).alias(
                "day_change"
            ),
            F.avg(MEAN_POTENTIAL).over(trailing_7d).alias("mean_7d"),
            baseline.alias("baseline_30d"),
            F.when(
                has_valid_baseline, (F.col(MEAN_POTENTIAL) - baseline) / stddev
            ).alias("z_score"),
        )
    )


def find_low_spells(
    daily: DataFrame, min_days: int = 2, keep: Sequence[str] = ()
) -> DataFrame:
    """Find spells of at least ``min_days`` consecutive low-potential days in each place's daily means.

    A day without observations ends a spell. ``keep`` lists pass-through columns, which must be constant per place.
    """
    place_window = Window.partitionBy(*c.PLACE)
    is_threshold = F.row_number().over(place_window.orderBy(MEAN_POTENTIAL)) == F.ceil(
        F.count("*").over(place_window) / LOW_DAY_NTILES
    )
    low_days = (
        daily.withColumn("threshold", F.when(is_threshold, F.col(MEAN_POTENTIAL)))
        .withColumn("threshold", F.max("threshold").over(place_window))
        .filter(
            nine_decimals(F.col(MEAN_POTENTIAL)) <= nine_decimals(F.col("threshold"))
        )
    )
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    spell_id = F.unix_date(c.DAY) - F.row_number().over(place_window.orderBy(c.DAY))
    return (
        low_days.withColumn("spell", spell_id)
        .groupBy(*c.PLACE, *keep, "spell")
        .agg(
            F.min(c.DAY).alias("spell_start"),
            F.max(c.DAY).alias("spell_end"),
            F.count("*").cast("int").alias("spell_days"),
            F.max("threshold").alias("threshold"),
            F.min(MEAN_POTENTIAL).alias("lowest_potential"),
            F.avg(MEAN_POTENTIAL).alias(MEAN_POTENTIAL),
        )
        .filter(F.col("spell_days") >= min_days)
        .drop("spell")
    )


def hourly_series(readings: DataFrame, max_step_hours: int = 6) -> DataFrame:
    """Resample each place to hourly means, interpolating linearly between hours up to ``max_step_hours`` apart.

    Interpolated rows have ``observations`` set to 0. Longer gaps are not filled.
    """
    hour_window = Window.partitionBy(*c.PLACE).orderBy("hour")
    step_hours = F.lead("hour").over(hour_window) - F.col("hour")
    hourly_means = (
        observations(readings, c.MEASURED_AT)
        .groupBy(
            *c.PLACE, period_number(F.col(c.MEASURED_AT), HOUR_SECONDS).alias("hour")
        )
        .agg(F.count("*").alias("rows"), F.avg(c.POTENTIAL).alias(MEAN_POTENTIAL))
        .select(
            "*",
            F.when(step_hours <= max_step_hours, step_hours - 1)
            .otherwise(0)
            .alias("missing"),
            (
                (F.lead(MEAN_POTENTIAL).over(hour_window) - F.col(MEAN_POTENTIAL))
                / step_hours
            ).alias("slope"),
        )
    )
    offset = F.col("offset")
    return hourly_means.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), "missing"))
    ).select(
        *c.PLACE,
        F.timestamp_seconds((F.col("hour") + offset) * HOUR_SECONDS).alias(
            "hour_start"
        ),
        F.when(offset == 0, F.col("rows")).otherwise(0).alias("observations"),
        F.when(offset == 0, F.col(MEAN_POTENTIAL))
        .otherwise(F.col(MEAN_POTENTIAL) + offset * F.col("slope"))
        .alias("potential"),
    )
