"""Compute the energy potential of readings and its daily means. No readings are filtered or deduplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake.functions.measures import energy_potential

# The reports' daily grain includes the condition, so the same date can be both a best and a worst day.
CONDITION_DAY_KEYS = (*c.PLACE_DAY, c.CONDITION)
SOURCE_DAY_KEYS = (*c.PLACE_DAY, c.SOURCE)

COMPARISON_SIDES = ("observed", "predicted")


def with_potential(readings: DataFrame) -> DataFrame:
    """Add each reading's energy potential."""
    return readings.withColumn(
        c.POTENTIAL, energy_potential(F.col(c.TEMPERATURE), F.col(c.HUMIDITY))
    )


def daily_potential(scored_readings: DataFrame) -> DataFrame:
    """Compute the mean potential per place, day and weather condition, across all sources."""
    return scored_readings.groupBy(*CONDITION_DAY_KEYS).agg(
        F.avg(c.POTENTIAL).alias(c.DAILY_MEAN)
    )


def source_daily_potential(scored_readings: DataFrame) -> DataFrame:
    """Compute the mean potential per place, day and source, across all conditions."""
    return scored_readings.groupBy(*SOURCE_DAY_KEYS).agg(
        F.avg(c.POTENTIAL).alias(c.DAILY_MEAN)
    )


def comparison_totals(
    scored_readings: DataFrame, keys: Sequence[str], observed: str, predicted: str
) -> DataFrame:
    """Aggregate potential per key: the mean across all sources, plus a sum and count for each of ``COMPARISON_SIDES``.

    A side's count is null if it has no readings, and 0 if all of its readings have null potential.
    """
    potential, aggregations = F.col(c.POTENTIAL), []
    for side, source in zip(COMPARISON_SIDES, (observed, predicted)):
        matches_source = F.col(c.SOURCE) == source
        aggregations.append(
            F.sum(F.when(matches_source, potential)).alias(f"{side}_sum")
        )
        aggregations.append(
            F.sum(F.when(matches_source, potential.isNotNull().cast("int"))).alias(
                f"{side}_count"
            )
        )
    return scored_readings.groupBy(*keys).agg(
        F.avg(potential).alias(c.DAILY_MEAN), *aggregations
    )


def pivot_comparison_totals(
    totals: DataFrame, keys: Sequence[str], observed: str, predicted: str
) -> DataFrame:
    """Pivot per-source ``potential_totals`` into the same output as ``comparison_totals``."""
    aggregations = [
        F.sum(F.when(F.col(c.SOURCE) == source, F.col(column))).alias(
            f"{side}_{metric}"
        )
        for side, source in zip(COMPARISON_SIDES, (observed, predicted))
        for metric, column in (("sum", "potential_sum"), ("count", "scored_count"))
    ]
    mean = F.try_divide(F.sum("potential_sum"), F.sum("scored_count"))
    return totals.groupBy(*keys).agg(mean.alias(c.DAILY_MEAN), *aggregations)


def roll_up_comparison_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up the sums and counts of finer-grained ``comparison_totals`` to one row per key."""
    column_names = [
        f"{side}_{metric}" for side in COMPARISON_SIDES for metric in ("sum", "count")
    ]
    return totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in column_names)
    )


def potential_totals(scored_readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute counts and the sum of potential per key. Unlike means, these are additive across keys and batches."""
    return scored_readings.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.count(c.POTENTIAL).alias("scored_count"),
        F.sum(c.POTENTIAL).alias("potential_sum"),
    )


def roll_up_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up totals to one row per key."""
    return totals.groupBy(*keys).agg(
        *(
            F.sum(name).alias(name)
            for name in ("row_count", "scored_count", "potential_sum")
        )
    )


def with_mean(totals: DataFrame) -> DataFrame:
    """Add the mean potential computed from each row's sum and count; null if it has no scored readings."""
    return totals.withColumn(
        c.DAILY_MEAN, F.try_divide("potential_sum", "scored_count")
    )


def mean_from_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean potential of the underlying readings per key from finer-grained totals."""
    return with_mean(roll_up_totals(totals, keys)).select(*keys, c.DAILY_MEAN)
