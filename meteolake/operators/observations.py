"""Filter and aggregate valid readings for analysis. Unlike the gold reports, these exclude fault codes."""

import operator
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake.functions.geo import is_valid_position
from meteolake.functions.measures import is_plausible
from meteolake.operators.potential import with_potential
from meteolake.operators.ranking import most_frequent
from meteolake.sources.scratch import materialize

MEAN_POTENTIAL = "mean_potential"

_source_labels = ContextVar("source_labels", default=(c.OBSERVED, c.PREDICTED))


@contextmanager
def source_labels(
    observed: str = c.OBSERVED, predicted: str = c.PREDICTED
) -> Iterator[None]:
    """Override the observed and predicted source labels for checks, analyses and models in a ``with`` block."""
    token = _source_labels.set((observed, predicted))
    try:
        yield
    finally:
        _source_labels.reset(token)


def is_observation() -> Column:
    """Check whether a reading has the observed source label."""
    return F.col(c.SOURCE) == _source_labels.get()[0]


def is_prediction() -> Column:
    """Check whether a reading has the predicted source label."""
    return F.col(c.SOURCE) == _source_labels.get()[1]


def all_not_null(*column_names: str) -> Column:
    """Check that all the given columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in column_names))


def sound_readings(readings: DataFrame, time_column: str = c.DAY) -> DataFrame:
    """Return scored readings from any source with a non-null place and ``time_column`` and plausible measurements."""
    plausible = is_plausible(F.col(c.TEMPERATURE), F.col(c.HUMIDITY))
    return with_potential(
        readings.filter(all_not_null(*c.PLACE, time_column) & plausible)
    )


def observations(readings: DataFrame, time_column: str = c.DAY) -> DataFrame:
    """Return valid observed readings without deduplicating them."""
    return sound_readings(readings.filter(is_observation()), time_column)


def observations_and_predictions(
    readings: DataFrame, time_column: str = c.DAY
) -> DataFrame:
    """Return valid observed and predicted readings with an ``is_observed`` flag."""
    filtered_readings = readings.filter(is_observation() | is_prediction())
    return sound_readings(filtered_readings, time_column).withColumn(
        "is_observed", is_observation()
    )


def daily_means(readings: DataFrame) -> DataFrame:
    """Compute the mean observed potential per place and day.

    Each place has at most one row per calendar day, regardless of its reading count, so windows
    partitioned by place over the result are bounded in size.
    """
    return (
        observations(readings)
        .groupBy(*c.PLACE_DAY)
        .agg(F.avg(c.POTENTIAL).alias(MEAN_POTENTIAL))
    )


def daily_observed_and_predicted(readings: DataFrame) -> DataFrame:
    """Compute the mean ``observed`` and ``predicted`` potential per place and day; null for a missing source."""
    is_observed = F.col("is_observed")
    potential = F.col(c.POTENTIAL)
    return (
        observations_and_predictions(readings)
        .groupBy(*c.PLACE_DAY)
        .agg(
            F.avg(F.when(is_observed, potential)).alias("observed"),
            F.avg(F.when(~is_observed, potential)).alias("predicted"),
        )
    )


def daily_means_with_position(readings: DataFrame) -> DataFrame:
    """Compute ``daily_means`` with each place's most frequent valid position, or nulls if it has none."""
    station_totals = materialize(
        observations(readings)
        .groupBy(*c.PLACE_DAY, *c.POSITION)
        .agg(F.count("*").alias("rows"), F.sum(c.POTENTIAL).alias("total")),
        "by-station",
    )
    most_frequent_position = most_frequent(F.struct(*c.POSITION), F.col("rows"))
    positions = (
        station_totals.filter(is_valid_position(*map(F.col, c.POSITION)))
        .groupBy(*c.PLACE, *c.POSITION)
        .agg(F.sum("rows").alias("rows"))
        .groupBy(*c.PLACE)
        .agg(most_frequent_position.alias("usual"))
        .select(*c.PLACE, "usual.*")
    )
    daily = station_totals.groupBy(*c.PLACE_DAY).agg(
        (F.sum("total") / F.sum("rows")).alias(MEAN_POTENTIAL)
    )
    return daily.join(positions, list(c.PLACE), "left")
