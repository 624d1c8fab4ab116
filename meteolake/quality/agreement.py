"""Temperature consistency checks between the two providers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake.functions.geo import is_valid_position
from meteolake.functions.measures import TEMPERATURE_RANGE
from meteolake.functions.times import (
    HOUR_SECONDS,
    parse_export_time,
    parse_timestamp,
    period_number,
)
from meteolake.operators.observations import all_not_null
from meteolake.operators.places import SITE_RADIUS_KM
from meteolake.operators.proximity import GROUP, Neighbourhoods
from meteolake.sources.scratch import materialize

_SITE_KEYS = (c.CITY, *c.POSITION)
_SIDES = ("live", "past")
_BANDS_PER_DEGREE = 100


def feed_agreement(
    current: DataFrame, history: DataFrame, radius_km: float = SITE_RADIUS_KM
) -> DataFrame:
    """Compare same-hour temperatures between the current and history feeds, per city name.

    Each current site is compared with every history site of the same name within ``radius_km``, which
    excludes distant cities that share a name. Pairwise absolute differences are derived from cumulative
    counts and sums over each hour's sorted temperatures, so the pairs are never materialized. Sorting runs
    within narrow temperature bands and then across bands, so no single task sorts a skewed key's entire hour.
    """
    current_time = parse_timestamp(F.col("current.last_updated"))
    history_time = parse_export_time(F.col("dt_iso"))
    current_hourly = _hourly_site_means(
        current.select(
            "location.name",
            "location.lat",
            "location.lon",
            current_time,
            "current.temp_c",
        )
    )
    history_hourly = _hourly_site_means(
        history.select("city_name", "lat", "lon", history_time, "main.temp")
    )
    neighbourhoods = Neighbourhoods(
        current_hourly, history_hourly, c.POSITION, radius_km, on=[c.CITY]
    )
    current_hourly = _to_partial_aggregates(
        neighbourhoods.reaching(current_hourly), "live"
    )
    history_hourly = _to_partial_aggregates(
        neighbourhoods.grouped(history_hourly), "past"
    )
    group_keys = [c.CITY, GROUP, "hour"]
    temperature_stats = _sum_partial_aggregates(
        current_hourly.unionByName(history_hourly), [*group_keys, "band", c.TEMPERATURE]
    )
    group_stats = _merge_ordered_aggregates(
        _merge_ordered_aggregates(
            temperature_stats, [*group_keys, "band"], c.TEMPERATURE
        ),
        group_keys,
        "band",
    )

    pair_count = F.col("live_count") * F.col("past_count")
    signed_diff_sum = F.col("live_sum") * F.col("past_count") - F.col(
        "past_sum"
    ) * F.col("live_count")
    max_abs_diff = F.greatest(
        F.col("live_max") - F.col("past_min"), F.col("past_max") - F.col("live_min")
    )
    return (
        group_stats.filter(pair_count > 0)
        .groupBy(c.CITY)
        .agg(
            F.sum(pair_count).alias("pairs"),
            (F.sum(signed_diff_sum) / F.sum(pair_count)).alias("mean_difference"),
            (F.sum("distances") / F.sum(pair_count)).alias("mean_abs_difference"),
            F.max(max_abs_diff).alias("max_abs_difference"),
        )
    )


def _to_partial_aggregates(hourly_means: DataFrame, input_side: str) -> DataFrame:
    """Initialize a partial aggregate per row: each side's count, sum, min and max, plus cross-side ``distances``."""
    columns = {
        "band": F.floor(F.col(c.TEMPERATURE) * _BANDS_PER_DEGREE),
        "distances": F.lit(0.0),
    }
    for side in _SIDES:
        value = F.when(F.lit(side == input_side), F.col(c.TEMPERATURE))
        columns |= {
            f"{side}_count": F.lit(int(side == input_side)),
            f"{side}_sum": F.zeroifnull(value),
        }
        columns |= {f"{side}_min": value, f"{side}_max": value}
    return hourly_means.withColumns(columns)


def _sum_partial_aggregates(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    agg_funcs = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}
    agg_exprs = [
        func(f"{side}_{stat}").alias(f"{side}_{stat}")
        for side in _SIDES
        for stat, func in agg_funcs.items()
    ]
    return partials.groupBy(*keys).agg(
        F.sum("distances").alias("distances"), *agg_exprs
    )


def _merge_ordered_aggregates(
    partials: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Merge partial aggregates per key, adding the absolute differences between them to ``distances``.

    ``order_col`` must sort the partial aggregates by ascending temperature.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    abs_diff_sum = sum(
        F.col(f"{side}_sum") * F.sum(f"{other}_count").over(preceding_window)
        - F.col(f"{side}_count") * F.sum(f"{other}_sum").over(preceding_window)
        for side, other in (_SIDES, _SIDES[::-1])
    )
    return _sum_partial_aggregates(
        partials.withColumn(
            "distances", F.col("distances") + F.zeroifnull(abs_diff_sum)
        ),
        keys,
    )


def _hourly_site_means(measurements: DataFrame) -> DataFrame:
    """Average valid temperatures per site and UTC hour.

    Input columns must be name, latitude, longitude, timestamp and temperature, in that order.
    """
    is_valid = (
        (F.col(c.CITY) != "")
        & is_valid_position(*map(F.col, c.POSITION))
        & F.col(c.TEMPERATURE).between(*TEMPERATURE_RANGE)
        & all_not_null(c.MEASURED_AT)
    )
    return materialize(
        measurements.toDF(*_SITE_KEYS, c.MEASURED_AT, c.TEMPERATURE)
        .filter(is_valid)
        .groupBy(
            *_SITE_KEYS, period_number(F.col(c.MEASURED_AT), HOUR_SECONDS).alias("hour")
        )
        .agg(F.avg(c.TEMPERATURE).alias(c.TEMPERATURE)),
        "site-hours",
    )
