"""The three gold reports, with their intermediate transformations and variants."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake.functions.measures import nine_decimals
from meteolake.operators.joins import null_safe_join
from meteolake.operators.potential import (
    CONDITION_DAY_KEYS,
    COMPARISON_SIDES,
    daily_potential,
    comparison_totals,
    with_potential,
)
from meteolake.operators.ranking import rank_overall, rank_within

EXTREME_DAY_COLUMNS = (*c.PLACE_DAY, c.DAILY_MEAN, c.DAY_TYPE, c.CONDITION)
CLIMATE_COLUMNS = (c.CONDITION, c.CLIMATE_COUNTRY, c.CLIMATE_MEAN, c.CLIMATE_MIN)


def best_worst_days(readings: DataFrame) -> DataFrame:
    """Return each place's best and worst day by mean potential, with that day's weather condition."""
    return find_extreme_days(daily_potential(with_potential(readings)))


def climate_potential(readings: DataFrame) -> DataFrame:
    """Compute mean and minimum daily potential per condition and country, to show which weather reduces it."""
    return climate_report(daily_potential(with_potential(readings)))


def prediction_comparison(
    readings: DataFrame, observed: str = c.OBSERVED, predicted: str = c.PREDICTED
) -> DataFrame:
    """Compare observed and predicted potential per place and day. A missing source yields nulls."""
    return build_comparison(
        comparison_totals(with_potential(readings), c.PLACE_DAY, observed, predicted)
    )


def find_extreme_days(daily: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Label and return the rows that ``rank_days`` ranks best or worst. A row that is both is labelled best.

    A single aggregation finds both extremes, which avoids sorting each place's days. ``within`` adds
    grouping columns, giving each place separate extremes for each of their values.
    """
    day_struct = F.struct(c.DAY, c.DAILY_MEAN, c.CONDITION)
    extremes = daily.groupBy(*within, *c.PLACE).agg(
        F.min_by(day_struct, F.struct(_best_first_key(), c.DAY, c.CONDITION)).alias(
            "best"
        ),
        F.min_by(day_struct, F.struct(_worst_first_key(), c.DAY, c.CONDITION)).alias(
            "worst"
        ),
    )
    entries = F.when(F.col("best") == F.col("worst"), F.array("best")).otherwise(
        F.array("best", "worst")
    )
    return (
        extremes.select(
            *within, *c.PLACE, F.posexplode(entries).alias("position", "entry")
        )
        .select("*", "entry.*", _day_type(F.col("position") == 0))
        .select(*within, *EXTREME_DAY_COLUMNS)
    )


def diff_reports(
    report: DataFrame, previous: DataFrame, with_removed: bool = False
) -> DataFrame:
    """Compare each entry of a best and worst days report with its match in the ``previous`` report.

    ``change`` is ``new`` if there is no match, ``kept`` if day and condition are unchanged, and ``moved`` otherwise.
    ``with_removed`` also includes entries found only in the previous report, marked ``removed``.
    """
    join_keys = [*c.PLACE, c.DAY_TYPE]
    baseline = previous.select(
        *join_keys,
        F.col(c.DAY).alias("previous_day"),
        F.col(c.CONDITION).alias("previous_condition"),
        F.col(c.DAILY_MEAN).alias("previous_potential"),
        F.lit(True).alias("existed"),
    )
    is_unchanged = F.col(c.DAY).eqNullSafe(F.col("previous_day")) & F.col(
        c.CONDITION
    ).eqNullSafe(F.col("previous_condition"))
    change_type = (
        F.when(F.col("existed").isNull(), "new")
        .when(is_unchanged, "kept")
        .otherwise("moved")
    )
    changes = null_safe_join(report, baseline, join_keys, "left").withColumn(
        "change", change_type
    )
    if with_removed:
        removed = null_safe_join(baseline, report, join_keys, "left_anti").withColumn(
            "change", F.lit("removed")
        )
        changes = changes.unionByName(removed, allowMissingColumns=True)
    return changes.drop("existed")


def rank_days(daily: DataFrame) -> DataFrame:
    """Rank each place's days best first as ``rank_best`` and worst first as ``rank_worst``.

    A null mean sorts lowest and NaN highest. Both rankings break ties by date, then by condition, in
    ascending order.
    """
    sort_keys = {"rank_best": _best_first_key(), "rank_worst": _worst_first_key()}
    return rank_within(
        daily,
        c.PLACE,
        {name: [key, c.DAY, c.CONDITION] for name, key in sort_keys.items()},
    )


def filter_extreme_days(ranked: DataFrame) -> DataFrame:
    """Keep the days that come first in either ranking."""
    return ranked.filter(F.least("rank_best", "rank_worst") == 1)


def label_extremes(extremes: DataFrame) -> DataFrame:
    """Label each extreme day as its place's best or worst."""
    return extremes.select("*", _day_type(F.col("rank_best") == 1))


def sort_days(daily: DataFrame) -> DataFrame:
    """Sort the daily means of all places from best to worst."""
    return daily.orderBy(_best_first_key(), *CONDITION_DAY_KEYS)


def daily_ranking(daily: DataFrame) -> DataFrame:
    """Sort as in ``sort_days`` and add each row's position as ``overall_rank``."""
    return rank_overall(
        daily, "overall_rank", [_best_first_key(), *CONDITION_DAY_KEYS]
    ).orderBy("overall_rank")


def condition_stats(daily: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum of the daily means per condition and country, weighting days equally."""
    aggregations = {c.CLIMATE_MEAN: F.avg, c.CLIMATE_MIN: F.min, c.CLIMATE_MAX: F.max}
    return (
        daily.groupBy(c.CONDITION, c.COUNTRY)
        .agg(
            *(
                agg_func(c.DAILY_MEAN).alias(name)
                for name, agg_func in aggregations.items()
            )
        )
        .withColumn(c.CLIMATE_COUNTRY, F.col(c.COUNTRY))
    )


def climate_report(daily: DataFrame) -> DataFrame:
    """Select the published columns of ``condition_stats``."""
    return condition_stats(daily).select(*CLIMATE_COLUMNS)


def build_comparison(totals: DataFrame) -> DataFrame:
    """Compute observed and predicted means and their difference from ``comparison_totals`` per place and day."""
    observed, predicted = (
        F.try_divide(f"{side}_sum", f"{side}_count") for side in COMPARISON_SIDES
    )
    return totals.select(
        *c.PLACE_DAY,
        observed.alias(c.OBSERVED_POTENTIAL),
        predicted.alias(c.PREDICTED_POTENTIAL),
        (observed - predicted).alias(c.DIFFERENCE),
    )


def pivot_sources(
    by_source: DataFrame, sources: Sequence[str] | None = None
) -> DataFrame:
    """Pivot to one row per place and day and one column per source. Null sources go in the ``null`` column.

    If ``sources`` is omitted, Spark runs an extra job to find them and fails above ``spark.sql.pivotMaxValues``.
    """
    pivot_values = None if sources is None else list(sources)
    return (
        by_source.groupBy(*c.PLACE_DAY)
        .pivot(c.SOURCE, pivot_values)
        .agg(F.max(c.DAILY_MEAN))
    )


def with_difference(
    pivoted: DataFrame, observed: str = c.OBSERVED, predicted: str = c.PREDICTED
) -> DataFrame:
    """Add a difference column, ``observed`` minus ``predicted``, if both columns exist."""
    col_names = pivoted.columns
    if observed not in col_names or predicted not in col_names:
        return pivoted
    # Pivoted column names may contain dots or differ only in case, so select them by position.
    positional = pivoted.toDF(
        *(f"column_{position}" for position in range(len(col_names)))
    )
    difference = (
        positional[col_names.index(observed)] - positional[col_names.index(predicted)]
    )
    return positional.select("*", difference).toDF(*col_names, c.DIFFERENCE)


def rename_source_columns(
    pivoted: DataFrame, observed: str = c.OBSERVED, predicted: str = c.PREDICTED
) -> DataFrame:
    """Rename the two source columns to their report names, if both exist."""
    rename_map = {observed: c.OBSERVED_POTENTIAL, predicted: c.PREDICTED_POTENTIAL}
    if not rename_map.keys() <= set(pivoted.columns):
        return pivoted
    return pivoted.toDF(*(rename_map.get(name, name) for name in pivoted.columns))


def compare_all_sources(
    by_source: DataFrame,
    observed: str = c.OBSERVED,
    predicted: str = c.PREDICTED,
    sources: Sequence[str | None] | None = None,
) -> DataFrame:
    """Pivot every listed or discovered source, adding a difference if both compared sources have a column."""
    return rename_source_columns(
        with_difference(pivot_sources(by_source, sources), observed, predicted),
        observed,
        predicted,
    )


def _worst_first_key() -> Column:
    """Return a sort key that orders nulls first, then the means ascending, then NaN."""
    return nine_decimals(F.col(c.DAILY_MEAN))


def _best_first_key() -> Column:
    """Return a sort key that reverses ``_worst_first_key``, for use in structs, which only sort ascending."""
    mean = _worst_first_key()
    return F.when(mean.isNull(), float("nan")).when(~F.isnan(mean), -mean)


def _day_type(is_best: Column) -> Column:
    return F.when(is_best, c.BEST_DAY).otherwise(c.WORST_DAY).alias(c.DAY_TYPE)
