"""Exact and approximate percentiles of observed potential."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake.functions.measures import nine_decimals
from meteolake.operators.observations import observations
from meteolake.operators.quantiles import GROUP_SIZE, order_statistics


def place_percentiles(
    readings: DataFrame, percents: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles of potential and the share of positive values per place."""
    group_size = F.col(GROUP_SIZE)
    ranks, percentiles = {}, []
    for percent in percents:
        position = (group_size - 1) * percent / 100
        lower = f"below_{percent}"
        upper = f"above_{percent}"
        ranks |= {lower: F.floor(position) + 1, upper: F.ceil(position) + 1}
        percentiles.append(
            (F.col(lower) + position % 1 * (F.col(upper) - F.col(lower))).alias(
                f"p{percent}"
            )
        )

    predicates = {"positive": nine_decimals(F.col(c.POTENTIAL)) > 0}
    # Plausible potentials span 160 degrees, so each place has at most about 640 buckets.
    place_stats = order_statistics(
        observations(readings),
        c.PLACE,
        c.POTENTIAL,
        ranks,
        bucket_width=0.25,
        counts=predicates,
    )
    return place_stats.select(
        *c.PLACE,
        group_size.alias("observations"),
        *percentiles,
        (F.col("positive") / group_size).alias("positive_share"),
    )


def approximate_quantiles(
    readings: DataFrame,
    percents: Sequence[int] = (1, 10, 50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of potential per country and condition, with relative rank error up to ``rank_error``.

    A single pass builds bounded-size quantile sketches, and only those sketches are shuffled.
    """
    estimates = F.percentile_approx(
        c.POTENTIAL, [percent / 100 for percent in percents], round(1 / rank_error)
    )
    group_stats = (
        observations(readings)
        .groupBy(c.COUNTRY, c.CONDITION)
        .agg(
            F.count("*").alias("observations"),
            F.map_from_arrays(F.lit(list(percents)), estimates).alias("values"),
        )
    )
    exploded = group_stats.select(
        "*", F.explode("values").alias("percentile", "potential")
    )
    return exploded.select(
        c.COUNTRY, c.CONDITION, "percentile", "observations", "potential"
    )
