"""Exact order statistics for groups of any size."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.operators.joins import null_safe_join

# The column holding each group's non-null value count, for use in rank expressions.
GROUP_SIZE = "group_size"


def order_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Column],
    bucket_width: float,
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each group's non-null values at the given 1-based ``ranks`` in ascending order.

    Ranks are expressions over ``GROUP_SIZE``, which is also returned. ``counts`` maps additional output
    columns to predicates on the value; each holds the number of matching rows.

    No group is fully sorted or held in memory. A histogram with buckets of ``bucket_width`` locates each
    rank, and only the distinct values in those buckets are sorted. The width does not affect the result.
    """
    counts = {GROUP_SIZE: F.col(value_col).isNotNull(), **(counts or {})}
    count_exprs = {
        name: F.when(condition, F.col("_rows")).otherwise(0)
        for name, condition in counts.items()
    }
    histogram = (
        df.groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_bucket", F.floor(F.col(value_col) / bucket_width))
    )

    def contains_rank(rank: Column, offset: Column, size: Column) -> Column:
        return (rank > offset) & (rank <= offset + size)

    group_window = Window.partitionBy(*group_cols)
    buckets = (
        histogram.groupBy(*group_cols, "_bucket")
        .agg(*(F.sum(expr).alias(name) for name, expr in count_exprs.items()))
        .select(
            *group_cols,
            "_bucket",
            F.col(GROUP_SIZE).alias("_size"),
            (
                F.sum(GROUP_SIZE).over(group_window.orderBy("_bucket"))
                - F.col(GROUP_SIZE)
            ).alias("_before"),
            *(F.sum(name).over(group_window).alias(name) for name in counts),
        )
    )
    has_rank = reduce(
        operator.or_,
        (
            contains_rank(rank, F.col("_before"), F.col("_size"))
            for rank in ranks.values()
        ),
    )
    target_buckets = buckets.filter(has_rank | (F.col(GROUP_SIZE) == 0))

    bucket_window = Window.partitionBy(*group_cols, "_bucket").orderBy(value_col)
    value_offsets = null_safe_join(
        histogram, target_buckets, [*group_cols, "_bucket"]
    ).withColumn(
        "_before",
        F.col("_before") + F.sum("_rows").over(bucket_window) - F.col("_rows"),
    )
    return value_offsets.groupBy(*group_cols, *counts).agg(
        *(
            F.max(
                F.when(
                    contains_rank(rank, F.col("_before"), F.col("_rows")),
                    F.col(value_col),
                )
            ).alias(name)
            for name, rank in ranks.items()
        )
    )
