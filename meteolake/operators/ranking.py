"""Deduplication and ranking for groups of any size."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.operators.joins import null_safe_join
from meteolake.sources.scratch import materialize

# The maximum group size to sort in a single task.
WINDOW_ROWS = 200_000

Order = Sequence[Column | str]


def get_latest_records(
    df: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row that sorts highest on the ``by`` columns.

    Spark also applies the one-row limit before the shuffle, so each task shuffles only its own top row
    for a hot key.
    """
    # Leading with the hash means the sort rarely has to compare the keys themselves.
    latest_first = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(
        *map(F.desc, by)
    )
    return (
        df.withColumn("_age", F.row_number().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def most_frequent(value: Column, count: Column) -> Column:
    """Aggregate pre-counted values to their mode, ignoring nulls and breaking ties by the smallest value."""
    return F.min(F.when(value.isNotNull(), F.struct(-count, value.alias("value"))))[
        "value"
    ]


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    ranks: Mapping[str, Order],
    window_rows: int = WINDOW_ROWS,
) -> DataFrame:
    """Add 1-based row numbers within each group. ``ranks`` maps each output column to a total ordering.

    If no group exceeds ``window_rows`` rows, all ranks share one shuffle. Otherwise a distributed sort
    is used so that no task has to hold an entire group.
    """
    df = materialize(df, "unranked")
    if df.groupBy(*group_cols).count().filter(F.col("count") > window_rows).isEmpty():
        group_window = Window.partitionBy(*group_cols)
        return df.withColumns(
            {
                name: F.row_number().over(group_window.orderBy(*order))
                for name, order in ranks.items()
            }
        )
    for name, order in ranks.items():
        partitioned = _range_partition(df, [*group_cols, *order])
        partition_stats = partitioned.groupBy(*group_cols, "_slice").agg(
            F.count("*").alias("_rows"), F.max("_id").alias("_last")
        )
        running_count = F.sum("_rows").over(
            Window.partitionBy(*group_cols).orderBy("_slice")
        )
        offsets = partition_stats.select(
            *group_cols, "_slice", (running_count - F.col("_last")).alias("_shift")
        )
        row_number = (F.col("_id") + F.col("_shift")).cast("int")
        df = null_safe_join(partitioned, offsets, [*group_cols, "_slice"]).select(
            *df.columns, row_number.alias(name)
        )
    return df


def rank_overall(df: DataFrame, rank_col: str, order: Order) -> DataFrame:
    """Prepend a global 1-based row number for a total ordering, avoiding a single-partition sort."""
    partitioned = _range_partition(df, order)
    # Only one row per partition is collected to the driver.
    partition_stats = sorted(
        partitioned.groupBy("_slice").agg(F.count("*"), F.max("_id")).collect()
    )
    offsets = np.zeros(
        partition_stats[-1][0] + 1 if partition_stats else 1, dtype=np.int64
    )
    for (partition_id, _, last_id), running_count in zip(
        partition_stats, accumulate(row[1] for row in partition_stats)
    ):
        offsets[partition_id] = running_count - last_id
    return partitioned.select(
        (F.col("_id") + F.lit(offsets)[F.col("_slice")]).alias(rank_col), *df.columns
    )


def _range_partition(df: DataFrame, order: Order) -> DataFrame:
    """Sort into range partitions, adding the partition ID ``_slice`` and an ``_id`` consecutive within each.

    The result is materialized because the range boundaries are sampled and could change on recomputation.
    """
    id_cols = {"_slice": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    return materialize(df.orderBy(*order).withColumns(id_cols), "sorted")
