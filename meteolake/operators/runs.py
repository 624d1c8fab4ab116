"""Skew-tolerant detection of runs of equal values in time series (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.times import DAY_SECONDS, period_number


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    min_length: int = 1,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value_cols``, in time order, into one row per run.

    Timestamps must be unique per key. The result contains the keys, the values, ``run_start``,
    ``run_end``, ``run_length`` and ``next_start``, the timestamp of the key's next row, if any.

    Runs are computed per day so that no task sorts a key's full history. Only each day's first and last
    runs can cross a day boundary, so only those are then merged per key.
    """
    value_struct = F.struct(*value_cols)
    is_first_of_day = F.col("_piece") == 1
    is_boundary_run = is_first_of_day | F.col("next_start").isNull()
    meets_min_length = F.col("run_length") >= min_length
    # A key's boundary runs share one partition (null _lane). Interior runs are complete and stay partitioned by day.
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("run_start")
    return (
        _collapse_daily_runs(df, keys, time_col, value_cols, keep_lone=min_length <= 1)
        .filter(is_boundary_run | meets_min_length)
        .withColumn("_lane", F.when(~is_boundary_run, F.col("_day")))
        .withColumn(
            "_opens",
            ~(
                is_first_of_day
                & value_struct.eqNullSafe(F.lag(value_struct).over(merge_window))
            ),
        )
        .withColumn(
            "_next", F.coalesce("next_start", F.lead("run_start").over(merge_window))
        )
        .withColumn("_run", F.count_if("_opens").over(merge_window))
        .groupBy(*keys, "_lane", "_run", *value_cols)
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("run_length").alias("run_length"),
            F.max_by("_next", "run_start").alias("next_start"),
        )
        .filter(meets_min_length)
        .drop("_lane", "_run")
    )


def _collapse_daily_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    keep_lone: bool,
) -> DataFrame:
    """Collapse the runs within each UTC day, numbering them from 1 in ``_piece``.

    A run is defined by its first and last rows, so the rows between are filtered out early. Unless
    ``keep_lone`` is set, single-row runs in the middle of a day are also dropped.
    """
    value_struct = F.struct(*value_cols)
    day_window = Window.partitionBy(*keys, "_day").orderBy(time_col)
    window_cols = {
        "_number": F.row_number().over(day_window).cast("long"),
        "_opens": ~value_struct.eqNullSafe(F.lag(value_struct).over(day_window)),
        "_closes": ~value_struct.eqNullSafe(F.lead(value_struct).over(day_window)),
        "_next": F.lead(time_col).over(day_window),
    }
    row_number, is_start, is_end, next_time = map(F.col, window_cols)
    is_endpoint = (
        is_start | is_end
        if keep_lone
        else (is_start != is_end) | (row_number == 1) | next_time.isNull()
    )
    return (
        df.withColumn("_day", period_number(F.col(time_col), DAY_SECONDS))
        .withColumns(window_cols)
        .filter(is_endpoint)
        .withColumn("_piece", F.count_if(is_start).over(day_window))
        .groupBy(*keys, "_day", "_piece", *value_cols)
        .agg(
            F.min(time_col).alias("run_start"),
            F.max(time_col).alias("run_end"),
            (F.max(row_number) - F.min(row_number) + 1).alias("run_length"),
            F.max_by(next_time, time_col).alias("next_start"),
        )
    )
