"""Joins that handle null and heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.session import broadcast_threshold, shuffle_partitions
from meteolake.sources.scratch import materialize_with_size

SALT_COLUMN = "_salt"

# Split each hot key into salt buckets of at most a quarter of an average task's rows.
_SALT_BUCKETS_PER_TASK = 4


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality on the join keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salt_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], counted: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides as an extra join key that spreads the hot keys of ``left`` across tasks.

    Only rows of ``right`` with a hot key are replicated. Hot keys are identified by their share of the rows,
    so there are always fewer of them than salt buckets and they are safe to broadcast. If ``right`` has one
    row per key, ``counted`` can name its column of precomputed ``left`` row counts to avoid recounting.

    The salt is derived from the row's values, so these must be deterministic across task retries. Sums of
    doubles may not be: materialize ``left`` first if it contains any.
    """
    num_buckets = _SALT_BUCKETS_PER_TASK * shuffle_partitions(left.sparkSession)
    key_counts = (
        right.select(*keys, counted) if counted else left.groupBy(*keys).count()
    ).toDF(*keys, "_rows")
    share = F.try_divide(F.col("_rows"), key_counts.agg(F.sum("_rows")).scalar())
    hot_keys = F.broadcast(
        key_counts.select(*keys, F.ceil(share * num_buckets).alias("_salts")).filter(
            "_salts > 1"
        )
    )

    num_salts = F.coalesce("_salts", F.lit(1))
    # The partition ID helps spread duplicate rows and, unlike a random number, is stable across retries.
    left_salt = F.pmod(F.xxhash64(F.spark_partition_id(), *left.columns), num_salts)
    right_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        null_safe_join(left, hot_keys, keys, "left").select(
            *left.columns, left_salt.alias(SALT_COLUMN)
        ),
        null_safe_join(right, hot_keys, keys, "left").select(
            *right.columns, right_salts.alias(SALT_COLUMN)
        ),
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    counted: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a smaller lookup ``table`` of unknown size, using null-safe equality.

    The table is materialized to measure its size. If it fits the session's broadcast threshold, it is
    broadcast to avoid shuffling ``rows``. Otherwise the join is salted; see ``salt_hot_keys``.
    """
    lookup_df, size = materialize_with_size(table, "lookup")
    if size <= broadcast_threshold(rows.sparkSession):
        return null_safe_join(rows, F.broadcast(lookup_df), keys, how)
    return null_safe_join(
        *salt_hot_keys(rows, lookup_df, keys, counted), [*keys, SALT_COLUMN], how
    ).drop(SALT_COLUMN)
