"""Reconciliation of the silver table against its source documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake.operators.normalize import CURRENT_FIELDS, current_readings

MATCHES = "matches"


class StaleSilverError(RuntimeError):
    """Raised when the silver table does not match its source documents."""


def audit_silver(documents: DataFrame, silver: DataFrame) -> DataFrame:
    """Check that silver contains exactly the rows derived from the current-feed documents, per city and day.

    ``status`` is ``matches``, ``missing`` (no silver rows), ``orphaned`` (no source rows) or ``differs``.
    The two sides are compared by row count and checksum to avoid a row-level join.
    """
    # xxhash64 skips nulls, so include null flags to capture which columns are null.
    row_hash = F.xxhash64(*CURRENT_FIELDS, *map(F.isnull, CURRENT_FIELDS)).cast(
        "decimal(19, 0)"
    )
    expected, stored = (
        df.select(
            *c.CITY_DAY, F.lit(df is silver).alias("is_stored"), row_hash.alias("hash")
        )
        for df in (current_readings(documents), silver)
    )
    is_stored = F.col("is_stored")
    status = (
        F.when(F.col("stored_rows") == 0, "missing")
        .when(F.col("expected_rows") == 0, "orphaned")
        .when(
            (F.col("stored_rows") == F.col("expected_rows")) & (F.col("balance") == 0),
            MATCHES,
        )
        .otherwise("differs")
    )
    return (
        expected.unionByName(stored)
        .groupBy(*c.CITY_DAY)
        .agg(
            F.count_if(~is_stored).alias("expected_rows"),
            F.count_if(is_stored).alias("stored_rows"),
            F.sum(F.when(is_stored, F.col("hash")).otherwise(-F.col("hash"))).alias(
                "balance"
            ),
        )
        .withColumn("status", status)
        .drop("balance")
    )


def require_silver_matches(documents: DataFrame, silver: DataFrame) -> None:
    """Raise ``StaleSilverError`` with city-day counts per status if silver does not match its source documents."""
    mismatches = (
        audit_silver(documents, silver)
        .filter(F.col("status") != MATCHES)
        .groupBy("status")
        .count()
        .collect()
    )
    if mismatches:
        summary = ", ".join(f"{count} {status}" for status, count in sorted(mismatches))
        raise StaleSilverError(
            f"City-days that do not match their documents: {summary}."
        )
