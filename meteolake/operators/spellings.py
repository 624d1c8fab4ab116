"""Normalization of spelling variants that differ only in case, surrounding spaces or accent encoding.

Partitions and reports compare strings exactly, so each variant would count as a separate city or condition.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake.operators.joins import lookup
from meteolake.operators.ranking import most_frequent
from meteolake.sources.scratch import materialize


def place_spellings(readings: DataFrame) -> DataFrame:
    """Map each spelling of a city to its canonical spelling within the country."""
    return spellings(readings, c.CITY, within=[c.COUNTRY])


def condition_spellings(readings: DataFrame) -> DataFrame:
    """Map each spelling of a weather condition to its canonical spelling."""
    return spellings(readings, c.CONDITION)


def spellings(df: DataFrame, text_col: str, within: Sequence[str] = ()) -> DataFrame:
    """Map each non-blank value of ``text_col`` to its canonical (most frequent) variant, ``usual_<text_col>``.

    Values are only variants of each other if their ``within`` columns match. ``spellings`` holds the variant count.
    """
    value_counts = (
        df.where(F.trim(text_col) != "")
        .groupBy(text_col, *within)
        .agg(F.count("*").alias("row_count"))
    )
    variants = materialize(
        value_counts.withColumn("_folded", _normalize_text(F.trim(text_col))),
        "spellings",
    )
    match_keys = ["_folded", *within]
    canonical = variants.groupBy(*match_keys).agg(
        most_frequent(F.col(text_col), F.col("row_count")).alias(f"usual_{text_col}"),
        F.count("*").alias("spellings"),
    )
    return lookup(variants, canonical, match_keys).drop("_folded")


def normalize_spellings(df: DataFrame, text_col: str, mapping: DataFrame) -> DataFrame:
    """Replace the values of ``text_col`` with their canonical spellings, using a ``mapping`` from ``spellings``."""
    canonical_col = f"usual_{text_col}"
    corrections = mapping.where(F.col(text_col) != F.col(canonical_col)).drop(
        "row_count", "spellings"
    )
    corrected = lookup(df, corrections, corrections.drop(canonical_col).columns)
    return corrected.withColumn(text_col, F.coalesce(canonical_col, text_col)).drop(
        canonical_col
    )


def _normalize_text(text: Column) -> Column:
    """NFC-normalize and lowercase text. Uses a pandas UDF because Spark has no Unicode normalization."""

    @F.pandas_udf("string")
    def normalize_udf(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC").str.lower()

    return normalize_udf(text)
