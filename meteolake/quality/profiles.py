"""Data profiling for stored readings: column statistics, distinct counts and skew by city."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    TimestampType,
)

from meteolake import columns as c
from meteolake.functions.measures import is_finite
from meteolake.functions.times import utc_date
from meteolake.operators.observations import all_not_null
from meteolake.sources.silver import read_silver, replace_partitions

# A HyperLogLog sketch of 2^14 registers takes at most 16 KiB and has a standard error of 0.8%.
SKETCH_BITS = 14


def profile_columns(df: DataFrame, group_col: str = c.SOURCE) -> DataFrame:
    """Compute null counts, exact distinct counts and finite min, max and mean per column, grouped by ``group_col``.

    All statistics are derived from value frequencies computed in a single scan.
    """
    value_structs = [
        _to_value_struct(field).alias(field.name)
        for field in df.schema
        if field.name != group_col
    ]
    value_counts = (
        df.select(group_col, *value_structs)
        .unpivot(group_col, None, "column_name", "cell")
        .groupBy(group_col, "column_name", "cell.text", "cell.number", "cell.tick")
        .count()
    )
    count = F.col("count")
    is_null = F.col("text").isNull() & F.col("number").isNull() & F.col("tick").isNull()
    finite_value = F.when(is_finite(F.col("number")), F.col("number"))
    return value_counts.groupBy(group_col, "column_name").agg(
        F.sum(count).alias("row_count"),
        F.sum(F.when(is_null, count).otherwise(0)).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        (
            F.sum(finite_value * count) / F.sum(F.when(finite_value.isNotNull(), count))
        ).alias("mean_value"),
    )


def build_daily_sketches(readings: DataFrame, path: str) -> DataFrame:
    """Write a row count and a HyperLogLog sketch of the readings per load date, and return all stored dates.

    A reading is keyed by place, time and source. Only partitions for the dates in ``readings`` are
    overwritten, so a daily run needs only that day's load.
    """
    reading_keys = (*c.PLACE, c.MEASURED_AT, c.SOURCE)
    daily_sketches = (
        readings.filter(all_not_null(*reading_keys))
        .select(
            utc_date(F.col(c.LOADED_AT)).alias("load_day"),
            F.xxhash64(*reading_keys).alias("reading"),
        )
        .groupBy("load_day")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("reading", SKETCH_BITS).alias("sketch"),
        )
    )
    replace_partitions(daily_sketches, path, ["load_day"])
    return read_silver(readings.sparkSession, path, daily_sketches.schema)


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate distinct readings per load date, per month and overall, using only the daily sketches."""
    agg_exprs = (
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_readings"),
    )
    periods = F.create_map(
        F.lit("day"), "load_day", F.lit("month"), F.trunc("load_day", "month")
    )
    by_period = sketches.select(
        "*", F.explode(periods).alias("scope", "period_start")
    ).groupBy("scope", "period_start")
    overall = sketches.agg(F.lit("all").alias("scope"), *agg_exprs)
    return by_period.agg(*agg_exprs).unionByName(overall, allowMissingColumns=True)


def find_skewed_cities(readings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find skewed city partitions: cities with at least ``min_share`` of the readings that have a city name.

    Only one column is read and each task shuffles one count per city, which costs no more than a
    frequent-items sketch. ``estimated_rows`` is therefore an exact count.
    """
    city_counts = (
        readings.filter(all_not_null(c.CITY))
        .groupBy(c.CITY)
        .agg(F.count("*").alias("estimated_rows"))
    )
    with_total = city_counts.withColumn(
        "total_rows", city_counts.agg(F.sum("estimated_rows")).scalar()
    )
    return with_total.filter(F.col("estimated_rows") / F.col("total_rows") >= min_share)


def _to_value_struct(field: StructField) -> Column:
    """Wrap a column of any type in a common struct, avoiding costly string casts for numbers, dates and timestamps."""
    value = F.col(field.name)
    data_type = field.dataType
    struct_fields = {"text": F.lit(None), "number": F.lit(None), "tick": F.lit(None)}
    if isinstance(data_type, (IntegerType, DoubleType)):
        struct_fields["number"] = value
    elif isinstance(data_type, LongType):
        struct_fields["number"] = struct_fields["tick"] = value
    elif isinstance(data_type, TimestampType):
        struct_fields["tick"] = F.unix_micros(value)
    elif isinstance(data_type, DateType):
        struct_fields["tick"] = F.unix_date(value)
    else:
        struct_fields["text"] = value
    sql_types = ("string", "double", "bigint")
    return F.struct(
        *(
            expr.cast(sql_type).alias(name)
            for (name, expr), sql_type in zip(struct_fields.items(), sql_types)
        )
    )
