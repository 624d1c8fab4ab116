"""Summaries and rankings of observed potential."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake.functions.measures import nine_decimals
from meteolake.functions.times import HOUR_SECONDS, period_number
from meteolake.operators.observations import MEAN_POTENTIAL, daily_means, observations
from meteolake.operators.ranking import most_frequent, rank_within


def daily_summary(readings: DataFrame) -> DataFrame:
    """Summarize temperature, humidity, potential, its peak time and the most frequent condition per place and day."""
    event_time = F.col(c.MEASURED_AT)
    peak_sort_key = F.struct(
        -nine_decimals(F.col(c.POTENTIAL)), event_time.isNull(), event_time
    )
    mean_columns = {
        "mean_temperature": c.TEMPERATURE,
        "mean_humidity": c.HUMIDITY,
        MEAN_POTENTIAL: c.POTENTIAL,
    }
    by_condition = (
        observations(readings)
        .groupBy(*c.PLACE_DAY, c.CONDITION)
        .agg(
            F.count("*").alias("rows"),
            F.min(c.TEMPERATURE).alias("coldest"),
            F.max(c.TEMPERATURE).alias("warmest"),
            F.min(peak_sort_key).alias("peak"),
            *(F.sum(column).alias(column) for column in mean_columns.values()),
        )
    )
    return by_condition.groupBy(*c.PLACE_DAY).agg(
        F.sum("rows").alias("observations"),
        F.min("coldest").alias("min_temperature"),
        F.max("warmest").alias("max_temperature"),
        *(
            (F.sum(column) / F.sum("rows")).alias(name)
            for name, column in mean_columns.items()
        ),
        F.min("peak")[c.MEASURED_AT].alias("peak_time"),
        most_frequent(F.col(c.CONDITION), F.col("rows")).alias("main_condition"),
    )


def monthly_rollup(readings: DataFrame) -> DataFrame:
    """Roll up monthly potential by city, region, country and world. ``level`` distinguishes null regions from subtotals.

    Observations are pre-aggregated by city, so only those aggregates are expanded into the four grouping sets.
    """
    hierarchy = [c.COUNTRY, c.REGION, c.CITY]
    by_city = (
        observations(readings)
        .groupBy(F.trunc(c.DAY, "month").alias("month"), *hierarchy)
        .agg(
            F.count("*").alias("rows"),
            F.sum(c.POTENTIAL).alias("total"),
            F.min(c.POTENTIAL).alias("lowest"),
            F.max(c.POTENTIAL).alias("highest"),
        )
        .withColumn("place", F.struct(*c.PLACE))
    )
    level = (
        F.when(F.grouping(c.COUNTRY) == 1, "world")
        .when(F.grouping(c.REGION) == 1, "country")
        .when(F.grouping(c.CITY) == 1, "region")
        .otherwise("city")
    )
    grouping_sets = [
        ["month", *hierarchy[:depth]] for depth in range(len(hierarchy) + 1)
    ]
    rollup = by_city.groupingSets(grouping_sets, "month", *hierarchy).agg(
        level.alias("level"),
        F.sum("rows").alias("observations"),
        F.count_distinct("place").alias("places"),
        (F.sum("total") / F.sum("rows")).alias(MEAN_POTENTIAL),
        F.min("lowest").alias("min_potential"),
        F.max("highest").alias("max_potential"),
    )
    return rollup.select("level", *rollup.drop("level").columns)


def top_places(readings: DataFrame, top_n: int = 3, min_days: int = 10) -> DataFrame:
    """Return the ``top_n`` places per country and month, with their position in the previous month's full ranking.

    A place needs ``min_days`` observed days in a month to be ranked, and days are weighted equally.
    """
    monthly_means = (
        daily_means(readings)
        .groupBy(*c.PLACE, F.trunc(c.DAY, "month").alias("month"))
        .agg(
            F.count("*").alias("observed_days"),
            F.avg(MEAN_POTENTIAL).alias(MEAN_POTENTIAL),
        )
        .filter(F.col("observed_days") >= min_days)
    )
    ranked = rank_within(
        monthly_means,
        [c.COUNTRY, "month"],
        {"place_rank": [-nine_decimals(F.col(MEAN_POTENTIAL)), c.CITY]},
    )
    month_window = Window.partitionBy(*c.PLACE).orderBy("month")
    is_consecutive_month = F.lag("month").over(month_window) == F.add_months(
        "month", -1
    )
    return (
        ranked.withColumn(
            "previous_rank",
            F.when(is_consecutive_month, F.lag("place_rank").over(month_window)),
        )
        .filter(F.col("place_rank") <= top_n)
        .select(
            c.COUNTRY,
            "month",
            "place_rank",
            c.CITY,
            "observed_days",
            MEAN_POTENTIAL,
            "previous_rank",
        )
    )


def hourly_profile(readings: DataFrame) -> DataFrame:
    """Rank each place's UTC hours by mean potential. Days are weighted equally regardless of polling frequency."""
    profile = (
        observations(readings, c.MEASURED_AT)
        .groupBy(
            *c.PLACE, period_number(F.col(c.MEASURED_AT), HOUR_SECONDS).alias("hour")
        )
        .agg(F.avg(c.POTENTIAL).alias(MEAN_POTENTIAL))
        .groupBy(*c.PLACE, F.pmod("hour", F.lit(24)).cast("int").alias("utc_hour"))
        .agg(
            F.count("*").alias("observed_days"),
            F.avg(MEAN_POTENTIAL).alias(MEAN_POTENTIAL),
        )
    )
    rank_window = Window.partitionBy(*c.PLACE).orderBy(
        -nine_decimals(F.col(MEAN_POTENTIAL)), "utc_hour"
    )
    return profile.withColumn("hour_rank", F.row_number().over(rank_window))
