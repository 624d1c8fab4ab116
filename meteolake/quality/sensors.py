"""Anomaly detection for faulty sensors whose readings look plausible in isolation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake.functions.geo import is_valid_position
from meteolake.functions.measures import is_finite, nine_decimals
from meteolake.functions.times import HOUR_SECONDS, period_number
from meteolake.operators.joins import lookup
from meteolake.operators.observations import (
    MEAN_POTENTIAL,
    all_not_null,
    is_observation,
    daily_means_with_position,
    observations,
)
from meteolake.operators.places import MATCH_RADIUS_KM
from meteolake.operators.proximity import GROUP, Neighbourhoods
from meteolake.operators.ranking import get_latest_records, rank_within
from meteolake.operators.runs import collapse_runs
from meteolake.sources.scratch import materialize

# Bits of the median's rank resolved by each radix selection pass.
_BITS_PER_PASS = 6


def find_stuck_runs(
    readings: DataFrame, min_readings: int = 4, min_hours: int = 3
) -> DataFrame:
    """Find runs of consecutive observations with identical temperature and humidity, per place.

    Rows are deduplicated by place and timestamp, keeping the latest load. Time gaps do not end a run.
    """
    value_cols = [c.TEMPERATURE, c.HUMIDITY]
    dedup_keys = [*c.PLACE, c.MEASURED_AT]
    is_valid = all_not_null(*dedup_keys, c.HUMIDITY) & is_finite(F.col(c.TEMPERATURE))
    valid_readings = readings.filter(is_observation() & is_valid).select(
        *dedup_keys, c.LOADED_AT, *value_cols
    )
    deduplicated = get_latest_records(
        valid_readings, dedup_keys, by=[c.LOADED_AT, *value_cols]
    )
    return (
        collapse_runs(deduplicated, c.PLACE, c.MEASURED_AT, value_cols, min_readings)
        .filter(
            F.col("run_end")
            >= F.col("run_start") + F.make_dt_interval(hours=F.lit(min_hours))
        )
        .select(*c.PLACE, "run_start", "run_end", "run_length", *value_cols)
    )


def temperature_jumps(
    readings: DataFrame, threshold: float = 10.0, max_hours: int = 3
) -> DataFrame:
    """Find changes above ``threshold`` degrees between a station's successive hourly means, at most ``max_hours`` apart.

    Weather rarely changes that fast, so a jump followed by a later drop marks a period when the sensor read too high.
    """
    station_keys = [*c.PLACE, *c.POSITION]
    station_window = Window.partitionBy(*station_keys).orderBy("hour")
    changes = _hourly_station_means(readings).select(
        *station_keys,
        F.timestamp_seconds(F.col("hour") * HOUR_SECONDS).alias("hour_start"),
        (F.col("hour") - F.lag("hour").over(station_window)).alias("hours_since_last"),
        "mean_temperature",
        (
            F.col("mean_temperature") - F.lag("mean_temperature").over(station_window)
        ).alias("jump"),
    )
    return changes.filter(
        (F.col("hours_since_last") <= max_hours)
        & (nine_decimals(F.abs("jump")) > threshold)
    )


def station_offsets(readings: DataFrame) -> DataFrame:
    """Compute each station's temperature bias against the mean of its place's other stations, over shared hours.

    That mean is derived by subtracting the station's value from the hourly total, which avoids a pairwise self-join.
    """
    join_keys = [*c.PLACE, "hour"]
    station_mean = F.col("mean_temperature")
    hourly_means = materialize(_hourly_station_means(readings), "station-hours")
    place_totals = hourly_means.groupBy(*join_keys).agg(
        F.count("*").alias("stations"), F.sum(station_mean).alias("total")
    )
    offset = station_mean - (F.col("total") - station_mean) / (F.col("stations") - 1)
    return (
        lookup(
            hourly_means,
            place_totals.filter("stations > 1"),
            join_keys,
            "inner",
            counted="stations",
        )
        .groupBy(*c.PLACE, *c.POSITION)
        .agg(
            F.count("*").alias("shared_hours"),
            F.avg(offset).alias("mean_offset"),
            F.avg(F.abs(offset)).alias("mean_abs_offset"),
        )
    )


def neighbour_check(
    readings: DataFrame,
    radius_km: float = MATCH_RADIUS_KM,
    tolerance: float = 8.0,
    min_neighbours: int = 2,
) -> DataFrame:
    """Compare each place's daily potential with the same-day median of the other places within ``radius_km``.

    A day is ``suspect`` if it deviates by more than ``tolerance`` and has at least ``min_neighbours`` neighbours.

    Distances are computed once for all days. Only the three middle values of each position's neighbourhood are
    selected, counting the places at that position too. Each place's leave-one-out median is derived from them.
    """
    daily_means = materialize(daily_means_with_position(readings), "daily")
    middle_values = _neighbourhood_middle_values(
        daily_means.filter(F.col(c.LATITUDE).isNotNull()).select(
            *c.POSITION, c.DAY, MEAN_POTENTIAL
        ),
        radius_km,
    )
    place_mean = F.col(MEAN_POTENTIAL)
    middle = F.col("middle")
    neighbour_count = F.coalesce("neighbours", F.lit(0))
    # Excluding the place's own value shifts all subsequent values down by one index.
    lower, upper = (
        F.when(middle[i] < place_mean, middle[i]).otherwise(middle[i + 1])
        for i in range(2)
    )
    median = F.when(neighbour_count % 2 == 1, lower).when(
        neighbour_count > 0, (lower + upper) / 2
    )
    return lookup(daily_means, middle_values, [*c.POSITION, c.DAY]).select(
        *c.PLACE_DAY,
        MEAN_POTENTIAL,
        neighbour_count.alias("neighbours"),
        median.alias("neighbour_median"),
        (
            (neighbour_count >= min_neighbours)
            & (nine_decimals(F.abs(place_mean - median)) > tolerance)
        ).alias("suspect"),
    )


def _neighbourhood_middle_values(daily_means: DataFrame, radius_km: float) -> DataFrame:
    """Return the ``middle`` three means within ``radius_km`` and the number of means minus one, per position and day.

    Uses radix selection to avoid sorting each neighbourhood. Means are ranked per day and counted by
    neighbourhood group and rank bucket. Each pass keeps and subdivides the buckets that contain a middle value.
    """
    neighbourhoods = Neighbourhoods(daily_means, daily_means, c.POSITION, radius_km)
    centre_keys = [*c.POSITION, c.DAY]
    ranked = materialize(
        rank_within(daily_means, [c.DAY], {"rank": [MEAN_POTENTIAL, *c.POSITION]}),
        "ranked",
    )
    grouped = neighbourhoods.grouped(ranked)
    rank = F.col("rank").cast("long")
    rank_bits = (ranked.agg(F.max(rank)).first()[0] or 1).bit_length()

    initial_state = {
        "range": F.lit(0),
        "below": F.lit(0),
        "size": F.lit(None).cast("long"),
    }
    candidates = daily_means.select(*centre_keys).distinct().withColumns(initial_state)
    value_count = F.col("means")
    midpoint = F.floor(F.col("size") / 2)
    bucket_window = Window.partitionBy(*centre_keys, "range")
    for shift in reversed(range(0, rank_bits, _BITS_PER_PASS)):
        bucket = F.shiftright(rank, shift + _BITS_PER_PASS).alias("range")
        sub_bucket = F.shiftright(rank, shift).alias("part")
        bucket_counts = grouped.groupBy(GROUP, c.DAY, bucket, sub_bucket).agg(
            F.count("*").alias("means"), F.max(MEAN_POTENTIAL).alias(MEAN_POTENTIAL)
        )
        candidates = materialize(
            neighbourhoods.reaching(candidates.select(*centre_keys, *initial_state))
            .transform(lookup, bucket_counts, [GROUP, c.DAY, "range"], "inner")
            .groupBy(*centre_keys, *initial_state, "part")
            .agg(
                F.sum(value_count).alias("means"),
                F.max(MEAN_POTENTIAL).alias(MEAN_POTENTIAL),
            )
            .withColumn(
                "size", F.coalesce("size", F.sum(value_count).over(bucket_window))
            )
            .withColumn(
                "below",
                F.col("below")
                + F.sum(value_count).over(bucket_window.orderBy("part"))
                - value_count,
            )
            .filter(
                (F.col("below") < midpoint + 2)
                & (F.col("below") + value_count >= midpoint)
            )
            .withColumn("range", F.col("part")),
            "middles",
        )
    middle = F.array(
        *(
            F.max(
                F.when(F.col("below") + 1 == midpoint + offset, F.col(MEAN_POTENTIAL))
            )
            for offset in range(3)
        )
    )
    return candidates.groupBy(
        *centre_keys, (F.col("size") - 1).alias("neighbours")
    ).agg(middle.alias("middle"))


def _hourly_station_means(readings: DataFrame) -> DataFrame:
    """Average observed temperatures per station and UTC hour. A station is keyed by place and valid position."""
    return (
        observations(readings, c.MEASURED_AT)
        .filter(is_valid_position(*map(F.col, c.POSITION)))
        .groupBy(
            *c.PLACE,
            *c.POSITION,
            period_number(F.col(c.MEASURED_AT), HOUR_SECONDS).alias("hour"),
        )
        .agg(F.avg(c.TEMPERATURE).alias("mean_temperature"))
    )
