"""Feed delivery checks: failed fetches, late and revised documents, missing days and dropped readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake.functions.geo import is_valid_position
from meteolake.functions.measures import TEMPERATURE_RANGE
from meteolake.functions.times import (
    HOUR_SECONDS,
    parse_date,
    parse_export_time,
    parse_timestamp,
    period_number,
    periods_between,
    utc_date,
)
from meteolake.operators.normalize import (
    city_name,
    current_readings,
    has_reading_key,
    history_readings,
)
from meteolake.operators.observations import all_not_null, is_observation
from meteolake.operators.quantiles import GROUP_SIZE, order_statistics
from meteolake.operators.responses import ACCEPTED, outcome
from meteolake.operators.runs import collapse_runs
from meteolake.sources.scratch import materialize


def fetch_reliability(responses: DataFrame) -> DataFrame:
    """Count the scheduled runs per place that succeeded on the first attempt, succeeded on retry or failed.

    An outage is a sequence of consecutive failed runs; runs that never executed neither extend nor end it.
    """
    accepted = F.col("accepted")
    runs = materialize(
        responses.withColumn("accepted", outcome() == ACCEPTED)
        .groupBy("place_query", "run_at")
        .agg(
            F.bool_or(accepted).alias("accepted"),
            F.bool_or(accepted & (F.col("attempt") == 1)).alias("at_once"),
        ),
        "fetch-runs",
    )
    place_stats = runs.groupBy("place_query").agg(
        F.count("*").alias("runs"),
        F.count_if("at_once").alias("first_try"),
        F.count_if(accepted & ~F.col("at_once")).alias("recovered"),
        F.count_if(~accepted).alias("failed"),
        F.max(F.when(accepted, F.col("run_at"))).alias("last_success"),
    )
    outages = (
        collapse_runs(runs, ["place_query"], "run_at", ["accepted"])
        .filter(~accepted)
        .groupBy("place_query")
        .agg(
            F.max("run_length").alias("longest_outage"),
            F.min_by("run_start", F.struct(-F.col("run_length"), "run_start")).alias(
                "outage_start"
            ),
        )
    )
    return (
        place_stats.join(outages, "place_query", "left")
        .fillna({"longest_outage": 0})
        .select(
            *place_stats.drop("last_success").columns,
            "longest_outage",
            "outage_start",
            "last_success",
        )
    )


def backfill_plan(readings: DataFrame) -> DataFrame:
    """Return the date ranges to backfill: days with no scorable observation after each place's first one.

    Every place is expected to have data up to the latest day across all places. A gap that extends to
    that day is flagged ``still_open``.
    """
    is_scorable = is_observation() & all_not_null(
        *c.PLACE_DAY, c.TEMPERATURE, c.HUMIDITY
    )
    next_day = F.col("resumed")
    gap_boundaries = materialize(
        readings.filter(is_scorable)
        .select(*c.PLACE_DAY)
        .distinct()
        .withColumn(
            "resumed", F.lead(c.DAY).over(Window.partitionBy(*c.PLACE).orderBy(c.DAY))
        )
        .filter(next_day.isNull() | (F.datediff(next_day, c.DAY) > 1)),
        "breaks",
    )
    gap_end = F.coalesce(
        F.date_sub(next_day, 1), gap_boundaries.agg(F.max(c.DAY)).scalar()
    )
    return gap_boundaries.select(
        *c.PLACE,
        F.date_add(c.DAY, 1).alias("gap_start"),
        gap_end.alias("gap_end"),
        F.datediff(gap_end, c.DAY).alias("missing_days"),
        next_day.isNull().alias("still_open"),
    ).filter("missing_days > 0")


def ingest_lag(documents: DataFrame, late_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Summarize the lag between measurement and landing time, per country and landing date.

    The exact median, 95th percentile and maximum indicate the lookback window a reload needs.
    """
    landed_at = F.col("landed_at")
    timestamped = documents.withColumn(
        c.MEASURED_AT, parse_timestamp(F.col("current.last_updated"))
    )
    deliveries = timestamped.select(
        "doc_id",
        F.col("location.country").alias(c.COUNTRY),
        utc_date(landed_at).alias("landed_date"),
        periods_between(F.col(c.MEASURED_AT), landed_at, 1).alias("lag"),
    )
    lag, group_size = F.col("lag"), F.col(GROUP_SIZE)
    count_conditions = {
        "documents": F.lit(True),
        "untimed": lag.isNull(),
        "late": lag > late_seconds,
    }
    ranks = {
        "median_lag_s": F.ceil(group_size / 2),
        "p95_lag_s": F.ceil(group_size * 95 / 100),
        "max_lag_s": group_size,
    }
    # Deduplicate first, since a redelivered document produces identical rows.
    lag_stats = order_statistics(
        deliveries.distinct(),
        [c.COUNTRY, "landed_date"],
        "lag",
        ranks,
        HOUR_SECONDS,
        count_conditions,
    )
    return lag_stats.drop(GROUP_SIZE)


def reading_revisions(documents: DataFrame) -> DataFrame:
    """Summarize the frequency and size of temperature revisions, per country and UTC measurement date.

    A reading is ``revised`` if its first and last valid temperatures, in landing order, differ. The longest
    delay between the two indicates how long a day's reports remain provisional.
    """
    is_valid = has_reading_key() & F.col(c.TEMPERATURE).between(*TEMPERATURE_RANGE)
    version = F.struct("landed_at", "doc_id", c.TEMPERATURE)
    readings = (
        current_readings(documents, keep=["landed_at", "doc_id"])
        .filter(is_valid)
        .groupBy(*c.PLACE, *c.POSITION, c.MEASURED_AT)
        .agg(F.min(version).alias("first"), F.max(version).alias("last"))
    )
    first, last = F.col("first"), F.col("last")
    revision = F.nullif(F.abs(last[c.TEMPERATURE] - first[c.TEMPERATURE]), F.lit(0.0))
    delay_seconds = F.when(
        revision.isNotNull(), periods_between(first["landed_at"], last["landed_at"], 1)
    )
    return readings.groupBy(
        c.COUNTRY, utc_date(F.col(c.MEASURED_AT)).alias("measured_date")
    ).agg(
        F.count("*").alias("readings"),
        F.count(revision).alias("revised"),
        F.avg(revision).alias("mean_abs_revision"),
        F.max(revision).alias("max_abs_revision"),
        F.max(delay_seconds).alias("longest_wait_s"),
    )


def history_gaps(history: DataFrame) -> DataFrame:
    """Return the hour ranges to re-export: hours missing from silver after each site's first reading.

    Only sites with a name and a valid position can be requested. Every site is expected to have data up
    to the latest hour across all sites. A gap that extends to that hour is flagged ``still_open``.
    """
    site_keys = [c.CITY, *c.POSITION]
    hour = F.col("hour")
    next_hour = F.col("resumed")
    gap_boundaries = materialize(
        history_readings(history)
        .filter(
            all_not_null(c.CITY, c.HISTORY_TIME)
            & is_valid_position(*map(F.col, c.POSITION))
        )
        .select(
            *site_keys, period_number(F.col(c.HISTORY_TIME), HOUR_SECONDS).alias("hour")
        )
        .distinct()
        .withColumn(
            "resumed", F.lead(hour).over(Window.partitionBy(*site_keys).orderBy(hour))
        )
        .filter(next_hour.isNull() | (next_hour > hour + 1)),
        "breaks",
    )
    gap_end = F.coalesce(next_hour - 1, gap_boundaries.agg(F.max(hour)).scalar())
    return gap_boundaries.select(
        *site_keys,
        F.timestamp_seconds((hour + 1) * HOUR_SECONDS).alias("gap_start"),
        F.timestamp_seconds(gap_end * HOUR_SECONDS).alias("gap_end"),
        (gap_end - hour).alias("missing_hours"),
        next_hour.isNull().alias("still_open"),
    ).filter("missing_hours > 0")


def reconcile_history(history: DataFrame) -> DataFrame:
    """Count the documents dropped or duplicated by exploding weather conditions, per city and day.

    ``hours_lost`` counts the hours that were received but have no row in silver.
    """
    condition_count = F.col("conditions")
    documents = history.select(
        city_name(F.col("city_name")).alias(c.CITY),
        parse_date(F.col("dt_iso")).alias(c.DAY),
        parse_export_time(F.col("dt_iso")).alias(c.HISTORY_TIME),
        F.coalesce(F.array_size("weather.main"), F.lit(0)).alias("conditions"),
    )
    count_exprs = {
        "documents": F.count("*"),
        "dropped": F.count_if(condition_count == 0),
        "multiplied": F.count_if(condition_count > 1),
        "silver_rows": F.sum(condition_count),
    }
    hourly_counts = documents.groupBy(
        *c.CITY_DAY, period_number(F.col(c.HISTORY_TIME), HOUR_SECONDS).alias("hour")
    ).agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    return hourly_counts.groupBy(*c.CITY_DAY).agg(
        *(F.sum(name).alias(name) for name in count_exprs),
        F.count("hour").alias("hours_received"),
        F.count(F.when(F.col("silver_rows") == 0, F.col("hour"))).alias("hours_lost"),
    )
