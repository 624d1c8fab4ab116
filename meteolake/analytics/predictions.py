"""Accuracy of the supplied predictions, evaluated against observations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake.functions.measures import nine_decimals
from meteolake.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    period_number,
    periods_between,
)
from meteolake.operators.joins import lookup
from meteolake.operators.observations import (
    all_not_null,
    daily_observed_and_predicted,
    is_observation,
    is_prediction,
    observations_and_predictions,
)
from meteolake.operators.ranking import most_frequent
from meteolake.sources.scratch import materialize


def error_by_place(readings: DataFrame) -> DataFrame:
    """Return each place's bias, MAE and RMSE of the daily error (observed minus predicted) and its worst day."""
    error = F.col("observed") - F.col("predicted")
    return (
        daily_observed_and_predicted(readings)
        .filter(error.isNotNull())
        .groupBy(*c.PLACE)
        .agg(
            F.count("*").alias("paired_days"),
            *_error_metrics(error),
            F.min_by(c.DAY, F.struct(-nine_decimals(F.abs(error)), c.DAY)).alias(
                "worst_day"
            ),
        )
    )


def error_by_lead(readings: DataFrame) -> DataFrame:
    """Compute prediction error metrics by country and lead time in whole days.

    Each prediction is compared with the mean of the observations for the same place and UTC hour.
    """
    place_hour_keys = [*c.PLACE, "hour"]
    event_time = F.col(c.MEASURED_AT)
    events = observations_and_predictions(readings, c.MEASURED_AT).withColumn(
        "hour", period_number(event_time, HOUR_SECONDS)
    )
    observed = (
        events.filter("is_observed")
        .groupBy(*place_hour_keys)
        .agg(F.avg(c.POTENTIAL).alias("observed"))
    )
    lead_days = periods_between(F.col(c.LOADED_AT), event_time, DAY_SECONDS).cast("int")
    predictions = events.filter(
        ~F.col("is_observed") & (event_time >= F.col(c.LOADED_AT))
    )
    return (
        lookup(
            predictions.select(
                *place_hour_keys, lead_days.alias("lead_days"), c.POTENTIAL
            ),
            observed,
            place_hour_keys,
            "inner",
        )
        .groupBy(c.COUNTRY, "lead_days")
        .agg(
            F.count("*").alias("predictions"),
            *_error_metrics(F.col("observed") - F.col(c.POTENTIAL)),
        )
    )


def join_predictions_asof(readings: DataFrame, valid_hours: int = 3) -> DataFrame:
    """As-of join each observation time to the prediction valid then, or nulls if none, without look-ahead.

    A prediction is valid from the later of its target time and issue time until ``valid_hours``
    after its target time. The latest target time takes precedence, with ties broken by latest issue time.

    The selected prediction is also the last to expire, so a running maximum in time order finds it without
    a join. Time is split into buckets of ``valid_hours``, so each prediction spans at most two. Predictions
    that become valid at the same time are reduced to the one with highest precedence before the window sort.
    """
    event_time = F.col(c.MEASURED_AT)
    issued_at = F.col("issued_at")
    is_observed = F.col("is_observed")
    validity = F.make_dt_interval(hours=F.lit(valid_hours))
    events = (
        observations_and_predictions(readings, c.MEASURED_AT)
        .filter(is_observed | (F.col(c.LOADED_AT) <= event_time + validity))
        .groupBy(
            *c.PLACE,
            event_time,
            is_observed,
            F.when(~is_observed, F.col(c.LOADED_AT)).alias("issued_at"),
        )
        .agg(F.avg(c.POTENTIAL).alias("value"))
        .withColumn("since", F.greatest(event_time, issued_at))
    )
    valid_until = F.when(is_observed, event_time).otherwise(event_time + validity)
    bucket_seconds = max(valid_hours, 1) * HOUR_SECONDS
    buckets = F.sequence(
        period_number(F.col("since"), bucket_seconds),
        period_number(valid_until, bucket_seconds),
    )
    effective_time = F.greatest(
        "since", F.timestamp_seconds(F.col("slot") * bucket_seconds)
    ).alias(c.MEASURED_AT)

    running_window = Window.partitionBy(*c.PLACE, "slot").orderBy(event_time)
    prediction = F.struct(
        event_time.alias("predicted_for"), issued_at, F.col("value").alias("predicted")
    )
    return (
        events.withColumn("slot", F.explode(buckets))
        .groupBy(*c.PLACE, "slot", effective_time)
        .agg(
            F.max(F.when(is_observed, F.col("value"))).alias("observed"),
            F.max(F.when(~is_observed, prediction)).alias("newest"),
        )
        .withColumn("newest", F.max("newest").over(running_window))
        .filter(F.isnotnull("observed"))
        .withColumn(
            "newest",
            F.when(
                event_time <= F.col("newest.predicted_for") + validity, F.col("newest")
            ),
        )
        .select(*c.PLACE, event_time, "observed", "newest.*")
        .withColumn("difference", F.col("observed") - F.col("predicted"))
    )


def condition_confusion(readings: DataFrame) -> DataFrame:
    """Build a confusion matrix of observed versus predicted conditions, counted in place-hours.

    Each place-hour is labelled with its most frequent observed and most frequent predicted condition.
    """
    source_filters = {
        "observed_condition": is_observation(),
        "predicted_condition": is_prediction(),
    }
    source = F.col(c.SOURCE)
    condition = F.col(c.CONDITION)
    hourly_conditions = (
        readings.filter(
            (is_observation() | is_prediction())
            & all_not_null(*c.PLACE, c.MEASURED_AT, c.CONDITION)
        )
        .groupBy(
            *c.PLACE,
            period_number(F.col(c.MEASURED_AT), HOUR_SECONDS).alias("hour"),
            source,
            condition,
        )
        .count()
        .groupBy(*c.PLACE, "hour")
        .agg(
            *(
                most_frequent(F.when(source_filter, condition), F.col("count")).alias(
                    name
                )
                for name, source_filter in source_filters.items()
            )
        )
    )
    paired = hourly_conditions.filter(all_not_null(*source_filters))
    pair_counts = materialize(
        paired.groupBy(*source_filters).agg(F.count("*").alias("place_hours")), "cells"
    )
    totals = pair_counts.groupBy("observed_condition").agg(
        F.sum("place_hours").alias("total")
    )
    share = F.col("place_hours") / F.col("total")
    return lookup(pair_counts, totals, ["observed_condition"]).select(
        *pair_counts.columns, share.alias("share")
    )


def _error_metrics(error: Column) -> list[Column]:
    return [
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    ]
