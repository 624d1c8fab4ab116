"""Daily potential forecasts and bias correction for supplied predictions."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake.models.features import sun_phase
from meteolake.models.regression import fit_linear, fit_group_effects
from meteolake.operators.normalize import tag_source
from meteolake.operators.observations import observations, observations_and_predictions
from meteolake.operators.potential import comparison_totals
from meteolake.operators.reports import build_comparison
from meteolake.sources.scratch import materialize


def forecast_next_day(readings: DataFrame, cutoff: date) -> DataFrame:
    """Forecast each location's next-day mean potential from ``cutoff`` onward, training on earlier days.

    A single global model covers all locations, including unseen ones. It learns mean reversion toward the
    location's 7-day and 28-day rolling averages, and adjusts for the times of day that were sampled.
    """
    day_window = Window.partitionBy(*c.PLACE).orderBy("day_number")
    previous = F.col("previous")
    actual = F.col("actual")
    daily_df = materialize(
        observations(readings)
        .groupBy(*c.PLACE_DAY)
        .agg(
            F.avg(c.POTENTIAL).alias("previous"),
            *(F.avg(value).alias(name) for name, value in sun_phase().items()),
        )
        .withColumn("day_number", F.unix_date(c.DAY))
        .withColumns(
            {
                c.DAY: F.date_add(c.DAY, 1),
                "actual": F.max(previous).over(day_window.rangeBetween(1, 1)),
                "last_week": F.avg(previous).over(day_window.rangeBetween(-6, 0)),
                "last_month": F.avg(previous).over(day_window.rangeBetween(-27, 0)),
            }
        ),
        "forecast-days",
    )
    features = [
        F.col("last_week") - previous,
        F.col("last_month") - previous,
        *map(F.col, sun_phase()),
    ]
    delta = fit_linear(
        daily_df.filter((F.col(c.DAY) < cutoff) & actual.isNotNull()),
        features,
        actual - previous,
    )
    forecast = (previous + delta).alias("forecast")
    return daily_df.filter(F.col(c.DAY) >= cutoff).select(
        *c.PLACE_DAY, previous, actual, forecast
    )


def forecast_comparison(readings: DataFrame, cutoff: date) -> DataFrame:
    """Build the comparison report from ``cutoff`` onward using next-day forecasts, for lakes without predictions.

    Unlike the standard report, fault codes are excluded from the observations to match the forecasts.
    """
    forecasts = forecast_next_day(readings, cutoff).select(
        *c.PLACE_DAY,
        F.col("forecast").alias(c.POTENTIAL),
        F.lit(c.PREDICTED).alias(c.SOURCE),
    )
    observed = (
        tag_source(observations(readings), c.OBSERVED)
        .filter(F.col(c.DAY) >= cutoff)
        .select(*forecasts.columns)
    )
    return build_comparison(
        comparison_totals(
            observed.unionByName(forecasts), c.PLACE_DAY, c.OBSERVED, c.PREDICTED
        )
    )


def correct_predictions(readings: DataFrame, cutoff: date) -> DataFrame:
    """Correct daily predictions from ``cutoff`` onward for the bias estimated on earlier days.

    The bias has a global component, which depends on the times of day predicted, and a per-location component.
    Locations with no history get only the global correction.
    """
    is_observed = F.col("is_observed")
    prediction_columns = {"predicted": F.col(c.POTENTIAL), **sun_phase()}
    daily_df = materialize(
        observations_and_predictions(readings)
        .groupBy(*c.PLACE_DAY)
        .agg(
            F.avg(F.when(is_observed, F.col(c.POTENTIAL))).alias("observed"),
            *(
                F.avg(F.when(~is_observed, value)).alias(name)
                for name, value in prediction_columns.items()
            ),
        )
        .filter(F.col("predicted").isNotNull()),
        "predicted-days",
    )
    error = F.col("observed") - F.col("predicted")
    train_df = daily_df.filter((F.col(c.DAY) < cutoff) & error.isNotNull())
    global_correction = fit_linear(
        train_df, [F.lit(1.0), *map(F.col, sun_phase())], error
    )
    location_effects = fit_group_effects(
        train_df, c.PLACE, error - global_correction, "own_error", prior_rows=3
    )
    corrected = (
        F.col("predicted") + global_correction + F.coalesce("own_error", F.lit(0.0))
    )
    return (
        daily_df.filter(F.col(c.DAY) >= cutoff)
        .join(location_effects, list(c.PLACE), "left")
        .select(*c.PLACE_DAY, "predicted", "observed", corrected.alias("corrected"))
    )
