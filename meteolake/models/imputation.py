"""Impute missing values in observations so that they can be included in the reports."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake.functions.measures import (
    HUMIDITY_RANGE,
    TEMPERATURE_RANGE,
    energy_potential,
)
from meteolake.models.features import pressure_anomaly, sun_phase
from meteolake.models.regression import fit_linear, fit_group_effects
from meteolake.operators.joins import lookup
from meteolake.operators.observations import all_not_null, is_observation, observations

# Conditions are free text, so only this many of the most frequent ones become classes.
CONDITION_CLASSES = 32


def impute_humidity(readings: DataFrame, cutoff: date) -> DataFrame:
    """Estimate humidity and the resulting potential for observed readings with a plausible temperature.

    Trains on readings before ``cutoff`` with valid humidity and returns estimates for all the others.
    The model is a global linear regression on pressure and time of day, plus a per-place offset.
    """
    valid_readings = readings.filter(
        is_observation()
        & all_not_null(*c.PLACE_DAY)
        & F.col(c.TEMPERATURE).between(*TEMPERATURE_RANGE)
    )
    min_humidity, max_humidity = HUMIDITY_RANGE
    is_training = (F.col(c.DAY) < cutoff) & F.col(c.HUMIDITY).between(
        min_humidity, max_humidity
    )
    training_df = valid_readings.filter(is_training)

    midpoint = (min_humidity + max_humidity) / 2
    features = [F.lit(1.0), pressure_anomaly(), *sun_phase().values()]
    baseline = midpoint + fit_linear(
        training_df, features, F.col(c.HUMIDITY) - midpoint
    )
    place_effects = fit_group_effects(
        training_df, c.PLACE, F.col(c.HUMIDITY) - baseline, "own_level", prior_rows=3
    )

    output_columns = [*c.PLACE, c.MEASURED_AT, c.DAY, c.TEMPERATURE, c.HUMIDITY]
    inference_df = valid_readings.filter(~is_training.eqNullSafe(True)).select(
        *output_columns, baseline.alias("shared")
    )
    raw_estimate = F.col("shared") + F.coalesce("own_level", F.lit(0.0))
    estimate = F.least(
        F.greatest(raw_estimate, F.lit(min_humidity)), F.lit(max_humidity)
    )
    return lookup(inference_df, place_effects, c.PLACE).select(
        *output_columns,
        estimate.alias("estimated_humidity"),
        energy_potential(F.col(c.TEMPERATURE), estimate).alias("estimated_potential"),
    )


def classify_condition(
    readings: DataFrame, cutoff: date, classes: int = CONDITION_CLASSES
) -> DataFrame:
    """Predict the weather condition of observations from their measurements and the time of day.

    Trains on observations before ``cutoff`` that have a condition and returns predictions for all the others.
    Uses Gaussian naive Bayes, which fits in a single pass. Predictions are null if there is no training data.
    """
    features = [
        F.col(c.TEMPERATURE),
        F.col(c.HUMIDITY),
        pressure_anomaly(),
        *sun_phase().values(),
    ]
    features_df = observations(readings).withColumn(
        "features", array_to_vector(F.array(*features))
    )
    is_training = (F.col(c.DAY) < cutoff) & (F.col(c.CONDITION) != "")
    training_df = features_df.filter(is_training)
    inference_df = features_df.filter(~is_training.eqNullSafe(True))
    output_columns = [*c.PLACE, c.MEASURED_AT, c.DAY, c.CONDITION]

    top_rows = (
        training_df.groupBy(c.CONDITION)
        .count()
        .orderBy(F.desc("count"), c.CONDITION)
        .limit(classes)
        .collect()
    )
    if not top_rows:
        return inference_df.select(
            *output_columns, F.lit(None).cast("string").alias("inferred_condition")
        )
    labels = F.lit([row[c.CONDITION] for row in top_rows])
    labelled_df = training_df.withColumn(
        "label", F.array_position(labels, F.col(c.CONDITION)) - 1
    ).filter("label >= 0")
    model = NaiveBayes(
        modelType="gaussian", rawPredictionCol="", probabilityCol=""
    ).fit(labelled_df)
    inferred_condition = labels[F.col("prediction").cast("int")]
    return model.transform(inference_df).select(
        *output_columns, inferred_condition.alias("inferred_condition")
    )
