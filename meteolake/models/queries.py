"""Entry points that run the models on a directory of lake tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meteolake.models import forecasting, imputation, place_effects, zones
from meteolake.plans import gold
from meteolake.sources.lake import read_table
from meteolake.sources.scratch import scratch_path

# Default training cutoff: models train on the days before this date and predict the rest.
CUTOFF = date(2024, 3, 1)


def forecast_potential(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each place's day-ahead potential forecast with the previous day's value and the actual value."""
    return forecasting.forecast_next_day(
        read_table(spark, data_dir, "readings"), cutoff
    )


def forecast_to_gold(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Publish the comparison report, using the forecasting model's output as the predictions."""
    report = forecasting.forecast_comparison(
        read_table(spark, data_dir, "readings"), cutoff
    )
    return gold.publish_report(
        report, scratch_path(spark, "gold"), gold.COMPARISON_REPORT
    )


def correct_predictions(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Apply bias correction to the supplied daily predictions."""
    return forecasting.correct_predictions(
        read_table(spark, data_dir, "readings"), cutoff
    )


def impute_humidity(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Estimate humidity so that readings with a missing or invalid value can be scored."""
    return imputation.impute_humidity(read_table(spark, data_dir, "readings"), cutoff)


def classify_condition(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the weather condition from the measurements, for readings where it may be missing."""
    return imputation.classify_condition(
        read_table(spark, data_dir, "readings"), cutoff
    )


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster places into five climate zones, as an alternative to reporting by country."""
    return zones.climate_zones(read_table(spark, data_dir, "readings"))


def adjusted_place_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's potential, adjusted for the effects of the days on which it reported."""
    return place_effects.adjusted_potential(read_table(spark, data_dir, "readings"))
