"""Named analytics queries that run on a directory of lake tables."""

from pyspark.sql import DataFrame, SparkSession

from meteolake.analytics import (
    conditions,
    distributions,
    predictions,
    series,
    spatial,
    summaries,
    wind,
)
from meteolake.operators.observations import daily_means
from meteolake.sources.lake import read_table


def daily_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one weather summary row per place and day."""
    return summaries.daily_summary(read_table(spark, data_dir, "readings"))


def potential_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly potential to city, region, country and world level."""
    return summaries.monthly_rollup(read_table(spark, data_dir, "readings"))


def top_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three places per country and month, with their previous month's rank."""
    return summaries.top_places(read_table(spark, data_dir, "readings"))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the day by mean potential for each place."""
    return summaries.hourly_profile(read_table(spark, data_dir, "readings"))


def potential_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 10th, 50th and 90th percentiles of potential per place."""
    return distributions.place_percentiles(read_table(spark, data_dir, "readings"))


def approx_potential_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of potential per country and weather condition."""
    return distributions.approximate_quantiles(read_table(spark, data_dir, "readings"))


def rolling_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily potential with its day-over-day change, 7-day rolling mean and z-score."""
    return series.rolling_potential(read_table(spark, data_dir, "readings"))


def low_potential_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of two or more consecutive low-potential days per place."""
    return series.find_low_spells(daily_means(read_table(spark, data_dir, "readings")))


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample potential to an hourly series per place, interpolating short gaps."""
    return series.hourly_series(read_table(spark, data_dir, "readings"))


def condition_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation of potential from each place's monthly mean, by country and condition."""
    return conditions.condition_penalty(read_table(spark, data_dir, "readings"))


def condition_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring condition pairs in the history feed, with their mean potential."""
    return conditions.condition_combinations(
        read_table(spark, data_dir, "history_docs")
    )


def prediction_error_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's prediction bias, MAE, RMSE and worst day."""
    return predictions.error_by_place(read_table(spark, data_dir, "readings"))


def prediction_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction error metrics by country and lead time in days."""
    return predictions.error_by_lead(read_table(spark, data_dir, "readings"))


def prediction_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each observation to the prediction valid at that time."""
    return predictions.join_predictions_asof(read_table(spark, data_dir, "readings"))


def condition_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of observed versus predicted hourly weather conditions."""
    return predictions.condition_confusion(read_table(spark, data_dir, "readings"))


def potential_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate mean potential from nearby places onto a quarter-degree grid."""
    return spatial.potential_map(read_table(spark, data_dir, "readings"))


def low_potential_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster low-potential days at nearby places into regional events, with their duration and extent."""
    return spatial.low_potential_events(read_table(spark, data_dir, "readings"))


def wind_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind energy by place and direction from the raw wind fields that silver omits."""
    return wind.wind_potential(read_table(spark, data_dir, "current_files"))
