"""Validation rules that stored readings must pass before they are used in reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake.functions.geo import is_valid_position
from meteolake.functions.measures import (
    HUMIDITY_RANGE,
    PRESSURE_RANGE,
    TEMPERATURE_RANGE,
)
from meteolake.operators.observations import all_not_null
from meteolake.operators.observations import is_observation
from meteolake.sources.silver import read_silver, write_split


def get_validation_rules() -> dict[str, Column]:
    """Return validation predicates keyed by failure reason. A rule fails if it evaluates to false or null."""
    pressure = F.col(c.PRESSURE)
    observed_after_load = is_observation() & (F.col(c.MEASURED_AT) > F.col(c.LOADED_AT))
    return {
        "no_place": (F.trim(c.CITY) != "") & (F.trim(c.COUNTRY) != ""),
        "no_time": all_not_null(c.MEASURED_AT, c.DAY),
        "bad_position": is_valid_position(F.col(c.LATITUDE), F.col(c.LONGITUDE)),
        "bad_temperature": F.col(c.TEMPERATURE).between(*TEMPERATURE_RANGE),
        "bad_humidity": F.col(c.HUMIDITY).between(*HUMIDITY_RANGE),
        "bad_pressure": pressure.isNull() | pressure.between(*PRESSURE_RANGE),
        "no_source": all_not_null(c.SOURCE),
        "future": ~observed_after_load.eqNullSafe(True),
    }


def with_failure_reasons(readings: DataFrame) -> DataFrame:
    """Add a ``reasons`` column with a comma-separated list of failed rules, empty for valid readings."""
    failure_reasons = [
        F.when(~rule.eqNullSafe(True), reason)
        for reason, rule in get_validation_rules().items()
    ]
    return readings.withColumn("reasons", F.concat_ws(",", *failure_reasons))


def validate(readings: DataFrame, base_path: str) -> tuple[DataFrame, DataFrame]:
    """Replace the tables ``verdict=clean`` and ``verdict=quarantine`` under ``root``, and return both.

    One write fills the two, so each reading ends in exactly one of them.
    """
    is_valid = F.col("reasons") == ""
    validated = with_failure_reasons(readings).withColumn(
        "verdict", F.when(is_valid, "clean").otherwise("quarantine")
    )
    write_split(validated, base_path, "verdict")
    stored = read_silver(readings.sparkSession, base_path, validated.schema)
    clean, quarantine = (
        stored.filter(F.col("verdict") == verdict)
        for verdict in ("clean", "quarantine")
    )
    return clean.drop("verdict", "reasons"), quarantine.drop("verdict")
