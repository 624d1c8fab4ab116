"""Conversion of history exports delivered in kelvin. The feed does not specify a unit, and silver assumes Celsius."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.measures import TEMPERATURE_RANGE, nine_decimals
from meteolake.operators.joins import lookup

KELVIN_AT_ZERO_CELSIUS = 273.15

# Documents with the same site and landing time form one export and share a unit.
EXPORT_KEYS = ("city_name", "lat", "lon", "landed_at")


def convert_to_celsius(documents: DataFrame) -> DataFrame:
    """Convert kelvin temperatures in history documents to Celsius, flagging converted rows with ``was_kelvin``.

    An export is treated as kelvin if more of its temperatures are plausible in kelvin than in Celsius. Isolated
    outliers in a Celsius export and error codes in a kelvin export are left unchanged, so they remain invalid.
    """
    raw_temp = F.col("main.temp")
    converted_temp = nine_decimals(raw_temp - KELVIN_AT_ZERO_CELSIUS)
    is_valid_kelvin, is_valid_celsius = (
        value.between(*TEMPERATURE_RANGE) for value in (converted_temp, raw_temp)
    )
    exports = documents.groupBy(*EXPORT_KEYS).agg(
        (F.count_if(is_valid_kelvin) > F.count_if(is_valid_celsius)).alias("was_kelvin")
    )
    main_struct = F.when(
        F.col("was_kelvin"), F.col("main").withField("temp", converted_temp)
    ).otherwise(F.col("main"))
    return (
        lookup(documents, exports.filter("was_kelvin"), EXPORT_KEYS)
        .withColumn(
            "was_kelvin", (F.col("was_kelvin") & is_valid_kelvin).eqNullSafe(True)
        )
        .withColumn("main", main_struct)
    )
