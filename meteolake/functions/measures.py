"""Calculations and valid ranges for weather measurements."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Degrees of energy potential lost per percentage point of humidity.
HUMIDITY_PENALTY = 0.1

# Inclusive valid ranges. Values outside them are fault codes or unit errors.
TEMPERATURE_RANGE = (-90, 60)
HUMIDITY_RANGE = (0, 100)
PRESSURE_RANGE = (850, 1100)


def to_double(value: Column) -> Column:
    """Cast a number or numeric string to double, returning null if the cast fails."""
    return value.try_cast("double")


def round_temperature(value: Column) -> Column:
    """Round a temperature to two decimal places, with ties rounded away from zero."""
    return F.round(to_double(value), 2)


def energy_potential(temperature: Column, humidity: Column) -> Column:
    """Compute temperature minus a tenth of the humidity. Null if either input is null; may be negative."""
    return temperature - HUMIDITY_PENALTY * to_double(humidity)


def is_plausible(temperature: Column, humidity: Column) -> Column:
    """Return whether temperature and humidity are both non-null and within their valid ranges."""
    return temperature.between(*TEMPERATURE_RANGE) & humidity.between(*HUMIDITY_RANGE)


def is_finite(value: Column) -> Column:
    """Return whether a double is neither NaN nor infinite."""
    return F.abs(value) < float("inf")


def nine_decimals(value: Column) -> Column:
    """Round to nine decimal places for comparison, so floating-point summation order does not break ties."""
    # Skip very large values: they have no fractional part, and scaling them could overflow.
    return F.when(F.abs(value) < 2.0**52, F.rint(value * 1e9) / 1e9).otherwise(value)
