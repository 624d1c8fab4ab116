"""A weather data lake on PySpark: raw JSON feeds, typed silver tables and gold reports."""

__version__ = "0.1.0"
