"""The gold layer: each report is a directory of CSV files with headers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Quotes are doubled as in RFC 4180. With Spark's default escape character, backslashes would not round-trip.
_CSV_OPTIONS = {"header": "true", "escape": '"', "lineSep": "\n"}


def make_unique_headers(names: Sequence[str]) -> list[str]:
    """Convert data-derived column names to single-line headers that are unique, ignoring case."""
    headers: dict[str, str] = {}
    for name in names:
        header = " ".join(name.split()) or "blank"
        while header.lower() in headers:
            header += "_"
        headers[header.lower()] = header
    return list(headers.values())


def write_report(report: DataFrame, path: str) -> None:
    """Overwrite a report's directory. Strings are trimmed; numbers are not rounded."""
    report.write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a published report. Empty strings are read as null."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema=schema, multiLine=True, mode="FAILFAST"
    )
