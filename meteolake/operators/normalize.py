"""Normalize nested documents from the current and history feeds into flat, typed silver rows.

These projections need no shuffle and work in both batch and streaming queries. Values are typed but not
cleaned: fault codes and duplicates pass through.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake import schemas
from meteolake.functions.measures import round_temperature
from meteolake.functions.nested import conform_to_type
from meteolake.functions.times import parse_date, parse_export_time, parse_timestamp

# Map each silver column to its source field in the document.
CURRENT_FIELDS = {
    c.CITY: "location.name",
    c.REGION: "location.region",
    c.COUNTRY: "location.country",
    c.LATITUDE: "location.lat",
    c.LONGITUDE: "location.lon",
    c.MEASURED_AT: "current.last_updated",
    c.DAY: "current.last_updated",
    c.TEMPERATURE: "current.temp_c",
    c.HUMIDITY: "current.humidity",
    c.PRESSURE: "current.pressure_mb",
    c.CONDITION: "current.condition.text",
}
HISTORY_FIELDS = {
    c.HISTORY_TIME: "dt_iso",
    c.DAY: "dt_iso",
    c.CITY: "city_name",
    c.LATITUDE: "lat",
    c.LONGITUDE: "lon",
    c.TEMPERATURE: "main.temp",
    c.HUMIDITY: "main.humidity",
    c.HISTORY_PRESSURE: "main.pressure",
    c.CONDITION_CLASS: "condition.main",
    c.CONDITION: "condition.description",
}


def flatten(
    documents: DataFrame, fields: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, then the nested ``fields`` as top-level columns. Null parents yield nulls."""
    return documents.select(
        *keep, *(F.col(path).alias(name) for name, path in fields.items())
    )


def explode_conditions(documents: DataFrame) -> DataFrame:
    """Explode ``weather`` into one row per ``condition``, with its array index in ``condition_position``.

    Readings with a null or empty array are dropped.
    """
    return documents.select(
        "*", F.posexplode("weather").alias("condition_position", "condition")
    ).drop("weather")


def tag_source(df: DataFrame, label: str) -> DataFrame:
    """Set the source column to ``label`` on every row."""
    return df.withColumn(c.SOURCE, F.lit(label))


def with_audit_time(df: DataFrame, at: datetime | None = None) -> DataFrame:
    """Add the load timestamp ``at``, which defaults to the start time of the query or micro-batch."""
    return df.withColumn(
        c.LOADED_AT, F.current_timestamp() if at is None else F.lit(at)
    )


def city_name(name: Column) -> Column:
    """Convert empty city names to null for silver, since partition paths cannot distinguish the two."""
    return F.nullif(name, F.lit(""))


def current_readings(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Extract the ``keep`` columns and the eleven silver data columns from each current-feed document."""
    return flatten(documents, CURRENT_FIELDS, keep).withColumns(
        {**_common_conversions(), c.MEASURED_AT: parse_timestamp(F.col(c.MEASURED_AT))}
    )


def history_readings(
    documents: DataFrame, keep: Sequence[str] = (), fmt: str | None = None
) -> DataFrame:
    """Extract the ``keep`` columns and the ten silver data columns per history document and weather condition.

    Accepts any inferred schema. ``keep`` may include ``condition_position``, and ``fmt`` is passed to
    ``parse_export_time``. Temperatures are assumed to be in Celsius and are not converted.
    """
    known_fields_df = documents.select(
        *(name for name in documents.columns if name in schemas.HISTORY_DOCUMENT.names)
    )
    document = conform_to_type(
        F.struct(*known_fields_df.columns),
        known_fields_df.schema,
        schemas.HISTORY_DOCUMENT,
    )
    conformed_df = documents.withColumns(
        {name: document[name] for name in schemas.HISTORY_DOCUMENT.names}
    )
    return flatten(explode_conditions(conformed_df), HISTORY_FIELDS, keep).withColumns(
        {
            **_common_conversions(),
            c.HISTORY_TIME: parse_export_time(F.col(c.HISTORY_TIME), fmt),
        }
    )


def normalize_current(
    documents: DataFrame,
    source: str = c.CURRENT_FEED,
    at: datetime | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Normalize current-feed documents to ``schemas.SILVER``, preceded by the ``keep`` columns."""
    return tag_source(with_audit_time(current_readings(documents, keep), at), source)


def normalize_history(
    documents: DataFrame,
    fmt: str | None = None,
    at: datetime | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Normalize history documents to ``schemas.HISTORY_SILVER``, preceded by the ``keep`` columns."""
    return with_audit_time(history_readings(documents, keep, fmt), at)


def has_reading_key() -> Column:
    """Check that a silver row has a non-null city, country and measurement time."""
    return (
        F.col(c.CITY).isNotNull()
        & F.col(c.COUNTRY).isNotNull()
        & F.col(c.MEASURED_AT).isNotNull()
    )


def _common_conversions() -> dict[str, Column]:
    return {
        c.CITY: city_name(F.col(c.CITY)),
        c.DAY: parse_date(F.col(c.DAY)),
        c.TEMPERATURE: round_temperature(F.col(c.TEMPERATURE)),
    }
