"""Timestamp parsing for the feeds, and UTC date and time arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
ANY_ISO = "iso"

_MICROS_PER_SECOND = 1_000_000
_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_DATE_HOUR_MINUTE_PATTERN = rf"^{_DATE_PATTERN}[ T]\d{{1,2}}:\d{{2}}"
_SECONDS_PATTERN = r":\d{2}(?:\.\d+)?"
_OFFSET_PATTERN = r" ?(?:Z|[+-]\d{2}(?::?\d{2})?)"


def parse_timestamp(text: Column, fmt: str | None = None) -> Column:
    """Parse an ISO timestamp, returning null if it is invalid.

    A space or ``T`` follows the date, the hour may have one digit, and seconds and offset are
    optional. The offset defaults to UTC. If ``fmt`` is given, that Spark datetime pattern is used instead.
    """
    if fmt is not None:
        return F.try_to_timestamp(text, F.lit(fmt))
    # A plain cast would accept "2024" as a timestamp and reject an offset directly after the minutes.
    normalized = (
        F.when(
            text.rlike(rf"{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}\z"),
            F.concat(text, F.lit("Z")),
        )
        .when(
            text.rlike(
                rf"{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_OFFSET_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"{_DATE_HOUR_MINUTE_PATTERN}{_OFFSET_PATTERN}\z"),
            F.regexp_replace(text, _DATE_HOUR_MINUTE_PATTERN, "$0:00"),
        )
    )
    is_naive_whole_seconds = text.rlike(rf"{_DATE_HOUR_MINUTE_PATTERN}(?::\d{{2}})?\z")
    return F.when(is_naive_whole_seconds, _parse_naive_utc(text)).otherwise(
        normalized.try_cast("timestamp")
    )


def parse_export_time(text: Column, fmt: str | None = None) -> Column:
    """Parse a history export timestamp (``2024-03-18 10:00:00`` with an optional ``+0000 UTC``). Null if invalid.

    If ``fmt`` is ``ANY_ISO``, all ``parse_timestamp`` formats are also accepted. Any other ``fmt`` is a Spark pattern.
    """
    if fmt == ANY_ISO:
        return F.coalesce(parse_export_time(text), parse_timestamp(text))
    if fmt is not None:
        return parse_timestamp(text, fmt)
    return _parse_naive_utc(
        F.regexp_extract(
            text, rf"^({_DATE_PATTERN} \d{{2}}:\d{{2}}:\d{{2}})(?: ?\+0000 UTC)?\z", 1
        )
    )


def parse_date(text: Column) -> Column:
    """Parse the leading ISO date, or return null. Any time or offset after it is ignored, even if invalid."""
    return F.regexp_extract(text, rf"^{_DATE_PATTERN}(?!\d)", 0).try_cast("date")


def period_number(time: Column, period_seconds: int) -> Column:
    """Return the number of periods from the Unix epoch to ``time``, rounded down."""
    return _floor_divide(F.unix_micros(time), period_seconds * _MICROS_PER_SECOND)


def periods_between(start: Column, end: Column, period_seconds: int) -> Column:
    """Return the number of periods from ``start`` to ``end``, rounded down."""
    return _floor_divide(
        F.unix_micros(end) - F.unix_micros(start), period_seconds * _MICROS_PER_SECOND
    )


def period_start(time: Column, period_seconds: int) -> Column:
    """Truncate ``time`` to the start of its epoch-aligned period."""
    return F.timestamp_seconds(period_number(time, period_seconds) * period_seconds)


def utc_hour(time: Column) -> Column:
    """Truncate ``time`` to the start of its UTC hour."""
    return period_start(time, HOUR_SECONDS)


def utc_date(time: Column) -> Column:
    """Return the UTC date of ``time``."""
    return F.date_from_unix_date(period_number(time, DAY_SECONDS).cast("int"))


def _parse_naive_utc(text: Column) -> Column:
    """Parse a naive whole-second timestamp as UTC, avoiding the per-row zone lookup of casting with an offset."""
    since_epoch = text.try_cast("timestamp_ntz") - F.expr("timestamp_ntz'1970-01-01'")
    return F.timestamp_seconds(since_epoch.cast("long"))


def _floor_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )
