"""Curate readings and publish gold reports from them.

The uncurated reports include every stored row, so a -999 error code becomes a place's worst day, a reloaded
reading counts twice, and a misspelled city appears as a separate place. Curation removes these errors first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake.operators.ranking import get_latest_records
from meteolake.operators.reports import best_worst_days, diff_reports
from meteolake.operators.spellings import (
    condition_spellings,
    place_spellings,
    normalize_spellings,
)
from meteolake.plans.gold import BEST_WORST_REPORT, build_reports, write_reports
from meteolake.quality.validation import validate
from meteolake.sources.scratch import materialize
from meteolake.sources.silver import read_silver, write_silver_by_day

# A reading is uniquely identified by its station, measurement time and source.
READING_KEYS = (*c.PLACE, *c.POSITION, c.MEASURED_AT, c.SOURCE)

# Keep the most recently loaded row per reading. The other columns are only deterministic tie-breakers.
_DEDUP_ORDER = (
    c.LOADED_AT,
    c.TEMPERATURE,
    c.HUMIDITY,
    c.PRESSURE,
    c.CONDITION,
    c.REGION,
    c.DAY,
)


def curate(readings: DataFrame, root: str) -> DataFrame:
    """Overwrite the ``readings`` table under ``root`` with valid, deduplicated readings, and return it.

    City and condition spellings are normalized, and blank conditions become null. Only the latest version of a
    prediction is kept. Rows that fail validation are stored under ``validated`` with their failure reasons.
    """
    valid_readings, _ = validate(readings, f"{root}/validated")
    city_mapping = place_spellings(valid_readings)
    condition_mapping = condition_spellings(valid_readings)
    normalized = normalize_spellings(
        normalize_spellings(valid_readings, c.CITY, city_mapping),
        c.CONDITION,
        condition_mapping,
    )
    cleaned = normalized.withColumn(
        c.CONDITION, F.when(F.trim(c.CONDITION) != "", F.col(c.CONDITION))
    )
    write_silver_by_day(
        get_latest_records(cleaned, READING_KEYS, _DEDUP_ORDER), f"{root}/readings"
    )
    return read_silver(readings.sparkSession, f"{root}/readings")


def publish_curated_reports(
    readings: DataFrame, curated_root: str, root: str
) -> DataFrame:
    """Write curated readings under ``curated_root`` and rebuild the three reports under ``root`` from them.

    Returns the published best and worst days report diffed against its uncurated version. Entries found
    only in the uncurated report, such as those of a misspelled city, are included as ``removed``.
    """
    reports = build_reports(curate(readings, curated_root))
    write_reports(reports, root)
    uncurated_report = materialize(best_worst_days(readings), "plain-report")
    return diff_reports(reports[BEST_WORST_REPORT], uncurated_report, with_removed=True)
