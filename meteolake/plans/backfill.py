"""Full lake build from both feeds' raw files, backfilling the current feed's missing hours from history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake import schemas
from meteolake.functions.measures import is_plausible
from meteolake.functions.times import ANY_ISO, HOUR_SECONDS, period_number
from meteolake.operators.joins import lookup
from meteolake.operators.normalize import tag_source, with_audit_time
from meteolake.operators.places import SITE_RADIUS_KM, find_nearest_places
from meteolake.operators.potential import with_potential
from meteolake.operators.units import convert_to_celsius
from meteolake.plans.bronze import load_bronze
from meteolake.plans.gold import publish_reports
from meteolake.plans.merges import merge_exports, upsert_current
from meteolake.sources.raw import require_rows
from meteolake.sources.scratch import materialize
from meteolake.sources.silver import read_silver, write_silver

# The record table has the silver columns, plus a partition column identifying each row's feed.
RECORD_SCHEMA = schemas.concat(schemas.SILVER, schemas.struct(feed=schemas.STRING))

# Every run merges all of bronze under the same batch ID, overwriting the previous run's quarantined rows.
_BATCH = "bronze"


def backfill_from_history(
    current_files: DataFrame,
    history_files: DataFrame,
    readings: DataFrame,
    lake_root: str,
    reports_root: str,
    timestamp_format: str | None = ANY_ISO,
    observed: str = c.OBSERVED,
    predicted: str = c.PREDICTED,
) -> DataFrame:
    """Merge each feed, backfill the current feed from history, and overwrite the reports under ``reports_root``.

    History sites are mapped to the nearest place in ``readings``, which also supplies the predictions. The
    ``record`` table holds all plausible current readings, plus plausible history readings (first condition
    only) for each place and UTC hour that has none. It is written with the source ``observed`` and returned.
    If it would be empty, the job fails and leaves the existing table and reports unchanged.

    ``lake_root`` contains ``bronze``, the merged ``current`` and ``history`` tables, their quarantine tables,
    ``unmatched_history`` and ``record``. Rerunning the job does not create duplicates.
    """
    current_bronze = load_bronze(current_files, "current", f"{lake_root}/bronze")
    history_bronze = convert_to_celsius(
        load_bronze(history_files, "history", f"{lake_root}/bronze")
    ).drop("was_kelvin")
    current = upsert_current(
        current_bronze,
        _BATCH,
        f"{lake_root}/current",
        f"{lake_root}/current_quarantine",
    )
    history = merge_exports(
        history_bronze,
        _BATCH,
        f"{lake_root}/history",
        f"{lake_root}/history_quarantine",
        timestamp_format,
    )
    history = _map_history_to_places(
        history.filter("condition_position = 0"),
        readings,
        f"{lake_root}/unmatched_history",
    )

    backfilled = with_audit_time(
        tag_source(_fill_gaps_from_history(current, history), observed)
    )
    backfilled = materialize(
        backfilled.select(
            *(F.col(field.name).cast(field.dataType) for field in RECORD_SCHEMA)
        ),
        "record",
    )
    write_silver(
        require_rows(backfilled, "the completed record"),
        f"{lake_root}/record",
        [c.DAY, "feed"],
    )
    backfilled = read_silver(
        readings.sparkSession, f"{lake_root}/record", RECORD_SCHEMA
    )
    predictions = readings.filter(F.col(c.SOURCE) == predicted)
    publish_reports(
        backfilled.drop("feed").unionByName(predictions),
        reports_root,
        observed,
        predicted,
    )
    return backfilled


def compute_coverage(backfilled: DataFrame) -> DataFrame:
    """Compute each feed's row count, the number of UTC hours covered and the mean potential per place and day."""
    hourly_totals = (
        _with_hour(with_potential(backfilled))
        .groupBy(*c.PLACE_DAY, "hour")
        .agg(
            *(
                F.count_if(F.col("feed") == feed).alias(feed)
                for feed in ("current", "history")
            ),
            F.sum(c.POTENTIAL).alias("total"),
        )
    )
    return hourly_totals.groupBy(*c.PLACE_DAY).agg(
        F.sum("current").alias("current_rows"),
        F.sum("history").alias("history_rows"),
        F.count("*").alias("hours_covered"),
        (F.sum("total") / (F.sum("current") + F.sum("history"))).alias(
            "mean_potential"
        ),
    )


def _map_history_to_places(
    history: DataFrame, readings: DataFrame, unmatched_path: str
) -> DataFrame:
    """Map history rows to their nearest place and silver column names. Write unmatched rows to ``unmatched_path``."""
    matches = find_nearest_places(history, c.POSITION, readings, SITE_RADIUS_KM)
    joined = lookup(
        history,
        matches.select(*c.POSITION, F.struct(*c.PLACE).alias("place")),
        c.POSITION,
    )
    write_silver(
        joined.filter(F.isnull("place")).drop("place"), unmatched_path, partition_by=()
    )
    renamed = joined.withColumnsRenamed(
        {c.HISTORY_TIME: c.MEASURED_AT, c.HISTORY_PRESSURE: c.PRESSURE}
    )
    return renamed.filter(F.isnotnull("place")).withColumns(
        {name: F.col("place")[name] for name in c.PLACE}
    )


def _fill_gaps_from_history(current: DataFrame, history: DataFrame) -> DataFrame:
    plausible = is_plausible(F.col(c.TEMPERATURE), F.col(c.HUMIDITY))
    current, history = (
        _with_hour(df.filter(plausible)).withColumn("feed", F.lit(feed))
        for feed, df in (("current", current), ("history", history))
    )
    join_keys = [*c.PLACE, "hour"]
    gap_readings = lookup(
        history, current.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return current.unionByName(gap_readings, allowMissingColumns=True)


def _with_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("hour", period_number(F.col(c.MEASURED_AT), HOUR_SECONDS))
