"""Build and publish the gold reports."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake import schemas
from meteolake.operators.normalize import history_readings, tag_source
from meteolake.operators.places import with_country
from meteolake.operators.potential import (
    CONDITION_DAY_KEYS,
    COMPARISON_SIDES,
    roll_up_comparison_totals,
    mean_from_totals,
    potential_totals,
    comparison_totals,
    pivot_comparison_totals,
    source_daily_potential,
    with_potential,
)
from meteolake.operators.reports import (
    climate_report,
    compare_all_sources,
    build_comparison,
    find_extreme_days,
    diff_reports,
)
from meteolake.plans.silver import store_current
from meteolake.sources.gold import make_unique_headers, read_report, write_report
from meteolake.sources.raw import is_empty
from meteolake.sources.scratch import materialize
from meteolake.sources.silver import read_silver
from meteolake.sources.tables import (
    LOAD,
    AppendTable,
    MergeTable,
    Partitions,
    prepare_change,
)

log = logging.getLogger(__name__)

# Report directories under the gold root, in publication order.
BEST_WORST_REPORT = "best_and_worst_days_report"
CLIMATE_REPORT = "climate_potential_report"
COMPARISON_REPORT = "prediction_comparison_report"

# Comparison with one column per source. Its schema depends on the data, so it has its own directory.
SOURCES_REPORT = "source_comparison_report"

REPORT_SCHEMAS = {
    BEST_WORST_REPORT: schemas.BEST_WORST_DAYS,
    CLIMATE_REPORT: schemas.CLIMATE_POTENTIAL,
    COMPARISON_REPORT: schemas.PREDICTION_COMPARISON,
}

_MONTH = "month"
_MISSING_SOURCE_WARNING = (
    "No reading has the source %r, so the comparison has no differences."
)


def publish_reports(
    readings: DataFrame,
    root: str,
    observed: str = c.OBSERVED,
    predicted: str = c.PREDICTED,
) -> dict[str, str]:
    """Overwrite the three reports under ``root`` and return their paths keyed by name."""
    return write_reports(build_reports(readings, observed, predicted), root)


def build_reports(
    readings: DataFrame, observed: str = c.OBSERVED, predicted: str = c.PREDICTED
) -> dict[str, DataFrame]:
    """Build the three reports, keyed by name.

    The readings are scanned once and pre-aggregated by place, day and condition. Each report is a single
    aggregation over that result.
    """
    return _assemble_reports(
        comparison_totals(
            with_potential(readings), CONDITION_DAY_KEYS, observed, predicted
        ),
        observed,
        predicted,
    )


def build_reports_from_totals(
    totals: DataFrame, observed: str = c.OBSERVED, predicted: str = c.PREDICTED
) -> dict[str, DataFrame]:
    """Like ``build_reports``, but from ``potential_totals`` grouped by place, day, condition and source."""
    return _assemble_reports(
        pivot_comparison_totals(totals, CONDITION_DAY_KEYS, observed, predicted),
        observed,
        predicted,
    )


def write_reports(reports: Mapping[str, DataFrame], root: str) -> dict[str, str]:
    """Overwrite each report under ``root``, in order, and return their paths keyed by name."""
    paths = {name: f"{root}/{name}" for name in reports}
    for name, report in reports.items():
        write_report(report, paths[name])
        log.info("Published %s", paths[name])
    return paths


def publish_report(report: DataFrame, root: str, name: str) -> DataFrame:
    """Overwrite one report and return its rows without the whitespace trimming applied by the CSV writer."""
    report = materialize(report, name)
    write_reports({name: report}, root)
    return report


def publish_comparison(
    readings: DataFrame,
    root: str,
    observed: str = c.OBSERVED,
    predicted: str = c.PREDICTED,
) -> DataFrame:
    """Overwrite only the comparison report and return its rows. Warns if either source has no readings."""
    totals = comparison_totals(
        with_potential(readings), c.PLACE_DAY, observed, predicted
    )
    daily_totals = materialize(totals.drop(c.DAILY_MEAN), "sides")
    _warn_missing_sources(daily_totals, observed, predicted)
    report = build_comparison(daily_totals)
    write_reports({COMPARISON_REPORT: report}, root)
    return report


def publish_source_comparison(
    readings: DataFrame,
    root: str,
    sources: Sequence[str | None] | None = None,
    observed: str = c.OBSERVED,
    predicted: str = c.PREDICTED,
) -> DataFrame:
    """Overwrite the source comparison report, with one column for each of ``sources`` (default: all in the data).

    Warns if the observed or predicted source is missing. Returns the stored report unpivoted, with each
    value's ``column_position`` (counted after the day column) and ``column_name``. The CSV header differs
    from ``column_name`` when the name is blank, padded with whitespace or a duplicate.
    """
    by_source = materialize(
        source_daily_potential(with_potential(readings)), "by-source"
    )
    for source in (observed, predicted):
        if is_empty(by_source.filter(F.col(c.SOURCE) == source)):
            log.warning(_MISSING_SOURCE_WARNING, source)
    pivoted = compare_all_sources(by_source, observed, predicted, sources)
    path = write_reports(
        {SOURCES_REPORT: pivoted.toDF(*make_unique_headers(pivoted.columns))}, root
    )[SOURCES_REPORT]

    value_columns = pivoted.columns[len(c.PLACE_DAY) :]
    aliases = [f"cell_{position}" for position in range(len(value_columns))]
    stored = read_report(
        readings.sparkSession, path, pivoted.toDF(*c.PLACE_DAY, *aliases).schema
    )
    return stored.select(
        *c.PLACE_DAY, F.posexplode(F.array(*aliases).cast("array<double>"))
    ).select(
        *c.PLACE_DAY,
        (F.col("pos") + 1).alias("column_position"),
        F.lit(value_columns).cast("array<string>")[F.col("pos")].alias("column_name"),
        F.col("col").alias("potential"),
    )


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """Union the published reports, with each directory name as ``report`` and nulls for missing columns."""
    reports = [
        read_report(spark, f"{root}/{name}", schema).select(
            F.lit(name).alias("report"), "*"
        )
        for name, schema in REPORT_SCHEMAS.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), reports
    )


def run_lake(
    documents: DataFrame,
    readings: DataFrame,
    silver_path: str,
    root: str,
    observed: str = c.CURRENT_FEED,
    predicted: str = c.PREDICTED,
) -> dict[str, DataFrame]:
    """Rebuild silver from raw documents, then publish reports from it and the predictions in ``readings``.

    The documents are stored with the source label ``observed``. Returns the published reports.
    """
    store_current(documents, silver_path, source=observed)
    observations = read_silver(documents.sparkSession, silver_path)
    predictions = readings.filter(F.col(c.SOURCE) == predicted)
    reports = build_reports(observations.unionByName(predictions), observed, predicted)
    write_reports(reports, root)
    return reports


def publish_history_reports(
    history: DataFrame, readings: DataFrame, root: str
) -> dict[str, DataFrame]:
    """Publish and return the two reports that need no predictions, built from history documents.

    The feed has no country, so each site uses the country of the nearest place in ``readings``. The lookup
    runs after aggregating by site and day, so a site with many documents does not become a hot key.
    """
    scored_readings = with_potential(
        tag_source(history_readings(history), c.HISTORY_FEED)
    )
    site_totals = materialize(
        potential_totals(
            scored_readings, [*c.CITY_DAY, *c.POSITION, c.CONDITION, c.SOURCE]
        ),
        "by-site",
    )
    daily_means = materialize(
        mean_from_totals(with_country(site_totals, readings), CONDITION_DAY_KEYS),
        "daily",
    )
    reports = {
        BEST_WORST_REPORT: find_extreme_days(daily_means),
        CLIMATE_REPORT: climate_report(daily_means),
    }
    write_reports(reports, root)
    return reports


def refresh_best_worst_days(
    batch: DataFrame, batch_id: str, state_path: str, root: str
) -> DataFrame:
    """Incrementally update the best and worst days report with new or late readings, and return the diff.

    ``state_path`` stores every batch's daily totals and each place's best and worst day per month. Only
    the months affected by the batch are recomputed from their totals, and the report is derived from the
    monthly extremes. This avoids scanning earlier readings or the totals of other months.

    The update is idempotent per ``batch_id``. Each returned entry includes its value without this batch
    and whether it is new, kept or moved.
    """
    spark = batch.sparkSession
    group_keys = [_MONTH, *CONDITION_DAY_KEYS]
    batch_totals = potential_totals(
        with_potential(batch), CONDITION_DAY_KEYS
    ).withColumn(_MONTH, F.trunc(c.DAY, "month"))
    totals_table = AppendTable(
        spark, f"{state_path}/totals", batch_totals.schema, [_MONTH]
    )
    totals_table.append(batch_totals, batch_id)
    affected_months = Partitions.of(
        totals_table.read().filter(F.col(LOAD) == batch_id), _MONTH
    )
    affected_totals = totals_table.read(only=affected_months)

    monthly_extremes = find_extreme_days(
        mean_from_totals(affected_totals, group_keys), within=[_MONTH]
    ).drop(c.DAY_TYPE)
    extremes_table = MergeTable(
        spark, f"{state_path}/extremes", monthly_extremes.schema, [_MONTH]
    )
    prepare_change(spark, extremes_table.path, extremes_table.partition_by)
    extremes_table.rewrite(monthly_extremes)
    report = find_extreme_days(extremes_table.read())
    write_reports({BEST_WORST_REPORT: report}, root)

    previous_means = mean_from_totals(
        affected_totals.filter(F.col(LOAD) != batch_id), group_keys
    )
    unaffected_extremes = extremes_table.read().filter(~affected_months.holds_row())
    return diff_reports(
        report, find_extreme_days(previous_means.unionByName(unaffected_extremes))
    )


def _assemble_reports(
    totals: DataFrame, observed: str, predicted: str
) -> dict[str, DataFrame]:
    daily_totals = materialize(totals, "daily")
    _warn_missing_sources(daily_totals, observed, predicted)
    return {
        BEST_WORST_REPORT: find_extreme_days(daily_totals),
        CLIMATE_REPORT: climate_report(daily_totals),
        COMPARISON_REPORT: build_comparison(
            roll_up_comparison_totals(daily_totals, c.PLACE_DAY)
        ),
    }


def _warn_missing_sources(totals: DataFrame, observed: str, predicted: str) -> None:
    for side, source in zip(COMPARISON_SIDES, (observed, predicted)):
        if is_empty(totals.filter(F.isnotnull(f"{side}_count"))):
            log.warning(_MISSING_SOURCE_WARNING, source)
