"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from meteolake import columns as c
from meteolake.analytics.conditions import condition_penalty
from meteolake.catalog import discover_queries
from meteolake.operators import reports
from meteolake.operators.observations import daily_means
from meteolake.operators.ranking import get_latest_records
from meteolake.plans import gold
from meteolake.sources.lake import read_table
from tests.support import get_query_plan, run_once, written_plans

# These queries use Python UDFs for Unicode normalization or NumPy. All others run entirely in the JVM.
PYTHON_UDF_QUERIES = {
    "place_spellings",
    "condition_spellings",
    "curate_readings",
    "publish_curated_gold",
    "low_potential_events",
    "adjusted_place_potential",
}


@pytest.fixture
def readings(spark, sample_lake):
    return read_table(spark, sample_lake, "readings")


@pytest.mark.parametrize("name", discover_queries())
def test_plans_avoid_cross_joins_and_unaggregated_single_partition_shuffles(
    spark, sample_lake, name
):
    _, plans = run_once(discover_queries()[name], spark, sample_lake)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plans
    )
    assert all(
        "partial_" in exchange_child
        for exchange_child in re.findall(r"Exchange SinglePartition.*\n(.*)", plans)
    )
    assert bool(re.search("EvalPython|InPandas|InArrow", plans)) == (
        name in PYTHON_UDF_QUERIES
    )


@pytest.mark.parametrize(
    ("report", "shuffles"),
    [
        (reports.best_worst_days, 2),
        (reports.climate_potential, 2),
        (reports.prediction_comparison, 1),
    ],
)
def test_report_uses_only_aggregations_and_scans_six_columns(
    readings, report, shuffles
):
    plan = get_query_plan(report(readings), "formatted")
    assert (
        re.findall(r"Arguments: (\w+partitioning)", plan)
        == ["hashpartitioning"] * shuffles
    )
    assert "Window" not in plan
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert len(read_schema.split(",")) == 6


def test_observation_filters_are_pushed_down(readings):
    (pushed_filters,) = re.findall(
        "PushedFilters: (.*)", get_query_plan(daily_means(readings), "formatted")
    )
    assert f"EqualTo({c.SOURCE},{c.OBSERVED})" in pushed_filters
    assert all(f"IsNotNull({name})" in pushed_filters for name in c.PLACE_DAY)
    assert all(
        f"LessThanOrEqual({name}," in pushed_filters
        for name in (c.TEMPERATURE, c.HUMIDITY)
    )


def test_get_latest_records_applies_window_group_limit_before_shuffle(readings):
    plan = get_query_plan(get_latest_records(readings, c.PLACE, by=[c.LOADED_AT]))
    (exchange_child,) = re.findall(r"Exchange .*\n(.*)", plan)
    assert re.search("WindowGroupLimit .* 1, Partial", exchange_child)


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_with_precomputed_counts_avoids_extra_scan(spark, readings):
    with written_plans(spark) as plans:
        plans.append(get_query_plan(condition_penalty(readings)))
    assert (
        len(re.findall(rf"FileScan parquet \[[^\]]*{c.TEMPERATURE}", "\n".join(plans)))
        == 2
    )


def test_publish_reports_scans_readings_once(spark, readings, tmp_path):
    with written_plans(spark) as plans:
        gold.publish_reports(readings, str(tmp_path))
    assert (
        len(re.findall(rf"FileScan parquet \[[^\]]*{c.TEMPERATURE}", "\n".join(plans)))
        == 1
    )
