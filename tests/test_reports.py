"""Tests for the gold reports, using datasets small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake.operators import queries, reports
from meteolake.operators.potential import source_daily_potential, with_potential
from tests.support import assert_rows_equal, create_dataframe, reading, to_records

# Example rows: city, time, temperature, humidity, condition and source.
EXAMPLE_READINGS = [
    ("New York", "2025-10-23 10:00", 20.0, 50, "Clear", "API"),
    ("New York", "2025-10-23 11:00", 22.0, 40, "Clear", "API"),
    ("New York", "2025-10-24 10:00", 10.0, 95, "Heavy Rain", "API"),
    ("New York", "2025-10-25 10:00", 25.0, 30, "Sunny", "API"),
    ("Los Angeles", "2025-10-23 10:00", 28.0, 30, "Sunny", "API"),
    ("Los Angeles", "2025-10-24 10:00", 26.0, 35, "Sunny", "API"),
    ("Los Angeles", "2025-10-24 10:00", 27.0, 30, "Sunny", "Model"),
]


@pytest.fixture(params=["silver types", "loose types"])
def example(spark, request):
    rows = [
        reading(*row[:4], pais="USA", descripcion_clima=row[4], fuente_dato=row[5])
        for row in EXAMPLE_READINGS
    ]
    readings_df = create_dataframe(spark, "readings", rows)
    loose_type_casts = {
        c.DAY: F.col(c.DAY).cast("string"),
        c.HUMIDITY: F.col(c.HUMIDITY).cast("double"),
    }
    return (
        readings_df
        if request.param == "silver types"
        else readings_df.withColumns(loose_type_casts)
    )


def cast_day_to_string(report_df):
    return report_df.withColumn(c.DAY, F.col(c.DAY).cast("string"))


def test_best_worst_days_on_example_data(example):
    expected = [
        ("Los Angeles", "USA", "2025-10-23", 25.0, c.BEST_DAY, "Sunny"),
        ("Los Angeles", "USA", "2025-10-24", 23.25, c.WORST_DAY, "Sunny"),
        ("New York", "USA", "2025-10-25", 22.0, c.BEST_DAY, "Sunny"),
        ("New York", "USA", "2025-10-24", 0.5, c.WORST_DAY, "Heavy Rain"),
    ]
    assert_rows_equal(cast_day_to_string(reports.best_worst_days(example)), expected)


def test_climate_potential_averages_daily_means(example):
    expected = [
        ("Clear", "USA", 16.5, 16.5),
        ("Heavy Rain", "USA", 0.5, 0.5),
        ("Sunny", "USA", 70.25 / 3, 22.0),
    ]
    assert_rows_equal(reports.climate_potential(example), expected)


def test_prediction_comparison_on_example_data(example):
    expected = [
        ("New York", "USA", "2025-10-23", 16.5, None, None),
        ("New York", "USA", "2025-10-24", 0.5, None, None),
        ("New York", "USA", "2025-10-25", 22.0, None, None),
        ("Los Angeles", "USA", "2025-10-23", 25.0, None, None),
        ("Los Angeles", "USA", "2025-10-24", 22.5, 24.0, -1.5),
    ]
    assert_rows_equal(
        cast_day_to_string(reports.prediction_comparison(example)), expected
    )


def reading_on_day(day, temperature, condition="Clear"):
    return reading(
        time=f"2024-03-0{day} 10:00",
        temperature=temperature,
        humidity=0,
        descripcion_clima=condition,
    )


@pytest.mark.parametrize(
    ("rows", "best", "worst"),
    [
        pytest.param(
            [reading_on_day(1, 5.0)], 1, None, id="a lone day is only the best"
        ),
        pytest.param(
            [reading_on_day(1, 5.0), reading_on_day(1, 1.0, "Rain")],
            1,
            1,
            id="one date is both under two conditions",
        ),
        pytest.param(
            [
                reading_on_day(3, 9.0),
                reading_on_day(2, 9.0),
                reading_on_day(5, 1.0),
                reading_on_day(4, 1.0),
            ],
            2,
            4,
            id="ties go to the earlier date",
        ),
        pytest.param(
            [reading_on_day(1, 0.3), reading_on_day(2, 0.1 + 0.2)],
            1,
            None,
            id="summation noise breaks no tie",
        ),
        pytest.param(
            [reading_on_day(1, -50.0), reading_on_day(2, None)],
            1,
            2,
            id="a day without a score is the worst",
        ),
        pytest.param(
            [reading_on_day(1, float("inf")), reading_on_day(2, float("nan"))],
            2,
            1,
            id="NaN is the highest",
        ),
        pytest.param(
            [reading_on_day(1, float("nan"))], 1, None, id="a lone NaN is listed once"
        ),
    ],
)
def test_best_worst_days_edge_cases(spark, rows, best, worst):
    report_df = reports.best_worst_days(
        create_dataframe(spark, "readings", rows)
    ).select(c.DAY_TYPE, c.DAY)
    assert_rows_equal(
        report_df,
        [
            (day_type, date(2024, 3, day))
            for day_type, day in ((c.BEST_DAY, best), (c.WORST_DAY, worst))
            if day
        ],
    )


POTENTIAL_COMPARISON_VALUES = {
    c.OBSERVED_POTENTIAL: 0.0,
    c.PREDICTED_POTENTIAL: 1.0,
    c.DIFFERENCE: -1.0,
}


@pytest.mark.parametrize(
    ("sources", "expected"),
    [
        (["API"], {"API": 0.0}),
        (["Model", "Volunteer"], {"Model": 0.0, "Volunteer": 1.0}),
        (["API", "Model"], POTENTIAL_COMPARISON_VALUES),
        (
            ["API", "Model", "api", "v1.2", None],
            POTENTIAL_COMPARISON_VALUES | {"api": 2.0, "v1.2": 3.0, "null": 4.0},
        ),
    ],
)
def test_compare_all_sources_returns_one_column_per_source(spark, sources, expected):
    rows = [
        reading(temperature=float(n), humidity=0, fuente_dato=source)
        for n, source in enumerate(sources)
    ]
    report_df = reports.compare_all_sources(
        source_daily_potential(
            with_potential(create_dataframe(spark, "readings", rows))
        )
    )
    assert to_records(report_df) == [
        {name: rows[0][name] for name in c.PLACE_DAY} | expected
    ]


def test_dynamic_pivot_matches_fixed_schema_comparison(spark, lake):
    fixed_schema_df = queries.rename_columns(spark, lake)
    assert_rows_equal(
        queries.pivot_sources(spark, lake).select(*fixed_schema_df.columns),
        fixed_schema_df,
    )


def test_daily_potential_ranking_is_sorted_by_overall_rank(spark, lake):
    ranking = queries.daily_potential_ranking(spark, lake).toArrow()
    assert ranking["overall_rank"].to_pylist() == list(range(1, len(ranking) + 1))
    keys = [*c.PLACE_DAY, c.CONDITION]
    assert to_records(
        queries.sort_daily_potential(spark, lake).toArrow().select(keys)
    ) == to_records(ranking.select(keys))
