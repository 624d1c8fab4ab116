"""Tests for model output coverage, accuracy on held-out days, and absence of data leakage."""

import random
from datetime import date, timedelta
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake.models import forecasting, imputation, place_effects, queries, zones
from meteolake.models.queries import CUTOFF
from meteolake.sources.lake import read_table
from tests.support import (
    assert_rows_equal,
    at,
    connected_components,
    create_dataframe,
    reading,
    to_records,
    run_sql,
    write_lake,
)


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1"])
def realistic_lake(data_root, request):
    return str(data_root / request.param)


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_forecast_beats_persistence_baseline(spark, realistic_lake):
    result = queries.forecast_potential(spark, realistic_lake).dropna().toPandas()
    assert rmse(result.forecast - result.actual) < 0.93 * rmse(
        result.previous - result.actual
    )


def test_corrected_predictions_beat_raw_predictions(spark, realistic_lake):
    result = queries.correct_predictions(spark, realistic_lake).dropna().toPandas()
    assert rmse(result.corrected - result.observed) < 0.8 * rmse(
        result.predicted - result.observed
    )


def test_imputed_humidity_beats_mean_baseline(spark, realistic_lake):
    sql = f"SELECT avg(humedad_porcentaje) FROM observations WHERE fecha_analisis < '{CUTOFF}'"
    mean = run_sql(realistic_lake, sql, uses="observations")[0][0].as_py()
    result = (
        queries.impute_humidity(spark, realistic_lake)
        .where(F.col(c.HUMIDITY).between(0, 100))
        .toArrow()
        .to_pandas()
    )
    assert rmse(result.estimated_humidity - result[c.HUMIDITY]) < 0.5 * rmse(
        mean - result[c.HUMIDITY]
    )


def test_condition_classifier_beats_majority_class_baseline(spark, realistic_lake):
    result = (
        queries.classify_condition(spark, realistic_lake)
        .where(F.col(c.CONDITION) != "")
        .toArrow()
        .to_pandas()
    )
    baseline = result[c.CONDITION].value_counts(normalize=True).max()
    assert (result.inferred_condition == result[c.CONDITION]).mean() > baseline + 0.25


def test_every_observed_day_has_finite_next_day_forecast(spark, lake):
    sql = f"""
        SELECT *
        FROM (SELECT ciudad, pais, fecha_analisis + 1 AS fecha_analisis, mean_potential AS previous FROM daily_means)
        LEFT JOIN daily_means USING (ciudad, pais, fecha_analisis) WHERE fecha_analisis >= '{CUTOFF}'
    """
    result = queries.forecast_potential(spark, lake).toArrow()
    assert_rows_equal(
        result.drop_columns("forecast"), run_sql(lake, sql, uses="daily_means")
    )
    assert np.isfinite(result["forecast"]).all()


def test_forecast_to_gold_uses_forecasts_as_predicted_values(spark, lake):
    sql = f"FROM daily_means WHERE fecha_analisis >= '{CUTOFF}'"
    observed = {
        tuple(row.values())[:3]: row["mean_potential"]
        for row in to_records(run_sql(lake, sql, "daily_means"))
    }
    predicted = {
        row[:3]: row.forecast
        for row in queries.forecast_potential(spark, lake).collect()
    }
    errors = {
        key: observed[key] - predicted[key]
        for key in observed.keys() & predicted.keys()
    }
    expected = [
        (*key, observed.get(key), predicted.get(key), errors.get(key))
        for key in observed | predicted
    ]
    assert_rows_equal(queries.forecast_to_gold(spark, lake), expected)


def test_every_predicted_day_has_finite_correction(spark, lake):
    sql = f"""
        SELECT
            ciudad, pais, fecha_analisis,
            avg(potential) FILTER (fuente_dato = 'Model') AS predicted, avg(potential) FILTER (fuente_dato = 'API')
        FROM sound_readings WHERE fecha_analisis >= '{CUTOFF}' GROUP BY ALL HAVING predicted IS NOT NULL
    """
    result = queries.correct_predictions(spark, lake).toArrow()
    assert_rows_equal(
        result.drop_columns("corrected"), run_sql(lake, sql, uses="sound_readings")
    )
    assert np.isfinite(result["corrected"]).all()


def test_every_non_training_reading_has_valid_imputed_humidity(spark, lake):
    sql = f"""
        SELECT ciudad, pais, fecha_hora_medicion, fecha_analisis, temperatura_celsius, humedad_porcentaje FROM readings
        WHERE fuente_dato = 'API' AND ciudad IS NOT NULL AND pais IS NOT NULL AND fecha_analisis IS NOT NULL
            AND temperatura_celsius BETWEEN -90 AND 60
            AND (fecha_analisis < '{CUTOFF}' AND humedad_porcentaje BETWEEN 0 AND 100) IS NOT TRUE
    """
    result = queries.impute_humidity(spark, lake).toArrow()
    assert_rows_equal(
        result.drop_columns(["estimated_humidity", "estimated_potential"]),
        run_sql(lake, sql),
    )
    result = result.to_pandas()
    assert result.estimated_humidity.between(0, 100).all()
    assert np.allclose(
        result.estimated_potential,
        result[c.TEMPERATURE] - 0.1 * result.estimated_humidity,
    )


def test_every_non_training_observation_gets_known_condition_label(spark, lake):
    is_training = f"(fecha_analisis < '{CUTOFF}' AND descripcion_clima <> '')"
    sql = "SELECT ciudad, pais, fecha_hora_medicion, fecha_analisis, descripcion_clima FROM observations WHERE "
    result = queries.classify_condition(spark, lake).toArrow()
    non_training_rows = run_sql(
        lake, f"{sql}{is_training} IS NOT TRUE", uses="observations"
    )
    assert_rows_equal(result.drop_columns("inferred_condition"), non_training_rows)
    training_labels = run_sql(lake, sql + is_training, uses="observations")[
        c.CONDITION
    ].to_pylist()
    assert set(result["inferred_condition"].to_pylist()) <= set(training_labels)


@pytest.mark.parametrize(
    ("model", "secret", "changed", "answer"),
    [
        (
            forecasting.correct_predictions,
            c.TEMPERATURE,
            f"{c.TEMPERATURE} / 2",
            "corrected",
        ),
        (imputation.impute_humidity, c.HUMIDITY, "0", "estimated_humidity"),
        (imputation.classify_condition, c.CONDITION, "'Other'", "inferred_condition"),
    ],
)
def test_held_out_values_do_not_leak_into_predictions(
    spark, sample_lake, model, secret, changed, answer
):
    readings_df = read_table(spark, sample_lake, "readings")
    is_held_out = (F.col(c.DAY) >= CUTOFF) & (F.col(c.SOURCE) == c.OBSERVED)
    perturbed_df = readings_df.withColumn(
        secret, F.when(is_held_out, F.expr(changed)).otherwise(F.col(secret))
    )
    assert_rows_equal(
        *(
            model(df, CUTOFF).select(*c.PLACE_DAY, answer)
            for df in (perturbed_df, readings_df)
        )
    )


def test_forecast_depends_only_on_past_observations(spark, sample_lake):
    readings_df = read_table(spark, sample_lake, "readings")
    day = date(2024, 3, 10)
    past_df = readings_df.where((F.col(c.DAY) < day) & (F.col(c.SOURCE) == c.OBSERVED))
    forecasts = (
        forecasting.forecast_next_day(df, CUTOFF) for df in (past_df, readings_df)
    )
    assert_rows_equal(
        *(
            forecast_df.where(F.col(c.DAY) <= day).drop("actual")
            for forecast_df in forecasts
        )
    )


@pytest.mark.parametrize(
    ("model", "expected"),
    [
        (forecasting.forecast_next_day, 15.0),
        (forecasting.correct_predictions, 15.0),
        (imputation.impute_humidity, 15.0),
        (imputation.classify_condition, "Clear"),
    ],
)
def test_model_predicts_for_unseen_place_from_single_training_row(
    spark, model, expected
):
    unseen_place_rows = [
        reading("New", presion_milibares=None),
        reading("New", fuente_dato="Model"),
    ]
    rows = [reading(time="2024-02-01 10:00"), *unseen_place_rows]
    assert_rows_equal(
        [
            row[-1:]
            for row in model(
                create_dataframe(spark, "readings", rows), CUTOFF
            ).collect()
        ],
        [(expected,)],
    )


def assert_valid_zones(places):
    features = places[list(zones.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0).replace(0, 1)
    centroids = scaled.groupby(places.zone).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == list(
        range(1, min(5, len(scaled.drop_duplicates())) + 1)
    )
    assert centroids.mean_temperature.is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) + 1 == places.zone).all()
    assert squared_distances.min(axis=1).sum() <= 0.5 * (scaled**2).to_numpy().sum()


def test_zones_are_compact_and_numbered_by_ascending_temperature(spark, realistic_lake):
    sql = """
        SELECT
            ciudad, pais, avg(temperatura_celsius), stddev_pop(temperatura_celsius), avg(humedad_porcentaje),
            avg(potential)
        FROM observations GROUP BY ALL HAVING count(*) >= 30
    """
    places_df = queries.climate_zones(spark, realistic_lake)
    assert_rows_equal(
        places_df.drop("zone"), run_sql(realistic_lake, sql, uses="observations")
    )
    assert_valid_zones(places_df.toPandas())


@pytest.mark.parametrize(
    "temperatures",
    [[20.0] * 3, [1.0, 2.0, 2.0, 9.0], [0.0] * 40 + [0.001, 0.05, 2.0, 60.0]],
)
def test_zone_count_matches_distinct_climate_count(spark, temperatures):
    rows = [
        reading(f"Place {n}", temperature=value) for n, value in enumerate(temperatures)
    ]
    assert_valid_zones(
        zones.climate_zones(
            create_dataframe(spark, "readings", rows), min_observations=1
        ).toPandas()
    )


def test_clustering_converges_without_empty_zones_from_poor_initial_centroids(
    spark, monkeypatch
):
    monkeypatch.setattr(
        zones, "_first_centres", lambda *_: [[90.0 * n, 0.0, 0.0] for n in range(5)]
    )
    rows = [reading(f"Place {n}", temperature=1.3**n) for n in range(14)]
    assert_valid_zones(
        zones.climate_zones(
            create_dataframe(spark, "readings", rows), min_observations=1
        ).toPandas()
    )


def levels_by_least_squares(lake):
    daily = run_sql(lake, "FROM daily_means", uses="daily_means").to_pandas()
    edges = [
        ((row.ciudad, row.pais), (row.pais, row.fecha_analisis))
        for row in daily.itertuples()
    ]
    expected = []
    for component in connected_components(
        [node for edge in edges for node in edge], edges
    ):
        rows = daily[[place in component for place, _ in edges]]
        cities, days = (np.unique(rows[name]) for name in (c.CITY, c.DAY))
        design = np.hstack(
            [rows[[c.CITY]].to_numpy() == cities, rows[[c.DAY]].to_numpy() == days]
        )
        zero_sum_constraint = [0] * len(cities) + [1] * len(days)
        levels = np.linalg.lstsq(
            np.vstack([design, zero_sum_constraint]),
            [*rows.mean_potential, 0],
            rcond=None,
        )[0]
        for city, level in zip(cities, levels):
            city_rows = rows[rows.ciudad == city]
            expected.append(
                (
                    city,
                    city_rows.pais.iat[0],
                    len(city_rows),
                    city_rows.mean_potential.mean(),
                    level,
                )
            )
    return expected


def exact_levels(spark, lake):
    return place_effects.adjusted_potential(
        read_table(spark, lake, "readings"), accuracy=1e-7
    )


def test_adjusted_potential_matches_least_squares_solution(spark, lake):
    assert_rows_equal(exact_levels(spark, lake), levels_by_least_squares(lake))


@pytest.fixture
def chained_lake(tmp_path):
    """Write a lake with two chains of places, each overlapping the next by one day, plus two isolated places."""
    rng = random.Random(1)
    days = {f"Link {n}": (n, n + 1) for n in (*range(7), *range(10, 13))} | {
        "Apart": (20, 25),
        "Once": (30,),
    }
    start = at("2024-01-01 12:00")
    rows = [
        reading(city, start + timedelta(day), rng.uniform(0, 30))
        for city in days
        for day in days[city]
    ]
    return write_lake(tmp_path, readings=rows)


@pytest.mark.usefixtures("as_if_large")
def test_adjusted_potential_handles_sparsely_connected_places(spark, chained_lake):
    assert_rows_equal(
        exact_levels(spark, chained_lake), levels_by_least_squares(chained_lake)
    )


def test_adjusted_potential_converges_quickly_on_long_chain_of_places(spark, tmp_path):
    rng = random.Random(2)
    start = at("2018-01-01 12:00")
    days = {f"Link {n}": range(7 * n, 7 * n + rng.randint(8, 12)) for n in range(300)}
    rows = [
        reading(city, start + timedelta(day), rng.uniform(0, 30))
        for city in days
        for day in days[city]
    ]
    lake = write_lake(tmp_path, readings=rows)
    with patch.object(
        place_effects, "_conjugate_step", wraps=place_effects._conjugate_step
    ) as step_spy:
        levels = {
            row.ciudad: row.adjusted_potential
            for row in queries.adjusted_place_potential(spark, lake).collect()
        }
    assert levels == pytest.approx(
        {row[0]: row[-1] for row in levels_by_least_squares(lake)}, abs=1e-3
    )
    assert step_spy.call_count < 25
