"""Tests that compare distance-based queries with brute-force reference implementations."""

import itertools
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from meteolake.analytics import queries
from meteolake.catalog import discover_queries
from tests.support import (
    assert_query_matches_sql,
    assert_rows_equal,
    connected_components,
    current_document,
    delivered,
    great_circle_km,
    history_document,
    reading,
    to_records,
    run_sql,
    write_lake,
)


def test_potential_map_matches_brute_force_over_global_grid(spark, lake):
    sql = """
        SELECT latitud, longitud, avg(mean_potential) FROM daily_means JOIN place_positions USING (ciudad, pais)
        GROUP BY ciudad, pais, latitud, longitud
    """
    lats, lons = np.meshgrid(np.arange(-360, 361) / 4, np.arange(-720, 720) / 4)
    sin_lats = np.sin(np.radians(lats))
    cos_lats = np.cos(np.radians(lats))
    neighbours_by_point = defaultdict(list)
    for lat, lon, value in (
        row.values()
        for row in to_records(run_sql(lake, sql, uses="daily_means, place_positions"))
    ):
        lat_rad = np.radians(lat)
        delta_lon_rad = np.radians(lons - lon)
        cos_angle = np.sin(lat_rad) * sin_lats + np.cos(lat_rad) * cos_lats * np.cos(
            delta_lon_rad
        )
        within_radius = cos_angle >= np.cos(50 / 6371)
        for point in zip(lats[within_radius].tolist(), lons[within_radius].tolist()):
            neighbours_by_point[point].append(
                (great_circle_km(point, (lat, lon)), value)
            )

    expected = []
    for point, neighbours in neighbours_by_point.items():
        distances, values = np.array(neighbours).T
        expected.append(
            (
                *point,
                len(neighbours),
                distances.min(),
                np.average(values, weights=distances.clip(1) ** -2),
            )
        )
    assert_rows_equal(queries.potential_map(spark, lake), expected)


def events_by_brute_force(lake):
    sql = "SELECT * FROM low_days LEFT JOIN place_positions USING (ciudad, pais) ORDER BY fecha_analisis"
    positions = {
        (row["fecha_analisis"], row["ciudad"], row["pais"]): (
            row["latitud"],
            row["longitud"],
        )
        for row in to_records(run_sql(lake, sql, uses="low_days, place_positions"))
    }
    edges = [
        (node, next_day_node)
        for node in positions
        if (next_day_node := (node[0] + timedelta(1), *node[1:])) in positions
    ]
    for _, day_nodes in itertools.groupby(
        (node for node in positions if positions[node][0] is not None),
        lambda node: node[0],
    ):
        edges += [
            (a, b)
            for a, b in itertools.combinations(day_nodes, 2)
            if great_circle_km(positions[a], positions[b]) <= 50
        ]
    return [
        (*min(event), max(event)[0], len({node[1:] for node in event}), len(event))
        for event in connected_components(positions, edges)
    ]


def test_low_potential_events_match_brute_force(spark, lake):
    assert_rows_equal(
        queries.low_potential_events(spark, lake), events_by_brute_force(lake)
    )


@pytest.mark.usefixtures("as_if_large")
def test_low_potential_events_stay_connected_across_partitions(spark, data_root):
    lake = str(data_root / "sf0.1")
    assert_rows_equal(
        queries.low_potential_events(spark, lake), events_by_brute_force(lake)
    )


@pytest.fixture(scope="module")
def crowded_lake(tmp_path_factory):
    """Build a lake with hundreds of positions in dense and sparse clusters at the edge of each other's search radius."""
    rng = random.Random(9)

    def sample_position(*clusters):
        lat, spread = rng.choice(clusters)
        return lat + rng.uniform(-spread, spread), 20 + rng.uniform(-spread, spread)

    def sample_observation():
        time = f"2024-03-0{rng.randint(1, 6)} 10:00:00"
        return rng.choice(["Alba"] * 9 + ["Brea"]), time, rng.randrange(60) / 2

    readings, current_docs, history_docs = [], [], []
    for index in range(700):
        lat, lon = sample_position((10, 0.002), (10.45, 0.002), (10.6, 0.3))
        readings += [
            reading(
                f"Place {index}", *sample_observation()[1:], latitud=lat, longitud=lon
            )
            for _ in range(4)
        ]
        lat, lon = sample_position((10, 0.002), (10.2, 0.2))
        current_docs.append(
            delivered(
                index,
                "2024-03-09",
                current_document(*sample_observation(), lat=lat, lon=lon),
            )
        )
        lat, lon = sample_position(
            (10, 0.002), (10.03, 0.002), (9.775, 0.002), (10.2, 0.4)
        )
        history_docs.append(
            delivered(
                index,
                "2024-03-09",
                history_document(*sample_observation(), lat=lat, lon=lon),
            )
        )
    return write_lake(
        tmp_path_factory.mktemp("crowded"),
        readings=readings,
        current_docs=current_docs,
        history_docs=history_docs,
    )


@pytest.mark.parametrize(
    "name", ["match_history_sites", "neighbour_check", "feed_agreement"]
)
def test_spatial_joins_match_brute_force_on_clustered_data(spark, crowded_lake, name):
    assert_query_matches_sql(discover_queries()[name], spark, crowded_lake)


@pytest.mark.usefixtures("as_if_large")
def test_feed_agreement_matches_brute_force_on_clustered_data_without_broadcast(
    spark, crowded_lake
):
    assert_query_matches_sql(discover_queries()["feed_agreement"], spark, crowded_lake)


def test_low_potential_events_match_brute_force_on_clustered_data(spark, crowded_lake):
    assert_rows_equal(
        queries.low_potential_events(spark, crowded_lake),
        events_by_brute_force(crowded_lake),
    )
