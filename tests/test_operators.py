"""Compare the generic operators with brute-force results, exercising the code paths for large and skewed data."""

import itertools
import math
import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from meteolake.operators.components import with_component
from meteolake.operators.joins import SALT_COLUMN, lookup, null_safe_join, salt_hot_keys
from meteolake.operators.proximity import (
    GROUP,
    Neighbourhoods,
    join_nearest,
    join_within_distance,
)
from meteolake.operators.quantiles import GROUP_SIZE, order_statistics
from meteolake.operators.ranking import get_latest_records, rank_overall, rank_within
from meteolake.operators.runs import collapse_runs
from tests.support import (
    assert_rows_equal,
    at,
    connected_components,
    great_circle_km,
    to_records,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def skewed_key(rng):
    return rng.choice(["hot", "hot", None, f"cold-{rng.randrange(20)}"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    rng = random.Random(1)
    df = spark.createDataFrame(
        [(skewed_key(rng), n % 50) for n in range(600)], "key string, value int"
    )
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), (None, 3), ("cold-1", 4), ("x", 5)],
        "key string, label int",
    )
    assert_rows_equal(
        lookup(df, lookup_df, ["key"], how), null_safe_join(df, lookup_df, ["key"], how)
    )


def test_salting_distributes_identical_rows_and_replicates_only_hot_keys(spark):
    df = spark.range(0, 6000, numPartitions=12).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    )
    salted_df, replicated_df = salt_hot_keys(df, df.distinct(), ["key"])
    assert (
        salted_df.groupBy("key", SALT_COLUMN).count().agg(F.max("count")).first()[0]
        < 2000 / 2
    )
    assert replicated_df.filter("key IS NOT NULL").count() == 4000


def test_get_latest_records_returns_entire_latest_row_per_key(spark):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        (None, 1, 1, "only"),
    ]
    latest_df = get_latest_records(
        spark.createDataFrame(rows, "key string, time int, id int, value string"),
        ["key"],
        ["time", "id"],
    )
    assert_rows_equal(latest_df, rows[2:])


@pytest.mark.parametrize("window_rows", [10, 10_000])
def test_ranks_within_groups(spark, window_rows):
    rng = random.Random(2)
    rows = [(skewed_key(rng), rng.randrange(4), n) for n in range(500)]
    orderings = {"up": ["score", "id"], "down": [F.desc("score"), "id"]}
    ranked_df = rank_within(
        spark.createDataFrame(rows, "key string, score int, id int"),
        ["key"],
        orderings,
        window_rows,
    )

    def compute_rank(row, sign):
        return sum(
            key == row[0] and (sign * score, n) <= (sign * row[1], row[2])
            for key, score, n in rows
        )

    assert_rows_equal(
        ranked_df, [(*row, compute_rank(row, 1), compute_rank(row, -1)) for row in rows]
    )


@pytest.mark.parametrize("size", [0, 1, 3000])
def test_ranks_overall(spark, size):
    ranked_df = rank_overall(spark.range(size), "rank", [F.desc("id")])
    assert_rows_equal(ranked_df, [(size - n, n) for n in range(size)])


@pytest.mark.parametrize("min_length", [1, 3])
def test_runs_span_day_boundaries_and_gaps(spark, min_length):
    rng = random.Random(3)
    rows, expected = [], []
    for key, change_probability in [("steady", 0.02), ("mixed", 0.3), (None, 0.9)]:
        series, time, value = [], at("1969-12-20 00:00"), 0
        for _ in range(300):
            time += timedelta(hours=rng.choice([1, 1, 1, 2, 3, 60]))
            value = (
                rng.choice([0, 1, None]) if rng.random() < change_probability else value
            )
            series.append((key, time, value))
        runs = [list(run) for _, run in itertools.groupby(series, lambda row: row[2])]
        for run, next_start in zip(runs, [*(run[0][1] for run in runs[1:]), None]):
            expected += [
                (key, run[0][2], run[0][1], run[-1][1], len(run), next_start)
            ] * (len(run) >= min_length)
        rows += series
    series = spark.createDataFrame(rows, "key string, time timestamp, value int")
    assert_rows_equal(
        collapse_runs(series, ["key"], "time", ["value"], min_length), expected
    )


@pytest.mark.parametrize("bucket_width", [1, 7, 1000])
def test_order_statistics_are_exact_for_any_bucket_width(spark, bucket_width):
    rng = random.Random(4)
    rows = [
        (skewed_key(rng), rng.choice([None, 5, rng.randrange(-60, 60)]))
        for _ in range(900)
    ] + [("void", None)]
    ranks = {
        "least": F.lit(1),
        "third": F.ceil(F.col(GROUP_SIZE) / 3),
        "greatest": F.col(GROUP_SIZE),
    }
    df = spark.createDataFrame(rows, "key string, value int")
    actual_df = order_statistics(
        df, ["key"], "value", ranks, bucket_width, {"negative": F.col("value") < 0}
    )

    expected = []
    for group in {key for key, _ in rows}:
        ordered = sorted(
            value for key, value in rows if key == group and value is not None
        )
        stats = (
            [ordered[0], ordered[math.ceil(len(ordered) / 3) - 1], ordered[-1]]
            if ordered
            else [None] * 3
        )
        expected.append(
            (group, len(ordered), sum(value < 0 for value in ordered), *stats)
        )
    assert_rows_equal(actual_df, expected)


def random_positions(rng, count):
    positions = set()
    while len(positions) < count:
        lat, lon, spread = rng.choice(
            [(10, 20, 0.003), (10, 20, 0.6), (0, 180, 0.4), (90, 0, 0.4), (-45, 0, 5)]
        )
        lon += rng.uniform(-180, 180) if lat == 90 else rng.uniform(-spread, spread)
        positions.add(
            (min(90.0, lat + rng.uniform(-spread, spread)), (lon + 180) % 360 - 180)
        )
    return sorted(positions)


def test_join_within_distance_matches_brute_force(spark):
    rng = random.Random(5)
    centres, candidates = (
        [(*point, rng.randrange(2)) for point in random_positions(rng, 150)]
        for _ in range(2)
    )
    pairs_df = join_within_distance(
        spark.createDataFrame(centres, "lat double, lon double, day int"),
        ("lat", "lon"),
        spark.createDataFrame(candidates, "y double, x double, day int"),
        ("y", "x"),
        km=30,
        on=["day"],
    )
    expected = [
        (*a[:2], *b[:2])
        for a in centres
        for b in candidates
        if a[2] == b[2] and great_circle_km(a[:2], b[:2]) <= 30
    ]
    assert_rows_equal(pairs_df.select("lat", "lon", "y", "x"), expected)


@pytest.mark.parametrize("crowded", [25, 1000])
def test_join_nearest_handles_dense_and_sparse_regions(spark, crowded):
    rng = random.Random(6)
    centres = random_positions(rng, 150)
    candidates = random_positions(rng, 200)
    nearest_df = join_nearest(
        spark.createDataFrame(centres * 2, "lat double, lon double"),
        ("lat", "lon"),
        spark.createDataFrame(candidates, "y double, x double"),
        ("y", "x"),
        km=25,
        ties=["y", "x"],
        crowded=crowded,
    )
    closest = {
        centre: min(
            (round(great_circle_km(centre, point) * 1000), point)
            for point in candidates
        )
        for centre in centres
    }
    expected = [
        (*centre, *point)
        for centre, (metres, point) in closest.items()
        if metres <= 25_000
    ]
    assert_rows_equal(nearest_df.select("lat", "lon", "y", "x"), expected)


def test_neighbourhood_groups_contain_each_neighbour_exactly_once(spark):
    positions = random_positions(random.Random(8), 400)
    df = spark.createDataFrame(positions * 2, "lat double, lon double")
    neighbourhoods = Neighbourhoods(df, df, ("lat", "lon"), km=50)
    members_by_group = defaultdict(list)
    neighbours_by_centre = defaultdict(list)
    for row in neighbourhoods.grouped(df.distinct()).collect():
        members_by_group[row[2:]].append(row[:2])
    for row in neighbourhoods.reaching(df.distinct()).collect():
        neighbours_by_centre[row[:2]] += members_by_group[row[2:]]
    actual = sorted(
        (centre, sorted(neighbours))
        for centre, neighbours in neighbours_by_centre.items()
    )
    assert actual == [
        (centre, [point for point in positions if great_circle_km(centre, point) <= 50])
        for centre in positions
    ]


def test_dense_cluster_produces_few_groups(spark):
    points_df = spark.range(20_000).selectExpr(
        "10 + id % 200 / 2000d AS lat", "20 + id div 200 / 1000d AS lon"
    )
    neighbourhoods = Neighbourhoods(points_df, points_df, ("lat", "lon"), km=50)
    assert neighbourhoods.reaching(points_df).select(GROUP).distinct().count() <= 8
    assert neighbourhoods.grouped(points_df).count() == 20_000


def test_point_group_pairs_grow_subquadratically_in_wide_cluster(spark):
    def count_point_group_pairs(num_points):
        points_df = spark.range(num_points).selectExpr(
            "10 + 1.5 * rand(1) AS lat", "20 + 1.5 * rand(99) AS lon"
        )
        return (
            Neighbourhoods(points_df, points_df, ("lat", "lon"), km=50)
            .reaching(points_df)
            .count()
        )

    # With quadratic growth, 4x the points would produce 16x the pairs.
    assert count_point_group_pairs(4000) < 11 * count_point_group_pairs(1000)


def test_connected_components_of_long_chains_stars_and_isolated_nodes(spark):
    rng = random.Random(7)
    nodes = rng.sample(range(-(2**61), 2**61), 1000)
    edges = [
        *itertools.pairwise(nodes[:500]),
        *((nodes[500], leaf) for leaf in nodes[500:700]),
    ]
    edges += [tuple(rng.sample(nodes[700:], 2)) for _ in range(120)]
    labelled_df = with_component(
        spark.createDataFrame([(node,) for node in nodes], "node bigint"),
        "node",
        spark.createDataFrame(edges, "x bigint, y bigint"),
    )
    actual = defaultdict(set)
    for row in to_records(labelled_df):
        actual[row["component"]].add(row["node"])
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, connected_components(nodes, edges))
    )
