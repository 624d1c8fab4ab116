"""Cluster places into climate zones."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake.functions.measures import nine_decimals
from meteolake.operators.observations import MEAN_POTENTIAL, observations
from meteolake.sources.scratch import materialize

log = logging.getLogger(__name__)

FEATURES = ("mean_temperature", "sd_temperature", "mean_humidity")


def climate_zones(
    readings: DataFrame,
    num_zones: int = 5,
    min_observations: int = 30,
    seed: int = 1,
    max_wcss_ratio: float = 0.55,
    starts: int = 10,
) -> DataFrame:
    """Cluster places with k-means on standardised mean temperature, its standard deviation and mean humidity.

    Zones are numbered from 1, coldest first. No zone is empty unless there are fewer distinct climates than
    zones, and every place is closest to its own zone's centroid. Places below ``min_observations`` are excluded.

    K-means is restarted while the within-cluster sum of squares (WCSS) exceeds ``max_wcss_ratio`` of the total
    sum of squares. If none of the ``starts`` runs meets that threshold, the best is used and a warning is logged.
    """
    places = materialize(
        observations(readings)
        .groupBy(*c.PLACE)
        .agg(
            F.count("*").alias("rows"),
            F.avg(c.TEMPERATURE).alias("mean_temperature"),
            F.stddev_pop(c.TEMPERATURE).alias("sd_temperature"),
            F.avg(c.HUMIDITY).alias("mean_humidity"),
            F.avg(c.POTENTIAL).alias(MEAN_POTENTIAL),
        )
        .filter(F.col("rows") >= min_observations)
        .drop("rows"),
        "climates",
    )
    # Round so that floating-point summation noise in a constant feature is not scaled up to unit variance.
    features = [nine_decimals(F.col(name)) for name in FEATURES]
    place_count, means, stddevs = places.agg(
        F.count("*"),
        F.array(*map(F.avg, features)),
        F.array(*map(F.stddev_pop, features)),
    ).first()
    if place_count == 0:
        return places.withColumn("zone", F.lit(None).cast("int"))
    scaled_features = [
        (feature - mean) / (stddev or 1.0)
        for feature, mean, stddev in zip(features, means, stddevs)
    ]
    points = places.withColumn("point", F.array(*scaled_features))

    fits = []
    max_wcss = max_wcss_ratio * place_count * sum(map(bool, stddevs))
    for attempt in range(starts):
        fits.append(
            _run_kmeans(
                points, _first_centres(points, num_zones, seed + attempt), num_zones
            )
        )
        if min(fits)[0] <= max_wcss:
            break
    else:
        log.warning(
            "The places form no compact zones: over %s of their variance lies within zones.",
            max_wcss_ratio,
        )
    _, centroids = min(fits)
    return points.select(
        *places.columns,
        (_nearest_centroid(sorted(centroids))["zone"] + 1).alias("zone")
    )


def _first_centres(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    vectors = points.select(array_to_vector(F.col("point")).alias("features"))
    return [
        centroid.tolist()
        for centroid in KMeans(k=k, seed=seed, initSteps=k)
        .fit(vectors)
        .clusterCenters()
    ]


def _run_kmeans(
    points: DataFrame, centroids: list[list[float]], k: int
) -> tuple[float, list[list[float]]]:
    """Run Lloyd's algorithm until the cluster assignments stop changing. Return the WCSS and the centroids.

    An empty cluster is reinitialised at the point furthest from its assigned centroid. Centroid updates
    and reinitialisation both reduce the WCSS, so the loop terminates.
    """
    while True:
        point = F.col("point")
        clusters = points.select(
            point, _nearest_centroid(centroids).alias("own")
        ).groupBy("own.zone")
        clusters = clusters.agg(
            F.array(*(F.avg(point[axis]) for axis in range(len(FEATURES)))).alias(
                "mean"
            ),
            F.sum("own.distance").alias("spread"),
            F.when(
                F.min(point) != F.max(point), F.max(F.struct("own.distance", point))
            ).alias("furthest"),
        ).collect()
        new_centroids = [cluster.mean for cluster in sorted(clusters)]
        furthest_points = [cluster.furthest for cluster in clusters if cluster.furthest]
        if len(new_centroids) < k and furthest_points:
            new_centroids.append(max(furthest_points).point)
        elif points.filter(
            _nearest_centroid(new_centroids)["zone"]
            != _nearest_centroid(centroids)["zone"]
        ).isEmpty():
            return sum(cluster.spread for cluster in clusters), new_centroids
        centroids = new_centroids


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and that centroid's index as ``zone``."""
    sq_dists = (
        sum((F.col("point")[axis] - x) ** 2 for axis, x in enumerate(centroid))
        for centroid in centroids
    )
    candidates = [
        F.struct(dist.alias("distance"), F.lit(zone).alias("zone"))
        for zone, dist in enumerate(sq_dists)
    ]
    return F.array_min(F.array(*candidates))
