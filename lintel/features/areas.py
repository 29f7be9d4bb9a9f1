"""K-means clustering of homes into geographic areas. An area's listing count is used as its desirability score."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lintel.functions.draws import SEED
from lintel.functions.literals import collection_literal, sql_double
from lintel.functions.parsing import MAX_FIT_VALUE
from lintel.functions.prices import clamp
from lintel.support.frames import with_columns_evaluated_once
from lintel.support.parallel import cached_in_fixed_order

Point = list[float]

NUM_AREAS = 20
MAX_ITERATIONS = 300
# K-means has converged once no centroid moves further than this.
TOLERANCE_DEGREES = 0.01
# Maximum distance between a final centroid and the mean of its training rows.
MAX_DRIFT_DEGREES = 0.05


@dataclass(frozen=True)
class AreaClusters:
    """Cluster centroids as [latitude, longitude] in ascending order, and the listing count of each cluster."""

    centres: list[Point]
    sizes: list[int]

    @classmethod
    def fit(cls, listings_df: DataFrame, num_areas: int = NUM_AREAS) -> AreaClusters:
        """Fit centroids on the `is_train` rows. Cluster sizes count all rows, since they cannot leak the price."""
        train_df = listings_df.filter("is_train")
        centroids = _fit_kmeans(train_df, num_areas)
        if not centroids:
            return cls([], [])
        # Computing the sizes also validates the clustering. MLlib can return empty or too few clusters when points are
        # nearly identical; in that case, seed new clusters from the farthest points and iterate until convergence.
        for _ in range(MAX_ITERATIONS):
            sizes, means = _compute_cluster_stats(listings_df, centroids)
            model = cls(
                centroids,
                [sizes.get(cluster_id, 1) for cluster_id in range(len(centroids))],
            )
            new_centroids = (
                _find_farthest_points(train_df, centroids, num_areas - len(means))
                if len(means) < num_areas
                else []
            )
            drift = max(
                math.dist(mean, centroids[cluster_id])
                for cluster_id, mean in means.items()
            )
            if (
                len(means) == len(centroids)
                and not new_centroids
                and drift < MAX_DRIFT_DEGREES
            ):
                break
            centroids = sorted([*means.values(), *new_centroids])
        return model

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `geo_cluster` (index of the nearest centroid) and `geo_desirability` (that cluster's fitted size)."""
        clustered_df = df.withColumn("geo_cluster", _nearest_centroid(self.centres))
        return clustered_df.withColumn(
            "geo_desirability",
            F.get(collection_literal(self.sizes, "array<bigint>"), "geo_cluster"),
        )

    def with_centres(self, df: DataFrame) -> DataFrame:
        """Add the centroid coordinates of each row's `geo_cluster`."""
        centroid = F.get(
            collection_literal(self.centres, "array<array<double>>"), "geo_cluster"
        )
        return df.withColumns(
            {"centre_latitude": centroid[0], "centre_longitude": centroid[1]}
        )


def _fit_kmeans(train_df: DataFrame, num_areas: int) -> list[Point]:
    """Run MLlib k-means on the distinct coordinates, weighted by listing count, so a repeated address is one row.

    Initialization samples from the points ordered by a hash of their coordinates. Extreme coordinates that would
    overflow when squared are clamped for this initial fit only; the centroids are then refined on unclamped rows.
    """
    clamped_cols = (
        clamp(F.col(name), -MAX_FIT_VALUE, MAX_FIT_VALUE).alias(name)
        for name in ("latitude", "longitude")
    )
    points_df = train_df.groupBy(*clamped_cols).count()
    with cached_in_fixed_order(
        points_df, ["latitude", "longitude"], train_df.count()
    ) as cached:
        if len(first_points := cached.rows.take(num_areas + 1)) <= num_areas:
            return sorted([point.latitude, point.longitude] for point in first_points)
        vectors_df = cached.rows.select(
            array_to_vector(F.array("latitude", "longitude")).alias("features"), "count"
        )
        kmeans = KMeans(
            k=num_areas,
            seed=SEED,
            initSteps=3,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE_DEGREES,
            weightCol="count",
        )
        return sorted(
            centroid.tolist() for centroid in kmeans.fit(vectors_df).clusterCenters()
        )


def _compute_cluster_stats(
    listings_df: DataFrame, centroids: list[Point]
) -> tuple[dict[int, int], dict[int, Point]]:
    """Return each cluster's listing count and the mean coordinates of its training rows, if it has any."""
    clustered_df = with_columns_evaluated_once(
        listings_df.select("is_train", "latitude", "longitude"),
        area=_nearest_centroid(centroids),
    )
    train_mean = F.expr(
        "array(avg(latitude) FILTER (WHERE is_train), avg(longitude) FILTER (WHERE is_train))"
    )
    stats = (
        clustered_df.groupBy("area")
        .agg(F.count("*"), F.array_compact(train_mean))
        .collect()
    )
    return {cluster_id: size for cluster_id, size, _ in stats}, {
        cluster_id: mean for cluster_id, _, mean in stats if mean
    }


def _find_farthest_points(
    train_df: DataFrame, centroids: list[Point], limit: int
) -> list[Point]:
    """Return up to `limit` distinct points that are farthest from their nearest centroid."""
    distance = F.array_min(_centroid_distances(centroids))
    points_df = train_df.select("latitude", "longitude").distinct().filter(distance > 0)
    return [
        list(point)
        for point in points_df.orderBy(distance.desc(), "latitude", "longitude").take(
            limit
        )
    ]


def _centroid_distances(centroids: list[Point]) -> Column:
    distance_exprs = (
        f"hypot(latitude - {sql_double(lat)}, longitude - {sql_double(lon)})"
        for lat, lon in centroids
    )
    return F.expr(f"array({', '.join(distance_exprs)})").cast("array<double>")


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return the index of the nearest centroid by Euclidean distance (lowest on ties), or null if there are none."""
    distances = _centroid_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
