"""K-means clustering of each operation's listings by area and unit price."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    collect_list,
    count,
    floor,
    greatest,
    log,
    struct,
    transform,
)

from casario.lineage import checkpoint_df, written
from casario.models.evaluation import clip_and_fill
from casario.operators.silver import with_unit_price
from casario.operators.skew import lookup_join, top_per_key

# Pickle this module by value so executors can run the pandas UDF without having this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FEATURE_COLUMNS = ("log_area", "log_eur_m2")
_CENTROID_COLUMNS = ("centre_log_area", "centre_log_eur_m2")
_FINEST_CELL, _WIDEST_CELL = 1e-12, 0.02
_CONVERGENCE_TOLERANCE = 0.03


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
):
    """Run weighted k-means++ once on distinct points and return the cost and centroids. Empty clusters are reseeded."""
    centroids, assignments = (
        points[[rng.choice(len(points), p=weights / weights.sum())]],
        None,
    )
    while True:
        distances = np.square(points[:, None] - centroids).sum(axis=2)
        costs = weights * distances.min(axis=1)
        nearest = distances.argmin(axis=1)
        if len(centroids) < num_clusters:
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=costs / costs.sum())]]
            )
        elif np.array_equal(nearest, assignments):
            return costs.sum(), centroids
        else:
            assignments = nearest
            centroids = np.array(
                [
                    np.average(points, axis=0, weights=weights * (assignments == k))
                    for k in np.unique(assignments)
                ]
            )


def _init_centroids(
    points: DataFrame, num_clusters: int, num_restarts: int = 6
) -> DataFrame:
    """Fit initial centroids on one weighted point per grid cell. Features are log-scaled, so the grid is bounded."""
    distinct_points = points.groupBy("operation", *_FEATURE_COLUMNS).agg(
        count("*").alias("weight")
    )
    max_range = greatest(
        *[F.max(feature) - F.min(feature) for feature in _FEATURE_COLUMNS]
    )
    cell_widths = points.groupBy("operation").agg(
        clip_and_fill(max_range / 100, _FINEST_CELL, _WIDEST_CELL).alias("cell_width")
    )
    cells = (
        lookup_join(distinct_points, written(cell_widths), ["operation"])
        .groupBy(
            "operation",
            *[floor(col(feature) / col("cell_width")) for feature in _FEATURE_COLUMNS]
        )
        .agg(
            F.min(struct(*_FEATURE_COLUMNS)).alias("point"),
            F.sum("weight").alias("weight"),
        )
        .select("operation", "point.*", "weight")
    )
    # Add extra points in case an operation has fewer occupied grid cells than clusters.
    fallback_points = top_per_key(
        distinct_points, ["operation"], _FEATURE_COLUMNS, num_clusters, "rank"
    ).drop("rank")

    def fit_centroids(grid: pd.DataFrame) -> pd.DataFrame:
        deduplicated = grid.groupby(list(_FEATURE_COLUMNS), as_index=False)[
            "weight"
        ].max()
        rng = np.random.default_rng(0)
        kmeans_args = (
            deduplicated[list(_FEATURE_COLUMNS)].to_numpy(),
            deduplicated["weight"].to_numpy(),
            min(num_clusters, len(deduplicated)),
        )
        _, centroids = min(
            (_fit_weighted_kmeans(*kmeans_args, rng) for _ in range(num_restarts)),
            key=lambda result: result[0],
        )
        return pd.DataFrame(
            sorted(centroids.tolist()), columns=_CENTROID_COLUMNS
        ).assign(operation=grid["operation"].iloc[0], segment=range(len(centroids)))

    schema = "operation string, segment int, centre_log_area double, centre_log_eur_m2 double"
    return (
        cells.unionByName(fallback_points)
        .groupBy("operation")
        .applyInPandas(fit_centroids, schema)
    )


def _assign_clusters(points: DataFrame, centroids: DataFrame) -> DataFrame:
    def with_distance(centroid):
        distance = sum(
            (centroid[centroid_column] - col(feature)) ** 2
            for feature, centroid_column in zip(_FEATURE_COLUMNS, _CENTROID_COLUMNS)
        )
        return struct(distance.alias("distance"), centroid.alias("centre"))

    centroid_arrays = centroids.groupBy("operation").agg(
        collect_list(struct("segment", *_CENTROID_COLUMNS)).alias("centres")
    )
    nearest = array_min(transform("centres", with_distance))["centre"]
    return (
        lookup_join(points, centroid_arrays, ["operation"])
        .withColumn("nearest", nearest)
        .select(*points.columns, "nearest.*")
    )


def market_segments(listings: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster priced listings into ``num_clusters`` segments per operation, numbered by area, with their centroids.

    Centroids are initialized from a grid summary, then refined with Lloyd iterations over all listings until each is
    within tolerance of its cluster mean. The initial centroids usually meet the tolerance already.
    """
    features = [log("area_m2").alias("log_area"), log("eur_m2").alias("log_eur_m2")]
    points = checkpoint_df(
        with_unit_price(listings).select("listing_id", "operation", *features)
    )
    centroids = written(_init_centroids(points, num_clusters))
    while True:
        assigned = _assign_clusters(points, centroids)
        shift = greatest(
            *[
                F.abs(avg(col(feature) - col(centroid_column)))
                for feature, centroid_column in zip(_FEATURE_COLUMNS, _CENTROID_COLUMNS)
            ]
        )
        cluster_means = assigned.groupBy("operation", "segment").agg(
            shift.alias("shift"),
            *[
                avg(feature).alias(centroid_column)
                for feature, centroid_column in zip(_FEATURE_COLUMNS, _CENTROID_COLUMNS)
            ]
        )
        if cluster_means.where(col("shift") > _CONVERGENCE_TOLERANCE).isEmpty():
            return assigned
        centroids = written(cluster_means)
