"""K-means clustering of customers into three groups by spend, frequency and recency (RFM).

Clusters are initialised from the fixed value segments, which MLlib's KMeans does not support. No
iteration increases the within-cluster variance, so the result is at least as compact as the
segments and needs no random seed. Most iterations run on a coarse grid of the customers; the final
ones are full passes in Spark.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    log1p,
    var_pop,
    width_bucket,
)

from tillroll.functions.labels import VALUE_SEGMENTS, value_level
from tillroll.functions.money import to_currency
from tillroll.reports.customers import build_customer_profiles
from tillroll.reports.transactions import customer_purchases

NUM_CLUSTERS = len(VALUE_SEGMENTS)
FEATURES = ("spend", "frequency", "recency")
VARIANCE_EPSILON = 1e-18
# With 25 steps along each feature, the grid has at most 26**3 cells per segment.
GRID_STEPS = 25

Point = list[float]


class _ClusterStats(NamedTuple):
    size: int
    newcomers: int
    mean: Point
    variance: Point


def _compute_cluster_stats(
    customers: DataFrame, cluster: Column, previous: Column
) -> list[_ClusterStats]:
    """Return statistics in cluster order, counting reassignments relative to ``previous``."""
    stats = customers.groupBy(cluster.alias("cluster")).agg(
        count("*"),
        count_if(cluster != previous),
        array(*map(avg, FEATURES)),
        array(*map(var_pop, FEATURES)),
    )
    return [_ClusterStats(*row[1:]) for row in sorted(stats.collect())]


def _compute_centroids(
    cluster_stats: list[_ClusterStats], weights: Point
) -> list[Point]:
    """Return the cluster means.

    If a cluster is empty, split the cluster and axis with the largest weighted sum of squared
    errors.
    """
    centroids = [stats.mean for stats in cluster_stats]
    max_sse, split_index, axis = max(
        (stats.size * stats.variance[axis] * weight, index, axis)
        for index, stats in enumerate(cluster_stats)
        for axis, weight in enumerate(weights)
    )
    if len(cluster_stats) < NUM_CLUSTERS and max_sse > VARIANCE_EPSILON:
        lower = list(centroids[split_index])
        upper = list(centroids[split_index])
        offset = math.sqrt(cluster_stats[split_index].variance[axis]) / 1000
        lower[axis] -= offset
        upper[axis] += offset
        centroids[split_index : split_index + 1] = [lower, upper]
    return centroids


def _nearest_centroid(centroids: list[Point], weights: Point) -> Column:
    """Return the index of the nearest centroid by weighted squared Euclidean distance."""
    distances = ", ".join(
        " + ".join(
            f"{weight!r}D * pow({name} - {value!r}D, 2)"
            for name, value, weight in zip(FEATURES, centroid, weights)
        )
        for centroid in centroids
    )
    return expr(
        f"int(array_position(array({distances}), array_min(array({distances}))) - 1)"
    )


def _fit_grid_centroids(
    customers: DataFrame,
    initial: Column,
    cell_keys: list[Column],
    weights: Point,
    max_steps: int,
) -> list[Point]:
    """Fit approximate centroids on the driver, treating each grid cell as one weighted point."""
    cells = customers.groupBy(initial.alias("cluster"), *cell_keys).agg(
        count("*").alias("size"), *(avg(name).alias(name) for name in FEATURES)
    )
    labels, sizes, *axes = map(
        np.array, cells.select("cluster", "size", *FEATURES).toArrow()
    )
    points = np.column_stack(axes)
    for _ in range(max_steps):
        masks = (labels == label for label in np.unique(labels))
        centroids = np.array(
            [np.average(points[mask], 0, sizes[mask]) for mask in masks]
        )
        previous, labels = labels, (
            (points[:, None] - centroids) ** 2 @ weights
        ).argmin(axis=1)
        if (labels == previous).all():
            break
    return centroids.tolist()


def _fit_kmeans(customers: DataFrame, tolerance: float, max_steps: int) -> Column:
    """Run k-means until it converges within ``tolerance`` and return the cluster assignment."""
    segment = value_level(col("cents"))
    agg_exprs = (
        array(*map(aggregate, FEATURES)) for aggregate in (var_pop, F.min, F.max)
    )
    num_customers, variances, lows, highs = customers.agg(
        count("*"), *agg_exprs
    ).first()
    if not num_customers or not max_steps:
        return segment
    weights = [
        1 / variance if variance > VARIANCE_EPSILON else 0.0 for variance in variances
    ]
    cell_keys = [
        width_bucket(name, lit(low), lit(high), GRID_STEPS)
        for name, low, high in zip(FEATURES, lows, highs)
    ]
    cluster = _nearest_centroid(
        _fit_grid_centroids(customers, segment, cell_keys, weights, max_steps), weights
    )
    cluster_stats = _compute_cluster_stats(customers, cluster, cluster)
    for _ in range(max_steps):
        next_cluster = _nearest_centroid(
            _compute_centroids(cluster_stats, weights), weights
        )
        next_stats = _compute_cluster_stats(customers, next_cluster, cluster)
        num_reassigned = sum(stats.newcomers for stats in next_stats)
        if (
            len(next_stats) == len(cluster_stats)
            and num_reassigned <= tolerance * num_customers
        ):
            break
        cluster, cluster_stats = next_cluster, next_stats
    return cluster


def cluster_customers(
    transactions: DataFrame, tolerance: float = 0.01, max_steps: int = 100
) -> DataFrame:
    """Assign each customer to a ``cluster``.

    At convergence, at most a ``tolerance`` fraction of customers is closer to another centroid.
    Features are log-transformed and scaled to unit variance, so that neither a feature's unit nor
    an outlier account dominates the clustering.
    """
    purchases = customer_purchases(transactions)
    customers = build_customer_profiles(purchases).withColumn(
        "total_spend", to_currency("cents")
    )
    raw_features = (greatest("total_spend", lit(0)), "row_count", "recency_days")
    customers = customers.withColumns(dict(zip(FEATURES, map(log1p, raw_features))))
    cluster = _fit_kmeans(customers, tolerance, max_steps).alias("cluster")
    return customers.select(
        "customer_id", "total_spend", "row_count", "recency_days", cluster
    )
