"""Buyer segmentation by recency, frequency and spending (RFM), using deterministic k-means.

Initializing k-means from sampled rows would make the result depend on the partitioning. Instead,
Spark aggregates the buyers into a grid of bounded size, the best of several runs on that grid gives
the initial centroids, and Lloyd iterations over all buyers finish the fit.
"""

import warnings

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    datediff,
    floor,
    greatest,
    least,
    lit,
    log1p,
    stddev_pop,
    to_date,
)

from ledgerwood.functions.dates import Period
from ledgerwood.functions.money import exact_sum
from ledgerwood.sources.scratch import stage

_FEATURES = ("frequency", "spending", "recency")
# Bins of 0.25 sigma out to 5 sigma give at most 41 ** 3 cells, regardless of the number of buyers.
_CELLS_PER_SIGMA, _OUTERMOST_CELL = 4, 20
_STARTS, _MAX_STEPS, _TOLERANCE = 10, 100, 0.01
# Round means to this many digits so that they do not depend on the order of summation.
_DIGITS = 6


def _standardize_features(buyers: DataFrame) -> DataFrame:
    spending = greatest(col("total").cast("double"), lit(0.0))
    features = dict(
        zip(_FEATURES, (log1p("order_count"), log1p(spending), col("idle_days")))
    )
    stat_exprs = (array(avg(value), stddev_pop(value)) for value in features.values())
    scaled = {}
    for name, stats in zip(features, buyers.agg(*stat_exprs).first()):
        mean, stddev = (round(value or 0.0, _DIGITS) for value in stats)
        scaled[name] = (features[name] - mean) / stddev if stddev else lit(0.0)
    return buyers.withColumns(scaled)


def _compute_group_means(
    points: DataFrame, *group_cols: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean feature vector and size of each group, in a deterministic order."""
    means = array(*(F.round(avg(name), _DIGITS) for name in _FEATURES))
    summary = points.groupBy(*group_cols).agg(
        means.alias("mean"), count("*").alias("size")
    )
    rows = sorted(summary.select("mean", "size").collect())
    return np.array([row.mean for row in rows]), np.array([row.size for row in rows])


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def _fit_weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, num_clusters: int, seed: int
) -> np.ndarray:
    """Fit centroids on the grid with weighted k-means++ initialization and Lloyd iterations."""
    rng = np.random.default_rng(seed)
    centroids, sampling_weights = cells[:0], weights
    while len(centroids) < num_clusters and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(cells, centroids).min(axis=1)
    for _ in range(_MAX_STEPS):
        labels = _squared_distances(cells, centroids).argmin(axis=1)
        masks = (labels == label for label in np.unique(labels))
        new_centroids = np.array(
            [np.average(cells[m], axis=0, weights=weights[m]) for m in masks]
        )
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return centroids


def _nearest_centroid(centroids: np.ndarray) -> Column:
    distances = array(
        *(
            sum(F.pow(col(name) - coord, 2) for name, coord in zip(_FEATURES, centroid))
            for centroid in centroids.tolist()
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _fit_centroids(points: DataFrame, num_clusters: int) -> np.ndarray:
    max_index = lit(_OUTERMOST_CELL)
    indices = (floor(col(name) * _CELLS_PER_SIGMA) for name in _FEATURES)
    cells, weights = _compute_group_means(
        points, *(greatest(-max_index, least(max_index, index)) for index in indices)
    )
    if not len(cells):
        return np.zeros((1, len(_FEATURES)))
    candidates = (
        _fit_weighted_kmeans(cells, weights, num_clusters, seed)
        for seed in range(_STARTS)
    )
    centroids = min(
        candidates,
        key=lambda candidate: weights
        @ _squared_distances(cells, candidate).min(axis=1),
    )
    for _ in range(_MAX_STEPS):
        previous, (centroids, _) = centroids, _compute_group_means(
            points, _nearest_centroid(centroids)
        )
        if _squared_distances(centroids, previous).min(axis=1).max() < _TOLERANCE**2:
            return centroids
    warnings.warn(
        f"the segments still move after {_MAX_STEPS} steps",
        RuntimeWarning,
        stacklevel=3,
    )
    return centroids


def segment_buyers(
    purchases: DataFrame, period: Period, num_clusters: int = 5
) -> DataFrame:
    """Return each buyer's metrics and ``segment`` for the period. Segment 0 orders least often."""
    buyers = stage(
        purchases.filter(period.holds("ord_time"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            exact_sum("amount", 4).alias("total"),
            datediff(lit(period.last), to_date(F.max("ord_time"))).alias("idle_days"),
        )
    )
    points = _standardize_features(buyers)
    return points.select(
        *buyers.columns,
        _nearest_centroid(_fit_centroids(points, num_clusters)).alias("segment"),
    )
