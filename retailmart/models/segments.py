"""Customer segmentation: k-means per tenant on recency, frequency and monetary value (RFM).

Customers are first aggregated into grid cells. The features are log-scaled, so a tenant occupies
few cells regardless of its customer count. Iterations and restarts run on those cells; customer
rows are read only to build the grid and to assign each customer to the nearest centroid.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.analytics.customers import customer_activity
from retailmart.operators.frames import materialize
from retailmart.operators.joins import broadcast_if_small
from retailmart.settings import BUSINESS_DATE
from retailmart.sources.tables import Source, open_tables

MEASURES = ("recency", "frequency", "net")

# Grid cell width, in standard deviations.
_CELL_WIDTH = 0.25
_NUM_RESTARTS = 10
_MAX_ITERATIONS = 100
_ZERO_VARIANCE_TOLERANCE = 1e-9


def customer_segments(
    spark: SparkSession, source: Source, today: date = BUSINESS_DATE, segments: int = 5
) -> DataFrame:
    """Assign each customer a ``segment``, numbered per tenant in ascending order of spend."""
    customers = materialize(customer_activity(open_tables(spark, source), today))
    points = _standardize_features(customers)
    point, dims = F.col("point"), range(len(MEASURES))
    cell = F.transform(point, lambda coordinate: F.floor(coordinate / _CELL_WIDTH))
    centroids = materialize(
        points.groupBy("tenant", cell.alias("cell"))
        .agg(
            F.count("*").alias("size"),
            *(F.avg(point[i]).alias(MEASURES[i]) for i in dims),
        )
        .groupBy("tenant")
        .applyInPandas(
            _make_k_means(segments), "tenant string, centres array<array<double>>"
        )
    )
    squared_distances = F.transform(
        "centres", lambda c: sum((c[i] - point[i]) ** 2 for i in dims)
    )
    nearest_idx = F.array_position("distances", F.array_min("distances")) - 1
    return (
        points.join(broadcast_if_small(centroids), "tenant")
        .withColumn("distances", squared_distances)
        .select(*customers.columns, nearest_idx.cast("int").alias("segment"))
    )


def _standardize_features(customers: DataFrame) -> DataFrame:
    """Add ``point``: the log features, standardized to zero mean and unit variance per tenant."""
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in MEASURES
    ]
    tenant_stats = materialize(
        customers.groupBy("tenant").agg(
            F.array(*map(F.avg, log_features)).alias("means"),
            F.array(*map(F.stddev_pop, log_features)).alias("spreads"),
        )
    )

    def standardize(dim: int) -> Column:
        mean = F.col("means")[dim]
        stddev = F.col("spreads")[dim]
        return F.when(
            stddev > _ZERO_VARIANCE_TOLERANCE, (log_features[dim] - mean) / stddev
        ).otherwise(0.0)

    point = F.array(*map(standardize, range(len(MEASURES))))
    return customers.join(broadcast_if_small(tenant_stats), "tenant").withColumn(
        "point", point
    )


def _make_k_means(segments: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return weighted k-means++ for one tenant's cells, as a closure that is pickled by value."""

    def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    def run_k_means(
        points: np.ndarray, weights: np.ndarray, seed: int
    ) -> tuple[float, np.ndarray]:
        rng = np.random.default_rng(seed)
        initial_idx, sampling_weights = [], weights
        while len(initial_idx) < segments and sampling_weights.sum() > 0:
            initial_idx.append(
                rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = weights * squared_distances(
                points, points[initial_idx]
            ).min(axis=1)
        centroids = points[initial_idx]
        for _ in range(_MAX_ITERATIONS):
            membership = (
                np.eye(len(centroids))[
                    squared_distances(points, centroids).argmin(axis=1)
                ].T
                * weights
            )
            cluster_sizes = membership.sum(axis=1, keepdims=True)
            new_centroids = np.where(
                cluster_sizes > 0,
                membership @ points / cluster_sizes.clip(1),
                centroids,
            )
            if np.allclose(new_centroids, centroids):
                break
            centroids = new_centroids
        return (
            float(weights @ squared_distances(points, centroids).min(axis=1)),
            centroids,
        )

    def fit(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("cell", key=lambda cell: cell.map(tuple))
        points = cells[list(MEASURES)].to_numpy()
        weights = cells["size"].to_numpy(float)
        runs = [run_k_means(points, weights, seed) for seed in range(_NUM_RESTARTS)]
        _, best_centroids = min(runs, key=lambda result: result[0])
        sorted_centroids = best_centroids[
            best_centroids[:, MEASURES.index("net")].argsort()
        ]
        return pd.DataFrame(
            {"tenant": [cells.tenant.iloc[0]], "centres": [sorted_centroids.tolist()]}
        )

    return fit
