"""Cluster low-speed traffic to propose centres for terminal sectors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    count,
    element_at,
    expr,
    floor,
    least,
    lit,
    struct,
)

from trackwatch.functions.geo import has_valid_coordinates
from trackwatch.learning.models import SEED
from trackwatch.session import checkpoint

# Resolution of the density grid used for initialization, in cells per centre along each axis.
_CELLS_PER_CENTRE = 12
_RESTARTS = 8


def traffic_centres(
    positions: DataFrame, k: int = 16, max_speed: float = 120, tolerance: float = 0.01
) -> DataFrame:
    """Compute k-means centres of low-speed positions, in planar degrees, numbered from west to east.

    Centres are initialized from a coarse, fixed-size density grid. Lloyd's algorithm then iterates over all
    positions until each centre is within ``tolerance`` of its cluster mean, which rarely takes more
    than three iterations. Missing centres are reseeded at the points farthest from their nearest centre.
    """
    slow_positions = positions.filter(
        has_valid_coordinates() & col("velocity").between(0, max_speed)
    )
    points = checkpoint(slow_positions.selectExpr("longitude AS x", "latitude AS y"))
    centres = _initialize_centres(points, k)
    while True:
        clusters = _compute_cluster_stats(points, sorted(centres))
        stats = clusters.collect()
        reseed_points = sorted(
            (row.farthest for row in stats if row.varied), reverse=True
        )[: k - len(stats)]
        converged = all(
            math.dist(row.mean, (row.longitude, row.latitude)) <= tolerance
            for row in stats
        )
        if converged and not reseed_points and len(stats) in (0, len(centres)):
            return clusters.select(
                "centre", "longitude", "latitude", "positions", "squared_error"
            )
        centres = {tuple(row.mean) for row in stats} | {
            (point.x, point.y) for point in reseed_points
        }


def _compute_cluster_stats(
    points: DataFrame, centres: list[tuple[float, float]]
) -> DataFrame:
    """Assign points to their nearest centre and aggregate each non-empty cluster. Ties go to the lowest index."""
    distances = ", ".join(
        f"pow(x - ({x!r}d), 2) + pow(y - ({y!r}d), 2)" for x, y in centres
    )
    longitudes, latitudes = (lit(list(axis)) for axis in zip(*centres))
    return (
        points.withColumn("distances", expr(f"array({distances})"))
        .withColumn("error", array_min("distances"))
        .groupBy(expr("int(array_position(distances, error))").alias("centre"))
        .agg(
            count("*").alias("positions"),
            F.sum("error").alias("squared_error"),
            struct(avg("x"), avg("y")).alias("mean"),
            expr("min(x) < max(x) OR min(y) < max(y)").alias("varied"),
            expr(
                "struct(max(error), max_by(x, error) AS x, max_by(y, error) AS y)"
            ).alias("farthest"),
        )
        .withColumn("longitude", element_at(longitudes, col("centre")))
        .withColumn("latitude", element_at(latitudes, col("centre")))
    )


def _initialize_centres(points: DataFrame, k: int) -> set[tuple[float, float]]:
    """Return the centres from the best of several k-means runs on a density grid.

    One run is initialized from a uniform grid, so the result is never worse than that baseline.
    """
    west, east, south, north = points.agg(
        F.min("x"), F.max("x"), F.min("y"), F.max("y")
    ).first()
    if west is None:
        return {(0.0, 0.0)}
    grid_size = math.isqrt(k) * _CELLS_PER_CENTRE

    def to_bin(axis: str, low: float, high: float) -> Column:
        return least(
            floor((col(axis) - low) / ((high - low) or 1) * grid_size),
            lit(grid_size - 1),
        )

    grid = points.groupBy(to_bin("x", west, east), to_bin("y", south, north)).agg(
        avg("x"), avg("y"), count("*")
    )
    column, row, x, y, weights = np.array(sorted(grid.collect())).T
    cell_means = x + 1j * y
    rng = np.random.default_rng(SEED)
    labels = (
        column // _CELLS_PER_CENTRE * grid_size + row // _CELLS_PER_CENTRE
    ).astype(int)
    inits = [_weighted_centroids(cell_means, weights, labels)] + [
        rng.choice(cell_means, 1) for _ in range(_RESTARTS)
    ]
    _, best_centres = min(
        (_run_kmeans(cell_means, weights, init, k, rng) for init in inits),
        key=lambda run: run[0],
    )
    return {(centre.real, centre.imag) for centre in best_centres.tolist()}


def _weighted_centroids(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    return np.array(
        [
            np.average(points[labels == n], weights=weights[labels == n])
            for n in np.unique(labels)
        ]
    )


def _run_kmeans(
    points: np.ndarray,
    weights: np.ndarray,
    centres: np.ndarray,
    k: int,
    rng: np.random.Generator,
) -> tuple[float, np.ndarray]:
    """Add centres with k-means++ seeding, iterate until the error stops falling, and return the error and centres."""
    error = math.inf
    while True:
        squared_distances = np.abs(points[:, None] - centres) ** 2
        costs = weights * squared_distances.min(axis=1)
        if len(centres) < min(k, len(points)) and costs.sum() > 0:
            centres = np.append(centres, rng.choice(points, p=costs / costs.sum()))
        elif costs.sum() < error:
            error = costs.sum()
            centres = _weighted_centroids(
                points, weights, squared_distances.argmin(axis=1)
            )
        else:
            return error, centres
