"""K-means clustering of a point set, in two or three passes over the points.

Lloyd's algorithm needs dozens of iterations, so it first runs on a fine, fixed-size histogram of the area.
The iterations on the full data then start close to convergence. No iteration increases the squared error, so the result
is never worse than the initial regular grid.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tilewright.functions.geometry import Box
from tilewright.operators.tiling import TILE_COLUMNS, UniformAxis, UniformTiling

_HISTOGRAM_CELLS_PER_AXIS = 320
_MAX_ITERATIONS = 300


def find_centers(
    points: DataFrame, area: Box, bands: tuple[int, int], tolerance: float
) -> DataFrame:
    """Run k-means, starting with one centre per cell of a grid that splits ``area`` into ``bands`` along x and y.

    Returns ``center_id`` (by ascending position), ``x``, ``y``, ``n_points`` and ``sse``, the within-cluster sum of
    squared distances. No cluster is empty, so there are no more centres than distinct positions. Each centre lies
    within ``tolerance`` of the mean of its points.
    """
    points = points.filter(area.holds_point()).select("x", "y")
    k = bands[0] * bands[1]
    centers = _fit_to_histogram(points, area, bands)
    sizes, sse = np.zeros(0, np.int64), np.zeros(0)
    for _ in range(_MAX_ITERATIONS if len(centers) else 0):
        centers = np.unique(centers, axis=0)
        clusters = _cluster_totals(points, centers)
        sizes = np.array([c.n_points for c in clusters])
        sse = np.array([c.sse for c in clusters])
        means = np.array(
            [centers[c.center_id] + (c.shift_x, c.shift_y) for c in clusters]
        )
        # Reseed each missing centre at the farthest point of a cluster that has more than one distinct position.
        clusters_to_split = sorted(
            (c for c in clusters if c.divisible), key=lambda c: -c.sse
        )[: k - len(clusters)]
        if (
            not clusters_to_split
            and len(means) == len(centers)
            and np.hypot(*(means - centers).T).max() <= tolerance
        ):
            break
        centers = np.array(
            [*means, *((c.outer_x, c.outer_y) for c in clusters_to_split)]
        )
    else:
        if len(centers):
            raise RuntimeError(
                f"the centres did not settle within {_MAX_ITERATIONS} steps"
            )
    ids = np.arange(len(centers), dtype=np.int32)
    columns = {
        "center_id": ids,
        "x": centers[:, 0],
        "y": centers[:, 1],
        "n_points": sizes,
        "sse": sse,
    }
    return points.sparkSession.createDataFrame(pa.table(columns))


def _fit_to_histogram(
    points: DataFrame, area: Box, bands: tuple[int, int]
) -> np.ndarray:
    """Run Lloyd's algorithm on the weighted centroids of histogram cells, each of which lies within one initial band."""
    cells_per_band = [max(_HISTOGRAM_CELLS_PER_AXIS // n_bands, 1) for n_bands in bands]
    tiling = UniformTiling(
        UniformAxis(area.xmin, area.xmax, bands[0] * cells_per_band[0]),
        UniformAxis(area.ymin, area.ymax, bands[1] * cells_per_band[1]),
    )
    cells = (
        tiling.label(points)
        .groupBy(*TILE_COLUMNS)
        .agg(F.count("*"), F.avg("x"), F.avg("y"))
        .toArrow()
    )
    tile_x, tile_y, weights, xs, ys = (
        c.to_numpy()
        for c in cells.sort_by([(name, "ascending") for name in TILE_COLUMNS]).columns
    )
    if not len(weights):
        return np.zeros((0, 2))

    k = min(bands[0] * bands[1], len(weights))
    labels = tile_x // cells_per_band[0] * bands[1] + tile_y // cells_per_band[1]
    for _ in range(_MAX_ITERATIONS):
        labels = np.unique(labels, return_inverse=True)[1]
        center_x, center_y = (
            np.bincount(labels, weights * coords) / np.bincount(labels, weights)
            for coords in (xs, ys)
        )
        sq_distances = (xs[:, None] - center_x) ** 2 + (ys[:, None] - center_y) ** 2
        prev_labels, labels = labels, sq_distances.argmin(axis=1)
        if len(center_x) < k:
            labels[(weights * sq_distances.min(axis=1)).argmax()] = len(center_x)
        if np.array_equal(prev_labels, labels):
            break
    return np.column_stack([center_x, center_y])


def _cluster_totals(points: DataFrame, centers: np.ndarray) -> list[Row]:
    """Assign points to their nearest centre in a single pass and return one row of aggregates per non-empty cluster."""
    sq_distances = {
        f"to_{i}": F.expr(f"(x - {x!r}D) * (x - {x!r}D) + (y - {y!r}D) * (y - {y!r}D)")
        for i, (x, y) in enumerate(centers.tolist())
    }
    when_clauses = " ".join(
        f"WHEN {name} THEN {i}" for i, name in enumerate(sq_distances)
    )
    center_x, center_y = (
        f"array({', '.join(f'{v!r}D' for v in coords)})[center_id]"
        for coords in centers.T.tolist()
    )
    return (
        points.withColumns(sq_distances)
        .withColumn("error", F.array_min(F.array(*sq_distances)))
        .withColumn("center_id", F.expr(f"CASE error {when_clauses} END"))
        .groupBy("center_id")
        .agg(
            F.count("*").alias("n_points"),
            F.sum("error").alias("sse"),
            F.expr(f"avg(x - {center_x}) AS shift_x"),
            F.expr(f"avg(y - {center_y}) AS shift_y"),
            F.expr("max(x) > min(x) OR max(y) > min(y) AS divisible"),
            F.max_by("x", "error").alias("outer_x"),
            F.max_by("y", "error").alias("outer_y"),
        )
        .orderBy("center_id")
        .take(len(centers))
    )
