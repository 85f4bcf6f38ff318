"""Approximate queries with error bounds: histogram-based range counts and sample-based join cardinality estimates."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewright.functions.geometry import (
    BOUNDS_COLUMNS,
    filter_valid_points,
    power_of_two_below,
    rect_contains_point,
    snap_to_grid,
)
from tilewright.operators.containment import expand_spans_with_size
from tilewright.operators.tiling import TILE_COLUMNS, EdgeTiling
from tilewright.plans.joins import SizedFrame, skew_safe_join

# Five standard errors: the probability of a larger error is below one in a million.
_SAFETY_FACTOR = 5.0
# Each attempt oversamples pairs by this factor, so that retries are rare.
_HEADROOM = 4


def point_histogram(points: DataFrame, max_shift: float) -> DataFrame:
    """Aggregate into weighted grid points (``x``, ``y``, ``n``), moving each point less than ``max_shift`` per axis.

    A query window's total weight lies between the exact counts for that window shrunk and expanded by ``max_shift``.
    """
    step = power_of_two_below(2 * max_shift)
    return (
        filter_valid_points(points)
        .groupBy(*(snap_to_grid(axis, step).alias(axis) for axis in "xy"))
        .agg(F.count("*").alias("n"))
    )


@dataclass(frozen=True)
class JoinSizeEstimate:
    """Exact row counts of both inputs, the estimated number of pairs, and the sampling fraction."""

    n_points: int
    n_rects: int
    est_pairs: int
    fraction: float


def estimate_join_size(
    points: DataFrame,
    rects: DataFrame,
    point_key: str = "point_id",
    rect_key: str = "rect_id",
    relative_error: float = 0.1,
    absolute_error: int = 100,
) -> JoinSizeEstimate:
    """Reproducibly estimate the point-in-rectangle pair count to within ``relative_error`` or ``absolute_error``.

    Both sides are hashed into buckets by key, and only pairs within the same bucket are counted. Sampling is pairwise
    independent, even for pairs that share a point or rectangle. The error therefore depends only on the number of
    sampled pairs, whereas sampling either input could miss a single skewed row that produces most of the pairs.
    """
    points = filter_valid_points(points)
    sized_rects = SizedFrame.store(rects.select(rect_key, *BOUNDS_COLUMNS))
    n_points = points.count()
    n_required = (_SAFETY_FACTOR / relative_error) ** 2
    n_buckets = max(
        int(max(n_points, sized_rects.n_rows) / (_HEADROOM * n_required)), 1
    )
    while True:
        tiling = EdgeTiling.fit(sized_rects, n_buckets)
        tiled_points = tiling.label(
            points.select("x", "y", _hash_bucket("point", point_key, n_buckets))
        )
        tiled_rects = expand_spans_with_size(
            tiling.spans(
                sized_rects.rows.select(
                    *BOUNDS_COLUMNS, _hash_bucket("rect", rect_key, n_buckets)
                )
            )
        )
        n_sampled = skew_safe_join(
            tiled_points,
            tiled_rects,
            [*TILE_COLUMNS, "class"],
            condition=rect_contains_point(),
        ).count()
        if (
            n_sampled >= n_required
            or n_buckets == 1
            or n_buckets * _error_margin(n_sampled) <= absolute_error
        ):
            return JoinSizeEstimate(
                n_points, sized_rects.n_rows, n_sampled * n_buckets, 1 / n_buckets
            )
        n_buckets = max(
            int(
                n_buckets * n_sampled / (_HEADROOM * n_required)
                if n_sampled
                else absolute_error / _error_margin(0)
            ),
            1,
        )


def _error_margin(n_sampled: int) -> float:
    """Return the margin of error for a count of rarely sampled pairs. Even a count of 0 has a margin of about 12."""
    return _SAFETY_FACTOR * math.sqrt(n_sampled) + _SAFETY_FACTOR**2 / 2


def _hash_bucket(salt: str, key: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), key), n_buckets).alias("class")
