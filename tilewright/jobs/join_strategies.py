"""Four point-in-rectangle join strategies that return the same result at different costs.

``cartesian``
    No tiling: every point is tested against a small set of broadcast rectangles.
``equal_grid``
    A uniform grid of tiles over the bounding box of the points.
``equal_grid_indexed``
    The tiles of a point index, subdivided as needed for the join. A temporary index is built if the points
    are not already indexed.
``balanced_grid``
    Tiles that adapt to point density.

Every strategy also accepts an existing ``PointIndex`` and reads only the tiles that intersect a rectangle.
"""

from __future__ import annotations

import logging
import time

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.functions.geometry import filter_valid_points
from tilewright.jobs.point_index import PointIndex
from tilewright.operators.containment import (
    DistinctRectCounter,
    RectLookup,
    join_without_tiles,
)
from tilewright.operators.tiling import (
    BalancedTiling,
    UniformTiling,
    PointSpread,
    Tiling,
    strip_count_for,
)
from tilewright.plans.joins import SizedFrame
from tilewright.plans.scratch import create_scratch_folder
from tilewright.sources.store import TableStore

log = logging.getLogger(__name__)

STRATEGIES = ("cartesian", "equal_grid", "equal_grid_indexed", "balanced_grid")
TIMINGS = "timings"

# Most tiles in a uniform grid are empty, so it needs a lower average point count per tile than a balanced grid.
_POINTS_PER_EQUAL_TILE = 16
_POINTS_PER_BALANCED_TILE = 64
# Cap the tile count: a small set of rectangles needs few tiles, regardless of the number of points.
_MAX_TILES_PER_RECT = 64

# A SizedFrame carries its row count, which lets the balanced grid skip a count().
PointSource = DataFrame | SizedFrame | PointIndex


def join_with_strategy(
    points: PointSource, rects: DataFrame, strategy: str
) -> DataFrame:
    """Return one row for each pair of a rectangle and a point it contains."""
    sized_rects = SizedFrame.store(rects)
    points, tiling = _prepare_points_and_tiling(points, sized_rects, strategy)
    return (
        RectLookup(sized_rects, tiling).match(points)
        if tiling
        else join_without_tiles(points, sized_rects)
    )


def count_with_strategy(
    points: PointSource, rects: DataFrame, strategy: str
) -> SizedFrame:
    """Return the distinct ``rects`` rows that contain points, with ``n_points``. Also log and return the row count."""
    sized_rects = SizedFrame.store(rects.distinct())
    points, tiling = _prepare_points_and_tiling(
        points.select("x", "y") if isinstance(points, DataFrame) else points,
        sized_rects,
        strategy,
    )
    if tiling:
        counts = DistinctRectCounter(sized_rects, tiling).count_matched(points)
    else:
        pairs = join_without_tiles(points.select("x", "y"), sized_rects)
        counts = pairs.groupBy(*rects.columns).agg(F.count("*").alias("n_points"))
    matched = SizedFrame.store(counts)
    log.info("%s join: %d rectangles hold points", strategy, matched.n_rows)
    return matched


def compare_strategies(
    points: DataFrame, rects: DataFrame, store_path: str
) -> DataFrame:
    """Benchmark every strategy and write ``strategy``, ``n_rects``, ``n_pairs`` and ``seconds`` to ``timings``.

    Raises ``RuntimeError`` if the strategies disagree on the point count of any rectangle.
    """
    runs, result_fingerprints = [], set()
    for strategy in STRATEGIES:
        start_time = time.perf_counter()
        matched = count_with_strategy(points, rects, strategy)
        seconds = time.perf_counter() - start_time
        n_pairs, checksum = matched.rows.agg(
            F.sum("n_points"), F.bit_xor(F.xxhash64(*matched.rows.columns))
        ).first()
        runs.append(
            {
                "strategy": strategy,
                "n_rects": matched.n_rows,
                "n_pairs": n_pairs or 0,
                "seconds": seconds,
            }
        )
        result_fingerprints.add((matched.n_rows, n_pairs, checksum))
    if len(result_fingerprints) > 1:
        raise RuntimeError(f"the join strategies disagree: {runs}")

    store = TableStore(points.sparkSession, store_path)
    with store.commit() as txn:
        txn.replace(
            TIMINGS,
            points.sparkSession.createDataFrame(pa.Table.from_pylist(runs)).coalesce(1),
        )
    return store.read(TIMINGS)


def _prepare_points_and_tiling(
    points: PointSource, rects: SizedFrame, strategy: str
) -> tuple[DataFrame, Tiling | None]:
    """Return the points to join and their tiling, which is None if the strategy does not use tiles."""
    if strategy not in STRATEGIES:
        raise ValueError(
            f"unknown strategy {strategy!r}; choose from {', '.join(STRATEGIES)}"
        )
    n_points = None
    spread = None
    max_tiles = _MAX_TILES_PER_RECT * rects.n_rows
    if isinstance(points, SizedFrame):
        points, n_points = points.rows, points.n_rows
    if strategy == "equal_grid_indexed":
        if not isinstance(points, PointIndex):
            points = PointIndex.build(
                filter_valid_points(points),
                create_scratch_folder(points.sparkSession, "index"),
            )
        n_tiles = min(points.shape.spread.n_points / _POINTS_PER_EQUAL_TILE, max_tiles)
        return points.points_near(rects), points.shape.grid(n_tiles)
    if isinstance(points, PointIndex):
        points, spread = points.points_near(rects), points.shape.spread

    points = filter_valid_points(points)
    if strategy == "cartesian":
        return points, None
    if strategy == "balanced_grid":
        n_points = points.count() if n_points is None else n_points
        return points, BalancedTiling.fit(
            points, n_points, min(n_points / _POINTS_PER_BALANCED_TILE, max_tiles)
        )
    spread = spread or PointSpread.of(points)
    return points, UniformTiling.over(
        spread.box,
        strip_count_for(min(spread.n_points / _POINTS_PER_EQUAL_TILE, max_tiles)),
    )
