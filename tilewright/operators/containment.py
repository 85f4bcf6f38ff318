"""Point-in-rectangle joins and counts.

Only rectangles are replicated, once per tile. If the replicated rows are small enough to broadcast, the points are
scanned once and never shuffled. Otherwise both sides are shuffled by tile, with hot tiles salted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilewright.functions.geometry import (
    BOUNDS_COLUMNS,
    is_finite,
    filter_valid_points,
    padded_radius,
    rect_contains_point,
    squared_distance,
)
from tilewright.operators.tiling import (
    SPAN_COLUMNS,
    TILE_COLUMNS,
    EdgeTiling,
    Tiling,
    expand_spans,
)
from tilewright.plans.joins import (
    BROADCAST_BYTES_SETTING,
    FIELD_BYTES,
    SizedFrame,
    estimate_row_bytes,
    shuffle_partition_count,
    skew_safe_join,
)

_SMALL_RECT_COUNT = 256


class RectLookup:
    """A tile index of rectangles, built once and reusable across point sets."""

    def __init__(self, rects: SizedFrame, tiling: Tiling | None = None) -> None:
        self._tiling = tiling or EdgeTiling.fit(rects)
        spans = self._tiling.spans(rects.rows)
        n_tiles = self._tiling.n_tiles
        # Skip measuring the size if even the worst case (every rectangle in every tile) can be broadcast.
        worst_case = n_tiles and SizedFrame(
            expand_spans(spans), rects.n_rows * n_tiles, 2 * rects.n_bytes * n_tiles
        )
        self._tiles = (
            worst_case
            if worst_case and worst_case.broadcastable
            else expand_spans_with_size(spans)
        )

    def match(self, points: DataFrame) -> DataFrame:
        """Return one row per rectangle and contained point, with the columns of both."""
        return self._join(points, "inner")

    def outside(self, points: DataFrame) -> DataFrame:
        """Return the points with valid coordinates that are not in any rectangle."""
        return self._join(points, "left_anti")

    def touched(self, boxes: DataFrame) -> DataFrame:
        """Return the ``boxes`` that intersect at least one indexed rectangle, once per tile with a match."""
        aliases = {name: f"_own_{name}" for name in boxes.columns}
        tiled_boxes = self._tiling.cover(
            boxes.select(
                *BOUNDS_COLUMNS,
                *(F.col(name).alias(alias) for name, alias in aliases.items()),
            )
        )
        intersects = F.expr(
            "_own_xmin <= xmax AND xmin <= _own_xmax AND _own_ymin <= ymax AND ymin <= _own_ymax"
        )
        matches = skew_safe_join(
            tiled_boxes.drop(*BOUNDS_COLUMNS),
            self._tiles,
            TILE_COLUMNS,
            "left_semi",
            intersects,
        )
        return matches.select(*aliases.values()).toDF(*aliases)

    def _join(self, points: DataFrame, how: str) -> DataFrame:
        tiled_points = self._tiling.label(filter_valid_points(points))
        return skew_safe_join(
            tiled_points, self._tiles, TILE_COLUMNS, how, rect_contains_point()
        ).drop(*TILE_COLUMNS)


class DistinctRectCounter:
    """A point counter for distinct rectangle rows, built once and reusable across point sets.

    Points are tested against a rectangle only in its boundary tiles. Interior tiles are counted from prefix sums, using
    two rows per strip, so the cost scales with a rectangle's perimeter rather than the number of points it contains.
    This requires a second scan of the points, so it is skipped when there are few rectangles.
    """

    def __init__(
        self,
        rects: SizedFrame,
        tiling: Tiling | None = None,
        small_rect_count: int = _SMALL_RECT_COUNT,
    ) -> None:
        self._columns = rects.rows.columns
        self._tiling = tiling or EdgeTiling.fit(
            rects, hollow=rects.n_rows > small_rect_count
        )
        spans = self._tiling.spans(rects.rows)
        self._inner_runs, boundary_tiles = None, None
        if rects.n_rows > small_rect_count:
            has_inner_tiles = F.expr(
                "tile_x > first_x AND tile_x < last_x AND last_y > first_y + 1"
            )
            self._inner_runs = spans.filter(has_inner_tiles)
            boundary_tiles = F.when(
                has_inner_tiles, F.array("first_y", "last_y")
            ).otherwise(F.sequence("first_y", "last_y"))
        self._compared_tiles = expand_spans_with_size(spans, boundary_tiles)

    def count_matched(self, points: DataFrame, weight: str | None = None) -> DataFrame:
        """Return the rectangles with a nonzero ``n_points``: the point count, or the sum of an integer ``weight``."""
        n_points = F.col(weight) if weight else F.lit(1)
        tiled_points = self._tiling.label(
            filter_valid_points(points).select(
                "x", "y", n_points.cast("bigint").alias("n_points")
            )
        )
        matches = skew_safe_join(
            tiled_points,
            self._compared_tiles,
            TILE_COLUMNS,
            condition=rect_contains_point(),
        )
        partial_counts = matches.select(*self._columns, "n_points")
        if self._inner_runs is not None:
            partial_counts = partial_counts.unionByName(self._inner_terms(tiled_points))
        return (
            partial_counts.groupBy(*self._columns)
            .agg(F.sum("n_points").alias("n_points"))
            .filter("n_points != 0")
        )

    def _inner_terms(self, tiled_points: DataFrame) -> DataFrame:
        """Return two prefix sums per rectangle and strip: at the last interior tile and, negated, before the first."""
        tile_totals = tiled_points.groupBy(*TILE_COLUMNS).agg(
            F.sum("n_points").alias("n_points")
        )
        endpoints = F.expr("stack(2, first_y, -1, last_y - 1, 1) AS (tile_y, sign)")
        lookups = self._inner_runs.select(*self._columns, "tile_x", endpoints)
        running_total = F.sum("n_points").over(
            Window.partitionBy("tile_x").orderBy("tile_y")
        )
        return (
            tile_totals.unionByName(lookups, allowMissingColumns=True)
            .select(*self._columns, (running_total * F.col("sign")).alias("n_points"))
            .filter("n_points IS NOT NULL")
        )


class RectCounter:
    """A ``DistinctRectCounter`` wrapper that accepts duplicates. Counts are computed once per distinct bounding box."""

    def __init__(
        self,
        rects: DataFrame,
        tiling: Tiling | None = None,
        small_rect_count: int = _SMALL_RECT_COUNT,
    ) -> None:
        self._rects = rects
        self._boxes = SizedFrame.store(rects.select(*BOUNDS_COLUMNS).distinct())
        self._counter = DistinctRectCounter(self._boxes, tiling, small_rect_count)

    def count(self, points: DataFrame, weight: str | None = None) -> DataFrame:
        """Return every rectangle with ``n_points``: the point count, or the sum of an integer ``weight``."""
        return self._with_counts(points, weight, "left").fillna(0, "n_points")

    def count_matched(self, points: DataFrame, weight: str | None = None) -> DataFrame:
        """Like ``count``, but exclude rectangles whose ``n_points`` is 0."""
        return self._with_counts(points, weight, "inner")

    def _with_counts(
        self, points: DataFrame, weight: str | None, how: str
    ) -> DataFrame:
        counts = SizedFrame.at_most(
            self._counter.count_matched(points, weight), self._boxes.n_rows
        )
        if not counts.broadcastable:
            counts = SizedFrame.store(counts.rows)
        return skew_safe_join(self._rects, counts, BOUNDS_COLUMNS, how).select(
            *self._rects.columns, "n_points"
        )


def join_points_to_rects(
    points: DataFrame, rects: DataFrame, tiling: Tiling | None = None
) -> DataFrame:
    """Return one row per rectangle and contained point. The tiling affects only performance."""
    return RectLookup(SizedFrame.store(rects), tiling).match(points)


def count_in_rects(
    points: DataFrame, rects: DataFrame, weight: str | None = None
) -> DataFrame:
    """Add ``n_points`` to every rectangle without materializing the point-rectangle pairs."""
    return RectCounter(rects).count(points, weight)


def join_without_tiles(points: DataFrame, rects: SizedFrame) -> DataFrame:
    """Join points to rectangles with a broadcast nested loop join, as a baseline for the tiled joins.

    Raises ``ValueError`` if the rectangles exceed the broadcast threshold.
    """
    if not rects.broadcastable:
        raise ValueError(
            f"{rects.n_rows} rectangles take {rects.n_bytes} bytes, too many to send to every task; "
            f"use a tiled join or raise {BROADCAST_BYTES_SETTING}"
        )
    return filter_valid_points(points).join(rects.hinted(), rect_contains_point())


def join_within_radius(
    probes: DataFrame, points: DataFrame, radius: str = "radius"
) -> DataFrame:
    """Return one row per probe and point within that probe's radius, with ``dist``. ``x`` and ``y`` are the point's.

    Probes whose radius is missing, infinite or negative match nothing.
    """
    radius_sq = F.col(radius) * F.col(radius)
    search_radius = padded_radius(radius_sq)
    valid_probes = probes.filter(is_finite("x", "y", radius) & (F.col(radius) >= 0))
    x, y = F.col("probe_x"), F.col("probe_y")
    search_boxes = valid_probes.withColumnsRenamed(
        {"x": "probe_x", "y": "probe_y"}
    ).withColumns(
        dict(
            zip(
                BOUNDS_COLUMNS,
                (
                    x - search_radius,
                    y - search_radius,
                    x + search_radius,
                    y + search_radius,
                ),
            )
        )
    )
    distance_sq = squared_distance(x, y)
    pairs = join_points_to_rects(points, search_boxes).filter(distance_sq <= radius_sq)
    return pairs.withColumn("dist", F.sqrt(distance_sq)).drop(*BOUNDS_COLUMNS)


def expand_spans_with_size(spans: DataFrame, tiles: Column | None = None) -> SizedFrame:
    """Apply ``expand_spans``, estimating the output size from the unexpanded spans."""
    expanded = expand_spans(spans, tiles)
    n_tiles = (F.expr("last_y - first_y + 1") if tiles is None else F.size(tiles)).cast(
        "bigint"
    )
    n_rows, n_bytes = spans.agg(
        F.sum(n_tiles),
        F.sum(n_tiles * (estimate_row_bytes(spans.drop(*SPAN_COLUMNS)) + FIELD_BYTES)),
    ).first()
    sized = SizedFrame(expanded, n_rows or 0, n_bytes or 0)
    if sized.broadcastable:
        return sized
    # Repartition the strips first so that a huge rectangle is not expanded by a single task.
    return sized.narrowed(
        expand_spans(
            spans.repartition(
                shuffle_partition_count(spans.sparkSession), *spans.columns
            ),
            tiles,
        )
    )
