"""Spatial partitioning schemes that turn a spatial join into an equi-join on tile indices.

Every tiling splits x into *strips* (``tile_x``) and each strip into tiles (``tile_y``). Tile indices are non-decreasing
in their coordinate, and the outer tiles are unbounded. A point maps to one tile, while a rectangle is replicated to
every tile from its lower to its upper bounds. A rectangle and a point it contains therefore match in exactly one
tile, so the join needs no deduplication.

Bounded tile indices are 32-bit integers, because Spark packs two of those into one fast join key.
"""

from __future__ import annotations

import bisect
import math
import sys
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewright.functions.geometry import BOUNDS_COLUMNS, Box, point_bounds
from tilewright.plans.expressions import with_count_at_or_below
from tilewright.plans.joins import SizedFrame
from tilewright.plans.scratch import materialize

TILE_COLUMNS = ("tile_x", "tile_y")
SPAN_COLUMNS = ("first_x", "last_x", "first_y", "last_y")

MAX_STRIPS = 1 << 15

_EDGE_TILES_PER_RECT = (16, 4, 1, 1 / 4)
# Together with MAX_STRIPS, this caps the collected sample at about 17 MB.
_SAMPLED_RECTS_PER_STRIP = 16
# Replication budgets, per rectangle and in total. A grid is accepted if it stays within either one.
_COPIES_PER_RECT, _COPIES_IN_ALL = 4, 20_000
# If rectangles overlap so much that no grid fits the budget, coarsen until the replication factor is at most this.
MAX_COPIES_PER_RECT = 16
# The cut points for this many strips take 8 MB, so they can always be broadcast.
MAX_CUT_STRIPS = 1 << 10


class Tiling(ABC):
    """A partitioning of the entire plane into indexed tiles."""

    @abstractmethod
    def _with_strips(self, df: DataFrame, **x_columns: str) -> DataFrame:
        """For each ``output=x`` pair of column names, add the strip index of x."""

    @abstractmethod
    def _with_tiles_in_strip(self, df: DataFrame, **y_columns: str) -> DataFrame:
        """For each ``output=y`` pair of column names, add the tile index of y within strip ``tile_x``."""

    @property
    def n_tiles(self) -> int | None:
        """The number of tiles, or None if unknown."""
        return None

    def label(self, points: DataFrame) -> DataFrame:
        """Add each point's ``tile_x`` and ``tile_y``. Coordinates must be finite."""
        return self._with_tiles_in_strip(
            self._with_strips(points, tile_x="x"), tile_y="y"
        )

    def spans(self, rects: DataFrame) -> DataFrame:
        """Return one row per rectangle and overlapping strip ``tile_x``, with tile range ``first_y`` to ``last_y``."""
        strips = self._with_strips(rects, first_x="xmin", last_x="xmax")
        strips = strips.withColumn("tile_x", F.explode(F.sequence("first_x", "last_x")))
        return self._with_tiles_in_strip(strips, first_y="ymin", last_y="ymax")

    def cover(self, rects: DataFrame) -> DataFrame:
        """Return one row per rectangle and overlapping tile."""
        return expand_spans(self.spans(rects))


def expand_spans(spans: DataFrame, tiles: Column | None = None) -> DataFrame:
    """Explode ``Tiling.spans`` into one row per tile in the span, or per element of the ``tiles`` array if given."""
    tiles = F.sequence("first_y", "last_y") if tiles is None else tiles
    return spans.withColumn("tile_y", F.explode(tiles)).drop(*SPAN_COLUMNS)


@dataclass(frozen=True)
class PointSpread:
    """The total point count and a bounding box that excludes outliers."""

    n_points: int
    box: Box

    @classmethod
    def of(cls, points: DataFrame, outlier_fraction: float = 0.01) -> PointSpread:
        probabilities = [outlier_fraction, 1 - outlier_fraction]
        n_points, xs, ys = points.agg(
            F.count("*"),
            *(F.percentile_approx(axis, probabilities, 1000) for axis in "xy"),
        ).first()
        return cls(
            n_points, Box.between(*xs, *ys) if n_points else Box(0.0, 0.0, 0.0, 0.0)
        )


@dataclass(frozen=True)
class UniformAxis:
    """An axis with ``count`` equal-width bins from ``low`` to ``high``.

    If ``bounded``, out-of-range values are clamped to the first or last bin. Otherwise the bins extend indefinitely.
    """

    low: float
    high: float
    count: int
    bounded: bool = True

    def step_of(self, value: Column) -> Column:
        bin_index = F.floor(
            (value - self.low) / (self.high - self.low or math.inf) * self.count
        )
        return (
            F.greatest(F.least(bin_index, F.lit(self.count - 1)), F.lit(0)).cast("int")
            if self.bounded
            else bin_index
        )

    def start_of(self, bin_index: Column) -> Column:
        return bin_index * (self.high / self.count - self.low / self.count) + self.low


@dataclass(frozen=True)
class UniformTiling(Tiling):
    """A grid of equal-sized tiles. Cheap to apply, but prone to skew because dense areas fall into few tiles."""

    x_axis: UniformAxis
    y_axis: UniformAxis

    @classmethod
    def over(cls, box: Box, per_axis: int) -> UniformTiling:
        return cls(
            UniformAxis(box.xmin, box.xmax, per_axis),
            UniformAxis(box.ymin, box.ymax, per_axis),
        )

    @classmethod
    def of_side(cls, side: float) -> UniformTiling:
        """Create an unbounded grid of square tiles, indexed from the origin."""
        axis = UniformAxis(0.0, side, 1, bounded=False)
        return cls(axis, axis)

    @property
    def n_tiles(self) -> int | None:
        return (
            self.x_axis.count * self.y_axis.count
            if self.x_axis.bounded and self.y_axis.bounded
            else None
        )

    def _with_strips(self, df: DataFrame, **x_columns: str) -> DataFrame:
        return df.withColumns(
            {
                output_col: self.x_axis.step_of(F.col(x))
                for output_col, x in x_columns.items()
            }
        )

    def _with_tiles_in_strip(self, df: DataFrame, **y_columns: str) -> DataFrame:
        return df.withColumns(
            {
                output_col: self.y_axis.step_of(F.col(y))
                for output_col, y in y_columns.items()
            }
        )


@dataclass(frozen=True)
class BalancedTiling(Tiling):
    """Tiles with similar point counts: strips at quantiles of x, each split at its own quantiles of y.

    This is sort-tile packing (Leutenegger, Lopez and Edgington, 1997). A tile's lower bounds are inclusive.

    The cut points are small enough to broadcast, so tile assignment never shuffles. If more tiles are needed, each
    bucket between two cut points is subdivided into ``n_steps`` equal-width bins.
    """

    x_cuts: Sequence[float]
    y_cuts: DataFrame
    """One row per strip: ``tile_x`` and the sorted array ``y_cuts``."""
    n_steps: int = 1

    @classmethod
    def fit(
        cls, points: DataFrame, n_points: int, n_tiles: float, samples_per_tile: int = 8
    ) -> BalancedTiling:
        """Fit about ``n_tiles`` tiles, estimating the cut points from a sample of the ``n_points`` points."""
        n_steps = math.ceil(strip_count_for(n_tiles) / MAX_CUT_STRIPS)
        per_axis = math.ceil(strip_count_for(n_tiles) / n_steps)
        fraction = min(1.0, samples_per_tile * per_axis**2 / max(n_points, 1))
        return cls.with_strips(
            SizedFrame.store(points.select("x", "y").sample(fraction, seed=0)).rows,
            per_axis,
            n_steps,
        )

    @classmethod
    def with_strips(
        cls, points: DataFrame, per_axis: int, n_steps: int = 1
    ) -> BalancedTiling:
        """Build a tiling of ``per_axis`` strips with ``per_axis`` tiles each."""
        if not 2 <= per_axis <= MAX_CUT_STRIPS:
            raise ValueError(
                f"a balanced tiling has 2 to {MAX_CUT_STRIPS} strips, not {per_axis}"
            )
        x_cuts = points.agg(_quantiles("x", per_axis)).first()[0] or [0.0] * (
            per_axis - 1
        )
        bucketed = with_buckets(points, x_cuts, tile_x="x").select("tile_x", "y")
        all_strips = points.sparkSession.range(per_axis, numPartitions=1).selectExpr(
            "CAST(id AS INT) AS tile_x"
        )
        y_cuts = (
            bucketed.unionByName(all_strips, allowMissingColumns=True)
            .groupBy("tile_x")
            .agg(
                F.coalesce(
                    _quantiles("y", per_axis), F.array_repeat(F.lit(0.0), per_axis - 1)
                ).alias("y_cuts")
            )
        )
        # Materialize because quantile sketches depend on merge order, and both join sides need identical cut points.
        return cls(x_cuts, materialize(y_cuts), n_steps)

    @property
    def per_axis(self) -> int:
        return (len(self.x_cuts) + 1) * self.n_steps

    def tiles(self) -> DataFrame:
        """Return every tile with its ``x_from``, ``x_to``, ``y_from`` and ``y_to`` (null where unbounded)."""
        if self.n_steps > 1:
            raise ValueError("only the tiles of an undivided tiling can be listed")
        x_cuts = _double_array(self.x_cuts)
        tiles = self.y_cuts.withColumn(
            "tile_y", F.expr("explode(sequence(0, size(y_cuts)))")
        )
        x, y = map(F.col, TILE_COLUMNS)
        return tiles.select(
            *TILE_COLUMNS,
            F.get(x_cuts, x - 1).alias("x_from"),
            F.get(x_cuts, x).alias("x_to"),
            F.get("y_cuts", y - 1).alias("y_from"),
            F.get("y_cuts", y).alias("y_to"),
        )

    def _with_strips(self, df: DataFrame, **x_columns: str) -> DataFrame:
        return self._divided(
            with_buckets(df, self.x_cuts, **x_columns),
            _double_array(self.x_cuts),
            x_columns,
        )

    def _with_tiles_in_strip(self, df: DataFrame, **y_columns: str) -> DataFrame:
        cuts = F.broadcast(self.y_cuts.withColumnRenamed("tile_x", "_strip"))
        with_cuts = df.join(
            cuts, F.expr(f"_strip = CAST(tile_x DIV {self.n_steps} AS INT)")
        )
        tiles = with_count_at_or_below(
            with_cuts, "y_cuts", len(self.x_cuts), **y_columns
        )
        return self._divided(tiles, F.col("y_cuts"), y_columns).drop("_strip", "y_cuts")

    def _divided(
        self, df: DataFrame, cuts: Column, columns: Mapping[str, str]
    ) -> DataFrame:
        """Convert bucket indices to subdivided bin indices. Unbounded buckets use only their first bin."""

        def get_bin_index(bucket: Column, value: Column) -> Column:
            low = F.get(cuts, bucket - 1)
            high = F.get(cuts, bucket)
            fraction = F.nanvl(
                F.coalesce(F.try_divide(value - low, high - low), F.lit(0.0)),
                F.lit(0.0),
            )
            return bucket * self.n_steps + F.least(
                F.floor(fraction * self.n_steps), F.lit(self.n_steps - 1)
            ).cast("int")

        if self.n_steps == 1:
            return df
        return df.withColumns(
            {
                output_col: get_bin_index(F.col(output_col), F.col(input_col))
                for output_col, input_col in columns.items()
            }
        )


@dataclass(frozen=True)
class EdgeTiling(Tiling):
    """A grid split at quantiles of the rectangle edges, giving finer tiles where rectangles are dense.

    Fitting requires no scan of the points, which suits very large point tables and streams.
    """

    x_cuts: Sequence[float]
    y_cuts: Sequence[float]

    @classmethod
    def fit(
        cls, rects: SizedFrame, n_classes: int = 1, hollow: bool = False
    ) -> EdgeTiling:
        """Choose the finest candidate grid that keeps rectangle replication within budget.

        The mean replication factor never exceeds ``MAX_COPIES_PER_RECT`` unless the total number of copies is small.
        With ``hollow``, only tiles along a rectangle's edges are counted. If a point can match only one in
        ``n_classes`` rectangles, the tiles are larger by that factor.
        """
        strip_counts = [
            strip_count_for(rects.n_rows * tiles_per_rect / n_classes)
            for tiles_per_rect in _EDGE_TILES_PER_RECT
        ]
        fraction = min(
            1.0,
            (_SAMPLED_RECTS_PER_STRIP * strip_counts[0] + 4096) / max(rects.n_rows, 1),
        )
        sample = rects.rows.select(*BOUNDS_COLUMNS).sample(fraction, seed=0).toArrow()
        if not len(sample):
            return cls([], [])
        edges = [
            np.array([sample[low], sample[high]])
            for low, high in zip(BOUNDS_COLUMNS[:2], BOUNDS_COLUMNS[2:])
        ]
        # Cut just above upper edges, so a heavily duplicated rectangle fills its tiles and joins no points outside it.
        candidate_cuts = [
            np.array([low, np.nextafter(high, sys.float_info.max)])
            for low, high in edges
        ]

        def count_copies(
            x_tiles: np.ndarray | Column, y_tiles: np.ndarray | Column
        ) -> np.ndarray | Column:
            return x_tiles + y_tiles - 1 if hollow else x_tiles * y_tiles

        fallback_counts = [
            strip_count_for(strip_counts[-1] ** 2 / 2**halvings)
            for halvings in range(2 * strip_counts[-1].bit_length())
        ]
        budgets = [
            *((n, _COPIES_PER_RECT) for n in strip_counts),
            *((n, MAX_COPIES_PER_RECT) for n in fallback_counts),
        ]
        for per_axis, copies_per_rect in budgets:
            cuts = [
                np.quantile(axis, np.arange(1, per_axis) / per_axis, method="lower")
                for axis in candidate_cuts
            ]
            tiling = cls(*(axis.tolist() for axis in cuts))
            budget = max(copies_per_rect, _COPIES_IN_ALL / rects.n_rows)
            span_lengths = (
                np.ptp(np.searchsorted(np.unique(c), e, "right"), axis=0) + 1
                for c, e in zip(cuts, edges)
            )
            if np.mean(count_copies(*span_lengths)) > budget:
                continue
            # Verify against the full dataset, since the sample may have missed a few very large rectangles.
            mean_copies = F.avg(
                count_copies(
                    F.expr("last_x - first_x + 1"), F.expr("last_y - first_y + 1")
                )
            )
            if (
                fraction == 1
                or tiling._with_corner_tiles(rects.rows).agg(mean_copies).first()[0]
                <= budget
            ):
                break
        return tiling

    @classmethod
    def at_every_edge(cls, boxes: Sequence[Box]) -> EdgeTiling:
        """Build a grid from a small set of boxes, such that every tile is fully inside or fully outside each box."""
        x_cuts = [
            cut
            for box in boxes
            for cut in (box.xmin, math.nextafter(box.xmax, math.inf))
        ]
        y_cuts = [
            cut
            for box in boxes
            for cut in (box.ymin, math.nextafter(box.ymax, math.inf))
        ]
        return cls(x_cuts, y_cuts)

    def tile_bounds(self) -> dict[str, Column]:
        """Return ``x_from``, ``x_to``, ``y_from`` and ``y_to`` columns for a row's tile (infinite where unbounded)."""
        bounds = {}
        for axis, cuts in (("x", self.x_cuts), ("y", self.y_cuts)):
            boundaries = _double_array([-math.inf, *_distinct_cuts(cuts), math.inf])
            tile = F.col(f"tile_{axis}")
            bounds |= {
                f"{axis}_from": F.get(boundaries, tile),
                f"{axis}_to": F.get(boundaries, tile + 1),
            }
        return bounds

    def _with_corner_tiles(self, rects: DataFrame) -> DataFrame:
        strips = self._with_strips(
            rects.select(*BOUNDS_COLUMNS), first_x="xmin", last_x="xmax"
        )
        return self._with_tiles_in_strip(strips, first_y="ymin", last_y="ymax")

    def _with_strips(self, df: DataFrame, **x_columns: str) -> DataFrame:
        return with_buckets(df, _distinct_cuts(self.x_cuts), **x_columns)

    def _with_tiles_in_strip(self, df: DataFrame, **y_columns: str) -> DataFrame:
        return with_buckets(df, _distinct_cuts(self.y_cuts), **y_columns)


def compute_extent(points: DataFrame) -> Box | None:
    """Return the bounding box of the points, or None if there are none."""
    bounds = points.agg(*point_bounds()).first()
    return None if bounds.xmin is None else Box(*bounds)


def strip_count_for(n_tiles: float) -> int:
    """Return the number of strips in a square tiling with about ``n_tiles`` tiles."""
    return min(max(math.ceil(math.sqrt(n_tiles)), 2), MAX_STRIPS)


def _quantiles(column: str, n_buckets: int) -> Column:
    probabilities = _double_array([i / n_buckets for i in range(1, n_buckets)])
    return F.percentile_approx(column, probabilities, max(2000, 8 * n_buckets)).alias(
        f"{column}_cuts"
    )


def _double_array(values: Sequence[float]) -> Column:
    """Build an array literal from a single string, because one literal per value is slow to build and to plan."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")


def _distinct_cuts(cuts: Sequence[float]) -> list[float]:
    return sorted({cut for cut in cuts if math.isfinite(cut)}) or [0.0]


def with_buckets(df: DataFrame, cuts: Sequence[float], **columns: str) -> DataFrame:
    """For each ``output=input`` pair of column names, add the bucket index: the count of sorted ``cuts`` <= input."""
    unique_cuts = _distinct_cuts(cuts)
    # Bucketizer's binary search orders -0.0 before 0.0. Splitting at -0.0 puts both zeros in the upper bucket.
    splits = [-math.inf, *(cut or -0.0 for cut in unique_cuts), math.inf]
    bucketizer = Bucketizer(
        splitsArray=[splits] * len(columns),
        inputCols=[*columns.values()],
        outputCols=[*columns],
        handleInvalid="keep",
    )
    indices = {output_col: F.col(output_col) for output_col in columns}
    if len(unique_cuts) < len(cuts):
        original_indices = _double_array(
            [0, *(bisect.bisect_right(cuts, cut) for cut in unique_cuts)]
        )
        indices = {
            output_col: F.get(original_indices, index.cast("int"))
            for output_col, index in indices.items()
        }
    # A non-nullable join key avoids the join's null check, which would evaluate the binary search a second time.
    indices = {
        output_col: F.coalesce(index.cast("int"), F.lit(-1))
        for output_col, index in indices.items()
    }
    return bucketizer.transform(df).withColumns(indices)
