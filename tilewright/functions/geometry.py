"""Planar geometry on top-level double columns, so that predicates can be pushed down to Parquet scans."""

from __future__ import annotations

import functools
import itertools
import math
import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOUNDS_COLUMNS = ("xmin", "ymin", "xmax", "ymax")

# Hilbert curve resolution in bits per axis, and the bits per axis consumed by each table lookup.
_CURVE_BITS, _STEP_BITS = 28, 4


@dataclass(frozen=True)
class Box:
    """An axis-aligned bounding box with inclusive bounds."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float

    def __post_init__(self) -> None:
        if not (self.xmin <= self.xmax and self.ymin <= self.ymax):
            raise ValueError(f"bounds must be numbers in ascending order: {self}")

    @classmethod
    def between(cls, x1: float, x2: float, y1: float, y2: float) -> Box:
        """Create a box from two bounds per axis, given in either order."""
        (xmin, xmax), (ymin, ymax) = sorted((x1, x2)), sorted((y1, y2))
        return cls(xmin, ymin, xmax, ymax)

    def holds_point(self, x_col: str = "x", y_col: str = "y") -> Column:
        """Return whether the box contains the row's point. Null and NaN coordinates never match."""
        return F.col(x_col).between(self.xmin, self.xmax) & F.col(y_col).between(
            self.ymin, self.ymax
        )

    def holds_rect(self) -> Column:
        """Return whether the box fully contains the row's rectangle."""
        return self.holds_point("xmin", "ymin") & self.holds_point("xmax", "ymax")

    def meets_rect(self) -> Column:
        """Return whether the box intersects the row's rectangle."""
        return (
            (F.col("xmin") <= self.xmax)
            & (F.col("xmax") >= self.xmin)
            & (F.col("ymin") <= self.ymax)
            & (F.col("ymax") >= self.ymin)
        )


def is_finite(*col_names: str) -> Column:
    """Return whether no column is null, NaN or infinite. The result is never null, so it is safe to negate."""
    max_double = f"{sys.float_info.max!r}D"
    return F.expr(
        " AND ".join(
            f"`{c}` IS NOT NULL AND `{c}` >= -{max_double} AND `{c}` <= {max_double}"
            for c in col_names
        )
    )


def filter_valid_points(points_df: DataFrame) -> DataFrame:
    """Return the points with finite coordinates."""
    return points_df.filter(is_finite("x", "y"))


def ordered_bounds(x1: str, y1: str, x2: str, y2: str) -> dict[str, Column]:
    """Return the min/max bounds of the rectangle defined by any two opposite corners."""
    return dict(
        zip(
            BOUNDS_COLUMNS,
            (F.least(x1, x2), F.least(y1, y2), F.greatest(x1, x2), F.greatest(y1, y2)),
        )
    )


def rects_from_corners(
    df: DataFrame, x1: str = "x1", y1: str = "y1", x2: str = "x2", y2: str = "y2"
) -> DataFrame:
    """Replace two opposite corners with min/max bounds, dropping rows with a null or non-finite coordinate."""
    corner_cols = (x1, y1, x2, y2)
    return (
        df.filter(is_finite(*corner_cols))
        .withColumns(ordered_bounds(*corner_cols))
        .drop(*set(corner_cols).difference(BOUNDS_COLUMNS))
    )


def rect_contains_point() -> Column:
    """Return whether the row's rectangle contains the row's point."""
    return F.expr("x >= xmin AND x <= xmax AND y >= ymin AND y <= ymax")


def rect_area() -> Column:
    """Return the area of the row's rectangle."""
    return F.expr("(xmax - xmin) * (ymax - ymin)")


def point_bounds() -> list[Column]:
    """Return aggregate expressions for the bounding box of a group of points."""
    return [
        F.min("x").alias("xmin"),
        F.min("y").alias("ymin"),
        F.max("x").alias("xmax"),
        F.max("y").alias("ymax"),
    ]


def rect_bounds() -> list[Column]:
    """Return aggregate expressions for the bounding box of a group of rectangles."""
    return [
        agg_func(col_name).alias(col_name)
        for agg_func, col_name in zip((F.min, F.min, F.max, F.max), BOUNDS_COLUMNS)
    ]


def squared_distance(x: Column | float, y: Column | float) -> Column:
    """Return the squared distance from the row's point to ``(x, y)``."""
    dx, dy = F.col("x") - x, F.col("y") - y
    return dx * dx + dy * dy


def squared_distance_to_rect(x: Column | float, y: Column | float) -> Column:
    """Return the minimum squared distance from ``(x, y)`` to the row's rectangle."""
    dx = F.greatest(F.col("xmin") - x, F.lit(0.0), x - F.col("xmax"))
    dy = F.greatest(F.col("ymin") - y, F.lit(0.0), y - F.col("ymax"))
    return dx * dx + dy * dy


def squared_distance_to_far_corner(x: Column | float, y: Column | float) -> Column:
    """Return the squared distance from ``(x, y)`` to the farthest corner of the row's rectangle."""
    dx = F.greatest(x - F.col("xmin"), F.col("xmax") - x)
    dy = F.greatest(y - F.col("ymin"), F.col("ymax") - y)
    return dx * dx + dy * dy


def padded_radius(squared_radius: Column) -> Column:
    """Return the half-width of a square covering all points with a computed squared distance within ``squared_radius``.

    The two epsilon terms allow for floating-point rounding error and for underflow when squaring.
    """
    return F.sqrt(squared_radius) * (1 + 1e-9) + 1e-150


def power_of_two_below(length: float) -> float:
    """Return the largest power of two less than ``length``. Scaling a coordinate by it is exact."""
    if not 0 < length < math.inf:
        raise ValueError(f"a length must be positive and finite, not {length}")
    return 2.0 ** (math.ceil(math.log2(length)) - 1)


def snap_to_grid(col_name: str, step: float) -> Column:
    """Round a coordinate of any magnitude to the nearest multiple of ``step``, which must be a power of two."""
    value = F.col(col_name)
    return F.when(
        F.abs(value) < step * 2.0**52, F.rint(value / step) * step
    ).otherwise(value)


def hilbert_index(focus_box: Box) -> Column:
    """Return a point's index on a Hilbert curve that covers the whole plane, with the highest resolution near ``focus_box``."""
    scale = (
        max(
            focus_box.xmax / 2 - focus_box.xmin / 2,
            focus_box.ymax / 2 - focus_box.ymin / 2,
        )
        or 1.0
    )
    center = {
        "x": focus_box.xmin / 2 + focus_box.xmax / 2,
        "y": focus_box.ymin / 2 + focus_box.ymax / 2,
    }
    u, v = (
        f"floor((atan(({axis} - {midpoint!r}D) / {scale!r}D) / 4 + 0.5D) * {1 << _CURVE_BITS})"
        for axis, midpoint in center.items()
    )
    u_bits, v_bits = (
        f"(shiftright(cell.{axis}, shift) & {(1 << _STEP_BITS) - 1})" for axis in "uv"
    )
    lookup_key = f"int(shiftleft(shiftleft(so_far & 3, {_STEP_BITS}) | {u_bits}, {_STEP_BITS}) | {v_bits})"
    step_expr = f"shiftleft(so_far & ~3, {2 * _STEP_BITS}) | CAST(split('{_build_hilbert_lookup()}', ',') AS ARRAY<BIGINT>)[{lookup_key}]"
    index_expr = f"aggregate(sequence({_CURVE_BITS - _STEP_BITS}, 0, -{_STEP_BITS}), 0L, (so_far, shift) -> {step_expr})"
    return F.expr(
        f"transform(array(struct({u} AS u, {v} AS v)), cell -> {index_expr})[0] DIV 4"
    )


@functools.cache
def _build_hilbert_lookup() -> str:
    """Build a comma-separated lookup table of ``4 * index + next_orientation`` for each orientation and subgrid cell.

    The curve has four orientations: the axes are swapped in the two lower quadrants, and also mirrored in the last one.
    """
    entries, cells = [], range(1 << _STEP_BITS)
    for swapped, mirrored, u, v in itertools.product((0, 1), (0, 1), cells, cells):
        index = 0
        for bit in reversed(range(_STEP_BITS)):
            right, upper = (
                ((value >> bit) & 1) ^ mirrored
                for value in ((v, u) if swapped else (u, v))
            )
            index = 4 * index + ((3 * right) ^ upper)
            if not upper:
                swapped, mirrored = swapped ^ 1, mirrored ^ right
        entries.append(4 * index + 2 * swapped + mirrored)
    return ",".join(map(str, entries))
