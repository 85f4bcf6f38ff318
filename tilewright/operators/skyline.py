"""Spatial skyline (Sharifzadeh and Shahabi, 2006): the Pareto-optimal points by distance to a set of query positions.

The skyline includes all points between the positions, so it grows with the data and always stays distributed.

1. The best point in each cell of a coarse grid is chosen as a *pivot*. Points dominated by a pivot, which covers nearly
   all points outside the query area, are filtered out during the scan.
2. The remaining points are indexed into patches, each with its minimum distances and its own pivot (the ``witness``
   column). A point is routed only to patches that could dominate it, and is pruned as soon as one of their pivots does.

Only computed distances are compared, so ties are exact.
"""

from __future__ import annotations

import functools
import json
import math
import operator
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilewright.functions.geometry import Box, filter_valid_points, squared_distance
from tilewright.operators.patches import PatchIndex
from tilewright.operators.tiling import TILE_COLUMNS, UniformTiling
from tilewright.plans.joins import SizedFrame, skew_safe_join
from tilewright.plans.scratch import materialize

_PIVOT_CELLS_PER_AXIS = 12


def skyline(
    points: DataFrame, positions: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Return the non-dominated points, with their distance ``dist_<name>`` to each of the named ``positions``.

    A point dominates another if it is at least as close to every position and strictly closer to at least one. Points
    with identical distances are all kept or all dropped. Points without valid coordinates are excluded.
    """
    if not positions or not all(
        math.isfinite(value) for position in positions.values() for value in position
    ):
        raise ValueError(
            f"a skyline needs at least one position, and only finite ones: {positions}"
        )
    costs = [squared_distance(float(x), float(y)) for x, y in positions.values()]
    xs, ys = zip(*positions.values())
    candidates = materialize(
        prune_by_pivots(
            filter_valid_points(points), costs, Box(min(xs), min(ys), max(xs), max(ys))
        )
    )
    skyline_locations = SizedFrame.store(
        _filter_non_dominated(
            materialize(candidates.select("x", "y").distinct()), costs
        )
    )
    skyline_points = skew_safe_join(
        candidates, skyline_locations, ["x", "y"], "left_semi"
    )
    return skyline_points.withColumns(
        {f"dist_{name}": F.sqrt(cost) for name, cost in zip(positions, costs)}
    )


def prune_by_pivots(points: DataFrame, costs: Sequence[Column], area: Box) -> DataFrame:
    """Drop points dominated by the pivot of any cell in a grid over ``area``, without shuffling the points."""
    cells = (
        UniformTiling.over(area, _PIVOT_CELLS_PER_AXIS)
        .label(points.select("x", "y"))
        .groupBy(*TILE_COLUMNS)
    )
    pivots = np.array(
        sorted(
            row.costs
            for row in cells.agg(
                F.min(_pivot_struct(costs)).costs.alias("costs")
            ).collect()
        )
    )
    if not len(pivots):
        return points
    expanded_pivots = pivots[:, None]
    is_dominated = (
        (expanded_pivots >= pivots).all(axis=2) & (expanded_pivots > pivots).any(axis=2)
    ).any(axis=1)
    pivot_array = F.from_json(
        F.lit(json.dumps(pivots[~is_dominated].tolist())), "array<array<double>>"
    )
    with_costs = points.withColumn("_costs", F.explode(F.array(F.array(*costs))))
    point_costs = [F.col("_costs")[i] for i in range(len(costs))]
    return with_costs.filter(
        ~F.exists(pivot_array, lambda pivot: _dominates(pivot, point_costs))
    ).drop("_costs")


def _filter_non_dominated(locations: DataFrame, costs: Sequence[Column]) -> DataFrame:
    min_costs = {f"lowest_{i}": cost for i, cost in enumerate(costs)}
    patches = PatchIndex(
        locations, lowest={**min_costs, "witness": _pivot_struct(costs)}
    )
    could_dominate = _dominates(F.array(*min_costs), costs)
    is_dominated = F.bool_or(_dominates(F.col("witness.costs"), costs)).over(
        Window.partitionBy("x", "y")
    )

    def drop_dominated(candidate_pairs: DataFrame) -> DataFrame:
        return candidate_pairs.withColumn("is_beaten", is_dominated).filter(
            "NOT is_beaten"
        )

    # Also route a point to patches whose minimum costs equal its own, so non-dominated points stay in the output.
    route_condition = could_dominate | (F.array(*min_costs) == F.array(*costs))
    return (
        patches.route(locations, ["x", "y"], route_condition, drop_dominated)
        .select("x", "y")
        .distinct()
    )


def _pivot_struct(costs: Sequence[Column]) -> Column:
    """Build a struct that sorts by total cost, since the point with the lowest total tends to dominate many others."""
    return F.struct(
        functools.reduce(operator.add, costs).alias("total"),
        F.array(*costs).alias("costs"),
    )


def _dominates(other_costs: Column, costs: Sequence[Column]) -> Column:
    weakly_dominates = functools.reduce(
        operator.and_, (other_costs[i] <= cost for i, cost in enumerate(costs))
    )
    return weakly_dominates & functools.reduce(
        operator.or_, (other_costs[i] < cost for i, cost in enumerate(costs))
    )
