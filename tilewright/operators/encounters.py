"""Fixed-radius neighbour search that avoids enumerating every pair in dense regions.

*Members* (the points being searched) are assigned to *boxes*, initially grid cells. Each *probe* (query point) is
replicated to the few boxes that its search circle may intersect, and the two sides are compared in an equi-join on the
box. A box is *dense* if that would need far more comparisons than it has rows. A probe matches a dense box as a whole
if its circle fully contains the box. For probes that only partially overlap it, the box is subdivided recursively.

The number of comparisons is therefore linear in the rows shuffled, and a dense group of coincident points generates no
pairs. Floating-point operations are monotonic, so a member's computed distance always lies between the computed minimum
and maximum distances to its box, and matching or pruning a box needs no tolerance.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewright.functions.geometry import (
    BOUNDS_COLUMNS,
    point_bounds,
    padded_radius,
    squared_distance,
    squared_distance_to_far_corner,
    squared_distance_to_rect,
)
from tilewright.plans.joins import SizedFrame, skew_safe_join
from tilewright.plans.scratch import materialize, materialize_as_parquet

DENSE_COMPARISONS_SETTING = "spark.tilewright.crowdComparisons"
DEFAULT_DENSE_COMPARISONS = 512

_SPLITS_PER_AXIS = 4
# Each box is a quarter as wide as its parent, so double precision is exhausted before this depth.
_MAX_DEPTH = 2048
_BinFunction = Callable[[str, Column], Column]


@dataclass(frozen=True)
class RadiusMatches:
    """Radius search results. Each probe-member match appears once: in ``pairs``, or via a dense box in ``takes``."""

    pairs: DataFrame
    """Probe columns, plus the columns of one matching member as the struct ``member``."""
    takes: DataFrame | None
    """Probe columns, plus the ID (``crowd``) of a dense box matched as a whole. None if no box is dense."""
    crowds: DataFrame | None
    """Member columns, plus the ID (``crowd``) of a dense box that contains the member."""

    def findings(self, value: str, agg_func: Callable[[str], Column]) -> DataFrame:
        """Return probes with member column ``value`` as ``found``. ``agg_func`` reduces each dense box to one row."""
        pair_values = self.pairs.withColumn("found", F.col("member")[value]).drop(
            "member"
        )
        if self.takes is None:
            return pair_values
        box_aggregates = SizedFrame.store(
            self.crowds.groupBy("crowd").agg(agg_func(value).alias("found"))
        )
        return pair_values.unionByName(
            skew_safe_join(self.takes, box_aggregates, ["crowd"]).drop("crowd")
        )


def find_radius_matches(
    probes: DataFrame,
    members: DataFrame,
    radius: float,
    by: Sequence[str] = (),
    slots: tuple[str, str] | None = None,
    close_knit: bool = False,
    list_all: bool = False,
) -> RadiusMatches:
    """Match points with finite coordinates that are at most ``radius`` apart and have equal ``by`` columns.

    ``slots`` names two integer columns holding a row's first and last slot. If given, only rows with overlapping slot
    ranges are paired, although a whole-box match includes all of the box's slots. With ``close_knit``, a dense box is
    matched as a whole only if its members are also within ``radius`` of each other. ``list_all`` disables whole-box
    matches. Both inputs are scanned several times.
    """
    if not 0 <= radius < math.inf:
        raise ValueError(f"the radius must be finite and not negative, but is {radius}")
    radius_sq = F.lit(radius * radius)
    join_keys = [*by, "_around", "_box_x", "_box_y"]
    x = F.col("x")
    y = F.col("y")
    is_full_match = squared_distance_to_far_corner(x, y) <= radius_sq
    if close_knit:
        is_full_match &= (
            squared_distance_to_far_corner(F.col("xmin"), F.col("ymin")) <= radius_sq
        )
    needs_split = ~is_full_match & (squared_distance_to_rect(x, y) <= radius_sq)

    def bin_to_grid(_: str, value: Column) -> Column:
        return F.floor(value / (2 * radius or 1.0))

    binned_probes = _replicate_probes_to_boxes(
        probes.withColumn("crowd", F.lit(-1)), bin_to_grid, padded_radius(radius_sq)
    )
    binned_members = _assign_members_to_boxes(
        members.withColumn("crowd", F.lit(-1)), bin_to_grid
    )
    sparse_probes = []
    sparse_members = []
    box_matches = []
    dense_members = []
    for depth in itertools.count():
        dense_boxes = (
            None
            if list_all
            else _find_dense_boxes(
                _explode_slots(binned_probes, slots),
                _explode_slots(binned_members, slots),
                join_keys,
                depth,
            )
        )
        if dense_boxes is None or not dense_boxes.n_rows:
            break
        dense_boxes = dense_boxes.narrowed(materialize_as_parquet(dense_boxes.rows))
        sparse_probes.append(
            skew_safe_join(binned_probes, dense_boxes, join_keys, "left_anti")
        )
        sparse_members.append(
            skew_safe_join(binned_members, dense_boxes, join_keys, "left_anti")
        )
        binned_probes = materialize(
            skew_safe_join(
                binned_probes,
                dense_boxes,
                join_keys,
                condition=is_full_match | needs_split,
            )
        )
        binned_members = materialize(
            skew_safe_join(binned_members, dense_boxes, join_keys)
        )
        box_matches.append(
            binned_probes.filter(is_full_match).select(*probes.columns, "crowd")
        )
        dense_members.append(binned_members.select(*members.columns, "crowd"))
        binned_probes = _replicate_probes_to_boxes(
            binned_probes.filter(needs_split), _bin_within_box, padded_radius(radius_sq)
        )
        binned_members = _assign_members_to_boxes(binned_members, _bin_within_box)

    join_condition = squared_distance(F.col("member.x"), F.col("member.y")) <= radius_sq
    if slots:
        join_keys.append("_slot")
        join_condition &= F.col("_slot") == F.greatest(slots[0], f"member.{slots[0]}")
    member_side = _explode_slots(
        _union_all([*sparse_members, binned_members]), slots
    ).select(*join_keys, F.struct(*members.columns).alias("member"))
    probe_side = _explode_slots(_union_all([*sparse_probes, binned_probes]), slots)
    pairs = skew_safe_join(
        probe_side, SizedFrame.store(member_side), join_keys, condition=join_condition
    )
    return RadiusMatches(
        pairs.select(*probes.columns, "member"),
        _union_all(box_matches),
        _union_all(dense_members),
    )


def _assign_members_to_boxes(members: DataFrame, bin_func: _BinFunction) -> DataFrame:
    """Assign each member to one child of its parent box (``crowd``)."""
    bin_columns = {f"_box_{axis}": bin_func(axis, F.col(axis)) for axis in "xy"}
    return members.withColumns(
        {"_around": F.col("crowd").cast("bigint"), **bin_columns}
    ).drop("crowd", *BOUNDS_COLUMNS)


def _replicate_probes_to_boxes(
    probes: DataFrame, bin_func: _BinFunction, radius: Column
) -> DataFrame:
    """Replicate each probe to the children of its parent box (``crowd``) that overlap its circle's bounding box."""
    for axis in "xy":
        bins = F.sequence(
            bin_func(axis, F.col(axis) - radius), bin_func(axis, F.col(axis) + radius)
        )
        probes = probes.withColumn(f"_box_{axis}", F.explode(bins))
    return probes.withColumn("_around", F.col("crowd").cast("bigint")).drop(
        "crowd", *BOUNDS_COLUMNS
    )


def _bin_within_box(axis: str, value: Column) -> Column:
    """Return an equal-width bin index. Bins span the members' bounds, so a split always separates the extremes."""
    low = F.col(f"{axis}min")
    high = F.col(f"{axis}max")
    bin_index = F.floor(F.try_divide(value - low, high - low) * _SPLITS_PER_AXIS)
    return F.least(F.greatest(bin_index, F.lit(0)), F.lit(_SPLITS_PER_AXIS - 1))


def _explode_slots(df: DataFrame, slots: tuple[str, str] | None) -> DataFrame:
    return df.withColumn("_slot", F.explode(F.sequence(*slots))) if slots else df


def _find_dense_boxes(
    probes: DataFrame, members: DataFrame, box_keys: Sequence[str], depth: int
) -> SizedFrame:
    """Return the boxes that need too many comparisons per row, with their members' bounds and an ID (``crowd``)."""
    threshold = float(
        probes.sparkSession.conf.get(
            DENSE_COMPARISONS_SETTING, str(DEFAULT_DENSE_COMPARISONS)
        )
    )
    group_keys = [*box_keys, "_slot"] if "_slot" in probes.columns else box_keys
    if group_keys != box_keys:
        # Slots create many small groups, so prefilter: a box can only be dense if a group has over ``threshold`` members.
        candidates = SizedFrame.store(
            members.groupBy(*group_keys)
            .count()
            .filter(F.col("count") > threshold)
            .select(*box_keys)
            .distinct()
        )
        if not candidates.n_rows:
            return candidates
        probes, members = (
            skew_safe_join(df, candidates, box_keys, "left_semi")
            for df in (probes, members)
        )
    combined = members.select(*group_keys, "x", "y").unionByName(
        probes.select(*group_keys), allowMissingColumns=True
    )
    excess = F.count("x").cast("double") * F.count_if(
        F.isnull("x")
    ) - threshold * F.count("*")
    boxes = combined.groupBy(*group_keys).agg(excess.alias("excess"), *point_bounds())
    if group_keys != box_keys:
        aggregations = zip(
            (F.sum, F.min, F.min, F.max, F.max), ("excess", *BOUNDS_COLUMNS)
        )
        boxes = boxes.groupBy(*box_keys).agg(
            *(agg_func(name).alias(name) for agg_func, name in aggregations)
        )
    box_id = F.monotonically_increasing_id() * _MAX_DEPTH + depth
    return SizedFrame.store(
        boxes.filter("excess > 0").select(
            *box_keys, *BOUNDS_COLUMNS, box_id.alias("crowd")
        )
    )


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame | None:
    return functools.reduce(DataFrame.unionByName, dfs) if dfs else None
