"""Spatiotemporal interval joins: find intervals that started near each other and overlap in time.

An *interval* is a point with two wall-clock timestamps. It is active over the half-open range [start, end).

Time is bucketed into *slots* with equal numbers of interval starts, and each interval is replicated to the slots it
spans. Two intervals are compared only in their first common slot, which avoids duplicate pairs. Slots are short at peak
times and stretch over gaps in the data, which limits replication even for an outlier start caused by a clock reset.

When two intervals overlap, one starts while the other is active. A self-join count therefore probes only the slot in
which an interval starts, and credits each match to both intervals.

In hotspots too dense to enumerate pairs, such as a terminal, overlaps with a whole group are counted at once: the
members that start before the interval ends, minus those that have ended by its start. Both come from running totals.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.functions.clock import to_micros
from tilewright.functions.geometry import filter_valid_points, squared_distance
from tilewright.operators.encounters import RadiusMatches, find_radius_matches
from tilewright.operators.tiling import with_buckets
from tilewright.plans.expressions import with_columns_once
from tilewright.plans.joins import SizedFrame
from tilewright.plans.windows import with_ordered_running_totals

MAX_SLOTS_PER_INTERVAL = 2

_SLOT_COLUMNS = ("first_slot", "last_slot")
_OVERLAP_CONDITION = "member.start < end AND start < member.end"
_MIN_STARTS_PER_SLOT = 128
_MAX_SLOTS = 1 << 14
# Intervals too rare to appear in a sample this size add about 0.25 to the mean replication factor, at any length.
_SAMPLES_PER_SLOT = 4


def count_concurrent(
    intervals: DataFrame, radius: float, key: str, start: str, end: str
) -> DataFrame:
    """Return each unique ``key`` with ``n_concurrent``, the number of other overlapping intervals within ``radius``.

    Intervals without coordinates, or whose end is null or not after their start, are excluded. An interval that ends
    exactly when another starts does not overlap it.
    """
    slotted = assign_time_slots(intervals, key, start, end)
    partial_counts = _partial_overlap_counts(slotted, slotted, radius, mutual=True)
    # Every interval matches itself, so every key is present.
    return partial_counts.groupBy(F.col("key").alias(key)).agg(
        (F.sum("n") - 1).alias("n_concurrent")
    )


def count_overlapping(
    intervals: DataFrame,
    others: DataFrame,
    radius: float,
    key: str,
    start: str,
    end: str,
) -> DataFrame:
    """Return each unique ``key`` with ``n_overlapping``, the number of overlapping ``others`` within ``radius``.

    This is the two-table version of ``count_concurrent``. ``others`` needs the same two time columns but no key, and
    its duplicate rows are each counted.
    """
    columns = ["x", "y", start, end]
    # Both sides must use the same slot boundaries. Wrapping the key in a struct makes it null only for `others`.
    keyed = intervals.select(F.struct(key).alias("_key"), *columns)
    slotted = assign_time_slots(
        keyed.unionByName(others.select(*columns), allowMissingColumns=True),
        "_key",
        start,
        end,
    )
    probes = slotted.filter("key IS NOT NULL")
    members = slotted.filter("key IS NULL")
    partial_counts = _partial_overlap_counts(probes, members, radius).unionByName(
        probes.selectExpr("key", "0 AS n")
    )
    return partial_counts.groupBy(F.col("key")[key].alias(key)).agg(
        F.sum("n").alias("n_overlapping")
    )


def count_active_intervals(
    events: DataFrame,
    intervals: DataFrame,
    radius: float,
    key: str,
    start: str,
    end: str,
) -> DataFrame:
    """Return each unique event ``key`` with ``n_under_way``, the count of intervals within ``radius`` active at ``ts``.

    Events without coordinates or a timestamp are excluded.
    """
    instants = events.withColumns(
        {start: F.col("ts"), end: F.expr("ts + INTERVAL 1 MICROSECOND")}
    )
    counts = count_overlapping(instants, intervals, radius, key, start, end)
    return counts.withColumnRenamed("n_overlapping", "n_under_way")


def concurrent_pairs(
    intervals: DataFrame, radius: float, key: str, start: str, end: str
) -> DataFrame:
    """Return each pair counted by ``count_concurrent`` once: ``key``, a greater ``other_id``, ``dist`` and ``seconds``.

    ``seconds`` is the overlap duration. Dense groups yield quadratically many pairs, so they are spread over all tasks.
    """
    slotted = assign_time_slots(intervals, key, start, end)
    pairs = find_radius_matches(
        slotted, slotted, radius, slots=_SLOT_COLUMNS, list_all=True
    ).pairs
    return pairs.filter(f"key < member.key AND {_OVERLAP_CONDITION}").select(
        F.col("key").alias(key),
        F.col("member.key").alias("other_id"),
        F.sqrt(squared_distance(F.col("member.x"), F.col("member.y"))).alias("dist"),
        F.expr("(least(end, member.end) - greatest(start, member.start)) / 1e6").alias(
            "seconds"
        ),
    )


def assign_time_slots(
    intervals: DataFrame, key: str, start: str, end: str
) -> DataFrame:
    """Return valid intervals as ``key``, coordinates, ``start`` and ``end`` in microseconds, and first and last slot."""
    valid = filter_valid_points(intervals).filter(F.col(start) < F.col(end))
    time_columns = [to_micros(start).alias("start"), to_micros(end).alias("end")]
    materialized = SizedFrame.store(
        valid.select(F.col(key).alias("key"), "x", "y", *time_columns)
    )
    slotted = with_buckets(
        materialized.rows,
        _choose_slot_boundaries(materialized),
        first_slot="start",
        last_slot="end",
    )
    return with_columns_once(slotted, **{name: F.col(name) for name in _SLOT_COLUMNS})


def _choose_slot_boundaries(intervals: SizedFrame) -> list[float]:
    """Return the finest boundaries at which sampled intervals average at most ``MAX_SLOTS_PER_INTERVAL`` slots."""
    n_slots = min(intervals.n_rows // _MIN_STARTS_PER_SLOT, _MAX_SLOTS)
    if n_slots < 2:
        return []
    fraction = min(1.0, (_SAMPLES_PER_SLOT * n_slots + 1024) / intervals.n_rows)
    sample = intervals.rows.select("start", "end").sample(fraction, seed=0).toArrow()
    times = np.array([sample["start"], sample["end"]], float)
    while True:
        boundaries = np.unique(np.quantile(times[0], np.arange(1, n_slots) / n_slots))
        if (
            np.ptp(np.searchsorted(boundaries, times, "right"), axis=0).mean() + 1
            <= MAX_SLOTS_PER_INTERVAL
        ):
            return boundaries.tolist()
        n_slots = (n_slots + 1) // 2


def _partial_overlap_counts(
    probes: DataFrame, members: DataFrame, radius: float, mutual: bool = False
) -> DataFrame:
    """Return partial counts ``n`` that sum to the number of members matching each probe ``key``.

    ``mutual`` indicates a self-join. Each probe is then reduced to its start instant, and a match is also credited to
    the member if it started earlier. Members with the same start time find the match through their own probe.
    """
    if mutual:
        starts = probes.withColumns(
            {"end": F.col("start") + 1, "last_slot": F.col("first_slot")}
        )
        matches = find_radius_matches(starts, members, radius, slots=_SLOT_COLUMNS)
        active_pairs = matches.pairs.filter(
            "member.start <= start AND start < member.end"
        )
        partial_counts = active_pairs.selectExpr(
            "stack(2, key, 1, member.key, IF(member.start < start, 1, 0)) AS (key, n)"
        )
    else:
        matches = find_radius_matches(
            probes, members.drop("key"), radius, slots=_SLOT_COLUMNS
        )
        partial_counts = matches.pairs.filter(_OVERLAP_CONDITION).select(
            "key", F.lit(1).alias("n")
        )
    return (
        partial_counts
        if matches.takes is None
        else partial_counts.unionByName(_dense_group_overlap_counts(matches, mutual))
    )


def _dense_group_overlap_counts(matches: RadiusMatches, mutual: bool) -> DataFrame:
    """Return two partial counts ``n`` per ``key`` for each dense group it matches and, if ``mutual``, each it is in.

    Running totals are not reset between groups. Each earlier group has as many starts as ends, so they cancel out.
    At equal timestamps, member ends sort first, then probe lookups, then member starts.
    """
    member_events = matches.crowds.selectExpr(
        "crowd",
        "stack(2, end, 0, start, 3) AS (time, turn)",
        *(["key"] if mutual else []),
    )
    probe_events = matches.takes.selectExpr(
        "crowd", "stack(2, start, 1, end, 2) AS (time, turn)", "key"
    )
    timeline = member_events.unionByName(probe_events, allowMissingColumns=True)
    increments = {
        "ended": F.expr("IF(turn = 0, 1, 0)"),
        "started": F.expr("IF(turn = 3, 1, 0)"),
    }
    if not mutual:
        totals = with_ordered_running_totals(
            timeline, ["crowd", "time", "turn"], **increments
        )
        return totals.filter("turn IN (1, 2)").selectExpr(
            "key", "IF(turn = 1, -ended, started) AS n"
        )
    # For each member, count the probes that start before its end, minus those that start at or before its start.
    totals = with_ordered_running_totals(
        timeline,
        ["crowd", "time", "turn"],
        **increments,
        arrived=F.expr("IF(turn = 1, 1, 0)"),
    )
    count_expr = "CASE turn WHEN 0 THEN arrived WHEN 1 THEN -ended WHEN 2 THEN started ELSE -arrived END"
    return totals.selectExpr("key", f"{count_expr} AS n")
