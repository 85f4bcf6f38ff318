"""Continuous spatial queries over a stream of point inserts, updates and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilewright.functions.geometry import (
    BOUNDS_COLUMNS,
    filter_valid_points,
    squared_distance,
)
from tilewright.jobs.point_history import (
    HISTORY_TABLE,
    POSITION_COLUMNS,
    STATE_COLUMNS,
    apply_changes,
    append_states,
    initialise_history,
    read_point_states,
)
from tilewright.operators.containment import RectCounter, RectLookup
from tilewright.operators.search import nearest_points
from tilewright.operators.versions import CHANGE_ORDER, latest_states, states_after
from tilewright.plans.joins import SizedFrame, skew_safe_join
from tilewright.plans.scratch import materialize, materialize_with_metrics
from tilewright.plans.windows import with_previous_row
from tilewright.sources.store import Transaction, layout_by_id
from tilewright.streaming.sink import stream_to_store

WINDOW_COUNTS = "window_counts"
NEIGHBORS = "neighbors"
NEIGHBOR_CANDIDATES = "reserve"
GEOFENCE_EVENTS = "fence_events"


def count_in_windows(
    points: DataFrame, windows: DataFrame, store_path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``n_points`` per ``window_id`` in the ``window_counts`` table, omitting empty windows."""
    counter = RectCounter(windows.select("window_id", *BOUNDS_COLUMNS))

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        counts = counter.count_matched(materialize(batch)).select(
            "window_id", "n_points"
        )
        txn.add_counts(WINDOW_COUNTS, counts, "n_points")

    return stream_to_store(points, store_path, process_batch, interval)


def track_nearest_points(
    changes: DataFrame,
    points: DataFrame,
    x: float,
    y: float,
    k: int,
    store_path: str,
    reserve_size: int = 1000,
    interval: str | None = None,
) -> StreamingQuery:
    """Write the ``k`` points nearest to ``(x, y)`` to the ``neighbors`` table after each batch of changes.

    ``points`` is the initial snapshot. A candidate buffer, sized by ``reserve_size``, holds every point, changed or
    not, up to a (distance, id) cutoff. Each batch accesses only the buffer and the history of the points it changes.
    A full rescan is needed only when changes leave fewer than ``k`` points in the buffer.
    """
    reserve_size = max(reserve_size, k, 1)
    sort_key = F.struct(squared_distance(x, y).alias("squared"), "point_id")

    def build_buffer(
        candidates: DataFrame, cutoff: list | None
    ) -> tuple[DataFrame, int, list | None]:
        """Return the candidate buffer, its size and its cutoff. A cutoff of ``None`` means it holds all points."""
        nearest = nearest_points(candidates, x, y, reserve_size, ["point_id"]).select(
            *POSITION_COLUMNS
        )
        buffer, metrics = materialize_with_metrics(
            nearest, n_points=F.count("*"), last=F.max(sort_key)
        )
        return (
            buffer,
            metrics["n_points"],
            list(metrics["last"]) if metrics["n_points"] == reserve_size else cutoff,
        )

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        initialise_history(txn, points.limit(0))
        updates = apply_changes(txn, batch.select(*STATE_COLUMNS, "is_delete"))
        needs_full_scan = True
        if txn.has(NEIGHBOR_CANDIDATES):
            cutoff = txn.properties["horizon"]
            prev_buffer = SizedFrame.at_most(
                txn.read(NEIGHBOR_CANDIDATES), reserve_size
            )
            new_positions = updates.rows.select(*POSITION_COLUMNS)
            invalidated = prev_buffer.narrowed(
                new_positions.join(prev_buffer.hinted(), "point_id", "left_semi")
            )
            if cutoff:
                new_positions = new_positions.filter(
                    sort_key
                    <= F.struct(F.lit(cutoff[0]), F.lit(cutoff[1]).cast("bigint"))
                )
            candidates = prev_buffer.rows.join(
                invalidated.hinted(), "point_id", "left_anti"
            ).unionByName(new_positions)
            buffer, n_points, cutoff = build_buffer(candidates, cutoff)
            needs_full_scan = cutoff and n_points < k
        if needs_full_scan:
            changed = SizedFrame.store(
                latest_states(txn.read(HISTORY_TABLE)).select(*POSITION_COLUMNS)
            )
            unchanged = skew_safe_join(
                points.select(*POSITION_COLUMNS), changed, ["point_id"], "left_anti"
            )
            buffer, _, cutoff = build_buffer(unchanged.unionByName(changed.rows), None)
        txn.properties["horizon"] = cutoff
        txn.replace(NEIGHBOR_CANDIDATES, buffer)
        txn.replace(NEIGHBORS, nearest_points(buffer, x, y, k, ["point_id"]))

    return stream_to_store(changes, store_path, process_batch, interval)


def publish_geofence_events(
    changes: DataFrame,
    points: DataFrame,
    rects: DataFrame,
    store_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a row in ``fence_events`` for each change that makes a point ``enter`` or ``exit`` a rectangle.

    ``points`` is the initial snapshot. A change's events depend only on the immediately preceding position, so a
    late change invalidates only its successor's events, and only those are recomputed.
    The first batch stores all positions by id. Later batches read only the history of the points they change.
    """
    geofences = RectLookup(SizedFrame.store(rects.select("rect_id", *BOUNDS_COLUMNS)))
    events_layout = layout_by_id("change_id")

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        initialise_history(txn, filter_valid_points(points))
        incoming_states = states_after(batch).select(*STATE_COLUMNS)
        transitions, stale_metrics = materialize_with_metrics(
            _get_affected_transitions(
                incoming_states, read_point_states(txn, incoming_states)
            ),
            n_steps=F.count_if(~F.col("is_new")),
            parts=F.collect_set(F.when(~F.col("is_new"), events_layout.part)),
        )
        if stale_metrics["n_steps"]:
            stale_ids = SizedFrame.at_most(
                transitions.filter("NOT is_new").select("change_id"),
                stale_metrics["n_steps"],
            )
            valid_events = skew_safe_join(
                txn.read(GEOFENCE_EVENTS, stale_metrics["parts"]),
                stale_ids,
                ["change_id"],
                "left_anti",
            )
            txn.replace(
                GEOFENCE_EVENTS, valid_events, events_layout, stale_metrics["parts"]
            )
        txn.append(
            GEOFENCE_EVENTS, _detect_crossings(transitions, geofences), events_layout
        )
        append_states(txn, transitions.filter("is_new"))

    return stream_to_store(changes, store_path, process_batch, interval)


def _get_affected_transitions(
    incoming_states: DataFrame, existing_states: DataFrame
) -> DataFrame:
    """Return previously unseen changes (``is_new``) and their successors, each with its ``previous`` position."""
    timeline = (
        incoming_states.withColumn("is_new", F.lit(True))
        .unionByName(existing_states.withColumn("is_new", F.lit(False)))
        .groupBy(*STATE_COLUMNS)
        .agg(F.bool_and("is_new").alias("is_new"))
    )
    transitions = with_previous_row(
        SizedFrame.store(timeline), "point_id", CHANGE_ORDER, ["x", "y", "is_new"]
    )
    return transitions.filter("is_new OR previous.is_new")


def _detect_crossings(transitions: DataFrame, geofences: RectLookup) -> DataFrame:
    """Return an event for each rectangle that contains exactly one endpoint of a transition."""
    endpoints = transitions.selectExpr(
        "change_id",
        "point_id",
        "changed_ts",
        """stack(2, 'enter', x, y, previous.x, previous.y, 'exit', previous.x, previous.y, x, y)
           AS (event, x, y, other_x, other_y)""",
    )
    contains_other_endpoint = (
        "other_x >= xmin AND other_x <= xmax AND other_y >= ymin AND other_y <= ymax"
    )
    crossings = geofences.match(endpoints).filter(
        f"({contains_other_endpoint}) IS NOT TRUE"
    )
    return crossings.select("change_id", "rect_id", "point_id", "changed_ts", "event")
