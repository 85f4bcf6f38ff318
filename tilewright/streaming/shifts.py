"""Sessionize each cab's streaming trips into work shifts using session windows.

Each trip opens a session that ends ``max_break`` after its drop-off, and Spark merges overlapping or adjacent sessions.
The watermark tracks arrival time minus the allowed delay, so meter clock skew cannot advance it, and a shift is emitted
as soon as no on-time record can join it.

The state holds one small row per open shift. Trips are written to a table partitioned by week and counted from there
when their shift ends, so a cab id shared by many meters cannot overflow the state store even if its session never ends.
Files are sorted by day and cab, so counting such a shift skips other cabs' trips in the weeks it spans.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilewright.functions.clock import to_event_time, to_micros
from tilewright.plans.joins import SizedFrame, skew_safe_join
from tilewright.plans.scratch import materialize_with_metrics
from tilewright.sources.store import Transaction, TableLayout, Snapshot, TableStore
from tilewright.streaming.ordered import (
    MICROSECOND,
    read_state,
    stream_results_to_store,
    with_arrival_watermark,
)
from tilewright.streaming.trips import LATE_TRIPS

SHIFTS = "shifts"
SHIFT_TRIPS = "shift_trips"

_SHIFT_COLUMNS = ("cab_id", "shift_start", "shift_end")
_HOUR, _DAY, _WEEK = (
    duration // MICROSECOND
    for duration in (timedelta(hours=1), timedelta(days=1), timedelta(weeks=1))
)


def track_shifts(
    trips: DataFrame,
    store_path: str,
    max_break: timedelta = timedelta(hours=4),
    max_delay: timedelta = timedelta(hours=24),
    max_disorder: timedelta = timedelta(0),
    interval: str | None = None,
) -> StreamingQuery:
    """Append each closed shift to ``shifts`` as ``cab_id``, ``shift_start``, ``shift_end`` and distinct ``n_trips``.

    A trip starts a new shift if its pickup is more than ``max_break`` after all earlier drop-offs of its cab. Records
    received more than ``max_delay`` after pickup go to ``late_trips``. Other records are dropped if they have a null
    cab id or timestamp, or if drop-off precedes pickup. Batches must arrive in ``received_ts`` order, within a
    tolerance of ``max_disorder``.
    """
    if max_break <= timedelta(0) or min(max_delay, max_disorder) < timedelta(0):
        raise ValueError(
            "the break must be positive, and neither delay nor disorder may be negative"
        )
    is_late = (
        to_micros("received_ts") - to_micros("pickup_ts") > max_delay // MICROSECOND
    )
    is_valid = ~is_late & F.expr("cab_id IS NOT NULL AND dropoff_ts >= pickup_ts")

    valid_trips = with_arrival_watermark(
        trips.filter(is_valid), max_delay + max_disorder
    )
    # Spark identifies the watermark column by its metadata. On-time pickups are never behind the arrival watermark.
    pickup = to_event_time("pickup_ts").alias(
        "pickup", metadata=valid_trips.schema["arrived"].metadata
    )
    gap_micros = (
        to_micros("dropoff_ts") - to_micros("pickup_ts") + max_break // MICROSECOND
    )
    gap = F.expr(
        f"make_interval(0, 0, 0, 0, int(length DIV {_HOUR}), 0, length % {_HOUR} * 0.000001)"
    )
    closed_sessions = (
        valid_trips.select(
            "cab_id", "pickup_ts", "dropoff_ts", pickup, gap_micros.alias("length")
        )
        .groupBy("cab_id", F.session_window("pickup", gap))
        .agg(F.min("pickup_ts"), F.max("dropoff_ts"))
    )

    def process_batch(shifts: DataFrame, records: DataFrame, txn: Transaction) -> None:
        txn.append(LATE_TRIPS, records.filter(is_late))
        # Spark can skip Parquet pages on a numeric column, but not on a timestamp without time zone.
        shift_trips = records.filter(is_valid).select(
            "cab_id", "trip_id", "pickup_ts", _epoch_day("pickup_ts").alias("day")
        )
        txn.append(
            SHIFT_TRIPS,
            shift_trips,
            TableLayout(_epoch_week("pickup_ts"), sort_by=["day", "cab_id"]),
        )
        txn.append(SHIFTS, _with_trip_counts(shifts, txn))

    return stream_results_to_store(
        _sessions_to_shifts(closed_sessions),
        trips,
        store_path,
        process_batch,
        max_disorder,
        interval,
    )


def read_all_shifts(spark: SparkSession, store_path: str) -> DataFrame:
    """Return the closed shifts plus the current state of open shifts.

    The stream must be stopped first, and can be resumed afterwards.
    """
    store = TableStore(spark, store_path)
    closed_shifts = store.read(SHIFTS)
    open_shifts = _sessions_to_shifts(
        read_state(spark, store_path, "sessionWindowStateStoreSaveExec")
    )
    return closed_shifts.unionByName(_with_trip_counts(open_shifts, store))


def _sessions_to_shifts(sessions: DataFrame) -> DataFrame:
    return sessions.drop("session_window").toDF(*_SHIFT_COLUMNS)


def _epoch_day(ts: str) -> Column:
    return F.call_function("div", to_micros(ts), F.lit(_DAY))


def _epoch_week(ts: str) -> Column:
    return F.call_function("div", to_micros(ts), F.lit(_WEEK))


def _with_trip_counts(shifts: DataFrame, store: Snapshot) -> DataFrame:
    """Count each shift's stored trips, pruning the scan to the day and cab ranges that the shifts span.

    Shifts longer than a week get separate bounds, so that one long shift does not widen the day range for all cabs.
    """
    weeks = F.explode(F.sequence(_epoch_week("shift_start"), _epoch_week("shift_end")))
    is_long = to_micros("shift_end") - to_micros("shift_start") > _WEEK
    metric_exprs = {
        "n": F.count("*"),
        "weeks": F.collect_set("week"),
        "short": _shift_bounds(~is_long),
        "long": _shift_bounds(is_long),
    }
    shift_weeks, metrics = materialize_with_metrics(
        shifts.withColumn("week", weeks), **metric_exprs
    )
    trips = store.read(SHIFT_TRIPS, metrics["weeks"]).withColumn(
        "week", _epoch_week("pickup_ts")
    )
    # A resumed store may contain trips written without the day column.
    if "day" in trips.columns:
        trips = trips.filter(
            _is_within_bounds(metrics["short"])
            | _is_within_bounds(metrics["long"])
            | F.isnull("day")
        )
    within_shift = F.expr("pickup_ts BETWEEN shift_start AND shift_end")
    shift_trips = skew_safe_join(
        trips,
        SizedFrame.at_most(shift_weeks, metrics["n"]),
        ["cab_id", "week"],
        condition=within_shift,
    )
    return shift_trips.groupBy(*_SHIFT_COLUMNS).agg(
        F.count_distinct("trip_id").alias("n_trips")
    )


def _shift_bounds(predicate: Column) -> Column:
    """Return the min and max day and cab id of the shifts matching ``predicate``, or nulls if none match."""
    return F.struct(
        F.min(F.when(predicate, _epoch_day("shift_start"))).alias("first_day"),
        F.max(F.when(predicate, _epoch_day("shift_end"))).alias("last_day"),
        F.min(F.when(predicate, F.col("cab_id"))).alias("first_cab"),
        F.max(F.when(predicate, F.col("cab_id"))).alias("last_cab"),
    )


def _is_within_bounds(bounds: Row) -> Column:
    within_day_range = F.col("day").between(bounds.first_day, bounds.last_day)
    return within_day_range & F.col("cab_id").between(bounds.first_cab, bounds.last_cab)
