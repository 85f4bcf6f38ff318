"""Streaming jobs over the trip feed.

The feed may redeliver a record or deliver it weeks late. These jobs must still process it, but a watermark would drop
it. They therefore keep their state in the stored tables, and each batch reads and rewrites only the periods it affects.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilewright.functions.clock import floor_to_minutes, month_start
from tilewright.functions.geometry import BOUNDS_COLUMNS, is_finite
from tilewright.operators.containment import RectLookup
from tilewright.operators.grid import CITY_GRID, Grid, day_of_month_cube, trip_events
from tilewright.operators.hotspots import TOP_CELLS, hottest_cells
from tilewright.plans.joins import SizedFrame
from tilewright.plans.scratch import materialize_with_metrics
from tilewright.plans.windows import first_rows
from tilewright.sources.store import Transaction, TableLayout
from tilewright.streaming.sink import stream_to_store

CUBE = "cube"
HOTSPOTS = "hotspots"
CELL_COUNTS = "cell_counts"
LATE_TRIPS = "late_trips"
ZONE_COUNTS = "zone_counts"
ACCEPTED_TRIPS = "accepted_trips"
QUARANTINED_TRIPS = "quarantined_trips"

_RECORD_KEY = ["trip_id", "revision"]


def publish_hotspots(
    trips: DataFrame,
    store_path: str,
    grid: Grid = CITY_GRID,
    k: int = TOP_CELLS,
    interval: str | None = None,
) -> StreamingQuery:
    """Add each batch's counts to the ``cube`` table and overwrite ``hotspots`` with the cube's top ``k`` cells."""

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        batch_cube = day_of_month_cube(trip_events(batch), grid)
        txn.add_counts(CUBE, batch_cube.counts, "n")
        cube = replace(batch_cube, counts=txn.read(CUBE))
        txn.replace(HOTSPOTS, hottest_cells(cube, k).select("rank", *cube.index, "z"))

    return stream_to_store(trips, store_path, process_batch, interval)


def count_cells_by_hour(
    trips: DataFrame,
    store_path: str,
    grid: Grid = CITY_GRID,
    max_delay: timedelta = timedelta(hours=24),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain pickup counts per cell and hour in ``cell_counts``, routing late records to ``late_trips``.

    Lateness is computed from each record's pickup and received timestamps, so it does not depend on batch boundaries.
    """

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        pickups = grid.bin_events(trip_events(batch))
        is_late = F.col("received_ts") > F.col("ts") + max_delay
        hour = floor_to_minutes("ts", 60).alias("hour_start")
        counts = (
            pickups.filter(~is_late)
            .groupBy(hour, *grid.names)
            .agg(F.count("*").alias("n"))
        )
        txn.add_counts(CELL_COUNTS, counts, "n", TableLayout(month_start("hour_start")))
        txn.append(LATE_TRIPS, pickups.filter(is_late).select(*batch.columns))

    return stream_to_store(trips, store_path, process_batch, interval)


def count_zones_by_window(
    trips: DataFrame,
    zones: DataFrame,
    store_path: str,
    window_minutes: int = 60,
    slide_minutes: int = 15,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``n_pickups`` per ``zone_id`` and sliding window in the ``zone_counts`` table."""
    if window_minutes % slide_minutes or 24 * 60 % slide_minutes:
        raise ValueError("the slide must divide both the window and the day")
    lookup = RectLookup(SizedFrame.store(zones.select("zone_id", *BOUNDS_COLUMNS)))

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        pickups = lookup.match(
            trip_events(batch).select("x", "y", "ts").filter("ts IS NOT NULL")
        )
        # Pre-aggregate pickups per slide interval so that only the counts are exploded into overlapping windows.
        slide_counts = pickups.groupBy(
            "zone_id", floor_to_minutes("ts", slide_minutes).alias("slide")
        ).count()
        window_offsets = F.expr(
            f"explode(sequence(0, {window_minutes - slide_minutes}, {slide_minutes}))"
        )
        window_counts = slide_counts.withColumn("age", window_offsets).selectExpr(
            "zone_id",
            "slide - age * INTERVAL 1 MINUTE AS window_start",
            "count AS n_pickups",
        )
        txn.add_counts(
            ZONE_COUNTS,
            window_counts,
            "n_pickups",
            TableLayout(month_start("window_start")),
        )

    return stream_to_store(trips, store_path, process_batch, interval)


def ingest_trips(
    trips: DataFrame,
    store_path: str,
    grid: Grid = CITY_GRID,
    interval: str | None = None,
) -> StreamingQuery:
    """Append deduplicated valid records with their cell to ``accepted_trips``, invalid ones to ``quarantined_trips``.

    Duplicates share a pickup time, so a batch is deduplicated only against the weekly partitions it has records for.
    Existing keys are scanned without a shuffle, unless the batch itself is too large to broadcast.
    """
    weekly_layout = TableLayout(
        F.trunc(F.col("pickup_ts").cast("date"), "week"), sort_by=["trip_id"]
    )
    quarantine_reason = (
        F.when(F.col("ts").isNull(), "no_time")
        .when(~is_finite("x", "y"), "no_position")
        .when(~grid.area.holds_point(), "outside")
    )

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        events = trip_events(batch)
        valid_records = grid.bin_events(events).drop("x", "y", "ts")
        new_records, metrics = materialize_with_metrics(
            first_rows(valid_records, ["received_ts"], by=_RECORD_KEY),
            n_records=F.count("*"),
            weeks=F.collect_set(weekly_layout.part),
            lowest=F.min("trip_id"),
            highest=F.max("trip_id"),
        )
        if txn.has(ACCEPTED_TRIPS):
            within_id_range = F.col("trip_id").between(
                metrics["lowest"], metrics["highest"]
            )
            existing_keys = (
                txn.read(ACCEPTED_TRIPS, metrics["weeks"])
                .filter(within_id_range)
                .select(*_RECORD_KEY)
            )
            batch_keys = SizedFrame.at_most(
                new_records.select(*_RECORD_KEY), metrics["n_records"]
            )
            duplicate_keys = batch_keys.narrowed(
                existing_keys.join(batch_keys.hinted(), _RECORD_KEY, "left_semi")
            )
            new_records = new_records.join(
                duplicate_keys.hinted(), _RECORD_KEY, "left_anti"
            )
        txn.append(ACCEPTED_TRIPS, new_records, weekly_layout)
        invalid_records = events.select(
            *batch.columns, quarantine_reason.alias("reason")
        ).filter("reason IS NOT NULL")
        txn.append(QUARANTINED_TRIPS, invalid_records)

    return stream_to_store(trips, store_path, process_batch, interval)
