"""Cab idle time between consecutive trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.operators.areas import with_zones
from tilewright.plans.joins import SizedFrame
from tilewright.plans.scratch import materialize
from tilewright.plans.windows import exact_medians, with_previous_row

MAX_WAIT_SECONDS = 4 * 60 * 60
_MICROS_PER_SECOND = 1_000_000
_DROPOFF_COORDINATES = ("dropoff_lat", "dropoff_lon")


def waits_by_zone(
    trips: DataFrame, zones: DataFrame, max_wait_seconds: int = MAX_WAIT_SECONDS
) -> DataFrame:
    """Aggregate the gaps from each drop-off to the cab's next pickup, by the smallest zone containing the drop-off.

    Negative gaps count as ``n_overlaps``, gaps above ``max_wait_seconds`` as ``n_breaks``, and the rest as ``n_waits``,
    with their ``mean_wait`` and exact ``median_wait``. ``trips`` must have one row per trip. Trips with no cab ID or
    invalid timestamps are excluded. Skewed cabs and zones are never collected into a single task.
    """
    zoned_gaps = with_zones(
        _trip_gaps(trips), zones, "zone_id", {"zone_id": _DROPOFF_COORDINATES}
    )
    # Wrap the zone ID in a struct to make the join key null-safe.
    gaps = materialize(zoned_gaps.select(F.struct("zone_id").alias("zone"), "gap"))

    is_wait = F.col("gap").between(0, max_wait_seconds * _MICROS_PER_SECOND)
    totals = gaps.groupBy("zone").agg(
        F.count_if(F.col("gap") < 0).alias("n_overlaps"),
        F.count_if(F.col("gap") > max_wait_seconds * _MICROS_PER_SECOND).alias(
            "n_breaks"
        ),
        F.count_if(is_wait).alias("n_waits"),
        (F.avg(F.when(is_wait, F.col("gap"))) / _MICROS_PER_SECOND).alias("mean_wait"),
    )
    medians = exact_medians(gaps.filter(is_wait), "zone", "gap", step=1 << 17)
    median_wait = (F.col("median") / _MICROS_PER_SECOND).alias("median_wait")
    return totals.join(medians, "zone", "left").select(
        "zone.zone_id", *totals.columns[1:], median_wait
    )


def idle_intervals(
    trips: DataFrame, max_wait_seconds: int = MAX_WAIT_SECONDS
) -> DataFrame:
    """Return each wait (see ``waits_by_zone``) as ``cab_id``, ``idle_from``, ``idle_until`` and drop-off location."""
    waits = _trip_gaps(trips).filter(
        F.col("gap").between(0, max_wait_seconds * _MICROS_PER_SECOND)
    )
    return waits.select(
        "cab_id", "dropoff_ts", "pickup_ts", *_DROPOFF_COORDINATES
    ).toDF("cab_id", "idle_from", "idle_until", "x", "y")


def _trip_gaps(trips: DataFrame) -> DataFrame:
    """Pair each drop-off with the cab's next ``pickup_ts`` and compute the ``gap`` in microseconds."""
    dropoff_cols = ["dropoff_ts", *_DROPOFF_COORDINATES]
    valid_trips = trips.filter("cab_id IS NOT NULL AND dropoff_ts >= pickup_ts")
    projected = valid_trips.select("cab_id", "pickup_ts", "trip_id", *dropoff_cols)
    trip_pairs = with_previous_row(
        SizedFrame.store(projected), "cab_id", ["pickup_ts", "trip_id"], dropoff_cols
    ).filter("previous IS NOT NULL")
    gap = (
        (F.col("pickup_ts") - F.col("previous.dropoff_ts")).cast("decimal(19, 6)")
        * _MICROS_PER_SECOND
    ).cast("bigint")
    return trip_pairs.select("cab_id", "previous.*", "pickup_ts", gap.alias("gap"))
