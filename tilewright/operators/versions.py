"""Resolve the latest version of each record in feeds with duplicate, corrected and out-of-order records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.functions.geometry import is_finite
from tilewright.plans.windows import first_rows

CHANGE_ORDER = ("changed_ts", "change_id")


def current_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate trips by ``trip_id``, keeping the highest revision."""
    return first_rows(trips, [F.desc("revision")], by=["trip_id"])


def latest_states(states: DataFrame) -> DataFrame:
    """Return the latest row for each point. Never-updated rows have a null change timestamp and rank as oldest."""
    return first_rows(
        states, [F.desc_nulls_last(name) for name in CHANGE_ORDER], by=["point_id"]
    )


def states_after(changes: DataFrame) -> DataFrame:
    """Convert change events to point states. ``x`` and ``y`` are null for deletes and invalid coordinates."""
    has_location = ~F.col("is_delete") & is_finite("x", "y")
    return changes.withColumns(
        {axis: F.when(has_location, F.col(axis)) for axis in "xy"}
    ).drop("is_delete")
