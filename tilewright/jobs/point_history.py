"""Point position history, partitioned by id so that a change batch reads only the records of the affected points.

The table is append-only. A point's initial state has a null ``changed_ts`` and ``change_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.operators.versions import CHANGE_ORDER, latest_states, states_after
from tilewright.plans.joins import SizedFrame, skew_safe_join
from tilewright.plans.scratch import materialize, materialize_with_metrics
from tilewright.sources.store import Transaction, Snapshot, layout_by_id

HISTORY_TABLE = "history"
POSITION_COLUMNS = ("point_id", "x", "y")
STATE_COLUMNS = (*POSITION_COLUMNS, *CHANGE_ORDER)

# Up to this many ids are pushed down as an IN filter, which lets Parquet skip the pages between them.
_MAX_IN_LIST_IDS = 1000


def initialise_history(txn: Transaction, points: DataFrame) -> None:
    """Write the initial state of each point, unless the history table already exists."""
    if not txn.has(HISTORY_TABLE):
        null_change_exprs = [
            "CAST(NULL AS timestamp_ntz) AS changed_ts",
            "CAST(NULL AS bigint) AS change_id",
        ]
        txn.replace(
            HISTORY_TABLE,
            points.selectExpr(*POSITION_COLUMNS, *null_change_exprs),
            layout_by_id("point_id"),
        )


def append_states(txn: Transaction, states: DataFrame) -> None:
    txn.append(HISTORY_TABLE, states.select(*STATE_COLUMNS), layout_by_id("point_id"))


def read_point_states(snapshot: Snapshot, points: DataFrame) -> DataFrame:
    """Return all recorded states for the given ``point_id`` values."""
    ids, metrics = materialize_with_metrics(
        points.select("point_id").distinct(),
        n_ids=F.count("*"),
        parts=F.collect_set(layout_by_id("point_id").part),
        lowest=F.min("point_id"),
        highest=F.max("point_id"),
    )
    history = snapshot.read(HISTORY_TABLE, metrics["parts"])
    if metrics["n_ids"] <= _MAX_IN_LIST_IDS:
        return history.filter(
            f"point_id IN ({', '.join(f'{point_id}L' for (point_id,) in ids.collect()) or 'NULL'})"
        )
    in_range = history.filter(
        F.col("point_id").between(metrics["lowest"], metrics["highest"])
    )
    return skew_safe_join(
        in_range, SizedFrame.at_most(ids, metrics["n_ids"]), ["point_id"], "left_semi"
    )


def apply_changes(txn: Transaction, changes: DataFrame) -> SizedFrame:
    """Append and return each point's latest state in the batch, if it is newer than every recorded state.

    The ``old`` struct contains the previous state, or null. Replaying an already applied batch returns no rows.
    """
    incoming = materialize(latest_states(states_after(changes)))
    existing = latest_states(read_point_states(txn, incoming)).select(
        "point_id", F.struct(*STATE_COLUMNS).alias("old")
    )
    is_newer = "old.change_id IS NULL OR (changed_ts, change_id) > (old.changed_ts, old.change_id)"
    updates = SizedFrame.store(
        incoming.join(existing, "point_id", "left").filter(is_newer)
    )
    if updates.n_rows:
        append_states(txn, updates.rows)
    return updates
