"""Match streaming trip corrections to their originals with a stream-stream self-join.

The join bounds arrival time in both directions, since a correction may arrive before its original. Spark therefore
evicts a record from state once the watermark rules out any further match, and emits unmatched corrections at that time.
Records are deduplicated before the join, so each trip has at most one original in the state store.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilewright.functions.clock import to_micros
from tilewright.functions.geometry import is_finite
from tilewright.sources.store import Transaction, TableStore
from tilewright.streaming.ordered import (
    MICROSECOND,
    read_state,
    stream_results_to_store,
    with_arrival_watermark,
)

CORRECTION_AUDIT = "correction_audit"

_COMPARED_COLUMNS = ("received_ts", "pickup_ts", "fare", "pickup_lat", "pickup_lon")
# Spark adds whole days in the session time zone, so the state retention bound needs a margin for DST changes.
_DST_MARGIN = timedelta(hours=3)


def audit_corrections(
    trips: DataFrame,
    store_path: str,
    max_lag: timedelta = timedelta(hours=24),
    max_disorder: timedelta = timedelta(0),
    interval: str | None = None,
) -> StreamingQuery:
    """Append one row per revision above 1 to ``correction_audit``, once it is matched or its join window expires.

    A correction is ``matched`` if its trip's revision 1 was received at most ``max_lag`` before or after it. Matched
    rows include the deltas ``lag_seconds``, ``pickup_shift_seconds``, ``fare_change`` and ``moved_dist``, each null if
    any of its inputs is null, NaN or infinite. Batches must arrive in ``received_ts`` order, within a tolerance of
    ``max_disorder``.
    """
    if min(max_lag, max_disorder) < timedelta(0):
        raise ValueError("neither lag nor disorder may be negative")

    def filter_and_deduplicate(predicate: str) -> DataFrame:
        watermarked = with_arrival_watermark(
            trips.select("trip_id", "revision", *_COMPARED_COLUMNS), max_disorder
        )
        # Referencing event time prevents filter pushdown below the watermark, so it advances even without corrections.
        filtered = watermarked.filter(f"IF({predicate}, arrived, NULL) IS NOT NULL")
        return filtered.dropDuplicates(["trip_id", "revision", "arrived"])

    originals = filter_and_deduplicate("revision = 1")
    originals = originals.toDF(*(f"original_{name}" for name in originals.columns))
    bound = f"INTERVAL '{(max_lag + _DST_MARGIN).total_seconds():.0f}' SECOND"
    within_lag = F.expr(
        f"original_arrived >= arrived - {bound} AND original_arrived <= arrived + {bound}"
    )
    within_lag &= (
        F.abs(to_micros("received_ts") - to_micros("original_received_ts"))
        <= max_lag // MICROSECOND
    )
    pairs = filter_and_deduplicate("revision > 1").join(
        originals, F.expr("trip_id = original_trip_id") & within_lag, "left"
    )

    def process_batch(audit_rows: DataFrame, _: DataFrame, txn: Transaction) -> None:
        txn.append(CORRECTION_AUDIT, audit_rows)

    arrivals = trips.select("received_ts")
    return stream_results_to_store(
        _compute_correction_deltas(pairs),
        arrivals,
        store_path,
        process_batch,
        max_disorder,
        interval,
    )


def read_all_corrections(spark: SparkSession, store_path: str) -> DataFrame:
    """Return the audit rows plus pending corrections, marked as unmatched.

    The stream must be stopped first, and can be resumed afterwards.
    """
    audit_rows = TableStore(spark, store_path).read(CORRECTION_AUDIT)
    pending = read_join_state(spark, store_path, "left").filter("NOT matched")
    null_original_columns = {
        f"original_{name}": F.lit(None).cast(pending.schema[name].dataType)
        for name in _COMPARED_COLUMNS
    }
    return audit_rows.unionByName(
        _compute_correction_deltas(pending.withColumns(null_original_columns))
    )


def read_join_state(spark: SparkSession, store_path: str, side: str) -> DataFrame:
    """Read the corrections (``left``) or originals (``right``) in the join state, with their ``matched`` flag."""
    return read_state(
        spark, store_path, "symmetricHashJoin", storeName=f"{side}-keyWithIndexToValue"
    )


def _compute_correction_deltas(pairs: DataFrame) -> DataFrame:
    def diff_seconds(name: str) -> Column:
        return (to_micros(name) - to_micros(f"original_{name}")) / 1e6

    def diff_if_finite(name: str) -> Column:
        return F.when(
            is_finite(name, f"original_{name}"), F.col(name) - F.col(f"original_{name}")
        )

    return pairs.select(
        "trip_id",
        "revision",
        F.isnotnull("original_received_ts").alias("matched"),
        diff_seconds("received_ts").alias("lag_seconds"),
        diff_seconds("pickup_ts").alias("pickup_shift_seconds"),
        diff_if_finite("fare").alias("fare_change"),
        F.hypot(diff_if_finite("pickup_lat"), diff_if_finite("pickup_lon")).alias(
            "moved_dist"
        ),
    )
