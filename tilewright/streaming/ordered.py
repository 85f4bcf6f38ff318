"""Shared helpers for jobs that use Spark's state store and therefore need a feed ordered by arrival time."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tilewright.functions.clock import to_event_time, to_micros
from tilewright.plans.scratch import materialize_with_metrics
from tilewright.sources.store import Transaction, TableStore
from tilewright.streaming.sink import LAST_BATCH_KEY, checkpoint_path, stream_to_store

MICROSECOND = timedelta(microseconds=1)

# Watermarks have millisecond precision and also drop rows exactly on the boundary, so pad the delay by this margin.
_WATERMARK_MARGIN = timedelta(seconds=1)
_MAX_ARRIVAL_KEY = "newest_arrival"


class FeedOutOfOrderError(RuntimeError):
    """A record arrived further out of order than allowed, so its state may already have been evicted."""


def with_arrival_watermark(feed: DataFrame, delay: timedelta) -> DataFrame:
    """Add the event-time column ``arrived`` from ``received_ts``, watermarked to accept records within ``delay``."""
    arrivals = feed.withColumn("arrived", to_event_time("received_ts"))
    return arrivals.withWatermark(
        "arrived", f"{(delay + _WATERMARK_MARGIN) // MICROSECOND} microseconds"
    )


def stream_results_to_store(
    results: DataFrame,
    feed: DataFrame,
    store_path: str,
    apply_batch: Callable[[DataFrame, DataFrame, Transaction], None],
    max_disorder: timedelta,
    interval: str | None,
) -> StreamingQuery:
    """Run ``stream_to_store`` on stateful ``results``, also passing each batch's ``feed`` rows to ``apply_batch``.

    Watermarks drop late records silently, so a batch whose ``received_ts`` is out of order by more than
    ``max_disorder`` commits nothing and raises ``FeedOutOfOrderError``.
    """
    combined = results.select(F.struct("*").alias("result")).unionByName(
        feed.select(
            F.struct("*").alias("record"), to_micros("received_ts").alias("arrival")
        ),
        allowMissingColumns=True,
    )

    def validate_and_apply(batch: DataFrame, txn: Transaction) -> None:
        materialized, metrics = materialize_with_metrics(
            batch, oldest=F.min("arrival"), newest=F.max("arrival")
        )
        if metrics["newest"] is not None:
            prev_max_arrival = txn.properties.get(_MAX_ARRIVAL_KEY, metrics["oldest"])
            if (
                lag := (prev_max_arrival - metrics["oldest"]) * MICROSECOND
            ) > max_disorder:
                raise FeedOutOfOrderError(
                    f"a record is {lag} behind the feed, and only {max_disorder} is allowed"
                )
            txn.properties[_MAX_ARRIVAL_KEY] = max(prev_max_arrival, metrics["newest"])
        apply_batch(
            *(
                materialized.filter(F.isnotnull(name)).select(f"{name}.*")
                for name in ("result", "record")
            ),
            txn,
        )

    return stream_to_store(combined, store_path, validate_and_apply, interval)


def read_state(
    spark: SparkSession, store_path: str, operator_name: str, **options: str
) -> DataFrame:
    """Read the named operator's state store values as of the last committed batch."""
    checkpoint_dir = checkpoint_path(store_path)
    last_batch_id = TableStore(spark, store_path).properties[LAST_BATCH_KEY]
    operators = spark.read.format("state-metadata").load(checkpoint_dir)
    operator_id = operators.filter(F.col("operatorName") == operator_name).first()[
        "operatorId"
    ]
    state = (
        spark.read.format("statestore")
        .options(operatorId=operator_id, batchId=last_batch_id, **options)
        .load(checkpoint_dir)
    )
    return state.select("value.*")
