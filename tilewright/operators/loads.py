"""Count concurrent intervals per group over time, without a self-join.

Start and end events are counted per timestamp, and a running total across all groups gives the *load*, the number of
active intervals. Each group ends at a load of 0, so the total needs no reset between groups, and a large group can
span any number of tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.functions.clock import to_micros
from tilewright.plans.windows import with_ordered_running_totals


def load_steps(
    intervals: DataFrame, by: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return ``n_started``, ``n_ended`` and the resulting ``load`` per group and start or end timestamp ``ts``.

    Intervals are half-open, ``[start, end)``, and are dropped unless ``start < end``. A null key forms its own group.
    """
    endpoints = F.stack(
        F.lit(2), F.col(start), F.lit(True), F.col(end), F.lit(False)
    ).alias("ts", "_is_start")
    events = intervals.filter(F.col(start) < F.col(end)).select(*by, endpoints)
    counts = [
        F.count_if("_is_start").alias("n_started"),
        F.count_if(~F.col("_is_start")).alias("n_ended"),
    ]
    changes = events.groupBy(*by, "ts").agg(*counts)
    return with_ordered_running_totals(
        changes, [*by, "ts"], load=F.expr("n_started - n_ended")
    )


def peak_loads(
    intervals: DataFrame, by: Sequence[str], start: str, end: str
) -> DataFrame:
    """Aggregate ``load_steps`` per group into ``n_intervals``, the ``peak`` load and its first timestamp ``peak_ts``.

    ``n_spells`` is the number of contiguous busy periods, and ``busy_seconds`` is their total duration.
    """
    is_start = F.expr("load = n_started - n_ended")
    is_end = F.expr("load = 0")
    # Use a decimal: a task may see only the ends of its busy periods, and their partial sum would overflow 64 bits.
    micros = to_micros("ts").cast("decimal(20)")
    return (
        load_steps(intervals, by, start, end)
        .groupBy(*by)
        .agg(
            F.sum("n_started").alias("n_intervals"),
            F.max("load").alias("peak"),
            F.min_by("ts", F.struct(-F.col("load"), "ts")).alias("peak_ts"),
            F.count_if(is_start).alias("n_spells"),
            (F.sum(F.when(is_end, micros).when(is_start, -micros)) / 1e6).alias(
                "busy_seconds"
            ),
        )
    )
