"""List ranking for cycles of any length, using pointer doubling (Wyllie, 1979).

Each node tracks the minimum node in the cycle segment that ends at it, and a pointer to that segment's predecessor.
Each iteration merges in the predecessor's segment, doubling the length. No two nodes point to the same node, so there
is no hot key, even if one cycle contains most of the nodes. A cycle of n nodes converges in about log2(n) iterations.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilewright.plans.scratch import materialize, materialize_with_metrics


def with_cycle_positions(
    df: DataFrame, node_col: str, previous_col: str, *first_node_cols: str
) -> DataFrame:
    """Add ``first``, the minimum node in each row's cycle, and ``position``, the row's offset from that node.

    ``node_col`` must be unique, and ``previous_col`` must reference each node exactly once. ``first`` is a struct of
    the minimum node's ``node_col`` and ``first_node_cols``.
    """
    initial_state = {
        "_before": F.col(previous_col),
        "first": F.struct(node_col, *first_node_cols),
        "position": F.lit(0).cast("bigint"),
    }
    pending = materialize(df.withColumns(initial_state))
    segment_length = 1
    completed = []
    current_min = F.col("first")[node_col]
    previous_min = F.col("_earlier.first")[node_col]
    # A self-join would square Spark's size estimate in every iteration, until planning took longer than execution.
    predecessor_state = F.first("_earlier", ignorenulls=True).over(
        Window.partitionBy("_before")
    )
    while True:
        segments = pending.select(
            F.col(node_col).alias("_before"), F.struct(*initial_state).alias("_earlier")
        )
        next_state = {
            "_before": F.col("_earlier._before"),
            "first": F.when(
                previous_min < current_min, F.col("_earlier.first")
            ).otherwise(F.col("first")),
            "position": F.when(
                previous_min < current_min, F.col("_earlier.position") + segment_length
            ).otherwise(F.col("position")),
            # If both segments have the same minimum, together they span the cycle. That holds for all of its nodes,
            # so any that cannot detect it yet finish in the next iteration, if only by finding no predecessor row.
            "_is_open": F.coalesce(previous_min != current_min, F.lit(False)),
        }
        combined = pending.unionByName(segments, allowMissingColumns=True).withColumn(
            "_earlier", predecessor_state
        )
        updated = (
            combined.filter(F.isnotnull(node_col))
            .withColumns(next_state)
            .drop("_earlier")
        )
        materialized, metrics = materialize_with_metrics(
            updated, n_open=F.count_if("_is_open")
        )
        completed.append(
            materialized.filter("NOT _is_open").drop("_before", "_is_open")
        )
        if not metrics["n_open"]:
            return functools.reduce(DataFrame.unionByName, completed)
        pending = materialized.filter("_is_open")
        segment_length = 2 * segment_length
