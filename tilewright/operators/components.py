"""Connected components of a graph, in a number of iterations that is independent of its diameter.

Each iteration splits the edges into partitions of bounded size. Each task proposes a leader for every local component,
nodes are contracted into their leaders, and the edges between leaders feed the next iteration. Leaders are chosen by a
hash that is reseeded in each iteration, so the graph shrinks by a constant factor regardless of how its nodes are
numbered (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewright.kernels.leaders import propose_leaders
from tilewright.plans.joins import SizedFrame, skew_safe_join
from tilewright.plans.scratch import materialize_as_parquet

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> SizedFrame:
    """Return each ``node`` with its ``component``, the minimum node ID in its connected component.

    ``edges`` must have two integer columns. Nodes without an edge to another node are excluded.
    """
    remaining = SizedFrame.store(_deduplicate_edges(edges))
    leader_maps = []
    for seed in itertools.count():
        n_tasks = max(math.ceil(remaining.n_rows / links_per_task), 1)
        if n_tasks == 1:
            leader_maps.append(
                SizedFrame.store(
                    _propose_leaders(remaining.rows.coalesce(1), F.col("a"), F.col("b"))
                )
            )
            break
        leader_maps.append(
            _contract_to_leaders(
                remaining.rows.repartitionByRange(n_tasks, "a", "b"), seed
            )
        )
        remaining = SizedFrame.store(
            _deduplicate_edges(
                _renamed(
                    _renamed(remaining.rows, "a", leader_maps[-1]), "b", leader_maps[-1]
                )
            )
        )

    components = leader_maps.pop()
    while leader_maps:
        components = SizedFrame.store(
            _renamed(leader_maps.pop().rows, "leader", components)
        )
    return components.narrowed(components.rows.withColumnRenamed("leader", "component"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    normalized = edges.select(
        F.least(*endpoints).cast("bigint").alias("a"),
        F.greatest(*endpoints).cast("bigint").alias("b"),
    )
    return normalized.filter("a < b").distinct()


def _contract_to_leaders(edges: DataFrame, seed: int) -> SizedFrame:
    """Group nodes by their proposed leader with the lowest hash, and map each to its group's minimum node ID."""

    def hash_priority(name: str) -> Column:
        return F.xxhash64(F.lit(seed), name)

    proposals = _propose_leaders(edges, hash_priority("a"), hash_priority("b"))
    groups = SizedFrame.store(
        proposals.groupBy("node").agg(
            F.min_by("leader", hash_priority("leader")).alias("group")
        )
    )
    leaders = groups.narrowed(
        groups.rows.groupBy("group").agg(F.min("node").alias("leader"))
    )
    return groups.narrowed(
        materialize_as_parquet(
            skew_safe_join(groups.rows, leaders, ["group"]).select("node", "leader")
        )
    )


def _renamed(df: DataFrame, column: str, leader_map: SizedFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their leaders, leaving unmapped nodes unchanged."""
    leaders = leader_map.narrowed(
        leader_map.rows.select(
            F.col("node").alias(column), F.col("leader").alias("_leader")
        )
    )
    joined = skew_safe_join(df, leaders, [column], "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).select(*df.columns)


def _propose_leaders(
    edges: DataFrame, priority_a: Column, priority_b: Column
) -> DataFrame:
    """Within each partition, map each ``node`` to a ``leader``: the connected node with the lowest priority value."""
    ranked = edges.select(
        "a", "b", priority_a.alias("priority_a"), priority_b.alias("priority_b")
    )
    return ranked.mapInArrow(propose_leaders, "node bigint, leader bigint")
