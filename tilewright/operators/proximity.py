"""Fixed-radius operators: neighbour counts, connected components and density-based clustering.

None of them enumerates all neighbouring pairs, which is quadratic in dense areas. A dense group of points within the
radius is matched in aggregate. The connectivity graph has one node per *clique* rather than per point, where a clique
is the points of a grid cell small enough that they are all within the radius of each other. A clique has at most a few
dozen edges, regardless of its density.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.functions.geometry import (
    filter_valid_points,
    power_of_two_below,
    snap_to_grid,
)
from tilewright.operators.components import connected_components
from tilewright.operators.encounters import find_radius_matches
from tilewright.plans.joins import SizedFrame, skew_safe_join
from tilewright.plans.scratch import materialize

_CELL_COLUMNS = ["square_x", "square_y"]


def neighbor_counts(
    points: DataFrame, radius: float, key: str = "point_id"
) -> DataFrame:
    """Return each point's integer ``key`` and ``n_neighbors``, the number of other points within ``radius``."""
    counts = _with_neighbor_counts(_to_probes(points, key), radius)
    return counts.select(
        F.col("seeker").alias(key), (F.col("n_close") - 1).alias("n_neighbors")
    )


def radius_components(
    points: DataFrame, radius: float, by: Sequence[str] = (), key: str = "point_id"
) -> DataFrame:
    """Return each point's integer ``key`` and ``group_id``, the lowest key in its connected component.

    Two points are connected if they are within ``radius`` and match on the ``by`` columns, which must not be null.
    """
    members, _ = _assign_cliques(_to_probes(points, key, *by), radius, by)
    edges = _find_neighbor_nodes(
        members.select(F.col("node").alias("seeker"), "x", "y", *by),
        members,
        radius,
        by,
    )
    joined = skew_safe_join(members, connected_components(edges), ["node"], "left")
    return joined.select(
        F.col("seeker").alias(key), F.coalesce("component", "node").alias("group_id")
    )


def density_clusters(
    points: DataFrame, radius: float, min_points: int, key: str = "point_id"
) -> DataFrame:
    """Cluster with DBSCAN (Ester, Kriegel, Sander and Xu, 1996), returning ``key``, ``role`` and ``cluster_id``.

    A ``core`` point has at least ``min_points`` points within ``radius``, including itself. Each connected component
    of core points forms a cluster, identified by its lowest core key. A ``border`` point is within ``radius`` of a core
    point and joins the neighbouring cluster with the lowest ID. All other points are ``noise`` and have no cluster.
    """
    counts = materialize(_with_neighbor_counts(_to_probes(points, key), radius))
    counts = counts.withColumn("is_core", F.col("n_close") >= min_points)
    cores, cliques = _assign_cliques(counts.filter("is_core"), radius)

    # Core points are queried by their clique ID, and non-core points by their own key.
    non_cores = counts.filter("NOT is_core AND n_close > 1").select("seeker", "x", "y")
    edges = materialize(
        _find_neighbor_nodes(
            cores.selectExpr("node AS seeker", "x", "y").unionByName(non_cores),
            cores,
            radius,
        )
    )
    clique_ids = cliques.narrowed(cliques.rows.selectExpr("node AS seeker"))
    components = connected_components(
        skew_safe_join(edges, clique_ids, ["seeker"], "left_semi")
    )

    # A clique's edges stay within its cluster, so they do not affect the core point whose key is the clique ID.
    point_nodes = cores.select("seeker", "node").unionByName(
        edges.withColumnRenamed("found", "node")
    )
    role = (
        F.when(F.max("is_core"), "core")
        .when(F.count("node") > 0, "border")
        .otherwise("noise")
    )
    return (
        skew_safe_join(point_nodes, components, ["node"], "left")
        .unionByName(counts.select("seeker", "is_core"), allowMissingColumns=True)
        .groupBy(F.col("seeker").alias(key))
        .agg(
            role.alias("role"),
            F.min(F.coalesce("component", "node")).alias("cluster_id"),
        )
    )


def _to_probes(points: DataFrame, key: str, *extra_cols: str) -> DataFrame:
    return filter_valid_points(points).select(
        F.col(key).cast("bigint").alias("seeker"), "x", "y", *extra_cols
    )


def _with_neighbor_counts(probes: DataFrame, radius: float) -> DataFrame:
    matches = find_radius_matches(
        probes, probes.selectExpr("x", "y", "1L AS n"), radius
    ).findings("n", F.sum)
    return matches.groupBy("seeker").agg(
        F.sum("found").alias("n_close"), F.max("x").alias("x"), F.max("y").alias("y")
    )


def _assign_cliques(
    probes: DataFrame, radius: float, by: Sequence[str] = ()
) -> tuple[DataFrame, SizedFrame]:
    """Return the probes with their clique ID ``node`` (the lowest key in the clique), and the table of cliques."""
    cell_size = power_of_two_below(radius / math.sqrt(2))
    with_cells = probes.withColumns(
        {name: snap_to_grid(axis, cell_size) for name, axis in zip(_CELL_COLUMNS, "xy")}
    )
    cliques = SizedFrame.store(
        with_cells.groupBy(*by, *_CELL_COLUMNS).agg(F.min("seeker").alias("node"))
    )
    members = skew_safe_join(with_cells, cliques, [*by, *_CELL_COLUMNS]).select(
        "seeker", "node", "x", "y", *by
    )
    return materialize(members), cliques


def _find_neighbor_nodes(
    probes: DataFrame, members: DataFrame, radius: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return, per ``seeker``, at least one node ``found`` from each group of mutually close members in range."""
    matches = find_radius_matches(
        probes, members.select("node", "x", "y", *by), radius, by, close_knit=True
    )
    return matches.findings("node", F.min).select("seeker", "found").distinct()
