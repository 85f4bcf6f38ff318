"""Proximity queries: k-nearest neighbors (kNN), radius searches and analyses built on them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewright.jobs.conflation import conflate_register, read_point_places
from tilewright.jobs.point_index import PointIndex
from tilewright.operators import nearest, proximity
from tilewright.operators.colocation import colocation_participation
from tilewright.operators.containment import join_within_radius
from tilewright.operators.search import nearest_points
from tilewright.operators.skyline import skyline
from tilewright.plans.scratch import create_scratch_folder
from tilewright.queries import inputs, sql
from tilewright.sources.tables import read_table

CLOSE_DEGREES = 0.003
MIN_CLUSTER_POINTS = 5
SKYLINE_POSITIONS = {
    "a": (35.08, -113.79),
    "b": (32.99, -109.73),
    "c": (35.08, -109.73),
}


def knn_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five points in the CSV files that are nearest to the search point."""
    neighbors = nearest_points(
        inputs.load_csv_points(spark, data_dir),
        *inputs.SEARCH_POINT,
        inputs.N_NEIGHBORS,
    )
    return neighbors.select("rank", "x", "y", "dist")


def knn_search_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``knn_search`` against a point index, pruning tiles too distant to contain a nearest neighbor."""
    index = PointIndex.build(
        inputs.load_materialized_csv_points(spark, data_dir),
        create_scratch_folder(spark, "index"),
    )
    return index.nearest_points(*inputs.SEARCH_POINT, inputs.N_NEIGHBORS).select(
        "rank", "x", "y", "dist"
    )


KNN_SEARCH_SQL = f"""
WITH {sql.FILE_POINTS}
SELECT row_number() OVER (ORDER BY {sql.SEARCH_POINT_SQUARED_DISTANCE}, x, y)::INT AS rank, x, y,
       sqrt({sql.SEARCH_POINT_SQUARED_DISTANCE}) AS dist
FROM points QUALIFY rank <= 5
"""
KNN_SEARCH_INDEXED_SQL = KNN_SEARCH_SQL


def knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each probe's ``k`` nearest landmarks, defaulting to five when its ``k`` is null."""
    probes = read_table(spark, data_dir, "query_points").drop("radius")
    k = F.coalesce("k", F.lit(inputs.N_NEIGHBORS))
    neighbors = nearest.nearest_join(probes, inputs.load_landmarks(spark, data_dir), k)
    return neighbors.select("probe_id", "rank", "point_id", "dist")


KNN_JOIN_SQL = f"""
WITH {sql.POINTS}
SELECT probe_id, row_number() OVER (PARTITION BY probe_id ORDER BY {sql.squared_distance('q', 'p')}, point_id)::INT AS rank,
       point_id, sqrt({sql.squared_distance('q', 'p')}) AS dist
FROM query_points q, points p WHERE {sql.all_finite('q.x', 'q.y')} QUALIFY rank <= coalesce(k, 5)
"""


def knn_join_great_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each probe's five nearest landmarks by great-circle distance in kilometers."""
    probes = read_table(spark, data_dir, "query_points").select("probe_id", "x", "y")
    neighbors = nearest.nearest_join_on_globe(
        probes, inputs.load_landmarks(spark, data_dir), inputs.N_NEIGHBORS
    )
    return neighbors.select("probe_id", "rank", "point_id", "dist_km")


KNN_JOIN_GREAT_CIRCLE_SQL = f"""
SELECT probe_id, row_number() OVER (PARTITION BY probe_id ORDER BY dist_km, point_id)::INT AS rank, point_id, dist_km
FROM (SELECT probe_id, point_id,
             2 * 6371 * asin(least(1, sqrt(
                 sin(radians(p.x - q.x) / 2) ** 2
                 + cos(radians(p.x)) * cos(radians(q.x)) * sin(radians(p.y - q.y) / 2) ** 2))) AS dist_km
      FROM query_points q, landmarks p
      WHERE {sql.all_finite('q.x', 'q.y', 'p.x', 'p.y')}
        AND abs(q.x) <= 90 AND abs(q.y) <= 180 AND abs(p.x) <= 90 AND abs(p.y) <= 180)
QUALIFY rank <= 5
"""


def distance_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each probe to all landmarks within its radius."""
    probes = read_table(spark, data_dir, "query_points").drop("k")
    return join_within_radius(probes, inputs.load_landmarks(spark, data_dir)).select(
        "probe_id", "point_id", "dist"
    )


DISTANCE_JOIN_SQL = f"""
WITH {sql.POINTS}
SELECT probe_id, point_id, sqrt({sql.squared_distance('q', 'p')}) AS dist
FROM query_points q, points p
WHERE {sql.all_finite('q.x', 'q.y', 'radius')} AND radius >= 0 AND {sql.squared_distance('q', 'p')} <= radius * radius
"""


def nearest_other_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landmark's nearest neighbor, excluding itself, to identify duplicates and isolated points."""
    neighbors = nearest.nearest_other_points(
        inputs.load_landmarks(spark, data_dir), 1, keep_unmatched=True
    )
    return neighbors.selectExpr("point_id", "neighbor_id AS nearest_id", "dist")


NEAREST_OTHER_POINT_SQL = f"""
WITH {sql.POINTS},
best AS (
    SELECT a.point_id, min({{'d2': {sql.squared_distance('a', 'b')}, 'id': b.point_id}}) AS other
    FROM points a, points b WHERE a.point_id <> b.point_id GROUP BY a.point_id)
SELECT point_id, other.id AS nearest_id, sqrt(other.d2) AS dist FROM points LEFT JOIN best USING (point_id)
"""


def knn_graph_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the landmark kNN graph (k=5). Approximate results would suffice, but exact search is deterministic."""
    neighbors = nearest.nearest_other_points(
        inputs.load_landmarks(spark, data_dir), inputs.N_NEIGHBORS
    )
    return neighbors.select("point_id", "rank", "neighbor_id", "dist")


def point_neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure local density by counting the other landmarks within 0.003 degrees of each landmark."""
    return proximity.neighbor_counts(
        inputs.load_landmarks(spark, data_dir), CLOSE_DEGREES
    )


_CLOSE_PAIRS = f"""close_pairs AS (
    SELECT p.point_id AS a, q.point_id AS b FROM points p JOIN points q
    ON q.x BETWEEN p.x - 0.004 AND p.x + 0.004 AND {sql.squared_distance('p', 'q')} <= 0.003e0 * 0.003e0)"""

POINT_NEIGHBOR_COUNTS_SQL = f"""
WITH {sql.POINTS}, {_CLOSE_PAIRS}
SELECT a AS point_id, count(*) - 1 AS n_neighbors FROM close_pairs GROUP BY a
"""


def point_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find arbitrarily shaped landmark clusters with DBSCAN, labeling unclustered points as noise."""
    return proximity.density_clusters(
        inputs.load_landmarks(spark, data_dir), CLOSE_DEGREES, MIN_CLUSTER_POINTS
    )


POINT_DENSITY_CLUSTERS_SQL = f"""
WITH RECURSIVE {sql.POINTS}, {_CLOSE_PAIRS},
cores AS (SELECT a AS core FROM close_pairs GROUP BY a HAVING count(*) >= 5),
links AS (SELECT * FROM close_pairs WHERE a IN (FROM cores) AND b IN (FROM cores)),
{sql.connected_components_cte('FROM cores', 'links')}
SELECT a AS point_id, CASE WHEN count(*) >= 5 THEN 'core' WHEN count(label) > 0 THEN 'border' ELSE 'noise' END AS role,
       min(label) AS cluster_id
FROM close_pairs LEFT JOIN labels ON node = b GROUP BY a
"""


def point_category_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each missing landmark category by plurality vote of the five nearest labeled landmarks."""
    return nearest.predict_knn_labels(
        inputs.load_landmarks(spark, data_dir, "category"), _label(), inputs.N_NEIGHBORS
    )


POINT_CATEGORY_VOTE_SQL = f"""
WITH {sql.POINTS},
labelled AS (SELECT point_id, x, y, nullif(lower(trim(category, ' ')), '') AS label FROM points),
voters AS (
    SELECT a.point_id, b.label,
           row_number() OVER (PARTITION BY a.point_id ORDER BY {sql.squared_distance('a', 'b')}, b.point_id) AS rank
    FROM labelled a, labelled b WHERE a.label IS NULL AND b.label IS NOT NULL QUALIFY rank <= 5),
winners AS (
    SELECT point_id, label AS predicted, count(*) AS votes FROM voters GROUP BY point_id, label
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY count(*) DESC, min(rank)) = 1)
SELECT point_id, predicted, coalesce(votes, 0)::INT AS votes
FROM labelled LEFT JOIN winners USING (point_id) WHERE label IS NULL
"""


def category_colocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure colocation for category pairs as the fraction of each category's landmarks near the other's."""
    return colocation_participation(
        inputs.load_landmarks(spark, data_dir, "category").withColumn(
            "label", _label()
        ),
        CLOSE_DEGREES,
    )


CATEGORY_COLOCATION_SQL = f"""
WITH {sql.POINTS}, {_CLOSE_PAIRS},
labels AS (
    SELECT point_id, label, count(*) OVER (PARTITION BY label) AS n
    FROM (SELECT point_id, lower(trim(category, ' ')) AS label FROM points) WHERE label <> ''),
sides AS (
    SELECT p.label, q.label AS other, p.n, count(DISTINCT a) AS near
    FROM close_pairs JOIN labels p ON a = p.point_id JOIN labels q ON b = q.point_id GROUP BY ALL)
SELECT a.label AS label_a, b.label AS label_b, a.n AS n_a, a.near AS near_a, b.n AS n_b, b.near AS near_b,
       least(a.near / a.n, b.near / b.n) AS participation
FROM sides a JOIN sides b ON a.label = b.other AND a.other = b.label WHERE a.label < b.label
"""


def spatial_skyline(
    spark: SparkSession,
    data_dir: str,
    positions: Mapping[str, tuple[float, float]] = SKYLINE_POSITIONS,
) -> DataFrame:
    """Return the landmarks that are Pareto-optimal (non-dominated) in their distances to ``positions``."""
    return skyline(inputs.load_landmarks(spark, data_dir), positions)


_SQUARED_DISTANCES = ", ".join(
    f"(x - {x}e0) * (x - {x}e0) + (y - {y}e0) * (y - {y}e0) AS {name}"
    for name, (x, y) in SKYLINE_POSITIONS.items()
)
SPATIAL_SKYLINE_SQL = f"""
WITH {sql.POINTS}, costs AS (SELECT point_id, x, y, {_SQUARED_DISTANCES} FROM points)
SELECT point_id, x, y, sqrt(a) AS dist_a, sqrt(b) AS dist_b, sqrt(c) AS dist_c
FROM costs p ANTI JOIN costs q ON q.a <= p.a AND q.b <= p.b AND q.c <= p.c AND (q.a < p.a OR q.b < p.b OR q.c < p.c)
"""


def landmark_conflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conflate nearby landmarks with the same name and return each landmark with its canonical place."""
    path = create_scratch_folder(spark, "places")
    conflate_register(read_table(spark, data_dir, "landmarks"), path, CLOSE_DEGREES)
    return read_point_places(spark, path).select(
        "point_id", "place_id", "x", "y", "n_entries", "category"
    )


_FOLDED = "nullif(translate(trim({}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')"
LANDMARK_CONFLATION_SQL = f"""
WITH RECURSIVE {sql.POINTS},
named AS (SELECT point_id, x, y, {_FOLDED.format('title')} AS name, {_FOLDED.format('category')} AS kind FROM points),
links AS (
    SELECT p.point_id AS a, q.point_id AS b FROM named p JOIN named q USING (name)
    WHERE {sql.squared_distance('p', 'q')} <= 0.003e0 * 0.003e0),
{sql.connected_components_cte('SELECT point_id FROM points', 'links')},
kinds AS (
    SELECT label, kind FROM labels JOIN named ON node = point_id WHERE kind IS NOT NULL GROUP BY label, kind
    QUALIFY row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, kind) = 1)
SELECT own.point_id, label AS place_id, founder.x, founder.y, count(label) OVER (PARTITION BY label) AS n_entries,
       kind AS category
FROM landmarks own LEFT JOIN labels ON node = own.point_id LEFT JOIN kinds USING (label)
LEFT JOIN points founder ON founder.point_id = label
"""


def _label() -> Column:
    """Return the trimmed, lowercased landmark category, or null if it is blank."""
    return F.nullif(F.lower(F.trim("category")), F.lit(""))
