"""Containment, overlap and coverage queries for postal areas and city zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewright.operators import areas, overlap
from tilewright.operators.containment import count_in_rects
from tilewright.operators.coverage import covered_areas
from tilewright.operators.nearest import nearest_rects_from_outside
from tilewright.operators.outlines import dissolve
from tilewright.queries import inputs, sql
from tilewright.sources.tables import read_table

_AREA = "(xmax - xmin) * (ymax - ymin)"


def assign_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each landmark with the smallest postal area that contains it, if any."""
    return areas.smallest_containing_rects(
        inputs.load_landmarks(spark, data_dir),
        inputs.postal_areas(spark, data_dir, "postal_code"),
    )


ASSIGN_AREA_SQL = f"""
WITH {sql.AREAS}
SELECT point_id, count(rect_id) OVER (PARTITION BY point_id) AS n_areas, rect_id, postal_code
FROM landmarks LEFT JOIN rects ON {sql.IN_RECT}
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY {_AREA}, rect_id) = 1
"""


def nearest_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest postal area for each landmark that lies outside all postal areas."""
    return nearest_rects_from_outside(
        inputs.load_landmarks(spark, data_dir), inputs.postal_areas(spark, data_dir)
    )


NEAREST_AREA_SQL = f"""
WITH {sql.POINTS}, {sql.AREAS},
outside AS (SELECT * FROM points ANTI JOIN rects ON {sql.IN_RECT}),
gaps AS (
    SELECT point_id, rect_id, greatest(xmin - x, 0, x - xmax) AS dx, greatest(ymin - y, 0, y - ymax) AS dy
    FROM outside, rects),
best AS (SELECT point_id, min({{'d2': dx * dx + dy * dy, 'id': rect_id}}) AS area FROM gaps GROUP BY point_id)
SELECT point_id, area.id AS rect_id, sqrt(area.d2) AS dist FROM outside LEFT JOIN best USING (point_id)
"""


def area_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, density, centroid and most frequent category of the landmarks in each postal area."""
    profiles = areas.profile_rects(
        inputs.load_landmarks(spark, data_dir, "category"),
        inputs.postal_areas(spark, data_dir),
    )
    return profiles.select(
        "rect_id", "n_points", "density", "mean_x", "mean_y", "top_category"
    )


AREA_PROFILE_SQL = f"""
WITH {sql.POINTS}, {sql.AREAS},
members AS (SELECT rect_id, {_AREA} AS area, points.* FROM rects LEFT JOIN points ON {sql.IN_RECT}),
commonest AS (
    SELECT rect_id, category AS top_category FROM members WHERE category IS NOT NULL GROUP BY rect_id, category
    QUALIFY row_number() OVER (PARTITION BY rect_id ORDER BY count(*) DESC, category) = 1)
SELECT rect_id, count(point_id) AS n_points, count(point_id) / nullif(area, 0) AS density,
       avg(x) AS mean_x, avg(y) AS mean_y, top_category
FROM members LEFT JOIN commonest USING (rect_id) GROUP BY rect_id, area, top_category
"""


def area_overlap_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of postal areas that overlap or touch, with their intersection area."""
    return overlap.overlap_areas(inputs.postal_areas(spark, data_dir))


AREA_OVERLAP_JOIN_SQL = f"""
WITH {sql.AREAS}
SELECT a.rect_id AS rect_a, b.rect_id AS rect_b,
       (least(a.xmax, b.xmax) - greatest(a.xmin, b.xmin))
       * (least(a.ymax, b.ymax) - greatest(a.ymin, b.ymin)) AS overlap_area
FROM rects a JOIN rects b ON {sql.OVERLAP} AND a.rect_id < b.rect_id
"""


def area_overlap_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group overlapping postal areas into connected components."""
    return overlap.overlap_components(inputs.postal_areas(spark, data_dir)).select(
        "rect_id", "component_id", "n_rects"
    )


AREA_OVERLAP_COMPONENTS_SQL = f"""
WITH RECURSIVE {sql.AREAS},
links AS (SELECT a.rect_id AS a, b.rect_id AS b FROM rects a JOIN rects b ON {sql.OVERLAP}),
{sql.connected_components_cte('SELECT rect_id FROM rects', 'links')}
SELECT node AS rect_id, label AS component_id, count(*) OVER (PARTITION BY label) AS n_rects FROM labels
"""


def area_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each postal area's Gi* score from landmark counts, treating overlapping areas as neighbours."""
    counts = count_in_rects(
        inputs.load_landmarks(spark, data_dir), inputs.postal_areas(spark, data_dir)
    )
    scores = overlap.overlap_gi_star(counts, "n_points")
    return scores.select("rect_id", "n_points", "neighbor_count", "neighbor_sum", "z")


AREA_HOTSPOTS_SQL = f"""
WITH {sql.POINTS}, {sql.AREAS},
counts AS (
    SELECT rect_id, xmin, ymin, xmax, ymax, count(point_id) AS n FROM rects LEFT JOIN points ON {sql.IN_RECT}
    GROUP BY ALL),
moments AS (SELECT count(*) AS size, avg(n) AS mean, stddev_pop(n) AS sd FROM counts),
sums AS (
    SELECT a.rect_id, a.n, count(*) AS w, sum(b.n)::BIGINT AS s FROM counts a JOIN counts b ON {sql.OVERLAP}
    GROUP BY ALL)
SELECT rect_id, n AS n_points, w AS neighbor_count, s AS neighbor_sum, {sql.GI_STAR} AS z FROM sums, moments
"""


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips and passengers by origin and destination zone. Endpoints outside all zones get a null zone."""
    endpoints = {
        "from_zone": ("pickup_lat", "pickup_lon"),
        "to_zone": ("dropoff_lat", "dropoff_lon"),
    }
    trips = read_table(spark, data_dir, "taxi_trips")
    trips = areas.with_zones(
        trips, inputs.city_zones(spark, data_dir), "zone_id", endpoints
    )
    return trips.groupBy(*endpoints).agg(
        F.count("*").alias("n_trips"),
        F.sum(F.greatest("passengers", F.lit(0))).alias("passengers"),
    )


def _zone_sql(end: str) -> str:
    contains_point = (
        f"{end}_lat BETWEEN xmin AND xmax AND {end}_lon BETWEEN ymin AND ymax"
    )
    return f"(SELECT zone_id FROM rects WHERE {contains_point} ORDER BY {_AREA}, zone_id LIMIT 1)"


ZONE_FLOW_MATRIX_SQL = f"""
WITH {sql.ZONES}
SELECT from_zone, to_zone, count(*) AS n_trips,
       coalesce(sum(passengers) FILTER (passengers > 0), 0)::BIGINT AS passengers
FROM (SELECT {_zone_sql('pickup')} AS from_zone, {_zone_sql('dropoff')} AS to_zone, passengers FROM taxi_trips)
GROUP BY from_zone, to_zone
"""


def postal_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the union area of each postal code, and the area that no other code covers."""
    return covered_areas(
        inputs.postal_areas(spark, data_dir, "postal_code"), "postal_code"
    )


# Split the plane into cells along all rectangle edges, and emit one row per cell and postal code that covers it.
_CLAIMS_SQL = f"""{sql.AREAS},
slabs AS (
    SELECT x AS x_from, lead(x) OVER (ORDER BY x) AS x_to FROM (SELECT DISTINCT unnest([xmin, xmax]) AS x FROM rects)),
strips AS (SELECT x_from, x_to, postal_code, ymin, ymax FROM slabs JOIN rects ON xmin <= x_from AND x_to <= xmax),
cells AS (
    SELECT x_from, y AS y_from, lead(y) OVER (PARTITION BY x_from ORDER BY y) AS y_to
    FROM (SELECT DISTINCT x_from, unnest([ymin, ymax]) AS y FROM strips)),
claims AS (
    SELECT postal_code, x_from, y_from, x_to, y_to, (x_to - x_from) * (y_to - y_from) AS area,
           count(*) OVER (PARTITION BY x_from, y_from) AS n_codes
    FROM cells JOIN strips USING (x_from) WHERE ymin <= y_from AND y_to <= ymax GROUP BY 1, 2, 3, 4, 5)"""

POSTAL_CODE_COVERAGE_SQL = f"""
WITH {_CLAIMS_SQL}
SELECT postal_code, count(*) FILTER (n_codes = 0) AS n_rects, sum(area) AS covered_area,
       sum(if(n_codes = 1, area, 0)) AS exclusive_area
FROM (FROM claims UNION ALL BY NAME SELECT postal_code, 0 AS area, 0 AS n_codes FROM rects) GROUP BY postal_code
"""


def postal_code_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve each postal code's areas into polygons of its total, exclusive and shared coverage."""
    return dissolve(inputs.postal_areas(spark, data_dir, "postal_code"), "postal_code")


POSTAL_CODE_OUTLINES_SQL = f"""
WITH RECURSIVE {_CLAIMS_SQL},
weights AS (
    SELECT postal_code, part, if(i = 0, x_from, x_to) AS x, if(j = 0, y_from, y_to) AS y,
           sum(if(i = j, 1, -1))::INT AS weight
    FROM (SELECT *, unnest(['covered', if(n_codes = 1, 'exclusive', 'shared')]) AS part FROM claims),
         range(2) across(i), range(2) along(j)
    GROUP BY ALL),
corners AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY postal_code, part, x, y, twin) - 1 AS node,
           row_number() OVER (ORDER BY postal_code, part, y, x, twin * weight) - 1 AS place
    FROM (SELECT *, unnest(range(abs(weight))) AS twin FROM weights)),
links AS MATERIALIZED (
    SELECT a.node, if(a.weight > 0, b.node, xor(a.node, 1)) AS onward
    FROM corners a JOIN corners b ON b.place = xor(a.place, 1)),
walks(origin, node, onward, corner_no) AS (
    SELECT node, node, onward, 1::BIGINT FROM links
    UNION ALL
    SELECT origin, links.node, links.onward, corner_no + 1 FROM walks JOIN links ON links.node = walks.onward
    WHERE links.node > origin)
SELECT ring.postal_code, ring.part, ring.x AS ring_x, ring.y AS ring_y, ring.weight < 0 AS is_hole, corner_no,
       own.x, own.y
FROM walks JOIN corners own ON own.node = walks.node JOIN corners ring ON ring.node = origin
WHERE origin IN (SELECT origin FROM walks WHERE onward = origin)
"""
