"""Shared common table expressions (CTEs) and fragments used to build the queries' SQL definitions."""

from __future__ import annotations


def all_finite(*columns: str) -> str:
    return " AND ".join(f"isfinite({column})" for column in columns)


def parse_double(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST(trim({expr}) AS DOUBLE) END"


def in_city_bounds(prefix: str = "pickup") -> str:
    return f"{prefix}_lat BETWEEN 40.5e0 AND 40.9e0 AND {prefix}_lon BETWEEN -74.25e0 AND -73.7e0"


def place(prefix: str = "pickup", step: str = "0.01e0") -> str:
    return (
        f"floor(({prefix}_lat - 40.5e0) / {step})::INT AS lat_idx, "
        f"floor(({prefix}_lon + 74.25e0) / {step})::INT AS lon_idx"
    )


def rects_cte(
    source: str, x1: str = "x1", y1: str = "y1", x2: str = "x2", y2: str = "y2"
) -> str:
    return f"""rects AS (
    SELECT *, least({x1}, {x2}) AS xmin, least({y1}, {y2}) AS ymin,
           greatest({x1}, {x2}) AS xmax, greatest({y1}, {y2}) AS ymax
    FROM {source} WHERE {all_finite(x1, y1, x2, y2)})"""


def squared_distance(left: str, right: str) -> str:
    return f"({left}.x - {right}.x) * ({left}.x - {right}.x) + ({left}.y - {right}.y) * ({left}.y - {right}.y)"


IN_RECT = "x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax"
IN_WINDOW = "x BETWEEN 32.99e0 AND 35.08e0 AND y BETWEEN -113.79e0 AND -109.73e0"
OVERLAP = (
    "a.xmin <= b.xmax AND b.xmin <= a.xmax AND a.ymin <= b.ymax AND b.ymin <= a.ymax"
)
SEARCH_POINT_SQUARED_DISTANCE = (
    "(x - 35.08e0) * (x - 35.08e0) + (y + 113.79e0) * (y + 113.79e0)"
)
GI_STAR = "(s - mean * w) / nullif(sd * sqrt((size::DOUBLE * w - w * w) / nullif(size - 1, 0)), 0)"

POINTS = f"points AS (SELECT * FROM landmarks WHERE {all_finite('x', 'y')})"
AREAS = rects_cte("postal_areas")
WINDOWS = rects_cte("query_windows")
ZONES = rects_cte("city_zones", "lat1", "lon1", "lat2", "lon2")
PICKUP_POINTS = "points AS (SELECT *, pickup_lat AS x, pickup_lon AS y FROM taxi_trips)"

FILE_POINTS = f"""points AS (
    SELECT {parse_double('f[1]')} AS x, {parse_double('f[2]')} AS y, nullif(array_to_string(f[3:], ','), '') AS point_extra
    FROM (SELECT string_split(line, ',') AS f FROM point_lines) WHERE {all_finite('x', 'y')})"""

FILE_RECTS = f"""corners AS (
    SELECT {parse_double('f[1]')} AS x1, {parse_double('f[2]')} AS y1, {parse_double('f[3]')} AS x2, {parse_double('f[4]')} AS y2,
           nullif(array_to_string(f[5:], ','), '') AS rect_extra
    FROM (SELECT string_split(line, ',') AS f FROM rect_lines)),
{rects_cte('corners')}"""

FILE_TRIPS = rf"""trips AS (
    SELECT *, {parse_double('f[6]')} AS pickup_lon, {parse_double('f[7]')} AS pickup_lat,
           regexp_split_to_array(f[2], '-|/|\s+')[3] AS token,
           CASE WHEN regexp_full_match(token, '\+?[0-9]+') THEN TRY_CAST(token AS INT) END AS day_number
    FROM (SELECT *, string_split(line, ',') AS f FROM trip_lines))"""

FILE_PICKUPS = f"""{FILE_TRIPS},
pickups AS (
    SELECT {place()}, day_number - 1 AS day_idx
    FROM trips WHERE f[1] <> 'VendorID' AND day_number BETWEEN 1 AND 31 AND {in_city_bounds()})"""

PICKUPS = f"""pickups AS (
    SELECT *, {place()}, (day(pickup_ts) - 1)::INT AS day_idx,
           (pickup_ts::DATE - DATE '2015-01-01')::INT AS quarter_day
    FROM taxi_trips WHERE pickup_ts IS NOT NULL AND {in_city_bounds()})"""

DAILY_COUNTS = f"""{PICKUPS},
occupied AS (
    SELECT lat_idx, lon_idx, quarter_day, count(*) AS n FROM pickups WHERE quarter_day BETWEEN 0 AND 89 GROUP BY ALL),
daily AS (
    SELECT lat_idx, lon_idx, quarter_day::INT AS quarter_day, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT lat_idx, lon_idx, unnest(range(90)) AS quarter_day FROM occupied)
    LEFT JOIN occupied USING (lat_idx, lon_idx, quarter_day))"""

UPDATED_POINTS = f"""winners AS (
    SELECT * FROM landmark_changes
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY changed_ts DESC, change_id DESC) = 1),
changed_points AS (
    SELECT * FROM (
        SELECT point_id, x, y, category, title FROM landmarks ANTI JOIN winners USING (point_id)
        UNION ALL SELECT point_id, x, y, category, title FROM winners WHERE NOT is_delete)
    WHERE {all_finite('x', 'y')})"""


def scores(
    counts_sql: str, shapes_sql: str = "SELECT 0, 40, 55, 31", wraps: bool = False
) -> str:
    """Build the ``cells`` and Gi* ``scores`` CTEs.

    ``counts_sql`` must return ``(cube_id, i, j, t, n)`` and ``shapes_sql`` must return ``(cube_id, a, b, c)``.
    """
    neighbor_t = "(t + dt + c) % c" if wraps else "t + dt"
    return f"""counts(cube_id, i, j, t, n) AS ({counts_sql}),
shapes(cube_id, a, b, c) AS ({shapes_sql}),
grid AS (
    SELECT cube_id, c, (id // (b * c))::INT AS i, (id // c % b)::INT AS j, (id % c)::INT AS t
    FROM (SELECT *, unnest(range(a * b * c)) AS id FROM shapes)),
cells AS (SELECT grid.*, coalesce(n, 0)::BIGINT AS n FROM grid LEFT JOIN counts USING (cube_id, i, j, t)),
moments AS (SELECT cube_id, count(*) AS size, avg(n) AS mean, stddev_pop(n) AS sd FROM cells GROUP BY cube_id),
blocks AS (
    SELECT cube_id, i + di AS i, j + dj AS j, {neighbor_t} AS t, sum(n)::BIGINT AS s, count(*)::INT AS w
    FROM cells, range(-1, 2) r1(di), range(-1, 2) r2(dj), range(-1, 2) r3(dt) GROUP BY 1, 2, 3, 4),
scores AS (
    SELECT *, row_number() OVER (PARTITION BY cube_id ORDER BY z DESC, i, j, t)::INT AS rank
    FROM (SELECT cells.*, size, mean, sd, s, w, {GI_STAR} AS z
          FROM cells JOIN blocks USING (cube_id, i, j, t) JOIN moments USING (cube_id)))"""


DAY_COUNTS = "SELECT 0, lat_idx, lon_idx, day_idx, count(*) FROM pickups GROUP BY ALL"
PICKUP_SCORES = f"{PICKUPS},\n{scores(DAY_COUNTS)}"
DAY_CELL = "i AS lat_idx, j AS lon_idx, t AS day_idx"
TOP_50 = "rank <= 50 AND z IS NOT NULL"


def connected_components_cte(nodes_sql: str, edges_table: str) -> str:
    """Build recursive CTEs ending in ``labels (node, label)``, where the label is the component's minimum node ID.

    ``edges_table`` must contain each edge ``(a, b)`` in both directions.
    """
    return f"""reached(node, label) AS (
    SELECT node, node FROM ({nodes_sql}) seeds(node) WHERE node NOT IN (SELECT a FROM {edges_table} WHERE b < a)
    UNION SELECT b, label FROM reached JOIN {edges_table} ON a = node WHERE label < b),
labels AS (SELECT node, min(label) AS label FROM reached GROUP BY node)"""
