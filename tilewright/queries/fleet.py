"""Fleet activity queries: concurrent trips, cab service areas and the busiest routes."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewright.operators.concurrency import count_concurrent, count_active_intervals
from tilewright.operators.grid import CITY_AREA, CITY_GRID, trip_events
from tilewright.operators.heavy_hitters import heavy_hitters
from tilewright.operators.hulls import convex_hulls
from tilewright.operators.loads import peak_loads
from tilewright.operators.versions import current_trips
from tilewright.operators.waits import idle_intervals
from tilewright.queries import inputs, sql
from tilewright.sources.tables import read_table

NEARBY_DEGREES = 0.005
HEAVY_ROUTE_SHARE = Fraction(1, 2000)

_MICRODEGREES = 1_000_000


def concurrent_trips(
    spark: SparkSession, data_dir: str, radius: float = NEARBY_DEGREES
) -> DataFrame:
    """For each current trip starting in the city, count the other trips that started nearby and overlap it in time."""
    trips = trip_events(
        current_trips(read_table(spark, data_dir, "taxi_trips"))
    ).filter(CITY_AREA.holds_point())
    return count_concurrent(trips, radius, "trip_id", "pickup_ts", "dropoff_ts")


CONCURRENT_TRIPS_SQL = f"""
WITH trips AS (
    SELECT trip_id, pickup_lat AS x, pickup_lon AS y, pickup_ts, dropoff_ts
    FROM (FROM taxi_trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY revision DESC) = 1)
    WHERE {sql.in_city_bounds()} AND dropoff_ts > pickup_ts)
SELECT a.trip_id, count(*) - 1 AS n_concurrent
FROM trips a JOIN trips b ON a.pickup_ts < b.dropoff_ts AND b.pickup_ts < a.dropoff_ts
WHERE {sql.squared_distance('a', 'b')} <= 0.005e0 * 0.005e0 GROUP BY a.trip_id
"""


def idle_cabs_at_pickups(
    spark: SparkSession, data_dir: str, radius: float = NEARBY_DEGREES
) -> DataFrame:
    """For each current pickup in the city, count the cabs that were still idle after a nearby drop-off."""
    trips = current_trips(read_table(spark, data_dir, "taxi_trips"))
    pickups = trip_events(trips).filter(CITY_AREA.holds_point())
    counts = count_active_intervals(
        pickups, idle_intervals(trips), radius, "trip_id", "idle_from", "idle_until"
    )
    return counts.withColumnRenamed("n_under_way", "n_idle_cabs")


IDLE_CABS_AT_PICKUPS_SQL = f"""
WITH trips AS (SELECT DISTINCT ON (trip_id) * FROM taxi_trips ORDER BY trip_id, revision DESC),
pickups AS (
    SELECT trip_id, pickup_lat AS x, pickup_lon AS y, pickup_ts FROM trips
    WHERE {sql.in_city_bounds()} AND pickup_ts IS NOT NULL),
waits AS (
    SELECT dropoff_lat AS x, dropoff_lon AS y, dropoff_ts AS idle_from,
           lead(pickup_ts) OVER (PARTITION BY cab_id ORDER BY pickup_ts, trip_id) AS idle_until
    FROM trips WHERE cab_id IS NOT NULL AND dropoff_ts >= pickup_ts QUALIFY idle_until <= idle_from + INTERVAL 4 HOUR),
nearby AS (
    SELECT trip_id, count(*) AS n FROM pickups JOIN waits ON idle_from <= pickup_ts AND pickup_ts < idle_until
    WHERE {sql.squared_distance('pickups', 'waits')} <= 0.005e0 * 0.005e0 GROUP BY trip_id)
SELECT trip_id, coalesce(n, 0) AS n_idle_cabs FROM pickups LEFT JOIN nearby USING (trip_id)
"""


def cell_peak_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips, the time of the peak and the total busy time for each pickup cell in the city."""
    trips = CITY_GRID.bin(
        trip_events(current_trips(read_table(spark, data_dir, "taxi_trips")))
    )
    return peak_loads(
        trips, CITY_GRID.names, "pickup_ts", "dropoff_ts"
    ).withColumnRenamed("n_intervals", "n_trips")


CELL_PEAK_LOADS_SQL = f"""
WITH trips AS (
    SELECT trip_id, {sql.place()}, pickup_ts, dropoff_ts
    FROM (SELECT DISTINCT ON (trip_id) * FROM taxi_trips ORDER BY trip_id, revision DESC)
    WHERE {sql.in_city_bounds()} AND dropoff_ts > pickup_ts),
loads AS (
    SELECT a.trip_id, count(*) AS n FROM trips a JOIN trips b USING (lat_idx, lon_idx)
    WHERE b.pickup_ts <= a.pickup_ts AND a.pickup_ts < b.dropoff_ts GROUP BY a.trip_id),
steps AS (
    SELECT *, max(dropoff_ts) OVER (PARTITION BY lat_idx, lon_idx ORDER BY pickup_ts, trip_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
    FROM trips JOIN loads USING (trip_id))
SELECT lat_idx, lon_idx, count(*) AS n_trips, max(n) AS peak, first(pickup_ts ORDER BY n DESC, pickup_ts) AS peak_ts,
       count(*) FILTER ((busy_until < pickup_ts) IS NOT FALSE) AS n_spells,
       sum(greatest(epoch_us(dropoff_ts) - epoch_us(greatest(pickup_ts, busy_until)), 0)) / 1e6 AS busy_seconds
FROM steps GROUP BY lat_idx, lon_idx
"""


def cab_service_hulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the convex hull of each cab's pickups, returning its vertices in microdegrees and its area."""
    pickups = inputs.load_pickups(spark, data_dir).filter(
        CITY_AREA.holds_point() & F.isnotnull("cab_id")
    )
    coords_e6 = {
        f"{axis}_e6": F.floor(F.col(f"pickup_{axis}") * _MICRODEGREES + 0.5)
        for axis in ("lat", "lon")
    }
    hulls = convex_hulls(
        pickups.withColumns(coords_e6), "cab_id", right="lon_e6", up="lat_e6"
    )
    return hulls.select(
        "cab_id",
        "corner_no",
        *coords_e6,
        (F.col("twice_area") / (2 * _MICRODEGREES**2)).alias("area"),
    )


# On the lower hull (side 1), a vertex has all incoming slopes below all outgoing slopes. The upper hull is symmetric.
CAB_SERVICE_HULLS_SQL = f"""
WITH ends AS (
    SELECT cab_id, side, floor(pickup_lon * 1000000 + 0.5)::BIGINT AS u,
           min(side * floor(pickup_lat * 1000000 + 0.5)::BIGINT) AS w
    FROM taxi_trips, (VALUES (1), (-1)) sides(side) WHERE cab_id IS NOT NULL AND {sql.in_city_bounds()} GROUP BY ALL),
chains AS (
    SELECT cab_id, side, a.u, side * a.w AS v
    FROM ends a JOIN ends b USING (cab_id, side) GROUP BY cab_id, side, a.u, a.w
    HAVING (max((b.w - a.w) / (b.u - a.u)) FILTER (b.u < a.u)
            < min((b.w - a.w) / (b.u - a.u)) FILTER (b.u > a.u)) IS NOT FALSE),
corners AS (
    SELECT cab_id, u, v, row_number() OVER around AS corner_no,
           coalesce(lead(u) OVER around, first(u) OVER around) AS next_u,
           coalesce(lead(v) OVER around, first(v) OVER around) AS next_v
    FROM (SELECT cab_id, u, v, max(side) AS side FROM chains GROUP BY ALL)
    WINDOW around AS (PARTITION BY cab_id ORDER BY side DESC, side * u))
SELECT cab_id, corner_no::INT AS corner_no, v AS lat_e6, u AS lon_e6,
       sum(u * next_v - v * next_u) OVER (PARTITION BY cab_id) / 2e12 AS area
FROM corners
"""


def heaviest_routes(
    spark: SparkSession, data_dir: str, min_share: Fraction = HEAVY_ROUTE_SHARE
) -> DataFrame:
    """Find routes between or within city cells with at least ``min_share`` (default 1/2000) of in-city trip records."""
    trips = read_table(spark, data_dir, "taxi_trips")
    route_cols = []
    for endpoint in ("pickup", "dropoff"):
        renames = {name: f"{endpoint}_{name}" for name in CITY_GRID.names}
        trips = CITY_GRID.bin(trip_events(trips, endpoint)).withColumnsRenamed(renames)
        route_cols += renames.values()
    return heavy_hitters(trips, route_cols, min_share).withColumnRenamed("n", "n_trips")


HEAVIEST_ROUTES_SQL = f"""
WITH routes(pickup_lat_idx, pickup_lon_idx, dropoff_lat_idx, dropoff_lon_idx) AS (
    SELECT {sql.place('pickup')}, {sql.place('dropoff')}
    FROM taxi_trips WHERE {sql.in_city_bounds('pickup')} AND {sql.in_city_bounds('dropoff')})
SELECT *, count(*) AS n_trips, count(*) / (SELECT count(*) FROM routes) AS share
FROM routes GROUP BY 1, 2, 3, 4 HAVING 2000 * count(*) >= (SELECT count(*) FROM routes)
"""
