"""Streaming queries. Each replays its entire input and returns the output table after the stream terminates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tilewright.plans.scratch import create_scratch_folder
from tilewright.queries import inputs, sql
from tilewright.queries.hotspots import HOTSPOTS_SQL
from tilewright.sources.csv_files import read_points
from tilewright.sources.replay import replay_in_order, replay_lines, replay_parquet
from tilewright.sources.store import TableStore
from tilewright.sources.tables import SCHEMAS, read_table, table_path
from tilewright.streaming import corrections, points, shifts, trips


def _replay_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return replay_parquet(
        spark, table_path(data_dir, table), SCHEMAS[table], inputs.REPLAY_BATCHES
    )


def stream_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 50 hotspot cells over the trip stream."""
    path = create_scratch_folder(spark, "hotspots")
    trips.publish_hotspots(
        _replay_table(spark, data_dir, "taxi_trips"), path
    ).awaitTermination()
    return TableStore(spark, path).read(trips.HOTSPOTS)


STREAM_HOTSPOTS_SQL = HOTSPOTS_SQL


def stream_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streaming pickups per cell and hour, dropping records that arrive more than a day late."""
    path = create_scratch_folder(spark, "cell-counts")
    trips.count_cells_by_hour(
        _replay_table(spark, data_dir, "taxi_trips"), path
    ).awaitTermination()
    return TableStore(spark, path).read(trips.CELL_COUNTS)


STREAM_CELL_COUNTS_SQL = f"""
WITH {sql.PICKUPS}
SELECT date_trunc('hour', pickup_ts) AS hour_start, lat_idx, lon_idx, count(*) AS n
FROM pickups WHERE received_ts <= pickup_ts + INTERVAL 24 HOUR GROUP BY ALL
"""


def stream_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streaming pickups per city zone in one-hour windows that slide every 15 minutes."""
    path = create_scratch_folder(spark, "zone-counts")
    trip_stream = _replay_table(spark, data_dir, "taxi_trips")
    trips.count_zones_by_window(
        trip_stream, inputs.city_zones(spark, data_dir), path
    ).awaitTermination()
    return TableStore(spark, path).read(trips.ZONE_COUNTS)


STREAM_ZONE_COUNTS_SQL = f"""
WITH {sql.PICKUP_POINTS}, {sql.ZONES}
SELECT zone_id, time_bucket(INTERVAL 15 MINUTE, pickup_ts) - to_minutes(age) AS window_start, count(*) AS n_pickups
FROM rects JOIN points ON {sql.IN_RECT}, range(0, 60, 15) ages(age) WHERE pickup_ts IS NOT NULL GROUP BY ALL
"""


def stream_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, bin and deduplicate the at-least-once trip stream, storing each record exactly once."""
    path = create_scratch_folder(spark, "ingest")
    trips.ingest_trips(
        _replay_table(spark, data_dir, "taxi_trips"), path
    ).awaitTermination()
    accepted = TableStore(spark, path).read(trips.ACCEPTED_TRIPS)
    return accepted.select(
        "trip_id", "revision", "pickup_ts", "lat_idx", "lon_idx", "day_idx"
    )


STREAM_TRIP_INGEST_SQL = f"""
WITH {sql.PICKUPS} SELECT DISTINCT trip_id, revision, pickup_ts, lat_idx, lon_idx, day_idx FROM pickups
"""


def stream_cab_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each cab's trip stream into shifts at gaps over four hours, dropping records over a day late."""
    path = create_scratch_folder(spark, "shifts")
    trips_df = read_table(spark, data_dir, "taxi_trips")
    replay_in_order(
        trips_df,
        "received_ts",
        inputs.REPLAY_BATCHES,
        partial(shifts.track_shifts, store_path=path),
    )
    return shifts.read_all_shifts(spark, path)


STREAM_CAB_SHIFTS_SQL = """
WITH used AS (
    SELECT *, row_number() OVER (PARTITION BY cab_id ORDER BY pickup_ts) AS place FROM taxi_trips
    WHERE received_ts <= pickup_ts + INTERVAL 24 HOUR AND cab_id IS NOT NULL AND dropoff_ts >= pickup_ts),
marked AS (
    SELECT *, pickup_ts > max(dropoff_ts) OVER earlier + INTERVAL 4 HOUR AS opens FROM used
    WINDOW earlier AS (PARTITION BY cab_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT cab_id, min(pickup_ts) AS shift_start, max(dropoff_ts) AS shift_end, count(DISTINCT trip_id) AS n_trips
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY cab_id ORDER BY place) AS shift FROM marked)
GROUP BY cab_id, shift
"""


def stream_correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each streaming trip correction against its original, or flag it unmatched if none arrived within a day."""
    path = create_scratch_folder(spark, "corrections")
    trips_df = read_table(spark, data_dir, "taxi_trips")
    start_audit = partial(corrections.audit_corrections, store_path=path)
    replay_in_order(trips_df, "received_ts", inputs.REPLAY_BATCHES, start_audit)
    return corrections.read_all_corrections(spark, path)


STREAM_CORRECTION_AUDIT_SQL = f"""
WITH records AS (SELECT DISTINCT *, pickup_lat AS x, pickup_lon AS y FROM taxi_trips)
SELECT c.trip_id, c.revision, o.trip_id IS NOT NULL AS matched,
       (epoch_us(c.received_ts) - epoch_us(o.received_ts)) / 1e6 AS lag_seconds,
       (epoch_us(c.pickup_ts) - epoch_us(o.pickup_ts)) / 1e6 AS pickup_shift_seconds,
       if({sql.all_finite('c.fare', 'o.fare')}, c.fare - o.fare, NULL) AS fare_change,
       if({sql.all_finite('c.x', 'c.y', 'o.x', 'o.y')}, sqrt({sql.squared_distance('c', 'o')}), NULL) AS moved_dist
FROM (FROM records WHERE revision > 1) c LEFT JOIN (FROM records WHERE revision = 1) o
  ON c.trip_id = o.trip_id AND abs(epoch_us(c.received_ts) - epoch_us(o.received_ts)) <= 86400000000
"""


def stream_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the point count of each continuous range query as point files arrive."""
    path = create_scratch_folder(spark, "window-counts")
    reader, folder = replay_lines(
        read_table(spark, data_dir, "point_lines"), inputs.REPLAY_BATCHES
    )
    point_stream = read_points(reader, folder).rows
    points.count_in_windows(
        point_stream, inputs.query_windows(spark, data_dir), path
    ).awaitTermination()
    return TableStore(spark, path).read(points.WINDOW_COUNTS)


STREAM_RANGE_COUNTS_SQL = f"""
WITH {sql.FILE_POINTS}, {sql.WINDOWS}
SELECT window_id, count(*) AS n_points FROM rects JOIN points ON {sql.IN_RECT} GROUP BY window_id
"""


def stream_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the five landmarks nearest to the search point as landmarks are inserted, moved and deleted."""
    path = create_scratch_folder(spark, "neighbors")
    changes = _replay_table(spark, data_dir, "landmark_changes")
    landmarks = inputs.load_landmarks(spark, data_dir)
    points.track_nearest_points(
        changes, landmarks, *inputs.SEARCH_POINT, inputs.N_NEIGHBORS, path
    ).awaitTermination()
    return (
        TableStore(spark, path)
        .read(points.NEIGHBORS)
        .select("rank", "point_id", "x", "y", "dist")
    )


STREAM_KNN_SQL = f"""
WITH {sql.UPDATED_POINTS}
SELECT row_number() OVER (ORDER BY {sql.SEARCH_POINT_SQUARED_DISTANCE}, point_id)::INT AS rank, point_id, x, y,
       sqrt({sql.SEARCH_POINT_SQUARED_DISTANCE}) AS dist
FROM changed_points QUALIFY rank <= 5
"""


def stream_geofence_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event whenever a landmark enters or exits a postal area, applying late changes in event-time order."""
    path = create_scratch_folder(spark, "fence-events")
    changes = _replay_table(spark, data_dir, "landmark_changes")
    landmarks = inputs.load_landmarks(spark, data_dir)
    points.publish_geofence_events(
        changes, landmarks, inputs.postal_areas(spark, data_dir), path
    ).awaitTermination()
    return TableStore(spark, path).read(points.GEOFENCE_EVENTS)


STREAM_GEOFENCE_EVENTS_SQL = f"""
WITH {sql.AREAS},
states AS (
    SELECT DISTINCT change_id, point_id, changed_ts, if(is_delete, NULL, x) AS x, y FROM landmark_changes
    UNION ALL SELECT NULL, point_id, NULL, x, y FROM landmarks),
steps AS (
    SELECT *, lag(x) OVER life AS old_x, lag(y) OVER life AS old_y FROM states
    WINDOW life AS (PARTITION BY point_id ORDER BY changed_ts NULLS FIRST, change_id) QUALIFY change_id IS NOT NULL)
SELECT change_id, rect_id, point_id, changed_ts, if({sql.IN_RECT}, 'enter', 'exit') AS event
FROM steps, rects
WHERE (({sql.IN_RECT}) IS TRUE) <> ((old_x BETWEEN xmin AND xmax AND old_y BETWEEN ymin AND ymax) IS TRUE)
"""
