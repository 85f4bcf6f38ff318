"""A spatial index of points that lets a query read only the data near its target.

The index is a Parquet table partitioned by *region*, a square block of tiles. Within a region, files are split
and sorted by tile, so Parquet statistics can skip unrelated tiles. A catalogue table stores the point count and
bounds per tile and file. A change batch rewrites only the regions that its points leave or enter.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewright.functions.geometry import (
    Box,
    is_finite,
    filter_valid_points,
    point_bounds,
    rect_bounds,
    squared_distance_to_far_corner,
    squared_distance_to_rect,
)
from tilewright.jobs.point_history import apply_changes, initialise_history
from tilewright.operators.containment import RectLookup
from tilewright.operators.search import nearest_points
from tilewright.operators.tiling import (
    TILE_COLUMNS,
    UniformAxis,
    UniformTiling,
    PointSpread,
    strip_count_for,
)
from tilewright.operators.versions import CHANGE_ORDER
from tilewright.plans.joins import SizedFrame, skew_safe_join
from tilewright.sources.store import TableLayout, TableStore

POINTS = "points"
CATALOGUE = "catalogue"

_POINTS_PER_TILE = 1024
_POINTS_PER_REGION = 4_000_000
_LEAST_POINTS_PER_TASK = 1 << 16
_MIN_REGIONS_PER_AXIS = 3
_MAX_REGIONS_PER_AXIS = 64
# Sentinel region for rows without valid coordinates.
_NOWHERE = -1
# Up to this many tiles are pushed down as a scan filter. Larger sets use a semi join.
_LISTED_TILES = 256


@dataclass(frozen=True)
class IndexMetadata:
    """Index partitioning metadata: the tiling, plus the count and bounds of the points it was built from."""

    tiling: UniformTiling
    spread: PointSpread

    @classmethod
    def from_json(cls, values: list) -> IndexMetadata:
        axes, (n_points, box) = values
        return cls(
            UniformTiling(*(UniformAxis(*axis) for axis in axes)),
            PointSpread(n_points, Box(*box)),
        )

    @property
    def regions(self) -> UniformTiling:
        per_axis = math.ceil(math.sqrt(self.spread.n_points / _POINTS_PER_REGION))
        return UniformTiling.over(
            self.spread.box,
            min(max(per_axis, _MIN_REGIONS_PER_AXIS), _MAX_REGIONS_PER_AXIS),
        )

    def grid(self, n_tiles: float = 0) -> UniformTiling:
        """Bisect the stored tiles on both axes until there are about ``n_tiles``, preserving existing boundaries.

        An unbounded tiling cannot cover a large rectangle, so the default index tiling is used in its place.
        """
        base_tiling = (
            self.tiling if self.tiling.n_tiles else _choose_tiling(self.spread)
        )
        axes = (base_tiling.x_axis, base_tiling.y_axis)
        n_bisections = max(
            round(
                math.log2(strip_count_for(n_tiles) / max(axis.count for axis in axes))
            ),
            0,
        )
        return UniformTiling(
            *(replace(axis, count=axis.count << n_bisections) for axis in axes)
        )

    def place(self, points: DataFrame) -> DataFrame:
        """Add the tile and ``region`` columns. A tile belongs to the region that contains its lower corner."""
        has_position = is_finite("x", "y")
        tile_columns = {
            name: F.when(has_position, F.col(name)) for name in TILE_COLUMNS
        }
        region_x = self.regions.x_axis.step_of(
            self.tiling.x_axis.start_of(F.col("tile_x"))
        )
        region_y = self.regions.y_axis.step_of(
            self.tiling.y_axis.start_of(F.col("tile_y"))
        )
        region = F.when(
            has_position, self._region_number(region_x, region_y)
        ).otherwise(_NOWHERE)
        return self.tiling.label(points).withColumns({**tile_columns, "region": region})

    def _region_number(self, region_x: Column, region_y: Column) -> Column:
        return region_x * self.regions.y_axis.count + region_y


class PointIndex:
    """The latest committed version of the index at ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._store = TableStore(spark, path)
        if not self._store.has(CATALOGUE):
            raise FileNotFoundError(f"no point index has been published in {path}")
        self.shape = IndexMetadata.from_json(self._store.properties["shape"])

    @classmethod
    def build(
        cls, points: DataFrame, path: str, tiling: UniformTiling | None = None
    ) -> PointIndex:
        """Index points, keeping all columns. Any existing index at ``path`` stays readable until this one commits."""
        spread = PointSpread.of(filter_valid_points(points))
        metadata = IndexMetadata(tiling or _choose_tiling(spread), spread)
        with TableStore(points.sparkSession, path).commit(afresh=True) as txn:
            txn.properties["shape"] = astuple(metadata)
            txn.replace(POINTS, metadata.place(points), _choose_layout(spread.n_points))
            txn.replace(CATALOGUE, _build_file_catalogue(txn.read(POINTS)))
        return cls(points.sparkSession, path)

    def catalogue(self) -> DataFrame:
        """Return one row per non-empty tile, with ``n_points`` and the bounding box of its points."""
        return (
            self._store.read(CATALOGUE)
            .groupBy(*TILE_COLUMNS)
            .agg(F.sum("n_points").alias("n_points"), *rect_bounds())
        )

    def points(self) -> DataFrame:
        """Return all points with valid coordinates, including their tile columns."""
        return self._store.read(
            POINTS, self._store.parts(POINTS) - {str(_NOWHERE)}
        ).drop("region")

    def unplaced(self) -> DataFrame:
        """Return the rows that have no tile because their coordinates are missing or invalid."""
        return self._store.read(POINTS, [_NOWHERE]).drop("region", *TILE_COLUMNS)

    def points_in_tile(self, tile_x: int, tile_y: int) -> DataFrame:
        return self._read_tiles(
            (F.col("tile_x") == tile_x) & (F.col("tile_y") == tile_y)
        )

    def points_in_window(self, window: Box) -> DataFrame:
        return self._read_tiles(window.meets_rect()).filter(window.holds_point())

    def count_in_window(self, window: Box) -> DataFrame:
        """Return one row with ``n_points``. Interior tiles are counted from the catalogue without a data scan."""
        is_interior = F.lit(True)
        for tile_col, axis, low, high in (
            ("tile_x", self.shape.tiling.x_axis, window.xmin, window.xmax),
            ("tile_y", self.shape.tiling.y_axis, window.ymin, window.ymax),
        ):
            is_interior &= (F.col(tile_col) > axis.step_of(F.lit(low))) & (
                F.col(tile_col) < axis.step_of(F.lit(high))
            )
        boundary_points = self._read_tiles(window.meets_rect() & ~is_interior).filter(
            window.holds_point() & ~is_interior
        )
        partial_counts = (
            self._store.read(CATALOGUE)
            .filter(is_interior)
            .select("n_points")
            .union(boundary_points.select(F.lit(1)))
        )
        return partial_counts.agg(
            F.coalesce(F.sum("n_points"), F.lit(0)).alias("n_points")
        )

    def nearest_points(
        self, x: float, y: float, k: int, ties: Sequence[str] = ("x", "y")
    ) -> DataFrame:
        """Return the ``k`` nearest points, pruning tiles beyond a radius known to contain at least ``k`` points."""
        tiles = self._store.read(CATALOGUE).select(
            squared_distance_to_far_corner(x, y).alias("far"), "n_points"
        )
        squared_radius, cumulative_count = math.inf, 0
        for max_squared_distance, n_points in tiles.orderBy("far").take(k):
            cumulative_count += n_points
            if cumulative_count >= k:
                squared_radius = max_squared_distance
                break
        return nearest_points(
            self._read_tiles(squared_distance_to_rect(x, y) <= squared_radius),
            x,
            y,
            k,
            ties,
        )

    def points_near(self, rects: SizedFrame) -> DataFrame:
        """Return join candidates: the points in tiles whose catalogue bounds intersect a rectangle."""
        intersecting_tiles = RectLookup(rects, self.shape.grid()).touched(
            self._store.read(CATALOGUE)
        )
        return self._read_listed(intersecting_tiles).drop(*TILE_COLUMNS)

    def merge(self, changes: DataFrame) -> None:
        """Apply inserts, moves and deletes by ``point_id``. Changes may be out of order or duplicated.

        The first merge scans all ids and positions to initialise the history table, which later merges use for lookups.
        """
        with self._store.commit() as txn:
            initialise_history(txn, txn.read(POINTS))
            updates = apply_changes(txn, changes)
            if not updates.n_rows:
                return
            new_positions = self.shape.place(
                filter_valid_points(updates.rows.drop("old", *CHANGE_ORDER))
            )
            old_positions = self.shape.place(
                updates.rows.filter("old IS NOT NULL").select("old.*")
            )
            affected_regions = new_positions.select("region").union(
                old_positions.select("region")
            )
            regions = affected_regions.agg(F.collect_set("region")).first()[0]
            changed_ids = SizedFrame.at_most(
                updates.rows.select("point_id"), updates.n_rows
            )
            unchanged_points = skew_safe_join(
                txn.read(POINTS, regions), changed_ids, ["point_id"], "left_anti"
            )
            layout = _choose_layout(txn.read(POINTS, regions).count() + updates.n_rows)
            txn.replace(
                POINTS,
                unchanged_points.unionByName(new_positions, allowMissingColumns=True),
                layout,
                regions,
            )
            unchanged_entries = txn.read(CATALOGUE).filter(
                ~F.col("region").isin(regions)
            )
            txn.replace(
                CATALOGUE,
                unchanged_entries.unionByName(
                    _build_file_catalogue(txn.read(POINTS, regions))
                ),
            )

    def _read_tiles(self, wanted: Column) -> DataFrame:
        return self._read_listed(self._store.read(CATALOGUE).filter(wanted))

    def _read_listed(self, tiles: DataFrame) -> DataFrame:
        """Read the points for the given catalogue rows, scanning only the files that contain them."""
        tiles = tiles.select(*TILE_COLUMNS, "file")
        tile_rows = tiles.take(_LISTED_TILES + 1)
        if len(tile_rows) <= _LISTED_TILES:
            ys_by_x = defaultdict(list)
            for tile_x, tile_y in sorted({tile[:2] for tile in tile_rows}):
                ys_by_x[tile_x].append(str(tile_y))
            predicate = " OR ".join(
                f"tile_x = {x} AND tile_y IN ({', '.join(ys)})"
                for x, ys in ys_by_x.items()
            )
            files = sorted({tile.file for tile in tile_rows})
            return (
                self._store.read_paths(POINTS, files)
                .filter(predicate or "false")
                .drop("region")
            )
        sized_tiles = SizedFrame.store(tiles)
        min_max_exprs = [
            agg_fn(name) for name in TILE_COLUMNS for agg_fn in (F.min, F.max)
        ]
        files, *bounds = sized_tiles.rows.agg(
            F.collect_set("file"), *min_max_exprs
        ).first()
        in_range = F.col("tile_x").between(*bounds[:2]) & F.col("tile_y").between(
            *bounds[2:]
        )
        points = (
            self._store.read_paths(POINTS, sorted(files))
            .filter(in_range)
            .drop("region")
        )
        return skew_safe_join(
            points,
            SizedFrame.at_most(
                sized_tiles.rows.select(*TILE_COLUMNS), sized_tiles.n_rows
            ),
            TILE_COLUMNS,
            "left_semi",
        )


def _choose_tiling(spread: PointSpread) -> UniformTiling:
    return UniformTiling.over(
        spread.box, strip_count_for(spread.n_points / _POINTS_PER_TILE)
    )


def _choose_layout(n_points: int) -> TableLayout:
    return TableLayout(
        F.col("region"),
        sort_by=(*TILE_COLUMNS, "x", "y"),
        max_ranges=n_points // _LEAST_POINTS_PER_TASK + 1,
    )


def _build_file_catalogue(stored_points: DataFrame) -> DataFrame:
    """Compute tile statistics per file. Paths are relative (table/write/partition/file) so the index can be moved."""
    relative_path = F.substring_index(F.input_file_name(), "/", -4)
    valid_points = stored_points.filter(F.col("region") != _NOWHERE).withColumn(
        "file", relative_path
    )
    return valid_points.groupBy("region", *TILE_COLUMNS, "file").agg(
        F.count("*").alias("n_points"), *point_bounds()
    )
