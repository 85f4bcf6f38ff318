"""Square grids over a study area, and functions that aggregate its events into space-time cubes."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewright.functions.clock import DateRange, hour_of_week, month_start
from tilewright.functions.geometry import Box
from tilewright.operators.cube import Axis, Cube

DAY_OF_MONTH = Axis("day_idx", 31)
HOUR_OF_WEEK = Axis("hour_idx", 7 * 24, wraps=True)


@dataclass(frozen=True)
class Grid:
    """A grid of cells of side ``step``, indexed from the lower corner of ``area``, with index columns ``names``.

    An index is ``floor((value - lower bound) / step)`` in double precision, so a value on a grid line may fall in the
    cell below it. Each axis ends with the cell that contains its upper bound.
    """

    area: Box
    step: float
    names: tuple[str, str] = ("lat_idx", "lon_idx")

    def __post_init__(self) -> None:
        if not self.step > 0:
            raise ValueError(f"the step must be positive, not {self.step}")

    @property
    def axes(self) -> tuple[Axis, ...]:
        lengths = (self.area.xmax - self.area.xmin, self.area.ymax - self.area.ymin)
        return tuple(
            Axis(name, math.floor(length / self.step) + 1)
            for name, length in zip(self.names, lengths)
        )

    def cell(self) -> dict[str, Column]:
        """Return the cell index expressions for a point inside the area."""
        origins = {"x": self.area.xmin, "y": self.area.ymin}
        return {
            name: F.expr(f"CAST(floor(({axis} - {origin!r}D) / {self.step!r}D) AS INT)")
            for name, (axis, origin) in zip(self.names, origins.items())
        }

    def corner(self) -> list[Column]:
        """Return the x and y coordinates of a cell's lower corner."""
        origins = (self.area.xmin, self.area.ymin)
        return [
            origin + F.col(name) * self.step
            for name, origin in zip(self.names, origins)
        ]

    def bin(self, points: DataFrame) -> DataFrame:
        """Filter to points inside the area, boundary included, and add their cell indices."""
        return points.filter(self.area.holds_point()).withColumns(self.cell())

    def bin_events(self, events: DataFrame) -> DataFrame:
        """Apply ``bin`` to events with a non-null timestamp and add ``day_idx``, the 0-based day of the month."""
        return self.bin(events.filter("ts IS NOT NULL")).withColumn(
            DAY_OF_MONTH.name, F.dayofmonth("ts") - 1
        )


CITY_AREA = Box(xmin=40.50, ymin=-74.25, xmax=40.90, ymax=-73.70)
"""New York City, with latitude as x and longitude as y."""
CITY_GRID = Grid(CITY_AREA, step=0.01)


def trip_events(trips: DataFrame, endpoint: str = "pickup") -> DataFrame:
    """Convert trips to events using their ``pickup`` or ``dropoff`` location and timestamp."""
    return trips.withColumns(
        {
            "x": F.col(f"{endpoint}_lat"),
            "y": F.col(f"{endpoint}_lon"),
            "ts": F.col(f"{endpoint}_ts"),
        }
    )


def day_of_month_cube(events: DataFrame, grid: Grid, weight: str | None = None) -> Cube:
    """Aggregate events by location and day of the month (31 days), across all months and years."""
    return Cube.of(grid.bin_events(events), (*grid.axes, DAY_OF_MONTH), weight=weight)


def daily_cube(events: DataFrame, grid: Grid, period: DateRange) -> Cube:
    """Count events by location and date (``day_idx``) within ``period``."""
    cells = grid.bin(events.filter(period.holds("ts"))).withColumn(
        "day_idx", period.day_index("ts")
    )
    return Cube.of(cells, (*grid.axes, Axis("day_idx", period.n_days)))


def covered_dates_cube(
    events: DataFrame, grid: Grid, max_gap_days: int = 7
) -> tuple[Cube, list[date]]:
    """Count events by location and observed date (``day_idx``), returning the cube and its sorted dates.

    Short gaps are filled with empty dates. Longer gaps are skipped, so an outlier date adds one time step, not years.
    """
    dated = grid.bin_events(events).withColumn("day", F.col("ts").cast("date"))
    counts = Cube.of(dated, grid.axes, by=["day"]).stored()
    dates: list[date] = []
    for (day,) in sorted(counts.counts.select("day").distinct().collect()):
        gap = (day - dates[-1]).days if dates else 1
        dates += (
            DateRange(day - timedelta(gap - 1), day).dates()
            if gap <= max_gap_days
            else [day]
        )
    index = (
        F.array_position(
            F.split(F.lit(",".join(map(str, dates))), ","), F.col("day").cast("string")
        )
        - 1
    )
    cells = counts.counts.select(*grid.names, index.cast("int").alias("day_idx"), "n")
    return Cube(cells, (*grid.axes, Axis("day_idx", max(len(dates), 1)))), dates


def hourly_cube(events: DataFrame, grid: Grid, period: DateRange) -> Cube:
    """Count events by location and wall-clock hour (``hour_idx``) within ``period``. Every day has 24 hours."""
    hour = period.day_index("ts") * 24 + F.hour("ts")
    cells = grid.bin(events.filter(period.holds("ts"))).withColumn("hour_idx", hour)
    return Cube.of(cells, (*grid.axes, Axis("hour_idx", period.n_days * 24)))


def hour_of_week_cube(events: DataFrame, grid: Grid) -> Cube:
    """Count events by location and hour of the week. The time axis wraps from Sunday night to Monday morning."""
    cells = grid.bin_events(events).withColumn(HOUR_OF_WEEK.name, hour_of_week("ts"))
    return Cube.of(cells, (*grid.axes, HOUR_OF_WEEK))


def monthly_cubes(events: DataFrame, grid: Grid) -> Cube:
    """Build one cube per calendar month (``month_start``), each with that month's number of days."""
    month_cols = {
        "month_start": month_start("ts"),
        "n_days": F.dayofmonth(F.last_day("ts")),
    }
    return Cube.of(
        grid.bin_events(events).withColumns(month_cols),
        (*grid.axes, Axis("day_idx", "n_days")),
        by=list(month_cols),
    )


def cubes_by_step(
    events: DataFrame, area: Box, steps: Mapping[int | str, float], label: str
) -> Cube:
    """Build one day-of-month cube per cell size in a single scan. Column ``label`` holds the keys of ``steps``."""

    def build_cell_struct(name: int | str, grid: Grid) -> Column:
        sizes = (F.lit(axis.size).alias(f"{axis.name}_size") for axis in grid.axes)
        return F.struct(
            F.lit(name).alias(label),
            *sizes,
            *(value.alias(key) for key, value in grid.cell().items()),
        )

    grids = {name: Grid(area, step) for name, step in steps.items()}
    first_grid = next(iter(grids.values()))
    cell_per_grid = F.inline(
        F.array(*(build_cell_struct(name, grid) for name, grid in grids.items()))
    )
    axes = [Axis(name, f"{name}_size") for name in first_grid.names]
    cells = first_grid.bin_events(events).select(DAY_OF_MONTH.name, cell_per_grid)
    return Cube.of(
        cells, (*axes, DAY_OF_MONTH), by=[label, *(axis.size for axis in axes)]
    )
