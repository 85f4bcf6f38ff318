"""Cell counts and neighborhood sums on a regular N-dimensional grid.

Storage is sparse: empty cells count as 0 in every statistic and become rows only when a result includes them.
A cell's neighborhood is the block of three cells per axis centered on it, including the cell itself.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewright.functions.statistics import exact_product, population_moments
from tilewright.plans.scratch import materialize


@dataclass(frozen=True)
class Axis:
    """An integer index column with values from 0 to ``size`` - 1. If ``wraps`` is set, the axis is periodic.

    When cubes of different sizes share a table, ``size`` is the name of the column that holds the size.
    """

    name: str
    size: int | str
    wraps: bool = False

    def neighbors(self) -> Column:
        """Return an array of the cell's index and its adjacent indices."""
        if self.wraps:
            return F.array_distinct(
                F.array(
                    *(
                        F.expr(f"pmod({self.name} + {offset}, {self.size})")
                        for offset in (-1, 0, 1)
                    )
                )
            )
        return F.expr(
            f"sequence(greatest({self.name} - 1, 0), least({self.name} + 1, {self.size} - 1))"
        )

    def n_neighbors(self) -> Column:
        """Return the length of ``neighbors``."""
        if self.wraps:
            return F.expr(f"least({self.size}, 3)")
        return F.expr(
            f"least({self.name} + 1, {self.size} - 1) - greatest({self.name} - 1, 0) + 1"
        )


@dataclass(frozen=True)
class Cube:
    """A sparse grid of positive integer counts ``n``. Each group of the ``by`` columns, if any, is a separate cube."""

    counts: DataFrame
    axes: tuple[Axis, ...]
    by: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        axes: Sequence[Axis],
        by: Sequence[str] = (),
        weight: str | None = None,
    ) -> Cube:
        """Build a cube by counting rows per cell index, or by summing the positive values of ``weight``."""
        if weight:
            df = df.filter(F.col(weight) > 0)
        count_expr = F.sum(weight) if weight else F.count("*")
        return cls(
            df.groupBy(*by, *(axis.name for axis in axes)).agg(count_expr.alias("n")),
            tuple(axes),
            tuple(by),
        )

    @property
    def index(self) -> list[str]:
        return [axis.name for axis in self.axes]

    def stored(self) -> Cube:
        """Return a checkpointed copy of the cube that can be reused without rescanning the input."""
        return replace(self, counts=materialize(self.counts))

    def n_cells(self) -> Column:
        return F.expr(" * ".join(f"CAST({axis.size} AS BIGINT)" for axis in self.axes))

    def cell_number(self) -> Column:
        """Return the cell's zero-based flat index in row-major order."""
        flat_index = "0L"
        for axis in self.axes:
            flat_index = f"({flat_index} * {axis.size} + {axis.name})"
        return F.expr(flat_index)

    def neighbor_count(self) -> Column:
        """Return the size of the cell's neighborhood, which is smaller at the grid boundary."""
        return math.prod(axis.n_neighbors() for axis in self.axes)

    def all_cells(self) -> DataFrame:
        if self.by:
            raise ValueError("only a single cube can list all of its cells")
        return all_cells(self.counts.sparkSession, self.axes)

    def dense(self) -> DataFrame:
        """Return every cell with its count ``n``, filling empty cells with 0."""
        zeros = self.all_cells().withColumn("n", F.lit(0))
        return (
            self.counts.unionByName(zeros)
            .groupBy(*self.index)
            .agg(F.sum("n").alias("n"))
        )

    def summary(self) -> DataFrame:
        """Return ``total``, ``n_occupied`` and ``moments`` for each cube, computed over all of its cells."""
        total = F.coalesce(F.sum("n"), F.lit(0))
        sum_of_squares = F.coalesce(F.sum(exact_product("n", "n")), F.lit(0))
        return self.counts.groupBy(*self.by).agg(
            total.alias("total"),
            F.count("*").alias("n_occupied"),
            population_moments(self.n_cells(), total, sum_of_squares).alias("moments"),
        )

    def with_moments(self, cells: DataFrame) -> DataFrame:
        """Add each cube's ``moments`` to its cells."""
        moments = self.summary().select(*self.by, "moments")
        return (
            cells.join(moments, list(self.by))
            if self.by
            else cells.withColumn("moments", moments.scalar())
        )

    def to_neighbors(self, cells: DataFrame) -> DataFrame:
        """Replicate each row to every cell in its neighborhood, keeping the source index in ``from_<axis>``."""
        for axis in self.axes:
            cells = cells.withColumns(
                {
                    f"from_{axis.name}": F.col(axis.name),
                    axis.name: F.explode(axis.neighbors()),
                }
            )
        return cells

    def neighborhoods(self, also: DataFrame | None = None) -> DataFrame:
        """Return ``n``, ``neighbor_sum`` and ``neighbor_count`` for cells with a positive sum and cells in ``also``.

        Each occupied cell's count is scattered to its neighbors, so the cost scales with the data, not the grid size.
        """
        keys = [*self.by, *self.index]
        is_source_cell = " AND ".join(f"from_{name} = {name}" for name in self.index)
        contributions = self.to_neighbors(self.counts).selectExpr(
            *keys, f"IF({is_source_cell}, n, 0) AS own", "n"
        )
        if also is not None:
            contributions = contributions.unionByName(
                also.selectExpr(*keys, "0L AS own", "0L AS n")
            )
        sums = contributions.groupBy(*keys).agg(
            F.sum("own").alias("n"), F.sum("n").alias("neighbor_sum")
        )
        return sums.withColumn("neighbor_count", self.neighbor_count())


def all_cells(spark: SparkSession, axes: Sequence[Axis]) -> DataFrame:
    """Return one row for every combination of axis indices."""
    sizes = [axis.size for axis in axes]
    return spark.range(math.prod(sizes)).selectExpr(
        *(
            f"CAST(id DIV {math.prod(sizes[i + 1:])} % {axis.size} AS INT) AS {axis.name}"
            for i, axis in enumerate(axes)
        )
    )
