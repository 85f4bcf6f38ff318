"""Hot spot significance testing: false discovery rate control and a nonparametric permutation test."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilewright.functions.statistics import two_sided_p_value
from tilewright.operators.cube import Cube
from tilewright.operators.hotspots import score_all_cells
from tilewright.plans.expressions import with_count_at_or_below
from tilewright.plans.joins import SizedFrame
from tilewright.plans.scratch import materialize
from tilewright.plans.windows import with_running_total


def significant_cells(cube: Cube, false_discovery_rate: float = 0.05) -> DataFrame:
    """Apply Benjamini-Hochberg to all cells and return the significant ones with ``z``, ``p`` and ``kind``.

    To avoid sorting the p-values, each cell is assigned the minimum rank at which it would pass. The cutoff is
    the largest rank k at which at least k cells pass.
    """
    scored = score_all_cells(cube).select(*cube.index, "z")
    tested = (
        materialize(scored)
        .filter("z IS NOT NULL")
        .withColumn("p", two_sided_p_value("z"))
    )
    tested = tested.withColumn(
        "passes_at", F.ceil(F.col("p") * cube.n_cells() / false_discovery_rate)
    )
    counts_by_rank = (
        tested.filter(F.col("p") <= false_discovery_rate).groupBy("passes_at").count()
    )
    passing_ranks = with_running_total(
        counts_by_rank, "passes_at", "count", "n_passing"
    ).filter("n_passing >= passes_at")
    cutoff = passing_ranks.agg(F.max("passes_at")).scalar()
    kind = F.when(F.col("z") > 0, "hot").otherwise("cold")
    return tested.filter(F.col("passes_at") <= cutoff).select(
        *cube.index, "z", "p", kind.alias("kind")
    )


def permutation_p_values(cube: Cube, draws: int = 9999, seed: int = 0) -> DataFrame:
    """Compute each cell's neighbour total ``others_sum`` and its permutation ``p_value``.

    The p-value estimates the probability that the same number of random cells sums to at least ``others_sum``.
    All cells share one set of random draws, so the cost is O(cells + draws) rather than O(cells * draws).
    Draws that contain a cell are excluded from that cell's null distribution.
    """
    cube = cube.stored()
    samples = materialize(_sample_neighborhoods(cube, draws, seed))
    draw_totals = samples.filter("position = size - 1")
    null_distributions = draw_totals.groupBy("size").agg(
        F.sort_array(F.collect_list("total")).alias("totals")
    )
    excluded_draws = samples.groupBy("cell", "size").agg(
        F.collect_list("total").alias("own_totals")
    )

    cells = cube.neighborhoods(also=cube.all_cells()).select(
        *cube.index,
        cube.cell_number().alias("cell"),
        F.expr("neighbor_count - 1 AS size"),
        F.expr("neighbor_sum - n AS others_sum"),
        F.expr("neighbor_sum - n - 1 AS just_short"),
    )
    cells = cells.join(excluded_draws, ["cell", "size"], "left")
    cells = cells.join(
        SizedFrame.at_most(
            null_distributions, len(_neighbor_sizes(cube)), draws
        ).hinted(),
        "size",
        "left",
    )
    cells = with_count_at_or_below(cells, "totals", draws, n_short="just_short")
    n_draws_sql = (
        "coalesce(array_size(totals), 0) - coalesce(array_size(own_totals), 0)"
    )
    n_below_sql = "n_short - coalesce(array_size(filter(own_totals, total -> total < others_sum)), 0)"
    return cells.select(
        *cube.index,
        "others_sum",
        F.expr(f"1 - ({n_below_sql}) / ({n_draws_sql} + 1) AS p_value"),
    )


def _neighbor_sizes(cube: Cube) -> list[int]:
    """Return the possible neighbour counts of a cell, in ascending order."""
    lengths_per_axis = [
        {min(axis.size, 3), min(axis.size, 3 if axis.wraps else 2)}
        for axis in cube.axes
    ]
    return sorted(
        {math.prod(lengths) - 1 for lengths in itertools.product(*lengths_per_axis)}
    )


def _sample_neighborhoods(cube: Cube, draws: int, seed: int) -> DataFrame:
    """Return one row per draw, ``size`` and ``cell`` among the draw's first ``size`` cells, with their ``total``."""
    sizes = _neighbor_sizes(cube)
    n_cells = math.prod(axis.size for axis in cube.axes)
    # Oversample and deduplicate to sample without replacement. Small grids produce more duplicates.
    attempts = sizes[-1] + 8 if n_cells > 100 * sizes[-1] else 16 * sizes[-1] + 1
    random_cells_sql = f"transform(sequence(1, {attempts}), attempt -> pmod(xxhash64({seed}, id, attempt), {n_cells}L))"
    sampled_cells = cube.counts.sparkSession.range(draws).selectExpr(
        "id AS draw",
        f"posexplode(slice(array_distinct({random_cells_sql}), 1, {sizes[-1]})) AS (position, cell)",
    )
    with_counts = sampled_cells.join(
        cube.counts.select(cube.cell_number().alias("cell"), "n"), "cell", "left"
    )
    draw_window = Window.partitionBy("draw")
    totals = {
        f"total_{size}": F.sum(
            F.expr(f"IF(position < {size}, coalesce(n, 0), 0)")
        ).over(draw_window)
        for size in sizes
    }
    unpivot_sql = f"stack({len(sizes)}, {', '.join(f'{size}, total_{size}' for size in sizes)}) AS (size, total)"
    return (
        with_counts.withColumns(totals)
        .selectExpr("position", "cell", unpivot_sql)
        .filter("position < size")
    )
