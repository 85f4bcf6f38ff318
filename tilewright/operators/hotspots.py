"""Hot spot detection using the Getis-Ord Gi* statistic (Ord and Getis, 1995) with uniform neighbourhood weights."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.functions.statistics import exact_product, gi_star, population_moments
from tilewright.operators.cube import Cube, all_cells
from tilewright.plans.joins import SizedFrame, skew_safe_join
from tilewright.plans.scratch import materialize_with_metrics
from tilewright.plans.windows import top_rows

TOP_CELLS = 50

_BLOCK_SIDE = 4
_SEED_CELLS_PER_RANK = 100


def score_all_cells(cube: Cube) -> DataFrame:
    """Return every cell, including empty ones, with ``n``, ``neighbor_sum``, ``neighbor_count`` and the score ``z``."""
    return _with_gi_star(cube, cube.neighborhoods(also=cube.all_cells()))


def hot_cells(cube: Cube, min_z: float) -> DataFrame:
    """Return cells scoring above ``min_z``, which must be non-negative so only non-empty neighbourhoods can qualify."""
    if min_z < 0:
        raise ValueError(f"min_z must not be negative, but is {min_z}")
    return _with_gi_star(cube, cube.neighborhoods()).filter(F.col("z") > min_z)


def hottest_cells(cube: Cube, k: int = TOP_CELLS) -> DataFrame:
    """Return the top ``k`` cells by ``z`` in each cube, with their ``rank``. Ties are broken by cell index.

    Empty cells are ranked too, without enumerating the full grid. A cube whose cells are all equal yields no rows.
    """
    if cube.by:
        cube = cube.stored()
    return _top_k_by_score(
        _with_gi_star(
            cube, cube.neighborhoods(also=_empty_neighborhood_candidates(cube, k))
        ),
        cube.index,
        k,
        cube.by,
    )


def hottest_cells_of_sparse_cube(cube: Cube, k: int = TOP_CELLS) -> DataFrame:
    """Compute ``hottest_cells`` for a single large, sparse cube in which most neighbourhoods can be pruned.

    Scoring only the highest-count cells gives a lower bound on the k-th score. A block is pruned if it misses that
    bound even with all counts in and around it assigned to one neighbourhood, so pruning cannot change the result.
    """
    if cube.by or any(axis.wraps or axis.size < 2 * _BLOCK_SIDE for axis in cube.axes):
        return hottest_cells(cube, k)
    cube = cube.stored()
    seed_cube = replace(
        cube, counts=cube.counts.orderBy(F.desc("n")).limit(_SEED_CELLS_PER_RANK * k)
    )
    kth_cell = (
        _top_k_by_score(
            _with_gi_star(cube, seed_cube.neighborhoods()), cube.index, k, by=()
        )
        .filter(F.col("rank") == k)
        .first()
    )
    if kth_cell is None or kth_cell.z <= 0:
        return hottest_cells(cube, k)

    block_cells = cube.counts
    block_cols = [f"block_{name}" for name in cube.index]
    min_neighbors = []
    for axis, block_col in zip(cube.axes, block_cols):
        first, last = (
            f"CAST(({axis.name} + {offset}) DIV {_BLOCK_SIDE} AS INT)"
            for offset in (-1, 1)
        )
        block_cells = block_cells.withColumn(
            block_col, F.expr(f"explode(sequence({first}, {last}))")
        )
        min_neighbors.append(
            f"IF({block_col} IN (0, {(axis.size - 1) // _BLOCK_SIDE}), 2, 3)"
        )
    totals = cube.with_moments(
        block_cells.groupBy(*block_cols).agg(F.sum("n").alias("total"))
    )
    candidate_blocks = SizedFrame.store(
        totals.filter(gi_star("total", " * ".join(min_neighbors)) >= kth_cell.z).select(
            *block_cols
        )
    )
    candidate_cells = (
        skew_safe_join(block_cells, candidate_blocks, block_cols, "left_semi")
        .select(*cube.counts.columns)
        .distinct()
    )
    return _top_k_by_score(
        _with_gi_star(cube, replace(cube, counts=candidate_cells).neighborhoods()),
        cube.index,
        k,
        by=(),
    )


def hottest_cells_by_window(
    cube: Cube, length: int, last_steps: Sequence[int], k: int = TOP_CELLS
) -> DataFrame:
    """Compute ``hottest_cells`` for sliding windows along a cube's last axis, scoring each as a separate cube.

    A window spans ``length`` steps (at least two) and is identified by its ``last_step``. Its steps are 0-based.

    A cell's neighbourhood depends only on its step's role in the window: first, middle or last. The top locations are
    therefore computed once per step and role, and only those are replicated to the windows.
    """
    if length < 2:
        raise ValueError(f"a window needs at least two steps, not {length}")
    time_col = cube.index[-1]

    def explode_windows(df: DataFrame, first: str, last: str) -> DataFrame:
        exploded = df.withColumn(
            "position", F.expr(f"explode(sequence({first}, {last}))")
        )
        windows = exploded.withColumn(
            "last_step", F.expr(f"{time_col} - position + {length - 1}")
        )
        return windows.filter(F.col("last_step").isin(*last_steps))

    per_step = cube.counts.groupBy(time_col).agg(
        F.sum("n").alias("n"), F.sum(exact_product("n", "n")).alias("squares")
    )
    n_cells = F.lit(math.prod(axis.size for axis in cube.axes[:-1]) * length)
    moments = population_moments(n_cells, F.sum("n"), F.sum("squares")).alias("moments")
    per_window = (
        explode_windows(per_step, "0", str(length - 1))
        .groupBy("last_step")
        .agg(moments)
    )
    cells = explode_windows(
        _top_k_by_window_role(cube, length, k), "first_position", "last_position"
    )
    scored = cells.join(
        SizedFrame.at_most(per_window, len(last_steps), n_values=4).hinted(),
        "last_step",
    ).select(
        "last_step",
        *cube.index[:-1],
        F.col("position").alias(time_col),
        gi_star().alias("z"),
    )
    return _top_k_by_score(scored, cube.index, k, by=["last_step"])


def hottest_cells_from_samples(
    levels: Cube, min_events: int, k: int = TOP_CELLS, relative_error: float = 0.1
) -> DataFrame:
    """Compute ``hottest_cells`` on the smallest sample of ``min_events`` or more that is within ``relative_error``.

    ``levels`` holds a materialized cube per ``sample_level``. A sample is accepted once its sampling error is small
    relative to the variance of the counts and to every top cell's deviation from its expected neighbourhood sum. Falls
    back to all events if no sample qualifies.
    """

    def build_sample_cube(min_level: int) -> Cube:
        return Cube.of(
            levels.counts.filter(F.col(*levels.by) >= min_level),
            levels.axes,
            weight="n",
        )

    deviation = F.expr("greatest(abs(neighbor_sum - moments.mean * neighbor_count), 1)")
    n_events = 0
    for level, n in sorted(
        levels.counts.groupBy(*levels.by).sum("n").collect(), reverse=True
    )[:-1]:
        n_events += n
        if n_events < min_events:
            continue
        cube = build_sample_cube(level)
        top_cells, metrics = materialize_with_metrics(
            cube.with_moments(hottest_cells(cube, k)),
            in_sums=F.max(F.sqrt(F.col("neighbor_sum") + 1) / deviation),
            in_spread=F.expr("max(moments.mean / (moments.stddev * moments.stddev))"),
        )
        # Five standard errors of a neighbourhood sum, plus the variance that sampling adds to the counts.
        if (
            metrics["in_sums"] is not None
            and 5 * metrics["in_sums"] + metrics["in_spread"] <= relative_error
        ):
            return top_cells.drop("moments")
    return hottest_cells(build_sample_cube(0), k)


def _with_gi_star(cube: Cube, neighborhoods: DataFrame) -> DataFrame:
    return cube.with_moments(neighborhoods).withColumn("z", gi_star()).drop("moments")


def _top_k_by_score(
    scored: DataFrame, index_cols: Sequence[str], k: int, by: Sequence[str]
) -> DataFrame:
    return top_rows(scored, [F.desc("z"), *index_cols], k, by).filter("z IS NOT NULL")


def _top_k_by_window_role(cube: Cube, length: int, k: int) -> DataFrame:
    """Return the top ``k`` locations per time step, window role (first, middle or last) and neighbourhood size."""
    *spatial_axes, time_axis = cube.axes
    location_cols = cube.index[:-1]
    time_col = time_axis.name
    slices = Cube(cube.counts, tuple(spatial_axes), by=(time_col,))
    all_steps = all_cells(cube.counts.sparkSession, [time_axis])
    slice_sums = slices.neighborhoods(
        also=_empty_neighborhood_candidates(slices, k, all_steps)
    )
    adjacent_slice_sums = Cube(slice_sums, (time_axis,)).to_neighbors(slice_sums)
    sums = adjacent_slice_sums.groupBy(*cube.index, "neighbor_count").agg(
        F.expr(f"sum(IF(from_{time_col} >= {time_col}, neighbor_sum, 0)) AS as_first"),
        F.expr("sum(neighbor_sum) AS as_middle"),
        F.expr(f"sum(IF(from_{time_col} <= {time_col}, neighbor_sum, 0)) AS as_last"),
    )
    unpivot_expr = f"""stack(3,
        0, 0, as_first, neighbor_count * 2,
        1, {length - 2}, as_middle, neighbor_count * 3,
        {length - 1}, {length - 1}, as_last, neighbor_count * 2
    ) AS (first_position, last_position, neighbor_sum, neighbor_count)"""
    by_role = sums.selectExpr(*cube.index, unpivot_expr).filter(
        "first_position <= last_position"
    )
    return top_rows(
        by_role,
        [F.desc("neighbor_sum"), *location_cols],
        k,
        by=[time_col, "first_position", "neighbor_count"],
    )


def _empty_neighborhood_candidates(
    cube: Cube, k: int, groups: DataFrame | None = None
) -> DataFrame:
    """Return the only cells that could rank in the top ``k`` with an empty neighbourhood.

    Such a cell never outranks a lower-indexed cell with the same neighbour count. It must therefore be among the first
    ``k`` cells of its ``kind``, a bitmask marking it as border or interior on each axis.
    """
    if groups is None:
        groups = (
            cube.summary().select(*cube.by)
            if cube.by
            else cube.counts.sparkSession.range(0, 1, 1, 1)
        )
    cells = groups.withColumn(
        "kind", F.expr(f"explode(sequence(0, {2 ** len(cube.axes) - 1}))")
    )
    cells = cells.withColumn(
        "ordinal", F.expr(f"explode(sequence(0, {max(k - 1, 0)}))")
    )
    indices, ordinal = [], "ordinal"
    for bit, axis in enumerate(reversed(cube.axes)):
        on_border = f"getbit(kind, {bit}) = 1"
        n_positions = (
            f"IF({on_border}, least({axis.size}, 2), greatest({axis.size} - 2, 1))"
        )
        position = f"{ordinal} % {n_positions}"
        index = f"IF({on_border}, {position} * ({axis.size} - 1), least({position} + 1, {axis.size} - 1))"
        indices.append(f"CAST({index} AS INT) AS {axis.name}")
        ordinal = f"{ordinal} DIV {n_positions}"
    return cells.selectExpr(*cube.by, *indices)
