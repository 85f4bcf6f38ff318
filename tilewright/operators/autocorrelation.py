"""Spatial autocorrelation of cell counts. Here a cell is not counted as its own neighbour."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.functions.statistics import exact_product, scaled_variance
from tilewright.operators.cube import Cube


def global_statistics(cube: Cube) -> DataFrame:
    """Return one row with the number of ordered neighbour pairs (``n_links``), Moran's I and Geary's C.

    Both statistics sum over all pairs. In expanded form, they need only the non-empty cells and their neighbour sums.
    """
    n_cells = math.prod(axis.size for axis in cube.axes)
    pairs_per_axis = (
        axis.size * min(axis.size, 3) if axis.wraps else 3 * axis.size - 2
        for axis in cube.axes
    )
    n_links = math.prod(pairs_per_axis) - n_cells

    n = F.col("n")
    degree = F.col("neighbor_count") - 1
    sums = (
        cube.neighborhoods()
        .filter(n > 0)
        .agg(
            (F.sum(n) / n_cells).alias("mean"),
            scaled_variance(F.lit(n_cells), F.sum(n), F.sum(exact_product(n, n)))
            .cast("double")
            .alias("scaled_variance"),
            F.sum(n * degree).alias("linked"),
            F.sum(exact_product(n, n * degree)).alias("linked_squares"),
            F.sum(exact_product(n, F.col("neighbor_sum") - n)).alias("products"),
        )
    )
    covariation = F.col("products") - F.col("mean") * (
        2 * F.col("linked") - F.col("mean") * n_links
    )
    half_squared_diffs = (F.col("linked_squares") - F.col("products")).cast("double")
    denominator = F.col("scaled_variance") / n_cells * n_links
    return sums.select(
        F.lit(n_links).cast("bigint").alias("n_links"),
        F.try_divide(covariation * n_cells, denominator).alias("moran_i"),
        F.try_divide(half_squared_diffs * (n_cells - 1), denominator).alias("geary_c"),
    )


def local_moran(cube: Cube) -> DataFrame:
    """Return every cell with ``n``, its neighbours' mean, local Moran's I (Anselin, 1995) and its ``quadrant``.

    The quadrant is an H or L for the cell followed by one for its neighbours, where H means above the cube's mean.
    HH and LL are clusters; HL and LH are outliers.
    """
    cells = cube.with_moments(cube.neighborhoods(also=cube.all_cells()))
    return cells.withColumn(
        "neighbor_mean", F.expr("try_divide(neighbor_sum - n, neighbor_count - 1)")
    ).selectExpr(
        *cube.index,
        "n",
        "neighbor_mean",
        "try_divide((n - moments.mean) * (neighbor_mean - moments.mean), moments.stddev * moments.stddev) AS local_i",
        "IF(n > moments.mean, 'H', 'L') || IF(neighbor_mean > moments.mean, 'H', 'L') AS quadrant",
    )
