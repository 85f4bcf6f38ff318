"""Merge adjacent hot cells into regions, so that each hot spot is reported once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.functions.statistics import Z_95
from tilewright.operators.components import connected_components
from tilewright.operators.cube import Cube
from tilewright.operators.hotspots import hot_cells
from tilewright.plans.joins import SizedFrame, skew_safe_join


def label_hot_regions(cube: Cube, min_z: float = Z_95) -> DataFrame:
    """Return the hot cells with ``region_id``, the lowest cell number in their connected component of hot cells."""
    cells = SizedFrame.store(
        hot_cells(cube, min_z).select(
            *cube.index, "n", "z", cube.cell_number().alias("node")
        )
    )
    neighbors = cube.to_neighbors(cells.rows).select(
        F.col("node").alias("origin"), cube.cell_number().alias("node")
    )
    edges = neighbors.filter("origin < node").join(cells.hinted(), "node", "left_semi")
    labelled = skew_safe_join(cells.rows, connected_components(edges), ["node"], "left")
    return labelled.select(
        *cube.index, "n", "z", F.coalesce("component", "node").alias("region_id")
    )


def summarize_hot_regions(cube: Cube, min_z: float = Z_95) -> DataFrame:
    """Aggregate each region into ``n_cells``, the ``total`` count, ``first_step``, ``last_step`` and ``peak_z``."""
    step_col = cube.index[-1]
    return (
        label_hot_regions(cube, min_z)
        .groupBy("region_id")
        .agg(
            F.count("*").alias("n_cells"),
            F.sum("n").alias("total"),
            F.min(step_col).alias("first_step"),
            F.max(step_col).alias("last_step"),
            F.max("z").alias("peak_z"),
        )
    )
