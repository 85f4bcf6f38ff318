"""Space-time permutation scan statistic (Kulldorff et al., 2005), evaluated over boxes of every size in a cube.

A box's expected count is its spatial marginal times its temporal marginal, divided by the cube total. This adjusts for
purely spatial and purely temporal effects, such as a location that is always busy or a day that is busy everywhere.

Events are read once, to aggregate the counts. Spark then builds a summed-area table with one *plane* per index of the
first axis. The difference of two planes is a *band*, in which any box count takes four lookups. Each task searches the
bands that share a start index. Significance is estimated by scanning cubes with randomly permuted event time steps.
These are sampled from the marginals alone, so their cost does not grow with the number of events.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tilewright.kernels.box_scores import (
    find_best_boxes_in_band,
    sample_permuted_counts,
    find_tight_spans,
)
from tilewright.operators.cube import Cube
from tilewright.plans.scratch import materialize

# Cube size is capped because marginals are collected to the driver and each task samples whole cubes.
# The number of candidate boxes is far larger than the number of cells.
MAX_CELLS = 1 << 22

_BOUND_COLUMNS = ("a_lo", "a_hi", "b_lo", "b_hi", "t_lo", "t_hi")
_SCAN_RESULT_SCHEMA = f"shuffle int, {', '.join(f'{name} int' for name in _BOUND_COLUMNS)}, n bigint, expected double, score double"
_OBSERVED_SHUFFLE_ID = 0


def scan_for_clusters(
    cube: Cube, n_boxes: int = 5, n_shuffles: int = 99, seed: int = 0
) -> DataFrame:
    """Greedily select up to ``n_boxes`` top-scoring, non-overlapping boxes with more events than expected.

    The cube must have two spatial axes followed by a time axis. The result has ``rank``, inclusive bounds per axis
    (``lat_lo`` and ``lat_hi`` for ``lat_idx``), ``n``, ``expected``, the log-likelihood ratio ``score``, ``p_value``
    and ``n_shuffles``. Ties are broken by fewest cells, then by lowest bounds. The p-value counts the observed cube
    plus the permutations in which any box scores at least as high. Results are deterministic for a given seed.
    """
    sizes = [axis.size for axis in cube.axes]
    if (
        cube.by
        or len(sizes) != 3
        or math.prod(sizes) > MAX_CELLS
        or min(n_boxes, n_shuffles, seed) < 0
    ):
        raise ValueError(
            f"a scan needs one cube of three axes and up to {MAX_CELLS} cells, and no negative setting"
        )
    scan, selected, best_by_start = _SpaceTimeScan(cube), [], {}
    observed = materialize(scan.observed_planes())
    while len(selected) < n_boxes:
        # Cache each start's best box until a selected box overlaps it. Other starts must reach the best cached score.
        min_score = max((box.score for box in best_by_start.values()), default=0.0)
        pending_starts = [a_lo for a_lo in scan.starts if a_lo not in best_by_start]
        best_by_start |= {
            box.a_lo: box
            for box in scan.best_boxes(
                observed, pending_starts, selected, min_score
            ).collect()
        }
        if not best_by_start:
            break
        selected.append(
            min(
                best_by_start.values(),
                key=lambda box: (
                    -box.score,
                    _count_cells(_get_bounds(box)),
                    _get_bounds(box),
                ),
            )
        )
        best_by_start = {
            a_lo: box
            for a_lo, box in best_by_start.items()
            if not _boxes_overlap(_get_bounds(box), _get_bounds(selected[-1]))
        }

    permuted_scores = []
    if selected and n_shuffles:
        permuted_boxes = scan.best_boxes(
            scan.shuffled_planes(n_shuffles, seed), scan.starts, [], selected[-1].score
        )
        permuted_scores = [
            score
            for _, score in permuted_boxes.groupBy("shuffle").max("score").collect()
        ]
    rows = [
        (
            rank,
            *box[1:],
            (1 + sum(score >= box.score for score in permuted_scores))
            / (1 + n_shuffles),
            n_shuffles,
        )
        for rank, box in enumerate(selected, 1)
    ]
    bounds_ddl = ", ".join(
        f"{name.removesuffix('_idx')}_{end} int"
        for name in cube.index
        for end in ("lo", "hi")
    )
    schema = f"rank int, {bounds_ddl}, n bigint, expected double, score double, p_value double, n_shuffles int"
    column_names = [field.split()[0] for field in schema.split(",")]
    table = pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(column_names)}
    )
    return cube.counts.sparkSession.createDataFrame(table, schema)


class _SpaceTimeScan:
    """A cube on axes ``a``, ``b`` and ``t``, with its permutation-invariant spatial and temporal marginals."""

    def __init__(self, cube: Cube) -> None:
        self._shape = tuple(axis.size for axis in cube.axes)
        self._counts = materialize(
            cube.dense().select(*cube.index, "n").toDF("a", "b", "t", "n")
        )
        self._place_totals, self._step_totals = np.zeros(
            self._shape[:2], np.int64
        ), np.zeros(self._shape[2], np.int64)
        for a, b, t, n in (
            self._counts.groupingSets([["a", "b"], ["t"]], "a", "b", "t")
            .agg(F.sum("n"))
            .collect()
        ):
            if t is None:
                self._place_totals[a, b] = n
            else:
                self._step_totals[t] = n
        self.starts = np.flatnonzero(self._place_totals.any(axis=1)).tolist()

    def observed_planes(self) -> DataFrame:
        """Build the summed-area table: one ``plane`` per ``a``, holding prefix sums over ``a``, ``b`` and ``t``."""
        prefix_sum_a = F.sum("n").over(Window.partitionBy("b", "t").orderBy("a"))
        cells = self._counts.withColumn("n", prefix_sum_a).repartition("a")
        for axis, other_axis in ("bt", "tb"):
            cells = cells.withColumn(
                "n", F.sum("n").over(Window.partitionBy("a", other_axis).orderBy(axis))
            )
        plane = F.sort_array(F.collect_list(F.struct("b", "t", "n"))).n
        return cells.groupBy("a").agg(
            plane.alias("plane"), F.lit(_OBSERVED_SHUFFLE_ID).alias("shuffle")
        )

    def shuffled_planes(self, n_shuffles: int, seed: int) -> DataFrame:
        """Build a summed-area table for each random permutation, identified by ``shuffle``."""
        shape = self._shape
        spatial_totals = self._place_totals.ravel()
        temporal_totals = self._step_totals

        def sample_planes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shuffle_id in itertools.chain.from_iterable(
                batch["id"].to_pylist() for batch in batches
            ):
                counts = sample_permuted_counts(
                    spatial_totals,
                    temporal_totals,
                    np.random.default_rng([seed, shuffle_id]),
                )
                planes = (
                    counts.reshape(shape)
                    .cumsum(axis=0)
                    .cumsum(axis=1)
                    .cumsum(axis=2)
                    .reshape(shape[0], -1)
                )
                a = np.arange(len(planes), dtype=np.int32)
                yield pa.record_batch(
                    {
                        "a": a,
                        "plane": list(planes),
                        "shuffle": np.full_like(a, shuffle_id),
                    }
                )

        shuffle_ids = self._counts.sparkSession.range(
            _OBSERVED_SHUFFLE_ID + 1, _OBSERVED_SHUFFLE_ID + 1 + n_shuffles
        )
        return shuffle_ids.mapInArrow(
            sample_planes, "a int, plane array<bigint>, shuffle int"
        )

    def best_boxes(
        self,
        planes: DataFrame,
        starts: list[int],
        excluded: Sequence[Row],
        min_score: float,
    ) -> DataFrame:
        """Find the best box per ``shuffle`` and ``a_lo`` that reaches ``min_score`` and overlaps no excluded box."""
        (_, *plane_shape), spatial_totals = self._shape, self._place_totals
        temporal_prefix_sums, excluded = np.append(
            0.0, np.cumsum(self._step_totals)
        ), list(map(_get_bounds, excluded))
        schema = to_arrow_schema(StructType.fromDDL(_SCAN_RESULT_SCHEMA))

        def find_best_box(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            shuffle_id, a_lo = (value.as_py() for value in key)
            prefix_sums = (
                group["plane"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(-1, *plane_shape)
            )
            planes_by_a = dict(
                zip(
                    group["a"].to_pylist(),
                    np.pad(prefix_sums.astype(float), ((0, 0), (1, 0), (1, 0))),
                )
            )
            candidates, best_score = [], min_score
            for a_hi in a_lo + np.flatnonzero(spatial_totals[a_lo:].any(axis=1)):
                spans = find_tight_spans(
                    spatial_totals[a_lo],
                    spatial_totals[a_hi],
                    spatial_totals[a_lo : a_hi + 1].sum(axis=0),
                )
                excluded_in_band = [
                    box[2:] for box in excluded if box[0] <= a_hi and box[1] >= a_lo
                ]
                band = planes_by_a[a_hi] - planes_by_a.get(a_lo - 1, 0)
                for best_score, *box, n, expected in find_best_boxes_in_band(
                    band, temporal_prefix_sums, spans, excluded_in_band, best_score
                ):
                    n_cells = (
                        (a_hi - a_lo + 1)
                        * (box[1] - box[0] + 1)
                        * (box[3] - box[2] + 1)
                    )
                    candidates.append(
                        (
                            -best_score,
                            n_cells,
                            shuffle_id,
                            a_lo,
                            a_hi,
                            *box,
                            int(n),
                            expected,
                            best_score,
                        )
                    )
            return pa.Table.from_pylist(
                [dict(zip(schema.names, box[2:])) for box in sorted(candidates)[:1]],
                schema,
            )

        replicated = planes.withColumn(
            "a_lo", F.explode(F.lit(starts).cast("array<int>"))
        ).where("a >= a_lo - 1")
        # Bands are compute-heavy relative to their size in bytes, so AQE must not coalesce these partitions.
        repartitioned = replicated.repartition(
            2 * planes.sparkSession.sparkContext.defaultParallelism, "shuffle", "a_lo"
        )
        return repartitioned.groupBy("shuffle", "a_lo").applyInArrow(
            find_best_box, _SCAN_RESULT_SCHEMA
        )


def _get_bounds(box: Row) -> list[int]:
    return [box[name] for name in _BOUND_COLUMNS]


def _count_cells(bounds: Sequence[int]) -> int:
    return math.prod(high - low + 1 for low, high in zip(bounds[::2], bounds[1::2]))


def _boxes_overlap(left: Sequence[int], right: Sequence[int]) -> bool:
    return all(
        left[i] <= right[i + 1] and right[i] <= left[i + 1]
        for i in range(0, len(left), 2)
    )
