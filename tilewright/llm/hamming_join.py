"""Hamming distance self-join on 64-bit fingerprints, based on the generalised pigeonhole principle.

Partition the bits into m *parts* and assign each a threshold of at least -1, so that the thresholds sum to d - m + 1.
Any two fingerprints within distance d are then within the threshold in at least one part (Qin et al., GPH, 2018).

1. Group correlated bits into the same part, so a fingerprint that is frequent in one part is likely rare in another.
2. Use histograms to estimate each fingerprint's candidate count per part and threshold, then choose its minimum-cost
   thresholds with dynamic programming.
3. *Probe* the bucket of every value within those thresholds. An equi-join generates and verifies the candidates.

Near-duplicates can be frequent in every part, creating hot buckets. These are split on segments of the remaining bits,
since a matching pair differs in at most d segments. Fingerprints are distinct, so the few unconstrained bits bound the
size of each sub-bucket.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.plans.joins import SizedFrame, salted_join, skew_safe_join
from tilewright.plans.scratch import materialize

N_BITS = 64

_HISTOGRAM_BITS = 11
_HOT_BUCKET_SEGMENTS = 8
_PROBE_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class HammingConfig:
    """Join settings. Fingerprints match if they differ in at most ``max_distance`` bits; the rest only tunes performance.

    ``probe_cost`` is the cost of one probe relative to verifying one candidate. Buckets larger than ``bucket_rows`` are
    split. If ``n_parts`` is not set, it is derived from the number of fingerprints.
    """

    max_distance: int = 2
    n_parts: int | None = None
    probe_cost: float = 32.0
    bucket_rows: int = 1024

    def __post_init__(self) -> None:
        n_parts_valid = self.n_parts is None or 1 <= self.n_parts <= N_BITS
        if not (
            0 <= self.max_distance < N_BITS // 2
            and n_parts_valid
            and self.probe_cost >= 0
            and self.bucket_rows > 0
        ):
            raise ValueError(f"invalid settings: {self}")


@dataclass(frozen=True)
class BitPartitioning:
    """The bit positions of each part, with histograms over all ``n_rows`` fingerprints for its short *runs* of bits.

    ``shares[part][run][e, value]`` is the fraction of fingerprints at Hamming distance ``e`` from ``value`` in that run.
    """

    hamming: HammingConfig
    n_rows: int
    parts: list[list[int]]
    shares: list[list[np.ndarray]]

    @classmethod
    def fit(cls, fingerprints: DataFrame, config: HammingConfig) -> BitPartitioning:
        def compute_gram_matrix(values: np.ndarray) -> np.ndarray:
            bits = np.column_stack(
                [(values[:, None] >> np.arange(N_BITS)) & 1, np.ones(len(values))]
            )
            return (bits.T @ bits).astype(np.int64)

        moments = _aggregate_counts(
            fingerprints, compute_gram_matrix, (N_BITS + 1, N_BITS + 1)
        )
        n_rows = int(moments[-1, -1])
        parts = group_correlated_bits(
            moments / max(n_rows, 1),
            config.n_parts or choose_part_count(n_rows, config),
        )
        runs = [run for part in parts for run in _split_into_runs(part)]

        def compute_histograms(values: np.ndarray) -> np.ndarray:
            return np.stack(
                [
                    np.bincount(
                        _extract_bits(values, run), minlength=1 << _HISTOGRAM_BITS
                    )
                    for run in runs
                ]
            )

        histograms = iter(
            _aggregate_counts(
                fingerprints, compute_histograms, (len(runs), 1 << _HISTOGRAM_BITS)
            )
            / max(n_rows, 1)
        )
        shares = [
            [
                _sum_by_distance(next(histograms), config.max_distance)
                for _ in _split_into_runs(part)
            ]
            for part in parts
        ]
        return cls(config, n_rows, parts, shares)

    def thresholds(self, values: np.ndarray) -> np.ndarray:
        """Return the minimum-cost thresholds, indexed by (part, fingerprint). Runs are assumed to be independent."""
        costs = []
        for part, tables in zip(self.parts, self.shares):
            distance_pmf = np.eye(self.hamming.max_distance + 1, 1)
            for run, table in zip(_split_into_runs(part), tables):
                run_pmf = table[:, _extract_bits(values, run)]
                distance_pmf = np.stack(
                    [
                        (distance_pmf[: e + 1] * run_pmf[e::-1]).sum(axis=0)
                        for e in range(len(run_pmf))
                    ]
                )
            probe_costs = self.hamming.probe_cost * _hamming_ball_sizes(
                len(part), self.hamming.max_distance
            )
            costs.append(
                self.n_rows * distance_pmf.cumsum(axis=0) + probe_costs[:, None]
            )
        return allocate_thresholds(np.stack(costs))[0]

    def probes(self, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row per ``fingerprint`` and each (``part``, ``key``) bucket it must probe."""
        for part_index, (part, thresholds) in enumerate(
            zip(self.parts, self.thresholds(values))
        ):
            for distance in range(thresholds.max(initial=-1) + 1):
                flip_masks = np.array(
                    [
                        _bit_mask(bits)
                        for bits in itertools.combinations(part, distance)
                    ],
                    np.int64,
                )
                queries = values[thresholds >= distance]
                for batch in np.array_split(
                    queries, len(queries) * len(flip_masks) // _PROBE_BATCH_SIZE + 1
                ):
                    keys = ((batch[:, None] ^ flip_masks) & _bit_mask(part)).ravel()
                    part_indices = np.full(len(keys), part_index, np.int32)
                    yield pa.record_batch(
                        {
                            "fingerprint": np.repeat(batch, len(flip_masks)),
                            "part": part_indices,
                            "key": keys,
                        }
                    )


def find_hamming_pairs(
    fingerprints: DataFrame, config: HammingConfig = HammingConfig()
) -> DataFrame:
    """Return each pair within ``max_distance`` once, as ``fingerprint``, ``other`` (the larger value) and ``distance``.

    The input must have a single bigint column, ``fingerprint``, with no nulls or duplicates. It is scanned several times.
    """
    partitioning = BitPartitioning.fit(fingerprints, config)

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from partitioning.probes(batch["fingerprint"].to_numpy())

    probes = materialize(
        fingerprints.mapInArrow(
            generate_probes, "fingerprint bigint, part int, key bigint"
        )
    )
    key_exprs = ", ".join(
        f"fingerprint & {_bit_mask(part)}L" for part in partitioning.parts
    )
    index_entries = fingerprints.selectExpr(
        "fingerprint", f"posexplode(array({key_exprs})) AS (part, key)"
    )
    join_keys = ["part", "key"]
    hot_buckets = SizedFrame.store(
        index_entries.groupBy(*join_keys)
        .count()
        .filter(F.col("count") > config.bucket_rows)
    )
    if hot_buckets.n_rows:
        masks = [
            _hot_bucket_masks(part, config.max_distance) for part in partitioning.parts
        ]
        probes, index_entries = (
            _split_hot_buckets(df, hot_buckets, masks) for df in (probes, index_entries)
        )
        join_keys.append("division")

    distance = F.expr("bit_count(fingerprint ^ other)")
    is_match = F.expr("fingerprint < other") & (distance <= config.max_distance)
    matches = salted_join(
        probes,
        index_entries.withColumnRenamed("fingerprint", "other"),
        join_keys,
        condition=is_match,
    )
    return matches.select("fingerprint", "other", distance.alias("distance")).distinct()


def group_correlated_bits(moments: np.ndarray, n_parts: int) -> list[list[int]]:
    """Partition the bits into evenly sized parts, greedily adding the bit most correlated with the current part.

    ``moments`` holds the mean product of each pair of bits, with the mean of each bit in its last row.
    """
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    std_devs = np.sqrt(np.maximum(np.diag(covariance), np.finfo(float).eps))
    abs_correlation = np.abs(covariance / np.outer(std_devs, std_devs))
    unassigned, parts = list(range(N_BITS)), []
    for size in map(len, np.array_split(unassigned, n_parts)):
        part: list[int] = []
        while len(part) < size:
            part.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, part or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        parts.append(part)
    return parts


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-cost thresholds, indexed by (part, fingerprint), and the total cost per fingerprint.

    ``costs`` is indexed by (part, threshold, fingerprint) for thresholds 0 to d. A threshold of -1 is also allowed and
    has zero cost. The sum of threshold + 1 over all parts must equal d + 1.
    """
    n_parts, budget, n_rows = costs.shape
    padded_costs = np.concatenate([np.zeros((n_parts, 1, n_rows)), costs], axis=1)
    # min_cost[b] is the minimum cost of allocating budget b to the parts so far; allocation[part, b] is that part's share.
    min_cost = np.full((budget + 1, n_rows), np.inf)
    allocation = np.zeros(padded_costs.shape, np.int64)
    min_cost[0] = 0
    for part in range(n_parts):
        for total in range(budget, -1, -1):
            options = min_cost[total::-1] + padded_costs[part, : total + 1]
            min_cost[total], allocation[part, total] = options.min(
                axis=0
            ), options.argmin(axis=0)
    remaining = np.full(n_rows, budget)
    thresholds = np.zeros((n_parts, n_rows), np.int64)
    for part in reversed(range(n_parts)):
        thresholds[part] = allocation[part, remaining, np.arange(n_rows)] - 1
        remaining -= thresholds[part] + 1
    return thresholds, min_cost[budget]


def choose_part_count(n_rows: int, config: HammingConfig) -> int:
    """Return the optimal part count for random fingerprints. More rows need wider parts to limit chance collisions."""

    def estimate_cost(n_parts: int) -> float:
        widths = map(len, np.array_split(range(N_BITS), n_parts))
        costs = [
            _hamming_ball_sizes(width, config.max_distance)
            * (config.probe_cost + n_rows / 2**width)
            for width in widths
        ]
        return allocate_thresholds(np.stack(costs)[:, :, None])[1].item()

    return min(range(1, config.max_distance + 2), key=estimate_cost)


def _split_hot_buckets(
    df: DataFrame, hot_buckets: SizedFrame, masks: Sequence[Sequence[int]]
) -> DataFrame:
    """Add ``division``, which is 0 for normal buckets. Hot-bucket rows are replicated per mask with an extended key."""
    mask_arrays = ", ".join(
        f"array({', '.join(f'{mask}L' for mask in part_masks)})" for part_masks in masks
    )
    explode_expr = f"posexplode(IF(count IS NULL, array(0L), array({mask_arrays})[part])) AS (division, mask)"
    exploded_df = skew_safe_join(df, hot_buckets, ["part", "key"], "left").selectExpr(
        "*", explode_expr
    )
    return exploded_df.selectExpr(
        "fingerprint", "part", "key | (fingerprint & mask) AS key", "division"
    )


def _hot_bucket_masks(part: Sequence[int], max_distance: int) -> list[int]:
    """Return masks over the bits outside ``part``, one for each way of omitting ``max_distance`` segments.

    Segments are interleaved so that correlated bits fall into different segments.
    """
    other_bits = [bit for bit in range(N_BITS) if bit not in part]
    n_segments = max(_HOT_BUCKET_SEGMENTS, max_distance + 1)
    segments = [other_bits[start::n_segments] for start in range(n_segments)]
    return [
        _bit_mask(itertools.chain(*selected))
        for selected in itertools.combinations(segments, n_segments - max_distance)
    ]


def _aggregate_counts(
    fingerprints: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``count_fn`` to each batch of fingerprints and sum the resulting count matrices."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(batch["fingerprint"].to_numpy()) for batch in batches),
            np.zeros(shape, np.int64),
        ).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "n": counts[counts != 0]}
        )

    cell_sums = (
        fingerprints.mapInArrow(sum_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals.put(*(column.to_numpy() for column in cell_sums.columns))
    return totals


def _sum_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """For each (distance, value), sum the histogram over all values at exactly that Hamming distance."""
    values = np.arange(len(histogram))
    table = np.outer(np.eye(max_distance + 1, 1), histogram)
    for bit in range(_HISTOGRAM_BITS):
        table[1:] += table[:-1, values ^ (1 << bit)]
    return table


def _split_into_runs(part: Sequence[int]) -> list[np.ndarray]:
    return np.array_split(part, math.ceil(len(part) / _HISTOGRAM_BITS))


def _extract_bits(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return sum(((values >> bit) & 1) << position for position, bit in enumerate(bits))


def _bit_mask(bits: Iterable[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == N_BITS - 1 else 1 << bit for bit in bits)


def _hamming_ball_sizes(width: int, max_distance: int) -> np.ndarray:
    return np.cumsum(
        [float(math.comb(width, distance)) for distance in range(max_distance + 1)]
    )
