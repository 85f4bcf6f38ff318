"""Flag documents that are too short, too repetitive, or statistical outliers for their language and source.

Outliers are detected with a minimum covariance determinant (MCD) estimate per group: the mean and covariance of the
most concentrated subset of its statistics vectors, which is robust to outliers outside that subset. It is fitted with
concentration steps (Rousseeuw and Van Driessen, 1999), initialised at the median and run over all documents. The
covariance is regularised (Boudt et al., 2020), since most clean texts have identical values for statistics such as
the symbol ratio.
"""

from __future__ import annotations

import itertools
import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewright.llm.arrays import list_array_from_buffers
from tilewright.llm.columns import (
    group_key,
    text_or_empty,
    unused_column_name,
    with_batch_columns,
    with_struct_fields,
)
from tilewright.llm.lookups import lookup_join
from tilewright.llm.text_statistics import (
    COUNT_NAMES,
    STATISTIC_NAMES,
    statistic_vectors,
    text_counts,
)
from tilewright.llm.words import TokenizedTexts
from tilewright.plans.joins import SizedFrame, skew_safe_join

log = logging.getLogger(__name__)

_N_STATISTICS = len(STATISTIC_NAMES)
_COVARIANCE_INDEX_PAIRS = list(
    itertools.combinations_with_replacement(range(_N_STATISTICS), 2)
)
_ESTIMATE_SCHEMA = (
    "struct<center: array<double>, whitening: array<double>, log_determinant: double>"
)
_BINS_PER_OCTAVE = 16


@dataclass(frozen=True)
class OutlierRules:
    """Thresholds for the base quality rules and settings for outlier detection.

    ``support`` is the fraction of each group used for its MCD estimate. ``least_spreads`` are the standard deviations
    that regularise the covariance, one per entry of ``STATISTIC_NAMES``. They are larger for the repetition statistics,
    because good texts occasionally repeat a line and the base rules already limit repetition. ``tail`` is the fraction
    of documents rejected from a normally distributed group. Fitting stops when no group's log-determinant decreases by
    more than ``tolerance``, or with a warning after ``max_steps``.
    """

    by: tuple[str, ...] = ("lang", "source")
    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.6
    least_spreads: tuple[float, ...] = (0.08, 0.04, 0.2, 0.2, 0.1, 0.05)
    tail: float = 1e-6
    tolerance: float = 0.01
    max_steps: int = 12

    def __post_init__(self) -> None:
        spreads_valid = (
            len(self.least_spreads) == _N_STATISTICS and min(self.least_spreads) > 0
        )
        if not (
            spreads_valid
            and 0.5 <= self.support < 1
            and 0 < self.tail < 1
            and self.max_steps > 0
        ):
            raise ValueError(f"invalid rules: {self}")


def evaluate_quality_rules(
    documents: DataFrame, rules: OutlierRules = OutlierRules()
) -> DataFrame:
    """Apply ``with_text_statistics`` and then ``with_verdicts``. Texts are read twice and never shuffled."""
    return with_verdicts(with_text_statistics(documents), rules)


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """Add the ``text_counts`` columns and the ``statistics`` vector for each full text. Null is treated as empty."""

    def compute_statistics(texts: pa.Array) -> dict[str, object]:
        words = TokenizedTexts.of(texts)
        _, positions = words.distinct()
        counts = text_counts(texts, words, positions)
        return {
            **counts,
            "statistics": list_array_from_buffers(
                statistic_vectors(counts).ravel(),
                np.arange(len(texts) + 1) * _N_STATISTICS,
            ),
        }

    schema = ", ".join(
        [*(f"{name} bigint" for name in COUNT_NAMES), "statistics array<double>"]
    )
    return with_batch_columns(documents, compute_statistics, [text_or_empty()], schema)


def with_verdicts(
    stats_df: DataFrame, rules: OutlierRules = OutlierRules()
) -> DataFrame:
    """Add ``base_failed``, the Mahalanobis ``distance`` from the group's MCD estimate, and ``kept``.

    Expects the output of ``with_text_statistics``. Null and empty texts fail the base rules. Failing documents are
    excluded from the fit, and ``distance`` is null if every document in the group fails. A null language or source is
    a regular group key. Duplicate rows get the same result. A document is kept if it is the only one in its group or
    lies exactly at the threshold. Empty input gives empty output. Other columns are preserved unless their names
    collide with an output column.
    """
    key = group_key(*rules.by)
    estimate_col = unused_column_name(stats_df)
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    estimates = fit_mcd_estimates(
        stats_df.filter(~base_failed).select(key.alias("key"), "statistics"), rules
    )
    joined = lookup_join(
        stats_df,
        key,
        estimates.narrowed(
            estimates.rows.select("key", F.col("estimate").alias(estimate_col))
        ),
    )
    squared_distance = _squared_mahalanobis_distance(estimate_col)
    is_kept = ~base_failed & (
        squared_distance <= chi_square_quantile(1 - rules.tail, _N_STATISTICS)
    )
    verdict = F.struct(
        base_failed.alias("base_failed"),
        F.sqrt(squared_distance).alias("distance"),
        is_kept.alias("kept"),
    )
    return with_struct_fields(joined, verdict).drop(estimate_col)


def fit_mcd_estimates(
    vectors: DataFrame, rules: OutlierRules = OutlierRules()
) -> SizedFrame:
    """Fit an MCD ``estimate`` per ``key`` from rows of ``key`` and ``statistics``.

    Vectors are deduplicated first so that a heavily duplicated text cannot dominate the fit. Each step is a single
    aggregation: vectors are summed in narrow bins by distance from the current centre, and the next estimate is
    computed from each group's small set of bins.
    """
    vectors = SizedFrame.store(vectors.distinct()).rows
    # Round to two decimals to limit the number of distinct values the exact median holds in memory.
    medians = F.array(
        *(F.median(F.round(F.col("statistics")[i], 2)) for i in range(_N_STATISTICS))
    )
    initial_whitening = F.lit(
        (np.eye(_N_STATISTICS) / rules.least_spreads).ravel().tolist()
    )
    initial_estimate = F.struct(medians, initial_whitening, F.lit(math.inf)).cast(
        _ESTIMATE_SCHEMA
    )
    estimates = SizedFrame.store(
        vectors.groupBy("key").agg(initial_estimate.alias("estimate"))
    )
    for _ in range(rules.max_steps):
        estimates = SizedFrame.store(_run_concentration_step(vectors, estimates, rules))
        unconverged = estimates.rows.filter(F.col("gain") > rules.tolerance)
        if unconverged.isEmpty():
            return estimates
    log.warning(
        "the estimates of %d groups were still changing after %d steps",
        unconverged.count(),
        rules.max_steps,
    )
    return estimates


def _run_concentration_step(
    vectors: DataFrame, estimates: SizedFrame, rules: OutlierRules
) -> DataFrame:
    """Refit each group on the ``rules.support`` fraction of its vectors closest to the current estimate."""
    # Correct for the covariance being underestimated when only the central part of a normal distribution is used.
    consistency_factor = rules.support / chi_square_cdf(
        chi_square_quantile(rules.support, _N_STATISTICS), _N_STATISTICS + 2
    )

    def estimate_from_bins(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("shell")
        counts = bins["n"].to_numpy()
        n_support = math.ceil(rules.support * counts.sum())
        weights = (
            np.clip((n_support - np.cumsum(counts) + counts) / counts, 0, 1) / n_support
        )
        center, products = np.split(
            weights @ np.array(bins["sums"].to_pylist()), [_N_STATISTICS]
        )
        moments = np.zeros((_N_STATISTICS, _N_STATISTICS))
        moments[np.triu_indices(_N_STATISTICS)] = moments.T[
            np.triu_indices(_N_STATISTICS)
        ] = products
        covariance = (
            consistency_factor * (moments - np.outer(center, center))
            + np.diag(rules.least_spreads) ** 2
        )
        log_determinant = np.linalg.slogdet(covariance)[1]
        whitening = np.linalg.inv(np.linalg.cholesky(covariance)).ravel()
        estimate = pa.table(
            {
                "center": [center],
                "whitening": [whitening],
                "log_determinant": [log_determinant],
            }
        )
        gain = bins["earlier"][0].as_py() - log_determinant
        return pa.table(
            {
                "key": bins["key"][:1],
                "estimate": estimate.to_struct_array(),
                "gain": [gain],
            }
        )

    terms = [f"statistics[{i}]" for i in range(_N_STATISTICS)] + [
        f"statistics[{i}] * statistics[{j}]" for i, j in _COVARIANCE_INDEX_PAIRS
    ]
    distance_bin = F.floor(
        _BINS_PER_OCTAVE * F.log2(1 + _squared_mahalanobis_distance("estimate"))
    )
    bins = (
        skew_safe_join(vectors, estimates, ["key"])
        .groupBy("key", distance_bin.alias("shell"))
        .agg(
            F.count("*").alias("n"),
            F.expr(f"array({', '.join(f'sum({term})' for term in terms)})").alias(
                "sums"
            ),
            F.min("estimate.log_determinant").alias("earlier"),
        )
    )
    return bins.groupBy("key").applyInArrow(
        estimate_from_bins, f"key string, estimate {_ESTIMATE_SCHEMA}, gain double"
    )


def _squared_mahalanobis_distance(estimate_col: str) -> Column:
    """Return the squared norm of the centred, whitened statistics.

    The whitening matrix is lower triangular and stored in row-major order.
    """

    def whitened_component_sql(i: int) -> str:
        return " + ".join(
            f"{estimate_col}.whitening[{i * _N_STATISTICS + j}] * (statistics[{j}] - {estimate_col}.center[{j}])"
            for j in range(i + 1)
        )

    return F.expr(
        " + ".join(f"pow({whitened_component_sql(i)}, 2)" for i in range(_N_STATISTICS))
    )


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF at a positive value using the series expansion of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    exponents = (shape + k for k in range(int(2 * half_value) + 100))
    return math.fsum(
        math.exp(
            exponent * math.log(half_value) - half_value - math.lgamma(exponent + 1)
        )
        for exponent in exponents
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high
