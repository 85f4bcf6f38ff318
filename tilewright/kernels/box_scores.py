"""Scan statistic kernels: find the top-scoring boxes in count cube bands and sample cubes with the same marginals."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def log_likelihood_ratio(
    observed: np.ndarray, expected: np.ndarray, total: float
) -> np.ndarray:
    """Return the Poisson log-likelihood ratio for boxes whose observed count exceeds the expected count."""
    outside_log_ratio = np.log1p(
        (expected - observed) / (total - expected),
        out=np.zeros(len(observed)),
        where=observed < total,
    )
    return (
        observed * np.log(observed / expected) + (total - observed) * outside_log_ratio
    )


def find_best_boxes_in_band(
    summed_area: np.ndarray,
    cumulative_totals: np.ndarray,
    spans: np.ndarray,
    excluded_boxes: Sequence[Sequence[int]],
    min_score: float,
) -> Iterator[tuple[float, ...]]:
    """Yield the best box per duration if it reaches ``min_score``, which is raised to each yielded score.

    Each result is (score, first column, last column, first step, last step, observed, expected).

    ``summed_area`` is the band's summed-area table over columns and time steps, and ``cumulative_totals`` is the
    cumulative count of the whole cube over time, both with a leading 0. ``spans`` holds the first and last columns of
    the candidates. Boxes that overlap ``excluded_boxes`` are skipped. Ties go to the narrowest box, then to the first.

    An excess s over an expected count e scores at most (e + s) ln(1 + s / e) - s + s^2 / (total - e), and the first two
    terms sum to at most s^2 / (2e). These bounds prune most spans by their maximum excess over all durations, and most
    of the rest by their maximum excess for the current duration.
    """
    total = cumulative_totals[-1]
    by_step = np.ascontiguousarray(summed_area.T)
    span_totals = by_step[-1, spans[1] + 1] - by_step[-1, spans[0]]
    centred = by_step - np.outer(cumulative_totals / total, by_step[-1])
    excess = centred.take(spans[1] + 1, axis=1) - centred.take(spans[0], axis=1)
    tolerance = 1e-12 * total
    excess_bound, running_min = np.zeros((2, len(span_totals)))
    for step_excess in excess:
        excess_bound = np.maximum(excess_bound, step_excess - running_min)
        running_min = np.minimum(running_min, step_excess)
    excess_bound = np.square(excess_bound + tolerance) / np.maximum(span_totals, 1)
    # The smallest non-empty time step is a lower bound on the share of events in any period and in its complement.
    if (
        1.5 * excess_bound.max(initial=0) * total
        < min_score * np.diff(np.unique(cumulative_totals)).min()
    ):
        return

    for duration in range(1, len(cumulative_totals)):
        period_totals = cumulative_totals[duration:] - cumulative_totals[:-duration]
        shares = period_totals[(0 < period_totals) & (period_totals < total)] / total
        if not len(shares):
            continue
        min_share, max_share = shares.min(), shares.max()
        min_expected_outside = total - max_share * by_step[-1, -1]
        candidates = np.flatnonzero(
            (
                excess_bound * (0.5 / min_share + span_totals / min_expected_outside)
                >= min_score
            )
            & (span_totals > 0)
        )
        if not len(candidates):
            continue
        candidate_excess = excess.take(candidates, axis=1)
        e = min_share * span_totals[candidates]
        s = (candidate_excess[duration:] - candidate_excess[:-duration]).max(
            axis=0, initial=0
        ) + tolerance
        first, last = spans[
            :,
            candidates[
                (e + s) * np.log1p(s / e) - s + s * s / min_expected_outside
                >= min_score
            ],
        ]
        if not len(first):
            continue

        prefix_sums = summed_area[last + 1] - summed_area[first]
        starts = np.arange(len(period_totals))
        observed = prefix_sums[:, duration:] - prefix_sums[:, :-duration]
        marginal_products = prefix_sums[:, -1:] * period_totals
        is_eligible = observed * total > marginal_products
        for first_column, last_column, first_step, last_step in excluded_boxes:
            overlaps_in_time = (starts <= last_step) & (starts + duration > first_step)
            is_eligible[
                np.ix_(
                    (first <= last_column) & (last >= first_column), overlaps_in_time
                )
            ] = False
        scores = log_likelihood_ratio(
            observed[is_eligible], marginal_products[is_eligible] / total, total
        )
        if len(scores) and scores.max() >= min_score:
            min_score = scores.max()
            span, start = np.argwhere(is_eligible)[scores == min_score].T
            best_idx = np.lexsort((start, first[span], (last - first)[span]))[0]
            span, start = span[best_idx], start[best_idx]
            bounds = first[span], last[span], start, start + duration - 1
            yield min_score, *bounds, observed[span, start], marginal_products[
                span, start
            ] / total


def find_tight_spans(
    first_row: np.ndarray, last_row: np.ndarray, band_totals: np.ndarray
) -> np.ndarray:
    """Return the first and last columns of rectangles with events on all four edges, given per-column totals.

    Any other rectangle has the same score as a smaller one, so it can be skipped.
    """
    nonempty_columns = np.flatnonzero(band_totals)
    spans = nonempty_columns[np.array(np.triu_indices(len(nonempty_columns)))]
    for row in (first_row, last_row):
        prefix_sums = np.append(0, np.cumsum(row))
        spans = spans[:, prefix_sums[spans[1] + 1] > prefix_sums[spans[0]]]
    return spans


def sample_permuted_counts(
    location_totals: np.ndarray, step_totals: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return counts by location and time step after a uniformly random permutation of the events' time steps.

    Works for any number of events. Each step samples its events without replacement: a binomial draw selects a uniformly
    random subset of about the right size, then any shortfall is drawn from the rest and any surplus is put back.
    """
    counts = np.zeros((len(location_totals), len(step_totals)), np.int64)
    remaining = location_totals.copy()
    for step_counts, n_needed in zip(counts.T, step_totals):
        pool = remaining
        while n_needed:
            sample = rng.binomial(pool, n_needed / pool.sum())
            if sample.sum() > n_needed:
                pool = sample
            else:
                step_counts += sample
                pool = pool - sample
                n_needed = n_needed - sample.sum()
        remaining = remaining - step_counts
    return counts
