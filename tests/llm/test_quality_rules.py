"""The low-quality texts in these tests are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_passthrough_columns_unchanged,
    prose,
    with_passthrough_columns,
    split_words,
)
from tests.support import make_df, collect_sorted
from tilewright.llm import queries
from tilewright.llm.quality_rules import (
    OutlierRules,
    chi_square_cdf,
    chi_square_quantile,
    fit_mcd_estimates,
    evaluate_quality_rules,
    with_verdicts,
)
from tilewright.llm.text_statistics import text_counts
from tilewright.llm.words import TokenizedTexts

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "b ", "\n", "é#", "\r", "\u00a0"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_text_counts_match_reference(texts):
    array = pa.array(texts)
    words = TokenizedTexts.of(array)
    _, positions = words.distinct()
    counts = text_counts(array, words, positions)
    assert list(zip(*(counts[name] for name in BASE_COUNTS))) == list(
        map(plain_counts, texts)
    )


def test_chi_square_quantiles_match_published_values():
    assert [round(chi_square_quantile(p, 6), 3) for p in (0.5, 0.975, 0.999)] == [
        5.348,
        14.449,
        22.458,
    ]


def test_mcd_estimate_is_robust_to_outliers_and_duplicates(spark):
    rng = np.random.default_rng(0)
    scatter = np.eye(6) * 0.2 + 0.8
    inliers = rng.multivariate_normal(np.arange(6), scatter, 4000)
    vectors = np.vstack(
        [inliers, rng.normal(9, 0.1, (2000, 6)), np.full((20_000, 6), -30.0)]
    )
    vectors_df = spark.createDataFrame(
        pa.table({"key": ["all"] * len(vectors), "statistics": vectors.tolist()})
    )
    estimate = (
        fit_mcd_estimates(vectors_df, OutlierRules(least_spreads=(0.01,) * 6))
        .rows.first()
        .estimate
    )
    whitening = np.reshape(estimate.whitening, (6, 6))
    estimated_scatter = np.linalg.inv(whitening.T @ whitening)
    assert estimate.center == pytest.approx(np.arange(6), abs=0.15)
    assert estimated_scatter / estimated_scatter.diagonal().mean() == pytest.approx(
        scatter, abs=0.1
    )


def test_distances_and_verdicts_match_reference_concentration_steps(spark):
    rng = np.random.default_rng(1)
    rules = OutlierRules(by=(), tolerance=1e-4)
    vectors = np.vstack([rng.normal(0, 0.05, (700, 6)), rng.normal(0.3, 0.3, (300, 6))])
    consistency_factor = rules.support / chi_square_cdf(
        chi_square_quantile(rules.support, 6), 8
    )
    center = np.median(vectors.round(2), axis=0)
    scatter = np.diag(rules.least_spreads) ** 2
    for _ in range(30):
        squared_distances = (
            (vectors - center) @ np.linalg.inv(scatter) * (vectors - center)
        ).sum(axis=1)
        inliers = vectors[squared_distances.argsort()[:600]]
        center = inliers.mean(axis=0)
        scatter = (
            consistency_factor * np.cov(inliers.T, bias=True)
            + np.diag(rules.least_spreads) ** 2
        )

    statistics_df = spark.createDataFrame(
        pa.table({"doc_id": range(1000), "statistics": vectors.tolist()})
    )
    verdicts_df = with_verdicts(
        statistics_df.selectExpr("*", "99 AS n_words", "0 AS n_repeat_words"), rules
    )
    _, distances, is_kept = zip(
        *collect_sorted(verdicts_df, "doc_id", "distance", "kept")
    )
    assert distances == pytest.approx(np.sqrt(squared_distances), rel=0.02, abs=0.02)
    assert (
        np.mean(
            is_kept == (squared_distances <= chi_square_quantile(1 - rules.tail, 6))
        )
        > 0.995
        > np.mean(is_kept)
    )


def test_fit_logs_non_convergence_at_max_steps(spark, caplog):
    vectors_df = spark.createDataFrame(
        pa.table({"key": ["all"], "statistics": [[0.0] * 6]})
    )
    fit_mcd_estimates(vectors_df, OutlierRules(max_steps=1))
    assert "1 groups were still changing after 1 steps" in caplog.text


def test_outliers_are_detected_per_language_and_source(spark):
    lowercase_rows = [(i, prose(i), "xx", None) for i in range(30)]
    uppercase_rows = [(100 + i, prose(i).upper(), None, "xx") for i in range(30)]
    outliers = [(200, prose(99).upper(), "xx", None), (201, prose(99), None, "xx")]
    outliers += [(202, prose(7).replace(" ", "### "), "xx", None)]
    long_text = prose(5, 400_000).replace("\n", " ")
    valid_edge_cases = [
        (300, prose(1).upper(), "alone", "alone"),
        (None, long_text, "xx", None),
        lowercase_rows[0],
    ]
    base_failures = [
        (400 + i, text, "xx", "scraps")
        for i, text in enumerate([*EDGE_CASE_TEXTS, "buy it now " * 40])
    ]
    input_rows = (
        lowercase_rows + uppercase_rows + outliers + valid_edge_cases + base_failures
    )
    rows = evaluate_quality_rules(
        with_passthrough_columns(
            make_df(spark, DOCUMENTS_SCHEMA, input_rows),
            "kept",
            "N_WORDS",
            "statistics",
        )
    ).collect()
    assert Counter(row.doc_id for row in rows if row.kept) == Counter(
        row[0] for row in lowercase_rows + uppercase_rows + valid_edge_cases
    )
    assert {row.doc_id for row in rows if row.base_failed and row.distance is None} == {
        row[0] for row in base_failures
    }
    assert all(row.kept is not None for row in rows) and len(rows) == len(input_rows)
    assert_passthrough_columns_unchanged(rows)


def test_empty_input_returns_no_verdicts(spark):
    assert evaluate_quality_rules(make_df(spark, DOCUMENTS_SCHEMA, [])).isEmpty()


def test_quality_verdicts_match_reference_counts_and_labels(spark, sample_tables):
    documents, labels = (
        pq.read_table(f"{sample_tables}/{name}.parquet").to_pylist()
        for name in ("documents", "labels")
    )
    rows_by_id = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, sample_tables).collect()
    }
    assert {i: row[1:6] for i, row in rows_by_id.items()} == {
        row["doc_id"]: plain_counts(row["text"]) for row in documents
    }
    for quality in (0, 1):
        labeled_rows = [
            rows_by_id[label["doc_id"]]
            for label in labels
            if label["quality"] == quality
        ]
        assert (
            np.mean(
                [row.kept == quality for row in labeled_rows if not row.base_failed]
            )
            >= 0.95
        )
