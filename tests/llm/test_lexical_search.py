"""Tests for BM25 search against a brute-force reference that scores every item-document pair."""

import math
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, VOCABULARY, with_passthrough_columns
from tests.support import assert_same_rows, make_df
from tilewright.llm import queries
from tilewright.llm.lexical_search import RankingConfig, SharingGraph, search_documents

ITEMS = "item_id bigint, text string"
TEXTS = "doc_id bigint, text string"


def terms(text):
    return [
        term.encode().lower()
        for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def brute_force_search(items, documents, k, ranking):
    doc_term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in documents if terms(text)
    ]
    n_terms = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)
    terms_by_item = defaultdict(set)
    for item_id, text in items:
        terms_by_item[item_id].update(terms(text))

    def bm25_score(query_terms, tf):
        length_norm = (
            100
            - ranking.b_percent
            + ranking.b_percent * tf.total() * len(doc_term_freqs) // n_terms
        )
        return sum(
            math.floor(
                1000
                * math.log((2 * len(doc_term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * tf[term] // (1000 * tf[term] + ranking.k1_tenths * length_norm))
            for term in query_terms & tf.keys()
        )

    for item_id, query_terms in terms_by_item.items():
        hits = sorted(
            (-bm25_score(query_terms, tf), doc_id is None, doc_id)
            for doc_id, tf in doc_term_freqs
        )[:k]
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(hits, 1)
            if neg_score
        )


def make_skewed_text(rng, n_words):
    words = rng.choices(
        VOCABULARY[:300], [1 / rank for rank in range(1, 301)], k=n_words
    )
    return "".join(
        rng.choice([word, word.upper()]) + rng.choice([" ", ", ", "_", "\n"])
        for word in words
    )


@pytest.mark.parametrize(
    "ranking",
    [
        RankingConfig(),
        RankingConfig(k1_tenths=12, b_percent=75, batch_items=20, max_shared_sets=3),
    ],
)
def test_search_matches_brute_force_on_edge_case_rows(spark, ranking):
    rng = random.Random(0)
    texts = [
        make_skewed_text(rng, rng.randrange(1, 80)) for _ in range(200)
    ] + EDGE_CASE_TEXTS
    texts += [texts[0]] * 100 + [
        make_skewed_text(rng, 300_000) + "needle",
        "ÉCOLE école a1b 1_2",
    ]
    documents = [
        *enumerate(texts),
        (3, texts[3]),
        (4, "another text"),
        (None, texts[5]),
        (None, "needle needle"),
    ]
    query_texts = (
        [make_skewed_text(rng, 12) for _ in range(30)]
        + texts[:6] * 2
        + EDGE_CASE_TEXTS
        + ["unheard", "ÉCOLE"]
    )
    items = [*enumerate(query_texts), (0, "needle"), (None, "another"), (None, "a1b")]

    result_df = search_documents(
        with_passthrough_columns(make_df(spark, ITEMS, items), "terms", "doc_id"),
        with_passthrough_columns(
            make_df(spark, TEXTS, documents), "score", "length", "item_id"
        ).repartition(3),
        k=5,
        ranking=ranking,
    )
    assert_same_rows(
        result_df.collect(), brute_force_search(items, documents, 5, ranking)
    )


@pytest.mark.parametrize(
    "items, documents",
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, "a")], [(1, None), (2, "?")])],
)
def test_returns_no_rows_without_items_or_searchable_documents(spark, items, documents):
    result_df = search_documents(
        make_df(spark, ITEMS, items), make_df(spark, TEXTS, documents), k=3
    )
    assert (
        result_df.columns == ["item_id", "rank", "doc_id", "score"]
        and not result_df.collect()
    )


def test_term_in_every_document_of_large_corpus_scores_zero(spark):
    documents = make_df(spark, TEXTS, [(doc_id, "the") for doc_id in range(1000)])
    assert not search_documents(
        make_df(spark, ITEMS, [(1, "The")]), documents, k=3
    ).collect()


def test_sharing_graph_nests_sets_and_reduces_additions_without_changing_scores():
    rng = np.random.default_rng(0)
    has_term = rng.random((60, 40)) < 0.1
    has_term[:, :8], has_term[:30, 8:16], has_term[0] = True, True, True
    graph = SharingGraph.mine(*np.nonzero(has_term), np.full(40, 0.5), max_sets=100)
    assert any((targets >= graph.n_items).any() for targets in graph.set_targets)
    assert np.diff(graph.term_offsets)[:8].tolist() == [1] * 8
    assert (
        len(graph.term_targets) + sum(map(len, graph.set_targets)) < has_term.sum() / 2
    )

    term_scores = rng.integers(0, 10**12, (25, 40)) * (rng.random((25, 40)) < 0.5)
    postings = np.nonzero(term_scores)
    assert np.array_equal(
        graph.item_scores(*postings, term_scores[postings], 25),
        has_term @ term_scores.T,
    )


def test_benchmark_query_matches_reference_sql(spark, sample_tables):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(
                f"{sample_tables}/{table_name}.parquet"
            ).create_view(table_name)
        expected = connection.sql(queries.BENCHMARK_MATCHES_SQL).fetchall()
    result_df = queries.benchmark_matches(spark, sample_tables)
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result_df.collect(), expected)
