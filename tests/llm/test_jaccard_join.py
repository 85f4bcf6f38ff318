import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_passthrough_columns_unchanged,
    make_documents,
    prose,
    with_passthrough_columns,
    split_words,
)
from tests.support import make_df, collect_sorted
from tilewright.llm import jaccard_join, queries
from tilewright.llm.jaccard_join import (
    JaccardJoin,
    SimilarityConfig,
    TileBatch,
    drop_near_duplicates,
)
from tilewright.llm.shingles import exact_jaccard
from tilewright.llm.toxicity import TrainingConfig
from tilewright.llm.words import TokenizedTexts


def shingles(text):
    words = split_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_links(texts):
    shingles_by_id = {
        doc_id: shingle_set
        for doc_id, text in texts.items()
        if (shingle_set := shingles(text))
    }
    for a, b in itertools.combinations(sorted(shingles_by_id), 2):
        if (
            not shingles_by_id[a].isdisjoint(shingles_by_id[b])
            and (
                jaccard := len(shingles_by_id[a] & shingles_by_id[b])
                / len(shingles_by_id[a] | shingles_by_id[b])
            )
            >= 0.8
        ):
            yield a, b, jaccard


def brute_force_classes(texts):
    neighbours, cluster_ids = defaultdict(set), {}
    for a, b, _ in brute_force_links(texts):
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root_id in sorted(texts):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in cluster_ids:
                cluster_ids[doc_id] = root_id
                stack += neighbours[doc_id]
    return [
        (doc_id, cluster_ids[doc_id], len(neighbours[doc_id]))
        for doc_id in sorted(texts)
    ]


def replace_random_words(text, seed, n_changes):
    rng = random.Random(seed)
    words = split_words(text)
    for position in rng.sample(range(len(words)), n_changes):
        words[position] = f"new{seed}"
    return " ".join(words)


def stretch(first, n_shingles):
    return " ".join(f"w{i}" for i in range(first, first + n_shingles + 4))


@pytest.fixture(scope="module")
def texts():
    near_duplicates = [
        replace_random_words(prose(0), seed, seed % 4) for seed in range(60)
    ]
    chain = [stretch(10 * i, 90) for i in range(12)]
    below_threshold = [stretch(1000, 100), stretch(1000, 79)]
    long_texts = [prose(1, 400_000), prose(1, 400_000) + " end"]
    short_texts = [None, None, "", "", " ", "a b", "a\tb ", "a b", "A b", "a b c"]
    return dict(
        enumerate(
            near_duplicates
            + chain
            + below_threshold
            + long_texts
            + short_texts
            + [prose(seed) for seed in range(2, 20)]
        )
    )


def test_signature_match_rate_estimates_jaccard_similarity():
    paired_texts = [
        text
        for i in range(300)
        for text in (stretch(1000 * i, 90), stretch(1000 * i + 10, 90))
    ]
    signatures = SimilarityConfig().signatures(
        TokenizedTexts.of(pa.array(paired_texts))
    )
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(
        0.8, abs=0.01
    ) and match_rates.std() == pytest.approx(0.0316, abs=0.005)


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), TrainingConfig().near_copies],
    ids=lambda config: str(config.threshold),
)
def test_pairs_at_threshold_share_an_lsh_band(similarity):
    shift = round(90 * (1 - similarity.threshold) / (1 + similarity.threshold))
    text_spans = [
        (1000 * i + start, 90 + similarity.shingle_words - 5)
        for i in range(500)
        for start in (0, shift)
    ]
    signatures = similarity.signatures(
        TokenizedTexts.of(pa.array(itertools.starmap(stretch, text_spans), pa.string()))
    )
    matches = (signatures[::2] == signatures[1::2])[
        :, : similarity.n_bands * similarity.band_size
    ]
    assert (
        matches.reshape(500, similarity.n_bands, -1).all(axis=2).any(axis=1).mean()
        >= 0.99
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from("aab"), min_size=1, max_size=40).map(" ".join),
        min_size=2,
        max_size=7,
    )
)
def test_exact_jaccard_matches_set_based_reference(phrases):
    left, right = np.triu_indices(len(phrases), 1)
    expected = [
        len(a & b) / len(a | b)
        for a, b in itertools.combinations(map(shingles, phrases), 2)
    ]
    assert (
        exact_jaccard(TokenizedTexts.of(pa.array(phrases)), 5, left, right).tolist()
        == expected
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    similarity = SimilarityConfig()
    assert similarity.posterior(0, 0) == pytest.approx(0.2) and similarity.posterior(
        1, 1
    ) == pytest.approx(0.36)
    signatures = similarity.signatures(
        TokenizedTexts.of(pa.array([stretch(0, 90), stretch(10, 90), stretch(50, 90)]))
    )
    tiles = TileBatch(
        None, first_partner=np.array([1, 2, 3]), n_partners=np.array([2, 1, 0])
    )
    [(left, right)] = tiles.survivors(
        signatures, similarity.look_size, similarity.least_matches()
    )
    assert list(zip(left, right)) == [(0, 1)]


@pytest.mark.usefixtures("as_if_huge")
def test_pairs_and_clusters_match_brute_force_across_many_tiles(spark, texts):
    join = JaccardJoin(
        make_documents(spark, texts.values()), SimilarityConfig(block_rows=8)
    )
    assert collect_sorted(join.classes()) == brute_force_classes(texts)
    min_id_by_text = {text: doc_id for doc_id, text in reversed(texts.items())}
    assert collect_sorted(join.members()) == [
        (i, min_id_by_text[text] if split_words(text) else i)
        for i, text in texts.items()
    ]
    assert collect_sorted(join.pairs()) == list(
        brute_force_links({doc_id: text for text, doc_id in min_id_by_text.items()})
    )


@pytest.mark.usefixtures("as_if_huge")
def test_large_clusters_keep_all_pairs_and_leaf_members(spark):
    """Each leaf text matches a single cluster member. The false candidates share its LSH buckets but match nothing."""
    cluster = [
        replace_random_words(prose(0, 200), seed, 1 + seed % 2) for seed in range(150)
    ]
    other_cluster = [replace_random_words(prose(1), seed, 1) for seed in range(100)]
    leaf_texts = [
        f"{text} {stretch(100 * i, 44)}" for i, text in enumerate(cluster[:20])
    ]
    false_candidates = [
        replace_random_words(prose(0, 200), seed, 8) for seed in range(500, 520)
    ]
    texts = dict(
        enumerate(
            [
                *leaf_texts,
                *false_candidates,
                *cluster,
                *other_cluster,
                *cluster[:3],
                None,
                "",
                prose(2),
            ]
        )
    )
    join = JaccardJoin(
        make_documents(spark, texts.values()), SimilarityConfig(block_rows=8)
    )
    expected = brute_force_classes(texts)
    assert collect_sorted(join.groups()) == [row[:2] for row in expected]
    assert collect_sorted(join.classes()) == expected
    min_id_by_text = {text: doc_id for doc_id, text in reversed(texts.items())}
    assert collect_sorted(join.pairs()) == list(
        brute_force_links({doc_id: text for text, doc_id in min_id_by_text.items()})
    )


def test_deduplicating_large_cluster_shuffles_bounded_rows_per_text(spark, monkeypatch):
    original_in_tiles = jaccard_join._in_tiles
    shuffled_row_counts = []

    def counting_in_tiles(df, *args):
        shuffled_row_counts.append(df.count())
        return original_in_tiles(df, *args)

    monkeypatch.setattr(jaccard_join, "_in_tiles", counting_in_tiles)
    cluster_df = make_documents(
        spark, [replace_random_words(prose(0), seed, 1) for seed in range(2000)]
    )
    assert collect_sorted(
        drop_near_duplicates(cluster_df, SimilarityConfig(block_rows=16)), "doc_id"
    ) == [(0,)]
    assert sum(shuffled_row_counts) < 20 * 2000


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    expected = [
        (1, prose(0), None, None),
        (3, "a", None, "x"),
        (3, "b", None, "x"),
        (4, None, None, None),
    ]
    expected += [(None, prose(1), None, None)]
    duplicates = [
        expected[0],
        expected[-1],
        (2, replace_random_words(prose(0), 0, 1), "xx", "y"),
        (None, prose(0), None, None),
    ]
    rows = drop_near_duplicates(
        with_passthrough_columns(
            make_df(spark, DOCUMENTS_SCHEMA, duplicates + expected),
            "class_id",
            "digest",
        )
    ).collect()
    assert Counter(row[:4] for row in rows) == Counter(expected)
    assert_passthrough_columns_unchanged(rows)


def test_rows_with_duplicate_or_null_ids_are_clustered_by_text(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (2, "b"), (2, "c"), (None, "d")]
    actual = collect_sorted(
        JaccardJoin(make_df(spark, "doc_id bigint, text string", rows)).classes()
    )
    assert Counter(row for row in actual if row[2]) == {(1, 1, 2): 2, (None, 1, 2): 1}
    assert (
        Counter(row[0] for row in actual) == Counter(row[0] for row in rows)
        and len({row[1] for row in actual}) == 4
    )


def test_empty_input_returns_no_clusters(spark):
    assert JaccardJoin(make_documents(spark, [])).classes().isEmpty()


def test_near_duplicate_classes_match_brute_force(spark, sample_tables):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_tables}/documents.parquet").to_pylist()
    }
    assert collect_sorted(
        queries.near_duplicate_classes(spark, sample_tables)
    ) == brute_force_classes(texts)
