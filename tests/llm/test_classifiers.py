"""Tests for the quality and toxicity classifiers. The "toxic" words are synthetic nonsense words."""

import itertools
import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_passthrough_columns_unchanged,
    make_documents,
    prose,
    with_passthrough_columns,
    split_words,
)
from tests.support import make_df, collect_sorted
from tilewright.llm import queries, toxicity
from tilewright.llm.labelled import (
    collect_up_to_bytes,
    sample_deduplicated_documents,
    sample_labelled_documents,
)
from tilewright.llm.quality_classifier import (
    FactorisationMachine,
    SparseFeatures,
    train_quality_model,
    with_quality_scores,
)
from tilewright.llm.text_statistics import statistic_vectors, text_counts
from tilewright.llm.toxicity import (
    TrainingConfig,
    train_toxicity_model,
    with_toxicity_scores,
)
from tilewright.llm.words import TokenizedTexts

TOXIC_WORDS = ["zorgnix", "Blarp!", "quazzle,", "WUMPF"]


def insulting(seed):
    rng = random.Random(seed)
    words = prose(seed).split()
    for position in rng.sample(range(len(words)), 3):
        words[position] = rng.choice(TOXIC_WORDS)
    return " ".join(words)


def make_near_duplicates(text, n_copies, n_edits):
    """Yield copies of ``text``, each with ``n_edits`` words replaced by synthetic junk words."""
    rng, words = random.Random(0), text.split()
    for copy_index in range(n_copies):
        edit_positions = rng.sample(range(len(words)), n_edits)
        yield " ".join(
            f"junk{copy_index}x{i}" if i in edit_positions else word
            for i, word in enumerate(words)
        )


def make_labelled_documents(spark, toxic_texts, clean_texts):
    labels = [
        (i, int(i < len(toxic_texts)))
        for i in range(len(toxic_texts) + len(clean_texts))
    ]
    return make_documents(spark, toxic_texts + clean_texts), make_df(
        spark, LABELS_SCHEMA, labels
    )


def held_out_labels_and_predictions(predictions_df, data_dir, label_col):
    rows_by_id = {row.doc_id: row for row in predictions_df.collect()}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows_by_id.items()
    )
    assert all(0 <= row.score <= 1 for row in rows_by_id.values())
    assert len(rows_by_id) == pq.read_metadata(f"{data_dir}/documents.parquet").num_rows
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    return np.array(
        [
            (label_row[label_col], row.predicted)
            for label_row in labels
            if (row := rows_by_id[label_row["doc_id"]]).held_out
        ]
    ).T


def test_sample_respects_row_and_byte_limits_and_skips_invalid_labels(spark):
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(i, "ten bytes.", None, None) for i in [*range(20), 0, None]],
    )
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [
            (0, 0),
            (0, 1),
            (1, None),
            (2, 7),
            (None, 1),
            *((i, 0) for i in range(10, 40)),
        ],
    )
    assert collect_sorted(
        sample_labelled_documents(docs, labels, 99, seed=0), "label"
    ) == [(0,)] * 10 + [(1,)]
    sample_df = sample_labelled_documents(docs, labels, 6, seed=0)
    assert [
        len(collect_up_to_bytes(sample_df, max_bytes)) for max_bytes in (999, 45, 5)
    ] == [6, 4, 0]


def test_sample_drops_exact_duplicates_and_splits_weight_among_near_duplicates_per_label(
    spark,
):
    toxic_texts = [
        prose(0).upper(),
        *make_near_duplicates(prose(0), 3, 1),
        prose(1),
        prose(2),
    ]
    clean_texts = [prose(0), prose(1), prose(2), prose(2), "", None]
    rows = sample_deduplicated_documents(
        *make_labelled_documents(spark, toxic_texts, clean_texts),
        99,
        0,
        TrainingConfig().near_copies,
    ).collect()
    full_weight_rows = [
        (prose(0), 0, 1),
        (prose(1), 1, 1),
        (prose(2), 0, 1),
        ("", 0, 1),
    ]
    assert sorted((row.text, row.label, row.weight) for row in rows) == sorted(
        [(text, 1, 0.25) for text in toxic_texts[:4]] + full_weight_rows
    )
    assert len({row.family for row in rows}) == 4


def test_duplicates_do_not_dominate_sample(spark, as_if_huge):
    toxic_texts = [
        *make_near_duplicates(prose(0), 300, 0),
        *make_near_duplicates(prose(1), 300, 1),
    ]
    sample_df = sample_deduplicated_documents(
        *make_labelled_documents(spark, toxic_texts, [prose(i) for i in range(2, 42)]),
        30,
        0,
        TrainingConfig().near_copies,
    )
    assert sample_df.count() == 30 and sample_df.filter("label = 0").count() >= 25


def test_training_labels_exclude_held_out_documents(spark, sample_tables):
    training_labels = queries.read_training_labels(
        spark, sample_tables, "toxic"
    ).collect()
    assert training_labels and all(
        zlib.crc32(str(row.doc_id).encode()) % 3 != 1 for row in training_labels
    )


def test_linear_time_forward_pass_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(rng.normal(size=57), rng.normal(size=(57, 3)), 0, 1)
    features = SparseFeatures.of(
        pa.array([prose(0, 20), ""]), pa.array([[-5], [9]]), n_buckets=50
    )
    for row_index, margin in enumerate(model.forward(features)[0]):
        row_features = list(zip(*features.take(np.array([row_index]))[:2]))
        interactions = (
            model.factors[i] @ model.factors[j] * x * y
            for (i, x), (j, y) in itertools.combinations(row_features, 2)
        )
        assert margin == pytest.approx(
            sum(model.weights[i] * x for i, x in row_features) + sum(interactions)
        )


def test_quality_scores_match_reference_implementation(spark):
    rng = np.random.default_rng(0)
    texts = [*EDGE_CASE_TEXTS, prose(0), prose(1, 5) * 9]
    model = FactorisationMachine(
        rng.normal(0, 0.3, 57), rng.normal(0, 0.3, (57, 3)), 0.5, 2.0
    )

    def reference_score(text):
        array = pa.array([text or ""])
        [statistics] = statistic_vectors(
            text_counts(
                array, TokenizedTexts.of(array), TokenizedTexts.of(array).distinct()[1]
            )
        )
        words = set(split_words(text))
        features = [(0, 1), *enumerate((statistics - 0.5) / 2, 1)]
        features += [
            (7 + xxhash.xxh3_64_intdigest(word.encode()) % 50, len(words) ** -0.5)
            for word in words
        ]
        interactions = (
            model.factors[i] @ model.factors[j] * x * y
            for (i, x), (j, y) in itertools.combinations(features, 2)
        )
        return 1 / (
            1
            + np.exp(
                -sum(model.weights[i] * x for i, x in features) - sum(interactions)
            )
        )

    scores = dict(
        collect_sorted(
            with_quality_scores(make_documents(spark, texts), model), "doc_id", "score"
        )
    )
    assert list(scores.values()) == pytest.approx(
        list(map(reference_score, texts)), rel=1e-5
    )


def test_quality_model_learns_word_metadata_interaction(spark):
    """The four cases form an XOR pattern, so they are not linearly separable."""
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (i, ["ping", "pong"][i % 2], [None, "xx"][i // 2 % 2], None)
            for i in range(48)
        ],
    )
    labels = [(i, int(i % 4 in (0, 3))) for i in range(48)]
    model = train_quality_model(docs, make_df(spark, LABELS_SCHEMA, labels), ["lang"])
    scores = collect_sorted(
        with_quality_scores(docs, model, ["lang"]), "doc_id", "score"
    )
    assert [(doc_id, score > 0.5) for doc_id, score in scores] == labels


def code_of(word):
    return xxhash.xxh3_64_intdigest(
        word.strip(string.punctuation).lower().encode()
    ).to_bytes(8, "little")


def reference_toxicity_score(text, model):
    word_hashes = list(map(code_of, split_words(text)))
    window_size = model.training.window_words
    compress_toxic, compress_clean = (
        toxicity.make_compressor(dictionary).compress
        for dictionary in model.dictionaries
    )
    gains = [0]
    for start in range(0, len(word_hashes), window_size - toxicity.PHRASE_WORDS + 1):
        window = b"".join(word_hashes[start : start + window_size]).ljust(
            8 * (window_size + toxicity.PADDING_WORDS), b"\0"
        )
        gains.append(max(len(compress_clean(window)) - len(compress_toxic(window)), 0))
    n_windows, (scale, intercept, slopes) = (
        model.training.passage_windows,
        model.calibration,
    )
    peak_gain = max(
        sum(gains[start : start + n_windows]) for start in range(len(gains))
    )
    features = np.array(
        [peak_gain, peak_gain * n_windows / np.clip(len(gains) - 1, 1, n_windows)]
    )
    return 1 / (1 + np.exp(-intercept - np.dot(slopes, np.log1p(features / scale))))


def test_detects_toxic_phrase_of_benign_words_and_matches_reference_scores(spark):
    """A harmless phrase stands in for a toxic one. Every text contains its words, either contiguous or scattered."""

    def make_text(seed, is_toxic):
        rng = random.Random(seed)
        words = prose(seed).split()
        phrase = "go jump in the lake"
        for fragment in [phrase] if is_toxic else phrase.split():
            words.insert(rng.randrange(len(words)), fragment)
        return " ".join(words)

    toxic_texts = [make_text(i, True) for i in range(60)]
    clean_texts = [make_text(i, False) for i in range(60, 240)]
    model = train_toxicity_model(
        *make_labelled_documents(spark, toxic_texts, clean_texts)
    )
    test_texts = [make_text(1000 + i, i < 100) for i in range(200)] + EDGE_CASE_TEXTS
    _, scores = np.array(
        collect_sorted(
            with_toxicity_scores(make_documents(spark, test_texts), model),
            "doc_id",
            "score",
        )
    ).T
    assert scores == pytest.approx(
        [reference_toxicity_score(text, model) for text in test_texts]
    )
    predicted = scores >= queries.TOXICITY_THRESHOLD
    assert predicted[:100].mean() > 0.9 and predicted[100:].mean() < 0.05


def test_toxic_window_scores_high_at_any_position_but_scattered_words_do_not(spark):
    train_df = make_documents(
        spark, [insulting(i) if i < 60 else prose(i) for i in range(240)]
    )
    model = train_toxicity_model(
        train_df, make_df(spark, LABELS_SCHEMA, [(i, int(i < 60)) for i in range(240)])
    )
    long_text = prose(1, 400_000)
    texts = [
        insulting(999),
        f"{long_text} {insulting(998)}",
        f"zorgnix {long_text} blarp",
        long_text,
        *EDGE_CASE_TEXTS,
    ]
    scores = [
        score
        for _, score in collect_sorted(
            with_toxicity_scores(make_documents(spark, texts), model), "doc_id", "score"
        )
    ]
    assert min(scores[:2]) > 0.9 > scores[2] and max(scores[3:]) < 0.1


@pytest.mark.parametrize("n_edits", [0, 1, 6])
def test_recall_is_robust_to_heavily_duplicated_toxic_text(spark, n_edits):
    toxic_texts = [
        *map(insulting, range(60)),
        *make_near_duplicates(insulting(500), 120, n_edits),
    ]
    model = train_toxicity_model(
        *make_labelled_documents(spark, toxic_texts, [prose(i) for i in range(60, 240)])
    )
    test_df = make_documents(
        spark, [*map(insulting, range(1000, 1100)), *map(prose, range(1100, 1300))]
    )
    scores = np.array(
        [
            score
            for _, score in collect_sorted(
                with_toxicity_scores(test_df, model), "doc_id", "score"
            )
        ]
    )
    predicted = scores >= queries.TOXICITY_THRESHOLD
    assert predicted[:100].mean() > 0.95 and predicted[100:].mean() < 0.01
    toxic_entries = model.dictionaries.toxic.removesuffix(model.dictionaries.ordinary)
    assert sorted(
        toxic_entries[start + 1 : start + 9]
        for start in range(0, len(toxic_entries), 9)
    ) == sorted(map(code_of, TOXIC_WORDS))


@pytest.mark.parametrize(
    ("train", "score"),
    [
        (train_quality_model, with_quality_scores),
        (train_toxicity_model, with_toxicity_scores),
    ],
)
def test_handles_edge_case_rows_single_class_no_labels_and_empty_input(
    spark, train, score
):
    texts = [*EDGE_CASE_TEXTS, prose(0, 100_000)]
    docs = with_passthrough_columns(
        make_documents(spark, texts * 2), "SCORE", "label", "content"
    )
    rows = (
        score(
            docs,
            train(docs, make_df(spark, LABELS_SCHEMA, [(i, 1) for i in range(12)])),
        )
        .orderBy("doc_id")
        .collect()
    )
    scores = [row.score for row in rows]
    assert scores[: len(texts)] == scores[len(texts) :] and all(
        0.5 < value <= 1 for value in scores
    )
    assert_passthrough_columns_unchanged(rows)
    untrained_model = train(docs.limit(0), make_df(spark, LABELS_SCHEMA, []))
    assert (
        set(collect_sorted(score(docs, untrained_model), "score")) == {(0.5,)}
        and score(docs.limit(0), untrained_model).isEmpty()
    )


def test_prediction_threshold_is_inclusive(spark):
    scored_df = make_df(
        spark, "doc_id bigint, score double", [(1, 0.7), (2, np.nextafter(0.7, 0))]
    )
    assert collect_sorted(
        queries._to_predictions(scored_df, queries.TOXICITY_THRESHOLD),
        "doc_id",
        "predicted",
    ) == [(1, 1), (2, 0)]


def test_quality_scores_are_accurate_on_held_out_documents(spark, sample_tables):
    actual, predicted = held_out_labels_and_predictions(
        queries.quality_scores(spark, sample_tables), sample_tables, "quality"
    )
    assert predicted[actual == 1].mean() > 0.98 and predicted[actual == 0].mean() < 0.1


def test_toxicity_scores_are_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    actual, predicted = held_out_labels_and_predictions(
        queries.toxicity_scores(spark, data_dir), data_dir, "toxic"
    )
    assert predicted[actual == 1].mean() > 0.85 and predicted[actual == 0].mean() < 0.01
