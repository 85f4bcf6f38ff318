"""Score toxicity by compression distance, comparing a toxic dictionary with an ordinary (non-toxic) one.

Each sliding window of a text is compressed with both zstandard dictionaries, and its *gain* is the number of bytes
saved by the toxic one. The highest gain of any passage is converted to a probability, calibrated on held-out
documents.

Two techniques reduce noise in the gain. Each word is hashed to eight bytes, so the compressor matches whole words and
phrases rather than coincidental substrings. And since even toxic text consists mostly of ordinary phrases, the toxic
dictionary stores those at the same match offsets as the ordinary one, with the discriminative phrases prepended.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewright.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    batch_slices_by_size,
    splitmix64,
)
from tilewright.llm.columns import (
    SLICE_BYTES,
    text_or_empty,
    with_batch_columns,
    with_struct_fields,
)
from tilewright.llm.jaccard_join import SimilarityConfig
from tilewright.llm.labelled import sample_deduplicated_documents, sigmoid
from tilewright.llm.words import TokenizedTexts, hash_strings
from tilewright.plans.scratch import materialize_with_metrics

FEATURE_NAMES = ("peak", "peak_rate")
"""The highest total gain of any passage, and that gain scaled to a full passage length for shorter texts."""
PHRASE_WORDS = 3
WORD_BYTES = 8
# Inputs are zero-padded because zstandard stores them raw unless it saves enough, and skips matching near their end.
PADDING_WORDS = 8

# Document weights are fixed-point integers at this scale, so sums do not depend on aggregation order.
_WEIGHT_SCALE = 1 << 32
_RIDGE_PENALTY = 0.1
_UNITS_PER_PEAK = 4
_Phrase = tuple[int, ...]


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on a labelled sample of at most ``max_rows`` documents, drawn from ``pool_rows``.

    Dictionary candidates are the ``max_phrases`` most frequent n-grams of up to three words that occur in at least
    ``min_documents`` toxic texts. A phrase is discriminative if at least ``min_purity`` of the documents containing it
    are toxic, its support is high enough that fewer than one such phrase is expected by chance, and no subphrase also
    qualifies. Each toxic document splits one unit of credit among these phrases, and a phrase needs ``min_credit``.

    In both training and calibration, a text and its exact and near-duplicates (``near_copies``) count as one document
    per label. This keeps the ordinary words of a heavily duplicated toxic text from being selected. Even a heavily
    edited copy repeats most of those words, so the similarity settings are looser than those for deduplication.
    """

    max_rows: int = 20_000
    pool_rows: int = 40_000
    max_phrases: int = 1 << 18
    dictionary_bytes: int = 1 << 15
    min_documents: int = 3
    min_purity: float = 0.9
    min_credit: float = 0.15
    window_words: int = 32
    passage_windows: int = 10
    seed: int = 0
    near_copies: SimilarityConfig = SimilarityConfig(
        shingle_words=3, threshold=0.5, max_band_miss=0.01
    )


class CompressionDictionaries(NamedTuple):
    """Raw content of the two zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def gains(self, windows: np.ndarray) -> np.ndarray:
        """Return the bytes saved by the toxic dictionary relative to the ordinary one, for each row of word hashes."""
        toxic_sizes, ordinary_sizes = (
            np.fromiter(map(len, map(make_compressor(content).compress, windows)), int)
            for content in self
        )
        return ordinary_sizes - toxic_sizes


class Calibration(NamedTuple):
    """Log-odds of toxicity as a linear function of log(1 + value / ``unit``) for each of ``FEATURE_NAMES``."""

    unit: float
    intercept: float
    slopes: tuple[float, ...]

    @classmethod
    def fit(cls, examples: np.ndarray) -> Calibration:
        """Fit a ridge logistic regression with Newton's method. Each row holds the features, a label and a weight.

        ``unit`` scales with the weighted median of the positive peaks, so a model whose phrases save only a few bytes
        is not over-regularized.
        """
        features, labels, weights = np.split(examples, [-2, -1], axis=1)
        peaks, peak_weights = examples[examples[:, 0] > 0][:, [0, -1]].T
        median_peak = (
            np.quantile(peaks, 0.5, weights=peak_weights, method="inverted_cdf")
            if len(peaks)
            else 1
        )
        unit = float(median_peak) / _UNITS_PER_PEAK
        inputs = np.column_stack([np.ones(len(examples)), np.log1p(features / unit)])
        coefficients = np.zeros((inputs.shape[1], 1))
        for _ in range(30):
            predicted = sigmoid(inputs @ coefficients)
            gradient = (
                inputs.T @ (weights * (predicted - labels))
                + _RIDGE_PENALTY * coefficients
            )
            hessian = inputs.T @ (
                weights * predicted * (1 - predicted) * inputs
            ) + _RIDGE_PENALTY * np.eye(len(coefficients))
            coefficients -= np.linalg.solve(hessian, gradient)
        intercept, *slopes = coefficients.ravel().tolist()
        return cls(unit, intercept, tuple(slopes))

    def probability(self) -> Column:
        terms = (
            slope * F.log1p(F.col(name) / self.unit)
            for slope, name in zip(self.slopes, FEATURE_NAMES)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


class ToxicityModel(NamedTuple):
    dictionaries: CompressionDictionaries
    training: TrainingConfig
    calibration: Calibration


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train and calibrate a model on a sample from ``sample_deduplicated_documents``.

    Calibration scores a held-out third of the sample with dictionaries trained on the rest; the final dictionaries use
    the full sample. The split is by near-duplicate cluster (``family``) to prevent leakage into the holdout set.
    With no labelled documents every score is 0.5. If no phrase is discriminative, scores stay near the toxic base rate.
    """
    if training.window_words < PHRASE_WORDS or training.passage_windows < 1:
        raise ValueError(
            f"a window needs at least {PHRASE_WORDS} words, and a passage at least one window"
        )
    sample = sample_deduplicated_documents(
        documents,
        labels,
        training.max_rows,
        training.seed,
        training.near_copies,
        training.pool_rows,
    )
    is_holdout = F.pmod("family", F.lit(3)) == 0
    features_df = _with_peak_features(
        sample.filter(is_holdout),
        _train_dictionaries(sample.filter(~is_holdout), training),
        training,
    )
    examples = sorted(
        features_df.groupBy(*FEATURE_NAMES, "label").agg(F.sum("weight")).collect()
    )
    calibration = Calibration.fit(
        np.array(examples, float).reshape(-1, len(FEATURE_NAMES) + 2)
    )
    return ToxicityModel(_train_dictionaries(sample, training), training, calibration)


def with_toxicity_scores(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and the ``FEATURE_NAMES`` columns it is computed from.

    A text is scored by its most toxic passage regardless of length, and equal features give identical scores. Null and
    empty texts have a peak of 0. Rows are scored independently, so duplicates get the same score and empty input gives
    empty output. Other columns are preserved unless their names collide with an output column.
    """
    features_df = _with_peak_features(documents, model.dictionaries, model.training)
    return with_struct_fields(
        features_df, F.struct(model.calibration.probability().alias("score"))
    )


def make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor that searches for the longest match of at least one word.

    The dictionary is padded because zstandard does not index its last bytes.
    """
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=17,
        hash_log=17,
        chain_log=17,
        search_log=5,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content + b"\xff" * WORD_BYTES, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _encode_words(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokenized texts and a hash of each word, lowercased and stripped of surrounding punctuation."""
    words = TokenizedTexts.of(texts)
    return (
        words,
        hash_strings(
            pc.utf8_lower(pc.ascii_trim(words.vocabulary, string.punctuation))
        )[words.codes],
    )


def _with_peak_features(
    documents: DataFrame,
    dictionaries: CompressionDictionaries,
    training: TrainingConfig,
) -> DataFrame:
    """Add the ``FEATURE_NAMES`` columns. Windows overlap so that every phrase is fully contained in at least one."""
    window_size = training.window_words
    stride = training.window_words - PHRASE_WORDS + 1

    def compute_features(texts: pa.Array) -> dict[str, np.ndarray]:
        words, word_hashes = _encode_words(texts)
        n_windows = -(-words.counts // stride)
        text_indices = np.repeat(np.arange(len(texts)), n_windows)
        window_indices = concat_ranges(np.zeros_like(n_windows), n_windows)
        lengths = np.minimum(
            words.counts[text_indices] - window_indices * stride, window_size
        )
        windows = np.zeros((len(text_indices), window_size + PADDING_WORDS), "<u8")
        is_word = np.arange(windows.shape[1]) < lengths[:, None]
        windows[is_word] = word_hashes[
            concat_ranges(
                words.offsets[text_indices] + window_indices * stride, lengths
            )
        ]

        prefix_sums = lengths_to_offsets(np.maximum(dictionaries.gains(windows), 0))
        ends = np.arange(1, len(text_indices) + 1)
        peaks = np.zeros(len(texts), np.int64)
        np.maximum.at(
            peaks,
            text_indices,
            prefix_sums[ends]
            - prefix_sums[
                ends - np.minimum(window_indices + 1, training.passage_windows)
            ],
        )
        passage_fraction = (
            np.clip(n_windows, 1, training.passage_windows) / training.passage_windows
        )
        return {"peak": peaks, "peak_rate": peaks / passage_fraction}

    return with_batch_columns(
        documents, compute_features, [text_or_empty()], "peak bigint, peak_rate double"
    )


def _train_dictionaries(
    sample: DataFrame, training: TrainingConfig
) -> CompressionDictionaries:
    toxic_df = sample.filter("label = 1")
    word_columns = [f"word{position}" for position in range(PHRASE_WORDS)]

    def extract_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrases, text_indices, weights in _distinct_phrases(batches):
            yield pa.record_batch(
                [*phrases.view(np.int64), weights[text_indices]],
                names=[*word_columns, "weight"],
            )

    schema = ", ".join(f"{name} bigint" for name in [*word_columns, "weight"])
    phrases_df = toxic_df.select("text", "weight").mapInArrow(extract_phrases, schema)
    counts_df = phrases_df.groupBy(*word_columns).agg(
        _weighted_document_count().alias("n_toxic")
    )
    phrase_length = sum((F.col(name) != 0).cast("int") for name in word_columns)
    counts_df, n_phrases_by_length = materialize_with_metrics(
        counts_df,
        **{str(n + 1): F.count_if(phrase_length == n + 1) for n in range(PHRASE_WORDS)},
    )
    frequent_df = counts_df.filter(F.col("n_toxic") >= training.min_documents).orderBy(
        F.desc("n_toxic"), *word_columns
    )
    *word_hashes, n_toxic = (
        column.to_numpy()
        for column in frequent_df.limit(training.max_phrases).toArrow().columns
    )
    candidates = np.stack(word_hashes).view(np.uint64)
    phrases = [
        tuple(filter(None, padded_phrase)) for padded_phrase in candidates.T.tolist()
    ]
    n_ordinary = _weighted_document_frequencies(sample.filter("label = 0"), candidates)

    weighted_bytes = F.col("weight") * F.octet_length("text")
    toxic_fraction = float(
        sample.agg(
            F.try_divide(F.sum(weighted_bytes * F.col("label")), F.sum(weighted_bytes))
        ).first()[0]
        or 0
    )
    expected_false_positives = (
        np.array([n_phrases_by_length[str(len(phrase))] for phrase in phrases])
        * toxic_fraction**n_toxic
    )
    is_pure = n_toxic >= training.min_purity * (n_toxic + n_ordinary)
    significant = {
        phrases[index]: index
        for index in np.flatnonzero(is_pure & (expected_false_positives < 1))
    }
    minimal_indices = [
        index
        for phrase, index in significant.items()
        if significant.keys().isdisjoint(_parts(phrase))
    ]
    credits = zip(
        _weighted_document_frequencies(
            toxic_df, candidates[:, minimal_indices], shared=True
        ),
        minimal_indices,
    )
    toxic_phrases = [
        phrases[index]
        for credit, index in sorted(credits)
        if credit >= training.min_credit
    ]
    toxic_phrases = toxic_phrases[-training.dictionary_bytes // (2 * WORD_BYTES) :]

    # The individual words of a multi-word toxic phrase are ordinary and must not produce a gain on their own.
    ordinary_phrases = [
        phrases[index]
        for index in np.argsort(n_ordinary, kind="stable")
        if not is_pure[index]
    ]
    component_words = dict.fromkeys(
        (word_hash,)
        for phrase in toxic_phrases
        if len(phrase) > 1
        for word_hash in phrase
    )
    ordinary_words = [
        phrase
        for phrase in ordinary_phrases
        if len(phrase) == 1 and phrase not in component_words
    ]
    ordinary_content = _pack_dictionary(
        [*ordinary_words, *component_words], training.dictionary_bytes
    )
    return CompressionDictionaries(
        _pack_dictionary(_chain_phrases(toxic_phrases), training.dictionary_bytes // 2)
        + ordinary_content,
        ordinary_content,
    )


def _distinct_phrases(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the phrases, their text indices and the text weights for each batch slice.

    Phrases are deduplicated within each text and stored as zero-padded columns of word hashes.
    """
    for batch in batches:
        weights = np.rint(
            batch["weight"].cast(pa.float64()).to_numpy() * _WEIGHT_SCALE
        ).astype(np.int64)
        for batch_slice in batch_slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES // PHRASE_WORDS
        ):
            words, word_hashes = _encode_words(batch["text"][batch_slice])
            max_lengths = np.minimum(
                words.offsets[words.owners + 1] - np.arange(len(word_hashes)),
                PHRASE_WORDS,
            )
            starts = np.repeat(np.arange(len(word_hashes)), max_lengths)
            last_positions = concat_ranges(0 * max_lengths, max_lengths)
            positions = np.arange(PHRASE_WORDS)[:, None]
            phrases = word_hashes.take(starts + positions, mode="clip") * (
                positions <= last_positions
            )
            text_indices = words.owners[starts]
            _, unique_indices = np.unique(
                _hash_phrases(phrases) + text_indices.astype(np.uint64),
                return_index=True,
            )
            yield phrases.take(unique_indices, axis=1), text_indices[
                unique_indices
            ], weights[batch_slice]


def _weighted_document_frequencies(
    sample: DataFrame, candidates: np.ndarray, shared: bool = False
) -> np.ndarray:
    """Sum the weights of the texts containing each candidate phrase.

    If ``shared``, each text's weight is split evenly among the candidates it contains.
    """
    candidate_hashes = pa.array(_hash_phrases(candidates))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(candidate_hashes), np.int64)
        for phrases, text_indices, weights in _distinct_phrases(batches):
            candidate_indices = (
                pc.index_in(pa.array(_hash_phrases(phrases)), candidate_hashes)
                .fill_null(-1)
                .to_numpy()
            )
            matched_text_indices = text_indices[candidate_indices >= 0]
            divisors = (
                np.bincount(matched_text_indices)[matched_text_indices] if shared else 1
            )
            np.add.at(
                totals,
                candidate_indices[candidate_indices >= 0],
                weights[matched_text_indices] // divisors,
            )
        yield pa.record_batch(
            {"number": np.flatnonzero(totals), "weight": totals[totals != 0]}
        )

    partial_sums = (
        sample.select("text", "weight")
        .mapInArrow(aggregate_partition, "number bigint, weight bigint")
        .groupBy("number")
    )
    frequencies = np.zeros(len(candidate_hashes))
    frequencies.put(
        *(
            column.to_numpy()
            for column in partial_sums.agg(_weighted_document_count()).toArrow().columns
        )
    )
    return frequencies


def _weighted_document_count() -> Column:
    """Sum the fixed-point ``weight`` as a document count, rounded so that fractions such as three thirds total 1."""
    return F.round(F.sum("weight") / _WEIGHT_SCALE, 3)


def _hash_phrases(phrases: np.ndarray) -> np.ndarray:
    phrase_hashes = np.zeros(phrases.shape[1], np.uint64)
    for word_hashes in phrases:
        phrase_hashes = splitmix64(phrase_hashes + word_hashes)
    return phrase_hashes


def _parts(phrase: _Phrase) -> Iterator[_Phrase]:
    return (
        phrase[start : start + n]
        for n in range(1, len(phrase))
        for start in range(len(phrase) - n + 1)
    )


def _chain_phrases(phrases: Iterable[_Phrase]) -> list[_Phrase]:
    """Merge phrases where one ends with the first word of another, so a longer sequence compresses as one match."""
    chains: list[_Phrase] = []
    for phrase in phrases:
        for other in [chain for chain in chains if min(len(chain), len(phrase)) > 1]:
            if other[-1] == phrase[0] or phrase[-1] == other[0]:
                chains.remove(other)
                phrase = (
                    other + phrase[1:] if other[-1] == phrase[0] else phrase + other[1:]
                )
        chains.append(phrase)
    return chains


def _pack_dictionary(phrases: Iterable[_Phrase], max_bytes: int) -> bytes:
    """Serialize phrases and keep the last ``max_bytes`` bytes. A separator byte stops matches from spanning phrases."""
    return b"".join(b"\xff" + np.array(phrase, "<u8").tobytes() for phrase in phrases)[
        -max_bytes:
    ]
