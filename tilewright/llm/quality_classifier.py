"""Score document quality with a factorisation machine (Rendle, 2010).

A document's features are its hashed words, structural statistics and hashed metadata. Every feature has a weight and
a low-dimensional latent factor vector, and two features interact through the inner product of their factors. The sum
over all pairs equals half of (square of the sum - sum of the squares), so scoring is linear in the number of features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewright.llm.arrays import (
    list_sums,
    factorise,
    lengths_to_offsets,
    concat_ranges,
    batch_slices_by_size,
)
from tilewright.llm.columns import SLICE_BYTES, text_or_empty, with_batch_columns
from tilewright.llm.labelled import (
    collect_up_to_bytes,
    sample_labelled_documents,
    sigmoid,
)
from tilewright.llm.text_statistics import (
    STATISTIC_NAMES,
    statistic_vectors,
    text_counts,
)
from tilewright.llm.words import TokenizedTexts, hash_strings

# Feature 0 is the bias term, followed by the statistics. Hashed feature indexes start at this offset.
_HASHED_FEATURE_OFFSET = 1 + len(STATISTIC_NAMES)
_MIN_STDDEV = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_rows`` and ``max_bytes`` limit the size of the labelled training sample.

    Training runs for ``min_steps`` steps, or more if needed to cover every row of the sample.
    """

    max_rows: int = 10_000
    max_bytes: int = 32 << 20
    n_buckets: int = 1 << 17
    rank: int = 8
    min_steps: int = 400
    batch_rows: int = 48
    learning_rate: float = 0.2
    factor_rate: float = 0.02
    penalty: float = 1e-4
    seed: int = 0


class SparseFeatures(NamedTuple):
    """Feature vectors for a batch of documents, in compressed sparse row (CSR) layout."""

    numbers: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, metadata: pa.Array, n_buckets: int) -> SparseFeatures:
        """Extract features, encoding words as an L2-normalised binary bag of words.

        ``metadata`` must hold the same number of hashes for each text.
        """
        words = TokenizedTexts.of(texts)
        distinct_words, positions = words.distinct()
        statistics = statistic_vectors(text_counts(texts, words, positions))
        metadata_ids = (
            metadata.flatten().to_numpy().reshape(len(texts), -1) % n_buckets
            + _HASHED_FEATURE_OFFSET
        )
        n_fixed = _HASHED_FEATURE_OFFSET + metadata_ids.shape[1]
        offsets = lengths_to_offsets(distinct_words.counts + n_fixed)
        feature_ids = np.empty(offsets[-1], np.int32)
        values = np.ones(offsets[-1], np.float32)

        fixed_indexes = offsets[:-1, None] + np.arange(n_fixed)
        (
            feature_ids[fixed_indexes[:, :_HASHED_FEATURE_OFFSET]],
            feature_ids[fixed_indexes[:, _HASHED_FEATURE_OFFSET:]],
        ) = (np.arange(_HASHED_FEATURE_OFFSET), metadata_ids)
        values[fixed_indexes[:, 1:_HASHED_FEATURE_OFFSET]] = statistics
        word_indexes = concat_ranges(offsets[:-1] + n_fixed, distinct_words.counts)
        feature_ids[word_indexes] = (
            hash_strings(words.vocabulary) % n_buckets + _HASHED_FEATURE_OFFSET
        )[distinct_words.codes]
        values[word_indexes] = (np.maximum(distinct_words.counts, 1) ** -0.5)[
            distinct_words.owners
        ]
        return cls(feature_ids, values, offsets)

    def take(self, rows: np.ndarray) -> SparseFeatures:
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        indexes = concat_ranges(self.offsets[rows], lengths)
        return SparseFeatures(
            self.numbers[indexes], self.values[indexes], lengths_to_offsets(lengths)
        )

    @property
    def statistic_places(self) -> np.ndarray:
        """The indexes of each document's statistics in ``values``."""
        return self.offsets[:-1, None] + np.arange(1, _HASHED_FEATURE_OFFSET)


class FactorisationMachine(NamedTuple):
    """Per-feature weights and latent factors, plus the mean and scale used to standardise the statistics."""

    weights: np.ndarray
    factors: np.ndarray
    center: np.ndarray
    spread: np.ndarray

    def standardise(self, features: SparseFeatures) -> SparseFeatures:
        values = features.values.copy()
        indexes = features.statistic_places
        values[indexes] = (values[indexes] - self.center) / self.spread
        return features._replace(values=values)

    def forward(
        self, features: SparseFeatures
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each document's logit, the factors scaled by feature value, and their sums per document."""
        scaled_factors = (
            self.factors.take(features.numbers, axis=0) * features.values[:, None]
        )
        factor_sums = list_sums(scaled_factors, features.offsets)
        per_feature_terms = (
            self.weights[features.numbers] * features.values
            - np.einsum("ij,ij->i", scaled_factors, scaled_factors) / 2
        )
        return (
            list_sums(per_feature_terms, features.offsets, np.float64)
            + np.square(factor_sums).sum(axis=1) / 2,
            scaled_factors,
            factor_sums,
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    training: TrainingConfig = TrainingConfig(),
) -> FactorisationMachine:
    """Train a factorisation machine on the output of ``sample_labelled_documents``, using AdaGrad and logistic loss.

    ``metadata`` lists additional categorical features, with null as its own category. With no labelled documents, the
    model scores everything 0.5. The same documents, labels and seed produce the same model in any session.
    """
    sample_df = sample_labelled_documents(
        documents,
        labels,
        training.max_rows,
        training.seed,
        [_hash_metadata(metadata).alias("metadata")],
    )
    sample = collect_up_to_bytes(sample_df, training.max_bytes)
    shape = (_HASHED_FEATURE_OFFSET + training.n_buckets, training.rank)
    weights = np.zeros(shape[0], np.float32)
    if not len(sample):
        return FactorisationMachine(
            weights, np.zeros(shape, np.float32), np.zeros(1), np.ones(1)
        )

    features = _extract_sample_features(sample, training.n_buckets)
    rng = np.random.default_rng(training.seed)
    statistics = features.values[features.statistic_places]
    factors = rng.normal(0, 0.01, shape).astype(np.float32)
    model = FactorisationMachine(
        weights, factors, statistics.mean(axis=0), statistics.std(axis=0) + _MIN_STDDEV
    )
    _descend(
        model, model.standardise(features), sample["label"].to_numpy(), training, rng
    )
    return model


def with_quality_scores(
    documents: DataFrame,
    model: FactorisationMachine,
    metadata: Sequence[Column | str] = (),
) -> DataFrame:
    """Add ``score``, the probability of label 1, from the full text and the same ``metadata`` used in training.

    Null text is scored as an empty string. Rows are scored independently, so duplicates get the same score and empty
    input produces empty output. Other columns are preserved unless their name collides with an output column.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(
        texts: pa.Array, metadata_hashes: pa.Array
    ) -> dict[str, np.ndarray]:
        local_model = FactorisationMachine(*broadcast_model.value)
        features = SparseFeatures.of(
            texts, metadata_hashes, len(local_model.weights) - _HASHED_FEATURE_OFFSET
        )
        return {
            "score": sigmoid(local_model.forward(local_model.standardise(features))[0])
        }

    return with_batch_columns(
        documents,
        score_batch,
        [text_or_empty(), _hash_metadata(metadata)],
        "score double",
    )


def _hash_metadata(metadata: Sequence[Column | str]) -> Column:
    return F.array(
        *(F.xxhash64(F.lit(index), column) for index, column in enumerate(metadata))
    ).cast("array<bigint>")


def _extract_sample_features(sample: pa.Table, n_buckets: int) -> SparseFeatures:
    texts = sample["text"].combine_chunks()
    metadata = sample["metadata"].combine_chunks()
    batch_slices = batch_slices_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
    feature_ids, values, offsets = zip(
        *(
            SparseFeatures.of(texts[batch_slice], metadata[batch_slice], n_buckets)
            for batch_slice in batch_slices
        )
    )
    lengths = np.concatenate([np.diff(batch_offsets) for batch_offsets in offsets])
    return SparseFeatures(
        np.concatenate(feature_ids), np.concatenate(values), lengths_to_offsets(lengths)
    )


def _descend(
    model: FactorisationMachine,
    features: SparseFeatures,
    labels: np.ndarray,
    training: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Update the model in place with mini-batch AdaGrad. Each step updates only the features present in its batch."""
    learning_rates = np.array(
        [training.learning_rate] + [training.factor_rate] * training.rank
    )
    squared_grad_sums = np.full(
        (len(model.weights), len(learning_rates)), 1e-4, np.float32
    )
    n_steps = max(training.min_steps, -(-len(labels) // training.batch_rows))
    row_batches = np.resize(
        rng.permutation(len(labels)), (n_steps, min(training.batch_rows, len(labels)))
    )
    for rows in row_batches:
        batch = features.take(rows)
        doc_indexes = np.repeat(np.arange(len(rows)), np.diff(batch.offsets))
        logits, scaled_factors, factor_sums = model.forward(batch)
        weight_grads = ((sigmoid(logits) - labels[rows]) / len(rows))[
            doc_indexes
        ] * batch.values
        feature_codes, active_features = factorise(batch.numbers)
        param_grads = [
            weight_grads,
            *(
                weight_grads * other_factor_sums
                for other_factor_sums in (factor_sums[doc_indexes] - scaled_factors).T
            ),
        ]
        params = np.column_stack(
            [model.weights[active_features], model.factors[active_features]]
        )
        gradient = (
            np.column_stack(
                [np.bincount(feature_codes, grads) for grads in param_grads]
            )
            + training.penalty * params
        )
        squared_grad_sums[active_features] = updated_sums = squared_grad_sums[
            active_features
        ] + np.square(gradient)
        params -= learning_rates * gradient / np.sqrt(updated_sums)
        model.weights[active_features], model.factors[active_features] = (
            params[:, 0],
            params[:, 1:],
        )
