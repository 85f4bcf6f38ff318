"""Whitespace tokenization, as a column expression and as dictionary-encoded arrays inside a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tilewright.llm.arrays import list_sums, factorise, lengths_to_offsets

WHITE_SPACE = r"\x20\x09-\x0D"


def word_array(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null input gives an empty array."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(f"[^{WHITE_SPACE}]+"), 0
    )


def word_count(text: Column) -> Column:
    return F.size(word_array(text)).cast("bigint")


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, flattened and dictionary-encoded as ``codes`` that index into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        text_indices = np.repeat(
            np.arange(len(texts)), tokens.value_lengths().fill_null(0).to_numpy()
        )[is_word]
        return cls(
            encoded.dictionary,
            codes[is_word],
            text_indices,
            lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum ``vocab_values``, which has one value per vocabulary entry, over the words of each text."""
        return list_sums(vocab_values[self.codes], self.offsets, np.int64)

    def distinct(self) -> tuple[TokenizedTexts, np.ndarray]:
        """Deduplicate the words within each text. Also return each original word's index in the result."""
        vocab_size = max(len(self.vocabulary), 1)
        inverse_indices, keys = factorise(self.owners * vocab_size + self.codes)
        text_indices, codes = np.divmod(keys, vocab_size)
        offsets = lengths_to_offsets(
            np.bincount(text_indices, minlength=len(self.offsets) - 1)
        )
        return (
            TokenizedTexts(self.vocabulary, codes, text_indices, offsets),
            inverse_indices,
        )
