"""Word, line and symbol counts for texts, and the length-normalised statistics derived from them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tilewright.llm.arrays import (
    list_sums,
    factorise,
    lengths_to_offsets,
    concat_ranges,
    string_array_to_buffers,
)
from tilewright.llm.words import TokenizedTexts

SYMBOLS = b"#*$%&|<>"
COUNT_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_fresh_words",
)
STATISTIC_NAMES = (
    "word_length",
    "symbols",
    "dup_lines",
    "repeats",
    "capitals",
    "variety",
)

_PASSAGE_WORDS = 64


def text_counts(
    texts: pa.Array, words: TokenizedTexts, positions: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the ``COUNT_NAMES`` counts for each text, given its words and ``TokenizedTexts.distinct`` positions.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that
    duplicate an earlier line. ``n_repeat_words`` counts words in a trigram that occurs more than once in the text.
    ``n_fresh_words`` is the number of distinct words per 64-word passage, summed over the text.
    """
    vocab_bytes, vocab_offsets = string_array_to_buffers(words.vocabulary)
    is_symbol = np.isin(vocab_bytes, np.frombuffer(SYMBOLS, np.uint8), kind="table")
    n_lines, n_distinct_lines = _line_counts(texts)
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary).to_numpy()),
        "n_symbols": words.total(list_sums(is_symbol, vocab_offsets, np.int32)),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": list_sums(
            _in_repeated_trigram(positions), words.offsets, np.int64
        ),
        "n_lines": n_lines,
        "n_upper_words": words.total(
            pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)
        ),
        "n_fresh_words": _count_distinct_passage_words(words),
    }


def statistic_vectors(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Return one row of ``STATISTIC_NAMES`` per text, transformed to be approximately normal for typical texts.

    Ratios that are usually near 0 use the arcsine square root transform. All statistics are normalised for text length.
    """

    def arcsine_ratio(numerator: str, denominator: str) -> np.ndarray:
        return np.arcsin(
            np.sqrt(counts[numerator] / np.maximum(counts[denominator], 1))
        )

    return np.column_stack(
        [
            np.log((counts["word_chars"] + 1) / (counts["n_words"] + 1)),
            arcsine_ratio("n_symbols", "word_chars"),
            arcsine_ratio("n_dup_lines", "n_lines"),
            arcsine_ratio("n_repeat_words", "n_words"),
            arcsine_ratio("n_upper_words", "n_words"),
            (counts["n_fresh_words"] + 1) / (counts["n_words"] + 1),
        ]
    )


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    dictionary_size = len(encoded.dictionary)
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )[codes]
    text_ids = np.repeat(np.arange(len(texts)), lines.value_lengths().to_numpy())[
        has_word
    ]
    _, distinct_keys = factorise(text_ids * dictionary_size + codes[has_word])
    return np.bincount(text_ids, minlength=len(texts)), np.bincount(
        distinct_keys // dictionary_size, minlength=len(texts)
    )


def _count_distinct_passage_words(words: TokenizedTexts) -> np.ndarray:
    passage_offsets = lengths_to_offsets(-(-words.counts // _PASSAGE_WORDS))
    passages = np.full((passage_offsets[-1], _PASSAGE_WORDS), -1, np.int32)
    passages.ravel()[
        concat_ranges(passage_offsets[:-1] * _PASSAGE_WORDS, words.counts)
    ] = words.codes
    passages.sort()
    return list_sums(
        np.count_nonzero(np.diff(passages, prepend=-1), axis=1), passage_offsets
    )


def _in_repeated_trigram(positions: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a repeated trigram.

    Positions are disjoint between texts, so a trigram that crosses a text boundary is never counted as repeated.
    """
    n_words = len(positions)
    mask = np.zeros(n_words, bool)
    if n_words > 3:
        bigram_ids, _ = factorise(positions[:-2] * n_words + positions[1:-1])
        trigram_ids, _ = factorise(bigram_ids * n_words + positions[2:])
        is_repeated = np.bincount(trigram_ids)[trigram_ids] > 1
        for shift in range(3):
            mask[shift : shift + len(is_repeated)] |= is_repeated
    return mask
