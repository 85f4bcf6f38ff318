"""MinHash signatures and exact Jaccard similarity over word n-grams (shingles), computed within a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tilewright.llm.arrays import (
    list_sums,
    factorise,
    lengths_to_offsets,
    concat_ranges,
    batch_slices_by_size,
    splitmix64,
)
from tilewright.llm.words import TokenizedTexts, hash_strings

_SHINGLE_BATCH_SIZE = 1 << 16


def minhash_signatures(
    words: TokenizedTexts, shingle_words: int, n_hashes: int, seed: int
) -> np.ndarray:
    """Return one row of 16-bit MinHash values per text. The fraction of equal values estimates Jaccard similarity."""
    codes_by_position, offsets = _shingle_word_codes(words, shingle_words)
    word_hashes = np.append(np.uint64(0), hash_strings(words.vocabulary))
    hashes = np.zeros(offsets[-1], np.uint64)
    for codes in codes_by_position:
        hashes = splitmix64(hashes + word_hashes[codes])
    hashes = hashes.astype(np.uint32) | np.uint32(1)
    multipliers = splitmix64(
        np.arange(1, n_hashes + 1, dtype=np.uint64) + np.uint64(seed * n_hashes)
    ).astype(np.uint32)

    signatures = np.zeros((len(offsets) - 1, n_hashes), np.uint16)
    non_empty_ids = np.flatnonzero(np.diff(offsets))
    for batch in batch_slices_by_size(
        np.diff(offsets)[non_empty_ids], _SHINGLE_BATCH_SIZE
    ):
        text_ids = non_empty_ids[batch]
        batch_hashes, starts = (
            hashes[offsets[text_ids[0]] : offsets[text_ids[-1] + 1]],
            offsets[text_ids] - offsets[text_ids[0]],
        )
        min_hashes = [
            np.minimum.reduceat(batch_hashes * multiplier, starts)
            for multiplier in multipliers | np.uint32(1)
        ]
        # Keep the bits with the most entropy: the lowest bit is always 1 and the high bits of a minimum are mostly 0.
        signatures[text_ids] = (np.column_stack(min_hashes) >> np.uint32(1)).astype(
            np.uint16
        )
    return signatures


def exact_jaccard(
    words: TokenizedTexts, shingle_words: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each text pair by comparing shingles rather than hashes.

    ``left`` must be sorted, and both texts in each pair must contain at least one word.
    """
    shingles, set_offsets, n_distinct = _shingle_sets(words, shingle_words)
    diffs, offsets = _diff_from_majority(shingles, set_offsets, n_distinct)
    sizes = np.diff(offsets)
    in_left = np.zeros(n_distinct, bool)
    n_common = np.zeros(len(left), np.int64)
    left_ids, starts, n_pairs = np.unique(left, return_index=True, return_counts=True)
    for left_id, start, stop in zip(left_ids, starts, starts + n_pairs):
        left_diff = diffs[offsets[left_id] : offsets[left_id + 1]]
        right_ids = right[start:stop]
        in_left[left_diff] = True
        is_common = in_left[diffs[concat_ranges(offsets[right_ids], sizes[right_ids])]]
        n_common[start:stop] = list_sums(
            is_common, lengths_to_offsets(sizes[right_ids]), np.int32
        )
        in_left[left_diff] = False
    set_sizes = np.diff(set_offsets)
    total_size = set_sizes[left] + set_sizes[right]
    sym_diff_size = sizes[left] + sizes[right] - 2 * n_common
    return (total_size - sym_diff_size) / (total_size + sym_diff_size)


def _diff_from_majority(
    shingles: np.ndarray, offsets: np.ndarray, n_distinct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's symmetric difference from the majority set, as shingle ids and offsets.

    The majority set holds the shingles that occur in more than half of the sets. Two sets have the same symmetric
    difference as their diffs, and for near-duplicates the diffs are much smaller.
    """
    n_texts = len(offsets) - 1
    text_ids = np.repeat(np.arange(n_texts), np.diff(offsets))
    is_majority = 2 * np.bincount(shingles, minlength=n_distinct) > n_texts
    majority_set = np.flatnonzero(is_majority)
    in_majority_set = is_majority[shingles]
    is_missing = np.ones((n_texts, len(majority_set)), bool)
    is_missing[
        text_ids[in_majority_set],
        np.searchsorted(majority_set, shingles[in_majority_set]),
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    text_ids = np.append(text_ids[~in_majority_set], missing_rows)
    diffs = np.append(shingles[~in_majority_set], majority_set[missing_cols])
    return diffs[np.argsort(text_ids, kind="stable")], lengths_to_offsets(
        np.bincount(text_ids, minlength=n_texts)
    )


def _shingle_sets(
    words: TokenizedTexts, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each text's distinct shingle ids, the per-text offsets, and the total number of distinct shingles."""
    codes_by_position, offsets = _shingle_word_codes(words, shingle_words)
    shingle_ids = np.zeros(offsets[-1], np.int64)
    n_texts = len(offsets) - 1
    for codes in codes_by_position:
        shingle_ids, distinct = factorise(
            shingle_ids * (len(words.vocabulary) + 1) + codes
        )
    _, keys = factorise(
        np.repeat(np.arange(n_texts), np.diff(offsets)) * len(distinct) + shingle_ids
    )
    text_ids, shingles = np.divmod(keys, len(distinct))
    return (
        shingles,
        lengths_to_offsets(np.bincount(text_ids, minlength=n_texts)),
        len(distinct),
    )


def _shingle_word_codes(
    words: TokenizedTexts, shingle_words: int
) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return the word codes of all shingles, as one array per position in the shingle, and the per-text offsets.

    Codes are incremented by 1 so that 0 can pad texts shorter than a shingle.
    """
    counts = words.counts
    n_shingles = np.maximum(counts - shingle_words + 1, np.minimum(counts, 1))
    padded_offsets = lengths_to_offsets(np.maximum(counts, shingle_words))
    padded = np.zeros(padded_offsets[-1], np.int64)
    padded[concat_ranges(padded_offsets[:-1], counts)] = words.codes + 1
    starts = concat_ranges(padded_offsets[:-1], n_shingles)
    return (
        padded[position:][starts] for position in range(shingle_words)
    ), lengths_to_offsets(n_shingles)
