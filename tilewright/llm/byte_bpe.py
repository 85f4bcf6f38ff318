"""Byte-level BPE: encode texts to token ids with character offsets, and decode ids back to bytes and text.

Encoding uses the ``tokenizers`` library. It operates on characters, so each byte is mapped to a printable character
and the rank file is converted to a vocabulary and merge list over that alphabet. Texts are pre-tokenized with the
library's byte-level regex (contractions, letters, digits, other symbols, whitespace). There are no special tokens.
"""

from __future__ import annotations

import base64
import functools
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tilewright.llm.arrays import (
    list_array_to_buffers,
    list_array_from_buffers,
    lengths_to_offsets,
    string_array_to_buffers,
    string_array_from_buffers,
)
from tilewright.llm.columns import text_or_empty, with_batch_columns
from tilewright.llm.memo import StringCache

# Printable Latin-1 bytes map to themselves. All other bytes map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_BYTE_TO_CHARACTER = {byte: byte for byte in _PRINTABLE_BYTES} | {
    byte: 0x100 + index
    for index, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)))
}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}

_IS_ASCII_SPACE = np.isin(np.arange(0x100), list(b" \t\n\v\f\r"))
# U+3000 is the highest Unicode whitespace code point.
_IS_SPACE_LAST_BYTE = np.isin(
    np.arange(0x100),
    [
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ],
)


@functools.lru_cache(maxsize=4)
def load_tokenizer(rank_file: str) -> Tokenizer:
    """Load a tokenizer from a local file with one base64-encoded token and its rank per line. The rank is the token id.

    Adjacent tokens are merged, lowest rank first, if their concatenation is in the vocabulary. A pre-token that is
    already in the vocabulary is never split. This produces the same ids as the ``tiktoken`` library.
    """
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {
        base64.b64decode(token_b64)
        .decode("latin-1")
        .translate(_BYTE_TO_CHARACTER): int(rank)
        for token_b64, rank in lines
    }
    if not all(chr(character) in ranks for character in _CHARACTER_TO_BYTE):
        raise ValueError(f"{rank_file} lacks a token for some single byte")
    splits = (
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
    )
    merges = [
        (left, right) for left, right in splits if left in ranks and right in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=True
    )
    return tokenizer


def build_token_bytes_table(tokenizer: Tokenizer) -> pa.Array:
    """Build a lookup table from token id to raw bytes by inverting the byte-to-character map. Unused ids are null."""
    id_to_token = {token_id: token for token, token_id in tokenizer.get_vocab().items()}
    tokens = map(id_to_token.get, range(max(id_to_token) + 1))
    return pa.array(
        [
            token and token.translate(_CHARACTER_TO_BYTE).encode("latin-1")
            for token in tokens
        ],
        pa.binary(),
    )


def chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets that split texts into independently encodable chunks.

    Splits fall before ASCII whitespace that follows a non-whitespace character. The pre-tokenizer regex never matches
    across or looks ahead past such a boundary.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[1:] <= 0x20) + 1
    is_boundary[spaces] = (
        _IS_ASCII_SPACE[data[spaces]] & ~_IS_SPACE_LAST_BYTE[data[spaces - 1]]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class BatchEncoder:
    """Encodes Arrow string arrays within a task. Chunks repeat often, so they are deduplicated and their ids cached."""

    def __init__(self, spark: SparkSession, tokenizer: Tokenizer) -> None:
        token_lengths = (
            pc.binary_length(build_token_bytes_table(tokenizer)).fill_null(0).to_numpy()
        )
        self._shared = spark.sparkContext.broadcast((tokenizer, token_lengths))
        self._memo = StringCache(pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, text_offsets = string_array_to_buffers(texts)
        boundaries = chunk_offsets(data, text_offsets)
        chunks = string_array_from_buffers(data, boundaries).dictionary_encode()
        ids, id_offsets = list_array_to_buffers(
            self._memo.apply(self._encode_chunks, chunks.dictionary).take(
                chunks.indices
            )
        )
        return list_array_from_buffers(
            ids, id_offsets[np.searchsorted(boundaries, text_offsets)]
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        tokenizer, token_lengths = self._shared.value
        data, boundaries = string_array_to_buffers(chunks)
        # The tokenizer is faster on a few long inputs, so leave chunks concatenated wherever it would split them anyway.
        explicit_splits = np.setdiff1d(boundaries, chunk_offsets(data, boundaries[:0]))
        inputs = string_array_from_buffers(data, explicit_splits).to_pylist()
        ids = np.array(
            tokenizer.encode(
                inputs, is_pretokenized=True, add_special_tokens=False
            ).ids,
            np.int32,
        )
        return list_array_from_buffers(
            ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), boundaries)
        )


def encode_documents(
    documents: DataFrame, rank_file: str, offsets: bool = True, decode: bool = False
) -> DataFrame:
    """Add ``token_ids`` for each full text, plus ``token_starts`` and ``token_ends`` if ``offsets`` is set.

    Offsets are zero-based, end-exclusive code point positions. When a character spans several tokens, each of them
    covers the whole character. Null and empty texts have no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows are
    encoded independently, so duplicate rows get identical results and empty input gives empty output. Existing columns
    are preserved unless they share a name with an output column.

    ``decode`` also adds ``decoded_bytes`` as in ``decode_tokens``, avoiding a second Python worker per task.
    """
    tokenizer = load_tokenizer(rank_file)
    encoder = BatchEncoder(documents.sparkSession, tokenizer)
    token_bytes = build_token_bytes_table(tokenizer)
    data, token_offsets = string_array_to_buffers(token_bytes.fill_null(b" "))
    is_char_start = (data & 0xC0) != 0x80
    n_chars_started = np.diff(lengths_to_offsets(is_char_start)[token_offsets]).astype(
        np.int32
    )
    n_chars_spanned = n_chars_started + ~is_char_start[token_offsets[:-1]]

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        result = {"token_ids": encoder.encode(texts)}
        if offsets:
            ids, id_offsets = list_array_to_buffers(result["token_ids"])
            char_offsets = lengths_to_offsets(n_chars_started[ids])
            ends = (
                char_offsets[1:]
                - np.repeat(char_offsets[id_offsets[:-1]], np.diff(id_offsets))
            ).astype(np.int32)
            result["token_starts"] = list_array_from_buffers(
                ends - n_chars_spanned[ids], id_offsets
            )
            result["token_ends"] = list_array_from_buffers(ends, id_offsets)
        if decode:
            result["decoded_bytes"] = _decode_id_lists(result["token_ids"], token_bytes)
        return result

    fields = ["token_ids array<int>"]
    fields += ["token_starts array<int>", "token_ends array<int>"] if offsets else []
    fields += ["decoded_bytes binary"] if decode else []
    return with_batch_columns(
        documents, encode_batch, [text_or_empty()], ", ".join(fields)
    )


def decode_tokens(df: DataFrame, rank_file: str) -> DataFrame:
    """Decode the ``token_ids`` array column, adding ``decoded_bytes`` and ``decoded_text``.

    Token bytes are concatenated before UTF-8 decoding, which restores characters split across tokens. A character
    truncated at either end of the array is preserved in the bytes and becomes U+FFFD in the text. A null array is
    treated as empty. An array containing a null or an unknown id decodes to null.
    """
    token_bytes = build_token_bytes_table(load_tokenizer(rank_file))

    def decode_batch(id_lists: pa.Array) -> dict[str, pa.Array]:
        return {"decoded_bytes": _decode_id_lists(id_lists, token_bytes)}

    decoded_df = with_batch_columns(
        df, decode_batch, [F.col("token_ids")], "decoded_bytes binary"
    )
    text = F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    return decoded_df.drop("decoded_text").withColumn("decoded_text", text)


def _decode_id_lists(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    """Concatenate the token bytes of each id list, using the lookup table from ``build_token_bytes_table``."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    id_offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    tokens = token_bytes.take(pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes))))
    data, token_offsets = string_array_to_buffers(tokens.fill_null(b""))
    decoded = string_array_from_buffers(data, token_offsets[id_offsets], binary=True)
    if not tokens.null_count:
        return decoded
    n_unknown = np.diff(
        lengths_to_offsets(tokens.is_null().to_numpy(zero_copy_only=False))[id_offsets]
    )
    return pc.if_else(n_unknown == 0, decoded, None)
