import hashlib
import random
import sys

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passthrough_columns_unchanged,
    make_documents,
    prose,
    with_passthrough_columns,
)
from tests.support import collect_sorted
from tilewright.llm import queries
from tilewright.llm.byte_bpe import decode_tokens, encode_documents, load_tokenizer

TEXT_FRAGMENTS = ["aa", "'re", *"aéà  \n\t's7…\u0085  \x1c𝒳"]


def test_token_ids_match_tiktoken_and_round_trip(spark, rank_file, yardstick):
    rng = random.Random(0)
    random_texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=30)) for _ in range(2000)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        " " * 999 + "a",
        *random_texts,
    ]
    input_df = with_passthrough_columns(
        make_documents(spark, texts), "token_ids", "decoded_text"
    )
    rows = sorted(
        decode_tokens(encode_documents(input_df, rank_file), rank_file).collect(),
        key=lambda row: row.doc_id,
    )
    for row, text in zip(rows, (text or "" for text in texts), strict=True):
        assert row.token_ids == yardstick.encode_ordinary(text)
        assert (
            list(zip(row.token_starts, row.token_ends))
            == load_tokenizer(rank_file).encode(text).offsets
        )
        assert (row.decoded_bytes, row.decoded_text) == (text.encode(), text)
    assert_passthrough_columns_unchanged(rows)


def test_encodes_long_texts_and_wide_unicode_range(spark, rank_file, yardstick):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    texts = [
        prose(0, 400_000),
        "".join(f"a{chr(code_point)}'s " for code_point in code_points),
    ]
    ids = (
        encode_documents(make_documents(spark, texts), rank_file, offsets=False)
        .orderBy("doc_id")
        .toArrow()["token_ids"]
    )
    assert ids.to_pylist() == list(map(yardstick.encode_ordinary, texts))


def test_decode_handles_partial_characters_and_unknown_ids(spark, rank_file, yardstick):
    ids = yardstick.encode_ordinary("a𝒳")
    cases = [ids, ids[:-1], ids[-1:], None, [ids[0], None], [-1], [10**6]]
    input_df = spark.createDataFrame(
        pa.table(
            {"i": range(len(cases)), "token_ids": pa.array(cases, pa.list_(pa.int32()))}
        )
    )
    decoded = decode_tokens(input_df, rank_file).orderBy("i").collect()
    assert [row.decoded_text for row in decoded] == [
        "a𝒳",
        "a\ufffd",
        "\ufffd",
        "",
        None,
        None,
        None,
    ]
    assert decoded[1].decoded_bytes + decoded[2].decoded_bytes == "a𝒳".encode()


def test_handles_invalid_utf8_and_empty_input(spark, rank_file):
    invalid_utf8_df = spark.range(1).select(
        F.unhex(F.lit("61FF")).cast("string").alias("text")
    )
    assert (
        decode_tokens(encode_documents(invalid_utf8_df, rank_file), rank_file)
        .first()
        .decoded_text
        == "a\ufffd"
    )
    assert decode_tokens(
        encode_documents(make_documents(spark, []), rank_file), rank_file
    ).isEmpty()


def test_token_digests_match_tiktoken(spark, sample_tables, yardstick):
    def expected_row(doc_id, text, **_):
        ids = yardstick.encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        return (doc_id, len(ids), *digests, len(text))

    input_rows = pq.read_table(f"{sample_tables}/documents.parquet").to_pylist()
    assert collect_sorted(queries.token_digests(spark, sample_tables)) == sorted(
        expected_row(**row) for row in input_rows
    )
