"""The edits in these tests are synthetic."""

import random

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_passthrough_columns_unchanged,
    make_documents,
    prose,
    with_passthrough_columns,
)
from tests.support import make_df, collect_sorted
from tilewright.llm.token_counts import apply_edits, attach_edits, count_tokens
from tilewright.plans.scratch import materialize

EDITS_SCHEMA = "doc_id bigint, start bigint, n_deleted bigint, inserted string"
TEXT_FRAGMENTS = [
    "the",
    "é",
    " ",
    " ",
    "  ",
    "\n",
    "'",
    "s",
    "'ll",
    "42",
    "!",
    "\u00a0",
    "\u3000",
    "🌲",
]


def assert_tree_sums_consistent(row):
    for sums in (row.tree_chars, row.tree_tokens):
        assert all(
            sums[node] == sums[2 * node] + sums[2 * node + 1]
            for node in range(1, len(sums) // 2)
        )
    assert (row.tree_chars[1], row.tree_tokens[1]) == (
        len(row.text or ""),
        row.n_tokens,
    )


def test_counts_stay_exact_across_random_edit_batches(spark, rank_file, yardstick):
    rng = random.Random(0)

    def make_random_text(max_fragments):
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))

    texts = [make_random_text(60) for _ in range(500)]
    counts_df = count_tokens(make_documents(spark, texts), rank_file, leaf_bytes=4)
    for _ in range(3):
        edits = []
        for doc_id, text in enumerate(texts):
            offsets = sorted(
                rng.sample(range(len(text) + 1), min(len(text) + 1, rng.randint(0, 4)))
            )
            for start, limit in reversed(list(zip(offsets, [*offsets[1:], len(text)]))):
                n_deleted = min(rng.choice([0, 1, 3, 999]), limit - start)
                inserted = make_random_text(rng.choice([0, 2, 30]))
                edits.append((doc_id, start, n_deleted, inserted))
                texts[doc_id] = (
                    texts[doc_id][:start]
                    + inserted
                    + texts[doc_id][start + n_deleted :]
                )
        counts_df = materialize(
            apply_edits(
                attach_edits(counts_df, make_df(spark, EDITS_SCHEMA, edits)),
                rank_file,
                leaf_bytes=4,
            )
        )
        for row, text in zip(sorted(counts_df.collect()), texts, strict=True):
            assert (row.text, row.n_tokens) == (
                text,
                len(yardstick.encode_ordinary(text)),
            )
            assert_tree_sums_consistent(row)


def test_small_edit_to_long_text_reencodes_few_characters(spark, rank_file, yardstick):
    text = prose(0, 400_000)
    edits_df = make_df(spark, EDITS_SCHEMA, [(0, 1_000_001, 3, "x y")])
    row = apply_edits(
        attach_edits(count_tokens(make_documents(spark, [text]), rank_file), edits_df),
        rank_file,
    ).first()
    assert row.n_tokens == len(
        yardstick.encode_ordinary(text[:1_000_001] + "x y" + text[1_000_004:])
    )
    assert 0 < row.reencoded_chars < 600


def test_edge_case_edits_have_defined_results(spark, rank_file):
    input_rows = [(i, "abc def", None, None) for i in (0, 1, 2, 3, 4, 4, None)] + [
        (5, None, None, None)
    ]
    edits = [
        (0, -2, 3, None),
        (0, 99, 1, "!"),
        (1, 1, 4, "X"),
        (1, 2, 1, "Y"),
        (2, None, 1, "X"),
        (2, 0, None, "_"),
    ]
    edits += [
        (3, 3, 0, "2"),
        (3, 3, 0, "1"),
        (3, 3, 0, "1"),
        (4, 0, 7, ""),
        (5, 0, 0, "new"),
    ]
    edits += [(None, 0, 1, ""), (9, 0, 1, "")]
    counts_df = count_tokens(
        with_passthrough_columns(
            make_df(spark, DOCUMENTS_SCHEMA, input_rows), "edits", "n_tokens"
        ),
        rank_file,
    )
    edited_df = materialize(
        apply_edits(
            attach_edits(counts_df, make_df(spark, EDITS_SCHEMA, edits)), rank_file
        )
    )
    expected = ["abc def", "bc def!", "aXYef", "_abc def", "abc12 def", "", "", "new"]
    assert [text for _, text in collect_sorted(edited_df, "doc_id", "text")] == expected
    assert_passthrough_columns_unchanged(edited_df.collect())


def test_handles_edge_case_texts_and_empty_input(spark, rank_file, yardstick):
    counts_df = count_tokens(make_documents(spark, EDGE_CASE_TEXTS), rank_file)
    for row in counts_df.collect():
        assert row.n_tokens == len(yardstick.encode_ordinary(row.text or ""))
        assert_tree_sums_consistent(row)
    empty_df = attach_edits(
        count_tokens(make_documents(spark, []), rank_file),
        make_df(spark, EDITS_SCHEMA, []),
    )
    assert apply_edits(empty_df, rank_file).isEmpty()
