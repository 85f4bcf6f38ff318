"""Helpers for building small test corpora. All words, insults and junk text are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
LABELS_SCHEMA = "doc_id bigint, label int"

_SYLLABLES = "ba ce di fo gu ha ké li mo nu pa re si to vü".split()
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in ["", *_SYLLABLES] for c in ["", *_SYLLABLES]
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "a\u00a0b\u2003c \x1f d",
    "森林 🌲🌲 e\u0301",
    "\x00",
    "w" * 5000,
    "a\n\na\n a\na\n",
]


def prose(seed: int, n_words: int = 120) -> str:
    rng = random.Random(seed)
    return "".join(
        word + rng.choice("     \n") for word in rng.choices(VOCABULARY, k=n_words)
    ).rstrip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with a single language and source, and sequential ids starting at 0."""
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "xx", "web") for doc_id, text in enumerate(texts)],
    )


def with_passthrough_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns whose names need escaping or collide with an operator's internal or output columns."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in [*PASSTHROUGH_COLUMNS, *output_cols])
    )


def assert_passthrough_columns_unchanged(rows: Sequence) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in PASSTHROUGH_COLUMNS
    )


PASSTHROUGH_COLUMNS = [
    "key",
    "_row",
    "_EXTRA0",
    "a.b",
    "back`tick",
    "lot",
    "count",
    "estimate",
    "stratum",
    "progress",
    "document",
]
