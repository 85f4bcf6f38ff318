from __future__ import annotations

import base64
from pathlib import Path

import pytest
import tiktoken

from tilewright.llm import queries

# The pre-tokenization regex used to train the vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="session")
def rank_file() -> str:
    return queries.get_rank_file_path()


@pytest.fixture(scope="session")
def yardstick(rank_file: str) -> tiktoken.Encoding:
    """Build a tiktoken encoder for the same vocabulary, as an independent reference implementation."""
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "yardstick", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
