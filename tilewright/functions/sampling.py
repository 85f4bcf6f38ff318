"""Deterministic hash-based sampling that is independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_RESOLUTION = 1 << 53


def in_sample(fraction: float, *key_cols: Column | str, seed: int = 0) -> Column:
    """Return true for a pseudorandom ``fraction`` of distinct keys. Larger samples are supersets of smaller ones."""
    if fraction >= 1:
        return F.lit(True)
    return F.pmod(F.xxhash64(F.lit(seed), *key_cols), F.lit(_RESOLUTION)) < int(
        fraction * _RESOLUTION
    )


def sample_level(*key_cols: Column | str, seed: int = 0) -> Column:
    """Assign each key a geometrically distributed level from 0, with a 1/4 probability of reaching each next level."""
    return F.floor(
        F.log(
            4.0,
            _RESOLUTION
            / (F.pmod(F.xxhash64(F.lit(seed), *key_cols), F.lit(_RESOLUTION)) + 1),
        )
    )
