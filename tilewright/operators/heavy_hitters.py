"""Find a table's heavy hitters (frequent keys) without shuffling the long tail of infrequent keys.

The first pass builds a count-min sketch (Cormode and Muthukrishnan, 2005). Each of a key's counters is an upper bound
on its true count, so a key with any counter below the threshold is infrequent. The second pass filters those keys out
map-side and counts the rest exactly. Only the counters and the few candidate keys are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewright.plans.joins import SizedFrame, skew_safe_join
from tilewright.plans.scratch import materialize_with_metrics

# With this many counters per possible heavy hitter, each sketch row has a false positive rate of about 1 in 16.
_COUNTERS_PER_HEAVY_KEY = 16


@dataclass(frozen=True)
class CountMinSketch:
    """A ``depth`` by ``width`` sketch over the ``keys`` of ``n_rows`` input rows. Only non-zero counters are stored."""

    keys: Sequence[str]
    depth: int
    width: int
    n_rows: int
    counters: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], depth: int, width: int
    ) -> CountMinSketch:
        if min(depth, width) < 1:
            raise ValueError(
                f"a sketch needs a positive depth and width, not {depth} and {width}"
            )
        counter_indices = F.posexplode(
            F.array(*(_counter_index(keys, level, width) for level in range(depth)))
        )
        counts = (
            df.select(counter_indices.alias("level", "counter"))
            .groupBy("level", "counter")
            .count()
        )
        counters, metrics = materialize_with_metrics(counts, total=F.sum("count"))
        return cls(keys, depth, width, (metrics["total"] or 0) // depth, counters)

    def may_reach(self, df: DataFrame, min_count: int) -> DataFrame:
        """Filter to rows whose key has all its counters at ``min_count`` or above. There are no false negatives."""
        for level in range(self.depth):
            heavy_counters = self.counters.filter(
                (F.col("level") == level) & (F.col("count") >= min_count)
            )
            heavy_indices = SizedFrame.at_most(
                heavy_counters.select(F.col("counter").alias("_counter")),
                min(self.n_rows // min_count, self.width),
            )
            hashed = df.withColumn(
                "_counter", _counter_index(self.keys, level, self.width)
            )
            df = skew_safe_join(hashed, heavy_indices, ["_counter"], "left_semi").drop(
                "_counter"
            )
        return df


def heavy_hitters(
    df: DataFrame,
    keys: Sequence[str],
    min_share: Fraction,
    *aggregates: Column,
    depth: int = 4,
) -> DataFrame:
    """Return the exact count ``n``, ``share`` and any ``aggregates`` of keys with at least ``min_share`` of the rows.

    Null is treated as a regular key value. The result has at most ``1 / min_share`` keys.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"the share must be above 0 and at most 1, but is {min_share}")
    sketch = CountMinSketch.of(
        df, keys, depth, math.ceil(_COUNTERS_PER_HEAVY_KEY / min_share)
    )
    min_count = max(math.ceil(min_share * sketch.n_rows), 1)
    n = F.count("*")
    candidates = sketch.may_reach(df, min_count).groupBy(*keys)
    return candidates.agg(
        n.alias("n"), (n / sketch.n_rows).alias("share"), *aggregates
    ).filter(F.col("n") >= min_count)


def _counter_index(keys: Sequence[str], level: int, width: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(level), *keys), F.lit(width))
