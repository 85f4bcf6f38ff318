"""Allow or block URLs by host and path rules, using Bloom filter cascades (Larisch et al., 2017).

A Bloom filter of the rule keys has a few false positives. Since every lookup key in the corpus is known up front,
those go into a second filter, that filter's false positives among the rule keys into a third, and so on until none
remain. The cascade is exact for this corpus at a few bytes per rule, and is a plain column expression: pages are
neither joined nor shuffled, and no Python runs on executors.
"""

from __future__ import annotations

import json
import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewright.llm.columns import with_struct_fields
from tilewright.plans.scratch import materialize, materialize_with_metrics

# A cascade takes 2 to 8 bytes per rule, depending on the size of the key universe.
RULES_PER_CASCADE = 1 << 20
MAX_FILTER_BYTES = 32 << 20
MAX_RULE_SHAPES = 10_000
_WORD_BITS = 64
# Every level after the first has a false positive rate of 2 ** -6. Fewer hash functions save space but add levels.
_DEEP_LEVEL_HASHES = 6


@dataclass(frozen=True)
class BloomFilter:
    """One cascade level. ``words`` is its bitset as a constant array; ``salt`` makes it independent of other levels."""

    words: Column
    n_words: int
    n_probes: int
    salt: int

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int, n_probes: int, salt: int) -> BloomFilter:
        """Build a filter from the ``key`` column with a false positive rate of about ``2 ** -n_probes``."""
        n_words = math.ceil(max(n_keys, 1) * n_probes / math.log(2) / _WORD_BITS)
        if n_words * 8 > MAX_FILTER_BYTES:
            raise ValueError(
                f"a filter of {n_keys} keys takes {n_words * 8} bytes, too many to send to every task"
            )
        bit_indices = F.array(
            *(
                _bloom_bit_index(F.col("key"), salt, probe, n_words)
                for probe in range(n_probes)
            )
        )
        nonzero_words = (
            keys.select(F.explode(bit_indices).alias("bit"))
            .groupBy(F.expr(f"bit DIV {_WORD_BITS}"))
            .agg(F.expr(f"bit_or(shiftleft(1L, CAST(bit % {_WORD_BITS} AS int)))"))
        )
        words = [0] * n_words
        for index, word in nonzero_words.collect():
            words[index] = word
        return cls(
            F.from_json(F.lit(json.dumps(words)), "array<bigint>"),
            n_words,
            n_probes,
            salt,
        )

    def may_hold(self, key: Column) -> Column:
        def is_bit_set(probe: Column) -> Column:
            bit_index = _bloom_bit_index(key, self.salt, probe, self.n_words)
            word = F.get(self.words, F.floor(bit_index / _WORD_BITS).cast("int"))
            return F.bit_get(word, (bit_index % _WORD_BITS).cast("int")) == 1

        return F.forall(F.lit(list(range(self.n_probes))), is_bit_set)


@dataclass(frozen=True)
class BloomFilterCascade:
    """Bloom filters where the first stores a set's members and each later one stores the previous false positives."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, n_universe: int
    ) -> BloomFilterCascade:
        """Build a cascade that separates the distinct ``members`` from the rest of ``universe``, by their ``key`` column.

        ``n_universe`` estimates the universe's distinct key count. The first level is sized to give only about as many
        false positives as there are members, and the rest of the universe is never shuffled or materialized.
        """
        n_members = members.count()
        n_probes = max(
            _DEEP_LEVEL_HASHES,
            math.ceil(math.log2(max(n_universe, 1) / max(n_members, 1))),
        )
        levels = [BloomFilter.of(members, n_members, n_probes, salt=0)]
        positives = universe.filter(levels[0].may_hold(F.col("key"))).select(
            "key", F.lit(False).alias("member")
        )
        unresolved = (
            positives.unionByName(members.select("key", F.lit(True).alias("member")))
            .groupBy("key")
            .agg(F.max("member").alias("member"))
        )
        while True:
            is_false_positive = F.col("member") == (len(levels) % 2 == 0)
            unresolved, metrics = materialize_with_metrics(
                unresolved, n_mistaken=F.count_if(is_false_positive)
            )
            if not metrics["n_mistaken"]:
                return cls(tuple(levels))
            levels.append(
                BloomFilter.of(
                    unresolved.filter(is_false_positive),
                    metrics["n_mistaken"],
                    _DEEP_LEVEL_HASHES,
                    len(levels),
                )
            )
            unresolved = unresolved.filter(levels[-1].may_hold(F.col("key")))

    def holds(self, key: Column) -> Column:
        """Test membership of a key in the universe. Members match an odd number of consecutive levels from the first."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.may_hold(key) & ~is_member
        return is_member


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_cascade: int = RULES_PER_CASCADE,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (host and path concatenated) and ``verdict`` for each ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``, which is ``allow`` or ``block``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's. The longest rule takes priority, with ties going to the longer host.
    A rule with conflicting verdicts blocks, and one with a null or empty path matches every path. A rule is ignored if
    it has no host, no valid verdict, a ``/`` in its host, or a non-empty path that does not start with ``/``.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path follows, up
    to a ``?`` or ``#``. Both are empty for a null URL or one without ``://``. Rows are classified independently, so
    duplicates get the same result and empty input gives empty output. Other columns are preserved unless they share a
    name with an output column.

    Above ``rules_per_cascade`` rules, they are hash-partitioned into several cascades that are applied sequentially.
    """
    if default not in ("allow", "block"):
        raise ValueError(f"the default must be allow or block, but is {default!r}")
    unique_rules, metrics = materialize_with_metrics(
        _deduplicate_rules(rules), n_rules=F.count("*")
    )
    shapes = (
        unique_rules.select("n_labels", "path_length")
        .distinct()
        .limit(MAX_RULE_SHAPES + 1)
        .collect()
    )
    if len(shapes) > MAX_RULE_SHAPES:
        raise ValueError(
            f"the rules have over {MAX_RULE_SHAPES} combinations of host labels and path length"
        )

    parsed = with_struct_fields(pages, parse_host_and_path(F.col("url")))
    candidates = _candidate_keys(sorted(map(tuple, shapes)))
    universe = parsed.select(F.explode(candidates).alias("key"))
    n_universe = universe.agg(F.approx_count_distinct("key")).first()[0]
    n_shares = max(math.ceil(metrics["n_rules"] / rules_per_cascade), 1)
    classified = with_struct_fields(
        parsed,
        F.struct(
            F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict")
        ),
    )
    for share in range(n_shares):
        in_bucket = partial(_in_hash_bucket, share, n_shares)
        bucket_rules, bucket_universe = (
            keys.filter(in_bucket(F.col("key"))) for keys in (unique_rules, universe)
        )
        rule_cascade = BloomFilterCascade.build(
            bucket_rules, bucket_universe, n_universe // n_shares
        )
        block_cascade = BloomFilterCascade.build(
            bucket_rules.filter("blocks"), bucket_rules, metrics["n_rules"] // n_shares
        )
        previous = materialize(classified) if share else classified
        classified = _apply_rule_overrides(
            previous, F.filter(candidates, in_bucket), rule_cascade, block_cascade
        )
    return classified


def parse_host_and_path(url: Column) -> Column:
    """Parse a URL into a struct of non-null ``host`` and ``path``."""
    host, path = (
        F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    return F.struct(_ascii_lower(host).alias("host"), path.alias("path"))


def _apply_rule_overrides(
    classified: DataFrame,
    candidates: Column,
    rule_cascade: BloomFilterCascade,
    block_cascade: BloomFilterCascade,
) -> DataFrame:
    """Overwrite ``rule`` and ``verdict`` where a candidate key matches a higher-priority rule."""

    def rule_priority(key: Column) -> Column:
        return F.array(F.length(key), F.length(F.substring_index(key, "/", 1)))

    def update_best_match(best: Column, key: Column) -> Column:
        verdict = F.when(block_cascade.holds(key), "block").otherwise("allow")
        is_better_match = (
            rule_priority(key) > rule_priority(F.coalesce(best.rule, F.lit("")))
        ) & rule_cascade.holds(key)
        return F.when(
            is_better_match, F.struct(key.alias("rule"), verdict.alias("verdict"))
        ).otherwise(best)

    return with_struct_fields(
        classified,
        F.aggregate(candidates, F.struct("rule", "verdict"), update_best_match),
    )


def _in_hash_bucket(share: int, n_shares: int, key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_shares)) == share


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        (host != "") & ~host.contains("/") & ((path == "") | path.startswith("/"))
    )
    shape_cols = [
        F.size(F.split(host, r"\.")).alias("n_labels"),
        F.length(path).alias("path_length"),
    ]
    return (
        rules.filter(is_valid & F.col("verdict").isin("allow", "block"))
        .groupBy(F.concat(host, path).alias("key"), *shape_cols)
        .agg(F.max(F.col("verdict") == "block").alias("blocks"))
    )


def _candidate_keys(shapes: Sequence[tuple[int, int]]) -> Column:
    """Return the rule keys that could match a URL, one per applicable (host label count, path length) in ``shapes``."""
    n_labels = F.size(F.split("host", r"\."))
    rule_shapes = F.from_json(F.lit(json.dumps(shapes)), "array<array<int>>")
    applicable_shapes = F.filter(
        rule_shapes,
        lambda shape: (shape[1] <= F.length("path")) & (shape[0] <= n_labels),
    )

    def build_key(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape[0]
        )
        return F.concat(domain, F.left("path", shape[1]))

    return F.transform(applicable_shapes, build_key)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _bloom_bit_index(
    key: Column, salt: int, probe: Column | int, n_words: int
) -> Column:
    return F.pmod(
        F.xxhash64(F.lit(salt), F.lit(probe), key), F.lit(n_words * _WORD_BITS)
    )
