"""All hosts and rules in these tests are synthetic."""

import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_passthrough_columns_unchanged,
    with_passthrough_columns,
)
from tests.support import get_final_plan, make_df, collect_sorted
from tilewright.llm import queries
from tilewright.llm.url_filter import BloomFilter, BloomFilterCascade, classify_urls

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def test_cascade_eliminates_false_positives_within_its_universe(spark):
    universe_df = spark.range(30_000).selectExpr("id", "CAST(id AS string) AS key")
    cascade = BloomFilterCascade.build(
        universe_df.filter("id % 10 = 0"), universe_df, 30_000
    )
    in_first_level = cascade.levels[0].may_hold(F.col("key"))
    in_cascade = cascade.holds(F.col("key"))
    error_counts = universe_df.agg(
        *(
            F.count_if(is_member != F.expr("id % 10 = 0"))
            for is_member in (in_first_level, in_cascade)
        )
    ).first()
    assert error_counts[0] > 100 and error_counts[1] == 0 and len(cascade.levels) > 2
    assert 8 * sum(level.n_words for level in cascade.levels) < 2 * 3000


def test_oversized_bloom_filter_is_rejected(spark):
    keys_df = spark.range(10**9).selectExpr("CAST(id AS string) AS key")
    with pytest.raises(ValueError, match="bytes"):
        BloomFilter.of(keys_df, 10**9, n_probes=6, salt=0)


@pytest.mark.parametrize("rules_per_cascade", [100, 2])
def test_longest_matching_rule_takes_precedence(spark, rules_per_cascade):
    rules = [
        ("test", "/", "block"),
        ("Shop.test", "/en/", "allow"),
        ("a.test", None, "allow"),
        ("test", "/a", "block"),
    ]
    rules += [
        ("both.invalid", "/", "allow"),
        ("both.invalid", "/", "block"),
        (None, "/", "block"),
        ("x", "/", None),
    ]
    cases = [
        (
            "http://WWW.shop.TEST/en/1?to=/de/#x",
            "www.shop.test",
            "/en/1",
            "shop.test/en/",
            "allow",
        ),
        ("http://myshop.test/en/", "myshop.test", "/en/", "test/", "block"),
        ("http://shop.test/EN/", "shop.test", "/EN/", "test/", "block"),
        ("http://shop.test?/en/", "shop.test", "", None, "allow"),
        ("http://a.test/a", "a.test", "/a", "a.test", "allow"),
        ("x://both.invalid/://y/", "both.invalid", "/://y/", "both.invalid/", "block"),
        ("://É.test:80/", "É.test:80", "/", None, "allow"),
        ("http://x/" + "a/" * 100_000, "x", "/" + "a/" * 100_000, None, "allow"),
        *[(url, "", "", None, "allow") for url in (None, "", "shop.test/en/", None)],
    ]
    pages_df = with_passthrough_columns(
        make_df(spark, PAGES_SCHEMA, [(i, case[0]) for i, case in enumerate(cases)]),
        "host",
        "RULE",
        "verdict",
    )
    verdicts_df = classify_urls(
        pages_df,
        make_df(spark, RULES_SCHEMA, rules),
        rules_per_cascade=rules_per_cascade,
    )
    assert [
        row[1:]
        for row in collect_sorted(
            verdicts_df, "page_id", "url", "host", "path", "rule", "verdict"
        )
    ] == cases
    assert_passthrough_columns_unchanged(verdicts_df.collect())


def test_verdicts_match_brute_force(spark):
    rng = random.Random(0)

    def make_random_host_and_path():
        return ".".join(rng.choices("abc", k=rng.randint(1, 4))), "/" + "".join(
            rng.choices("xy/", k=rng.randint(0, 3))
        )

    rules = {
        make_random_host_and_path(): rng.choice(["allow", "block"]) for _ in range(150)
    }
    pages = [make_random_host_and_path() for _ in range(1500)]
    expected = []
    for page_id, (host, path) in enumerate(pages):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                page_id,
                longest_match and "".join(longest_match),
                rules.get(longest_match, "allow"),
            )
        )
    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(pages)
        ],
    )
    verdicts_df = classify_urls(
        pages_df,
        make_df(
            spark, RULES_SCHEMA, [(*rule, verdict) for rule, verdict in rules.items()]
        ),
    )
    assert collect_sorted(verdicts_df, "page_id", "rule", "verdict") == expected


def test_handles_empty_rules_or_pages(spark):
    pages_df = make_df(spark, PAGES_SCHEMA, [(None, "http://a.test/")])
    rules_df = make_df(spark, RULES_SCHEMA, [("test", "/", "allow")])
    assert collect_sorted(
        classify_urls(pages_df, rules_df.limit(0), default="block"), "rule", "verdict"
    ) == [(None, "block")]
    assert classify_urls(pages_df.limit(0), rules_df).isEmpty()


def test_url_verdicts_match_reference_sql_without_join_shuffle_or_python_udf(
    spark, sample_tables
):
    connection = duckdb.connect()
    connection.execute(
        "CREATE TABLE pages AS FROM read_parquet(?)", [f"{sample_tables}/pages.parquet"]
    )
    result_df = queries.url_verdicts(spark, sample_tables)
    assert collect_sorted(result_df) == sorted(
        connection.sql(queries.URL_VERDICTS_SQL).fetchall()
    )
    assert not re.search("Join|Exchange|Python|Arrow", get_final_plan(result_df))
    expected_verdicts = {
        "net/": "block",
        "example.net/en/": "allow",
        "example.com/de/": "block",
        "org/fr/": "allow",
    }
    assert dict(collect_sorted(result_df, "rule", "verdict")) == {
        None: "allow",
        **expected_verdicts,
    }
