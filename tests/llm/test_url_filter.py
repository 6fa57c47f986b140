"""Test the range-join URL filter against brute-force rule matching."""

import random
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tamis.llm.queries import URL_RULES
from tamis.llm.url_filter import apply_url_rules
from tamis.sources.tables import create_small_dataframe
from tests.llm.samples import with_clashing_columns
from tests.support import assert_rows


def run_url_filter(spark, rows, rules, **options):
    pages_df = with_clashing_columns(
        create_small_dataframe(spark, rows, "page_id bigint, url string")
    )
    rules_df = create_small_dataframe(
        spark, rules, "host string, path string, verdict string"
    )
    return apply_url_rules(pages_df.repartition(3), rules_df, **options)


def reference_url_filter(url, rules):
    host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(rule_host + prefix), len(rule_host), verdict, rule_host + prefix)
        for rule_host, prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("block", None))
    return host, path, rule, verdict


def test_handles_edge_case_urls(spark):
    long_path = "/en/" + "x" * 100_000
    cases = [
        (
            "https://WWW.Example.com/en/a?b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        ("http://example.com/en", "example.com", "/en", "com/"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
        ("http://example.com", "example.com", "", None),
        ("http://example.com?x=/en/", "example.com", "", None),
        ("http://example.com:80/en/", "example.com:80", "/en/", None),
        ("http://É.example.net/fr/\n", "É.example.net", "/fr/\n", "net/fr/"),
        ("a://net/es/b://com/", "net", "/es/b://com/", "net/es/"),
        (f"http://example.com{long_path}", "example.com", long_path, "example.com/en/"),
        ("example.com/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    verdicts = {host + path: verdict for host, path, verdict in URL_RULES} | {
        None: "allow"
    }
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    result_df = run_url_filter(
        spark, [(page_id, case[0]) for page_id, case in cases_with_ids], URL_RULES
    )
    assert_rows(
        result_df,
        [(page_id, *case[1:], verdicts[case[3]]) for page_id, case in cases_with_ids],
    )


def test_nested_rules_with_ties_match_reference(spark):
    rng = random.Random(0)

    def make_host():
        return ".".join(
            rng.choices(["a", "ab", "a-b", "b", "0", "é"], k=rng.randint(1, 4))
        )

    def make_path():
        return "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (make_host(), make_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    rows = [(page_id, f"http://{make_host()}{make_path()}") for page_id in range(3000)]
    expected = [(page_id, *reference_url_filter(url, rules)) for page_id, url in rows]
    assert_rows(
        run_url_filter(spark, rows, rules + rules[:9], default="block"), expected
    )


def test_hot_url_does_not_skew_partitions(spark):
    rows = [(page_id, "http://www.example.com/en/") for page_id in range(2000)]
    partition_counts = (
        run_url_filter(spark, rows, URL_RULES)
        .groupBy(spark_partition_id(), "rule")
        .count()
        .collect()
    )
    assert {row.rule for row in partition_counts} == {"www.example.com/en/"}
    assert max(row["count"] for row in partition_counts) < 600


def test_handles_empty_input_and_invalid_rules(spark):
    assert run_url_filter(spark, [], URL_RULES).count() == 0
    rows = [(1, "http://a/")]
    invalid_rules = [(None, "/", "block"), ("", "/", "block"), ("a", "/", None)]
    assert_rows(
        run_url_filter(spark, rows, invalid_rules), [(1, "a", "/", None, "allow")]
    )
    assert_rows(
        run_url_filter(spark, rows, [("A", None, "block")]),
        [(1, "a", "/", "a", "block")],
    )
    with pytest.raises(ValueError, match="verdict"):
        run_url_filter(spark, rows, [], default="maybe")
