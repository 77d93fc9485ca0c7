import random
import re
from collections import Counter

import pytest

from dealmart.llm.url_rules import apply_url_rules
from tests.llm.texts import collect_by_id, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def collect_url_verdicts(spark, urls, rules, **settings):
    pages_df = spark.createDataFrame(list(enumerate(urls)), PAGES_SCHEMA)
    rows_by_id = collect_by_id(
        apply_url_rules(
            pages_df, spark.createDataFrame(rules, RULES_SCHEMA), **settings
        ),
        "page_id",
    )
    return [tuple(rows_by_id[page_id])[1:] for page_id in range(len(urls))]


def brute_force_url_verdict(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


@pytest.mark.parametrize("run_length", [1, 3, 128])
def test_deeply_nested_rules_match_brute_force(spark, many_partitions, run_length):
    rng = random.Random(run_length)

    def generate_host(max_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "a-", "é"], k=rng.randint(1, max_labels))
        )

    def generate_path(max_length):
        return ("/" + "".join(rng.choices("x/.😀", k=max_length)))[
            : rng.randint(0, max_length)
        ]

    rules = [
        (generate_host(3), generate_path(4), rng.choice(["allow", "block"]))
        for _ in range(120)
    ]
    urls = [
        f"http://{rng.choice([generate_host(4), 'b.a'])}{generate_path(6)}"
        for _ in range(700)
    ]
    actual = collect_url_verdicts(spark, urls, rules, run_length=run_length)
    assert actual == [brute_force_url_verdict(url, rules) for url in urls]


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("org", "/", "allow"),
        ("Example.org", "/es/", "block"),
        ("example.org", "/es/", "allow"),
        ("org", "/a/very/long/path", "block"),
        ("example.org", "/a", "allow"),
        ("net", None, "allow"),
        (None, "/", "allow"),
        ("com", "/", "maybe"),
    ]
    long_path = "/es/" + "x" * 300_000
    expected = {
        "HTTP://WWW.Example.ORG/es/1?q=/#top": (
            ("www.example.org", "/es/1", "example.org/es/", "block")
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org/a/very/long/path": (
            ("example.org", "/a/very/long/path", "org/a/very/long/path", "block")
        ),
        f"http://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        "http://example.org?/es/": ("example.org", "", None, "block"),
        "http://É.org:80/\n": ("É.org:80", "/\n", None, "block"),
        "a://b.net#c://d.org/": ("b.net", "", "net", "allow"),
        "http://example.com/": ("example.com", "/", None, "block"),
        **dict.fromkeys([None, "", "example.org/es/", "://"], ("", "", None, "block")),
    }
    assert collect_url_verdicts(spark, expected, rules, default="block") == list(
        expected.values()
    )


def test_assigns_verdict_to_every_duplicate_row(spark, many_partitions):
    pages_df = spark.createDataFrame(
        [(1, "a://c.b/x")] * 300 + [(1, "a://b/")], PAGES_SCHEMA
    )
    rules_df = spark.createDataFrame(
        [("b", "/", "allow"), ("c.b", "/x", "block")], RULES_SCHEMA
    )
    assert Counter(map(tuple, apply_url_rules(pages_df, rules_df).collect())) == {
        (1, "c.b", "/x", "c.b/x", "block"): 300,
        (1, "b", "/", "b/", "allow"): 1,
    }


def test_empty_rules_allow_all_urls(spark):
    pages_df = spark.createDataFrame(
        [(1, "a://b/"), (1, "a://b/"), (None, None)], PAGES_SCHEMA
    )
    conflicting_df = with_conflicting_columns(
        pages_df, "host", "key", "number", "point", "verdict"
    )
    rows = apply_url_rules(
        conflicting_df, spark.createDataFrame([], RULES_SCHEMA)
    ).collect()
    assert Counter(map(tuple, rows)) == {
        (1, "b", "/", None, "allow"): 2,
        (None, "", "", None, "allow"): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert collect_url_verdicts(spark, [], [("org", "/", "block")]) == []
