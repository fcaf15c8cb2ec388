from collections import Counter
from itertools import product

import pytest

from tests.llm.corpus import collect_multiset
from wardmark.llm.url_filter import RULE_SCHEMA, apply_url_rules

# All hosts and URLs are synthetic test data.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "Example.NET", "/en/priv"),
    ("block", "a.example.net", None),
    ("allow", "org", "/fr/"),
    ("block", "org", "/fr/"),
    ("allow", "net", "/en/private/press/"),
    ("block", None, "/"),
]


def pages(spark, urls):
    rows = [(None, url, "old", "old", "old") for url in urls]
    return spark.createDataFrame(
        rows, "page_id long, url string, Host string, match string, row string"
    )


def find_longest_matching_rule(host, path):
    matches = [
        (len(rule := domain.lower() + (prefix or "")), verdict, rule)
        for verdict, domain, prefix in RULES
        if domain
        and f".{host}".endswith(f".{domain.lower()}")
        and path.startswith(prefix or "")
    ]
    _, verdict, rule = max(matches, default=(0, "allow", None))
    return rule, verdict


def test_verdicts_match_brute_force(spark, at_any_size):
    hosts = [
        "net",
        "example.net",
        "b.a.example.net",
        "notexample.net",
        "example.net.org",
        "internet",
        "net:80",
        "",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "//en/",
        "/en/private",
        "/en/private/press/1",
        "/fr/" + "x/" * 20_000,
    ]
    host_paths = list(product(hosts, paths)) * 2
    result_df = apply_url_rules(
        pages(
            spark,
            [
                f"https://{host.upper()}{path}?next=/en/#top"
                for host, path in host_paths
            ],
        ),
        spark.createDataFrame(RULES, RULE_SCHEMA),
    )
    assert result_df.columns == [
        "page_id",
        "url",
        "match",
        "row",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    expected = Counter(
        (*host_path, *find_longest_matching_rule(*host_path))
        for host_path in host_paths
    )
    assert (
        collect_multiset(result_df.select("host", "path", "rule", "verdict"))
        == expected
    )


def test_malformed_urls_get_default_verdict(spark):
    urls = [None, "", "example.net/en/", "x://É.net#/a", "a?b://c/d://e\nf"]
    result_df = apply_url_rules(
        pages(spark, urls), spark.createDataFrame([], RULE_SCHEMA), default="block"
    )
    assert [(row.host, row.path) for row in result_df.collect()] == [("", "")] * 3 + [
        ("É.net", ""),
        ("c", "/d://e\nf"),
    ]
    assert collect_multiset(result_df.select("rule", "verdict")) == {(None, "block"): 5}


def test_empty_input_and_invalid_rules(spark):
    assert (
        apply_url_rules(
            pages(spark, []), spark.createDataFrame(RULES, RULE_SCHEMA)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="allow or block"):
        apply_url_rules(
            pages(spark, []), spark.createDataFrame([(None, "net", "/")], RULE_SCHEMA)
        )
