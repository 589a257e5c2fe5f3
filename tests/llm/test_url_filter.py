"""Test URL filtering against brute-force rule matching. All URLs are synthetic."""

import random
import re
from fnmatch import fnmatchcase

import pytest

from driftgauge.llm import url_filter
from driftgauge.llm.url_filter import classify_urls, create_rule_table
from tests.compare import assert_rows
from tests.llm import corpus


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def brute_force_match_rules(url, rules):
    parts = re.search("://([^/?#]*)([^?#]*)", url)
    host, path = parts[1].lower(), parts[2]

    def matches_url(pattern):
        rule_host, slash, rule_path = pattern.removesuffix("$").partition("/")
        rule_path = slash + rule_path + ("" if pattern.endswith("$") else "*")
        return fnmatchcase("." + host, "*." + rule_host.lower()) and fnmatchcase(
            path, rule_path
        )

    matching_rules = [
        (-len(p), verdict != "block", p, verdict)
        for p, verdict in rules
        if matches_url(p)
    ]
    return url, host, path, *min(matching_rules, default=(None, "allow"))[-2:]


@pytest.mark.parametrize("settings", [[], ["no_broadcast"]])
def test_indexed_rule_lookup_matches_brute_force(spark, request, settings):
    for fixture_name in settings:
        request.getfixturevalue(fixture_name)
    rng = random.Random(0)

    def make_host_path(labels, segments):
        host = ".".join(rng.choices(labels, k=rng.randrange(1, 4)))
        return "/".join([host, *rng.choices(segments, k=rng.randrange(3))])

    labels = ["ad", "ads", "Bad", "a-d", "test"]
    segments = ["", "en", "end", "En", "a+b", "(x).js"]
    urls = [
        "http://" + make_host_path(labels, segments) + suffix
        for suffix in ["", "?ad", "#/en"] * 200
    ]
    patterns = [
        make_host_path([*labels, "a*", "*d"], [*segments, "*.js", "e*"])
        for _ in range(150)
    ]
    patterns = [pattern + rng.choice(["", "", "$"]) for pattern in patterns]
    rules = [(pattern, rng.choice(["allow", "block"])) for pattern in patterns]
    urls += urls[:1] * 300
    classified_df = classify_urls(
        make_urls_df(spark, urls), create_rule_table(spark, rules)
    )
    assert_rows(classified_df, [brute_force_match_rules(url, rules) for url in urls])
    assert "Python" not in corpus.get_executed_plan(classified_df)


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("net/", "block"),
        ("net/", "block"),
        ("example.net/en/", "allow"),
        ("", "block"),
    ]
    rules += [
        (None, "block"),
        ("org/", None),
        ("a.test/", "allow"),
        ("a.test/", "block"),
    ]
    long_path = "/en/" + "x/" * 50_000
    expected = [
        (None, "", "", None, "review"),
        ("", "", "", None, "review"),
        ("example.net/", "", "", None, "review"),
        ("http://example.net", "example.net", "", None, "review"),
        ("http://example.net:80/", "example.net:80", "/", None, "review"),
        ("http://planet/", "planet", "/", None, "review"),
        (
            "http://example.org/?to=http://example.net/",
            "example.org",
            "/",
            None,
            "review",
        ),
        ("HTTP://É.Example.NET/EN/\n", "É.example.net", "/EN/\n", "net/", "block"),
        ("://a.test/#", "a.test", "/", "a.test/", "block"),
        (
            "http://example.net" + long_path,
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
    ]
    urls_df = corpus.with_conflicting_columns(
        make_urls_df(spark, [row[0] for row in expected]), "Host", "token"
    )
    actual = classify_urls(
        urls_df, create_rule_table(spark, rules), default="review"
    ).collect()
    assert_rows([(row.url, *row[-4:]) for row in actual], expected)
    assert corpus.preserves_conflicting_columns(actual)


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    tokens_df = make_urls_df(spark, 3 * ["", "com"] + 2 * ["example"] + ["de"]).toDF(
        "token"
    )
    rules = [
        ("example.com/de/", "block"),
        ("example.com/de", "block"),
        ("*x*/y", "block"),
    ]
    index = url_filter._build_rule_index(
        create_rule_table(spark, rules), tokens_df
    ).select("pattern", "token")
    assert_rows(
        index, [("example.com/de/", "de"), ("example.com/de", "example"), ("*x*/y", "")]
    )


def test_handles_empty_url_or_rule_table(spark):
    assert (
        classify_urls(
            make_urls_df(spark, []), create_rule_table(spark, [("net/", "block")])
        ).collect()
        == []
    )
    classified_df = classify_urls(
        make_urls_df(spark, ["http://example.net/"]), create_rule_table(spark, [])
    )
    assert classified_df.first().verdict == "allow"
