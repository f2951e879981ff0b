import random
import re

import pytest
from pyspark.sql import functions as F

from feedmill.llm import jobs
from feedmill.llm.globs import GlobAutomaton, escape
from feedmill.llm.sql import SITE_RULE_SQL
from feedmill.llm.url_filter import (
    UrlRule,
    canonical_form,
    classify_urls,
    filter_allowed_urls,
    build_site_rules,
)
from tests.support import assert_same_rows, run_sql

GLOB_TO_REGEX = {
    "a": "a",
    "b": "b",
    "é": "é",
    "/": "/",
    r"\*": r"\*",
    "?": "[^/]",
    "[a-b😀]": "[a-b😀]",
    "[!a]": "[^a/]",
    "a*": "a[^/]*",
    "b**": "b.*",
}

# Synthetic test URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com",
    "http://com/",
    "http://notcom/",
    "HTTP://WWW.Example.COM/en/x",
    "http://example.com/EN/",
    "http://a.example.com/en/?q#f",
    "http://example.com?x=/en/",
    "http://myexample.com/en/",
    "http://example.com:80/en/",
    "http://É.net/es/",
    "http://a.org/b.net/es/",
    "x?u=http://a.net/fr/1://b.com/",
    "http://a\n.net/fr/\n",
    "http://.net/es/",
    "http://a.net/es/" + "x" * 20_000,
    "http://m.adult-x.example.net/en/1",
]


def test_automaton_returns_first_matching_pattern():
    rng = random.Random(1)
    patterns = [
        rng.choices(list(GLOB_TO_REGEX), k=rng.randint(3, 7)) for _ in range(150)
    ] + [[], ["a"] * 130]
    texts = [
        "".join(rng.choices("aabé/*😀\n", k=rng.randint(0, 9))) for _ in range(6000)
    ] + ["a" * 130, "a" * 129]
    regexes = [
        re.compile("".join(map(GLOB_TO_REGEX.get, parts)), re.DOTALL)
        for parts in patterns
    ]
    expected = [
        next((n for n, regex in enumerate(regexes) if regex.fullmatch(text)), -1)
        for text in texts
    ]
    assert (
        GlobAutomaton(["".join(parts) for parts in patterns])
        .first_match(texts)
        .tolist()
        == expected
    )
    assert len(set(expected)) > 50


def test_escaped_text_matches_only_itself():
    assert GlobAutomaton([escape("a*[b]?\\")]).first_match(
        ["a*[b]?\\", "axbc\\"]
    ).tolist() == [0, -1]


@pytest.mark.parametrize("pattern", ["a[b", "a\\", "[]", "[z-a]"])
def test_rejects_malformed_patterns(pattern):
    with pytest.raises(ValueError):
        GlobAutomaton([pattern])


@pytest.mark.parametrize("odd", [False, True])
def test_job_matches_reference_sql(spark, data_dir, tmp_path, odd):
    if odd:
        data_dir = str(tmp_path)
        pages = spark.createDataFrame(
            enumerate(EDGE_CASE_URLS), "page_id long, url string"
        )
        pages.write.parquet(f"{data_dir}/pages.parquet")
    rows = jobs.url_verdicts(spark, data_dir).collect()
    assert_same_rows(
        [(*row[:4], row.rule and row.verdict) for row in rows],
        run_sql(SITE_RULE_SQL, data_dir),
    )
    blocklist_regex = re.compile("adult-|ads-|casino|-bets|pills|spam")
    pattern_verdicts = {
        (bool(blocklist_regex.search(row.host)), row.verdict)
        for row in rows
        if not row.rule
    }
    assert pattern_verdicts == {(True, "block"), (False, "allow")}


def test_handles_rule_ties_duplicate_rows_and_column_name_collisions(spark):
    rules = build_site_rules(
        [("allow", "A.org", "/x"), ("block", "a.org", "/x"), ("allow", "a.org", "")]
    )
    urls = [
        "http://a.org/xy",
        "http://a.org/xy",
        "http://b.a.org",
        "http://a.org/z",
        "http://a.organic/",
    ]
    df = spark.createDataFrame(
        [(url, 1, None) for url in urls], "host string, verdict int, other string"
    )
    classified_df = classify_urls(df, rules, default="block", url="host")
    expected = (
        [("a.org/x", "block")] * 2 + [("a.org/", "allow")] * 2 + [(None, "block")]
    )
    assert_same_rows(classified_df.select("rule", "verdict"), expected)
    assert sorted(classified_df.columns) == [
        "glob",
        "host",
        "other",
        "path",
        "rule",
        "verdict",
    ]


def test_canonicalizes_urls():
    # The URLs and password are synthetic test data.
    expected = {
        "": "",
        "a.org": "a.org",
        "a.org/": "a.org/",
        "me:secret@%41.org.:8080/X": "a.org/X",
        "[::1]:80//a/./b/../c": "[::1]/a/c",
        "[::1]/../../a/b/..": "[::1]/a/",
        "a.org/x/%2e%2E/%7ey%2fz%c3%a9%zz%": "a.org/~y%2Fz%C3%A9%zz%",
        "a.org" + "/b" * 50_000 + "/.." * 50_000: "a.org/",
    }
    assert {raw_url: canonical_form(raw_url) for raw_url in expected} == expected


def test_non_canonical_urls_do_not_bypass_rules(spark):
    # Synthetic test URLs.
    blocked = [
        "a.org/ads/1",
        "me@A.org.:80/ads/1",
        "a.org//%61ds/1",
        "a.org/x/../ads/1",
        "a.org/ads/%6Fwn",
    ]
    allowed = ["a.org/ads/own", "a.org/ads/../news", "a.org@b.org/ads/1"]
    rules = [
        UrlRule("allow", "a.org/ads/own", as_written=True),
        *build_site_rules([("block", "a.org", "/ads/")]),
    ]
    rows = [(f"http://{url}", 7) for url in blocked + allowed] + [(None, 7)]
    filtered_df = filter_allowed_urls(
        spark.createDataFrame(rows, "url string, verdict int"), rules
    )
    assert_same_rows(filtered_df, rows[len(blocked) :])


def test_handles_empty_rules_and_input_and_rejects_unknown_verdict(spark):
    df = spark.range(2).select(F.lit("http://a.org/").alias("url"))
    assert_same_rows(classify_urls(df, []).select("verdict"), [("allow",)] * 2)
    assert classify_urls(df.limit(0), [UrlRule("block", "**")]).collect() == []
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(df, [UrlRule("deny", "**")])
