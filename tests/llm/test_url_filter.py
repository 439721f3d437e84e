"""Test URL filtering and rule mining. All URLs are synthetic."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallyline.llm import jobs
from tallyline.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    MinedRule,
    filter_urls,
    mine_rules,
)
from tests.support import create_df, records, collect_rows, find_shuffles

LABELLED_SCHEMA = "url string, verdict string"
CASES = {
    None: ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    "example.org/es/": ("", "", None, ALLOW),
    "HTTP://WWW.Example.ORG/es/x?y#z": (
        "www.example.org",
        "/es/x",
        "example.org/es/",
        BLOCK,
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
    "http://badexample.org/en/12": ("badexample.org", "/en/12", "org/", ALLOW),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", BLOCK),
    "http://example.org?to=http://a.com/de/": ("example.org", "", None, ALLOW),
    "://com/de/\n#/": ("com", "/de/\n", "com/de/", BLOCK),
    "http://É.com:80/de/": ("É.com:80", "/de/", None, ALLOW),
    "http://lotto.com/fr/free": ("lotto.com", "/fr/free", "com/fr/", ALLOW),
    "http://lotto.net/a/"
    + "b/" * 50_000
    + "FREE": ("lotto.net", "/a/" + "b/" * 50_000 + "FREE", None, BLOCK),
    "http://free.net/lotto": ("free.net", "/lotto", None, ALLOW),
}


def test_applies_longest_listed_rule_and_falls_back_to_mined_rules(spark):
    pages_df = create_df(spark, [(url,) for url in [*CASES, *CASES]], "url string")
    conflicting_df = pages_df.withColumns(
        dict.fromkeys(["HOST", "rule", "verdict", "confidence"], F.lit("x"))
    )
    result_df = filter_urls(
        conflicting_df,
        jobs.URL_LIST,
        [MinedRule(("host:lotto", "path:free"), 1.0, 0.1)],
    )
    assert (
        collect_rows(result_df.select("host", "path", "rule", "verdict"))
        == [*CASES.values()] * 2
    )
    assert find_shuffles(result_df) == []


def test_block_rule_takes_precedence_on_equal_length(spark):
    listed_rules = [ListedRule(ALLOW, "a.org", "/"), ListedRule(BLOCK, "org", "/xy")]
    assert (
        filter_urls(
            create_df(spark, [("http://a.org/xy",)], "url string"), listed_rules, []
        )
        .first()
        .verdict
        == BLOCK
    )


def test_mined_rules_match_brute_force_and_classify_held_out_urls(spark):
    rng, baskets = random.Random(0), {}
    for i in range(1500):
        host, folder, page = map(
            rng.choice,
            (["news", "lotto", "shop", "pills"], ["free", "paid", "old"], "abc"),
        )
        is_blocked = host == "pills" or (host, folder) == ("lotto", "free")
        tokens = {f"host:{host}", "host:test", f"path:{folder}", f"path:{page}"}
        baskets[f"http://{host}.test/{folder}/{page}?{i}"] = (
            tokens,
            is_blocked,
            is_blocked != (rng.random() < 0.02),
        )
    train_urls = list(baskets)[:1000]
    held_out_urls = list(baskets)[1000:]

    expected = {}
    for size in (1, 2, 3, 4):
        for tokens in {
            itemset
            for url in train_urls
            for itemset in combinations(sorted(baskets[url][0]), size)
        }:
            labels = [
                baskets[url][2]
                for url in train_urls
                if baskets[url][0].issuperset(tokens)
            ]
            if sum(labels) >= max(20, 0.9 * len(labels)) and not any(
                set(rule) < set(tokens) for rule in expected
            ):
                expected[tokens] = pytest.approx(
                    (sum(labels) / len(labels), sum(labels) / 1000)
                )
    labelled_rows = [(url, BLOCK if baskets[url][2] else ALLOW) for url in train_urls]
    rules = mine_rules(
        create_df(
            spark,
            labelled_rows + labelled_rows[:300] + [("http://x/", None)],
            LABELLED_SCHEMA,
        ),
        0.02,
        0.9,
    )
    assert {rule.tokens: rule[1:] for rule in rules} == expected
    assert [rule.tokens for rule in rules] == [
        ("host:lotto", "path:free"),
        ("host:pills",),
    ]

    result_df = filter_urls(
        create_df(spark, [(url,) for url in held_out_urls], "url string"), [], rules
    )
    assert [row.verdict == BLOCK for row in result_df.collect()] == [
        baskets[url][1] for url in held_out_urls
    ]


def test_co_occurring_tokens_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(f"folder{i}" for i in range(60))
    labelled_rows = [(f"http://a.test/{path}?{i}", BLOCK) for i in range(20)] + [
        ("http://a.test/", ALLOW),
        (None, BLOCK),
    ]
    rules = mine_rules(
        create_df(spark, labelled_rows, LABELLED_SCHEMA), min_confidence=1.0
    )
    assert {rule.tokens for rule in rules} == {(f"path:folder{i}",) for i in range(60)}


def test_mines_combined_rule_for_each_equivalent_token(spark):
    path = "/".join(f"folder{i}" for i in range(2000))
    url_specs = [("a", path, BLOCK), ("b", path, ALLOW), ("a", "", ALLOW)]
    labelled_rows = [
        (f"http://{host}.test/{url_path}?{i}", verdict)
        for host, url_path, verdict in url_specs
        for i in range(5)
    ]
    rules = mine_rules(create_df(spark, labelled_rows, LABELLED_SCHEMA))
    assert rules == sorted(
        MinedRule(("host:a", f"path:folder{i}"), 1.0, 1 / 3) for i in range(2000)
    )


@pytest.mark.parametrize("rule_tokens", [2, 3])
def test_mines_all_rules_for_urls_with_many_frequent_tokens(spark, rule_tokens):
    rng = random.Random(1)
    words = [f"w{i:02}" for i in range(24)]
    baskets = [set(rng.sample(words, rng.randint(1, 20))) for _ in range(300)]
    is_blocked = [
        {"w03", "w11", "w20"} <= basket
        or {"w00", "w23"} <= basket
        or rng.random() < 0.1
        for basket in baskets
    ]
    expected = {}
    for size in range(1, rule_tokens + 1):
        for itemset in combinations(words, size):
            labels = [
                label
                for basket, label in zip(baskets, is_blocked)
                if basket.issuperset(itemset)
            ]
            tokens = tuple(f"path:{word}" for word in itemset)
            is_minimal = not any(set(rule) < set(tokens) for rule in expected)
            if sum(labels) >= 30 and sum(labels) / len(labels) >= 0.9 and is_minimal:
                expected[tokens] = sum(labels) / len(labels), sum(labels) / len(baskets)
    urls = [
        f"http:///{'/'.join(sorted(basket))}#{i}" for i, basket in enumerate(baskets)
    ]
    labelled_df = create_df(
        spark,
        [(url, BLOCK if label else ALLOW) for url, label in zip(urls, is_blocked)],
        LABELLED_SCHEMA,
    )
    assert max(map(len, expected)) == rule_tokens
    assert {
        rule.tokens: rule[1:] for rule in mine_rules(labelled_df, 0.1, 0.9, rule_tokens)
    } == expected


def test_empty_input_returns_no_rules_or_rows(spark):
    assert mine_rules(create_df(spark, [], LABELLED_SCHEMA)) == []
    assert (
        collect_rows(
            filter_urls(create_df(spark, [], LABELLED_SCHEMA), jobs.URL_LIST, [])
        )
        == []
    )


def test_every_page_gets_a_verdict(spark, small_dir):
    urls = {page["page_id"]: page["url"] for page in records(small_dir, "pages")}
    verdicts = {rule.host + rule.path: rule.verdict for rule in jobs.URL_LIST}
    result_rows = jobs.url_verdicts(spark, small_dir).collect()
    assert sorted(row.page_id for row in result_rows) == sorted(urls)
    for row in result_rows:
        assert re.fullmatch(
            rf"https?://{re.escape(row.host + row.path)}([?#].*)?",
            urls[row.page_id],
            re.IGNORECASE,
        )
        assert row.verdict == verdicts.get(row.rule, BLOCK if row.mined_rule else ALLOW)
    assert any(row.verdict == BLOCK and row.rule is None for row in result_rows)
