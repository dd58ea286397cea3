"""Test the URL filter against explicit cases and brute-force rule mining. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from panewise.llm import queries, url_rules
from tests.llm.corpus import make_df, has_python_step


def make_pages_df(spark, rows):
    return make_df(spark, rows, page_id=pa.int64(), url=pa.string())


def make_labelled_df(spark, rows):
    return make_df(spark, rows, url=pa.string(), bad=pa.bool_())


def tokenize_url(url):
    parts = zip(
        ("host", "path", "query"), re.search("://([^/?]*)([^?]*)(.*)", url).groups()
    )
    return sorted(
        {
            f"{prefix}:{word}"
            for prefix, text in parts
            for word in re.findall(r"\w+", text)
        }
    )


def test_parses_host_and_path_and_applies_longest_matching_site_rule(spark):
    cases = {
        "https://A.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?next=/es/": ("example.org", "", None, "allow"),
        "http://É.com/de/\nx://b.org/": (
            "É.com",
            "/de/\nx://b.org/",
            "com/de/",
            "block",
        ),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "://com/fr/"
        + "a/" * 50_000: ("com", "/fr/" + "a/" * 50_000, "com/fr/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), *enumerate(cases), (None, "")]
    rules_df = url_rules.mine_block_rules(make_labelled_df(spark, []))
    result_df = url_rules.filter_urls(
        make_pages_df(spark, rows), rules_df, queries.SITE_RULES
    )
    assert Counter(row[:5] for row in result_df.collect()) == Counter(
        (i, *cases[u]) for i, u in rows
    )
    assert url_rules.filter_urls(make_pages_df(spark, []), rules_df).count() == 0


def test_mined_rules_and_verdicts_match_brute_force(spark):
    rng, rows = random.Random(2), []
    for _ in range(900):
        site = rng.choice(["free", "news", "shop"])
        topic = rng.choice(["bets", "cats", "maps"])
        url = f"http://{site}.test/{topic}/{rng.randrange(150)}?{rng.choice('ab')}"
        rows.append(
            (url, rng.random() < (0.95 if (site, topic) == ("free", "bets") else 0.05))
        )
    total_counts, bad_counts = Counter(), Counter()
    for url, is_bad in rows:
        for itemset in (
            itemset
            for size in range(1, 6)
            for itemset in combinations(tokenize_url(url), size)
        ):
            total_counts[itemset] += 1
            bad_counts[itemset] += is_bad
    expected = {
        s: n / total_counts[s]
        for s, n in bad_counts.items()
        if n >= 5 and n / total_counts[s] >= 0.8
    }
    assert ("host:free", "path:bets") in expected and ("host:free",) not in expected

    rules_df = url_rules.mine_block_rules(
        make_labelled_df(spark, [*rows, (None, True), (rows[0][0], None)])
    )
    actual = {tuple(rule.body): rule.confidence for rule in rules_df.collect()}
    assert actual == pytest.approx(expected)
    urls = [url for url, _ in rows] + ["https://www.free.other/x/bets"]
    for row in url_rules.filter_urls(
        make_pages_df(spark, enumerate(urls)), rules_df
    ).collect():
        confidences = [
            c
            for itemset, c in expected.items()
            if {*itemset} <= {*tokenize_url(urls[row.page_id])}
        ]
        assert row.verdict == ("block" if confidences else "allow")
        assert row.confidence == max(confidences, default=None)


def test_rule_count_is_bounded_for_frequent_url_with_many_tokens(spark):
    spam_url = "http://spam.test/" + "/".join(map(str, range(200)))
    rows = [(spam_url, True)] * 20 + [("http://fine.test/", False)] * 40
    rules = url_rules.mine_block_rules(
        make_labelled_df(spark, rows), basket_tokens=6
    ).collect()
    single_token_rules = {rule.body[0] for rule in rules if len(rule.body) == 1}
    assert single_token_rules == {*tokenize_url(spam_url)} - {"host:test"}
    assert len(rules) == len(single_token_rules) + 2**6 - 1 - 6


def test_long_url_with_mixed_labels_produces_no_rules(spark):
    url = "http://mixed.test/" + "/".join(map(str, range(2000)))
    rows = [(url, True), (url, False), ("http://fine.test/", False)] * 10
    assert url_rules.mine_block_rules(make_labelled_df(spark, rows)).count() == 0


def test_small_basket_size_preserves_all_minimal_rules(spark):
    rng, rows = random.Random(5), []
    for _ in range(600):
        words = rng.sample("abcdefgh", 4)
        is_bad = {*"abc"} <= {*words} or {*"gh"} <= {*words} or rng.random() < 0.3
        rows.append(("http://test/" + "/".join(words), is_bad))
    total_counts, bad_counts = Counter(), Counter()
    for url, is_bad in rows:
        for itemset in (
            itemset
            for size in range(1, 6)
            for itemset in combinations(tokenize_url(url), size)
        ):
            total_counts[itemset] += 1
            bad_counts[itemset] += is_bad
    all_rules = {
        s: n / total_counts[s]
        for s, n in bad_counts.items()
        if n >= 5 and n / total_counts[s] >= 0.8
    }
    minimal_rules = {
        itemset
        for itemset in all_rules
        if not any({*other} < {*itemset} for other in all_rules)
    }
    assert {("path:a", "path:b", "path:c"), ("path:g", "path:h")} <= minimal_rules

    rules_df = url_rules.mine_block_rules(
        make_labelled_df(spark, rows), basket_tokens=2
    )
    actual = {tuple(rule.body): rule.confidence for rule in rules_df.collect()}
    assert minimal_rules <= actual.keys() and actual.items() <= all_rules.items()


def test_classifies_every_sample_page_without_python_udfs(spark, samples):
    verdicts_df = queries.url_verdicts(spark, str(samples / "sf0.001"))
    page_ids_df = queries.read_table(spark, str(samples / "sf0.001"), "pages").select(
        "page_id"
    )
    assert sorted(verdicts_df.select("page_id").collect()) == sorted(
        page_ids_df.collect()
    )
    assert not has_python_step(verdicts_df)


def test_blocks_site_with_toxic_documents_unless_allowlisted(spark, tmp_path):
    urls = [
        f"http://{'news' if i % 4 else 'bets'}.net/en/{1000 + i}.html?p=2"
        for i in range(40)
    ]
    urls += ["http://m.bets.net/", "http://bets.org/"]
    labels = [(1000 + i, None if i % 8 else 1, int(i % 4 == 0)) for i in range(30)]
    make_pages_df(spark, enumerate(urls)).write.parquet(f"{tmp_path}/pages.parquet")
    column_types = {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    make_df(spark, labels, **column_types).write.parquet(f"{tmp_path}/labels.parquet")
    blocked = (
        queries.url_verdicts(spark, str(tmp_path)).filter("verdict = 'block'").collect()
    )
    assert sorted(row.page_id for row in blocked) == list(range(0, 41, 4))
