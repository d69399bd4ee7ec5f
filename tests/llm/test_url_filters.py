"""Tests for URL filtering and block rule mining. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from labtally.llm.queries import URL_RULES, url_verdicts
from labtally.llm.url_filters import filter_urls, create_host_rules, mine_block_rules
from labtally.sources.tables import read_table, table_path
from tests.llm.corpus import ascii_lower, table

PAGES_SCHEMA = "page_id long, url string"
LABELLED_URLS_SCHEMA = "url string, blocked boolean"
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "http://example.org",
    "http://example.org?x=/es/",
    "HTTP://WWW.Example.ORG/es/#top",
    "http://example.org/ES/",
    "http://badexample.org/es/",
    "http://a.b.c.example.org/en/12?go=http://x.com/fr/",
    "http://example.org:80/es/",
    "http://org/",
    "http://İ.com/de/\nmore",
    "http://x.com/fr",
    "http://x.com/de/" + "deep/" * 5000,
]


def brute_force(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = ascii_lower(host)
    matching_rules = []
    for verdict, rule in URL_RULES:
        domain, _, path_prefix = rule.partition("/")
        if f".{host}".endswith(f".{domain}") and path.startswith(f"/{path_prefix}"):
            matching_rules.append((len(rule), rule, verdict))
    return host, path, *max(matching_rules, default=(0, None, None))[1:]


def mine_rules_from_examples(spark, examples, **options):
    """Mine rules from (path tokens, label) pairs and return each rule's confidence and support."""
    rows = [
        (f"x:///{n}/{'/'.join(basket)}", blocked)
        for n, (basket, blocked) in enumerate(examples)
    ]
    mined_rows = mine_block_rules(
        table(spark, rows, LABELLED_URLS_SCHEMA), **options
    ).collect()
    rules = {
        tuple(token.removeprefix("path:") for token in row.tokens): row[1:]
        for row in mined_rows
    }
    assert len(rules) == len(mined_rows)
    return rules


def test_curated_rules_match_brute_force(spark_as_if_large, medium_data, tmp_path):
    spark = spark_as_if_large
    urls = EDGE_CASE_URLS * 2 + [
        row.url for row in read_table(spark, medium_data, "pages").collect()
    ]
    table(spark, list(enumerate(urls)), PAGES_SCHEMA).write.parquet(
        table_path(tmp_path, "pages")
    )
    rows = url_verdicts(spark, tmp_path).sort("page_id").collect()
    for url, row in zip(urls, rows, strict=True):
        *expected_fields, verdict = brute_force(url)
        assert [row.host, row.path, row.rule] == expected_fields
        assert row.verdict == (verdict or ("block" if row.mined_rule else "allow"))


def test_mined_rules_match_brute_force(spark):
    rng = random.Random(1)
    baskets = [set(rng.sample("abcdefg", 4)) for _ in range(300)]
    labels = [
        set("ab") <= basket or set("cde") <= basket or rng.random() < 0.1
        for basket in baskets
    ]
    urls = [f"x:///{n}/{'/'.join(basket)}" for n, basket in enumerate(baskets)]
    expected_rules = {}
    for tokens in (t for size in range(1, 5) for t in combinations("abcdefg", size)):
        outcomes = [
            blocked
            for basket, blocked in zip(baskets, labels)
            if basket.issuperset(tokens)
        ]
        is_minimal = not any(set(rule) < set(tokens) for rule in expected_rules)
        if sum(outcomes) >= 6 and sum(outcomes) / len(outcomes) >= 0.9 and is_minimal:
            expected_rules[tokens] = pytest.approx(
                (sum(outcomes) / len(outcomes), sum(outcomes) / 300)
            )
    rows = [*zip(urls, labels), (urls[0], labels[0]), (None, True), ("x:///a/b", None)]
    mined_rows = mine_block_rules(
        table(spark, rows, LABELLED_URLS_SCHEMA), min_support=0.02
    ).collect()
    assert {
        tuple(token[-1] for token in row.tokens): row[1:] for row in mined_rows
    } == expected_rules
    assert {("a", "b"), ("c", "d", "e")} <= set(expected_rules)


def test_mined_rules_apply_to_unseen_urls_and_curated_rules_take_precedence(spark):
    labels_by_host = {"free-chips": True, "free-books": False, "potato-chips": False}
    labelled_urls = [
        (f"http://{name}.test/{n}", blocked)
        for name, blocked in labels_by_host.items()
        for n in range(5)
    ]
    mined_rules = mine_block_rules(table(spark, labelled_urls, LABELLED_URLS_SCHEMA))
    urls = [
        "http://chips4free.example/",
        "http://free.example/chips",
        "http://free-chips.test/ok",
    ]
    curated_rules = create_host_rules(spark, [("allow", "test/ok")])
    result_df = filter_urls(
        table(spark, list(enumerate(urls)), PAGES_SCHEMA), curated_rules, mined_rules
    )
    assert [
        (row.mined_rule, row.verdict) for row in result_df.sort("page_id").collect()
    ] == [
        ("host:chips host:free", "block"),
        (None, "allow"),
        ("host:chips host:free", "allow"),
    ]


def test_many_shared_tokens_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(a + b for a, b in combinations("abcdefghijkl", 2))
    labelled_urls = [(f"x:///{path}/{n}", True) for n in range(5)]
    assert (
        mine_block_rules(table(spark, labelled_urls, LABELLED_URLS_SCHEMA)).count()
        == 66
    )


def test_rules_mined_from_long_urls_match_brute_force(spark_as_if_large):
    rng, examples = random.Random(2), []
    for _ in range(100):
        basket = set(rng.sample("abcdefghijkl", rng.choice([3, 5, 11])))
        blocked = set("ab") <= basket or set("cde") <= basket or rng.random() < 0.1
        # x always co-occurs with a, and y with b; z forms a single-token rule.
        basket |= {
            paired_token for token, paired_token in ("ax", "by") if token in basket
        }
        basket |= {"z"} if blocked and rng.random() < 0.3 else set()
        examples += [(sorted(basket), blocked)] * (1 if blocked else 3)
    blocked_counts = Counter()
    total_counts = Counter()
    expected_rules = {}
    for basket, blocked in examples:
        subsets = [
            t for size in range(1, len(basket) + 1) for t in combinations(basket, size)
        ]
        total_counts.update(subsets)
        blocked_counts.update(subsets if blocked else [])
    for tokens in sorted(blocked_counts, key=len):
        confidence = blocked_counts[tokens] / total_counts[tokens]
        if (
            blocked_counts[tokens] >= 3
            and confidence >= 0.9
            and not any(map(set(tokens).issuperset, expected_rules))
        ):
            expected_rules[tokens] = (
                confidence,
                blocked_counts[tokens] / len(examples),
            )
    assert {("z",), ("a", "b"), ("x", "y")} <= set(expected_rules) and max(
        map(len, expected_rules)
    ) > 3
    assert mine_rules_from_examples(spark_as_if_large, examples) == expected_rules


def test_finds_rule_after_long_uninformative_path_prefix(spark):
    segments = [a + b for a, b in combinations("abcdefghijkl", 2)]
    labels_by_suffix = {"xy": True, "x": False, "y": False}
    examples = [
        ([*segments[:n], *suffix], blocked)
        for n in range(67)
        for suffix, blocked in labels_by_suffix.items()
    ]
    examples += [("x", False), ("y", False)] * 200
    assert mine_rules_from_examples(spark, examples) == {("x", "y"): (1.0, 67 / 601)}


def test_rule_is_pruned_only_if_a_subset_meets_min_confidence_on_all_urls(spark):
    template = "klmnopqrst"
    examples = [("ab", True), ("b", False), ("a" + template, False)] * 100
    examples += [(template, True)] * 300
    assert mine_rules_from_examples(spark, examples) == {("a", "b"): (1.0, 100 / 600)}


@pytest.mark.parametrize("urls", [[], [None, None]])
def test_handles_empty_rules_and_missing_urls(spark, urls):
    mined_rules = mine_block_rules(table(spark, [], LABELLED_URLS_SCHEMA))
    rows = [(None, url, "own", "own") for url in urls]
    pages_df = table(spark, rows, f"{PAGES_SCHEMA}, key string, verdict string")
    actual = filter_urls(pages_df, create_host_rules(spark, []), mined_rules).collect()
    assert [(row.key, row.host, row.verdict) for row in actual] == [
        ("own", "", "allow")
    ] * len(urls)
