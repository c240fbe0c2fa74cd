"""Tests for rule file parsing and the three host classification strategies."""

import random

import pytest

from habitline.operators.classify import MAX_SCANNED_WILDCARDS
from habitline.operators.clicks import to_hosted_clicks
from habitline.operators.rule_audit import (
    get_top_unclassified_hosts,
    find_wildcard_false_positives,
)
from habitline.operators.rules import get_effective_rules, find_invalid_rules
from tests.builders import RULES, make_click, log, make_rule_book, rule_lines
from tests.comparing import rows


def make_hosts_df(spark, hosts):
    return spark.createDataFrame([(host,) for host in hosts], "host STRING")


def categories(spark, rule_book, hosts):
    return dict(rule_book.with_category(make_hosts_df(spark, hosts)).collect())


def test_deduplication_keeps_first_exact_rule_and_last_wildcard(spark):
    assert [row[0] for row in rows(get_effective_rules(rule_lines(spark, RULES)))] == [
        *range(1, 6),
        *range(8, 11),
    ]


def test_rule_parsing_strips_only_trailing_tabs(spark):
    lines = [" a\tb \t\t", "\tc", "*.\td", "*x\te", "f\t", "g\t\th", "", None]
    assert rows(get_effective_rules(rule_lines(spark, lines))) == [
        (1, " a", False, "b "),
        (2, "", False, "c"),
        (3, "", True, "d"),
        (4, "*x", False, "e"),
    ]


def test_duplicate_wildcards_are_not_reported_as_invalid(spark):
    invalid_df = find_invalid_rules(rule_lines(spark, [*RULES, None])).select(
        "rule_no", "problem"
    )
    assert rows(invalid_df) == [
        (6, "duplicate_exact"),
        *[(n, "malformed") for n in (11, 12, 13)],
    ]


def test_rule_precedence_is_exact_then_longest_then_lexicographic(spark, rules):
    expected = {
        "lotto.shop.example": "lottery",
        "shop.example.social.example": "social",
        "shop.example.play.example": "游戏",
        "www.myshop.example.test": "shopping",
        "www.news.example.com": None,
        "NEWS.example.com": None,
        None: None,
    }
    assert categories(spark, rules, expected) == expected


@pytest.mark.parametrize(
    ("wildcards", "broadcast"),
    [(20, True), (3 * MAX_SCANNED_WILDCARDS, True), (3 * MAX_SCANNED_WILDCARDS, False)],
    ids=["one by one", "fragment set", "joins"],
)
def test_each_strategy_matches_brute_force_result(spark, wildcards, broadcast):
    rng = random.Random(wildcards)

    def make_random_strings(count, min_length, max_length):
        sizes = rng.choices(range(min_length, max_length + 1), k=count)
        return sorted({"".join(rng.choices("a.'\\%\uff41𝒖", k=size)) for size in sizes})

    rule_specs = [(False, pattern) for pattern in make_random_strings(30, 0, 3)]
    rule_specs += [(True, pattern) for pattern in make_random_strings(wildcards, 2, 4)]
    lines = [
        f"{'*.' * is_wildcard}{pattern}\tc{i}"
        for i, (is_wildcard, pattern) in enumerate(rule_specs)
    ]
    rule_book = make_rule_book(spark, lines, max_rules=1000 if broadcast else 10)
    assert rule_book.is_broadcast == broadcast

    hosts = make_random_strings(1500, 0, 9)
    matches_by_host = {
        host: sorted(
            (is_wildcard, -len(pattern), pattern, rule_no)
            for rule_no, (is_wildcard, pattern) in enumerate(rule_specs, 1)
            if (pattern in host if is_wildcard else pattern == host)
        )
        for host in hosts
    }
    skewed_hosts = [*hosts, *[hosts[-1]] * 500, None]
    classified = (
        rule_book.classify(make_hosts_df(spark, skewed_hosts))
        .select("host", "rule_no")
        .collect()
    )
    assert len(classified) == len(skewed_hosts)
    assert dict(classified) == {None: None} | {
        host: matches[0][-1] if matches else None
        for host, matches in matches_by_host.items()
    }
    assert rows(
        rule_book.matches(make_hosts_df(spark, hosts)).select("host", "rule_no")
    ) == sorted(
        (host, match[-1])
        for host, matches in matches_by_host.items()
        for match in matches
    )


def test_oversized_rule_is_applied_without_broadcast(spark):
    pattern = "x" * 1000
    rule_book = make_rule_book(spark, [f"*.{pattern}\tlong"], max_bytes=1000)
    assert not rule_book.is_broadcast
    assert categories(spark, rule_book, [f"a{pattern}b", "x"]) == {
        f"a{pattern}b": "long",
        "x": None,
    }


def test_wildcard_matches_at_end_of_very_long_host(spark):
    filler_rules = [f"*.filler{n}\tfiller" for n in range(2 * MAX_SCANNED_WILDCARDS)]
    host = "é" * 80_000 + "needle"
    rule_book = make_rule_book(spark, [*filler_rules, "*.needle\tfound"])
    assert categories(spark, rule_book, [host])[host] == "found"


def test_wildcard_false_positives_exclude_domain_and_subdomains(spark, rules):
    hosts = [
        "shop.example",
        "a.shop.example",
        "myshop.example",
        "shop.example.other.test",
    ]
    clicks_df = to_hosted_clicks(log(spark, [make_click("u", host) for host in hosts]))
    assert [
        row[0] for row in rows(find_wildcard_false_positives(clicks_df, rules))
    ] == hosts[2:]


def test_most_common_title_ignores_empty_titles(spark, rules):
    lines = [make_click("u", "a.test", title=title) for title in ("", "", "", "y", "x")]
    lines += [make_click(uid, "b.test", title="") for uid in "uv"] + [
        make_click("u", "c.test")
    ]
    top_hosts_df = get_top_unclassified_hosts(
        to_hosted_clicks(log(spark, lines)), rules, places=2
    )
    assert rows(top_hosts_df) == [(1, "b.test", 2, 2, None), (2, "a.test", 1, 5, "x")]
