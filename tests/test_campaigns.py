"""Tests for search term extraction, search term aggregation and reach planning."""

from collections import defaultdict

from habitline.functions.urls import extract_search_term
from habitline.operators.campaigns import build_reach_plan, aggregate_search_terms
from habitline.plans.campaigns import audience_reach_plan
from habitline.plans.terms import with_common_ctes
from tests.comparing import query, rows


def test_search_terms_are_url_decoded_once_unless_malformed(spark):
    expected = {
        "https://s.test/?ie=x&word=+Caf%C3%89%20au+LAIT+&q=later": "cafÉ au lait",
        "s?q=%2541%2B": "%41+",
        "s?q=%ef%bf%bd+\ufffd": "\ufffd \ufffd",
        "s?q=A+100%": "a+100%",
        "s?q=a+%-0": "a+%-0",
        "s?q=a+%D0%C2": "a+%d0%c2",
        "s?q=%ED%A0%80": "%ed%a0%80",
        "s?q=a?b=c#d": "a?b=c",
        "s?q=&word=second": "",
        "s?Q=a&faq=b?q=c": "",
        "s#?q=a": "",
        "q=a": "",
    }
    referrers_df = spark.createDataFrame(zip(expected), "referrer STRING")
    assert (
        dict(
            rows(
                referrers_df.select(
                    "referrer", extract_search_term(referrers_df.referrer)
                )
            )
        )
        == expected
    )


def test_aggregate_search_terms_computes_category_share_per_term(spark):
    visits = [("a", "news", "?q=x"), ("a", "news", "?q=X"), ("b", "news", "?word=x")]
    visits += [("a", "video", "?q=x"), ("a", "video", "?q=y"), ("a", "video", "")]
    visits_df = spark.createDataFrame(
        visits, "uid STRING, category STRING, referrer STRING"
    )
    assert rows(aggregate_search_terms(visits_df)) == [
        ("news", "x", 3, 2, 0.75),
        ("video", "x", 1, 1, 0.25),
        ("video", "y", 1, 1, 1.0),
    ]


def test_reach_plan_skips_redundant_hosts_and_respects_limit(spark):
    audiences = {"big": "abc", "same": "ab", "x": "d", "y": "de", "z": "f", "zz": "g"}
    clicks_df = spark.createDataFrame(
        [(uid, host) for host, uids in audiences.items() for uid in uids],
        "uid STRING, host STRING",
    ).selectExpr("*", "'news' AS category", "DATE '2024-01-01' AS day")
    assert rows(build_reach_plan(clicks_df, places=3, min_days=1)) == [
        ("news", 1, "big", 3, 3, 3 / 7),
        ("news", 2, "y", 2, 5, 5 / 7),
        ("news", 3, "z", 1, 6, 6 / 7),
    ]


def test_reach_plan_matches_greedy_max_coverage_reference(spark, medium_dir):
    audiences, expected = defaultdict(set), []
    host_users_sql = with_common_ctes(
        "SELECT host, uid FROM clicks WHERE host IS NOT NULL"
    )
    for host, uid in query(medium_dir, host_users_sql):
        audiences[host].add(uid)
    members_sql = with_common_ctes(
        "SELECT category, list(uid) FROM members GROUP BY category"
    )
    for category, members in query(medium_dir, members_sql):
        unreached = set(members)
        for rank in range(1, 11):
            host = min(
                audiences, key=lambda name: (-len(audiences[name] & unreached), name)
            )
            newly_reached, unreached = (
                audiences[host] & unreached,
                unreached - audiences[host],
            )
            cumulative_reach = len(members) - len(unreached)
            if newly_reached:
                share = cumulative_reach / len(members)
                expected.append(
                    (category, rank, host, len(newly_reached), cumulative_reach, share)
                )
    assert rows(audience_reach_plan(spark, medium_dir)) == sorted(expected)
