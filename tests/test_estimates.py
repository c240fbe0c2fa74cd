"""Tests comparing sketch and MinHash estimates with exact counts."""

from itertools import combinations

import pytest

from habitline.operators import affinity, sketches
from habitline.plans import estimates, hosts
from habitline.plans.terms import with_common_ctes
from tests.comparing import query, rows


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir, sql):
    return query(data_dir, with_common_ctes(sql))


def test_approx_total_users_is_within_tolerance(spark, data_dir):
    [(click_count, user_count)] = run_reference_query(
        data_dir, "SELECT count(*), count(DISTINCT uid) FROM clicks"
    )
    estimate_df = estimates.approx_total_users(spark, data_dir)
    assert rows(estimate_df) == [
        (click_count, pytest.approx(user_count, rel=0.02, abs=2))
    ]


def test_approx_weekly_reach_is_within_tolerance(spark, data_dir):
    sql = """
        SELECT category, date_trunc('week', day)::DATE, count(DISTINCT day), count(DISTINCT uid)
        FROM visits GROUP BY ALL
    """
    assert rows(estimates.approx_weekly_reach(spark, data_dir)) == [
        (*exact_fields, pytest.approx(user_count, rel=0.05, abs=2))
        for *exact_fields, user_count in sorted(run_reference_query(data_dir, sql))
    ]


def test_approx_reach_overlap_is_within_tolerance(spark, data_dir):
    visitors = run_reference_query(
        data_dir, "SELECT category, list(DISTINCT uid) FROM visits GROUP BY ALL"
    )
    expected = []
    for (a, users_a), (b, users_b) in combinations(sorted(visitors), 2):
        counts = len({*users_a, *users_b}), len({*users_a} & {*users_b})
        expected.append(
            (a, b, *[pytest.approx(n, abs=max(2, 0.05 * counts[0])) for n in counts])
        )
    assert rows(estimates.approx_reach_overlap(spark, data_dir)) == expected


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    visits_df = spark.range(900_000).selectExpr(
        "string(id % 600000) AS uid",
        "if(id < 400000, 'a', 'b') AS category",
        "DATE'2024-01-01' + int(id % 7) AS day",
    )
    expected_total = pytest.approx(600_000, rel=0.02)
    assert rows(sketches.estimate_total_users(visits_df)) == [(900_000, expected_total)]
    expected_overlap = pytest.approx(300_000, abs=30_000)
    assert rows(sketches.estimate_reach_overlap(visits_df)) == [
        ("a", "b", expected_total, expected_overlap)
    ]
    daily_sketches_df = sketches.build_daily_reach_sketches(visits_df)
    assert daily_sketches_df.selectExpr("max(length(sketch))").first()[0] < 17_000
    weekly_reach = [
        row[-1] for row in rows(sketches.estimate_weekly_reach(daily_sketches_df))
    ]
    assert weekly_reach == pytest.approx([400_000, 500_000], rel=0.05)


def test_approx_heavy_urls_are_within_error_bound(spark, data_dir):
    counts = dict(
        run_reference_query(data_dir, "SELECT url, count(*) FROM clicks GROUP BY url")
    )
    error_bound = 0.0005 * sum(counts.values())
    approx_counts = dict(rows(estimates.approx_heavy_urls(spark, data_dir)))
    assert {
        url for url, clicks in counts.items() if clicks >= 2 * error_bound
    } <= approx_counts.keys()
    assert all(counts[url] >= error_bound for url in approx_counts)
    assert approx_counts == pytest.approx(
        {url: counts[url] for url in approx_counts}, abs=max(1, error_bound)
    )


def test_approx_activity_quantiles_are_within_rank_error(spark, data_dir):
    counts = dict(
        run_reference_query(
            data_dir, "SELECT category, list(n_visits) FROM activity GROUP BY ALL"
        )
    )
    quantiles = rows(estimates.approx_activity_quantiles(spark, data_dir))
    assert [row[:2] for row in quantiles] == [
        (c, p) for c in sorted(counts) for p in (50, 90, 99)
    ]
    for category, percentile, visit_count, user_count in quantiles:
        assert visit_count in counts[category] and user_count == len(counts[category])
        assert (
            sum(n < visit_count for n in counts[category])
            <= (percentile + 0.5) / 100 * user_count
        )
        assert (
            sum(n <= visit_count for n in counts[category])
            >= (percentile - 0.5) / 100 * user_count
        )


def test_approx_similar_hosts_has_high_recall_and_no_false_positives(spark, data_dir):
    sql = """
        WITH uses AS (
            SELECT *, count(*) OVER (PARTITION BY host) AS users
            FROM (SELECT DISTINCT host, uid FROM clicks WHERE host IS NOT NULL) QUALIFY users >= 5
        )
        SELECT a.host, b.host, count(*), count(*) / (a.users + b.users - count(*)) AS jaccard
        FROM uses a JOIN uses b ON a.uid = b.uid AND a.host < b.host
        GROUP BY a.host, b.host, a.users, b.users HAVING jaccard >= 0.5
    """
    expected = set(run_reference_query(data_dir, sql))
    actual = rows(hosts.approx_similar_hosts(spark, data_dir))
    assert len(set(actual)) == len(actual) and set(actual) <= expected
    assert len(actual) >= 0.95 * len(expected) > 0


@pytest.mark.parametrize(
    ("shared", "only_a", "only_b"), [(4, 2, 2), (5, 0, 5), (40, 20, 20)]
)
def test_recall_is_high_at_jaccard_threshold(spark, shared, only_a, only_b):
    union_size = shared + only_a + only_b
    num_pairs = 400
    users_df = spark.range(num_pairs * union_size).selectExpr(
        "string(id) uid", f"id DIV {union_size} pair", "id"
    )
    a_df = users_df.filter(f"id % {union_size} < {shared + only_a}").selectExpr(
        "'a' || pair AS host", "uid"
    )
    b_df = users_df.filter(f"id % {union_size} >= {only_a}").selectExpr(
        "'b' || pair AS host", "uid"
    )
    actual = rows(affinity.find_similar_hosts(a_df.union(b_df)))
    assert {row[2:] for row in actual} == {(shared, 0.5)}
    assert len(actual) >= 0.93 * num_pairs


@pytest.mark.parametrize(("everywhere", "users"), [(2, 5), (3, 5), (5, 8)])
def test_uids_common_to_all_hosts_yield_fewer_candidate_pairs_than_hosts(
    spark, everywhere, users
):
    audience_df = spark.range(2000 * users).selectExpr(
        f"string(id DIV {users}) AS host",
        f"string(if(id % {users} < {everywhere}, id % {users}, id)) AS uid",
    )
    assert (
        affinity.find_colliding_pairs(
            affinity.compute_host_signatures(audience_df), audience_df
        ).count()
        < 2000
    )


def test_oversized_lsh_buckets_do_not_drop_pairs(spark, monkeypatch):
    monkeypatch.setattr(affinity, "MAX_BUCKET_HOSTS", 0)
    audiences = {
        "a": "123456",
        "b": "3456xy",
        "c": "12345",
        "d": "12345pqrst",
        "e": "123klm",
    }
    clicks = [(host, uid) for host, uids in audiences.items() for uid in uids]
    pairs_df = affinity.find_similar_hosts(
        spark.createDataFrame(clicks, "host STRING, uid STRING")
    )
    assert rows(pairs_df) == [
        ("a", "b", 4, 0.5),
        ("a", "c", 5, 5 / 6),
        ("c", "d", 5, 0.5),
    ]


def test_frequent_itemset_min_support_counts_users_with_null_host(spark):
    clicks = [(f"u{n}", host) for n in range(6) for host in "ab"] + [
        (f"u{n}", "c") for n in range(5)
    ]

    def mine_itemsets(num_null_host_users):
        all_clicks = clicks + [(f"idle{n}", None) for n in range(num_null_host_users)]
        clicks_df = spark.createDataFrame(all_clicks, "uid STRING, host STRING")
        return rows(affinity.find_frequent_host_sets(clicks_df))

    assert mine_itemsets(494) == [
        ("a\tb", 2, 6),
        ("a\tb\tc", 3, 5),
        ("a\tc", 2, 5),
        ("b\tc", 2, 5),
    ]
    assert mine_itemsets(495) == [("a\tb", 2, 6)]
