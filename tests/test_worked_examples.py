"""Tests for the named queries, using small logs with hand-calculated expected results."""

from datetime import date

import pytest

from habitline.cli import get_named_queries
from tests.builders import (
    DAY,
    MIDNIGHT,
    NEWS,
    NOON,
    RULES,
    SOCIAL,
    VIDEO,
    make_click,
    clock,
    make_log_rows,
    make_daily_clicks,
    write_tables,
)
from tests.comparing import assert_same_rows, run_parallel_subtests, rows

QUERIES = get_named_queries()
FEBRUARY_1 = date(2024, 2, 1)


def jan(day):
    return date(2024, 1, day)


@pytest.fixture
def expect(spark, subtests, tmp_path):
    def assert_query_results(expected, lines=(), rule_lines=RULES, **tables):
        default_tables = {
            "click_log_lines": make_log_rows(lines),
            "host_rule_lines": enumerate(rule_lines, 1),
        }
        data_dir = write_tables(tmp_path, **default_tables | tables)

        def check_query(query_name):
            assert_same_rows(
                rows(QUERIES[query_name](spark, data_dir)), expected[query_name]
            )

        run_parallel_subtests(subtests, check_query, expected)

    return assert_query_results


THREE_WEEK_LOG = [
    *make_daily_clicks("ann", NEWS, 0, 1, 2, 7, 8, 9),
    *make_daily_clicks("ann", SOCIAL, 0, 0, 2, 4),
    *make_daily_clicks("bob", NEWS, 0, 1, 3),
    *make_daily_clicks("bob", SOCIAL, 0, 1, 2),
    *make_daily_clicks("bob", VIDEO, 0, 1, 2, 2),
    *make_daily_clicks("cy", NEWS, 7, 9, 12),
    *make_daily_clicks("cy", SOCIAL, 7, 8, 14),
    *make_daily_clicks("dee", NEWS, 0, 14),
    *make_daily_clicks("eve", NEWS, 2, 1, 0),
    *make_daily_clicks("fay", "other.test", 0, 1, 2),
]


def test_audience_queries(expect):
    expected = {
        "audience_overlap": [
            ("news", "social", 4, 3, 3, 3 / 4, 5 / 4),
            ("news", "video", 4, 1, 1, 1 / 4, 5 / 4),
            ("social", "video", 3, 1, 1, 1 / 3, 5 / 3),
        ],
        "audience_segments": [
            ("news", 1, 1),
            ("news\tsocial", 2, 2),
            ("news\tsocial\tvideo", 3, 1),
        ],
        "user_interest_profile": [
            ("ann", 10, 2, 2, "news", 0.6),
            ("bob", 10, 3, 3, "video", 0.4),
            ("cy", 6, 2, 2, "news", 0.5),
            ("dee", 2, 1, 0, "news", 1.0),
            ("eve", 3, 1, 1, "news", 1.0),
        ],
        "habitual_audience_by_host": [
            (NEWS, "news", 5, 4),
            (SOCIAL, "social", 3, 3),
            (VIDEO, "video", 1, 1),
            ("other.test", None, 1, 1),
        ],
        "rule_change_impact": [
            ("news", 4, 5, 1, 0),
            ("social", 3, 3, 0, 0),
            ("video", 1, 0, 0, 1),
        ],
    }
    draft_rules = [f"{NEWS}\tnews", "other.test\tnews", "*.example\tsocial"]
    expect(expected, THREE_WEEK_LOG, draft_rule_lines=enumerate(draft_rules, 1))


def test_loyalty_queries(expect):
    expected = {
        "audience_growth": [
            ("news", jan(3), 2, 2),
            ("news", jan(4), 1, 3),
            ("news", jan(13), 1, 4),
            ("social", jan(3), 1, 1),
            ("social", jan(5), 1, 2),
            ("social", jan(15), 1, 3),
            ("video", jan(3), 1, 1),
        ],
        "weekly_audience_churn": [
            ("news", jan(1), 3, 0, 3, 0),
            ("news", jan(8), 2, 1, 1, 2),
            ("news", jan(15), 0, 0, 0, 2),
            ("social", jan(1), 2, 0, 2, 0),
            ("social", jan(8), 0, 0, 0, 2),
            ("video", jan(1), 1, 0, 1, 0),
            ("video", jan(8), 0, 0, 0, 1),
        ],
        "cohort_retention": [
            ("news", jan(1), 0, 4, 4, 1.0),
            ("news", jan(1), 1, 1, 4, 0.25),
            ("news", jan(1), 2, 1, 4, 0.25),
            ("news", jan(8), 0, 1, 1, 1.0),
            ("social", jan(1), 0, 2, 2, 1.0),
            ("social", jan(8), 0, 1, 1, 1.0),
            ("social", jan(8), 1, 1, 1, 1.0),
            ("video", jan(1), 0, 1, 1, 1.0),
        ],
        "visit_streaks": [
            ("news", "ann", 3, jan(1), 4),
            ("news", "bob", 2, jan(1), 1),
            ("news", "cy", 1, jan(8), 2),
            ("news", "eve", 3, jan(1), 0),
            ("social", "ann", 1, jan(1), 1),
            ("social", "bob", 3, jan(1), 0),
            ("social", "cy", 2, jan(8), 5),
            ("video", "bob", 3, jan(1), 0),
        ],
    }
    expect(expected, THREE_WEEK_LOG)


def test_traffic_queries(expect):
    wednesday = NOON + 30 * DAY
    thursday = NOON + 31 * DAY
    host_a = "a.shop.example"
    host_b = "b.shop.example"
    lines = [
        make_click("a", host_a, wednesday),
        make_click("a", host_a, wednesday, host_a),
        make_click("b", host_b, wednesday, NEWS),
        make_click("a", host_a, thursday),
        make_click("c", host_b, thursday + DAY // 2 - 1, host_a),
        make_click("a", NEWS, thursday, "x.test"),
        f"b\thttp://{NEWS}/\thttps://{NEWS}/\t{thursday}",
        make_click("c", NEWS, thursday, "x.test"),
    ]
    january_rows = [(None, 3, 2, 1.0), ("shopping", 3, 2, 1.0)]
    february_rows = [(None, 5, 3, 1.0), ("news", 3, 3, 0.6), ("shopping", 2, 2, 0.4)]
    combined_rows = [
        (None, 8, 3, 1.0),
        ("news", 3, 3, 0.375),
        ("shopping", 5, 3, 0.625),
    ]
    rows_by_period = {
        ("day", jan(31)): january_rows,
        ("day", FEBRUARY_1): february_rows,
        ("week", jan(29)): combined_rows,
        ("month", jan(1)): january_rows,
        ("month", FEBRUARY_1): february_rows,
        ("all", None): combined_rows,
    }
    expected = {
        "category_reach_rollup": [
            period + row
            for period, period_rows in rows_by_period.items()
            for row in period_rows
        ],
        "category_dayparts": [
            ("news", 4, 12, 3, 3, 1.0),
            ("shopping", 3, 12, 3, 2, 0.6),
            ("shopping", 4, 12, 1, 1, 0.2),
            ("shopping", 4, 23, 1, 1, 0.2),
        ],
        "top_hosts_per_category": [
            ("news", 1, NEWS, 3, 3, 1.0),
            ("shopping", 1, host_b, 2, 2, 0.4),
            ("shopping", 2, host_a, 1, 3, 0.6),
        ],
        "category_traffic_sources": [
            ("news", "unclassified", 2, 2, 2 / 3),
            ("news", "unreadable", 1, 1, 1 / 3),
            ("shopping", "direct", 2, 1, 0.4),
            ("shopping", "other_category", 1, 1, 0.2),
            ("shopping", "same_category", 1, 1, 0.2),
            ("shopping", "same_host", 1, 1, 0.2),
        ],
    }
    expect(expected, lines)


def test_spike_requires_seven_active_days_and_more_than_twice_trailing_mean(
    spark, tmp_path
):
    lines = make_daily_clicks("u0", NEWS, *range(7)) + make_daily_clicks(
        "u0", VIDEO, *range(7)
    )
    lines += make_daily_clicks("u0", SOCIAL, 0, 1, 2, 4, 5, 6)
    for host, user_count in {NEWS: 3, VIDEO: 2, SOCIAL: 5}.items():
        lines += [
            make_click(f"u{n}", host, NOON + 7 * DAY) for n in range(user_count)
        ] * 2
    data_dir = write_tables(
        tmp_path,
        click_log_lines=make_log_rows(lines),
        host_rule_lines=enumerate(RULES, 1),
    )
    actual = rows(QUERIES["category_traffic_spikes"](spark, data_dir))
    assert [row for row in actual if row[1] in (jan(2), jan(8)) or row[4]] == [
        ("news", jan(2), 1, 1 / 7, False),
        ("news", jan(8), 3, 1.0, True),
        ("social", jan(2), 1, 1 / 7, False),
        ("social", jan(8), 5, 6 / 7, False),
        ("video", jan(2), 1, 1 / 7, False),
        ("video", jan(8), 2, 1.0, False),
    ]


def test_rule_queries(expect):
    a, b, c, d = (f"{subdomain}.shop.example" for subdomain in "abcd")
    rule_lines = [f"{a}\tlottery", "*.shop.example\tshopping", "*.example\tshopping"]
    rule_lines += ["*.b.shop\tbooks", "idle.test\tidle", f"{b}\tvideo"]
    lines = [
        make_click("u", a),
        make_click("v", a),
        make_click("u", b),
        make_click("u", c),
        make_click("u", c, "n/a"),
    ]
    lines += [
        make_click("u", "x.test"),
        make_click("u", "b.shop.test"),
        make_click("u", d),
    ]
    expected = {
        "classify_exact": [
            (0, a, "lottery", 1),
            (1, a, "lottery", 1),
            (2, b, "video", 6),
            (3, c, None, None),
            (4, c, None, None),
            (5, "x.test", None, None),
            (6, "b.shop.test", None, None),
            (7, d, None, None),
        ],
        "classify_wildcard": [
            (0, a, "shopping", 2),
            (1, a, "shopping", 2),
            (2, b, "shopping", 2),
            (3, c, "shopping", 2),
            (4, c, "shopping", 2),
            (5, "x.test", None, None),
            (6, "b.shop.test", "books", 4),
            (7, d, "shopping", 2),
        ],
        "rule_usage": [
            (1, a, False, "lottery", 1, 2, 2),
            (2, "shop.example", True, "shopping", 2, 1, 3),
            (3, "example", True, "shopping", 0, 0, 0),
            (4, "b.shop", True, "books", 1, 1, 1),
            (5, "idle.test", False, "idle", 0, 0, 0),
            (6, b, False, "video", 1, 1, 1),
        ],
        "rule_conflicts": [(a, "lottery", 3, 2, 2), (b, "video", 4, 3, 1)],
    }
    expect(expected, lines, rule_lines)


def test_https_aware_and_event_audience_queries(expect):
    urls = [
        f"http://{NEWS}/",
        "HTTPS://me@News.Example.com.:443?x",
        f"https://{NEWS}#top",
    ]
    lines = [f"u\t{url}\t\t{NOON + day * DAY}" for day, url in enumerate(urls)]
    lines += make_daily_clicks("v", NEWS, 0, 1, 2) + make_daily_clicks(
        "w", f"x.test?{SOCIAL}", 0, 1, 2
    )
    user_event_pairs = [(1, "view"), (2, "view"), (1, ""), (4, None), (None, "view")]
    events = [
        (clock(NOON + day * DAY), *pair)
        for pair in user_event_pairs
        for day in range(3)
    ]
    events += [
        (event_time, 3, "view")
        for event_time in (clock(MIDNIGHT - 1), clock(MIDNIGHT), None)
    ]
    expected = {
        "https_aware_audience": [("news", 1, 2), ("social", 1, 0)],
        "event_habitual_audience": [("", 1, 4, 0.25), ("view", 2, 4, 0.5)],
    }
    expect(expected, lines, events=events)


def test_audit_queries(expect):
    arrival_times = [
        *map(clock, (MIDNIGHT - 1, MIDNIGHT, MIDNIGHT + DAY - 1, MIDNIGHT + 3 * DAY)),
        None,
    ]
    first_summary = ["news\tu1", "news\tu1", "News\tu1", "40", " -3 ", "1.5"]
    second_summary = ["1\t58", "+5", None, "", "a\tb\tc", "9" * 19]
    expect(
        {
            "late_arrival_report": [(-1, 1, 0.25), (0, 2, 0.75), (3, 1, 1.0)],
            "summary_input_audit": [
                ("first", 3, 2, 2, 37, 1),
                ("second", 1, 1, 1, 5, 4),
            ],
            "sum_partial_totals": [("AllUIDCount", 42)],
        },
        click_log_lines=[
            (n, "file", time, make_click("u", NEWS))
            for n, time in enumerate(arrival_times)
        ],
        summary_lines=[("first", line) for line in first_summary]
        + [("second", line) for line in second_summary],
    )
