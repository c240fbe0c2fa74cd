"""Tests for sessions, dwell time, category transitions and referrer chains.

Covers gaps exactly at the timeout, day boundaries and many clicks with the same timestamp.
"""

import random
from collections import Counter
from itertools import pairwise

import pytest

from habitline.operators import sequences
from habitline.operators.clicks import to_categorized_clicks, to_dated_clicks, to_visits
from tests.builders import MIDNIGHT, NEWS, SOCIAL, VIDEO, make_click, log
from tests.comparing import rows


def test_sessions_split_only_when_gap_exceeds_30_minutes(spark, rules):
    events = [
        (-1800, NEWS),
        (0, "x.test"),
        (0, "x.test"),
        (1800, NEWS),
        (3601, "x.test"),
    ]
    lines = [make_click("u", host, MIDNIGHT + offset) for offset, host in events]
    assert rows(
        sequences.sessionize_clicks(to_categorized_clicks(log(spark, lines), rules))
    ) == [
        ("u", MIDNIGHT - 1800, MIDNIGHT + 1800, 4, 2, 1),
        ("u", MIDNIGHT + 3601, MIDNIGHT + 3601, 1, 1, 0),
    ]


def test_dwell_time_is_attributed_to_last_click_in_each_second(spark, rules):
    events = [(-1, VIDEO), (-1, NEWS), (1799, SOCIAL), (1799, "x.test")]
    events += [(1800, VIDEO), (3601, NEWS)]
    lines = [make_click("u", host, MIDNIGHT + offset) for offset, host in events]
    shares_df = sequences.compute_dwell_time_share(
        to_categorized_clicks(log(spark, lines), rules)
    )
    assert rows(shares_df) == [
        ("news", 1800, 1.0),
        ("social", 0, 0.0),
        ("video", 0, 0.0),
    ]


@pytest.mark.parametrize("run_length", [1, 37, sequences.LINE_ID_BUCKET_SIZE])
def test_counts_transitions_with_tied_timestamps(spark, rules, run_length):
    rng = random.Random(run_length)
    categories = {NEWS: "news", SOCIAL: "social", VIDEO: "video"}
    offsets = [-1, -1, 0, 1799, 3599, 5400]
    events = [(rng.choice(offsets), rng.choice(list(categories))) for _ in range(600)]
    lines = [make_click("u", host, MIDNIGHT + offset) for offset, host in events]
    sorted_events = sorted(events, key=lambda event: event[0])
    expected = Counter(
        (categories[a], categories[b])
        for (ts_a, a), (ts_b, b) in pairwise(sorted_events)
        if ts_b - ts_a <= 1800
    )

    visits_df = to_visits(log(spark, lines, first_id=-100), rules)
    actual = rows(sequences.count_category_transitions(visits_df, run_length))
    assert {(a, b): transitions for a, b, transitions, _ in actual} == expected


def test_referrer_parent_is_latest_earlier_click_with_lowest_line_id(spark):
    lines = [
        make_click("u", "a", MIDNIGHT - 9),
        make_click("u", "a", MIDNIGHT - 1),
        make_click("u", "a", MIDNIGHT - 1),
        make_click("u", "b", MIDNIGHT - 1, referrer="a"),
        make_click("u", "b", MIDNIGHT + 1799, referrer="a"),
        make_click("u", "b", MIDNIGHT + 1800, referrer="a"),
        make_click("other", "b", MIDNIGHT, referrer="a"),
    ]
    assert rows(
        sequences.find_referrer_chain_roots(to_dated_clicks(log(spark, lines)))
    )[3:] == [
        (3, 0, 1, "a"),
        (4, 1, 1, "a"),
        (5, 5, 0, "b"),
        (6, 6, 0, "b"),
    ]


def test_long_referrer_chain_resolves_to_root(spark):
    lines = [
        make_click("u", f"h{n}", MIDNIGHT + 1800 * n, referrer=f"h{n - 1}")
        for n in range(300)
    ]
    roots_df = sequences.find_referrer_chain_roots(to_dated_clicks(log(spark, lines)))
    assert rows(roots_df) == [(n, 0, n, "h0") for n in range(300)]
