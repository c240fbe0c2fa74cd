"""Model tests: holdout accuracy, data leakage and edge-case input."""

import random
from collections import Counter, defaultdict
from hashlib import md5

import numpy as np
import pandas as pd
import pytest

from habitline.models import automation, recommend
from habitline.operators.clicks import to_clicks, with_day, with_epoch, with_host
from habitline.plans.terms import with_common_ctes
from tests.builders import DAY, NOON, make_click, log, make_rule_book
from tests.comparing import query, rows


def is_held_out(text):
    return md5(text.encode()).hexdigest()[0] in "0123"


def area_under_curve(labels_and_scores):
    labels, scores = map(np.array, zip(*labels_and_scores))
    assert ((0 <= scores) & (scores <= 1)).all()
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def run_reference_query(data_dir, sql):
    return sorted(query(data_dir, with_common_ctes(sql)))


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(2)
    host_category = {f"h{n}": f"c{n % 4}" for n in range(1100)} | {"": "c0"}
    hosts = list(host_category)
    visited_hosts = {
        f"u{n}": set(rng.sample(hosts[-60:], rng.randint(1, 25))) for n in range(50)
    }
    visited_hosts |= {"everywhere": set(hosts), "nearly": set(hosts) - {"h997", "h998"}}
    visits = [
        (uid, host, host_category[host])
        for uid in visited_hosts
        for host in visited_hosts[uid]
    ]
    host_counts = Counter(visit[1] for visit in visits)
    category_counts = Counter(visit[2] for visit in visits)

    def get_top_hosts(uid, personalized):
        category_affinity = Counter(
            host_category[host] for host in visited_hosts[uid] if personalized
        )
        scores = {
            host: category_affinity[host_category[host]]
            * (host_counts[host] / category_counts[host_category[host]])
            + recommend.SMOOTHING * (host_counts[host] / len(visits))
            for host in set(hosts) - visited_hosts[uid]
        }
        ranked_hosts = sorted(scores, key=lambda host: (-scores[host], host))
        return [(uid, rank, host) for rank, host in enumerate(ranked_hosts[:10], 1)]

    visits_df = spark.createDataFrame(
        visits * 2, "uid STRING, host STRING, category STRING"
    )
    model = recommend.HostRecommender(visits_df)
    assert rows(model.recommend()) == [
        row for uid in sorted(visited_hosts) for row in get_top_hosts(uid, True)
    ]
    baseline_df = model.most_popular(visits_df.select("uid"))
    assert rows(baseline_df) == [
        row for uid in sorted(visited_hosts) for row in get_top_hosts(uid, False)
    ]


def test_flags_synthetic_bots_and_shared_uid(spark):
    rng = random.Random(5)

    def generate_clicks(uid, num_sessions, num_hosts):
        for _ in range(num_sessions):
            session_start = NOON + rng.randrange(30 * DAY)
            for step in range(rng.randint(1, 7)):
                host = f"h{rng.randrange(num_hosts)}"
                referrer = rng.choice(["", "a", "b"])
                yield make_click(uid, host, session_start + 40 * step, referrer)

    lines = [
        line
        for n in range(150)
        for line in generate_clicks(f"u{n}", 1 + n % 25, 5 + n % 12)
    ]
    lines += generate_clicks("shared", 900, 2000)
    lines += [make_click("crawler", f"h{n}", NOON + 3 * n) for n in range(400)]
    lines += [make_click("reloader", "h1", NOON + 20 * n, "h1") for n in range(120)]
    lines += [make_click("undated", "h1", "n/a")] * 60
    users_df = automation.detect_automated_users(
        with_epoch(with_host(to_clicks(log(spark, lines))))
    )
    uids_by_verdict = defaultdict(set)
    for user in users_df.collect():
        uids_by_verdict[user.verdict].add(user.uid)
    assert (uids_by_verdict["robot"], uids_by_verdict["shared"]) == (
        {"crawler", "reloader"},
        {"shared"},
    )
    eligible_uids = {
        uid
        for uid, n in Counter(line.split("\t")[0] for line in lines).items()
        if n >= 50
    }
    assert uids_by_verdict["ordinary"] == eligible_uids - {
        "crawler",
        "reloader",
        "shared",
    }
    assert len(uids_by_verdict["ordinary"] | uids_by_verdict["too_few_clicks"]) == 151
