"""Tests for physical plan properties and the data skew helpers."""

import random
from functools import partial
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, spark_partition_id

from habitline.operators.clicks import to_visits
from habitline.operators.skew import (
    join_salted,
    join_split,
    left_join_spread,
    with_distributed_row_number,
)
from habitline.plans import (
    audience,
    estimates,
    inputs,
    journeys,
    loyalty,
    parsing,
    rules,
    traffic,
)
from tests.comparing import rows

ONE_PASS_QUERIES = [
    audience.habitual_audience,
    audience.audience_share,
    audience.classified_users,
    audience.audience_by_time_zone,
    audience.audience_overlap,
    audience.https_aware_audience,
    estimates.approx_heavy_urls,
    journeys.category_transitions,
    journeys.time_share,
    loyalty.rolling_habitual_audience,
    loyalty.weekly_audience_churn,
    parsing.reject_report,
    rules.rule_change_impact,
    rules.rule_conflicts,
    traffic.category_reach_rollup,
    traffic.click_share,
    traffic.top_hosts_per_category,
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", ONE_PASS_QUERIES)
def test_log_is_scanned_and_split_once_in_jvm(spark, small_dir, plan_of, query):
    plan = plan_of(query(spark, small_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("split(line") == 1
    assert "file_path" not in plan
    for slow_operator in ("Python", "CartesianProduct", "NestedLoop", "SortMergeJoin"):
        assert slow_operator not in plan


@pytest.mark.parametrize("edition", [inputs.rules, inputs.draft_rules])
def test_classification_does_not_shuffle(spark, small_dir, plan_of, edition):
    plan = plan_of(to_visits(inputs.log(spark, small_dir), edition(spark, small_dir)))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize(
    ("join", "third_key"),
    [
        (partial(left_join_spread, keys=["key"], weight="count"), "NULL"),
        (partial(join_split, key="key"), "-2"),
    ],
    ids=["spread", "split"],
)
def test_skew_joins_distribute_hot_keys_across_partitions(
    spark, configure, join, third_key
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 16)
    key_expr = f"CASE id % 3 WHEN 0 THEN id WHEN 1 THEN -1 ELSE {third_key} END"
    facts_df = spark.range(0, 90_000, 1, 64).selectExpr("id", f"{key_expr} AS key")
    counts_df = facts_df.where("key IS NOT NULL").groupBy("key").count()
    joined_df = join(facts_df, counts_df.selectExpr("*", "2 * key AS twice"))
    result_pdf = joined_df.select(
        "key", "twice", spark_partition_id().alias("task")
    ).toPandas()
    assert len(result_pdf) == 90_000 and result_pdf.twice.equals(2 * result_pdf.key)
    assert result_pdf.task.value_counts(normalize=True).max() < 0.15


def test_salted_join_distributes_hot_key_and_keeps_all_matches(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 64)
    facts_df = spark.range(900_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    lookup_df = spark.createDataFrame(
        [(-1, "a"), (-1, "b"), (4, "c"), (6, "d")], ["key", "name"]
    )
    joined_df = join_salted(facts_df, lookup_df, ["key"])
    hot_key_ids = range(0, 900_000, 3)
    assert rows(joined_df.groupBy("name").agg(count("*"), F.sum("id"))) == [
        ("a", len(hot_key_ids), sum(hot_key_ids)),
        ("b", len(hot_key_ids), sum(hot_key_ids)),
        ("c", 1, 4),
    ]
    partition_sizes = dict(
        rows(joined_df.groupBy(spark_partition_id()).count())
    ).values()
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_distributed_row_number_ranks_large_group_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(6)
    records = [(rng.choice("aaaabc"), rng.randrange(5), n) for n in range(2000)]
    df = spark.createDataFrame(records, "shelf STRING, users INT, id INT")
    ranked_df = with_distributed_row_number(
        df, "shelf", [desc("users"), asc("id")], "rank"
    )
    sorted_records = sorted(
        records, key=lambda record: (record[0], -record[1], record[2])
    )
    assert rows(ranked_df) == sorted(
        (*record, rank)
        for _, group in groupby(sorted_records, key=lambda record: record[0])
        for rank, record in enumerate(group, 1)
    )
