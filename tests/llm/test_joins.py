"""Tests that broadcast, Bloom filter and shuffle joins of findings give the same results."""

from pyspark.sql.functions import expr

from habitline.llm import joins
from habitline.sources.scratch import materialize
from tests.comparing import run_parallel_subtests, rows


def test_every_join_strategy_matches_plain_join(
    spark, subtests, monkeypatch, either_join
):
    # A Bloom filter this small produces many false positives.
    monkeypatch.setattr(joins, "SIEVE_WORDS", 2)
    documents_df = spark.range(-300, 300).selectExpr(
        "int(nullif(id % 250, 7)) AS doc_id", "id AS text"
    )
    findings_df = materialize(
        spark.range(-280, 400, 7).selectExpr(
            "nullif(id % 350, 7) AS claimant", "id AS finding"
        )
    )
    condition = expr("doc_id <=> claimant")

    def check(join_type):
        actual_df = joins.join_findings(
            documents_df, findings_df, condition, join_type, ids=("doc_id", "claimant")
        )
        expected_df = documents_df.join(findings_df, condition, join_type)
        assert (actual_df.columns, rows(actual_df)) == (
            expected_df.columns,
            rows(expected_df),
        )

    run_parallel_subtests(subtests, check, ["inner", "left", "left_semi", "left_anti"])


def test_bloom_filter_excludes_unmatched_rows_from_shuffle(spark):
    df = spark.range(100_000).toDF("doc_id")
    candidates_df, unmatched_df = joins._split_by_bloom_filter(
        df, df.filter("doc_id % 10 = 0"), "doc_id", "doc_id"
    )
    assert 10_000 <= candidates_df.count() == 100_000 - unmatched_df.count() < 10_100
