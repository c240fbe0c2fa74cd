"""Tests for text quality signals, the beta prior and host-level filtering."""

import random

import pytest
from pyspark.sql.functions import lit, try_parse_url

from habitline.llm.host_quality import (
    BetaPrior,
    evaluate_document_quality,
    compute_text_signals,
)
from tests.comparing import rows
from tests.llm.corpora import make_corpus_df, assign_doc_ids, make_random_text


def test_text_signals_match_hand_computed_values(spark):
    eight_words = "a b c d e f g h"
    texts = [
        None,
        "é😀 x <#> 5%",
        "menu\n \nmenu\nmenu \n \nmenu\n",
        f"{eight_words} X {eight_words}",
        f"{eight_words} i X\n{eight_words} i Y a b c d e f g",
        "z " * 8,
        "z " * 9,
        f"{make_random_text(1, 50_000)} {make_random_text(1, 10)}",
    ]
    assert rows(
        compute_text_signals(make_corpus_df(spark, assign_doc_ids(texts))).drop("host")
    ) == [
        # doc_id, words, characters, symbols, lines, repeated lines, repeated words
        (0, 0, 0, 0, 0, 0, 0),
        (1, 3, 9, 4, 1, 0, 0),
        (2, 4, 16, 0, 4, 2, 0),
        (3, 17, 17, 0, 1, 0, 16),
        (4, 27, 27, 0, 2, 0, 18),
        (5, 8, 8, 0, 1, 0, 0),
        (6, 9, 9, 0, 1, 0, 9),
        (7, 50_010, 350_070, 0, 1, 0, 20),
    ]


def test_beta_prior_recovers_failure_rate_distribution(spark):
    rng = random.Random(1)
    host_counts = []
    for _ in range(5000):
        n_docs, failure_rate = rng.choice([1, 5, 200]), rng.betavariate(2, 8)
        host_counts.append(
            (n_docs, sum(rng.random() < failure_rate for _ in range(n_docs)))
        )
    prior = BetaPrior.fit(
        spark.createDataFrame(host_counts, "documents LONG, failures LONG")
    )
    assert prior.mean == pytest.approx(0.2, abs=0.01)
    assert prior.strength == pytest.approx(10, rel=0.25)


def test_rejects_low_quality_hosts_and_shrinks_small_host_rates_toward_prior(spark):
    counts_by_host = {f"site{n}": (19 - n % 3, 1 + n % 3) for n in range(30)}
    counts_by_host |= {"spam": (5, 45), "tiny": (1, 2), None: (1, 30)}
    pages = [
        (text, host and f"https://{host}/page")
        for host, (n_passing, n_failing) in counts_by_host.items()
        for text in [make_random_text(1, 40)] * n_passing + ["buy $$$"] * n_failing
    ]
    documents_df = make_corpus_df(spark, [(n, *page) for n, page in enumerate(pages)])
    results = evaluate_document_quality(
        documents_df, try_parse_url("source", lit("HOST"))
    ).collect()

    passing_by_host = {row.host: row for row in results if not row.failed_rules}
    assert {host for host, row in passing_by_host.items() if not row.kept} == {"spam"}
    assert (
        0.15
        < passing_by_host["tiny"].host_rate
        < 0.5
        < passing_by_host["spam"].host_rate
        < 0.9
    )
    assert passing_by_host[""].host_rate is None
    assert {(*row.failed_rules, row.kept) for row in results if row.failed_rules} == {
        ("too_short", "many_symbols", False)
    }
