"""Tests for water-filling allocation and sampling of full and partial epochs."""

import random
from collections import Counter, defaultdict

import pytest

from habitline.llm.mixing import (
    MixConfig,
    compute_copy_counts,
    mix_documents,
    named_weights,
    solve_water_filling,
)
from habitline.llm.queries import SOURCE_MIX
from habitline.operators import skew
from tests.comparing import rows
from tests.llm.corpora import CONFLICTING_COLUMNS, make_corpus_df


def make_skewed_documents():
    rng = random.Random(1)
    sources = (
        ["B"] * 3
        + ["a"] * 600
        + ["é"] * 200
        + ["\uffff"] * 80
        + ["😀"] * 100
        + [None] * 50
    )
    documents = [
        (n, "w " * rng.randrange(40), source) for n, source in enumerate(sources)
    ]
    return documents + [
        (2000, None, "a"),
        (2001, "w " * 3000, "a"),
        (None, "w w", None),
    ]


def reference_targets(sizes, weights, max_epochs=3):
    targets = {}
    remaining_budget = sum(sizes.values())
    while True:
        budget_per_weight = remaining_budget / sum(
            weight for name, weight in weights.items() if name not in targets
        )
        unclamped = {
            name: weights[name] * budget_per_weight
            for name in weights
            if name not in targets
        }
        over_cap = [
            name
            for name, target in unclamped.items()
            if target > max_epochs * sizes[name]
        ]
        if not over_cap:
            return targets | unclamped
        targets[over_cap[0]] = max_epochs * sizes[over_cap[0]]
        remaining_budget -= targets[over_cap[0]]


def test_water_filling_redistributes_excess_until_no_source_exceeds_cap(spark):
    sources_df = spark.createDataFrame(
        [(10, 5.0), (140, 2.0), (850, 1.0)], ["source_size", "weight"]
    )
    # The first source's 625 is capped at 30, then the second's 647 at 420; the third gets 550.
    assert solve_water_filling(sources_df, budget=1, max_epochs=3) == 550
    assert solve_water_filling(sources_df, budget=9, max_epochs=3) >= 3 * 850


def test_sampled_sizes_are_within_half_a_document_of_targets(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 500)
    rows_by_source = defaultdict(list)
    for row in compute_copy_counts(
        make_corpus_df(spark, make_skewed_documents()), SOURCE_MIX
    ).collect():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    targets = reference_targets(
        sizes, {"B": 5, "a": 2, "é": 1, "\uffff": 5, "😀": 2, None: 1}
    )
    for source, source_rows in rows_by_source.items():
        assert source_rows[0].source_size == sizes[source]
        assert source_rows[0].target == pytest.approx(targets[source])
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(row.size for row in source_rows) / 2
        )
        full_epochs = targets[source] // sizes[source]
        assert {row.copies for row in source_rows} <= {
            full_epochs,
            min(full_epochs + 1, 3),
        }


def test_mix_depends_on_seed_but_not_input_order(spark, either_join):
    documents = (
        make_skewed_documents()[:700]
        + [(5, "repeated row", "é")] * 2
        + [(-1, "", "silent")]
    )
    weight_fn = named_weights({"a": 1, "é": 1, "silent": 1})
    copy_counts = compute_copy_counts(
        make_corpus_df(spark, documents), MixConfig(weight_fn, max_epochs=2.5)
    ).collect()
    expected = Counter(row.doc_id for row in copy_counts for _ in range(row.copies))

    def run_mix(seed):
        return rows(
            mix_documents(
                make_corpus_df(spark, documents[::-1]),
                MixConfig(weight_fn, 1, 2.5, seed),
            )
        )

    same_seed_rows = run_mix(42)
    assert Counter(row[0] for row in same_seed_rows) == expected
    assert {row[2:] for row in same_seed_rows} == {
        ("a", *CONFLICTING_COLUMNS),
        ("é", *CONFLICTING_COLUMNS),
    }
    assert run_mix(43) != same_seed_rows
