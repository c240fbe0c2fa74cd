"""Tests for substring deduplication against a brute-force reference."""

import random

import pytest

from habitline.llm.substring_dedup import remove_repeated_passages, window_lengths
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    assign_doc_ids,
    make_random_text,
    words,
)


def reference_substring_dedup(documents, min_words):
    seen = set()
    for doc_id, text in sorted(
        documents, key=lambda row: (row[0], (row[1] or "").encode())
    ):
        doc_words, removed_positions = words(text), set()
        for start in range(len(doc_words) - min_words + 1):
            window = tuple(doc_words[start : start + min_words])
            if window in seen:
                removed_positions.update(range(start, start + min_words))
            seen.add(window)
        kept_words = tuple(
            word
            for position, word in enumerate(doc_words)
            if position not in removed_positions
        )
        yield doc_id, len(doc_words), len(removed_positions), kept_words


def test_window_lengths_double_up_to_min_words():
    assert list(map(window_lengths, [3, 20, 50])) == [[3], [5, 10, 20], [7, 13, 25, 50]]


def test_spans_and_texts_match_hand_computed_values(spark):
    passage = make_random_text(1, 20)
    short_passage = make_random_text(1, 19)
    documents = [
        (None, f"{passage} {passage}"),
        (1, f"first {passage}"),
        (2, f"a\tb {passage}\nc {short_passage} d"),
        (3, "z " * 21),
    ]
    assert rows(remove_repeated_passages(make_corpus_df(spark, documents))) == [
        (None, 40, 0, [], documents[0][1]),
        (1, 21, 0, [], documents[1][1]),
        (2, 43, 20, [(2, 22)], f"a\tb\nc {short_passage} d"),
        (3, 21, 20, [(1, 21)], "z"),
    ]


@pytest.mark.parametrize(
    "min_words, block_bytes", [(20, 10**8), (20, 10_000), (1, 50_000), (37, 50_000)]
)
@pytest.mark.parametrize("max_direct", [1000, 0], ids=["direct", "relayed"])
def test_matches_brute_force_for_any_block_count(
    spark, min_words, block_bytes, max_direct
):
    rng = random.Random(min_words)
    source_words = make_random_text(1, 2000).split()

    def sample_passage():
        start = rng.randrange(len(source_words))
        return rng.choice(
            [source_words[start : start + rng.randrange(60)], rng.choices("ab", k=30)]
        )

    texts = [
        " ".join(word for _ in range(3) for word in sample_passage())
        for _ in range(150)
    ]
    documents = assign_doc_ids(texts + EDGE_CASE_TEXTS, first=-20)
    documents += [documents[0], (7, texts[100]), (7, make_random_text(5, 40))]
    result_df = remove_repeated_passages(
        make_corpus_df(spark, documents), min_words, block_bytes, max_direct
    )
    actual = [(*row[:3], tuple(words(row.text))) for row in result_df.collect()]
    assert_same_rows(actual, list(reference_substring_dedup(documents, min_words)))


def test_all_levels_reuse_one_text_shuffle(spark, small_dir):
    result_df = remove_repeated_passages(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 3)
