"""Tests for line-level deduplication and its keep bitmaps."""

import random
from collections import defaultdict

import pytest

from habitline.llm import line_dedup
from habitline.llm.text import WHITE_SPACE
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    lower_ascii,
    assign_doc_ids,
    make_random_text,
)

BOILERPLATE_LINE = "all rights reserved."


def reference_line_dedup(documents):
    def normalize(line):
        return lower_ascii(line.strip(WHITE_SPACE))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in documents:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 20:
                doc_ids_by_line[normalize(line)].add(doc_id)
    keep_id_by_line = {
        line_key: max(ids) for line_key, ids in doc_ids_by_line.items() if len(ids) >= 3
    }
    for doc_id, text in documents:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if doc_id in (None, keep_id_by_line.get(normalize(line), doc_id))
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def test_keep_bitmaps_match_hand_computed_values(spark):
    short_line = "é" * 19
    rare_line = "only two documents have this"
    documents = [
        (
            1,
            f"{BOILERPLATE_LINE}\n{short_line}\nown\n\t{BOILERPLATE_LINE.upper()} \n{BOILERPLATE_LINE}\n{rare_line}",
        ),
        (2, f"{short_line}\n{rare_line}\n{rare_line}\n{BOILERPLATE_LINE}"),
        (3, f"{BOILERPLATE_LINE}\n{short_line}\n{BOILERPLATE_LINE}"),
    ]
    bitmaps_df = line_dedup.build_keep_bitmaps(make_corpus_df(spark, documents))
    assert rows(bitmaps_df.drop("text_hash")) == [(1, [0, 1, 2, 2]), (2, [3, 1])]


@pytest.mark.parametrize("max_hot_keys", [0, 3, 1000])
def test_matches_reference_with_and_without_hot_keys(spark, monkeypatch, max_hot_keys):
    monkeypatch.setattr(line_dedup, "MIN_HOT_LINES", 3)
    monkeypatch.setattr(line_dedup, "MAX_HOT_KEYS", max_hot_keys)
    rng = random.Random(1)
    line_pool = [make_random_text(n, 4) for n in range(150)] + [
        BOILERPLATE_LINE,
        f" {BOILERPLATE_LINE.title()}\r",
        "",
        "short",
    ] * 20
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(9))) for _ in range(150)]
    long_text = "\n".join([BOILERPLATE_LINE, "a line of one long document"] * 20_000)
    documents = assign_doc_ids([long_text, *texts, *EDGE_CASE_TEXTS])
    documents += [
        documents[5],
        (6, f"another text\n{BOILERPLATE_LINE}"),
        (None, BOILERPLATE_LINE),
    ]
    result_df = line_dedup.dedup_lines(make_corpus_df(spark, documents)).drop(
        "keep_runs"
    )
    assert_same_rows(rows(result_df), list(reference_line_dedup(documents)))


def test_drop_repeated_lines_preserves_other_columns(spark, either_join):
    documents = [
        (1, BOILERPLATE_LINE),
        (2, f"a\n{BOILERPLATE_LINE}\nb"),
        (3, BOILERPLATE_LINE),
        (4, None),
    ]
    expected = [(1, ""), (2, "a\nb"), (3, BOILERPLATE_LINE), (4, None)]
    assert rows(
        line_dedup.drop_repeated_lines(make_corpus_df(spark, documents))
    ) == rows(make_corpus_df(spark, expected))
