"""End-to-end tests for the five pipeline stages. The corpus and its insults are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from habitline.llm.queries import read_corpus_table
from habitline.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assign_doc_ids,
    make_random_text,
    write_corpus,
)

BOILERPLATE_LINE = "this line is on many different pages"


def test_each_stage_applies_its_transformation(spark, tmp_path):
    texts = [
        f"{make_random_text(n, 60)}\n{BOILERPLATE_LINE}" + "\nyou idiot" * (n % 5 == 0)
        for n in range(150)
    ]
    texts += [make_random_text(1, 60).upper(), None]
    documents = [
        (n, text, "big" if n % 7 else "a small one") for n, text in enumerate(texts)
    ]
    data_dir = write_corpus(tmp_path, documents)
    stage_dfs = [
        read_corpus_table(spark, data_dir).withColumn("n_chars", lit(0).cast("long"))
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    non_toxic, line_deduped, exact_deduped, mixed, packed = [
        df.collect() for df in stage_dfs[1:]
    ]

    assert {row.doc_id for row in non_toxic} == {
        n for n in range(152) if n % 5 or n == 150
    }
    assert [
        row.doc_id for row in line_deduped if BOILERPLATE_LINE in (row.text or "")
    ] == [149]
    assert all(row.n_chars == len(row.text) for row in line_deduped if row.text)
    assert {row.doc_id for row in line_deduped} - {
        row.doc_id for row in exact_deduped
    } == {150}
    copy_counts = Counter(row.doc_id for row in mixed)
    assert {(row.source, copy_counts[row.doc_id]) for row in exact_deduped} == {
        ("a small one", 3),
        ("big", 0),
        ("big", 1),
    }
    assert Counter(row.doc_id for row in packed if row.piece == 0) == copy_counts


@pytest.mark.parametrize(
    "documents, packed_ids",
    [
        ([], []),
        (
            [*assign_doc_ids(EDGE_CASE_TEXTS) * 2, (None, "x")],
            [None, 0, 4, 6, 7, 8, 9, 10],
        ),
    ],
    ids=["empty", "odd"],
)
def test_pipeline_runs_end_to_end(spark, tmp_path, documents, packed_ids):
    packed_chunks = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents)
    ).collect()
    assert Counter(row.doc_id for row in packed_chunks if row.piece == 0) == Counter(
        packed_ids
    )
