"""Tests for the built-in reports against reference SQL and on edge-case and empty tables."""

from pathlib import Path

import duckdb
import pytest

from habitline.llm import queries
from tests.comparing import assert_same_rows, run_parallel_subtests, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assign_doc_ids,
    make_random_text,
    write_corpus,
)

WITH_SQL = [
    "quality_verdicts",
    "deduplicated_lines",
    "exact_duplicates",
    "deduplicated_passages",
]
ROW_PRESERVING_QUERIES = [
    *WITH_SQL,
    "simhash_components",
    "toxicity_grades",
    "personal_data_spans",
    "source_mix",
    "archived_pages",
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    shared_line = make_random_text(1, 25)
    texts = [text[:9000] if text else text for text in EDGE_CASE_TEXTS]
    texts += [
        f"{make_random_text(n, 30)}\n {shared_line.upper() if n % 2 else shared_line}\r"
        for n in range(5)
    ]
    sources = ["a", None, "", "é"]
    documents = [
        (*row, sources[row[0] % 4]) for row in assign_doc_ids(texts * 2, first=-3)
    ]
    return write_corpus(tmp_path_factory.mktemp("odd"), documents)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_reports_match_reference_sql(spark, subtests, request, folder):
    data_dir = request.getfixturevalue(folder)

    def check(query_name):
        report_df = getattr(queries, query_name)(spark, data_dir)
        with duckdb.connect(config={"threads": 2}) as connection:
            connection.read_parquet(str(Path(data_dir, "documents.parquet"))).to_view(
                "documents"
            )
            expected = connection.sql(getattr(queries, f"{query_name.upper()}_SQL"))
            assert report_df.columns == expected.columns
            assert_same_rows(rows(report_df), expected.fetchall())

    run_parallel_subtests(subtests, check, WITH_SQL)


@pytest.mark.parametrize(
    "documents",
    [
        [],
        [
            (None, None, None),
            (None, "x", None),
            (1, "y", "a"),
            (1, "y", "a"),
            (1, "z", "a"),
        ],
    ],
    ids=["empty", "null and repeated ids"],
)
def test_reports_return_one_row_per_input_row(spark, subtests, tmp_path, documents):
    data_dir = write_corpus(tmp_path, documents)

    def check(query_name):
        report_df = getattr(queries, query_name)(spark, data_dir)
        assert [row[0] for row in rows(report_df)] == [row[0] for row in documents]

    run_parallel_subtests(subtests, check, [*ROW_PRESERVING_QUERIES, "packed_pieces"])
