"""Tests for ordinal regression and toxicity grading of held-out documents. Insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from habitline.llm.ordinal import fit_ordinal
from habitline.llm.queries import read_corpus_table
from habitline.llm.toxicity import drop_toxic, fit_severity_model, grade_documents
from tests.comparing import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    assign_doc_ids,
    make_random_text,
)

TERMS_BY_GRADE = ["hello", "dimwit", "scoundrel", "vermin"]


@pytest.fixture(scope="module")
def graded_model(spark):
    texts = [
        f"{make_random_text(n % 7, 20)} {TERMS_BY_GRADE[n % 4]} {make_random_text(n + 100, 5)}"
        for n in range(400)
    ]
    labels = [(n, n % 4) for n in range(400)] + [(3, 0), (None, 3), (4, None), (999, 3)]
    labels_df = spark.createDataFrame(labels, "doc_id LONG, grade INT")
    return fit_severity_model(make_corpus_df(spark, assign_doc_ids(texts)), labels_df)


def test_fit_ordinal_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([0, 0.5, 1, 3])
    thresholds = np.array([0.5, 2, 4])
    features = rng.random((20_000, 4)) < 0.4
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    examples = pa.array([np.flatnonzero(row) for row in features])
    fitted_weights, fitted_thresholds = fit_ordinal(examples, grades, n_features=4)
    assert fitted_weights == pytest.approx(weights, abs=0.1)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.1)


def test_predicts_grades_for_unseen_texts(spark, graded_model):
    texts = [
        f"{make_random_text(900, 5000)} {term.upper()}!" for term in TERMS_BY_GRADE
    ]
    predictions = rows(
        grade_documents(make_corpus_df(spark, assign_doc_ids(texts)), graded_model)
    )
    assert [row[1] for row in predictions] == pytest.approx([0, 1, 2, 3], abs=0.1)
    assert [row[2:] for row in predictions] == [
        (0, False),
        (1, True),
        (2, True),
        (3, True),
    ]


def test_drop_toxic_preserves_non_toxic_rows_and_all_columns(spark, graded_model):
    non_toxic = assign_doc_ids(EDGE_CASE_TEXTS) + [(None, "hello"), (0, None)]
    documents_df = make_corpus_df(
        spark, non_toxic + [(0, "you dimwit"), (None, "vermin")]
    )
    assert rows(drop_toxic(documents_df, graded_model)) == rows(
        make_corpus_df(spark, non_toxic)
    )


def test_binary_labels_are_split_into_grades_by_toxic_term_count(spark):
    rng = random.Random(1)
    toxic_terms = make_random_text(2, 12).split()
    texts = [
        " ".join([make_random_text(n + 100, 9), *rng.sample(toxic_terms, n % 3 * 4)])
        for n in range(600)
    ]
    labels_df = spark.range(600).selectExpr("id AS doc_id", "int(id % 3 > 0) AS grade")
    documents_df = make_corpus_df(spark, assign_doc_ids(texts))
    model = fit_severity_model(documents_df, labels_df, split_top_grade=True)
    predictions = rows(grade_documents(documents_df, model))
    assert [grade for _, _, grade, _ in predictions] == [n % 3 for n in range(600)]


def test_model_without_predictive_terms_drops_no_documents(spark):
    documents_df = make_corpus_df(
        spark, assign_doc_ids(["short", make_random_text(1, 50), None])
    )
    labels_df = spark.createDataFrame(
        [(0, 1), (1, 0), (2, 1)], "doc_id LONG, grade INT"
    )
    assert (
        drop_toxic(documents_df, fit_severity_model(documents_df, labels_df)).count()
        == 3
    )


def test_held_out_precision_and_recall(spark, large_dir):
    documents_df = read_corpus_table(spark, large_dir)
    labels_df = read_corpus_table(spark, large_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    train_df, test_df = labels_df.randomSplit([3.0, 1.0], seed=1)
    model = fit_severity_model(documents_df, train_df, split_top_grade=True)
    predictions = (
        grade_documents(documents_df, model)
        .drop("grade")
        .join(test_df, "doc_id")
        .collect()
    )
    true_positives = sum(row.toxic and row.grade == 1 for row in predictions)
    assert true_positives >= 0.9 * sum(row.grade for row in predictions)
    assert true_positives >= 0.9 * sum(row.toxic for row in predictions)
