"""Test that the ordinal model recovers known parameters and grades held-out documents."""

from statistics import fmean

import numpy as np
import pytest

from rowtide.llm.ordinal import SparseRows, fit_cumulative_link
from rowtide.llm.quality import fit_quality_model, grade_documents
from rowtide.plans.inputs import table
from tests.helpers import collect_dicts, get_executed_plan, collect_rows
from tests.llm.helpers import create_df, generate_prose

RATING_SCHEMA = "doc_id long, grade int"


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.5, 0.0, 1.0])
    thresholds = np.array([-1.0, 0.5, 2.5])
    features = rng.random((8000, 4)) < 0.4
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=8000))
    matrix = SparseRows(*np.nonzero(features), np.ones(features.sum()))
    fitted_params = fit_cumulative_link(matrix, grades, 4, penalty=0.5)
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.15
    )


def test_held_out_documents_are_graded_and_selected(spark, large_sample):
    docs_df, labels_df = (
        table(spark, large_sample.folder, name) for name in ("documents", "labels")
    )
    ratings_df = labels_df.selectExpr(
        "doc_id", "IF(toxic = 1, 0, 1 + quality) AS grade"
    )
    model = fit_quality_model(docs_df, ratings_df.filter("doc_id % 4 > 0"), 3)
    held_out_df = docs_df.join(ratings_df.filter("doc_id % 4 = 0"), "doc_id")
    graded_rows = collect_dicts(grade_documents(held_out_df, model, 2))
    keep_rates, mean_grades = (
        [
            fmean(row[name] for row in graded_rows if row["grade"] == grade)
            for grade in range(3)
        ]
        for name in ("kept", "expected_grade")
    )
    assert keep_rates[0] < 0.02 and keep_rates[1] < 0.05 and keep_rates[2] > 0.99
    assert mean_grades == pytest.approx([0, 1, 2], abs=0.3)


def test_rejects_toxic_documents_with_small_training_set(spark, large_sample):
    docs_df, labels_df = (
        table(spark, large_sample.folder, name) for name in ("documents", "labels")
    )
    ratings_df = labels_df.selectExpr(
        "doc_id", "IF(toxic = 1, 0, 1 + quality) AS grade"
    )
    model = fit_quality_model(docs_df, ratings_df.filter("doc_id % 10 = 0"), 3)
    graded_df = grade_documents(
        docs_df.join(ratings_df.filter("doc_id % 10 > 0"), "doc_id"), model, 2
    )
    keep_rates = dict(
        collect_rows(
            graded_df.selectExpr("grade", "int(kept) kept").groupBy("grade").avg("kept")
        )
    )
    assert keep_rates[0] < 0.08 and keep_rates[1] < 0.08 and keep_rates[2] > 0.97


def test_single_class_ratings_predict_that_grade_for_all_documents(spark):
    docs_df = create_df(spark, [(n, generate_prose(n, 60)) for n in range(20)])
    model = fit_quality_model(
        docs_df, create_df(spark, [(n, 2) for n in range(10)], RATING_SCHEMA), 3
    )
    assert collect_rows(
        grade_documents(docs_df, model, 2).select("kept").distinct()
    ) == [(True,)]


def test_handles_edge_case_rows_and_ratings(spark):
    # The low-quality texts are synthetic test data.
    texts = [
        generate_prose(n, 60) if n % 2 else generate_prose(n, 60).replace(" ", "### ")
        for n in range(60)
    ]
    docs_df = create_df(
        spark, [*enumerate(texts), (1, texts[1]), (None, "no id"), (70, None)]
    )
    edge_case_ratings = [(None, 1), (3, None), (5, 9), (2, 1), (70, 1), (999, 0)]
    ratings_df = create_df(
        spark, [(n, n % 2) for n in range(60)] + edge_case_ratings, RATING_SCHEMA
    )
    model = fit_quality_model(docs_df, ratings_df, 2, sample_size=50)

    noisy_tail_text = (
        generate_prose("head", 5000)
        + " "
        + generate_prose("tail", 150_000).replace(" ", "### ")
    )
    cases = [(generate_prose("new", 60), True)] * 2 + [
        (noisy_tail_text, False),
        (None, False),
        (" \n", False),
    ]
    rows = [(text, "mine", should_keep) for text, should_keep in cases]
    graded_df = grade_documents(
        create_df(spark, rows, "text string, kept string, row boolean"), model, 1
    )
    assert graded_df.columns == [
        "text",
        "kept",
        "row",
        "expected_grade",
        "tail_probability",
    ]
    assert [row[1] for row in collect_rows(graded_df)] == [
        should_keep for _, should_keep in cases
    ]
    assert get_executed_plan(graded_df.filter("kept")).count("ArrowEvalPython") == 1


def test_keeps_all_non_blank_documents_when_ratings_are_empty(spark):
    model = fit_quality_model(
        create_df(spark, []), create_df(spark, [], RATING_SCHEMA), 3
    )
    assert collect_rows(grade_documents(create_df(spark, []), model, 2)) == []
    graded_df = grade_documents(create_df(spark, [(1, "word"), (2, "")]), model, 2)
    assert collect_rows(graded_df) == [
        (1, "word", 2.0, 1.0, True),
        (2, "", 0.0, 0.0, False),
    ]
