"""Tests that the ordinal regression model recovers known parameters and grades held-out texts."""

from math import exp, log
from random import Random

import numpy as np
import pytest

from loanloom.llm import quality
from loanloom.llm.fitting import SampleSize, SparseMatrix, sample_training_data
from loanloom.llm.quality import (
    fit_cumulative_link,
    fit_quality_model,
    grade_quality,
    select_by_quality,
)
from tests.llm.support import (
    documents,
    compute_numeric_gradient,
    make_edge_case_documents,
    generate_prose,
    records,
    table,
)
from tests.support.results import rows

RATINGS_SCHEMA = "doc_id long, grade int"


def test_recovers_weights_and_thresholds_from_ratings():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, -1.0, 0.5])
    thresholds = np.array([-1.0, 0.5, 2.0])
    features = rng.random((20_000, 3)) < 0.5
    ratings = thresholds.searchsorted(
        features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_cumulative_link(
        SparseMatrix.of_ones(list(map(np.flatnonzero, features)), 3), ratings, grades=4
    )
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.1)


def test_grades_and_selects_held_out_texts(spark):
    rng = Random(2)

    def generate_noisy_text(grade: int) -> str:
        return " ".join(
            word if rng.random() < grade / 3 else word.upper() + "$$"
            for word in generate_prose(rng, 15).split()
        )

    docs_df = documents(
        spark, [generate_noisy_text(doc_id % 4) for doc_id in range(400)]
    )
    model = fit_quality_model(
        docs_df,
        table(spark, RATINGS_SCHEMA, [(doc_id, doc_id % 4) for doc_id in range(300)]),
        grades=4,
    )
    held_out = records(grade_quality(docs_df, model))[300:]
    assert (
        np.mean([round(row["expected_grade"]) == row["doc_id"] % 4 for row in held_out])
        > 0.95
    )
    assert all(
        row["tail_probabilities"] == sorted(row["tail_probabilities"], reverse=True)
        for row in held_out
    )
    selected_ids = {
        doc_id
        for (doc_id,) in rows(
            select_by_quality(docs_df, model, lowest_grade=2), "doc_id"
        )
    }
    assert len(selected_ids ^ {doc_id for doc_id in range(400) if doc_id % 4 >= 2}) <= 2


def test_training_sample_respects_size_limits_and_ignores_invalid_labels(spark):
    docs_df = documents(spark, ["x" * 10] * 100 + ["x" * 1000])
    labels_df = table(
        spark,
        "doc_id long, label int",
        [*((n, n % 2 or None) for n in range(100)), (1, 0), (None, 1)],
    )
    full_sample_df = sample_training_data(
        docs_df.union(docs_df), labels_df, SampleSize(), "doc_id", "text"
    )
    assert rows(full_sample_df, "id", "label") == [
        (doc_id, 1) for doc_id in range(1, 100, 2)
    ]
    sizes = SampleSize(rows=7), SampleSize(text_bytes=95)
    assert [
        sample_training_data(docs_df, labels_df, size, "doc_id", "text").count()
        for size in sizes
    ] == [7, 9]


def test_handles_edge_case_rows_without_valid_ratings_and_empty_input(spark):
    edge_case_df = make_edge_case_documents(
        spark, "grade", "label", "tail_probabilities"
    )
    model = fit_quality_model(
        edge_case_df,
        table(spark, RATINGS_SCHEMA, [(3, None), (None, 1), (4, 9)]),
        grades=3,
    )
    grades = [
        row["expected_grade"] for row in records(grade_quality(edge_case_df, model))
    ]
    assert grades == pytest.approx([0] * 3 + [1] * 7, abs=0.01)
    assert (
        records(select_by_quality(edge_case_df, model, lowest_grade=1))
        == records(edge_case_df)[3:]
    )
    empty_df = documents(spark, [])
    assert grade_quality(
        empty_df,
        fit_quality_model(empty_df, table(spark, RATINGS_SCHEMA, [(1, 1)]), grades=3),
    ).isEmpty()


def test_loss_and_gradient_match_reference_likelihood(monkeypatch):
    feature_indices = [[0, 1], [1], [], [0, 2], [2]]
    ratings = [2, 0, 1, 3, 1]
    objectives = []
    monkeypatch.setattr(
        quality,
        "minimize",
        lambda objective, start, _: objectives.append(objective) or start,
    )
    fit_cumulative_link(
        SparseMatrix.of_ones(feature_indices, 3), np.array(ratings), grades=4
    )
    params = np.random.default_rng(3).normal(size=6)

    def compute_reference_loss() -> float:
        base, log_gap_1, log_gap_2, *weights = params
        cutpoints = [
            base,
            base + exp(log_gap_1),
            base + exp(log_gap_1) + exp(log_gap_2),
        ]
        total = 0
        for row, rating in zip(feature_indices + [[]] * 4, [*ratings, *range(4)]):
            tail_probs = [
                1,
                *(
                    1 / (1 + exp(cutpoint - sum(weights[column] for column in row)))
                    for cutpoint in cutpoints
                ),
                0,
            ]
            total -= log(tail_probs[rating] - tail_probs[rating + 1])
        return (
            total + quality.L2_PENALTY / 2 * sum(weight**2 for weight in weights)
        ) / 9

    loss, gradient = objectives[0](params)
    assert [loss, *gradient] == pytest.approx(
        [
            compute_reference_loss(),
            *compute_numeric_gradient(compute_reference_loss, params),
        ],
        abs=1e-7,
    )


def test_tail_probabilities_match_reference_and_selection_threshold_is_inclusive(spark):
    texts = [generate_prose(Random(5), 9), "AAA 123 !!"]
    weights = np.random.default_rng(4).normal(size=2**quality.FEATURE_BITS)
    graded = records(
        grade_quality(
            documents(spark, texts), quality.QualityModel(weights, np.array([-1, 0.5]))
        )
    )
    for row, text in zip(graded, texts):
        score = sum(
            weights[column] * value
            for column, value in zip(*quality.text_features(text.encode()))
        )
        assert row["tail_probabilities"] == pytest.approx(
            [1 / (1 + exp(cutpoint - score)) for cutpoint in (-1, 0.5)]
        )
    boundary_model = quality.QualityModel(0 * weights, np.array([0, 1e-9]))
    assert [
        select_by_quality(documents(spark, texts), boundary_model, grade).count()
        for grade in (1, 2)
    ] == [2, 0]
