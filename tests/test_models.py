"""Tests for the scoring models: labeling, out-of-time accuracy, calibration and data leakage."""

from datetime import date
from pathlib import Path

import pytest

from loanloom.catalog import JOBS, build_reference_sql
from loanloom.models import cases, evaluation, jobs, scorecard
from loanloom.sources.warehouse import Warehouse
from tests.support.results import assert_matches_sql, connect_duckdb, rows, values
from tests.support.tables import loan, make_snapshot

# Per model: (minimum ROC AUC, maximum absolute difference between mean score and mean label).
METRIC_THRESHOLDS = {
    "first_payment_default": (0.65, 0.04),
    "lead_conversion": (0.68, 0.05),
    "retention_propensity": (0.67, 0.06),
    "charge_off_warning": (0.78, 0.04),
}


@pytest.mark.parametrize("model", METRIC_THRESHOLDS)
def test_holdout_auc_and_bias_meet_thresholds(spark, data_dir, model):
    scored = (
        JOBS[f"{model}_model"](spark, str(data_dir / "sf0.1"))
        .select("label", "score")
        .toArrow()
        .to_pandas()
    )
    positives = scored.label.sum()
    mann_whitney_u = (
        scored.score.rank()[scored.label == 1].sum() - positives * (positives + 1) / 2
    )
    min_auc, max_bias = METRIC_THRESHOLDS[model]
    assert mann_whitney_u / (positives * (len(scored) - positives)) >= min_auc
    assert abs(scored.score.mean() - scored.label.mean()) <= max_bias


@pytest.mark.parametrize("model", METRIC_THRESHOLDS)
def test_labels_and_scores_every_case_in_messy_data(spark, messy_dir, model):
    scored_df = JOBS[f"{model}_model"](spark, messy_dir)
    assert assert_matches_sql(scored_df.drop("score"), f"{model}_labels", messy_dir) > 0
    assert all(0 <= score <= 1 for (score,) in rows(scored_df, "score"))


def test_scores_match_saved_model_and_ignore_holdout_labels(spark, warehouse, work_dir):
    def create_portfolio(holdout_label: int) -> str:
        training_loans = [
            loan(n, effective_apr=n % 4, first_payment_default=n % 4 // 3)
            for n in range(80)
        ]
        holdout_loans = [
            loan(100 + apr, effective_apr=apr, first_payment_default=holdout_label)
            for apr in (0, 3)
        ]
        training_rows = [
            row | {"loan_funded_date": "2019-01-15"} for row in training_loans
        ]
        return warehouse(
            applications=training_rows
            + [row | {"state_code": "unseen"} for row in holdout_loans]
        )

    input_dir = create_portfolio(0)
    low, high = values(
        jobs.first_payment_default_model(spark, input_dir, work_dir=work_dir), "score"
    )
    assert low < high
    assert values(
        jobs.first_payment_default_model(spark, create_portfolio(1)), "score"
    ) == [low, high]

    (model_path,) = Path(work_dir, "first_payment_default_model").iterdir()
    unlabeled_df = cases.label_first_payment_defaults(
        Warehouse(spark, input_dir).read("applications")
    ).drop("label")
    assert values(scorecard.score(str(model_path), unlabeled_df), "score")[-2:] == [
        low,
        high,
    ]


@pytest.mark.parametrize(("examples", "score"), [(0, 0.5), (8, 0.1)])
def test_falls_back_to_smoothed_base_rate_when_a_class_is_missing(
    spark, warehouse, examples, score
):
    input_dir = warehouse(
        applications=[
            loan(99),
            *(loan(n, loan_funded_date="2019-01-15") for n in range(examples)),
        ]
    )
    assert rows(jobs.first_payment_default_model(spark, input_dir)) == [(99, 0, score)]


def test_charge_off_warning_features_do_not_leak_future_data(spark, warehouse):
    def get_january_features(**future_fields) -> tuple:
        snapshots = [
            make_snapshot(1, "2020-01-31"),
            make_snapshot(1, "2020-02-29", days_past_due=25 if future_fields else 0),
        ]
        read = Warehouse(
            spark,
            warehouse(
                applications=[loan(1, **future_fields)], loan_snapshots=snapshots
            ),
        ).read
        return rows(
            cases.label_charge_off_warnings(
                read("loan_snapshots"), read("applications")
            ).drop("label")
        )[0]

    assert get_january_features() == get_january_features(
        first_payment_default=1, loan_charge_off_date="2020-04-30"
    )


def test_rejects_scoring_within_training_period(spark, messy_dir):
    with pytest.raises(ValueError, match="training period"):
        jobs.retention_propensity_model(spark, messy_dir, score_from=date(2019, 3, 1))


def test_calibration_bands_and_cutoffs(spark):
    scored_df = spark.sql(
        "VALUES (7, 0D, 0), (7, 0.2D, 0), (7, 0.4D, 1), (7, 0.5D, 0), (7, 1D, 1)"
    )
    scored_df = scored_df.toDF("period", "score", "label")
    low_band, high_band = sorted(
        rows(evaluation.compute_calibration(scored_df, "period", bands=2))
    )
    assert low_band == pytest.approx((7, 0, 3, 1, 0.2, 1 / 3, 1, 1))
    assert high_band == pytest.approx((7, 0.5, 2, 1, 0.75, 0.5, 0.4, 0.5))


def test_calibration_covers_every_scored_loan(spark, messy_dir):
    labels = [
        label
        for _, label in connect_duckdb(messy_dir)
        .execute(build_reference_sql("first_payment_default_labels"))
        .fetchall()
    ]
    totals_df = (
        jobs.default_score_calibration(spark, messy_dir)
        .groupBy()
        .sum("cases", "positives")
    )
    assert rows(totals_df) == [(len(labels), sum(labels))]
