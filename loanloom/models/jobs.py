"""Train, save and apply the scoring models. Each job saves its model to a new directory under the job's name."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions import labels
from loanloom.models import cases, drift, evaluation, scorecard
from loanloom.policy import MAIN_BOOK
from loanloom.sources.warehouse import Warehouse, read_snapshots_in_small_splits
from loanloom.storage.workspace import Materialize, Workspace


def _train_and_score(
    labeled_df: DataFrame,
    keys: Sequence[str],
    workspace: Workspace,
    name: str,
    *,
    train_before: date,
    score_from: date,
    score_through: date,
) -> DataFrame:
    if score_from < train_before:
        raise ValueError("the scored period must not begin inside the training period")
    case_date = F.col("case_date")
    in_training_period = case_date < train_before
    in_scoring_period = case_date.between(score_from, score_through)
    materialized_df = workspace.materialize(
        labeled_df.filter(in_training_period | in_scoring_period)
    )
    model_path = workspace.new_path(name)
    scorecard.fit(
        materialized_df.filter(in_training_period).drop(*keys, "case_date")
    ).save(model_path)
    return scorecard.score(
        model_path, materialized_df.filter(in_scoring_period)
    ).select(*keys, "label", "score")


def first_payment_default_model(
    spark: SparkSession,
    source_dir: str,
    *,
    train_before: date = date(2019, 7, 1),
    work_dir: str | None = None,
) -> DataFrame:
    """Train a first-payment default model on funded loans and score all later vintages."""
    return _train_and_score(
        cases.label_first_payment_defaults(
            Warehouse(spark, source_dir).read("applications")
        ),
        ["application_number"],
        Workspace(spark, work_dir),
        "first_payment_default_model",
        train_before=train_before,
        score_from=train_before,
        score_through=date.max,
    )


def model_input_drift(
    spark: SparkSession,
    source_dir: str,
    *,
    train_before: date = date(2019, 7, 1),
    work_dir: str | None = None,
) -> DataFrame:
    """How far each later vintage has moved from the default model's training period, input by input."""
    loans = (
        Warehouse(spark, source_dir)
        .read("applications")
        .filter(labels.in_book(MAIN_BOOK) & labels.is_funded())
    )

    def compute_drift(materialize: Materialize) -> DataFrame:
        counts = materialize(drift.count_feature_values(loans, train_before))
        return drift.compute_psi(materialize(drift.count_by_bin(counts)))

    return Workspace(spark, work_dir).iterate(compute_drift, "model_input_drift")


def default_score_calibration(
    spark: SparkSession,
    source_dir: str,
    *,
    train_before: date = date(2019, 7, 1),
    bands: int = 20,
    work_dir: str | None = None,
) -> DataFrame:
    """Report the first-payment default model's calibration and the effect of score cutoffs for each later vintage."""
    scores = first_payment_default_model(
        spark, source_dir, train_before=train_before, work_dir=work_dir
    )
    applications = (
        Warehouse(spark, source_dir)
        .read("applications")
        .filter(F.col("loan_funded_date") >= train_before)
    )
    vintages = applications.select(
        "application_number", F.last_day("loan_funded_date").alias("funding_month")
    )
    return evaluation.compute_calibration(
        scores.join(vintages, "application_number"), "funding_month", bands
    )


def lead_conversion_model(
    spark: SparkSession,
    source_dir: str,
    *,
    train_before: date = date(2019, 10, 1),
    score_through: date = date(2020, 2, 29),
    work_dir: str | None = None,
) -> DataFrame:
    """Predict which purchased leads convert to funded loans, to inform lead pricing."""
    read = Warehouse(spark, source_dir).read
    return _train_and_score(
        cases.label_lead_conversions(
            read("leads"), read("lead_records"), read("applications")
        ),
        ["lead_id"],
        Workspace(spark, work_dir),
        "lead_conversion_model",
        train_before=train_before,
        score_from=train_before,
        score_through=score_through,
    )


def retention_propensity_model(
    spark: SparkSession,
    source_dir: str,
    *,
    train_before: date = date(2019, 4, 1),
    score_from: date = date(2019, 7, 1),
    score_through: date = date(2019, 12, 31),
    work_dir: str | None = None,
) -> DataFrame:
    """Predict which borrowers take out a new loan within 90 days of paying one off.

    To avoid label leakage, leave 90 days between the periods so that all training labels are known when scoring begins.
    """
    read = Warehouse(spark, source_dir).read
    return _train_and_score(
        cases.label_returns_after_payoff(read("applications"), read("retention_links")),
        ["application_number"],
        Workspace(spark, work_dir),
        "retention_propensity_model",
        train_before=train_before,
        score_from=score_from,
        score_through=score_through,
    )


def charge_off_warning_model(
    spark: SparkSession,
    source_dir: str,
    *,
    train_before: date = date(2019, 3, 1),
    score_from: date = date(2019, 6, 30),
    score_through: date = date(2019, 11, 30),
    work_dir: str | None = None,
) -> DataFrame:
    """Predict from month-end snapshots which loans at most 30 days past due are charged off within 120 days.

    To avoid label leakage, leave 120 days between the periods so that all training labels are known when scoring
    begins.
    """
    read = Warehouse(spark, source_dir).read
    return _train_and_score(
        cases.label_charge_off_warnings(
            read_snapshots_in_small_splits(spark, source_dir), read("applications")
        ),
        ["loan_id", "snapshot_date"],
        Workspace(spark, work_dir),
        "charge_off_warning_model",
        train_before=train_before,
        score_from=score_from,
        score_through=score_through,
    )
