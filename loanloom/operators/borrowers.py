"""Borrower-level metrics. The warehouse identifies borrowers only through the links between successive loans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom import policy
from loanloom.functions import labels
from loanloom.functions.numbers import sum_money, safe_divide
from loanloom.operators.graph import connected_components, find_nearest_roots
from loanloom.operators.joins import salted_join
from loanloom.storage.workspace import Materialize


def _loan_key(loan_num_col: str = "loan_num", lms_col: str = "lms") -> Column:
    """Return a composite key that sorts by loan number, then servicing system, or null if either is null."""
    key = F.struct(F.col(loan_num_col).alias("loan_num"), F.col(lms_col).alias("lms"))
    return F.when(F.isnotnull(loan_num_col) & F.isnotnull(lms_col), key)


def _links_to_edges(links: DataFrame) -> DataFrame:
    return links.select(
        _loan_key().alias("source"),
        _loan_key("retention_loan_num", "retention_lms").alias("target"),
    )


def _filter_funded_loans(applications: DataFrame) -> DataFrame:
    funded = applications.filter(labels.in_book(policy.MAIN_BOOK) & labels.is_funded())
    return funded.dropna(subset=["loan_num", "lms"]).withColumn("loan", _loan_key())


def with_borrower(
    loans: DataFrame, links: DataFrame, materialize: Materialize
) -> DataFrame:
    """Add a `borrower` column identifying each `loan`'s connected component in the undirected link graph."""
    components = connected_components(
        _links_to_edges(links).dropna(), materialize
    ).toDF("loan", "borrower")
    return loans.join(components, "loan", "left").withColumn(
        "borrower", F.coalesce("borrower", "loan")
    )


def chains(links: DataFrame, materialize: Materialize) -> DataFrame:
    """Return every loan referenced by a link, with its chain's minimum loan key and size."""
    nodes = (
        _links_to_edges(links)
        .select(F.explode(F.array("source", "target")).alias("loan"))
        .dropna()
        .distinct()
    )
    members = materialize(with_borrower(nodes, links, materialize))
    chain_stats = members.groupBy("borrower").agg(
        F.min("loan").alias("smallest"), F.count("*").alias("chain_size")
    )
    return salted_join(members, chain_stats, ["borrower"], "inner").select(
        "loan.lms",
        "loan.loan_num",
        F.col("smallest.lms").alias("chain_lms"),
        F.col("smallest.loan_num").alias("chain_loan_num"),
        "chain_size",
    )


def lifetime_value(
    applications: DataFrame, links: DataFrame, materialize: Materialize
) -> DataFrame:
    """Aggregate all of each borrower's loans by the funding month and customer type of their first loan."""
    application_struct = F.struct(
        "application_number",
        "loan_funded_date",
        "customer_type",
        "loan_charge_off_date",
        "loan_actual_amount",
        "loan_expected_roi_adjusted",
    )
    loans = (
        _filter_funded_loans(applications.filter(F.isnotnull("loan_funded_date")))
        .groupBy("loan")
        .agg(F.min(application_struct).alias("application"))
        .select("loan", "application.*")
    )
    borrowers = (
        with_borrower(loans, links, materialize)
        .groupBy("borrower")
        .agg(
            F.min(
                F.struct("loan_funded_date", "application_number", "customer_type")
            ).alias("first"),
            F.count("*").alias("loans"),
            F.count("loan_charge_off_date").alias("charge_offs"),
            F.sum("loan_actual_amount").alias("amount_funded"),
            F.sum("loan_expected_roi_adjusted").alias("expected_value"),
        )
    )
    return (
        borrowers.groupBy(
            F.last_day("first.loan_funded_date").alias("acquisition_month"),
            "first.customer_type",
        )
        .agg(
            F.count("*").alias("borrowers"),
            F.count_if(F.col("loans") > 1).alias("repeat_borrowers"),
            F.count_if(F.col("charge_offs") > 0).alias("charged_off_borrowers"),
            F.sum("loans").alias("loans"),
            sum_money("amount_funded").alias("amount_funded"),
            sum_money("expected_value").alias("expected_value"),
        )
        .withColumn("value_per_borrower", safe_divide("expected_value", "borrowers"))
    )


def refinance_depth(
    applications: DataFrame, links: DataFrame, materialize: Materialize
) -> DataFrame:
    """Return each refinance with its nearest base loan and rollover count, or nulls if no base loan links to it."""
    is_refinance = F.bool_or(F.col("refinance_loan_flag").eqNullSafe(1)).alias(
        "is_refinance"
    )
    loans = _filter_funded_loans(applications).groupBy("loan").agg(is_refinance)
    refinances = (
        _filter_funded_loans(applications.filter(F.col("refinance_loan_flag") == 1))
        .select("loan")
        .distinct()
    )
    sources = loans.select(
        F.col("loan").alias("source"), (~F.col("is_refinance")).alias("from_root")
    )
    refinance_edges = salted_join(
        _links_to_edges(links), refinances.toDF("target"), ["target"], "inner"
    )
    flagged_edges = salted_join(refinance_edges, sources, ["source"], "inner")
    roots = find_nearest_roots(flagged_edges, materialize).withColumnRenamed(
        "node", "loan"
    )
    return refinances.join(roots, "loan", "left").select(
        "loan.lms",
        "loan.loan_num",
        F.col("steps").cast("int").alias("rollovers"),
        F.col("root.lms").alias("base_lms"),
        F.col("root.loan_num").alias("base_loan_num"),
    )
