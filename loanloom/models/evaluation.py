"""Evaluate model scores against observed outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.numbers import safe_divide


def compute_calibration(scored: DataFrame, period_col: str, bands: int) -> DataFrame:
    """Compare predicted and observed rates per `period_col`, in equal-width bands of `score`.

    `declined_share` and `avoided_share` show the effect of a cutoff at the band's lower bound: the share of the
    period's cases that would be declined, and the share of its positives (label 1) that would be declined.
    """
    band = F.least(F.floor(F.col("score") * bands), F.lit(bands - 1))
    period_window = Window.partitionBy(period_col)
    cumulative_window = period_window.orderBy(F.desc("score_from"))
    shares = {"declined_share": "cases", "avoided_share": "positives"}
    return (
        scored.groupBy(period_col, (band / bands).alias("score_from"))
        .agg(
            F.count("*").alias("cases"),
            F.sum("label").alias("positives"),
            F.avg("score").alias("predicted_rate"),
            F.avg("label").alias("observed_rate"),
        )
        .withColumns(
            {
                name: safe_divide(
                    F.sum(n).over(cumulative_window), F.sum(n).over(period_window)
                )
                for name, n in shares.items()
            }
        )
    )
