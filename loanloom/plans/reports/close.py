"""Month-end close: a single resumable job that publishes all five reports."""

from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom import policy
from loanloom.concurrency import run_concurrently
from loanloom.functions.numbers import total
from loanloom.plans.main_book.book import MainBook
from loanloom.plans.reports import jobs, layouts
from loanloom.sources.schemas import SCHEMAS
from loanloom.sources.warehouse import Warehouse
from loanloom.storage.publishing import Publication
from loanloom.storage.workspace import Workspace

CONTROL_MEASURES = (
    "total_letters",
    "total_apps",
    "total_loans",
    "total_paid_off",
    "total_charge_off",
)
MAIN_BOOK_LAYOUTS = {
    "core_cohort_report": layouts.CORE,
    "loc_cohort_report": layouts.LOC,
    "plus_cohort_report": layouts.PLUS,
}


def _compute_control_totals(publication: Publication) -> DataFrame:
    report = publication.read()
    sum_exprs = [
        total(name) if name in report.columns else F.lit(None)
        for name in CONTROL_MEASURES
    ]
    return report.select(
        F.lit(publication.name).alias("report_name"),
        F.lit(publication.report_date).alias("report_date"),
        F.count("*").alias("row_count"),
        *(
            expr.cast("long").alias(name)
            for name, expr in zip(CONTROL_MEASURES, sum_exprs, strict=True)
        ),
    )


def month_end_close(
    spark: SparkSession,
    source_dir: str,
    *,
    report_date: date = policy.REPORT_DATE,
    second_book_report_date: date = policy.SECOND_BOOK_REPORT_DATE,
    window_end: date = policy.PAYOFF_WINDOW_END,
    clock: datetime = policy.AS_OF_TIMESTAMP,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish all five reports and return control totals computed from the published files.

    Nothing is written unless every source passes schema validation. Rerun with the same
    `output_dir` to resume; reports that are already published are skipped.
    """
    warehouse = Warehouse(spark, source_dir)
    output_folder = Workspace(spark, output_dir).folder
    staging_dir = output_folder.path("_staging")
    warehouse.check(*SCHEMAS, remember_in=Workspace(spark, staging_dir))

    main_book_publications = [
        Publication(output_folder, name, report_date, clock=clock)
        for name in MAIN_BOOK_LAYOUTS
    ]
    second_book_publication = Publication(
        output_folder, "second_book_cohort_report", second_book_report_date, clock=clock
    )
    retention_publication = Publication(
        output_folder, "retention_report", report_date, window_end=window_end
    )
    publications = [
        *main_book_publications,
        second_book_publication,
        retention_publication,
    ]
    pending = [
        publication for publication in publications if not publication.is_published()
    ]

    def publish_main_book() -> None:
        if to_publish := [
            publication
            for publication in main_book_publications
            if publication in pending
        ]:
            book = MainBook(warehouse, report_date, clock)
            workspace = Workspace(spark, staging_dir)
            reports = jobs.build_main_book_reports(
                book, workspace, [MAIN_BOOK_LAYOUTS[p.name] for p in to_publish]
            )
            run_concurrently(
                spark,
                *(
                    partial(p.publish, df)
                    for p, df in zip(to_publish, reports, strict=True)
                ),
            )

    def publish_second_book() -> None:
        if second_book_publication in pending:
            date_kwargs = {"report_date": second_book_report_date, "clock": clock}
            second_book_publication.publish(
                jobs.second_book_cohort_report(
                    spark, source_dir, **date_kwargs, work_dir=staging_dir
                )
            )

    def publish_retention() -> None:
        if retention_publication in pending:
            date_kwargs = {"report_date": report_date, "window_end": window_end}
            retention_publication.publish(
                jobs.retention_report(spark, source_dir, **date_kwargs)
            )

    run_concurrently(spark, publish_main_book, publish_second_book, publish_retention)
    return reduce(DataFrame.unionByName, map(_compute_control_totals, publications))
