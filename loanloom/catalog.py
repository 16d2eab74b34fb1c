"""Registry of jobs and the reference SQL that defines their expected results."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

import loanloom.models.jobs
import loanloom.plans.audits.jobs
import loanloom.plans.borrowers.jobs
import loanloom.plans.delinquency.jobs
import loanloom.plans.finance.jobs
import loanloom.plans.income.jobs
import loanloom.plans.loads.jobs
import loanloom.plans.main_book.jobs
import loanloom.plans.marketing.jobs
import loanloom.plans.reports.close
import loanloom.plans.reports.history
import loanloom.plans.reports.jobs
import loanloom.plans.second_book.jobs
import loanloom.plans.vintages.jobs
import loanloom.plans.vintages.planning
import loanloom.streaming.leads
import loanloom.streaming.loans

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    loanloom.plans.reports.jobs,
    loanloom.plans.reports.close,
    loanloom.plans.reports.history,
    loanloom.plans.main_book.jobs,
    loanloom.plans.second_book.jobs,
    loanloom.plans.marketing.jobs,
    loanloom.plans.borrowers.jobs,
    loanloom.plans.vintages.jobs,
    loanloom.plans.vintages.planning,
    loanloom.plans.income.jobs,
    loanloom.plans.finance.jobs,
    loanloom.plans.delinquency.jobs,
    loanloom.plans.audits.jobs,
    loanloom.plans.loads.jobs,
    loanloom.streaming.loans,
    loanloom.streaming.leads,
    loanloom.models.jobs,
)

# A job is any public function defined in these modules whose first two parameters are `(spark, source_dir)`.
JOBS: dict[str, Job] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source_dir"]
}

SQL_FILES: dict[str, Path] = {
    path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))
}

_USES_PREFIX = "-- uses:"


def build_reference_sql(name: str) -> str:
    """Build the DuckDB query that computes the named result from the warehouse tables at the default dates.

    Dependencies listed in a SQL file's `-- uses:` line are inlined recursively as CTEs.
    """
    lines = SQL_FILES[name].read_text(encoding="utf-8").splitlines()
    deps = [
        dep
        for line in lines
        if line.startswith(_USES_PREFIX)
        for dep in line.removeprefix(_USES_PREFIX).split()
    ]
    query = "\n".join(line for line in lines if not line.startswith("--"))
    if not deps:
        return query
    ctes = ",\n".join(f"{dep} AS (\n{build_reference_sql(dep)}\n)" for dep in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)"
