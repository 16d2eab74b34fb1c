"""Test that every job with a reference SQL query returns the same result as that query."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from loanloom.catalog import JOBS, SQL_FILES
from tests.support.results import assert_matches_sql
from tests.support.tables import write_warehouse

JOBS_WITH_SQL = [name for name in JOBS if name in SQL_FILES]


@pytest.fixture(scope="module")
def comparisons(
    request, spark, messy_dir, tmp_path_factory
) -> Iterator[dict[tuple, Future]]:
    """Run the selected comparisons concurrently, since query planning dominates the runtime on small tables."""
    source_dirs = {
        "messy": messy_dir,
        "empty": write_warehouse(
            tmp_path_factory.mktemp("empty"), business_calendar=[]
        ),
    }
    if "TEST_DATA_DIR" in os.environ:
        source_dirs["sample"] = str(request.getfixturevalue("data_dir") / "sf0.01")

    def compare(name: str, tables: str) -> int:
        return assert_matches_sql(
            JOBS[name](spark, source_dirs[tables]), name, source_dirs[tables]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected_cases = [case for case in selected_cases if case["tables"] in source_dirs]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "messy", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name, tables):
    if (name, tables) not in comparisons:
        pytest.skip("TEST_DATA_DIR is not set")
    row_count = comparisons[name, tables].result()
    assert row_count > 0 or tables == "empty"
