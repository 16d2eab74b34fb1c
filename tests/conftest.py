"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from loanloom.session import build_session
from loanloom.storage.workspace import Workspace
from tests.support.messy import generate_messy_tables
from tests.support.tables import write_warehouse


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session in a time zone with historical midnight DST transitions, to expose UTC assumptions."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("loanloom tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample warehouses `sf0.001`, `sf0.01` and `sf0.1`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path of a small warehouse with nulls, duplicate rows, non-unique keys and boundary values."""
    return write_warehouse(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture
def warehouse(tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes the given rows to a warehouse and returns its path. Omitted tables are empty."""
    counter = count()
    return lambda **tables: write_warehouse(
        tmp_path / f"warehouse-{next(counter)}", **tables
    )


@pytest.fixture
def work_dir(tmp_path: Path) -> str:
    return str(tmp_path / "work")


@pytest.fixture
def workspace(spark: SparkSession, work_dir: str) -> Workspace:
    return Workspace(spark, work_dir)
