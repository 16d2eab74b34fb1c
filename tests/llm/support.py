"""Helpers for building small synthetic test corpora."""

from collections.abc import Callable, Iterable
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "th er on an re he in ed nd ha at en es or nt ea ti st ou ly".split()

# Null, empty, whitespace-only, single-character, duplicate, non-ASCII and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "x",
    "Ünï 📱 東京\x00 a\xa0b",
    "long text. " * 30_000,
    "y" * 100_000,
]


def generate_words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(rng: Random, num_sentences: int) -> str:
    return " ".join(
        " ".join(generate_words(rng, rng.randint(4, 14))).capitalize() + "."
        for _ in range(num_sentences)
    )


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table).coalesce(2)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential `doc_id` values starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def make_edge_case_documents(spark: SparkSession, *extra_columns: str) -> DataFrame:
    """Create edge-case documents, including a duplicate row, a null ID and extra columns to test name collisions."""
    df = table(
        spark,
        "doc_id long, text string",
        [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "no id")],
    )
    return df.withColumns(
        {name: F.lit("extra") for name in ("dotted.name", *extra_columns)}
    )


def records(df: DataFrame, sort_by: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(sort_by).to_pylist()


def compute_numeric_gradient(
    loss_fn: Callable[[], float], array: np.ndarray, step: float = 1e-6
) -> np.ndarray:
    """Estimate the gradient by central differences. Temporarily perturbs `array`, which `loss_fn` reads, in place."""
    gradient = np.zeros_like(array)
    for index, value in list(np.ndenumerate(array)):
        for sign in (1, -1):
            array[index] = value + sign * step
            gradient[index] += sign * loss_fn() / (2 * step)
        array[index] = value
    return gradient
