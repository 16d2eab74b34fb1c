"""Apply a Python function to a text column in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Intermediate arrays are many times larger than the input text; at this size they still fit in the CPU cache.
SLICE_BYTES = 256 * 1024

# Takes a list of UTF-8 texts plus one list per additional input column, and returns one tuple of values per text.
RowAnnotator = Callable[..., Iterable[tuple]]

# Takes one Arrow array per input column, and yields the output columns for consecutive slices of those rows.
BatchAnnotator = Callable[..., Iterable[Iterable]]


class WordCache(dict):
    """Bounded cache that memoizes a function for short words. Values are computed on a cache miss."""

    CAPACITY = 600_000
    LONGEST_KEPT = 48

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute = compute

    def __missing__(self, word):
        result = self.compute(word)
        if len(self) >= self.CAPACITY:
            self.clear()
        if len(word) <= self.LONGEST_KEPT:
            self[word] = result
        return result


def text_or_empty(column: str | Column) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def utf8_bytes(column: str | Column) -> Column:
    """Return the UTF-8 bytes of a text column, treating null as an empty string."""
    return text_or_empty(column).cast("binary")


def text_digest(column: str | Column) -> Column:
    """Return the 16-byte MD5 digest of a text column for use as a join key, treating null as an empty string."""
    return F.unhex(F.md5(utf8_bytes(column)))


def decode(text: bytes) -> str:
    """Decode UTF-8 bytes, substituting replacement characters for malformed sequences."""
    return text.decode(errors="replace")


def private_name(purpose: str) -> str:
    """Generate a unique temporary column name to avoid collisions with input columns."""
    return f"{purpose}_{uuid4().hex[:12]}"


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over slices of consecutive rows of about `slice_bytes` each. A text is never split across slices."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def annotate_batches(
    df: DataFrame,
    schema: str,
    annotator_factory: Callable[[], BatchAnnotator],
    *input_cols: Column,
) -> DataFrame:
    """Add the columns in `schema` to every row using an Arrow UDF, without a shuffle.

    `annotator_factory` runs once per task, so it can load a model. It returns the function applied to `input_cols`.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        annotator = annotator_factory()
        for batch in batches:
            for output_columns in annotator(*batch.flatten()):
                arrays = (
                    pa.array(values, field.type)
                    for values, field in zip(output_columns, arrow_type)
                )
                yield pa.StructArray.from_arrays(list(arrays), type=arrow_type)

    # Mark the UDF as nondeterministic; otherwise a filter on an output column makes Spark evaluate it twice.
    annotate_udf = F.arrow_udf(process_batches, output_schema).asNondeterministic()
    result_col = private_name("result")
    annotated_df = df.withColumn(result_col, annotate_udf(F.struct(*input_cols)))
    return annotated_df.withColumns(
        {name: F.col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)


def annotate(
    df: DataFrame,
    text: str,
    schema: str,
    annotator_factory: Callable[[], RowAnnotator],
    *input_cols: Column,
) -> DataFrame:
    """Like `annotate_batches`, but for an annotator that takes a list of texts and returns one row per text."""

    def create_batch_annotator() -> BatchAnnotator:
        annotator = annotator_factory()

        def process_batch(*columns: pa.Array) -> Iterator[Iterable]:
            for row_slice in iter_slices(columns[0]):
                yield zip(
                    *annotator(*(column[row_slice].to_pylist() for column in columns))
                )

        return process_batch

    return annotate_batches(
        df, schema, create_batch_annotator, utf8_bytes(text), *input_cols
    )
