"""PCA whitening: project embeddings onto their top principal components and scale each to unit variance.

The first pass over the vectors computes the mean. The second computes the covariance, centering before multiplying.
Tasks emit only partial sums, so the data collected on the driver grows with the square of the dimension, not with the
row count. The components are then computed by spectrum slicing; see `spectrum`.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from loanloom.llm.batches import annotate_batches
from loanloom.llm.spectrum import leading_eigenpairs


@dataclass(frozen=True)
class WhiteningModel:
    """Fitted whitening parameters, including the `count` and element-wise `sums` of the training vectors.

    `components` has one principal component per row, in descending order of `variances`. Integer sums are exact.
    """

    count: int
    sums: Sequence[int | float]
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        """The mean of the training vectors."""
        return _mean(self.count, self.sums)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def _mean(count: int, sums: Sequence[int | float]) -> np.ndarray:
    return np.array([total / count for total in sums])


def _valid_vector_lengths(vectors: pa.ListArray) -> np.ndarray:
    """Return each vector's length, or -1 if it is null, is empty, or contains a null or non-finite element."""
    lengths = np.array(vectors.value_lengths().fill_null(0))
    invalid_indices = np.flatnonzero(
        ~np.asarray(pc.is_finite(vectors.flatten()).fill_null(False))
    )
    lengths[np.cumsum(lengths).searchsorted(invalid_indices, side="right")] = 0
    return np.where(lengths > 0, lengths, -1)


def _to_matrix(vectors: pa.ListArray, length: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), length)


def _center_vectors(
    vectors: pa.ListArray, center: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the valid vectors with the same length as `center`, and those vectors as a centered matrix."""
    is_valid = _valid_vector_lengths(vectors) == len(center)
    return is_valid, _to_matrix(vectors.filter(is_valid), len(center)) - center


def _to_double_array(vector: str) -> Column:
    return F.col(vector).cast("array<double>")


def _exact_sums(matrix: np.ndarray) -> pa.Array:
    """Sum each column of longs exactly, adding the high and low 32 bits separately to avoid overflow."""
    high_sums, low_sums = (
        half.sum(0).tolist() for half in (matrix >> 32, matrix & 2**32 - 1)
    )
    return pa.array(
        [(high << 32) + low for high, low in zip(high_sums, low_sums)],
        pa.decimal128(38, 0),
    )


def _count_and_sums(df: DataFrame, vector: str) -> tuple[int, list[int | float]]:
    """Return the count and element-wise sums of valid vectors of the most common length (the shortest on ties)."""
    is_integral = isinstance(
        df.select(vector).schema[0].dataType.elementType, IntegralType
    )
    element_type, sum_type = (
        ("long", "decimal(38,0)") if is_integral else ("double", "double")
    )

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = _valid_vector_lengths(batch[0])
            for length in np.unique(lengths[lengths > 0]).tolist():
                matrix = _to_matrix(batch[0].filter(lengths == length), length)
                sums = pa.ListArray.from_arrays(
                    [0, length], _exact_sums(matrix) if is_integral else matrix.sum(0)
                )
                yield pa.record_batch(
                    {"length": [length], "count": [len(matrix)], "sums": sums}
                )

    top_row = (
        df.select(F.col(vector).cast(f"array<{element_type}>"))
        .mapInArrow(sum_batches, f"length long, count long, sums array<{sum_type}>")
        .select("length", "count", F.posexplode("sums").alias("axis", "sum"))
        .groupBy("length", "axis")
        .agg(F.sum("count").alias("count"), F.sum("sum").alias("sum"))
        .groupBy("length", "count")
        .agg(F.sort_array(F.collect_list(F.struct("axis", "sum")))["sum"].alias("sums"))
        .orderBy(F.desc("count"), "length")
        .first()
    )
    return (
        (top_row["count"], list(map(int if is_integral else float, top_row.sums)))
        if top_row
        else (0, [])
    )


def _compute_covariance(df: DataFrame, vector: str, center: np.ndarray) -> np.ndarray:
    """Compute the population covariance (divisor n) of vectors whose mean is approximately `center`.

    Each vector is augmented with a constant 1, whose products give the count and the residual mean to correct for.
    """
    size = len(center) + 1

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            augmented = np.pad(
                _center_vectors(batch[0], center)[1],
                ((0, 0), (0, 1)),
                constant_values=1,
            )
            products += augmented.T @ augmented
        flat_indices = np.flatnonzero(np.triu(products))
        yield pa.record_batch(
            [flat_indices, products.ravel()[flat_indices]], ["cell", "product"]
        )

    partial_sums = df.select(_to_double_array(vector)).mapInArrow(
        sum_products, "cell long, product double"
    )
    flat_indices, sums = partial_sums.groupBy("cell").sum("product").toArrow().columns
    upper_triangle = np.zeros((size, size))
    upper_triangle.flat[flat_indices.to_numpy()] = sums.to_numpy()
    moments = (upper_triangle + np.triu(upper_triangle, 1).T) / max(
        upper_triangle[-1, -1], 1
    )
    return moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])


def fit_whitening(
    embeddings: DataFrame, max_components: int, *, vector: str = "embedding"
) -> WhiteningModel:
    """Fit up to `max_components` principal components on all valid vectors, without deduplicating them.

    Vectors are ignored if they are null or empty, contain a null or non-finite element, or do not have the most common
    length. Zero-variance directions are dropped, so a table with fewer than two distinct vectors yields no components.
    Components with equal variance form an arbitrary orthogonal basis of their eigenspace.
    """
    count, sums = _count_and_sums(embeddings, vector)
    covariance = _compute_covariance(embeddings, vector, _mean(count, sums))
    if not np.isfinite(np.linalg.norm(covariance)):
        raise OverflowError(
            "the vectors are too large for their covariance to be held in doubles"
        )
    return WhiteningModel(
        count,
        sums,
        *leading_eigenpairs(covariance, max_components),
        float(np.trace(covariance)),
    )


def whiten(
    embeddings: DataFrame, model: WhiteningModel, *, vector: str = "embedding"
) -> DataFrame:
    """Add a `whitened` array column with one element per component, or null for vectors that fitting would ignore."""
    mean = model.mean
    projection = model.components.T / np.sqrt(model.variances)

    def project(vectors: pa.ListArray) -> Iterator[list[pa.Array]]:
        is_valid, centered = _center_vectors(vectors, mean)
        offsets = np.append(0, np.cumsum(is_valid)) * projection.shape[1]
        yield [
            pa.ListArray.from_arrays(
                offsets, (centered @ projection).ravel(), mask=pa.array(~is_valid)
            )
        ]

    return annotate_batches(
        embeddings, "whitened array<double>", lambda: project, _to_double_array(vector)
    )


def identity_error(
    embeddings: DataFrame, model: WhiteningModel, *, vector: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix.

    This measures rounding error on the training data and embedding drift on later data. It is 0 without components.
    """
    num_components = len(model.variances)
    covariance = _compute_covariance(
        whiten(embeddings, model, vector=vector), "whitened", np.zeros(num_components)
    )
    return float(np.abs(covariance - np.eye(num_components)).max(initial=0))


def exact_scaled_squared_distance(
    model: WhiteningModel, vector: str = "embedding"
) -> Column:
    """Return an integer vector's squared distance from the mean times the squared count, or null on long overflow."""
    sums = F.from_json(F.lit(str(list(model.sums))), "array<long>")
    diffs = F.zip_with(
        vector,
        sums,
        lambda x, total: F.try_subtract(_try_multiply_long(x, model.count), total),
    )
    return F.aggregate(
        diffs,
        F.lit(0).cast("long"),
        lambda acc, diff: F.try_add(acc, _try_multiply_long(diff, diff)),
    )


def _try_multiply_long(left: Column, right: Column | int) -> Column:
    return F.try_multiply(left.cast("long"), F.lit(right))
