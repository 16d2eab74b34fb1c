"""Shared model training utilities: sparse matrices, optimizers, and size-limited sampling of training data."""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import RowAnnotator, annotate, text_or_empty

# Maps a parameter array to its loss and gradient.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of_ones(
        cls, columns: Sequence[Sequence[int]], num_columns: int
    ) -> "SparseMatrix":
        """Build a matrix with ones at the given column indices of each row."""
        row_indices = np.repeat(np.arange(len(columns)), [len(row) for row in columns])
        column_indices = np.fromiter(
            chain.from_iterable(columns), np.intp, len(row_indices)
        )
        return cls(
            row_indices,
            column_indices,
            np.ones(len(row_indices)),
            (len(columns), num_columns),
        )

    @property
    def transposed(self) -> "SparseMatrix":
        """The transpose of this matrix."""
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        if dense.ndim == 2:
            return np.stack([self @ column for column in dense.T], axis=1)
        return np.bincount(
            self.rows, self.values * dense[self.columns], self.shape[0]
        ).astype(float, copy=False)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    """Compute a numerically stable softmax along an axis."""
    weights = np.exp(logits - logits.max(axis, keepdims=True))
    return weights / weights.sum(axis, keepdims=True)


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(np.sum(step * direction) / np.sum(step * grad_diff))
        direction = direction - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction = direction * (
            np.sum(step * grad_diff) / np.sum(grad_diff * grad_diff)
        )
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction
            + (alpha - np.sum(grad_diff * direction) / np.sum(step * grad_diff)) * step
        )
    return direction


def minimize(
    objective: Objective, initial_params: np.ndarray, steps: int
) -> np.ndarray:
    """Minimize the objective using L-BFGS with a backtracking line search."""
    params, history = initial_params, deque(maxlen=8)
    loss, gradient = objective(params)
    for _ in range(steps):
        step = _lbfgs_direction(gradient, history)
        while (expected_decrease := -np.sum(step * gradient)) > 1e-9:
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss - 1e-4 * expected_decrease:
                break
            step = step / 2
        else:
            break
        if np.sum(step * (new_gradient - gradient)) > 1e-12:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def minimize_adam(
    gradient_fn: Callable[..., Sequence[np.ndarray]],
    initial_params: Sequence[np.ndarray],
    steps: int,
    rate: float,
) -> list[np.ndarray]:
    """Run Adam with low betas and learning rate decay. Suited to non-convex losses and inexact gradients."""
    params = [param.copy() for param in initial_params]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in initial_params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = rate * (1 - (step - 1) / steps) / (1 - 0.8**step) ** 0.5
        for param, m, v, gradient in zip(
            params, first_moments, second_moments, gradient_fn(*params)
        ):
            m += 0.2 * (gradient - m)
            v += 0.2 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return params


@dataclass(frozen=True)
class SampleSize:
    """Upper limits on the number of labelled documents and the total text bytes in a training sample."""

    rows: int = 8_000
    text_bytes: int = 32 * 2**20


def sample_training_data(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleSize,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return `id`, `text` and `label` for a deterministic sample of the documents in `labels` (id column, `label`).

    Null ids and labels are ignored. Duplicate ids resolve to the highest label and the longest text. Any text larger
    than one eighth of the byte limit is excluded.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    texts = texts.withColumn("bytes", F.octet_length("text"))
    valid_labels = labels.select(
        F.col(id_column).alias("id"), F.col("label").cast("int")
    ).dropna()
    eligible = (
        texts.drop("text")
        .filter(F.col("bytes") <= limits.text_bytes // 8)
        .join(valid_labels, "id")
    )
    eligible = eligible.groupBy("id").agg(
        F.max("bytes").alias("bytes"), F.max("label").alias("label")
    )
    candidates = eligible.orderBy(F.xxhash64("id"), "id").limit(limits.rows).toArrow()
    num_within_limit = sum(
        total <= limits.text_bytes
        for total in accumulate(candidates["bytes"].to_pylist())
    )
    selected = documents.sparkSession.createDataFrame(candidates[:num_within_limit])
    sample = texts.join(F.broadcast(selected), ["id", "bytes"])
    return sample.groupBy("id", "label").agg(F.max("text").alias("text"))


def collect_features(
    sample: DataFrame, make_featurizer: Callable[[], RowAnnotator], num_features: int
) -> tuple[SparseMatrix, np.ndarray]:
    """Featurize a training sample on the executors and collect its sparse feature matrix and labels, sorted by id."""
    features = annotate(
        sample, "text", "columns array<long>, values array<double>", make_featurizer
    )
    downcast_columns = F.col("columns").cast("array<int>"), F.col("values").cast(
        "array<float>"
    )
    table = features.select("id", "label", *downcast_columns).toArrow().sort_by("id")
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    coo_arrays = (
        columns.value_parent_indices(),
        columns.flatten().cast("int64"),
        values.flatten(),
    )
    return (
        SparseMatrix(
            *(array.to_numpy() for array in coo_arrays), (len(table), num_features)
        ),
        table["label"].to_numpy(),
    )
