"""Grade text quality using ordinal regression with a cumulative logit link (McCullagh, 1980).

All grades share one weight per hashed text feature. The weighted sum gives a latent score, which ordered thresholds
divide into grades: P(grade >= k) = sigmoid(score - threshold k).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import annotate, private_name
from loanloom.llm.fitting import (
    SampleSize,
    SparseMatrix,
    collect_features,
    minimize,
    sigmoid,
    sample_training_data,
)
from loanloom.llm.shingles import mix_hashes, split_on_whitespace, word_hashes

FEATURE_BITS = 18

# L2 regularization strength, relative to the summed log loss.
L2_PENALTY = 0.05
TRAINING_STEPS = 60

# Map letters and digits to their character class, and leave punctuation unchanged.
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (ascii_lowercase + ascii_uppercase + digits).encode() + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)


def _shape_trigrams(text: bytes) -> np.ndarray:
    shapes = np.frombuffer(text.translate(_CHAR_SHAPE_TABLE), np.uint8).astype(
        np.uint32
    )
    return shapes[:-2] << 16 | shapes[1:-1] << 8 | shapes[2:]


def _repeat_distances(hashes: np.ndarray) -> np.ndarray:
    """Return the bit length of each word's distance to its previous occurrence, or 0 for a first occurrence."""
    order = np.argsort(hashes, kind="stable")
    is_repeat = np.diff(hashes[order], prepend=~hashes[order[:1]]) == 0
    return np.frexp(np.diff(order, prepend=0) * is_repeat)[1]


def text_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed feature indices and values for a text's words, character shape trigrams and word repeat distances.

    Values are square roots of relative frequencies, so each feature group has unit L2 norm regardless of text length.
    """
    hashes = word_hashes(split_on_whitespace(text))
    feature_ids, frequencies = [], []
    for group_index, tokens in enumerate(
        (hashes, _shape_trigrams(text), _repeat_distances(hashes))
    ):
        unique_tokens, counts = np.unique(tokens, return_counts=True)
        feature_ids.append(
            unique_tokens.astype(np.uint64) + np.uint64(group_index << 28)
        )
        frequencies.append(counts / max(len(tokens), 1))
    return (mix_hashes(np.concatenate(feature_ids)) >> (64 - FEATURE_BITS)).astype(
        np.int64
    ), np.sqrt(np.concatenate(frequencies))


@dataclass(frozen=True)
class QualityModel:
    """An ordinal regression model with shared feature `weights` and ascending `thresholds` for grades 1 and up."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: bytes) -> np.ndarray:
        """Return P(grade >= k) for each k >= 1. Blank text always gets the lowest grade."""
        if not text.strip():
            return np.zeros(len(self.thresholds))
        indices, values = text_features(text)
        return sigmoid(np.sum(self.weights[indices] * values) - self.thresholds)

    def describe(self, texts: list[bytes]) -> Iterator[tuple]:
        """Yield each text's tail probabilities as a single-column row."""
        return ((self.tails(text),) for text in texts)


def _to_ordered_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Convert unconstrained parameters (the first threshold, then the log of each gap) to ordered thresholds."""
    return np.cumsum(
        np.concatenate([threshold_params[:1], np.exp(threshold_params[1:])])
    )


def fit_cumulative_link(
    features: SparseMatrix, labels: np.ndarray, grades: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximize the L2-penalized likelihood."""
    # Add one featureless pseudo-example per grade to keep thresholds finite and distinct, even for unobserved grades.
    labels = np.concatenate([labels, np.arange(grades)]).astype(np.intp)
    features = replace(features, shape=(len(labels), features.shape[1]))

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        threshold_params, weights = np.split(parameters, [grades - 1])
        scores = features @ weights
        cutpoints = np.concatenate(
            [[-np.inf], _to_ordered_thresholds(threshold_params), [np.inf]]
        )
        p_at_least = sigmoid(scores - cutpoints[labels])
        p_above = sigmoid(scores - cutpoints[labels + 1])
        likelihood = np.maximum(p_at_least - p_above, 1e-12)
        lower_term = p_at_least * (1 - p_at_least) / likelihood
        upper_term = p_above * (1 - p_above) / likelihood
        cutpoint_grad = (
            np.bincount(labels, lower_term, grades + 1)
            - np.bincount(labels + 1, upper_term, grades + 1)
        )[1:-1]
        threshold_param_grad = np.cumsum(cutpoint_grad[::-1])[::-1] * np.concatenate(
            [[1], np.exp(threshold_params[1:])]
        )
        weight_grad = (
            features.transposed @ (upper_term - lower_term) + L2_PENALTY * weights
        )
        loss = L2_PENALTY / 2 * np.sum(weights**2) - np.log(likelihood).sum()
        return loss / len(labels), np.concatenate(
            [threshold_param_grad, weight_grad]
        ) / len(labels)

    threshold_params, weights = np.split(
        minimize(objective, np.zeros(grades - 1 + features.shape[1]), TRAINING_STEPS),
        [grades - 1],
    )
    return weights, _to_ordered_thresholds(threshold_params)


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    grades: int,
    sample_size: SampleSize = SampleSize(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Train a quality model on a bounded sample of the rated documents.

    `ratings` holds the id column and a `grade` from 0 to `grades` - 1. Null and out-of-range grades are ignored. If
    there are no ratings, the model predicts a uniform distribution over the grades.
    """
    if grades < 2:
        raise ValueError("there must be at least two grades")
    labels_df = ratings.filter(F.col("grade").between(0, grades - 1)).select(
        id_column, F.col("grade").alias("label")
    )
    sample = sample_training_data(documents, labels_df, sample_size, id_column, text)
    features, sampled_labels = collect_features(
        sample, lambda: lambda texts: map(text_features, texts), 2**FEATURE_BITS
    )
    return QualityModel(*fit_cumulative_link(features, sampled_labels, grades))


def grade_quality(
    documents: DataFrame, model: QualityModel, *, text: str = "text"
) -> DataFrame:
    """Add the columns `tail_probabilities` (P(grade >= k) for each k >= 1) and `expected_grade` (their sum).

    All values are 0 for null or blank text.
    """
    graded_df = annotate(
        documents, text, "tail_probabilities array<double>", lambda: model.describe
    )
    expected_grade = F.aggregate(
        "tail_probabilities", F.lit(0.0), lambda acc, x: acc + x
    )
    return graded_df.withColumn("expected_grade", expected_grade)


def select_by_quality(
    documents: DataFrame,
    model: QualityModel,
    lowest_grade: int,
    *,
    probability: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Filter to the rows where P(grade >= `lowest_grade`) is at least `probability`, leaving the schema unchanged."""
    if not 1 <= lowest_grade <= len(model.thresholds):
        raise ValueError(f"lowest_grade must be between 1 and {len(model.thresholds)}")
    tails_column = private_name("tails")
    graded_df = annotate(
        documents, text, f"{tails_column} array<double>", lambda: model.describe
    )
    return graded_df.filter(F.col(tails_column)[lowest_grade - 1] >= probability).drop(
        tails_column
    )
