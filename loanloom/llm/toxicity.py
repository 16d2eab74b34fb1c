"""A fastText-style bag-of-subwords toxicity classifier (Joulin, Grave, Bojanowski and Mikolov, 2017).

Each text is represented as a bag of its words' character n-grams. Their embeddings are averaged and fed to a linear
softmax layer that classifies the text as toxic or clean; the embeddings and softmax are trained jointly. An unseen
misspelling still shares most of its n-grams, and therefore most of its vector, with the word it obfuscates.

Every n-gram in the training sample gets an embedding. A few abusive words can determine the label of a long text. To
learn this from few labels, each embedding's updates are scaled by how strongly its n-gram correlates with either label.

Training uses sparse updates: texts are featurized one mini-batch at a time, and only the embeddings they use are
updated. The optimizer keeps no per-embedding state, so only the embedding table (at most 128 MB) is held in memory.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from math import fsum, log

import numpy as np
import pyarrow as pa
from numpy.linalg import norm
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import annotate, decode, utf8_bytes
from loanloom.llm.fitting import SampleSize, SparseMatrix, sigmoid, sample_training_data
from loanloom.llm.shingles import (
    ODD_MULTIPLIER,
    shingle_set,
    split_on_whitespace,
    is_run_start,
)
from loanloom.storage.workspace import Workspace

MAX_NGRAM_LENGTH = 7
BUCKET_BITS = 22
EMBEDDING_DIM = 8
TRAINING_STEPS = 800
BATCH_SIZE = 16

# Initial step sizes for the embeddings, the softmax weights and the softmax bias.
LEARNING_RATES = (3.0, 0.5, 0.5)

# Number of zero vectors added to every bag, so that one spurious n-gram cannot dominate a short text.
PADDING_NGRAMS = 500

# Training features are counts per thousand n-grams, which keeps the parameters at roughly unit scale.
_TRAINING_SCALE = 1000

# Sample weights are summed as fixed-point integers, so that the vocabulary does not depend on row order.
_VOTE_RESOLUTION = 4096

# A two-class softmax depends only on the difference between the logits.
_CLASS_SIGNS = np.array([-1.0, 1.0])

# Views an embedding row as a single item, which is much faster to write back than individual elements.
_EMBEDDING_ROW_DTYPE = np.dtype((np.void, 4 * EMBEDDING_DIM))


def _split_words(text: bytes) -> list[str]:
    return decode(text).casefold().split()


def _hash_ngrams_by_length(words: Sequence[str]) -> list[np.ndarray]:
    padded = f" {' '.join(words)} "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    is_word_char = code_points != ord(" ")
    hashes = (code_points[:-1] * ODD_MULTIPLIER + code_points[1:]) * ODD_MULTIPLIER
    is_within_word = np.ones(len(hashes), bool)
    buckets_by_length = []
    for length in range(3, MAX_NGRAM_LENGTH + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * ODD_MULTIPLIER
        is_within_word = is_within_word[:-1] & is_word_char[length - 2 : -1]
        buckets_by_length.append(
            (hashes >> (64 - BUCKET_BITS)).astype(np.int32)[is_within_word]
        )
    return buckets_by_length


def subwords(text: bytes) -> np.ndarray:
    """Return the hash bucket of each n-gram (3 to `MAX_NGRAM_LENGTH` characters) of the case-folded, padded words."""
    return np.concatenate(_hash_ngrams_by_length(_split_words(text)))


@dataclass(frozen=True)
class ToxicityModel:
    """The vocabulary's `buckets` and their `embeddings`, and the softmax `weights` and `bias`, ordered clean, toxic."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def folded(self) -> np.ndarray:
        """Return each bucket's log-odds contribution. The output layer is linear, so it can precede the averaging."""
        bucket_logits = np.zeros(2**BUCKET_BITS, np.float32)
        bucket_logits[self.buckets] = self.embeddings @ (
            self.weights @ _CLASS_SIGNS
        ).astype(np.float32)
        return bucket_logits


def _score_texts(
    toward_toxic: np.ndarray, bias: float, texts: list[bytes]
) -> Iterator[tuple[float]]:
    for bag in map(subwords, texts):
        yield (
            float(
                sigmoid(
                    toward_toxic.take(bag).sum(dtype=float)
                    / (len(bag) + PADDING_NGRAMS)
                    + bias
                )
            ),
        )


def _min_max_shingle_hashes(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    for text in texts:
        shingles = shingle_set(split_on_whitespace(text) or [b""], 3).view(np.int64)
        yield shingles[0], shingles[-1]


def _compute_sample_weights(sample_df: DataFrame) -> tuple[dict, np.ndarray]:
    """Return the sample weight of each document id, and the total weight per label.

    Near-duplicates, detected by a shared minimum or maximum shingle hash, split one unit of weight. Otherwise every
    n-gram of a toxic text posted a thousand times would look toxic and outweigh the n-grams that really are.
    """
    rows = (
        annotate(
            sample_df,
            "text",
            "least long, greatest long",
            lambda: _min_max_shingle_hashes,
        )
        .drop("text")
        .collect()
    )
    hash_counts = Counter(
        (row.label, shingle) for row in rows for shingle in {row.least, row.greatest}
    )
    weight_by_id = {
        row.id: 1
        / max(hash_counts[row.label, row.least], hash_counts[row.label, row.greatest])
        for row in rows
    }
    return weight_by_id, np.array(
        [
            fsum(weight_by_id[row.id] for row in rows if row.label == label)
            for label in (0, 1)
        ]
    )


def _build_vocabulary(
    sample_df: DataFrame, weight_by_id: dict, class_totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample's buckets and their update scales, based on a G-test of weighted document frequencies."""
    # Add-one smoothing per class keeps all proportions positive.
    total_clean, total_toxic = (class_totals + 1).tolist()

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2**BUCKET_BITS), np.int32)
        for row in (row for batch in batches for row in batch.to_pylist()):
            # With fancy indexing, += increments a repeated bucket only once.
            counts[row["label"]][subwords(row["text"])] += max(
                1, int(weight_by_id[row["id"]] * _VOTE_RESOLUTION)
            )
        seen = np.flatnonzero(counts[0] | counts[1])
        yield pa.record_batch(
            [seen, counts[0][seen], counts[1][seen]], ["bucket", "clean", "toxic"]
        )

    def entropy(clean: Column, toxic: Column) -> Column:
        total_term, *class_terms = (
            count * F.log(F.greatest(count, F.lit(1e-9)))
            for count in (clean + toxic, clean, toxic)
        )
        return total_term - class_terms[0] - class_terms[1]

    clean = F.col("clean")
    toxic = F.col("toxic")
    toxic_prior = total_toxic / (total_clean + total_toxic)
    total_entropy = entropy(F.lit(total_clean), F.lit(total_toxic))
    g_statistic = 2 * (
        total_entropy
        - entropy(clean, toxic)
        - entropy(total_clean - clean, total_toxic - toxic)
    )
    log_ratio = F.log((toxic + toxic_prior) / total_toxic) - F.log(
        (clean + 1 - toxic_prior) / total_clean
    )
    # Cap the G statistic at roughly the maximum expected by chance across all buckets.
    association = F.abs(
        F.least(g_statistic, F.lit(2 * log(2**BUCKET_BITS))) * log_ratio
    )
    vocabulary = (
        sample_df.select("id", "label", utf8_bytes("text").alias("text"))
        .mapInArrow(count_document_frequencies, "bucket long, clean int, toxic int")
        .groupBy("bucket")
        .agg(
            *(
                (F.sum(label) / _VOTE_RESOLUTION).alias(label)
                for label in ("clean", "toxic")
            )
        )
        .select(F.col("bucket").cast("int"), association.cast("float"))
        .toArrow()
        .sort_by("bucket")
    )
    buckets, update_scales = (column.to_numpy() for column in vocabulary.columns)
    return buckets, update_scales / update_scales.max(initial=1e-9)


class TrainingBatch:
    """A mini-batch of texts with `labels` and loss weights (`shares`). Each bag holds distinct rows and their counts.

    Only the embedding `rows` that these texts use are involved in a training step.
    """

    def __init__(
        self,
        bags: Sequence[tuple[np.ndarray, np.ndarray]],
        labels: np.ndarray,
        loss_weights: np.ndarray,
    ):
        embedding_rows = np.concatenate([rows for rows, _ in bags])
        values = np.concatenate(
            [
                _TRAINING_SCALE * counts / (counts.sum() + PADDING_NGRAMS)
                for _, counts in bags
            ]
        )
        text_indices = np.repeat(np.arange(len(bags)), [len(rows) for rows, _ in bags])
        # Sorting packed (row, position) keys is several times faster than an argsort.
        packed_keys = np.sort(
            embedding_rows.astype(np.int64) << 32 | np.arange(len(embedding_rows))
        )
        order = packed_keys & 0xFFFFFFFF
        is_new_row = is_run_start(packed_keys >> 32)
        self.rows = packed_keys[is_new_row] >> 32
        self.labels = labels
        self.shares = loss_weights
        self.bags = SparseMatrix(
            text_indices[order],
            np.cumsum(is_new_row) - 1,
            values[order],
            (len(bags), len(self.rows)),
        )

    def gradients(
        self, embeddings: np.ndarray, weights: np.ndarray, bias: np.ndarray
    ) -> list[np.ndarray]:
        """Return log-loss gradients for the embedding `rows` (as two outer-product factors), weights and bias."""
        logit_weights = (weights @ _CLASS_SIGNS).astype(embeddings.dtype)
        errors = (
            sigmoid(self.bags @ (embeddings @ logit_weights) + bias @ _CLASS_SIGNS)
            - self.labels
        ) * self.shares
        row_grad = (self.bags.transposed @ errors).astype(embeddings.dtype)
        return [
            row_grad,
            logit_weights,
            np.outer(row_grad @ embeddings, _CLASS_SIGNS),
            errors.sum() * _CLASS_SIGNS,
        ]


def _sample_batches(sample_weights: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return the text indices for each step. Systematic sampling keeps each draw count within one of its expectation."""
    points = (
        (np.arange(TRAINING_STEPS * BATCH_SIZE) + 0.5)
        / (TRAINING_STEPS * BATCH_SIZE)
        * sample_weights.sum()
    )
    indices = np.cumsum(sample_weights).searchsorted(points)
    return rng.permutation(indices[indices < len(sample_weights)]).reshape(
        -1, BATCH_SIZE
    )


def train(
    texts: Sequence[bytes],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    buckets: np.ndarray,
    update_scales: np.ndarray,
) -> ToxicityModel:
    """Train by SGD with linear learning rate decay and AdaGrad-Norm scaling for each of the three parameter arrays."""
    rng = np.random.default_rng(0)
    bucket_to_row = np.zeros(2**BUCKET_BITS, np.int32)
    bucket_to_row[buckets] = np.arange(len(buckets), dtype=np.int32)
    embeddings = np.zeros((len(buckets), EMBEDDING_DIM), np.float32)
    weights = rng.normal(0, 0.3, (EMBEDDING_DIM, 2))
    bias = np.zeros(2)
    grad_sq_sums = np.full(len(LEARNING_RATES), 1e-20)

    # Minority-class texts are sampled repeatedly, so cache their features.
    @lru_cache(4 * BATCH_SIZE)
    def featurize(index: int) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(bucket_to_row[subwords(texts[index])], return_counts=True)

    for step, (indices, draw_counts) in enumerate(
        map(np.unique_counts, _sample_batches(sample_weights, rng))
    ):
        batch = TrainingBatch(
            list(map(featurize, indices)), labels[indices], draw_counts / BATCH_SIZE
        )
        batch_embeddings = embeddings.take(batch.rows, axis=0)
        batch_scales = update_scales.take(batch.rows)
        row_grad, direction, weight_grad, bias_grad = batch.gradients(
            batch_embeddings, weights, bias
        )
        grad_sq_sums += np.square(
            [
                norm(batch_scales * row_grad) * norm(direction),
                norm(weight_grad),
                norm(bias_grad),
            ]
        )
        step_sizes = (
            (1 - step / TRAINING_STEPS)
            * np.divide(LEARNING_RATES, np.sqrt(grad_sq_sums))
        ).tolist()
        row_grad *= step_sizes[0] * batch_scales**2
        for column, component in zip(batch_embeddings.T, direction):
            column -= component * row_grad
        embeddings.view(_EMBEDDING_ROW_DTYPE).put(
            batch.rows, batch_embeddings.view(_EMBEDDING_ROW_DTYPE)
        )
        weights -= step_sizes[1] * weight_grad
        bias -= step_sizes[2] * bias_grad
    return ToxicityModel(buckets, embeddings, _TRAINING_SCALE * weights, bias)


def fit_toxicity(
    documents_df: DataFrame,
    labels_df: DataFrame,
    sample_size: SampleSize = SampleSize(),
    *,
    id_column: str = "doc_id",
    text: str = "text",
    work_dir: str | None = None,
) -> ToxicityModel:
    """Train on a bounded sample of the documents labeled in `labels_df` (the id column, and `toxic`: 0 or 1).

    Classes are weighted equally, however rare toxic texts are. Null labels are ignored. With no training examples,
    every text scores 0.5.
    """
    labels_df = labels_df.select(
        id_column, (F.col("toxic").cast("int") > 0).alias("label")
    )
    with Workspace(documents_df.sparkSession, work_dir).scratch() as materialize:
        sample_df = materialize(
            sample_training_data(documents_df, labels_df, sample_size, id_column, text)
        )
        weight_by_id, class_totals = _compute_sample_weights(sample_df)
        buckets, update_scales = _build_vocabulary(
            sample_df, weight_by_id, class_totals
        )
        examples = (
            sample_df.select("id", "label", utf8_bytes("text").alias("text"))
            .toArrow()
            .sort_by("id")
        )
    sample_labels = examples["label"].to_numpy()
    sample_weights = (
        np.array([weight_by_id[doc_id] for doc_id in sorted(weight_by_id)])
        / class_totals[sample_labels]
    )
    return train(
        examples["text"].to_pylist(),
        sample_labels,
        sample_weights,
        buckets,
        update_scales,
    )


def score_toxicity(
    documents_df: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add `score`, the probability that the text is toxic. Null or empty texts are scored by the bias alone.

    Only the per-bucket logits are broadcast, which take 16 MB regardless of the training data.
    """
    bucket_logits = documents_df.sparkSession.sparkContext.broadcast(model.folded())
    bias = float(model.bias @ _CLASS_SIGNS)
    return annotate(
        documents_df,
        text,
        "score double",
        lambda: partial(_score_texts, bucket_logits.value, bias),
    )
