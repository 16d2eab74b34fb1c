"""Tests that subword embeddings generalize to held-out texts and misspellings. The toxic examples are synthetic."""

import tracemalloc
from math import exp
from random import Random

import numpy as np
import pytest

from loanloom.llm import jobs, toxicity
from loanloom.llm.toxicity import (
    BUCKET_BITS,
    PADDING_NGRAMS,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
    subwords,
)
from tests.llm.support import (
    documents,
    compute_numeric_gradient,
    make_edge_case_documents,
    generate_prose,
    records,
    table,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = {"blockhead": "bl0ckheads", "numbskull": "NUMBSKULLL", "dimwit": "dimwitt"}


def test_subwords_do_not_cross_word_boundaries():
    assert len(subwords(b"ab")) == 3 and len(subwords(b"")) == 0
    assert sorted(subwords(b"Ab \n cde")) == sorted(
        [*subwords(b"ab"), *subwords(b"cde")]
    )


def test_generalizes_to_held_out_texts_and_unseen_misspellings(spark):
    rng = Random(1)

    def generate_text(insults) -> str:
        return " ".join(
            [
                generate_prose(rng, rng.randint(3, 8)),
                *rng.choices(list(insults) or ["hello"], k=3),
            ]
        )

    texts = [generate_text(INSULTS if i % 5 == 0 else ()) for i in range(400)]
    corpus_df = documents(
        spark, texts + [generate_text(INSULTS.values()) for _ in range(30)]
    )
    model = fit_toxicity(
        corpus_df,
        table(spark, LABELS_SCHEMA, [(i, int(i % 5 == 0)) for i in range(200)]),
    )
    predicted = [
        row["score"] >= 0.5 for row in records(score_toxicity(corpus_df, model))
    ]
    assert (
        predicted[200:400] == [i % 5 == 0 for i in range(200)]
        and sum(predicted[400:]) >= 27
    )


def test_near_duplicate_toxic_texts_do_not_prevent_learning_other_insults(spark):
    rng = Random(2)
    spam = generate_prose(rng, 300) + " dimwit"
    texts = [
        generate_prose(rng, 5) + " numbskull numbskull" * (i % 10 == 0)
        for i in range(300)
    ]
    corpus_df = documents(spark, texts + [f"{spam} {i}" for i in range(100)])
    labels = [(i, int(i % 10 == 0 or i >= 300)) for i in range(100, 400)]
    results = records(
        score_toxicity(
            corpus_df, fit_toxicity(corpus_df, table(spark, LABELS_SCHEMA, labels))
        )
    )
    clean_scores = [row["score"] for row in results[:100] if row["doc_id"] % 10]
    assert min(row["score"] for row in results[:100:10]) > max(0.5, *clean_scores)


def test_learns_rare_insults_and_clean_words_among_many_common_insults(spark):
    rng = Random(3)
    common_insults = ["".join(rng.choices("bcfgjkm", k=8)) for _ in range(400)]
    rare_insults = ["".join(rng.choices("pqvwxz", k=8)) for _ in range(10)]
    toxic_texts = [
        f"{generate_prose(rng, 1)} {insult}"
        for insult in common_insults * 8 + rare_insults * 4
    ]
    texts = toxic_texts + [
        generate_prose(rng, 1) + " thanks" * (i % 2) for i in range(len(toxic_texts))
    ]
    labels = [(i, int(i < len(toxic_texts))) for i in range(len(texts))]
    model = fit_toxicity(documents(spark, texts), table(spark, LABELS_SCHEMA, labels))
    results = records(
        score_toxicity(documents(spark, ["", "thanks", *rare_insults]), model)
    )
    empty_score, clean_score, *toxic_scores = (row["score"] for row in results)
    assert clean_score < empty_score < min(toxic_scores)
    assert set(model.buckets) == set(subwords(" ".join(texts).encode()))


def test_handles_edge_case_rows_and_labels(spark):
    edge_case_df = make_edge_case_documents(spark, "score", "label", "toxic")
    model = fit_toxicity(
        edge_case_df,
        table(
            spark,
            LABELS_SCHEMA,
            [(0, 0), (1, None), (3, 1), (3, 1), (6, 0), (None, 1), (99, 1)],
        ),
    )
    scores = [row["score"] for row in records(score_toxicity(edge_case_df, model))]
    assert len(scores) == 10 and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2] < scores[3] == scores[4] == scores[5]


def test_empty_training_set_gives_score_of_one_half(spark):
    model = fit_toxicity(documents(spark, []), table(spark, LABELS_SCHEMA, []))
    assert score_toxicity(
        documents(spark, ["any text"]), model
    ).first().score == pytest.approx(0.5)
    assert score_toxicity(documents(spark, []), model).isEmpty()


def compute_reference_score(vectors: list, weights, bias) -> float:
    mean = [
        sum(vector[dim] for vector in vectors) / (len(vectors) + PADDING_NGRAMS)
        for dim in range(len(weights))
    ]
    exp_clean, exp_toxic = (
        exp(sum(m * row[label] for m, row in zip(mean, weights)) + bias[label])
        for label in (0, 1)
    )
    return exp_toxic / (exp_clean + exp_toxic)


def test_scores_match_reference_softmax_over_mean_embedding(spark):
    rng = np.random.default_rng(1)
    texts = ["", "you dimwit", "Dimwit dimwit é", generate_prose(Random(4), 20)]
    buckets = np.unique(subwords(" ".join(texts).encode()))[::2]
    model = ToxicityModel(
        buckets,
        rng.normal(0, 9, (len(buckets), 3)),
        rng.normal(size=(3, 2)),
        rng.normal(size=2),
    )
    embedding_by_bucket = dict(zip(buckets, model.embeddings))
    bags = (
        [embedding_by_bucket.get(bucket, [0] * 3) for bucket in subwords(text.encode())]
        for text in texts
    )
    scores = [
        row["score"] for row in records(score_toxicity(documents(spark, texts), model))
    ]
    assert scores == pytest.approx(
        [compute_reference_score(bag, model.weights, model.bias) for bag in bags]
    )


def test_batch_gradients_match_numeric_gradients():
    rng = np.random.default_rng(2)
    bags = [[0, 0, 2], [], [1, 2, 3, 3]]
    labels = [1, 0, 0]
    params = [rng.normal(0, 0.3, shape) for shape in ((4, 3), (3, 2), 2)]

    def compute_loss() -> float:
        scores = (
            compute_reference_score([1000 * params[0][row] for row in bag], *params[1:])
            for bag in bags
        )
        return -np.mean(
            [
                np.log(score if label else 1 - score)
                for score, label in zip(scores, labels)
            ]
        )

    batch = toxicity.TrainingBatch(
        [np.unique_counts(np.array(bag, int)) for bag in bags],
        np.array(labels),
        np.ones(3) / 3,
    )
    row_coefficients, direction, *softmax_gradients = batch.gradients(*params)
    for gradient, param in zip(
        [np.outer(row_coefficients, direction), *softmax_gradients], params, strict=True
    ):
        assert gradient == pytest.approx(
            compute_numeric_gradient(compute_loss, param), abs=1e-7
        )


def test_peak_training_memory_stays_near_embedding_table_size_with_all_buckets_used():
    texts = [generate_prose(Random(seed), 1).encode() for seed in range(50)]
    n_buckets = 2**BUCKET_BITS
    vocabulary = np.arange(n_buckets, dtype=np.int32), np.ones(n_buckets, np.float32)
    tracemalloc.start()
    model = toxicity.train(texts, np.arange(50) % 2, np.ones(50), *vocabulary)
    folded, (_, peak_bytes) = model.folded(), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.5 * model.embeddings.nbytes and folded.nbytes == 16 * 2**20


def test_job_classifies_score_at_threshold_as_toxic(spark, tmp_path):
    documents(spark, ["any text"]).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, LABELS_SCHEMA, []).write.parquet(str(tmp_path / "labels.parquet"))
    row = jobs.toxicity_scores(spark, str(tmp_path)).first()
    assert (row.score, row.predicted) == (0.5, 1)
