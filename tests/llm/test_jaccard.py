"""Tests that the parity-sketch join finds the same pairs and clusters as a brute-force all-pairs comparison."""

from collections import Counter
from functools import partial
from itertools import combinations
from random import Random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanloom.catalog import build_reference_sql
from loanloom.llm import crowds, jaccard, jobs
from loanloom.llm.parity import Similarity, build_parity_sketch, hamming_distances
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    table,
    generate_words,
)
from tests.support.results import rows


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def all_links(texts: list, similarity: Similarity) -> dict[tuple[int, int], float]:
    shingle_sets = enumerate(shingles(text, similarity.width) for text in texts)
    overlaps = (
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if x and y
    )
    return {
        (a, b): shared / union
        for a, b, shared, union in overlaps
        if 100 * shared >= similarity.percent * union
    }


def families(seed: int) -> list[str]:
    """Generate near-duplicates: copies at varying edit distances, sliding windows, and suffixes of growing length."""
    rng, texts = Random(seed), []
    for length, num_copies in [(3, 3), (9, 6), (40, 12), (150, 90), (1200, 6)]:
        original = generate_words(rng, length)
        for _ in range(num_copies):
            edited = list(original)
            for _ in range(rng.randint(0, 1 + length // 25)):
                edited[rng.randrange(length)] = rng.choice(["a", "b", "a b", ""])
            texts.append(" ".join(edited))
    words = generate_words(rng, 400)
    texts += [" ".join(words[start : start + 100]) for start in range(0, 200, 6)]
    return texts + [" ".join(words[-length:]).upper() for length in range(1, 45)]


@settings(deadline=None, max_examples=200)
@given(
    st.integers(1, 3000), st.integers(30, 100), st.floats(0, 1), st.integers(0, 2**32)
)
def test_sets_at_threshold_share_enough_blocking_keys(
    num_shared, percent, left_fraction, seed
):
    similarity = Similarity(percent=percent)
    num_different = num_shared * (100 - percent) // percent
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, num_shared + num_different, np.uint64
    )
    num_left_only = round(num_different * left_fraction)
    left = hashes[: num_left_only + num_shared]
    right = hashes[num_left_only:]
    assert (
        hamming_distances(build_parity_sketch(left, 7), build_parity_sketch(right, 7))
        <= num_different
    )
    assert any(
        len(np.intersect1d(left_keys, right_keys)) > max(left_slack, right_slack)
        for left_keys, left_slack in similarity.block_keys(left)
        for right_keys, right_slack in similarity.block_keys(right)
    )


@pytest.mark.parametrize(
    ("similarity", "chunk_shingles"),
    [(Similarity(4, 85), 4000), (Similarity(5, 80), 10**6)],
)
def test_clusters_match_brute_force(spark, similarity, chunk_shingles):
    texts = families(similarity.width)
    components = [{doc_id} for doc_id in range(len(texts))]
    for a, b in all_links(texts, similarity):
        for doc_id in (merged := components[a] | components[b]):
            components[doc_id] = merged
    clusters_df = jaccard.near_duplicate_classes(
        documents(spark, texts), similarity, chunk_shingles=chunk_shingles
    )
    expected = [
        (n, len(shingles(text, similarity.width)), min(components[n]))
        for n, text in enumerate(texts)
    ]
    assert rows(clusters_df, "doc_id", "n_shingles", "component_id") == expected


def test_similar_pairs_match_brute_force_including_threshold_ties(spark):
    similarity = Similarity(4, 85)
    texts = list({shingles(text, 4): text for text in families(1)}.values())
    expected = all_links(texts, similarity)
    pairs_df = jaccard.similar_pairs(
        documents(spark, texts), similarity, chunk_shingles=8000
    )
    assert 0.85 in expected.values() and rows(pairs_df) == [
        (*pair, expected[pair]) for pair in sorted(expected)
    ]


@pytest.fixture
def placements(monkeypatch) -> Counter:
    """Count the sketches, texts and feature lists assigned to comparison tiles."""
    counts = Counter()

    def count_placements(kind: str, compare_fn, plan_df, *args):
        counts[kind] += plan_df.agg(F.sum(F.size("tiles"))).first()[0] or 0
        return compare_fn(plan_df, *args)

    monkeypatch.setattr(
        jaccard, "surviving", partial(count_placements, "sketches", jaccard.surviving)
    )
    monkeypatch.setattr(
        jaccard,
        "verified_merges",
        partial(count_placements, "texts", jaccard.verified_merges),
    )
    monkeypatch.setattr(
        crowds,
        "compare_features",
        partial(count_placements, "features", crowds.compare_features),
    )
    return counts


def test_templated_documents_scale_near_linearly_without_losing_matches(
    spark, placements
):
    rng, placement_totals = Random(3), []
    template = generate_words(rng, 200)
    slots = np.random.default_rng(3).integers(0, 12, (2000, 10))
    # Some pages differ from an earlier one in up to three slots (a match) or in four (just below the threshold).
    for page in range(20, len(slots), 20):
        copied_slots = rng.sample(range(10), rng.choice([6, 7, 8]))
        slots[page, copied_slots] = slots[rng.randrange(page), copied_slots]
    rendered = (
        [f"{i}={row[i // 20]}" if i % 20 == 9 else w for i, w in enumerate(template)]
        for row in slots
    )
    texts = list(map(" ".join, rendered))
    for size in (1000, 2000):
        placements.clear()
        docs_df = documents(spark, texts[:size])
        clusters_df = jaccard.near_duplicate_classes(
            docs_df, Similarity(4, 85), chunk_shingles=30_000
        )
        expected = np.arange(size)
        for pair in np.argwhere((slots[:size, None] != slots[:size]).sum(2) <= 3):
            expected[np.isin(expected, expected[pair])] = expected[pair].min()
        assert rows(clusters_df, "doc_id", "component_id") == list(enumerate(expected))
        assert placements["texts"] < size and 0 < placements["features"] < 10 * size
        placement_totals.append(placements.total())
    assert placement_totals[1] < 2.4 * placement_totals[0]


def test_large_cluster_and_shared_template_avoid_pairwise_comparison(spark, placements):
    rng = Random(2)
    original = " ".join(generate_words(rng, 100))
    template = " ".join(generate_words(rng, 100))
    texts = [f"{original} {n}" for n in range(600)]
    texts += [template + "".join(f" {n}x{i}" for i in range(12)) for n in range(600)]
    clusters_df = jaccard.near_duplicate_classes(
        documents(spark, texts), Similarity(4, 85), chunk_shingles=20_000
    )
    assert rows(clusters_df, "doc_id", "component_id") == [
        (n, 0 if n < 600 else n) for n in range(1200)
    ]
    assert (
        placements["texts"] <= placements["sketches"] < 4 * len(texts)
        and placements["features"] == 0
    )


def test_handles_edge_case_rows(spark):
    edge_case_df = make_edge_case_documents(spark, "id", "size", "component_id")
    duplicate_id_df = table(
        spark,
        "doc_id long, text string",
        [(-1, "a"), (-1, EDGE_CASE_TEXTS[6] + " long")],
    )
    clusters_df = jaccard.near_duplicate_classes(
        edge_case_df.unionByName(duplicate_id_df, allowMissingColumns=True)
    )
    assert rows(clusters_df, "doc_id", "n_shingles", "component_id") == [
        *[(-1, 2, -1), (0, 0, 0), (1, 0, 1), (2, 0, 2)],
        *[(3, 1, 3), (4, 1, 3), (5, 1, 5), (6, 2, -1), (7, 1, 7)],
    ]


def test_empty_input_returns_no_clusters(spark):
    clusters_df = jaccard.near_duplicate_classes(documents(spark, []))
    assert (
        clusters_df.columns[:3] == ["doc_id", "n_shingles", "component_id"]
        and clusters_df.isEmpty()
    )


def test_job_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(data_dir / "sf0.01" / "documents.parquet")
        ).create_view("documents")
        expected = sorted(
            connection.execute(build_reference_sql("jaccard_join")).fetchall()
        )
    assert rows(jobs.jaccard_join(spark, str(data_dir / "sf0.01"))) == expected
