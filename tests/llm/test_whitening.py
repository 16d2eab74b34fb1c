"""Tests for spectrum slicing and whitening, checked against a dense eigensolver and exact arithmetic."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loanloom.llm import jobs
from loanloom.llm.spectrum import Spectrum, leading_eigenpairs
from loanloom.llm.whitening import (
    exact_scaled_squared_distance,
    fit_whitening,
    identity_error,
    whiten,
)
from tests.llm.support import records, table

SPECTRA = {
    "spread": np.linspace(3, 1, 40),
    "graded": 10.0 ** -np.arange(10),
    "tied": [5, 5, 5, 2, 2, 1, 1, 1, 1],
    "nearly tied": [1 + 2e-12, 1 + 1e-12, 1 + 1e-15, 1, 0.5],
    "flat": np.ones(12),
    "singular": [4, 1, 0, 0, 0],
    "single": [7],
    "zero": [0, 0],
}


def make_matrix_with_spectrum(eigenvalues, is_rotated: bool) -> np.ndarray:
    size = len(eigenvalues)
    basis = (
        np.linalg.qr(np.random.default_rng(size).normal(size=(size, size))).Q
        if is_rotated
        else np.eye(size)
    )
    return (basis * eigenvalues) @ basis.T


def embeddings(spark, vectors, element_type: str = "double"):
    return table(
        spark, f"vec_id long, embedding array<{element_type}>", enumerate(vectors)
    )


@pytest.mark.parametrize("is_rotated", [False, True])
@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_sorted_and_orthonormal(name, is_rotated):
    matrix = make_matrix_with_spectrum(SPECTRA[name], is_rotated)
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, 32)
    assert eigenvalues == pytest.approx(
        [value for value in SPECTRA[name] if value][:32], rel=1e-13, abs=1e-15
    )
    assert eigenvectors @ eigenvectors.T == pytest.approx(
        np.eye(len(eigenvalues)), abs=1e-14
    )
    assert eigenvectors @ matrix == pytest.approx(
        eigenvalues[:, None] * eigenvectors, abs=1e-13
    )


def test_spectrum_slicing_isolates_and_verifies_eigenvalues_with_few_linear_solves(
    monkeypatch,
):
    eigenvalues = np.linspace(0.2, 0.01, 20)
    solve_calls = []
    original_solve = np.linalg.solve
    spectrum = Spectrum(make_matrix_with_spectrum(eigenvalues, True))
    for rank, eigenvalue in enumerate(eigenvalues, 1):
        low, high = spectrum.isolate(rank)
        assert [other for other in eigenvalues if low < other <= high] == [eigenvalue]
        assert [n for n in range(1, 21) if spectrum.is_numbered(eigenvalue, n)] == [
            rank
        ]
    monkeypatch.setattr(
        np.linalg, "solve", lambda *args: solve_calls.append(1) or original_solve(*args)
    )
    leading_eigenpairs(spectrum.matrix, 20)
    assert len(solve_calls) <= 7 * 20


def test_whitening_with_large_mean_offset_matches_dense_solver(spark):
    rng = np.random.default_rng(1)
    centred = rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12))
    embeddings_df = embeddings(spark, (centred + 1e7).tolist()).repartition(5)
    model = fit_whitening(embeddings_df, 5)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(centred.T, bias=True))
    expected = ((centred - centred.mean(0)) @ eigenvectors / np.sqrt(eigenvalues))[
        :, :-6:-1
    ]
    actual = np.array(
        [row["whitened"] for row in records(whiten(embeddings_df, model), "vec_id")]
    )
    assert actual == pytest.approx(
        expected * np.sign((expected * actual).sum(0)), abs=1e-6
    )
    assert model.explained == pytest.approx(eigenvalues[:-6:-1] / eigenvalues.sum())
    assert identity_error(embeddings_df, model) < 1e-9
    assert identity_error(
        embeddings(spark, (2 * centred).tolist()), model
    ) == pytest.approx(3, abs=0.1)


def test_ignores_invalid_vectors_and_drops_zero_variance_components(spark):
    valid = [[1.0, 0, 5], [-1, 0, 5], [0, 1, 5], [0, -1, 5]] * 2
    invalid = [
        None,
        [],
        [1, None, 5],
        [1, float("nan"), 5],
        [1, float("-inf"), 5],
        [1, 2],
        [1.0] * 100_000,
    ]
    embeddings_df = embeddings(spark, valid + invalid).withColumns(
        dict.fromkeys(("whitened", "entry", "a.b"), F.lit("extra"))
    )
    model = fit_whitening(embeddings_df, 3)
    results = records(whiten(embeddings_df, model), "vec_id")
    assert (model.count, model.variances.tolist()) == (8, pytest.approx([0.5, 0.5]))
    assert [
        row["whitened"] and np.linalg.norm(row["whitened"]) for row in results[:8]
    ] == pytest.approx([2**0.5] * 8)
    assert [(row["whitened"], row["entry"]) for row in results[8:]] == [
        (None, "extra")
    ] * len(invalid)
    assert identity_error(embeddings_df, model) < 1e-12


@pytest.mark.parametrize("vectors", [[], [None], [[0.5, 0.25]] * 3])
def test_zero_variance_input_yields_no_components(spark, tmp_path, vectors):
    embeddings(spark, vectors, "float").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result_df = jobs.embedding_whitening(spark, str(tmp_path))
    assert len(result_df.columns) == 7 and result_df.collect() == []


def test_long_sums_are_exact_without_overflow_and_skip_invalid_vectors(spark):
    valid = [[2**63 - 1, -(2**63), -1], [2**63 - 2, -(2**63) + 5, 2**32]] * 3
    model = fit_whitening(
        embeddings(spark, [None, [None, 1, 1], [], *valid, [1, 1, None], [7]], "long"),
        1,
    )
    assert (model.count, model.sums) == (6, list(map(sum, zip(*valid))))


def test_job_output_is_unaffected_by_invalid_vectors(spark, tmp_path):
    valid = np.random.default_rng(2).normal(size=(9, 2)).tolist()
    invalid = [
        None,
        [],
        *([0.5, value] for value in (None, np.nan, np.inf, -np.inf, 1e30, -1e30)),
    ]
    results = []
    for name, vectors in (("sound", valid), ("mixed", valid + invalid)):
        embeddings(spark, vectors, "float").write.parquet(
            str(tmp_path / name / "embeddings.parquet")
        )
        results.append(
            np.array(
                sorted(jobs.embedding_whitening(spark, str(tmp_path / name)).collect())
            )
        )
    assert results[0].shape == (18, 7) and results[1] == pytest.approx(
        results[0], abs=1e-9
    )


def test_scaled_squared_distances_are_exact_or_null_on_overflow(spark):
    embeddings_df = embeddings(spark, [[2**60 + 1], [2**60 + 2], [2**60 + 6]], "long")
    outlier_df = embeddings(spark, [[0]], "long")
    distances = (
        embeddings_df.union(outlier_df)
        .select(exact_scaled_squared_distance(fit_whitening(embeddings_df, 1)))
        .collect()
    )
    assert [row[0] for row in distances] == [36, 9, 81, None]


def test_job_matches_exact_arithmetic_and_dense_solver(spark, data_dir):
    embeddings_table = pq.read_table(
        data_dir / "sf0.01" / "embeddings.parquet"
    ).sort_by("vec_id")
    quantized = (
        np.floor(64 * np.array(embeddings_table["embedding"].to_pylist())).astype(
            np.int64
        )
        + 1_000_000
    )
    scaled_deviations = len(quantized) * quantized - quantized.sum(0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        scaled_deviations.T @ scaled_deviations / len(quantized) ** 3
    )
    expected = (
        scaled_deviations / len(quantized) @ eigenvectors / np.sqrt(eigenvalues)
    )[:, :-33:-1]
    result = (
        jobs.embedding_whitening(spark, str(data_dir / "sf0.01"))
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(expected.shape)
        for name in result.column_names
    }
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(quantized)
    ).all()
    assert (actual["deviation"].T == (scaled_deviations**2).sum(1)).all() and actual[
        "identity_error"
    ].max() < 1e-10
    assert np.allclose(
        actual["explained"],
        eigenvalues[:-33:-1] / eigenvalues.sum(),
        rtol=1e-10,
        atol=0,
    )
    assert np.allclose(
        actual["whitened"],
        expected * np.sign((expected * actual["whitened"]).sum(0)),
        atol=1e-9,
    )
