import math

import numpy as np
import pytest

from tastebridge.llm import queries
from tastebridge.llm.spectrum import Inertia, leading_eigenpairs
from tastebridge.llm.whitening import Moments, Whitening
from tests.llm.corpora import with_conflicting_columns
from tests.support import make_df, write_parquet

EMBEDDINGS = "vec_id BIGINT, embedding ARRAY<FLOAT>"
SPECTRA = {
    "spread": np.arange(40.0, 0, -1),
    "tied": [5, 5, 5, 3, 3, 1, 1, 1, 1, 1],
    "nearly tied": 1 + np.array([3e-9, 2e-9, 1e-12, 1e-14, 1e-15, 0]),
    "steep": 10.0 ** -np.arange(10),
    "singular": [4, 2, 0, 0, 0],
    "single": [7],
}


def make_matrix_with_spectrum(eigenvalues, seed: int) -> np.ndarray:
    """Build a symmetric matrix with the given eigenvalues. Seed 0 keeps it diagonal so shifts hit them exactly."""
    size = len(eigenvalues)
    basis = (
        np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
        if seed
        else np.eye(size)
    )
    return basis * np.array(eigenvalues, float) @ basis.T


def test_inertia_counts_eigenvalues_above_shift():
    eigenvalues = np.arange(-10.0, 20)
    inertia = Inertia(make_matrix_with_spectrum(eigenvalues, seed=1))
    assert [inertia.above(shift) for shift in eigenvalues + 0.5] == list(
        range(29, -1, -1)
    )
    assert Inertia(np.array([[0.0, 1], [1, 0]])).above(0) == 1


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenpairs_are_accurate_and_ordered(name):
    expected = np.array([value for value in SPECTRA[name] if value][:8], float)
    for seed in range(25):
        matrix = make_matrix_with_spectrum(SPECTRA[name], seed)
        eigenvalues, eigenvectors = leading_eigenpairs(matrix, 8)
        np.testing.assert_allclose(
            eigenvalues, expected, atol=1e-12 * expected[0], rtol=0
        )
        np.testing.assert_allclose(
            eigenvectors @ eigenvectors.T, np.eye(len(eigenvalues)), atol=1e-12
        )
        np.testing.assert_allclose(
            eigenvectors @ matrix,
            eigenvalues[:, None] * eigenvectors,
            atol=1e-11 * expected[0],
        )


def test_whitened_embeddings_match_dense_eigendecomposition(spark, tmp_path):
    vectors = (
        np.random.default_rng(1).normal(size=(60, 12)) * np.linspace(0.1, 1, 12) + 50
    ).astype(np.float32)
    vectors[40:] = vectors[0]
    invalid_vectors = [
        None,
        [],
        [None] * 12,
        [math.nan] + [0.0] * 11,
        [-math.inf] * 12,
        [1e30] * 12,
        [1.0] * 5,
    ]
    write_parquet(
        tmp_path / "embeddings.parquet",
        enumerate([*vectors.tolist(), *invalid_vectors]),
        EMBEDDINGS,
    )
    result = queries.whitened_embeddings(spark, str(tmp_path)).toArrow()
    result = result.sort_by([("vec_id", "ascending"), ("component", "ascending")])
    actual = {
        name: result[name].to_numpy().reshape(60, 8) for name in result.column_names
    }

    quantized = np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100_000
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(quantized.T, bias=True))
    expected = (
        (quantized - quantized.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    )[:, :-9:-1]
    np.testing.assert_allclose(
        actual["whitened"],
        expected * np.sign(expected[0] * actual["whitened"][0]),
        atol=1e-9,
    )
    np.testing.assert_allclose(
        actual["explained"][0], eigenvalues[:-9:-1] / eigenvalues.sum()
    )
    assert (
        actual["deviation"].T
        == ((60 * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (actual["n"] == 60).all() and (actual["component"] == np.arange(1, 9)).all()
    assert 0 <= actual["identity_error"].min() == actual["identity_error"].max() < 1e-12


@pytest.mark.parametrize(
    "vectors",
    [[], [None], [[0.1, 0.7]], [[0.1, 0.7]] * 7],
    ids=["none", "null", "one", "equal"],
)
def test_vectors_without_variance_have_no_components(spark, tmp_path, vectors):
    write_parquet(tmp_path / "embeddings.parquet", enumerate(vectors), EMBEDDINGS)
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []
    assert not len(
        Whitening.fit(
            make_df(enumerate(vectors), "vec_id INT, embedding ARRAY<DOUBLE>"), 2
        ).variances
    )


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    write_parquet(
        tmp_path / "embeddings.parquet",
        [(1, [1e9]), (2, [-1e9]), (3, [0.0])],
        EMBEDDINGS,
    )
    rows = queries.whitened_embeddings(spark, str(tmp_path)).orderBy("vec_id").collect()
    assert [row.deviation for row in rows] == [None, None, 0]
    assert [row.whitened for row in rows] == pytest.approx([1.5**0.5, -(1.5**0.5), 0])


def test_whitening_handles_tied_variances_null_ids_duplicates_and_extra_columns(
    many_partitions,
):
    square_vertices = [
        (None, [1.0, 0.0, 3.0]),
        (1, [-1.0, 0.0, 3.0]),
        (1, [0.0, 1.0, 3.0]),
        (2, [0.0, -1.0, 3.0]),
    ] * 2
    embeddings_df = with_conflicting_columns(
        make_df([*square_vertices, (3, None)], EMBEDDINGS),
        "vector",
        "length",
        "row",
        "sums",
    ).repartition(11)
    model = Whitening.fit(embeddings_df, components=8)
    whitened_df = model.apply(embeddings_df)
    assert model.explained == pytest.approx([0.5, 0.5])
    assert (
        whitened_df.columns == embeddings_df.columns
        and whitened_df.filter("vector = 'mine'").count() == 8
    )
    assert Moments.of(whitened_df).identity_error < 1e-12
