from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, isnull, transform

from loadlens.llm import contour_eigen, whitening
from loadlens.llm.queries import whiten_embeddings

SPECTRA = {
    "close together": np.linspace(1, 1.2, 64),
    "steep": 10.0 ** -np.arange(40),
    "one far above": [1e6, *np.linspace(1, 2, 50)],
    "tied across the cut": [9, 8, 7, *[5] * 9, 1, 1],
    "nearly tied": [*(1 + 1e-10 * np.arange(20)), 0.5],
    "all equal": np.ones(30),
    "of low rank": [3, 2, 1, *np.zeros(20)],
    "of one dimension": [4.0],
    "tiny": 1e-200 * np.arange(1, 20),
}


def make_matrix_with_spectrum(eigenvalues) -> np.ndarray:
    rotation = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(eigenvalues),) * 2)
    )[0]
    return rotation * eigenvalues @ rotation.T


def write_vector_source(folder, vectors) -> str:
    columns = {
        "vec_id": pa.array(range(len(vectors)), pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
        **{
            name: pa.array(["mine"] * len(vectors), pa.string())
            for name in ("vector", "n")
        },
    }
    pq.write_table(pa.table(columns), folder / "embeddings.parquet")
    return str(folder)


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_match_dense_solver(name):
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    values, vectors = contour_eigen.leading_eigenpairs(matrix, 8)
    expected = np.linalg.eigvalsh(matrix)[::-1][
        : min(8, np.count_nonzero(SPECTRA[name]))
    ]
    np.testing.assert_allclose(values, expected, rtol=0, atol=1e-14 * expected[0])
    np.testing.assert_allclose(
        matrix @ vectors, vectors * values, rtol=0, atol=1e-14 * values[0]
    )
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-14)


def test_inertia_counts_eigenvalues_with_zero_pivot():
    for matrix in (
        make_matrix_with_spectrum([1, 2, 2, 3, 7]),
        np.diag([7.0, 1, 2, 2, 3]),
    ):
        counts = map(contour_eigen.EigenvalueCounter(matrix).above, (0, 1.5, 2.5, 5, 8))
        assert list(counts) == [5, 4, 2, 1, 0]
    assert contour_eigen.EigenvalueCounter(np.array([[2.0, 1], [1, 2]])).above(2) == 1


def test_missed_eigenvalue_raises(monkeypatch):
    original_project = contour_eigen._project
    mask = np.arange(40)[:, None] > 0
    monkeypatch.setattr(
        contour_eigen, "_project", lambda *args: original_project(*args) * mask
    )
    with pytest.raises(ArithmeticError, match="eigenvalues"):
        contour_eigen.leading_eigenpairs(np.diag(np.arange(40.0, 0, -1)), 3)


def test_whiten_embeddings_matches_numpy_on_valid_rows(spark, tmp_path):
    valid = (
        (np.random.default_rng(0).standard_normal((200, 12)) / 8)
        .astype(np.float32)
        .tolist()
    )
    valid += valid[:1] * 100
    invalid = [
        None,
        [],
        [0.5] * 11,
        *([0.5] * 11 + [value] for value in (None, math.nan, -math.inf)),
    ]
    result_df = whiten_embeddings(spark, write_vector_source(tmp_path, valid + invalid))
    assert dict(result_df.dtypes)["component"] == "int"
    result_df = result_df.orderBy("vec_id", "component").toPandas()

    x = np.floor(1024 * np.array(valid)).astype(np.int64) + 100_000
    centred = x - x.mean(axis=0)
    values, vectors = (
        arr[..., ::-1] for arr in np.linalg.eigh(centred.T @ centred / 300)
    )
    expected = (centred @ vectors / np.sqrt(values))[:, :8]
    whitened = result_df.whitened.to_numpy().reshape(300, 8)
    np.testing.assert_allclose(
        whitened * np.sign(whitened[0] * expected[0]), expected, atol=1e-10
    )
    np.testing.assert_allclose(
        result_df.explained[:8], values[:8] / values.sum(), rtol=1e-12
    )
    assert (
        result_df.deviation[::8].tolist()
        == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    )
    assert result_df.component.tolist() == [*range(1, 9)] * 300 and set(
        result_df.n
    ) == {300}
    assert (
        result_df.identity_error.nunique() == 1 and result_df.identity_error[0] < 1e-12
    )


@pytest.mark.parametrize(
    ("vectors", "rows"),
    [([], 0), ([None], 0), ([[1, 2]] * 3, 0), ([[1, 2, 3], [2, 4, 6]], 2)],
)
def test_drops_zero_variance_components(spark, tmp_path, vectors, rows):
    result = whiten_embeddings(spark, write_vector_source(tmp_path, vectors)).collect()
    assert [abs(row.whitened) for row in result] == pytest.approx([1] * rows)


def test_whitener_preserves_precision_with_large_offset_and_detects_drift(spark):
    points = 1e9 + np.random.default_rng(0).standard_normal((500, 3)) * [3, 2, 1]
    df = spark.createDataFrame(
        pa.table({"v": [*points.tolist(), None, [1.0]]})
    ).repartition(5)
    whitener = whitening.fit_whitener(df, col("v"))
    np.testing.assert_allclose(
        whitener.moments.covariance, np.cov(points.T, bias=True), rtol=1e-9
    )
    assert df.where(isnull(whitening.whiten(col("v"), whitener))).count() == 2
    doubled = transform("v", lambda x: 2 * x - 1e9)
    assert whitening.identity_error(df, doubled, whitener) == pytest.approx(3)


def test_bigint_overflow_gives_exact_sums_and_null_deviations(spark):
    df = spark.createDataFrame(pa.table({"v": [[2**62 + 1, -7]] * 5 + [[0, 0]]}))
    moments = whitening.measure(df, col("v"))
    assert moments.sums == (5 * 2**62 + 5, -35)
    assert set(
        df.select(whitening.scaled_squared_distance(col("v"), moments)).collect()
    ) == {(None,)}
