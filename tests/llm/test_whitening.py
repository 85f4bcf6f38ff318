"""Test whitening against a direct eigendecomposition of the covariance matrix."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    assert_passthrough_columns_unchanged,
    with_passthrough_columns,
)
from tilewright.llm import queries
from tilewright.llm.whitening import bidiagonalise, fit_whitening, with_whitened

INVALID_VECTORS = [None, [1.0, None, 2.0], [math.nan, 0.0, 0.0], [0.0, -math.inf, 0.0]]


def make_embedding_table(vectors):
    return pa.table(
        {
            "vec_id": np.arange(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
        }
    )


def eigenpairs(rows):
    """Return the covariance eigenvalues of the distinct rows in descending order, and their eigenvectors as rows."""
    variances, eigenvectors = np.linalg.eigh(
        np.cov(np.unique(rows, axis=0).T, bias=True)
    )
    return variances[::-1], eigenvectors.T[::-1]


def make_bidiagonalised_matrix(singular_values, n_components):
    """Return a matrix with the given singular values, along with its bidiagonalisation."""
    rng = np.random.default_rng(1)
    n_cols = len(singular_values)
    left, right = (
        np.linalg.qr(rng.standard_normal((n_rows, n_cols)))[0]
        for n_rows in (2 * n_cols, n_cols)
    )
    matrix = left * singular_values @ right
    return matrix, *bidiagonalise(
        lambda v: (np.linalg.norm(matrix @ v), matrix.T @ (matrix @ v)),
        n_cols,
        n_components,
        0,
    )


def test_flat_spectrum_is_fully_bidiagonalised():
    matrix, bidiagonal, basis = make_bidiagonalised_matrix(np.linspace(1.0, 0.9, 30), 4)
    assert np.array_equal(bidiagonal, np.tril(np.triu(bidiagonal), 1))
    assert basis @ basis.T == pytest.approx(np.eye(30), abs=1e-14)
    left = matrix @ basis.T @ np.linalg.inv(bidiagonal)
    assert left.T @ left == pytest.approx(np.eye(30), abs=1e-13)


def test_decaying_spectrum_converges_in_far_fewer_passes_than_dimensions():
    singular_values = np.hypot(0.6 ** np.arange(300), 0.07)
    _, bidiagonal, _ = make_bidiagonalised_matrix(singular_values, 3)
    assert len(bidiagonal) < 60 and np.linalg.svd(bidiagonal)[1][:3] == pytest.approx(
        singular_values[:3], rel=1e-13
    )


@pytest.mark.parametrize(
    "values", [[9, 9, 9, *np.linspace(2, 1, 200)], [5] * 12, [7, 4, 4, 4, 4, 1, 1]]
)
def test_recovers_repeated_singular_values(values):
    matrix, bidiagonal, basis = make_bidiagonalised_matrix(np.array(values, float), 3)
    _, singular_values, rotation = np.linalg.svd(bidiagonal)
    vectors = rotation[:3] @ basis
    assert singular_values[:3] == pytest.approx(values[:3], rel=1e-13)
    assert vectors @ matrix.T @ matrix == pytest.approx(
        vectors * singular_values[:3, None] ** 2, abs=1e-11
    )


def test_fit_ignores_invalid_and_duplicate_vectors(spark):
    rows = np.random.default_rng(2).standard_normal((200, 5)) * [5, 1, 0.01, 3, 2] + 1e6
    vectors = [*rows.tolist(), *[rows[0].tolist()] * 100, *INVALID_VECTORS]
    input_df = with_passthrough_columns(
        spark.createDataFrame(make_embedding_table(vectors)).repartition(5),
        "whitened",
        "vector",
    )
    model = fit_whitening(input_df, "embedding", n_components=5)
    variances, eigenvectors = eigenpairs(rows)
    assert model.n_rows == 200 and model.identity_error < 1e-9
    assert model.deviations**2 == pytest.approx(variances, rel=1e-9)
    assert np.abs(model.components @ eigenvectors.T) == pytest.approx(
        np.eye(5), abs=1e-9
    )

    result = with_whitened(input_df, "embedding", model).orderBy("vec_id").collect()
    assert_passthrough_columns_unchanged(result)
    whitened = [row.whitened for row in result]
    assert np.cov(np.array(whitened[:200]).T, bias=True) == pytest.approx(
        np.eye(5), abs=1e-9
    )
    assert np.allclose(whitened[200:300], whitened[0], rtol=1e-12) and whitened[
        300:
    ] == [None] * len(INVALID_VECTORS)


@pytest.mark.parametrize("largest", [127, 128, 32_768, 2**24 + 1])
def test_values_at_storage_dtype_limits_stay_exact(spark, largest):
    rows = (
        np.random.default_rng(4)
        .integers(largest - 200, largest, (20_000, 3), endpoint=True)
        .astype(float)
    )
    model = fit_whitening(
        spark.createDataFrame(make_embedding_table(rows.tolist())),
        "embedding",
        n_components=3,
    )
    assert model.sums.tolist() == np.unique(rows, axis=0).sum(axis=0).tolist()
    assert model.deviations**2 == pytest.approx(eigenpairs(rows)[0], rel=1e-12)


def test_each_row_in_high_dimensional_block_is_counted_once(spark):
    rng = np.random.default_rng(5)
    rows = (rng.integers(-99, 99, (300, 2)) @ rng.integers(-9, 9, (2, 1000))).astype(
        float
    )
    model = fit_whitening(
        spark.createDataFrame(make_embedding_table(rows.tolist())),
        "embedding",
        n_components=2,
    )
    assert model.sums.tolist() == np.unique(rows, axis=0).sum(axis=0).tolist()
    assert model.deviations**2 == pytest.approx(eigenpairs(rows)[0][:2], rel=1e-12)


@pytest.mark.parametrize(
    "vectors, n_components",
    [
        ([], 0),
        (INVALID_VECTORS, 0),
        ([[], []], 0),
        ([[0.5, 0.25]] * 3, 0),
        ([[], [0.5], [1.0, 0.0]], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
        (np.random.default_rng(3).random((4, 3000)).tolist(), 3),
    ],
    ids=[
        "no rows",
        "unusable",
        "empty vectors",
        "copies",
        "unequal lengths",
        "tied variances",
        "very long",
    ],
)
def test_zero_variance_components_are_dropped(spark, tmp_path, vectors, n_components):
    pq.write_table(make_embedding_table(vectors), tmp_path / "embeddings.parquet")
    rows = sorted(queries.whitened_embeddings(spark, str(tmp_path)).collect())
    assert [row.component for row in rows] == list(range(1, n_components + 1)) * len(
        vectors
    )
    if rows:
        whitened = np.array([row.whitened for row in rows]).reshape(-1, n_components)
        assert whitened.T @ whitened / len(vectors) == pytest.approx(
            np.eye(n_components), abs=1e-9
        )


def test_whitened_embeddings_query_matches_brute_force(spark, sample_tables):
    table = pq.read_table(f"{sample_tables}/embeddings.parquet").sort_by("vec_id")
    quantized = np.floor(256 * np.array(table["embedding"].to_pylist(), float)).astype(
        np.int64
    )
    distinct, (variances, eigenvectors) = np.unique(quantized, axis=0), eigenpairs(
        quantized
    )
    expected = (
        (quantized - distinct.mean(axis=0))
        @ eigenvectors[:4].T
        / np.sqrt(variances[:4])
    )

    result_df = queries.whitened_embeddings(spark, sample_tables)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    sorted_table = result_df.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: sorted_table[name].to_numpy().reshape(-1, 4) for name in result_df.columns
    }
    assert (actual["n"] == len(distinct)).all() and actual[
        "identity_error"
    ].max() < 1e-12
    assert (
        actual["deviation"].T
        == np.square(len(distinct) * quantized - distinct.sum(axis=0)).sum(axis=1)
    ).all()
    assert actual["explained"][0] == pytest.approx(
        variances[:4] / variances.sum(), rel=1e-12
    )
    assert actual["whitened"] * np.sign(
        actual["whitened"][0] * expected[0]
    ) == pytest.approx(expected, abs=1e-10)
