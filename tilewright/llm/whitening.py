"""PCA whitening: project embeddings onto their leading principal components, each scaled to unit variance.

The components come from Golub-Kahan-Lanczos bidiagonalisation of the centred matrix X (Golub and Kahan, 1965). Each
iteration is one pass over the rows, in which every task computes its part of a left vector ``u = X v`` and of the next
right vector ``X^T u``. Both are fully reorthogonalised. The SVD of the small bidiagonal matrix of their norms gives
the components and their standard deviations. No covariance matrix is formed, and no pass requires a shuffle.

A left vector has one entry per row, so it is stored as its much shorter preimage under X. That is accurate only if X
is well conditioned, so X is augmented with *damping rows*, a multiple of the identity. These raise all variances
equally without changing the components (as in Paige and Saunders, LSQR, 1982).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilewright.llm.arrays import (
    list_array_to_buffers,
    list_array_from_buffers,
    concat_ranges,
)
from tilewright.llm.columns import with_batch_columns
from tilewright.plans.scratch import materialize_with_metrics

_TASK_BYTES = 64 << 20
# Each task returns one vector per pass, so this limits the data collected to the driver.
_MAX_TASKS = 4096
# Doubles per slice, sized to stay in CPU cache between the two matrix-vector products of an iteration.
_SLICE_VALUES = 1 << 15
_TOLERANCE = 4 * np.finfo(float).eps
# A variance below this fraction of the total is indistinguishable from rounding error.
_MIN_VARIANCE_RATIO = 1e-11


@dataclass(frozen=True)
class WhiteningModel:
    """Whitening parameters fitted on ``n_rows`` vectors with per-dimension ``sums``, using population variances.

    ``components`` has one unit vector per row, by descending standard deviation, each with its largest-magnitude entry
    positive. ``identity_error`` is the maximum absolute difference between the whitened vectors' measured covariance
    and the identity matrix.
    """

    n_rows: int
    sums: np.ndarray
    total_variance: float
    components: np.ndarray
    deviations: np.ndarray
    identity_error: float
    n_steps: int

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.deviations**2 / self.total_variance


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and contains only finite values. The result is never null."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), F.lit(False)
    )


def fit_whitening(
    df: DataFrame, vector_col: str, n_components: int, seed: int = 0
) -> WhiteningModel:
    """Fit up to ``n_components`` components, to double precision, on the distinct vectors in ``vector_col``.

    Vectors are deduplicated so that frequent ones do not bias the fit. Vectors that are null or contain a null, NaN
    or infinite value are excluded. Shorter vectors, including empty ones, are zero-padded. Zero-variance directions
    are dropped, so fewer than two distinct vectors give no components. Where variances are equal, the seed determines
    the orthonormal basis. Other columns are ignored.
    """
    if n_components < 1:
        raise ValueError(f"n_components must be positive, but is {n_components}")
    matrix = _RowBlockMatrix(
        df.select(F.col(vector_col).alias("vector"))
        .filter(is_valid_vector(F.col("vector")))
        .distinct()
    )
    width = matrix.width
    totals = matrix.total(
        lambda block: np.append(block.sum(axis=0), len(block)), width + 1
    )
    sums, n_rows = totals[:-1], int(totals[-1])
    mean = sums / max(n_rows, 1)
    [sum_of_squares] = matrix.total(lambda block: np.square(block - mean).sum(), 1)
    if not sum_of_squares:
        return WhiteningModel(
            n_rows, sums, 0.0, np.zeros((0, width)), np.zeros(0), 0.0, 0
        )
    damping = sum_of_squares / width

    def gram_matvec(v: np.ndarray) -> tuple[float, np.ndarray]:
        def multiply_block(block: np.ndarray) -> np.ndarray:
            centred = block - mean
            u = centred @ v
            return np.append(u @ centred, u @ u)

        result = matrix.total(multiply_block, width + 1) + damping * np.append(v, v @ v)
        return math.sqrt(result[-1]), result[:-1]

    bidiagonal, basis = bidiagonalise(gram_matvec, width, n_components, seed)
    _, singular_values, rotation = np.linalg.svd(bidiagonal)
    eigenvalues = singular_values[:n_components] ** 2 - damping
    stddevs = np.sqrt(
        eigenvalues[eigenvalues > _MIN_VARIANCE_RATIO * sum_of_squares] / n_rows
    )
    components = rotation[: len(stddevs)] @ basis
    components *= np.sign(
        np.take_along_axis(
            components, np.abs(components).argmax(axis=1)[:, None], axis=1
        )
    )
    error = _identity_error(matrix, n_rows, mean, components.T / stddevs)
    return WhiteningModel(
        n_rows, sums, sum_of_squares / n_rows, components, stddevs, error, len(basis)
    )


def with_whitened(df: DataFrame, vector_col: str, model: WhiteningModel) -> DataFrame:
    """Add ``whitened``, an array with one value per component, to every row, including duplicates.

    It is null where the vector is null or contains a null, NaN or infinite value. Vectors are zero-padded or truncated
    to the model's width. An existing ``whitened`` column is replaced and other columns are preserved. Empty input gives
    empty output.
    """
    mean = model.sums / max(model.n_rows, 1)
    projection = model.components.T / model.deviations

    def project(vectors: pa.Array) -> dict[str, pa.Array]:
        values = (_pad_vectors(vectors, len(mean)) - mean) @ projection
        whitened = list_array_from_buffers(
            values.ravel(), np.arange(len(values) + 1) * values.shape[1]
        )
        return {
            "whitened": whitened.take(
                pa.array(np.arange(len(whitened)), mask=np.asarray(vectors.is_null()))
            )
        }

    valid_vector = F.when(
        is_valid_vector(F.col(vector_col)), F.col(vector_col).cast("array<double>")
    )
    return with_batch_columns(df, project, [valid_vector], "whitened array<double>")


def bidiagonalise(
    gram_matvec: Callable[[np.ndarray], tuple[float, np.ndarray]],
    width: int,
    n_components: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return an upper bidiagonal matrix and right Lanczos vectors (as rows) spanning A's leading singular vectors.

    ``gram_matvec(v)`` returns the norm of ``u = A v`` and the vector ``A^T u``, where A has full column rank. A single
    Lanczos run finds a repeated singular value only once, so each converged run is followed by a random restart, until
    a run adds nothing to the ``n_components`` largest values. This takes at most ``width`` iterations.
    """
    rng = np.random.default_rng(seed)
    # Row i of these arrays is v_i, the preimage of u_i under A, and A^T u_i, respectively.
    right, preimages, images = (np.zeros((0, width)) for _ in range(3))
    diagonal = []
    superdiagonal = []
    top_values = np.zeros(n_components)
    run_start = 0
    v = rng.standard_normal(width)
    while len(right) < width:
        right = np.vstack([right, v / np.linalg.norm(v)])
        preimage = _orthogonalise(right[-1], preimages, images)
        norm, image = gram_matvec(preimage)
        preimages = np.vstack([preimages, preimage / norm])
        images = np.vstack([images, image / norm])
        v = _orthogonalise(images[-1], right, right)
        diagonal.append(norm)
        superdiagonal.append(np.linalg.norm(v))

        left, run_values, _ = np.linalg.svd(
            _build_bidiagonal(diagonal[run_start:], superdiagonal[run_start:])
        )
        n_leading = np.count_nonzero(
            run_values[:n_components] > top_values[: len(run_values)]
        )
        if np.all(
            superdiagonal[-1] * np.abs(left[-1, : max(n_leading, 1)])
            <= _TOLERANCE * max(run_values[0], top_values[-1])
        ):
            if not n_leading:
                break
            top_values, run_start, superdiagonal[-1] = (
                np.sort(np.append(top_values, run_values))[-n_components:],
                len(right),
                0.0,
            )
            v = _orthogonalise(rng.standard_normal(width), right, right)
    return _build_bidiagonal(diagonal, superdiagonal), right


class _RowBlockMatrix:
    """A tall matrix, materialized once as binary row blocks to reduce I/O and avoid decoding on repeated passes."""

    def __init__(self, vectors: DataFrame) -> None:
        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block = _downcast_lossless(
                    _pad_vectors(
                        batch["vector"],
                        batch["vector"].value_lengths().to_numpy().max(initial=0),
                    )
                )
                row = {
                    "n_rows": len(block),
                    "width": block.shape[1],
                    "kind": block.dtype.str,
                    "data": block.tobytes(),
                }
                yield pa.RecordBatch.from_pylist([row])

        double_vectors = vectors.select(F.col("vector").cast("array<double>"))
        packed = double_vectors.mapInArrow(
            pack_batches, "n_rows bigint, width bigint, kind string, data binary"
        )
        blocks, metrics = materialize_with_metrics(
            packed, width=F.max("width"), n_bytes=F.sum(F.length("data"))
        )
        n_cores = vectors.sparkSession.sparkContext.defaultParallelism
        self.width = metrics["width"] or 0
        self._blocks = blocks.coalesce(
            min(max((metrics["n_bytes"] or 0) // _TASK_BYTES, n_cores), _MAX_TASKS)
        )

    def total(
        self, block_fn: Callable[[np.ndarray], np.ndarray], n_values: int
    ) -> np.ndarray:
        """Apply ``block_fn``, which returns ``n_values`` numbers, to each slice of rows and sum the results."""
        width = self.width
        slice_rows = _SLICE_VALUES // max(self.width, 1) + 1

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(n_values)
            for batch in batches:
                for n_rows, block_width, dtype, data in zip(*batch.columns):
                    stored = np.frombuffer(data.as_buffer(), dtype.as_py()).reshape(
                        n_rows.as_py(), block_width.as_py()
                    )
                    buffer = np.zeros((slice_rows, width))
                    for start in range(0, len(stored), slice_rows):
                        block = buffer[: len(stored) - start]
                        block[:, : stored.shape[1]] = stored[start : start + slice_rows]
                        sums += block_fn(block)
            yield pa.record_batch({"sums": [sums.tobytes()]})

        partial_sums = self._blocks.mapInArrow(sum_partition, "sums binary").collect()
        return sum(
            (np.frombuffer(row.sums) for row in partial_sums), np.zeros(n_values)
        )


def _identity_error(
    matrix: _RowBlockMatrix, n_rows: int, mean: np.ndarray, projection: np.ndarray
) -> float:
    def compute_gram(block: np.ndarray) -> np.ndarray:
        whitened = (block - mean) @ projection
        return (whitened.T @ whitened).ravel()

    identity = np.eye(projection.shape[1]).ravel()
    return float(
        np.abs(matrix.total(compute_gram, len(identity)) / n_rows - identity).max()
    )


def _orthogonalise(
    vector: np.ndarray, basis: np.ndarray, duals: np.ndarray
) -> np.ndarray:
    """Apply Gram-Schmidt against the rows of ``basis``, with coefficients ``duals @ vector``. Two passes suffice."""
    for _ in range(2):
        vector = vector - (duals @ vector) @ basis
    return vector


def _build_bidiagonal(diagonal: list[float], superdiagonal: list[float]) -> np.ndarray:
    return np.diag(diagonal) + np.diag(superdiagonal[:-1], 1)


def _downcast_lossless(block: np.ndarray) -> np.ndarray:
    """Downcast to the smallest dtype that represents every value exactly. Quantised embeddings need one or two bytes."""
    with np.errstate(over="ignore", invalid="ignore"):
        candidates = (block.astype(dtype) for dtype in (np.int8, np.int16, np.float32))
        return next(
            (candidate for candidate in candidates if np.array_equal(candidate, block)),
            block,
        )


def _pad_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    values, offsets = list_array_to_buffers(vectors)
    lengths = np.minimum(np.diff(offsets), width)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = values[
        concat_ranges(offsets[:-1], lengths)
    ]
    return matrix
