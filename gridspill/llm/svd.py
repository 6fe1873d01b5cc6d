"""Randomised singular value decomposition of a tall, sparse, row-distributed matrix."""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridspill.llm.arrays import lengths_to_offsets, from_list_array, run_offsets
from gridspill.llm.frames import STRIPES_SCHEMA, sum_arrays, sum_stripes
from gridspill.session import materialize

Batches = Iterator[pa.RecordBatch]

_ROW_BATCH_SIZE = 1024

# The Gram matrix is stored in stripes of _STRIPE_ROWS rows. Each task accumulates a band of about _BAND_CELLS cells.
_STRIPE_ROWS = 32
_BAND_CELLS = 1 << 24


def randomised_svd(
    rows: DataFrame,
    n_columns: int,
    rank: int,
    oversampling: int = 16,
    power_steps: int = 2,
    seed: int = 0,
    expand: Callable[[Batches], Batches] = iter,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest nonzero singular values and their right singular vectors as columns.

    Each row has the arrays ``columns`` and ``values``, or ``expand`` produces such rows inside the tasks. Duplicate
    column entries are summed. Implements the subspace iteration of Halko, Martinsson and Tropp, "Finding Structure with
    Randomness" (2011). The rows are never shuffled: they are aggregated into a distributed Gram matrix. Each iteration
    sends an ``n_columns`` by ``rank + oversampling`` basis to the executors and sums partial products of that shape.
    """
    gram = _lower_triangular_gram(rows, n_columns, expand)
    basis = np.random.default_rng(seed).standard_normal(
        (n_columns, min(rank + oversampling, n_columns))
    )
    for _ in range(power_steps):
        basis = _orthonormalise(
            sum_arrays(gram, partial(_gram_matmul, basis), basis.shape)
        )
    eigenvalues, eigenvectors = np.linalg.eigh(
        basis.T @ sum_arrays(gram, partial(_gram_matmul, basis), basis.shape)
    )
    top_indices = np.flatnonzero(eigenvalues > 1e-10 * eigenvalues.max(initial=0))[
        ::-1
    ][:rank]
    return np.sqrt(eigenvalues[top_indices]), basis @ eigenvectors[:, top_indices]


def _lower_triangular_gram(
    rows: DataFrame, n_columns: int, expand: Callable[[Batches], Batches]
) -> DataFrame:
    """Return stripes of the lower triangle ``L`` with ``L + L.T == A.T @ A``. Scans the rows once per band."""
    starts = np.arange(0, n_columns, _STRIPE_ROWS)
    bounds = np.append(starts, n_columns)[
        run_offsets(starts**2 // 2 // _BAND_CELLS)
    ].tolist()
    bands = (
        rows.mapInArrow(partial(_sum_band, expand, first, end), STRIPES_SCHEMA)
        for first, end in pairwise(bounds)
    )
    return materialize(sum_stripes(reduce(DataFrame.union, bands))).coalesce(
        2 * (len(bounds) - 1)
    )


def _sum_band(
    expand: Callable[[Batches], Batches], first: int, end: int, batches: Batches
) -> Batches:
    """Yield one partition's partial sums for rows ``[first, end)`` of the lower triangle."""
    starts = lengths_to_offsets(np.arange(first, end) + 1)
    band = np.zeros(starts[-1])
    for batch in expand(batches):
        for offset in range(0, len(batch), _ROW_BATCH_SIZE):
            columns, values = _sorted_entries(batch.slice(offset, _ROW_BATCH_SIZE), end)
            for position, column in enumerate(columns.T):
                in_band = np.flatnonzero((first <= column) & (column < end))
                cells = columns[in_band, : position + 1]
                products = values[in_band, : position + 1]
                cells += starts[column[in_band] - first, None]
                products *= values[in_band, position, None]
                products[:, position] /= 2
                np.add.at(band, cells.ravel(), products.ravel())
    for row in range(0, end - first, _STRIPE_ROWS):
        if (
            stripe := band[starts[row] : starts[min(row + _STRIPE_ROWS, end - first)]]
        ).any():
            yield pa.record_batch(
                {"start": [first + row], "values": [stripe.tobytes()]}
            )


def _sorted_entries(
    batch: pa.RecordBatch, padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's column indices in ascending order and their values, padded to the longest row."""
    (flat_columns, offsets), (flat_values, _) = from_list_array(
        batch["columns"]
    ), from_list_array(batch["values"])
    mask = np.arange(np.diff(offsets).max()) < np.diff(offsets)[:, None]
    index_bits = len(flat_values).bit_length()
    entries = np.full(mask.shape, padding << index_bits)
    entries[mask] = flat_columns.astype(np.int64) << index_bits | np.arange(
        len(flat_values)
    )
    entries.sort(axis=1)
    return entries >> index_bits, flat_values.take(entries & (1 << index_bits) - 1)


def _gram_matmul(basis: np.ndarray, stripes: pa.RecordBatch) -> np.ndarray:
    """Compute ``(L + L.T) @ basis``, where ``L`` is the part of the lower triangle stored in ``stripes``."""
    product = np.zeros_like(basis)
    for first, values in zip(
        stripes["start"].to_pylist(), stripes["values"], strict=True
    ):
        end = min(first + _STRIPE_ROWS, len(basis))
        dense = np.zeros((end - first, end))
        dense[np.tri(end - first, end, first, bool)] = np.frombuffer(values.as_buffer())
        product[first:end] += dense @ basis[:end]
        product[:end] += dense.T @ basis[first:end]
    return product


def _orthonormalise(vectors: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of the column space. QR runs in row batches to avoid copying the full matrix."""
    r_factor = vectors[:0]
    for first in range(0, len(vectors), _ROW_BATCH_SIZE):
        r_factor = np.linalg.qr(
            np.vstack([r_factor, vectors[first : first + _ROW_BATCH_SIZE]]), mode="r"
        )
    _, singular_values, right_vectors = np.linalg.svd(r_factor)
    is_nonzero = singular_values > 1e-12 * singular_values.max(initial=0)
    return vectors @ (right_vectors[is_nonzero].T / singular_values[is_nonzero])
