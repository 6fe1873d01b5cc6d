"""Map-side edge sparsification, so that computing connected components takes fewer rows and iterations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def sparsify_edges(edges: DataFrame) -> DataFrame:
    """Replace each batch of ``(a, b)`` edges with its ``spanning_forest``, preserving the connected components."""

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            spanning_forest(batch["a"].to_numpy(), batch["b"].to_numpy())
            for batch in batches
        )

    return edges.select("a", "b").mapInArrow(build_forests, "a long, b long")


def spanning_forest(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch({"a": nodes[non_roots], "b": nodes[root[non_roots]]})
