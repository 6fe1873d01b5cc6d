"""Cosine similarity helpers for embeddings and their bounding balls. A ball has a centre and an angular ``radius``."""

import numpy as np
import pyarrow as pa

from gridspill.llm.arrays import from_list_array, parent_indices, positions_in_list


def normalize_rows(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the vectors as zero-padded, L2-normalized rows. Rows are scaled first to avoid overflow when squaring."""
    values, offsets = from_list_array(embeddings)
    matrix = np.zeros((len(offsets) - 1, np.diff(offsets).max(initial=1)))
    matrix[parent_indices(offsets), positions_in_list(offsets)] = values
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def cosine_upper_bounds(centre_cosines: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Return the maximum possible cosine similarity between members of two balls, given their summed radii.

    A single vector has radius 0.
    """
    bounds = centre_cosines.copy()
    has_radius = radii > 0
    bounds[has_radius] = np.cos(
        np.maximum(np.arccos(np.clip(bounds[has_radius], -1, 1)) - radii[has_radius], 0)
    )
    return bounds
