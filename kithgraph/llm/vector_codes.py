"""Four-bit quantized vectors, which prune most pairs at an eighth of the size with no false negatives.

A code approximates a vector's direction, and ``slack`` is its angular quantization error. By the triangle
inequality, the angle between two codes exceeds the angle between their vectors by at most the sum of their slacks.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kithgraph.llm.batches import lists_to_matrix, distinct, get_utf8_buffers
from kithgraph.llm.multi_index import unit_rows

_LEVELS = 16
_MIDPOINT = (_LEVELS - 1) / 2
# In radians; well above the floating-point rounding error of an angle.
_ROUNDING_TOLERANCE = 1e-4


def quantize(embeddings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the code and slack of each vector. Vectors must be finite and non-zero; dimensions may differ."""
    dims = pc.list_value_length(embeddings).to_numpy()
    codes = np.empty(len(dims), object)
    slacks = np.empty(len(dims), np.float32)
    for dim in distinct(dims):
        rows = np.flatnonzero(dims == dim)
        vectors = np.pad(
            unit_rows(lists_to_matrix(embeddings.take(rows))), [(0, 0), (0, dim % 2)]
        )
        scales = 2 * np.abs(vectors).max(1, keepdims=True) / _LEVELS
        high, low = np.hsplit(
            np.rint(vectors / scales + _MIDPOINT).clip(0, _LEVELS - 1).astype(np.uint8),
            2,
        )
        packed = high * _LEVELS + low
        codes[rows] = list(map(bytes, packed))
        slacks[rows] = np.arccos(
            (vectors * _decode_unit_vectors(packed)).sum(1).clip(-1, 1)
        )
    return pa.array(codes, pa.binary()), slacks


def may_reach_threshold(
    left: pa.Table, right: pa.Table, threshold: float
) -> np.ndarray:
    """Flag ``code, slack`` pairs whose cosine similarity may reach ``threshold``. Codes must have equal length."""
    left_vectors, right_vectors = (
        _decode_unit_vectors(
            get_utf8_buffers(side["code"].combine_chunks())[0].reshape(len(side), -1)
        )
        for side in (left, right)
    )
    slacks = (
        left["slack"].to_numpy().astype(np.float64) + pc.max(right["slack"]).as_py()
    )
    max_angles = math.acos(threshold) + slacks + _ROUNDING_TOLERANCE
    return (
        left_vectors @ right_vectors.T
        >= np.where(max_angles < math.pi, np.cos(max_angles), -np.inf)[:, None]
    )


def _decode_unit_vectors(packed: np.ndarray) -> np.ndarray:
    return unit_rows(np.hstack(np.divmod(packed, _LEVELS)) - _MIDPOINT)
