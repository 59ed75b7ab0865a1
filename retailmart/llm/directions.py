"""L2 normalization and int8 quantization for vectors of the same dimension."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from retailmart.llm.arrays import as_byte_arrays, matrix_to_ragged

_QUANTIZATION_SCALE = 127


def to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Return the L2-normalized vectors in double precision."""
    return _l2_normalize(_scale_by_max_abs(vectors))


def encode(vectors: pa.Array) -> pa.Array:
    """Quantize each vector to int8, scaling its largest absolute component to 127."""
    return matrix_to_ragged(
        np.rint(_QUANTIZATION_SCALE * _scale_by_max_abs(vectors)).astype(np.int8)
    ).as_binary()


def decode_unit_vectors(codes: pa.Array) -> np.ndarray:
    """Decode int8 codes into unit vectors."""
    return _l2_normalize(_codes_to_matrix(codes))


def max_quantization_angle(codes: pa.Array) -> float:
    """Return an upper bound on the angle between any of these codes and its original vector."""
    quantized = _codes_to_matrix(codes)
    # Rounding changes each component by at most half a step and never flips its sign.
    max_error = math.sqrt(quantized.shape[1]) / 2
    return math.asin(min(max_error / np.linalg.norm(quantized, axis=1).min(), 1))


def _scale_by_max_abs(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return matrix / np.abs(matrix).max(axis=1, keepdims=True)


def _codes_to_matrix(codes: pa.Array) -> np.ndarray:
    return (
        as_byte_arrays(codes)
        .values.view(np.int8)
        .reshape(len(codes), -1)
        .astype(np.float64)
    )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
