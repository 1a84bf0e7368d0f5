"""Exact products of integer matrices by Strassen's recursion."""

from __future__ import annotations

import numpy as np

#: Matrices with a side of at most this length are multiplied directly.
LEAF = 32


def _padded(matrix: np.ndarray, rows: int, columns: int) -> np.ndarray:
    """The matrix with zeros below and to the right."""
    return np.pad(matrix, ((0, rows - matrix.shape[0]), (0, columns - matrix.shape[1])))


def _product(a: np.ndarray, b: np.ndarray, levels: int) -> np.ndarray:
    if levels == 0:
        return a @ b
    m, k, n = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1 = _product(a11 + a22, b11 + b22, levels - 1)
    p2 = _product(a21 + a22, b11, levels - 1)
    p3 = _product(a11, b12 - b22, levels - 1)
    p4 = _product(a22, b21 - b11, levels - 1)
    p5 = _product(a11 + a12, b22, levels - 1)
    p6 = _product(a21 - a11, b11 + b12, levels - 1)
    p7 = _product(a12 - a22, b21 + b22, levels - 1)
    out = np.empty((2 * m, 2 * n), dtype=np.int64)
    out[:m, :n] = p1 + p4 - p5 + p7
    out[:m, n:] = p3 + p5
    out[m:, :n] = p2 + p4
    out[m:, n:] = p1 - p2 + p3 + p6
    return out


def multiply(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """``a @ b`` for int64 matrices of any shape.

    Sides are padded with zeros so that they halve evenly down to the leaves.
    Every step is an integer operation, so the result is exact where it fits
    64 bits, even if intermediate sums wrap around.
    """
    shape, levels = (*a.shape, b.shape[1]), 0
    while min(shape) > leaf * 2**levels:
        levels += 1
    m, k, n = (-(-side // 2**levels) * 2**levels for side in shape)
    return _product(_padded(a, m, k), _padded(b, k, n), levels)[:a.shape[0], :b.shape[1]]
