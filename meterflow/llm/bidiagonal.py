"""Singular values and right singular vectors of a small dense matrix.

The matrix is brought to upper bidiagonal form by reflections. Its squared singular
values come from the differential quotient-difference algorithm with shifts, which
keeps even the smallest ones accurate, and each vector from a factorisation that meets
in the middle, where the equation for its value is nearly singular.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal, and the orthogonal ``right`` such that
    ``left.T @ matrix @ right`` is bidiagonal for some orthogonal ``left``."""
    a = np.array(matrix, float)
    n = a.shape[1]
    right = np.eye(n)
    for k in range(n):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = _reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection leaves only the first entry of ``x``."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size else v


def _step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One transform of the squared factors; None when the shift was too large."""
    new_q, new_e, d = np.empty_like(q), np.empty_like(e), q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e[i] = e[i] * ratio
        d = (d * ratio if new_q[i] else q[i + 1]) - shift
    new_q[-1] = d
    return (new_q, new_e) if d >= 0 else None


def _least_bound(q: np.ndarray, e: np.ndarray) -> float:
    """A guess, mostly from below, of the least squared value: that of the last two
    rows less their link to the others."""
    above = len(e) > 1
    a, c, b = q[-2] + (e[-2] if above else 0.0), q[-1] + e[-1], q[-2] * e[-1]
    half = abs(a - c) / 2
    low = min(a, c) - b / (half + np.hypot(half, np.sqrt(b)))
    link = np.sqrt(q[-3] * e[-2]) if above else 0.0
    return max(0.0, low * (1 - 8 * _EPS) - link)


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The squared singular values of an upper bidiagonal matrix, falling."""
    found: list[float] = []
    blocks = [(diagonal**2, upper**2, 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        while len(q):
            small = np.flatnonzero(e <= _EPS**2 * (moved + np.minimum(q[:-1], q[1:])))
            if len(small):
                cut = small[-1] + 1
                blocks.append((q[:cut], e[: cut - 1], moved))
                q, e = q[cut:], e[cut:]
            if len(q) == 1:
                found.append(q[0] + moved)
                break
            shift = _least_bound(q, e)
            done = _step(q, e, shift)
            while done is None:
                shift = shift / 4 if shift > _EPS * q.max() else 0.0
                done = _step(q, e, shift)
            (q, e), moved = done, moved + shift
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float, others: np.ndarray) -> np.ndarray:
    """The unit vector for a squared singular value, at right angles to ``others``."""
    n = len(diagonal)
    tiny = _EPS**2 * max(diagonal.max() ** 2, 1e-300)
    d = np.maximum(diagonal**2, tiny)
    link = upper * diagonal[:-1]  # off the diagonal of the product with its transpose
    low = link / d[:-1]
    down, up = np.empty(n - 1), np.empty(n - 1)
    s, p = np.empty(n), np.empty(n)
    s[0], p[-1] = -value, d[-1] - value
    for i in range(n - 1):
        pivot = s[i] + d[i]
        down[i] = link[i] / (pivot if abs(pivot) > tiny else tiny)
        s[i + 1] = down[i] * low[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        pivot = link[i] * low[i] + p[i + 1]
        ratio = d[i] / (pivot if abs(pivot) > tiny else tiny)
        up[i] = low[i] * ratio
        p[i] = p[i + 1] * ratio - value
    for start in np.argsort(np.abs(s + p + value), kind="stable"):
        z = np.zeros(n)
        z[start] = 1.0
        for i in range(start - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(start, n - 1):
            z[i + 1] = -up[i] * z[i]
        z /= np.linalg.norm(z)
        # Values that nearly agree can give the same vector from one start.
        for _ in range(2):
            z -= others.T @ (others @ z)
        size = np.linalg.norm(z)
        if size > 0.1:
            return z / size
    raise ArithmeticError("no further singular vector")


def right_singular(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values and, as columns, their right vectors."""
    diagonal, upper, right = bidiagonalise(matrix)
    # Signs do not matter to the values and turn single entries of the vectors.
    signs = np.cumprod(np.concatenate([[1.0], np.where(diagonal[:-1] * upper < 0, -1.0, 1.0)]))
    diagonal, upper = np.abs(diagonal), np.abs(upper)
    values = squared_singular_values(diagonal, upper)[:count]
    vectors = np.zeros((0, len(diagonal)))
    for value in values:
        vectors = np.vstack([vectors, _twisted(diagonal, upper, value, vectors)])
    return values, right @ (signs[:, None] * vectors.T)
