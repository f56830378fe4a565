"""Singular values and right singular vectors of a square matrix by way of its bidiagonal form.

Householder reflections make the matrix upper bidiagonal. Its singular values
come from the differential qd algorithm with shifts, which finds even tiny
ones to nearly full relative accuracy. Each vector comes from a twisted
factorisation: the two ways of eliminating, from the top and from the bottom,
meet where the remainder is smallest, and from there the vector unrolls.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
TINY = np.finfo(float).tiny


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of an upper bidiagonal B, and V, so that matrix = U B V' with orthogonal U and V."""
    a, n = np.array(matrix, float), len(matrix)
    v = np.eye(n)

    def reflect(x: np.ndarray) -> tuple[np.ndarray, float]:
        """A unit vector w so that x - 2 w (w'x) has only its first entry, and that entry."""
        size = np.linalg.norm(x)
        if size == np.abs(x[0]):
            return np.zeros_like(x), x[0]
        w = x.copy()
        w[0] += np.copysign(size, x[0])
        return w / np.linalg.norm(w), -np.copysign(size, x[0])

    diagonal, above = np.zeros(n), np.zeros(max(0, n - 1))
    for k in range(n):
        w, diagonal[k] = reflect(a[k:, k])
        a[k:, k + 1:] -= 2 * np.outer(w, w @ a[k:, k + 1:])
        if k < n - 1:
            w, above[k] = reflect(a[k, k + 1:])
            a[k + 1:, k + 1:] -= 2 * np.outer(a[k + 1:, k + 1:] @ w, w)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return diagonal, above, v


def _pass(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One differential qd step; None if the shift lies above the smallest value."""
    new_q, new_e, d = np.empty_like(q), np.empty_like(e), q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i]
        new_e[i], d = e[i] * ratio, d * ratio - shift
    new_q[-1] = d
    return (new_q, new_e) if d >= 0 else None


def singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """All singular values of an upper bidiagonal matrix, the largest first."""
    found: list[float] = []
    blocks = [(diagonal**2, above**2, 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        cut = np.flatnonzero(e <= EPS**2 * (moved + np.minimum(q[1:], q[:-1])) + TINY)
        if len(q) == 1:
            found.append(q[0] + moved)
        elif len(cut):
            k = cut[-1] + 1
            blocks += [(q[:k], e[:k - 1], moved), (q[k:], e[k:], moved)]
        else:
            # The smallest value of the last two rows and columns, less and less of it where it is too much.
            half = (q[-2] + e[-1] + q[-1]) / 2
            shift = q[-2] * q[-1] / (half + np.sqrt(max(0.0, half * half - q[-2] * q[-1])))
            for part in (1 - 1e-9, 0.9, 0.5, 0.1, 0.0):
                if step := _pass(q, e, part * shift):
                    blocks.append((*step, moved + part * shift))
                    break
    return np.sqrt(np.sort(found)[::-1])


def _twisted(q: np.ndarray, e: np.ndarray, value: float) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Factors of B'B - value: where the twist is, the pivots, and the multipliers from the top and from the bottom."""
    n = len(q)
    s, p, top, bottom = np.empty(n), np.empty(n), np.ones(n), np.ones(n)
    guard = lambda pivot: pivot if abs(pivot) > TINY / EPS else TINY / EPS
    s[0], p[-1] = -value, q[-1] - value
    for i in range(n - 1):
        top[i] = guard(q[i] + s[i])
        s[i + 1] = e[i] * s[i] / top[i] - value
    for i in range(n - 2, -1, -1):
        bottom[i + 1] = guard(e[i] + p[i + 1])
        p[i] = p[i + 1] * q[i] / bottom[i + 1] - value
    remainder = s + p + value
    k = int(np.argmin(np.abs(remainder)))
    pivots = np.concatenate([top[:k], [guard(remainder[k])], bottom[k + 1:]])
    return k, pivots, top, bottom


def right_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray, near: float = 1e-3) -> np.ndarray:
    """Unit right singular vectors, as columns, for the given singular values in falling order.

    A value within the share `near` of the one before is in one cluster with it.
    There vectors take further turns, kept at right angles to the cluster's
    earlier ones, so that equal values have vectors of their own.
    """
    q, e, product = diagonal**2, above**2, diagonal[:-1] * above
    n, out, cluster = len(q), np.zeros((len(diagonal), len(values))), 0
    for j, value in enumerate(values):
        if j and values[j - 1] - value > near * values[j - 1]:
            cluster = j
        k, pivots, top, bottom = _twisted(q, e, value**2)
        down, up = product / top[:-1], product / bottom[1:]
        earlier, x = out[:, cluster:j], np.eye(n)[k]
        for turn in range(1 if cluster == j else 4):
            y = x.copy()
            for i in range(1, k + 1):
                y[i] -= down[i - 1] * y[i - 1]
            for i in range(n - 2, k - 1, -1):
                y[i] -= up[i] * y[i + 1]
            y /= pivots
            for i in range(k - 1, -1, -1):
                y[i] -= down[i] * y[i + 1]
            for i in range(k + 1, n):
                y[i] -= up[i - 1] * y[i - 1]
            x = y / np.abs(y).max()
            x /= np.linalg.norm(x)
            for _ in range(2):
                x -= earlier @ (earlier.T @ x)
            if np.linalg.norm(x) < 1e-6:  # an earlier vector again: start from another direction
                x = np.cos(np.arange(1, n + 1) * (j + turn + 1.0))
                x -= earlier @ (earlier.T @ x)
            x /= np.linalg.norm(x)
        out[:, j] = x
    return out


def right_singular(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All singular values, the largest first, and the right vectors of the first `count` as columns."""
    scale = np.abs(matrix).max(initial=0) or 1.0
    diagonal, above, v = bidiagonalise(matrix / scale)
    values = singular_values(diagonal, above)
    return values * scale, v @ right_vectors(diagonal, above, values[:count])
