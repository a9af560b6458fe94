"""Singular values and right singular vectors of a small square matrix by way of a bidiagonal one."""

from __future__ import annotations

import numpy as np

EPS, TINY = np.finfo(float).eps, np.finfo(float).tiny


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector whose Householder reflection leaves only the first entry of ``x``; zero if that is so already."""
    v = x.copy()
    if not np.any(x[1:]):
        return np.zeros_like(x)
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    return v / np.linalg.norm(v)


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and upper diagonal of a bidiagonal matrix with the same singular values, and the reflections from the right."""
    a, n, right = matrix.astype(float), len(matrix), []
    for k in range(n):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 1 < n:
            w = _reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ w, w)
            right.append(w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential quotient-difference step; the third list has the running differences."""
    d = q[0] - shift
    new_q, new_e, differences = [], [], [d]
    for k in range(len(e)):
        new_q.append(d + e[k])
        ratio = q[k + 1] / (new_q[-1] or TINY)
        new_e.append(e[k] * ratio)
        d = d * ratio - shift
        differences.append(d)
    return [*new_q, d], new_e, differences


def squared_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, falling, each to high relative accuracy (dqds).

    Without a shift the differences d are the inverse diagonal of the inverse of the squared matrix, so the
    least value is at least 1 / sum(1 / d): a shift that never goes too far and converges like Newton's method.
    """
    q, e = list(diagonal.astype(float) ** 2), list(upper.astype(float) ** 2)
    found, moved = [], 0.0
    while q:
        if len(q) == 1 or e[-1] <= EPS * EPS * (moved + q[-1]) or moved + q[-1] + e[-1] <= TINY / EPS:
            found.append(moved + q.pop())
            e = e[:-1]
            continue
        plain = _transform(q, e, 0.0)
        shift = 0.0 if min(plain[2]) <= 0 else (1 - 8 * EPS * len(q)) / sum(1 / d for d in plain[2])
        shifted = _transform(q, e, shift)
        if shift <= EPS * moved or min(shifted[2]) < 0:
            q, e = plain[:2]
        else:
            q, e = shifted[:2]
            moved += shift
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, off: np.ndarray, value: float, earlier: list[np.ndarray]) -> np.ndarray:
    """Eigenvector of a symmetric tridiagonal matrix from its factorisations downwards and upwards.

    They meet at the row where the vector is largest, as far as the ``earlier`` vectors of nearly equal
    values leave room for another one there.
    """
    n = len(diagonal)
    shifted = diagonal - value
    least = EPS * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) * EPS + TINY
    down, up = shifted.copy(), shifted.copy()
    for k in range(n):
        down[k] -= off[k - 1] ** 2 / down[k - 1] if k else 0
        down[k] = down[k] if abs(down[k]) > least else least
        i = n - 1 - k
        up[i] -= off[i] ** 2 / up[i + 1] if k else 0
        up[i] = up[i] if abs(up[i]) > least else least
    room = 1 - np.sum(np.square(earlier), axis=0) if earlier else np.ones(n)
    at = int(np.argmax(np.maximum(room, 0) / (np.abs(down + up - shifted) + least)))
    z = np.zeros(n)
    z[at] = 1
    for k in range(at - 1, -1, -1):
        z[k] = -off[k] * z[k + 1] / down[k]
    for k in range(at + 1, n):
        z[k] = -off[k - 1] * z[k - 1] / up[k]
    for _ in range(2):
        z /= np.linalg.norm(z)
        for other in earlier:
            z -= (other @ z) * other
    return z / np.linalg.norm(z)


def right_vectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Squares of the largest ``most`` singular values and, as columns, their right singular vectors."""
    diagonal, upper, reflections = bidiagonal(matrix)
    values = squared_values(diagonal, upper)[:most]
    main = diagonal**2 + np.concatenate([[0], upper**2])[: len(diagonal)]
    off = diagonal[:-1] * upper
    found: list[np.ndarray] = []
    for k, value in enumerate(values):
        near = [found[i] for i in range(k) if values[i] - value <= 1e-3 * values[0]]
        found.append(_twisted(main, off, value, near))
    vectors = np.array(found).reshape(-1, len(diagonal)).T.copy()
    for k in range(len(reflections) - 1, -1, -1):
        w = reflections[k]
        vectors[k + 1 :] -= 2 * np.outer(w, w @ vectors[k + 1 :])
    return values, vectors
