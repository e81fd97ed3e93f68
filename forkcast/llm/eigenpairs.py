"""Leading eigenvalues and eigenvectors of a symmetric matrix.

Only the wanted pairs are computed. Householder reflections bring the matrix to tridiagonal form, where
the number of eigenvalues below any value can be counted in one pass (a Sturm sequence); bisection on
that count finds each eigenvalue on its own. Inverse iteration then gives the eigenvectors, and those of
close eigenvalues are kept at right angles to each other.
"""

from __future__ import annotations

import numpy as np

# Eigenvalues closer than this part of the largest one are a cluster.
CLUSTER_GAP = 1e-3
SOLVES = 4
_EPS = np.finfo(float).eps


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    A matrix with fewer rows gives all of its pairs. The entry of largest size in each vector is positive.
    """
    count = min(count, len(matrix))
    if not count:
        return np.zeros(0), np.zeros((len(matrix), 0))
    # Scaled, so that no square below can overflow or vanish.
    scale = np.abs(matrix).max() or 1.0
    diagonal, beside, reflectors = _tridiagonal(matrix / scale)
    values = _bisect(diagonal, beside, count)
    vectors = _inverse_iteration(diagonal, beside, values)
    for at, reflector in reversed(reflectors):
        vectors[at:] -= 2 * np.outer(reflector, reflector @ vectors[at:])
    largest = vectors[np.abs(vectors).argmax(axis=0), np.arange(count)]
    return values * scale, vectors * np.where(largest < 0, -1.0, 1.0)


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, np.ndarray]]]:
    """Diagonal, the entries beside it, and the reflections (first row, unit vector) that led there."""
    rest = np.array(matrix, dtype=float)
    size, reflectors = len(rest), []
    for i in range(size - 2):
        column = rest[i + 1 :, i].copy()
        length = np.linalg.norm(column)
        if length < _EPS / 8:  # rounding alone; the largest entry is near 1
            continue
        column[0] += length if column[0] >= 0 else -length
        column /= np.linalg.norm(column)
        reflectors.append((i + 1, column))
        rest[i + 1 :, i:] -= 2 * np.outer(column, column @ rest[i + 1 :, i:])
        rest[i:, i + 1 :] -= 2 * np.outer(rest[i:, i + 1 :] @ column, column)
    diagonal, beside = np.diag(rest).copy(), np.diag(rest, -1).copy()
    # What rounding left beside the diagonal is nothing: without it, the parts of the matrix fall apart.
    beside[np.abs(beside) <= _EPS * np.abs(rest).max()] = 0.0
    return diagonal, beside, reflectors


def _count_below(diagonal: np.ndarray, squares: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each value of ``at``."""
    count = np.zeros(len(at), dtype=np.int64)
    pivot = np.ones(len(at))
    for d, square in zip(diagonal, np.append(0.0, squares), strict=True):
        pivot = d - at - square / pivot
        pivot = np.where(np.abs(pivot) < 1e-290, -1e-290, pivot)
        count += pivot < 0
    return count


def _bisect(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, all halving their own interval at once."""
    reach = np.append(np.abs(beside), 0.0) + np.append(0.0, np.abs(beside))
    low = np.full(count, (diagonal - reach).min() - _EPS)
    high = np.full(count, (diagonal + reach).max() + _EPS)
    wanted = len(diagonal) - 1 - np.arange(count)  # eigenvalues below the wanted one
    squares = beside**2
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= _EPS * np.abs(middle))):
            return middle
        above = _count_below(diagonal, squares, middle) > wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def _inverse_iteration(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of the tridiagonal matrix, as columns."""
    clusters = np.split(np.arange(len(values)), np.flatnonzero(-np.diff(values) > CLUSTER_GAP * np.abs(values).max()) + 1)
    vectors = np.random.default_rng(0).standard_normal((len(diagonal), len(values)))
    for _ in range(SOLVES):
        vectors = _solve(diagonal, beside, values, vectors)
        vectors /= np.abs(vectors).max(axis=0)
        for cluster in clusters:
            vectors[:, cluster] = np.linalg.qr(vectors[:, cluster])[0]
    return vectors


def _solve(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve ``(T - shift I) x = right`` for one column and shift each, by elimination with row exchanges."""
    size, tiny = len(diagonal), _EPS * max(np.abs(diagonal).max(), np.abs(beside).max(initial=0.0), 1e-290)
    filled = lambda pivot: np.where(np.abs(pivot) < tiny, tiny, pivot)
    pivots, first, second = np.zeros((3, *right.shape))
    x = right.copy()
    here, after = diagonal[0] - shifts, np.full(len(shifts), beside[0] if size > 1 else 0.0)
    for i in range(size - 1):
        below, next_here, next_after = beside[i], diagonal[i + 1] - shifts, beside[i + 1] if i + 2 < size else 0.0
        exchange = np.abs(below) > np.abs(here)
        pivots[i] = np.where(exchange, below, filled(here))
        first[i] = np.where(exchange, next_here, after)
        second[i] = np.where(exchange, next_after, 0.0)
        factor = np.where(exchange, here, below) / pivots[i]
        top, bottom = np.where(exchange, x[i + 1], x[i]), np.where(exchange, x[i], x[i + 1])
        x[i], x[i + 1] = top, bottom - factor * top
        here, after = (
            np.where(exchange, after, next_here) - factor * first[i],
            np.where(exchange, 0.0, next_after) - factor * second[i],
        )
    pivots[-1] = filled(here)
    for i in reversed(range(size)):
        for step, part in ((1, first), (2, second)):
            if i + step < size:
                x[i] -= part[i] * x[i + step]
        x[i] /= pivots[i]
    return x
