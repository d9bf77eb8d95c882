"""Compute the leading eigenpairs of a symmetric matrix by spectrum slicing (Parlett, The Symmetric Eigenvalue Problem).

By Sylvester's law of inertia, the number of positive pivots in the LDL^T factorisation of ``matrix - shift * I`` equals
the number of eigenvalues above the shift. Bisection on that count isolates an eigenvalue, Rayleigh quotient iteration
converges to it cubically, and two more counts verify its rank (its 1-based position in descending order).
"""

from __future__ import annotations

import numpy as np

_EPSILON = np.finfo(float).eps
_MAX_STEPS = 200


class Inertia:
    """Counts the eigenvalues greater than a given shift.

    The matrix is first reduced to tridiagonal form with Householder reflections. This preserves the eigenvalues, and
    each factorisation then runs in linear time without pivoting.
    """

    def __init__(self, matrix: np.ndarray):
        submatrix = np.array(matrix, float)
        self._rows = []
        off_diagonal = 0.0
        while len(submatrix):
            self._rows.append((float(submatrix[0, 0]), off_diagonal**2))
            reflector = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            off_diagonal = float(np.linalg.norm(reflector))
            if off_diagonal:
                reflector[0] += np.copysign(off_diagonal, reflector[0])
                reflector /= np.linalg.norm(reflector)
                update = 2 * submatrix @ reflector
                update -= (reflector @ update) * reflector
                submatrix -= np.outer(reflector, update) + np.outer(update, reflector)

    def above(self, shift: float) -> int:
        count, pivot = 0, 1.0
        for diagonal, off_diagonal_squared in self._rows:
            pivot = diagonal - float(shift) - off_diagonal_squared / pivot or -1e-300
            count += pivot > 0
        return count


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` positive eigenvalues in descending order, and their orthonormal eigenvectors as rows.

    Eigenvalues within rounding error of 0 are omitted. Repeated eigenvalues get an arbitrary but deterministic
    orthonormal basis of their eigenspace. The largest-magnitude entry of each eigenvector is positive.
    """
    scale = np.linalg.norm(matrix) or 1.0
    matrix = matrix / scale
    inertia = Inertia(matrix)
    tolerance = 8 * _EPSILON * len(matrix)
    values, vectors = [], np.empty((0, len(matrix)))
    for rank in range(1, min(count, inertia.above(8 * tolerance)) + 1):
        value, vector = _refine_eigenpair(matrix, inertia, rank, vectors, tolerance)
        margin = 4 * rank * tolerance
        if not inertia.above(value + margin) < rank <= inertia.above(value - margin):
            raise ArithmeticError(f"{value * scale} is not eigenvalue number {rank}")
        values.append(value * scale)
        vectors = np.vstack(
            [vectors, vector * np.sign(vector[np.abs(vector).argmax()])]
        )
    return np.minimum.accumulate(np.array(values, float)), vectors


def _bracket_eigenvalue(
    inertia: Inertia, rank: int, tolerance: float
) -> tuple[float, float]:
    """Return a subinterval of [0, 2] that isolates the eigenvalue at ``rank`` from all numerically distinct ones."""
    low, high = 0.0, 2.0
    while (
        high - low > tolerance
        and inertia.above(low - 2 * tolerance) - inertia.above(high + 2 * tolerance) > 1
    ):
        low, high = _bisect_interval(inertia, rank, low, high)
    return low, high


def _bisect_interval(
    inertia: Inertia, rank: int, low: float, high: float
) -> tuple[float, float]:
    midpoint = (low + high) / 2
    return (midpoint, high) if inertia.above(midpoint) >= rank else (low, midpoint)


def _refine_eigenpair(
    matrix: np.ndarray,
    inertia: Inertia,
    rank: int,
    converged_vectors: np.ndarray,
    tolerance: float,
) -> tuple[float, np.ndarray]:
    """Run Rayleigh quotient iteration, orthogonalising against ``converged_vectors``.

    A quotient outside the bracket would converge to another eigenvalue, so the bracket is bisected and its new midpoint
    is used as the shift instead.
    """
    low, high = _bracket_eigenvalue(inertia, rank, tolerance)
    vector = np.random.default_rng(rank).standard_normal(len(matrix))
    shift = (low + high) / 2
    for _ in range(_MAX_STEPS):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            shift += tolerance / 4
            continue
        for _ in range(2):
            vector -= (converged_vectors @ vector) @ converged_vectors
        vector /= np.linalg.norm(vector)
        shift = vector @ matrix @ vector
        if not low - tolerance <= shift <= high + tolerance:
            low, high = _bisect_interval(inertia, rank, low, high)
            shift = (low + high) / 2
        elif np.linalg.norm(matrix @ vector - shift * vector) <= rank * tolerance:
            return shift, vector
    raise ArithmeticError(f"eigenvalue number {rank} did not converge")
