"""Top eigenpairs of a covariance matrix via FEAST contour integration (Polizzi, 2009).

The contour integral of the resolvent around an interval projects onto the eigenvectors whose
eigenvalues lie in it. Quadrature reduces the integral to a few linear solves with complex shifts,
and Rayleigh-Ritz extracts the eigenpairs from the projected subspace. By Sylvester's law of
inertia, the pivot signs of a shifted matrix give the number of eigenvalues above the shift. These
counts are used to slice the spectrum into intervals, size each subspace, and verify that every
eigenpair in an interval has been found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Eigenvalues below this fraction of the trace are treated as rounding error, not variance.
RELATIVE_TOLERANCE = 1e-12

# With this many nodes on the upper semicircle, each iteration damps components more than
# `_INTERVAL_WIDENING_FACTOR` radii from the centre by a factor of at least 400,000.
_QUADRATURE_NODES = 16
_INTERVAL_WIDENING_FACTOR = 1.5

_TARGET_SUBSPACE_SIZE = 12
_MIN_INTERVAL_WIDTH = 1e-9
_MAX_ITERATIONS = 20
_EPSILON = np.finfo(float).eps


class EigenvalueCounter:
    """Counts the eigenvalues of a symmetric matrix using the pivots of its tridiagonal form."""

    def __init__(self, matrix: np.ndarray) -> None:
        self.size = len(matrix)
        self._diagonal = []
        self._couplings = [0.0]
        submatrix = matrix
        while len(submatrix):
            self._diagonal.append(float(submatrix[0, 0]))
            reflector = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            self._couplings.append(float(reflector @ reflector))
            if self._couplings[-1] > _EPSILON**4:
                # A Householder reflection zeroes the column below its first subdiagonal entry.
                reflector[0] += np.copysign(np.linalg.norm(reflector), reflector[0])
                reflector /= np.linalg.norm(reflector)
                product = submatrix @ reflector
                update = np.outer(
                    reflector, 2 * (product - (reflector @ product) * reflector)
                )
                submatrix = submatrix - update - update.T

    def above(self, shift: float) -> int:
        """Return the number of eigenvalues greater than ``shift``."""
        count, pivot = 0, 1.0
        for diagonal_entry, coupling in zip(self._diagonal, self._couplings):
            pivot = diagonal_entry - shift - coupling / pivot or -(_EPSILON**2)
            count += pivot > 0
        return int(count)

    def between(self, low: float, high: float) -> int:
        return self.above(low) - self.above(high)

    def clear_point(self, low: float, high: float) -> float:
        """Return a point in the middle half of the interval that is not close to any eigenvalue.

        There are more candidate subintervals than eigenvalues, so at least one must be empty.
        """
        step = (high - low) / (2 * self.size + 4)
        offsets = (
            sign * distance
            for distance in range(self.size // 2 + 2)
            for sign in (1, -1)
        )
        candidates = ((low + high) / 2 + offset * step for offset in offsets)
        return next(
            x for x in candidates if self.between(x - step / 2, x + step / 2) <= 0
        )


def leading_eigenpairs(
    covariance: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues, descending, and their unit eigenvectors as columns.

    Negligible eigenvalues are omitted, so fewer may be returned. Repeated eigenvalues get an
    arbitrary orthonormal basis of their eigenspace. Each vector's largest-magnitude entry is
    positive.
    """
    trace = float(np.trace(covariance))
    if not trace > 0:
        return np.zeros(0), np.zeros((len(covariance), 0))
    matrix = (covariance + covariance.T) / (2 * trace)
    counter = EigenvalueCounter(matrix)
    bases = [
        eigenvectors_in_interval(matrix, counter, *bounds)
        for bounds in _slice_spectrum(counter, count)
    ]
    # This also orthogonalises the eigenvectors of close eigenvalues from different intervals.
    values, vectors = _rayleigh_ritz(matrix, np.hstack(bases))
    values = values[::-1][:count]
    vectors = vectors[:, ::-1][:, :count]
    largest_entries = vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]
    return values * trace, vectors * np.sign(largest_entries)


def eigenvectors_in_interval(
    matrix: np.ndarray, counter: EigenvalueCounter, low: float, high: float
) -> np.ndarray:
    """Return all eigenvectors of a unit-trace matrix with eigenvalues in ``(low, high]``."""
    expected_count = counter.between(low, high)
    shape = len(matrix), counter.between(*_widen_interval(low, high))
    vectors = np.random.default_rng(0).standard_normal(shape)
    was_complete = False
    for _ in range(_MAX_ITERATIONS):
        values, vectors = _rayleigh_ritz(matrix, _project(matrix, vectors, low, high))
        residuals = np.linalg.norm(matrix @ vectors - vectors * values, axis=0)
        is_converged = (
            (low < values)
            & (values <= high)
            & (residuals < 16 * len(matrix) * _EPSILON)
        )
        is_complete = is_converged.sum() == expected_count
        # One extra iteration reduces the residuals from within tolerance to rounding error.
        if is_complete and was_complete:
            return vectors[:, is_converged]
        was_complete = is_complete
    raise ArithmeticError(
        f"found {is_converged.sum()} of {expected_count} eigenvalues in ({low}, {high}]"
    )


def _slice_spectrum(
    counter: EigenvalueCounter, count: int
) -> Iterator[tuple[float, float]]:
    """Yield intervals covering the ``count`` largest eigenvalues, each with few others nearby."""
    pending = [(counter.clear_point(0.0, 2 * RELATIVE_TOLERANCE), 2.0)]
    while pending:
        low, high = pending.pop()
        if counter.above(high) >= count or not counter.between(low, high):
            continue
        exceeds_target_size = (
            counter.between(*_widen_interval(low, high)) > _TARGET_SUBSPACE_SIZE
        )
        if exceeds_target_size and high - low > _MIN_INTERVAL_WIDTH:
            split_point = counter.clear_point(low, high)
            pending += [(low, split_point), (split_point, high)]
        else:
            yield low, high


def _widen_interval(low: float, high: float) -> tuple[float, float]:
    margin = (_INTERVAL_WIDENING_FACTOR - 1) * (high - low) / 2
    return low - margin, high + margin


def _project(
    matrix: np.ndarray, vectors: np.ndarray, low: float, high: float
) -> np.ndarray:
    """Apply the spectral projector, using the trapezoid rule on the circle through both endpoints.

    By conjugate symmetry, only the upper semicircle needs to be evaluated.
    """
    offsets = (
        (high - low)
        / 2
        * np.exp(1j * np.pi * (np.arange(_QUADRATURE_NODES) + 0.5) / _QUADRATURE_NODES)
    )
    centre = (low + high) / 2
    identity = np.eye(len(matrix))
    terms = (
        z * np.linalg.solve((centre + z) * identity - matrix, vectors) for z in offsets
    )
    return sum(terms).real / _QUADRATURE_NODES


def _rayleigh_ritz(
    matrix: np.ndarray, subspace: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    basis = np.linalg.qr(subspace)[0]
    values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
    return values, basis @ rotation
