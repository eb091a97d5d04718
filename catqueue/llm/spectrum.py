"""Eigenvalues of a symmetric matrix in an interval, by contour integration.

A circle around the interval is a contour on which complex shifted systems
``(z I - A) X = Y`` are solved. Summed with quadrature weights, their solutions
project ``Y`` onto the eigenvectors inside (the FEAST method); a Rayleigh-Ritz
step takes these out of the projection. Counts of eigenvalues below a shift
(Sylvester's inertia) place the interval and verify that none was missed.
"""

from __future__ import annotations

import numpy as np

NODES = 16         # quadrature points on the upper half of the circle
ROUNDS = 60
ACCURACY = 1e-14   # residual of an eigenpair, relative to the matrix


def _tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the inertia of ``a`` at every shift."""
    a = a.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if size := np.linalg.norm(v):
            v /= size
            a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy()


class Inertia:
    """How many eigenvalues of a symmetric matrix lie below a shift."""

    def __init__(self, a: np.ndarray):
        self.diagonal, off = _tridiagonal(a)
        self.squares = np.concatenate(([0.0], off**2))
        self.least = np.finfo(float).eps * max(np.abs(a).max(), np.finfo(float).tiny)

    def below(self, shift: float) -> int:
        pivot, negative = 1.0, 0
        for d, s in zip(self.diagonal, self.squares, strict=True):
            pivot = d - shift - s / pivot
            if abs(pivot) < self.least:
                pivot = -self.least
            negative += pivot < 0
        return negative


def _intervals(inertia: Inertia, count: int, norm: float, least: float) -> list[tuple[float, float, int]]:
    """Intervals (low, high, eigenvalues inside) from the largest eigenvalue
    down to the ``count``-th, or to ``least``. Their bounds lie in gaps, so the
    last one may hold a few more; a low bound is an eighth of the high one or
    so, since small eigenvalues in a wide circle converge slowly."""
    above = lambda shift: len(inertia.diagonal) - inertia.below(shift)

    def gap(shift: float) -> float:
        while shift > least and above(0.99 * shift) != above(shift):
            shift *= 0.99
        return 0.995 * shift

    low, high = least, norm
    while high > 1.001 * low and above(least) >= count:
        middle = (low * high) ** 0.5
        low, high = (middle, high) if above(middle) >= count else (low, middle)
    low = gap(low)
    found, high = [], norm
    while high > low:
        bound = max(low, gap(high / 8))
        found.append((bound, high, above(bound) - above(high)))
        high = bound
    return [interval for interval in found if interval[2]]


def _inside(a: np.ndarray, low: float, high: float, inside: int, accuracy: float) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues between two bounds, of which there are ``inside``, and their vectors."""
    size, centre, radius = len(a), (high + low) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (1 - points))
    solved = [np.linalg.inv((centre + radius * t) * np.eye(size) - a) for t in turns]
    space = np.random.default_rng(1).standard_normal((size, min(size, 2 * inside + 8)))
    before = np.inf
    for _ in range(ROUNDS):
        space = sum(w / 2 * radius * (t * (s @ space)).real for w, t, s in zip(weights, turns, solved, strict=True))
        space, _ = np.linalg.qr(space)
        values, turned = np.linalg.eigh(space.T @ a @ space)
        space = space @ turned
        chosen = (values > low) & (values < high)
        values, vectors = values[chosen], space[:, chosen]
        rest = np.abs(a @ vectors - vectors * values).max(initial=0.0)
        # rounds go on until rounding errors are all that is left
        if len(values) == inside and rest <= accuracy and rest >= before / 2:
            return values, vectors
        before = rest
    raise ArithmeticError(f"found {len(values)} of {inside} eigenvalues between {low} and {high}, residual {rest}")


def largest_components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a positive semidefinite matrix,
    falling, and their unit eigenvectors as columns. Eigenvalues that are zero
    but for rounding are left out."""
    norm = float(np.abs(a).sum(axis=1).max(initial=0.0)) * 1.01
    if not norm:
        return np.empty(0), np.empty((len(a), 0))
    least = np.finfo(float).eps * len(a) * norm
    found = [_inside(a, *interval, ACCURACY * norm * len(a)) for interval in _intervals(Inertia(a), min(count, len(a)), norm, least)]
    if not found:
        return np.empty(0), np.empty((len(a), 0))
    values, vectors = np.concatenate([v for v, _ in found]), np.concatenate([v for _, v in found], axis=1)
    order = np.argsort(-values, kind="stable")[:count]
    return values[order], vectors[:, order]
