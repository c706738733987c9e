"""The eigendecomposition of a scatter matrix, kept up to date one vector at a time.

A ``Spectrum`` describes vectors by their number, exact sums, and the
eigenvalues and eigenvectors of their centred scatter (the sum of outer
products).  Adding a vector changes the scatter by a matrix of rank one, whose
new eigenvalues are the roots of the secular equation

    1 + sum(z[j] ** 2 / (d[j] - x)) = 0

with the old eigenvalues ``d`` and the vector's coordinates ``z``.  Coordinates near
zero, and all but one of those with equal eigenvalues, are deflated: they keep
their eigenpair.  Another spectrum is added as its scaled eigenvectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_HALVINGS = 64


def _deflate(d: np.ndarray, z: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Which coordinates take part.  Those with like eigenvalues are rotated into one of them."""
    tolerance = 8 * np.finfo(float).eps * max(d[-1], z @ z)
    heavy = np.flatnonzero(np.abs(z) * np.linalg.norm(z) > tolerance)
    for a, b in zip(heavy, heavy[1:]):
        if d[b] - d[a] <= tolerance:
            length = np.hypot(z[a], z[b])
            cosine, sine = z[b] / length, z[a] / length
            vectors[:, [a, b]] = vectors[:, [a, b]] @ np.array([[cosine, sine], [-sine, cosine]])
            z[a], z[b] = 0.0, length
    return heavy[z[heavy] != 0]


def _secular_roots(d: np.ndarray, z: np.ndarray) -> np.ndarray:
    """``roots[i] - d[j]`` for the root above each ``d[i]``, measured from the nearer eigenvalue."""
    square = z**2
    above = np.append(d[1:], d[-1] + square.sum())
    gap = above - d
    from_own = d[None, :] - d[:, None]
    middle = 1 + (square / (from_own - gap[:, None] / 2)).sum(axis=1)
    upper = (middle < 0) & (np.arange(len(d)) < len(d) - 1)  # the root is nearer to the next eigenvalue
    shifted = np.where(upper[:, None], d[None, :] - above[:, None], from_own)
    low, high = np.where(upper, -gap / 2, 0.0), np.where(upper, 0.0, np.where(np.arange(len(d)) < len(d) - 1, gap / 2, gap))
    with np.errstate(divide="ignore", invalid="ignore"):
        for _ in range(_HALVINGS):
            at = (low + high) / 2
            below = 1 + (1 / (shifted - at[:, None])) @ square < 0
            low, high = np.where(below, at, low), np.where(below, high, at)
    return (low + high)[:, None] / 2 - shifted


def rank_one_update(values: np.ndarray, vectors: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors (columns) after adding the outer product of ``x``."""
    values, vectors, z = values.copy(), vectors.copy(), vectors.T @ x
    part = _deflate(values, z, vectors) if z.any() else []
    if not len(part):
        return values, vectors
    d, z = values[part], z[part]
    beyond = _secular_roots(d, z)
    # The coordinates for which the computed roots are exact keep the eigenvectors orthogonal.
    between = d[None, :] - d[:, None]
    np.fill_diagonal(between, 1.0)
    ratios = np.abs(beyond.T / between.T)
    order = np.arange(len(d))
    exact = np.sqrt(np.prod(ratios, axis=1)) * np.where(z < 0, -1, 1)
    turned = exact[:, None] / -beyond.T
    turned /= np.linalg.norm(turned, axis=0)
    values[part] = d + beyond[order, order]
    vectors[:, part] = vectors[:, part] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width, np.int64), np.zeros(width), np.eye(width))

    def _add(self, n: int, sums: np.ndarray, rows: np.ndarray) -> None:
        """Add ``n`` vectors whose centred scatter is that of ``rows``."""
        if self.n and n:
            apart = sums / n - self.sums / self.n
            rows = np.vstack([rows, apart * np.sqrt(self.n * n / (self.n + n))])
        self.n, self.sums = self.n + n, self.sums + sums
        for row in rows:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, row)

    def add_vectors(self, x: np.ndarray) -> None:
        """Add the rows of an integer matrix; if there are many, as few rotated ones with the same scatter."""
        centred = x - x.sum(axis=0) / max(1, len(x))
        self._add(len(x), x.sum(axis=0), np.linalg.qr(centred, mode="r") if len(x) > x.shape[1] else centred)

    def add(self, other: Spectrum) -> None:
        self._add(other.n, other.sums, (other.vectors * np.sqrt(np.maximum(0, other.values))).T)
