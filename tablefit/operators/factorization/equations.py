"""ALS normal equations for a user or movie, with the opposite side's factors held fixed.

With the partner vectors as the rows of Y, explicit and implicit feedback both lead to
(G + Y'WY + ridge * I) x = Y'p, where W holds each pair's `weight` and p its right-hand-side
coefficient (`pull`). For implicit feedback, G is the Gram matrix (the sum of yy') of the entire
opposite side, which accounts for all unrated pairs; otherwise it is zero.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Approximate number of partner vectors per batch of equations.
SOLVE_BATCH_ROWS = 2048
# Each equation's pair count is padded to the next power of this ratio.
SIZE_BUCKET_RATIO = 1.1
# Minimum ridge relative to the matrix diagonal. Anything smaller would be lost to rounding, as
# happens with very large ratings.
MIN_DAMPING = 1e-13


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters.

    `reg` is applied once per rating, or with `implicit` once per pair with a positive rating sum.

    With `implicit`, a pair's summed rating times `alpha` is the added confidence that the user
    likes the movie, and unrated pairs count as weak negative feedback.
    """

    rank: int = 50
    iterations: int = 10
    reg: float = 0.01
    implicit: bool = False
    alpha: float = 1.0
    seed: int = 123

    def __post_init__(self):
        if min(self.rank, self.iterations, self.reg, self.alpha) <= 0:
            raise ValueError("rank, iterations, reg and alpha must be positive")


class Terms(NamedTuple):
    """Per-pair contributions to the normal equations."""

    weight: np.ndarray
    pull: np.ndarray
    ridge: np.ndarray
    support: np.ndarray

    @classmethod
    def of(
        cls, counts: np.ndarray, totals: np.ndarray, settings: FactorSettings
    ) -> "Terms":
        if not settings.implicit:
            return cls(counts, totals, settings.reg * counts, counts)
        confidence = settings.alpha * np.abs(totals)
        preference = totals > 0
        return cls(
            confidence,
            preference * (1 + confidence),
            settings.reg * preference,
            np.ones_like(counts),
        )


def build_partial_equation(
    partner_vectors: np.ndarray, terms: Terms, pair_slice: slice
) -> np.ndarray:
    """Return Y'WY, Y'p and the ridge for a slice of one id's pairs as a flat, additive array."""
    matrix = (partner_vectors.T * terms.weight[pair_slice]) @ partner_vectors
    return np.r_[
        matrix.ravel(),
        terms.pull[pair_slice] @ partner_vectors,
        terms.ridge[pair_slice].sum(),
    ]


def solve_from_partials(
    partials: np.ndarray, rank: int, gram: np.ndarray | None
) -> np.ndarray:
    """Sum one id's partial equations and solve the result. `gram` is G."""
    matrix, rhs, ridge = np.split(partials.sum(axis=0), [rank * rank, -1])
    matrix = matrix.reshape(rank, rank) + (0 if gram is None else gram)
    return _solve_damped(matrix, _ensure_positive_ridge(ridge), rhs)


def solve_normal_equations(
    vectors: np.ndarray,
    partner_idx: np.ndarray,
    terms: Terms,
    offsets: np.ndarray,
    gram: np.ndarray | None,
) -> np.ndarray:
    """Solve normal equations in batches. Equation i uses pairs `offsets[i]:offsets[i + 1]`.

    `partner_idx` maps each pair to a row of `vectors`, and `gram` is G. Vectors are rotated into
    the eigenbasis of G to make it diagonal. Equations with similar pair counts are padded and
    solved as one batch.
    """
    spectrum = None
    if gram is not None:
        spectrum, eigenvectors = np.linalg.eigh(gram)
        spectrum = spectrum.clip(0)
        vectors = vectors @ eigenvectors
    ridges = _ensure_positive_ridge(
        np.add.reduceat(terms.ridge[: offsets[-1]], offsets[:-1])
    )
    solutions = np.empty((len(ridges), vectors.shape[1]))
    for equation_idx, pair_idx, is_valid in _batch_equations_by_size(offsets):
        is_valid &= terms.weight[pair_idx] > 0
        weight = np.where(is_valid, terms.weight[pair_idx], 1.0)
        pull = terms.pull[pair_idx] * is_valid
        rows = vectors.take(partner_idx[pair_idx], axis=0).astype(float, copy=False)
        rows[~is_valid] = 0
        solve = (
            _solve_woodbury if pair_idx.shape[1] < vectors.shape[1] else _solve_direct
        )
        solutions[equation_idx] = solve(
            rows, weight, pull, ridges[equation_idx, None], spectrum
        )[:, :, 0]
    return solutions if gram is None else solutions @ eigenvectors.T


def _solve_direct(
    rows: np.ndarray,
    weight: np.ndarray,
    pull: np.ndarray,
    ridge: np.ndarray,
    spectrum: np.ndarray | None,
) -> np.ndarray:
    """Solve a batch of normal equations directly as rank-by-rank systems."""
    diagonal = ridge if spectrum is None else ridge + spectrum
    matrices = rows.mT @ (rows * weight[:, :, None])
    return _solve_damped(matrices, diagonal, rows.mT @ pull[:, :, None])


def _solve_woodbury(
    rows: np.ndarray,
    weight: np.ndarray,
    pull: np.ndarray,
    ridge: np.ndarray,
    spectrum: np.ndarray | None,
) -> np.ndarray:
    """Solve a batch of normal equations via the Woodbury identity, with one unknown per pair.

    Equivalent to `_solve_direct`, but most ids have far fewer pairs than latent factors, so these
    systems are much smaller.
    """
    scaled_rows = (
        rows if spectrum is None else rows * (ridge / (ridge + spectrum))[:, None, :]
    )
    return scaled_rows.mT @ _solve_damped(
        rows @ scaled_rows.mT, ridge / weight, (pull / weight)[:, :, None]
    )


def _ensure_positive_ridge(ridge: np.ndarray | float) -> np.ndarray:
    """Replace non-positive ridge values with 1.

    A zero ridge implies a zero right-hand side, so any positive ridge gives the correct all-zero
    solution.
    """
    return np.where(ridge > 0, ridge, 1.0)


def _solve_damped(
    matrices: np.ndarray, damping: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Add `damping` to the diagonals of `matrices` in place and solve the systems."""
    diagonals = np.einsum("...ii->...i", matrices)
    diagonals += np.maximum(damping, MIN_DAMPING * diagonals)
    return np.linalg.solve(matrices, rhs)


def _batch_equations_by_size(
    offsets: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batch equations by size, yielding (equation indices, padded pair indices, validity mask)."""
    sizes = np.diff(offsets)
    exponents = np.ceil(np.log(sizes) / np.log(SIZE_BUCKET_RATIO))
    padded_sizes = np.maximum(sizes, (SIZE_BUCKET_RATIO**exponents).astype(int))
    for size in np.unique(padded_sizes):
        bucket = np.flatnonzero(padded_sizes == size)
        positions = np.arange(size)
        batch_size = max(1, SOLVE_BATCH_ROWS // size)
        for start in range(0, len(bucket), batch_size):
            equation_idx = bucket[start : start + batch_size]
            is_valid = positions < sizes[equation_idx, None]
            yield equation_idx, offsets[
                equation_idx, None
            ] + positions * is_valid, is_valid
