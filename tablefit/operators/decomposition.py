"""Principal component analysis (PCA) and truncated SVD of a vector table.

Both need the leading eigenvectors of the Gram matrix A'A, where the table's vectors are the rows of
A. For low-dimensional vectors it is computed in one pass. For high-dimensional vectors it is too
large to materialize, so each pass multiplies it by a few probe vectors instead, and only matrices
about the size of the components are collected to the driver.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tablefit.operators.blocks import VectorBlocks
from tablefit.operators.statistics import compute_moments
from tablefit.runtime import create_dataframe
from tablefit.tasks import map_vectors, row_dot_products

SEED = 123
NARROW_WIDTH = 512
# Extra probe vectors per pass beyond the requested k, and Krylov blocks kept between restarts.
NUM_OVERSAMPLES = 38
MAX_KRYLOV_BLOCKS = 12
MAX_PASSES = 500
# Eigenvalues at or below this fraction of the largest are treated as rounding noise.
EPSILON = 1e-12
# Bounds on each eigenvalue's relative error.
STRICT_TOLERANCE = 1e-10
LOOSE_TOLERANCE = 5e-3


@dataclass(frozen=True)
class Components:
    """Unit vectors (columns of `loadings`) for data centered on `mean`, by descending singular value."""

    mean: np.ndarray
    loadings: np.ndarray
    singular_values: np.ndarray

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return row_dot_products(vectors - self.mean, self.loadings.T)

    def transform(self, table: DataFrame) -> DataFrame:
        """Replace `features` with their projection onto the components."""
        return self._map(table, lambda x: [self.project(x)], "features array<double>")

    def left_vectors(self, table: DataFrame) -> DataFrame:
        """Replace `features` with their row of U, the projection divided by the singular values."""
        return self._map(
            table,
            lambda x: [self.project(x) / self.singular_values],
            "features array<double>",
        )

    def reconstruction_errors(self, table: DataFrame) -> DataFrame:
        """Replace `features` with the centered squared norm `sq_norm` and squared error `sq_error`."""

        def compute_errors(vectors: np.ndarray) -> list[np.ndarray]:
            centered = vectors - self.mean
            residuals = centered - centered @ self.loadings @ self.loadings.T
            sq_norm = np.vecdot(centered, centered)
            return [sq_norm, np.minimum(np.vecdot(residuals, residuals), sq_norm)]

        return self._map(table, compute_errors, "sq_norm double, sq_error double")

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = (
            (n, *row)
            for n, row in enumerate(zip(self.singular_values, self.loadings.T), 1)
        )
        schema = "component int, singular_value double, loadings array<double>"
        return create_dataframe(spark, rows, schema)

    def _map(self, table: DataFrame, func, added_schema: str) -> DataFrame:
        return map_vectors(table, len(self.mean), func, added_schema)


@dataclass(frozen=True)
class PrincipalComponents(Components):
    """Components of mean-centered vectors, with their explained variance."""

    count: int
    total_variance: float

    @property
    def variances(self) -> np.ndarray:
        return self.singular_values**2 / max(1, self.count - 1)


def fit_svd(
    vectors: VectorBlocks, k: int, tolerance: float = STRICT_TOLERANCE
) -> Components:
    """Compute the top `k` right singular vectors without centering, or fewer if the rank is lower.

    A singular vector's sign is arbitrary, so it is chosen to make the largest-magnitude entry positive.
    """
    if vectors.width <= NARROW_WIDTH:
        eigenvalues, eigenvectors = _eigenpairs(
            vectors.reduce(lambda block: block.vectors.T @ block.vectors)
        )
    else:
        eigenvalues, eigenvectors = _leading_eigenpairs(vectors, k, tolerance)
    component_indices = np.flatnonzero(
        eigenvalues[:k] > EPSILON * max(eigenvalues[0], 0)
    )
    loadings = eigenvectors[:, component_indices]
    loadings = loadings * np.sign(
        loadings[np.abs(loadings).argmax(axis=0), component_indices]
    )
    return Components(
        np.zeros(vectors.width), loadings, np.sqrt(eigenvalues[component_indices])
    )


def fit_pca(
    vectors: VectorBlocks, k: int, tolerance: float = STRICT_TOLERANCE
) -> PrincipalComponents:
    """Fit up to `k` principal components. Features are centered but not scaled."""
    moments = compute_moments(vectors)
    mean = moments.mean
    svd = fit_svd(vectors.map(lambda rows: rows - mean), k, tolerance)
    return PrincipalComponents(
        mean,
        svd.loadings,
        svd.singular_values,
        moments.count,
        float(moments.variance.sum()),
    )


def _eigenpairs(symmetric_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    return eigenvalues[::-1], eigenvectors[:, ::-1]


def _leading_eigenpairs(
    vectors: VectorBlocks, k: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run block Krylov iteration, expanding the subspace with the top Ritz residuals each pass."""
    block_size = min(vectors.width, k + NUM_OVERSAMPLES)
    basis = gram_product = np.empty((vectors.width, 0))
    search_directions = np.random.default_rng(SEED).standard_normal(
        (vectors.width, block_size)
    )
    for _ in range(MAX_PASSES):
        probes = _orthonormalize_against(search_directions, basis)
        basis = np.hstack([basis, probes])
        gram_product = np.hstack([gram_product, _multiply_by_gram(vectors, probes)])
        eigenvalues, rotation = _eigenpairs(basis.T @ gram_product)
        eigenvectors = basis @ rotation[:, :block_size]
        residuals = (
            gram_product @ rotation[:, :block_size]
            - eigenvectors * eigenvalues[:block_size]
        )
        residual_norms = np.linalg.norm(residuals, axis=0)
        unconverged = (
            residual_norms
            > tolerance * np.abs(eigenvalues[:block_size])
            + EPSILON / 10 * eigenvalues[0]
        )
        if not unconverged[:k].any() or not probes.size:
            return eigenvalues, eigenvectors
        search_directions = residuals[:, unconverged] / residual_norms[unconverged]
        if basis.shape[1] >= MAX_KRYLOV_BLOCKS * block_size:
            basis = basis @ rotation[:, : 2 * block_size]
            gram_product = gram_product @ rotation[:, : 2 * block_size]
    raise RuntimeError(f"the components did not settle within {MAX_PASSES} passes")


def _multiply_by_gram(vectors: VectorBlocks, probes: np.ndarray) -> np.ndarray:
    return vectors.reduce(lambda block: block.vectors.T @ (block.vectors @ probes))


def _orthonormalize_against(directions: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the component of `directions` orthogonal to `basis`."""
    # Reorthogonalize to remove the rounding errors amplified by the first iteration.
    for _ in range(2):
        directions = directions - basis @ (basis.T @ directions)
        eigenvalues, rotation = np.linalg.eigh(directions.T @ directions)
        is_nonzero = eigenvalues > EPSILON
        directions = directions @ (
            rotation[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
        )
    return directions
