"""Matrix-free solver for the largest eigenpairs of a covariance matrix.

This is the block form of Sleijpen and van der Vorst, "A Jacobi-Davidson Iteration Method for Linear
Eigenvalue Problems" (1996). A matrix product costs one pass over the data regardless of the number
of vectors, so the correction equations of a whole block are solved together to share those passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np

from fleetframe.errors import FleetError

BLOCK_SIZE = 16
INNER_STEPS = 2
# Convergence threshold for an eigenpair's residual norm, relative to the largest eigenvalue.
TOLERANCE = 64 * np.finfo(float).eps
# Eigenvalues that differ by less than this fraction of the largest are treated as equal, or zero.
RESOLUTION = 1e-11
MAX_ITERATIONS_PER_PAIR = 500

# The search space is truncated to this many blocks before each expansion.
_RESTART_BLOCKS = 2
_LINEAR_DEPENDENCE_TOLERANCE = 1e-10

# Applies a symmetric, positive semi-definite matrix to the columns of an array.
LinearOperator = Callable[[np.ndarray], np.ndarray]


def leading_eigenpairs(
    matmat: LinearOperator,
    dim: int,
    wanted: int,
    block: int = BLOCK_SIZE,
    inner_steps: int = INNER_STEPS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``wanted`` non-zero eigenvalues, descending, and unit eigenvector columns."""
    pairs = islice(_iter_locked_eigenpairs(matmat, dim, block, inner_steps), wanted)
    pairs = sorted(pairs, key=lambda pair: -pair[0])
    vectors = np.array([vector for _, vector in pairs]).reshape(len(pairs), dim)
    return np.array([value for value, _ in pairs]), vectors.T


def minres(operator: LinearOperator, rhs: np.ndarray, steps: int) -> np.ndarray:
    """Return the minimum-residual solution for each ``rhs`` column after ``steps`` Lanczos steps.

    ``operator`` may apply a different symmetric, possibly indefinite, matrix to each column.
    """
    residual_norm = np.linalg.norm(rhs, axis=0)
    lanczos = _safe_divide(rhs, residual_norm)
    solution, prev_lanczos, direction, prev_direction = np.zeros((4, *rhs.shape))
    beta, sine, prev_sine = np.zeros((3, len(residual_norm)))
    cosine, prev_cosine = np.ones((2, len(residual_norm)))
    for _ in range(steps):
        next_lanczos = operator(lanczos) - beta * prev_lanczos
        alpha = np.sum(lanczos * next_lanczos, axis=0)
        next_lanczos -= alpha * lanczos
        next_beta = np.linalg.norm(next_lanczos, axis=0)

        # Givens rotations keep the tridiagonal Lanczos matrix in triangular form.
        diagonal = cosine * alpha - prev_cosine * sine * beta
        superdiagonal = sine * alpha + prev_cosine * cosine * beta
        pivot = np.hypot(diagonal, next_beta)
        next_direction = _safe_divide(
            lanczos - superdiagonal * direction - prev_sine * beta * prev_direction,
            pivot,
        )
        prev_cosine = cosine
        cosine = _safe_divide(diagonal, pivot)
        prev_sine = sine
        sine = _safe_divide(next_beta, pivot)

        solution = solution + cosine * residual_norm * next_direction
        residual_norm = -sine * residual_norm
        prev_direction = direction
        direction = next_direction
        prev_lanczos = lanczos
        lanczos = _safe_divide(next_lanczos, next_beta)
        beta = next_beta
    return solution


def _iter_locked_eigenpairs(
    matmat: LinearOperator, dim: int, block: int, inner_steps: int
) -> Iterator[tuple[float, np.ndarray]]:
    """Yield eigenpairs from largest to smallest, locking each and deflating it from the search."""
    rng = np.random.default_rng(0)
    locked = basis = images = np.empty((dim, 0))
    new_vectors = rng.standard_normal((dim, block))
    found_values = []
    max_eigenvalue, stalled_iterations = 0.0, 0
    while locked.shape[1] < dim:
        new_vectors = _orthonormalize(new_vectors, np.hstack([locked, basis]), rng)
        if new_vectors.size:
            basis = np.hstack([basis, new_vectors])
            images = np.hstack([images, matmat(new_vectors)])
        ritz_values, basis, images = _rayleigh_ritz(basis, images)
        residuals = _project_out(images - basis * ritz_values, locked)
        max_eigenvalue = max(max_eigenvalue, ritz_values[0])
        # Residuals within the search space are rounding error from matmat, and set a noise floor.
        threshold = max(
            TOLERANCE * max_eigenvalue, 2 * np.linalg.norm(basis.T @ residuals, 2)
        )

        n_converged, needs_restart = 0, False
        is_converged = np.linalg.norm(residuals, axis=0) <= threshold
        while (
            n_converged < len(ritz_values)
            and is_converged[n_converged]
            and not needs_restart
        ):
            if ritz_values[n_converged] <= RESOLUTION * max_eigenvalue:
                return
            yield ritz_values[n_converged], basis[:, n_converged]
            found_values.append(ritz_values[n_converged])
            n_converged += 1
            # One starting block can only resolve an eigenvalue's multiplicity up to the block size.
            needs_restart = (
                len(found_values) >= block
                and np.ptp(found_values[-block:]) <= RESOLUTION * max_eigenvalue
            )
        locked = np.hstack([locked, basis[:, :n_converged]])
        stalled_iterations = 0 if n_converged else stalled_iterations + 1
        if stalled_iterations > MAX_ITERATIONS_PER_PAIR:
            raise FleetError("NOT_CONVERGED", f"eigenvector {locked.shape[1] + 1}")

        if needs_restart or n_converged == len(ritz_values):
            basis = images = np.empty((dim, 0))
            new_vectors = rng.standard_normal((dim, block))
            found_values = []
            continue
        active = slice(n_converged, n_converged + block)
        retained = slice(n_converged, n_converged + _RESTART_BLOCKS * block)
        deflation_basis = np.hstack([locked, basis[:, active]])
        new_vectors = _solve_correction_equations(
            matmat,
            ritz_values[active],
            residuals[:, active],
            deflation_basis,
            inner_steps,
        )
        basis = basis[:, retained]
        images = images[:, retained]


def _rayleigh_ritz(basis: np.ndarray, images: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the Ritz values in descending order, the Ritz vectors, and their operator images."""
    projected = basis.T @ images
    # Reorthonormalize: the basis loses orthogonality over many restarts, which stalls convergence.
    inv_cholesky = np.linalg.inv(np.linalg.cholesky(basis.T @ basis)).T
    ritz_values, rotation = np.linalg.eigh(
        inv_cholesky.T @ (projected + projected.T) @ inv_cholesky / 2
    )
    rotation = inv_cholesky @ rotation[:, ::-1]
    return ritz_values[::-1], basis @ rotation, images @ rotation


def _solve_correction_equations(
    matmat: LinearOperator,
    ritz_values: np.ndarray,
    residuals: np.ndarray,
    basis: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Solve ``P (A - value) P t = -residual`` per Ritz pair, where P projects out ``basis``."""

    def apply_projected_operator(vectors: np.ndarray) -> np.ndarray:
        vectors = _project_out(vectors, basis)
        return _project_out(matmat(vectors) - vectors * ritz_values, basis)

    return minres(apply_projected_operator, -_project_out(residuals, basis), steps)


def _orthonormalize(
    vectors: np.ndarray, basis: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Orthonormalize ``vectors`` against ``basis``, replacing dependent ones with random ones."""
    dim, n_basis = basis.shape
    for vector in vectors.T[: dim - n_basis]:
        orthogonal = _project_out(vector, basis)
        if np.linalg.norm(orthogonal) <= _LINEAR_DEPENDENCE_TOLERANCE * np.linalg.norm(
            vector
        ):
            orthogonal = _project_out(rng.standard_normal(dim), basis)
        orthogonal = _project_out(orthogonal, basis)
        basis = np.column_stack([basis, orthogonal / np.linalg.norm(orthogonal)])
    return basis[:, n_basis:]


def _project_out(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide, returning zero for a zero denominator so that solved columns stay unchanged."""
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator != 0
    )
