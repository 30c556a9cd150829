"""The eigendecomposition of a symmetric matrix after a rank-one update.

In the old eigenbasis the new matrix is diag(d) + z zᵀ, whose eigenvalues are the roots of the
*secular equation* 1 + Σ z² / (d - λ) = 0, one above each d (Bunch, Nielsen and Sorensen, 1978).
"""

import numpy as np

_EPSILON = np.finfo(float).eps

# Interpolation converges in about five iterations; this limit is enough even for pure bisection.
_MAX_STEPS = 200


def rank_one_update(
    eigenvalues: np.ndarray, eigenvectors: np.ndarray, update: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Update an eigendecomposition after adding the outer product of ``update`` with itself.

    Returns the eigenvalues in ascending order and the eigenvectors as columns.
    """
    weights = update @ eigenvectors
    squared_norm = weights @ weights
    tolerance = 8 * _EPSILON * max(np.abs(eigenvalues).max(), squared_norm)
    eigenvectors, weights = _deflate_repeated_eigenvalues(
        eigenvalues, eigenvectors, weights, tolerance
    )
    # Eigenvectors orthogonal to the update are also deflated and remain unchanged.
    is_active = np.abs(weights) * np.sqrt(squared_norm) > tolerance
    if not is_active.any():
        return eigenvalues, eigenvectors

    poles = eigenvalues[is_active] / squared_norm
    weights = weights[is_active] / np.sqrt(squared_norm)
    gaps = _solve_secular_equation(poles, np.square(weights))
    # Recompute the weights so the roots are exact, preserving orthogonality (Gu and Eisenstat).
    spacing = poles - poles[:, None] - np.eye(len(poles))
    rotation = np.copysign(np.sqrt(np.prod(gaps / spacing, axis=0)), weights) / gaps
    rotation /= np.linalg.norm(rotation, axis=1, keepdims=True)

    eigenvalues = eigenvalues.copy()
    eigenvalues[is_active] -= squared_norm * gaps.diagonal()
    eigenvectors[:, is_active] = eigenvectors[:, is_active] @ rotation.T
    order = eigenvalues.argsort(kind="stable")
    return eigenvalues[order], eigenvectors[:, order]


def _deflate_repeated_eigenvalues(
    eigenvalues: np.ndarray,
    eigenvectors: np.ndarray,
    weights: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Use a Householder reflection to zero all but the last weight of each repeated eigenvalue."""
    eigenvectors = eigenvectors.copy()
    weights = weights.copy()
    is_repeat = np.concatenate([[False], np.diff(eigenvalues) <= tolerance, [False]])
    for first, last in np.flatnonzero(np.diff(is_repeat)).reshape(-1, 2):
        block = slice(first, last + 1)
        if signed_norm := np.copysign(np.linalg.norm(weights[block]), weights[last]):
            reflector = weights[block] / signed_norm
            reflector[-1] += 1
            eigenvectors[:, block] -= np.outer(
                eigenvectors[:, block] @ reflector, reflector / reflector[-1]
            )
            weights[block], weights[last] = 0, -signed_norm
    return eigenvectors, weights


def _solve_secular_equation(
    poles: np.ndarray, squared_weights: np.ndarray
) -> np.ndarray:
    """Return ``pole - root``, indexed by (root, pole), to full relative precision.

    ``squared_weights`` must sum to 1. Each root is computed as an offset from the nearer of its
    two bracketing poles. Each iteration approximates the terms on either side by a single term at
    that side's pole with the same slope, and solves the resulting quadratic (Li, "Solving Secular
    Equations Stably and Efficiently", 1993).
    """
    # The last root is at most 1 above its pole. A zero-weight pole brackets it like the others.
    widths = np.append(np.diff(poles), 4.0)
    in_lower_half = (
        1
        + (squared_weights / (poles - poles[:, None] - widths[:, None] / 2)).sum(axis=1)
        >= 0
    )
    shifted_poles = poles - poles[np.arange(len(poles)) + ~in_lower_half, None]
    lower_pole = np.where(in_lower_half, 0, -widths)
    upper_pole = np.where(in_lower_half, widths, 0)
    low = lower_pole
    high = upper_pole
    offsets = (lower_pole + upper_pole) / 2
    lower_mask = np.tri(len(poles))
    upper_mask = 1 - lower_mask

    for _ in range(_MAX_STEPS):
        gaps = shifted_poles - offsets[:, None]
        terms = squared_weights / gaps
        residual = 1 + terms.sum(axis=1)
        converged = np.abs(residual) <= 16 * _EPSILON * (1 + np.abs(terms).sum(axis=1))
        if converged.all():
            break
        low = np.where(residual < 0, offsets, low)
        high = np.where(residual > 0, offsets, high)

        slopes = terms / gaps
        lower_gap = lower_pole - offsets
        upper_gap = upper_pole - offsets
        lower = lower_gap * np.vecdot(slopes, lower_mask)
        upper = upper_gap * np.vecdot(slopes, upper_mask)
        quadratic = residual - lower - upper
        lower = lower * lower_gap
        upper = upper * upper_gap
        linear = quadratic * (lower_pole + upper_pole) + lower + upper
        constant = lower * upper_pole + upper * lower_pole
        sqrt_discriminant = np.sqrt(np.abs(linear * linear - 4 * quadratic * constant))
        with np.errstate(divide="ignore", invalid="ignore"):
            stable_forms = 2 * constant / (linear + sqrt_discriminant), (
                linear - sqrt_discriminant
            ) / (2 * quadratic)
        estimates = np.where(linear > 0, *stable_forms)
        estimates = np.where(
            (low < estimates) & (estimates < high), estimates, (low + high) / 2
        )
        offsets = np.where(converged, offsets, estimates)
    return gaps
