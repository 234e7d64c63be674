"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of a shifted matrix has eigenvalue 1 where the matrix lies above the shift and -1
where it lies below, so it gives projectors onto two invariant subspaces. Each is split again until
it holds one component, or components of equal variance.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor by dynamically weighted Halley steps (QDWH), each one QR.

    Weights follow a lower bound of the smallest singular value, relative to the largest; starting
    it at rounding level is safe for any matrix and costs at most seven steps.
    """
    n = len(a)
    x, low = a / np.linalg.norm(a), EPS / n
    eye = np.eye(n)
    for _ in range(12):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square ** 2)
        root = np.sqrt(1 + d)
        p = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        both = np.linalg.qr(np.vstack([np.sqrt(r) * x, eye]))[0]
        new = q / r * x + (p - q / r) / np.sqrt(r) * both[:n] @ both[n:].T
        low, change, x = min(1.0, low * (p + q * square) / (1 + r * square)), np.linalg.norm(new - x), (new + new.T) / 2
        if 1 - low < 8 * EPS and change < n * 1e-8:
            break
    return x


def _bases(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the subspaces with eigenvalue 1 and -1; None if one of them is empty."""
    n = len(factor)
    above = round((n + np.trace(factor)) / 2)
    if not 0 < above < n:
        return None
    basis = np.random.default_rng(0).standard_normal((n, n))
    for _ in range(3):  # the first pass finds the subspaces, the others take off its rounding errors
        moved = factor @ basis
        basis = np.linalg.qr(np.hstack([(basis + moved)[:, :above], (basis - moved)[:, above:]]))[0]
    return basis[:, :above], basis[:, above:]


def _split(a: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Two invariant subspaces, from the first of several shifts that separates them cleanly. A
    shift next to an eigenvalue doesn't; None if no shift does, as the variances are equal."""
    n, best = len(a), (np.inf, None)
    centre, spread = np.trace(a) / n, np.linalg.norm(a - np.trace(a) / n * np.eye(n)) / np.sqrt(n)
    if spread <= n * EPS * scale:
        return None
    for shift in (np.median(np.diag(a)), *(centre + spread * np.array([0, 0.11, -0.13, 0.37, -0.41, 0.73, -0.79]))):
        shifted = a - shift * np.eye(n)
        if not shifted.any():
            continue
        found = _bases(polar_factor(shifted))
        if found is None:
            continue
        left = np.abs(found[0].T @ a @ found[1]).max()
        if left < best[0]:
            best = left, found
        if left <= 4 * EPS * scale:
            break
    return best[1]


def components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and unit eigenvectors as columns. Each
    vector's largest entry is positive, so the signs don't depend on rounding."""
    scale = np.linalg.norm(a)
    pending, done = [np.eye(len(a))], []
    while pending:
        basis = pending.pop()
        part = basis.T @ a @ basis
        found = _split((part + part.T) / 2, scale) if basis.shape[1] > 1 else None
        if found:
            pending += [basis @ f for f in found]
        else:
            done.append(basis)
    vectors = np.hstack(done) if done else np.empty((0, 0))
    vectors = vectors @ (3 * np.eye(len(a)) - vectors.T @ vectors) / 2  # exact orthogonality, to rounding
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    values, vectors = values[order], vectors[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(a))]) if len(a) else 1
    return values, vectors * signs
