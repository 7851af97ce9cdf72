"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of a shifted symmetric matrix has the eigenvalues 1 and -1:
1 where the matrix lies above the shift. It gives projectors on two invariant
subspaces, in which the problem is solved again until each subspace holds one
eigenvalue. Polar factors come from the dynamically weighted Halley iteration,
in the form that needs only QR factorisations.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(np.float64).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, which is its sign."""
    size = len(a)
    x = a / np.linalg.norm(a)
    # A lower bound of the smallest singular value; a too small one costs one or two more steps.
    low = _EPS / 4
    for _ in range(30):
        squared = low * low
        d = np.cbrt(4 * (1 - squared) / (squared * squared))
        root = np.sqrt(1 + d)
        p = root + np.sqrt(8 - 4 * d + 8 * (2 - squared) / (squared * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        factors = np.linalg.qr(np.concatenate((np.sqrt(r) * x, np.eye(size))))[0]
        new = q / r * x + (p - q / r) / np.sqrt(r) * factors[:size] @ factors[size:].T
        new = (new + new.T) / 2
        change = np.abs(new - x).max()
        x, low = new, min(1.0, low * (p + q * squared) / (1 + r * squared))
        if low > 1 - 1e-12 and change < 1e-8:
            break
    return x


def _shifts(a: np.ndarray):
    """Places to cut the spectrum, the likeliest first; some eigenvalues lie on either side of the mean."""
    diagonal = np.diag(a)
    yield np.median(diagonal)
    yield diagonal.mean()
    yield from diagonal.mean() + np.linalg.norm(a - diagonal.mean() * np.eye(len(a))) * np.linspace(-0.5, 0.5, 42)


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of two invariant subspaces; None if all eigenvalues are equal."""
    size, scale = len(a), np.linalg.norm(a)
    spread = np.linalg.norm(a - np.trace(a) / size * np.eye(size))
    if spread <= size * _EPS * scale:
        return None
    for shift in _shifts(a):
        sign = polar_factor(a - shift * np.eye(size))
        above = int(round((size + np.trace(sign)) / 2))
        # An eigenvalue on the shift itself has no sign; another shift separates it.
        if not 0 < above < size or np.linalg.norm(sign @ sign - np.eye(size)) > 1e-8:
            continue
        upper = (np.eye(size) + sign) / 2
        # The longest columns span the subspace; a second pass removes what rounding left of the other one.
        longest = np.argsort(-np.diag(upper), kind="stable")[:above]
        basis = np.linalg.qr(upper @ np.linalg.qr(upper[:, longest])[0], mode="complete")[0]
        left, right = basis[:, :above], basis[:, above:]
        if np.linalg.norm(right.T @ a @ left) <= 100 * size * _EPS * scale:
            return left, right
    return None


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order, and the unit eigenvectors as columns."""
    done, waiting = [], [np.eye(len(a))] if len(a) else []
    while waiting:
        basis = waiting.pop()
        inner = basis.T @ a @ basis
        parts = _split((inner + inner.T) / 2) if basis.shape[1] > 1 else None
        if parts:
            waiting += [basis @ part for part in parts]
        else:
            done.append(basis)
    vectors = np.concatenate(done, axis=1) if done else np.zeros((0, 0))
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
