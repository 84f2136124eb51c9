"""Leading eigenvectors of a covariance matrix by contour integration.

The resolvent (V - z)^-1, integrated around an interval of the real line, is
the projector on the eigenvectors whose eigenvalues lie inside.  A few
quadrature points on a circle around the interval approximate it, a
Rayleigh-Ritz step extracts the eigenvectors, and repeating both sharpens
them.  Counting the negative pivots of V - s (its inertia) says how many
eigenvalues lie below s, so it finds the interval and proves that none in it
was missed.
"""

from __future__ import annotations

import numpy as np

POINTS = 8        # quadrature points on the upper half of the circle
ROUNDS = 60
ZERO = 1e-10      # eigenvalues below this share of the greatest one count as zero


def tridiagonal(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a symmetric tridiagonal matrix with the eigenvalues of ``v`` (Householder)."""
    a = v.copy()
    for k in range(len(a) - 2):
        u = a[k + 1:, k].copy()
        u[0] += np.copysign(np.linalg.norm(u), u[0])
        size = u @ u
        if size == 0:
            continue
        rest = a[k + 1:, k + 1:]
        p = rest @ u * (2 / size)
        q = p - u * (p @ u / size)
        rest -= np.outer(u, q) + np.outer(q, u)
        a[k + 1, k] -= 2 * u[0] * (u @ a[k + 1:, k]) / size
    return a.diagonal().copy(), a.diagonal(-1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, s: float) -> int:
    """How many eigenvalues exceed ``s``: the positive pivots of T - s, by Sylvester's law of inertia."""
    tiny = np.finfo(float).tiny ** 0.5
    found, pivot = 0, 1.0
    for d, b in zip((diagonal - s).tolist(), [0.0, *(beside * beside).tolist()]):
        pivot = d - b / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        found += pivot > 0
    return found


def _project(v: np.ndarray, low: float, high: float, block: np.ndarray) -> np.ndarray:
    """The part of ``block`` that lies in the eigenvectors between ``low`` and ``high``."""
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    centre, radius, out = (low + high) / 2, (high - low) / 2, np.zeros_like(block)
    for node, weight in zip(nodes, weights):
        turn = np.exp(0.5j * np.pi * (1 + node))
        solved = np.linalg.solve((centre + radius * turn) * np.eye(len(v)) - v, block.astype(complex))
        out += weight / 2 * (radius * turn * solved).real
    return out


def leading_components(v: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` greatest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns; fewer
    if the others are zero."""
    scale = float(np.trace(v)) if len(v) else 0.0
    if scale <= 0:
        return np.zeros(0), np.zeros((len(v), 0))
    v = (v + v.T) / (2 * scale)
    diagonal, beside = tridiagonal(v)
    low, high = 0.0, 1.0 + 1e-9  # no eigenvalue exceeds the trace
    top_low, top_high = low, high
    while top_high - top_low > 1e-3 * top_high:
        s = (top_low + top_high) / 2
        top_low, top_high = (s, top_high) if count_above(diagonal, beside, s) else (top_low, s)
    high, floor = top_high * (1 + 1e-3), ZERO * top_high
    k = min(k, count_above(diagonal, beside, floor))

    # An interval from below the k-th eigenvalue; ties and near ties with it come along.
    low, above = floor, high
    while count_above(diagonal, beside, low) > k and above - low > 1e-3 * above:
        s = (low + above) / 2
        low, above = (s, above) if count_above(diagonal, beside, s) >= k else (low, s)
    inside = count_above(diagonal, beside, low)
    rng, former = np.random.default_rng(0), np.inf
    block = rng.standard_normal((len(v), min(len(v), inside + max(8, inside // 2))))
    for _ in range(ROUNDS):
        block = np.linalg.qr(_project(v, low, high, block))[0]
        values, turns = np.linalg.eigh(block.T @ v @ block)
        block = block @ turns
        kept = np.argsort(-values)[:inside]
        missed = np.linalg.norm(v @ block[:, kept] - block[:, kept] * values[kept], axis=0).max()
        if missed < 1e-14 or (missed < 1e-11 and missed > former / 2):
            break
        if missed > former / 4:  # eigenvalues just outside slow it down: take them into the block
            more = min(len(v) - block.shape[1], block.shape[1])
            block = np.hstack([block, rng.standard_normal((len(v), more))])
        former = missed
    if missed > 1e-9 or (values > low - 1e-12).sum() < inside:
        raise ArithmeticError(f"{inside} eigenvalues lie above {low * scale}, but not all were found")
    kept = kept[:k]
    return values[kept] * scale, block[:, kept]
