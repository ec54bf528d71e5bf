"""Singular values and right singular vectors of a small square matrix.

The matrix is brought to upper bidiagonal form by Householder reflections. Its singular values come from
the differential quotient-difference algorithm with shifts, which only adds, multiplies and divides positive
numbers and so keeps even the smallest ones accurate. Each singular vector then comes from a factorisation
twisted at the row where it solves the eigenvalue equation best.
"""

from __future__ import annotations

import math

import numpy as np

EPS = float(np.finfo(float).eps)
# Values whose relative distance is less count as close.
CLOSE = 1e-3


def bidiagonalise(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor V of ``a`` = U B V'."""
    a, n = np.array(a, dtype=float), len(a)
    right = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for k in range(n):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _pass(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One quotient-difference pass, which lowers all values by ``shift``; None if that exceeds the least one."""
    new_q, new_e, d = [], [], q[0] - shift
    for k in range(len(e)):
        if d < 0:
            return None
        total = d + e[k]
        new_q.append(total)
        ratio = q[k + 1] / total if total else 0.0
        new_e.append(e[k] * ratio)
        d = d * ratio - shift
    return ([*new_q, d], new_e) if d >= 0 else None


def _least_value_from_above(q: list[float], e: list[float]) -> float:
    """The lesser eigenvalue of the last two rows: never below the least one, and soon close to it."""
    a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
    half = (a - b) / 2
    greater = (a + b) / 2 + math.sqrt(half * half + c)
    return min((a * b - c) / greater if greater else 0.0, q[-1])


def squared_singular_values(q: list[float], e: list[float]) -> list[float]:
    """Squared singular values, greatest first, of a bidiagonal matrix with squares ``q`` and ``e`` of its entries."""
    found, blocks = [], [(q, e, 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        if len(q) == 1:
            found.append(q[0] + shifted)
            continue
        cuts = [k for k in range(len(e)) if e[k] <= EPS**2 * (shifted + min(q[k], q[k + 1]))]
        if cuts:
            k = cuts[-1]
            blocks += [(q[: k + 1], e[:k], shifted), (q[k + 1 :], e[k + 1 :], shifted)]
            continue
        near = max(_least_value_from_above(q, e), 0.0)
        for shift in (near * (1 - 1e-9), near * (1 - 1e-3), near / 2, 0.0):
            after = _pass(q, e, shift)
            if after:
                break
        blocks.append((*after, shifted + shift))
    return sorted(found, reverse=True)


class TwistedFactors:
    """B'B - value = N G N', factored from both ends towards the row where the last pivot is least.

    ``d`` and ``l`` are the factors of B'B = L D L'. Solving with N and G for that row alone gives the
    eigenvector without any subtraction.
    """

    def __init__(self, d: np.ndarray, l: np.ndarray, value: float):
        n = len(d)
        self.down, self.up, pivots_down, pivots_up = np.zeros(n - 1), np.zeros(n - 1), np.zeros(n), np.zeros(n)
        s, p, ends = np.zeros(n), np.zeros(n), np.zeros(n)
        s[0], p[-1] = -value, d[-1] - value
        for i in range(n - 1):
            s[i] += EPS**2 if s[i] + d[i] == 0 else 0.0
            pivots_down[i] = s[i] + d[i] or EPS**2
            self.down[i] = d[i] * l[i] / pivots_down[i]
            s[i + 1] = self.down[i] * l[i] * s[i] - value
        for i in range(n - 2, -1, -1):
            p[i + 1] += EPS**2 if d[i] * l[i] ** 2 + p[i + 1] == 0 else 0.0
            pivots_up[i + 1] = d[i] * l[i] ** 2 + p[i + 1] or EPS**2
            ratio = d[i] / pivots_up[i + 1]
            self.up[i] = l[i] * ratio
            p[i] = p[i + 1] * ratio - value
        ends[:] = s + p + value
        ends[-1] = s[-1] + d[-1]
        self.row = int(np.argmin(np.abs(ends)))
        self.pivots = np.concatenate((pivots_down[: self.row], [ends[self.row] or EPS**2], pivots_up[self.row + 1 :]))

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Unit vector along the solution of (B'B - value) x = ``rhs``."""
        x, r, n = rhs.copy(), self.row, len(rhs)
        for i in range(1, r + 1):
            x[i] -= self.down[i - 1] * x[i - 1]
        for i in range(n - 2, r - 1, -1):
            x[i] -= self.up[i] * x[i + 1]
        x /= self.pivots
        x /= np.abs(x).max()
        for i in range(r - 1, -1, -1):
            x[i] -= self.down[i] * x[i + 1]
        for i in range(r, n - 1):
            x[i + 1] -= self.up[i] * x[i]
        return x / np.linalg.norm(x)


def right_singular_vectors(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest ``most`` squared singular values of square ``a`` and, in columns, their right vectors.

    Values that are zero within rounding are left out. Vectors of values that lie close together are made
    orthogonal to each other by inverse iteration with the same factors.
    """
    top = np.abs(a).max(initial=0.0)
    if not top:
        return np.zeros(0), np.zeros((len(a), 0))
    diagonal, above, right = bidiagonalise(a / top)
    # Zeros on the diagonal would stop the quotients; what stands in for them is below rounding error.
    diagonal = np.where(np.abs(diagonal) < EPS**2, EPS**2, diagonal)
    values = np.array(squared_singular_values((diagonal**2).tolist(), (above**2).tolist()))
    values = values[values > values[0] * (8 * len(a) * EPS) ** 2][:most]
    vectors = np.zeros((len(a), len(values)))
    start = np.random.default_rng(0)
    for i, value in enumerate(values):
        factors = TwistedFactors(diagonal**2, above / diagonal[:-1], value)
        rhs = np.zeros(len(a))
        rhs[factors.row] = 1.0
        x = factors.solve(rhs)
        near = vectors[:, :i][:, values[:i] - value < CLOSE * values[:i]]
        for _ in range(4 if near.shape[1] else 0):
            x -= near @ (near.T @ x)
            if np.linalg.norm(x) < 0.5:
                x = start.standard_normal(len(a))
                x -= near @ (near.T @ x)
            x = factors.solve(x)
            x -= near @ (near.T @ x)
            x /= np.linalg.norm(x)
        vectors[:, i] = x
    return values * top * top, right @ vectors
