"""Singular values and right singular vectors of one small triangular matrix.

Householder reflections make the matrix bidiagonal.  The differential quotient-difference
algorithm with shifts (dqds) then finds the singular values, small ones as accurately as large
ones, and a twisted factorisation gives the vector of each.
"""

from __future__ import annotations

import numpy as np

_TINY = np.finfo(float).tiny
_EPS = np.finfo(float).eps
#: Squared singular values closer than this, in relation to their size, share one subspace.
CLOSE = 1e-6


def _reflector(x: np.ndarray) -> np.ndarray | None:
    """Unit normal of the reflection that turns `x` onto its first axis; None if it lies there."""
    if not np.any(x[1:]):
        return None
    x = x / np.abs(x).max()
    x[0] += np.copysign(np.linalg.norm(x), x[0])
    return x / np.linalg.norm(x)


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right factor of the bidiagonal form of a square matrix."""
    a, right = np.array(matrix, float), np.eye(len(matrix))
    for k in range(len(a)):
        w = _reflector(a[k:, k])
        if w is not None:
            a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        w = _reflector(a[k, k + 1:]) if k + 2 < len(a) else None
        if w is not None:
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ w, w)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One step of the algorithm, and a bound that the next shift may reach: at shift 0, the
    reciprocals of the running differences add up to the sum of all 1 / eigenvalue.  None if the
    shift was too large."""
    new_q, new_e, d, reciprocals = [], [], q[0] - shift, 0.0
    for i, off in enumerate(e):
        if d < 0:
            return None
        reciprocals += 1 / max(d, _TINY)
        new_q.append(d + off)
        ratio = q[i + 1] / max(new_q[-1], _TINY)
        new_e.append(off * ratio)
        d = d * ratio - shift
    if d < 0:
        return None
    return new_q + [d], new_e, 1 / (reciprocals + 1 / max(d, _TINY))


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, in falling order, by dqds."""
    found: list[float] = []
    parts = [((diagonal ** 2).tolist(), (above ** 2).tolist(), 0.0)]
    while parts:
        q, e, moved = parts.pop()
        while len(q) > 1:
            split = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= _EPS ** 2 * (moved + min(q[i], q[i + 1]))), None)
            if split is not None:
                parts.append((q[:split + 1], e[:split], moved))
                q, e = q[split + 1:], e[split + 1:]
                continue
            q, e, bound = _transform(q, e, 0.0)
            shifted = _transform(q, e, bound * (1 - 4 * len(q) * _EPS))
            if shifted is not None:
                q, e, moved = shifted[0], shifted[1], moved + bound * (1 - 4 * len(q) * _EPS)
        found.append(q[0] + moved)
    return np.sort(np.array(found))[::-1]


def _twisted(d: np.ndarray, low: np.ndarray, value: float) -> tuple[np.ndarray, float]:
    """Vector for an eigenvalue of L D L' (L unit lower bidiagonal), and the value's correction.

    One factorisation runs down, one up; they meet where the remainder is smallest, and from
    there the vector follows without cancellation."""
    n = len(d)
    safe = lambda x: x if abs(x) > _TINY else _TINY
    down, up = np.zeros(n), np.zeros(n)
    to_next, to_last = np.zeros(n), np.zeros(n)
    down[0], up[-1] = -value, d[-1] - value
    for i in range(n - 1):
        to_next[i] = d[i] * low[i] / safe(down[i] + d[i])
        down[i + 1] = to_next[i] * low[i] * down[i] - value
    for i in range(n - 2, -1, -1):
        ratio = d[i] / safe(d[i] * low[i] ** 2 + up[i + 1])
        to_last[i] = low[i] * ratio
        up[i] = up[i + 1] * ratio - value
    rest = down + up + value
    twist = int(np.argmin(np.abs(rest)))
    z = np.zeros(n)
    z[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        z[i] = -to_next[i] * z[i + 1]
    for i in range(twist, n - 1):
        z[i + 1] = -to_last[i] * z[i]
    size = z @ z
    return z / np.sqrt(size), rest[twist] / size


def _subspace(tridiagonal: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Orthonormal vectors for values too close to tell apart, by inverse iteration as a block."""
    n = len(tridiagonal)
    near = tridiagonal - (values.mean() + 1e-10 * values.max()) * np.eye(n)
    x = np.random.default_rng(29).standard_normal((n, len(values)))
    for _ in range(4):
        x = np.linalg.qr(np.linalg.solve(near, x))[0]
    _, turn = np.linalg.eigh(x.T @ tridiagonal @ x)
    return x @ turn[:, ::-1]


def right_singular(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of a square matrix, and a column for each.

    At most `count`, and none that rounding can't tell from zero."""
    scale = np.abs(matrix).max(initial=0.0)
    if scale == 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, above, right = bidiagonal(matrix / scale)
    # A vanishing diagonal entry would make L infinite; this moves no value by more than rounding does.
    diagonal = np.maximum(np.abs(diagonal), _EPS * np.abs(diagonal).max()) * np.where(diagonal < 0, -1, 1)
    values = squared_singular_values(diagonal, above)
    values = values[values > (len(matrix) * _EPS) ** 2 * 16 * values[0]]
    d, low = diagonal ** 2, above / diagonal[:-1]
    full = np.diag(diagonal) + np.diag(above, 1)
    vectors, at = [], 0
    while at < min(count, len(values)):
        end = at + 1
        while end < len(values) and values[end - 1] - values[end] < CLOSE * values[end - 1]:
            end += 1
        if end == at + 1:
            vector, correction = _twisted(d, low, values[at])
            if abs(correction) > 4 * _EPS * values[at]:
                vector, _ = _twisted(d, low, values[at] + correction)
            vectors.append(vector[:, None])
        else:
            vectors.append(_subspace(full.T @ full, values[at:end]))
        at = end
    kept = min(count, len(values))
    return values[:kept] * scale ** 2, (right @ np.hstack(vectors))[:, :kept]
