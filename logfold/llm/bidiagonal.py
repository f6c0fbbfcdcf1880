"""Singular values and right singular vectors of a small triangular matrix.

Householder reflections make the matrix bidiagonal. The differential quotient
difference algorithm with shifts (dqds) finds the singular values to high
relative accuracy, and a twisted factorisation at each value gives its vector.
"""

from __future__ import annotations

import math

import numpy as np

EPS = np.finfo(float).eps
CLOSE = 1e-3  # vectors of values within this relative distance are made orthogonal


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper off-diagonal of B, and V with matrix = U B V' for some orthogonal U."""
    m = matrix.astype(float).copy()
    n = m.shape[1]
    right = np.eye(n)
    for k in range(n):
        v = _reflector(m[k:, k])
        m[k:, k:] -= np.outer(2 * v, v @ m[k:, k:])
        if k + 2 < n:
            v = _reflector(m[k, k + 1:])
            m[k:, k + 1:] -= np.outer(m[k:, k + 1:] @ v, 2 * v)
            right[:, k + 1:] -= np.outer(right[:, k + 1:] @ v, 2 * v)
    return np.diag(m).copy(), np.diag(m, 1).copy(), right


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection leaves only the first entry of x."""
    v = x.copy()
    v[0] += math.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size else v


def _blocks(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Ranges between off-diagonal entries that are nothing beside the matrix."""
    cuts = [0, *(np.flatnonzero(np.abs(b) <= EPS * max(np.abs(a).max(), np.abs(b).max(initial=0))) + 1), len(a)]
    return list(zip(cuts[:-1], cuts[1:], strict=True))


def _shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds step; None if the shift is above the smallest value."""
    new_q, new_e, d = [], [], q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        new_q.append(d + e[i])
        ratio = q[i + 1] / new_q[i]
        new_e.append(e[i] * ratio)
        d = d * ratio - shift
    return None if d < 0 else ([*new_q, d], new_e)


def squared_values(q: np.ndarray, e: np.ndarray) -> list[float]:
    """The squared singular values of a bidiagonal matrix from the squares of its entries, which are above zero."""
    open_blocks, found = [(q.tolist(), e.tolist(), 0.0)], []
    while open_blocks:
        q, e, total = open_blocks.pop()
        while len(q) > 1:
            small = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS * EPS * (total + q[i + 1]) or e[i] < 1e-300), None)
            if small is not None:
                open_blocks.append((q[:small + 1], e[:small], total))
                q, e = q[small + 1:], e[small + 1:]
                continue
            # the smaller value of the last two rows is close to the smallest of all, from either side
            top, low, off = q[-2] + e[-1], q[-1], e[-1] * q[-1]
            half = (top - low) / 2
            shift = max(0.0, low - off / (abs(half) + math.sqrt(half * half + off)) if half >= 0 else top - off / (abs(half) + math.sqrt(half * half + off)))
            step = _shifted(q, e, shift)
            while step is None:
                shift = shift / 2 if shift > EPS * min(q) else 0.0
                step = _shifted(q, e, shift)
            (q, e), total = step, total + shift
        found.append(q[0] + total)
    return sorted(found, reverse=True)


def _twisted(a: np.ndarray, b: np.ndarray, value: float, others: list[np.ndarray]) -> np.ndarray:
    """The unit vector of a squared singular value, orthogonal to `others`.

    The matrix B'B - value is factorised from the top and from the bottom. Where
    the two meet with the smallest remainder, both halves of the vector start.
    """
    n, d, low = len(a), a * a, b / a[:-1]
    tiny = np.finfo(float).tiny
    down, up = np.zeros(n), np.zeros(n)
    lower, upper = np.zeros(max(n - 1, 0)), np.zeros(max(n - 1, 0))
    down[0], up[-1] = -value, d[-1] - value
    for i in range(n - 1):
        lower[i] = d[i] * low[i] / (d[i] + down[i] or tiny)
        down[i + 1] = lower[i] * low[i] * down[i] - value
    for i in range(n - 2, -1, -1):
        ratio = d[i] / (d[i] * low[i] ** 2 + up[i + 1] or tiny)
        upper[i] = low[i] * ratio
        up[i] = up[i + 1] * ratio - value
    best = None
    for twist in np.argsort(np.abs(down + up + value), kind="stable"):
        z = np.zeros(n)
        z[twist] = 1
        for i in range(twist - 1, -1, -1):
            z[i] = -lower[i] * z[i + 1]
        for i in range(twist + 1, n):
            z[i] = -upper[i - 1] * z[i - 1]
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in others:
                z -= (z @ other) * other
        left = np.linalg.norm(z)
        if best is None or left > best[0]:
            best = left, z / (left or 1)
        if left > 0.1:  # otherwise nearly a combination of the others: start elsewhere
            break
    return best[1]


def leading_directions(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values and their right vectors (as columns), without those that are zero to rounding."""
    if not matrix.any():
        return np.zeros(0), np.zeros((matrix.shape[1], 0))
    scale = np.abs(matrix).max()
    a, b, right = bidiagonalise(matrix / scale)
    size = max(np.abs(a).max(), np.abs(b).max(initial=0))
    a = np.where(np.abs(a) < EPS * size, EPS * size, a)  # no division by zero; changes the matrix by its rounding
    found = []
    for start, end in _blocks(a, b):
        found += [(value, start, end) for value in squared_values(a[start:end] ** 2, b[start:end - 1] ** 2)]
    found = sorted(found, key=lambda x: (-x[0], x[1]))[:most]
    found = [x for x in found if math.sqrt(x[0]) > len(a) * EPS * math.sqrt(found[0][0])]
    vectors: list[np.ndarray] = []
    for i, (value, start, end) in enumerate(found):
        near = [vectors[j][start:end] for j in range(i)
                if found[j][1] == start and found[j][0] - value <= CLOSE * found[j][0]]
        z = np.zeros(len(a))
        z[start:end] = _twisted(a[start:end], b[start:end - 1], value, near)
        vectors.append(z)
    return scale * np.sqrt([x[0] for x in found]), right @ np.array(vectors).T
