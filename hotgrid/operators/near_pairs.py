"""Counting pairs of locations within a distance without visiting every pair.

One side is cut into thin strips by y, each sorted by x. Within a strip, a circle
around a location of the other side covers a run of locations: those in the middle
lie inside whatever their y, so their weights are added up as one difference of
running totals, and only those near the ends of the run are tested one by one.
The strips get thinner as locations get denser, so the work for a location grows
with the square root of the number of its neighbours.
"""

from __future__ import annotations

import math

import numpy as np

# Locations tested one by one at a time, at most.
TESTED = 1_000_000


def _half_chord(radius: float, dy: np.ndarray) -> np.ndarray:
    """Half the width of a circle at height ``dy``; 0 above its top."""
    return np.sqrt(np.maximum(radius - dy, 0)) * np.sqrt(radius + dy)


def _spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, position) for every position from starts[row] to before ends[row]."""
    n = ends - starts
    rows = np.repeat(np.arange(len(n)), n)
    return rows, np.arange(len(rows)) + np.repeat(starts - np.cumsum(n) + n, n)


def weight_within(a: np.ndarray, aw: np.ndarray, b: np.ndarray, bw: np.ndarray, d: float) -> int:
    """Sum of aw * bw over all pairs with sqrt(dx^2 + dy^2) <= d, for rows (x, y) and whole weights."""
    if not len(a) or not len(b):
        return 0
    # Rounding cannot move a pair across this margin, so only pairs inside it need the exact test.
    slack = 1e-9 * d + 1e-15 * max(np.abs(a).max(), np.abs(b).max()) + 1e-150
    inner, outer = max(min(d - slack, 1e150), 0.0), d + slack
    by_y = np.argsort(a[:, 1])
    (ax, ay), aw = a[by_y].T.copy(), aw[by_y]
    strip = max(16, 2 * math.isqrt(len(b)))
    by_y = np.argsort(b[:, 1])
    by_y = by_y[np.lexsort((b[by_y, 0], np.arange(len(b)) // strip))]
    (bx, by), bw = b[by_y].T.copy(), bw[by_y]
    total = 0
    for s in range(0, len(b), strip):
        xs, ys, ws = bx[s : s + strip], by[s : s + strip], bw[s : s + strip]
        low, high, sums = ys.min(), ys.max(), np.concatenate([[0], np.cumsum(ws)])
        first, last = np.searchsorted(ay, low - outer, "left"), np.searchsorted(ay, high + outer, "right")
        for i in range(first, last, TESTED // strip + 1):
            own = slice(i, min(last, i + TESTED // strip + 1))
            x, y, w = ax[own], ay[own], aw[own]
            reach = _half_chord(outer, np.maximum(np.maximum(low - y, y - high), 0))
            far = np.maximum(np.abs(y - low), np.abs(y - high))
            start, end = np.searchsorted(xs, x - reach, "left"), np.searchsorted(xs, x + reach, "right")
            sure = _half_chord(inner, far)
            sure_start = np.clip(np.searchsorted(xs, x - sure, "left"), start, end)
            sure_end = np.where(far < inner, np.clip(np.searchsorted(xs, x + sure, "right"), sure_start, end), sure_start)
            total += int(w @ (sums[sure_end] - sums[sure_start]))
            for row, at in (_spans(start, sure_start), _spans(sure_end, end)):
                dx, dy = x[row] - xs[at], y[row] - ys[at]
                near = np.sqrt(dx * dx + dy * dy) <= d
                total += int(w[row[near]] @ ws[at[near]])
    return total
