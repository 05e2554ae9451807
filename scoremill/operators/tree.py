"""The part of tree prebinning that runs inside a task, on one feature's aggregated counts."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

# Gains that are this close in floating point are compared again as exact fractions.
_TIE_TOLERANCE = 1e-9


class Cells(NamedTuple):
    """Consecutive stretches of a feature's values, ascending, with their counts. Cuts fall between cells."""

    lowest: np.ndarray
    highest: np.ndarray
    n: np.ndarray
    events: np.ndarray

    def joined(self, cuts: np.ndarray) -> "Cells":
        """Merge neighbours, so that a new cell starts only at the indexes in ``cuts``."""
        starts = np.concatenate([[0], cuts]).astype(np.int64)
        ends = np.append(starts[1:], len(self.n)) - 1
        sums = (np.add.reduceat(counts, starts) for counts in (self.n, self.events))
        return Cells(self.lowest[starts], self.highest[ends], *sums)

    def midpoints(self) -> np.ndarray:
        """The cut between each cell and the next. Where no double lies between them, it is the upper value."""
        below, above = self.highest[:-1], self.lowest[1:]
        middle = below / 2 + above / 2
        return np.where(middle > below, middle, above)

    def even_cuts(self, count: int) -> np.ndarray:
        """Up to ``count`` cuts that divide the rows as evenly as the cells allow."""
        rows, _ = self.cumulative()
        cuts = np.searchsorted(rows, np.linspace(0, rows[-1], count + 2)[1:-1])
        return cuts[cuts < len(self.n)]

    def cumulative(self) -> tuple[np.ndarray, np.ndarray]:
        """The rows and events below each index, from 0 to the number of cells."""
        return np.concatenate([[0], np.cumsum(self.n)]), np.concatenate(
            [[0], np.cumsum(self.events)]
        )


def grow_tree(cells: Cells, max_leaves: int, min_leaf: int) -> np.ndarray:
    """The ascending cuts of a tree that always takes the split that lowers Gini impurity most, the lowest on a tie."""
    rows, events = cells.cumulative()
    offers = []
    cuts = []
    new_leaves = [(0, len(cells.n))]
    while len(cuts) + 1 < max_leaves:
        for start, end in new_leaves:
            if best := _find_best_split(rows, events, start, end, min_leaf):
                offers.append((*best, start, end))
        if not offers:
            break
        offers.sort(key=lambda offer: (offer[0], -offer[1]))
        _, cut, start, end = offers.pop()
        cuts.append(cut)
        new_leaves = [(start, cut), (cut, end)]
    return np.array(sorted(cuts), dtype=np.int64)


def _find_best_split(
    rows: np.ndarray, events: np.ndarray, start: int, end: int, min_leaf: int
) -> tuple[Fraction, int] | None:
    first = int(np.searchsorted(rows, rows[start] + min_leaf, side="left"))
    stop = int(np.searchsorted(rows, rows[end] - min_leaf, side="right"))
    if first >= stop:
        return None
    size = int(rows[end] - rows[start])
    hits = int(events[end] - events[start])
    left = rows[first:stop] - rows[start]
    left_hits = events[first:stop] - events[start]
    gains = (left_hits * float(size) - left * float(hits)) ** 2 / (
        left * (float(size) - left)
    )
    if not gains.any():
        return None

    def exact_gain(index: int) -> Fraction:
        below = int(left[index])
        hits_below = int(left_hits[index])
        return Fraction(
            (hits_below * size - below * hits) ** 2, size * below * (size - below)
        )

    best = max(
        np.flatnonzero(gains >= gains.max() * (1 - _TIE_TOLERANCE)).tolist(),
        key=exact_gain,
    )
    return exact_gain(best), first + best


def prune_split_candidates(
    cells: Cells, rows_before: int, stride: int, marks: np.ndarray, reach: int
) -> Cells:
    """Merge cells between which the tree cannot cut.

    A split's gain is convex in the point (rows below, events below), so the best cut of any stretch is a corner of that
    stretch's convex hull. Stretches end every ``stride`` rows, and every cut within ``reach`` rows of one of the sorted
    ``marks`` is kept. Marks count rows from the feature's lowest value, ``rows_before`` of them before ``cells``.
    """
    rows, events = cells.cumulative()
    rows += rows_before
    previous, following = rows[:-2], rows[2:]
    near_mark = np.searchsorted(
        marks, following + reach, side="right"
    ) > np.searchsorted(marks, previous - reach)
    fixed = np.concatenate(
        [[True], near_mark | (following // stride > previous // stride), [True]]
    )
    corners = np.union1d(
        _upper_hull(rows, events, fixed), _upper_hull(rows, -events, fixed)
    )
    return cells.joined(corners[1:-1])


def _upper_hull(x: np.ndarray, y: np.ndarray, fixed: np.ndarray) -> np.ndarray:
    """The ``fixed`` points and, between each two of them, the corners of the upper convex hull."""
    kept = np.arange(len(x))
    while True:
        run, rise = np.diff(x[kept]), np.diff(y[kept])
        stays = fixed[kept]
        stays[1:-1] |= rise[:-1] * run[1:] > rise[1:] * run[:-1]
        if stays.all():
            return kept
        kept = kept[stays]
