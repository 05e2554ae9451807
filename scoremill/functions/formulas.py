"""Formulas shared by fitted models and column expressions."""

import math
from collections.abc import Callable
from fractions import Fraction
from typing import TypeVar

Counts = TypeVar("Counts")

# Additive smoothing for class counts, so that a single-class bucket still has a finite weight of evidence.
SMOOTHING = 0.0001


def to_exact_fraction(share: float) -> Fraction:
    """Convert a float to a fraction using its decimal form (1/5 for 0.2) rather than its binary approximation."""
    return Fraction(str(share))


def min_rows_for_share(share: float, total: int) -> int:
    """Return the minimum row count that is at least ``share`` of ``total``."""
    return math.ceil(to_exact_fraction(share) * total)


def woe_and_iv_part(
    events: Counts,
    non_events: Counts,
    total_events: Counts,
    total_non_events: Counts,
    log: Callable[[Counts], Counts],
) -> tuple[Counts, Counts]:
    """Return a bucket's weight of evidence (WoE) and its contribution to the feature's information value (IV).

    A positive WoE means below-average risk. The counts may be NumPy arrays or Spark columns; pass the matching
    natural logarithm function as ``log``.
    """
    good_share = (non_events + SMOOTHING) / (total_non_events + 2 * SMOOTHING)
    bad_share = (events + SMOOTHING) / (total_events + 2 * SMOOTHING)
    woe = log(good_share / bad_share)
    return woe, (good_share - bad_share) * woe
