"""Second stage of binning: merge prebins into a few monotonic buckets that maximise information value (IV).

The problem is the one stated in Navas-Palencia, "Optimal binning: mathematical programming formulation" (2020). With
a few dozen prebins per feature, dynamic programming solves it exactly, one feature per group.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoremill.functions.formulas import min_rows_for_share
from scoremill.operators.binning import MISSING_BUCKET
from scoremill.operators.features import CATEGORICAL
from scoremill.settings import DEFAULT_SETTINGS, Settings

# Merges whose information values differ by no more than this are treated as tied.
TIE_TOLERANCE = 1e-12


def merge_prebins(
    prebins_df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add each prebin's final ``bucket``. Intervals keep their order; categories are ordered by event rate.

    Missing values stay in bucket -1 and are excluded from the optimisation.
    """
    max_buckets = settings.max_buckets
    min_share = settings.min_bucket_share

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        sorted_rows = sorted(
            (row for row in rows if row["prebin"] != MISSING_BUCKET),
            key=_prebin_sort_key,
        )
        n, events = (
            np.array([row[name] for row in sorted_rows], dtype=np.int64)
            for name in ("n", "events")
        )
        cuts = best_cuts(
            n, events, max_buckets, min_rows_for_share(min_share, int(n.sum()))
        )
        bucket_by_prebin = {
            row["prebin"]: sum(cut <= index for cut in cuts)
            for index, row in enumerate(sorted_rows)
        }
        buckets = [bucket_by_prebin.get(row["prebin"], MISSING_BUCKET) for row in rows]
        return table.append_column("bucket", pa.array(buckets, pa.int32()))

    return prebins_df.groupBy("feature").applyInArrow(
        merge, prebins_df.schema.toNullable().add("bucket", "integer")
    )


def _prebin_sort_key(prebin: dict) -> tuple[Fraction, int]:
    event_rate = (
        Fraction(prebin["events"], prebin["n"])
        if prebin["kind"] == CATEGORICAL
        else Fraction(0)
    )
    return event_rate, prebin["prebin"]


def best_cuts(
    n: np.ndarray, events: np.ndarray, max_buckets: int, min_rows: int
) -> list[int]:
    """Return the optimal cut points: the index of the prebin that starts each bucket after the first.

    Every bucket needs at least ``min_rows`` rows and both classes, and event rates must be monotonic. Ties are broken
    by fewest buckets, then by lowest cut points. Return an empty list if no merge is feasible.
    """
    segment_iv, event_rate = _segment_stats(n, events, min_rows)
    searches = [
        (trend, _best_suffix_values(segment_iv, trend, max_buckets))
        for trend in (event_rate, -event_rate)
    ]
    target_iv = (
        max(
            suffix_iv[0].max() for _, suffix_ivs in searches for suffix_iv in suffix_ivs
        )
        - TIE_TOLERANCE
    )
    if target_iv == -np.inf:
        return []
    candidates = [
        _reconstruct_cuts(segment_iv, trend, suffix_ivs[:num_buckets], target_iv)
        for trend, suffix_ivs in searches
        for num_buckets in range(1, max_buckets + 1)
        if suffix_ivs[num_buckets - 1][0].max() >= target_iv
    ]
    return min(candidates, key=lambda cuts: (len(cuts), cuts))


def _segment_stats(
    n: np.ndarray, events: np.ndarray, min_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return IV (-inf if infeasible) and event rate matrices, where ``[i, j]`` is the bucket of prebins i to j - 1."""
    cum_rows, cum_events = (
        np.concatenate([[0], np.cumsum(counts)]) for counts in (n, events)
    )
    rows = cum_rows - cum_rows[:, None]
    bad = cum_events - cum_events[:, None]
    is_feasible = (rows >= min_rows) & (bad > 0) & (bad < rows)
    with np.errstate(divide="ignore", invalid="ignore"):
        good_share = (rows - bad) / (cum_rows[-1] - cum_events[-1])
        bad_share = bad / cum_events[-1]
        return (
            np.where(
                is_feasible,
                (good_share - bad_share) * np.log(good_share / bad_share),
                -np.inf,
            ),
            bad / rows,
        )


def _best_suffix_values(
    segment_iv: np.ndarray, trend: np.ndarray, max_buckets: int
) -> list[np.ndarray]:
    """Build the dynamic programming tables for a non-decreasing ``trend``.

    Entry ``[k][i, j]`` is the maximum total IV of bucket ``[i, j]`` plus k more buckets covering the remaining prebins.
    """
    base_case = np.full_like(segment_iv, -np.inf)
    base_case[:, -1] = segment_iv[:, -1]
    is_monotonic = trend[None, :, :] >= trend[:, :, None]
    suffix_ivs = [base_case]
    for _ in range(1, max_buckets):
        suffix_ivs.append(
            segment_iv
            + np.where(is_monotonic, suffix_ivs[-1][None, :, :], -np.inf).max(axis=2)
        )
    return suffix_ivs


def _reconstruct_cuts(
    segment_iv: np.ndarray,
    trend: np.ndarray,
    suffix_ivs: list[np.ndarray],
    target_iv: float,
) -> list[int]:
    """Recover the cut points from left to right, choosing the earliest cut that can still reach ``target_iv``."""
    cuts, start, min_trend = [], 0, -np.inf
    for suffix_iv in reversed(suffix_ivs[1:]):
        reachable_iv = np.where(trend[start] >= min_trend, suffix_iv[start], -np.inf)
        end = int(np.argmax(reachable_iv >= min(target_iv, reachable_iv.max())))
        target_iv = target_iv - segment_iv[start, end]
        min_trend = trend[start, end]
        start = end
        cuts.append(end)
    return cuts
