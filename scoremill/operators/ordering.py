"""Exact running totals and ranks over more rows than one task can sort.

A window over a whole table, or over one large group, runs in a single task. This module splits the sort order into
*bands*: small, contiguous ranges. Rows are only sorted within a band, and only per-band totals are combined.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    floor,
    lit,
    shiftright,
    spark_partition_id,
)

from scoremill.session import checkpoint_reliably

BAND = "band"


def band_by_width(counts: DataFrame, value: str, width: float) -> DataFrame:
    """Assign equal-width bands. This needs no pass over the data, and suits values of known range and precision."""
    return counts.withColumn(BAND, floor(col(value) / width))


def band_by_range(
    counts: DataFrame, value: str, by: Sequence[str] = (), max_rows: int | None = 2**17
) -> DataFrame:
    """Assign bands of at most ``max_rows`` rows, regardless of skew. Rows must be unique on ``by`` and ``value``.

    Without ``max_rows``, each sorted partition is one band. Range partitioning samples its boundaries, so the result is
    checkpointed: recomputing it could move rows between bands.
    """
    band = (
        expr(f"monotonically_increasing_id() div {max_rows}")
        if max_rows
        else spark_partition_id()
    )
    return checkpoint_reliably(
        counts.repartitionByRange(*by, value)
        .sortWithinPartitions(*by, value)
        .withColumn(BAND, band)
    )


def running_totals(
    banded: DataFrame,
    value: str,
    measures: Sequence[str],
    by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Add ``running_<measure>``, the inclusive cumulative sum ordered by ``value``, and ``total_<measure>``.

    Each band is prefixed with a temporary offset row holding the sum of all preceding bands, so a window within the
    band yields the running total of the whole group.
    """
    sort_order = desc if descending else asc
    group_window = Window.partitionBy(*by).orderBy(sort_order(BAND))
    preceding_bands = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_bands = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_offsets = (
        banded.groupBy(*by, BAND)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *by,
            BAND,
            lit(True).alias("is_opening"),
            *(F.sum(name).over(all_bands).alias(f"total_{name}") for name in measures),
            *(F.sum(name).over(preceding_bands).alias(name) for name in measures),
        )
    )
    running_window = (
        Window.partitionBy(*by, BAND)
        .orderBy(desc_nulls_last("is_opening"), sort_order(value))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        banded.unionByName(band_offsets, allowMissingColumns=True)
        .withColumns(
            {f"running_{name}": F.sum(name).over(running_window) for name in measures}
            | {
                f"total_{name}": F.max(f"total_{name}").over(running_window)
                for name in measures
            }
        )
        .filter(col("is_opening").isNull())
        .drop("is_opening")
    )


@dataclass(frozen=True, order=True)
class _Stretch:
    """A histogram bucket: the ``size`` rows of a group with values from ``lowest`` to ``highest`` inclusive."""

    group: int
    lowest: int
    highest: int
    size: int

    def covers(self, other: "_Stretch") -> bool:
        return self.group == other.group and self.lowest <= other.lowest <= self.highest


class RankSearch:
    """Finds the values at given ranks of a 64-bit integer column, without sorting or shuffling its rows.

    Uses radix selection: each pass builds a histogram of about two thousand buckets, then narrows the search to the
    bucket containing the rank. Uniformly distributed values, such as hashes, take two passes for a million rows and
    four for a trillion; the worst case is six. ``group`` must have low cardinality, such as a binary label.
    """

    SLICE_BITS = 11

    def __init__(
        self, rows: DataFrame, value: Column, group: Column | None = None
    ) -> None:
        group = lit(0) if group is None else group
        self._rows = rows.select(
            group.alias("group"), value.cast("bigint").alias("value")
        )
        self._coarse = self._slices(self._rows, 64 - self.SLICE_BITS)
        self.sizes: dict[int, int] = {}
        for bucket in self._coarse:
            self.sizes[bucket.group] = self.sizes.get(bucket.group, 0) + bucket.size

    def values_at(self, ranks: Iterable[tuple[int, int]]) -> dict[tuple[int, int], int]:
        """Return the value at each ``(group, rank)``. The lowest value in a group has rank 1."""
        matches = {
            (group, rank): self._holding(
                rank, (bucket for bucket in self._coarse if bucket.group == group)
            )
            for group, rank in ranks
        }
        while unresolved := {
            bucket for bucket, _ in matches.values() if bucket.lowest < bucket.highest
        }:
            sub_buckets = self._subdivide(unresolved)
            for target, (bucket, rank) in matches.items():
                if bucket in unresolved:
                    matches[target] = self._holding(
                        rank, filter(bucket.covers, sub_buckets)
                    )
        return {target: bucket.lowest for target, (bucket, _) in matches.items()}

    def _subdivide(self, buckets: set[_Stretch]) -> list[_Stretch]:
        filters = [
            (col("group") == b.group) & col("value").between(b.lowest, b.highest)
            for b in sorted(buckets)
        ]
        max_width = max(bucket.highest - bucket.lowest for bucket in buckets)
        return self._slices(
            self._rows.filter(reduce(or_, filters)),
            max(max_width.bit_length() - self.SLICE_BITS, 0),
        )

    @staticmethod
    def _slices(rows: DataFrame, width_bits: int) -> list[_Stretch]:
        grouped = rows.groupBy("group", shiftright("value", width_bits).alias("slice"))
        histogram = grouped.agg(F.min("value"), F.max("value"), count("*")).drop(
            "slice"
        )
        return [_Stretch(*row) for row in sorted(histogram.collect())]

    @staticmethod
    def _holding(rank: int, buckets: Iterable[_Stretch]) -> tuple[_Stretch, int]:
        """Return the bucket containing ``rank`` and the relative rank within that bucket."""
        for bucket in buckets:
            if 1 <= rank <= bucket.size:
                return bucket, rank
            rank -= bucket.size
        raise IndexError("a rank lies outside its group")
