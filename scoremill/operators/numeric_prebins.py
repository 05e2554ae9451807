"""Prebinning of numeric features with one univariate decision tree per feature, exact at any data size.

A single pass counts rows and events per distinct value for all features, then each tree is fitted in one task. Features
with too many distinct values for one task are first pruned to their candidate split points, in parallel by band.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from scoremill.functions.columns import event_flag, number_sql
from scoremill.functions.formulas import min_rows_for_share
from scoremill.operators.binning import MISSING_BUCKET
from scoremill.operators.features import NUMERIC, features_of_kind, position_counts
from scoremill.operators.ordering import BAND
from scoremill.operators.tree import Cells, grow_tree, prune_split_candidates
from scoremill.session import cached
from scoremill.settings import DEFAULT_SETTINGS, Settings
from scoremill.sources.tables import arrow_schema, create_local_dataframe

PREBINS = (
    "feature string, kind string, prebin int, lower_bound double, upper_bound double, category string, "
    "n bigint, events bigint"
)
CELLS = "position int, lowest double, highest double, n bigint, events bigint"

# About 64 MB of counts, which one task searches in a second or two.
MAX_CELLS = 2_000_000


def numeric_values(
    rows: DataFrame, settings: Settings, decimals: Mapping[str, int] | None = None
) -> dict[str, str]:
    """Return a SQL expression for each numeric feature, rounding the features listed in ``decimals``."""
    values = {
        name: number_sql(name) for name in features_of_kind(rows, NUMERIC, settings)
    }
    decimal_places = {
        name: places for name, places in (decimals or {}).items() if name in values
    }
    return values | {
        name: f"round({values[name]}, {places})"
        for name, places in decimal_places.items()
    }


def numeric_prebins(
    rows: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    decimals: Mapping[str, int] | None = None,
    max_cells: int | None = None,
) -> DataFrame:
    """Return the decision tree intervals of every numeric feature as ``PREBINS``. Missing values go in prebin -1.

    ``max_cells`` limits the cells per task. It affects the number of passes over the counts, never the result.

    Pruning preserves the best split of every full segment. It can only miss a split where the minimum leaf size rules
    out part of a segment, i.e. ``min_leaf`` rows from a leaf boundary. Those ranks are protected from pruning in the
    next pass. Each pass finalises at least one more split, and two passes are usually enough.
    """
    values, max_cells = numeric_values(rows, settings, decimals), max_cells or MAX_CELLS
    features, prebins = list(values), {}
    with cached(value_cells(rows, values, settings)) as cells:
        summaries = _summarize_cells(cells, max_cells)
        min_leaf = max(
            min_rows_for_share(
                settings.min_prebin_share, summaries[0].total if summaries else 0
            ),
            1,
        )
        high_cardinality = [
            summary for summary in summaries if summary.distinct > max_cells
        ]
        # A segment keeps one or two dozen convex hull vertices, and every pass protects two ranks per leaf.
        num_segments = max(max_cells // 128, 1)
        radius = max_cells // (32 * settings.max_prebins)
        downsample = _make_cell_downsampler(
            cells, high_cardinality, num_segments, radius
        )
        protected = {
            summary.position: np.empty(0, np.int64) for summary in high_cardinality
        }
        pending = [summary.position for summary in summaries]
        while pending:
            fitted = sorted(
                grow_trees(
                    downsample(pending, protected),
                    features,
                    settings.max_prebins,
                    min_leaf,
                ).collect()
            )
            prebins |= {
                feature: list(leaves)
                for feature, leaves in groupby(fitted, itemgetter("feature"))
            }
            unprotected = {
                i: _unmarked_limits(
                    prebins[features[i]], min_leaf, protected[i], radius
                )
                for i in protected
            }
            protected = {
                position: np.union1d(protected[position], unprotected[position])
                for position in protected
            }
            pending = [
                position for position, limits in unprotected.items() if len(limits)
            ]
    return create_local_dataframe(
        rows.sparkSession,
        (leaf for leaves in prebins.values() for leaf in leaves),
        PREBINS,
    )


def value_cells(
    rows: DataFrame, values: Mapping[str, str], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one ``CELLS`` row per distinct value of each SQL expression in ``values``."""
    counts = position_counts(
        rows, list(values.values()), "double", event_flag(settings.label)
    )
    return counts.selectExpr(
        "position", "value AS lowest", "value AS highest", "n", "events"
    )


def grow_trees(
    cells: DataFrame,
    features: Sequence[str],
    max_leaves: int,
    min_leaf: int,
    even_cuts: int = 0,
) -> DataFrame:
    """Fit a tree per position in ``features``, each on a bounded number of ``CELLS``, and return ``PREBINS``.

    A cell with null bounds holds the missing values. ``even_cuts`` adds that many evenly spaced cuts to each tree.
    """
    schema = arrow_schema(PREBINS)

    def fit_prebins(table: pa.Table) -> pa.Table:
        shared = {"feature": features[table["position"][0].as_py()], "kind": NUMERIC}
        missing = table.filter(pc.is_null(table["lowest"])).to_pylist()
        prebins = [
            shared
            | {"prebin": MISSING_BUCKET, "n": cell["n"], "events": cell["events"]}
            for cell in missing
        ]
        if table.num_rows > len(missing):
            values = _cells_from_arrow(
                table.select(Cells._fields).drop_null().sort_by("lowest")
            )
            leaves = values.joined(
                np.union1d(
                    grow_tree(values, max_leaves, min_leaf), values.even_cuts(even_cuts)
                )
            )
            bounds = [None, *leaves.midpoints().tolist(), None]
            for index, (n, events) in enumerate(
                zip(leaves.n.tolist(), leaves.events.tolist(), strict=True)
            ):
                interval = {
                    "lower_bound": bounds[index],
                    "upper_bound": bounds[index + 1],
                }
                prebins.append(
                    shared | interval | {"prebin": index, "n": n, "events": events}
                )
        return pa.Table.from_pylist(prebins, schema)

    # Partition features round-robin. With so few groups, hashing would often send the largest ones to the same task.
    num_partitions = max(
        min(len(features), cells.sparkSession.sparkContext.defaultParallelism), 1
    )
    return (
        cells.repartitionById(num_partitions, "position")
        .groupBy("position")
        .applyInArrow(fit_prebins, PREBINS)
    )


def _summarize_cells(cells: DataFrame, max_cells: int) -> list[Row]:
    """Collect the ``total`` and non-null (``known``) row counts, ``distinct`` count and band ``limits`` per position.

    Band boundaries are sampled by hashing the values. This is deterministic and gives bands that average an eighth of
    ``max_cells``, regardless of the value distribution.
    """
    is_boundary = pmod(xxhash64("lowest"), lit(max(max_cells // 8, 1))) == 0
    summaries = cells.groupBy("position").agg(
        F.sum("n").alias("total"),
        expr("sum(if(lowest IS NULL, 0, n)) AS known"),
        count("lowest").alias("distinct"),
        sort_array(collect_list(when(is_boundary, col("lowest")))).alias("limits"),
    )
    return summaries.collect()


def _unmarked_limits(
    leaves: Sequence[Row], min_leaf: int, protected: np.ndarray, radius: int
) -> np.ndarray:
    offsets = np.array(
        [0, *accumulate(leaf.n for leaf in leaves if leaf.prebin != MISSING_BUCKET)]
    )
    ranks = np.concatenate([offsets[:-1] + min_leaf, offsets[1:] - min_leaf])
    return ranks[
        np.searchsorted(protected, ranks + radius, side="right")
        == np.searchsorted(protected, ranks - radius)
    ]


def _make_cell_downsampler(
    cells: DataFrame, high_cardinality: Sequence[Row], num_segments: int, radius: int
) -> Callable[[Sequence[int], Mapping[int, np.ndarray]], DataFrame]:
    """Build a function that maps positions and protected ranks to cells, pruning the ``high_cardinality`` features."""
    boundaries = {
        summary.position: np.array(summary.limits) for summary in high_cardinality
    }
    strides = {
        summary.position: summary.known // num_segments for summary in high_cardinality
    }

    def add_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for position in batch["position"].unique():
                group = batch.filter(pc.equal(batch["position"], position))
                yield group.append_column(
                    BAND,
                    pa.array(
                        np.searchsorted(boundaries[position.as_py()], group["lowest"])
                    ),
                )

    needs_pruning = col("position").isin(list(boundaries)) & col("lowest").isNotNull()

    def group_by_band(positions: Sequence[int]) -> GroupedData:
        to_prune = cells.filter(needs_pruning & col("position").isin(positions))
        return to_prune.mapInArrow(add_bands, f"{CELLS}, {BAND} bigint").groupBy(
            "position", BAND
        )

    offsets, running_counts = {}, defaultdict(int)
    for position, band, n in (
        sorted(group_by_band(list(boundaries)).sum("n").collect()) if boundaries else ()
    ):
        offsets[position, band] = running_counts[position]
        running_counts[position] += n

    def downsample(
        positions: Sequence[int], protected: Mapping[int, np.ndarray]
    ) -> DataFrame:
        def prune_band(table: pa.Table) -> pa.Table:
            pos = table["position"][0].as_py()
            band = table[BAND][0].as_py()
            candidates = prune_split_candidates(
                _cells_from_arrow(table.sort_by("lowest")),
                offsets[pos, band],
                strides[pos],
                protected[pos],
                radius,
            )
            return pa.table(
                {
                    "position": np.full(len(candidates.n), pos, np.int32),
                    **candidates._asdict(),
                }
            )

        unpruned = cells.filter(~needs_pruning & col("position").isin(positions))
        return (
            unpruned.unionByName(
                group_by_band(positions).applyInArrow(prune_band, CELLS)
            )
            if boundaries
            else unpruned
        )

    return downsample


def _cells_from_arrow(columns: pa.Table) -> Cells:
    return Cells(*(columns[name].to_numpy() for name in Cells._fields))
