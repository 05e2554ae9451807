"""Prebinning with quantile sketches. Unlike the exact tree, this never shuffles a feature's distinct values."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, posexplode

from scoremill.functions.columns import event_flag
from scoremill.functions.formulas import min_rows_for_share
from scoremill.functions.sql_text import identifier, literal
from scoremill.operators.features import map_positions_to_features, stack
from scoremill.operators.numeric_prebins import CELLS, grow_trees, numeric_values
from scoremill.operators.tree import Cells
from scoremill.session import cached
from scoremill.settings import DEFAULT_SETTINGS, Settings
from scoremill.sources.tables import computed

# The sketch's rank error is at most the number of values divided by this.
SKETCH_ACCURACY = 4000


def _approx_quantiles(
    df: DataFrame, values: Mapping[str, str], num_bins: int
) -> DataFrame:
    # Thousands of probabilities parse much faster as a single string than as separate literals.
    probabilities_csv = literal(",".join(str(i / num_bins) for i in range(1, num_bins)))
    probabilities = f"CAST(split({probabilities_csv}, ',') AS array<double>)"
    stacked = stack(df, list(values.values()), "double")
    sketches = stacked.groupBy("position").agg(
        expr(
            f"sort_array(percentile_approx(value, {probabilities}, {SKETCH_ACCURACY}))"
        ).alias("cuts"),
        count("value").alias("n"),
        count("*").alias("n_rows"),
    )
    return map_positions_to_features(sketches, list(values))


def compute_quantile_cuts(
    df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the cut points that split each numeric feature into ``max_prebins`` equal-frequency bins.

    Returns ``feature, cut_no, cut_value, n``.
    """
    quantiles = _approx_quantiles(
        df, numeric_values(df, settings), settings.max_prebins
    )
    cuts = quantiles.select(
        "feature", "n", posexplode("cuts").alias("index", "cut_value")
    )
    return cuts.select("feature", (col("index") + 1).alias("cut_no"), "cut_value", "n")


def approx_numeric_prebins(
    df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    decimals: Mapping[str, int] | None = None,
    num_quantiles: int = 2000,
    even_cuts: int = 59,
) -> DataFrame:
    """Approximate ``numeric_prebins`` by splitting only near ``num_quantiles`` quantiles. The counts are still exact.

    ``even_cuts`` evenly spaced cuts are added to the tree's splits, giving the merge stage more candidates to
    compensate for the coarser grid.
    """
    values = numeric_values(df, settings, decimals)
    columns = (
        expr(f"{value} AS {identifier(feature)}") for feature, value in values.items()
    )
    with cached(
        df.select(event_flag(settings.label).alias(settings.label), *columns)
    ) as numeric_df:
        sketches = _approx_quantiles(
            numeric_df, {name: identifier(name) for name in values}, num_quantiles
        ).collect()
        grids = {
            sketch.feature: np.unique([*(sketch.cuts or []), np.inf])
            for sketch in sketches
        }
        min_leaf = min_rows_for_share(
            settings.min_prebin_share,
            max((sketch.n_rows for sketch in sketches), default=0),
        )
        cells = _count_on_grids(numeric_df, settings.label, grids)
        return computed(
            grow_trees(
                cells, list(grids), settings.max_prebins, max(min_leaf, 1), even_cuts
            )
        )


def _count_on_grids(
    numeric_df: DataFrame, label: str, grids: Mapping[str, np.ndarray]
) -> DataFrame:
    """Aggregate each feature into ``CELLS``: one per grid value, one per interval below it, one for missing values."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = {
            feature: _empty_cells(2 * len(grid) + 1) for feature, grid in grids.items()
        }
        for batch in batches:
            for feature, grid in grids.items():
                values, hist = (
                    batch[feature].to_numpy(zero_copy_only=False),
                    histograms[feature],
                )
                grid_index = np.searchsorted(grid, values)
                cell_index = 2 * grid_index + (
                    grid.take(grid_index, mode="clip") == values
                )
                np.fmin.at(hist.lowest, cell_index, values)
                np.fmax.at(hist.highest, cell_index, values)
                np.add.at(hist.n, cell_index, 1)
                np.add.at(hist.events, cell_index, batch[label].to_numpy())
        for position, hist in enumerate(histograms.values()):
            nonempty = np.flatnonzero(hist.n)
            arrays = {
                name: pa.array(column[nonempty], from_pandas=True)
                for name, column in hist._asdict().items()
            }
            yield pa.record_batch(
                {
                    "position": np.full(len(nonempty), position, np.int32),
                    **arrays,
                    "cell": nonempty,
                }
            )

    partial_df = numeric_df.mapInArrow(count_partition, f"{CELLS}, cell bigint")
    bounds = F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
    return partial_df.groupBy("position", "cell").agg(
        *bounds, F.sum("n").alias("n"), F.sum("events").alias("events")
    )


def _empty_cells(size: int) -> Cells:
    return Cells(
        np.full(size, np.nan),
        np.full(size, np.nan),
        np.zeros(size, np.int64),
        np.zeros(size, np.int64),
    )
