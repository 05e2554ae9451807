"""Shared steps of the similarity joins: deduplicate rows into points, partition them into regions, and compare pairs.

* A *point* represents a group of equivalent rows. It has ``features``, a row count (``copies``), and a ``node``, the
  minimum id in the group.
* A *member* is a point assigned to a region. Regions overlap, so members carry ``marks``, and a pair is counted only in
  a region where its members share no mark. Every pair has one such region, which gives exact link counts without
  materializing pairs.
* The ``load`` of a point is 1, or more if its features are large. The total load per task is bounded.
* An *oversized region* exceeds that bound and cannot be reduced by splitting. Its *core* consists of points so close to
  its centre that they must all be linked. Their links are counted without comparison, and they share a mark in every
  region.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from scoremill.llm.components import connected_components
from scoremill.llm.scratch import Scratch
from scoremill.llm.spread import salted_join
from scoremill.llm.words import group_indices

NO_SIDE = -1
_BYTES_PER_LOAD = 16 << 10
_SLICE_LOAD = 4096
_CORE_SAMPLE = 64
_WORTHWHILE_SHARE = 0.9
_SLAB_CELLS = 1 << 22

Subregion = (
    tuple[int, np.ndarray, np.ndarray | int]
    | tuple[int, np.ndarray, np.ndarray | int, np.ndarray]
)
SplitFn = Callable[[pa.Table, pa.Table], Iterable[Subregion]]
"""Takes a region's sample and a batch of its members. Yields (subregion id, member indices, sides) for each subregion;
members on the same side are compared in another region. If members have a ``weight``, each tuple also includes their
weight multipliers for that subregion."""

CompareFn = Callable[[pa.Table], np.ndarray]
"""Takes points and returns their symmetric adjacency matrix."""

CoreFn = Callable[[pa.Table, pa.Table], np.ndarray]
"""Takes an oversized region's sample and a batch of its members. Returns a mask of those in the sample-defined core."""


def distinct_points(rows: DataFrame) -> DataFrame:
    """Deduplicate ``rows`` (id, point, features, self_linked, ...) by ``point``, dropping rows where it is null."""
    first_values = [
        first(name).alias(name) for name in rows.columns if name not in ("id", "point")
    ]
    by_point = rows.where(col("point").isNotNull()).groupBy("point")
    points = by_point.agg(
        F.min("id").alias("node"), count("*").alias("copies"), *first_values
    )
    return points.withColumn(
        "load", expr(f"1 + length(features) div {_BYTES_PER_LOAD}")
    )


def mark_earlier_regions(members: DataFrame) -> DataFrame:
    """Mark each member with its point's lower region ids, so a pair is counted only in its first shared region."""
    membership = struct(
        "region",
        *(name for name in members.columns if name not in ("region", "point", "marks")),
    )
    memberships = members.groupBy("point").agg(
        sort_array(collect_set(membership)).alias("places")
    )
    exploded = memberships.selectExpr(
        "point", "places.region AS regions", "posexplode(places) AS (number, place)"
    )
    return exploded.selectExpr("point", "place.*", "slice(regions, 1, number) AS marks")


def subdivide(
    members: DataFrame,
    points: DataFrame,
    split_fn: SplitFn,
    region_size: int,
    sample_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Split the regions of ``members`` (region, point, load, marks) until they fit ``region_size`` or stop shrinking.

    All eligible regions are split together, one level per iteration. The result includes each region's ``region_load``.
    Members from an earlier split carry their parent region's load in ``parent_load``.
    """
    has_shrunk = col("parent_load").isNull() | (
        col("region_load") <= _WORTHWHILE_SHARE * col("parent_load")
    )
    needs_split = (col("region_load") > region_size) & has_shrunk
    if "parent_load" not in members.columns:
        members = members.withColumn("parent_load", lit(None).cast("long"))
    leaf_dfs = []
    while True:
        members = scratch.table(members)
        region_loads = members.groupBy("region").agg(F.sum("load").alias("region_load"))
        members = scratch.table(
            salted_join(members, region_loads, ["region"], "point").where(
                "region_load > load"
            )
        )
        leaf_dfs.append(members.where(~needs_split).drop("parent_load"))
        if members.where(needs_split).isEmpty():
            return reduce(DataFrame.unionByName, leaf_dfs)
        members = _split_once(members.where(needs_split), points, split_fn, sample_size)


def in_sample(sample_size: int) -> Column:
    """Return a predicate that selects a hash-based sample of each region, with a load of about ``sample_size``."""
    return pmod(xxhash64("region", "point"), "region_load") < sample_size


def member_slice_id() -> Column:
    """Return a member's slice id when its region is hash-partitioned into task-sized slices."""
    return pmod(xxhash64("point"), _slice_count())


def all_slice_ids() -> Column:
    """Return an array of all slice ids in a region."""
    return sequence(lit(0), _slice_count() - 1)


def _slice_count() -> Column:
    return ceil(col("region_load") / _SLICE_LOAD)


def _slices_with_sample(
    members: DataFrame, points: DataFrame, sample_size: int
) -> PandasCogroupedOps:
    """Partition each region into task-sized slices and cogroup every slice with the same sample of the region.

    A region within both the slice and sample limits is its own sample and is shuffled once; see ``_sorted_sample``.
    """
    members = members.drop("load").join(points, "point")
    sliced = members.withColumn("slice", member_slice_id())
    large_regions = members.where(col("region_load") > min(sample_size, _SLICE_LOAD))
    sample = large_regions.where(in_sample(sample_size)).withColumn(
        "slice", explode(all_slice_ids())
    )
    return sliced.groupBy("region", "slice").cogroup(
        sample.toDF(*sample.columns).groupBy("region", "slice")
    )


def _sorted_sample(part: pa.Table, sample: pa.Table, sample_size: int) -> pa.Table:
    """Return the region sample for the slice ``part``, sorted so its order does not depend on partitioning."""
    is_own_sample = len(part) and part["region_load"][0].as_py() <= min(
        sample_size, _SLICE_LOAD
    )
    return (part if is_own_sample else sample).sort_by("point")


def _split_once(
    members: DataFrame, points: DataFrame, split_fn: SplitFn, sample_size: int
) -> DataFrame:
    weight_cols = ["weight"] if "weight" in members.columns else []

    def assign_subregions(part: pa.Table, sample: pa.Table) -> pa.Table:
        sample = _sorted_sample(part, sample, sample_size)
        if len(part) and len(sample):
            children = list(split_fn(sample, part))
        else:
            children = [(0, np.arange(len(part)), NO_SIDE, np.ones(len(part)))]
        rows, child, side = np.hstack(
            [
                np.stack(np.broadcast_arrays(idx, n, sides))
                for n, idx, sides, *_ in children
            ]
        )
        assigned = part.select(
            ["region", "point", "load", "marks", "region_load"]
        ).take(rows)
        assigned = assigned.append_column("child", pa.array(child)).append_column(
            "side", pa.array(side)
        )
        if weight_cols:
            factors = np.concatenate([child_factors for *_, child_factors in children])
            assigned = assigned.append_column(
                "weight", pa.array(part["weight"].to_numpy()[rows] * factors)
            )
        return assigned

    schema = "region long, point binary, load long, marks array<long>, region_load long, child long, side long"
    by_slice = _slices_with_sample(members, points, sample_size)
    return by_slice.applyInArrow(
        assign_subregions, f"{schema}, weight double" if weight_cols else schema
    ).selectExpr(
        "xxhash64(region, child) AS region",
        "point",
        "load",
        f"if(side = {NO_SIDE}, marks, array_append(marks, xxhash64(region, 'side', side))) AS marks",
        "region_load AS parent_load",
        *weight_cols,
    )


def link_rows(
    rows: DataFrame,
    points: DataFrame,
    members: DataFrame,
    compare_fn: CompareFn,
    core_fn: CoreFn,
    region_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Add n_links and component_id to ``rows`` (id, point, ...) by comparing points in each ``subdivide`` region."""
    cores = scratch.table(
        _find_cores(members.where(col("region_load") > region_size), points, core_fn)
    )
    tile_links = _compare_tiles(tiles(members, points, cores, region_size), compare_fn)
    links = scratch.table(tile_links.unionByName(_links_in_cores(cores)))
    external_counts = links.groupBy("point", "node").agg(
        F.sum("n_links").alias("outside")
    )
    external_counts = external_counts.join(
        connected_components(links, scratch), "node", "left"
    ).drop("node")
    linked_points = points.join(external_counts, "point", "left").selectExpr(
        "point",
        "coalesce(outside, 0) + if(self_linked, copies - 1, 0) AS n_links",
        "coalesce(component, node) AS component_id",
    )
    joined = salted_join(
        rows, linked_points.where("n_links > 0"), ["point"], "id", "left"
    ).drop("point")
    singleton_defaults = {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": coalesce("component_id", "id"),
    }
    return joined.withColumns(singleton_defaults)


def _find_cores(
    oversized_regions: DataFrame, points: DataFrame, core_fn: CoreFn
) -> DataFrame:
    """Return (point, node, copies, core) per core point, choosing the largest region's core if it is in several."""

    def filter_core_members(part: pa.Table, sample: pa.Table) -> pa.Table:
        sample = _sorted_sample(part, sample, _CORE_SAMPLE)
        in_core = (
            core_fn(sample, part)
            if len(part) and len(sample)
            else np.zeros(len(part), bool)
        )
        return part.select(["point", "node", "copies", "region", "region_load"]).filter(
            in_core
        )

    return (
        _slices_with_sample(oversized_regions, points, _CORE_SAMPLE)
        .applyInArrow(
            filter_core_members,
            "point binary, node long, copies long, region long, region_load long",
        )
        .groupBy("point", "node", "copies")
        .agg(
            xxhash64(F.max(struct("region_load", "region")), lit("core")).alias("core")
        )
    )


def _links_in_cores(cores: DataFrame) -> DataFrame:
    totals = cores.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("node").alias("parent")
    )
    return salted_join(cores, totals, ["core"], "point").selectExpr(
        "point", "node", "total - copies AS n_links", "parent"
    )


def tiles(
    members: DataFrame, points: DataFrame, cores: DataFrame, region_size: int
) -> DataFrame:
    """Replicate each member, with its features and ``slice``, for every ``other_slice`` it must be compared with.

    The largest core in an oversized region gets the last slices, which are compared only with the remaining slices.
    """
    members = members.join(cores.select("point", "core"), "point", "left")
    loads = (
        members.where("core IS NOT NULL")
        .groupBy("region", "region_load", "core")
        .agg(F.sum("load").alias("load"))
    )
    loads = loads.where(f"region_load > {region_size} OR load = region_load")
    largest_cores = loads.groupBy("region").agg(
        F.max(struct("load", "core")).alias("largest")
    )
    core_load = coalesce("largest.load", lit(0))
    in_core = col("core") == col("largest.core")
    core_slices, outer_slices = (
        ceil(load / region_size) for load in (core_load, col("region_load") - core_load)
    )
    point_hash = xxhash64("point")
    return (
        salted_join(members, largest_cores, ["region"], "point", "left")
        .where(outer_slices > 0)
        .withColumn("marks", array_compact(array_append("marks", col("core"))))
        .withColumn(
            "slice",
            when(in_core, outer_slices + pmod(point_hash, core_slices)).otherwise(
                pmod(point_hash, outer_slices)
            ),
        )
        .withColumn(
            "partners",
            when(in_core, outer_slices).otherwise(outer_slices + core_slices),
        )
        .select("region", "point", "marks", "slice", "partners")
        .join(points, "point")
        .withColumn("other_slice", explode(sequence(lit(0), col("partners") - 1)))
        .drop("partners")
    )


def _compare_tiles(members: DataFrame, compare_fn: CompareFn) -> DataFrame:
    """Return (point, node, n_links, parent) for each linked point in each tile (pair of slices).

    The parent is the minimum node reachable within the tile.
    """

    def compute_tile_links(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        marks = tile["marks"].to_numpy(zero_copy_only=False)
        _, mark_counts = np.unique(np.concatenate(marks), return_counts=True)
        counted_elsewhere = mark_counts.max(initial=1) == len(tile)
        adjacency = (
            np.zeros((len(tile), len(tile)), bool)
            if counted_elsewhere
            else compare_fn(tile)
        )
        np.fill_diagonal(adjacency, False)
        linked_idx = np.flatnonzero(adjacency.any(axis=0))
        tile = tile.take(linked_idx)
        adjacency = adjacency[np.ix_(linked_idx, linked_idx)]
        count_mask = adjacency & (intersection_sizes(list(marks[linked_idx])) == 0)
        count_mask &= (
            tile["other_slice"].to_numpy()[:, None] == tile["slice"].to_numpy()
        )
        cols = {
            "n_links": count_mask @ tile["copies"].to_numpy(),
            "parent": tile["node"].take(component_labels(adjacency)),
        }
        return pa.table({"point": tile["point"], "node": tile["node"], **cols})

    return (
        members.withColumns(
            {
                "low": least("slice", "other_slice"),
                "high": greatest("slice", "other_slice"),
            }
        )
        .groupBy("region", "low", "high")
        .applyInArrow(
            compute_tile_links, "point binary, node long, n_links long, parent long"
        )
    )


def component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the lowest row index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def intersection_sizes(
    sets: Sequence[np.ndarray], other_sets: Sequence[np.ndarray] = ()
) -> np.ndarray:
    """Compute pairwise intersection sizes between ``sets`` and ``other_sets``.

    Without ``other_sets``, the sets are compared with each other and the diagonal is not meaningful. Sizes are computed
    by multiplying incidence matrices, one chunk of columns at a time to bound memory use.
    """
    all_sets = [*sets, *other_sets]
    result = np.zeros((len(sets), len(other_sets) or len(sets)), np.int64)
    if not all_sets:
        return result
    _, element_ids, element_counts = np.unique(
        np.concatenate(all_sets), return_inverse=True, return_counts=True
    )
    is_shared = element_counts > 1
    rows = group_indices(np.array([len(elements) for elements in all_sets]))[
        is_shared[element_ids]
    ]
    columns = (np.cumsum(is_shared) - 1)[element_ids[is_shared[element_ids]]]
    chunk_width = max(min(_SLAB_CELLS // len(all_sets), is_shared.sum()), 1)
    for start in range(0, is_shared.sum(), chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        chunk = np.zeros((len(all_sets), chunk_width), np.float32)
        chunk[rows[in_chunk], columns[in_chunk] - start] = 1
        result += (chunk[: len(sets)] @ chunk[-result.shape[1] :].T).astype(np.int64)
    return result
