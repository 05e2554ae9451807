"""Near-duplicate embedding detection using a forest of random-projection spill trees.

Each node splits its vectors along a random direction, and vectors close to the split go to both children. Vectors that
share a leaf in any tree are compared exactly, so false negatives are possible but false positives are not.

Splits separate more pairs where the data is dense and the trees are deep. Each vector therefore has a ``weight`` per
leaf: the probability that a neighbor at the similarity threshold reaches the same leaf. Trees are added for vectors
whose weights fall short of the target recall, until none remain or a brute-force comparison of the rest is cheaper.

Splits that would separate a dense cluster of near-duplicates in the node's sample are rejected, so the cluster is
linked exactly. By the triangle inequality, vectors within half the threshold angle of its center are all linked to
each other, so only the vectors farther out need to be compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    xxhash64,
)
from pyspark.sql.types import FloatType

from scoremill.errors import InputError
from scoremill.llm import regions
from scoremill.llm.cells import pack_cells, unpack_cells
from scoremill.llm.scratch import Scratch, materialize
from scoremill.llm.spread import salted_join
from scoremill.llm.words import group_indices
from scoremill.sources.tables import arrow_schema, computed

_NUM_CANDIDATE_DIRECTIONS = 8
_MIN_SPLIT_SIZE = 16
_DENSE_LINK_THRESHOLD = 16
_ROUNDING_TOLERANCE = 1e-9
_MIN_REGION_ID = -(2**63)
_NODE_SCHEMA = "direction array<double>, cut double, middle double, variance double"
_DEVIATIONS = np.linspace(-8, 8, 1601)
_NORMAL_CDF = np.array([NormalDist().cdf(deviation) for deviation in _DEVIATIONS])


@dataclass(frozen=True)
class ForestConfig:
    """Configuration for the random-projection forest.

    ``spill`` is the overlap on each side of a split, in units of the typical projected distance between two vectors at
    the threshold. Splits are fitted on about ``sample_size`` of a node's vectors and then applied to all of them.
    """

    min_trees: int = 8
    recall: float = 0.99
    spill: float = 0.25
    leaf_size: int = 384
    sample_size: int = 2048
    seed: int = 0

    def trees(self, n_vectors: int, threshold: float) -> int:
        """Estimate the number of trees needed to find a pair exactly at the threshold with probability ``recall``.

        Deeper trees separate more pairs, so the estimate grows with the data. It assumes uniformly distributed vectors;
        more trees are added later for clustered ones.
        """
        normal, spill_width = NormalDist(), 2 * self.spill
        density = 2 * normal.pdf(0) * _cosine_to_distance(threshold)
        p_separated = density * (
            normal.pdf(spill_width) - spill_width * normal.cdf(-spill_width)
        )
        shrink_factor = max(2 / (1 + density * self.spill), 1.1)
        p_same_leaf = (1 - p_separated) ** math.log(
            max(2 * n_vectors / self.leaf_size, 1), shrink_factor
        )
        required_trees = (
            math.log1p(-self.recall) / math.log1p(-p_same_leaf)
            if p_same_leaf < 1
            else 1
        )
        return max(self.min_trees, math.ceil(required_trees))


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Link ``embeddings`` (vec_id, embedding) whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per vector: vec_id, n_links, component_id (the smallest vec_id in its connected component) and kept
    (true when vec_id equals component_id).

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links. Vectors of different
    dimensions never link; identical vectors always do. Rows with a null id are dropped. Rows that share an id count as
    separate vectors but form one graph node. Other columns are ignored. The result does not depend on partitioning.
    """
    if not 0 < threshold <= 1 or not 0 < forest.recall < 1:
        raise InputError(
            "threshold must be above 0 and at most 1, and recall between 0 and 1"
        )
    is_float32 = (
        getattr(embeddings.schema["embedding"].dataType, "elementType", None)
        == FloatType()
    )
    dtype = np.float32 if is_float32 else np.float64
    splitter = _Splitter(forest, threshold, dtype)

    def compute_links(tile: pa.Table) -> np.ndarray:
        vectors = _scaled_vectors(tile, dtype)
        gram = vectors @ vectors.T
        linked = np.triu(
            gram / np.sqrt(np.outer(gram.diagonal(), gram.diagonal())) >= threshold
        )
        return linked | linked.T

    def compute_core_mask(sample: pa.Table, members: pa.Table) -> np.ndarray:
        center = np.median(_unit_vectors(sample, dtype), axis=0)
        half_angle_cosine = math.sqrt((1 + threshold) / 2)
        return _unit_vectors(members, dtype) @ center > (
            half_angle_cosine + _ROUNDING_TOLERANCE
        ) * math.hypot(*center)

    with Scratch(embeddings.sparkSession) as scratch:
        rows = scratch.table(_as_points(embeddings, dtype))
        points = scratch.table(regions.distinct_points(rows))
        leaves = scratch.table(
            regions.mark_earlier_regions(_assign_leaves(points, splitter, scratch))
        )
        linked = regions.link_rows(
            rows.select("id", "point"),
            points,
            leaves,
            compute_links,
            compute_core_mask,
            forest.leaf_size,
            scratch,
        )
        linked = linked.selectExpr(
            "id AS vec_id", "n_links", "component_id", "id = component_id AS kept"
        )
        return materialize(linked, "similar-vectors")


def _as_points(embeddings: DataFrame, dtype: type) -> DataFrame:
    """Encode embeddings as (id, features, point, self_linked), with a null point for zero or invalid vectors."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["embedding"]).fill_null(0).to_numpy()
            values = (
                batch["embedding"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .astype(dtype)
            )
            row_indices = group_indices(sizes)
            is_valid = np.zeros(len(batch), bool)
            is_valid[row_indices[values != 0]] = True
            is_valid[row_indices[~np.isfinite(values)]] = False
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "features": pc.if_else(is_valid, pack_cells(values, sizes), None),
                }
            )

    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS embedding"
    )
    encoded = vectors.where("id IS NOT NULL").mapInArrow(
        encode_batches, "id long, features binary"
    )
    return encoded.selectExpr(
        "*", "unhex(md5(features)) AS point", "true AS self_linked"
    )


def _assign_leaves(
    points: DataFrame, splitter: "_Splitter", scratch: Scratch
) -> DataFrame:
    """Assign each point to leaves in as many trees as it needs, and return the members that may have a link.

    A point's ``cover`` is the negative log probability that a neighbor is in none of its leaves. The search for a pair
    stops as soon as either point has enough coverage, so each point gets half of the allowed false negative rate.
    """
    forest = splitter.forest
    min_coverage = -math.log((1 - forest.recall) / 2)
    empty_marks = array().cast("array<long>").alias("marks")
    # Sum as decimals so the result does not depend on row order.
    coverage_gain = expr(
        f"double(sum(CAST(-log1p(-least(weight, {1 - _ROUNDING_TOLERANCE})) AS decimal(12, 9)))) AS gained"
    )
    pending = points.selectExpr(
        "point", "load", "length(features) AS width", "0D AS cover", "0L AS n_leaves"
    )
    uncovered_points = points
    n_pending = points.count()
    n_trees = 0
    leaf_dfs = []
    while True:
        first_tree = n_trees + 1
        n_trees = n_trees + forest.trees(n_pending, splitter.threshold)
        members = _split_roots(uncovered_points, first_tree, n_trees, splitter).select(
            "*", empty_marks
        )
        leaves = regions.subdivide(
            members,
            points,
            splitter.split,
            forest.leaf_size,
            forest.sample_size,
            scratch,
        )
        leaf_dfs.append(leaves.drop("weight"))

        # A point that was isolated in every tree has no leaves, so the inner join drops it.
        pending = pending.join(
            leaves.groupBy("point").agg(coverage_gain, count("*").alias("added")),
            "point",
        )
        pending = pending.withColumns(
            {"cover": expr("cover + gained"), "n_leaves": expr("n_leaves + added")}
        )
        pending = scratch.table(
            pending.where(col("cover") < min_coverage).drop("gained", "added")
        )
        n_pending, pending_load, avg_leaves = pending.agg(
            count("*"), F.sum("load"), avg("n_leaves")
        ).first()
        # Brute force shuffles a point once per slice; each leaf shuffles it at least twice (routing and comparison).
        if not n_pending or pending_load / forest.leaf_size <= 2 * avg_leaves:
            break
        uncovered_points = scratch.table(
            uncovered_points.join(pending, "point", "left_semi")
        )

    leaves = reduce(DataFrame.unionByName, leaf_dfs)
    is_oversized = col("region_load") > forest.leaf_size
    linked_members = _filter_linked_members(
        leaves.where(~is_oversized), points, splitter.threshold, splitter.dtype
    )
    leaves = linked_members.select("*", empty_marks).unionByName(
        _merge_oversized_leaves(leaves.where(is_oversized), scratch)
    )
    # Use the lowest region ids: they get no marks, which would otherwise be shuffled to every tile.
    brute_force_members = pending.select(
        (lit(_MIN_REGION_ID) + col("width")).alias("region"),
        "point",
        "load",
        empty_marks,
    )
    return (
        leaves.unionByName(_with_region_load(brute_force_members))
        if n_pending
        else leaves
    )


def _split_roots(
    points: DataFrame, first_tree: int, last_tree: int, splitter: "_Splitter"
) -> DataFrame:
    """Split the roots of trees ``first_tree`` to ``last_tree``, returning (region, point, load, parent_load, weight).

    All roots for a given ``width`` contain the same points. Each root's splits are therefore fitted once, and each
    slice of points is shuffled once and cogrouped with the splits of all trees.
    """
    node_schema = (
        "region long, width int, region_load long, position long, " + _NODE_SCHEMA
    )
    member_schema = "region long, child long, point binary, load long, region_load long, weight double"
    node_arrow_schema = arrow_schema(node_schema)
    member_arrow_schema = arrow_schema(member_schema)

    def build_tree(sample: pa.Table) -> pa.Table:
        [root] = (
            sample.select(["region", "width", "region_load"]).slice(0, 1).to_pylist()
        )
        nodes = enumerate(splitter.grow(sample.sort_by("point")))
        return pa.Table.from_pylist(
            [{**root, "position": i, **node._asdict()} for i, node in nodes],
            node_arrow_schema,
        )

    def route_points(point_slice: pa.Table, nodes: pa.Table) -> pa.Table:
        if not len(point_slice):
            return member_arrow_schema.empty_table()
        vectors = _unit_vectors(point_slice, splitter.dtype)
        assignments = []
        for region, tree in nodes.sort_by("position").to_pandas().groupby("region"):
            leaves, weights = zip(
                *splitter.route(tree.itertuples(), vectors), strict=True
            )
            indices = np.concatenate(leaves)
            child_ids = group_indices(np.array([len(leaf) for leaf in leaves]))
            passthrough_columns = (
                point_slice.select(["point", "load", "region_load"])
                .take(indices)
                .columns
            )
            columns = [
                np.full(len(indices), region),
                child_ids,
                *passthrough_columns,
                np.concatenate(weights),
            ]
            assignments.append(pa.table(columns, schema=member_arrow_schema))
        return pa.concat_tables(assignments)

    forest = splitter.forest
    n_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = points.selectExpr("point", "load", "features", "length(features) AS width")
    # This has only one row per distinct vector dimension, regardless of the number of vectors.
    load_by_width = computed(
        points.groupBy("width").agg(F.sum("load").alias("region_load"))
    )
    roots = load_by_width.withColumn(
        "tree", explode(sequence(lit(first_tree), lit(last_tree)))
    )
    roots = roots.select(
        xxhash64(lit(forest.seed), "tree", "width").alias("region"),
        "width",
        "region_load",
    )

    oversized_members = points.join(
        broadcast(roots.where(col("region_load") > forest.leaf_size)), "width"
    )
    nodes = (
        oversized_members.where(regions.in_sample(forest.sample_size))
        .groupBy("region")
        .applyInArrow(build_tree, node_schema)
    )
    # Append a fallback leaf after each root's nodes, so a root without a sample gets a single-leaf tree.
    nodes = nodes.unionByName(roots, allowMissingColumns=True)
    # Node replication grows with the data, so spread it across all tasks, not just the few that built a tree.
    nodes = nodes.repartition(n_partitions, "region", "position").withColumn(
        "slice", explode(regions.all_slice_ids())
    )
    slices = points.join(broadcast(load_by_width), "width").withColumn(
        "slice", regions.member_slice_id()
    )
    by_slice = slices.groupBy("width", "slice").cogroup(nodes.groupBy("width", "slice"))
    return by_slice.applyInArrow(route_points, member_schema).selectExpr(
        "xxhash64(region, child) AS region",
        "point",
        "load",
        "region_load AS parent_load",
        "weight",
    )


def _filter_linked_members(
    leaves: DataFrame, points: DataFrame, threshold: float, dtype: type
) -> DataFrame:
    """Keep the members that meet the threshold with another member of their leaf. Each leaf must fit in one task.

    Deduplicating pairs across leaves takes several shuffles, so unlinked members are filtered out first. A linked pair
    remains in every leaf it shares, so link counts are unaffected.
    """

    def filter_leaf(leaf: pa.Table) -> pa.Table:
        vectors = _unit_vectors(leaf, dtype)
        is_similar = vectors @ vectors.T >= threshold - _ROUNDING_TOLERANCE
        np.fill_diagonal(is_similar, False)
        return leaf.drop_columns("features").filter(is_similar.any(axis=1))

    members = leaves.drop("marks")
    by_leaf = members.join(points.select("point", "features"), "point").groupBy(
        "region"
    )
    return by_leaf.applyInArrow(filter_leaf, members.schema)


def _merge_oversized_leaves(leaves: DataFrame, scratch: Scratch) -> DataFrame:
    """Merge oversized leaves with the same minimum point, to avoid comparing a dense cluster once per tree.

    Points are hashes, so as in MinHash, the probability that two leaves merge equals their Jaccard similarity. Pairs
    that shared a leaf still share one after the merge.
    """
    if leaves.isEmpty():
        return leaves.limit(0)
    cluster_ids = leaves.groupBy("region").agg(xxhash64(F.min("point")).alias("crowd"))
    members = salted_join(leaves, cluster_ids, ["region"], "point")
    return _with_region_load(
        scratch.table(
            members.selectExpr("crowd AS region", "point", "load", "marks").distinct()
        )
    )


def _with_region_load(members: DataFrame) -> DataFrame:
    return salted_join(
        members,
        members.groupBy("region").agg(F.sum("load").alias("region_load")),
        ["region"],
        "point",
    )


def _cosine_to_distance(cosine: float) -> float:
    """Convert a cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * cosine)


def _scaled_vectors(points: pa.Table, dtype: type) -> np.ndarray:
    """Decode vectors as doubles. Scaling each by a power of two is exact and keeps its squared norm in range."""
    vectors = (
        unpack_cells(points["features"], dtype)
        .reshape(len(points), -1)
        .astype(np.float64)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _unit_vectors(points: pa.Table, dtype: type) -> np.ndarray:
    vectors = _scaled_vectors(points, dtype)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _must_link_matrix(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Return the symmetric matrix of pairs no split may separate: all links of the sample's high-degree vectors."""
    linked = sample @ sample.T >= threshold
    is_dense = linked.sum(axis=1) > _DENSE_LINK_THRESHOLD
    return linked & (is_dense[:, None] | is_dense)


def _choose_split(
    sample: np.ndarray, must_link: np.ndarray, margin: float, rng: np.random.Generator
) -> tuple[np.ndarray, float] | None:
    """Return a direction and cut point, or None if every split separates a must-link pair or prunes too few pairs.

    Picks the highest-variance random direction that has a valid cut, then the cut that leaves the fewest candidate
    pairs. That cut is the median of a smooth distribution, and avoids dense clusters of near-duplicates.
    """
    directions = rng.standard_normal((_NUM_CANDIDATE_DIRECTIONS, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    constrained = np.flatnonzero(must_link.any(axis=1))
    neighbors = must_link[np.ix_(constrained, constrained)]
    for direction in directions[np.argsort(-(sample @ directions.T).var(axis=0))]:
        projections = sample @ direction
        order = np.argsort(projections)
        sorted_projections = projections[order]
        cuts = (sorted_projections[1:] + sorted_projections[:-1]) / 2
        n_left = np.searchsorted(sorted_projections, cuts + margin, "right")
        n_left_only = np.searchsorted(sorted_projections, cuts - margin)
        max_neighbor_projection = np.full(len(sample), -np.inf)
        max_neighbor_projection[constrained] = np.where(
            neighbors, projections[constrained], -np.inf
        ).max(axis=1, initial=-np.inf)
        running_max = np.maximum.accumulate(
            np.append(-np.inf, max_neighbor_projection[order])
        )
        pair_counts = np.where(
            running_max[n_left_only] > cuts + margin,
            np.inf,
            n_left**2 + (len(sample) - n_left_only) ** 2,
        )
        if pair_counts.min() < 0.9 * len(sample) ** 2:
            return direction, cuts[pair_counts.argmin()]
    return None


class _Node(NamedTuple):
    """A split at ``cut`` along ``direction``, or a leaf if ``direction`` is None.

    ``middle`` and ``variance`` are the mean and variance of the sample's signed distances from the cut.
    """

    direction: np.ndarray | None = None
    cut: float = 0.0
    middle: float = 0.0
    variance: float = 0.0


@dataclass(frozen=True)
class _Tree:
    """A spill tree. ``apart`` is the typical projected distance between two vectors at the similarity threshold."""

    apart: float
    margin: float

    def grow(
        self,
        sample: np.ndarray,
        must_link: np.ndarray,
        samples_per_leaf: float,
        rng: np.random.Generator,
    ) -> Iterator[_Node]:
        """Build the tree and yield its nodes in preorder. Deterministic for a given ``sample`` and ``rng``."""
        if len(sample) <= samples_per_leaf or not (
            split := _choose_split(sample, must_link, self.margin, rng)
        ):
            yield _Node()
            return
        direction, cut = split
        signed_distances = sample @ direction - cut
        yield _Node(direction, cut, signed_distances.mean(), signed_distances.var())
        for sign in (1, -1):
            in_child = sign * signed_distances <= self.margin
            yield from self.grow(
                sample[in_child],
                must_link[in_child][:, in_child],
                samples_per_leaf,
                rng,
            )

    def route(
        self,
        nodes: Iterator[_Node],
        vectors: np.ndarray,
        indices: np.ndarray,
        weights: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Route ``vectors[indices]`` through the next subtree in ``nodes``, yielding (indices, weights) per leaf.

        When a vector spills into both children, its neighbor is counted only on the neighbor's own side of the cut,
        to avoid double-counting probabilities.
        """
        if (node := next(nodes)).direction is None:
            yield indices, weights
            return
        signed_distances = vectors[indices] @ node.direction - node.cut
        # A neighbor is also one of the node's vectors, so the lower their variance, the more it regresses to the mean.
        shrinkage = min(self.apart**2 / max(2 * node.variance, _ROUNDING_TOLERANCE), 1)
        neighbor_means = signed_distances + shrinkage * (node.middle - signed_distances)
        for sign in (1, -1):
            in_child = sign * signed_distances <= self.margin
            boundary_distances = (
                np.where(np.abs(signed_distances) <= self.margin, 0, self.margin)
                - sign * neighbor_means
            )
            child_weights = weights * np.interp(
                boundary_distances / max(self.apart, _ROUNDING_TOLERANCE),
                _DEVIATIONS,
                _NORMAL_CDF,
            )
            yield from self.route(
                nodes, vectors, indices[in_child], child_weights[in_child]
            )


@dataclass(frozen=True)
class _Splitter:
    """Splits a region by building a tree on its sample and then routing its vectors to that tree's leaves."""

    forest: ForestConfig
    threshold: float
    dtype: type

    def grow(self, sample: pa.Table) -> Iterator[_Node]:
        """Build the region's tree from ``sample`` and return its nodes in preorder."""
        rng = np.random.default_rng(sample["region"][0].as_py() % 2**64)
        # Target half the maximum leaf size, so that few leaves exceed it and need another split.
        samples_per_leaf = (
            len(sample) * self.forest.leaf_size / 2 / sample["region_load"][0].as_py()
        )
        vectors = _unit_vectors(sample, self.dtype)
        return self._tree(vectors).grow(
            vectors,
            _must_link_matrix(vectors, self.threshold),
            max(samples_per_leaf, _MIN_SPLIT_SIZE),
            rng,
        )

    def route(
        self, nodes: Iterator[_Node], vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Return the indices and weights of the unit ``vectors`` that reach each leaf."""
        return self._tree(vectors).route(
            nodes, vectors, np.arange(len(vectors)), np.ones(len(vectors))
        )

    def split(self, sample: pa.Table, members: pa.Table) -> Iterator[regions.Subregion]:
        """Build a tree from ``sample`` and route ``members`` through it in a single task."""
        leaves = self.route(self.grow(sample), _unit_vectors(members, self.dtype))
        return (
            (leaf_id, indices, regions.NO_SIDE, weights)
            for leaf_id, (indices, weights) in enumerate(leaves)
        )

    def _tree(self, vectors: np.ndarray) -> _Tree:
        projected_distance = _cosine_to_distance(self.threshold) / math.sqrt(
            vectors.shape[1]
        )
        return _Tree(projected_distance, self.forest.spill * projected_distance)
