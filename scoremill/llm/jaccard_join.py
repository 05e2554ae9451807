"""Exact similarity self-join of documents using the Jaccard distance between their word shingle sets.

Pivots partition a region into Voronoi cells. By the triangle inequality, two documents within distance r that lie in
different cells are each at most 2r farther from the other's pivot than from their own, so those boundary documents are
replicated to a window region for the two cells. Cells and windows are partitioned recursively (Jacox and Samet, 2008):
by Spark while they are too large for one task, and within a task after that.

Unrelated documents are all at distance 1 from every pivot, which puts them in every window. The initial regions are
therefore built with lossless filters instead of pivots:

* a document is pruned if too many of its shingles are unique to it for any link to be possible;
* prefix filtering: with shingles sorted by ascending frequency, linked documents share one of their first few. Each
  prefix shingle maps to a region keyed by the first document with that shingle in its prefix, and a document starts in
  the regions of its prefix shingles.

Documents of equal size that differ only in unique shingles are at the same distance from all others, so they collapse
into one point. This covers exact duplicates and templates filled in with ids. Shingles are compared as 64-bit hashes.

Pivots cannot split a dense cluster of near-duplicates either. However, by the triangle inequality, all documents within
r / 2 of the cluster's consensus set are linked to each other, so only those farther out need to be compared.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from scoremill.errors import InputError
from scoremill.llm import cells, regions
from scoremill.llm.cells import ROUTING_SCHEMA, WordBlock, pack_cells, decode_messages
from scoremill.llm.scratch import Scratch, materialize
from scoremill.llm.spread import salted_join
from scoremill.llm.words import offsets, group_indices, ngram_hashes

# Shingles rarely repeat within a block, so larger blocks would only use more memory.
_BLOCK_BYTES = 4 << 20
_NUM_PIVOTS = 6
_PIVOT_SAMPLE_SIZE = 32
_LEAF_SIZE = 16
_ROUNDING_TOLERANCE = 1e-9


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    region_size: int = 1024,
    shard_tokens: int = cells.SHARD_TOKENS,
    count_links: bool = True,
) -> DataFrame:
    """Link ``documents`` (doc_id, text) whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document: doc_id, n_shingles, component_id (the smallest doc_id in its connected component) and
    n_links. Text is tokenized on ASCII whitespace, with A to Z lowercased. ``region_size`` and ``shard_tokens`` limit
    the data per task and never affect the result. If ``count_links`` is false, n_links is omitted and documents already
    known to be connected are not compared. This gives the same components and saves most of the work in loose clusters.

    A text with fewer than ``shingle_words`` words is a single shingle, and long texts are not truncated. Null and empty
    texts have no shingles and no links. The threshold is inclusive. Rows with a null id are dropped. Rows that share an
    id count as separate documents but form one graph node. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise InputError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)

    def split_region(
        sample: pa.Table, members: pa.Table
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray | int]]:
        sample_sets = ShingleSets.of(sample)
        pivots = sample_sets.pivots()
        if sample_sets.cheaper_parts(pivots, min_similarity) is None:
            pivots = pivots.take(np.arange(1))
        return voronoi_regions(
            ShingleSets.of(members), pivots, 1 - float(min_similarity)
        )

    def compute_links(tile: pa.Table) -> np.ndarray:
        return ShingleSets.of(tile).links(min_similarity)

    def compute_core_mask(sample: pa.Table, members: pa.Table) -> np.ndarray:
        sample_sets = ShingleSets.of(sample)
        centers, core_threshold = (
            (sample_sets.consensus(), (1 + min_similarity) / 2)
            if count_links
            else (sample_sets.main_group(min_similarity), min_similarity)
        )
        return ShingleSets.of(members).alike(centers, core_threshold).any(axis=1)

    texts = documents.select(col("doc_id").cast("long"), "text").filter(
        col("doc_id").isNotNull()
    )
    with Scratch(documents.sparkSession) as scratch:
        rows = _shared_shingles(
            texts, shingle_words, min_similarity, shard_tokens, scratch
        )
        points = scratch.table(regions.distinct_points(rows))
        members = regions.subdivide(
            _prefix_filter_regions(points, min_similarity),
            points,
            split_region,
            region_size,
            _PIVOT_SAMPLE_SIZE,
            scratch,
        )
        rows = rows.select("id", "n_shingles", "point")
        rows = regions.link_rows(
            rows,
            points,
            members,
            compute_links,
            compute_core_mask,
            region_size,
            scratch,
        )
        rows = rows.selectExpr(
            "id AS doc_id",
            "n_shingles",
            "component_id",
            *(["n_links"] if count_links else []),
        )
        return materialize(rows, "similar-texts")


def drop_near_duplicates(documents: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_join`` component, preserving all columns.

    Rows are also deduplicated by id and text. Rows with a null id belong to no component, so only their exact
    duplicates are dropped.
    """
    duplicate_ids = components.filter("doc_id != component_id").select("doc_id")
    keyed = documents.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    canonical_rows = keyed.filter("doc_id IS NOT NULL").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    null_id_rows = keyed.filter("doc_id IS NULL")
    canonical_rows, null_id_rows = (
        df.dropDuplicates(["doc_id", "text_hash"]).select("row.*")
        for df in (canonical_rows, null_id_rows)
    )
    return canonical_rows.union(null_id_rows)


class ShingleSets(NamedTuple):
    """Points in the Jaccard metric space, each stored as its non-unique shingles and its total shingle count."""

    shared: list[np.ndarray]
    sizes: np.ndarray

    @classmethod
    def of(cls, points: pa.Table) -> "ShingleSets":
        """Build shingle sets from a table of (features, n_shingles)."""
        shared = [
            np.frombuffer(features, np.uint64)
            for features in points["features"].to_pylist()
        ]
        return cls(shared, points["n_shingles"].to_numpy())

    def take(self, indices: np.ndarray) -> "ShingleSets":
        """Return the points at the given indices."""
        return ShingleSets([self.shared[i] for i in indices], self.sizes[indices])

    def distances(self, others: "ShingleSets") -> np.ndarray:
        """Return the pairwise Jaccard distances between these points and ``others``."""
        intersections = regions.intersection_sizes(self.shared, others.shared)
        return 1 - intersections / (self.sizes[:, None] + others.sizes - intersections)

    def alike(self, others: "ShingleSets", min_similarity: Fraction) -> np.ndarray:
        """Return a boolean matrix of which points meet ``min_similarity`` with each of ``others``."""
        return _meets_jaccard_threshold(
            regions.intersection_sizes(self.shared, others.shared),
            self.sizes[:, None] + others.sizes,
            min_similarity,
        )

    def consensus(self) -> "ShingleSets":
        """Return the set of shingles in a majority of points. For edited copies, this recovers the original's set."""
        shingles, counts = np.unique(np.concatenate(self.shared), return_counts=True)
        majority_shingles = shingles[2 * counts > len(self.sizes)]
        return ShingleSets([majority_shingles], np.array([len(majority_shingles)]))

    def main_group(self, min_similarity: Fraction) -> "ShingleSets":
        """Return the points in the largest connected component."""
        labels = regions.component_labels(self.links(min_similarity))
        return self.take(np.flatnonzero(labels == np.bincount(labels).argmax()))

    def pivots(self) -> "ShingleSets":
        """Select up to ``_NUM_PIVOTS`` pivots by farthest-first traversal."""
        distances = self.distances(self)
        pivot_indices = [0]
        while len(pivot_indices) < min(_NUM_PIVOTS, len(self.sizes)):
            min_distances = distances[pivot_indices].min(axis=0)
            min_distances[pivot_indices] = -1
            pivot_indices.append(int(min_distances.argmax()))
        return self.take(np.array(pivot_indices))

    def cheaper_parts(
        self, pivots: "ShingleSets", min_similarity: Fraction
    ) -> list[np.ndarray] | None:
        """Return the indices in each cell and window with a candidate pair, or None if too few pairs are pruned."""
        subregions = voronoi_regions(self, pivots, 1 - float(min_similarity))
        subregions = [
            indices
            for _, indices, sides in subregions
            if len(indices) > 1 and (np.isscalar(sides) or np.ptp(sides))
        ]
        return (
            subregions
            if sum(len(indices) ** 2 for indices in subregions)
            < 0.9 * len(self.sizes) ** 2
            else None
        )

    def links(self, min_similarity: Fraction) -> np.ndarray:
        """Return the adjacency matrix at ``min_similarity``, partitioning recursively while that saves comparisons."""
        n_points = len(self.sizes)
        if n_points > _LEAF_SIZE:
            pivots = self.take(
                np.arange(0, n_points, -(-n_points // _PIVOT_SAMPLE_SIZE))
            ).pivots()
            if (subregions := self.cheaper_parts(pivots, min_similarity)) is not None:
                linked = np.zeros((n_points, n_points), bool)
                for indices in subregions:
                    linked[np.ix_(indices, indices)] |= self.take(indices).links(
                        min_similarity
                    )
                return linked
        return _meets_jaccard_threshold(
            regions.intersection_sizes(self.shared),
            self.sizes[:, None] + self.sizes,
            min_similarity,
        )


def voronoi_regions(
    points: ShingleSets, pivots: ShingleSets, radius: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray | int]]:
    """Yield (subregion id, point indices, sides) for each pivot's Voronoi cell and each window between two cells.

    Any two points within ``radius`` share a cell, or lie on opposite sides of exactly one window.
    """
    distances = points.distances(pivots)
    nearest_pivot = distances.argmin(axis=1)
    is_near_cell = (
        distances
        <= distances.min(axis=1, keepdims=True) + 2 * radius + _ROUNDING_TOLERANCE
    )
    for cell in range(len(pivots.sizes)):
        yield cell * _NUM_PIVOTS + cell, np.flatnonzero(
            nearest_pivot == cell
        ), regions.NO_SIDE
        for other in range(cell):
            window = np.flatnonzero(
                (nearest_pivot == cell) & is_near_cell[:, other]
                | (nearest_pivot == other) & is_near_cell[:, cell]
            )
            yield cell * _NUM_PIVOTS + other, window, nearest_pivot[window]


def _meets_jaccard_threshold(
    intersections: np.ndarray, summed_sizes: np.ndarray, min_similarity: Fraction
) -> np.ndarray:
    return min_similarity.denominator * intersections >= min_similarity.numerator * (
        summed_sizes - intersections
    )


def _shingles(
    block: WordBlock, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct shingle hashes and its distinct (document index, shingle index) pairs."""
    # Padding gives a short text a single shingle that cannot occur in any longer text.
    padded = np.insert(
        block.hashes[block.tokens],
        np.repeat(np.cumsum(block.lengths), shingle_words - 1),
        0,
    )
    counts = np.maximum(block.lengths - shingle_words + 1, block.lengths > 0)
    doc_indices = group_indices(counts)
    starts = (
        np.arange(len(doc_indices))
        + (offsets(block.lengths + shingle_words - 1) - offsets(counts))[doc_indices]
    )
    hashes, shingle_indices = np.unique(
        ngram_hashes(padded, shingle_words)[starts], return_inverse=True
    )
    pairs = np.sort(doc_indices.astype(np.int64) << 32 | shingle_indices)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return hashes, pairs >> 32, pairs & 0xFFFFFFFF


def _shared_shingles(
    texts: DataFrame,
    shingle_words: int,
    min_similarity: Fraction,
    shard_tokens: int,
    scratch: Scratch,
) -> DataFrame:
    """Return each document's id and n_shingles, plus its point and shared shingles (rarest first) unless it is pruned.

    Shards count shingles by a truncated hash. A collision can only overestimate a shingle's frequency, and does so
    equally for all documents, so it adds some work but never loses a link.
    """

    def request_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in map(WordBlock, cells.iter_row_tables(batches)):
            hashes, _, shingle_indices = _shingles(block, shingle_words)
            doc_counts = np.minimum(np.bincount(shingle_indices), 0xFFFF).astype(
                np.uint16
            )
            keys = hashes.astype(np.uint32)
            yield cells.route_to_shards(
                block.number,
                cells.assign_shards(hashes, n_shards),
                keys=keys,
                holders=doc_counts,
            )

    def aggregate_frequencies(requests: pa.Table) -> pa.Table:
        _, shingle_indices = np.unique(
            decode_messages(requests["keys"], np.uint32), return_inverse=True
        )
        log_frequencies = (
            4
            * np.log2(
                np.bincount(
                    shingle_indices, decode_messages(requests["holders"], np.uint16)
                )
            )
        ).astype(np.uint8)
        senders = requests["sender"].to_numpy()
        sizes = requests["size"].to_numpy()
        return pa.table(
            cells.encode_messages(
                requests["address"][0].as_py(),
                senders,
                sizes,
                grades=log_frequencies[shingle_indices],
            )
        )

    def build_features(block_row: pa.Table, replies: pa.Table) -> pa.Table:
        block = WordBlock(block_row)
        hashes, doc_indices, shingle_indices = _shingles(block, shingle_words)
        log_frequencies = decode_messages(
            replies.sort_by("sender")["grades"], np.uint8
        )[shingle_indices]
        sizes = np.bincount(doc_indices, minlength=len(block.lengths))
        n_shared = np.bincount(doc_indices[log_frequencies > 0], minlength=len(sizes))
        n_shared[
            min_similarity.denominator * n_shared < min_similarity.numerator * sizes
        ] = 0
        keep_mask = (log_frequencies > 0) & (n_shared > 0)[doc_indices]
        shared = hashes[
            shingle_indices[keep_mask][
                np.lexsort((log_frequencies[keep_mask], doc_indices[keep_mask]))
            ]
        ]
        points = [
            (
                xxhash.xxh3_128_digest(shared[start : start + count].tobytes(), size)
                if count
                else None
            )
            for start, count, size in zip(
                offsets(n_shared)[:-1], n_shared, sizes.tolist(), strict=True
            )
        ]
        return pa.table(
            {
                "id": block.documents["doc_id"],
                "n_shingles": sizes,
                "point": pa.array(points, pa.binary()),
                "features": pack_cells(shared, n_shared),
                "self_linked": _meets_jaccard_threshold(
                    n_shared, 2 * sizes, min_similarity
                ),
            }
        )

    with Scratch(texts.sparkSession) as block_scratch:
        blocks = block_scratch.table(cells.build_word_blocks(texts, _BLOCK_BYTES))
        n_shards = cells.shard_count(blocks, shard_tokens)
        requests = blocks.mapInArrow(
            request_frequencies, f"{ROUTING_SCHEMA}, keys binary, holders binary"
        )
        replies = requests.groupBy("address").applyInArrow(
            aggregate_frequencies, f"{ROUTING_SCHEMA}, grades binary"
        )
        schema = "id long, n_shingles long, point binary, features binary, self_linked boolean"
        return scratch.table(
            blocks.groupBy("block")
            .cogroup(replies.groupBy("address"))
            .applyInArrow(build_features, schema)
        )


def _prefix_filter_regions(points: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Assign each point to its initial regions by prefix filtering.

    A link requires sharing at least a ``min_similarity`` fraction of a point's shingles. If that is k shingles, the
    rarest one in common must come before the last k - 1.
    """
    min_overlap = f"(n_shingles * {min_similarity.numerator} + {min_similarity.denominator - 1}) div {min_similarity.denominator}"
    prefix_positions = points.selectExpr(
        "*", f"explode(sequence(0, length(features) div 8 - {min_overlap})) AS i"
    )
    prefix_shingles = prefix_positions.selectExpr(
        "point",
        "node",
        "load",
        "xxhash64(substring(features, 8 * i + 1, 8)) AS shingle",
    )
    shingle_regions = (
        prefix_shingles.groupBy("shingle")
        .agg(F.min("node").alias("region"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    members = salted_join(
        prefix_shingles, shingle_regions.drop("n"), ["shingle"], "point"
    ).select("region", "point", "load")
    return regions.mark_earlier_regions(members)
