"""Text quality classifier: logistic regression on hashed word n-grams, trained with follow-the-regularized-leader.

N-grams are built from three representations of each word: its lowercased form, its shape (case and punctuation
pattern), and whether it repeats the previous word. The last two help the model detect low-quality text in vocabulary
and languages absent from the training data. Each feature value is the square root of its relative frequency among the
text's n-grams, so long and short texts have the same L2 norm.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod, struct, xxhash64
from pyspark.sql.types import DoubleType, StructField, StructType

from scoremill.errors import InputError
from scoremill.llm.cells import cell_sizes, pack_cells, unpack_cells
from scoremill.llm.words import (
    Words,
    offsets,
    group_indices,
    sanitized_text,
    ngram_hashes,
    string_hashes,
    text_blocks,
)
from scoremill.sources.tables import computed

_BLOCK_BYTES = 2 << 20
# Word shape rules: collapse each run of non-uppercase letters, uppercase letters or digits to one placeholder.
_SHAPE_RULES = [
    (r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\p{N}+", "0"),
]


class SparseRows(NamedTuple):
    """Concatenated sparse feature vectors; ``sizes`` holds the number of entries in each row."""

    features: np.ndarray
    values: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class NgramHasher:
    """Hashes n-grams of up to ``order`` words into ``2 ** bits`` features. Feature 0 is the intercept."""

    order: int = 2
    bits: int = 20

    def __post_init__(self):
        if self.order < 1 or not 1 <= self.bits <= 24:
            raise InputError("order must be positive, and bits between 1 and 24")

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return a sparse feature vector for each text."""
        words = Words.of(texts)
        doc_idx = group_indices(words.lengths).astype(np.int64)
        shapes = words.vocabulary
        for pattern, replacement in _SHAPE_RULES:
            shapes = pc.replace_substring_regex(shapes, pattern, replacement)
        shapes = shapes.dictionary_encode()
        shape_hashes = string_hashes(shapes.dictionary, seed=1)[
            shapes.indices.to_numpy()
        ]
        is_repeat = (np.diff(words.tokens, prepend=-1) == 0) & (
            np.diff(doc_idx, prepend=-1) == 0
        )
        streams = [
            string_hashes(pc.utf8_lower(words.vocabulary))[words.tokens],
            shape_hashes[words.tokens],
            np.where(is_repeat, *string_hashes(pa.array(["repeated", "new"]), seed=2)),
        ]

        entries = [np.arange(len(texts)) << self.bits]
        for ngram_size in range(1, self.order + 1):
            end_doc_idx = doc_idx[ngram_size - 1 :]
            is_same_doc = doc_idx[: len(end_doc_idx)] == end_doc_idx
            for stream in streams:
                feature_idx = (
                    ngram_hashes(stream, ngram_size) >> np.uint64(64 - self.bits)
                ).view(np.int64)
                entries.append(
                    (end_doc_idx << self.bits | np.maximum(feature_idx, 1))[is_same_doc]
                )
        entries, counts = np.unique(np.concatenate(entries), return_counts=True)
        row_idx = entries >> self.bits
        features = (entries & ((1 << self.bits) - 1)).astype(np.int32)
        ngram_totals = np.maximum(np.bincount(row_idx, counts) - 1, 1)
        values = np.where(
            features == 0, 1, np.sqrt(counts / ngram_totals[row_idx])
        ).astype(np.float32)
        return SparseRows(features, values, np.bincount(row_idx))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer (McMahan et al., 2013) with per-feature learning rates and an L1 penalty for sparsity."""

    alpha: float = 3.0
    beta: float = 0.3
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the regularized weights from the adjusted gradient sums ``z`` and squared gradient sums ``n``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def fit(self, rows: SparseRows, labels: np.ndarray, n_features: int) -> np.ndarray:
        """Run ``epochs`` passes of online updates over the examples and return the fitted weights."""
        z, n = np.zeros((2, n_features))
        bounds = offsets(rows.sizes)
        for _ in range(self.epochs):
            for start, stop, label in zip(bounds[:-1], bounds[1:], labels, strict=True):
                features = rows.features[start:stop]
                values = rows.values[start:stop].astype(np.float64)
                old_n = n[features]
                weights = self.weights(z[features], old_n)
                gradient = (_sigmoid(weights @ values) - label) * values
                n[features] = new_n = old_n + gradient**2
                z[features] += (
                    gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
                )
        return self.weights(z, n)


@dataclass(frozen=True)
class QualityModel:
    """Trained classifier with one weight per hashed feature, so its size does not depend on the data."""

    hasher: NgramHasher
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, computed with a sparse dot product."""
        rows = self.hasher.vectors(texts)
        return _sigmoid(
            np.add.reduceat(
                self.weights[rows.features] * rows.values, offsets(rows.sizes)[:-1]
            )
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return doc_id and score (0 to 1) for each row of ``documents`` (doc_id, text), without a shuffle.

        Null or empty text is scored using only the intercept, and long text is never truncated. doc_id is passed
        through and may be null or duplicated. Other columns are ignored.
        """
        return self._scored(documents.select("doc_id", sanitized_text()))

    def keep(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Filter ``documents`` to rows that score at least ``threshold``, preserving all columns."""
        scored = self._scored(
            documents.select(struct("*").alias("document"), sanitized_text())
        )
        return scored.filter(col("score") >= threshold).select("document.*")

    def _scored(self, df: DataFrame) -> DataFrame:
        """Replace the text column of ``df`` with a score column."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in text_blocks(batches, _BLOCK_BYTES):
                yield block.drop_columns("text").append_column(
                    "score", pa.array(self.probabilities(block["text"]))
                )

        return df.mapInArrow(
            score_batches,
            StructType([*df.drop("text").schema, StructField("score", DoubleType())]),
        )


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    hasher: NgramHasher = NgramHasher(),
    optimizer: Ftrl = Ftrl(),
    max_examples: int = 24_000,
    shard_examples: int = 2_000,
) -> QualityModel:
    """Train a classifier to predict ``labels`` (doc_id, label) from ``documents`` (doc_id, text).

    Up to ``max_examples`` labeled documents are sampled by hash and partitioned into shards of about
    ``shard_examples`` rows. FTRL runs independently on each shard, and the resulting weights are averaged.

    Labels other than 0 and 1, null doc_ids and labels with no matching document are dropped. Labels are deduplicated,
    and a document with both labels counts toward both classes. With no training examples, every text scores 0.5. Other
    columns are ignored, and the model does not depend on partitioning or row order.
    """
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .select("doc_id", col("label").cast("int"))
        .distinct()
    )
    valid_labels = valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled = computed(
        valid_labels.withColumn("turn", xxhash64("doc_id", "label"))
        .orderBy("turn")
        .limit(max_examples)
    )
    n_shards = max(round(sampled.count() / shard_examples), 1)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, _BLOCK_BYTES):
            rows = hasher.vectors(block["text"])
            block = block.drop_columns("text").append_column(
                "features", pack_cells(rows.features, rows.sizes)
            )
            yield block.append_column("values", pack_cells(rows.values, rows.sizes))

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("turn", "ascending"), ("features", "ascending")])
        features = unpack_cells(shard["features"], np.int32)
        values = unpack_cells(shard["values"], np.float32)
        rows = SparseRows(features, values, cell_sizes(shard["features"], np.int32))
        weights = optimizer.fit(rows, shard["label"].to_numpy(), 1 << hasher.bits)
        return pa.table(
            {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    weight_sums = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .select(
            pmod("turn", n_shards).alias("shard"), "turn", "label", sanitized_text()
        )
        .mapInArrow(
            extract_features,
            "shard long, turn long, label int, features binary, values binary",
        )
        .groupBy("shard")
        .applyInArrow(fit_shard, "feature long, weight double")
        .groupBy("feature")
        .agg(F.sum(col("weight").cast("decimal(18, 9)")).cast("double").alias("weight"))
        .toArrow()
    )
    weights = np.zeros(1 << hasher.bits)
    weights[weight_sums["feature"].to_numpy()] = (
        weight_sums["weight"].to_numpy() / n_shards
    )
    return QualityModel(hasher, weights)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
