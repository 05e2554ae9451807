"""Tokenize text into arrays of token IDs, in size-limited blocks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

BLOCK_BYTES = 8 << 20
_ROW_BYTES = 64
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch a task's rows into blocks of about ``block_bytes`` of ``text``. Texts are never split."""

    def concat_batches(slices: list[pa.RecordBatch]) -> pa.RecordBatch:
        return pa.Table.from_batches(slices).combine_chunks().to_batches()[0]

    slices, remaining_bytes = [], block_bytes
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        while len(batch):
            n_rows = int(np.searchsorted(np.cumsum(sizes), remaining_bytes)) + 1
            slices.append(batch.slice(0, n_rows))
            remaining_bytes -= int(sizes[:n_rows].sum())
            batch = batch.slice(min(n_rows, len(batch)))
            sizes = sizes[n_rows:]
            if remaining_bytes <= 0:
                yield concat_batches(slices)
                slices, remaining_bytes = [], block_bytes
    if slices:
        yield concat_batches(slices)


class Words(NamedTuple):
    """Dictionary-encoded tokens for a block of texts, so string operations run only once per distinct token."""

    vocabulary: pa.Array
    tokens: np.ndarray
    """Vocabulary indices, concatenated across all texts."""
    lengths: np.ndarray
    """The number of tokens in each text."""

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace. A null text has no tokens."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = token_lists.flatten().dictionary_encode()
        lengths = pc.list_value_length(token_lists).to_numpy().astype(np.int64)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths).respelled(
            encoded.dictionary
        )

    def respelled(self, vocabulary: pa.Array) -> "Words":
        """Return a copy that uses ``vocabulary``, dropping tokens that map to an empty string."""
        empty_indices = np.flatnonzero(
            (pc.binary_length(vocabulary).to_numpy() == 0)[self.tokens]
        )
        n_dropped = np.bincount(
            np.searchsorted(np.cumsum(self.lengths), empty_indices, "right"),
            minlength=len(self.lengths),
        )
        return Words(
            vocabulary, np.delete(self.tokens, empty_indices), self.lengths - n_dropped
        )


def string_hashes(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hash_fn = xxhash.xxh3_64_intdigest
    return np.array([hash_fn(string, seed) for string in encoded], np.uint64)


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two hashes element-wise. The result depends on their order."""
    mixed = first * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    mixed += np.asarray(second).astype(np.uint64, copy=False)
    mixed *= _GOLDEN_RATIO
    return mixed


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` consecutive hashes."""
    count = max(len(hashes) - ngram_size + 1, 0)
    ngrams = hashes[:count]
    for offset in range(1, ngram_size):
        ngrams = combine_hashes(ngrams, hashes[offset : offset + count])
    return ngrams


def group_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the group index of each element in a flattened array, given the group lengths."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each group, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
