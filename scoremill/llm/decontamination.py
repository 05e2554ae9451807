"""Benchmark decontamination using fuzzy matching that tolerates word substitutions, insertions and deletions.

An item that allows k edits is split into k + 1 segments, so every match contains at least one segment unchanged.
Segments are looked up by hash at every position of every text, and the span around each hit is verified with Myers'
bit-parallel edit distance. The corpus is never shuffled.

A common phrase can be a segment of thousands of items and occur in a third of all texts. Hit processing is therefore
vectorized, and candidate spans with too few of the item's words to be within k edits are pruned before verification.
"""

import math
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from scoremill.errors import InputError
from scoremill.llm.scratch import materialize
from scoremill.llm.words import (
    Words,
    combine_hashes,
    offsets,
    group_indices,
    sanitized_text,
    ngram_hashes,
    string_hashes,
    text_blocks,
)

# Punctuation stripped from both ends of each word.
_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„–—…"
_FILTER_BITS = 24
_SLAB_SIZE = 1 << 18


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    wave_bytes: int = 32 << 20,
) -> DataFrame:
    """Find all pairs of a document (doc_id, text) and a benchmark item (item_id, text) that it contains.

    An item of n words matches if a span of the text is within ``floor(error_rate * n)`` word insertions, deletions and
    substitutions. Case, whitespace and punctuation around words are ignored. Returns doc_id, item_id, distance (the
    minimum edit distance), item_words, end_word (the exclusive end offset, in words, of the first best match) and
    text_hash, which distinguishes documents that share an id.

    Items are sent to tasks in batches of about ``wave_bytes``; a larger benchmark requires multiple corpus scans.

    Texts and items that are null or have no words never match, and long ones are not truncated. Ids are passed through
    and may be null. Duplicate documents are each reported, while duplicate items are reported once. Other columns are
    ignored.
    """
    if not 0 <= error_rate < 1:
        raise InputError("error_rate must be at least 0 and below 1")
    texts = documents.select(
        "doc_id", _text_hash().alias("text_hash"), sanitized_text()
    )
    items = benchmark.select("item_id", sanitized_text()).distinct()
    n_scans = (
        items.agg(F.sum(octet_length("text") + 64)).first()[0] or 0
    ) // wave_bytes + 1
    leak_dfs = []
    for scan in range(n_scans):
        index = _PieceIndex(
            items.filter(pmod(xxhash64("item_id", "text"), n_scans) == scan).toArrow(),
            error_rate,
        )
        match_fields = StructType.fromDDL(
            "distance long, item_words long, end_word long, text_hash long"
        )
        schema = StructType(
            [texts.schema["doc_id"], items.schema["item_id"], *match_fields]
        )
        leak_dfs.append(materialize(texts.mapInArrow(index.search, schema), "leaks"))
    return reduce(DataFrame.union, leak_dfs)


def drop_leaked(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows of ``documents`` flagged by ``find_leaks``, preserving all columns."""
    leak_keys = leaks.select("doc_id", "text_hash").alias("leak")
    join_condition = col("own.doc_id").eqNullSafe(col("leak.doc_id")) & (
        _text_hash() == col("leak.text_hash")
    )
    return documents.alias("own").join(leak_keys, join_condition, "left_anti")


def closest_stretch(pattern: Sequence, text: Iterable) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``text``, and the first such span's end offset.

    Implements Myers' algorithm (1999): each column of the distance matrix is encoded as two bit vectors marking its
    positive and negative vertical deltas. Python's arbitrary-precision integers allow patterns of any length.
    """
    symbol_masks = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) >> 1
    vertical_pos = full_mask
    vertical_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0) | vertical_neg
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos
        ) | match_mask
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        distance += bool(horizontal_pos & last_row_mask) - bool(
            horizontal_neg & last_row_mask
        )
        best = min(best, (distance, end))
        vertical_pos = (
            (horizontal_neg << 1) | ~(diagonal_zero | (horizontal_pos << 1))
        ) & full_mask
        vertical_neg = diagonal_zero & (horizontal_pos << 1) & full_mask
    return best


def _text_hash() -> Column:
    return xxhash64("text")


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all normalized words as a flat array, along with the offsets of each text."""
    words = Words.of(texts)
    words = words.respelled(pc.utf8_lower(pc.utf8_trim(words.vocabulary, _PUNCTUATION)))
    return string_hashes(words.vocabulary)[words.tokens], offsets(words.lengths)


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand ranges into parallel arrays of range indices and values, yielded in chunks to bound memory use."""
    bounds = offsets(stops - starts)
    chunk_starts = np.flatnonzero(np.diff(bounds[:-1] // _SLAB_SIZE, prepend=-1))
    for lo, hi in pairwise([*chunk_starts, len(starts)]):
        range_idx = lo + group_indices(stops[lo:hi] - starts[lo:hi])
        yield range_idx, starts[range_idx] + np.arange(bounds[lo], bounds[hi]) - bounds[
            range_idx
        ]


class _HashFilter:
    """A single-hash Bloom filter. Lookups may return false positives but never false negatives."""

    def __init__(self, hashes: np.ndarray):
        self._present = np.zeros(1 << _FILTER_BITS, bool)
        self._present[hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that might be in the set."""
        return self._present[(hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)]


class _PieceIndex:
    """A segment index for one batch of benchmark items, sorted by hash. Lookups are prefiltered by a Bloom filter."""

    def __init__(self, items: pa.Table, error_rate: float):
        self.item_ids = items["item_id"].combine_chunks()
        self.words, self.bounds = _word_hashes(items["text"].combine_chunks())
        self.lengths = np.diff(self.bounds)
        self.budgets = np.array(
            [math.floor(round(error_rate * n, 9)) for n in self.lengths], np.int64
        )

        n_segments = np.minimum(self.budgets + 1, self.lengths)
        item = group_indices(n_segments)
        segment_idx = np.arange(len(item)) - offsets(n_segments)[item]
        start = segment_idx * self.lengths[item] // n_segments[item]
        width = (segment_idx + 1) * self.lengths[item] // n_segments[item] - start
        self.widths = np.unique(width).tolist()
        hashes = np.empty(len(item), np.uint64)
        for n_words in self.widths:
            hashes[width == n_words] = ngram_hashes(self.words, n_words)[
                (self.bounds[item] + start)[width == n_words]
            ]
        order = np.argsort(hashes)
        self.piece_hashes = hashes[order]
        self.piece_items = item[order]
        self.piece_starts = start[order]

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the benchmark matches in one partition of documents."""
        segment_filter = _HashFilter(self.piece_hashes)
        item_words = _HashFilter(
            combine_hashes(self.words, group_indices(self.lengths))
        )
        for block in text_blocks(batches):
            words, bounds = _word_hashes(block["text"])
            best_matches = {}
            candidate_spans = self._surroundings(words, bounds, segment_filter)
            for row, item, start, stop in self._with_enough_words(
                candidate_spans, words, item_words
            ):
                pattern = self.words[self.bounds[item] : self.bounds[item + 1]]
                distance, end = closest_stretch(
                    pattern.tolist(), words[start:stop].tolist()
                )
                if distance <= self.budgets[item]:
                    match = distance, start + end - bounds[row]
                    best_matches[row, item] = min(
                        best_matches.get((row, item), match), match
                    )
            if best_matches:
                rows, items = np.array(list(best_matches)).T
                distances, ends = np.array(list(best_matches.values())).T
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"].take(rows),
                        "item_id": self.item_ids.take(items),
                        "distance": distances,
                        "item_words": self.lengths[items],
                        "end_word": ends,
                        "text_hash": block["text_hash"].take(rows),
                    }
                )

    def _hits(self, words: np.ndarray, segment_filter: _HashFilter) -> np.ndarray:
        """Return a row (position, lo, hi) for each n-gram that matches the segments [lo, hi), sorted by position."""
        hits = [np.empty((0, 3), np.int64)]
        for width in self.widths:
            ngrams = ngram_hashes(words, width)
            positions = np.flatnonzero(segment_filter.may_hold(ngrams))
            lo, hi = (
                np.searchsorted(self.piece_hashes, ngrams[positions], side)
                for side in ("left", "right")
            )
            hits.append(np.column_stack([positions, lo, hi])[lo < hi])
        hits = np.concatenate(hits)
        return hits[np.argsort(hits[:, 0])]

    def _surroundings(
        self, words: np.ndarray, bounds: np.ndarray, segment_filter: _HashFilter
    ) -> Iterator[np.ndarray]:
        """Yield chunks of candidate spans (row, item, start, stop), merging overlapping spans."""
        positions, lo, hi = self._hits(words, segment_filter).T
        rows = np.searchsorted(bounds, positions, "right") - 1
        for hit, segment in _expand_ranges(lo, hi):
            candidates = np.stack(
                [
                    positions[hit] - self.piece_starts[segment],
                    rows[hit],
                    self.piece_items[segment],
                ]
            )
            item_start, row, item = candidates[:, np.lexsort(candidates)]
            start = np.maximum(item_start - self.budgets[item], bounds[row])
            stop = np.minimum(
                item_start + self.lengths[item] + self.budgets[item], bounds[row + 1]
            )
            new_span = (
                (np.diff(item, prepend=-1) != 0)
                | (np.diff(row, prepend=-1) != 0)
                | (start > np.roll(stop, 1))
            )
            yield np.column_stack(
                [
                    row[new_span],
                    item[new_span],
                    start[new_span],
                    stop[np.roll(new_span, -1)],
                ]
            )

    def _with_enough_words(
        self,
        span_chunks: Iterator[np.ndarray],
        words: np.ndarray,
        item_words: _HashFilter,
    ) -> Iterator[list[int]]:
        """Yield spans with an n-word window containing at least n - k of the item's words, as any match requires."""
        for spans in span_chunks:
            _, items, starts, stops = spans.T
            for span_idx, positions in _expand_ranges(starts, stops):
                item = items[span_idx]
                prefix_sums = offsets(
                    item_words.may_hold(combine_hashes(words[positions], item))
                )
                lookback = np.minimum(
                    positions - starts[span_idx], self.lengths[item] - 1
                )
                overlap = (
                    prefix_sums[1:] - prefix_sums[np.arange(len(positions)) - lookback]
                )
                yield from spans[
                    np.unique(
                        span_idx[overlap >= self.lengths[item] - self.budgets[item]]
                    )
                ].tolist()
