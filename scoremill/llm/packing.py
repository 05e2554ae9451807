"""Pack tokenized documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Chunks of equal length are interchangeable, so the packing plan is computed from a histogram of chunk lengths, whose
size is bounded by the context window. Each chunk's position is then derived from its rank among chunks of that length.

Some corpora cannot be packed efficiently with whole chunks, e.g. when every document is just over half a window long.
In that case the least-filled sequences are concatenated without padding, and chunks are split at window boundaries.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from scoremill.errors import InputError
from scoremill.functions.sql_text import identifier
from scoremill.llm.cells import pack_cells
from scoremill.llm.scratch import materialize
from scoremill.llm.spread import add_salt
from scoremill.llm.vocabularies import Encoder
from scoremill.llm.words import offsets, group_indices, sanitized_text, text_blocks
from scoremill.sources.tables import create_local_dataframe

WINDOW = 2048
_BLOCK_BYTES = 2 << 20
_SLOT_SCHEMA = "slot_length long, first_rank long, end_rank long, per_pattern long, base long, stride long"


class _Slot(NamedTuple):
    """Placement of a rank range of equal-length chunks, in tokens from the start of the first sequence."""

    length: int
    first_rank: int
    end_rank: int
    per_pattern: int
    base: int
    stride: int


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, eos_id: int, window: int = WINDOW
) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text), append ``eos_id`` to each, and split those longer than ``window``.

    Returns one row per chunk: doc_id, start (token offset within the document), length, doc_tokens, and ids (token IDs
    packed into a binary value as little-endian uint32).

    Null or empty text yields one chunk containing only the EOS token; long text is split, never truncated. doc_id is
    passed through and may be null, and rows are not deduplicated. Other columns are ignored.
    """
    if window < 1:
        raise InputError("window must be positive")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, eos = None, np.array([eos_id], np.uint32)
        for block in text_blocks(batches, _BLOCK_BYTES):
            encoder = encoder or Encoder(tokenizer_json)
            encoded = [encoder.encode(text) for text in block["text"].to_pylist()]
            ids = np.concatenate(
                [part for tokens in encoded for part in (tokens, eos)]
            ).astype("<u4", copy=False)
            doc_tokens = np.array([len(tokens) + 1 for tokens in encoded])
            n_chunks = -(-doc_tokens // window)
            doc_idx = group_indices(n_chunks)
            starts = (np.arange(len(doc_idx)) - offsets(n_chunks)[doc_idx]) * window
            lengths = np.minimum(doc_tokens[doc_idx] - starts, window)
            spans = {
                "doc_id": block["doc_id"].take(doc_idx),
                "start": starts,
                "length": lengths,
            }
            yield pa.record_batch(
                {
                    **spans,
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": pack_cells(ids, lengths),
                }
            )

    texts = documents.select("doc_id", sanitized_text())
    chunk_schema = StructType.fromDDL(
        "start long, length long, doc_tokens long, ids binary"
    )
    return texts.mapInArrow(
        tokenize_batches, StructType([texts.schema["doc_id"], *chunk_schema])
    )


def pack(
    chunks: DataFrame, window: int = WINDOW, max_padding: float = 0.005
) -> DataFrame:
    """Assign ``chunks`` (doc_id, start, length, ids, ...) to sequences, adding ids_crc32, sequence_id and offset.

    Sequence IDs are consecutive from 0, and each sequence is filled contiguously from offset 0. The sequence count is
    at most that needed for all tokens plus a ``max_padding`` fraction. Chunks are split in two only if packing them
    whole would exceed that limit.

    Duplicate chunks get distinct positions. Other columns are passed through; the three added columns are overwritten
    if already present.
    """
    if max_padding < 0:
        raise InputError("max_padding must not be negative")
    chunks = chunks.drop("ids_crc32", "sequence_id", "offset")
    columns = chunks.columns
    metadata = struct("*").dropFields("ids").alias("piece")
    sort_key = xxhash64("doc_id", "start").alias("turn")
    checksum = crc32("ids").alias("whole_crc32")
    chunks = chunks.select(metadata, "length", "ids", checksum, sort_key)
    chunks = add_salt(materialize(chunks, "pieces"), "turn")
    valid_length = when(col("length").between(1, window), col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise InputError(f"every piece must have a length from 1 to {window}")
    slots = list(
        _build_slots(minimum_slack_plan(histogram, window), window, max_padding)
    )
    # With a separate column, callers that select only checksums shuffle token IDs just for chunks that may be split.
    may_split = col("length").isin(
        {slot.length for slot in slots if slot.stride < window}
    )
    chunks = chunks.withColumn("loose_ids", when(may_split, col("ids")))
    return _split_at_window_boundaries(
        _assign_positions(chunks, slots), columns, window
    )


def _assign_positions(chunks: DataFrame, slots: list[_Slot]) -> DataFrame:
    """Add each chunk's position, in tokens from the start of the first sequence."""
    # Lengths can be heavily skewed, so rank within each salt bucket and offset by the cumulative bucket counts.
    prior_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    salt_offsets = (
        chunks.groupBy("length", "salt")
        .count()
        .select("length", "salt", prior_count.alias("before"))
    )
    local_rank = row_number().over(
        Window.partitionBy("length", "salt").orderBy("turn", "whole_crc32")
    )
    ranked = chunks.join(salt_offsets, ["length", "salt"]).withColumn(
        "rank", col("before") + local_rank - 1
    )
    # Safe to broadcast: each pattern nearly exhausts one length, so the slot count is a small multiple of the window.
    slot_ranges = broadcast(
        create_local_dataframe(chunks.sparkSession, slots, _SLOT_SCHEMA)
    )
    assigned = ranked.join(
        slot_ranges,
        expr("length = slot_length AND rank >= first_rank AND rank < end_rank"),
    )
    position_sql = "base + (rank - first_rank) div per_pattern * stride + (rank - first_rank) % per_pattern * length"
    return assigned.withColumn("position", expr(position_sql))


def _split_at_window_boundaries(
    chunks: DataFrame, columns: list[str], window: int
) -> DataFrame:
    """Split each chunk into one row per sequence it overlaps, with ``columns``, ids_crc32, sequence_id and offset."""
    explode_sql = f"explode(sequence(position div {window}, (position + length - 1) div {window})) AS sequence_id"
    parts = (
        chunks.selectExpr("*", explode_sql)
        .selectExpr("*", f"greatest(sequence_id * {window} - position, 0) AS skipped")
        .selectExpr("*", f"position + skipped - sequence_id * {window} AS offset")
        .selectExpr("*", f"least(length - skipped, {window} - offset) AS taken")
    )
    byte_range = "4 * skipped + 1, 4 * taken"
    overrides = {
        "start": "piece.start + skipped",
        "length": "taken",
        "ids": f"substring(ids, {byte_range})",
    }
    projections = (
        f"{overrides.get(name, f'piece.{identifier(name)}')} AS {identifier(name)}"
        for name in columns
    )
    checksum_sql = f"if(taken = length, whole_crc32, crc32(substring(loose_ids, {byte_range}))) AS ids_crc32"
    return parts.selectExpr(*projections, checksum_sql, "sequence_id", "offset")


def assemble_sequences(
    packed: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Concatenate the token IDs from ``pack`` into sequences (sequence_id, n_tokens, ids) padded to ``window``."""
    parts = sort_array(collect_list(struct("offset", "ids"))).getField("ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    concatenated = aggregate("parts", lit(b""), lambda acc, part: concat(acc, part))
    ids = rpad(concatenated, 4 * window, lit(pad_id.to_bytes(4, "little")))
    return sequences.select("sequence_id", "n_tokens", ids.alias("ids"))


def minimum_slack_plan(
    histogram: Mapping[int, int], window: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (pattern, sequence count) pairs that cover ``histogram``. A pattern maps chunk lengths to counts.

    Each pattern combines the longest remaining chunk with the chunks that best fill the rest of the window. It is
    repeated as often as possible, so the pattern count depends on the window size and barely on the chunk count.
    """
    remaining = Counter(dict(sorted(histogram.items(), reverse=True)))
    while remaining := +remaining:
        longest = next(iter(remaining))
        pattern = solve_subset_sum(
            {**remaining, longest: remaining[longest] - 1}, window - longest
        )
        pattern[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        remaining.subtract(
            {length: count * repeats for length, count in pattern.items()}
        )
        yield pattern, repeats


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the counts by length from ``available`` with the largest total not exceeding ``capacity``.

    Uses bitset dynamic programming, where bit s is set if the sum s is reachable. Each length's count is decomposed
    into groups of 1, 2, 4 and so on, and the bitset before each group is saved for backtracking. Lengths listed earlier
    are preferred.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        count = min(count, capacity // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            steps.append((reachable, length, group_size))
            reachable = (reachable | reachable << length * group_size) & capacity_mask
            count = count - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for prev_reachable, length, group_size in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def _build_slots(
    plan: Iterable[tuple[Counter, int]], window: int, max_padding: float
) -> Iterator[_Slot]:
    """Yield one slot per (pattern, length). Patterns are padded, fullest first, until the padding budget runs out."""
    patterns = [
        (sum(pattern.elements()), pattern, repeats) for pattern, repeats in plan
    ]
    total_tokens = sum(
        pattern_tokens * repeats for pattern_tokens, _, repeats in patterns
    )
    padding_budget = (
        math.ceil(total_tokens * (1 + max_padding) / window) * window - total_tokens
    )
    next_rank, position = Counter(), 0
    for pattern_tokens, pattern, repeats in sorted(
        patterns, key=lambda entry: -entry[0]
    ):
        padding_budget -= (window - pattern_tokens) * repeats
        base = position
        stride = window if padding_budget >= 0 else pattern_tokens
        for length, count in sorted(pattern.items(), reverse=True):
            yield _Slot(
                length,
                next_rank[length],
                next_rank[length] + count * repeats,
                count,
                base,
                stride,
            )
            next_rank[length] += count * repeats
            base += length * count
        position += stride * repeats
