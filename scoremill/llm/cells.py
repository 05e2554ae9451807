"""Serialization of numeric arrays into binary cells for compact shuffles.

A corpus has about one token per six bytes, so one row per token would shuffle many times the corpus size. Token
statistics are instead shuffled as one row per sender and destination, with flat arrays packed into binary cells.
Senders pre-aggregate their counts and keys are hashed, so a hot key contributes at most one entry per sender.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from scoremill.llm.words import BLOCK_BYTES, Words, offsets, string_hashes, text_blocks

SHARD_TOKENS = 2_000_000
ROUTING_SCHEMA = "address long, sender long, size long"


def pack_cells(values: np.ndarray, sizes: np.ndarray | None = None) -> pa.Array:
    """Pack ``values`` into consecutive binary cells of ``sizes`` elements, or into one cell if ``sizes`` is None."""
    values = np.ascontiguousarray(values)
    item_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    byte_offsets = offsets([len(values)] if sizes is None else sizes) * item_bytes
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(values.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def unpack_cells(cells: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack and concatenate binary cells into a single array."""
    return np.frombuffer(b"".join(cells.to_numpy(zero_copy_only=False)), dtype)


def cell_sizes(cells: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Return the number of elements in each cell."""
    return (
        pc.binary_length(cells).to_numpy().astype(np.int64) // np.dtype(dtype).itemsize
    )


def encode_messages(
    sender: int, addresses: np.ndarray, sizes: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Build one ``ROUTING_SCHEMA`` row per address, compressing each column's next ``size`` values into a cell."""
    compress = zstandard.ZstdCompressor(level=1).compress
    routing = {
        "address": addresses,
        "sender": np.full(len(addresses), sender, np.int64),
        "size": sizes,
    }
    packed = {
        name: pack_cells(values, sizes).to_numpy(zero_copy_only=False)
        for name, values in columns.items()
    }
    return pa.record_batch(
        routing
        | {
            name: pa.array(map(compress, raw), pa.binary())
            for name, raw in packed.items()
        }
    )


def decode_messages(cells: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decompress a column produced by ``encode_messages`` into a single array."""
    decompress = zstandard.ZstdDecompressor().decompress
    return np.frombuffer(b"".join(map(decompress, cells.drop_null().to_numpy())), dtype)


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Assign each hash to a shard by range-partitioning the hash space."""
    return ((keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).astype(
        np.int64
    )


def route_to_shards(
    sender: int, shard: np.ndarray, /, **columns: np.ndarray
) -> pa.RecordBatch:
    """Route each value to its shard. ``shard`` must be ascending so that replies sorted by sender match input order."""
    starts = np.flatnonzero(np.diff(shard, prepend=-1))
    return encode_messages(
        sender, shard[starts], np.diff(starts, append=len(shard)), **columns
    )


def to_struct_array(batch: pa.RecordBatch) -> pa.Array:
    """Wrap all rows of ``batch`` in a single array-of-structs value."""
    return pa.ListArray.from_arrays([0, len(batch)], batch.to_struct_array())


def iter_row_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield each row of a partition as a single-row table."""
    return (
        pa.table(batch.slice(row, 1)) for batch in batches for row in range(len(batch))
    )


def build_word_blocks(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize texts into ASCII-lowercased words and return one row per block of documents.

    Columns other than ``text`` are passed through. Block ids depend on the partitioning, so materialize the result
    before reading it more than once. Use ``WordBlock`` to decode a row.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_idx, block in enumerate(text_blocks(batches, block_bytes)):
            words = Words.of(pc.ascii_lower(block["text"]))
            # The high bytes of token ids are mostly zero, so grouping bytes by position improves compression.
            byte_planes = words.tokens.astype(np.int32).view(np.uint8).reshape(-1, 4).T
            yield pa.record_batch(
                {
                    "block": [TaskContext.get().partitionId() << 32 | block_idx],
                    "n_tokens": [len(words.tokens) + len(block)],
                    "hashes": pack_cells(string_hashes(words.vocabulary)),
                    "tokens": [zstandard.compress(byte_planes.tobytes(), 1)],
                    "lengths": pack_cells(words.lengths),
                    "documents": to_struct_array(block.drop_columns("text")),
                }
            )

    schema = StructType.fromDDL(
        "block long, n_tokens long, hashes binary, tokens binary, lengths binary"
    )
    passthrough_type = ArrayType(documents.drop("text").schema.toNullable())
    return documents.mapInArrow(
        encode_partition, schema.add("documents", passthrough_type)
    )


def shard_count(blocks: DataFrame, shard_tokens: int) -> int:
    """Return the number of shards needed for each to hold the keys of about ``shard_tokens`` tokens."""
    return (blocks.agg(F.sum("n_tokens")).first()[0] or 0) // shard_tokens + 1


class WordBlock:
    """A decoded ``build_word_blocks`` row. ``tokens`` index into ``hashes``; ``lengths`` are word counts per text."""

    def __init__(self, row: pa.Table):
        self.number = row["block"][0].as_py()
        self.hashes = unpack_cells(row["hashes"], np.uint64)
        byte_planes = np.frombuffer(
            zstandard.decompress(row["tokens"][0].as_py()), np.uint8
        ).reshape(4, -1)
        self.tokens = np.stack(byte_planes, axis=1).view(np.int32).reshape(-1)
        self.lengths = unpack_cells(row["lengths"], np.int64)
        self.documents = pa.RecordBatch.from_struct_array(row["documents"][0].values)
