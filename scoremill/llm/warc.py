"""Read and write web archives (WARC 1.1) as a table of chunks.

A record is a sequence of rows keyed by (record_id, chunk_no), each holding a size-limited slice of its payload. The
writer streams these rows into archives, and the reader streams archives back into rows with a running payload digest.
Neither needs to hold a whole record in memory, regardless of its size.
"""

import base64
import hashlib
import io
import itertools
import re
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    length,
    lit,
    sha1,
    split_part,
)

from scoremill.errors import InputError
from scoremill.llm.scratch import materialize
from scoremill.llm.spread import salted_join
from scoremill.sources.files import escape_glob, make_folder, to_qualified_uri
from scoremill.sources.tables import arrow_schema, require_empty_path

CHUNK_BYTES = 64 << 10
_BATCH_BYTES = 4 << 20
_MAX_HEADER_BYTES = 16 << 20
_GZIP_FRAMING = 31
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_NAMES = ("record-id", "refers-to")
_READ_SCHEMA = (
    "record_id string, chunk_no long, is_last boolean, record_type string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, data binary, digest_so_far string"
)


class Chunk(NamedTuple):
    """A row of the chunk table. The payload size and SHA-1 describe the full payload, even for revisit records."""

    record_id: str
    chunk_no: int
    is_last: bool
    record_type: str
    target_uri: str | None
    refers_to: str | None
    payload_bytes: int | None
    payload_digest: str | None
    data: bytes


def chunk_pages(
    pages: DataFrame, min_revisit_bytes: int = 1000, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Convert each row of ``pages`` (page_id, url, html) to a chunked record with the UTF-8 html as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest page_id becomes the response
    record, and the others become revisit records that refer to it and store no payload.

    Null html is treated as empty, and an empty payload produces one empty chunk. A null page_id sorts lowest.
    Duplicate rows produce identical records. Other columns are ignored.
    """
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    size = length("payload").cast("long")
    digest = sha1("payload")
    pages = pages.select("page_id", "url", payload).withColumns(
        {"payload_bytes": size, "payload_digest": digest}
    )
    pages = pages.withColumn("record_id", _record_id("page_id"))

    candidates = pages.filter(col("payload_bytes") >= min_revisit_bytes).select(
        "page_id", "payload_digest"
    )
    candidates = materialize(candidates.distinct(), "payloads")
    originals = candidates.groupBy("payload_digest").agg(
        F.max("page_id").alias("original"), count("*").alias("n")
    )
    revisits = salted_join(
        candidates, originals.filter("n > 1"), ["payload_digest"], "page_id"
    ).filter("NOT page_id <=> original")
    revisits = revisits.select(
        _record_id("page_id").alias("record_id"),
        _record_id("original").alias("refers_to"),
    )
    # Materialize so Spark knows the size and can broadcast a small revisits table instead of shuffling the pages.
    records = pages.join(materialize(revisits, "revisits"), "record_id", "left")

    last_chunk = (
        f"if(refers_to IS NULL, greatest(payload_bytes - 1, 0) div {chunk_bytes}, 0)"
    )
    return records.withColumn(
        "chunk_no", expr(f"explode(sequence(0, {last_chunk}))")
    ).selectExpr(
        "record_id",
        "chunk_no",
        f"chunk_no = {last_chunk} AS is_last",
        "if(refers_to IS NULL, 'response', 'revisit') AS record_type",
        "make_valid_utf8(url) AS target_uri",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        f"if(refers_to IS NULL, substring(payload, chunk_no * {chunk_bytes} + 1, {chunk_bytes}), X'') AS data",
    )


def parse_page_id(record_id: str) -> Column:
    """Extract the page ID from a record ID generated by ``chunk_pages``."""
    return split_part(record_id, lit(":"), lit(3)).try_cast("long")


def _record_id(page_id: str) -> Column:
    return concat_ws(
        ":",
        lit("urn:page"),
        coalesce(col(page_id).cast("string"), lit("")),
        "payload_digest",
    )


def write_archives(
    chunks: DataFrame, folder: str, crawled_at: datetime | None = None, level: int = 1
) -> DataFrame:
    """Write each partition of ``chunks`` to a ``.warc.gz`` file in the new ``folder``. Returns path and n_records.

    A record's chunks must be consecutive within one partition, as produced by ``chunk_pages`` and ``read_chunks``.
    Each record is a separate gzip member. Files are written to a temporary path and renamed when complete, so a retried
    task overwrites its earlier output. A null URI is written as about:blank, and whitespace in a URI is percent-encoded.
    """
    spark = chunks.sparkSession
    require_empty_path(spark, folder)
    make_folder(spark, folder)
    base_uri = to_qualified_uri(spark, folder)
    date = (
        (crawled_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _iter_chunks(batches)
        if (first := next(rows, None)) is None:
            return
        uri = f"{base_uri}/part-{TaskContext.get().partitionId():05d}.warc.gz"
        fs, path = FileSystem.from_uri(uri)
        temp_path = f"{path}.{uuid.uuid4().hex}.open"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            n_records = write_records(
                itertools.chain([first], rows), stream, date, level
            )
        fs.move(temp_path, path)
        yield pa.record_batch({"path": [uri], "n_records": [n_records]})

    return materialize(
        chunks.select(*Chunk._fields).mapInArrow(
            write_partition, "path string, n_records long"
        ),
        "archive-list",
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the paths of all ``.warc`` and ``.warc.gz`` files in ``folder`` without opening them."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(escape_glob(folder))
    )
    return files.select(col("_metadata.file_path").alias("path"))


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read all records in ``archives`` (path) as chunks, with the running payload SHA-1 in digest_so_far.

    Each archive is streamed by a separate task. A truncated or malformed archive fails the job.
    """
    schema = arrow_schema(_READ_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            fs, path = FileSystem.from_uri(quote(uri, safe=string.punctuation))
            with io.BufferedReader(fs.open_input_stream(path), 1 << 20) as stream:
                for chunk, digest in read_records(stream, chunk_bytes):
                    rows.append((*chunk, digest))
                    buffered_bytes += len(chunk.data) + 512
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.record_batch(
                            list(zip(*rows, strict=True)), schema=schema
                        )
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)

    return (
        archives.select("path")
        .repartitionByRange(max(archives.count(), 1), "path")
        .mapInArrow(read_partition, _READ_SCHEMA)
    )


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record from ``read_chunks``, using only its last chunk to avoid a shuffle.

    payload_digest is the computed digest, or the declared digest for a revisit. ``intact`` is false on a mismatch.
    """
    digest = "if(record_type = 'revisit', payload_digest, digest_so_far)"
    return chunks.filter("is_last").selectExpr(
        "record_id",
        "record_type",
        "target_uri",
        "refers_to",
        "chunk_no + 1 AS n_chunks",
        "payload_bytes",
        f"{digest} AS payload_digest",
        f"coalesce({digest} = payload_digest, true) AS intact",
    )


def write_records(
    chunks: Iterable[Chunk], stream: BinaryIO, date: str, level: int = 1
) -> int:
    """Compress chunks incrementally into ``stream`` and return the number of records written."""
    n_records, expected = 0, None
    for chunk in chunks:
        if (chunk.record_id, chunk.chunk_no) != (expected or (chunk.record_id, 0)):
            raise InputError(
                f"chunk {chunk.chunk_no} of {chunk.record_id} is out of order"
            )
        if chunk.chunk_no == 0:
            compressor = zlib.compressobj(level, wbits=_GZIP_FRAMING)
            stream.write(compressor.compress(_build_headers(chunk, date)))
        stream.write(compressor.compress(chunk.data))
        expected = None if chunk.is_last else (chunk.record_id, chunk.chunk_no + 1)
        if chunk.is_last:
            stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
            n_records += 1
    if expected:
        raise InputError(f"chunk {expected[1]} of {expected[0]} is missing")
    return n_records


def read_records(
    stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[Chunk, str]]:
    """Yield each chunk of an uncompressed archive with the running digest of its record's payload."""
    while version := stream.readline(_MAX_HEADER_BYTES):
        if not version.strip():
            continue
        warc_headers, _ = _read_header_fields(stream, _MAX_HEADER_BYTES)
        if (
            not version.startswith(b"WARC/")
            or not warc_headers.get("content-length", "").isdecimal()
        ):
            raise InputError(f"no WARC record starts at {version[:40]!r}")
        remaining = int(warc_headers["content-length"])
        http_headers = {}
        if warc_headers.get("content-type", "").startswith("application/http"):
            http_headers, header_bytes = _read_header_fields(
                stream, min(remaining, _MAX_HEADER_BYTES)
            )
            remaining -= header_bytes
        record_type = warc_headers.get("warc-type")
        size = remaining
        if record_type == "revisit":
            size = (
                int(http_headers["content-length"])
                if http_headers.get("content-length", "").isdecimal()
                else None
            )
        record_id, refers_to = (
            warc_headers.get(f"warc-{name}", "").strip("<>") or None
            for name in _RECORD_NAMES
        )
        declared_digest = _hex_digest(warc_headers.get("warc-payload-digest", ""))
        metadata = (
            record_type,
            warc_headers.get("warc-target-uri"),
            refers_to,
            size,
            declared_digest,
        )
        digest = hashlib.sha1()
        for chunk_no in range(max(-(-remaining // chunk_bytes), 1)):
            data = stream.read(min(chunk_bytes, remaining))
            if len(data) < min(chunk_bytes, remaining):
                raise InputError(f"the archive ends inside {record_id}")
            digest.update(data)
            remaining -= len(data)
            yield Chunk(
                record_id, chunk_no, remaining == 0, *metadata, data
            ), digest.hexdigest()


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from map(
                Chunk,
                *(column.to_pylist() for column in batch.slice(start, 256).columns),
            )


def _build_headers(chunk: Chunk, date: str) -> bytes:
    """Build the WARC and HTTP headers that precede the payload."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {chunk.payload_bytes}\r\n\r\n"
    uri = _UNSAFE_IN_URI.sub(
        lambda match: quote(match[0]), chunk.target_uri or "about:blank"
    )
    is_revisit = chunk.record_type == "revisit"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {chunk.record_type}",
        f"WARC-Record-ID: <{chunk.record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(chunk.payload_digest)).decode()}",
        *(
            [
                f"WARC-Refers-To: <{chunk.refers_to}>",
                f"WARC-Profile: {_REVISIT_PROFILE}",
            ]
            if is_revisit
            else []
        ),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http_header) + (0 if is_revisit else chunk.payload_bytes)}",
    ]
    return "\r\n".join([*lines, "", http_header]).encode()


def _read_header_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Read header fields up to the next blank line. Return them by lowercase name, with the number of bytes read."""
    lines, bytes_read = [], 0
    while line := stream.readline(max_bytes - bytes_read):
        bytes_read += len(line)
        if line in (b"\r\n", b"\n"):
            break
        lines.append(line.partition(b":"))
    return {
        name.lower().decode("latin-1"): value.strip().decode(errors="replace")
        for name, _, value in lines
    }, bytes_read


def _hex_digest(digest_header: str) -> str | None:
    """Normalize a base32 or hex SHA-1 digest header to hex. Return None for other algorithms."""
    algorithm, _, value = digest_header.lower().partition(":")
    if algorithm != "sha1":
        return None
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value
