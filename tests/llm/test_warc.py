"""Test WARC archives for lossless round trips, file format handling and bounded memory usage."""

import gzip
import hashlib
import io
import tracemalloc

import duckdb
import pytest

from scoremill.errors import InputError
from scoremill.llm import queries, queries_sql, warc
from tests.helpers import assert_same_rows
from tests.llm.corpora import create_dataframe

PAGE_SCHEMA = "page_id long, url string, html string"
DATE = "2024-01-01T00:00:00Z"

# Synthetic third-party archive: one record has no HTTP header and the other has an incorrect digest.
EXTERNAL_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n"
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:uuid:2>\r\n"
    b"WARC-Payload-Digest: sha1:" + b"A" * 32 + b"\r\n"
    b"Content-Type: application/http\r\nContent-Length: 23\r\n\r\nHTTP/1.0 200 OK\r\n\r\nbody\r\n\r\n"
)


def sha1(data):
    return hashlib.sha1(data).hexdigest()


def test_round_trip_preserves_edge_case_pages(spark, tmp_path):
    # The pages are synthetic, and some attempt WARC header injection.
    duplicate_html = "é" * 500
    injection_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n" * 3000
    bodies = [
        None,
        "",
        "x" * 999,
        "x" * 999,
        duplicate_html,
        duplicate_html,
        injection_html,
        duplicate_html,
    ]
    pages = [(n - 1, f"http://a.example/{n}", html) for n, html in enumerate(bodies)]
    pages += [
        (None, None, duplicate_html),
        pages[4],
        (20, "http://a.example/é \r\nWARC-Type: revisit", "page"),
    ]
    output_dir = str(tmp_path / "archives [1] é")
    archives_df = warc.write_archives(
        warc.chunk_pages(create_dataframe(spark, pages, PAGE_SCHEMA), chunk_bytes=333),
        output_dir,
    )
    assert archives_df.groupBy().sum("n_records").first()[0] == len(pages)

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = 6 if html == duplicate_html and page_id != 6 else None
        stored_payload = b"" if original_id else payload
        for chunk_no, start in enumerate(range(0, len(stored_payload) or 1, 700)):
            chunk_fields = stored_payload[start : start + 700], sha1(
                stored_payload[: start + 700]
            )
            expected.append(
                (
                    page_id,
                    original_id,
                    len(payload),
                    sha1(payload),
                    chunk_no,
                    *chunk_fields,
                )
            )
    chunks_df = warc.read_chunks(warc.list_archives(spark, output_dir), chunk_bytes=700)
    page_id_cols = warc.parse_page_id("record_id"), warc.parse_page_id("refers_to")
    content_cols = (
        "payload_bytes",
        "payload_digest",
        "chunk_no",
        "data",
        "digest_so_far",
    )
    assert_same_rows(chunks_df.select(*page_id_cols, *content_cols), expected)
    records = warc.summarize_records(chunks_df).collect()
    assert all(record.intact for record in records)
    uris = {record.target_uri for record in records}
    assert {"about:blank", "http://a.example/é%20%0D%0AWARC-Type:%20revisit"} < uris
    with pytest.raises(InputError, match="in use"):
        warc.write_archives(chunks_df, output_dir)


def test_empty_input_produces_no_records(spark, tmp_path):
    assert warc.read_chunks(
        warc.write_archives(
            warc.chunk_pages(create_dataframe(spark, [], PAGE_SCHEMA)), str(tmp_path)
        )
    ).isEmpty()


def test_reads_and_verifies_external_archives(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(EXTERNAL_WARC)
    records_df = warc.summarize_records(
        warc.read_chunks(warc.list_archives(spark, str(tmp_path)))
    )
    expected = [
        ("warcinfo", 4, sha1(b"info"), True),
        ("response", 4, sha1(b"body"), False),
    ]
    assert_same_rows(
        records_df.select("record_type", "payload_bytes", "payload_digest", "intact"),
        expected,
    )


@pytest.mark.parametrize(
    "archive", [EXTERNAL_WARC[:-6], EXTERNAL_WARC[:30], b"junk\r\n" + EXTERNAL_WARC]
)
def test_rejects_malformed_archives(archive):
    with pytest.raises(InputError):
        list(warc.read_records(io.BytesIO(archive)))


def make_record_chunks(chunk_numbers, n_chunks, chunk_bytes):
    header = "response", None, None, n_chunks * chunk_bytes, "00" * 20
    return (
        warc.Chunk("urn:big", n, n == n_chunks - 1, *header, bytes(chunk_bytes))
        for n in chunk_numbers
    )


@pytest.mark.parametrize("numbers", [[0, 2], [1, 2], [0, 1]])
def test_rejects_records_with_missing_chunks(numbers):
    with pytest.raises(InputError, match="chunk"):
        warc.write_records(make_record_chunks(numbers, 3, 1), io.BytesIO(), DATE)


def test_streams_large_record_with_bounded_memory():
    archive = io.BytesIO()
    tracemalloc.start()
    warc.write_records(make_record_chunks(range(1000), 1000, 1 << 16), archive, DATE)
    bytes_read = sum(
        len(chunk.data)
        for chunk, _ in warc.read_records(gzip.open(io.BytesIO(archive.getvalue())))
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == 1000 << 16 and peak_bytes < bytes_read / 20


def test_query_matches_reference_sql(spark, ordinary_dir):
    expected = duckdb.read_parquet(f"{ordinary_dir}/pages.parquet").query(
        "pages", queries_sql.ARCHIVED_PAGES
    )
    assert_same_rows(queries.archived_pages(spark, ordinary_dir), expected.fetchall())
