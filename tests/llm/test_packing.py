"""Test sequence packing, checking subset sums against brute force and token IDs against the tokenizers library."""

import math
import re
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scoremill.errors import InputError
from scoremill.llm import packing, queries
from scoremill.llm.vocabularies import Encoder, tokenizer_file
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, create_dataframe, given, generate_text

HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(0, 5), max_size=5)
FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\r\n",
        "\u00a0",
        "\x1c",
        "\x85",
        "'s",
        "<|endoftext|>",
        "漢字",
        "😀",
        "12",
    ]
)


@cache
def tokenizers_for(name):
    path = tokenizer_file(name)
    return Encoder(Path(path).read_text()), Tokenizer.from_file(path)


def encode_text(text):
    return [
        *tokenizers_for(queries.PACKING_TOKENIZER)[1]
        .encode(text or "", add_special_tokens=False)
        .ids,
        1,
    ]


def split_into_pieces(documents, window):
    for doc_id, token_ids in (
        (doc_id, encode_text(text)) for doc_id, text in documents
    ):
        for start in range(0, len(token_ids), window):
            piece = np.array(token_ids[start : start + window], "<u4")
            yield doc_id, start, len(piece), len(token_ids), piece.tobytes()


def get_validated_sequence_lengths(pieces, window):
    """Return each sequence's length, asserting that its pieces are contiguous and fit in ``window``."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= window
    )
    return sequence_lengths


@settings(deadline=None)
@for_all(HISTOGRAMS, st.integers(0, 60))
def test_subset_sum_solution_is_optimal(histogram, capacity):
    totals = (
        int(np.dot(list(histogram), counts))
        for counts in product(*(range(n + 1) for n in histogram.values()))
    )
    subset = packing.solve_subset_sum(histogram, capacity)
    assert subset <= Counter(histogram) and sum(subset.elements()) == max(
        total for total in totals if total <= capacity
    )


@for_all(HISTOGRAMS, st.sampled_from([1, 7, 10**12]))
def test_plan_uses_every_piece_once_with_bounded_pattern_count(histogram, scale):
    histogram, used_counts = {
        length: count * scale for length, count in histogram.items()
    }, Counter()
    plan = list(packing.minimum_slack_plan(histogram, 30))
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 30
        used_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert used_counts == +Counter(histogram) and len(plan) <= 4 * len(histogram)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@for_all(
    st.lists(st.text(st.characters(max_codepoint=0x52F), max_size=8) | FRAGMENTS).map(
        "".join
    )
)
def test_encoder_matches_tokenizers_library(name, text):
    encoder, tokenizer = tokenizers_for(name)
    assert (
        encoder.encode(text).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("length", [499_000, 1_100_000])
def test_encodes_very_long_whitespace_runs(length):
    text = " " * length + "x"
    assert [
        *tokenizers_for(queries.PACKING_TOKENIZER)[0].encode(text),
        1,
    ] == encode_text(text)


def test_packing_round_trip_preserves_edge_case_documents(spark):
    documents = [
        *enumerate(EDGE_CASE_TEXTS + [generate_text(n, n) for n in range(60)]),
        *[(None, "again and again")] * 40,
    ]
    pieces_df = packing.tokenize_and_split(
        create_dataframe(spark, documents),
        tokenizer_file(queries.PACKING_TOKENIZER),
        1,
        window=64,
    )
    packed_df = packing.pack(
        pieces_df.selectExpr("*", "'own' AS salt", "'old' AS offset"), window=64
    )
    expected_pieces = [
        (*piece, "own", zlib.crc32(piece[-1]))
        for piece in split_into_pieces(documents, 64)
    ]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected_pieces)
    sequence_lengths = get_validated_sequence_lengths(packed_df.collect(), 64)
    expected_sequences = defaultdict(bytes)
    assert len(sequence_lengths) <= sequence_lengths.total() // 64 + 2
    for piece in packed_df.orderBy("offset").collect():
        expected_sequences[piece.sequence_id] += piece.ids
    padded_sequences = [
        (n, sequence_lengths[n], token_ids + b"\x07\0\0\0" * (64 - sequence_lengths[n]))
        for n, token_ids in expected_sequences.items()
    ]
    assert_same_rows(
        packing.assemble_sequences(packed_df, pad_id=7, window=64), padded_sequences
    )


def test_pack_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert packing.pack(
        packing.tokenize_and_split(
            create_dataframe(spark, []), tokenizer_file(queries.PACKING_TOKENIZER), 1
        )
    ).isEmpty()
    with pytest.raises(InputError, match="length"):
        packing.pack(
            spark.sql("SELECT 1 AS doc_id, 0 AS start, 3000 AS length, X'' AS ids")
        )


@pytest.mark.parametrize("max_padding", [0, 0.005, 0.3, 1])
def test_splits_poorly_fitting_documents_to_meet_padding_limit(spark, max_padding):
    documents = [(n, f"{n}" + " word" * [32, 39, 59][n % 3]) for n in range(150)]
    pieces_df = packing.tokenize_and_split(
        create_dataframe(spark, documents),
        tokenizer_file(queries.PACKING_TOKENIZER),
        1,
        window=64,
    )
    packed_pieces = packing.pack(pieces_df, 64, max_padding).orderBy("start").collect()
    reassembled = defaultdict(bytes)
    for piece in packed_pieces:
        assert (4 * piece.start, 4 * piece.length) == (
            len(reassembled[piece.doc_id]),
            len(piece.ids),
        )
        assert piece.ids_crc32 == zlib.crc32(piece.ids)
        reassembled[piece.doc_id] += piece.ids
    assert reassembled == {
        doc_id: token_ids for doc_id, *_, token_ids in split_into_pieces(documents, 64)
    }
    sequence_lengths = get_validated_sequence_lengths(packed_pieces, 64)
    assert len(sequence_lengths) <= math.ceil(
        sequence_lengths.total() * (1 + max_padding) / 64
    )
    assert (len(packed_pieces) == len(documents)) == (max_padding == 1)


def test_checksum_query_prunes_token_ids_from_parquet_scans(
    spark, tiny_dir, session_settings
):
    session_settings({"spark.sql.maxMetadataStringLength": "1000"})
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_physical_plan(queries.packed_pieces(spark, tiny_dir)),
    )
    assert scans and not any("ids#" in columns for columns in scans)


def test_query_packs_all_tokens_with_bounded_padding(spark, tiny_dir):
    packed_df = queries.packed_pieces(spark, tiny_dir)
    pieces = split_into_pieces(given(tiny_dir, "documents", "doc_id", "text"), 2048)
    expected = [
        (doc_id, start, length, zlib.crc32(token_ids), doc_tokens)
        for doc_id, start, length, doc_tokens, token_ids in pieces
    ]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    sequence_lengths = get_validated_sequence_lengths(packed_df.collect(), 2048)
    assert len(sequence_lengths) <= sequence_lengths.total() // 2048 + 2
