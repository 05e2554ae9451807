"""Test pigeonhole matching against a dynamic programming edit distance reference."""

import random

import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st

from scoremill.llm import decontamination, queries
from scoremill.llm.decontamination import closest_stretch, drop_leaked, find_leaks
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_dataframe,
    given,
    generate_text,
    split_words,
)

ITEM_SCHEMA = "item_id long, text string"


def min_substring_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    best_match = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (pattern_symbol != symbol),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best_match = min(best_match, (column[-1], end))
    return best_match


@for_all(st.text("abc", max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert closest_stretch(pattern, text) == min_substring_edit_distance(pattern, text)


@pytest.mark.parametrize("wave_bytes", [1 << 20, 400])
def test_finds_all_matches_within_edit_distance_threshold(spark, wave_bytes):
    rng = random.Random(0)
    items = [
        (n, generate_text(n, length, vocabulary=12))
        for n, length in enumerate([1, 4, 5, 9, 10, 23, 70])
    ]
    items += [(None, "long long long"), (8, None), (9, " "), items[3]]
    edited_items = [
        apply_random_edits(
            items[n % 5 + 2][1], n, rng.randrange(5) * (1 + 5 * (n % 5 == 4))
        )
        for n in range(60)
    ]
    texts = [
        f"{generate_text(100 + n, n % 7, 12)} {passage} {generate_text(200 + n, n % 5, 12)}"
        for n, passage in enumerate(edited_items)
    ]
    documents = [*enumerate(texts + EDGE_CASE_TEXTS), (None, texts[0]), (1, texts[1])]
    expected = []
    for doc_id, text in documents:
        for item_id, item in set(items):
            pattern = split_words(item)
            distance, end = min_substring_edit_distance(
                pattern, split_words(text)[:500]
            )
            if pattern and distance <= len(pattern) // 5:
                expected.append((doc_id, item_id, distance, len(pattern), end))
    leaks_df = find_leaks(
        create_dataframe(spark, documents),
        create_dataframe(spark, items, ITEM_SCHEMA),
        wave_bytes=wave_bytes,
    )
    assert_same_rows(leaks_df.drop("text_hash"), expected)


@pytest.mark.parametrize("slab_size", [1, 70, 1 << 18])
def test_shared_boilerplate_does_not_trigger_excessive_verification(
    monkeypatch, slab_size
):
    phrase = "which of the following is true"
    verified_patterns = []
    items = [f"{phrase} {generate_text(n, 24)}" for n in range(20)]
    texts = [
        f"{generate_text(50 + n, 30)} {phrase} {generate_text(90 + n, 30)} {apply_random_edits(items[n], n, n // 2)}"
        for n in range(20)
    ]

    def verification_spy(pattern, text):
        verified_patterns.append(tuple(pattern))
        return closest_stretch(pattern, text)

    monkeypatch.setattr(decontamination, "closest_stretch", verification_spy)
    monkeypatch.setattr(decontamination, "_SLAB_SIZE", slab_size)
    index = decontamination._PieceIndex(
        pa.table({"item_id": range(20), "text": items}), 0.2
    )
    [leaks] = index.search(
        [pa.record_batch({"doc_id": range(20), "text_hash": range(20), "text": texts})]
    )
    pairs = [(doc_id, item_id) for doc_id in range(20) for item_id in range(20)]
    best_matches = [
        (
            doc_id,
            item_id,
            *min_substring_edit_distance(
                split_words(items[item_id]), split_words(texts[doc_id])
            ),
        )
        for doc_id, item_id in pairs
    ]
    actual = pa.table(leaks).select(["doc_id", "item_id", "distance", "end_word"])
    assert_same_rows(actual, [row for row in best_matches if row[2] <= 6])
    assert len(verified_patterns) < len(pairs) / 4


def test_matching_ignores_case_punctuation_and_position(spark):
    items_df = create_dataframe(
        spark, [(0, "¿Cuál es la capital de Élbonia?")], ITEM_SCHEMA
    )
    contaminated_text = "filler " * 50_000 + 'CUÁL  es\nla "capital" de élbonia'
    documents_df = create_dataframe(
        spark,
        [
            (1, contaminated_text),
            (1, "cuál es"),
            (2, "la capital de élbonia"),
            (None, contaminated_text),
            (None, None),
        ],
    )
    clean_df = drop_leaked(documents_df, find_leaks(documents_df, items_df))
    assert clean_df.columns == documents_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [(1, "cuál es"), (2, "la capital de élbonia"), (None, None)],
    )


def test_empty_tables_have_no_leaks(spark):
    assert find_leaks(
        create_dataframe(spark, []),
        create_dataframe(spark, [(0, "an item")], ITEM_SCHEMA),
    ).isEmpty()
    assert find_leaks(
        create_dataframe(spark, [(0, "a text")]),
        create_dataframe(spark, [], ITEM_SCHEMA),
    ).isEmpty()


def test_query_finds_documents_containing_benchmark_items(spark, ordinary_dir):
    documents = given(ordinary_dir, "documents", "doc_id", "text")
    items = given(ordinary_dir, "benchmark", "item_id", "text")
    exact_matches = [
        (doc_id, item_id)
        for doc_id, text in documents
        for item_id, item in items
        if item in text
    ]
    leaks = queries.benchmark_leaks(spark, ordinary_dir).collect()
    assert (
        set()
        < set(exact_matches)
        <= {(row.doc_id, row.item_id) for row in leaks if row.distance == 0}
    )
    assert len(leaks) < 1.5 * len(exact_matches)
