"""Test line deduplication against a sequential reference implementation."""

import random

import pytest

from scoremill.llm import queries
from scoremill.llm.line_dedup import remove_repeated_lines, deduplicate_document_lines
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_dataframe,
    given,
)


def deduplicate_lines_sequentially(documents, window):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(documents), key=lambda row: (row[0] is None, row[0])
    ):
        lines, removed = [] if text is None else text.split("\n"), set()
        nonblank_lines = [
            (line_number, content)
            for line_number, line in enumerate(lines)
            if (content := line.strip(" \t\r\v\f"))
        ]
        for start in range(len(nonblank_lines) - window + 1):
            line_numbers, window_lines = zip(
                *nonblank_lines[start : start + window], strict=True
            )
            if window_lines in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(window_lines)
        span_starts, span_ends = (
            sorted(n for n in removed if n + step not in removed) for step in (-1, 1)
        )
        spans = [
            {"first": first, "last": last}
            for first, last in zip(span_starts, span_ends, strict=True)
        ]
        deduplicated_text = text and "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        results[doc_id, text] = (
            doc_id,
            deduplicated_text,
            len(lines),
            len(removed),
            spans,
        )
    return [results[row] for row in documents]


@pytest.mark.parametrize("window", [1, 3])
def test_removes_duplicate_line_windows_after_first_occurrence(spark, window):
    rng = random.Random(0)
    lines = ["a", "b", " b\t\r", "c\x0b", "d", "e", "f", "A", "", "\x0c "]
    texts = (
        ["\n".join(rng.choices(lines, k=n % 25)) for n in range(80)]
        + EDGE_CASE_TEXTS
        + ["x\ny\n" * 20_000]
    )
    documents = [*enumerate(texts), (9, texts[9]), (None, texts[20])]
    assert_same_rows(
        remove_repeated_lines(create_dataframe(spark, documents), window),
        deduplicate_lines_sequentially(documents, window),
    )


def test_drops_emptied_documents_and_preserves_other_columns(spark):
    documents_df = create_dataframe(
        spark,
        [
            (1, "a\nb\nc"),
            (2, "a\nb\nc\n"),
            (3, "new\na\nb\nc"),
            (4, None),
            (5, ""),
            (3, "other"),
        ],
    )
    deduplicated_df = deduplicate_document_lines(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = [(1, "a\nb\nc"), (3, "new"), (4, None), (5, ""), (3, "other")]
    assert_same_rows(
        deduplicated_df,
        [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_dataframe(spark, [])).isEmpty()


def test_query_matches_sequential_reference_without_python_udfs(spark, ordinary_dir):
    result_df = queries.deduplicated_lines(spark, ordinary_dir)
    assert_same_rows(
        result_df,
        deduplicate_lines_sequentially(
            given(ordinary_dir, "documents", "doc_id", "text"), 3
        ),
    )
    assert not any(name in get_physical_plan(result_df) for name in ("Python", "Arrow"))
