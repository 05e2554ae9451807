"""Corpus-wide line deduplication using sliding windows of consecutive lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    rank,
    sort_array,
    struct,
    when,
    xxhash64,
)

from scoremill.errors import InputError
from scoremill.llm.spread import add_salt

_LINES = r"split(text, '\n')"
_WHITE_SPACE = r"' \t\r\u000B\u000C'"


def remove_repeated_lines(documents: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove from ``documents`` (doc_id, text) each window of ``window_size`` lines that occurs earlier in the corpus.

    Occurrences are ordered by doc_id, then by line number. Windows overlap, and a line is removed if any duplicate
    window covers it. Lines are trimmed of whitespace and compared by a 128-bit hash. Blank lines are skipped when
    building windows, and are removed only if they fall inside a removed span.

    Returns one row per input row: doc_id, text (the remaining lines, unchanged), n_lines, n_removed and removed (the
    merged (first, last) spans of zero-based line numbers).

    A null text stays null and has no lines. A text with fewer than ``window_size`` lines is unchanged, regardless of
    its length. Rows with the same id and text are treated as one document and get the same result. Null ids sort last,
    and different texts with the same id are ordered by their hash. Other columns are ignored.
    """
    spans = coalesce("found.spans", array())
    return _with_duplicate_spans(
        documents.select("doc_id", "text"), window_size
    ).select(
        "doc_id",
        _remaining_text().alias("text"),
        coalesce(expr(f"size({_LINES})"), lit(0)).cast("long").alias("n_lines"),
        aggregate(
            spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span.last - span.first + 1,
        ).alias("n_removed"),
        spans.alias("removed"),
    )


def deduplicate_document_lines(documents: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove lines as ``remove_repeated_lines`` does, preserving all columns and dropping rows that become blank."""
    other_columns = struct("*").withField("text", lit("")).alias("row")
    rows = _with_duplicate_spans(
        documents.select("doc_id", "text", other_columns), window_size
    )
    rows = rows.select("row", "found", _remaining_text().alias("text"))
    remaining = rows.filter(col("found").isNull() | col("text").rlike(r"\S"))
    return remaining.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _with_duplicate_spans(documents: DataFrame, window_size: int) -> DataFrame:
    """Add a ``found`` struct column containing the ``spans`` to remove, or null if there are none."""
    if window_size < 1:
        raise InputError("window must be positive")
    duplicate_spans = _merge_spans(
        _find_duplicate_windows(_hash_line_windows(documents, window_size))
    ).select(struct("*").alias("found"))
    join_condition = col("doc_id").eqNullSafe(col("found.doc_id")) & (
        xxhash64("text") == col("found.text_hash")
    )
    return documents.join(duplicate_spans, join_condition, "left")


def _hash_line_windows(documents: DataFrame, window_size: int) -> DataFrame:
    """Return one row per line window: doc_id, text_hash, first, last, and the two halves of its hash (high, low)."""
    trimmed_lines = f"transform({_LINES}, (line, number) -> struct(number, btrim(line, {_WHITE_SPACE}) AS content))"
    hashed_line = "struct(line.number, xxhash64(line.content) AS high, xxhash64(1, line.content) AS low)"
    high, low = (
        ", ".join(f"lines[i + {offset}].{half}" for offset in range(window_size))
        for half in ("high", "low")
    )
    span_fields = f"line.number AS first, lines[i + {window_size - 1}].number AS last"
    window_fields = f"{span_fields}, xxhash64({high}) AS high, xxhash64({low}) AS low"
    window_starts = f"slice(lines, 1, greatest(size(lines) - {window_size - 1}, 0))"
    return documents.selectExpr(
        "doc_id",
        "xxhash64(text) AS text_hash",
        f"transform(filter({trimmed_lines}, line -> line.content != ''), line -> {hashed_line}) AS lines",
    ).selectExpr(
        "doc_id",
        "text_hash",
        f"inline(transform({window_starts}, (line, i) -> struct({window_fields})))",
    )


def _find_duplicate_windows(line_windows: DataFrame) -> DataFrame:
    """Return every occurrence of each line window except the first.

    A window may appear in a large share of all documents, so ranking runs in two stages to avoid skew: occurrences are
    ranked within each salt bucket, and only the first of each bucket is then ranked globally.
    """
    order = [asc_nulls_last("doc_id"), "text_hash", "first"]
    salted = add_salt(line_windows, "doc_id", "text_hash", "first")
    salted = salted.withColumn(
        "place", rank().over(Window.partitionBy("high", "low", "salt").orderBy(*order))
    )
    # Known duplicates keep their salt, so ranking them again has no effect. This avoids scanning the first stage twice.
    duplicate_salt = when(col("place") > 1, col("salt"))
    ranked = salted.withColumn(
        "final_place",
        rank().over(Window.partitionBy("high", "low", duplicate_salt).orderBy(*order)),
    )
    return ranked.filter("place > 1 OR final_place > 1")


def _merge_spans(line_windows: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent line windows into spans."""
    sorted_windows = sort_array(collect_set(struct("first", "last")))
    windows_by_doc = line_windows.groupBy("doc_id", "text_hash").agg(
        sorted_windows.alias("runs")
    )
    span_starts = (
        "filter(runs, (run, i) -> i = 0 OR run.first > get(runs, i - 1).last + 1).first"
    )
    span_ends = "filter(runs, (run, i) -> i = size(runs) - 1 OR get(runs, i + 1).first > run.last + 1).last"
    return windows_by_doc.selectExpr(
        "doc_id",
        "text_hash",
        f"zip_with({span_starts}, {span_ends}, (first, last) -> struct(first, last)) AS spans",
    )


def _remaining_text() -> Column:
    """Rebuild the text from the lines outside the removed spans, splitting it only once."""
    starts = "concat(array(0), transform(found.spans, span -> span.last + 1))"
    stops = "concat(found.spans.first, array(size(lines)))"
    remaining_slices = f"zip_with({starts}, {stops}, (start, stop) -> slice(lines, start + 1, stop - start))"
    rebuilt_text = rf"transform(array({_LINES}), lines -> array_join(flatten({remaining_slices}), '\n'))[0]"
    return expr(f"if(found IS NULL, text, {rebuilt_text})")
