"""Test the corpus pipeline end to end on the input documents plus synthetic and edge-case rows."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from scoremill.llm.queries import read_corpus_table
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_dataframe,
    given,
)

ORIGINAL, NEAR_COPY, LINES, MORE_LINES, SAME_LINES, LEAK, JUNK, FIRST_ODD = range(
    10**6, 10**6 + 8
)


@pytest.fixture(scope="module")
def stages(spark, ordinary_dir, tmp_path_factory):
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    high_quality_ids = {
        doc_id
        for doc_id, quality in given(ordinary_dir, "labels", "doc_id", "quality")
        if quality
    }
    high_quality_texts = [
        text
        for doc_id, text in given(ordinary_dir, "documents", "doc_id", "text")
        if doc_id in high_quality_ids
    ]
    # Build synthetic texts from every other word of high-quality documents to avoid duplicating existing content.
    unique_texts = [
        " ".join(text.split()[::2])
        for text in sorted(set(high_quality_texts), key=len)[-60::10]
    ]
    lines, [item] = (
        "\n".join(unique_texts[1:4]),
        given(ordinary_dir, "benchmark", "text")[0],
    )
    injected_texts = [
        unique_texts[0],
        f"{unique_texts[0]} end",
        lines,
        f"{unique_texts[4]}\n{lines}",
        lines,
        f"{unique_texts[5]} {item}",
        "BUY!! " * 99,
    ]
    rows = [
        *enumerate(injected_texts + EDGE_CASE_TEXTS, ORIGINAL),
        (ORIGINAL, unique_texts[0]),
        (None, unique_texts[5]),
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    injected_df = create_dataframe(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    documents_df = read_corpus_table(spark, ordinary_dir, "documents").unionByName(
        injected_df, allowMissingColumns=True
    )
    documents_df.write.parquet(f"{corpus_dir}/documents.parquet")
    for name in ("labels", "benchmark"):
        read_corpus_table(spark, ordinary_dir, name).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    corpus_pipeline.run(spark, str(corpus_dir), f"{corpus_dir}/out")
    return {
        name: pq.read_table(f"{corpus_dir}/out/{name}").to_pylist()
        for name, _ in corpus_pipeline.STAGES
    }


def ids(rows):
    return {row["doc_id"] for row in rows}


def test_each_stage_removes_expected_injected_documents(stages):
    remaining_ids = set(range(ORIGINAL, FIRST_ODD))
    for name, removed_ids in zip(
        stages, [{JUNK}, {SAME_LINES}, {NEAR_COPY}, {LEAK}, set()], strict=True
    ):
        remaining_ids -= removed_ids
        assert ids(stages[name]) & set(range(ORIGINAL, FIRST_ODD)) == remaining_ids


def test_quality_filter_agrees_with_labels(stages, ordinary_dir):
    retained_ids = ids(stages["quality_filter"])
    labels = given(ordinary_dir, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in retained_ids) == quality for doc_id, quality in labels
    ) > 0.99 * len(labels)


def test_preserves_columns_and_updates_text_lengths(stages):
    for rows in list(stages.values())[:-1]:
        assert list(rows[0]) == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
            *CONFLICTING_COLUMNS,
        ]
        assert all(
            row["n_chars"] == (row["text"] and len(row["text"]) or 0)
            for row in rows
            if row["text"] is not None
        )
    assert [
        "\n" in row["text"]
        for row in stages["line_dedup"]
        if row["doc_id"] == MORE_LINES
    ] == [False]


def test_every_remaining_row_is_packed_once(stages):
    remaining_rows = stages["decontamination"]
    first_pieces = [piece for piece in stages["packing"] if piece["start"] == 0]
    assert len(first_pieces) == len(remaining_rows) == len(ids(remaining_rows)) and ids(
        first_pieces
    ) == ids(remaining_rows) > {None}
    assert sum(piece["doc_tokens"] for piece in first_pieces) == sum(
        len(piece["ids"]) // 4 for piece in stages["packing"]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, tiny_dir, name, stage):
    assert stage(spark, create_dataframe(spark, []), tiny_dir).isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_retains_unlabelled_edge_case_rows(spark, tiny_dir, name, stage):
    rows = [
        *enumerate(
            dict.fromkeys(text and text.lower() for text in EDGE_CASE_TEXTS), FIRST_ODD
        ),
        (None, None),
    ]
    assert ids(stage(spark, create_dataframe(spark, rows), tiny_dir).collect()) == {
        doc_id for doc_id, _ in rows
    }
