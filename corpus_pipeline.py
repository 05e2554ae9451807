"""Corpus preprocessing pipeline: quality filtering, line and near-duplicate removal, decontamination and packing.

Each stage is a function (spark, docs, sf_dir) -> DataFrame. ``docs`` is the output of the previous stage, and
``sf_dir`` is the directory containing the documents, labels and benchmark tables. Every stage except the last preserves
the columns of ``docs``, including any extra ones, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from scoremill.llm import packing, queries
from scoremill.llm.decontamination import drop_leaked, find_leaks
from scoremill.llm.jaccard_join import jaccard_join, drop_near_duplicates
from scoremill.llm.line_dedup import deduplicate_document_lines
from scoremill.llm.vocabularies import tokenizer_file
from scoremill.session import new_scratch_path
from scoremill.sources.files import child
from scoremill.sources.tables import require_empty_path, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents and drop documents that score below the threshold.

    Null and empty texts are scored using only the intercept. Duplicate rows are all kept or all dropped. If there are
    no labels, every row is kept.
    """
    model = queries.train_quality_model(
        docs, queries.read_corpus_table(spark, sf_dir, "labels")
    )
    return model.keep(docs, queries.QUALITY_THRESHOLD)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line spans, drop documents that become empty, and recompute n_chars.

    Texts that were already null or empty are unchanged. Rows with the same id and text count as one document.
    """
    docs = deduplicate_document_lines(docs)
    length_columns = {
        name: length("text").cast(dtype)
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return docs.withColumns(length_columns)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Texts with no words and rows with a null id are not clustered. Rows with the same id and text are deduplicated.
    """
    return drop_near_duplicates(
        docs, jaccard_join(docs, shingle_words=5, threshold=0.8, count_links=False)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains an exact or fuzzy match of a benchmark item. Null and empty texts are kept."""
    return drop_leaked(
        docs, find_leaks(docs, queries.read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk each row, then pack the chunks into sequences. Null or empty text yields only the EOS id."""
    chunks = packing.tokenize_and_split(
        docs, tokenizer_file(queries.PACKING_TOKENIZER), queries.END_ID
    )
    return packing.pack(chunks)


STAGES = [
    ("quality_filter", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents table, writing each result as Parquet under the new directory ``output``."""
    output = output or new_scratch_path(spark, "corpus")
    require_empty_path(spark, output)
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), child(output, name))
    return docs
