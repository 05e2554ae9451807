"""Predefined queries that run the corpus operators on a directory of tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from scoremill.llm import packing, warc
from scoremill.llm.decontamination import find_leaks
from scoremill.llm.embedding_dedup import link_embeddings
from scoremill.llm.jaccard_join import jaccard_join
from scoremill.llm.line_dedup import remove_repeated_lines
from scoremill.llm.pitman_yor import score_texts
from scoremill.llm.quality import QualityModel, train_classifier
from scoremill.llm.token_counts import count_tokens
from scoremill.llm.url_filter import classify_urls
from scoremill.llm.vocabularies import read_word_pieces, tokenizer_file
from scoremill.session import new_scratch_path
from scoremill.sources.files import child
from scoremill.sources.tables import read_table, create_local_dataframe

QUALITY_THRESHOLD = 0.3
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 1
WORD_PIECE_VOCABULARY = "piece_bpe_32k.model"
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: documents, labels, benchmark, embeddings or pages."""
    return read_table(spark, child(data_dir, f"{name}.parquet"))


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a classifier on ``labels.quality``, holding out fold 0 for evaluation."""
    return train_classifier(
        documents,
        labels.filter(~_in_fold(0)).select("doc_id", col("quality").alias("label")),
    )


def _in_fold(fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def perplexity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Pitman-Yor model and a unigram baseline, both trained on four of five folds."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_texts(
        documents.select("doc_id", "text", _in_fold(1).alias("held_out"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document contains the item with up to 20% of its words edited."""
    leaks = find_leaks(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return leaks.drop("text_hash")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label at ``QUALITY_THRESHOLD``."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scores = train_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels")
    ).score(documents)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _in_fold(0).alias("held_out"), "score", predicted)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links (cosine similarity >= 0.95), cluster and keep flag."""
    return link_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token ID checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    chunks = packing.tokenize_and_split(
        documents, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir), END_ID
    )
    return packing.pack(chunks).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line spans that occur earlier in the corpus from each document, and report what was removed."""
    return remove_repeated_lines(read_corpus_table(spark, data_dir, "documents"))


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using greedy word piece tokenization with a 32,000-entry vocabulary."""
    vocabulary = read_word_pieces(tokenizer_file(WORD_PIECE_VOCABULARY, tokenizer_dir))
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), vocabulary)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with duplicates as revisit records, then read back and summarize the records."""
    chunks = warc.chunk_pages(read_corpus_table(spark, data_dir, "pages"))
    archives = warc.write_archives(
        chunks, output_dir or new_scratch_path(spark, "archives")
    )
    return warc.summarize_records(warc.read_chunks(archives)).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
        "n_chunks",
        "intact",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a Jaccard threshold of 0.85 on four-word shingles."""
    return jaccard_join(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES`` and allow/block verdict."""
    rules = create_local_dataframe(spark, URL_RULES, "url string, verdict string")
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)
