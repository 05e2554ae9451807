"""Test the longest-match automaton against a quadratic reference for greedy WordPiece tokenization."""

import re
from functools import cache

import pyarrow as pa
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from scoremill.llm import queries
from scoremill.llm.token_counts import LongestMatchAutomaton, count_tokens
from scoremill.llm.vocabularies import WordPieces, read_word_pieces, tokenizer_file
from tests.helpers import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_dataframe, given

PIECES = st.frozensets(st.text("abé", min_size=1, max_size=5), max_size=14)


@cache
def greedy_length(word, pieces):
    start = count = 0
    while start < len(word):
        vocab = pieces.continuing if start else pieces.starting
        stop = next(
            (
                stop
                for stop in range(min(len(word), start + 30), start, -1)
                if word[start:stop] in vocab
            ),
            0,
        )
        if not stop:
            return 0
        start, count = stop, count + 1
    return count


def brute_force_token_counts(documents, pieces):
    for doc_id, text in documents:
        piece_counts = [
            greedy_length(word, pieces)
            for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")
        ]
        yield doc_id, len(piece_counts), sum(
            count or 1 for count in piece_counts
        ), piece_counts.count(0)


@settings(deadline=None, max_examples=300)
@for_all(
    PIECES,
    PIECES,
    st.lists(st.text("abé", min_size=1, max_size=14), max_size=12),
    st.sampled_from([1, 40]),
)
def test_automaton_counts_match_greedy_tokenization(
    starting, continuing, words, repeats
):
    pieces = WordPieces(starting | {"a"}, continuing | {"b"})
    counts = LongestMatchAutomaton(pieces).count(pa.array(words * repeats, pa.string()))
    assert counts.tolist() == [greedy_length(word, pieces) for word in words * repeats]


def test_edge_case_rows_with_vocabulary_file(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text(
        "o\non\nlo\nsame\n##e\n##n\n##g\n##ee\n##eeex\né\n", encoding="utf-8"
    )
    pieces = read_word_pieces(str(tmp_path / "vocab.txt"))
    documents = [*enumerate(EDGE_CASE_TEXTS), (None, "on" + "e" * 50_001), (3, "one")]
    assert_same_rows(
        count_tokens(create_dataframe(spark, documents), pieces),
        brute_force_token_counts(documents, pieces),
    )
    assert count_tokens(create_dataframe(spark, []), pieces).isEmpty()


def test_query_counts_match_greedy_tokenization(spark, tiny_dir):
    pieces = read_word_pieces(tokenizer_file(queries.WORD_PIECE_VOCABULARY))
    expected = brute_force_token_counts(
        given(tiny_dir, "documents", "doc_id", "text"), pieces
    )
    assert_same_rows(queries.word_piece_counts(spark, tiny_dir), expected)
