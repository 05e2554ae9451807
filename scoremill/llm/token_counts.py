"""Count greedy WordPiece tokens in linear time without materializing them.

This is a count-only variant of LinMaxMatch (Song et al., 2021). The vocabulary is a byte-level trie. When the next byte
has no edge, a failure link leads to the node for the suffix left after popping the longest matching pieces. Each node
stores the number of pieces popped, so matching never backtracks.
"""

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from scoremill.llm.cells import unpack_cells
from scoremill.llm.vocabularies import WordPieces
from scoremill.llm.words import (
    Words,
    offsets,
    group_indices,
    sanitized_text,
    text_blocks,
)

_DEAD, _WORD_START, _PIECE_START = range(3)
# Vectorized matching is only worthwhile while at least this many words are still active.
_MIN_VECTORIZED_BATCH = 32


class LongestMatchAutomaton:
    """Vocabulary trie with failure links and failure pop counts, stored as flat arrays."""

    def __init__(self, pieces: WordPieces):
        children: list[dict[int, int]] = [{}, {}, {}]
        terminal_nodes = set()
        for root, root_pieces in (
            (_WORD_START, pieces.starting),
            (_PIECE_START, pieces.continuing),
        ):
            for piece in sorted(root_pieces):
                node = root
                for byte in piece.encode():
                    node = children[node].setdefault(byte, len(children))
                    if node == len(children):
                        children.append({})
                terminal_nodes.add(node)

        failure_links = [_DEAD] * len(children)
        pop_counts = [0] * len(children)
        queue = deque([_WORD_START, _PIECE_START])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    failure_links[node], pop_counts[node] = _PIECE_START, 1
                    continue
                fallback = failure_links[parent]
                count = pop_counts[parent]
                while fallback != _DEAD and byte not in children[fallback]:
                    fallback, count = (
                        failure_links[fallback],
                        count + pop_counts[fallback],
                    )
                failure_links[node], pop_counts[node] = (
                    children[fallback].get(byte, _DEAD),
                    count,
                )

        children[_DEAD] = dict.fromkeys(range(256), _DEAD)
        edges = [
            (node << 8 | byte, child)
            for node, arcs in enumerate(children)
            for byte, child in sorted(arcs.items())
        ]
        self._edges, self._targets = np.array(
            [*edges, (len(children) << 8, _DEAD)]
        ).T.copy()
        self._failure = np.array(failure_links)
        self._popped = np.array(pop_counts)

    def count(self, words: pa.Array) -> np.ndarray:
        """Return the number of pieces in each word, or 0 if greedy matching cannot tokenize it."""
        data = unpack_cells(words.cast(pa.binary()), np.uint8)
        word_offsets = offsets(pc.binary_length(words).to_numpy())
        positions = word_offsets[:-1].copy()
        ends = word_offsets[1:]
        nodes = np.full(len(words), _WORD_START)
        counts = np.zeros(len(words), np.int64)

        active = np.flatnonzero(positions < ends)
        while len(active) >= _MIN_VECTORIZED_BATCH:
            node = nodes[active]
            edge_keys = node << 8 | data[positions[active]]
            edge_idx = np.searchsorted(self._edges, edge_keys)
            has_edge = self._edges[edge_idx] == edge_keys
            nodes[active] = np.where(
                has_edge, self._targets[edge_idx], self._failure[node]
            )
            counts[active] += np.where(has_edge, 0, self._popped[node])
            positions[active] += has_edge
            active = active[positions[active] < ends[active]]
        for i in active:
            nodes[i], n_popped = self._walk(
                int(nodes[i]), data[positions[i] : ends[i]].tobytes()
            )
            counts[i] += n_popped

        while (unfinished := nodes > _PIECE_START).any():
            counts[unfinished] += self._popped[nodes[unfinished]]
            nodes[unfinished] = self._failure[nodes[unfinished]]
        return np.where(nodes == _PIECE_START, counts, 0)

    def _walk(self, node: int, suffix: bytes) -> tuple[int, int]:
        """Consume a word's remaining bytes and return the final node and the number of pieces popped."""
        n_popped = 0
        for byte in suffix:
            while (
                self._edges[edge_idx := self._edges.searchsorted(node << 8 | byte)]
                != node << 8 | byte
            ):
                node, n_popped = int(self._failure[node]), n_popped + int(
                    self._popped[node]
                )
            node = int(self._targets[edge_idx])
        return node, n_popped


def count_tokens(documents: DataFrame, pieces: WordPieces) -> DataFrame:
    """Return doc_id, n_words, n_tokens and n_unknown for each row of ``documents`` (doc_id, text), without a shuffle.

    Text is split on ASCII whitespace, and each word is tokenized left to right by greedy longest match. If no piece
    matches at some position, the whole word counts as one unknown token.

    Null and empty texts have zero counts, and texts and words are never truncated. Ids are passed through unchanged and
    may be null or duplicated. Other columns are ignored.
    """
    automaton = LongestMatchAutomaton(pieces)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = Words.of(block["text"])
            doc_idx = group_indices(words.lengths)
            piece_counts = automaton.count(words.vocabulary)[words.tokens]
            n_unknown = np.bincount(doc_idx[piece_counts == 0], minlength=len(block))
            n_tokens = (
                np.bincount(doc_idx, piece_counts, len(block)).astype(np.int64)
                + n_unknown
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_words": words.lengths,
                    "n_tokens": n_tokens,
                    "n_unknown": n_unknown,
                }
            )

    texts = documents.select("doc_id", sanitized_text())
    counts_schema = StructType.fromDDL("n_words long, n_tokens long, n_unknown long")
    return texts.mapInArrow(
        count_partition_tokens, StructType([texts.schema["doc_id"], *counts_schema])
    )
