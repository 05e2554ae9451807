"""Load pretrained tokenizer files. They are read on the driver and shipped to executors with the job."""

import json
import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from scoremill.errors import InputError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that a byte-level vocabulary maps to themselves; the rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# tiktoken's regex engine overflows its stack on a run of a million characters of the same class.
_MAX_FAST_TEXT_LENGTH = 500_000


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise InputError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, name)


class Encoder:
    """Encode text as token ids using a ``tokenizers`` JSON definition, without adding special tokens.

    Plain byte-level BPE definitions use tiktoken, which produces the same ids about seven times as fast.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._general = None
        self._fast = _as_tiktoken(json.loads(definition))

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of ``text`` as a uint32 array."""
        if self._fast and len(text) <= _MAX_FAST_TEXT_LENGTH:
            return self._fast.encode_to_numpy(
                text, allowed_special="all", disallowed_special=()
            )
        if self._general is None:
            self._general = Tokenizer.from_str(self._definition)
            self._general.no_truncation()
            self._general.no_padding()
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _as_tiktoken(definition: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE definition with ids in merge order to tiktoken; return None for any other."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition["added_tokens"]
    unsupported_options = [
        definition.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        return None
    special_ids = {token["content"]: token["id"] for token in added_tokens}
    vocab = {
        piece: token_id
        for piece, token_id in model["vocab"].items()
        if piece not in special_ids
    }
    merge_ids = [vocab["".join(merge).replace(" ", "")] for merge in model["merges"]]
    if merge_ids != sorted(merge_ids) or len(vocab) != 256 + len(merge_ids):
        return None
    byte_decoder = {
        0x100 + n: byte
        for n, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
    }
    ranks = {
        piece.translate(byte_decoder).encode("latin-1"): token_id
        for piece, token_id in vocab.items()
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_ids,
    )


class WordPieces(NamedTuple):
    """Subword vocabulary, split into word-initial and continuation pieces."""

    starting: frozenset[str]
    continuing: frozenset[str]


def read_word_pieces(path: str) -> WordPieces:
    """Read a SentencePiece ``.model``, or a text vocabulary with one piece per line and ``##`` marking continuations.

    SentencePiece can start a word with any known character, so single characters are both word-initial and continuation
    pieces.
    """
    if not path.endswith(".model"):
        lines = set(Path(path).read_text(encoding="utf-8").split("\n")) - {""}
        continuing = {line for line in lines if line.startswith("##") and line != "##"}
        return WordPieces(
            frozenset(lines - continuing), frozenset(line[2:] for line in continuing)
        )
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    regular_ids = [
        n
        for n in range(len(model))
        if not (model.is_control(n) or model.is_unknown(n) or model.is_byte(n))
    ]
    pieces = [
        piece
        for piece in model.id_to_piece(regular_ids)
        if piece != "▁" and "▁" not in piece[1:]
    ]
    continuing = frozenset(piece for piece in pieces if not piece.startswith("▁"))
    starting = frozenset(
        piece.removeprefix("▁")
        for piece in pieces
        if piece not in continuing or len(piece) == 1
    )
    return WordPieces(starting, continuing)
