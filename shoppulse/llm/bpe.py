"""Encode texts with a byte-pair vocabulary by cutting them where no token can reach.

If a pair of neighbouring bytes occurs inside no token of the vocabulary, no
merge can cross it.  Where the tokenizer also starts a new word there, the text
can be cut, and its pieces are encoded by themselves and joined.  The pieces
of a corpus repeat, so each task encodes most of them once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from shoppulse.llm.common import as_bytes, slices

#: Pieces that a task remembers before it starts anew.
MEMORY = 200_000
_WHITE = b" \t\n\r\x0b\x0c"


def _class(byte: int) -> str:
    char = chr(byte)
    return "letter" if char.isalpha() else "digit" if char.isdigit() else "white" if byte in _WHITE else "other"


def cut_table(tokens: list[str]) -> np.ndarray:
    """For each pair of bytes (first * 256 + second) whether a text can be cut between them.

    A cut pair occurs inside no token, in either case of letters, and the
    tokenizer splits words there: at white space, between ASCII characters of
    different classes, and around every digit.
    """
    inside = {(x + y).lower() for token in tokens for x, y in zip(token, token[1:])}
    table = np.zeros((256, 256), bool)
    for x in range(128):
        for y in range(128):
            splits = _class(x) != _class(y) or _class(x) == "digit"
            table[x, y] = splits and (chr(x) + chr(y)).lower() not in inside
    white = list(_WHITE)
    table[white, :] = table[:, white] = True
    return table.ravel()


def _byte_letters() -> dict[int, int]:
    """The printable character that stands for each byte in the vocabulary.

    Printable bytes stand for themselves, the others for code points from 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {b: b for b in own} | {b: 256 + i for i, b in enumerate(rest)}


class PieceEncoder(dict):
    """Ids and decoded text of pieces, encoded when first asked for.

    The tokenizer must drop white space, lower-case letters and split words
    where the class of characters changes (letters, single digits, others).
    Special tokens in a text are taken as such.
    """

    def __init__(self, data: str):
        super().__init__()
        config = json.loads(data)
        suffix = config["model"]["end_of_word_suffix"] or ""
        tokens = [*config["model"]["vocab"], *(t["content"] for t in config["added_tokens"])]
        self.cuts = cut_table([t.removesuffix(suffix) for t in tokens])
        self.tokenizer = Tokenizer.from_str(data)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        self.letters = _byte_letters()
        self.names = {i: t.encode() for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}

    def __missing__(self, piece: bytes) -> tuple[bytes, bytes]:
        text = piece.decode()
        if text.isalpha() and max(text) < "\u0100":
            # One word of common letters: nothing is left to normalise or split.
            ids = [t.id for t in self.merge(text.lower().encode().decode("latin-1").translate(self.letters))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        found = self[piece] = (b"".join([i.to_bytes(4, "little") for i in ids]), b" ".join([self.names[i] for i in ids]))
        return found

    def pieces(self, text: bytes) -> list[bytes]:
        """The text without white space, cut wherever no token can reach across."""
        if not text:
            return []
        values = np.frombuffer(text, np.uint8)
        starts = np.flatnonzero(np.r_[True, self.cuts[values[:-1].astype(np.int32) << 8 | values[1:]]])
        ends = np.r_[starts[1:], len(text)]
        word = (values[starts] != 32) & ((values[starts] < 9) | (values[starts] > 13))
        return [text[a:b] for a, b in zip(starts[word].tolist(), ends[word].tolist())]

    def encode(self, text: bytes | None) -> tuple[bytes, bytes]:
        """Ids (32-bit little-endian) and their decoded text (UTF-8)."""
        if len(self) > MEMORY:
            self.clear()
        found = [self[piece] for piece in self.pieces(text or b"")]
        return b"".join([x for x, _ in found]), b" ".join([x for _, x in found if x])


@cache
def _encoder(data: str) -> PieceEncoder:
    return PieceEncoder(data)


def encode_texts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` of every row.

    ``tokenizer`` is the text of a tokenizer file.  ``ids`` holds 32-bit
    little-endian numbers; ``decoded`` is the text that they decode to,
    special tokens included.  Null, empty and blank texts have no tokens.
    Other columns are not read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in slices(batches):
            ids, decoded = zip(*map(encoder.encode, as_bytes(batch.column(1))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(decoded, pa.binary()).cast(pa.string())], names=["doc_id", "n_tokens", "ids", "decoded"])

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(encode, "doc_id long, n_tokens long, ids binary, decoded string"))


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
