"""Align the tokens of two tokenizers and count which token ids correspond.

Texts are encoded once and their ids stored.  The first pass over the ids finds
the distinct pairs of linked ids and how often each task saw them.  A minimal perfect hash numbers the pairs without
gaps, so the counts of a task become one dense vector, and a tree of sums adds
the vectors of all tasks.  Each slot keeps its pair, which tells a known pair
from a stranger that hashes there.  The second pass aligns every text again
and looks its links up.

Linked tokens end at the same byte, so one of them is the end of the other.  The
number of distinct pairs is therefore bounded by the two vocabularies (at most
the joint length of all tokens), however large the corpus; that bound allows to
build the hash on the driver and to broadcast the counts.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator, Sized
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from shoppulse import session
from shoppulse.llm.bpe import _byte_letters
from shoppulse.llm.common import as_bytes
from shoppulse.llm.word_pieces import joined, text_slices, word_pieces

#: Words that a task remembers before it starts anew.
MEMORY = 200_000
#: Bytes of ids that are aligned at once; the work takes about a hundred times as much memory.
SLICE_BYTES = 1 << 19
#: Bits per key in each level of the perfect hash.
ROOM = 2
_SPACE = "▁"


class PairHash:
    """Minimal perfect hash of 64-bit keys, with the keys for verification.

    Every level hashes the keys that are left into a bit table.  A key alone at
    its bit is placed there; the others go on to the next level.  The number of
    a key is the number of bits set before its own.
    """

    def __init__(self, keys: np.ndarray):
        left, self.levels, placed, first = np.unique(keys).astype(np.uint64), [], [], 0
        while len(left):
            at = self._at(left, len(self.levels), ROOM * len(left))
            alone = np.bincount(at, minlength=ROOM * len(left)) == 1
            rank = np.cumsum(alone, dtype=np.int32) - 1 + first
            self.levels.append((alone, rank))
            own = alone[at]
            placed.append((rank[at[own]], left[own]))
            first += int(alone.sum())
            left = left[~own]
        self.keys = np.zeros(first, np.uint64)
        for slots, found in placed:
            self.keys[slots] = found

    @staticmethod
    def _at(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def __len__(self) -> int:
        return len(self.keys)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The number of every key, -1 for keys that were not given at the start."""
        keys = keys.astype(np.uint64)
        found = np.full(len(keys), -1)
        left = np.arange(len(keys))
        for level, (alone, rank) in enumerate(self.levels):
            at = self._at(keys[left], level, len(alone))
            found[left[alone[at]]] = rank[at[alone[at]]]
            left = left[~alone[at]]
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)


class WordTokens(dict):
    """Ids of both tokenizers for words with their white space, encoded when first asked for.

    No token of either vocabulary reaches from a character into a space or line
    feed behind it, so words can be encoded by themselves.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        super().__init__()
        self.a = Tokenizer.from_str(byte_level)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.merge = self.a.model.tokenize
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.letters = _byte_letters()
        both = self.a_bytes, self.b_bytes = token_bytes(byte_level, pieces)
        self.types = [id_type(x) for x in both]

    def encode(self, words: list[bytes]) -> list[tuple[bytes, bytes] | None]:
        """Ids as ``id_type`` numbers; None where the second tokenizer changes the word."""
        if len(self) > MEMORY:
            self.clear()
        new = [w for w in words if w not in self]
        texts = [w.decode() for w in new]
        # Behind a line feed a word gets no space that it does not have; two tokens stand for space and line feed.
        for word, text, b in zip(new, texts, self.b.encode(["\n" + t for t in texts], num_threads=1)):
            if b"".join([self.b_bytes[i] for i in b[2:]]) != word:
                self[word] = None
                continue
            if text[:1] == " " and text[1:].isalpha():  # one word: nothing is left to split
                a = [t.id for t in self.merge(word.decode("latin-1").translate(self.letters))]
            else:
                a = self.a.encode(text, add_special_tokens=False).ids
            self[word] = array(self.types[0], a).tobytes(), array(self.types[1], b[2:]).tobytes()
        return [self[w] for w in words]


def id_type(vocabulary: Sized) -> str:
    """Ids take two bytes if the vocabulary allows it, else four."""
    return "H" if len(vocabulary) <= 1 << 16 else "I"


@cache
def token_bytes(byte_level: str, pieces: bytes) -> tuple[list[bytes], list[bytes]]:
    """The bytes that each id of the two tokenizers stands for."""
    letters = {chr(c): b for b, c in _byte_letters().items()}
    names = Tokenizer.from_str(byte_level).get_vocab(with_added_tokens=True)
    first = [b""] * (max(names.values()) + 1)
    for name, i in names.items():
        first[i] = bytes(letters[c] for c in name) if all(c in letters for c in name) else name.encode()
    model, second = sentencepiece.SentencePieceProcessor(model_proto=pieces), []
    for i in range(model.get_piece_size()):
        name = model.id_to_piece(i)
        if not model.is_byte(i) and (_SPACE in name.lstrip(_SPACE) or "\n" in name):
            raise ValueError(f"token {name!r} reaches across white space")
        second.append(bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace(_SPACE, " ").encode())
    return first, second


@cache
def _words(byte_level: str, pieces: bytes) -> WordTokens:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    return WordTokens(byte_level, pieces)


def _forget_words() -> None:
    """Give the memory of a task back: Spark's Python workers live on, also idle ones."""
    _words.cache_clear()
    pa.default_memory_pool().release_unused()


def ids_of_both(texts: pa.Array, memory: WordTokens) -> list[pa.Array]:
    """The ids of every text behind a space, one column per tokenizer; empty for texts without tokens."""
    words, rows = word_pieces(pa.array([b" " + t if t else None for t in as_bytes(texts)], pa.binary()))
    coded = words.dictionary_encode()
    found = memory.encode(coded.dictionary.to_pylist())
    lost = np.append(0, np.cumsum(np.array([x is None for x in found], bool)[coded.indices.to_numpy()]))[rows]
    whole = (lost[1:] == lost[:-1]).tolist()
    columns = []
    for side in (0, 1):
        ids, starts = joined([x[side] if x else b"" for x in found], coded.indices)
        ends = starts[rows].tolist()
        # Copies: Arrow never lets go of a memoryview that it made a column of, nor of all the ids behind it.
        columns.append(pa.array([bytes(ids[i:j]) if w else b"" for i, j, w in zip(ends, ends[1:], whole)], pa.binary()))
    return columns


def encode_both(documents: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """``doc_id, a, b``: the ids of every text behind a space (see ``id_type``); empty for texts without tokens."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _words(byte_level, pieces)
        for batch in text_slices(batches, 1, 2 << 20):
            yield pa.RecordBatch.from_arrays([batch.column(0), *ids_of_both(batch.column(1), memory)],
                                             names=["doc_id", "a", "b"])
        del memory
        _forget_words()

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(encode, "doc_id long, a binary, b binary"))


class Alignment:
    """The tokens of several texts, cut into groups where tokens of both sides end together."""

    def __init__(self, a: pa.Array, b: pa.Array, sizes: tuple[np.ndarray, np.ndarray]):
        (self.a, self.a_rows), (self.b, self.b_rows) = (_flat(x, id_type(y)) for x, y in zip((a, b), sizes))
        # Both sides of a text have the same bytes, so positions agree over all texts in a row.
        a_ends, b_ends = np.cumsum(sizes[0][self.a]), np.cumsum(sizes[1][self.b])
        at = np.zeros((2, int(a_ends[-1]) + 1 if len(a_ends) else 1), bool)
        at[0, a_ends] = at[1, b_ends] = True
        #: Whether a group ends with the token.
        self.a_last, self.b_last = at[1, a_ends], at[0, b_ends]
        #: One linked pair of ids per group.
        self.pairs = self.a[self.a_last].astype(np.int64) << 32 | self.b[self.b_last]
        #: Groups before each text (and in all).
        self.groups = np.append(0, np.cumsum(self.a_last))[self.a_rows]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of a value of links for every text."""
        return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[self.groups])

    def codes(self, second: int) -> tuple[np.ndarray, np.ndarray]:
        """All tokens group by group, A before B, and where each text begins (and the last ends).

        A code is twice the id, plus one for the last of its side in a group; ids of B count from ``second``.
        """
        a_group = np.cumsum(self.a_last) - self.a_last
        b_group = np.cumsum(self.b_last) - self.b_last
        a_until, b_until = np.flatnonzero(self.a_last) + 1, np.append(0, np.flatnonzero(self.b_last) + 1)
        codes = np.empty(len(self.a) + len(self.b), np.int64)
        codes[np.arange(len(self.a)) + b_until[a_group]] = self.a.astype(np.int64) * 2 + self.a_last
        codes[np.arange(len(self.b)) + a_until[b_group]] = (self.b.astype(np.int64) + second) * 2 + self.b_last
        return codes, self.a_rows + self.b_rows


def _flat(ids: pa.Array, code: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and how many stand before each text (and in all)."""
    rows = np.append(0, np.cumsum(pc.binary_length(ids).to_numpy(zero_copy_only=False), dtype=np.int64)) // np.dtype(code).itemsize
    return np.frombuffer(b"".join(ids.to_pylist()), code), rows


def _summed(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs and the sums of their counts."""
    distinct, at = np.unique(pairs, return_inverse=True)
    return distinct, np.bincount(at, counts, len(distinct)).astype(np.int64)


class PairCounts(NamedTuple):
    """How many links of the corpus hold each pair, and whether that is the most of its second id."""
    pairs: PairHash
    counts: np.ndarray
    best: np.ndarray


def count_pairs(tokens: DataFrame, sizes: tuple[np.ndarray, np.ndarray]) -> PairCounts:
    """Count the linked id pairs of all texts (see ``encode_both``)."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in text_slices(batches, 0, SLICE_BYTES):
            more = Alignment(batch.column(0), batch.column(1), sizes).pairs
            pairs, counts = _summed(np.concatenate([pairs, more]), np.concatenate([counts, np.ones(len(more), np.int64)]))
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "links"])

    seen = session.cut_lineage(tokens.select("a", "b").mapInArrow(partial, "pair long, links long"), "token-pairs")
    keys = seen.select("pair").distinct().toArrow().column(0).to_numpy()
    hashed = PairHash(keys)
    shared = seen.sparkSession.sparkContext.broadcast(hashed)

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            np.add.at(total, shared.value.slots(batch.column(0).to_numpy()), batch.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["counts"])

    counts = np.zeros(0, np.int64)
    if len(keys):
        counts = (seen.mapInArrow(dense, "counts binary").rdd.map(lambda row: np.frombuffer(row.counts, np.int64))
                  .treeReduce(np.add))
    second = hashed.keys.astype(np.int64) & 0xFFFFFFFF
    most = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, second, counts)
    return PairCounts(hashed, counts, counts == most[second])


SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups_sha256 string")


def align_tokens(documents: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document.

    ``byte_level`` is the text of a byte-level tokenizer file (A), ``pieces`` the
    content of a SentencePiece model with byte fallback that puts a space before
    a text (B).  Both read the text behind a space; special tokens in a text are
    plain text.  Where a token of A and one of B end at the same byte, a group
    ends and the two are linked.

    ``n_a, n_b, n_groups, n_links`` count tokens, groups and links; ``n_best``
    counts links whose pair is the most frequent one of its B id in all
    documents (ties included); ``count_sum`` adds up the corpus-wide counts of
    the links' pairs.  ``groups_sha256`` is a hash of all groups, written like
    ``a1,a2|b1;a3|b2,b3``.  Null and empty texts, and texts that either tokenizer
    changes, have no tokens: zeros and an empty string.  Rows that repeat count
    each time.  Only ``doc_id`` and ``text`` are read.
    """
    tokens = session.cut_lineage(encode_both(documents, byte_level, pieces), "both-tokens")
    first, second = token_bytes(byte_level, pieces)
    sizes = np.array([len(x) for x in first]), np.array([len(x) for x in second])
    shared = documents.sparkSession.sparkContext.broadcast(count_pairs(tokens, sizes))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = pa.array([f"{i}{end}".encode() for ids, last in ((first_ids, "|"), (second_ids, ";")) for i in ids
                          for end in (",", last)], pa.large_binary())
        for batch in text_slices(batches, 1, SLICE_BYTES):
            part = Alignment(batch.column(1), batch.column(2), sizes)
            slots = known.pairs.slots(part.pairs)
            links = np.diff(part.groups)
            columns = [np.diff(part.a_rows), np.diff(part.b_rows), links, links,
                       part.sums(known.best[slots]), part.sums(known.counts[slots])]
            codes, rows = part.codes(len(first_ids))
            text, starts = joined(names, pa.array(codes))
            ends = starts[rows].tolist()
            digests = [hashlib.sha256(text[i:j - 1]).hexdigest() if j > i else "" for i, j in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns), pa.array(digests, pa.string())],
                                             names=[c.split()[0] for c in SCHEMA.split(", ")])

    first_ids, second_ids = range(len(first)), range(len(second))
    return tokens.mapInArrow(look_up, SCHEMA)


def model_file(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The content of a model file, by default in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
