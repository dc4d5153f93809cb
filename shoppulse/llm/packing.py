"""Pack tokenized documents into training windows of equal length.

Each task packs its own documents in blocks of many windows, so nothing is
shuffled.  A block is spread over its windows by multiway differencing: every
piece begins as a partial partition of its own, and the two partitions with the
largest imbalance merge, full windows of one upon empty windows of the other,
until one partition with near-equal windows is left.  If a window exceeds the
capacity, the block gets one window more.

Documents longer than a window fill whole windows first.  A few long documents
per block are cut into small parts, which level the windows at the end; all
others stay whole.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from shoppulse.llm.bpe import _byte_letters
from shoppulse.llm.common import ASCII_LOWER
from shoppulse.llm.word_pieces import joined, text_slices, word_pieces

#: Windows of one block.
BLOCK_WINDOWS = 128
#: Share of a block that is cut into parts of ``FILLER_TOKENS`` to level the windows.
FILLER_SHARE = 0.06
FILLER_TOKENS = 64
#: Tokens per window that a block leaves free, so that its windows need not be exactly equal.
SLACK = 16
#: Words that a task remembers before it starts anew.
MEMORY = 600_000
_MARKS = (b".", b",", b";", b":", b"!", b"?")


def differencing(sizes: np.ndarray, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """The window of every size, and the windows' sums, which are near-equal."""
    count = len(sizes)
    partitions = []
    for i, size in enumerate(sizes.tolist()):
        sums, members = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[0], members[0] = size, i
        partitions.append((-size, i, sums, members))
    heapq.heapify(partitions)
    merges = []
    while len(partitions) > 1:
        _, _, sums, members = heapq.heappop(partitions)
        _, _, others, their = heapq.heappop(partitions)
        sums = sums + others[::-1]  # both are in descending order
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        merges.append((members[order], their[::-1][order], count))
        heapq.heappush(partitions, (int(sums[-1] - sums[0]), count, sums, np.arange(count, count + windows)))
        count += windows
    _, _, sums, members = partitions[0]
    window = np.full(count + 1, -1)  # the last entry takes what no piece stands behind
    window[members] = np.arange(windows)
    for members, their, first in reversed(merges):
        window[members] = window[their] = window[first:first + windows]
    return window[:len(sizes)], sums


def _parts(start: np.ndarray, length: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces cut into near-equal parts of at most ``most``: index of the piece, start, length."""
    count = -(-length // most)
    piece = np.repeat(np.arange(len(length)), count)
    i = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
    size, more = length[piece] // count[piece], length[piece] % count[piece]
    return piece, start[piece] + i * size + np.minimum(i, more), size + (i < more)


def fill_windows(length: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Spread pieces over as few near-equal windows as hold them.

    Returns the pieces' parts: index, start in the piece, length, window, offset there.
    Parts of a piece that meet in a window are joined again.
    """
    total = int(length.sum())
    longest = np.argsort(-length, kind="stable")
    fillers = longest[:np.searchsorted(np.cumsum(length[longest]), FILLER_SHARE * total) + 1]
    whole = np.ones(len(length), bool)
    whole[fillers] = False
    whole = np.flatnonzero(whole)
    piece, start, size = _parts(np.zeros(len(fillers), np.int64), length[fillers], FILLER_TOKENS)
    piece = np.concatenate([whole, fillers[piece]])
    start = np.concatenate([np.zeros(len(whole), np.int64), start])
    size = np.concatenate([length[whole], size])
    windows = -(-total // capacity)
    while True:
        window, sums = differencing(size, windows)
        if sums[0] <= capacity:
            break
        windows += 1
    order = np.lexsort((start, piece, window))
    piece, start, size, window = piece[order], start[order], size[order], window[order]
    new = np.ones(len(piece), bool)
    new[1:] = (window[1:] != window[:-1]) | (piece[1:] != piece[:-1]) | (start[1:] != start[:-1] + size[:-1])
    first = np.flatnonzero(new)
    size = np.add.reduceat(size, first)
    piece, start, window = piece[first], start[first], window[first]
    before = np.cumsum(size) - size
    return piece, start, size, window, before - before[np.searchsorted(window, window)]


class _Packer:
    """Collects the documents of one task and packs them block by block."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next = capacity, first_sequence
        self.block = BLOCK_WINDOWS * max(capacity - SLACK, 1)
        self.waiting: list[tuple] = []  # doc_id, ids, start, length
        self.tokens = 0

    def _rows(self, documents: list[tuple], at: tuple[np.ndarray, ...]) -> list[tuple]:
        rows = []
        for i, skip, size, window, offset in zip(*(x.tolist() for x in at)):
            doc_id, ids, start, _ = documents[i]
            start += skip
            rows.append((doc_id, start, size, zlib.crc32(ids[4 * start:4 * (start + size)]), len(ids) // 4,
                         self.next + window, offset))
        self.next += int(at[3].max()) + 1
        return rows

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[list[tuple]]:
        total = len(ids) // 4
        full = total // self.capacity
        if full:
            n = np.arange(full)
            yield self._rows([(doc_id, ids, 0, total)], (n * 0, n * self.capacity, n * 0 + self.capacity, n, n * 0))
        start = full * self.capacity
        while start < total:
            size = min(total - start, self.block - self.tokens)
            self.waiting.append((doc_id, ids, start, size))
            self.tokens += size
            start += size
            if self.tokens == self.block:
                yield self.pack()

    def pack(self) -> list[tuple]:
        documents, self.waiting, self.tokens = self.waiting, [], 0
        return self._rows(documents, fill_windows(np.array([d[3] for d in documents]), self.capacity))

    def finish(self) -> Iterator[list[tuple]]:
        """Pack what is left.  A last sequence as long as a power of two needs no padding, if that saves some."""
        if not self.tokens:
            return
        full, rest = divmod(self.tokens, self.capacity)
        short = 1 << (rest + full * SLACK - 1).bit_length() if rest else 0
        if full and 0 < short < self.capacity and short - rest < self.capacity - rest:
            last = []
            while short:
                doc_id, ids, start, size = self.waiting.pop()
                used = min(size, short)
                last.append((doc_id, ids, start + size - used, used))
                if size > used:
                    self.waiting.append((doc_id, ids, start, size - used))
                short -= used
            sizes = np.array([d[3] for d in last])
            n = np.arange(len(last))
            yield self._rows(last, (n, n * 0, sizes, n * 0, np.cumsum(sizes) - sizes))
        yield self.pack()


class _Words(dict):
    """Token ids (32-bit little-endian) of words, as a task meets them.

    The tokenizer must lower-case letters and split words at white space and
    between letters and other characters.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        self.letters = _byte_letters()

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        if len(self) > MEMORY:
            self.clear()
        parts = [_parts_of(p.strip()) for p in pieces]
        others = []
        for word in {word for part in parts for word in part if word not in self}:
            text = word.decode()
            if text.isalpha() and max(text) < "\u0100":
                # Common letters: nothing is left to normalise or split.
                tokens = self.merge(text.lower().encode().decode("latin-1").translate(self.letters))
                self[word] = b"".join([t.id.to_bytes(4, "little") for t in tokens])
            else:
                others.append(text)
        for text, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self[text.encode()] = b"".join([i.to_bytes(4, "little") for i in found.ids])
        return [self[word] + self[mark] if mark else self[word] for word, mark in parts]


def _parts_of(word: bytes) -> tuple[bytes, bytes]:
    """Letters in lower case and the mark behind them, between which the tokenizer splits; else the word as it is."""
    letters, mark = (word[:-1], word[-1:]) if word[-1:] in _MARKS else (word, b"")
    return (letters.translate(ASCII_LOWER), mark) if letters.decode().isalpha() else (word, b"")


@cache
def _words(tokenizer: str) -> _Words:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    return _Words(tokenizer)


def token_ids(texts: pa.Array, words: _Words) -> tuple[memoryview, np.ndarray]:
    """32-bit little-endian ids of all texts, joined, and the byte at which each text begins (and the last ends)."""
    pieces, rows = word_pieces(texts)
    coded = pieces.dictionary_encode()
    ids, starts = joined(words.encode(coded.dictionary.to_pylist()), coded.indices)
    return ids, starts[rows]


SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
_ARROW = pa.schema([(c.split()[0], pa.int64()) for c in SCHEMA.split(", ")])


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which training sequence.

    ``tokenizer`` is the text of a tokenizer file (see ``bpe.tokenizer_file``).
    ``end_id`` follows the ids of every document, so null and empty texts have
    one token.  ``start`` counts the document's ids before the piece, ``offset``
    those of the sequence before it; ``ids_crc32`` is the checksum of the
    piece's ids as 32-bit little-endian numbers.  Every id lies in exactly one
    piece, and no sequence is longer than ``capacity``.

    Documents stored near each other share sequences: shuffle the table first
    if neighbours are alike.  ``sequence_id`` is unique but has gaps.  Rows that
    repeat, or lack ``doc_id``, are packed like any other.  Only ``doc_id`` and
    ``text`` are read.
    """
    end = int(end_id).to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(capacity, TaskContext.get().partitionId() << 33)
        words = _words(tokenizer)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=_ARROW)

        for batch in text_slices(batches, 1):
            ids, starts = token_ids(batch.column(1), words)
            for doc_id, a, b in zip(batch.column(0).to_pylist(), starts.tolist(), starts[1:].tolist()):
                for rows in packer.add(doc_id, bytes(ids[a:b]) + end):
                    yield batch_of(rows)
        for rows in packer.finish():
            yield batch_of(rows)

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(pack, SCHEMA))
