"""Cut whole columns of texts into words that can be tokenized by themselves.

The words of a corpus repeat, so a task looks up most of them in its memory.
Arrow does the work per word (cutting, finding the different ones, putting
results back in order); Python sees each different word of a slice once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text in one slice, unless a single text is longer.
SLICE_BYTES = 8 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold at most about ``size`` bytes in ``column``."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def _is_space() -> tuple[np.ndarray, np.ndarray]:
    """Bytes that are ASCII white space, and pairs of bytes that may end another white space character."""
    white = np.zeros(256, bool)
    white[[9, 10, 11, 12, 13, 32]] = True
    ends = np.zeros((256, 256), bool)
    for char in "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B))):
        last = char.encode()[-2:]
        ends[last[0], last[1]] = True
    ends[:, 28:32] = True  # separators that only some libraries count as white space
    return white, ends


_WHITE, _OTHER_WHITE = _is_space()


def word_pieces(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Pieces of all texts in order, and for each text the number of pieces before it (and in all).

    A piece is a word behind its white space, which begins with a space or line
    feed; only the first of a text may lack it and only the last may lack a
    word.  Joined pieces give the text.  A word that follows other white space
    may share a piece with the one before.  Null and empty texts have no pieces.
    """
    flat = pa.concat_arrays([texts.cast(pa.binary()).fill_null(b"")])
    offsets = np.frombuffer(flat.buffers()[1], np.int32)[flat.offset:flat.offset + len(flat) + 1]
    data = flat.buffers()[2]
    values = np.frombuffer(data, np.uint8)[:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    cut = np.zeros(len(values) + 1, bool)
    cut[1:-1] = ((values[1:] == 32) | (values[1:] == 10)) & ~_WHITE[values[:-1]]
    at = np.flatnonzero(cut)
    at = at[at >= 2]
    cut[at] = ~_OTHER_WHITE[values[at - 2], values[at - 1]]
    cut[offsets] = True
    cut[:offsets[0]] = False
    starts = np.flatnonzero(cut).astype(np.int32)
    pieces = pa.Array.from_buffers(pa.binary(), max(len(starts) - 1, 0), [None, pa.py_buffer(starts), data])
    return pieces, np.searchsorted(starts, offsets)


def joined(values: list[bytes] | pa.Array, indices: pa.Array) -> tuple[memoryview, np.ndarray]:
    """``values`` at ``indices``, joined, and where each begins (and the last ends)."""
    taken = pa.array(values, pa.large_binary()).take(indices)
    ends = np.frombuffer(taken.buffers()[1], np.int64)[:len(taken) + 1]
    return memoryview(taken.buffers()[2] or b""), ends
