import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from shoppulse.llm import bpe, packing
from tests.llm.tables import documents, odd_rows, texts_of


def check(spark, rows, capacity=2048, partitions=2):
    """Every id lies in one piece, pieces fill their sequences without gaps; returns the padding in tokens."""
    tokenizer = Tokenizer.from_str(bpe.tokenizer_file())
    pieces = packing.pack_documents(documents(spark, rows).repartition(partitions), bpe.tokenizer_file(), capacity).collect()
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in rows}
    at, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (str(p.doc_id), p.start)):
        assert p.start == at.get(p.doc_id, 0) and p.length > 0 and p.doc_tokens == len(ids[p.doc_id])
        part = np.array(ids[p.doc_id][p.start:p.start + p.length], "<u4")
        assert p.ids_crc32 == zlib.crc32(part.tobytes())
        at[p.doc_id] = p.start + p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert at == {i: len(x) for i, x in ids.items()}
    padding = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
        padding += 0 if end.bit_count() == 1 else capacity - end
    return padding, sum(at.values())


def test_windows_of_the_odd_sample(spark, data_root):
    padding, total = check(spark, list(texts_of(data_root, spark).items()))
    assert padding < 0.03 * total


def test_hard_texts(spark):
    texts = [None, "", " ", "<|endoftext|>", "<|ENDOFTEXT|>. It's", "É Ünï. é́. 文。", "x" * 5000, "a\x85b\xa0c\x1cd.",
             "word, " * 9000, "Don't! U.S.A... 12,5"]
    check(spark, list(enumerate(texts)))
    check(spark, list(enumerate(texts)), capacity=16, partitions=1)


def test_rows_with_equal_or_no_ids(spark):
    got = packing.pack_documents(documents(spark, odd_rows()), bpe.tokenizer_file()).collect()
    assert sum(p.length for p in got if p.start == 0 and p.doc_id in (1, 2, 3)) == 3
    assert sum(p.start == 0 for p in got) == len(odd_rows())
    assert packing.pack_documents(documents(spark, []), bpe.tokenizer_file()).collect() == []


def test_differencing_gives_near_equal_windows():
    sizes = np.random.default_rng(4).integers(1, 500, 900)
    window, sums = packing.differencing(sizes, 50)
    assert (np.bincount(window, sizes, 50) == sums).all()
    assert sums.max() - sums.min() < 20
