import collections
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from shoppulse.llm import bpe, token_alignment
from tests.llm.tables import documents, odd_rows, texts_of

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"


def plain(texts):
    """Brute force: whole texts by both libraries, byte ends in dictionaries."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, A))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, B))
    letters = {chr(c): i for i, c in bpe._byte_letters().items()}

    def ends(ids, size):
        at, found = 0, {}
        for n, i in enumerate(ids):
            at += size(i)
            found[at] = n
        return found, at

    rows, counts = {}, collections.Counter()
    for key, text in texts.items():
        want = (" " + (text or "")).encode()
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids
        ids_b = b.encode(text or "")
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else
                   b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(bytes_a) != want or b"".join(bytes_b) != want:
            rows[key] = None
            continue
        sizes_a, sizes_b = dict(zip(ids_a, map(len, bytes_a))), dict(zip(ids_b, map(len, bytes_b)))
        ends_a, _ = ends(ids_a, sizes_a.get)
        ends_b, _ = ends(ids_b, sizes_b.get)
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            m, n = ends_a[end] + 1, ends_b[end] + 1
            groups.append(",".join(map(str, ids_a[i:m])) + "|" + ",".join(map(str, ids_b[j:n])))
            links.append((ids_a[m - 1], ids_b[n - 1]))
            i, j = m, n
        counts.update(links)
        rows[key] = (len(ids_a), len(ids_b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest())
    most = collections.Counter()
    for (_, second), n in counts.items():
        most[second] = max(most[second], n)
    return {key: (0, 0, 0, 0, 0, 0, "") if row is None else
            (*row[:3], len(row[3]), sum(counts[x] == most[x[1]] for x in row[3]), sum(counts[x] for x in row[3]), row[4])
            for key, row in rows.items()}


def aligned(spark, texts):
    docs = documents(spark, list(texts.items())).repartition(3)
    got = token_alignment.align_tokens(docs, bpe.tokenizer_file(name=A), token_alignment.model_file()).collect()
    assert len(got) == len(texts)
    return {r.doc_id: tuple(r)[1:] for r in got}


def test_equals_whole_texts_by_brute_force(spark, data_root):
    texts = dict(list(texts_of(data_root, spark).items())[:150])
    rng = random.Random(5)
    parts = [*"ab'sTe,.!12é \n\t\r\x0b\x0c\x1c\x85\xa0 　▁文\U0001F600", "  ", "   ", "<|endoftext|>", "<s>",
             "<0x0A>", "'re", " the", "été à"]
    texts |= {10**6 + i: "".join(rng.choices(parts, k=rng.randint(0, 40))) for i in range(1500)}
    assert aligned(spark, texts) == plain(texts)


def test_odd_rows(spark):
    got = token_alignment.align_tokens(documents(spark, odd_rows()), bpe.tokenizer_file(name=A),
                                       token_alignment.model_file()).collect()
    assert len(got) == len(odd_rows())
    assert {tuple(r)[1:] for r in got if r.doc_id in (1, 2)} == {(0, 0, 0, 0, 0, 0, "")}


def test_no_text(spark):
    files = bpe.tokenizer_file(name=A), token_alignment.model_file()
    assert token_alignment.align_tokens(documents(spark, []), *files).collect() == []
    assert token_alignment.align_tokens(documents(spark, [(1, None)]), *files).first().n_links == 0


def test_encoded_texts_leave_no_memory_behind():
    memory = token_alignment.WordTokens(bpe.tokenizer_file(name=A), token_alignment.model_file())
    texts = pa.array(["some words of a text " * 2000] * 10)
    before = pa.total_allocated_bytes()
    for _ in range(3):
        assert [len(column) for column in token_alignment.ids_of_both(texts, memory)] == [10, 10]
    assert pa.total_allocated_bytes() == before


def test_perfect_hash():
    keys = np.random.default_rng(1).integers(0, 2**48, 100_000)
    hashed = token_alignment.PairHash(keys)
    assert sorted(hashed.slots(np.unique(keys))) == list(range(len(np.unique(keys))))
    strangers = np.arange(2**50, 2**50 + 100_000)
    assert (hashed.slots(strangers) == -1).all()
    assert token_alignment.PairHash(keys[:0]).slots(keys[:5]).tolist() == [-1] * 5
