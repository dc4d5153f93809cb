import os
import random

from tokenizers import Tokenizer

from shoppulse.llm import bpe
from tests.llm.tables import documents, odd_rows, texts_of

NAME = "word_bpe_49k.json"


def same(encoder, text):
    want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    ids, decoded = encoder.encode(text.encode())
    assert ids == b"".join(i.to_bytes(4, "little") for i in want), text
    assert decoded.decode() == encoder.tokenizer.decode(want, skip_special_tokens=False), text


def test_cut_texts_encode_like_whole_ones(spark, data_root):
    encoder = bpe.PieceEncoder(bpe.tokenizer_file())
    rng = random.Random(3)
    parts = [*"a b'sSrRtTe,.!?<|>12é́É \n\tªß#$≠Σİ文\U0001F600\x1c\x85\xa0", "<|endoftext|>", "'re", "'LL"]
    for _ in range(5000):
        same(encoder, "".join(rng.choices(parts, k=rng.randint(0, 60))))
    for text in list(texts_of(data_root, spark).values())[:200]:
        same(encoder, text or "")


def test_tokens_hold_no_cut():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], NAME))
    cuts = bpe.PieceEncoder(bpe.tokenizer_file()).cuts
    for token in tokenizer.get_vocab():
        word = token.removesuffix("</w>")
        if word.isascii():
            assert not any(cuts[ord(x) * 256 + ord(y)] for x, y in zip(word, word[1:])), token


def test_odd_rows(spark):
    got = bpe.encode_texts(documents(spark, odd_rows()), bpe.tokenizer_file()).collect()
    by_id = {r.doc_id: r for r in got}
    assert len(got) == len(odd_rows())
    assert {(by_id[i].n_tokens, by_id[i].decoded) for i in (1, 2, 3)} == {(0, "")}
    assert by_id[6].n_tokens == 30_000
    assert bpe.encode_texts(documents(spark, []), bpe.tokenizer_file()).collect() == []
