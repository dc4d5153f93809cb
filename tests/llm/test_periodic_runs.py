import random
import re

import numpy as np

from shoppulse.llm import periodic_runs
from tests.llm.tables import documents, odd_rows


def plain_runs(words, min_words=12):
    """Brute force: extend every period, and keep the smallest of each stretch."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end - start >= period and length >= min_words:
                found.setdefault((start, length), period)
            start = max(end, start) + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    rng = random.Random(11)
    for i in range(1500):
        words = rng.choices("abc" if i % 3 else "abcdefghijklmn", k=rng.randint(0, 40))
        for _ in range(rng.randint(0, 3)):
            at, size = rng.randint(0, len(words)), rng.randint(1, 9)
            words[at:at] = words[at:at + size] * rng.randint(1, 6)
        yield i, rng.choice([" ", "\n", "\t \r", "\x0b\x0c"]).join(words)


def test_equals_brute_force(spark):
    texts = dict(made_up_texts())
    got = periodic_runs.collapse_runs(documents(spark, list(texts.items()))).collect()
    assert len(got) == len(texts) and sum(len(r.runs) for r in got) > 500
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        want = plain_runs(words)
        assert [tuple(x) for x in r.runs] == want, words
        assert (r.n_words, r.collapsed) == (len(words), collapsed(words, want))


def test_suffixes_are_sorted():
    words = np.array(random.Random(2).choices(range(3), k=300))
    order, shared = periodic_runs.sorted_suffixes(words)
    suffixes = [words[i:].tolist() for i in order]
    assert suffixes == sorted(suffixes)
    for before, after, n in zip(suffixes, suffixes[1:], shared[1:]):
        assert before[:n] == after[:n] and before[n:n + 1] != after[n:n + 1]


def test_long_texts_take_seconds():
    assert periodic_runs.find_runs(np.zeros(300_000, int)) == [(0, 300_000, 1)]
    passage = np.random.default_rng(0).integers(0, 1000, 777)
    assert periodic_runs.find_runs(np.tile(passage, 300)) == [(0, 777 * 300, 777)]


def test_summary_and_odd_rows(spark):
    got = {r.doc_id: r for r in periodic_runs.run_summary(
        periodic_runs.collapse_runs(documents(spark, odd_rows()))).collect()}
    assert tuple(got[6])[1:6] == (1, 0, 30_000, 1, 30_000_000)
    assert tuple(got[1])[1:6] == (0, None, None, None, None) == tuple(got[4])[1:6]
    assert got[1].runs_sha256 == got[2].collapsed_sha256 != got[4].collapsed_sha256
    assert periodic_runs.collapse_runs(documents(spark, [])).collect() == []
