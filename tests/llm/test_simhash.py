import itertools
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from shoppulse.llm import simhash
from shoppulse.operators import components
from tests.llm.tables import documents, odd_rows, texts_of


def plain_fingerprint(text, k=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + k]) for i in range(max(len(words) - k + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, max_bits):
    """Component by smallest id over all pairs, by repeated merging."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= max_bits:
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: find(i) for i in prints}


def test_equals_brute_force_on_the_odd_sample(spark, data_root):
    texts = texts_of(data_root, spark)
    prints = {d: plain_fingerprint(t) for d, t in texts.items()}
    got = simhash.near_duplicates(documents(spark, list(texts.items()))).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == brute_components(prints, 4)


@pytest.mark.parametrize("max_bits", [0, 1, 4, 6])
def test_links_span_all_near_pairs(spark, monkeypatch, max_bits):
    """Random walks give long chains and crowded lists; a small block splits the lists into cells."""
    monkeypatch.setattr(simhash, "LIST_BLOCK", 64)
    monkeypatch.setattr(simhash, "LIST_SAMPLE", 1)
    rng = random.Random(max_bits)
    seen = [rng.getrandbits(64) for _ in range(40)]
    while len(seen) < 700:
        flipped = rng.choice(seen)
        for _ in range(rng.randint(1, 5)):
            flipped ^= 1 << rng.randrange(64)
        seen.append(flipped)
    prints = dict(enumerate(dict.fromkeys(seen)))
    rows = spark.createDataFrame([(simhash._as_long(p), i) for i, p in prints.items()], "fingerprint long, node long")
    found = components.connected_components(simhash.near_links(rows, max_bits))
    got = {i: i for i in prints} | {r.node: r.component for r in found.collect()}
    assert got == brute_components(prints, max_bits)


def test_components_of_a_long_path_and_a_star(spark):
    path = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    star = spark.range(1001, 3000).select(F.col("id").alias("a"), F.lit(1000).cast("long").alias("b"))
    odd = spark.createDataFrame([(None, 1), (5000, 5000)], "a long, b long")
    got = components.connected_components(path.union(star).union(odd)).groupBy("component").count().collect()
    assert {r.component: r["count"] for r in got} == {0: 300, 1000: 2000}


def test_odd_rows(spark):
    got = [tuple(r) for r in simhash.near_duplicates(documents(spark, odd_rows())).collect()]
    assert len(got) == len(odd_rows())
    by_id = {d: (p, c) for d, p, c in got if d is not None}
    assert by_id[1] == by_id[2] == by_id[3] == (0, 1)
    assert by_id[5][1] == 4 and (None, by_id[4][0], 4) in got and (None, 0, 1) in got
    assert simhash.near_duplicates(documents(spark, [])).collect() == []
