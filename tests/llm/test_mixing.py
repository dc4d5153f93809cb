import numpy as np
import pytest
from pyspark.sql import functions as F

from shoppulse.llm import mixing
from tests.llm.tables import documents, odd_rows


def plain_targets(sizes, weights=(3, 1, 2), share=1.5):
    """Share by weight; whoever gets too much keeps twice its size, the rest is shared again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    full, total = {}, share * sum(sizes.values())
    while True:
        open_ = [s for s in order if s not in full]
        left = total - sum(full.values())
        got = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if got[s] > 2 * sizes[s]]
        if not over:
            return full | got
        full |= {s: 2 * sizes[s] for s in over}


def corpus():
    rng = np.random.default_rng(7)
    names = ["a", "b", "Z", "é", None, "c"]
    return [(i, "w " * int(rng.pareto(1.2) * 20 + 1), "en", names[int(rng.integers(6)) if i % 3 else 0])
            for i in range(3000)]


def test_every_source_meets_its_target(spark):
    rows = corpus()
    docs = documents(spark, rows)
    got = mixing.mix_sources(docs, group_rows=100).collect()
    sizes, taken, largest = {}, {}, {}
    source = {i: s for i, _, _, s in rows}
    for r in got:
        s = source[r.doc_id]
        sizes[s] = sizes.get(s, 0) + r["size"]
        taken[s] = taken.get(s, 0) + r.taken
        largest[s] = max(largest.get(s, 0), r["size"])
        assert r.taken == r.copies * r["size"] and 0 <= r.copies <= 2
    targets = plain_targets(sizes)
    assert {source[r.doc_id]: r.target for r in got} == pytest.approx(targets)
    for s, target in targets.items():
        assert abs(taken[s] - target) <= largest[s] / 2 + 1
    again = mixing.mix_sources(docs.repartition(13), group_rows=100).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_rounding_keeps_sums_and_expectations():
    rng = np.random.default_rng(0)
    sizes, parts = rng.integers(1, 100, 60), rng.random(60)
    runs = np.array([mixing.pivotal_rounding(sizes, parts, np.random.default_rng(i)) for i in range(3000)])
    assert np.allclose(runs @ sizes, parts @ sizes)
    assert (np.sum((runs > 0) & (runs < 1), axis=1) <= 1).all()
    assert np.abs(runs.mean(axis=0) - parts).max() < 0.05


def test_odd_rows_and_repetition(spark):
    docs = documents(spark, odd_rows())
    mix = mixing.mix_sources(docs)
    assert mix.count() == len(odd_rows())
    assert {r.taken for r in mix.where("size = 0").collect()} == {0}
    mixed = mixing.repeat_documents(docs, mix)
    assert mixed.columns == docs.columns
    assert mixing.mix_sources(documents(spark, [])).collect() == []
    assert mixing.mix_sources(documents(spark, [(1, None), (2, "")])).select("taken").distinct().collect()[0][0] == 0


def test_rows_without_ids_meet_their_target(spark):
    rows = [(None, f"{i} " * (i % 40 + 1), "en", "ab"[i % 2]) for i in range(2000)]
    docs = documents(spark, rows)
    mix = mixing.mix_sources(docs)
    mixed = mixing.repeat_documents(docs, mix)
    got = [r.n for r in mixed.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()]
    assert sorted(got) == pytest.approx(sorted({r.target for r in mix.collect()}), abs=25)
