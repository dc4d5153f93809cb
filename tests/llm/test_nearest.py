import os

import numpy as np
import pytest

from shoppulse.llm import nearest, queries


def brute(rows, queries, k):
    rows = {i: np.array(v, float) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    found = {}
    for q in queries:
        if q in rows:
            near = [(-float(np.sum(v / np.sqrt(np.sum(v * v)) * rows[q] / np.sqrt(np.sum(rows[q] ** 2)))), i)
                    for i, v in rows.items() if i != q and len(v) == len(rows[q])]
            found[q] = sorted(near)[:k]
    return found


def test_recall_against_brute_force(spark, data_root):
    path = os.path.join(data_root, "sf0.1")
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(path, "embeddings.parquet")).select("vec_id", "embedding").collect()]
    want = brute(rows, [i for i, _ in rows if i % 50 == 0], 5)
    got = {}
    for r in queries.nearest_neighbours(spark, path).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got.keys() == want.keys()
    hits = sum(len({i for i, _ in got[q]} & {i for _, i in near}) for q, near in want.items())
    assert hits >= 0.98 * sum(map(len, want.values()))
    scores = {q: {i: -s for s, i in near} for q, near in want.items()}
    assert all(s == pytest.approx(scores[q][i], abs=1e-12) for q, near in got.items() for i, s in near if i in scores[q])


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (9, [2.0, 2.0]), (3, [1.0, 1.0]), (5, [4.0, 4.0]), (4, [-1.0, 0.5]), (6, None), (7, [0.0, 0.0]),
            (8, [nan, 1.0]), (10, [inf, 1.0]), (11, [None, 1.0]), (12, []), (13, [1.0, 2.0, 3.0]), (None, [1.0, 0.0])]
    df = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, embedding array<float>, rank string")
    got = nearest.nearest_vectors(df, df, k=3).orderBy("query_id", "rank").collect()
    found = {}
    for r in got:
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == {0: [3, 5, 9], 9: [3, 5, 0], 3: [5, 9, 0], 5: [3, 9, 0], 4: [3, 5, 9]}
    assert nearest.nearest_vectors(df.limit(0), df, k=3).collect() == []


def test_repeated_query_blocks_are_not_gathered_on_the_driver(spark):
    df = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(4)], "vec_id long, embedding array<double>")
    plan = nearest.nearest_vectors(df, df, k=2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
