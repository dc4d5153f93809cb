import os
import random

import corpus_pipeline
from tests.llm.tables import PROSE, documents, odd_rows


def write(spark, path, rows, labels):
    docs = documents(spark, rows)
    docs.write.parquet(os.path.join(path, "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(path, "labels.parquet"))
    return docs


def test_stages_on_odd_rows(spark, scratch_dir):
    docs = write(spark, scratch_dir, odd_rows(), [])
    for name, stage in corpus_pipeline.STAGES:
        empty = stage(spark, docs.limit(0), scratch_dir)
        assert empty.count() == 0, name
        got = stage(spark, docs, scratch_dir)
        got.collect()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert got.columns == list(corpus_pipeline.COLUMNS)


def test_whole_run_drops_copies_and_junk(spark, data_root, scratch_dir):
    path = os.path.join(data_root, "sf0.01")
    got = corpus_pipeline.run(spark, path)
    assert got.columns == ["doc_id", "n_tokens", "ids"]
    labels = spark.read.parquet(os.path.join(path, "labels.parquet"))
    kept = got.select("doc_id").distinct().join(labels, "doc_id").groupBy("quality").count().collect()
    share = {r.quality: r["count"] / labels.where(f"quality = {r.quality}").count() for r in kept}
    assert share.get(0, 0) < 0.2 and share[1] > 0.4


def test_near_copies_leave_one_document(spark, scratch_dir):
    rows = [(i, PROSE if i < 5 else f"{i} " + " ".join(reversed(PROSE.split()))[i:], "en", "a") for i in (4, 3, 2, 9)]
    got = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), scratch_dir)
    assert sorted(r.doc_id for r in got.collect()) == [2, 9]


def test_one_row_stays_of_groups_with_missing_and_repeated_ids(spark, scratch_dir):
    words = PROSE.split()
    a, b, c, d, e = (" ".join(random.Random(i).sample(words, len(words))) for i in range(5))
    rows = [(None, a), (None, b), (None, b), (5, c), (5, c), (None, c), (6, c), (7, d), (7, e), (None, None), (None, "")]
    got = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), scratch_dir).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in got) == sorted([(0, a), (0, b), (5, c), (7, d), (7, e), (0, "")])
