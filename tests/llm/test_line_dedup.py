import hashlib
import os
import re

from shoppulse.llm import line_dedup, queries
from tests.llm.tables import documents, odd_rows, texts_of


def expected(texts):
    """Brute force: the first document of every key, over plain dictionaries."""
    def key(line):
        stripped = re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line)
        return re.sub("[A-Z]", lambda m: m[0].lower(), stripped)

    first = {}
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            first[key(line)] = min(doc_id, first.get(key(line), doc_id))
    return {doc_id: [x for x in (text or "").split("\n") if len(key(x)) < 10 or first[key(x)] == doc_id]
            for doc_id, text in texts.items()}


def test_equals_brute_force_on_the_odd_sample(spark, data_root):
    texts = texts_of(data_root, spark)
    want = {d: (len((texts[d] or "").split("\n")), len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
            for d, kept in expected(texts).items()}
    got = {r.doc_id: (r.n_lines, r.n_lines - r.n_dropped, r.kept_sha256)
           for r in queries.repeated_lines(spark, os.path.join(data_root, "odd")).collect()}
    assert got == want


def test_a_line_in_most_documents_is_spread_over_tasks(spark):
    rows = [(i, f"Shared by all of them\nown line number {i}\n shared BY all of them \nshort") for i in range(3000, 0, -1)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = line_dedup.drop_repeated_lines(documents(spark, rows)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.doc_id: (r.text, r.n_dropped) for r in got} == {
        i: (text, 0) if i == 1 else (f"own line number {i}\nshort", 2) for i, text in rows}


def test_odd_rows(spark):
    rows = line_dedup.drop_repeated_lines(documents(spark, odd_rows()))
    got = [(r.doc_id, r.n_lines, r.n_dropped) for r in rows.collect()]
    assert len(got) == len(odd_rows())
    assert (1, 1, 0) in got and (4, 1, 0) in got and got.count((5, 1, 1)) == 2 and (None, 1, 0) in got
    assert {"lang", "source", "score"} <= set(rows.columns)


def test_no_documents(spark):
    assert line_dedup.drop_repeated_lines(documents(spark, [])).collect() == []


def test_rows_with_one_id_lose_only_their_own_repeated_lines(spark):
    rows = [(1, "shared by some rows"), (5, "shared by some rows\nfirst text of five"), (5, "other text of five\nshared by some rows")]
    got = {(r.doc_id, r.text, r.n_dropped) for r in line_dedup.drop_repeated_lines(documents(spark, rows)).collect()}
    assert got == {(1, "shared by some rows", 0), (5, "first text of five", 1), (5, "other text of five", 1)}
