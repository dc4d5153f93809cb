import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoppulse.llm import quality_rules
from tests.llm.tables import PROSE, documents, odd_rows, texts_of


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def counts(df):
    return {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
            for r in quality_rules.text_counts(df).collect()}


def test_counts_equal_brute_force(spark, data_root):
    texts = texts_of(data_root, spark)
    texts |= {-1: "a b c d e a b c d e a", -2: "a a a a a a a", -3: "x\n x\nx\n\n\nx ", -4: "\x0b\x0c\r a\x1c b\x85|"}
    assert counts(documents(spark, list(texts.items()))) == {d: plain_counts(t) for d, t in texts.items()}


@pytest.mark.parametrize("rejected,tried,risk", [(0, 300, 0.01), (0, 298, 0.01), (3, 1000, 0.01), (50, 4000, 0.02), (0, 0, 0.1), (7, 7, 0.5)])
def test_binomial_bound_is_exact(spark, rejected, tried, risk):
    chance = sum(math.comb(tried, i) * risk ** i * (1 - risk) ** (tried - i) for i in range(rejected + 1))
    row = spark.range(1).select(F.lit(rejected).cast("long").alias("k"), F.lit(tried).cast("long").alias("n"))
    for error in (0.05, 0.9 * chance, 1.1 * chance):
        got = row.select(quality_rules.within_risk("k", "n", risk, f"{error}D")).first()[0]
        assert got == (tried > 0 and rejected < tried * risk and chance <= error)


def test_cutoffs_reject_bad_texts_and_few_good_ones(spark):
    good = [(i, f"{PROSE} number {i}", "en", "a") for i in range(2000)]
    bad = [(i, f"{PROSE.replace(' ', ' ## ')} {i}", "en", "a") for i in range(2000, 2200)]
    labels = spark.createDataFrame([(i, int(i < 2000), "clash") for i in range(2200)], "doc_id long, quality int, score string")
    got = quality_rules.apply_rules(documents(spark, good + bad), labels)
    assert {(r.kept, r["count"]) for r in got.groupBy("kept").count().collect()} == {(True, 2000), (False, 200)}
    few = quality_rules.apply_rules(documents(spark, good[:50] + bad[:5]), labels)
    assert few.where("not kept").count() == 0  # too few good texts to prove any cutoff


def test_all_rules_together_keep_to_the_allowed_share(spark):
    """Two rules that may reject 0.6 % of the good texts each, but not the same ones, must not both reject."""
    def text(i):
        good = i < 20_000
        words = PROSE.replace(" ", " ## ") if not good and i % 2 or good and i < 120 else PROSE
        return words.upper() if not good and not i % 2 or good and 120 <= i < 240 else words

    rows = [(i, f"{text(i)} {i}", "en", "a") for i in range(22_000)]
    labels = spark.createDataFrame([(i, int(i < 20_000)) for i, *_ in rows], "doc_id long, quality int")
    got = quality_rules.apply_rules(documents(spark, rows), labels)
    assert got.where("not kept and doc_id < 20000").count() == 120
    assert got.where("not kept and doc_id >= 20000").count() == 1000


def test_no_python_in_the_plan(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    docs, labels = (spark.read.parquet(os.path.join(path, f"{t}.parquet")) for t in ("documents", "labels"))
    plan = quality_rules.apply_rules(docs, labels)._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_odd_rows(spark):
    labels = spark.createDataFrame([(1, None), (None, 1), (4, 1), (4, 1)], "doc_id long, quality int")
    got = quality_rules.apply_rules(documents(spark, odd_rows()), labels).collect()
    assert len(got) == len(odd_rows())
    assert {r.doc_id for r in got if r.base_failed} == {None, 1, 2, 3, 6, 7, 8}
    assert quality_rules.apply_rules(documents(spark, []), labels).collect() == []
