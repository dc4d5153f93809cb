"""The training corpus: clean, de-duplicate, mix and tokenize the table of documents.

Each stage takes what its predecessor kept.  ``run`` writes every stage's
result to the shared folder, so a later failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoppulse import session
from shoppulse.llm import bpe, line_dedup, mixing, quality_classifier, simhash
from shoppulse.llm.common import WORD, documents, held_out
from shoppulse.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    model = quality_classifier.fit_quality(docs, labels)
    return quality_classifier.score_quality(docs.select(*COLUMNS), model).where("predicted = 1").select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds, and documents that have no other lines."""
    return (line_dedup.drop_repeated_lines(docs.select(*COLUMNS))
            .where(F.col("text").rlike(WORD)).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row of every near-duplicate group, that with the smallest ``doc_id``.

    Rows without ``doc_id`` are grouped by their text like any other, and of
    repeated rows with the same ``doc_id`` one stays.
    """
    return simhash.first_of_groups(docs.select(*COLUMNS), shingle_words=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its target size."""
    return mixing.repeat_documents(docs.select(*COLUMNS), mixing.mix_sources(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_texts(docs, bpe.tokenizer_file()).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality_classifier", keep_good_texts),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``; returns the tokenized corpus."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = session.cut_lineage(stage(spark, docs, sf_dir), name)
    return docs
