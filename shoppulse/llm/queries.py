"""Each operator applied to its whole table, with its production settings."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoppulse.llm import (
    bpe, language, line_dedup, mixing, nearest, packing, personal_data, quality_classifier, quality_rules, simhash,
    token_alignment)
from shoppulse.llm.common import documents, held_out
from shoppulse.sources.tables import read_table


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many an earlier document holds, and a hash of the rest."""
    kept = line_dedup.drop_repeated_lines(documents(spark, data_dir))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by a model that a quarter of them was held out from."""
    docs = documents(spark, data_dir)
    model = quality_classifier.fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return quality_classifier.score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by a model that a quarter of them was held out from."""
    docs = documents(spark, data_dir)
    model = language.fit_languages(docs.where(~held_out()))
    return language.predict_language(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per base kind and all spans as text."""
    found = personal_data.find_personal_data(documents(spark, data_dir))

    def joined(spans: str) -> Column:
        return F.expr(f"concat_ws(',', transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)))")

    base = f"filter(spans, s -> s.kind in {personal_data.BASE_KINDS})"
    return found.select(
        "doc_id", *[F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}")
                    for k in personal_data.BASE_KINDS],
        F.sha2(joined(base), 256).alias("base_sha256"), joined("spans").alias("spans"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it."""
    found = quality_rules.apply_rules(documents(spark, data_dir), read_table(spark, data_dir, "labels"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        "kept", "n_capitals", "n_lines", "failed_rules")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(documents(spark, data_dir), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with hashes of its ids and of what they decode to."""
    found = bpe.encode_texts(documents(spark, data_dir), bpe.tokenizer_file())
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix_sources(documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens: every piece of every document and where it lies."""
    return packing.pack_documents(documents(spark, data_dir), bpe.tokenizer_file())


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary correspond in every document."""
    return token_alignment.align_tokens(documents(spark, data_dir), bpe.tokenizer_file(name="byte_bpe_50k.json"),
                                        token_alignment.model_file())
