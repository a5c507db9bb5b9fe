"""The text jobs as functions of a session and a table folder, with their standard parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopline.llm import (byte_bpe, language_id, line_dedup, manifest, near_duplicates, nearest, packing, preferences, quality,
                          repeated_passages, toxicity, whitening, winnowing)

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int):
    """Which of `parts` folds a document is in, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    languages, profiles = language_id.learn_profiles(docs.where(_fold(3) != 1))
    found = language_id.identify(docs.select("doc_id", "text"), languages, profiles)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to keep, learned from four fifths of the ratings."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    grades = _table(spark, folder, "labels").select("doc_id", quality.grade_of(F.col("quality"), F.col("toxic")).alias("grade"))
    model = quality.learn_quality(docs.join(grades.where(_fold(5) != 0), "doc_id"), grades=3)
    return quality.grade_documents(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "expected_grade", "top_probability", "selected")


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The toxicity lexicon learned from four fifths of the labels."""
    labels = _table(spark, folder, "labels").where(_fold(5) != 0).select("doc_id", "toxic")
    return toxicity.learn_toxicity(_table(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, toxicity_model(spark, folder)).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document with repeated lines: how many there are and their line numbers."""
    repeated = line_dedup.repeated_lines(_table(spark, folder, "documents"))
    return repeated.groupBy("doc_id").agg(F.count("*").alias("n_repeated"),
                                          F.sort_array(F.collect_list("line_no")).alias("line_numbers"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text decoded from them."""
    return byte_bpe.round_trip(_table(spark, folder, "documents"), _tokenizer(BYTE_RANKS))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Winnowed fingerprints of every document and of an edited copy."""
    return winnowing.compare_with_edited(_table(spark, folder, "documents"))


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Documents packed into sequences of 4096 tokens."""
    return packing.pack(docs, _tokenizer(WORD_TOKENIZER))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_for_training(_table(spark, folder, "documents"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = _table(spark, folder, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Hash-tree proof of every document, checked against a copy in which about one in seven was tampered with."""
    return manifest.manifest(_table(spark, folder, "documents"), _fold(7) == 0)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on the 32 strongest uncorrelated components."""
    return whitening.whiten(_table(spark, folder, "embeddings"), components=32)


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that are left without passages of 13 words that an earlier document has."""
    return repeated_passages.kept_words(_table(spark, folder, "documents"))


def preference_examples(pairs: DataFrame) -> DataFrame:
    """Prompt, masked completions and the number of trained segments of every preference pair."""
    trained = lambda side: F.size(F.filter(side, lambda s: s["train"]))
    return preferences.format_preferences(pairs).withColumns(
        {"chosen_trained": trained("chosen"), "rejected_trained": trained("rejected")})
