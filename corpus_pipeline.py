"""Preparing a document table for training: filter, clean, de-duplicate and pack.

Every stage takes the documents that the one before kept and writes its result as
Parquet; all but the last return documents with their columns unchanged, whatever other columns
they have.  Rows that share a doc_id are kept or removed together by the last two filters, and
rows without a doc_id stay.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopline.llm import language_id, line_dedup, near_duplicates, queries, toxicity
from shopline.session import new_output_dir


def _keep(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: Column) -> DataFrame:
    """Documents whose text meets `condition` on the columns that `judge` adds; their own columns cannot clash with those."""
    return judge(docs.select("text", F.struct("*").alias("document"))).where(condition).select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that are more likely toxic than not; those without text stay."""
    model = queries.toxicity_model(spark, sf_dir)
    return _keep(docs, lambda texts: toxicity.score_toxicity(texts, model), F.col("toxicity") < 0.5)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents without letters, and those no more like a language of the corpus than by chance.

    If no document names its language, all with a letter stay.
    """
    languages, profiles = language_id.learn_profiles(docs)
    if not languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _keep(docs, lambda texts: language_id.identify(texts, languages, profiles),
                 (F.col("lang_pred") != language_id.UNKNOWN) & language_id.is_known_language(F.col("text"), F.col("score")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier line of the corpus, up to one word."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every near-duplicate component."""
    copies = near_duplicates.near_duplicates(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the remaining documents in training sequences."""
    return queries.pack_for_training(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder; returns the packed pieces."""
    out = new_output_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
