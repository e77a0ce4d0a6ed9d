"""Prepares a corpus for training: languages, near-duplicates, source weights, tokens.

Every stage works on all documents that the stage before it kept. Its result is written as
Parquet to the cluster's shared folder and read back, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm import bpe, language_id, mixing, near_duplicates
from usagelens.llm.queries import MIX_WEIGHTS, mix_levels
from usagelens.session import fresh_dir

#: Least probability of a document's language. A guess among four languages has 0.25.
LEAST_SCORE = 0.35
#: Size of the mix as a part of all tokens, and how often it may take a document.
MIX_SHARE, MIX_EPOCHS = 1.0, 4


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language is recognized; those without letters go."""
    model = language_id.fit(docs.where(~language_id.held_out()))
    found = language_id.identify(docs, model)
    known = found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    return known.select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the least id."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents drawn to the target weights of domains, languages and sources, those of small domains repeatedly."""
    return mixing.mix(docs, mix_levels(), MIX_WEIGHTS, share=MIX_SHARE, epochs=MIX_EPOCHS).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), file)
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("language_id", known_languages),
    ("near_duplicates", distinct_documents),
    ("source_weights", weighted_sources),
    ("bpe_tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a folder of corpus tables."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
