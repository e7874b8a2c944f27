"""Corpus preparation: language, exact and near duplicates, benchmark passages, then token ids.

Each stage takes ``(spark, docs, root)`` and works on what the stage before has kept. ``run`` writes each stage's
result to the shared checkpoint folder and reads it back for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telelake.llm import decontaminate, exact_dedup, language_id, merge_dropout, near_dup
from telelake.llm.common import read_table, stored


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a language: missing texts and those without any letter."""
    model = language_id.fit_languages(docs)
    found = language_id.predicted(F.col("text"), model)["lang_pred"]
    return docs.where(found != language_id.UNKNOWN)


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def without_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return near_dup.drop_similar(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return decontaminate.drop_leaks(docs, read_table(spark, root, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return merge_dropout.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [("language", known_language), ("exact duplicates", without_copies), ("near duplicates", without_similar),
          ("benchmark passages", without_benchmarks), ("token ids", encoded)]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
