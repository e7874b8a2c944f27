"""Exact duplicates by progressive refinement: length, then a hash of the beginning, then the full digest.

Two texts are equal when they are identical after lower-casing A-Z. A missing text counts as empty, and
empty texts are copies of each other. Each step groups only what the step before left undecided, so
the full text is read again only for documents that share both length and beginning with another one.
Only narrow rows are grouped, with partial counts before each shuffle; groups of any size are fine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telelake.llm.common import lower_ascii, read_table, stored

HEAD_CHARS = 200


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def _shared(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Values of ``keys`` that more than one row has."""
    return stored(rows.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").select(*keys))


def copy_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size`` of every document that has copies.

    Of equal texts the largest doc_id stays. Columns other than doc_id and text are ignored; an empty
    table gives an empty result.
    """
    texts = _texts(docs)
    size = F.octet_length("text").alias("size")
    lengths = _shared(texts.select(size), ["size"])
    heads = stored(texts.select("doc_id", size, F.xxhash64(lower_ascii(F.substring("text", 1, HEAD_CHARS))).alias("head"))
                   .join(lengths, "size", "left_semi"))
    open_ids = heads.join(_shared(heads, ["size", "head"]), ["size", "head"], "left_semi").select("doc_id")
    digests = stored(texts.join(open_ids, "doc_id", "left_semi")
                     .select("doc_id", F.unhex(F.sha2(lower_ascii(F.col("text")), 256)).alias("digest")))
    groups = stored(digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                    .where("group_size > 1"))
    return digests.join(groups, "digest").select("doc_id", "keep_id", "group_size")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without all but one of each group of equal texts; columns stay as they are."""
    extra = copy_groups(docs).where("doc_id <> keep_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document: which copy stays, how many there are, and the SHA-256 of its normalised text."""
    docs = read_table(spark, root, "documents")
    digest = F.sha2(lower_ascii(F.col("text")), 256).alias("text_sha256")
    keep = F.coalesce("keep_id", "doc_id")
    return _texts(docs).select("doc_id", digest).join(copy_groups(docs), "doc_id", "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep == F.col("doc_id")).alias("kept"), "text_sha256")
