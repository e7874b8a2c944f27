"""Token totals by source, language and tokenizer, kept up to date from batches of changes.

A change is a row ``source, lang, tokenizer, old_text, text``: an insert has no old text, a delete no new
one, a revision both. Only the difference counts, so a batch adds a few signed rows to the totals and no
document is counted again. Each batch is a folder of its own, which counts once Spark has marked it as complete:
a batch that is delivered again changes nothing, and one whose job failed is written anew.

Null sources and languages are groups of their own; a change with neither text is no change.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ["source", "lang", "tokenizer"]
DELTA = "source string, lang string, tokenizer string, documents long, tokens long"
# How byte-pair ranks expect texts to be split.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_counter(spark: SparkSession, rank_files: dict[str, str]):
    """Function of a text column and a tokenizer column that gives token counts; a missing text has none."""
    files = {}
    for name, path in rank_files.items():
        with open(path, "rb") as lines:
            files[name] = lines.read()
    shared = spark.sparkContext.broadcast(files)

    @F.pandas_udf("long")
    def count(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        ready: dict[str, tiktoken.Encoding] = {}
        for texts, names in parts:
            for name in set(names) - ready.keys():
                ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, shared.value[name].splitlines())}
                ready[name] = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
            yield pd.Series([len(ready[n].encode_ordinary(t)) if isinstance(t, str) and t else 0
                             for t, n in zip(texts, names, strict=True)], dtype="int64")

    return count


def _folder(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsc.hadoopConfiguration())


def commit_batch(changes: DataFrame, store: str, batch: str, rank_files: dict[str, str]) -> bool:
    """Add one batch of changes to the totals in ``store``; False if it was there already."""
    spark = changes.sparkSession
    done, files = _folder(spark, f"{store}/batch={batch}/_SUCCESS")
    if files.exists(done):
        return False
    count = token_counter(spark, rank_files)

    def held(text: str) -> Column:
        return F.col(text).isNotNull().cast("long")

    (changes.select(*GROUP, (held("text") - held("old_text")).alias("documents"),
                    (count("text", "tokenizer") - count("old_text", "tokenizer")).alias("tokens"))
     .groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
     .where("documents <> 0 or tokens <> 0").write.mode("overwrite").parquet(f"{store}/batch={batch}"))
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens of each group over all complete batches; groups that are empty by now are left out."""
    pattern, files = _folder(spark, f"{store}/batch=*/_SUCCESS")
    done = [str(s.getPath().getParent()) for s in files.globStatus(pattern) or []]
    deltas = spark.read.schema(DELTA).parquet(*done) if done else spark.createDataFrame([], DELTA)
    return (deltas.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 or tokens <> 0"))
