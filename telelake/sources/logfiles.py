"""The collectors' raw text files, read in parallel with exact line numbers.

Spark reads a large file in several splits. A line's number is its place in its split plus the lines of the splits
before it, so no file has to be read by one task, and lines are neither moved nor sorted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telelake.functions.fields import strip
from telelake.session import apply_job_settings, stored
from telelake.sources.landing import LINE_KEY


def numbered_lines(text: DataFrame) -> DataFrame:
    """The lines of ``spark.read.text(...)`` with ``line_no``, counted from 1 in each file; ``value`` is the line.

    A line ends at a line feed, a carriage return, or both together. Other columns, such as partition columns, are kept.
    """
    at = text.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
                     F.monotonically_increasing_id().alias("_id"))
    splits = stored(at.groupBy("_file", "_start").agg(F.min("_id").alias("_first"), F.count("*").alias("_lines")))
    earlier = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    before = splits.select("_file", "_start", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    # One row per split, of which Spark's driver keeps a list anyway.
    return at.join(F.broadcast(before), ["_file", "_start"]).select(*text.columns, (F.col("_id") + F.col("_offset")).alias("line_no"))


def with_text(lines: DataFrame) -> DataFrame:
    """Lines that are not empty or only white space."""
    return lines.where(strip(F.col("value")) != "")


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all files under ``folder/log=<log>/host_id=<host>/``: ``log, host_id, line_no, line``."""
    apply_job_settings(spark)
    text = spark.read.schema("value string, log string, host_id string").text(folder)
    return with_text(numbered_lines(text)).select("log", "host_id", "line_no", F.col("value").alias("line"))


def land_log_files(spark: SparkSession, folder: str, root: str, logs: list[str]) -> None:
    """Land raw files ``folder/<host_id>/<log>/<day>.jsonl`` as the line tables that all jobs read."""
    apply_job_settings(spark)
    for log in logs:
        text = spark.read.text(os.path.join(folder, "*", log, "*.jsonl")).select("value", F.col("_metadata.file_path").alias("file_path"))
        lines = numbered_lines(text).withColumn("host_id", F.element_at(F.split("file_path", "/"), -3))
        lines.select(*LINE_KEY, F.col("value").alias("line")).write.parquet(os.path.join(root, log))
