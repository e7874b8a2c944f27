"""Reproducible shuffle of a stored table into shards, without sorting or moving its rows.

Every row has a global number: its place in its file plus the rows of the files before it, by path. A Feistel
network permutes these numbers. It works on whole bits, so a number beyond the table is sent through again
until it falls inside (cycle walking). Dealing the permuted numbers out in turn gives shards whose sizes
differ by one row at most, with slots that have no gaps. Shard and slot are computable from the row number,
and the row number from shard and slot.

The shuffle depends on the files, the seed and the number of shards alone. The same rows written as other files
are shuffled differently.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telelake.llm.common import read_table, stored

SHARDS = 16
SEED = 20
ROUNDS = 6


@dataclass(frozen=True)
class Permutation:
    """A keyed permutation of the numbers from 0 to ``size`` - 1."""

    size: int
    seed: int = SEED

    def _pass(self, numbers: np.ndarray, rounds: range) -> np.ndarray:
        bits = max(2, (self.size - 1).bit_length())
        low_bits = np.uint64(bits // 2)
        masks = (np.uint64((1 << (bits - bits // 2)) - 1), np.uint64((1 << bits // 2) - 1))
        halves = [numbers >> low_bits, numbers & masks[1]]
        keys = np.random.default_rng(self.seed).integers(1, 1 << 63, ROUNDS, dtype=np.uint64)
        for k in rounds:
            mixed = (halves[1 - k % 2] + keys[k]) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            halves[k % 2] = halves[k % 2] ^ ((mixed >> np.uint64(32)) & masks[k % 2])
        return (halves[0] << low_bits) | halves[1]

    def _walk(self, numbers: np.ndarray, rounds: range) -> np.ndarray:
        out = self._pass(np.asarray(numbers).astype(np.uint64), rounds)
        while (outside := out >= self.size).any():
            out[outside] = self._pass(out[outside], rounds)
        return out.astype(np.int64)

    def apply(self, numbers: np.ndarray) -> np.ndarray:
        return self._walk(numbers, range(ROUNDS))

    def undo(self, numbers: np.ndarray) -> np.ndarray:
        return self._walk(numbers, range(ROUNDS - 1, -1, -1))


def sharded(table: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """The rows of a Parquet table with ``shard`` and ``slot``; columns of these names are replaced.

    ``table`` is as ``spark.read.parquet`` returns it, because rows are numbered by their place in the files.
    Values play no part: nulls, empty and very long texts and repeated rows each get a slot of their own. An empty
    table stays empty.
    """
    file, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    files = stored(table.groupBy(file.alias("_file")).agg(F.count("*").alias("_rows")))
    total = files.agg(F.sum("_rows")).first()[0] or 0
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    firsts = files.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    order = Permutation(total, seed)

    @F.pandas_udf("long")
    def permuted(numbers: pd.Series) -> pd.Series:
        return pd.Series(order.apply(numbers.to_numpy()))

    kept = [c for c in table.columns if c.lower() not in ("shard", "slot")]
    # One row per file, of which Spark's driver keeps a list anyway.
    numbered = (table.select(*kept, file.alias("_file"), row.alias("_row")).join(F.broadcast(firsts), "_file")
                .select(*kept, permuted(F.col("_first") + F.col("_row")).alias("_place")))
    return numbered.select(*kept, (F.col("_place") % shards).cast("int").alias("shard"), F.expr(f"_place div {shards}").alias("slot"))


def write_shards(table: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED) -> None:
    """Write the shuffled table with one folder per shard, its files in the order of slots."""
    (sharded(table, shards, seed).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    return sharded(read_table(spark, root, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
