"""Prefix trie of conversations: which beginnings they share, and how much text a shared cache would save.

A node is a distinct sequence of first turns. It is named by a 128-bit key, the exclusive or of hashes of its
turns and their positions, so keys of all prefixes come from one running total and no conversation is
collected into one task.

* Identical conversations collapse into one weighted sequence with a list of the conversations that end there.
* Sequences that another one continues are found by an anti-join; the rest are the leaves.
* Prefixes of the weighted sequences are summed up to nodes. For totals over a subtree, each node belongs to
  one leaf below it, the one with the smallest id. What a leaf owns from some depth on is a running total along its
  path, and the sum of these over the leaves below a node is its subtree, without pairing nodes with ancestors.

Rows without a conv_id are left out. A null role or text is empty. Turns are ordered by number, nulls first; ties
are ordered by a hash of role and text, and repeated rows are repeated turns. Other columns are ignored. Without any
conversation there is no node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telelake.llm.common import stored
from telelake.operators.running import running

CHUNK = 1024


NODE = "struct<one: long, other: long>"
ROOT = "named_struct('one', 0L, 'other', 0L)"


def prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, bytes`` for every turn of every conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("said"), F.xxhash64(F.lit(1), text, role).alias("again"),
        F.octet_length(text).cast("long").alias("bytes"))
    numbered = running(rows, ["conv_id"], ["turn", "said", "again"], sums={"depth": F.lit(1)}).select(
        "conv_id", "depth", "bytes", F.xxhash64("depth", "said", "again").alias("one"), F.xxhash64("again", "depth", "said").alias("other"))
    keyed = running(numbered, ["conv_id"], ["depth"], xors={"path_one": F.col("one"), "path_other": F.col("other")})
    return keyed.select("conv_id", "depth", F.struct(F.col("path_one").alias("one"), F.col("path_other").alias("other")).alias("node"),
                        F.expr("named_struct('one', path_one ^ one, 'other', path_other ^ other) parent"), "bytes")


def end_lists(ends: DataFrame) -> DataFrame:
    """``node, part, conv_ids``: the conversations that end at a node, ascending, in parts of bounded length."""
    ordered = stored(ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
                     .select("node", "conv_id", F.expr(f"monotonically_increasing_id() div {CHUNK}").alias("part")))
    return ordered.groupBy("node", "part").agg(F.sort_array(F.collect_list("conv_id")).alias("conv_ids"))


def list_digests(lists: DataFrame) -> DataFrame:
    """``node, ends_sha256``: SHA-256 over the comma-joined ids of a node, read part by part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                said = ",".join(map(str, row["conv_ids"])).encode()
                if row["node"] == node:
                    digest.update(b"," + said)
                    continue
                if digest:
                    done.append({"node": node, "ends_sha256": digest.hexdigest()})
                node, digest = row["node"], hashlib.sha256(said)
            if done:
                yield pa.RecordBatch.from_pylist(done)
        if digest:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}])

    return (lists.repartition("node").sortWithinPartitions("node", "part")
            .mapInArrow(run, f"node {NODE}, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node. ``conversations`` holds every conv_id once, those without turns included."""
    steps = stored(prefixes(turns))
    last = steps.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = stored(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).join(last, "conv_id", "left")
                  .select("conv_id", F.coalesce("node", F.expr(ROOT)).alias("node")))

    sequences = stored(ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight")))
    leaves = stored(sequences.join(steps.select(F.col("parent").alias("node")).distinct(), "node", "left_anti").select("conv_id"))
    weights = stored(sequences.join(leaves.withColumn("leaf", F.lit(1)), "conv_id", "left")
                     .select("conv_id", "weight", F.coalesce("leaf", F.lit(0)).alias("leaf")))
    starts = weights.select("conv_id", F.lit(0).cast("long").alias("depth"), F.expr(ROOT).alias("node"),
                            F.lit(None).cast(NODE).alias("parent"), F.lit(0).cast("long").alias("bytes"))
    paths = stored(steps.unionByName(starts).join(weights, "conv_id"))
    nodes = stored(paths.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("bytes").alias("bytes"), F.min("conv_id").alias("conv_id"),
        F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"), F.min(F.when(F.col("leaf") == 1, F.col("conv_id"))).alias("owner")))

    owned = nodes.select(F.col("owner").alias("conv_id"), "depth", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    along = running(paths.where("leaf = 1").select("conv_id", "depth", "node").join(owned, ["conv_id", "depth"], "left"),
                    ["conv_id"], [F.desc("depth")], sums={"below": F.coalesce("saved", F.lit(0))})
    saved = along.groupBy("node").agg(F.sum("below").alias("saved_tokens"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, "parent", "left").join(saved, "node").join(children, "node", "left")
            .join(list_digests(end_lists(ends)), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
