"""Near duplicates: MinHash signatures joined through inverted lists, links confirmed on full shingle sets.

Two documents are linked when the Jaccard similarity of their sets of five-word shingles is at least 0.85; a
component is what links connect. Signatures have ``COORDINATES`` coordinates. A pair at the limit
agrees in ``MATCHES`` of them but for a chance of about 1 in 20,000, so

* a document is posted under each (coordinate, value) that another document has as well, and left out when
  there are fewer than ``MATCHES`` of these;
* only its rarest postings are merged, as two documents with enough matches share one of them; the lists of
  frequent values are skipped, and looked up when a pair is confirmed;
* a document whose own shingles, those nobody else has, rule out any link is left out too.

Equal sets are one entry. Each entry is first compared with the most central one of its lists, which joins nearly all of a
large group in linear work. Entries that share a list and still lie in different components are compared
as pairs, unless their own shingles or small sketches of both sets rule the link out. The sketches never rule out a
pair that would be confirmed. No group is collected into one task.

Documents without words have no shingles and are linked with nothing; shorter ones than five words are one
shingle. A missing text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telelake.llm.common import read_table, shingle_hashes, stored, word_hashes, words

WORDS = 5
PERCENT = 85
COORDINATES = 64
MATCHES = 42
SKETCH_BITS = 4
PARITY_LONGS = 8
_FACTORS = np.random.default_rng(7).integers(1, 1 << 62, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = np.arange(COORDINATES, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None) -> np.ndarray:
    return np.unique(shingle_hashes(word_hashes(words(text)), WORDS))


def signature(shingles: np.ndarray) -> np.ndarray:
    """One key for each coordinate and its value; the value is the least of the permuted shingles."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1024):
        least = np.minimum(least, np.multiply.outer(_FACTORS, shingles[start:start + 1024]).min(axis=1))
    return (least ^ _PLACES) * np.uint64(0xD6E8FEB86659FD93)


def _sketch() -> list[Column]:
    """Top bits of all coordinates: column k holds bit k of each, so equal coordinates have equal bits."""
    return [F.expr(f"aggregate(coordinates, 0L, (bits, c) -> shiftleft(bits, 1) | getbit(c, {63 - k})) bits{k}") for k in range(SKETCH_BITS)]


def parity(shingles: np.ndarray) -> np.ndarray:
    """Whether each of 512 classes has an odd number of shingles; two sets differ in no more classes than shingles."""
    odd = np.bincount((shingles >> np.uint64(55)).astype(np.int64), minlength=64 * PARITY_LONGS) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


def _may_match() -> Column:
    """Whether the sketches of ``a`` and ``b`` leave room for enough equal coordinates and common shingles."""
    def differ(name: str, count: int) -> list[Column]:
        return [F.col(f"a_{name}{k}").bitwiseXOR(F.col(f"b_{name}{k}")) for k in range(count)]

    unequal = F.bit_count(reduce(Column.bitwiseOR, differ("bits", SKETCH_BITS)))
    apart = reduce(Column.__add__, map(F.bit_count, differ("odd", PARITY_LONGS)))
    return (unequal <= COORDINATES - MATCHES) & (apart * (100 + PERCENT) <= (F.col("a_size") + F.col("b_size")) * (100 - PERCENT))


def signed_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_key, coordinates``; the key is the same for equal sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, coordinates = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py())
                sizes.append(len(shingles))
                keys.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                coordinates.append(signature(shingles).view(np.int64) if len(shingles) else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                                              pa.array(coordinates, pa.list_(pa.int64()))],
                                             ["doc_id", "n_shingles", "set_key", "coordinates"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, coordinates array<long>")


def _shingle_sets(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py()) for text in batch.column("text")]
            lists = [pa.array([values.view(np.int64) for values in column], pa.list_(pa.int64())) for column in (sets, map(parity, sets))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *lists], ["id", "shingles", "odd"])

    return docs.mapInArrow(run, "id long, shingles array<long>, odd array<long>")


def _postings(entries: DataFrame) -> DataFrame:
    """``id, posting``: the rarest shared coordinate values of each entry that has enough of them."""
    every = entries.select("id", F.explode("coordinates").alias("posting"))
    shared = stored(every.groupBy("posting").agg(F.count("*").alias("n")).where("n > 1"))
    own = (every.join(shared, "posting").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "posting"))).alias("own"))
           .where(F.size("own") >= MATCHES))
    rarest = F.slice("own", F.lit(1), F.size("own") - MATCHES + 1)
    return own.select("id", F.explode(rarest.getField("posting")).alias("posting"))


def _possible() -> Column:
    """Whether ``a`` and ``b`` can be linked, if all that each of them has and isn't its own is common to both."""
    common = F.least(F.col("a_size") - F.col("a_own"), F.col("b_size") - F.col("b_own"))
    return common * 100 >= (F.col("a_size") + F.col("b_size") - common) * PERCENT


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` with enough matching coordinates whose full sets are similar enough."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("id").alias(name), F.struct("shingles", "coordinates").alias(f"{name}_"))

    both = F.size(F.array_intersect("a_.shingles", "b_.shingles"))
    matches = F.size(F.array_intersect("a_.coordinates", "b_.coordinates"))
    union = F.size("a_.shingles") + F.size("b_.shingles") - both
    return (pairs.join(side("a"), "a").join(side("b"), "b").where(matches >= MATCHES)
            .where(both * 100 >= union * PERCENT).select("a", "b"))


def connected(edges: DataFrame) -> DataFrame:
    """``id, component`` for every end of the edges ``a, b``; a component is named by its smallest id.

    Alternates between tying all larger neighbours of a node, and then all smaller ones, to the least node around it.
    Each round takes one aggregation and join each and ends in a stored table.
    """
    edges, before = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before:
            break
        before = state
        around = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _tie(around, F.least(F.min("b"), F.col("a"))).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stored(large.where("a <> b").distinct())
        small = _tie(large, F.min("b"))
        small = small.select("a", F.col("least").alias("b")).unionAll(small.select(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = stored(small.where("a <> b").distinct())
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(edges.selectExpr("b", "b").distinct())


def _tie(edges: DataFrame, least: Column) -> DataFrame:
    return edges.join(stored(edges.groupBy("a").agg(least.alias("least"))), "a")


def similar_components(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document."""
    texts = docs.selectExpr("cast(doc_id as long) id", "text")
    signed = stored(signed_documents(docs))
    sets = stored(signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("id")))
    entries = signed.join(sets.select("id"), signed["doc_id"] == sets["id"], "left_semi").withColumnRenamed("doc_id", "id")
    postings = stored(_postings(entries))

    open_ids = stored(postings.select("id").distinct())
    shingles = stored(_shingle_sets(texts.join(open_ids, "id", "left_semi")))
    own = (shingles.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle")
           .agg(F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1").groupBy("id").agg(F.count("*").alias("own")))
    linkable = stored(shingles.join(own, "id", "left").join(entries.select("id", "coordinates"), "id")
                      .withColumn("own", F.coalesce("own", F.lit(0)))
                      .where((F.size("shingles") - F.col("own")) * 100 >= F.size("shingles") * PERCENT))
    postings = stored(postings.join(linkable.select("id", "own", F.size("shingles").alias("size")), "id"))

    centres = stored(postings.groupBy("posting").agg(F.min(F.struct("own", "size", "id")).alias("centre"))
                     .select("posting", *[F.col(f"centre.{c}").alias(f"a{end}") for c, end in (("id", ""), ("own", "_own"), ("size", "_size"))]))
    nearest = (postings.withColumnsRenamed({"own": "b_own", "size": "b_size"}).join(centres, "posting")
               .where((F.col("id") != F.col("a")) & _possible()).groupBy("id", "a").agg(F.count("*").alias("n"))
               .groupBy("id").agg(F.max(F.struct("n", "a")).alias("best")).select(F.col("best.a").alias("a"), F.col("id").alias("b")))
    links = stored(_links(nearest, linkable))
    parts = stored(connected(links))

    placed = postings.join(parts, "id", "left").select("posting", "id", "own", "size", F.coalesce("component", "id").alias("part"))
    apart = placed.groupBy("posting").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("posting")
    placed = placed.join(stored(apart), "posting", "left_semi")
    placed = stored(placed.join(linkable.select("id", *_sketch(), *[F.get("odd", F.lit(k)).alias(f"odd{k}") for k in range(PARITY_LONGS)]), "id"))
    a, b = (placed.select("posting", F.col("id").alias(n), *[F.col(c).alias(f"{n}_{c}") for c in placed.columns[2:]]) for n in "ab")
    differ = F.expr("a < b and a_part <> b_part")
    crossing = stored(a.join(b, (a["posting"] == b["posting"]) & differ & _possible() & _may_match()).select("a", "b").distinct())
    more = _links(crossing, linkable)
    parts = connected(links.unionAll(more)).select(F.col("id").alias("first"), "component")

    firsts = sets.select("set_key", F.col("id").alias("first")).join(parts, "first", "left")
    component = F.coalesce("component", "first", "doc_id")
    return (signed.select("doc_id", "n_shingles", "set_key").join(stored(firsts), "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))


def drop_similar(docs: DataFrame) -> DataFrame:
    """One document of each component; columns stay as they are."""
    extra = similar_components(docs).where("not kept").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return similar_components(read_table(spark, root, "documents"))
