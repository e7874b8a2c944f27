"""Toxicity scores from the nearest labelled examples by TF-IDF cosine, with the examples as evidence.

The vocabulary holds the terms (words, and beginnings of words) that labelled toxic texts use much
more than others. Examples are indexed by term; their postings are cut into blocks of examples with the
largest weight of each term in each block, so a search takes the blocks by their highest possible
cosine and stops, exactly, when no other block can reach the nearest ones found.

The examples and the vocabulary come from at most ``SAMPLE_ROWS`` labelled documents, drawn by a hash of the
id; every text is scored whole. A text without any term of the vocabulary, a missing or an empty one
gets the share of toxic texts among labelled texts without such terms, and no evidence. If nothing
is labelled, every score is 0. A document that is labelled twice is an example twice.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telelake.llm.common import fold, read_table, stored, words

SAMPLE_ROWS = 20_000
VOCABULARY = 4096
NEIGHBOURS = 15
BLOCK = 64
BEGINNING = 4
TOXIC_AT = 0.7


def text_terms(text: str | None) -> Counter:
    """Words without punctuation at their ends and, marked by ``*``, their beginnings, with counts."""
    found = Counter(w.strip(b".,;:!?\"'()[]*|-") for w in words(text))
    found.pop(b"", None)
    for word, n in list(found.items()):
        if len(word) > BEGINNING:
            found[word[:BEGINNING] + b"*"] += n
    return found


class ExampleIndex:
    """Inverted index over labelled example texts with block maxima."""

    def __init__(self, idf: dict[bytes, float], examples: list[tuple[int, int, dict[bytes, int]]], base: float) -> None:
        self.place = {term: k for k, term in enumerate(idf)}
        self.idf = np.array(list(idf.values()), np.float64)
        self.base = base
        vectors = [(doc_id, toxic, *self._vector(terms)) for doc_id, toxic, terms in examples]
        # Examples with the same strongest term share blocks, which keeps most block maxima low.
        vectors.sort(key=lambda v: (int(v[2][np.argmax(v[3])]), v[0]))
        self.ids = np.array([v[0] for v in vectors], np.int64)
        self.toxic = np.array([v[1] for v in vectors], np.float64)
        self.blocks = -(-len(vectors) // BLOCK)
        self.highest = np.zeros((len(idf), self.blocks), np.float32)
        postings: list[dict[int, tuple[list[int], list[float]]]] = [{} for _ in range(self.blocks)]
        for n, (_, _, terms, weights) in enumerate(vectors):
            for t, w in zip(terms.tolist(), weights.tolist(), strict=True):
                rows, values = postings[n // BLOCK].setdefault(t, ([], []))
                rows.append(n % BLOCK)
                values.append(w)
                self.highest[t, n // BLOCK] = max(self.highest[t, n // BLOCK], np.nextafter(np.float32(w), np.float32(2)))
        self.postings = [{t: (np.array(r), np.array(v)) for t, (r, v) in block.items()} for block in postings]

    def _vector(self, terms: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
        known = sorted((self.place[t], n) for t, n in terms.items() if t in self.place)
        at = np.array([k for k, _ in known], np.int64)
        weights = (1 + np.log([n for _, n in known])) * self.idf[at]
        return at, weights / max(float(np.linalg.norm(weights)), 1e-9)

    def nearest(self, terms: dict[bytes, int], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the ``k`` nearest examples, nearest first; only cosines above 0 count."""
        at, weights = self._vector(terms)
        if not len(at) or not self.blocks:
            return np.zeros(0, np.int64), np.zeros(0)
        limits = weights @ self.highest[at]
        rows, found = np.zeros(0, np.int64), np.zeros(0)
        for b in np.argsort(-limits, kind="stable"):
            if limits[b] <= 0 or len(found) == k and limits[b] < found[-1]:
                break
            own = np.zeros(BLOCK)
            for t, w in zip(at.tolist(), weights.tolist(), strict=True):
                if (posting := self.postings[b].get(t)) is not None:
                    own[posting[0]] += w * posting[1]
            hit = np.nonzero(own)[0]
            rows, found = np.concatenate([rows, hit + b * BLOCK]), np.concatenate([found, own[hit]])
            best = np.lexsort((self.ids[rows], -found))[:k]
            rows, found = rows[best], found[best]
        return rows, found

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """Share of toxic examples among the nearest, weighted by squared cosine, and their ids."""
        found = text_terms(text)
        terms = {t: found[t] for t in found.keys() & self.place.keys()}
        rows, cosines = self.nearest(terms)
        if not len(rows):
            return self.base, []
        votes = cosines ** 2
        return float((votes @ self.toxic[rows] + 0.1 * self.base) / (votes.sum() + 0.1)), self.ids[rows].tolist()


def fit_examples(labelled: DataFrame) -> ExampleIndex:
    """Index of ``doc_id, text, toxic`` rows, which the caller has bounded in number."""
    counts = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    clean, toxic = counts.get(0, 0), counts.get(1, 0)
    if not toxic:
        return ExampleIndex({}, [], 0.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                seen[label].update(text_terms(text).keys())
            if max(map(len, seen)) > 300_000:
                yield from _term_rows(seen)
                seen = (Counter(), Counter())
        yield from _term_rows(seen)

    rate = (F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("clean") + 0.5) / (clean + 1))
    chosen = (labelled.select("text", "toxic").mapInArrow(count, "term binary, toxic long, clean long")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where((F.col("toxic") >= 3) & (rate >= 4))
              .orderBy((F.col("toxic") * F.log(rate)).desc(), "term").limit(VOCABULARY).collect())
    idf = {bytes(r["term"]): math.log(1 + (clean + toxic) / (r["toxic"] + r["clean"])) for r in chosen}

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [{t: n for t, n in text_terms(text).items() if t in idf} for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array([list(v) for v in kept], pa.list_(pa.binary())),
                 pa.array([list(v.values()) for v in kept], pa.list_(pa.int32()))], ["doc_id", "toxic", "terms", "counts"])

    schema = "doc_id long, toxic int, terms array<binary>, counts array<int>"
    rows = labelled.select("doc_id", "toxic", "text").mapInArrow(vectors, schema).collect()
    bare = [r["toxic"] for r in rows if not r["terms"]]
    examples = [(r["doc_id"], r["toxic"], dict(zip(map(bytes, r["terms"]), r["counts"], strict=True)))
                for r in rows if r["terms"]]
    return ExampleIndex(idf, examples, (sum(bare) + 0.5) / (len(bare) + 1) if bare else toxic / (toxic + clean))


def _term_rows(seen: tuple[Counter, Counter]) -> Iterator[pa.RecordBatch]:
    clean, toxic = seen
    terms = list(clean.keys() | toxic.keys())
    if terms:
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.binary()), pa.array([toxic[t] for t in terms], pa.int64()),
                                          pa.array([clean[t] for t in terms], pa.int64())], ["term", "toxic", "clean"])


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``sample_rows`` labelled documents, the same ones each time."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    return stored(docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id"))


def scored(text: Column, index: ExampleIndex) -> Column:
    """Struct ``score, evidence`` of a text column."""

    @F.pandas_udf("score double, evidence array<long>")
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([index.score(t) for t in texts], columns=["score", "evidence"])

    return score(text)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; labels of one third of the documents are held out from learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 3) == 1
    index = fit_examples(labelled_sample(docs, read_table(spark, root, "labels").where(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), scored(F.col("text"), index).alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= TOXIC_AT).cast("int").alias("predicted"),
                    "found.evidence"))
