"""Benchmark decontamination: documents that contain a passage of a benchmark item, nearly or exactly.

Every window of a document that is as long as an item gets a SimHash fingerprint over its five-word shingles.
An index over four blocks of the fingerprints finds all items within ``RADIUS`` bits: if the whole
differs in at most that many bits, some block differs in at most a quarter of them. What it finds is
confirmed by the exact weighted Jaccard similarity of the shingles; shingles that several items share
weigh less. Windows are fingerprinted only where enough of their shingles occur in any item at
all, as no other window can reach the similarity. A text shorter than an item is compared with it as a whole.

Items are taken in blocks of ``ITEMS_AT_ONCE``, one pass over the documents each, so their number is not
limited. Items without words match nothing; an item of fewer than five words matches documents that consist
of it. Missing and empty texts hold no passage. Repeated items are found under each of their ids.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from telelake.llm.common import read_table, shingle_hashes, word_hashes, words

WORDS = 5
SIMILARITY = 0.8
RADIUS = 19
ITEMS_AT_ONCE = 1024
BLOCKS = 4
FULL_WEIGHT = 64
WINDOWS_AT_ONCE = 4096
FOUND = "doc_id long, item_id long, similarity double, first_word int, n_words int"


def text_shingles(text: str | None) -> np.ndarray:
    return shingle_hashes(word_hashes(words(text)), WORDS)


def fingerprints(shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the windows of ``size`` shingles at ``starts``: bit by bit, the sign that weighs more."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    sums = np.zeros((len(shingles) + 1, 64), np.int64)
    np.cumsum((2 * bits - 1) * weights[:, None], axis=0, out=sums[1:])
    return np.packbits(sums[starts + size] - sums[starts] > 0, axis=1).view(np.uint64).ravel()


class ItemIndex:
    """Fingerprints of benchmark items by blocks, and their shingles for the exact check."""

    def __init__(self, items: list[tuple[int, str | None]], similarity: float = SIMILARITY, radius: int = RADIUS) -> None:
        self.similarity, self.radius = similarity, radius
        kept = [(item_id, s) for item_id, text in items if len(s := text_shingles(text))]
        self.ids = [item_id for item_id, _ in kept]
        self.sets = [np.unique(s) for _, s in kept]
        self.sizes = np.array([len(s) for _, s in kept], np.int64)
        shared = Counter(x for s in self.sets for x in s.tolist())
        self.shingles = np.array(sorted(shared), np.uint64)
        self.weights = np.array([max(1, FULL_WEIGHT // shared[x]) for x in self.shingles.tolist()], np.int64)
        self.totals = np.array([self.weight(s).sum() for s in self.sets], np.int64)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.shingles >> np.uint64(44)] = True
        self.prints = np.array([fingerprints(s, self.weight(s), np.zeros(1, np.int64), len(s))[0] for _, s in kept], np.uint64)
        # For each value of each block, one bit per item whose block is near enough.
        self.near = np.zeros((BLOCKS, 1 << 16, -(-len(kept) // 64)), np.uint64)
        values = np.arange(1 << 16, dtype=np.uint16)
        for b in range(BLOCKS):
            for n, own in enumerate(self.prints.view(np.uint16).reshape(-1, BLOCKS)[:, b]):
                self.near[b, np.bitwise_count(values ^ own) <= radius // BLOCKS, n // 64] |= np.uint64(1 << n % 64)

    def weight(self, shingles: np.ndarray) -> np.ndarray:
        """Weight of each shingle; one that no item has weighs as much as one of a single item."""
        if not len(self.shingles):
            return np.full(len(shingles), FULL_WEIGHT)
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        return np.where(self.shingles[at] == shingles, self.weights[at], FULL_WEIGHT)

    def find(self, text: str | None) -> list[tuple[int, float, int, int]]:
        """``item_id, similarity, first word, words`` of the best window for each item that the text holds."""
        shingles = text_shingles(text)
        hit = self.maybe[shingles >> np.uint64(44)]
        if not hit.any():
            return []
        at = np.nonzero(hit)[0]
        place = np.minimum(np.searchsorted(self.shingles, shingles[at]), len(self.shingles) - 1)
        hit[at] = self.shingles[place] == shingles[at]
        hits = np.append(0, np.cumsum(hit))
        best: dict[int, tuple[float, int]] = {}
        for size in np.unique(self.sizes[self.sizes <= min(len(shingles), hits[-1] / self.similarity)]).tolist():
            starts = np.nonzero(hits[size:] - hits[:-size] >= self.similarity * size)[0]
            for run in np.split(starts, np.nonzero(np.diff(starts) > size)[0] + 1) if len(starts) else ():
                for k in range(0, len(run), WINDOWS_AT_ONCE):
                    self._compare(shingles, run[k:k + WINDOWS_AT_ONCE], size, best)
        if (self.sizes > len(shingles)).any():
            self._compare_whole(shingles, best)
        whole = len(words(text)) if best else 0
        return [(self.ids[n], s, start, min(whole, int(self.sizes[n]) + WORDS - 1)) for n, (s, start) in sorted(best.items())]

    def _compare(self, shingles: np.ndarray, starts: np.ndarray, size: int, best: dict[int, tuple[float, int]]) -> None:
        part = shingles[starts[0]:starts[-1] + size]
        prints = fingerprints(part, self.weight(part), starts - starts[0], size)
        blocks = prints.view(np.uint16).reshape(-1, BLOCKS)
        near = reduce(np.bitwise_or, (self.near[b, blocks[:, b]] for b in range(BLOCKS)))
        for n in np.nonzero(self.sizes == size)[0].tolist():
            close = near[:, n // 64] >> np.uint64(n % 64) & np.uint64(1) > 0
            close &= np.bitwise_count(prints ^ self.prints[n]) <= self.radius
            for start in starts[close].tolist():
                similarity = self._similarity(np.unique(shingles[start:start + size]), self.sets[n])
                if similarity >= self.similarity and similarity > best.get(n, (0.0, 0))[0]:
                    best[n] = (similarity, start)

    def _compare_whole(self, shingles: np.ndarray, best: dict[int, tuple[float, int]]) -> None:
        """Compare a text with the items longer than it; only sets of about its weight can be similar."""
        own = np.unique(shingles)
        total = self.weight(own).sum()
        alike = np.minimum(self.totals, total) >= self.similarity * np.maximum(self.totals, total)
        for n in np.nonzero(alike & (self.sizes > len(shingles)))[0].tolist():
            if (similarity := self._similarity(own, self.sets[n])) >= self.similarity:
                best[n] = (similarity, 0)

    def _similarity(self, one: np.ndarray, other: np.ndarray) -> float:
        both = self.weight(np.intersect1d(one, other, assume_unique=True)).sum()
        return float(both / (self.weight(one).sum() + self.weight(other).sum() - both))


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """One row for each benchmark item that a document contains, with the place of its best window."""
    spark = docs.sparkSession
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    found = [spark.createDataFrame([], FOUND)]
    for some in batched(items.selectExpr("cast(item_id as long) item_id", "text").toLocalIterator(), ITEMS_AT_ONCE):
        index = spark.sparkContext.broadcast(ItemIndex([tuple(r) for r in some], similarity, radius))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc_id.as_py(), *hit) for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True)
                        for hit in index.value.find(text.as_py())]
                if rows:
                    kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32())
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                     ["doc_id", "item_id", "similarity", "first_word", "n_words"])

        found.append(texts.mapInArrow(run, FOUND))
    return reduce(DataFrame.unionAll, found[1:] or found)


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no passage of a benchmark item; columns stay as they are."""
    return docs.join(find_leaks(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """All passages of benchmark items in the documents."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
