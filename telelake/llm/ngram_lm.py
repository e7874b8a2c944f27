"""Language-model scores from an n-gram trie in Elias-Fano coding, split over tasks by word pair.

Tokens are the words of a text, A-Z lower-cased, and one end token. Texts are taken in batches. Each batch sends every
different word and word pair once, with its count in the batch's training texts, to a shard. The shards of pairs
put what they get into a part of the trie and answer each batch with the counts over the whole corpus; those of words do
the same and add up how many successors each word has. So counts cover the whole corpus, the trie grows with it,
no machine needs all of it, and a frequent word costs a shard one entry for each batch.

A trie part has two levels. Contexts are a monotone sequence with monotone pointers to their successors; successors
are kept relative to their context, which makes them one monotone sequence too. Both are Elias-Fano coded and, with
the place of each count in a list of the different counts, lie in a memory-mapped temporary file.

Bigrams use absolute discounting over smoothed word frequencies, in which unseen words have a share of their own. The text's
probability is the mean of this model's and of the smoothed word frequencies, so a text is never rated
much below its words.

Missing and empty texts consist of the end token. Repeated rows are scored one by one; a document without an id keeps none.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telelake.llm.common import fold, read_table, stored, word_hashes, words

END = b"\n"
SHARD_BYTES = 16 << 20
DISCOUNT = 0.75
UNSEEN = 0.1
TEXTS, WORDS, PAIRS, KINDS = range(4)  # levels of rows
PACKED = "level long, shard long, batch long, keys binary, successors binary, counts binary, ids binary, sizes binary, tokens binary"
COUNTED = "level long, shard long, batch long, keys binary, counts binary, kinds binary, all_tokens long, all_kinds long"
NO_ID = np.iinfo(np.int64).min
_MIX = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


class EliasFano:
    """A monotone sequence of integers: low bits as they are, high bits as gaps in a bit vector."""

    def __init__(self, values: np.ndarray, keep) -> None:
        values = values.astype(np.uint64)
        self.size = len(values)
        spread = int(values[-1]) // max(self.size, 1) if self.size else 0
        self.width = 8 * min(7, max(0, spread.bit_length() + 3 >> 3))
        low = values.view(np.uint8).reshape(-1, 8)[:, :self.width // 8]
        self.low = keep(np.ascontiguousarray(low))
        ones = (values >> np.uint64(self.width)).astype(np.int64) + np.arange(self.size)
        bits = np.zeros(int(ones[-1]) + 1 if self.size else 0, np.uint8)
        bits[ones] = 1
        self.high = keep(np.packbits(bits))

    def all(self) -> np.ndarray:
        """The sequence, decoded."""
        out = np.zeros((self.size, 8), np.uint8)
        out[:, :self.width // 8] = self.low
        high = np.nonzero(np.unpackbits(self.high))[0][:self.size] - np.arange(self.size)
        return out.view(np.uint64).ravel() | high.astype(np.uint64) << np.uint64(self.width)


class TriePart:
    """Contexts, their successors and the counts of these pairs in a memory-mapped file."""

    def __init__(self, context: np.ndarray, successor: np.ndarray, counts: np.ndarray) -> None:
        """Pairs in any order; counts of the same pair are added up, and pairs without any are left out."""
        self.file = tempfile.TemporaryFile()
        order = np.lexsort((successor, context))
        order = order[counts[order] > 0]
        context, successor, counts = context[order], successor[order], counts[order]
        new = np.append(True, (context[1:] != context[:-1]) | (successor[1:] != successor[:-1]))[:len(context)]
        pairs = np.nonzero(new)[0]
        counts = np.add.reduceat(counts, pairs) if len(pairs) else counts
        context, successor = context[pairs], successor[pairs]
        first = np.nonzero(np.append(True, context[1:] != context[:-1])[:len(context)])[0]
        rank = np.repeat(np.arange(len(first), dtype=np.uint64), np.diff(np.append(first, len(context))))
        self.contexts = EliasFano(context[first], self._keep)
        self.pointers = EliasFano(np.append(first, len(context)), self._keep)
        self.successors = EliasFano((rank << _HALF) + successor, self._keep)
        self.values, places = np.unique(counts, return_inverse=True)
        self.places = self._keep(_slim(places))

    def _keep(self, values: np.ndarray) -> np.ndarray:
        if not values.size:
            return values
        at = self.file.seek(0, 2)
        self.file.write(values.tobytes())
        self.file.flush()
        return np.memmap(self.file, values.dtype, "r", at, values.shape)

    def open(self) -> TriePart:
        """Decode the sequences once for a run of searches."""
        self.context_keys, self.starts, self.below = self.contexts.all(), self.pointers.all().astype(np.int64), self.successors.all()
        return self

    def search(self, context: np.ndarray, successor: np.ndarray) -> np.ndarray:
        """Count of each pair: find the context, then its successor among the context's own."""
        if not len(self.below):
            return np.zeros(len(context), np.int64)
        rank = np.minimum(np.searchsorted(self.context_keys, context), len(self.context_keys) - 1)
        wanted = (rank.astype(np.uint64) << _HALF) + successor
        place = np.minimum(np.searchsorted(self.below, wanted), len(self.below) - 1)
        found = (self.context_keys[rank] == context) & (self.below[place] == wanted)
        return np.where(found, self.values[self.places[place]], 0)


def _slim(values: np.ndarray) -> np.ndarray:
    """Numbers from 0 in the narrowest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max()) if len(values) else 0))


def _wide(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // size}").astype(np.int64)


def _row(schema: str, **values: int | np.ndarray) -> pa.RecordBatch:
    """One row of numbers and arrays; columns without a value are null."""
    kinds = dict(column.split() for column in schema.split(", "))
    return pa.RecordBatch.from_arrays(
        [pa.array([v.tobytes() if isinstance(v := values.get(name), np.ndarray) else v], pa.binary() if kind == "binary" else pa.int64())
         for name, kind in kinds.items()], list(kinds))


def _dealt(keys: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that gets any of the keys, with their places in order."""
    shard = (keys * _MIX >> _HALF) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    ends = np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))
    for s in np.nonzero(np.diff(ends))[0].tolist():
        yield s, order[ends[s]:ends[s + 1]]


def _pairs(known: np.ndarray, tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in ``known`` of the context and successor of each different pair, and the pair of each token."""
    before = np.append(0, tokens[:-1])
    before[np.cumsum(sizes) - sizes] = 0
    found, at = np.unique(before * len(known) + tokens, return_inverse=True)
    return found // len(known), found % len(known), at


def _pack_batch(batch: pa.RecordBatch, number: int, shards: int) -> Iterator[pa.RecordBatch]:
    """One row with the texts of a batch, and its different words and word pairs by shard."""
    texts = [word_hashes([*words(t.as_py()), END]) for t in batch.column("text")]
    sizes = np.array([len(t) for t in texts], np.int64)
    known, tokens = np.unique(np.concatenate(texts), return_inverse=True)
    known, tokens = np.append(np.uint64(0), known), tokens + 1  # 0 is the start of a text
    learned = batch.column("train").fill_null(False).to_numpy(zero_copy_only=False)
    train = np.repeat(learned, sizes)
    yield _row(PACKED, level=TEXTS, batch=number, ids=batch.column("doc_id").fill_null(NO_ID).to_numpy(), sizes=sizes, keys=known, tokens=_slim(tokens))
    counts = np.bincount(tokens[train], minlength=len(known))
    counts[0] = learned.sum()
    for s, own in _dealt(known, shards):
        yield _row(PACKED, level=WORDS, shard=s, batch=number, keys=known[own], counts=_slim(counts[own]))
    one, two, at = _pairs(known, tokens, sizes)
    counts = np.bincount(at[train], minlength=len(one))
    for s, own in _dealt(known[one] + known[two], shards):
        gaps = np.diff(known[one[own]], prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
        yield _row(PACKED, level=PAIRS, shard=s, batch=number, keys=gaps, successors=(known[two[own]] >> _HALF).astype(np.uint32), counts=_slim(counts[own]))


def _pack(docs: DataFrame, shards: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = count(TaskContext.get().partitionId() << 32)
        for whole in batches:
            for start in range(0, len(whole), 2000):
                yield from _pack_batch(whole.slice(start, 2000), next(number), shards)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text", "train").mapInArrow(run, PACKED)


def _count_pairs(shards: int):
    """Answer each batch with the counts of its pairs, and tell the shards of words how many successors a context has."""
    def run(rows: pa.Table) -> pa.Table:
        shard, parts = rows["shard"][0].as_py(), []
        for r in rows.select(["batch", "keys", "successors", "counts"]).to_pylist():
            gaps = np.ascontiguousarray(np.frombuffer(r["keys"], np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
            parts.append((r["batch"], np.cumsum(gaps, dtype=np.uint64), np.frombuffer(r["successors"], np.uint32), _wide(r["counts"], len(gaps))))
        trie = TriePart(*(np.concatenate([part[k] for part in parts]) for k in (1, 2, 3))).open()
        out = [_row(COUNTED, level=PAIRS, shard=shard, batch=batch, counts=_slim(trie.search(context, successor)))
               for batch, context, successor, _ in parts]
        kinds = np.diff(trie.starts)
        out += [_row(COUNTED, level=KINDS, shard=s, keys=trie.context_keys[own], counts=_slim(kinds[own])) for s, own in _dealt(trie.context_keys, shards)]
        return pa.Table.from_batches(out)

    return run


def _count_words(rows: pa.Table) -> pa.Table:
    """Answer each batch with the counts of its words and of their successors; one more row has the totals."""
    parts = [(r["level"], r["batch"], keys := np.frombuffer(r["keys"], np.uint64), _wide(r["counts"], len(keys))) for r in rows.to_pylist()]
    known = np.unique(np.concatenate([keys for _, _, keys, _ in parts]))
    sums = {WORDS: np.zeros(len(known), np.int64), KINDS: np.zeros(len(known), np.int64)}
    for level, _, keys, counts in parts:
        sums[level][np.searchsorted(known, keys)] += counts
    real = sums[WORDS][known > 0]
    out = [_row(COUNTED, level=WORDS, all_tokens=int(real.sum()), all_kinds=int((real > 0).sum()))]
    for level, batch, keys, _ in parts:
        if level == WORDS:
            at = np.searchsorted(known, keys)
            out.append(_row(COUNTED, level=WORDS, shard=rows["shard"][0].as_py(), batch=batch, counts=_slim(sums[WORDS][at]), kinds=_slim(sums[KINDS][at])))
    return pa.Table.from_batches(out)


def _score_batch(shards: int, all_tokens: int, all_kinds: int):
    """Put the shards' counts for one batch of texts together and score each text."""
    def run(rows: pa.Table) -> pa.Table:
        parts = rows.to_pylist()
        about = next(r for r in parts if r["level"] == TEXTS)
        ids, sizes, known = (np.frombuffer(about[name], kind) for name, kind in (("ids", np.int64), ("sizes", np.int64), ("keys", np.uint64)))
        tokens = _wide(about["tokens"], sizes.sum())
        one, two, at = _pairs(known, tokens, sizes)
        places = {WORDS: dict(_dealt(known, shards)), PAIRS: dict(_dealt(known[one] + known[two], shards))}
        counts, kinds = {WORDS: np.zeros(len(known), np.int64), PAIRS: np.zeros(len(one), np.int64)}, np.zeros(len(known), np.int64)
        for r in parts:
            if r["level"] != TEXTS:
                own = places[r["level"]][r["shard"]]
                counts[r["level"]][own] = _wide(r["counts"], len(own))
                if r["level"] == WORDS:
                    kinds[own] = _wide(r["kinds"], len(own))
        alone = (counts[WORDS] + UNSEEN) / (all_tokens + UNSEEN * (all_kinds + 1))
        total = np.maximum(counts[WORDS][one], 1)
        rest = np.where(counts[WORDS][one] > 0, DISCOUNT * kinds[one] / total, 1)
        after = np.maximum(counts[PAIRS] - DISCOUNT, 0) / total + rest * alone[two]
        doc = np.repeat(np.arange(len(ids)), sizes)
        return pa.table({"doc_id": pa.array(ids, mask=ids == NO_ID), "n_tokens": sizes, "n_known": np.bincount(doc, counts[WORDS][tokens] > 0).astype(np.int64),
                         "base_score": np.bincount(doc, np.log10(alone)[tokens]), "pairs": np.bincount(doc, np.log10(after)[at])})

    return run


def score_documents(docs: DataFrame) -> DataFrame:
    """Scores of ``doc_id, text, train`` rows, learned from those with ``train``."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    packed = stored(_pack(docs, shards))
    pairs = stored(packed.where(F.col("level") == PAIRS).groupBy("shard").applyInArrow(_count_pairs(shards), COUNTED))
    sent = ["level", "shard", "batch", "keys", "counts"]
    single = stored(packed.where(F.col("level") == WORDS).select(sent).unionAll(pairs.where(F.col("level") == KINDS).select(sent))
                    .groupBy("shard").applyInArrow(_count_words, COUNTED))
    tokens, kinds = (n or 0 for n in single.agg(F.sum("all_tokens"), F.sum("all_kinds")).first())
    answers = pairs.where(F.col("level") == PAIRS).unionAll(single.where("batch is not null")).select("level", "shard", "batch", "counts", "kinds")
    best = F.greatest("base_score", "pairs")
    return (packed.where(F.col("level") == TEXTS).select("level", "batch", "ids", "sizes", "keys", "tokens")
            .unionByName(answers, allowMissingColumns=True).groupBy("batch")
            .applyInArrow(_score_batch(shards, tokens, kinds), "doc_id long, n_tokens long, n_known long, base_score double, pairs double")
            .select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "pairs")
            .withColumn("score", best + F.log10((F.pow(F.lit(10.0), F.col("base_score") - best) + F.pow(F.lit(10.0), F.col("pairs") - best)) / 2))
            .drop("pairs"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; one tenth of the documents is held out from learning."""
    held_out = fold(F.col("doc_id"), 10) == 0
    docs = read_table(spark, root, "documents").select("doc_id", "text", (~held_out).alias("train"))
    return score_documents(docs).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
