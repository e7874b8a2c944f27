"""Collocations: phrases of two or three words that occur far more often than their parts suggest.

Texts are cut into shards of word ids. Each shard gets an FM-index in both directions: the words before the
sorted suffixes, and the words after the sorted reversed prefixes. Extending the interval of a word to the right
gives every pair with its count, and extending the pairs to both sides gives the words before and after them.
Counts of all shards are summed:

* words that are rare everywhere break phrases, as a phrase is no more frequent than its rarest word;
* a run of three words travels with the pair in it that is rarer in its shard, and goes when that pair is rare
  everywhere.

All counts are exact and cover whole texts. A word is what stands between spaces and tabs, with A-Z lower-cased; phrases
don't cross ``.,;:!?`` or line ends. Everything is counted per language; a missing one is ``und``. Missing, empty
and repeated texts count as they are, other columns are ignored, and an empty table has no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telelake.llm.common import read_table, stored
from telelake.operators.running import running

LEAST_COUNT = 10
COVERED_PERCENT = 50
LISTED = 2000
SHARD_WORDS = 1 << 22
BLOCK = 1 << 19
BREAK = "."


def split_words(texts: pa.Array) -> pa.Array:
    """Words of all texts in order, with a break after each piece."""
    texts = pc.ascii_lower(pc.binary_join_element_wise(pc.fill_null(texts, ""), BREAK, ""))
    spaced = pc.replace_substring(pc.replace_substring_regex(texts, "[.,;:!?\n\x0b\x0c\r]", f" {BREAK} "), "\t", " ")
    found = pc.list_flatten(pc.split_pattern(spaced, " "))
    return found.filter(pc.not_equal(found, ""))


def word_shards(docs: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``shard, lang, words, counts, ids``: texts as positions (32-bit) in the shard's list of distinct words."""
    def packed(shard: int, lang: str, parts: list[pa.Array]) -> pa.RecordBatch:
        coded = pa.chunked_array(parts, pa.string()).combine_chunks().dictionary_encode()
        ids = coded.indices.to_numpy()
        counts = np.bincount(ids, minlength=len(coded.dictionary))
        ends = pa.array([0, len(counts)], pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array([shard]), pa.array([lang]), pa.ListArray.from_arrays(ends, coded.dictionary),
             pa.ListArray.from_arrays(ends, pa.array(counts)), pa.array([ids.astype(np.int32).tobytes()])],
            ["shard", "lang", "words", "counts", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = TaskContext.get().partitionId() << 32, {}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                parts = held.setdefault(lang, [])
                parts.append(split_words(batch["text"].filter(pc.equal(batch["lang"], lang))))
                if sum(map(len, parts)) >= shard_words:
                    yield packed(shard, lang, held.pop(lang))
                    shard += 1
        for lang, parts in held.items():
            yield packed(shard, lang, parts)
            shard += 1

    return docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).mapInArrow(
        run, "shard long, lang string, words array<string>, counts array<long>, ids binary")


class FmIndex:
    """Words before the suffixes of a text, the suffixes sorted by their first two words; word 0 is a break."""

    def __init__(self, ids: np.ndarray, kinds: int):
        self.before = ids[np.argsort(ids * kinds + np.append(ids[1:], 0)) - 1].astype(np.int32)
        self.firsts, self.kinds = np.concatenate([[0], np.cumsum(np.bincount(ids, minlength=kinds))]), kinds

    def extensions(self, low: np.ndarray, count: np.ndarray) -> list[np.ndarray]:
        """For each interval the words before it: interval number, word, count, and how many smaller ones there are."""
        ends = np.cumsum(count)
        cuts = np.unique(np.searchsorted(ends, np.arange(0, count.sum(), BLOCK), side="right"))
        found = [self._extensions(np.arange(start, end), low[start:end], count[start:end]) for start, end in pairwise([*cuts, len(low)])]
        return [np.concatenate(column) for column in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 4

    def _extensions(self, numbers: np.ndarray, low: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
        starts = np.cumsum(count) - count
        places = np.arange(count.sum()) + np.repeat(low - starts, count)
        pairs, counts = np.unique(np.repeat(np.arange(len(low)) * self.kinds, count) + self.before[places], return_counts=True)
        owner, word = np.divmod(pairs, self.kinds)
        return numbers[owner], word, counts, np.cumsum(counts) - counts - starts[owner]

    def extend(self, low: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Where the interval starts after ``word`` is put before it."""
        places, size = np.argsort(self.before, kind="stable"), len(self.before) + 1
        return np.searchsorted(self.before[places].astype(np.int64) * size + places, word * size + low)


def shard_phrases(ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """All pairs of words of a shard with counts, and the words after and before each that make up runs of three.

    Returns first words, second words, counts, then (pair, word, count) of the words after and of those before.
    A run of three is listed once, with its rarer pair.
    """
    kinds = int(ids.max(initial=0)) + 1
    back, ahead = FmIndex(ids, kinds), FmIndex(ids[::-1], kinds)
    low, count = back.firsts[1:-1], np.diff(back.firsts)[1:]
    first, second, count, smaller = ahead.extensions(low, count)
    # The interval over suffixes narrows by the smaller words after it, that over reversed prefixes is looked up.
    low, mirror = low[first] + smaller, ahead.extend(low[first], second)
    whole = second > 0
    first, second, count, low, mirror = first[whole] + 1, second[whole], count[whole], low[whole], mirror[whole]
    keys = first * kinds + second

    def runs(index: FmIndex, starts: np.ndarray, other: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pair, word, times, _ = index.extensions(starts, count)
        pair, word, times = pair[word > 0], word[word > 0], times[word > 0]
        if other == "after":
            rival = count[np.searchsorted(keys, second[pair] * kinds + word)]
            listed = count[pair] <= rival
        else:
            rival = count[np.searchsorted(keys, word * kinds + first[pair])]
            listed = count[pair] < rival
        return pair[listed], word[listed], times[listed]

    return first, second, count, *runs(ahead, mirror, "after"), *runs(back, low, "before")


PAIRS = "first long, second long, n long, after array<long>, before array<long>"


def pair_counts(shards: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of every shard; ``after`` and ``before`` list neighbours as 256 times their number plus their count.

    An entry counts up to 255 occurrences and more of them take several, so that entries are short and compress well.

    ``known`` has the words that take part: ``of_shard``, their position ``at`` in its list, and their number over all shards.
    """
    def lists(pair: np.ndarray, number: np.ndarray, times: np.ndarray, size: int) -> pa.Array:
        entries = -(-times // 255)
        values = np.repeat(number << 8 | 255, entries)
        values[np.cumsum(entries) - 1] -= 255 * entries - times
        pair = np.repeat(pair, entries)
        ends = np.concatenate([[0], np.cumsum(np.bincount(pair, minlength=size))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int64()))

    def run(shard: pa.Table, known: pa.Table) -> pa.Table:
        at, number = (known[name].to_numpy() for name in ("at", "number"))
        order = np.argsort(number)
        names = np.append(0, number[order])
        ids = np.zeros(shard["kinds"][0].as_py(), np.int64)
        ids[at[order]] = np.arange(1, len(names))
        ids = np.append(ids[np.frombuffer(shard["ids"][0].as_buffer(), np.int32)], 0)
        first, second, n, *near = shard_phrases(ids)
        after, before = (lists(pair, names[word], times, len(n)) for pair, word, times in (near[:3], near[3:]))
        whole = pa.RecordBatch.from_arrays([pa.array(names[first]), pa.array(names[second]), pa.array(n), after, before],
                                           ["first", "second", "n", "after", "before"])
        return pa.Table.from_batches([whole.slice(start, 1 << 16) for start in range(0, len(n), 1 << 16)], whole.schema)

    return shards.select("shard", F.size("words").alias("kinds"), "ids").groupBy("shard").cogroup(known.groupBy("of_shard")).applyInArrow(run, PAIRS)


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, shard_words: int = SHARD_WORDS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Words, pairs and runs of three that occur at least ``least`` times in their language."""
    shards = stored(word_shards(docs, shard_words))
    listed = shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "entry")).select(
        "shard", "lang", "at", "entry.words", "entry.counts").where(F.col("words") != BREAK)
    summed = stored(listed.groupBy("lang", F.col("words").alias("word")).agg(F.sum("counts").alias("n")))
    frequent = summed.where(F.col("n") >= least)
    total = summed.groupBy("lang").agg(F.sum("n").alias("total"))
    words = stored(running(frequent, [], [F.desc("n"), "lang", "word"], sums={"number": F.lit(1)}).join(total, "lang"))

    known = listed.join(words.select("lang", F.col("word").alias("words"), "number"), ["lang", "words"]).select(
        F.col("shard").alias("of_shard"), "at", "number")
    found = pair_counts(shards, known)
    everywhere = Window.partitionBy("first", "second")
    kept = stored(found.withColumn("total", F.sum("n").over(everywhere)).where(F.col("total") >= least))
    pairs = stored(kept.groupBy("first", "second").agg(F.sum("n").alias("n")))

    times = F.col("near").bitwiseAND(F.lit(255)).alias("n")
    near = F.shiftright("near", 8)
    after = kept.select("first", "second", F.explode("after").alias("near")).select("first", "second", near.alias("third"), times)
    before = kept.select("first", "second", F.explode("before").alias("near")).select(
        near.alias("first"), F.col("first").alias("second"), F.col("second").alias("third"), times)
    runs = after.unionByName(before).groupBy("first", "second", "third").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return words, pairs, stored(runs)


def collocations(docs: DataFrame, least: int = LEAST_COUNT, covered: int = COVERED_PERCENT, listed: int = LISTED,
                 shard_words: int = SHARD_WORDS) -> DataFrame:
    """The best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words. The score is
    ``1000000 * a * a / (l * r)`` without its fraction. A pair goes when a run of three around it has at least ``covered`` percent
    of its count.
    """
    words, pairs, runs = phrase_counts(docs, least, shard_words)

    def word(place: str) -> DataFrame:
        return words.select(F.col("number").alias(place), F.col("word").alias(f"{place}_word"), F.col("n").alias(f"{place}_n"))

    def pair(left: str, right: str) -> DataFrame:
        return pairs.select(F.col("first").alias(left), F.col("second").alias(right), F.col("n").alias(f"{left}_{right}_n"))

    def cut(k: int, left: str, right: str) -> Column:
        # Decimals of 38 digits; plain products pass 64 bits.
        score = F.expr(f"cast(n as decimal(16)) * cast(n as decimal(16)) * 1000000 div (cast({left} as decimal(19)) * cast({right} as decimal(19)))")
        return F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))

    around = stored(runs.select("first", "second", "n").unionAll(runs.select("second", "third", "n"))
                    .groupBy("first", "second").agg(F.max("n").alias("longer")))
    twos = (pairs.join(around, ["first", "second"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("n"), F.lit(True)))
            .join(word("first"), "first").join(word("second"), "second")
            .select("first", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "n", cut(1, "first_n", "second_n").alias("cut")))
    threes = (runs.join(pair("first", "second"), ["first", "second"]).join(pair("second", "third"), ["second", "third"])
              .join(word("first"), "first").join(word("second"), "second").join(word("third"), "third")
              .select("first", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), "n",
                      F.least(cut(1, "first_n", "second_third_n"), cut(2, "first_second_n", "third_n")).alias("cut")))
    scored = (twos.unionAll(threes).join(words.select(F.col("number").alias("first"), "lang", "total"), "first")
              .select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= listed)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language over all documents."""
    return collocations(read_table(spark, root, "documents"))
