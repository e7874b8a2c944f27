"""Language identification in two levels: first the language family, then the language within it.

Each level is a set of one-versus-one linear support vector machines over hashed byte trigrams of the
lower-cased text, so closely related languages are told apart by machines that saw only those two.

The machines are fitted on a sample of at most ``SAMPLE_ROWS`` documents, drawn evenly over the
languages by a hash of the id; every text is then classified whole. A missing text or one without any letter
gets ``UNKNOWN`` and score 0, and so does every text if there was nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telelake.llm.common import fold, read_table

UNKNOWN = "und"
BUCKETS = 4096
SAMPLE_ROWS = 2000
# Families of common languages; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("de", "en", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
}
FAMILY_OF = {lang: family for family, members in FAMILIES.items() for lang in members}

# ASCII letters and all bytes of longer characters stay, everything else separates words.
_LETTERS_ONLY = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def trigram_features(text: str) -> np.ndarray:
    """Square roots of hashed trigram counts, scaled to length one."""
    raw = b" " + text.lower().encode("utf-8", "replace").translate(_LETTERS_ONLY) + b" "
    a = np.frombuffer(raw, np.uint8).astype(np.uint32)
    keys = (a[:-2] << np.uint32(16) | a[1:-1] << np.uint32(8) | a[2:]) * np.uint32(2654435761)
    counts = np.sqrt(np.bincount(keys >> np.uint32(20), minlength=BUCKETS), dtype=np.float32)
    return counts / max(float(np.linalg.norm(counts)), 1e-9)


@dataclass
class PairwiseSvm:
    """One linear support vector machine for each pair of labels; most pairs won decides."""

    labels: list[str]
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, BUCKETS), np.float32))
    offsets: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> PairwiseSvm:
        out = cls(sorted(set(y)))
        machines = []
        for one, other in combinations(out.labels, 2):
            rows = (y == one) | (y == other)
            machines.append(_fit_machine(x[rows], np.where(y[rows] == one, 1.0, -1.0), penalty, steps))
        if machines:
            out.weights = np.array([w for w, _ in machines], np.float32)
            out.offsets = np.array([b for _, b in machines], np.float32)
        return out

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of the best label for each row and its confidence from the closest pair."""
        n, k = len(x), len(self.labels)
        wins, closest = np.zeros((n, k)), np.full((n, k), np.inf)
        margins = x @ self.weights.T + self.offsets
        for m, (i, j) in zip(margins.T, combinations(range(k), 2), strict=True):
            for label, margin in ((i, m), (j, -m)):
                wins[:, label] += margin > 0
                closest[:, label] = np.minimum(closest[:, label], margin)
        best = np.argmax(wins + 0.5 * np.tanh(np.where(np.isinf(closest), 0, closest)), axis=1)
        return best, 1 / (1 + np.exp(-4 * closest[np.arange(n), best]))


def _fit_machine(x: np.ndarray, y: np.ndarray, penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Squared hinge loss with equal weight for both sides, by accelerated gradient descent."""
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    centre = (share[:, None] * x).sum(0)
    x = x - centre
    scale = 1 / max(float(np.sqrt((x * x).sum(1)).max()), 1e-9)
    x = np.hstack([x * scale, np.ones((len(x), 1), np.float32)])
    w = ahead = np.zeros(x.shape[1], np.float32)
    for t in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead)) * share
        new = ahead - 0.25 * (penalty * ahead - 2 * x.T @ (slack * y).astype(np.float32))
        w, ahead = new, new + t / (t + 3) * (new - w)
    return w[:-1] * scale, float(w[-1] - centre @ w[:-1] * scale)


@dataclass
class LanguageModel:
    families: PairwiseSvm
    languages: dict[str, PairwiseSvm]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if self.languages and t and any(map(str.isalpha, t))]
        for start in range(0, len(known), 256):
            rows = np.array(known[start:start + 256])
            x = np.array([trigram_features(texts[i]) for i in rows])
            family, sure = self.families.predict(x)
            for f in np.unique(family):
                own = family == f
                machines = self.languages[self.families.labels[f]]
                best, surer = machines.predict(x[own])
                scores[rows[own]] = sure[own] * surer
                for i, b in zip(rows[own], best, strict=True):
                    names[i] = machines.labels[b]
        return names, scores


def fit_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit both levels on at most ``sample_rows`` rows of ``text`` and non-null ``lang``."""
    docs = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    counts = {r["lang"]: r["n"] for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return LanguageModel(PairwiseSvm([]), {})
    each = max(1, sample_rows // len(counts))
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, 1.5 * each / n + 10 / n))])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [trigram_features(t).astype(np.float16).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("place"), pa.array(x, pa.binary())],
                                             ["lang", "place", "x"])

    sample = (docs.withColumn("place", place).where(F.col("place") <= share[F.col("lang")])
              .select("lang", "place", "text").mapInArrow(run, "lang string, place double, x binary").toPandas())
    sample = sample.sort_values(["lang", "place"]).groupby("lang").head(each)
    x = np.array([np.frombuffer(v, np.float16) for v in sample["x"]], np.float32)
    lang = sample["lang"].to_numpy(object)
    family = np.array([FAMILY_OF.get(v, v) for v in lang], object)
    return LanguageModel(PairwiseSvm.fit(x, family),
                         {f: PairwiseSvm.fit(x[family == f], lang[family == f]) for f in set(family)})


def predicted(text: Column, model: LanguageModel) -> Column:
    """Struct ``lang_pred, score`` of a text column."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.predict([t if isinstance(t, str) else None for t in texts])
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return predict(text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; one third of the documents is held out from learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = fit_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), predicted(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))
