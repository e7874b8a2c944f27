"""SentencePiece encoding with seeded merge dropout, and decoding.

Byte-pair merges are taken from an agenda, best score first. Each candidate merge is skipped at the dropout rate, by
hashes of the seed, the document and the word's position. So a seed always gives the same segmentation, every
occurrence of a word has its own one, and a rate of 0 gives the tokenizer's own. Whatever is
skipped, the pieces spell the text, so decoding returns it exactly.

What is drawn for an occurrence are the gaps between skipped merges. A word and the merges skipped
determine the segmentation, and without a skipped merge it is the tokenizer's own. So a worker keeps those of recent words of up to ``SHORT_WORD`` characters without a skipped merge and
with a single one. A missing or an empty text has no pieces. Repeated rows are encoded alike, other columns are ignored, and an
empty table gives no rows. The word separator character of the pieces, met in a text, is spelled in bytes.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise, repeat
from operator import add

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, SparkSession

from telelake.llm.common import read_table

CACHED_SEGMENTS = 600_000
SHORT_WORD = 64
DROPOUT = 0.1
SEPARATOR = "▁"
# No piece goes beyond the spaces before a word and the word, or over a line break.
_WORD = re.compile(r" *[^ \n]+| +|\n+")
_NEVER = 1 << 40
_UNKNOWN = b"", _NEVER + 1
_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Pieces:
    """Vocabulary of a SentencePiece BPE model with byte fallback; spaces are written as spaces."""

    ids: dict[str, int]
    costs: dict[str, float]
    byte_ids: list[int]
    spelling: list[bytes]
    library: sentencepiece.SentencePieceProcessor

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        with open(model_file, "rb") as file:
            return cls.parse(file.read())

    @classmethod
    def parse(cls, model_bytes: bytes) -> Pieces:
        model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        ids: dict[str, int] = {}
        byte_ids, spelling = [0] * 256, [b""] * model.get_piece_size()
        for k in range(model.get_piece_size()):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                value = int(piece[3:5], 16)
                byte_ids[value], spelling[k] = k, bytes([value])
            elif not (model.is_control(k) or model.is_unknown(k) or model.is_unused(k)):
                text = piece.replace(SEPARATOR, " ")
                ids[text], spelling[k] = k, text.encode()
        return cls(ids, {text: -model.get_score(k) for text, k in ids.items()}, byte_ids, spelling, model)

    def decode(self, ids: list[int]) -> str:
        """The text that pieces spell, without the space that encoding puts before it."""
        return b"".join([self.spelling[k] for k in ids]).decode("utf-8", "replace")[1:]


class Encoder:
    """Encodes texts for one seed and remembers recent segmentations."""

    def __init__(self, pieces: Pieces, seed: int = 0, dropout: float = DROPOUT) -> None:
        self.pieces, self.seed, self.dropout = pieces, seed, dropout
        with np.errstate(divide="ignore"):
            self.log_kept = float(np.log1p(-dropout))
        self.byte_ids = frozenset(pieces.byte_ids)
        self.known: dict[str | tuple[str, int], tuple[bytes, int]] = {}

    def encode(self, text: str | None, key: str = "") -> np.ndarray:
        """Piece ids of a text; texts with another ``key`` have other merges skipped."""
        if not text:
            return np.zeros(0, np.int32)
        words = _WORD.findall(" " + text)
        places = np.arange(1, len(words) + 1, dtype=np.uint64) * _STEP + np.uint64(xxhash.xxh3_64_intdigest(key, self.seed))
        first = self._merges_kept(places)
        out, tried = map(list, zip(*map(self.known.get, words, repeat(_UNKNOWN)), strict=True))
        tried = np.array(tried)
        new = np.nonzero(tried > _NEVER)[0].tolist()
        # A word has fewer merges than characters, so many new words surely have none skipped.
        self._learn([words[k] for k in new if len(words[k]) <= min(first[k], SHORT_WORD)])
        for k in new:
            out[k], tried[k] = self.known.get(words[k], _UNKNOWN)
        varied = np.nonzero(first < tried)[0]
        places, first = places[varied], first[varied]
        second = first + 1 + self._merges_kept(places ^ _MIX)
        for k, *draws in zip(varied.tolist(), first.tolist(), second.tolist(), places.tolist(), strict=True):
            out[k] = self._vary(words[k], *draws)
        if len(self.known) > CACHED_SEGMENTS:
            self.known.clear()
        return np.frombuffer(b"".join(out), np.int32)

    def _learn(self, words: list[str]) -> None:
        """Take the tokenizer's own segmentation of new words, which it gives for words after a single space."""
        words = [word for word in words if word[0] == " " < word[1:2] and SEPARATOR not in word]
        for word, ids in zip(words, self.pieces.library.encode([word[1:] for word in words], num_threads=1), strict=True):
            if self.byte_ids.isdisjoint(ids):
                self.known[word] = array("i", ids).tobytes(), len(word) - len(ids)

    def _merges_kept(self, places: np.ndarray) -> np.ndarray:
        """How many merges go through before the next skipped one: a geometric draw for each place."""
        if not self.dropout:
            return np.full(len(places), _NEVER)
        bits = places
        for _ in range(2):
            bits = (bits ^ bits >> np.uint64(32)) * _MIX
        bits ^= bits >> np.uint64(32)
        return np.minimum(np.log(((bits >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / self.log_kept, _NEVER).astype(np.int64)

    def _skips(self, first: int, second: int, place: int) -> Iterator[int]:
        """Numbers of the merges to skip: two drawn already, then further ones by the same kind of draw."""
        yield first
        while True:
            yield second
            bits = xxhash.xxh3_64_intdigest(place.to_bytes(8, "little"), second) >> 11
            second += 1 + int(min(math.log((bits + 1) * 2.0 ** -53) / self.log_kept, _NEVER)) if self.dropout else _NEVER

    def _vary(self, word: str, first: int, second: int, place: int) -> bytes:
        """Piece ids of a word that isn't known yet or has merge number ``first`` skipped."""
        known = self.known.get((word, first))
        if known and second >= known[1]:
            return known[0]
        ids, tried = self.segment(word, self._skips(first, second, place))
        made = array("i", ids).tobytes()
        if second >= tried and len(word) <= SHORT_WORD:
            self.known[word if first >= tried else (word, first)] = made, tried
        return made

    def segment(self, word: str, skips: Iterator[int] = iter(())) -> tuple[list[int], int]:
        """Merge characters by an agenda, best score and then leftmost first; also the number of merges tried.

        ``skips`` gives the numbers of the merges to skip, in order.
        """
        symbols, tried = (self._merge_short if len(word) <= SHORT_WORD else self._merge_long)(word, skips)
        try:
            return list(map(self.pieces.ids.__getitem__, symbols)), tried
        except KeyError:  # a character without a piece is spelled in bytes
            ids = [[k] if (k := self.pieces.ids.get(symbol)) is not None else [self.pieces.byte_ids[b] for b in symbol.encode("utf-8", "replace")]
                   for symbol in symbols]
            return list(chain.from_iterable(ids)), tried

    def _merge_short(self, word: str, skips: Iterator[int]) -> tuple[list[str], int]:
        """The agenda as a plain list with the cost of merging each symbol with its right neighbour."""
        cost_of, tried, skip = self.pieces.costs.get, 0, next(skips, -1)
        symbols = list(word)
        agenda = list(map(cost_of, map(add, word, word[1:]), repeat(math.inf)))
        while agenda and (cost := min(agenda)) < math.inf:
            left = agenda.index(cost)
            tried += 1
            if tried - 1 == skip:
                skip = next(skips, -1)
                agenda[left] = math.inf
                continue
            symbols[left] += symbols.pop(left + 1)
            del agenda[left]
            if left < len(agenda):
                agenda[left] = cost_of(symbols[left] + symbols[left + 1], math.inf)
            if left:
                agenda[left - 1] = cost_of(symbols[left - 1] + symbols[left], math.inf)
        return symbols, tried

    def _merge_long(self, word: str, skips: Iterator[int]) -> tuple[list[str], int]:
        """The agenda as a heap, for words of any length."""
        costs, tried, skip = self.pieces.costs, 0, next(skips, -1)
        symbols = list(word)
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        agenda = [(cost, left, left + 1, merged) for left, merged in enumerate(map("".join, pairwise(word)))
                  if (cost := costs.get(merged)) is not None]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, merged = heapq.heappop(agenda)
            if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != merged:
                continue  # one side has gone into another merge
            tried += 1
            if tried - 1 == skip:
                skip = next(skips, -1)
                continue
            symbols[left], symbols[right] = merged, ""
            after[left] = beyond = after[right]
            if beyond < len(symbols):
                before[beyond] = left
                if (cost := costs.get(wider := merged + symbols[beyond])) is not None:
                    heapq.heappush(agenda, (cost, left, beyond, wider))
            if (ahead := before[left]) >= 0 and (cost := costs.get(wider := symbols[ahead] + merged)) is not None:
                heapq.heappush(agenda, (cost, ahead, left, wider))
        return list(filter(None, symbols)), tried


@lru_cache(maxsize=1)
def worker_encoder(model_bytes: bytes, seed: int, dropout: float) -> Encoder:
    """The encoder of a Python worker, which keeps its known words from task to task."""
    return Encoder(Pieces.parse(model_bytes), seed, dropout)


def encode_documents(docs: DataFrame, model_file: str, seed: int = 0, dropout: float = DROPOUT) -> DataFrame:
    """``doc_id, piece_ids, n_pieces, lossless`` of every document, ``lossless`` from decoding its pieces."""
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(model.value, seed, dropout)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = part.column("text").to_pylist()
                coded = [encoder.encode(t, str(d)) for t, d in zip(texts, part.column("doc_id").to_pylist(), strict=True)]
                sizes = np.array([len(c) for c in coded], np.int32)
                lossless = [encoder.pieces.decode(c.tolist()) == (t or "") for t, c in zip(texts, coded, strict=True)]
                ids = pa.ListArray.from_arrays(np.append(np.int32(0), np.cumsum(sizes, dtype=np.int32)), np.concatenate(coded))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, pa.array(sizes), pa.array(lossless)],
                                                 ["doc_id", "piece_ids", "n_pieces", "lossless"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, piece_ids array<int>, n_pieces int, lossless boolean")


def encoded_corpus(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Every document encoded with dropout; the model is ``piece_bpe_32k.model`` in TOKENIZER_DIR by default."""
    return encode_documents(read_table(spark, root, "documents"),
                            model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
