"""Shared pieces of the text operators: words, hashes, training splits and stored tables."""

from __future__ import annotations

import string

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telelake.session import stored as stored

_MIX = np.uint64(0x9E3779B97F4A7C15)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else; texts of ASCII characters alone take the fast way."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number of a document, from the CRC-32 of its id written as text."""
    return F.crc32(doc_id.cast("string")) % folds


def words(text: str | None) -> list[bytes]:
    """Words of a text in UTF-8, A-Z lower-cased, split at ASCII white space."""
    return (text or "").encode("utf-8", "replace").lower().split()


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in text order; a shorter text is one run, no words give none."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    out = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        out = (out ^ hashes[k:len(out) + k]) * _MIX
        out ^= out >> np.uint64(29)
    return out
