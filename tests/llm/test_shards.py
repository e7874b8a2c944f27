"""The shuffle into shards: a permutation, even shards, slots without gaps, and files in slot order."""

import numpy as np
import pytest

from telelake.llm import shards


@pytest.mark.parametrize("size", [1, 2, 3, 5, 16, 17, 1000, 4097])
def test_numbers_are_permuted_and_found_again(size):
    order = shards.Permutation(size, seed=3)
    placed = order.apply(np.arange(size))
    assert sorted(placed) == list(range(size)) and (order.undo(placed) == np.arange(size)).all()


def test_shuffle_looks_random():
    placed = shards.Permutation(10_000).apply(np.arange(10_000))
    assert abs(np.corrcoef(placed, np.arange(10_000))[0, 1]) < 0.05
    assert (shards.Permutation(10_000, seed=1).apply(np.arange(10_000)) == placed).mean() < 0.01
    near = np.abs(np.diff(placed))
    assert 2500 < near.mean() < 4200


def test_shards_are_even_and_keep_every_row(spark, tmp_path):
    rows = [(k if k % 7 else None, None if k % 5 == 0 else "x" * (k % 3), 9) for k in range(101)] * 2
    path = str(tmp_path / "rows")
    spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(7).write.parquet(path)
    table = spark.read.parquet(path)
    found = shards.sharded(table, shards=6).collect()
    slots = [sorted(r["slot"] for r in found if r["shard"] == k) for k in range(6)]
    assert sorted(map(len, slots)) == [33, 33, 34, 34, 34, 34] and all(s == list(range(len(s))) for s in slots)
    assert found == shards.sharded(spark.read.parquet(path), shards=6).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in found) == sorted((a or 0, b or "") for a, b, _ in rows)

    shards.write_shards(table, str(tmp_path / "out"), shards=6)
    first = spark.read.parquet(str(tmp_path / "out" / "shard=0")).coalesce(1)
    assert sorted(r["slot"] for r in first.collect()) == slots[0]


def test_an_empty_table_stays_empty(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "none"))
    assert shards.sharded(spark.read.parquet(str(tmp_path / "none"))).count() == 0
