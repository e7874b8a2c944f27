"""Running totals against sums by hand; one key holds most rows."""

from functools import reduce
from operator import xor

from pyspark.sql import functions as F

from telelake.operators.running import running


def test_totals_go_on_across_ranges(spark):
    rows = [("hot" if k % 4 else None if k % 8 else f"k{k}", (k * 37) % 1000, k) for k in range(1000)]
    table = spark.createDataFrame(rows, "key string, at int, value long").repartition(3)
    found = running(table, ["key"], ["at"], sums={"n": F.lit(1), "total": F.col("value")}, xors={"mixed": F.col("value")})
    assert found.columns == ["key", "at", "value", "n", "total", "mixed"]
    by_key = {}
    for r in sorted(found.collect(), key=lambda r: r["at"]):
        upto = by_key.setdefault(r["key"], [])
        upto.append(r["value"])
        assert (r["n"], r["total"], r["mixed"]) == (len(upto), sum(upto), reduce(xor, upto))
    assert sum(map(len, by_key.values())) == 1000


def test_numbers_without_a_key(spark):
    table = spark.range(500).selectExpr("cast(id % 100 as int) a", "id").repartition(7)
    found = running(table, [], [F.desc("a"), "id"], sums={"n": F.lit(1)})
    assert [r["n"] for r in found.orderBy(F.desc("a"), "id").collect()] == list(range(1, 501))
    assert running(table.limit(0), [], ["a"], sums={"n": F.lit(1)}).count() == 0
