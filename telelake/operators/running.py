"""Running totals over ordered rows, for keys of any size.

A window function keeps all rows of one key in one task. Here the rows are dealt out in ranges of the wanted
order first, so that a key may hold any share of them. A row's total is the one inside its range plus the
totals of the ranges before it.
"""

from __future__ import annotations

from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telelake.session import stored

RANGE = "_range"


def running(rows: DataFrame, keys: list[str], order: list[str | Column], sums: dict[str, Column] | None = None,
            xors: dict[str, Column] | None = None) -> DataFrame:
    """Add columns with the running sum or running exclusive or of values, per ``keys`` and in ``order``.

    The row itself is included. Rows that tie in ``order`` get their totals in any order, null keys are a key of
    their own, and an empty table stays empty. A running sum of 1 numbers the rows of each key from 1.
    """
    totals = [(name, F.sum, add, value) for name, value in (sums or {}).items()]
    totals += [(name, F.bit_xor, Column.bitwiseXOR, value) for name, value in (xors or {}).items()]
    placed = stored(rows.repartitionByRange(*keys, *order).withColumn(RANGE, F.spark_partition_id()))
    inside = Window.partitionBy(RANGE, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(RANGE, *keys).agg(*[total(value).alias(name) for name, total, _, value in totals])
    before = parts.select(F.col(RANGE).alias("_at"), *[F.col(k).alias(f"_key_{k}") for k in keys],
                          F.struct(*[total(name).over(earlier).alias(name) for name, total, _, _ in totals]).alias("_before"),
                          F.lag(F.lit(True)).over(Window.partitionBy(*keys).orderBy(RANGE)).alias("_more")).where("_more")
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys], F.col(RANGE) == F.col("_at"))
    # Only a key that goes on from one range to the next has a row here: at most one for each range.
    joined = (placed.select("*", *[total(value).over(inside).alias(f"_in_{name}") for name, total, _, value in totals])
              .join(F.broadcast(before), same, "left"))
    return joined.select(*rows.columns, *[
        combine(F.col(f"_in_{name}"), F.coalesce(F.col("_before").getField(name), F.lit(0))).alias(name)
        for name, _, combine, _ in totals])


def with_previous(rows: DataFrame, keys: list[str], order: list[str], value: str) -> DataFrame:
    """Add ``previous``: the value of the row before, per ``keys`` and in ``order``; NULL for the first row of a key."""
    numbered = stored(running(rows, keys, order, sums={"_n": F.lit(1)}))
    before = numbered.select(*[F.col(k).alias(f"_key_{k}") for k in keys], (F.col("_n") + 1).alias("_next"), F.col(value).alias("previous"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys], F.col("_n") == F.col("_next"))
    return numbered.join(before, same, "left").select(*rows.columns, "previous")


def medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The exact median of ``value`` per ``keys``: the mean of the middle two for an even number of rows."""
    ranked = stored(running(rows.select(*keys, value), keys, [value], sums={"_n": F.lit(1)}))
    sizes = ranked.groupBy(*keys).agg(F.max("_n").alias("_size"))
    middle = F.expr("_n between (_size + 1) div 2 and _size div 2 + 1")
    return ranked.join(sizes, keys).where(middle).groupBy(*keys).agg(F.avg(value).alias("median"))
