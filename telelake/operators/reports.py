"""Reports over the event and findings tables: newest-date summaries, top-k
rankings and domain searches. Every report takes a DataFrame, so it runs on a
written lake table or on a freshly planned one alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telelake.functions import times as T

LAST_HOUR_MS = 3600000


def newest_date(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Rows of the table's greatest date.

    The greatest date is a scalar subquery: on a date-partitioned table it
    only reads partition values, and the filter prunes every other partition.
    """
    latest = df.agg(F.max(date_col)).scalar()
    return df.filter(F.col(date_col) == latest)


def top_k(df: DataFrame, key: str, k: int, measure: Column | None = None, name: str = "flows",
          key_alias: str | None = None) -> DataFrame:
    """The ``k`` keys with the greatest measure, ties by key ascending, ranked from 1.

    A grouped aggregate followed by a ``TakeOrderedAndProject``: each task
    keeps only its own best ``k`` rows.
    """
    value = F.count(F.lit(1)) if measure is None else F.sum(measure)
    grouped = df.groupBy(F.col(key).alias(key_alias or key)).agg(value.cast("bigint").alias(name))
    kcol = key_alias or key
    best = grouped.orderBy(F.col(name).desc(), F.col(kcol).asc()).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col(name).desc(), F.col(kcol).asc())).cast("bigint"))
    return ranked.select("rank", kcol, name)


def search_term(domain: str) -> str:
    term = (domain or "").strip().lower()
    if not term:
        raise ValueError("domain must not be blank")
    return term


def like_pattern(term: str) -> str:
    """``%term%`` with % and _ kept as wildcards and a backslash matched literally."""
    return "%" + term.replace("\\", "\\\\") + "%"


def domain_hits(df: DataFrame, column: str, domain: str) -> DataFrame:
    """Exact and substring hit counts of a search term on a lowercased text column."""
    term = search_term(domain)
    low = F.lower(F.col(column))
    return df.agg(
        F.lit(term).alias("term"),
        F.count_if(F.coalesce(low == F.lit(term), F.lit(False))).cast("bigint").alias("exact_hits"),
        F.count_if(F.coalesce(low.like(like_pattern(term)), F.lit(False))).cast("bigint").alias("substring_hits"))


def domain_matches(df: DataFrame, column: str, domain: str, k: int = 20, name: str = "flows") -> DataFrame:
    """Top ``k`` values of a column, case kept, whose lowercase form matches the term."""
    term = search_term(domain)
    matched = df.filter(F.lower(F.col(column)).like(like_pattern(term)))
    return top_k(matched, column, k, name=name)


def latest_summary(df: DataFrame) -> DataFrame:
    """One row: the newest date, its row count and its greatest time (NULLs and 0 when empty)."""
    latest = newest_date(df)
    return latest.agg(F.max("date").alias("latest_date"), F.count(F.lit(1)).cast("bigint").alias("rows"),
                      F.max("time").alias("newest_time"))


def top_destinations_last_hour(net: DataFrame, k: int = 10) -> DataFrame:
    """Bytes per destination in the last hour of the newest date (NULL bytes count 0)."""
    # The date follows from the time, so the newest date's greatest time is the
    # table's greatest time: one scalar subquery instead of two.
    newest = net.agg(F.max("time")).scalar()
    window = net.filter((F.col("date") == T.utc_date(newest)) & (F.col("time") >= newest - F.lit(LAST_HOUR_MS))
                        & F.col("dst_ip").isNotNull())
    return top_k(window, "dst_ip", k, measure=F.coalesce(F.col("bytes"), F.lit(0)), name="bytes")


def top_actors(net: DataFrame, k: int = 10) -> DataFrame:
    latest = newest_date(net).filter(F.col("actor_pid").isNotNull() | F.col("actor_name").isNotNull())
    actor = F.coalesce(F.col("actor_name"), F.concat(F.lit("pid-"), F.col("actor_pid").cast("string")),
                       F.lit("unknown"))
    return top_k(latest.withColumn("actor", actor), "actor", k)


def top_ports(net: DataFrame, k: int = 10) -> DataFrame:
    latest = newest_date(net).filter(F.col("dst_port").isNotNull())
    return top_k(latest.withColumn("port", F.col("dst_port").cast("string")), "port", k)


def top_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered from 1 as ``rank``.

    The filter on ``row_number`` is planned as a group limit, which trims each
    group before the sort-based window runs.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("bigint")).filter(F.col("rank") <= k)
