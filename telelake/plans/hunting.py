"""Hunting jobs over the fleet's logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telelake.functions.times import to_millis
from telelake.operators import correlate as C
from telelake.operators import hunt as H
from telelake.plans import inputs as I
from telelake.plans import queries as Q
from telelake.session import stored
from telelake.sources import landing as L


def listening_services(spark: SparkSession, root: str) -> DataFrame:
    """Which programs opened which local ports, and whether inbound flows reached them."""
    calls = stored(H.socket_calls(L.read_lines(spark, root, "ebpf_net"), I.boots(spark, root)))
    binds = C.connect_process_backfill(calls.where("operation = 'bind' and local_ip is not null and local_port is not null"),
                                       I.names_catalog(spark, root))
    return H.listening_services(binds, calls.where("operation = 'listen'"), I.exits(spark, root), I.flows(spark, root))


def beaconing_destinations(spark: SparkSession, root: str, least: int = 10) -> DataFrame:
    """How regularly each host contacts each outside destination it contacted at least ``least`` times."""
    return H.beaconing_destinations(I.flows(spark, root), least)


def dns_tunnel_signs(spark: SparkSession, root: str) -> DataFrame:
    """How many and how random names each host looked up under each domain."""
    return H.dns_tunnel_signs(I.dns(spark, root))


def incident_timeline(spark: SparkSession, root: str, window: int = 300_000, connects: DataFrame | None = None) -> DataFrame:
    """Findings of one process that lie close together, with everything the process did around them."""
    launches = stored(I.launches(spark, root).drop("line"))
    connects = connects if connects is not None else I.connects(spark, root)
    kinds = [("ebpf_exec", launches.select("*", F.lit("launch").alias("action"), F.col("cmd_line").alias("detail"))),
             ("ebpf_file", I.files(spark, root).select("*", F.col("activity_name").alias("action"), F.col("path").alias("detail"))),
             ("ebpf_net", connects.select("*", F.lit("connect").alias("action"), F.col("dst_ip").alias("detail"),
                                                         to_millis(F.col("seconds")).alias("time")))]
    records = reduce(DataFrame.unionAll, [df.select(F.lit(log).alias("log"), *L.LINE_KEY, "pid", "time", "action", "detail") for log, df in kinds])
    return H.incident_timeline(stored(Q.gold_rows(spark, root, launches)), records, window)


def incident_destinations(spark: SparkSession, root: str) -> DataFrame:
    """Destinations that flagged processes contacted around their findings, and how many other hosts contact them."""
    connects = stored(I.connects(spark, root))
    return H.incident_destinations(incident_timeline(spark, root, connects=connects), connects)
