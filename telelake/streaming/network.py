"""The network activity table as a stream of changes, right in whatever order the logs land.

A flow is explained by records of other logs: DNS answers, TLS and HTTP records and socket connects, the last
named by process launches. Any of these may land after the flow. Each micro-batch therefore

1. adds its typed records to tables of their own, one for each log;
2. finds the flows of earlier batches that the new records bear on, with the joins that enrich flows, given the new records alone;
3. enriches these and the new flows from all typed records, and appends the result as their newest version.

``current_activity`` reads the newest version of each flow. A batch that is run again after a failure appends the
same records and versions again, which changes nothing for readers.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telelake.operators import correlate as C
from telelake.operators import observations as O
from telelake.plans import inputs as I
from telelake.session import stored
from telelake.sources import landing as L
from telelake.sources.lake import path_exists
from telelake.streaming.ingest import landed_stream, run_until_caught_up

KEY = L.LINE_KEY
LOGS = ["zeek_conn", "zeek_dns", "zeek_ssl", "zeek_http", "ebpf_net", "ebpf_exec"]
ANSWER_KEY = [*KEY, "position"]
FLOW_FIELDS = ["ts", "uid_key", *[c for c in I.NETWORK_COLUMNS if c not in I.ENRICHED_COLUMNS]]


def _typed(lines: dict[str, DataFrame], boots: DataFrame) -> dict[str, DataFrame]:
    launches = O.process_descriptions(lines["ebpf_exec"], boots)
    return {"flows": O.flow_metrics(lines["zeek_conn"]).select(*FLOW_FIELDS),
            "answers": O.dns_answer_intervals(O.dns_records(lines["zeek_dns"])),
            "tls": O.tls_observations(lines["zeek_ssl"]),
            "http": O.http_observations(lines["zeek_http"]),
            "connects": O.connect_observations(lines["ebpf_net"], boots),
            "launches": launches.where("seconds is not null").select(*KEY, "seconds", "pid", "ppid", "uid", "name", "binary", "argv")}


def _named(connects: DataFrame, launches: DataFrame) -> DataFrame:
    return C.connect_process_backfill(connects, C.latest_launches(launches))


def _touched(flows: DataFrame, new: dict[str, DataFrame], every: dict[str, DataFrame]) -> DataFrame:
    """Keys of the earlier ``flows`` whose enrichment the new records may change."""
    # A new launch may give a new name to all connects of its pid that carry none themselves.
    renamed = every["connects"].where("comm is null").join(new["launches"], ["host_id", "pid"], "left_semi")
    connects = new["connects"].unionByName(renamed).select(*KEY, "seconds", "pid", "dst_ip", "dst_port", F.lit("").alias("name"))
    uids = new["tls"].select("host_id", "uid").unionAll(new["http"].select("host_id", "uid")).withColumnRenamed("uid", "uid_key")
    return reduce(DataFrame.unionAll, [found.select(*KEY) for found in (
        C.conn_dns_hostname(flows, new["answers"]).where("dns_hostname is not null"),
        flows.join(uids, ["host_id", "uid_key"], "left_semi"),
        C.conn_actor(flows, connects).where("actor_pid is not null"))]).distinct()


def network_activity_stream(spark: SparkSession, root: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Append new and changed flows to ``out/activity``, by date, as any of the logs lands."""
    boots = L.boot_times(spark, root)
    stream = reduce(DataFrame.unionByName, [
        landed_stream(spark, root, log, max_files_per_trigger).withColumn("log", F.lit(log)) for log in LOGS])

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # The logs follow each other in a batch. Mixed, every task gets its share of each log to parse.
        batch = stored(batch.repartition(*KEY))
        new = {name: stored(rows) for name, rows in _typed(
            {log: batch.where(F.col("log") == log).select(*KEY, "line") for log in LOGS}, boots).items()}
        first = not path_exists(session, os.path.join(out, "launches"))
        for name, rows in new.items():
            rows.write.mode("append").parquet(os.path.join(out, name))
        every, flows = new, new["flows"]
        if not first:
            every = {name: session.read.schema(rows.schema).parquet(os.path.join(out, name)).dropDuplicates(
                ANSWER_KEY if name == "answers" else KEY) for name, rows in new.items()}
            earlier = stored(every["flows"].join(flows, KEY, "left_anti"))
            flows = stored(flows.unionByName(earlier.join(_touched(earlier, new, every), KEY, "left_semi")))
        named = C.resolve_hostname(C.attach_tls_http(
            C.conn_dns_hostname(flows, every["answers"]), C.latest_tls_per_uid(every["tls"]), C.latest_http_per_uid(every["http"])))
        rows = C.conn_actor(named, _named(every["connects"], every["launches"])).select(
            *I.NETWORK_COLUMNS, F.lit(batch_id).cast("long").alias("batch_id"))
        rows.write.mode("append").partitionBy("date").parquet(os.path.join(out, "activity"))

    run_until_caught_up(stream.writeStream.foreachBatch(write), checkpoint)


def current_activity(spark: SparkSession, out: str) -> DataFrame:
    """One row per flow, as the records landed so far explain it."""
    path = os.path.join(out, "activity")
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no batch has been written to {out}")
    return C.latest_per_key(spark.read.parquet(path), KEY, ["batch_id"]).select(*I.NETWORK_COLUMNS)
