"""Continuous jobs over landed logs with Structured Streaming.

Every job reads the landed line tables as file streams, keeps its progress
in a checkpoint folder, and can be stopped and restarted at any point:

* Stateless steps run inside ``foreachBatch`` and write idempotently. A
  micro-batch first drops the lines that an earlier batch already committed
  (a left anti-join against the output, on the daily partition of the line),
  so a replayed batch or a landed block repeated later adds nothing.
* Stateful aggregations keep their state in the checkpoint, bounded by a
  watermark on event time.

``run_until_caught_up`` runs a query with ``availableNow``: it processes all
input that has landed and stops, which is how a scheduled job or a test
drives a stream. The same query started with a processing-time trigger runs
continuously.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.window import Window

from telelake.operators import correlate as C
from telelake.operators import detect as D
from telelake.operators import observations as O
from telelake.operators import quality as Q
from telelake.session import apply_job_settings, checkpoint_dir
from telelake.sources import landing as L
from telelake.sources.lake import path_exists

KEY = L.LINE_KEY


def landed_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed line table read as a stream of new files."""
    apply_job_settings(spark)
    reader = spark.readStream.schema(L.LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = L.table_path(root, name)
    if path.endswith(".parquet"):
        # A table landed as one file: watch it through a glob under its folder.
        reader = reader.option("basePath", os.path.dirname(path))
        path = path[:-1] + "[t]"
    else:
        # A landing folder may hold files in nested folders (one per delivery).
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(path).select(*KEY, "line")


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has landed, then stop; progress stays in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one job run inside the session's shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "streams", f"{name}-{uuid.uuid4().hex}")


def _unseen(spark: SparkSession, rows: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Rows whose key is not yet in the partitioned output ``table``."""
    if not path_exists(spark, table):
        return rows
    return rows.join(spark.read.parquet(table).select(*keys), keys, "left_anti")


# --- bronze validation ---------------------------------------------------------------

def validate_bronze_stream(spark: SparkSession, root: str, out: str, checkpoint: str,
                           logs: list[str] | None = None, max_files_per_trigger: int | None = None) -> None:
    """Validate landed lines as they arrive; accepted records go to ``out/bronze``, rejected lines to ``out/quarantine``.

    An accepted record is kept as a VARIANT, with its time (as written, in seconds) and pid as columns of their own.

    Both tables are partitioned by log and the day of the landed file. Each
    micro-batch validates its distinct lines, drops lines either table already
    holds, and appends the rest, so restarts and repeated blocks never create
    duplicates and committed batches are never reprocessed.
    """
    logs = logs or L.CORRELATED_LOGS
    bronze, quarantine = os.path.join(out, "bronze"), os.path.join(out, "quarantine")
    stream = None
    for log in logs:
        part = landed_stream(spark, root, log, max_files_per_trigger).withColumn("log", F.lit(log))
        stream = part if stream is None else stream.unionByName(part)

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = Q.validate_records(batch).withColumn("file_date", L.file_date(F.col("file_path")))
        keys = ["log", "file_date", *KEY]
        fresh = _unseen(spark, _unseen(spark, checked, bronze, keys), quarantine, keys).persist()
        ok = F.col("status") == F.lit(Q.STATUS_OK)
        (fresh.filter(ok).select("log", "file_date", *KEY, "status", "seconds", "pid", "record")
         .write.mode("append").partitionBy("log", "file_date").parquet(bronze))
        (fresh.filter(~ok).select("log", "file_date", *KEY, "status", "line")
         .write.mode("append").partitionBy("log", "file_date").parquet(quarantine))
        fresh.unpersist()

    run_until_caught_up(stream.writeStream.foreachBatch(write), checkpoint)


def validated_status(spark: SparkSession, out: str) -> DataFrame:
    """Status of every line the validation stream has committed so far."""
    parts = [spark.read.parquet(os.path.join(out, t)).select("log", *KEY, "status")
             for t in ("bronze", "quarantine") if path_exists(spark, os.path.join(out, t))]
    if not parts:
        return spark.createDataFrame([], "log string, host_id string, file_path string, line_no bigint, status string")
    return parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]


# --- hourly traffic ------------------------------------------------------------------

LATE_TOLERANCE = "2 days"


def hourly_traffic_stream(spark: SparkSession, root: str, out: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Flows and bytes per host and UTC hour, counted as flows land.

    Copies of a landed line are dropped within the watermark; the hourly
    windows keep state until the watermark (two days behind the newest
    event) passes them, so records up to two days late are still counted.
    Each batch's updated windows are appended to a changelog with the batch
    id; the newest row per window is the current total.
    """
    flows = O.flow_metrics(landed_stream(spark, root, "zeek_conn", max_files_per_trigger), dedupe=False)
    flows = (flows.withColumn("event_ts", F.timestamp_millis(F.col("time")))
             .withWatermark("event_ts", LATE_TOLERANCE)
             .dropDuplicatesWithinWatermark(KEY))
    hourly = (flows.groupBy("host_id", F.window("event_ts", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("flows"),
                   F.sum(F.coalesce(F.col("bytes_out"), F.lit(0))).alias("bytes_out"),
                   F.sum(F.coalesce(F.col("bytes_in"), F.lit(0))).alias("bytes_in"))
              .select("host_id", F.col("w.start").alias("hour"), "flows", "bytes_out", "bytes_in"))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").parquet(out))

    run_until_caught_up(hourly.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def hourly_traffic(spark: SparkSession, out: str) -> DataFrame:
    """Current totals per (host, hour): the newest changelog row of each window."""
    log = spark.read.parquet(out)
    w = Window.partitionBy("host_id", "hour").orderBy(F.col("batch_id").desc())
    return (log.withColumn("_n", F.row_number().over(w)).filter("_n = 1")
            .select("host_id", "hour", F.col("flows").cast("bigint"), F.col("bytes_out").cast("bigint"),
                    F.col("bytes_in").cast("bigint")))


def _empty_like(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


# --- DNS coverage drift ----------------------------------------------------------------

def dns_drift_stream(spark: SparkSession, root: str, out: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Report DNS names that no earlier name of the host covers, as DNS records land.

    The baseline (``out/baseline``: host, name, rank) survives restarts as a
    table. A micro-batch ranks its names after the host's baseline, runs the
    suffix anti-join over baseline plus new names of the hosts it touches, and
    appends new uncovered names to ``out/findings`` and every new name to the
    baseline; names already in either table are skipped, so a replayed batch
    adds nothing.
    """
    baseline, findings = os.path.join(out, "baseline"), os.path.join(out, "findings")
    base_schema = "host_id string, name string, rank bigint"

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = D.dns_first_seen(O.dns_records(batch))
        prior = _empty_like(spark, baseline, base_schema).join(seen.select("host_id").distinct(), "host_id",
                                                               "left_semi")
        new = seen.join(prior.select("host_id", "name"), ["host_id", "name"], "left_anti")
        offset = prior.groupBy("host_id").agg(F.max("rank").alias("base"))
        new = (new.join(offset, "host_id", "left")
               .withColumn("rank", (F.coalesce(F.col("base"), F.lit(0)) + F.row_number().over(
                   Window.partitionBy("host_id").orderBy("rank"))).cast("bigint"))
               .select("host_id", "name", "rank", "latest_time").persist())
        names = prior.select("host_id", "name", "rank").unionByName(new.select("host_id", "name", "rank"))
        flagged = (D.dns_uncovered_names(names).filter("is_new")
                   .join(new, ["host_id", "name", "rank"], "inner")
                   .select("host_id", "name", "rank", F.col("latest_time").alias("time"),
                           F.lit(batch_id).cast("bigint").alias("batch_id")))
        if path_exists(spark, findings):
            flagged = flagged.join(spark.read.parquet(findings).select("host_id", "name"), ["host_id", "name"],
                                   "left_anti")
        flagged.write.mode("append").parquet(findings)
        new.select("host_id", "name", "rank").write.mode("append").parquet(baseline)
        new.unpersist()

    stream = landed_stream(spark, root, "zeek_dns", max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(write), checkpoint)


# --- unexpected children of the agent tree ---------------------------------------------

def unexpected_child_stream(spark: SparkSession, root: str, out: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Detect launches in the agent tree whose program is not allowed, as launches land.

    Typed launches accumulate in ``out/launches`` (the process history that
    later lineage walks need). Each micro-batch walks the ancestry of its new
    launches only, against the stored history and themselves, flags the agent
    tree and appends findings to ``out/findings``. The launches enter the history
    after that, so a batch that failed midway finds them new again when replayed.
    """
    launches_path, findings = os.path.join(out, "launches"), os.path.join(out, "findings")
    boots = L.boot_times(spark, root)
    lists = D.rule_values(D.rule_lists(L.detection_rules(spark, root)))

    def write(batch: DataFrame, batch_id: int) -> None:
        typed = O.process_descriptions(batch, boots)
        new = _unseen(spark, typed, launches_path, KEY).persist()
        history = _empty_like(spark, launches_path, new.schema).unionByName(new)
        lineage = C.process_lineage(history, spark=spark, starts=new.select(*KEY))
        tree = D.agent_tree(new, lineage, lists)
        hits = D.unexpected_child_findings(tree, lists).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        _unseen(spark, hits, findings, KEY).write.mode("append").parquet(findings)
        new.write.mode("append").parquet(launches_path)
        new.unpersist()

    stream = landed_stream(spark, root, "ebpf_exec", max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(write), checkpoint)


# --- agent-tree scoping ----------------------------------------------------------------------

def scope_stream(spark: SparkSession, root: str, out: str, checkpoint: str, with_files: bool = False,
                 seeds=None, max_files_per_trigger: int | None = None) -> None:
    """Scope launches (or file events) to the agent tree as they land, keeping tracked pids per host.

    Launch, exit and (with ``with_files``) file-event lines are typed as they
    arrive, repeated landed lines are dropped, and each host's events are
    replayed in time order against the host's tracked pid set, which lives in
    the query's state and survives restarts. Kept rows are appended to ``out``.
    Deliveries are expected in time order per host, as sensors land them; the
    batch jobs handle arbitrary arrival order.
    """
    from telelake.operators import scope as SC

    seeds = list(seeds or SC.DEFAULT_SEEDS)
    boots = L.boot_times(spark, root)
    launches = O.process_descriptions(landed_stream(spark, root, "ebpf_exec", max_files_per_trigger), boots)
    exits = O.exit_records(landed_stream(spark, root, "ebpf_exit", max_files_per_trigger), boots)
    files = (O.file_operations(landed_stream(spark, root, "ebpf_file", max_files_per_trigger), boots)
             if with_files else None)
    events = SC.replay_events(launches, exits, files)
    kept = SC.tracked_pid_replay(events, seeds, SC.comm_seeds(seeds) if with_files else (),
                                 emit_kind=SC.FILE_EVENT if with_files else SC.LAUNCH)
    run_until_caught_up(kept.writeStream.format("parquet").option("path", out), checkpoint)
