"""Named continuous jobs: each drives its stream over everything landed so far and returns the result.

Each run gets a fresh output and checkpoint folder inside the session's
shared checkpoint folder; the library functions in
:mod:`telelake.streaming.ingest` take those folders as arguments, so a
scheduled deployment passes the same folders every time and resumes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from telelake.streaming import ingest as S
from telelake.streaming import lines, network


def stream_validate_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Validate newly landed lines continuously; accepted to bronze, rejects to quarantine."""
    folder = S.job_folder(spark, "validate-bronze")
    out = os.path.join(folder, "out")
    S.validate_bronze_stream(spark, root, out, os.path.join(folder, "checkpoint"))
    return S.validated_status(spark, out)


def stream_bytes_per_host_hour(spark: SparkSession, root: str) -> DataFrame:
    """Flows and bytes per host and UTC hour from the flow stream, late records included."""
    folder = S.job_folder(spark, "bytes-per-host-hour")
    out = os.path.join(folder, "out")
    S.hourly_traffic_stream(spark, root, out, os.path.join(folder, "checkpoint"))
    return S.hourly_traffic(spark, out)


def stream_dns_drift(spark: SparkSession, root: str) -> DataFrame:
    """DNS names not covered by earlier names of the host, reported as DNS records land."""
    folder = S.job_folder(spark, "dns-drift")
    out = os.path.join(folder, "out")
    S.dns_drift_stream(spark, root, out, os.path.join(folder, "checkpoint"))
    return spark.read.parquet(os.path.join(out, "findings"))


def stream_unexpected_child(spark: SparkSession, root: str) -> DataFrame:
    """Unexpected children of the agent process tree, detected as launches land."""
    folder = S.job_folder(spark, "unexpected-child")
    out = os.path.join(folder, "out")
    S.unexpected_child_stream(spark, root, out, os.path.join(folder, "checkpoint"))
    return spark.read.parquet(os.path.join(out, "findings"))


def stream_network_activity(spark: SparkSession, root: str) -> DataFrame:
    """The network activity table built continuously, as flows and the records that explain them land."""
    folder = S.job_folder(spark, "network-activity")
    out = os.path.join(folder, "out")
    network.network_activity_stream(spark, root, out, os.path.join(folder, "checkpoint"))
    return network.current_activity(spark, out)


def scope_process_tree_stream(spark: SparkSession, root: str) -> DataFrame:
    """Agent-tree launches from the launch and exit streams, tracked pids kept per host in state."""
    folder = S.job_folder(spark, "scope-process-tree")
    out = os.path.join(folder, "out")
    S.scope_stream(spark, root, out, os.path.join(folder, "checkpoint"))
    return spark.read.parquet(out).select("host_id", "file_path", "line_no", "pid", "ppid", "binary", "seconds")


def scope_file_events_stream(spark: SparkSession, root: str) -> DataFrame:
    """File events of tracked agent-tree pids from the launch, file and exit streams."""
    folder = S.job_folder(spark, "scope-file-events")
    out = os.path.join(folder, "out")
    S.scope_stream(spark, root, out, os.path.join(folder, "checkpoint"), with_files=True)
    return spark.read.parquet(out).select("host_id", "file_path", "line_no", "pid", "activity_name", "path",
                                          "seconds")


AUDIT_COLUMNS = "stream string, host_id string, file_path string, line_no bigint, line string"
RUNTIME_COLUMNS = ("host_id string, file_path string, line_no bigint, source string, time_us bigint, hostname string, unit string, "
                   "identifier string, priority bigint, message string")


def route_audit_lines(spark: SparkSession, root: str) -> DataFrame:
    """Coding-agent audit lines as they land, each in the partition of every stream it belongs to."""
    folder = S.job_folder(spark, "audit-routes")
    out = os.path.join(folder, "out")
    lines.route_audit_stream(spark, root, out, os.path.join(folder, "checkpoint"))
    return spark.read.schema(AUDIT_COLUMNS).parquet(out).select("stream", *S.KEY, "line")


def merge_runtime_logs(spark: SparkSession, root: str) -> DataFrame:
    """Journal entries of the sensors with session and cron lines, merged as they land."""
    folder = S.job_folder(spark, "runtime-logs")
    out = os.path.join(folder, "out")
    lines.runtime_stream(spark, root, out, os.path.join(folder, "checkpoint"))
    return spark.read.schema(RUNTIME_COLUMNS).parquet(out)
