"""Jobs over the landed (bronze) lines: validation, quarantine, profiles,
status, landing checks, routing of audit lines and the runtime-log merge.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telelake.functions import fields as J
from telelake.functions import times as T
from telelake.operators import observations as O
from telelake.operators import quality as Q
from telelake.operators import typed
from telelake.session import stored
from telelake.sources import lake as LK
from telelake.sources import landing as L

KEY = L.LINE_KEY


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validated_lines(spark: SparkSession, root: str, logs: list[str] | None = None) -> DataFrame:
    """Every distinct landed line of the correlated logs with its status, and the raw text of rejected ones."""
    return _union([Q.validate_lines(L.read_lines(spark, root, log), log) for log in (logs or L.CORRELATED_LOGS)])


QUARANTINE = "bronze/quarantine"


def validate_bronze_lines(spark: SparkSession, root: str, quarantine_mode: bool = True) -> DataFrame:
    """Status of every distinct landed line of the seven correlated logs.

    Rejected lines go to the lake's quarantine table; without quarantine mode any of them fails the run.
    """
    # Both the table and the result read the checked lines.
    validated = stored(validated_lines(spark, root))
    quarantine(validated, LK.lake_root(spark), quarantine_mode)
    return validated.select("log", *KEY, "status")


class RejectedLines(ValueError):
    """Raised when landed lines fail validation and quarantine mode is off."""


def quarantine(validated: DataFrame, lake: str, quarantine_mode: bool = False) -> None:
    """Replace the quarantine table with the rejected lines, their raw text and the reason.

    Without quarantine mode any rejection fails the run before anything is written.
    """
    rejects = validated.filter(F.col("status") != F.lit(Q.STATUS_OK))
    if quarantine_mode:
        LK.write_tables({QUARANTINE: rejects.select("log", *KEY, F.col("status").alias("reason"), "line")}, lake, "log")
    elif first := rejects.select("log", "file_path", "line_no", "status").first():
        raise RejectedLines(f"{first['log']} {first['file_path']}:{first['line_no']}: {first['status']}")


def bronze_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """How often each top-level JSON key appears per log, is null, and its JSON types."""
    logs = L.ZEEK_LOGS + L.EBPF_LOGS + ["agent_audit"]
    parts = []
    for log in logs:
        objects = O.parsed(L.read_lines(spark, root, log).dropDuplicates(KEY))
        parts.append(Q.key_profile(objects, log))
    return _union(parts)


# Keys each log maps to typed fields (with every alias); the rest are leftovers.
ZEEK_ID_KEYS = ["id.orig_h", "id.orig_p", "id.resp_h", "id.resp_p"]
MAPPED_KEYS = {
    "zeek_conn": ["ts", "uid", *ZEEK_ID_KEYS, "proto", "service", "duration", "orig_bytes", "resp_bytes",
                  "conn_state", "local_orig", "local_resp", "missed_bytes", "history", "orig_pkts",
                  "orig_ip_bytes", "resp_pkts", "resp_ip_bytes", "ip_proto", "community_id"],
    "zeek_http": ["ts", "uid", *ZEEK_ID_KEYS, "trans_depth", "method", "host", "uri", "version", "user_agent",
                  "request_body_len", "response_body_len", "status_code", "status_msg", "tags",
                  "resp_mime_types"],
    "zeek_ssl": ["ts", "uid", *ZEEK_ID_KEYS, "version", "cipher", "curve", "server_name", "resumed",
                 "established", "next_protocol", "ssl_history"],
    "ebpf_exec": [*T.TIME_KEY_NAMES, *O.PID, *O.PPID, *O.UID, *O.EXEC_BINARY, *O.ARGV, *O.CWD, *O.COMM,
                  "container_id"],
    "ebpf_file": [*T.TIME_KEY_NAMES, *O.PID, *O.PPID, *O.UID, *O.FILE_OPERATION, *O.FILE_PATH, *O.FILE_TARGET,
                  *O.FILE_FLAGS, "read", "write", "create", "truncate", *O.COMM, *O.FILE_BINARY, *O.ARGV],
}


# Keys that the event tables have columns for; the others are kept beside the record as leftovers.
_ZEEK_KEYS = ["ts", "uid", *ZEEK_ID_KEYS]
EVENT_KEYS = {
    "zeek_conn": [*_ZEEK_KEYS, "proto", "ip_proto", "local_orig", "local_resp", "orig_bytes", "resp_bytes",
                  "orig_pkts", "resp_pkts", "duration"],
    "zeek_http": [*_ZEEK_KEYS, "method", "host", "uri", "status_code", "status_msg", "user_agent",
                  "request_body_len", "response_body_len"],
    "zeek_ssl": [*_ZEEK_KEYS, "server_name", "version", "cipher", "curve", "resumed"],
    "ebpf_exec": [k for k in MAPPED_KEYS["ebpf_exec"] if k != "container_id"],
    "ebpf_file": MAPPED_KEYS["ebpf_file"],
}


def leftovers(log: str, record: Column) -> Column:
    """Map of a record's top-level keys, null values included, that the log's event table has no column for."""
    known = sorted(set(EVENT_KEYS[log]))
    return F.map_filter(F.try_variant_get(record, "$", "map<string,variant>"), lambda k, _: ~k.isin(*known))


def leftovers_json(log: str, record: Column) -> Column:
    """The leftovers as a JSON object, NULL when there are none."""
    return F.nullif(_as_json(leftovers(log, record)), F.lit("{}"))


def _as_json(values: Column) -> Column:
    return F.to_json(values, {"ignoreNullFields": "false"})


def event_leftovers(spark: SparkSession, root: str) -> DataFrame:
    """Records with input keys outside the event tables' columns: these keys and their values."""
    parts = []
    for log in EVENT_KEYS:
        found = J.evaluated_once(O.parsed(L.read_lines(spark, root, log)), leftovers(log, F.col("v")).alias("rest"), keep=KEY)
        rows = found.where(F.size("rest") > 0).select(*KEY, F.sort_array(F.map_keys("rest")).alias("keys"), _as_json(F.col("rest")).alias("leftovers"))
        # Dealt out first: dropping copies would else sort all rows of an input file in its task's memory.
        parts.append(rows.repartition(*KEY).dropDuplicates(KEY).select(F.lit(log).alias("log"), *KEY, "keys", "leftovers"))
    return _union(parts)


def unmapped_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per log carrying each top-level key outside the log's mapped fields."""
    parts = []
    for log, mapped in MAPPED_KEYS.items():
        objects = O.parsed(L.read_lines(spark, root, log).dropDuplicates(KEY))
        keys = F.map_keys(F.try_variant_get(F.col("v"), "$", "map<string,variant>"))
        extra = F.array_except(keys, F.array(*[F.lit(k) for k in sorted(set(mapped))]))
        parts.append(objects.select(F.explode(extra).alias("key"))
                     .groupBy("key").agg(F.count(F.lit(1)).cast("bigint").alias("records"))
                     .select(F.lit(log).alias("log"), "key", "records"))
    return _union(parts)


# Reference SQL (DuckDB, tables registered under their names) for the opening-brace scrub counts.
SCRUB_NON_JSON_LINES_SQL = """
WITH landed AS (
    SELECT DISTINCT 'ebpf_exec' AS log, host_id, file_path, line_no, line FROM ebpf_exec
    UNION ALL SELECT DISTINCT 'ebpf_file', host_id, file_path, line_no, line FROM ebpf_file
    UNION ALL SELECT DISTINCT 'ebpf_net', host_id, file_path, line_no, line FROM ebpf_net
    UNION ALL SELECT DISTINCT 'ebpf_exit', host_id, file_path, line_no, line FROM ebpf_exit
)
SELECT log, host_id,
       CAST(SUM(CASE WHEN ltrim(line, ' ' || chr(9) || chr(13) || chr(10)) LIKE '{%' THEN 1 ELSE 0 END) AS BIGINT)
           AS kept,
       CAST(SUM(CASE WHEN ltrim(line, ' ' || chr(9) || chr(13) || chr(10)) LIKE '{%' THEN 0 ELSE 1 END) AS BIGINT)
           AS dropped
FROM landed
GROUP BY log, host_id
"""


def scrub_non_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines kept and dropped per eBPF log and host by the opening-brace scrub."""
    parts = []
    for log in L.EBPF_LOGS:
        lines = L.read_lines(spark, root, log).dropDuplicates(KEY)
        kept = Q.starts_with_brace(F.col("line"))
        parts.append(lines.groupBy("host_id").agg(
            F.count_if(kept).cast("bigint").alias("kept"),
            F.count_if(~kept).cast("bigint").alias("dropped")).select(F.lit(log).alias("log"), "host_id",
                                                                     "kept", "dropped"))
    return _union(parts)


# Reference SQL (DuckDB) for the per-file status: bytes with one newline per line, lines, last line.
BRONZE_STATUS_SQL = """
WITH landed AS (
    SELECT DISTINCT 'zeek_conn' AS log, host_id, file_path, line_no, line FROM zeek_conn
    UNION ALL SELECT DISTINCT 'zeek_dns', host_id, file_path, line_no, line FROM zeek_dns
    UNION ALL SELECT DISTINCT 'zeek_http', host_id, file_path, line_no, line FROM zeek_http
    UNION ALL SELECT DISTINCT 'zeek_ssl', host_id, file_path, line_no, line FROM zeek_ssl
    UNION ALL SELECT DISTINCT 'ebpf_exec', host_id, file_path, line_no, line FROM ebpf_exec
    UNION ALL SELECT DISTINCT 'ebpf_file', host_id, file_path, line_no, line FROM ebpf_file
    UNION ALL SELECT DISTINCT 'ebpf_net', host_id, file_path, line_no, line FROM ebpf_net
    UNION ALL SELECT DISTINCT 'ebpf_exit', host_id, file_path, line_no, line FROM ebpf_exit
    UNION ALL SELECT DISTINCT 'agent_audit', host_id, file_path, line_no, line FROM agent_audit
    UNION ALL SELECT DISTINCT 'runtime_logs', host_id, file_path, line_no, line FROM runtime_logs
)
SELECT log, host_id, file_path,
       CAST(SUM(strlen(line) + 1) AS BIGINT) AS bytes,
       CAST(COUNT(DISTINCT line_no) AS BIGINT) AS lines,
       arg_max(line, line_no) AS last_line
FROM landed
GROUP BY log, host_id, file_path
"""


def bronze_status(spark: SparkSession, root: str) -> DataFrame:
    """Size in bytes, line count and last line of every landed file."""
    parts = []
    for log in L.ALL_LINE_TABLES:
        lines = L.read_lines(spark, root, log).dropDuplicates(KEY)
        parts.append(lines.groupBy("host_id", "file_path").agg(
            F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"),
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.max_by("line", "line_no").alias("last_line")).select(F.lit(log).alias("log"), "host_id",
                                                                  "file_path", "bytes", "lines", "last_line"))
    return _union(parts)


def _timed_records(spark: SparkSession, root: str, log: str, zeek_ts_only: bool = False) -> DataFrame:
    """Distinct object records with ``seconds``, ``rebased``, ``time`` and ``date`` (eBPF rebased)."""
    lines = L.read_lines(spark, root, log)
    if log in L.EBPF_LOGS:
        return O.event_times(lines, L.boot_times(spark, root)).filter(F.col("seconds").isNotNull())
    v = F.col("v")
    secs = T.ts_seconds(v) if zeek_ts_only else T.raw_seconds(v)
    df = O.parsed(lines).select(*KEY, secs.alias("seconds")).dropDuplicates(KEY)
    return (df.filter(F.col("seconds").isNotNull())
            .withColumn("rebased", F.lit(False))
            .withColumn("time", T.to_millis(F.col("seconds")))
            .withColumn("date", T.utc_date(F.col("time"))))


def late_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per log and host: records landed in a daily file of another day than their event date."""
    parts = []
    for log in L.ZEEK_LOGS + L.EBPF_LOGS:
        df = _timed_records(spark, root, log).withColumn("file_date", L.file_date(F.col("file_path")))
        unrebased = (~F.col("rebased")) & (F.col("seconds") < F.lit(T.EPOCH_FLOOR)) if log in L.EBPF_LOGS \
            else F.lit(False)
        parts.append(df.groupBy("host_id").agg(
            F.count(F.lit(1)).cast("bigint").alias("records"),
            F.count_if(F.coalesce(F.col("date") < F.col("file_date"), F.lit(False))).cast("bigint").alias("late"),
            F.count_if(F.coalesce(F.col("date") > F.col("file_date"), F.lit(False))).cast("bigint").alias("early"),
            F.count_if(unrebased).cast("bigint").alias("unrebased"))
            .select(F.lit(log).alias("log"), "host_id", "records", "late", "early", "unrebased"))
    return _union(parts)


GAP_LOGS = ["zeek_conn", "zeek_dns", "ebpf_exec", "ebpf_file", "ebpf_net"]


def host_telemetry_gaps(spark: SparkSession, root: str, first_day: str = "2026-03-02",
                        days: int = 14) -> DataFrame:
    """(host, log, day) cells of the observed fortnight where an inventory host sent nothing.

    The expected grid is generated per inventory host (hosts x logs x days, a
    fixed fan-out per host); present cells come from a distinct over the
    records, and an anti join leaves the gaps.
    """
    present = _union([_timed_records(spark, root, log, zeek_ts_only=log.startswith("zeek"))
                      .select("host_id", F.lit(log).alias("log"), "date").distinct() for log in GAP_LOGS])
    cells = F.array(*[F.struct(F.lit(log).alias("log"), F.lit(d).alias("d"))
                      for log in GAP_LOGS for d in range(days)])
    grid = (L.host_inventory(spark, root).select("host_id", F.explode(cells).alias("c"))
            .select("host_id", F.col("c.log").alias("log"),
                    F.date_add(F.to_date(F.lit(first_day)), F.col("c.d")).alias("date")))
    return grid.join(present, ["host_id", "log", "date"], "left_anti")


def infer_log_schema(spark: SparkSession, root: str, logs: list[str] | None = None) -> DataFrame:
    """Raw logs queried by a schema inferred from all their records, nested structure merged; by default all correlated logs.

    A key whose values differ in type, within a log or between logs, is text.
    """
    objects = stored(_union([O.parsed(L.read_lines(spark, root, log)).select(F.lit(log).alias("log"), *KEY, "line").distinct()
                             for log in (logs or L.CORRELATED_LOGS)]))
    types = typed.key_types(objects)
    return typed.with_typed_values(objects, types, ["log", *KEY]).select("log", *KEY, F.struct(*typed.typed_columns(types)).alias("record"))


def typed_log_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every log stored as a table with typed columns; returns each column's key, type and number of values, read back.

    Tables go to ``typed/<log>`` in a new folder of the lake. A log without records gets none.
    """
    folder, parts = os.path.join(LK.lake_root(spark), "typed", uuid.uuid4().hex), []
    for log in L.CORRELATED_LOGS:
        objects = stored(O.parsed(L.read_lines(spark, root, log)).select(*KEY, "line").distinct().select("line"))
        types = typed.key_types(objects)
        if not types:
            continue
        typed.with_typed_values(objects, types, []).select(*typed.typed_columns(types)).write.parquet(os.path.join(folder, log))
        table = spark.read.parquet(os.path.join(folder, log))
        filled = table.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{n}") for n, c in enumerate(table.columns)])
        columns = zip(table.schema, types, strict=True)
        parts.append(filled.select(F.inline(F.array(*[F.struct(
            F.lit(log).alias("log"), F.lit(field.metadata["key"]).alias("key"), F.lit(kind).alias("type"), F.col(f"c{n}").alias("filled"))
            for n, (field, (_, kind, _)) in enumerate(columns)]))))
    return _union(parts) if parts else spark.createDataFrame([], "log string, key string, type string, filled bigint")


# --- audit routing and runtime merge ----------------------------------------------------

# Audit routes: stream name and file globs relative to the audit folder, each ending in .jsonl.
AUDIT_ROUTES = [
    ("messages", ["message*.jsonl", "messages/*.jsonl"]),
    ("tool_calls", ["tool*.jsonl", "tools/*.jsonl", "tool_calls/*.jsonl"]),
    ("approvals", ["approval*.jsonl", "approvals/*.jsonl"]),
    ("skills", ["skill*.jsonl", "skills/*.jsonl"]),
    ("auth", ["auth*.jsonl", "auth/*.jsonl", "pair*.jsonl", "pairing/*.jsonl", "token*.jsonl", "tokens/*.jsonl"]),
]


def glob_regex(glob: str) -> str:
    """Anchored regex of a file glob whose star never crosses a slash."""
    out = []
    for ch in glob:
        out.append("[^/]*" if ch == "*" else ("\\" + ch if ch in ".+?()[]{}^$|\\" else ch))
    return "^" + "".join(out) + "$"


def audit_streams(lines: DataFrame) -> DataFrame:
    """Route audit lines: every ``.jsonl`` line to ``audit``, and by path glob to named streams."""
    rel = F.regexp_extract(F.col("file_path"), r"^/landing/[^/]+/audit/(.*)$", 1)
    routes = F.array(*[F.struct(F.lit(s).alias("stream"), F.lit(glob_regex(g)).alias("pattern"))
                       for s, globs in AUDIT_ROUTES for g in globs])
    matched = F.transform(F.filter(routes, lambda r: F.regexp_like(rel, r["pattern"])), lambda r: r["stream"])
    streams = F.array_distinct(F.concat(F.array(F.lit("audit")), matched))
    routed = lines.filter(rel.endswith(".jsonl") & (rel != F.lit("")))
    return routed.select(F.explode(streams).alias("stream"), *KEY, "line")


def route_audit_lines(spark: SparkSession, root: str) -> DataFrame:
    """Audit lines routed into named streams by the relative path of their file."""
    return audit_streams(L.read_lines(spark, root, "agent_audit").dropDuplicates(KEY))


# Journal units of the sensors whose entries join the runtime stream.
SENSOR_UNITS = ["lakewatch-exec.service", "lakewatch-file.service", "lakewatch-net.service", "zeek.service"]


def runtime_rows(lines: DataFrame) -> DataFrame:
    """Journal entries of the sensor units and every session and cron line, as one shape."""
    name = F.regexp_extract(F.col("file_path"), r"([^/]+)$", 1)
    v = F.try_parse_json(F.col("line"))
    unit = J.raw_text(J.member(v, "_SYSTEMD_UNIT"))
    journal = (name == F.lit("journal.jsonl")) & L.one_json_object(F.col("line")) & unit.isin(*SENSOR_UNITS)
    text = name.isin("sessions.log", "cron.log")
    stamp = F.regexp_extract(F.col("line"), r"^\s*(\S+)", 1)
    text_us = F.unix_micros(F.when(stamp != F.lit(""), stamp).try_cast("timestamp"))

    def jtext(key: str):
        return J.raw_text(J.member(v, key))

    out = lines.filter(journal | text).select(
        *KEY,
        F.when(journal, F.lit("journal")).when(name == F.lit("sessions.log"), F.lit("session"))
        .otherwise(F.lit("cron")).alias("source"),
        F.when(journal, jtext("__REALTIME_TIMESTAMP").try_cast("bigint")).otherwise(text_us).alias("time_us"),
        F.when(journal, jtext("_HOSTNAME")).alias("hostname"),
        F.when(journal, unit).alias("unit"),
        F.when(journal, jtext("SYSLOG_IDENTIFIER")).alias("identifier"),
        F.when(journal, jtext("PRIORITY").try_cast("bigint")).alias("priority"),
        F.when(journal, jtext("MESSAGE")).otherwise(F.col("line")).alias("message"))
    return out


def merge_runtime_logs(spark: SparkSession, root: str) -> DataFrame:
    """Sensor unit journal entries merged with session and cron lines."""
    return runtime_rows(L.read_lines(spark, root, "runtime_logs").dropDuplicates(KEY))
