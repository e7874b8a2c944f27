"""Typed observations: one cleaning job per raw log.

Each builder takes the landed line table (``host_id, file_path, line_no,
line``), parses every line once, projects the typed fields it needs, and only
then drops repeated landed lines. Dropping after the projection shuffles the
narrow typed rows instead of the raw text. Copies of a line are equal in every
typed column, so ``distinct`` drops them by hashing; ``dropDuplicates`` would
sort the whole rows, and serves only where a column can't be compared (VARIANT).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telelake.functions import fields as J
from telelake.functions import files as FF
from telelake.functions import names as N
from telelake.functions import net as NET
from telelake.functions import times as T
from telelake.sources.landing import LINE_KEY, read_records, with_record

PID = ["pid", "tgid"]
PPID = ["ppid"]
UID = ["uid"]
EXEC_BINARY = ["binary", "exe", "pathname", "path", "filename"]
ARGV = ["argv", "args"]
CWD = ["cwd", "pwd", "workdir"]
COMM = ["comm", "process_name", "name"]
FILE_OPERATION = ["operation", "activity_name", "op"]
FILE_PATH = ["path", "file", "filename", "target_path", "old_path", "oldname", "src_path", "source_path"]
FILE_TARGET = ["new_path", "newname", "dst_path", "destination_path"]
FILE_FLAGS = ["flags", "open_flags"]
FILE_BINARY = ["binary", "exe"]
NET_DST_IP = ["dst_ip", "daddr", "remote_ip", "id.resp_h"]
NET_DST_PORT = ["dst_port", "dport", "remote_port", "id.resp_p"]


def parsed(lines: DataFrame) -> DataFrame:
    """Lines that are one JSON object, with the record as ``v``."""
    return with_record(lines).filter("is_object")


def with_event_time(df: DataFrame, boots: DataFrame) -> DataFrame:
    """Add ``seconds`` (rebased), ``rebased``, ``time`` and ``date`` from ``raw``.

    ``boots`` is the host inventory's boot times, one row per host. No
    broadcast is forced: the planner broadcasts it while its estimated size
    is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles beyond.
    """
    df = df.join(boots, "host_id", "left")
    need = T.needs_rebase(F.col("raw"), F.col("boot_time"))
    return (df.withColumn("rebased", F.coalesce(need, F.lit(False)))
            .withColumn("seconds", F.when(need, F.col("raw") + F.col("boot_time")).otherwise(F.col("raw")))
            .withColumn("time", T.to_millis(F.col("seconds")))
            .withColumn("date", T.utc_date(F.col("time")))
            .drop("raw", "boot_time"))


def event_times(lines: DataFrame, boots: DataFrame) -> DataFrame:
    """Event time of every eBPF record: key, seconds, rebase flag, ms and UTC date."""
    df = read_records(lines, {"time_key": ("time_key", "TIME"), "raw": ("seconds", "TIME")},
                      keep=LINE_KEY)
    return with_event_time(df.distinct(), boots).select(
        *LINE_KEY, "time_key", "seconds", "rebased", "time", "date")


FLOW_SPEC = {
    "ts": ("double", "ts"),
    "local_orig": ("jbool", "local_orig"),
    "local_resp": ("jbool", "local_resp"),
    "bytes_out": ("long", "orig_bytes"),
    "bytes_in": ("long", "resp_bytes"),
    "packets_out": ("long", "orig_pkts"),
    "packets_in": ("long", "resp_pkts"),
    "duration_s": ("double", "duration"),
    "uid": ("raw", "uid"),
    "uid_key": ("text", "uid"),
    "src_ip": ("raw", "id.orig_h"),
    "src_port": ("long", "id.orig_p"),
    "dst_ip": ("raw", "id.resp_h"),
    "dst_port": ("long", "id.resp_p"),
    "proto": ("raw", "proto"),
    "protocol_num": ("long", ["ip_proto"]),
}


def flow_metrics(conn_lines: DataFrame, dedupe: bool = True, columns: list[str] | None = None) -> DataFrame:
    """Flow records with numeric ``ts``: direction, byte and packet totals, duration.

    ``columns`` (the line key among them) are all that is returned. Name them where few are needed: copies are found
    by comparing every column, so a column that is dropped later would still be kept in memory and shuffled.

    ``dedupe=False`` leaves repeated landed lines in place, for streams that
    drop them with a watermark instead.
    """
    time = T.to_millis(F.col("ts"))
    duration = F.when(F.col("duration_s").isNotNull(), F.greatest((F.col("duration_s") * F.lit(1000.0)).try_cast("bigint"), F.lit(0)))
    derived = {"direction_id": (["local_orig", "local_resp"], NET.direction_id(F.col("local_orig"), F.col("local_resp"))),
               "protocol_name": (["proto"], F.lower("proto")), "time": (["ts"], time), "date": (["ts"], T.utc_date(time)),
               "bytes": (["bytes_out", "bytes_in"], F.col("bytes_out") + F.col("bytes_in")),
               "packets": (["packets_out", "packets_in"], F.col("packets_out") + F.col("packets_in")),
               "duration": (["duration_s"], duration), "end_time": (["ts", "duration_s"], time + duration)}
    record, inner = [*LINE_KEY, "line"], {"duration_s", "local_orig", "local_resp", "proto"}
    columns = columns or [*record, *[name for name in FLOW_SPEC if name not in inner], *derived]
    read = {"ts", *columns, *[source for name in columns if name in derived for source in derived[name][0]]}
    df = read_records(conn_lines, {name: field for name, field in FLOW_SPEC.items() if name in read}, keep=[c for c in record if c in read])
    df = df.filter(F.col("ts").isNotNull()).select(*[derived[c][1].alias(c) if c in derived else c for c in columns])
    return df.distinct() if dedupe else df


FLOW_METRIC_COLUMNS = ["host_id", "file_path", "line_no", "time", "direction_id", "bytes_out", "bytes_in",
                       "bytes", "packets_out", "packets_in", "packets", "duration", "end_time"]

HTTP_SPEC = {
    "uid": ("text", "uid"),
    "seconds": ("seconds", "TIME"),
    "host_raw": ("raw", "host"),
    "method": ("text", "method"),
    "uri": ("text", ["uri"]),
    "status_code": ("long", ["status_code"]),
    "status_msg": ("text", ["status_msg"]),
    "user_agent": ("text", ["user_agent"]),
    "request_body_len": ("long", ["request_body_len"]),
    "response_body_len": ("long", ["response_body_len"]),
}


def http_observations(http_lines: DataFrame) -> DataFrame:
    """HTTP requests with a uid: cleaned Host, upper-cased method, typed fields."""
    df = read_records(http_lines, HTTP_SPEC, keep=LINE_KEY)
    df = (df.filter(F.col("seconds").isNotNull() & F.col("uid").isNotNull())
          .withColumn("host", NET.http_host(F.col("host_raw")))
          .withColumn("method", F.upper("method")))
    return df.select(*LINE_KEY, "uid", "seconds", "host", "method", "uri", "status_code", "status_msg",
                     "user_agent", "request_body_len", "response_body_len").distinct()


TLS_SPEC = {
    "uid": ("text", "uid"),
    "seconds": ("seconds", "TIME"),
    "sni": ("raw", "server_name"),
    "version": ("text", ["version"]),
    "cipher": ("text", ["cipher"]),
    "curve": ("text", ["curve"]),
    "resumed": ("bool", ["resumed"]),
}


def tls_observations(ssl_lines: DataFrame) -> DataFrame:
    """TLS handshakes with a uid: normalised server name and typed fields."""
    df = read_records(ssl_lines, TLS_SPEC, keep=LINE_KEY)
    sni = NET.dns_name(F.col("sni"))
    df = (df.filter(F.col("seconds").isNotNull() & F.col("uid").isNotNull())
          .withColumn("server_name", F.when(sni != F.lit(""), sni)))
    return df.select(*LINE_KEY, "uid", "seconds", "server_name", "version", "cipher", "curve",
                     "resumed").distinct()


EXEC_SPEC = {
    "pid": ("long", PID),
    "ppid": ("long", PPID),
    "uid": ("long", UID),
    "binary_field": ("text", EXEC_BINARY),
    "argv_v": ("variant", ARGV),
    "cwd": ("text", CWD),
    "comm": ("text", COMM),
    "raw": ("seconds", "TIME"),
}


def process_descriptions(exec_lines: DataFrame, boots: DataFrame | None = None) -> DataFrame:
    """Launch records with a pid: typed fields, process name, label and command line.

    With ``boots`` the rows also carry the event time (``seconds``, ``time``,
    ``date``, ``rebased``).
    """
    df = read_records(exec_lines, EXEC_SPEC, keep=[*LINE_KEY, "line"])
    df = df.filter(F.col("pid").isNotNull()).dropDuplicates(LINE_KEY)
    df = df.withColumn("argv", N.argv_tokens(F.col("argv_v"))).drop("argv_v")
    df = df.withColumn("binary", F.coalesce(F.col("binary_field"), F.get(F.col("argv"), 0))).drop("binary_field")
    df = (df.withColumn("name", N.process_name(F.col("comm"), F.col("binary"), F.col("argv")))
            .withColumn("label", F.lower(F.col("name")))
            .withColumn("cmd_line", N.command_line(F.col("argv"))))
    if boots is None:
        return df.drop("raw")
    return with_event_time(df, boots)


PROCESS_DESCRIPTION_COLUMNS = ["host_id", "file_path", "line_no", "pid", "ppid", "uid", "binary", "argv",
                               "cwd", "name", "label", "cmd_line"]

FILE_SPEC = {
    "operation": ("variant", FILE_OPERATION),
    "path": ("text", FILE_PATH),
    "target_path": ("text", FILE_TARGET),
    "flags": ("variant", FILE_FLAGS),
    "read": ("bool", "read"),
    "write": ("bool", "write"),
    "create": ("bool", "create"),
    "truncate": ("bool", "truncate"),
    "pid": ("long", PID),
    "ppid": ("long", PPID),
    "uid": ("long", UID),
    "comm": ("text", COMM),
    "binary": ("text", FILE_BINARY),
    "argv_v": ("variant", ARGV),
    "raw": ("seconds", "TIME"),
}


def file_operations(file_lines: DataFrame, boots: DataFrame | None = None) -> DataFrame:
    """File events with a path: activity, operation set, target path and flags text."""
    df = read_records(file_lines, FILE_SPEC, keep=[*LINE_KEY, "line"])
    df = df.filter(F.col("path").isNotNull()).dropDuplicates(LINE_KEY)
    activity = FF.activity_name(F.col("operation"))
    ops = FF.open_operations(F.col("flags"), F.col("read"), F.col("write"), F.col("create"), F.col("truncate"))
    df = (df.withColumn("activity_name", activity)
          .withColumn("operations", F.when(F.col("activity_name") == F.lit("open"), ops)
                      .otherwise(F.array(F.col("activity_name"))))
          .withColumn("open_flags", FF.flags_text(F.col("flags")))
          .withColumn("argv", N.argv_tokens(F.col("argv_v")))
          .drop("operation", "flags", "read", "write", "create", "truncate", "argv_v"))
    if boots is None:
        return df.drop("raw")
    return with_event_time(df, boots)


FILE_OPERATION_COLUMNS = ["host_id", "file_path", "line_no", "activity_name", "path", "target_path",
                          "operations", "open_flags"]

CONNECT_SPEC = {
    "raw": ("seconds", "TIME"),
    "pid": ("long", PID),
    "dst_text": ("text", NET_DST_IP),
    "dst_port": ("long", NET_DST_PORT),
    "comm": ("text", COMM),
    "binary": ("text", FILE_BINARY),
}


def connect_observations(net_lines: DataFrame, boots: DataFrame) -> DataFrame:
    """Outbound socket connects with valid time, pid, destination address and port."""
    df = read_records(net_lines, CONNECT_SPEC, keep=LINE_KEY)
    df = df.filter(F.col("raw").isNotNull() & F.col("pid").isNotNull() & F.col("dst_port").isNotNull()
                   & F.col("dst_text").isNotNull()).distinct()
    df = df.withColumn("dst_ip", NET.canonical_ip(F.col("dst_text"))).filter(F.col("dst_ip").isNotNull())
    df = with_event_time(df, boots)
    return df.select(*LINE_KEY, "seconds", "pid", "dst_ip", "dst_port", "comm", "binary")


DNS_SPEC = {
    "seconds": ("seconds", "TIME"),
    "query": ("raw", "query"),
    "client_raw": ("raw", "id.orig_h"),
    "rcode_name": ("raw", "rcode_name"),
    "answers_v": ("variant", "answers"),
    "ttls_v": ("variant", "TTLs"),
}


def dns_records(dns_lines: DataFrame) -> DataFrame:
    """Distinct DNS records with valid time: seconds, raw query, client and answers."""
    df = read_records(dns_lines, DNS_SPEC, keep=LINE_KEY)
    return (df.filter(F.col("seconds").isNotNull())
            .select(*LINE_KEY, "seconds", "query", "client_raw", "rcode_name",
                    F.try_variant_get("answers_v", "$", "array<variant>").alias("answers"),
                    F.try_variant_get("ttls_v", "$", "array<variant>").alias("ttls"))
            .dropDuplicates(LINE_KEY))


def dns_answer_intervals(dns: DataFrame) -> DataFrame:
    """One row per IP answer: canonical client and answer, raw query, validity interval.

    ``dns`` is the output of :func:`dns_records`. The TTL is taken at the
    answer's own position (counting non-IP answers); missing or negative is 0.
    """
    df = dns.filter((F.trim(F.col("query")) != F.lit("")) & F.col("answers").isNotNull())
    df = df.withColumn("client", NET.canonical_ip(F.col("client_raw"))).filter(F.col("client").isNotNull())
    df = df.select(*LINE_KEY, "client", "query", "seconds", "ttls",
                   F.posexplode("answers").alias("position", "answer_v"))
    ttl = J.as_double(F.try_element_at(F.col("ttls"), F.col("position") + 1))
    df = (df.withColumn("answer", NET.canonical_ip(J.raw_text(F.col("answer_v"))))
            .filter(F.col("answer").isNotNull())
            .withColumn("ttl", F.when(ttl >= 0, ttl).otherwise(F.lit(0.0))))
    return df.select(*LINE_KEY, F.col("position").cast("bigint").alias("position"), "client", "answer",
                     "query", F.col("seconds").alias("start"),
                     (F.col("seconds") + F.col("ttl")).alias("expiry"))


EXIT_SPEC = {
    "pid": ("long", PID),
    "exit_code": ("long", ["exit_code"]),
    "raw": ("seconds", "TIME"),
}


def exit_records(exit_lines: DataFrame, boots: DataFrame) -> DataFrame:
    """Process exits with a pid and a valid event time: ``host_id, file_path, line_no, pid, seconds, exit_code``."""
    df = read_records(exit_lines, EXIT_SPEC, keep=LINE_KEY)
    df = df.filter(F.col("pid").isNotNull()).distinct()
    return (with_event_time(df, boots).filter(F.col("seconds").isNotNull())
            .select(*LINE_KEY, "pid", "seconds", "exit_code"))
