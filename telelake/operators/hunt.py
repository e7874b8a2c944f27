"""Hunting views: open ports, programs that call home on a timer, names that carry data, and what happened around findings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telelake.functions.net import canonical_ip, dns_name
from telelake.functions.times import to_millis
from telelake.operators import observations as O
from telelake.operators.running import medians, running, with_previous
from telelake.session import stored
from telelake.sources.landing import LINE_KEY, read_records

PID = ["host_id", "pid"]
SOCKET_SPEC = {
    "raw": ("seconds", "TIME"), "pid": ("long", O.PID), "operation": ("text", "operation"), "local_ip": ("text", "local_ip"),
    "local_port": ("long", "local_port"), "comm": ("text", O.COMM), "binary": ("text", O.FILE_BINARY),
}


def socket_calls(net_lines: DataFrame, boots: DataFrame) -> DataFrame:
    """Socket records with a pid, a time and an operation, their local address in canonical form."""
    calls = read_records(net_lines, SOCKET_SPEC, keep=LINE_KEY).where("raw is not null and pid is not null")
    return (O.with_event_time(calls.dropDuplicates(LINE_KEY), boots).withColumn("operation", F.lower("operation"))
            .withColumn("local_ip", canonical_ip(F.col("local_ip")))
            .select(*LINE_KEY, "pid", "seconds", "operation", "local_ip", "local_port", "comm", "binary"))


def listening_services(binds: DataFrame, listens: DataFrame, exits: DataFrame, flows: DataFrame) -> DataFrame:
    """Local ports by address and program name, whether they were listened on, and inbound flows to them.

    A listen belongs to a bind when it isn't earlier and no exit of the pid lies between the two: the number of
    exits before both is the same.
    """
    def calls(df: DataFrame, kind: int, name: str = "null", ip: str = "null", port: str = "null") -> DataFrame:
        return df.selectExpr(*LINE_KEY, "pid", "seconds", f"{kind} kind", f"cast({name} as string) name", f"cast({ip} as string) local_ip",
                             f"cast({port} as bigint) local_port")

    rows = reduce(DataFrame.unionAll, [calls(binds, 0, "name", "local_ip", "local_port"), calls(listens, 1), calls(exits, 2)])
    placed = stored(running(rows, PID, ["seconds", "kind", "file_path", "line_no"], sums={"life": F.when(F.col("kind") == 2, 1).otherwise(0)}))
    last = placed.where("kind = 1").groupBy(*PID, "life").agg(F.max("seconds").alias("heard"))
    time = to_millis(F.col("seconds"))
    found = placed.where("kind = 0").join(last, [*PID, "life"], "left").groupBy("host_id", "local_ip", "local_port", "name").agg(
        F.count("*").alias("binds"), F.min(time).alias("first_time"), F.max(time).alias("last_time"),
        F.coalesce(F.bool_or(F.col("heard") >= F.col("seconds")), F.lit(False)).alias("listening"))
    inbound = flows.where("direction_id = 1").groupBy("host_id", F.col("dst_port").alias("local_port")).agg(F.count("*").alias("inbound_flows"))
    return found.join(inbound, ["host_id", "local_port"], "left").select(
        "host_id", "local_ip", "local_port", "name", "binds", "first_time", "last_time", "listening",
        F.coalesce("inbound_flows", F.lit(0)).alias("inbound_flows"))


def beaconing_destinations(flows: DataFrame, least: int = 10) -> DataFrame:
    """How evenly in time each host contacts each outside destination: the median gap and the median distance from it."""
    key = ["host_id", "dst_ip", "dst_port"]
    times = stored(flows.where("direction_id = 2 and dst_ip <> '' and dst_port is not null").select(*key, "time").distinct())
    groups = stored(times.groupBy(*key).agg(F.count("*").alias("contacts"), F.min("time").alias("first_time"), F.max("time").alias("last_time"))
                    .where(F.col("contacts") >= least))
    gaps = stored(with_previous(times.join(groups.select(*key), key, "left_semi"), key, ["time"], "time").where("previous is not null")
                  .select(*key, (F.col("time") - F.col("previous")).alias("gap")))
    typical = stored(medians(gaps, key, "gap").withColumnRenamed("median", "median_gap"))
    off = gaps.join(typical, key).select(*key, F.abs(F.col("gap") - F.col("median_gap")).alias("off"))
    return groups.join(typical, key).join(medians(off, key, "off").withColumnRenamed("median", "jitter"), key).select(
        *key, "contacts", "median_gap", "jitter", "first_time", "last_time")


def dns_tunnel_signs(dns: DataFrame) -> DataFrame:
    """Per host and domain: lookups, distinct names, the longest prefix, and the entropy of the prefixes' characters."""
    key = ["host_id", "domain"]
    labels = F.split("name", r"\.")
    named = dns.withColumn("name", dns_name(F.col("query"))).where("name <> ''").select(
        "host_id", "name", F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".").alias("domain"),
        F.array_join(F.slice(labels, 1, F.greatest(F.size(labels) - 2, F.lit(0))), "").alias("prefix"),
        F.coalesce(F.col("rcode_name") == "NXDOMAIN", F.lit(False)).alias("missing"))
    names = stored(named.groupBy(*key, "name", "prefix").agg(F.count("*").alias("lookups"), F.count_if("missing").alias("nxdomain")))
    totals = names.groupBy(*key).agg(F.sum("lookups").alias("lookups"), F.sum("nxdomain").alias("nxdomain"), F.count("*").alias("names"),
                                     F.max(F.char_length("prefix")).cast("bigint").alias("longest"), F.sum(F.char_length("prefix")).alias("chars"))
    letters = names.where("prefix <> ''").select(*key, F.explode(F.split("prefix", "")).alias("letter")).groupBy(*key, "letter").agg(F.count("*").alias("n"))
    share = F.col("n") / F.col("chars")
    entropy = letters.join(totals.select(*key, "chars"), key).groupBy(*key).agg(F.sum(-share * F.log2(share)).alias("entropy"))
    return totals.join(entropy, key, "left").select(*key, "lookups", "nxdomain", "names", "longest", "entropy")


def incidents(findings: DataFrame, window: int) -> DataFrame:
    """Findings of one process whose surroundings of ``window`` ms touch: ``start_time, end_time`` and their number."""
    timed = with_previous(findings.where("pid is not null").select(*PID, "time", "source_file", "source_line"), PID,
                          ["time", "source_file", "source_line"], "time")
    new = F.when(F.col("previous").isNull() | (F.col("time") - F.col("previous") > 2 * window), 1).otherwise(0)
    return (running(timed, PID, ["time", "source_file", "source_line"], sums={"incident": new}).groupBy(*PID, "incident")
            .agg(F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count("*").alias("findings")))


def incident_timeline(findings: DataFrame, records: DataFrame, window: int = 300_000) -> DataFrame:
    """All records of a process within ``window`` ms of an incident's findings.

    ``records`` has ``log, pid, time, action, detail`` and the line key. Incidents of a process don't overlap, so the one that began
    last is the only one that can cover a record.
    """
    found = stored(incidents(findings, window))
    details = ["log", "file_path", "line_no", "action", "detail"]
    starts = found.select(*PID, (F.col("start_time") - window).alias("time"), F.lit(0).alias("kind"), *[F.lit(None).alias(c) for c in details])
    events = records.where("pid is not null and time is not null").join(found.select(*PID), PID, "left_semi").select(
        *PID, "time", F.lit(1).alias("kind"), *details)
    placed = running(starts.unionByName(events), PID, ["time", "kind", "file_path", "line_no"],
                     sums={"incident": F.when(F.col("kind") == 0, 1).otherwise(0)}).where("kind = 1")
    own = findings.select("host_id", F.col("source_file").alias("file_path"), F.col("source_line").alias("line_no"), "rule_uid")
    return (placed.join(found, [*PID, "incident"]).where(F.col("time") <= F.col("end_time") + window).join(own, LINE_KEY, "left")
            .select("log", *LINE_KEY, "pid", "start_time", "findings", "time", "action", "detail", "rule_uid"))


def incident_destinations(timeline: DataFrame, connects: DataFrame) -> DataFrame:
    """Destinations that flagged processes contacted around their findings, against all connects of the fleet."""
    suspect = timeline.where("log = 'ebpf_net'").select(*LINE_KEY, F.lit(True).alias("suspect"))
    time = F.when(F.col("suspect"), to_millis(F.col("seconds")))
    return connects.join(suspect, LINE_KEY, "left").groupBy("dst_ip").agg(
        F.count("*").alias("connects"), F.count("suspect").alias("suspect_connects"), F.count_distinct("host_id").alias("hosts"),
        F.count_distinct(F.when(F.col("suspect"), F.col("host_id"))).alias("suspect_hosts"), F.min(time).alias("first_time"),
        F.max(time).alias("last_time")).where("suspect_connects > 0")
