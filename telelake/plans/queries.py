"""Named jobs over a landing root: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is the folder holding the landed line tables, ``host_inventory`` and
``detection_rules``. Jobs with parameters take them as keyword arguments with
the documented defaults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telelake.functions import fields as J
from telelake.functions import names as N
from telelake.functions import net as NET
from telelake.functions import times as T
from telelake.operators import correlate as C
from telelake.operators import detect as D
from telelake.operators import observations as O
from telelake.operators import reports as R
from telelake.operators import scope as S
from telelake.plans import inputs as I
from telelake.session import stored
from telelake.sources import lake as LK
from telelake.sources import landing as L

KEY = L.LINE_KEY


# --- observations -----------------------------------------------------------------

def flow_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Direction, byte and packet totals, duration and end time of every flow record."""
    return I.flows(spark, root, O.FLOW_METRIC_COLUMNS)


def event_times(spark: SparkSession, root: str) -> DataFrame:
    """Resolved event time of every eBPF record, rebased from boot time where known."""
    b = I.boots(spark, root)
    parts = [O.event_times(L.read_lines(spark, root, log), b).withColumn("log", F.lit(log))
             for log in L.EBPF_LOGS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("log", *KEY, "time_key", "seconds", "rebased", "time", "date")


def http_observations(spark: SparkSession, root: str) -> DataFrame:
    """Typed HTTP requests with a connection uid."""
    return I.http(spark, root)


def tls_observations(spark: SparkSession, root: str) -> DataFrame:
    """Typed TLS handshakes with a connection uid."""
    return I.tls(spark, root)


def connect_observations(spark: SparkSession, root: str) -> DataFrame:
    """Outbound socket connects with a valid destination, in canonical form."""
    return I.connects(spark, root)


def process_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Typed launches with process name, label and quoted command line."""
    return O.process_descriptions(L.read_lines(spark, root, "ebpf_exec")).select(*O.PROCESS_DESCRIPTION_COLUMNS)


def file_operations(spark: SparkSession, root: str) -> DataFrame:
    """File events classified as open, delete or rename with decoded operations."""
    return O.file_operations(L.read_lines(spark, root, "ebpf_file")).select(*O.FILE_OPERATION_COLUMNS)


def dns_answer_intervals(spark: SparkSession, root: str) -> DataFrame:
    """One row per IP answer with client, raw query and validity interval."""
    return I.intervals(spark, root)


def canonical_ips(spark: SparkSession, root: str) -> DataFrame:
    """Canonical text and family of every address seen in DNS answers and socket calls."""
    dns = O.parsed(L.read_lines(spark, root, "zeek_dns"))
    answers = F.try_variant_get(J.member(F.col("v"), "answers"), "$", "array<variant>")
    a = (dns.select(F.explode(answers).alias("x"))
         .select(J.raw_text(F.col("x")).alias("address")))
    net = O.parsed(L.read_lines(spark, root, "ebpf_net"))
    b = net.select(J.raw_text(J.pick(F.col("v"), O.NET_DST_IP)).alias("address"))
    texts = a.unionByName(b).filter(F.col("address").isNotNull()).distinct()
    canonical = NET.canonical_ip(F.col("address"))
    return texts.select("address", canonical.alias("canonical"),
                        NET.ip_family(canonical).alias("family"))


# --- correlation ----------------------------------------------------------------------

def latest_http_per_uid(spark: SparkSession, root: str) -> DataFrame:
    """Newest HTTP request per (host, uid), whole row."""
    return C.latest_http_per_uid(I.http(spark, root)).select(
        "host_id", "uid", "file_path", "line_no", "seconds", "host", "method", "uri", "status_code")


def latest_tls_per_uid(spark: SparkSession, root: str) -> DataFrame:
    """Newest TLS handshake per (host, uid), whole row."""
    return C.latest_tls_per_uid(I.tls(spark, root)).select(
        "host_id", "uid", "file_path", "line_no", "seconds", "server_name", "version", "cipher", "resumed")


def conn_dns_hostname(spark: SparkSession, root: str) -> DataFrame:
    """Each flow named by the newest DNS answer still valid for its client and destination."""
    f = stored(I.flows(spark, root, [*KEY, "ts", "src_ip", "dst_ip"]))
    return C.conn_dns_hostname(f, I.intervals(spark, root)).select(*KEY, "dns_hostname")


def conn_hostnames(spark: SparkSession, root: str) -> DataFrame:
    """Each flow's hostname from DNS, then TLS server name, then HTTP Host."""
    f = I.flows(spark, root, [*KEY, "ts", "src_ip", "dst_ip", "uid_key"])
    return I.flows_with_hostnames(spark, root, f).select(
        *KEY, "hostname", "tls_server_name", "http_host", "has_tls", "has_http")


def conn_actor(spark: SparkSession, root: str) -> DataFrame:
    """Each flow attributed to the latest connect to its destination within 10 seconds."""
    f = I.flows(spark, root, [*KEY, "ts", "dst_ip", "dst_port"])
    return C.conn_actor(f, I.actor_connects(spark, root)).select(*KEY, "actor_pid", "actor_name")


def conn_actor_coverage_by_tolerance(spark: SparkSession, root: str,
                                     tolerances: tuple[int, ...] = (1, 5, 10, 30)) -> DataFrame:
    """Share of outbound flows attributed to a process for several as-of tolerances.

    One as-of join at the widest tolerance gives each flow the gap to its latest
    connect; a flow is attributed at tolerance t when that gap is at most t.
    """
    f = I.flows(spark, root).filter(F.col("direction_id") == 2).select(*KEY, "ts", "dst_ip", "dst_port")
    gaps = C.conn_actor(f, I.actor_connects(spark, root), tolerance=float(max(tolerances)))
    tol = F.explode(F.array(*[F.lit(int(t)).cast("bigint") for t in tolerances])).alias("tolerance")
    return (gaps.select("host_id", "actor_gap", tol)
            .groupBy("host_id", "tolerance")
            .agg(F.count(F.lit(1)).cast("bigint").alias("flows"),
                 F.count_if(F.coalesce(F.col("actor_gap") <= F.col("tolerance"), F.lit(False)))
                 .cast("bigint").alias("attributed")))


def process_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Ancestors of each launch, nearest first, as of the launch; none for a launch without a valid time."""
    launches = I.launches(spark, root)
    walked = I.lineage(spark, root, launches).select(*KEY, "lineage_pids", "lineage_names", "depth")
    untimed = launches.where("seconds is null").select(
        *KEY, F.array().cast("array<bigint>"), F.array().cast("array<string>"), F.lit(0).cast("bigint"))
    return walked.unionAll(untimed)


CATALOG = "state/process_catalog"


def process_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Last launch of every pid on every host, with its lineage then.

    The landed launches are merged into the lake's stored catalog, where the later launch of a pid wins.
    """
    lake = LK.lake_root(spark)
    fresh, kept = I.catalog(spark, root), LK.scan_table(spark, lake, CATALOG)
    merged = fresh if kept is None else C.merge_catalog(kept.select(*fresh.columns), fresh)
    LK.write_tables({CATALOG: merged.withColumn("part", F.pmod(F.hash("host_id"), F.lit(16)))}, lake, "part")
    return LK.scan_table(spark, lake, CATALOG).select("host_id", "pid", "ppid", "uid", "name", "binary", "argv",
                                                      "seconds", "lineage_pids")


def file_process_backfill(spark: SparkSession, root: str) -> DataFrame:
    """File events with missing process details filled from the final catalog."""
    return I.backfilled_files(spark, root).select(*KEY, "pid", "ppid", "uid", "name", "binary", "cmd_line",
                                                  "lineage_pids")


def connect_process_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Socket connects with missing name and binary filled from the final catalog."""
    return I.actor_connects(spark, root).select(*KEY, "seconds", "pid", "dst_ip", "dst_port", "name", "binary")


def deep_lineage_launches(spark: SparkSession, root: str) -> DataFrame:
    """Launches whose ancestry walk was cut by the depth limit or a pid loop."""
    lin = I.lineage(spark, root).filter(F.col("stop_reason").isin("depth_limit", "cycle"))
    return lin.select(*KEY, F.col("stop_reason").alias("reason"), "depth",
                      F.element_at("lineage_pids", -1).alias("last_pid"))


def process_tree_sizes(spark: SparkSession, root: str) -> DataFrame:
    """For every launch: direct children, all later launches below it, and its deepest position."""
    launches = I.launches(spark, root)
    lin = I.lineage(spark, root, launches)
    below = (lin.select(F.posexplode("lineage").alias("pos", "a"))
             .select(F.col("a.file_path").alias("file_path"), F.col("a.line_no").alias("line_no"), "pos")
             .groupBy("file_path", "line_no")
             .agg(F.count_if(F.col("pos") == 0).cast("bigint").alias("children"),
                  F.count(F.lit(1)).cast("bigint").alias("descendants"),
                  (F.max("pos") + 1).cast("bigint").alias("max_below")))
    # Ancestors are launches of the same host, so (file_path, line_no) identifies them.
    out = launches.select(*KEY, "pid", "label").join(below, ["file_path", "line_no"], "left")
    return out.select(*KEY, "pid", "label",
                      F.coalesce("children", F.lit(0)).cast("bigint").alias("children"),
                      F.coalesce("descendants", F.lit(0)).cast("bigint").alias("descendants"),
                      F.coalesce("max_below", F.lit(0)).cast("bigint").alias("max_below"))


# --- DNS names ---------------------------------------------------------------------------

def dns_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Distinct normalised DNS names per host in first-seen file order."""
    return I.first_seen(spark, root)


def dns_uncovered_names(spark: SparkSession, root: str) -> DataFrame:
    """Each host's DNS names that no earlier-seen name covers."""
    return D.dns_uncovered_names(I.first_seen(spark, root))


def dns_drift_findings(spark: SparkSession, root: str) -> DataFrame:
    """At most one DNS coverage drift finding per host."""
    fs = I.first_seen(spark, root)
    return D.dns_drift_findings(fs, D.dns_uncovered_names(fs))


def dns_names_per_client_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct DNS names, lookups and NXDOMAIN answers per client address and UTC day."""
    dns = I.dns(spark, root).filter(F.col("client_raw").isNotNull())
    name = NET.dns_name(F.col("query"))
    df = dns.select("host_id", F.col("client_raw").alias("client"),
                    T.utc_date(T.to_millis(F.col("seconds"))).alias("date"),
                    F.when(name != F.lit(""), name).alias("name"), "rcode_name")
    return df.groupBy("host_id", "client", "date").agg(
        F.count_distinct("name").cast("bigint").alias("names"),
        F.count(F.lit(1)).cast("bigint").alias("lookups"),
        F.count_if(F.coalesce(F.col("rcode_name") == F.lit("NXDOMAIN"), F.lit(False))).cast("bigint")
        .alias("nxdomain"))


# --- detections -----------------------------------------------------------------------------

# Reference SQL (DuckDB) for the normalised rule lists; blank entries are rejected separately.
RULE_LISTS_SQL = """
SELECT DISTINCT list_name,
       CASE WHEN list_name = 'watched_cwd_prefix' THEN trim(entry) ELSE lower(trim(entry)) END AS entry
FROM detection_rules
"""


def rule_lists(spark: SparkSession, root: str) -> DataFrame:
    """Normalised distinct entries of each detection rule list."""
    return I.rule_lists(spark, root)


def _agent_tree(spark: SparkSession, root: str) -> DataFrame:
    launches = I.launches(spark, root)
    return D.agent_tree(launches, I.lineage(spark, root, launches), I.rule_lists(spark, root))


def agent_tree_processes(spark: SparkSession, root: str) -> DataFrame:
    """Launches flagged as part of the coding-agent process tree."""
    return _agent_tree(spark, root).select(*KEY, "pid", "label", "in_agent_tree")


def unexpected_child_findings(spark: SparkSession, root: str) -> DataFrame:
    """Agent-tree launches of programs outside the child allowlist."""
    return D.unexpected_child_findings(_agent_tree(spark, root), I.rule_lists(spark, root)).select(
        *KEY, "time", "rule_uid", "severity_id", "pid", "ppid", "uid", "binary", "argv", "lineage_pids",
        "process_label")


def sensitive_file_events(spark: SparkSession, root: str) -> DataFrame:
    """File events touching a path that contains a sensitive fragment."""
    files = O.file_operations(L.read_lines(spark, root, "ebpf_file"))
    return D.sensitive_file_events(files, I.rule_lists(spark, root)).select(
        *KEY, "path", "activity_name", "operations", "fragment")


def _sensitive_backfilled(spark: SparkSession, root: str, launches: DataFrame | None = None) -> DataFrame:
    """Sensitive file events with process details from the final catalog.

    These reports do not show ancestry, so the catalog is the last launch per
    pid without the lineage walk.
    """
    lists = I.rule_lists(spark, root)
    events = D.sensitive_file_events(I.files(spark, root), lists)
    catalog = I.names_catalog(spark, root) if launches is None else C.latest_launches(launches)
    names = catalog.withColumn("lineage_pids", F.lit(None).cast("array<bigint>"))
    return C.file_process_backfill(events, names)


def sensitive_reads(spark: SparkSession, root: str) -> DataFrame:
    """Reads of sensitive files by programs outside the reader allowlist, with all that is known of them."""
    return D.sensitive_read_findings(_sensitive_backfilled(spark, root), I.rule_lists(spark, root))


def sensitive_read_findings(spark: SparkSession, root: str) -> DataFrame:
    """Reads of sensitive files by programs outside the reader allowlist."""
    return sensitive_reads(spark, root).select(
        *KEY, "time", "rule_uid", "severity_id", "pid", "ppid", "uid", "binary", "path", "open_flags",
        "operations", "process_label")


def sensitive_path_readers(spark: SparkSession, root: str) -> DataFrame:
    """Per sensitive path, which process labels read it, how often, on how many hosts."""
    lists = I.rule_lists(spark, root)
    allow = D.rule_array(lists, D.READER_ALLOWLIST)
    ev = _sensitive_backfilled(spark, root).filter(F.array_contains("operations", "read"))
    ev = ev.withColumn("process_label", N.process_label(F.col("name"), F.col("binary"), F.col("argv")))
    return (ev.groupBy("path", "process_label")
            .agg(F.count(F.lit(1)).cast("bigint").alias("reads"),
                 F.count_distinct("host_id").cast("bigint").alias("hosts"))
            .withColumn("allowed", F.array_contains(allow, F.col("process_label"))))


GOLD_COLUMNS = ["rule_uid", "host_id", "time", "date", "severity_id", "pid", "process_label", "path",
                "source_file", "source_line"]


# What each rule saw, stored with its findings; a column is NULL where a rule has no such evidence.
EVIDENCE = {
    "ppid": "bigint", "uid": "bigint", "binary": "string", "cwd": "string", "argv": "array<string>",
    "lineage": "array<struct<pid:bigint,ppid:bigint,uid:bigint,name:string,binary:string,cwd:string>>",
    "open_flags": "string", "open_ops": "array<string>", "new_dns_names": "array<string>",
    "existing_dns_names": "array<string>",
}


def _ancestors() -> Column:
    """Full ancestor records, nearest first; empty text counts as missing."""
    def text(value: Column) -> Column:
        return F.when(value != F.lit(""), value)

    return F.transform(F.coalesce("lineage", F.array()), lambda a: F.struct(
        a["pid"].alias("pid"), a["ppid"].alias("ppid"), a["uid"].alias("uid"), text(a["name"]).alias("name"),
        text(a["binary"]).alias("binary"), text(a["cwd"]).alias("cwd")))


def finding_rows(spark: SparkSession, root: str, launches: DataFrame | None = None) -> DataFrame:
    """All findings of the three rules with their evidence, rows without time dropped."""
    lists = I.rule_lists(spark, root)
    # The walk, the agent tree and the catalog all read the launches, parsed once.
    launches = launches if launches is not None else stored(I.launches(spark, root).drop("line"))
    tree = D.agent_tree(launches, I.lineage(spark, root, launches), lists)
    fs = I.first_seen(spark, root)
    source = {"file_path": "source_file", "line_no": "source_line"}
    drift = D.dns_drift_findings(fs, D.dns_uncovered_names(fs)).drop("new_dns_name_count")
    child = (D.unexpected_child_findings(tree, lists).withColumn("lineage", _ancestors())
             .withColumnsRenamed(source).drop("lineage_pids", "cmd_line"))
    reads = (D.sensitive_read_findings(_sensitive_backfilled(spark, root, launches), lists)
             .withColumnsRenamed(source | {"operations": "open_ops"}).drop("name", "cmd_line", "lineage_pids", "seconds"))
    found = (child.unionByName(reads, allowMissingColumns=True).unionByName(drift, allowMissingColumns=True)
             .filter(F.col("time").isNotNull()).withColumn("date", T.utc_date(F.col("time"))))
    return found.select(*GOLD_COLUMNS, *[F.col(c).cast(kind).alias(c) for c, kind in EVIDENCE.items()])


def gold_rows(spark: SparkSession, root: str, launches: DataFrame | None = None) -> DataFrame:
    """All findings of the three rules as one flat table, rows without time dropped."""
    return finding_rows(spark, root, launches).select(*GOLD_COLUMNS)


def findings_by_rule_daily(spark: SparkSession, root: str) -> DataFrame:
    """Findings and affected hosts per rule and UTC day."""
    return (gold_rows(spark, root).groupBy("rule_uid", "date")
            .agg(F.count(F.lit(1)).cast("bigint").alias("findings"),
                 F.count_distinct("host_id").cast("bigint").alias("hosts"),
                 F.max("severity_id").cast("bigint").alias("max_severity")))


def findings_per_host(spark: SparkSession, root: str) -> DataFrame:
    """Per inventory host: findings of each rule and the latest finding time."""
    g = gold_rows(spark, root).groupBy("host_id").agg(
        F.count_if(F.col("rule_uid") == D.DNS_DRIFT_RULE).cast("bigint").alias("dns_drift"),
        F.count_if(F.col("rule_uid") == D.UNEXPECTED_CHILD_RULE).cast("bigint").alias("unexpected_child"),
        F.count_if(F.col("rule_uid") == D.SENSITIVE_READ_RULE).cast("bigint").alias("sensitive_read"),
        F.max("time").alias("last_time"))
    inv = L.host_inventory(spark, root).select("host_id", "role")
    out = inv.join(g, "host_id", "left")
    return out.select("host_id", "role",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ["dns_drift", "unexpected_child", "sensitive_read"]], "last_time")


def rare_process_labels(spark: SparkSession, root: str, max_hosts: int = 2) -> DataFrame:
    """Program labels launched on at most ``max_hosts`` hosts, with launch counts and time span."""
    df = I.launches(spark, root).filter(F.col("label").isNotNull() & (F.col("label") != F.lit("")))
    g = df.groupBy("label").agg(
        F.count_distinct("host_id").cast("bigint").alias("hosts"),
        F.count(F.lit(1)).cast("bigint").alias("launches"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"))
    return g.filter(F.col("hosts") <= max_hosts)


# --- network reports -----------------------------------------------------------------------

def approx_distinct_destinations(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct destination addresses per host and UTC day (HyperLogLog++)."""
    f = I.flows(spark, root).filter(F.col("dst_ip").isNotNull())
    return f.groupBy("host_id", "date").agg(
        F.approx_count_distinct("dst_ip", 0.01).cast("double").alias("destinations"),
        F.count(F.lit(1)).cast("bigint").alias("flows"))


def approx_top_hostnames_fleet(spark: SparkSession, root: str, support: float = 0.001) -> DataFrame:
    """Hostnames carrying at least ``support`` of all named flows, fleet-wide.

    A grouped count with map-side combining gives exact counts, which are
    within any approximation bound; the threshold is a scalar subquery.
    """
    f = I.flows(spark, root, [*KEY, "ts", "src_ip", "dst_ip", "uid_key"])
    named = I.flows_with_hostnames(spark, root, f).filter(F.col("hostname").isNotNull())
    # Stored, as both the total and the hostnames are read from the counts.
    counts = stored(named.groupBy("hostname").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).scalar()
    return counts.filter(F.col("n") >= total * F.lit(support)).select(
        "hostname", F.col("n").cast("double").alias("flows"))


def flow_bytes_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of flow bytes per host."""
    f = I.flows(spark, root).filter(F.col("bytes").isNotNull())
    q = F.percentile_approx("bytes", [0.5, 0.9, 0.99], 10000)
    g = f.groupBy("host_id").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q"))
    return g.select("host_id", "n", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99"))


def _newest_flows(spark: SparkSession, root: str) -> DataFrame:
    """Flows of the newest date, to be enriched; enrichment never adds or removes a flow."""
    return R.newest_date(I.flows(spark, root))


def network_counts_latest(spark: SparkSession, root: str) -> DataFrame:
    """Flows and attributed flows of the newest date."""
    latest = C.conn_actor(_newest_flows(spark, root).select(*KEY, "ts", "dst_ip", "dst_port"), I.actor_connects(spark, root))
    return latest.agg(F.count(F.lit(1)).cast("bigint").alias("flows"),
                      F.count("actor_pid").cast("bigint").alias("flows_with_actor"))


def top_hostnames_latest(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Most frequent destination hostnames of the newest date."""
    flows = _newest_flows(spark, root).select(*KEY, "ts", "src_ip", "dst_ip", "uid_key")
    return R.top_k(I.flows_with_hostnames(spark, root, flows).filter(F.col("hostname").isNotNull()), "hostname", k)


def top_dst_ips_latest(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Most frequent destination addresses of the newest date."""
    latest = R.newest_date(I.network_flow_columns(spark, root)).filter(F.col("dst_ip").isNotNull())
    return R.top_k(latest, "dst_ip", k)


def top_dst_ports_latest(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Most frequent destination ports, compared as text, of the newest date."""
    return R.top_ports(I.network_flow_columns(spark, root), k)


def top_actors_latest(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Processes with the most attributed flows on the newest date."""
    flows = _newest_flows(spark, root).select(*KEY, "date", "ts", "dst_ip", "dst_port")
    return R.top_actors(C.conn_actor(flows, I.actor_connects(spark, root)), k)


def top_destinations_last_hour(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Destinations with the most bytes in the last hour of the newest date."""
    return R.top_destinations_last_hour(I.network_flow_columns(spark, root), k)


DEFAULT_DOMAIN = "example"


def domain_hits(spark: SparkSession, root: str, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Exact and substring hostname hits of a search term over all dates of flows."""
    return R.domain_hits(I.network_table(spark, root, ["hostname"]), "hostname", domain)


def domain_matches(spark: SparkSession, root: str, domain: str = DEFAULT_DOMAIN, k: int = 20) -> DataFrame:
    """Top hostnames over all dates that match a search term."""
    return R.domain_matches(I.network_table(spark, root, ["hostname"]), "hostname", domain, k)


def _dns_queries(spark: SparkSession, root: str) -> DataFrame:
    recs = O.parsed(L.read_lines(spark, root, "zeek_dns"))
    return (recs.select(*KEY, J.raw_text(J.member(F.col("v"), "query")).alias("query"))
            .filter(F.col("query").isNotNull()).dropDuplicates(KEY))


def dns_domain_hits(spark: SparkSession, root: str, domain: str = DEFAULT_DOMAIN) -> DataFrame:
    """Exact and substring query hits of a search term on the raw DNS log."""
    return R.domain_hits(_dns_queries(spark, root), "query", domain)


def dns_domain_matches(spark: SparkSession, root: str, domain: str = DEFAULT_DOMAIN, k: int = 20) -> DataFrame:
    """Top raw DNS queries matching a search term."""
    return R.domain_matches(_dns_queries(spark, root), "query", domain, k, name="records")


def top_destinations_per_host_day(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per host and UTC day, the destinations that received the most bytes."""
    net = I.network_table(spark, root, ["host_id", "date", "dst_ip", "bytes", "hostname"]).filter(F.col("dst_ip").isNotNull())
    keys = ["host_id", "date", "dst_ip"]
    named = net.groupBy(*keys, "hostname").agg(F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes"), F.count(F.lit(1)).alias("flows"))
    # Rows without a hostname have no order, so they give a name only where there is no other.
    order = F.when(F.col("hostname").isNotNull(), F.struct(-F.col("flows"), F.col("hostname")))
    totals = named.groupBy(*keys).agg(F.sum("bytes").cast("bigint").alias("bytes"), F.sum("flows").cast("bigint").alias("flows"),
                                      F.min_by("hostname", order).alias("hostname"))
    top = R.top_per_group(totals, ["host_id", "date"], [F.col("bytes").desc(), F.col("dst_ip").asc()], k)
    return top.select("host_id", "date", "rank", "dst_ip", "bytes", "flows", "hostname")


def actor_destinations(spark: SparkSession, root: str) -> DataFrame:
    """Flows and bytes per host, attributed program and destination."""
    columns = ["host_id", "actor_name", "dst_ip", "dst_port", "bytes", "time"]
    net = I.network_table(spark, root, columns).filter(F.col("actor_name").isNotNull() & F.col("dst_ip").isNotNull())
    return net.groupBy("host_id", "actor_name", "dst_ip", "dst_port").agg(
        F.count(F.lit(1)).cast("bigint").alias("flows"),
        F.sum(F.coalesce("bytes", F.lit(0))).cast("bigint").alias("bytes"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"))


def hostname_source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Flows per host by where their hostname came from: dns, tls, http or none."""
    f = I.flows(spark, root, [*KEY, "ts", "src_ip", "dst_ip", "uid_key"])
    named = I.flows_with_hostnames(spark, root, f)
    return named.groupBy("host_id", F.col("hostname_source").alias("source")).agg(
        F.count(F.lit(1)).cast("bigint").alias("flows"))


# --- scoping to the agent process tree -----------------------------------------------

def scope_process_tree(spark: SparkSession, root: str, seeds=S.DEFAULT_SEEDS) -> DataFrame:
    """Launches in trees started by seed programs, each pid tracked from its launch until it exits."""
    return S.scope_process_tree(I.launches(spark, root), I.exits(spark, root), seeds)


def scope_file_events(spark: SparkSession, root: str, seeds=S.DEFAULT_SEEDS) -> DataFrame:
    """File events made while their pid belonged to a tracked agent process tree."""
    return S.scope_file_events(I.files(spark, root), I.launches(spark, root), I.exits(spark, root), seeds)
