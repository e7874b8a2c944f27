"""Correlation joins: latest-per-uid lookups, the DNS interval join, the actor
as-of join, point-in-time process lineage and the catalog backfills.

Every key includes ``host_id``: pids and private addresses mean something
only on one host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telelake.functions import names as N
from telelake.session import checkpoint_dir, stored
from telelake.sources.landing import LINE_KEY

MAX_LINEAGE_DEPTH = 32
ACTOR_TOLERANCE_SECONDS = 10.0
VERSIONS_PER_BLOCK = 64


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Whole row with the greatest ``order`` per ``keys``; fields are never merged.

    An aggregate (``max_by``) instead of a ranking window: it combines map-side,
    so the shuffle carries at most one row per key and task.
    """
    value_cols = [c for c in df.columns if c not in keys]
    packed = df.select(*keys, F.struct(*value_cols).alias("_row"), F.struct(*order).alias("_ord"))
    return (packed.groupBy(*keys).agg(F.max_by("_row", "_ord").alias("_row"))
            .select(*keys, "_row.*"))


def latest_http_per_uid(http: DataFrame) -> DataFrame:
    return latest_per_key(http, ["host_id", "uid"], ["seconds", "file_path", "line_no"])


def latest_tls_per_uid(tls: DataFrame) -> DataFrame:
    return latest_per_key(tls, ["host_id", "uid"], ["seconds", "file_path", "line_no"])


# --- DNS interval join ------------------------------------------------------

def conn_dns_hostname(flows: DataFrame, intervals: DataFrame, bucket_seconds: float = 600.0) -> DataFrame:
    """Name each flow by the newest DNS answer still valid for its client and destination.

    ``flows`` needs ``host_id, file_path, line_no, ts, src_ip, dst_ip``; every
    other flow column is carried through. ``intervals`` comes from
    ``dns_answer_intervals``. The join is an equi-join on (host, client,
    answer, time bucket) with the interval exploded over the buckets it covers,
    clipped to the host's flow time range, so a hot destination never pairs a
    flow with answers outside its own bucket. The answers of a bucket are
    gathered first, newest first: a flow meets one row and takes the first answer
    that holds at its time, so flows are neither multiplied nor grouped again.
    """
    b = F.lit(float(bucket_seconds))
    span = flows.groupBy("host_id").agg(F.floor(F.min("ts") / b).alias("lo"),
                                        F.floor(F.max("ts") / b).alias("hi"))
    answers = (intervals.join(span, "host_id")
               .withColumn("b0", F.greatest(F.floor(F.col("start") / b), F.col("lo")))
               .withColumn("b1", F.least(F.floor(F.col("expiry") / b), F.col("hi")))
               .filter(F.col("b0") <= F.col("b1"))
               .select(F.col("host_id").alias("i_host"), F.col("client").alias("i_client"), F.col("answer").alias("i_answer"),
                       F.explode(F.sequence(F.col("b0"), F.col("b1"))).alias("i_bucket"),
                       F.struct("start", "file_path", "line_no", "query", "expiry").alias("a"))
               .groupBy("i_host", "i_client", "i_answer", "i_bucket")
               .agg(F.sort_array(F.collect_list("a"), asc=False).alias("_answers")))
    f = flows.withColumn("_bucket", F.floor(F.col("ts") / b))
    joined = f.join(answers, (f["host_id"] == answers["i_host"]) & (f["src_ip"] == answers["i_client"])
                    & (f["dst_ip"] == answers["i_answer"]) & (f["_bucket"] == answers["i_bucket"]), "left")
    holding = F.filter("_answers", lambda a: (a["start"] <= F.col("ts")) & (F.col("ts") <= a["expiry"]))
    return joined.select(*[f[c] for c in flows.columns], F.get(holding, F.lit(0))["query"].alias("dns_hostname"))


# --- TLS / HTTP attachment and hostname resolution ---------------------------

TLS_DETAILS = ["server_name", "version", "cipher", "curve", "resumed"]
HTTP_DETAILS = ["host", "method", "uri", "status_code", "status_msg", "user_agent", "request_body_len", "response_body_len"]


def attach_tls_http(flows: DataFrame, tls_latest: DataFrame, http_latest: DataFrame) -> DataFrame:
    """Attach the latest TLS and HTTP rows of the flow's trimmed uid (no time bound)."""
    def known(details: str, fields: list[str]) -> Column:
        """The attached record holds more than its uid and time."""
        return F.coalesce(*[F.col(f"{details}.{name}").cast("string") for name in fields]).isNotNull()

    tls = tls_latest.select(F.col("host_id").alias("t_host"), F.col("uid").alias("t_uid"),
                            F.col("server_name").alias("tls_server_name"),
                            F.struct(*TLS_DETAILS).alias("zeek_ssl"))
    http = http_latest.select(F.col("host_id").alias("h_host"), F.col("uid").alias("h_uid"),
                              F.col("host").alias("http_host"),
                              F.struct(*HTTP_DETAILS).alias("zeek_http"))
    out = flows.join(tls, (flows["host_id"] == tls["t_host"]) & (flows["uid_key"] == tls["t_uid"]), "left")
    out = out.join(http, (out["host_id"] == http["h_host"]) & (out["uid_key"] == http["h_uid"]), "left")
    return (out.withColumn("has_tls", known("zeek_ssl", TLS_DETAILS))
            .withColumn("has_http", known("zeek_http", HTTP_DETAILS))
            .drop("t_host", "t_uid", "h_host", "h_uid"))


def resolve_hostname(df: DataFrame) -> DataFrame:
    """DNS beats TLS server name, which beats HTTP Host; only for flows with a destination."""
    name = F.coalesce("dns_hostname", "tls_server_name", "http_host")
    source = (F.when(F.col("dst_ip").isNull(), F.lit("none"))
              .when(F.col("dns_hostname").isNotNull(), F.lit("dns"))
              .when(F.col("tls_server_name").isNotNull(), F.lit("tls"))
              .when(F.col("http_host").isNotNull(), F.lit("http"))
              .otherwise(F.lit("none")))
    return (df.withColumn("hostname", F.when(F.col("dst_ip").isNotNull(), name))
            .withColumn("hostname_source", source))


# --- Actor as-of join ---------------------------------------------------------

def conn_actor(flows: DataFrame, connects: DataFrame, tolerance: float = ACTOR_TOLERANCE_SECONDS,
               bucket_seconds: float = 300.0) -> DataFrame:
    """Attribute each flow to the latest connect to the same (host, address, port)
    at most ``tolerance`` seconds earlier.

    A backward as-of join: flows and connects are unioned, sorted by time within
    (host, address, port, time bucket) and each flow takes the last connect
    before it. A connect is copied into the next bucket when it lies within the
    tolerance of the boundary, so buckets stay independent and a hot
    destination is spread over many tasks. ``flows`` needs ``ts, dst_ip,
    dst_port`` and the line key; adds ``actor_pid, actor_name, actor_gap``.
    """
    if tolerance > bucket_seconds:
        bucket_seconds = float(tolerance)
    b = F.lit(float(bucket_seconds))
    tol = F.lit(float(tolerance))
    flow_cols = flows.columns
    c = connects.filter(F.col("dst_ip").isNotNull() & F.col("dst_port").isNotNull()
                        & F.col("seconds").isNotNull()).select(
        "host_id", F.col("dst_ip").alias("_ip"), F.col("dst_port").alias("_port"),
        F.col("seconds").alias("_t"), F.lit(0).alias("_kind"),
        F.col("file_path").alias("_fp"), F.col("line_no").alias("_ln"),
        F.struct(F.col("seconds").alias("t"), "pid", "name").alias("_conn"),
        F.lit(None).cast(flows.select(F.struct(*flow_cols)).schema[0].dataType).alias("_flow"))
    c_bucket = F.floor(F.col("_t") / b)
    c = c.withColumn("_buckets", F.when(F.col("_t") >= (c_bucket + 1) * b - tol,
                                        F.array(c_bucket, c_bucket + 1)).otherwise(F.array(c_bucket)))
    c = c.withColumn("_bucket", F.explode("_buckets")).drop("_buckets")
    # Flows without an address, port or time share no partition with any
    # connect (connects without them are dropped above), so they pass through
    # unattributed without a second evaluation of ``flows``.
    f = flows.select("host_id", F.col("dst_ip").alias("_ip"), F.col("dst_port").alias("_port"),
                 F.col("ts").alias("_t"), F.lit(1).alias("_kind"),
                 F.col("file_path").alias("_fp"), F.col("line_no").alias("_ln"),
                 F.lit(None).cast(c.schema["_conn"].dataType).alias("_conn"),
                 F.struct(*flow_cols).alias("_flow"),
                 F.floor(F.col("ts") / b).alias("_bucket"))
    u = c.unionByName(f)
    w = (Window.partitionBy("host_id", "_ip", "_port", "_bucket")
         .orderBy("_t", "_kind", "_fp", "_ln")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    u = u.withColumn("_last", F.last("_conn", ignorenulls=True).over(w)).filter(F.col("_kind") == 1)
    gap = F.col("_t") - F.col("_last.t")
    hit = F.col("_last").isNotNull() & (gap >= 0) & (gap <= tol)
    matched = u.select("_flow.*",
                       F.when(hit, F.col("_last.pid")).alias("actor_pid"),
                       F.when(hit, F.coalesce(F.col("_last.name"),
                                              F.concat(F.lit("pid-"), F.col("_last.pid").cast("string"))))
                       .alias("actor_name"),
                       F.when(F.col("_last").isNotNull(), gap).alias("actor_gap"))
    return matched


# --- Point-in-time lineage ----------------------------------------------------

def _launch_key(prefix: str = "") -> F.Column:
    return F.struct(F.col(f"{prefix}seconds").alias("s"), F.col(f"{prefix}file_path").alias("f"),
                    F.col(f"{prefix}line_no").alias("l"))


def _versions(launches: DataFrame, partitions: int) -> DataFrame:
    """Every launch as a version of its pid, valid after its own key up to the next launch, in blocks of neighbours."""
    of_pid = Window.partitionBy("host_id", "pid").orderBy("vkey")
    return (launches.select("host_id", "pid", "ppid", "name", "binary", "cwd", "uid",
                            "file_path", "line_no", "seconds", _launch_key().alias("vkey"))
            .withColumn("vnext", F.lead("vkey").over(of_pid)).withColumn("at", F.row_number().over(of_pid) - 1)
            .select(F.col("host_id").alias("v_host"), F.col("pid").alias("v_pid"), F.expr(f"at div {VERSIONS_PER_BLOCK}").alias("v_block"),
                    (F.col("at") % VERSIONS_PER_BLOCK == 0).alias("v_first"), "vkey", "vnext",
                    F.struct(F.col("pid"), F.col("ppid"), F.col("uid"), F.col("name"), F.col("binary"),
                             F.col("cwd"), F.col("file_path"), F.col("line_no")).alias("anc"))
            .repartition(partitions, "v_host", "v_pid", "v_block"))


def _busy_pids(versions: DataFrame) -> DataFrame | None:
    """Where each block of a pid begins, for pids with more than one block; None when there are none."""
    starts = versions.where("v_first").groupBy(F.col("v_host").alias("b_host"), F.col("v_pid").alias("b_pid")).agg(
        F.sort_array(F.collect_list("vkey")).alias("starts")).where(F.size("starts") > 1)
    starts = stored(starts)
    return None if starts.isEmpty() else starts


def _hop(frontier: DataFrame, versions: DataFrame, busy: DataFrame | None, max_depth: int) -> DataFrame:
    """One step of the walk for rows still walking; finished rows pass unchanged.

    A launch is compared with one block of its parent pid's versions, found by the starts of the blocks.
    """
    pids = F.transform("lineage", lambda a: a["pid"])
    stop = (F.when(F.col("p").isNull() | (F.col("p") <= 0), F.lit("none"))
            .when(F.array_contains(pids, F.col("p")), F.lit("cycle"))
            .when(F.size("lineage") >= max_depth, F.lit("depth_limit")))
    fr = frontier.withColumn("stop_reason", F.coalesce(F.col("stop_reason"), stop))
    if busy is None:
        fr = fr.withColumn("block", F.lit(0).cast("bigint"))
    else:
        fr = fr.join(busy, (fr["host_id"] == busy["b_host"]) & (fr["p"] == busy["b_pid"]), "left")
        block = F.size(F.filter("starts", lambda start: start < F.col("key"))) - 1
        fr = fr.withColumn("block", F.when(F.col("starts").isNull(), 0).otherwise(block).cast("bigint"))
    cond = (fr["stop_reason"].isNull() & (fr["host_id"] == versions["v_host"]) & (fr["p"] == versions["v_pid"])
            & (fr["block"] == versions["v_block"])
            & (versions["vkey"] < fr["key"])
            & (versions["vnext"].isNull() | (fr["key"] <= versions["vnext"])))
    j = fr.join(versions, cond, "left")
    found = F.col("anc").isNotNull()
    return j.select(*LINE_KEY, "key",
                    F.when(found, F.col("anc.ppid")).otherwise(F.col("p")).alias("p"),
                    F.when(found, F.concat("lineage", F.array("anc"))).otherwise(F.col("lineage")).alias("lineage"),
                    F.when(found | F.col("stop_reason").isNotNull(), F.col("stop_reason"))
                    .otherwise(F.lit("none")).alias("stop_reason"))


def process_lineage(launches: DataFrame, max_depth: int = MAX_LINEAGE_DEPTH,
                    spark: SparkSession | None = None, starts: DataFrame | None = None,
                    hops_per_round: int = 8) -> DataFrame:
    """Ancestors of every launch, nearest first, as they were when it happened.

    ``launches`` needs ``host_id, file_path, line_no, seconds, pid, ppid, name,
    binary, cwd, uid``. Each launch of a pid is a *version* valid from its own
    order key (exclusive) to the next launch of that pid (inclusive); every hop
    looks up the version that covers the child's key, so a re-exec between two
    launches is seen correctly. The walk is a loop of frontier joins against
    the versions, hash-partitioned once by (host, pid, block): a pid that launches
    very often is cut into blocks of neighbouring versions, so its children meet
    few of them and it is spread over many tasks. A round chains
    ``hops_per_round`` joins and ends in a checkpoint to the shared checkpoint
    folder, which keeps the plan short and bounds the work a lost executor
    costs. Rows that stopped leave the frontier at the end of each round.

    ``starts`` optionally limits the walks to some launches (line key columns).
    Returns the line key with ``lineage`` (ancestor structs), ``lineage_pids``,
    ``lineage_names``, ``depth`` and ``stop_reason`` (none, cycle, depth_limit).
    """
    spark = spark or launches.sparkSession
    checkpoint_dir(spark)
    launches = launches.filter(F.col("seconds").isNotNull())
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    versions = _versions(launches, parts).checkpoint()
    busy = _busy_pids(versions)
    anc_type = versions.schema["anc"].dataType
    walkers = launches if starts is None else launches.join(starts.select(*LINE_KEY), LINE_KEY, "left_semi")
    frontier = walkers.select(*LINE_KEY, _launch_key().alias("key"), F.col("ppid").alias("p"),
                              F.array().cast(f"array<{anc_type.simpleString()}>").alias("lineage"),
                              F.lit(None).cast("string").alias("stop_reason"))
    finished = []
    hops = 0
    while True:
        for _ in range(hops_per_round):
            frontier = _hop(frontier, versions, busy, max_depth)
            hops += 1
        frontier = frontier.checkpoint()
        finished.append(frontier.filter(F.col("stop_reason").isNotNull()))
        frontier = frontier.filter(F.col("stop_reason").isNull())
        if hops > max_depth or frontier.isEmpty():
            break
    done = finished[0]
    for part in finished[1:]:
        done = done.unionByName(part)
    return done.select(*LINE_KEY, "lineage",
                       F.transform("lineage", lambda a: a["pid"]).alias("lineage_pids"),
                       F.transform("lineage", lambda a: a["name"]).alias("lineage_names"),
                       F.size("lineage").cast("bigint").alias("depth"), "stop_reason")


def latest_launches(launches: DataFrame) -> DataFrame:
    """Last launch of every (host, pid) in (seconds, file order), without lineage."""
    df = launches.filter(F.col("seconds").isNotNull()).select(
        "host_id", "pid", "ppid", "uid", "name", "binary", "argv", "seconds", "file_path", "line_no")
    return latest_per_key(df, ["host_id", "pid"], ["seconds", "file_path", "line_no"])


def process_catalog(launches: DataFrame, lineage: DataFrame | None = None) -> DataFrame:
    """Last launch of every (host, pid) in (seconds, file order), with the lineage it had then.

    Without ``lineage`` only the catalog's own launches are walked.
    """
    latest = latest_launches(launches)
    if lineage is None:
        lineage = process_lineage(launches, starts=latest)
    return latest.join(lineage.select(*LINE_KEY, "lineage_pids"), LINE_KEY, "left")


def merge_catalog(kept: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert newly landed launches into a stored catalog: the later launch wins per (host, pid)."""
    return latest_per_key(kept.unionByName(fresh), ["host_id", "pid"], ["seconds", "file_path", "line_no"])


# --- Backfills from the final catalog ------------------------------------------

def _catalog_side(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.col("host_id").alias("c_host"), F.col("pid").alias("c_pid"),
                          F.col("ppid").alias("c_ppid"), F.col("uid").alias("c_uid"),
                          F.col("name").alias("c_name"), F.col("binary").alias("c_binary"),
                          F.col("argv").alias("c_argv"), F.col("lineage_pids").alias("c_lineage"))


def file_process_backfill(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fill missing process details of file events from the final catalog of the same host and pid.

    The event's own ppid, uid, comm (kept whole as ``name``), binary and argv
    win; lineage always comes from the catalog, even from a later launch. An event without a pid keeps what it has.
    """
    c = _catalog_side(catalog)
    df = files.join(c, (files["host_id"] == c["c_host"]) & (files["pid"] == c["c_pid"]), "left")
    argv = F.when(F.size("argv") > 0, F.col("argv")).otherwise(F.coalesce("c_argv", F.col("argv")))
    return (df.withColumn("ppid", F.coalesce("ppid", "c_ppid"))
            .withColumn("uid", F.coalesce("uid", "c_uid"))
            .withColumn("name", F.coalesce("comm", "c_name"))
            .withColumn("binary", F.coalesce("binary", "c_binary"))
            .withColumn("argv", argv)
            .withColumn("cmd_line", N.command_line(F.col("argv")))
            .withColumn("lineage_pids", F.col("c_lineage"))
            .drop("c_host", "c_pid", "c_ppid", "c_uid", "c_name", "c_binary", "c_argv", "c_lineage", "comm"))


def connect_process_backfill(connects: DataFrame, catalog: DataFrame) -> DataFrame:
    """Connect rows named by their own comm (kept whole) or the catalog's name; binary likewise."""
    c = catalog.select(F.col("host_id").alias("c_host"), F.col("pid").alias("c_pid"),
                       F.col("name").alias("c_name"), F.col("binary").alias("c_binary"))
    df = connects.join(c, (connects["host_id"] == c["c_host"]) & (connects["pid"] == c["c_pid"]), "left")
    return (df.withColumn("name", F.coalesce("comm", "c_name"))
            .withColumn("binary", F.coalesce("binary", "c_binary"))
            .drop("c_host", "c_pid", "c_name", "c_binary", "comm"))
