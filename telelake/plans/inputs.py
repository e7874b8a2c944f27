"""Shared building blocks of the jobs: typed observations of one landing root.

Each function takes the session and the landing root (the folder holding the
landed tables) and returns a lazily planned DataFrame, so a job pulls in only
the logs it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telelake.operators import correlate as C
from telelake.operators import detect as D
from telelake.operators import observations as O
from telelake.session import stored
from telelake.sources import landing as L


def boots(spark: SparkSession, root: str) -> DataFrame:
    return L.boot_times(spark, root)


def flows(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Flow records with numeric ts and their metrics, or only some columns of them."""
    return O.flow_metrics(L.read_lines(spark, root, "zeek_conn"), columns=columns)


def dns(spark: SparkSession, root: str) -> DataFrame:
    return O.dns_records(L.read_lines(spark, root, "zeek_dns"))


def intervals(spark: SparkSession, root: str) -> DataFrame:
    return O.dns_answer_intervals(dns(spark, root))


def http(spark: SparkSession, root: str) -> DataFrame:
    return O.http_observations(L.read_lines(spark, root, "zeek_http"))


def tls(spark: SparkSession, root: str) -> DataFrame:
    return O.tls_observations(L.read_lines(spark, root, "zeek_ssl"))


def launches(spark: SparkSession, root: str) -> DataFrame:
    """Process descriptions with event time."""
    return O.process_descriptions(L.read_lines(spark, root, "ebpf_exec"), boots(spark, root))


def files(spark: SparkSession, root: str) -> DataFrame:
    """File operations with event time."""
    return O.file_operations(L.read_lines(spark, root, "ebpf_file"), boots(spark, root))


def connects(spark: SparkSession, root: str) -> DataFrame:
    return O.connect_observations(L.read_lines(spark, root, "ebpf_net"), boots(spark, root))


def lineage(spark: SparkSession, root: str, launch_df: DataFrame | None = None) -> DataFrame:
    return C.process_lineage(launch_df if launch_df is not None else launches(spark, root), spark=spark)


def catalog(spark: SparkSession, root: str, launch_df: DataFrame | None = None,
            lineage_df: DataFrame | None = None) -> DataFrame:
    """Final process catalog with lineage; walks only the catalog's launches unless given all walks."""
    launch_df = launch_df if launch_df is not None else launches(spark, root)
    return C.process_catalog(launch_df, lineage_df)


def names_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Final process catalog without lineage: enough to name processes."""
    return C.latest_launches(launches(spark, root))


def rule_lists(spark: SparkSession, root: str) -> DataFrame:
    return D.rule_lists(L.detection_rules(spark, root))


def flows_with_hostnames(spark: SparkSession, root: str, flow_df: DataFrame | None = None) -> DataFrame:
    """Flows with the DNS interval join, TLS and HTTP attachment and resolved hostname."""
    # Read twice by the DNS join, parsed once.
    f = stored(flow_df if flow_df is not None else flows(spark, root))
    named = C.conn_dns_hostname(f, intervals(spark, root))
    attached = C.attach_tls_http(named, C.latest_tls_per_uid(tls(spark, root)),
                                 C.latest_http_per_uid(http(spark, root)))
    return C.resolve_hostname(attached)


def actor_connects(spark: SparkSession, root: str, catalog_df: DataFrame | None = None) -> DataFrame:
    """Socket connects named from their own comm or the final process catalog."""
    cat = catalog_df if catalog_df is not None else names_catalog(spark, root)
    return C.connect_process_backfill(connects(spark, root), cat)


def network_activity(spark: SparkSession, root: str, catalog_df: DataFrame | None = None,
                     flow_df: DataFrame | None = None) -> DataFrame:
    """The fully enriched flow table (one row per accepted flow record)."""
    named = flows_with_hostnames(spark, root, flow_df)
    return C.conn_actor(named, actor_connects(spark, root, catalog_df))


NETWORK_COLUMNS = ["host_id", "file_path", "line_no", "time", "date", "uid", "src_ip", "src_port", "dst_ip",
                   "dst_port", "protocol_name", "direction_id", "bytes_out", "bytes_in", "bytes",
                   "packets_out", "packets_in", "packets", "duration", "end_time", "hostname",
                   "tls_server_name", "http_host", "actor_pid", "actor_name"]


# What the enrichment joins compare.
JOINED_COLUMNS = [*L.LINE_KEY, "ts", "uid_key", "src_ip", "dst_ip", "dst_port"]


def network_table(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Flat columns of the network activity table, or some of them; nothing else of the flows takes part in its joins."""
    columns = columns or NETWORK_COLUMNS
    own = [c for c in columns if c not in ENRICHED_COLUMNS and c not in JOINED_COLUMNS]
    return network_activity(spark, root, flow_df=flows(spark, root, [*JOINED_COLUMNS, *own])).select(*columns)


def backfilled_files(spark: SparkSession, root: str, catalog_df: DataFrame | None = None) -> DataFrame:
    cat = catalog_df if catalog_df is not None else catalog(spark, root)
    return C.file_process_backfill(files(spark, root).where("pid is not null"), cat)


def first_seen(spark: SparkSession, root: str) -> DataFrame:
    # Names and each host's latest time are read from the records several times, parsed once.
    return D.dns_first_seen(stored(dns(spark, root).select(*L.LINE_KEY, "seconds", "query")))


def with_time(df: DataFrame) -> DataFrame:
    return df.filter(F.col("time").isNotNull())


def exits(spark: SparkSession, root: str) -> DataFrame:
    """Process exits with a pid and event time."""
    return O.exit_records(L.read_lines(spark, root, "ebpf_exit"), boots(spark, root))


def network_flow_columns(spark: SparkSession, root: str) -> DataFrame:
    """The network activity table's own flow columns, without the enrichment joins.

    Enrichment adds hostname and actor columns but never adds or removes a
    flow, so reports that only need flow columns (time, date, addresses,
    ports, bytes) read the flows directly and skip the DNS, TLS, HTTP and
    socket joins.
    """
    return flows(spark, root, [c for c in NETWORK_COLUMNS if c not in ENRICHED_COLUMNS])


ENRICHED_COLUMNS = ["hostname", "tls_server_name", "http_host", "actor_pid", "actor_name"]
