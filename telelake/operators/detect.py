"""Detection rules: rule lists, the agent process tree, sensitive file reads and
DNS coverage drift, wrapped as findings.

Rule lists are configuration: a table of a few dozen entries that does not
grow with the telemetry. They are validated, read once (refusing more than
``MAX_RULE_ENTRIES``) and shipped with the plan as array literals, so matching
runs as plain expressions inside each task with no join.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telelake.functions import names as N
from telelake.functions.fields import strip
from telelake.functions.net import dns_name
from telelake.operators.running import running
from telelake.sources.landing import LINE_KEY

CHILD_ALLOWLIST = "child_allowlist"
READER_ALLOWLIST = "reader_allowlist"
SENSITIVE_FRAGMENT = "sensitive_fragment"
AGENT_MARKER = "agent_marker"
WATCHED_CWD_PREFIX = "watched_cwd_prefix"

# Finding rules: uid and severity of each detection.
DNS_DRIFT_RULE = "gold_dns_names_not_covered"
UNEXPECTED_CHILD_RULE = "gold_unexpected_child_process"
SENSITIVE_READ_RULE = "gold_sensitive_file_read"
SEVERITY_LOW = 2
SEVERITY_MEDIUM = 3

RULE_TITLES = {
    DNS_DRIFT_RULE: "Host looked up names that its earlier lookups do not cover",
    UNEXPECTED_CHILD_RULE: "Coding agent started a program that is not on its allowlist",
    SENSITIVE_READ_RULE: "Program that is not on the allowlist read a sensitive file",
}


def rule_lists(rules: DataFrame) -> DataFrame:
    """Normalised distinct entries per list; a blank entry fails the job.

    Entries are stripped, and lowercased except cwd prefixes, which keep case.
    """
    entry = strip(F.col("entry"))
    normalised = F.when(F.col("list_name") == F.lit(WATCHED_CWD_PREFIX), entry).otherwise(F.lower(entry))
    checked = F.when(entry.isNull() | (entry == F.lit("")),
                     F.raise_error(F.concat(F.lit("blank entry in rule list "), F.col("list_name"))).cast("string")
                     ).otherwise(normalised)
    return rules.select("list_name", checked.alias("entry")).distinct()


def rule_values(lists: DataFrame) -> dict[str, list[str]]:
    """Entries of every list, sorted; they are configuration and may be of any length."""
    rows = lists.collect()
    out: dict[str, list[str]] = {}
    for r in rows:
        out.setdefault(r["list_name"], []).append(r["entry"])
    return {k: sorted(set(v)) for k, v in out.items()}


def rule_array(lists: DataFrame | dict[str, list[str]], name: str) -> Column:
    """One list's entries, sorted, as an array literal."""
    values = rule_values(lists) if isinstance(lists, DataFrame) else lists
    entries = values.get(name, [])
    if not entries:
        return F.array().cast("array<string>")
    # One JSON literal, folded once when the query is planned, however long the list is.
    return F.from_json(F.lit(json.dumps(entries)), "array<string>")


def _marked(name: Column, binary: Column, cwd: Column, argv: Column | None,
            markers: Column, prefixes: Column) -> Column:
    fields_ = [F.lower(name), F.lower(binary)]

    def hit(m: Column) -> Column:
        cond = F.lit(False)
        for f in fields_:
            cond = cond | F.coalesce(f.contains(m), F.lit(False))
        if argv is not None:
            cond = cond | F.exists(argv, lambda t: F.lower(t).contains(m))
        return cond

    by_marker = F.exists(markers, hit)
    by_cwd = F.exists(prefixes, lambda p: F.coalesce(cwd.startswith(p), F.lit(False)))
    return by_marker | by_cwd


def agent_tree(launches: DataFrame, lineage: DataFrame, lists) -> DataFrame:
    """Flag launches in the agent tree: the launch or any recorded ancestor is marked.

    ``launches`` are process descriptions; ``lineage`` carries the ancestors
    (name, binary, cwd; ancestors have no argv).
    """
    values = rule_values(lists) if isinstance(lists, DataFrame) else lists
    markers = rule_array(values, AGENT_MARKER)
    prefixes = rule_array(values, WATCHED_CWD_PREFIX)
    df = launches.join(lineage.select(*LINE_KEY, "lineage", "lineage_pids"), LINE_KEY, "left")
    self_marked = _marked(F.col("name"), F.col("binary"), F.col("cwd"), F.col("argv"), markers, prefixes)
    anc_marked = F.exists(F.coalesce(F.col("lineage"), F.array()),
                          lambda a: _marked(a["name"], a["binary"], a["cwd"], None, markers, prefixes))
    return df.withColumn("in_agent_tree", F.coalesce(self_marked | anc_marked, F.lit(False)))


def tree_roots(launches: DataFrame, lineage: DataFrame, lists) -> DataFrame:
    """Launches of the agent tree with ``root_file, root_line`` of the farthest marked entry among them and their ancestors."""
    values = rule_values(lists) if isinstance(lists, DataFrame) else lists
    markers, prefixes = rule_array(values, AGENT_MARKER), rule_array(values, WATCHED_CWD_PREFIX)
    marked = F.filter("lineage", lambda a: F.coalesce(_marked(a["name"], a["binary"], a["cwd"], None, markers, prefixes), F.lit(False)))
    root = F.coalesce(F.try_element_at(marked, F.lit(-1)).getField("file_path"), F.col("file_path"))
    line = F.coalesce(F.try_element_at(marked, F.lit(-1)).getField("line_no"), F.col("line_no"))
    return agent_tree(launches, lineage, values).where("in_agent_tree").withColumns({"root_file": root, "root_line": line})


def unexpected_child_findings(tree: DataFrame, lists) -> DataFrame:
    """Launches inside the agent tree whose program is not on the child allowlist."""
    allow = rule_array(lists, CHILD_ALLOWLIST)
    label = N.process_label(F.col("name"), F.col("binary"), F.col("argv"))
    df = tree.filter("in_agent_tree").withColumn("process_label", label)
    df = df.filter((F.col("process_label") != F.lit("")) & ~F.array_contains(allow, F.col("process_label")))
    return df.select(*LINE_KEY, "time",
                     F.lit(UNEXPECTED_CHILD_RULE).alias("rule_uid"),
                     F.lit(SEVERITY_MEDIUM).cast("bigint").alias("severity_id"),
                     "pid", "ppid", "uid", "binary", "argv",
                     F.coalesce("lineage_pids", F.array().cast("array<bigint>")).alias("lineage_pids"),
                     "process_label", "cwd", "cmd_line", "lineage")


def sensitive_file_events(files: DataFrame, lists) -> DataFrame:
    """File events whose lowercased path contains a sensitive fragment (plain substring)."""
    fragments = rule_array(lists, SENSITIVE_FRAGMENT)
    low = F.lower(F.col("path"))
    matched = F.array_min(F.filter(fragments, lambda f: low.contains(f)))
    return files.withColumn("fragment", matched).filter(F.col("fragment").isNotNull())


def sensitive_read_findings(events: DataFrame, lists) -> DataFrame:
    """Reads of sensitive files by labels outside the reader allowlist; an empty label is flagged.

    ``events`` are sensitive file events already backfilled from the catalog.
    """
    allow = rule_array(lists, READER_ALLOWLIST)
    label = N.process_label(F.col("name"), F.col("binary"), F.col("argv"))
    df = (events.filter(F.array_contains("operations", "read"))
          .withColumn("process_label", label)
          .filter(~F.array_contains(allow, F.col("process_label"))))
    return df.select(*LINE_KEY, "time",
                     F.lit(SENSITIVE_READ_RULE).alias("rule_uid"),
                     F.lit(SEVERITY_MEDIUM).cast("bigint").alias("severity_id"),
                     "pid", "ppid", "uid", "binary", "path", "open_flags", "operations", "process_label",
                     "name", "cmd_line", "lineage_pids", "seconds")


# --- DNS coverage drift -----------------------------------------------------------

def dns_first_seen(dns: DataFrame) -> DataFrame:
    """Distinct normalised names per host in first-seen file order, with the host's latest DNS time.

    ``dns`` is the typed DNS records (valid time). Names are numbered over ranges of their
    sorted first sightings, so a host may have any share of them.
    """
    named = dns.withColumn("name", dns_name(F.col("query")))
    latest = dns.groupBy("host_id").agg(
        (F.max("seconds") * F.lit(1000.0)).try_cast("bigint").alias("latest_time"))
    first = (named.filter(F.col("name").isNotNull() & (F.col("name") != F.lit("")))
             .groupBy("host_id", "name")
             .agg(F.min(F.struct("file_path", "line_no")).alias("first")))
    ranked = running(first, ["host_id"], ["first"], sums={"rank": F.lit(1)})
    return (ranked.join(latest, "host_id")
            .select("host_id", "name", F.col("first.file_path").alias("first_file"),
                    F.col("first.line_no").alias("first_line"), "rank", "latest_time"))


def _parent_suffixes(name: Column) -> Column:
    """Every proper parent domain of a name: ``a.b.c`` gives ``b.c`` and ``c``."""
    labels = F.split(name, r"\.")
    n = F.size(labels)
    return F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                       lambda i: F.array_join(F.slice(labels, i + 1, n), "."))


def dns_uncovered_names(first_seen: DataFrame) -> DataFrame:
    """Mark names that no earlier-seen name of the host covers as itself or a parent domain.

    Each name is exploded into its parent suffixes and equi-joined with the
    host's names on (host, suffix): one row per (name, suffix) and at most one
    partner each, so no pairs of names are ever formed.
    """
    names = first_seen.select("host_id", "name", "rank")
    suffixes = (names.filter(F.size(F.split("name", r"\.")) > 1)
                .select("host_id", F.col("name").alias("child"), F.col("rank").alias("child_rank"),
                        F.explode(_parent_suffixes(F.col("name"))).alias("suffix")))
    parents = names.select(F.col("host_id").alias("p_host"), F.col("name").alias("p_name"),
                           F.col("rank").alias("p_rank"))
    covered = (suffixes.join(parents, (suffixes["host_id"] == parents["p_host"])
                             & (suffixes["suffix"] == parents["p_name"])
                             & (parents["p_rank"] < suffixes["child_rank"]), "left_semi")
               .select("host_id", F.col("child").alias("name")).distinct()
               .withColumn("covered", F.lit(True)))
    out = names.join(covered, ["host_id", "name"], "left")
    is_new = (F.col("rank") > 1) & F.col("covered").isNull()
    return out.select("host_id", "name", "rank", is_new.alias("is_new"))


def dns_drift_findings(first_seen: DataFrame, uncovered: DataFrame) -> DataFrame:
    """At most one finding per host listing its new and covered names in first-seen order.

    The finding holds all of a host's names in one row, bounded by the host's
    distinct DNS names; the row-per-name form is :func:`dns_uncovered_names`.
    """
    latest = first_seen.select("host_id", "latest_time").distinct()
    grouped = uncovered.groupBy("host_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("is_new"), F.struct("rank", "name")))).alias("new"),
        F.sort_array(F.collect_list(F.when(~F.col("is_new"), F.struct("rank", "name")))).alias("old"))
    df = grouped.filter(F.size("new") > 0).join(latest, "host_id")
    return df.select("host_id", F.col("latest_time").alias("time"),
                     F.lit(DNS_DRIFT_RULE).alias("rule_uid"),
                     F.lit(SEVERITY_LOW).cast("bigint").alias("severity_id"),
                     F.transform("new", lambda s: s["name"]).alias("new_dns_names"),
                     F.transform("old", lambda s: s["name"]).alias("existing_dns_names"),
                     F.size("new").cast("bigint").alias("new_dns_name_count"))
