"""Event tables, findings and the process catalog as written by their jobs, from a few made-up log lines."""

import json

import pytest

from telelake.plans import bronze, queries
from telelake.sources import lake as tables
from telelake.sources.landing import LINE_SCHEMA

LOGS = ["zeek_conn", "zeek_dns", "zeek_http", "zeek_ssl", "ebpf_exec", "ebpf_file", "ebpf_net"]
START = 1772409600  # 2026-03-02 00:00 UTC
RULES = [("child_allowlist", "git"), ("reader_allowlist", "sshd"), ("sensitive_fragment", "/.ssh/"), ("agent_marker", "codeagent"),
         ("watched_cwd_prefix", "/nowhere")]

# Made-up activity: an agent starts a shell, the shell starts curl and git, and curl reads a key.
RECORDS = {
    "zeek_conn": [{"ts": START + 5, "uid": "C1", "id.orig_h": "10.0.0.1", "id.orig_p": 5, "id.resp_h": "10.0.0.2", "id.resp_p": 443,
                   "proto": "TCP", "orig_bytes": 10, "resp_bytes": 5, "history": "Sh"}],
    "zeek_ssl": [{"ts": START + 5, "uid": "C1", "server_name": "Site.Example."}],
    "ebpf_exec": [{"time": START + 1, "pid": 10, "ppid": 1, "binary": "/bin/codeagent", "argv": ["codeagent"]},
                  {"time": START + 2, "pid": 11, "ppid": 10, "binary": "/bin/git", "argv": ["git", "pull"]},
                  {"time": START + 3, "pid": 12, "ppid": 11, "binary": "/bin/curl", "argv": ["curl", "x y"], "cwd": "/tmp"}],
    "ebpf_file": [{"time": START + 4, "pid": 12, "path": "/home/u/.ssh/key", "flags": "O_RDONLY"}],
}


def landing(spark, root, records):
    for log in LOGS:
        rows = [("h", f"/landing/h/{log}/2026-03-02.jsonl", n, r if isinstance(r, str) else json.dumps(r))
                for n, r in enumerate(records.get(log, []), 1)]
        spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(f"{root}/{log}.parquet")
    spark.createDataFrame([("h", "h.example", None)], "host_id string, hostname string, boot_time double").write.parquet(
        f"{root}/host_inventory.parquet")
    spark.createDataFrame(RULES, "list_name string, entry string").write.parquet(f"{root}/detection_rules.parquet")
    return str(root)


@pytest.fixture(scope="module")
def busy(spark, tmp_path_factory):
    return landing(spark, tmp_path_factory.mktemp("busy"), RECORDS)


@pytest.fixture(scope="module")
def idle(spark, tmp_path_factory):
    return landing(spark, tmp_path_factory.mktemp("idle"), {})


def test_rejected_lines_fail_the_run_or_are_set_aside(spark, tmp_path):
    root = landing(spark, tmp_path / "landed", {"zeek_dns": ["{torn", json.dumps({"ts": 1})]})
    lines = bronze.validated_lines(spark, root)
    with pytest.raises(bronze.RejectedLines):
        bronze.quarantine(lines, str(tmp_path))
    assert tables.scan_table(spark, str(tmp_path), bronze.QUARANTINE) is None
    for _ in range(2):
        bronze.quarantine(lines, str(tmp_path), quarantine_mode=True)
    kept = tables.scan_table(spark, str(tmp_path), bronze.QUARANTINE).collect()
    assert [(r["log"], r["line_no"], r["reason"], r["line"]) for r in kept] == [("zeek_dns", 1, "not_object", "{torn")]


def test_the_catalog_takes_up_later_launches(spark, busy, tmp_path):
    later = {"ebpf_exec": [{"time": START + 9, "pid": 12, "ppid": 1, "binary": "/bin/vi"}]}
    spark.conf.set(tables.LAKE_ROOT_SETTING, str(tmp_path / "lake"))
    try:
        queries.process_catalog(spark, busy).collect()
        found = {r["pid"]: r["binary"] for r in queries.process_catalog(spark, landing(spark, tmp_path / "later", later)).collect()}
    finally:
        spark.conf.unset(tables.LAKE_ROOT_SETTING)
    assert found == {10: "/bin/codeagent", 11: "/bin/git", 12: "/bin/vi"}


def test_leftovers_are_dealt_out_before_copies_are_dropped(spark, busy):
    found = bronze.event_leftovers(spark, busy)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # From the bottom up: no aggregate or sort stands between an input file and its exchange.
    for part in plan.split("Scan ")[:-1]:
        below = part[part.rindex("Exchange"):]
        assert "Aggregate" not in below and "Sort" not in below
    assert ("zeek_conn", ("history",), '{"history":"Sh"}') in {(r["log"], tuple(r["keys"]), r["leftovers"]) for r in found.collect()}
