"""Streaming jobs: results after stops, restarts and repeated landed blocks equal the batch jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import rows
from telelake.plans import queries
from telelake.sources import landing as L
from telelake.streaming import ingest as S


def land(spark, src_root, dst_root, log, part, fraction_filter):
    """Land a slice of a test table as one more file of the log's folder."""
    (L.read_lines(spark, src_root, log).filter(fraction_filter).coalesce(1)
     .write.mode("overwrite").parquet(os.path.join(dst_root, log, f"part-{part}")))


def landing_in_three_steps(spark, small_root, root, logs, steps=None):
    """Landing folders filled in three steps; by default the third repeats a block of the first."""
    if steps is None:
        first = F.col("line_no") % 3 == 0
        second = F.col("line_no") % 3 != 0
        repeat = (F.col("line_no") % 3 == 0) & (F.col("line_no") % 2 == 0)
        steps = [first, second, repeat]
    for name in ["host_inventory", "detection_rules"]:
        L.read_table(spark, small_root, name).write.parquet(os.path.join(root, name))
    return [(lambda i=i: [land(spark, small_root, root, log, i, steps[i]) for log in logs]) for i in range(3)]


def test_hourly_traffic_stream_counts_each_line_once(spark, small_root, tmp_path):
    root, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    # Files land day by day, so records are late by at most the two-day tolerance;
    # the last delivery repeats the previous one.
    day = L.file_date(F.col("file_path"))
    early = day <= F.lit("2026-03-08").cast("date")
    steps = [early, ~early, ~early]
    steps = landing_in_three_steps(spark, small_root, root, ["zeek_conn"], steps)
    for step in steps:
        step()
        S.hourly_traffic_stream(spark, root, out, ck)
    got = rows(S.hourly_traffic(spark, out))
    flows = queries.flow_metrics(spark, small_root)
    want = (flows.groupBy("host_id", F.date_trunc("hour", F.timestamp_millis("time")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("flows"),
                 F.sum(F.coalesce("bytes_out", F.lit(0))).alias("bytes_out"),
                 F.sum(F.coalesce("bytes_in", F.lit(0))).alias("bytes_in")))
    assert got == rows(want)


def test_dns_drift_stream_keeps_baseline(spark, small_root, tmp_path):
    root, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    steps = landing_in_three_steps(spark, small_root, root, ["zeek_dns"])
    for step in steps:
        step()
        S.dns_drift_stream(spark, root, out, ck)
    baseline = spark.read.parquet(os.path.join(out, "baseline"))
    findings = spark.read.parquet(os.path.join(out, "findings"))
    # Every distinct name enters the baseline exactly once, whatever the batches.
    all_names = queries.dns_first_seen(spark, small_root).select("host_id", "name")
    assert rows(baseline.select("host_id", "name")) == rows(all_names)
    assert findings.count() == findings.select("host_id", "name").distinct().count()


def test_scope_stream_survives_restarts(spark, small_root, tmp_path):
    from telelake.plans import queries as Q

    root = str(tmp_path / "landing")
    day = L.file_date(F.col("file_path"))
    early = day <= F.lit("2026-03-08").cast("date")
    logs = ["ebpf_exec", "ebpf_exit", "ebpf_file"]
    steps = landing_in_three_steps(spark, small_root, root, logs, [early, ~early, ~early])
    for kind, with_files, batch in [("launch", False, Q.scope_process_tree), ("file", True, Q.scope_file_events)]:
        out, ck = str(tmp_path / f"out-{kind}"), str(tmp_path / f"ck-{kind}")
        for step in steps:
            step()
            S.scope_stream(spark, root, out, ck, with_files=with_files)
        key = ["host_id", "file_path", "line_no"]
        got = rows(spark.read.parquet(out).select(*key))
        assert got == rows(batch(spark, small_root).select(*key))


def test_failed_batch_keeps_its_findings_when_replayed(spark, small_root, tmp_path, monkeypatch):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    root = str(tmp_path / "landing")
    whole = F.lit(True)
    landing_in_three_steps(spark, small_root, root, ["ebpf_exec"], [whole, whole, whole])[0]()

    def fail(*args, **kwargs):
        raise RuntimeError("stopped midway")

    with monkeypatch.context() as patch:
        patch.setattr(S.C, "process_lineage", fail)
        with pytest.raises(Exception, match="stopped midway"):
            S.unexpected_child_stream(spark, root, out, ck)
    S.unexpected_child_stream(spark, root, out, ck)
    key = ["host_id", "file_path", "line_no"]
    want = rows(queries.unexpected_child_findings(spark, small_root).select(*key))
    assert want and rows(spark.read.parquet(os.path.join(out, "findings")).select(*key)) == want
