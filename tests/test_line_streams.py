"""Streams of landed lines: stopped, restarted and fed with repeated blocks, they hold the rows of the batch jobs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import rows
from telelake.plans import bronze, streams
from telelake.streaming import lines as SL
from test_streams import landing_in_three_steps

COLUMNS = {"agent_audit": streams.AUDIT_COLUMNS, "runtime_logs": streams.RUNTIME_COLUMNS}


def test_ranges_join_when_gaps_fill():
    ranges = SL.merged(np.zeros((0, 2), np.int64), np.array([5, 1, 2, 9]))
    assert ranges.tolist() == [[1, 2], [5, 5], [9, 9]]
    assert SL.merged(ranges, np.array([4, 3, 8])).tolist() == [[1, 5], [8, 9]]


@pytest.mark.parametrize(("log", "job", "batch"), [
    ("agent_audit", SL.route_audit_stream, bronze.route_audit_lines), ("runtime_logs", SL.runtime_stream, bronze.merge_runtime_logs)])
def test_every_line_comes_once(spark, small_root, tmp_path, log, job, batch):
    root, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    whole = F.lit(True)
    for step in landing_in_three_steps(spark, small_root, root, [log], [F.col("line_no") % 3 == 0, whole, F.col("line_no") % 2 == 0]):
        step()
        job(spark, root, out, checkpoint)
    job(spark, root, out, checkpoint)
    want = batch(spark, small_root)
    found = spark.read.schema(COLUMNS[log]).parquet(out).select(*want.columns)
    assert want.count() > 20 and rows(found.na.fill("").na.fill(0)) == rows(want.na.fill("").na.fill(0))


def test_routes_lie_in_their_own_partitions(spark, small_root, tmp_path):
    out = tmp_path / "out"
    SL.route_audit_stream(spark, small_root, str(out), str(tmp_path / "checkpoint"))
    want = {f"stream={r['stream']}" for r in bronze.route_audit_lines(spark, small_root).select("stream").distinct().collect()}
    assert {p.name for p in out.iterdir() if p.name.startswith("stream=")} == want
