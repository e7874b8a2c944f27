"""The continuous network activity table equals the batch job, in whatever order the logs land."""

import pytest
from pyspark.sql import functions as F

from conftest import rows
from telelake.plans import inputs as I
from telelake.streaming import network as N
from test_streams import land, landing_in_three_steps


@pytest.mark.parametrize("order", [
    [["zeek_conn", "ebpf_net"], ["zeek_dns", "zeek_ssl"], ["zeek_http", "ebpf_exec"]],
    [["ebpf_exec", "zeek_dns"], ["zeek_http", "zeek_ssl", "ebpf_net"], ["zeek_conn"]]])
def test_late_records_change_stored_flows(spark, small_root, tmp_path, order):
    root, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    landing_in_three_steps(spark, small_root, root, [])
    for log in N.LOGS:  # a first file of every log, so that all streams can start; half of it comes again later
        land(spark, small_root, root, log, "first", F.col("line_no") % 5 == 0)
    N.network_activity_stream(spark, root, out, checkpoint)
    early = rows(N.current_activity(spark, out).select("hostname", "actor_name").na.fill(""))
    for logs in order:
        for log in logs:
            land(spark, small_root, root, log, "rest", (F.col("line_no") % 5 != 0) | (F.col("line_no") % 2 == 0))
        N.network_activity_stream(spark, root, out, checkpoint)
    found, want = (df.na.fill("").na.fill(-1) for df in (N.current_activity(spark, out), I.network_table(spark, small_root)))
    assert len(early) < want.count() and rows(found) == rows(want)
    assert want.where("hostname <> ''").count() and want.where("actor_name <> ''").count()


def test_the_first_batch_searches_no_earlier_flows(spark, small_root, tmp_path, monkeypatch):
    searched, search = [], N._touched
    monkeypatch.setattr(N, "_touched", lambda *tables: searched.append(1) or search(*tables))
    N.network_activity_stream(spark, small_root, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert not searched and N.current_activity(spark, str(tmp_path / "out")).count() == I.flows(spark, small_root).count()
