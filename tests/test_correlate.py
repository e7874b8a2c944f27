"""Correlation joins against brute-force searches over every candidate pair of a small landing."""

from __future__ import annotations

import os

import pytest

from telelake.plans import inputs as I
from telelake.operators import correlate as C
from telelake.plans import queries as Q


def best(cands, order):
    return max(cands, key=order) if cands else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_conn_dns_hostname_matches_search(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    flows = I.flows(spark, root).select("host_id", "file_path", "line_no", "ts", "src_ip", "dst_ip").collect()
    answers = Q.dns_answer_intervals(spark, root).collect()
    by_key: dict[tuple, list] = {}
    for a in answers:
        by_key.setdefault((a["host_id"], a["client"], a["answer"]), []).append(a)
    want = {}
    for f in flows:
        cands = [a for a in by_key.get((f["host_id"], f["src_ip"], f["dst_ip"]), [])
                 if a["start"] <= f["ts"] <= a["expiry"]]
        hit = best(cands, lambda a: (a["start"], a["file_path"], a["line_no"]))
        want[(f["host_id"], f["file_path"], f["line_no"])] = hit["query"] if hit else None
    got = {(r[0], r[1], r[2]): r[3] for r in Q.conn_dns_hostname(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_conn_actor_matches_search(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    flows = I.flows(spark, root).select("host_id", "file_path", "line_no", "ts", "dst_ip", "dst_port").collect()
    connects = Q.connect_process_backfill(spark, root).collect()
    by_key: dict[tuple, list] = {}
    for c in connects:
        by_key.setdefault((c["host_id"], c["dst_ip"], c["dst_port"]), []).append(c)
    want = {}
    for f in flows:
        cands = [c for c in by_key.get((f["host_id"], f["dst_ip"], f["dst_port"]), [])
                 if c["seconds"] is not None and 0 <= f["ts"] - c["seconds"] <= 10]
        hit = best(cands, lambda c: (c["seconds"], c["file_path"], c["line_no"]))
        key = (f["host_id"], f["file_path"], f["line_no"])
        if hit is None:
            want[key] = (None, None)
        else:
            want[key] = (hit["pid"], hit["name"] if hit["name"] is not None else f"pid-{hit['pid']}")
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in Q.conn_actor(spark, root).collect()}
    assert got == want


def test_a_flow_takes_the_newest_answer_that_still_holds(spark):
    key = "host_id string, file_path string, line_no bigint"
    flows = spark.createDataFrame([("h", "c", 1, 1000.0, "a", "b"), ("h", "c", 2, 1300.0, "a", "b"), ("h", "c", 3, 5000.0, "a", "b"),
                                   ("h", "c", 4, 1000.0, None, "b")], f"{key}, ts double, src_ip string, dst_ip string")
    answers = spark.createDataFrame([("h", "d", 1, "a", "b", "long", 100.0, 4000.0), ("h", "d", 2, "a", "b", "short", 900.0, 1100.0),
                                     ("h", "d", 3, "a", "b", "later", 1200.1, 1200.2)],
                                    f"{key}, client string, answer string, query string, start double, expiry double")
    named = C.conn_dns_hostname(flows, answers)
    assert sorted((r["line_no"], r["dns_hostname"] or "") for r in named.collect()) == [(1, "short"), (2, "long"), (3, ""), (4, "")]
    # Flows carry whole records; sorting them once more to group the join's rows costs more than the join.
    plan = named._jdf.queryExecution().optimizedPlan().toString()
    assert "any_value" not in plan
