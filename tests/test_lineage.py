"""Ancestors of launches against a plain walk over made-up launches."""

import numpy as np

from telelake.operators import correlate as C

SCHEMA = ("host_id string, file_path string, line_no bigint, seconds double, pid bigint, ppid bigint, name string, binary string, "
          "cwd string, uid bigint")


def by_hand(launches):
    """For each launch, the line numbers of its ancestors as they were when it happened, and why the walk ended."""
    versions = {}
    for r in sorted(launches, key=lambda r: (r[3], r[1], r[2])):
        versions.setdefault(r[4], []).append(r)
    out = {}
    for r in launches:
        pid, found, listed = r[5], [], []
        while pid and pid > 0 and pid not in listed and len(found) < C.MAX_LINEAGE_DEPTH:
            before = [v for v in versions.get(pid, []) if (v[3], v[1], v[2]) < (r[3], r[1], r[2])]
            if not before:
                pid = None
                break
            found.append(before[-1][2])
            listed.append(pid)
            pid = before[-1][5]
        out[r[2]] = (found, "none" if not pid or pid <= 0 else "cycle" if pid in listed else "depth_limit")
    return out


def test_walks_equal_a_plain_search(spark):
    rng = np.random.default_rng(6)
    rows = [("h", "f", n, float(t), int(pid), int(ppid), f"p{pid}", None, None, 0)
            for n, (t, pid, ppid) in enumerate(zip(rng.integers(0, 400, 600), rng.integers(1, 40, 600), rng.integers(0, 40, 600), strict=True))]
    # One pid that launches all the time and has many children, and a chain deeper than the limit.
    rows += [("h", "f", 1000 + n, 500.0 + n // 3, 77 if n % 2 else 1000 + n, 77, "busy", None, None, 0) for n in range(900)]
    rows += [("h", "f", 3000 + n, 2000.0 + n, 5000 + n, 4999 + n, "deep", None, None, 0) for n in range(40)]
    launches = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = {r["line_no"]: ([a["line_no"] for a in r["lineage"]], r["stop_reason"]) for r in C.process_lineage(launches).collect()}
    want = by_hand(rows)
    assert {reason for _, reason in want.values()} == {"none", "cycle", "depth_limit"}
    assert found == want
