"""Agent-tree scoping: the join fixpoint against a plain in-order replay of each host."""

from __future__ import annotations

import os

import pytest

from conftest import rows
from telelake.operators import scope as S
from telelake.plans import inputs as I
from telelake.plans import queries as Q


def replay(launches, exits, files, seeds, comms, emit):
    """The tracking rule as a sequential replay, one host at a time."""
    events = []
    for r in launches:
        if r["seconds"] is not None:
            events.append((r["host_id"], r["seconds"], 0, r["file_path"], r["line_no"], r))
    for r in exits:
        events.append((r["host_id"], r["seconds"], 2, r["file_path"], r["line_no"], r))
    for r in files:
        if r["seconds"] is not None and r["pid"] is not None:
            events.append((r["host_id"], r["seconds"], 1, r["file_path"], r["line_no"], r))
    events.sort(key=lambda e: e[:5])
    tracked: dict[str, set] = {}
    kept = set()
    for host, _, kind, fp, ln, r in events:
        t = tracked.setdefault(host, set())
        if kind == 0:
            if (r["binary"] in seeds or r["comm"] in comms or r["pid"] in t
                    or (r["ppid"] is not None and r["ppid"] in t)):
                t.add(r["pid"])
                if emit == 0:
                    kept.add((host, fp, ln))
        elif kind == 2:
            t.discard(r["pid"])
        elif emit == 1 and r["pid"] in t:
            kept.add((host, fp, ln))
    return kept


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scope_matches_replay(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    launches = [r.asDict() for r in I.launches(spark, root).collect()]
    exits = [r.asDict() for r in I.exits(spark, root).collect()]
    files = [r.asDict() for r in I.files(spark, root).select("host_id", "file_path", "line_no", "pid",
                                                             "seconds").collect()]
    seeds = set(S.DEFAULT_SEEDS)
    got = {(r[0], r[1], r[2]) for r in Q.scope_process_tree(spark, root).collect()}
    assert got == replay(launches, exits, [], seeds, set(), 0)
    got = {(r[0], r[1], r[2]) for r in Q.scope_file_events(spark, root).collect()}
    assert got == replay(launches, exits, files, seeds, set(S.comm_seeds(S.DEFAULT_SEEDS)), 1)


LAUNCH_SCHEMA = ("host_id string, file_path string, line_no bigint, pid bigint, ppid bigint, binary string, "
                 "comm string, seconds double")
EXIT_SCHEMA = "host_id string, file_path string, line_no bigint, pid bigint, seconds double"
FILE_SCHEMA = "host_id string, file_path string, line_no bigint, pid bigint, activity_name string, path string, " \
              "seconds double"


def test_scope_edge_cases(spark):
    # Invented launches: a seed, its child and grandchild, a pid exiting and being reused,
    # a launch and an exit in the same second, and a second host with the same pids.
    seed = S.DEFAULT_SEEDS[1]
    launches = spark.createDataFrame([
        ("h1", "x", 1, 100, 1, seed, "bash", 10.0),
        ("h1", "x", 2, 101, 100, "/bin/sh", "codex", 11.0),
        ("h1", "x", 3, 102, 101, "/bin/ls", "sh", 12.0),
        ("h1", "x", 4, 103, 101, "/bin/cat", "sh", 20.0),     # parent 101 exited at 15
        ("h1", "x", 5, 101, 7, "/bin/vi", "x", 30.0),         # reused pid, new epoch: not tracked
        ("h1", "x", 6, 104, 100, "/bin/true", "a", 40.0),     # same second as 100's exit: launch first
        ("h1", "x", 7, 105, None, "/bin/env", "a", 41.0),
        ("h2", "y", 1, 101, 100, "/bin/sh", "sh", 11.0),      # other host: 100 not tracked there
    ], LAUNCH_SCHEMA)
    exits = spark.createDataFrame([
        ("h1", "e", 1, 101, 15.0),
        ("h1", "e", 2, 100, 40.0),
    ], EXIT_SCHEMA)
    got = rows(S.scope_process_tree(launches, exits).select("host_id", "line_no"))
    assert got == [("h1", 1), ("h1", 2), ("h1", 3), ("h1", 6)]
    files = spark.createDataFrame([
        ("h1", "f", 1, 101, "open", "/tmp/a", 14.0),   # tracked
        ("h1", "f", 2, 101, "open", "/tmp/b", 15.0),   # same second as the exit: before it
        ("h1", "f", 3, 101, "open", "/tmp/c", 16.0),   # after the exit
        ("h1", "f", 4, 100, "open", "/tmp/d", 10.0),   # same second as the seed launch: after it
    ], FILE_SCHEMA)
    got = rows(S.scope_file_events(files, launches, exits).select("line_no"))
    assert got == [(1,), (2,), (4,)]
    # The comm of a seed program seeds as well.
    assert S.comm_seeds(["/usr/local/bin/codex", "/opt/x/averyveryverylongname"]) == ["averyveryverylo", "codex"]


def test_stream_replay_matches_batch(spark, small_root, tmp_path):
    launches = I.launches(spark, small_root)
    exits = I.exits(spark, small_root)
    batch = rows(Q.scope_process_tree(spark, small_root).select("host_id", "file_path", "line_no"))
    events = S.replay_events(launches, exits)
    events.write.parquet(str(tmp_path / "events"))
    stream = spark.readStream.schema(events.schema).parquet(str(tmp_path / "events"))
    query = (S.tracked_pid_replay(stream).writeStream.format("parquet")
             .option("path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "ck"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    got = rows(spark.read.parquet(str(tmp_path / "out")).select("host_id", "file_path", "line_no"))
    assert got == batch
