"""Scoping to the agent process tree: which launches and file events belong to it.

Replaying a host's launches and exits in time order with a set of tracked
pids is the natural statement of the rule: a launch is kept when its binary
is a seed, or its parent pid or its own pid is tracked; a kept launch tracks
its pid and an exit untracks it. A one-task-per-host replay does not scale
when one host carries a large share of the fleet's records, so the batch
form restates the same rule as a fixpoint of joins:

* The exits of a pid cut its history into *epochs*. A pid is tracked at some
  point exactly when a kept launch of that pid came earlier in the same
  epoch.
* Every launch after the first kept launch of an epoch is kept too (its own
  pid is tracked), so an epoch is described by one value: the order key of
  its first kept launch, ``first``.
* A launch is a candidate when it is a seed or its parent's epoch at that
  moment has a ``first`` before it. Each round joins the launches to the
  current ``first`` table on (host, parent pid, parent epoch) and takes the
  minimum per (host, pid, epoch) again. The candidate set only grows, and
  each round adds one more generation, so the loop stops when it stops
  growing.

Epochs come from one window per (host, pid) over launches, file events and
exits, which streams through sorted rows instead of holding a group in
memory. Each round ends in a reliable checkpoint in the session's shared
checkpoint folder.

The streaming form (``tracked_pid_replay``) keeps the tracked set per host in
Structured Streaming state and replays each micro-batch in order; its state is
the set of live tracked pids, not the host's history.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from telelake.session import checkpoint_dir
from telelake.sources.landing import LINE_KEY

# Programs that start the agent process tree, as exact binary paths.
DEFAULT_SEEDS = ["/opt/lakewatch/bin/lakewatch", "/usr/local/bin/codex", "/opt/lakewatch/bin/lwpane.sh"]

# Order of event kinds that share the same second in a replay.
LAUNCH, FILE_EVENT, EXIT = 0, 1, 2

# Linux keeps at most 15 characters of a process name (comm).
COMM_LENGTH = 15


def comm_seeds(seeds: Sequence[str]) -> list[str]:
    """Process names a seed program runs under: the last path segment, cut to the comm length."""
    return sorted({s.rstrip("/").rsplit("/", 1)[-1][:COMM_LENGTH] for s in seeds})


def _order(kind: int) -> Column:
    return F.struct(F.col("seconds"), F.lit(kind).alias("kind"), F.col("file_path"), F.col("line_no"))


def _epochs(probes: DataFrame, exits: DataFrame) -> DataFrame:
    """Epoch of ``key_pid`` at each probe: how many exits of that pid came before it.

    ``probes`` carries ``host_id, key_pid, ord`` plus any payload; exits are
    ``host_id, pid, seconds, file_path, line_no``.
    """
    exit_rows = exits.select("host_id", F.col("pid").alias("key_pid"), _order(EXIT).alias("ord"),
                             F.lit(1).alias("is_exit"))
    payload = [c for c in probes.columns if c not in ("host_id", "key_pid", "ord")]
    probe_rows = probes.withColumn("is_exit", F.lit(0))
    for c in payload:
        exit_rows = exit_rows.withColumn(c, F.lit(None).cast(probes.schema[c].dataType))
    both = probe_rows.unionByName(exit_rows)
    w = (Window.partitionBy("host_id", "key_pid").orderBy("ord")
         .rowsBetween(Window.unboundedPreceding, -1))
    return (both.withColumn("epoch", F.coalesce(F.sum("is_exit").over(w), F.lit(0)).cast("bigint"))
            .filter(F.col("is_exit") == 0).drop("is_exit"))


def _launch_epochs(launches: DataFrame, exits: DataFrame, seeds: Sequence[str],
                   seed_comms: Sequence[str]) -> DataFrame:
    """Launches with ``ord``, ``own_epoch``, ``parent_epoch`` and ``seed``."""
    base = launches.filter(F.col("seconds").isNotNull() & F.col("pid").isNotNull())
    seed = F.col("binary").isin(list(seeds))
    if seed_comms:
        seed = seed | F.col("comm").isin(list(seed_comms))
    base = base.select(*LINE_KEY, "pid", "ppid", "binary", "seconds", _order(LAUNCH).alias("ord"),
                       F.coalesce(seed, F.lit(False)).alias("seed"))
    own = base.select("host_id", F.col("pid").alias("key_pid"), "ord", "file_path", "line_no",
                      F.lit(True).alias("is_own"))
    parent = base.filter(F.col("ppid").isNotNull()).select(
        "host_id", F.col("ppid").alias("key_pid"), "ord", "file_path", "line_no", F.lit(False).alias("is_own"))
    epochs = _epochs(own.unionByName(parent), exits).groupBy(*LINE_KEY).agg(
        F.max(F.when(F.col("is_own"), F.col("epoch"))).alias("own_epoch"),
        F.max(F.when(~F.col("is_own"), F.col("epoch"))).alias("parent_epoch"))
    return base.join(epochs, LINE_KEY, "inner")


def epoch_starts(launches: DataFrame, exits: DataFrame, seeds: Sequence[str] = DEFAULT_SEEDS,
                 seed_comms: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Solve the tracking rule: ``(launches with epochs, first kept launch per epoch)``.

    The second frame has ``host_id, pid, epoch, first`` (an order struct) for
    every epoch of a pid that holds a kept launch.
    """
    spark = launches.sparkSession
    checkpoint_dir(spark)
    ranked = _launch_epochs(launches, exits, seeds, seed_comms).checkpoint()

    def firsts(cands: DataFrame) -> DataFrame:
        return (cands.groupBy("host_id", "pid", F.col("own_epoch").alias("epoch"))
                .agg(F.min("ord").alias("first"), F.count(F.lit(1)).alias("n")).checkpoint())

    starts = firsts(ranked.filter("seed"))
    total = starts.agg(F.sum("n")).first()[0] or 0
    while True:
        parent_first = starts.select("host_id", F.col("pid").alias("ppid"),
                                     F.col("epoch").alias("parent_epoch"), F.col("first").alias("pfirst"))
        cands = (ranked.join(parent_first, ["host_id", "ppid", "parent_epoch"], "left")
                 .filter(F.col("seed") | (F.col("pfirst") < F.col("ord"))))
        nxt = firsts(cands)
        new_total = nxt.agg(F.sum("n")).first()[0] or 0
        starts = nxt
        if new_total == total:
            break
        total = new_total
    return ranked, starts.drop("n")


def scope_process_tree(launches: DataFrame, exits: DataFrame, seeds: Sequence[str] = DEFAULT_SEEDS,
                       seed_comms: Sequence[str] = ()) -> DataFrame:
    """Launches inside trees started by seed programs, tracking pids until they exit.

    ``launches``: process descriptions with ``seconds`` (and ``comm`` when
    ``seed_comms`` is given); ``exits``: exit records. One row per kept launch.
    """
    ranked, starts = epoch_starts(launches, exits, seeds, seed_comms)
    own = starts.select("host_id", "pid", F.col("epoch").alias("own_epoch"), "first")
    return (ranked.join(own, ["host_id", "pid", "own_epoch"], "inner")
            .filter(F.col("ord") >= F.col("first"))
            .select(*LINE_KEY, "pid", "ppid", "binary", "seconds"))


def scope_file_events(files: DataFrame, launches: DataFrame, exits: DataFrame,
                      seeds: Sequence[str] = DEFAULT_SEEDS, seed_comms: Sequence[str] | None = None) -> DataFrame:
    """File events whose pid is tracked at that point of the host's replay.

    Launches whose process name equals a seed's comm also seed. At the same
    second, launches come before file events and file events before exits.
    """
    seed_comms = comm_seeds(seeds) if seed_comms is None else seed_comms
    _, starts = epoch_starts(launches, exits, seeds, seed_comms)
    events = files.filter(F.col("seconds").isNotNull() & F.col("pid").isNotNull())
    probes = events.select("host_id", F.col("pid").alias("key_pid"), _order(FILE_EVENT).alias("ord"),
                           "file_path", "line_no", "pid", "activity_name", "path", "seconds")
    placed = _epochs(probes, exits)
    own = starts.select("host_id", F.col("pid").alias("key_pid"), "epoch", "first")
    return (placed.join(own, ["host_id", "key_pid", "epoch"], "inner")
            .filter(F.col("first") < F.col("ord"))
            .select(*LINE_KEY, "pid", "activity_name", "path", "seconds"))


# --- streaming form ----------------------------------------------------------------

REPLAY_EVENT_SCHEMA = ("host_id string, kind int, file_path string, line_no bigint, pid bigint, ppid bigint, "
                       "binary string, comm string, activity_name string, path string, seconds double")
REPLAY_STATE_SCHEMA = "tracked array<bigint>"


def replay_events(launches: DataFrame, exits: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Launches, exits and (optionally) file events as one event stream for the replay."""
    def shape(df: DataFrame, kind: int, cols: dict[str, str]) -> DataFrame:
        out = []
        for name, typ in [c.split(" ") for c in REPLAY_EVENT_SCHEMA.split(", ")]:
            if name == "kind":
                out.append(F.lit(kind).alias("kind"))
            elif name in cols:
                out.append(F.col(cols[name]).cast(typ).alias(name))
            else:
                out.append(F.lit(None).cast(typ).alias(name))
        return df.select(*out)

    ident = {c: c for c in ["host_id", "file_path", "line_no", "pid", "seconds"]}
    parts = [shape(launches.filter(F.col("seconds").isNotNull()), LAUNCH,
                   {**ident, "ppid": "ppid", "binary": "binary", "comm": "comm"}),
             shape(exits, EXIT, ident)]
    if files is not None:
        parts.append(shape(files.filter(F.col("seconds").isNotNull() & F.col("pid").isNotNull()), FILE_EVENT,
                           {**ident, "activity_name": "activity_name", "path": "path"}))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tracked_pid_replay(events: DataFrame, seeds: Sequence[str] = DEFAULT_SEEDS,
                       seed_comms: Sequence[str] = (), emit_kind: int = LAUNCH) -> DataFrame:
    """Stateful replay per host for streams: the tracked pid set lives in streaming state.

    Each micro-batch's events of a host are replayed in (seconds, kind, file
    order); rows of ``emit_kind`` that are kept are emitted. The state is only
    the set of live tracked pids, so it stays small however long the host
    runs, and it is restored from the query's checkpoint after a restart.
    """
    seed_set, comm_set = set(seeds), set(seed_comms)

    def step(key, batches: Iterator[pd.DataFrame], state):
        tracked = set(state.get[0]) if state.exists else set()
        frames = list(batches)
        batch = pd.concat(frames, ignore_index=True) if frames else pd.DataFrame()
        kept = []
        if len(batch):
            batch = batch.sort_values(["seconds", "kind", "file_path", "line_no"], kind="mergesort")
            for row in batch.itertuples(index=False):
                if row.kind == LAUNCH:
                    pid = int(row.pid)
                    ppid = None if pd.isna(row.ppid) else int(row.ppid)
                    if (row.binary in seed_set or row.comm in comm_set or pid in tracked
                            or (ppid is not None and ppid in tracked)):
                        tracked.add(pid)
                        if emit_kind == LAUNCH:
                            kept.append(row)
                elif row.kind == EXIT:
                    tracked.discard(int(row.pid))
                elif row.kind == FILE_EVENT and emit_kind == FILE_EVENT and int(row.pid) in tracked:
                    kept.append(row)
        state.update((sorted(tracked),))
        yield pd.DataFrame(kept, columns=batch.columns if len(batch) else
                           [c.split(" ")[0] for c in REPLAY_EVENT_SCHEMA.split(", ")])

    return events.groupBy("host_id").applyInPandasWithState(
        step, outputStructType=REPLAY_EVENT_SCHEMA, stateStructType=REPLAY_STATE_SCHEMA,
        outputMode="append", timeoutConf="NoTimeout")
