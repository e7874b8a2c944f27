"""DNS first-seen order and coverage drift against plain per-host loops."""

from __future__ import annotations

import os

import pytest

from telelake.plans import inputs as I
from telelake.plans import queries as Q


def normalise(query):
    if query is None:
        return None
    name = query.strip(" \t\r\n").rstrip(".").lower()
    return name or None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_first_seen_and_uncovered_match_loops(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    records = I.dns(spark, root).select("host_id", "file_path", "line_no", "seconds", "query").collect()
    first: dict[tuple, tuple] = {}
    latest: dict[str, float] = {}
    for r in records:
        latest[r["host_id"]] = max(latest.get(r["host_id"], r["seconds"]), r["seconds"])
        name = normalise(r["query"])
        if name is None:
            continue
        key, at = (r["host_id"], name), (r["file_path"], r["line_no"])
        first[key] = min(first.get(key, at), at)
    by_host: dict[str, list] = {}
    for (host, name), at in first.items():
        by_host.setdefault(host, []).append((at, name))
    want_seen, want_new = set(), set()
    for host, names in by_host.items():
        names.sort()
        for rank, (at, name) in enumerate(names, start=1):
            want_seen.add((host, name, at[0], at[1], rank, int(latest[host] * 1000)))
            earlier = [n for _, n in names[:rank - 1]]
            new = rank > 1 and not any(name.endswith("." + m) for m in earlier)
            want_new.add((host, name, rank, new))
    assert {tuple(r) for r in Q.dns_first_seen(spark, root).collect()} == want_seen
    assert {tuple(r) for r in Q.dns_uncovered_names(spark, root).collect()} == want_new
