"""Hunting views against plain Python over the same typed records."""

import math
import os
import statistics
from collections import Counter, defaultdict

import pytest

from telelake.operators import hunt as H
from telelake.plans import hunting
from telelake.plans import inputs as I
from telelake.plans import queries as Q
from telelake.sources import landing as L


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


def test_beacons_have_exact_medians(spark, root):
    times = defaultdict(set)
    for r in I.flows(spark, root).select("host_id", "dst_ip", "dst_port", "time", "direction_id").collect():
        if r["direction_id"] == 2 and r["dst_ip"] and r["dst_port"] is not None:
            times[r["host_id"], r["dst_ip"], r["dst_port"]].add(r["time"])
    want = set()
    for key, found in times.items():
        if len(found) >= 4:
            inside = sorted(found)
            gaps = [b - a for a, b in zip(inside, inside[1:], strict=False)]
            middle = statistics.median(gaps)
            want.add((*key, len(found), float(middle), float(statistics.median(abs(g - middle) for g in gaps)), inside[0], inside[-1]))
    assert want and {tuple(r) for r in hunting.beaconing_destinations(spark, root, least=4).collect()} == want


def test_names_under_a_domain(spark, root):
    found = defaultdict(list)
    for r in I.dns(spark, root).select("host_id", "query", "rcode_name").collect():
        name = (r["query"] or "").strip().lower().rstrip(".")
        if name:
            labels = name.split(".")
            found[r["host_id"], ".".join(labels[-2:])].append((name, "".join(labels[:-2]), r["rcode_name"] == "NXDOMAIN"))
    got = {(r["host_id"], r["domain"]): tuple(r)[2:] for r in hunting.dns_tunnel_signs(spark, root).collect()}
    assert set(got) == set(found)
    for key, rows in found.items():
        prefixes = [prefix for _, prefix in {r[:2] for r in rows}]
        letters = Counter("".join(prefixes))
        bits = -sum(n / letters.total() * math.log2(n / letters.total()) for n in letters.values()) if letters else None
        assert got[key][:4] == (len(rows), sum(r[2] for r in rows), len(prefixes), max(map(len, prefixes)))
        assert got[key][4] == (None if bits is None else pytest.approx(bits))


def test_open_ports(spark, root):
    calls = H.socket_calls(L.read_lines(spark, root, "ebpf_net"), I.boots(spark, root)).collect()
    names = {(r["host_id"], r["pid"]): r["name"] for r in I.names_catalog(spark, root).collect()}
    exits = [(r["host_id"], r["pid"], r["seconds"]) for r in I.exits(spark, root).collect()]
    inbound = Counter((r["host_id"], r["dst_port"]) for r in I.flows(spark, root).where("direction_id = 1").collect())
    want = defaultdict(list)
    for b in calls:
        if b["operation"] == "bind" and b["local_ip"] and b["local_port"] is not None:
            pid, at = (b["host_id"], b["pid"]), b["seconds"]
            heard = any((c["host_id"], c["pid"]) == pid and c["operation"] == "listen" and c["seconds"] >= at
                        and not any(e[:2] == pid and at <= e[2] < c["seconds"] for e in exits) for c in calls)
            want[b["host_id"], b["local_ip"], b["local_port"], b["comm"] or names.get(pid)].append((int(at * 1000), heard))
    found = {tuple(r)[:4]: tuple(r)[4:] for r in hunting.listening_services(spark, root).collect()}
    assert want and found == {k: (len(v), min(v)[0], max(v)[0], any(h for _, h in v), inbound[k[0], k[2]]) for k, v in want.items()}


def test_incidents_hold_all_that_a_process_did(spark, root):
    window, findings = 300_000, [r for r in Q.gold_rows(spark, root).collect() if r["pid"] is not None]
    events = [(log, r["host_id"], r["file_path"], r["line_no"], r["pid"], int(r["seconds"] * 1000))
              for log, job in (("ebpf_exec", I.launches), ("ebpf_file", I.files), ("ebpf_net", I.connects))
              for r in job(spark, root).collect() if r["pid"] is not None and r["seconds"] is not None]
    by_pid, want = defaultdict(list), {}
    for r in findings:
        by_pid[r["host_id"], r["pid"]].append(r["time"])
    rules = {(r["host_id"], r["source_file"], r["source_line"]): r["rule_uid"] for r in findings}
    for pid, times in by_pid.items():
        groups = []
        for t in sorted(times):
            if groups and t - groups[-1][-1] <= 2 * window:
                groups[-1].append(t)
            else:
                groups.append([t])
        for e in events:
            for g in groups:
                if (e[1], e[4]) == pid and g[0] - window <= e[5] <= g[-1] + window:
                    want[e[:4]] = (e[4], g[0], len(g), e[5], rules.get(e[1:4]))
    found = hunting.incident_timeline(spark, root).collect()
    assert {tuple(r)[:4]: (*tuple(r)[4:8], r["rule_uid"]) for r in found} == want and len(found) == len(want) > len(findings) > 5

    suspect = Counter(r["detail"] for r in found if r["log"] == "ebpf_net")
    every = Counter(r["dst_ip"] for r in I.connects(spark, root).collect())
    got = {r["dst_ip"]: (r["connects"], r["suspect_connects"]) for r in hunting.incident_destinations(spark, root).collect()}
    assert got == {ip: (every[ip], n) for ip, n in suspect.items()}
