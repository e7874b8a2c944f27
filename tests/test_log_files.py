"""Raw text files keep exact line numbers however they are split, and logs become typed tables; all lines are made up."""

import json
import os

import pytest
from telelake.plans import bronze
from telelake.sources import landing as L
from telelake.sources import logfiles
from test_written_tables import landing


@pytest.mark.parametrize("split", ["13", "100000"])
def test_line_numbers_do_not_depend_on_splits(spark, tmp_path, split):
    folder = tmp_path / "files"
    texts = {"a": "".join(f"line {n}" + ("\r\n", "\n", "\r", "\n\n", "\n \t\n")[n % 5] for n in range(200)), "b": "é" * 50 + "\nlast", "c": ""}
    want = []
    for host, text in texts.items():
        path = folder / "log=zeek_conn" / f"host_id={host}"
        path.mkdir(parents=True)
        (path / "part.txt").write_bytes(text.encode())
        plain = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
        want += [("zeek_conn", host, n, line) for n, line in enumerate(plain, 1) if line.strip()]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        found = logfiles.read_log_files(spark, str(folder)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, found)) == want


def test_raw_files_land_as_line_tables(spark, tmp_path):
    path = tmp_path / "files" / "host1" / "zeek_dns"
    path.mkdir(parents=True)
    (path / "2026-03-02.jsonl").write_text('{"ts": 1}\n\n{torn\n')
    logfiles.land_log_files(spark, str(tmp_path / "files"), str(tmp_path / "landed"), ["zeek_dns"])
    found = L.read_lines(spark, str(tmp_path / "landed"), "zeek_dns").orderBy("line_no").collect()
    assert [(r["host_id"], os.path.basename(r["file_path"]), r["line_no"], r["line"]) for r in found] == [
        ("host1", "2026-03-02.jsonl", n, line) for n, line in enumerate(['{"ts": 1}', "", "{torn"], 1)]


def test_logs_become_typed_tables(spark, tmp_path):
    records = [{"a": 1, "A": "x", "b.c": 1.5, "mix": 1, "none": None, "deep": {"x": [1, 2]}, "list": [], "flag": True, "big": 1 << 70, "empty": {}},
               {"a": 2, "A": "", "b.c": 2, "mix": "t", "deep": {"y": {"z": "w"}}, "list": [{"k": 1}, None], "flag": None, "": "no name"}]
    root = landing(spark, tmp_path / "landed", {"zeek_conn": records, "zeek_dns": ["{torn"], "zeek_ssl": ['{"n": 1.0, "n": 3e0}', '{"n": 4}']})
    found = {(r["log"], r["key"]): (r["type"], r["filled"]) for r in bronze.typed_log_tables(spark, root).collect()}
    assert found == {("zeek_conn", k): v for k, v in {
        "a": ("bigint", 2), "A": ("string", 2), "b.c": ("double", 2), "mix": ("string", 2), "none": ("string", 0), "deep": ("object", 2),
        "list": ("array", 2), "flag": ("boolean", 1), "big": ("double", 1), "empty": ("object", 1), "": ("string", 1)}.items()} | {
        ("zeek_ssl", "n"): ("double", 2)}
    read = [r["record"].asDict(recursive=True) for r in bronze.infer_log_schema(spark, root, ["zeek_conn"]).orderBy("line_no").collect()]
    assert [r["deep"] for r in read] == [{"x": [1, 2], "y": None}, {"x": None, "y": {"z": "w"}}]
    assert [r["mix"] for r in read] == ["1", "t"] and json.loads(read[0]["empty"]) == {}
