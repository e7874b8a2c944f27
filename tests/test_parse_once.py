"""A landed line is parsed once, however many filters follow."""

from telelake.functions import fields as J
from telelake.operators import observations as O
from telelake.sources import landing as L


def test_filters_on_typed_fields_do_not_parse_the_line_again(spark):
    lines = spark.createDataFrame([("h", "f", 1, '{"ts": 5.5, "pid": 7, "daddr": "10.0.0.1", "dport": 80}')],
                                  "host_id string, file_path string, line_no bigint, line string")
    boots = spark.createDataFrame([("h", 0.0)], "host_id string, boot_time double")
    connects = O.connect_observations(lines, boots)
    plan = connects._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1 and plan.count("parseJson(") == 1
    assert [(r["seconds"], r["pid"], r["dst_ip"], r["dst_port"]) for r in connects.collect()] == [(5.5, 7, "10.0.0.1", 80)]


LINES = "host_id string, file_path string, line_no bigint, line string"


def test_typed_reading_makes_methods_that_java_compiles(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = O.flow_metrics(spark.createDataFrame([("h", "f", 1, '{"ts": 5.5}')], LINES))._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    code = debug.codegenStringSeq(plan)
    assert max(code.apply(n)._3().maxMethodCodeSize() for n in range(code.size())) < 8000


def test_unneeded_flow_columns_take_no_part_in_dropping_copies(spark):
    lines = spark.createDataFrame([("h", "f", 1, '{"ts": 5.5, "id.resp_h": "10.0.0.1"}')] * 2, LINES)
    few = O.flow_metrics(lines, columns=["host_id", "file_path", "line_no", "ts", "dst_ip"])
    assert [tuple(r) for r in few.collect()] == [("h", "f", 1, 5.5, "10.0.0.1")]
    aggregate = next(x for x in few._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in x)
    assert "line#" not in aggregate and "dst_ip#" in aggregate


def test_plain_and_odd_records_are_read_by_the_same_rule(spark):
    # Records made up for this test; most hold a value of another type, or more than one object.
    records = ['{"ts": 1, "n": 5, "t": " a ", "k": "x"}', '{"ts": 1, "n": "5", "t": "a"}', '{"ts": 1, "n": 5.9, "t": 7}', '{"ts": 1, "n": true, "t": "7"}',
               '{"ts": 1, "n": "", "m": 3, "t": ""}', '{"ts": null, "time": 2, "n": 1}', '{"time_ms": 2000, "n": null, "m": 4}', '{"ts": "1", "t": "true"}',
               '{"ts": 1, "t": ["a"]}', ' {"ts": 1, "n": 2} ', '{"ts": 1, "n": 2, "deep": {"n": 3}}', '{"ts": 1, "n": 1, "n": 2}', '{"ts": 1e1, "t": "a}b"}',
               '{"ts": 1} x', '{"ts": 1}{"ts": 2}', '{"ts": 1', "{'ts': 1}", '{"ts": NaN}', '[{"ts": 1}]', "", None, '{"n": 9223372036854775808}', "{}"]
    lines = spark.createDataFrame([("h", "f", n, r) for n, r in enumerate(records)], LINES)
    spec = {"seconds": ("seconds", "TIME"), "key": ("time_key", "TIME"), "n": ("long", ["n", "m"]), "text": ("text", ["t", "k"]), "raw": ("raw", "t")}
    found = L.read_records(lines, spec, ["line_no"])
    slow = J.read_fields(O.parsed(lines), "line", spec, ["line_no"])
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, slow.collect()))
    assert {r["line_no"]: (r["seconds"], r["n"], r["text"], r["raw"]) for r in found.where("line_no < 7").collect()} == {
        0: (1.0, 5, "a", " a "), 1: (1.0, None, "a", "a"), 2: (1.0, 5, None, None), 3: (1.0, 1, "7", "7"), 4: (1.0, 3, None, ""),
        5: (None, 1, None, None), 6: (2.0, 4, None, None)}


def test_plain_records_are_not_cast_value_by_value(spark):
    lines = spark.createDataFrame([("h", "f", 1, '{"ts": 5.5, "orig_bytes": 7}')], LINES)
    plan = O.flow_metrics(lines, columns=["host_id", "file_path", "line_no", "ts", "dst_ip"])._jdf.queryExecution().optimizedPlan().toString()
    assert "StructField(ts,DoubleType" in plan and "orig_bytes" not in plan
