"""Lake tables that were written without rows, and rule lists of any length."""

from telelake.operators import detect
from telelake.sources import lake


def test_a_class_without_rows_reads_back_empty(spark, tmp_path):
    rows = spark.createDataFrame([("a", "2026-03-02")], "name string, date string")
    lake.write_class(rows, str(tmp_path), "gold", lake.FINDING_CLASS)
    assert lake.scan_class(spark, str(tmp_path), "gold", lake.FINDING_CLASS).count() == 1
    lake.write_class(rows.limit(0), str(tmp_path), "gold", lake.FINDING_CLASS)
    found = lake.scan_class(spark, str(tmp_path), "gold", lake.FINDING_CLASS)
    assert found.columns == rows.columns and found.count() == 0


def test_long_rule_lists_are_used_whole(spark):
    lists = spark.range(12_000).selectExpr("'child_allowlist' list_name", "concat('program', id) entry")
    row = spark.range(1).select(detect.rule_array(lists, "child_allowlist").alias("entries")).first()
    assert len(row["entries"]) == 12_000 and "program11999" in row["entries"]
