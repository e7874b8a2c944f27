"""Landed raw logs and the small host and rule tables.

Every landed log is a *line table*: ``host_id, file_path, line_no, line``. A
landed block may be repeated, so a (host_id, file_path, line_no) can occur
more than once, always with the same text; jobs work on distinct lines.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telelake.functions import fields as J
from telelake.session import apply_job_settings

LINE_KEY = ["host_id", "file_path", "line_no"]

ZEEK_LOGS = ["zeek_conn", "zeek_dns", "zeek_http", "zeek_ssl"]
EBPF_LOGS = ["ebpf_exec", "ebpf_file", "ebpf_net", "ebpf_exit"]
CORRELATED_LOGS = ["zeek_conn", "zeek_dns", "zeek_http", "zeek_ssl",
                   "ebpf_exec", "ebpf_file", "ebpf_net"]
ALL_LINE_TABLES = ZEEK_LOGS + EBPF_LOGS + ["agent_audit", "runtime_logs"]

LINE_SCHEMA = "host_id string, file_path string, line_no bigint, line string"


def table_path(root: str, name: str) -> str:
    """Location of one landed table under ``root``: a folder or a single parquet file."""
    single = os.path.join(root, f"{name}.parquet")
    return single if os.path.exists(single) or "://" in root else os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table by name."""
    apply_job_settings(spark)
    return spark.read.parquet(table_path(root, name))


def read_lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a line table by its fixed schema."""
    apply_job_settings(spark)
    return spark.read.schema(LINE_SCHEMA).parquet(table_path(root, name))


# Put after a line before parsing: whatever follows the line's first value stands between the two.
END_MARK = "end of the landed line"


def _starts_object(line: Column) -> Column:
    return F.coalesce(F.ltrim(line, F.lit(" \t\n\r")).startswith("{"), F.lit(False))


def _marked(line: Column) -> Column:
    """The line's JSON values and the end mark as one array; NULL for text that starts no object or isn't JSON."""
    return F.when(_starts_object(line), F.try_parse_json(F.concat(F.lit("["), line, F.lit(f',"{END_MARK}"]'))))


def _is_single(values: Column) -> Column:
    """The mark comes right after the first value (the parser ignores text after the closing bracket)."""
    return (F.coalesce(F.try_variant_get(values, "$[1]", "string") == END_MARK, F.lit(False))
            & F.try_variant_get(values, "$[2]", "variant").isNull())


def one_json_object(line: Column) -> Column:
    """True when the line is exactly one JSON object (no trailing text, NaN rejected)."""
    return _is_single(_marked(line))


def with_record(lines: DataFrame) -> DataFrame:
    """Add ``v`` (the parsed VARIANT, NULL unless the line is one JSON object) and ``is_object``; one parse per line."""
    staged = J.evaluated_once(lines, _marked(F.col("line")).alias("_values"))
    return staged.select(*lines.columns, _is_single(F.col("_values")).alias("is_object"), F.when(
        _is_single(F.col("_values")), F.try_variant_get("_values", "$[0]", "variant")).alias("v"))


def read_records(lines: DataFrame, spec: J.Spec, keep: list[str]) -> DataFrame:
    """``keep`` and the typed fields of ``spec`` (see :func:`~telelake.functions.fields.read_fields`) of every line that is one JSON object."""
    line, record = F.col("line"), F.col("__record")
    read = J.evaluated_once(lines, J.typed_record(line, spec).alias("__record"))
    plain = J.evaluated_once(read, F.when(J.is_plain(line, record, spec), J.plain_fields(record, spec)).alias("__plain"), keep=lines.columns)
    other = J.bound(_marked(line), lambda values: F.when(
        _is_single(values), J.fields_by_rule(F.try_variant_get(values, "$[0]", "variant"), spec)))
    return plain.select(*keep, F.inline(F.array_compact(F.array(F.coalesce("__plain", other)))))


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per landed line; copies of a repeated block are identical, so any copy serves."""
    return df.dropDuplicates(LINE_KEY)


def records(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Parsed JSON objects of one log, one row per distinct landed line."""
    return with_record(read_lines(spark, root, name)).filter("is_object")


def host_inventory(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "host_inventory")


def boot_times(spark: SparkSession, root: str) -> DataFrame:
    """``host_id, boot_time``: one row per inventory host (a table of fleet size)."""
    return host_inventory(spark, root).select("host_id", F.col("boot_time").cast("double"))


def detection_rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "detection_rules").select("list_name", "entry")


def file_date(file_path: Column) -> Column:
    """The ``YYYY-MM-DD`` date in a daily landed file name."""
    return F.try_to_date(F.regexp_extract(file_path, r"(\d{4}-\d{2}-\d{2})\.jsonl$", 1))
