"""The lake: event tables and findings as date-partitioned Parquet, published version by version.

A write puts each table's rows into a new folder ``<lake>/<table>/version=<id>`` and then appends one file to
``<lake>/_published`` that names the new versions. Readers take the version published last, so several tables are
replaced at once, a failed run changes nothing, and dates that are gone from the rows are gone from the
table. The entry also holds the table's schema, so a table without rows reads back empty. Older versions stay
until the lake's owner removes them.
"""

from __future__ import annotations

import json
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telelake.session import checkpoint_dir

NETWORK_CLASS = 4001
PROCESS_CLASS = 1007
FILE_CLASS = 1001
FINDING_CLASS = 2004

LAKE_ROOT_SETTING = "telelake.lake.root"
PUBLISHED = "table string, version string, columns string, published_ns long"


def lake_root(spark: SparkSession) -> str:
    """Where jobs write the lake: ``telelake.lake.root``, else a fresh folder in the checkpoint folder."""
    configured = spark.conf.get(LAKE_ROOT_SETTING, None)
    if configured:
        return configured
    return os.path.join(checkpoint_dir(spark), f"lake-{uuid.uuid4().hex}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in whatever store it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def class_table(layer: str, class_uid: int) -> str:
    return f"{layer}/class_uid={class_uid}"


def write_tables(tables: dict[str, DataFrame], lake: str, partition: str = "date") -> None:
    """Replace all given tables together, each partitioned by one column.

    A rebalance on that column lets adaptive execution cut a busy day into several evenly
    sized files instead of one task per day.
    """
    version, entries = uuid.uuid4().hex, []
    for name, df in tables.items():
        (df.hint("rebalance", partition).write.option("compression", "zstd")
         .partitionBy(partition).parquet(os.path.join(lake, name, f"version={version}")))
        entries.append((name, version, df.schema.json(), time.time_ns()))
    spark = next(iter(tables.values())).sparkSession
    spark.createDataFrame(entries, PUBLISHED).coalesce(1).write.mode("append").parquet(os.path.join(lake, "_published"))


def scan_table(spark: SparkSession, lake: str, name: str) -> DataFrame | None:
    """The version of a table that was published last, or None when there is none."""
    log = os.path.join(lake, "_published")
    if not path_exists(spark, log):
        return None
    last = (spark.read.schema(PUBLISHED).parquet(log).where(F.col("table") == name)
            .orderBy(F.desc("published_ns")).select("version", "columns").first())
    if last is None:
        return None
    schema = StructType.fromJson(json.loads(last["columns"]))
    return spark.read.schema(schema).parquet(os.path.join(lake, name, f"version={last['version']}")).select(*schema.names)


def write_class(df: DataFrame, lake: str, layer: str, class_uid: int) -> None:
    """Replace one class with ``df``, partitioned by UTC ``date``."""
    write_tables({class_table(layer, class_uid): df}, lake)


def scan_class(spark: SparkSession, lake: str, layer: str, class_uid: int) -> DataFrame | None:
    """Every date of one class, or None when the class was never written."""
    return scan_table(spark, lake, class_table(layer, class_uid))


def export_report(df: DataFrame, path: str, fmt: str = "jsonl") -> None:
    """Write a report as compact JSON lines with null fields kept, or as CSV with a header."""
    if fmt == "jsonl":
        df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    elif fmt == "csv":
        df.write.mode("overwrite").option("header", "true").csv(path)
    else:
        raise ValueError(f"unknown report format {fmt!r}")


def flat(df: DataFrame) -> DataFrame:
    """Arrays and structs as JSON text, for formats without nested types (CSV)."""
    cols = []
    for field in df.schema.fields:
        name = field.dataType.typeName()
        cols.append(F.to_json(F.col(field.name)).alias(field.name) if name in ("array", "struct", "map")
                    else F.col(field.name))
    return df.select(*cols)
