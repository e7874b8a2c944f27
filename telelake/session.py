"""Session helpers: settings the jobs rely on and the checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects. UTC makes dates independent of the cluster's
# clock; AQE re-plans joins and splits skewed shuffle partitions at runtime.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Repeated JSON keys keep the last value, as common JSON readers do.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(master: str = "local[*]", app: str = "telelake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session configured for the telemetry jobs."""
    builder = SparkSession.builder.master(master).appName(app)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on, on an existing session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the session.

    On a cluster the folder must be set (``spark.checkpoint.dir``) and shared by
    all executors. Only a local session without one gets a fresh scratch
    folder, so tests and laptop runs work without configuration.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="telelake-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    It cuts the lineage, so a lost executor costs a read and not a recomputation, and later joins
    deal the rows out anew, which lets adaptive execution split a hot key. The shuffle files behind
    the table are removed once it is written, so a job of many steps needs the disk of one.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/tables/{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # A plan takes the setting when it is made, so the write gets one of its own.
        df.select("*").write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
