"""Shared fixtures: one local Spark session and the folder of landed test tables.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01`` and
``sf0.1`` landing roots.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from telelake.session import build_session

LINE_TABLES = ["zeek_conn", "zeek_dns", "zeek_http", "zeek_ssl", "ebpf_exec", "ebpf_file", "ebpf_net", "ebpf_exit",
               "agent_audit", "runtime_logs"]
SMALL_TABLES = ["host_inventory", "detection_rules"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_root(data_dir: str) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = build_session("local[4]", app="telelake-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": str(scratch / "checkpoint"),
                                   "spark.sql.warehouse.dir": str(scratch / "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every landed table of ``root`` as a view."""
    con = duckdb.connect()
    for name in LINE_TABLES + SMALL_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows(df) -> list[tuple]:
    """Sorted plain tuples of a Spark DataFrame, for exact comparison."""
    return sorted(tuple(r) for r in df.collect())
