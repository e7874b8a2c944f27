"""Streams of landed lines in which every line comes once.

Collectors may land a block of lines again, at any later time. Which lines of a file have come is kept in the
query's state as ranges of line numbers. A file that has landed completely takes one range, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from telelake.plans import bronze
from telelake.sources import landing as L
from telelake.streaming.ingest import landed_stream, run_until_caught_up


def merged(ranges: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Sorted, disjoint ranges (first, last) with some more numbers in them; neighbours are joined."""
    ranges = np.concatenate([ranges, np.stack([numbers, numbers], axis=1)])
    ranges = ranges[np.argsort(ranges[:, 0])]
    apart = ranges[1:, 0] > ranges[:-1, 1] + 1
    return np.stack([ranges[np.append(True, apart), 0], ranges[np.append(apart, True), 1]], axis=1)


def _unseen_lines(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    ranges = np.frombuffer(state.get[0], np.int64).reshape(-1, 2) if state.exists else np.zeros((0, 2), np.int64)
    for frame in frames:
        frame = frame.drop_duplicates("line_no")
        numbers = frame["line_no"].to_numpy()
        at = np.searchsorted(ranges[:, 0], numbers, side="right") - 1
        seen = np.append(ranges[:, 1], np.iinfo(np.int64).min)[at] >= numbers
        if not seen.all():
            ranges = merged(ranges, numbers[~seen])
            yield frame[~seen]
    state.update((ranges.tobytes(),))


def new_lines(lines: DataFrame) -> DataFrame:
    """The landed lines of a stream without those that came before."""
    return lines.select(*L.LINE_KEY, "line").groupBy("host_id", "file_path").applyInPandasWithState(
        _unseen_lines, L.LINE_SCHEMA, "ranges binary", "append", GroupStateTimeout.NoTimeout)


def route_audit_stream(spark: SparkSession, root: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Append newly landed audit lines to the table ``out``, which has one partition for each stream they are routed to."""
    routed = bronze.audit_streams(new_lines(landed_stream(spark, root, "agent_audit", max_files_per_trigger)))
    run_until_caught_up(routed.writeStream.format("parquet").option("path", out).partitionBy("stream"), checkpoint)


def runtime_stream(spark: SparkSession, root: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Append newly landed journal entries, session lines and cron lines to the one table ``out``."""
    merged_rows = bronze.runtime_rows(new_lines(landed_stream(spark, root, "runtime_logs", max_files_per_trigger)))
    run_until_caught_up(merged_rows.writeStream.format("parquet").option("path", out), checkpoint)
