"""Stored tables leave no shuffle files behind."""

import glob
import time

from pyspark.sql import functions as F

from telelake.session import stored


def shuffle_files(spark) -> set[str]:
    folders = spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    return {f for folder in folders for f in glob.glob(f"{folder}/**/shuffle_*", recursive=True)}


def test_stored_table_removes_its_shuffle_files(spark):
    before = shuffle_files(spark)
    table = stored(spark.range(1000).repartition(4, "id"))
    deadline = time.time() + 20
    while shuffle_files(spark) - before and time.time() < deadline:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert table.agg(F.sum("id")).first()[0] == 499500
