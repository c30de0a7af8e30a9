"""Intermediate tables leave nothing on disk but their own rows."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from churnkit.llm.tables import SHUFFLE_CLEANUP, discard, stored


def test_a_stored_table_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before, setting = disk.getAllFiles().size(), spark.conf.get(SHUFFLE_CLEANUP)
    rows = spark.range(1000).select(F.md5(F.col("id").cast("string")).alias("text")).repartition(4, "text")
    table = stored(rows, "shuffled")
    deadline = time.monotonic() + 10  # files are deleted in the background
    while disk.getAllFiles().size() > before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert disk.getAllFiles().size() <= before
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert table.count() == 1000
    discard(table)
