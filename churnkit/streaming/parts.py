"""What streams write: one folder per batch, and the run of a stream over what has arrived.

A batch overwrites its own ``batch=<id>`` folder, so one that Spark runs again after a restart writes the
same rows once more.  Many small folders can be merged into ``upto=<id>``, which stands for all batches up to that
one; readers take the newest such folder and the batches after it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from churnkit.sources.tables import SUCCESS_MARKER, empty_frame


def _committed(spark: SparkSession, location: str, kind: str) -> dict[int, str]:
    """Number and path of the completely written ``<kind>=<number>`` folders under a location, in order."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    found = {}
    for status in fs.listStatus(path):
        name, _, number = status.getPath().getName().partition("=")
        if name == kind and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)):
            found[int(number)] = status.getPath().toString()
    return dict(sorted(found.items()))


def part_paths(spark: SparkSession, location: str, below: int | None = None) -> list[str]:
    """Folders that together hold the rows of all batches, or of those with an id below ``below``."""
    inside = lambda numbers: {k: p for k, p in numbers.items() if below is None or k < below}
    merged, batches = inside(_committed(spark, location, "upto")), inside(_committed(spark, location, "batch"))
    newest = max(merged, default=-1)
    return [merged[k] for k in merged if k == newest] + [p for k, p in batches.items() if k > newest]


def read_parts(spark: SparkSession, location: str, schema: T.StructType, below: int | None = None) -> DataFrame:
    """The rows that all batches wrote, or those with an id below ``below``."""
    paths = part_paths(spark, location, below)
    return spark.read.schema(schema).parquet(*paths) if paths else empty_frame(spark, schema)


def merge_parts(spark: SparkSession, location: str, schema: T.StructType, combine: Callable[[DataFrame], DataFrame] = lambda rows: rows, least: int = 32) -> None:
    """Merge the batches so far into one folder, if there are at least ``least`` folders to read.

    The newest batch stays apart, because a restart may run it again.  ``combine`` may reduce the rows, as long
    as readers get the same from the result.  The merged folders are left in place.
    """
    newest = max(_committed(spark, location, "batch"), default=0)
    if len(part_paths(spark, location, newest)) >= least:
        before = max(k for k in _committed(spark, location, "batch") if k < newest)
        combine(read_parts(spark, location, schema, newest)).write.mode("overwrite").parquet(f"{location}/upto={before}")


def run_stream(writer: DataStreamWriter, stop_after_batches: int | None = None) -> None:
    """Run a stream over everything that has arrived, or stop it after some batches with rows."""
    if stop_after_batches is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.trigger(processingTime="0 seconds").start()
        try:
            while True:
                query.awaitTermination(1)
                done = sum(1 for p in query.recentProgress if p.get("numInputRows", 0) > 0)
                if done >= stop_after_batches or not query.isActive:
                    break
        finally:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
