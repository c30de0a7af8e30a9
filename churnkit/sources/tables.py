"""Reading input tables and keeping the subscribers table as versioned snapshots.

Parquet has no UPDATE, so every change to the subscribers table writes a whole
new version folder ``<location>/v=<number>``.  Spark's output committer writes
``_SUCCESS`` only when the job commits, so a version without it is ignored:
readers see either the old or the new table, never half of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.sources.schema import SUBSCRIBERS_SCHEMA

SUCCESS_MARKER = "_SUCCESS"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def _fs_and_path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path, jvm


def path_exists(spark: SparkSession, location: str) -> bool:
    fs, path, _ = _fs_and_path(spark, location)
    return bool(fs.exists(path))


def table_fingerprint(spark: SparkSession, location: str) -> str:
    """A text that changes when a table moves or is written again: its full path, size, files and write time."""
    fs, path, _ = _fs_and_path(spark, location)
    content, status = fs.getContentSummary(path), fs.getFileStatus(path)
    return f"{fs.makeQualified(path)} {content.getLength()} {content.getFileCount()} {status.getModificationTime()}"


def committed_versions(spark: SparkSession, location: str) -> list[int]:
    """Version numbers under a table location whose write committed."""
    fs, path, jvm = _fs_and_path(spark, location)
    if not fs.exists(path):
        return []
    versions = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)
            if fs.exists(marker):
                versions.append(int(name[2:]))
    return sorted(versions)


def version_path(location: str, version: int) -> str:
    return f"{location.rstrip('/')}/v={version:08d}"


def read_version(spark: SparkSession, location: str, version: int | None = None) -> DataFrame:
    """A committed version of a versioned table (the newest by default)."""
    versions = committed_versions(spark, location)
    if not versions:
        raise FileNotFoundError(f"no committed table version under {location}")
    chosen = versions[-1] if version is None else version
    if chosen not in versions:
        raise FileNotFoundError(f"version {chosen} of {location} is not committed")
    return spark.read.parquet(version_path(location, chosen))


def write_version(df: DataFrame, location: str, version: int | None = None) -> int:
    """Write ``df`` as a new committed version and return its number.

    ``version`` lets an idempotent writer (a replayed stream batch) rewrite the
    same version; by default the next free number is used.
    """
    spark = df.sparkSession
    if version is None:
        versions = committed_versions(spark, location)
        version = versions[-1] + 1 if versions else 1
    df.write.mode("overwrite").parquet(version_path(location, version))
    return version


def empty_frame(spark: SparkSession, schema) -> DataFrame:
    """An empty frame with the given schema, planned in the JVM (no Python data)."""
    return spark.range(0).select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def create_subscribers_table(spark: SparkSession, location: str) -> DataFrame:
    """Create the subscribers table with its fixed schema unless a version exists.

    An existing table is left untouched and returned as it is.
    """
    if not committed_versions(spark, location):
        write_version(empty_frame(spark, SUBSCRIBERS_SCHEMA), location, 0)
    return read_version(spark, location)


def conform_to_subscribers(df: DataFrame) -> DataFrame:
    """Select the subscriber columns in table order with the table's types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SUBSCRIBERS_SCHEMA.fields])
