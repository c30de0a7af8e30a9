"""Headed CSV extract files read with an explicit all-text schema.

Each file's header line decides where the 21 used columns sit; files with the
same header layout are read together by Spark's CSV source with a text schema
in that layout (no type inference), so column order may differ between
deliveries and unused columns are ignored.  Multi-line mode keeps quoted line
breaks inside a cell and reads each file whole, which also keeps its rows in
order for the row numbers.  Quotes inside a quoted cell are doubled, as in
RFC 4180.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from churnkit.sources.schema import RAW_HEADERS


class MissingHeaderError(ValueError):
    """An extract file lacks one of the used headers."""


def _list_files(spark: SparkSession, location: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(path)
    files = []
    for status in statuses or []:
        if status.isDirectory():
            for child in fs.listStatus(status.getPath()):
                name = child.getPath().getName()
                if child.isFile() and not name.startswith(("_", ".")):
                    files.append(child.getPath().toString())
        else:
            files.append(status.getPath().toString())
    return sorted(files)


def _header_line(spark: SparkSession, file_path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(file_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(path)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    if line is None:
        return []
    return next(csv.reader(io.StringIO(line.lstrip("﻿"))), [])


def read_extract_csv(spark: SparkSession, location: str) -> DataFrame:
    """Raw extract rows from headed CSV files: file_name, row_no and the 21 cells as text.

    Empty cells read as NULL; other cells keep spaces, case and Unicode.  A file
    missing a used header fails the job before any data is read.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for file_path in _list_files(spark, location):
        header = tuple(_header_line(spark, file_path))
        missing = [h for h, _ in RAW_HEADERS if h not in header]
        if missing:
            raise MissingHeaderError(f"{file_path} lacks headers {missing}")
        groups.setdefault(header, []).append(file_path)
    parts = []
    for header, files in groups.items():
        names = [f"_c{i}" for i in range(len(header))]
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        position = {h: i for i, h in reversed(list(enumerate(header)))}
        frame = (
            spark.read.schema(schema)
            .option("header", True)
            .option("multiLine", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(files)
        )
        parts.append(
            frame.select(
                F.col("_metadata.file_name").alias("file_name"),
                F.monotonically_increasing_id().alias("_seq"),
                *[
                    F.when(F.col(f"_c{position[h]}") != F.lit(""), F.col(f"_c{position[h]}")).alias(column)
                    for h, column in RAW_HEADERS
                ],
            )
        )
    if not parts:
        raise FileNotFoundError(f"no extract files under {location}")
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    order = Window.partitionBy("file_name").orderBy("_seq")
    return rows.select(
        "file_name",
        F.row_number().over(order).cast("int").alias("row_no"),
        *[column for _, column in RAW_HEADERS],
    )


def read_extract_parquet(spark: SparkSession, location: str) -> DataFrame:
    """Raw extract rows from Parquet deliveries that carry the table's own column names.

    Every used column is read as text; a delivery missing one fails the job.
    """
    frame = spark.read.parquet(location)
    wanted = ["file_name", "row_no", *[column for _, column in RAW_HEADERS]]
    missing = [c for c in wanted if c not in frame.columns]
    if missing:
        raise MissingHeaderError(f"{location} lacks columns {missing}")
    extra = [c for c in ("extracted_at", "received_at") if c in frame.columns]
    return frame.select(
        F.col("file_name").cast("string"),
        F.col("row_no").cast("int"),
        *[F.col(c) for c in extra],
        *[F.col(column).cast("string").alias(column) for _, column in RAW_HEADERS],
    )
