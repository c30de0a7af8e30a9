"""Reading a stored subscribers table from a relational database over JDBC.

The read is split into ``partitions`` ranges of the integer ``id`` column, so
each executor fetches its own slice; the bounds come from one small query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.sources.tables import conform_to_subscribers


def read_subscribers_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "customers",
    properties: dict[str, str] | None = None,
    partitions: int = 64,
) -> DataFrame:
    """The subscribers table read in parallel slices of its id range."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) AS b", properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return conform_to_subscribers(spark.read.jdbc(url, table, properties=props))
    frame = spark.read.jdbc(
        url,
        table,
        column="id",
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=partitions,
        properties=props,
    )
    return conform_to_subscribers(frame)
