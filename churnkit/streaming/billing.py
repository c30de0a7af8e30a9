"""Activity per account and month, kept up to date while the billing log arrives.

The stream keeps the best copy of every invoice as keyed state, in the checkpoint.  When
a better copy arrives, the old one is taken back and the new one counted, wherever in time they lie.  So only
changes leave the keyed step.  Each batch sums its changes per account and month and stores them as its own part;
the activity table is the sum of all parts.  A batch costs what it changes, however long the log has run.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from churnkit.streaming.parts import merge_parts, read_parts, run_stream

BILLING_SCHEMA = T.StructType(
    [
        T.StructField("invoice_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("billed_at", T.TimestampNTZType()),
        T.StructField("posted_at", T.TimestampNTZType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("kind", T.StringType()),
        T.StructField("payment_method", T.StringType()),
    ]
)

# Invoices with neighbouring ids share one entry of keyed state, of at most this many.  One call per invoice would cost far more than its work.
BLOCK = 512

# Spark's own default keeps the whole state in the executors' memory.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# An invoice's copy as the state keeps it: the greatest by these columns in order, NULL lowest, stays.  Times are microseconds.
COPY = ["posted", "billed", "has_amount", "amount", "kind", "payment_method", "customer_id", "month"]
CHANGE_SCHEMA = "sign int, posted long, billed long, has_amount int, amount double, kind string, payment_method string, customer_id string, month string"
ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("invoices", T.LongType()),
        T.StructField("refunds", T.LongType()),
        T.StructField("net_amount", T.DoubleType()),
    ]
)


def _copies(billing: DataFrame) -> DataFrame:
    """Invoice copies with columns that compare the same in Python as in SQL, without NULLs in numbers."""

    def micros(column: str) -> F.Column:
        return F.coalesce(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), column), F.lit(-(1 << 63)))

    # 0 without an amount, 2 for NaN, which is greater than all numbers.
    has_amount = F.when(F.col("amount").isNull(), 0).when(F.isnan("amount"), 2).otherwise(1)
    return billing.select(
        F.expr(f"invoice_id div {BLOCK}").alias("block"), F.coalesce(F.col("invoice_id").cast("string"), F.lit("")).alias("invoice"),
        micros("posted_at").alias("posted"), micros("billed_at").alias("billed"), has_amount.alias("has_amount"),
        F.when(has_amount == 1, F.col("amount")).otherwise(0.0).alias("amount"), "kind", "payment_method", "customer_id",
        F.date_format("billed_at", "yyyy-MM-01").alias("month"),
    )


def _order(copy: list) -> tuple:
    return (*copy[:4], *((x is not None, x or "") for x in copy[4:7]))


def _changes(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the best copy of each invoice in a block; returns the copies taken back (sign -1) and those counted now (sign 1)."""
    old = json.loads(state.get[0]) if state.exists else {}
    best = dict(old)
    for chunk in chunks:
        for invoice, *copy in zip(*(chunk[c].tolist() for c in ("invoice", *COPY)), strict=True):
            if invoice not in best or _order(copy) > _order(best[invoice]):
                best[invoice] = copy
    changed = [k for k, copy in best.items() if old.get(k) != copy]
    if changed:
        state.update((json.dumps(best),))
        yield pd.DataFrame([(-1, *old[k]) for k in changed if k in old] + [(1, *best[k]) for k in changed], columns=["sign", *COPY])


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy("customer_id", "month").agg(*(F.sum(c).alias(c) for c in ("invoices", "refunds", "net_amount")))


def billing_activity(spark: SparkSession, output_location: str) -> DataFrame:
    """The activity so far: invoices, refunds and net amount of each account and month that has an invoice."""
    return _summed(read_parts(spark, f"{output_location}/activity", ACTIVITY_SCHEMA)).where("invoices > 0")


def stream_billing_activity(
    spark: SparkSession, landing: str, output_location: str, max_files_per_trigger: int = 1, stop_after_batches: int | None = None
) -> DataFrame:
    """Follow the billing files in ``landing`` to their end and return the activity table.

    Each invoice counts once, in the copy that ``deduplicate_billing`` would keep of the whole log, in the month it was billed.
    Calling again continues where the last run stopped, even in the middle of a batch.  ``stop_after_batches`` ends a run early.
    The invoices' state is kept in RocksDB, so that it need not fit into memory.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        sign = F.col("sign").cast("long")
        counted = batch.select(
            "customer_id", F.to_date("month").alias("month"), sign.alias("invoices"),
            (sign * F.coalesce(F.col("kind") == "refund", F.lit(False)).cast("long")).alias("refunds"),
            (F.col("sign") * F.when(F.col("has_amount") == 2, float("nan")).otherwise(F.col("amount"))).alias("net_amount"),
        )
        _summed(counted).write.mode("overwrite").parquet(f"{output_location}/activity/batch={batch_id}")

    stream = spark.readStream.schema(BILLING_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).option("latestFirst", False).parquet(landing)
    changes = _copies(stream).groupBy("block").applyInPandasWithState(
        _changes, CHANGE_SCHEMA, "copies string", "update", GroupStateTimeout.NoTimeout
    )
    writer = changes.writeStream.outputMode("update").foreachBatch(add).option("checkpointLocation", f"{output_location}/checkpoint")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        run_stream(writer, stop_after_batches)
    finally:
        spark.conf.set(STATE_STORE, before)
    merge_parts(spark, f"{output_location}/activity", ACTIVITY_SCHEMA, _summed)
    return billing_activity(spark, output_location)
