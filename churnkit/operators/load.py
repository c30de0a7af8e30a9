"""Insert new accounts from conformed extract rows; report what a load did.

Stored accounts are never updated.  New keys are first reduced to one row each
(a map-side combining aggregate, so a key repeated across many files does not
skew the shuffle) and only then anti-joined with the stored keys; both sides
are then unique per key and Spark plans a sort-merge or, when one side is
measured small, a broadcast join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnkit.functions.features import wall_clock
from churnkit.operators.conform import REJECT_REASON, conformed_columns, with_reject_reason
from churnkit.operators.dedup import keep_by_order
from churnkit.session import work_dir
from churnkit.sources.schema import SUBSCRIBER_COLUMNS, SUBSCRIBERS_SCHEMA

# Order that picks the winning row when a new key arrives several times.
FIRST_ARRIVAL = ["received_at", "file_name", "row_no"]

CONFORMED_ORDER = [
    "customer_id", "file_name", "row_no", "received_at", "gender", "senior_citizen", "partner",
    "dependents", "tenure", "phone_service", "multiple_lines", "internet_service", "online_security",
    "online_backup", "device_protection", "tech_support", "streaming_tv", "streaming_movies",
    "contract", "paperless_billing", "payment_method", "monthly_charges", "total_charges", "churn",
]


# Incoming batches with fewer distinct keys than this look them up by broadcast.
BROADCAST_KEYS_BELOW = 2_000_000


class DuplicateNewKeyError(ValueError):
    """A new account key has several accepted rows and the load mode forbids it."""


def stored_keys(stored: DataFrame) -> DataFrame:
    return stored.select("customer_id")


def stored_hits(keys: DataFrame, stored: DataFrame, broadcast_keys_below: int | None = None) -> DataFrame:
    """The distinct ``customer_id`` values of ``keys`` that are stored.

    With ``broadcast_keys_below``, incoming keys fewer than that are counted,
    broadcast, and matched against one column-pruned scan of the stored keys,
    so the stored table is never shuffled; otherwise Spark picks the join.
    """
    incoming = keys.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    if broadcast_keys_below is not None:
        if incoming.count() < broadcast_keys_below:
            return stored_keys(stored).join(F.broadcast(incoming), "customer_id", "left_semi")
    return stored_keys(stored).join(incoming, "customer_id", "left_semi")


def insert_if_absent(conformed: DataFrame, stored: DataFrame, broadcast_keys_below: int | None = None) -> DataFrame:
    """One row per key not yet stored: the first to arrive (received_at, file_name, row_no).

    By default the incoming keys are anti-joined with the stored keys and Spark
    picks the join.  A small incoming batch against a huge table (a stream's
    micro-batch) can pass ``broadcast_keys_below``: when the batch has fewer
    distinct keys than that, they are counted, broadcast, and used to pick the
    stored keys they hit with one scan and no shuffle of the stored table;
    above the limit the default join is used.
    """
    cols = [c for c in CONFORMED_ORDER if c in conformed.columns]
    first = keep_by_order(conformed.select(*cols), keys=["customer_id"], order=FIRST_ARRIVAL, pick="min")
    if broadcast_keys_below is None:
        return first.join(stored_keys(stored), "customer_id", "left_anti").select(*cols)
    hits = stored_hits(conformed, stored, broadcast_keys_below)
    return first.join(hits, "customer_id", "left_anti").select(*cols)


def duplicate_new_keys(conformed: DataFrame, stored: DataFrame) -> DataFrame:
    """New keys with two or more accepted rows (exact repeats counted)."""
    counts = conformed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") >= 2).join(stored_keys(stored), "customer_id", "left_anti")


def next_id(stored: DataFrame) -> int:
    """One more than the largest stored id (1 for an empty table); one small aggregate."""
    top = stored.agg(F.max("id").alias("top")).first()["top"]
    return 1 if top is None else int(top) + 1


def numbered(rows: DataFrame, first_id: int) -> DataFrame:
    """``rows`` with an ``id`` that counts up from ``first_id``.

    The rows are checkpointed with their partition and their place in it, so
    that both stay as they are.  One count per partition then gives the id at
    which each partition starts; no task sees more than its own rows.
    """
    work_dir(rows.sparkSession)
    placed = rows.withColumn("_part", F.spark_partition_id()).withColumn("_place", F.monotonically_increasing_id())
    placed = placed.checkpoint()
    counts = placed.groupBy("_part").agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"))
    before = F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")
    starts = counts.select("_part", (F.lit(first_id).cast("bigint") + before - F.col("_first")).alias("_shift"))
    return placed.join(F.broadcast(starts), "_part").withColumn("id", F.col("_place") + F.col("_shift")).drop("_part", "_place", "_shift")


def as_new_subscribers(
    new_rows: DataFrame, load_time: F.Column | dt.datetime | None, first_id: int = 1
) -> DataFrame:
    """Conformed new rows shaped as subscriber rows stamped with the load time.

    Ids run from ``first_id`` without gaps.  ``load_time=None`` stamps each row
    with its own received_at.
    """
    if load_time is None:
        created = F.col("received_at")
    elif isinstance(load_time, dt.datetime):
        created = wall_clock(load_time)
    else:
        created = load_time
    filled = numbered(new_rows, first_id).select(
        "id",
        *[F.col(c) for c in new_rows.columns if c in SUBSCRIBER_COLUMNS and c != "customer_id"],
        F.col("customer_id"),
        created.cast("timestamp_ntz").alias("created_at"),
    )
    return filled.select(
        [
            (F.col(f.name) if f.name in filled.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in SUBSCRIBERS_SCHEMA.fields
        ]
    )


def append_new_accounts(
    conformed: DataFrame,
    stored: DataFrame,
    load_time: dt.datetime | None,
    on_duplicate: str = "error",
    broadcast_keys_below: int | None = BROADCAST_KEYS_BELOW,
) -> DataFrame:
    """The subscribers table after inserting new keys; stored rows are unchanged, further columns included.

    ``on_duplicate='error'`` raises before anything is written when a new key
    has several accepted rows; ``'first'`` keeps the first to arrive.  When the
    extract has fewer distinct keys than ``broadcast_keys_below`` they are
    looked up in the table by broadcast (see ``insert_if_absent``).
    """
    if on_duplicate not in ("error", "first"):
        raise ValueError("on_duplicate must be 'error' or 'first'")
    if on_duplicate == "error":
        clash = duplicate_new_keys(conformed, stored).limit(1).collect()
        if clash:
            raise DuplicateNewKeyError(f"new account key {clash[0]['customer_id']!r} arrives more than once")
    new_rows = insert_if_absent(conformed, stored, broadcast_keys_below)
    inserted = as_new_subscribers(new_rows, load_time, next_id(stored))
    others = [c for c in stored.columns if c not in SUBSCRIBER_COLUMNS]
    current = stored.select([F.col(f.name).cast(f.dataType) for f in SUBSCRIBERS_SCHEMA.fields] + others)
    return current.unionByName(inserted, allowMissingColumns=True)


def load_report(raw: DataFrame, stored: DataFrame, broadcast_keys_below: int | None = BROADCAST_KEYS_BELOW) -> DataFrame:
    """Counts a load prints, one row per measure.

    Each part is a small aggregate turned into (measure, value) rows; the parts
    are unioned and summed per measure, so no part needs another's result.
    """
    tagged = with_reject_reason(raw)
    read_measures = ["rows_read", "rejected_missing_key", "rejected_bad_tenure",
                     "rejected_bad_monthly_charges", "rows_conformed"]
    counts = tagged.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col(REJECT_REASON) == "missing_key").alias("rejected_missing_key"),
        F.count_if(F.col(REJECT_REASON) == "bad_tenure").alias("rejected_bad_tenure"),
        F.count_if(F.col(REJECT_REASON) == "bad_monthly_charges").alias("rejected_bad_monthly_charges"),
        F.count_if(F.col(REJECT_REASON).isNull()).alias("rows_conformed"),
    )
    conformed = tagged.where(F.col(REJECT_REASON).isNull()).select(F.col("customerid").alias("customer_id"))
    per_key = conformed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    new = per_key.join(stored_hits(conformed, stored, broadcast_keys_below), "customer_id", "left_anti").agg(
        F.count(F.lit(1)).alias("new_keys"),
        F.count_if(F.col("rows") >= 2).alias("duplicate_new_keys"),
    ).withColumn("inserted", F.col("new_keys")).withColumn("stored_after", F.col("new_keys"))
    before = stored.agg(F.count(F.lit(1)).alias("stored_before")).withColumn(
        "stored_after", F.col("stored_before")
    )

    def long(df: DataFrame, names: list[str]) -> DataFrame:
        return df.select([F.col(n).cast("bigint") for n in names]).unpivot([], names, "measure", "value")

    parts = (
        long(counts, read_measures)
        .unionByName(long(before, ["stored_before", "stored_after"]))
        .unionByName(long(new, ["new_keys", "duplicate_new_keys", "inserted", "stored_after"]))
    )
    return parts.groupBy("measure").agg(F.sum("value").cast("bigint").alias("value"))


def extract_file_report(
    raw: DataFrame, stored: DataFrame, broadcast_keys_below: int | None = BROADCAST_KEYS_BELOW
) -> DataFrame:
    """Per delivered file: rows, rejects by reason, accepted rows, stored rows and new keys.

    Rows are first counted per (file, key, reason), which collapses an account
    repeated inside a file before the key is looked up among stored accounts.
    """
    tagged = with_reject_reason(raw)
    per_key = tagged.groupBy("file_name", F.col("customerid").alias("customer_id"), REJECT_REASON).agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("received_at")
    )
    hits = stored_hits(per_key, stored, broadcast_keys_below).withColumn("_stored", F.lit(True))
    marked = per_key.join(hits, "customer_id", "left")
    accepted = F.col(REJECT_REASON).isNull()
    stored_hit = F.col("_stored").isNotNull()

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

    return marked.groupBy("file_name").agg(
        F.min("received_at").alias("first_received_at"),
        F.sum("n").cast("bigint").alias("rows"),
        rows_where(F.col(REJECT_REASON) == "missing_key").alias("rejected_missing_key"),
        rows_where(F.col(REJECT_REASON) == "bad_tenure").alias("rejected_bad_tenure"),
        rows_where(F.col(REJECT_REASON) == "bad_monthly_charges").alias("rejected_bad_monthly_charges"),
        rows_where(accepted).alias("conformed"),
        rows_where(accepted & stored_hit).alias("stored_rows"),
        F.count_if(accepted & ~stored_hit).cast("bigint").alias("new_keys"),
    )


__all__ = [
    "DuplicateNewKeyError",
    "append_new_accounts",
    "as_new_subscribers",
    "next_id",
    "stored_hits",
    "conformed_columns",
    "duplicate_new_keys",
    "extract_file_report",
    "insert_if_absent",
    "load_report",
]
