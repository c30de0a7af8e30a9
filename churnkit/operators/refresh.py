"""Bring stored accounts up to date with the newest extract row delivered for them.

The extract is first reduced to one row per account by a combining aggregate, so an
account that stands in every file doesn't skew the join with the stored table.  The
time at which an account's values were extracted stays beside them in the table, so
that a file which arrives in a later run never undoes newer values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.operators.dedup import keep_by_order
from churnkit.sources.schema import SUBSCRIBER_COLUMNS

# Columns of a stored account that no extract row changes.
KEPT_COLUMNS = ["id", "customer_id", "predicted_churn", "predicted_clv", "segment", "created_at"]
EXTRACTED_COLUMNS = [c for c in SUBSCRIBER_COLUMNS if c not in KEPT_COLUMNS]

# Order that picks an account's newest extract row.
NEWEST = ["extracted_at", "received_at", "file_name", "row_no"]

# When the values of a refreshed account were extracted; NULL for one that never was refreshed.
REFRESHED_AT = "refreshed_at"
CHANGED = "_changed"


def refresh_accounts(conformed: DataFrame, stored: DataFrame) -> DataFrame:
    """``stored`` with newer values where the extract has them, ``refreshed_at`` and ``_changed``.

    An account takes all extracted columns of its newest row, NULLs included, if that row was extracted after
    both ``created_at`` and ``refreshed_at``; a NULL time counts as earliest.  ``_changed`` tells
    whether any value differs.  Accounts that are not stored are ignored, and no stored row is lost or repeated.
    """
    newest = keep_by_order(conformed.select("customer_id", *NEWEST, *EXTRACTED_COLUMNS), keys=["customer_id"], order=NEWEST)
    newest = newest.select("customer_id", F.struct("extracted_at", *EXTRACTED_COLUMNS).alias("_new"))
    refreshed = F.col(REFRESHED_AT) if REFRESHED_AT in stored.columns else F.lit(None).cast("timestamp_ntz")
    joined = stored.withColumn(REFRESHED_AT, refreshed).join(newest, "customer_id", "left")
    known, extracted = F.greatest("created_at", REFRESHED_AT), F.col("_new.extracted_at")
    newer = F.coalesce(extracted > known, extracted.isNotNull())
    differs = F.lit(False)
    for c in EXTRACTED_COLUMNS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_new.{c}"))

    def value(name: str) -> F.Column:
        return F.when(newer, F.col(f"_new.{name}")).otherwise(F.col(name)).alias(name)

    columns = [value(c) if c in EXTRACTED_COLUMNS else F.col(c) for c in stored.columns if c != REFRESHED_AT]
    return joined.select(
        *columns, F.when(newer, extracted).otherwise(F.col(REFRESHED_AT)).alias(REFRESHED_AT), (newer & differs).alias(CHANGED)
    )
