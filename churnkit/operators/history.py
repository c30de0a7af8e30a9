"""How accounts changed over time: versions with validity periods, rebuilt from all delivered extract rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnkit.operators.dedup import keep_by_order
from churnkit.operators.refresh import EXTRACTED_COLUMNS


def subscriber_history(conformed: DataFrame) -> DataFrame:
    """(customer_id, version, valid_from, valid_to, extracted columns): one row per account and version.

    Rows take their place by ``extracted_at``, whenever their file arrived.  Of an account's rows with the same time the
    one received last counts, then the greatest file name and row number.  A row that differs from the one before in any column starts a
    version; NULLs are equal to each other.  Going back to earlier values is a new version.  ``valid_to`` is the next
    version's ``valid_from``, and NULL for the current one.

    Repeated rows are dropped by a combining aggregate first, so an account is put in order with one row per time at which
    it was extracted.
    """
    rows = conformed.select("customer_id", "extracted_at", "received_at", "file_name", "row_no", *EXTRACTED_COLUMNS)
    rows = keep_by_order(rows, keys=["customer_id", "extracted_at"], order=["received_at", "file_name", "row_no"])
    in_order = Window.partitionBy("customer_id").orderBy("extracted_at")
    values = F.struct(*EXTRACTED_COLUMNS)
    starts = F.row_number().over(in_order) == 1
    changes = rows.withColumn("_starts", starts | ~values.eqNullSafe(F.lag(values).over(in_order))).where("_starts")
    return changes.select(
        "customer_id",
        F.row_number().over(in_order).alias("version"),
        F.col("extracted_at").alias("valid_from"),
        F.lead("extracted_at").over(in_order).alias("valid_to"),
        *EXTRACTED_COLUMNS,
    )
