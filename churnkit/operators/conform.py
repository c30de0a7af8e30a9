"""Validate raw extract rows and type them into subscriber columns.

One projection tags every raw row with the first failing check (or none);
accepted rows and quarantined rows are two filters of that projection, so a
row is always in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.parsing import (
    blank_key,
    is_number_text,
    normalize_senior,
    number_or_null,
    parse_total_charges,
    truncated_int,
)
from churnkit.sources.schema import CATEGORY_COLUMNS

REJECT_REASON = "reject_reason"

# Reasons a raw row is quarantined, in the order they are checked.
REASONS = ["missing_key", "bad_tenure", "bad_monthly_charges"]

# Columns carried from the raw row when they exist.
CARRIED = ["file_name", "row_no", "extracted_at", "received_at"]


def with_reject_reason(raw: DataFrame) -> DataFrame:
    """Add ``reject_reason``: the first failing check, or NULL for a usable row."""
    reason = (
        F.when(blank_key("customerid"), F.lit("missing_key"))
        .when(~is_number_text("tenure_months"), F.lit("bad_tenure"))
        .when(~is_number_text("monthly_charges"), F.lit("bad_monthly_charges"))
    )
    return raw.withColumn(REJECT_REASON, reason)


def conformed_columns(raw: DataFrame, carry: list[str] | None = None) -> list:
    carried = [c for c in (carry if carry is not None else CARRIED) if c in raw.columns]
    return (
        [F.col(c) for c in carried]
        + [F.col("customerid").alias("customer_id")]
        + [F.col("gender"), normalize_senior("senior_citizen").alias("senior_citizen")]
        + [F.col("partner"), F.col("dependents"), truncated_int("tenure_months").alias("tenure")]
        + [F.col(c) for c in CATEGORY_COLUMNS if c not in ("gender", "partner", "dependents")]
        + [
            number_or_null("monthly_charges").alias("monthly_charges"),
            parse_total_charges("total_charges").alias("total_charges"),
            F.col("churn_label").alias("churn"),
        ]
    )


def conform_extract(raw: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Rows that pass validation, renamed and typed as subscriber columns.

    The key is kept exactly as sent; category text is copied unchanged; tenure is
    truncated toward zero; total charges and the senior flag use their parsers.
    ``carry`` names the provenance columns kept in front (file, row, times).
    """
    tagged = with_reject_reason(raw)
    return tagged.where(F.col(REJECT_REASON).isNull()).select(conformed_columns(raw, carry))


def reject_extract_rows(raw: DataFrame) -> DataFrame:
    """Rows that fail validation: file_name, row_no, customerid and the reason."""
    tagged = with_reject_reason(raw)
    return tagged.where(F.col(REJECT_REASON).isNotNull()).select(
        "file_name", "row_no", "customerid", F.col(REJECT_REASON).alias("reason")
    )


def parse_total_charges_report(raw: DataFrame) -> DataFrame:
    """Raw total-charges text beside its parsed value, one row per raw row."""
    return raw.select(
        "file_name", "row_no", "total_charges", parse_total_charges("total_charges").alias("total_charges_value")
    )


def normalize_senior_report(raw: DataFrame) -> DataFrame:
    """Raw senior-citizen text beside its 0/1 flag, one row per raw row."""
    return raw.select("file_name", "row_no", "senior_citizen", normalize_senior("senior_citizen").alias("senior_flag"))
