"""Feature frames built from stored subscriber rows.

All of these are projections: one output row per input row, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.features import (
    BINARY_FLAGS,
    avg_monthly_charge,
    equals_flag,
    missing_as_zero,
    service_count,
    tenure_group,
)
from churnkit.sources.schema import NON_FEATURE_COLUMNS

# Numbers the segmentation clusters on.
CLUSTER_FEATURES = ["tenure", "monthly_charges", "total_charges", "total_additional_services"]

# Numbers standardised for the churn model, and for the value model.
CHURN_SCALED = [
    "tenure", "monthly_charges", "total_charges", "total_additional_services",
    "avg_monthly_charge", "charge_difference",
]
CLV_SCALED = ["tenure", "monthly_charges", "total_additional_services"]


def drop_non_features(df: DataFrame, for_value_model: bool = False) -> DataFrame:
    """Drop key, audit and prediction columns (and, for the value model, the label and target).

    ``customer_id`` is kept as the row key; absent columns are skipped.
    """
    dropped = set(NON_FEATURE_COLUMNS)
    if for_value_model:
        dropped |= {"churn", "total_charges"}
    return df.select([c for c in df.columns if c not in dropped])


def fill_total_charges(df: DataFrame) -> DataFrame:
    """Total charges as stored beside a copy with NULL and NaN as 0.0."""
    return df.select("customer_id", "total_charges", missing_as_zero("total_charges").alias("total_charges_filled"))


def tenure_groups(df: DataFrame) -> DataFrame:
    return df.select("customer_id", "tenure", tenure_group("tenure").alias("tenure_group"))


def service_counts(df: DataFrame) -> DataFrame:
    return df.select("customer_id", service_count(present=df.columns).alias("total_additional_services"))


def charge_features(df: DataFrame) -> DataFrame:
    avg = avg_monthly_charge("total_charges", "tenure")
    return df.select(
        "customer_id",
        avg.alias("avg_monthly_charge"),
        (F.col("monthly_charges") - avg).alias("charge_difference"),
    )


def binary_flags(df: DataFrame) -> DataFrame:
    return df.select("customer_id", *[equals_flag(c, text).alias(c) for c, text in BINARY_FLAGS])


def cluster_features(df: DataFrame) -> DataFrame:
    """The four unscaled numbers segmentation clusters on, per subscriber."""
    return df.select(
        "customer_id",
        F.col("tenure").cast("int").alias("tenure"),
        F.col("monthly_charges").cast("double").alias("monthly_charges"),
        missing_as_zero("total_charges").alias("total_charges"),
        service_count(present=df.columns).alias("total_additional_services"),
    )


def numeric_base(df: DataFrame) -> DataFrame:
    """Subscriber rows with every derived number the models use, unscaled."""
    avg = avg_monthly_charge("total_charges", "tenure")
    return df.withColumns(
        {
            "total_charges_filled": missing_as_zero("total_charges"),
            "total_additional_services": service_count(present=df.columns),
            "avg_monthly_charge": avg,
            "charge_difference": F.col("monthly_charges") - avg,
            "tenure_group": tenure_group("tenure"),
        }
    )


def segment_points(df: DataFrame) -> DataFrame:
    """Values behind the segment scatter chart, NULL segments included."""
    return df.select(
        "customer_id", "tenure", "monthly_charges",
        missing_as_zero("total_charges").alias("total_charges"), "segment",
    )
