"""Schemas of the subscriber table and the raw extract."""

from __future__ import annotations

from pyspark.sql import types as T

# The six add-on service columns, in table order.
ADD_ONS = [
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
]

# The subscribers table, in table order, with its Spark types.
SUBSCRIBER_FIELDS = [
    ("id", T.LongType()),
    ("customer_id", T.StringType()),
    ("gender", T.StringType()),
    ("senior_citizen", T.IntegerType()),
    ("partner", T.StringType()),
    ("dependents", T.StringType()),
    ("tenure", T.IntegerType()),
    ("contract", T.StringType()),
    ("paperless_billing", T.StringType()),
    ("payment_method", T.StringType()),
    ("phone_service", T.StringType()),
    ("multiple_lines", T.StringType()),
    ("internet_service", T.StringType()),
    ("online_security", T.StringType()),
    ("online_backup", T.StringType()),
    ("device_protection", T.StringType()),
    ("tech_support", T.StringType()),
    ("streaming_tv", T.StringType()),
    ("streaming_movies", T.StringType()),
    ("monthly_charges", T.DoubleType()),
    ("total_charges", T.DoubleType()),
    ("churn", T.StringType()),
    ("predicted_churn", T.DoubleType()),
    ("predicted_clv", T.DoubleType()),
    ("segment", T.StringType()),
    ("created_at", T.TimestampNTZType()),
]

SUBSCRIBER_COLUMNS = [name for name, _ in SUBSCRIBER_FIELDS]

SUBSCRIBERS_SCHEMA = T.StructType(
    [T.StructField(name, dtype, nullable=name != "customer_id") for name, dtype in SUBSCRIBER_FIELDS]
)

# Raw extract header text and the column each one loads into, in file order.
RAW_HEADERS = [
    ("CustomerID", "customerid"),
    ("Gender", "gender"),
    ("Senior Citizen", "senior_citizen"),
    ("Partner", "partner"),
    ("Dependents", "dependents"),
    ("Tenure Months", "tenure_months"),
    ("Phone Service", "phone_service"),
    ("Multiple Lines", "multiple_lines"),
    ("Internet Service", "internet_service"),
    ("Online Security", "online_security"),
    ("Online Backup", "online_backup"),
    ("Device Protection", "device_protection"),
    ("Tech Support", "tech_support"),
    ("Streaming TV", "streaming_tv"),
    ("Streaming Movies", "streaming_movies"),
    ("Contract", "contract"),
    ("Paperless Billing", "paperless_billing"),
    ("Payment Method", "payment_method"),
    ("Monthly Charges", "monthly_charges"),
    ("Total Charges", "total_charges"),
    ("Churn Label", "churn_label"),
]

RAW_COLUMNS = [column for _, column in RAW_HEADERS]

# Raw extract rows as read from files: where they came from, then 21 text cells.
RAW_EXTRACT_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("row_no", T.IntegerType())]
    + [T.StructField(column, T.StringType()) for column in RAW_COLUMNS]
)

# Category columns copied as text from the raw extract into the table.
CATEGORY_COLUMNS = [
    "gender", "partner", "dependents", "phone_service", "multiple_lines", "internet_service",
    *ADD_ONS,
    "contract", "paperless_billing", "payment_method",
]

# Columns dropped before modelling: keys, audit and prediction columns.
NON_FEATURE_COLUMNS = ["id", "created_at", "predicted_churn", "predicted_clv", "segment"]

# Columns one-hot encoded for the models (tenure_group is derived).
ONE_HOT_COLUMNS = ["contract", "payment_method", "multiple_lines", "internet_service", *ADD_ONS, "tenure_group"]
