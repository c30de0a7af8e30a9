"""Histories, revenue movements and key spellings on small rows that show each rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from churnkit.operators.activity import revenue_movements
from churnkit.operators.drift import subscriber_drift
from churnkit.operators.history import subscriber_history
from churnkit.operators.keys import reconcile_account_keys
from churnkit.operators.refresh import EXTRACTED_COLUMNS


def conformed(spark, rows):
    """Made-up rows of (customer_id, day extracted, day received, contract, tenure); other columns are NULL."""
    frame = spark.createDataFrame(rows, "customer_id string, extracted int, received int, contract string, tenure int")
    day = lambda c: F.expr(f"timestamp_ntz '2026-01-01 00:00:00' + make_dt_interval({c})")
    frame = frame.withColumns({"extracted_at": day("extracted"), "received_at": day("received"), "file_name": F.lit("f"), "row_no": F.lit(1)})
    kinds = {"senior_citizen": "int", "monthly_charges": "double", "total_charges": "double"}
    return frame.withColumns({c: F.lit(None).cast(kinds.get(c, "string")) for c in EXTRACTED_COLUMNS if c not in frame.columns})


def test_versions_follow_time_and_not_arrival(spark):
    rows = [("a", 1, 1, "month", 1), ("a", 1, 1, "month", 1), ("a", 5, 5, "month", 1), ("a", 9, 9, "month", 1), ("a", 7, 20, "year", None), ("b", 3, 3, "x", 1), ("b", 3, 4, None, 1)]
    found = subscriber_history(conformed(spark, rows)).orderBy("customer_id", "version").collect()
    day = lambda k: dt.datetime(2026, 1, 1) + dt.timedelta(k)
    assert [(r.customer_id, r.version, r.valid_from, r.valid_to, r.contract) for r in found] == [
        ("a", 1, day(1), day(7), "month"), ("a", 2, day(7), day(9), "year"), ("a", 3, day(9), None, "month"), ("b", 1, day(3), None, None),
    ]


def test_revenue_changes_add_up_over_empty_months(spark):
    rows = [("a", "2025-11-03", 10.0), ("a", "2025-11-20", None), ("b", "2025-11-03", 5.0), ("a", "2025-12-31", 4.0), ("b", "2026-03-01", 7.0), ("c", "2026-03-02", -2.0)]
    invoices = spark.createDataFrame(rows, "customer_id string, billed_at string, amount double").withColumn("billed_at", F.col("billed_at").cast("timestamp_ntz"))
    found = revenue_movements(invoices).orderBy("month").collect()
    assert [tuple(r)[1:] for r in found] == [
        (0.0, 15.0, 0.0, 0.0, 0.0, 0.0, 15.0, 2, 0, 0, 2),
        (15.0, 0.0, 0.0, 0.0, -6.0, -5.0, 4.0, 0, 0, 1, 1),
        (4.0, 0.0, 0.0, 0.0, 0.0, -4.0, 0.0, 0, 0, 1, 0),
        (0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0, 0, 0, 0),
        (0.0, -2.0, 7.0, 0.0, 0.0, 0.0, 5.0, 1, 1, 0, 2),
    ]
    assert revenue_movements(invoices.where("false")).count() == 0


def test_spellings_of_a_key_share_its_account(spark):
    table = lambda name, *keys: spark.createDataFrame([(k,) for k in keys], f"{name} string")
    found = reconcile_account_keys(
        table("customer_id", "A-1", "Ä 2"), table("customerid", " a-1", "a-1 ", None, "", "  "), table("customer_id", "x9", "X9", "X9"), table("customer_id", "ä 2\n", "a -1")
    )
    assert {r.customer_id: (r.account_key, r.is_stored) for r in found.collect()} == {
        "A-1": ("A-1", True), " a-1": ("A-1", True), "a-1 ": ("A-1", True), "Ä 2": ("Ä 2", True), "ä 2\n": ("Ä 2", True),
        "x9": ("X9", False), "X9": ("X9", False), "a -1": ("a -1", False),
    }


def test_drift_is_none_for_equal_rows_and_full_for_unlike_ones(spark):
    stored = conformed(spark, [("a", 1, 1, "month", 1), ("b", 1, 1, "year", 3)])
    new = stored.union(conformed(spark, [("c", 40, 40, "two years", 2), ("d", 40, 40, None, None)]))
    found = {(r.month.month, r.attribute): r.distance for r in subscriber_drift(new, stored).collect()}
    assert len(found) == 2 * len(EXTRACTED_COLUMNS)
    assert (found[1, "contract"], found[1, "tenure"], found[2, "contract"], found[2, "tenure"]) == (0, 0, 1, 0.5)
    assert found[1, "monthly_charges"] is None and found[2, "total_charges"] == 0 and found[2, "gender"] == 0
    assert all(r.distance is None for r in subscriber_drift(new, stored.where("false")).collect())
