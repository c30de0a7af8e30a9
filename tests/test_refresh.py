"""Updating stored accounts: newest rows win, late files and repeated runs change nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnkit.plans.loading import refresh_subscribers
from churnkit.session import work_dir
from churnkit.sources.schema import RAW_COLUMNS, SUBSCRIBERS_SCHEMA
from churnkit.sources.tables import committed_versions, read_version, write_version

DAY = [dt.datetime(2026, 1, d) for d in range(1, 29)]
# Accounts and deliveries are made up for the tests.
STORED = {"a": DAY[4], "b": None, "c": DAY[9], "d": DAY[1], "untouched": DAY[1]}


def row(key, day, tenure, **cells):
    """A raw extract row that was cut on ``day`` and arrived at once, as text cells."""
    filled = dict.fromkeys(RAW_COLUMNS, "No") | {"customerid": key, "tenure_months": str(tenure), "monthly_charges": "10.5", "total_charges": "9", "senior_citizen": "1"}
    provenance = {"file_name": f"f{day}", "row_no": tenure, "extracted_at": DAY[day], "received_at": DAY[day]}
    return {**provenance, **filled, **cells}


@pytest.fixture
def table(spark, request):
    location = work_dir(spark, f"tests/{request.node.name}-{dt.datetime.now().timestamp()}")
    rows = [(k, key, 7, created) for k, (key, created) in enumerate(STORED.items())]
    known = spark.createDataFrame(rows, "id long, customer_id string, tenure int, created_at timestamp_ntz")
    columns = [(F.col(f.name) if f.name in known.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SUBSCRIBERS_SCHEMA]
    write_version(known.select(columns), location, 0)
    return location


def refresh(spark, table, rows):
    types = {"row_no": "int", "extracted_at": "timestamp_ntz", "received_at": "timestamp_ntz"}
    raw = spark.createDataFrame([tuple(r.values()) for r in rows], ", ".join(f"{c} {types.get(c, 'string')}" for c in rows[0]))
    return refresh_subscribers(spark, raw, table, f"{table}-quarantine")


def tenures(spark, table):
    return {r.customer_id: r.tenure for r in read_version(spark, table).collect()}


def test_the_newest_row_wins_if_it_is_newer_than_the_account(spark, table):
    rows = [row("a", 5, 20), row("a", 6, 21), row("a", 6, 22, gender=None), row("b", 0, 30), row("c", 9, 40), row("c", 3, 41), row("d", 20, 50), row("D", 21, 51), row("new", 5, 60), row("d", 25, 70, tenure_months="x")]
    result = refresh(spark, table, rows + rows[:3])
    assert tenures(spark, table) == {"a": 22, "b": 30, "c": 7, "d": 50, "untouched": 7}
    assert (result.changed, result.rejected) == (3, 1)
    a = read_version(spark, table).where("customer_id = 'a'").first()
    assert (a.id, a.gender, a.senior_citizen, a.total_charges, a.created_at, a.segment) == (0, None, 1, 9.0, DAY[4], None)
    assert [r.reason for r in read_version(spark, f"{table}-quarantine").collect()] == ["bad_tenure"]


def test_a_second_run_and_a_late_file_change_nothing(spark, table):
    rows = [row("a", 10, 20), row("b", 10, 30)]
    assert refresh(spark, table, rows).changed == 2
    assert refresh(spark, table, rows).changed == 0
    assert refresh(spark, table, [row("a", 7, 99), row("b", 9, 99)]).changed == 0
    assert tenures(spark, table) == {"a": 20, "b": 30, "c": 7, "d": 7, "untouched": 7}
    assert refresh(spark, table, [row("a", 11, 20)]).changed == 0, "a newer row with the same values is no change"


def test_rows_that_tie_are_taken_whole(spark, table):
    one, other = row("a", 10, 20, gender="x", partner="x"), row("a", 10, 20, gender="y", partner="y")
    refresh(spark, table, [one, other])
    found = read_version(spark, table).where("customer_id = 'a'").first()
    assert found.gender == found.partner != "No"


def test_a_failed_run_leaves_the_old_version(spark, table):
    with pytest.raises(Exception, match="extracted_at"):
        refresh(spark, table, [{k: v for k, v in row("a", 10, 20).items() if k != "extracted_at"}])
    assert committed_versions(spark, table) == [0]
