"""Activity from a billing stream equals the batch result for any batches, restarts and replays."""

from __future__ import annotations

import math
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from churnkit.plans.oracles import ORACLE_SQL
from churnkit.sources.tables import read_table
from churnkit.streaming.billing import ACTIVITY_SCHEMA, STATE_STORE, _summed, billing_activity, stream_billing_activity
from churnkit.streaming.parts import merge_parts, part_paths
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows


@pytest.fixture(scope="module")
def landing(spark, data_root):
    """The log in six files by posting time; rows without one are dealt among all."""
    folder = tempfile.mkdtemp(prefix="billing-")
    frame = read_table(spark, f"{data_root}/odd", "billing_transactions").toPandas().sort_values("posted_at", na_position="last", ignore_index=True)
    posted = frame["posted_at"].notna()
    cut = frame.index * 6 // posted.sum()
    for k in range(6):
        path = os.path.join(folder, f"{k}.parquet")
        rows = frame[(posted & (cut == k)) | (~posted & (frame.index % 6 == k))]
        rows.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(path, (1_700_000_000 + 10 * k,) * 2)
    return folder


@pytest.fixture(scope="module")
def expected(data_root):
    return duck_rows(duck(f"{data_root}/odd"), ORACLE_SQL["stream_billing_activity"])


@pytest.mark.parametrize("files", [1, 4])
def test_any_cut_and_a_restart_give_the_batch_result(spark, landing, expected, files):
    out = tempfile.mkdtemp(prefix="activity-")
    stream_billing_activity(spark, landing, out, files, stop_after_batches=1)
    assert_same_rows(spark_rows(stream_billing_activity(spark, landing, out, files)), expected)
    assert_same_rows(spark_rows(stream_billing_activity(spark, landing, out, files)), expected)


def test_a_replayed_batch_changes_nothing(spark, landing, expected):
    out = tempfile.mkdtemp(prefix="activity-")
    stream_billing_activity(spark, landing, out, 2)
    last = max(int(name) for name in os.listdir(f"{out}/checkpoint/commits") if name.isdigit())
    for name in (str(last), f".{last}.crc"):  # as if the run had died before it noted the batch as done
        if os.path.exists(f"{out}/checkpoint/commits/{name}"):
            os.remove(f"{out}/checkpoint/commits/{name}")
    assert_same_rows(spark_rows(stream_billing_activity(spark, landing, out, 2)), expected)


def test_merged_parts_hold_the_same_activity(spark, landing, expected):
    out = tempfile.mkdtemp(prefix="activity-")
    stream_billing_activity(spark, landing, out, 1)
    parts = len(part_paths(spark, f"{out}/activity"))
    merge_parts(spark, f"{out}/activity", ACTIVITY_SCHEMA, _summed, least=2)
    assert len(part_paths(spark, f"{out}/activity")) == 2 < parts
    assert_same_rows(spark_rows(billing_activity(spark, out)), expected)


def test_a_better_copy_moves_an_invoice(spark):
    """Made-up copies of one invoice: each later file replaces what the earlier one counted, or doesn't."""
    folder, out = tempfile.mkdtemp(prefix="billing-"), tempfile.mkdtemp(prefix="activity-")
    copies = [
        ("a", "2026-01-31", None, 5.0, "charge", [("a", "2026-01-01", 1, 0, 5.0)]),
        ("a", "2026-02-01", "2026-02-03", None, "refund", [("a", "2026-02-01", 1, 1, 0.0)]),
        ("a", "2026-01-31", "2026-02-02", 7.0, "charge", [("a", "2026-02-01", 1, 1, 0.0)]),
        ("b", "2026-02-01", "2026-02-03", math.nan, "charge", [("b", "2026-02-01", 1, 0, "nan")]),
    ]
    for k, (customer, billed, posted, amount, kind, expected) in enumerate(copies):
        row = spark.createDataFrame([(1, customer, billed, posted, amount, kind)], "invoice_id long, customer_id string, billed_at string, posted_at string, amount double, kind string")
        times = {c: F.col(c).cast("timestamp_ntz") for c in ("billed_at", "posted_at")}
        row.withColumns(times | {"payment_method": F.lit(None).cast("string")}).coalesce(1).write.parquet(f"{folder}/part{k}")
        name = next(n for n in os.listdir(f"{folder}/part{k}") if n.endswith(".parquet"))
        shutil.copy(f"{folder}/part{k}/{name}", f"{folder}/{k}.parquet")
        found = stream_billing_activity(spark, f"{folder}/*.parquet", out)
        assert [(r.customer_id, str(r.month), r.invoices, r.refunds, "nan" if math.isnan(r.net_amount) else r.net_amount) for r in found.collect()] == expected


def test_the_state_need_not_fit_into_memory(spark, landing):
    out, before = tempfile.mkdtemp(prefix="activity-"), spark.conf.get(STATE_STORE)
    stream_billing_activity(spark, landing, out, 6)
    stored = [name for _, _, names in os.walk(f"{out}/checkpoint/state") for name in names]
    assert any(name.endswith((".zip", ".changelog")) for name in stored)
    assert spark.conf.get(STATE_STORE) == before
