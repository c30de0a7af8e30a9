"""Streaming ingest: a stopped and restarted stream ends where the batch load in 'first' mode ends."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

from pyspark.sql import functions as F

from churnkit.operators.conform import conform_extract
from churnkit.operators.load import append_new_accounts
from churnkit.plans.loading import adopt_table
from churnkit.sources.tables import read_table
from churnkit.streaming import extracts
from churnkit.streaming.extracts import stream_extracts, stream_quarantine, stream_scores
from churnkit.streaming.parts import part_paths

COMPARED = ["customer_id", "gender", "senior_citizen", "tenure", "contract", "monthly_charges", "total_charges", "churn"]


def plain(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else ("" if v is None else v) for v in row)


def write_landing(spark, folder, extract):
    """Each delivered file as one parquet file, modification times in arrival order."""
    frame = extract.toPandas()
    order = frame.groupby("file_name")["received_at"].min().reset_index().sort_values(["received_at", "file_name"])
    for position, name in enumerate(order["file_name"]):
        rows = frame[frame["file_name"] == name].sort_values("row_no")
        path = os.path.join(folder, f"{position:06d}.parquet")
        rows.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(path, (1_700_000_000 + 10 * position,) * 2)
    return len(order)


def test_restart_neither_loses_nor_repeats(spark, small):
    extract = read_table(spark, small, "subscriber_extract")
    stored = read_table(spark, small, "subscribers")
    landing = tempfile.mkdtemp(prefix="landing-")
    files = write_landing(spark, landing, extract)
    assert files >= 2
    base = tempfile.mkdtemp(prefix="base-")
    adopt_table(spark, stored, base)
    out = tempfile.mkdtemp(prefix="stream-")
    stream_extracts(spark, landing, base, out, max_files_per_trigger=1, stop_after_batches=1)
    table = stream_extracts(spark, landing, base, out, max_files_per_trigger=1)

    expected = append_new_accounts(conform_extract(extract), stored, dt.datetime(2026, 1, 1), "first")
    got = sorted(plain(r) for r in table.select(COMPARED).collect())
    want = sorted(plain(r) for r in expected.select(COMPARED).collect())
    assert got == want
    assert table.groupBy("customer_id").count().where("count > 1").count() == 0
    assert table.select("id").distinct().count() == table.count()
    new = table.join(stored.select("customer_id"), "customer_id", "left_anti")
    first_seen = conform_extract(extract).groupBy("customer_id").agg(F.min("received_at").alias("first"))
    assert new.join(first_seen, "customer_id").where(F.col("created_at") != F.col("first")).count() == 0
    quarantine = stream_quarantine(spark, out)
    assert quarantine.count() == extract.count() - conform_extract(extract).count()


def test_many_batches_leave_few_folders_to_read(spark, tiny, monkeypatch):
    monkeypatch.setattr(extracts, "MERGE_EVERY", 2)
    landing, base, out = (tempfile.mkdtemp(prefix=f"{name}-") for name in ("landing", "base", "stream"))
    extract, stored = read_table(spark, tiny, "subscriber_extract"), read_table(spark, tiny, "subscribers")
    parts = extract.withColumn("file_name", F.concat("file_name", F.lit("-"), F.pmod("row_no", F.lit(7)).cast("string")))
    files = write_landing(spark, landing, parts)
    assert files >= 7
    adopt_table(spark, stored, base)
    table = stream_extracts(spark, landing, base, out, max_files_per_trigger=1)
    assert len(part_paths(spark, f"{out}/inserts")) <= 4
    keys = stored.select("customer_id").union(conform_extract(extract).select("customer_id")).distinct()
    assert table.count() == table.select("id").distinct().count() == keys.count()


def test_scored_once_per_inserted_account(spark, small):
    from churnkit.plans.models import fit_churn_model

    extract = read_table(spark, small, "subscriber_extract")
    stored = read_table(spark, small, "subscribers")
    model, _ = fit_churn_model(stored, trees=5)
    landing = tempfile.mkdtemp(prefix="landing-")
    write_landing(spark, landing, extract)
    base = tempfile.mkdtemp(prefix="base-")
    adopt_table(spark, stored, base)
    out = tempfile.mkdtemp(prefix="stream-")
    stream_extracts(spark, landing, base, out, churn_model=model, max_files_per_trigger=1, stop_after_batches=1)
    table = stream_extracts(spark, landing, base, out, churn_model=model, max_files_per_trigger=2)
    scores = stream_scores(spark, out)
    inserted = table.join(stored.select("customer_id"), "customer_id", "left_anti")
    assert scores.count() == inserted.count()
    assert scores.select("customer_id").distinct().count() == scores.count()
    assert scores.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
