"""Physical plan shapes: no shuffle where none is needed, no Python in row paths, filters at the scan."""

from __future__ import annotations

import contextlib
import io
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F
from churnkit.operators.segments import write_back_segments
from churnkit.plans import models
from churnkit.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def churn_model(spark, tiny):
    model, _ = models.fit_churn_model(read_table(spark, tiny, "subscribers"), trees=3)
    path = os.path.join(tempfile.mkdtemp(prefix="plan-model-"), "m")
    models.save_model(model, path)
    return models.load_model(path)


def test_scoring_has_no_shuffle_and_no_python(spark, small, churn_model):
    plan = plan_of(models.score_churn(churn_model, read_table(spark, small, "subscribers")))
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_segment_write_back_is_a_projection(spark, small):
    plan = plan_of(write_back_segments(read_table(spark, small, "subscribers"), read_table(spark, small, "segment_centroids")))
    assert "Exchange" not in plan and "Join" not in plan


def test_key_filter_reaches_the_scan(spark, small):
    plan = plan_of(read_table(spark, small, "subscribers").where(F.col("customer_id") == "0002-JOUON").select("segment"))
    assert "EqualTo(customer_id,0002-JOUON)" in plan
    assert "ReadSchema: struct<customer_id:string,segment:string>" in plan
