"""Recommended actions against scoring each change by itself."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnkit.plans.models import fit_churn_model, score_churn
from churnkit.plans.retention import ACTIONS, recommend_retention_actions
from churnkit.sources.schema import ADD_ONS
from churnkit.sources.tables import read_table


@pytest.fixture(scope="module")
def subscribers(spark, tiny, data_root):
    rows = read_table(spark, tiny, "subscribers").unionByName(read_table(spark, f"{data_root}/odd", "subscribers").limit(300))
    return rows.dropDuplicates(["customer_id"]).checkpoint()


@pytest.fixture(scope="module")
def model(subscribers):
    return fit_churn_model(subscribers, trees=5)[0]


@pytest.fixture(scope="module")
def found(subscribers, model):
    return {r.customer_id: r for r in recommend_retention_actions(model, subscribers).collect()}


def test_the_best_single_change_is_found(subscribers, model, found):
    stored = {r.customer_id: r for r in subscribers.collect()}
    now = {r.customer_id: r.churn_probability for r in score_churn(model, subscribers).collect()}
    options = {key: [] for key in stored}
    for column, value in ACTIONS:
        for r in score_churn(model, subscribers.withColumn(column, F.lit(value))).collect():
            if stored[r.customer_id][column] == "No" if column in ADD_ONS else stored[r.customer_id][column] != value:
                options[r.customer_id].append((r.churn_probability, f"{column}={value}"))
    assert found.keys() == stored.keys()
    for key, row in found.items():
        best = min((o for o in options[key] if o[0] < now[key]), default=(now[key], None))
        assert (row.churn_probability, row.new_probability, row.action) == (now[key], *best)
        assert row.reduction == row.churn_probability - row.new_probability
    assert len({row.action for row in found.values()}) > 2


def test_scoring_again_after_the_change_gives_the_new_probability(subscribers, model, found):
    spark = subscribers.sparkSession
    changes = spark.createDataFrame([(k, *r.action.split("=")) for k, r in found.items() if r.action], "customer_id string, _column string, _value string")
    joined = subscribers.join(changes, "customer_id", "left")
    changed = joined.withColumns({c: F.when(F.col("_column") == c, F.col("_value")).otherwise(F.col(c)) for c in ("contract", *ADD_ONS)})
    for r in score_churn(model, changed).collect():
        assert r.churn_probability == found[r.customer_id].new_probability


def test_actions_are_scored_without_a_shuffle(subscribers, model):
    plan = recommend_retention_actions(model, subscribers)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
