"""Churn and value models: quality floors, saved artifacts, scoring laws and importances."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from churnkit.functions.features import churn_label, churn_prediction, missing_as_zero
from churnkit.operators.metrics import regression_metrics, roc_auc
from churnkit.operators.sampling import class_quotas
from churnkit.plans import jobs, models
from churnkit.sources.tables import read_table, table_path


@pytest.fixture(scope="module")
def subscribers(spark, small):
    return read_table(spark, small, "subscribers")


@pytest.fixture(scope="module")
def churn(subscribers):
    model, marked = models.fit_churn_model(subscribers)
    path = os.path.join(tempfile.mkdtemp(prefix="churn-model-"), "churn")
    models.save_model(model, path)
    return model, marked, path


@pytest.fixture(scope="module")
def clv(subscribers):
    model, marked = models.fit_clv_model(subscribers)
    path = os.path.join(tempfile.mkdtemp(prefix="clv-model-"), "clv")
    models.save_model(model, path)
    return model, marked, path


def test_training_rows_do_not_depend_on_the_files(subscribers):
    encoder = models.SubscriberFeatures(kind="clv", outputCol="clv_features", labelCol="clv_target").fit(subscribers)
    placed = []
    for rows in (subscribers.coalesce(1), subscribers.repartition(5, "tenure")):
        dealt = models._training_rows(encoder, models.holdout_frame(rows, stratified=False), models.CLV_COLS)
        placed.append(dealt.withColumn("place", F.monotonically_increasing_id()).collect())
    assert placed[0] == placed[1]


def test_training_rows_are_dealt_evenly(spark, subscribers, monkeypatch):
    monkeypatch.setattr(models, "TREE_ROWS_PER_TASK", 100)
    encoder = models.SubscriberFeatures(kind="churn", outputCol="churn_features", labelCol="churn_label_value").fit(subscribers)
    rows = models._training_rows(encoder, models.holdout_frame(subscribers.coalesce(1), stratified=True), models.CHURN_COLS)
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) >= rows.count() // 100 and max(sizes) < 200


def test_passes_over_few_million_rows_have_few_tasks():
    assert [models.tree_tasks(rows) for rows in (0, 16_000, 1_600_000, 9_600_000)] == [8, 8, 8, 24]


def test_churn_holdout_meets_floors(subscribers, churn):
    model, marked, _ = churn
    m = {r["measure"]: r["value"] for r in models.churn_holdout_metrics(model, marked).collect()}
    n = subscribers.count()
    sizes = {r["l"]: r["n"] for r in subscribers.groupBy(churn_label("churn").alias("l")).agg(F.count("*").alias("n")).collect()}
    quotas = class_quotas(sizes, math.ceil(0.2 * n))
    assert m["test_rows"] == math.ceil(0.2 * n)
    assert m["test_positives"] == quotas[1]
    assert m["roc_auc"] >= 0.75
    assert m["accuracy"] >= quotas[0] / m["test_rows"]


def test_scores_cover_every_row_and_rank_churners(subscribers, churn):
    _, _, path = churn
    scored = models.score_churn(models.load_model(path), subscribers)
    assert scored.count() == subscribers.count()
    bad = scored.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count()
    assert bad == 0
    rows = scored.join(subscribers.select("customer_id", churn_label("churn").alias("label")), "customer_id").select(
        F.lit("all").alias("model_version"), "label", F.col("churn_probability").alias("score"),
        churn_prediction("churn_probability").alias("prediction"),
    )
    assert roc_auc(rows).first()["roc_auc"] >= 0.75


def test_one_account_scores_as_in_batch(subscribers, churn, clv):
    _, _, churn_path = churn
    _, _, clv_path = clv
    one = subscribers.orderBy("customer_id").limit(1)
    key = one.first()["customer_id"]
    c, v = models.load_model(churn_path), models.load_model(clv_path)
    alone = models.score_both(c, v, one).first()
    batch = models.score_both(c, v, subscribers).where(F.col("customer_id") == key).first()
    assert alone["churn_probability"] == batch["churn_probability"]
    assert alone["predicted_clv"] == batch["predicted_clv"]


def test_reloaded_models_score_identically(spark, small, subscribers, churn, clv):
    churn_model, _, churn_path = churn
    clv_model, _, clv_path = clv
    before = {r["customer_id"]: (r["churn_probability"], r["predicted_clv"])
              for r in models.score_both(churn_model, clv_model, subscribers).collect()}
    fresh = spark.newSession()
    again = models.score_both(models.load_model(churn_path), models.load_model(clv_path),
                              read_table(fresh, small, "subscribers"))
    after = {r["customer_id"]: (r["churn_probability"], r["predicted_clv"]) for r in again.collect()}
    assert before == after


def test_value_model_meets_floor(subscribers, clv):
    model, marked, _ = clv
    m = {r["measure"]: r["value"] for r in models.clv_holdout_metrics(model, marked).collect()}
    assert m["test_rows"] == math.ceil(0.2 * subscribers.count())
    assert m["r2"] >= 0.95
    scored = models.score_clv(model, subscribers).join(
        subscribers.select("customer_id", missing_as_zero("total_charges").alias("actual")), "customer_id"
    ).select(F.lit("all").alias("model_version"), F.col("predicted_clv").alias("predicted"), "actual")
    assert regression_metrics(scored).first()["r2"] >= 0.95


def test_missing_artifact_raises(tmp_path):
    with pytest.raises(FileNotFoundError):
        models.load_model(str(tmp_path / "absent"))


def test_missing_label_raises(subscribers):
    with pytest.raises(models.MissingLabelError):
        models.fit_churn_model(subscribers.drop("churn"), trees=2)


def test_tasks_of_a_fit_do_not_receive_the_plan_of_the_features(subscribers, churn):
    model, marked, _ = churn
    rows = models._training_rows(model.stages[0], marked, models.CHURN_COLS)
    assert rows.count() == marked.where(~F.col("is_test")).count()
    assert "contract" not in rows._jdf.queryExecution().toString()


def test_top_importances(churn):
    model, _, _ = churn
    top = models.top_importances(model)
    assert [p for _, _, p in top] == list(range(1, 16))
    values = [v for _, v, _ in top]
    assert values == sorted(values) and min(values) >= 0
    total = float(sum(model.stages[1].featureImportances.toArray()))
    assert math.isclose(total, 1.0, rel_tol=1e-9)
    names = model.stages[0].feature_names()
    assert all(name in names for name, _, _ in top)


def test_write_back_fills_predictions_and_nothing_else(subscribers, churn, clv):
    updated = models.write_back_predictions(churn[0], clv[0], subscribers)
    assert updated.columns == subscribers.columns
    filled = ["predicted_churn", "predicted_clv"]
    assert updated.where("predicted_churn is null or predicted_clv is null").count() == 0
    kept, before = updated.drop(*filled), subscribers.drop(*filled)
    assert kept.exceptAll(before).isEmpty() and before.exceptAll(kept).isEmpty()


def test_compared_models_are_ranked_within_each_task(subscribers, churn, clv):
    rows = models.compare_models(subscribers, churn[0], clv[0], trees=5).collect()
    for task, metric in (("churn", "roc_auc"), ("clv", "r2")):
        ranked = sorted((r for r in rows if r["task"] == task), key=lambda r: r["rank"])
        assert {r["model"] for r in ranked} == {"boosted_trees", "random_forest", "linear"}
        assert {r["metric"] for r in ranked} == {metric}
        values = [r["value"] for r in ranked]
        assert values == sorted(values, reverse=True)
        assert [r["rank"] for r in ranked] == [1 + sum(v > r["value"] for v in values) for r in ranked]


def test_scoring_jobs_need_a_model_of_the_present_table(spark, subscribers, churn, tmp_path):
    folder = str(tmp_path)
    subscribers.write.parquet(table_path(folder, "subscribers"))
    with pytest.raises(FileNotFoundError):
        jobs.score_churn(spark, folder)
    models.save_model(churn[0], jobs.model_path(spark, folder, "churn"))
    assert jobs.score_churn(spark, folder).count() == subscribers.count()
    subscribers.limit(10).write.mode("append").parquet(table_path(folder, "subscribers"))
    with pytest.raises(FileNotFoundError):
        jobs.score_churn(spark, folder)


def test_chart_data_has_every_series(spark, small, subscribers, churn):
    models.save_model(churn[0], jobs.model_path(spark, small, "churn"))
    charts = {r["chart"]: r["count"] for r in jobs.chart_data(spark, small).groupBy("chart").count().collect()}
    assert set(charts) == {"roc", "confusion_matrix", "importance", "segments"}
    assert (charts["confusion_matrix"], charts["importance"], charts["segments"]) == (4, 15, subscribers.count())


def test_feature_shapes(spark, small, subscribers):
    shapes = {r["stage"]: (r["rows"], r["columns"]) for r in jobs.feature_shapes(spark, small).collect()}
    assert shapes["subscribers"] == (subscribers.count(), len(subscribers.columns))
    assert shapes["features"] == (subscribers.count(), len(jobs.churn_feature_matrix(spark, small).columns))
