"""Evaluation metrics on hand-built label and score rows, and exact-rank helpers against brute force."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from churnkit.functions.features import churn_prediction
from churnkit.operators.metrics import (
    approx_roc_auc,
    classification_report,
    confusion_matrix,
    regression_metrics,
    report_from_counts,
    roc_auc,
    roc_curve,
)
from churnkit.operators.ranking import exact_tile_cuts, exact_tile_cuts_columns, running_totals, score_from_cuts
from churnkit.operators.sampling import class_quotas, random_split, stratified_split


def eval_rows(spark, labels, scores, version="v"):
    df = spark.createDataFrame(
        [(version, f"k{i}", l, s) for i, (l, s) in enumerate(zip(labels, scores))],
        "model_version string, customer_id string, label int, score double",
    )
    return df.withColumn("prediction", churn_prediction("score"))


def test_roc_auc_counts_ties_half(spark):
    rows = eval_rows(spark, [0, 0, 1, 1], [0.1, 0.5, 0.5, 0.9])
    got = roc_auc(rows).first()
    assert (got["positives"], got["negatives"]) == (2, 2)
    assert math.isclose(got["roc_auc"], 0.875)


def test_roc_auc_null_with_one_class(spark):
    rows = eval_rows(spark, [1, 1], [0.2, 0.4])
    assert roc_auc(rows).first()["roc_auc"] is None


def brute_auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_roc_auc_matches_pairwise_count_with_many_ranges(spark):
    rng = random.Random(3)
    labels = [rng.randint(0, 1) for _ in range(600)]
    scores = [round(rng.random(), 2) for _ in range(600)]
    rows = eval_rows(spark, labels, scores)
    got = roc_auc(rows, buckets=16).first()["roc_auc"]
    assert math.isclose(got, brute_auc(labels, scores), rel_tol=1e-12)
    approx = approx_roc_auc(rows).first()["roc_auc"]
    assert abs(approx - got) <= 0.002 * got


def test_approximate_roc_auc_holds_where_scores_crowd(spark):
    rng = random.Random(4)
    labels = [int(rng.random() < 0.3) for _ in range(6000)]
    scores = [rng.betavariate(3 if label else 1, 3) * 3e-4 if k % 5 else 1e-4 for k, label in enumerate(labels)]
    rows = eval_rows(spark, labels, scores)
    exact = roc_auc(rows).first()["roc_auc"]
    assert abs(approx_roc_auc(rows).first()["roc_auc"] - exact) <= 0.002 * exact


def test_roc_curve_points(spark):
    rows = eval_rows(spark, [0, 0, 1, 1], [0.1, 0.5, 0.5, 0.9])
    pts = sorted(((r["threshold"], r["fpr"], r["tpr"]) for r in roc_curve(rows).collect()), reverse=True)
    assert pts == [(float("inf"), 0.0, 0.0), (0.9, 0.0, 0.5), (0.5, 0.5, 1.0), (0.1, 1.0, 1.0)]


def test_published_report_from_counts(spark):
    counts = spark.createDataFrame([("v", 925, 110, 161, 213)], "model_version string, tn long, fp long, fn long, tp long")
    rep = {r["row_label"]: r for r in report_from_counts(counts).collect()}
    assert round(rep["accuracy"]["f1"], 4) == 0.8077
    assert (round(rep["0"]["precision"], 2), round(rep["0"]["recall"], 2), round(rep["0"]["f1"], 2)) == (0.85, 0.89, 0.87)
    assert (round(rep["1"]["precision"], 2), round(rep["1"]["recall"], 2), round(rep["1"]["f1"], 2)) == (0.66, 0.57, 0.61)
    assert (round(rep["macro avg"]["precision"], 2), round(rep["macro avg"]["recall"], 2), round(rep["macro avg"]["f1"], 2)) == (0.76, 0.73, 0.74)
    assert (round(rep["weighted avg"]["precision"], 2), round(rep["weighted avg"]["recall"], 2), round(rep["weighted avg"]["f1"], 2)) == (0.80, 0.81, 0.80)
    assert rep["0"]["support"] == 1035 and rep["1"]["support"] == 374 and rep["accuracy"]["support"] == 1409


def test_confusion_cells_include_zeros(spark):
    rows = eval_rows(spark, [0, 0, 0], [0.1, 0.2, 0.9])
    cells = {(r["actual"], r["predicted"]): r["count"] for r in confusion_matrix(rows).collect()}
    assert cells == {(0, 0): 2, (0, 1): 1, (1, 0): 0, (1, 1): 0}
    rep = {r["row_label"]: r for r in classification_report(rows).collect()}
    assert rep["1"]["precision"] == 0.0 and rep["1"]["recall"] == 0.0 and rep["1"]["f1"] == 0.0


def test_regression_metrics(spark):
    rows = spark.createDataFrame([("v", 1.0, 1.0), ("v", 2.0, 2.0), ("v", 5.0, 3.0)], "model_version string, predicted double, actual double")
    got = regression_metrics(rows).first()
    assert math.isclose(got["mse"], 4 / 3) and math.isclose(got["mae"], 2 / 3) and math.isclose(got["r2"], -1.0)
    flat = spark.createDataFrame([("v", 1.0, 2.0), ("v", 3.0, 2.0)], "model_version string, predicted double, actual double")
    assert regression_metrics(flat).first()["r2"] is None


def test_running_totals_exact(spark):
    rng = random.Random(5)
    vals = sorted({rng.randint(0, 5000) / 7 for _ in range(900)})
    counts = [rng.randint(1, 4) for _ in vals]
    df = spark.createDataFrame(list(zip(vals, counts)), "v double, c long")
    got = {r["v"]: r["c_below"] for r in running_totals(df, [], "v", ["c"], buckets=9).collect()}
    below = 0
    for v, c in zip(vals, counts):
        assert got[v] == below
        below += c


def test_tile_cuts_match_brute_force(spark):
    rng = random.Random(11)
    values = [float(rng.choice([1, 1, 1, 2, 3, 5, 8, 13, 21])) + (rng.random() if rng.random() < 0.5 else 0) for _ in range(503)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    cuts, n = exact_tile_cuts(df, "v", buckets=7)
    scored = [r[0] for r in df.select(score_from_cuts(F.col("v"), cuts)).collect()]
    for v, s in zip(values, scored):
        smaller = sum(1 for w in values if w < v)
        assert s == 1 + (5 * smaller) // n


def test_class_quotas_largest_remainder():
    assert class_quotas({0: 5174, 1: 1869}, 1409) == {0: 1035, 1: 374}
    assert class_quotas({0: 1, 1: 1}, 1) == {0: 1, 1: 0}


def test_splits_are_exact_and_independent_of_partitioning(spark):
    rows = [(f"id-{i:05d}", "Yes" if i % 4 == 0 else "No") for i in range(2001)]
    df = spark.createDataFrame(rows, "customer_id string, churn string")
    a = stratified_split(df.repartition(1))
    b = stratified_split(df.repartition(7, "churn"))
    test_a = {r["customer_id"] for r in a.where("is_test").collect()}
    test_b = {r["customer_id"] for r in b.where("is_test").collect()}
    assert test_a == test_b and len(test_a) == math.ceil(0.2 * 2001)
    per_class = {r["churn_label"]: r["count"] for r in a.where("is_test").groupBy("churn_label").count().collect()}
    assert per_class == class_quotas({0: 1500, 1: 501}, 401)
    r = random_split(df)
    assert r.where("is_test").count() == 401 and r.count() == 2001


def test_tile_cuts_for_several_columns_match_single(spark):
    rng = random.Random(19)
    rows = [(float(rng.randint(0, 30)), rng.random() * 100, float(-rng.randint(0, 400))) for _ in range(777)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    together = exact_tile_cuts_columns(df, ["a", "b", "c"], buckets=5)
    for c in ["a", "b", "c"]:
        alone, _ = exact_tile_cuts(df.select(c), c, buckets=3)
        assert together[c] == alone


def test_running_totals_per_group_exact(spark):
    rng = random.Random(23)
    rows = {}
    for _ in range(1200):
        key = (rng.choice(["g1", "g2", "g3"]), float(rng.randint(0, 300)))
        rows[key] = rows.get(key, 0) + rng.randint(1, 3)
    df = spark.createDataFrame([(g, v, c) for (g, v), c in rows.items()], "g string, v double, c long")
    got = {(r["g"], r["v"]): r["c_below"] for r in running_totals(df, ["g"], "v", ["c"], buckets=11).collect()}
    for (g, v) in rows:
        assert got[(g, v)] == sum(c for (h, w), c in rows.items() if h == g and w < v)
