"""Cross-validated choice of the churn model."""

from __future__ import annotations

import math
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnkit.functions.features import churn_label
from churnkit.plans.models import MissingLabelError, score_churn, select_churn_model, with_folds
from churnkit.sources.tables import read_table


@pytest.fixture(scope="module")
def subscribers(spark, small):
    return read_table(spark, small, "subscribers")


def test_each_label_is_dealt_equally_whatever_the_layout(subscribers):
    rows = with_folds(subscribers, 3).select("customer_id", "fold", churn_label("churn").alias("label")).collect()
    for label in (0, 1):
        sizes = Counter(r.fold for r in rows if r.label == label)
        total = sum(sizes.values())
        assert [sizes[k] for k in range(3)] == [total // 3 + (k < total % 3) for k in range(3)]
    again = with_folds(subscribers.repartition(5).orderBy(F.desc("id")), 3).select("customer_id", "fold").collect()
    assert {r.customer_id: r.fold for r in again} == {r.customer_id: r.fold for r in rows}


def test_the_best_model_is_selected_and_scores_all(subscribers):
    model, report = select_churn_model(subscribers, folds=2, trees=5)
    rows = report.collect()
    assert sorted((r.model, r.fold) for r in rows) == [(m, k) for m in ("boosted_trees", "linear", "random_forest") for k in range(2)]
    assert sum(r.test_rows for r in rows if r.model == "linear") == subscribers.count()
    means = {m: [r.roc_auc for r in rows if r.model == m] for m in {r.model for r in rows}}
    for r in rows:
        assert math.isclose(r.mean_roc_auc, statistics.mean(means[r.model])) and math.isclose(r.sd_roc_auc, statistics.pstdev(means[r.model]), abs_tol=1e-12)
        assert r.rank == 1 + sum(statistics.mean(v) > r.mean_roc_auc + 1e-12 for v in means.values())
        assert r.selected == (r.rank == 1)
        assert r.roc_auc > 0.6
    assert score_churn(model, subscribers).where("churn_probability BETWEEN 0 AND 1").count() == subscribers.count()


def test_a_fold_with_one_label_has_no_area(spark, subscribers):
    some = subscribers.where("churn = 'No'").limit(40).union(subscribers.where("churn = 'Yes'").limit(1))
    _, report = select_churn_model(some, folds=2, trees=2)
    assert {(r.fold, r.test_positives, r.roc_auc is None) for r in report.collect()} == {(0, 1, False), (1, 0, True)}


def test_a_table_without_labels_fails(subscribers):
    with pytest.raises(MissingLabelError):
        select_churn_model(subscribers.drop("churn"))
