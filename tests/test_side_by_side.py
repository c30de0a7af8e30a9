"""Jobs that run at the same time."""

from __future__ import annotations

import threading
from functools import partial

import pytest

from churnkit.plans import jobs
from churnkit.session import side_by_side


def test_results_keep_their_order_and_errors_are_raised(spark):
    assert side_by_side(spark, [partial(lambda n: spark.range(n).count(), n) for n in (3, 1, 2)]) == [3, 1, 2]
    assert side_by_side(spark, []) == []
    with pytest.raises(ZeroDivisionError):
        side_by_side(spark, [lambda: 1 // 0, lambda: 1])


def test_both_models_train_at_the_same_time(spark, small, monkeypatch):
    both = threading.Barrier(2, timeout=30)
    for name in ("train_churn_model", "train_clv_model"):
        monkeypatch.setattr(jobs, name, lambda spark, folder: both.wait())
    jobs.train_models(spark, small, "churn", "clv")
