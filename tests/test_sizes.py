"""Jobs whose sizes follow the data, and names and numbers at their edges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnkit.functions.parsing import number_or_null
from churnkit.operators.segments import with_nearest
from churnkit.plans import jobs


def test_feature_matrices_can_be_written(spark, small, tmp_path):
    levels = spark.read.parquet(f"{small}/subscribers.parquet").select("device_protection").distinct()
    assert {"Yes", "yes"} <= {r[0] for r in levels.collect()}
    for name, job in (("churn", jobs.churn_feature_matrix), ("clv", jobs.clv_feature_matrix)):
        matrix = job(spark, small)
        matrix.write.parquet(str(tmp_path / name))
        assert {"device_protection_Yes", "device_protection_yes_2"} <= set(matrix.columns)


@pytest.mark.parametrize("count", [3, 1001])
def test_nearest_of_any_number_of_centres(spark, count):
    centres = [(k, [float(k), 0.0]) for k in range(count)]
    points = spark.createDataFrame([(0.4, 0.0), (1.5, 9.0), (5000.0, 1.0), (None, 1.0)], "x double, y double")
    assert [r.c for r in with_nearest(points, ["x", "y"], centres, "c").collect()] == [0, 1, count - 1, None]


def test_numbers_before_a_line_break_are_not_numbers(spark):
    rows = spark.createDataFrame([("12",), (" 12 ",), ("12\n",), ("12\r\n",)], "t string")
    assert [r[0] for r in rows.select(number_or_null(F.col("t"))).collect()] == [12.0, 12.0, None, None]


def test_scoring_without_a_model_fails(spark, tiny):
    for job in (jobs.score_churn, jobs.score_clv, jobs.predict_churn_requests, jobs.predict_clv_requests):
        with pytest.raises(FileNotFoundError, match="train it first"):
            job(spark, f"{tiny}/../sf0.001")
