"""Jobs that load workbooks or write files, over the given tables."""

from __future__ import annotations

from churnkit.operators.conform import conform_extract
from churnkit.plans import jobs
from churnkit.sources.tables import read_table
from churnkit.sources.workbooks import parse_workbooks


def test_workbook_load_adds_each_new_account_once(spark, tiny):
    stored = {tuple(r) for r in read_table(spark, tiny, "subscribers").na.fill(-1.0).collect()}
    keys = {r.customer_id for r in conform_extract(parse_workbooks(read_table(spark, tiny, "extract_workbooks"))).collect()}
    loaded = jobs.seed_from_workbooks(spark, tiny).na.fill(-1.0).collect()
    known = {r[1] for r in stored}
    assert {tuple(r) for r in loaded if r.customer_id in known} == stored
    new = [r.customer_id for r in loaded if r.customer_id not in known]
    assert sorted(new) == sorted(keys - known) and new


def test_exported_features_read_back_as_they_were(spark, tiny):
    matrix, exported = jobs.churn_feature_matrix(spark, tiny).drop("customer_id"), jobs.export_features(spark, tiny)
    assert exported.columns == matrix.columns
    assert sorted(map(tuple, exported.collect())) == sorted(map(tuple, matrix.collect()))


def test_feature_report_names_each_column_in_place(spark, data_root):
    folder = f"{data_root}/odd"
    report = jobs.feature_report(spark, folder).collect()
    subscribers, matrix = read_table(spark, folder, "subscribers"), jobs.churn_feature_matrix(spark, folder).drop("customer_id")
    for stage, frame in (("before", subscribers), ("after", matrix)):
        rows = sorted(r.position for r in report if r.stage == stage)
        assert rows == list(range(1, len(frame.columns) + 1))
        assert {r.column_name: r.position for r in report if r.stage == stage} == {c: k + 1 for k, c in enumerate(frame.columns)}
        assert {r.rows for r in report if r.stage == stage} == {subscribers.count()}
    assert len({c.lower() for c in matrix.columns}) == len(matrix.columns)
