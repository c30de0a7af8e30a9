"""Approximate profiles stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnkit.operators.profiling import _epoch_micros, _missing, approx_profile_columns
from churnkit.sources.tables import read_table


def test_approx_profile_within_bounds(spark, small):
    billing = read_table(spark, small, "billing_transactions")
    approx = {r["column_name"]: r for r in approx_profile_columns(billing).collect()}
    n = billing.count()
    for field in billing.schema.fields:
        name = field.name
        present = billing.where(~_missing(field))
        got = approx[name]
        assert got["rows"] == n
        assert got["missing"] == n - present.count()
        exact = present.select(name).distinct().count()
        assert abs(got["approx_distinct"] - exact) <= 0.05 * exact
        kind = field.dataType.simpleString()
        if kind == "string":
            assert got["approx_median"] is None
            continue
        value = _epoch_micros(name) if kind.startswith("timestamp") else F.col(name).cast("double")
        values = sorted(r[0] for r in present.select(value).collect())
        m = len(values)
        below = sum(1 for v in values if v < got["approx_median"])
        at_or_below = sum(1 for v in values if v <= got["approx_median"])
        middle = m / 2
        assert below - 0.01 * m <= middle <= at_or_below + 0.01 * m
