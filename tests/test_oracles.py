"""Every job with a SQL statement of its result returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from churnkit.plans import jobs
from churnkit.plans.oracles import ORACLE_SQL
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows

LIBRARY_JOBS = sorted(name for name in ORACLE_SQL if hasattr(jobs, name))

# DuckDB result type names and the Spark type each job column must have.
DUCK_TO_SPARK = {
    "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
    "BOOLEAN": "boolean", "TIMESTAMP": "timestamp_ntz", "DATE": "date",
}


@pytest.mark.parametrize("name", LIBRARY_JOBS)
def test_job_matches_sql(spark, small, name):
    result = getattr(jobs, name)(spark, small)
    expected_sql = ORACLE_SQL[name]
    con = duck(small)
    relation = con.sql(expected_sql)
    assert result.columns == relation.columns
    assert [t for _, t in result.dtypes] == [DUCK_TO_SPARK.get(str(t), str(t)) for t in relation.types]
    assert_same_rows(spark_rows(result), duck_rows(con, expected_sql))


@pytest.mark.parametrize("name", LIBRARY_JOBS)
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    """The small copy with NULLs, repeated rows and repeated keys."""
    folder = f"{data_root}/odd"
    result = getattr(jobs, name)(spark, folder)
    con = duck(folder)
    assert_same_rows(spark_rows(result), duck_rows(con, ORACLE_SQL[name]))
