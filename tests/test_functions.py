"""Edge cases of the row-level parsing and feature expressions, on rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from churnkit.functions.features import (
    avg_monthly_charge,
    churn_prediction,
    missing_as_zero,
    risk_level,
    service_count,
    tenure_group,
)
from churnkit.functions.parsing import normalize_senior, parse_total_charges
from churnkit.operators.conform import conform_extract, reject_extract_rows
from churnkit.operators.encoders import SubscriberFeatures, moments
from churnkit.operators.features import binary_flags, charge_features


def column(spark, values, dtype):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def values_of(df, expr):
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_total_charges_text(spark):
    df = column(spark, [" 12.5 ", "1e3", "", " ", "abc", "1,200", "12d", None, "NaN", "-5", "1,234.50", "Infinity"], "string")
    assert values_of(df, parse_total_charges("v")) == [12.5, 1000.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, -5.0, 0.0, 0.0]


def test_senior_flag(spark):
    df = column(spark, ["Yes", "YES", "No", " yes", "1", "1.0", "0", "y", None, "", "yes ", " 1 "], "string")
    assert values_of(df, normalize_senior("v")) == [1, 1, 0, 0, 1, 1, 0, 0, 0, 0, 0, 1]


def test_missing_total_is_zero(spark):
    df = column(spark, [None, float("nan"), 3.5], "double")
    assert values_of(df, missing_as_zero("v")) == [0.0, 0.0, 3.5]


def test_tenure_groups_include_upper_bound(spark):
    df = column(spark, [-1, 0, 12, 13, 24, 60, 61, None], "int")
    assert values_of(df, tenure_group("v")) == [
        "0_1_year", "0_1_year", "0_1_year", "1_2_years", "1_2_years", "4_5_years", "5_plus_years", "5_plus_years",
    ]


def test_service_count_is_exact_text(spark):
    row = [("Yes", "yes", "No", "No internet service", None, "Yes")]
    names = ["online_security", "online_backup", "device_protection", "tech_support", "streaming_tv", "streaming_movies"]
    df = spark.createDataFrame(row, ", ".join(f"{n} string" for n in names))
    assert df.select(service_count()).first()[0] == 2


def test_charge_features(spark):
    df = spark.createDataFrame(
        [("a", 9, 60.0, 500.0), ("b", 0, 20.0, 0.0), ("c", -1, 20.0, 5.0), ("d", None, 10.0, 1.0), ("e", 3, 10.0, float("nan"))],
        "customer_id string, tenure int, monthly_charges double, total_charges double",
    )
    got = {r["customer_id"]: (r["avg_monthly_charge"], r["charge_difference"]) for r in charge_features(df).collect()}
    assert got["a"] == (50.0, 10.0)
    assert got["b"] == (0.0, 20.0)
    assert got["c"] == (None, None)
    assert got["d"] == (None, None)
    assert got["e"] == (0.0, 10.0)


def test_binary_flags_are_case_sensitive(spark):
    df = spark.createDataFrame(
        [("a", "Female", "Yes", "yes", " Yes", "nan"), ("b", "female", None, "No", "Yes", "Yes"), ("c", None, "No", None, None, None)],
        "customer_id string, gender string, partner string, dependents string, phone_service string, paperless_billing string",
    )
    got = {r["customer_id"]: tuple(r)[1:] for r in binary_flags(df).collect()}
    assert got == {"a": (1, 1, 0, 0, 0), "b": (0, 0, 0, 1, 1), "c": (0, 0, 0, 0, 0)}


def test_risk_bands_are_strict(spark):
    df = column(spark, [0.3, 0.31, 0.6, 0.61, 0.5, None, float("nan")], "double")
    assert values_of(df, risk_level("v")) == ["Low", "Medium", "Medium", "High", "Medium", None, None]
    assert values_of(df, churn_prediction("v")) == [0, 0, 1, 1, 0, None, None]


def test_population_moments(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = {r["column_name"]: r for r in moments(df, {"a": "a", "b": "b"}).collect()}
    assert math.isclose(got["a"]["std"], 0.816497, rel_tol=1e-6)
    assert got["b"]["std"] == 0.0 and got["b"]["scale"] == 1.0
    scaled = [(x - got["a"]["mean"]) / got["a"]["scale"] for x in (1.0, 2.0, 3.0)]
    assert [round(v, 6) for v in scaled] == [-1.224745, 0.0, 1.224745]


def _subscriber_rows(contracts):
    rows = []
    for i, contract in enumerate(contracts):
        rows.append((f"k{i}", "Female", 0, "Yes", "No", 5, contract, "Yes", "Electronic check", "Yes", "No", "DSL",
                     "No", "No", "No", "No", "No", "No", 50.0, 250.0, "No"))
    return rows


SUB_SCHEMA = (
    "customer_id string, gender string, senior_citizen int, partner string, dependents string, tenure int, "
    "contract string, paperless_billing string, payment_method string, phone_service string, multiple_lines string, "
    "internet_service string, online_security string, online_backup string, device_protection string, "
    "tech_support string, streaming_tv string, streaming_movies string, monthly_charges double, "
    "total_charges double, churn string"
)


def test_one_hot_drops_first_level_and_ignores_unseen(spark):
    fit_rows = spark.createDataFrame(_subscriber_rows(["b", "a", "c"]), SUB_SCHEMA)
    model = SubscriberFeatures(kind="churn").fit(fit_rows)
    assert model.level_map()["contract"] == ["b", "c"]
    apply_rows = spark.createDataFrame(_subscriber_rows(["a", "c", None, "z"]), SUB_SCHEMA)
    frame = model.feature_frame(apply_rows).orderBy("customer_id")
    got = [(r["contract_b"], r["contract_c"]) for r in frame.collect()]
    assert got == [(0.0, 0.0), (0.0, 1.0), (0.0, 0.0), (0.0, 0.0)]


def test_value_model_has_no_target_leak(spark):
    rows = spark.createDataFrame(_subscriber_rows(["a", "b"]), SUB_SCHEMA)
    names = SubscriberFeatures(kind="clv").fit(rows).feature_names()
    assert "total_charges" not in names and "avg_monthly_charge" not in names and "charge_difference" not in names


def test_every_raw_row_is_conformed_or_rejected_once(spark):
    # Made-up extract rows, including malformed cells, for the test.
    raw = spark.createDataFrame(
        [
            ("f", 1, "A-1", "0", "12.7", "70.0", " "),
            ("f", 2, "   ", "1", "3", "10", "5"),
            ("f", 3, None, "1", "3", "10", "5"),
            ("f", 4, "B-2", "Yes", "abc", "10", "5"),
            ("f", 5, "C-3", "no", "1e1", "$70.35", "5"),
            ("f", 6, "D-4", None, " 24 ", "-5.00", "1,234.50"),
            ("f", 6, "D-4", None, " 24 ", "-5.00", "1,234.50"),
            ("f", 7, "E-5", "y", "-1", "n/a", "12"),
        ],
        "file_name string, row_no int, customerid string, senior_citizen string, tenure_months string, "
        "monthly_charges string, total_charges string",
    )
    for c in ["gender", "partner", "dependents", "phone_service", "multiple_lines", "internet_service",
              "online_security", "online_backup", "device_protection", "tech_support", "streaming_tv",
              "streaming_movies", "contract", "paperless_billing", "payment_method", "churn_label"]:
        raw = raw.withColumn(c, F.lit("Yes"))
    ok = {(r["row_no"], r["tenure"], r["monthly_charges"], r["total_charges"], r["senior_citizen"]) for r in conform_extract(raw).collect()}
    assert ok == {(1, 12, 70.0, 0.0, 0), (6, 24, -5.0, 0.0, 0)}
    assert conform_extract(raw).count() == 3
    rejects = sorted((r["row_no"], r["reason"]) for r in reject_extract_rows(raw).collect())
    assert rejects == [(2, "missing_key"), (3, "missing_key"), (4, "bad_tenure"), (5, "bad_monthly_charges"),
                       (7, "bad_monthly_charges")]


def test_avg_monthly_charge_null_for_minus_one(spark):
    df = column(spark, [-1], "int").withColumn("t", F.lit(5.0))
    assert df.select(avg_monthly_charge("t", "v")).first()[0] is None


@pytest.mark.parametrize("text,expected", [("Month‑to‑month", "Month‑to‑month"), ("Crédit card (automatic)", "Crédit card (automatic)")])
def test_category_text_is_copied_unchanged(spark, text, expected):
    raw = spark.createDataFrame([("f", 1, "K", "0", "3", "10", "5", text)],
                                "file_name string, row_no int, customerid string, senior_citizen string, "
                                "tenure_months string, monthly_charges string, total_charges string, contract string")
    for c in ["gender", "partner", "dependents", "phone_service", "multiple_lines", "internet_service",
              "online_security", "online_backup", "device_protection", "tech_support", "streaming_tv",
              "streaming_movies", "paperless_billing", "payment_method", "churn_label"]:
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    assert conform_extract(raw).first()["contract"] == expected
