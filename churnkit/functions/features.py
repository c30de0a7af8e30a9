"""Row-level feature expressions shared by the churn, value and segment models.

Each function returns a Spark ``Column``; none needs data from other rows, so
features are computed in the same stage as the scan that feeds them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnkit.sources.schema import ADD_ONS

# Upper bounds (inclusive) of the yearly tenure groups and their names.
TENURE_GROUPS = [
    (12, "0_1_year"),
    (24, "1_2_years"),
    (36, "2_3_years"),
    (48, "3_4_years"),
    (60, "4_5_years"),
]
TENURE_GROUP_REST = "5_plus_years"

# Columns encoded as 1 when they equal the given text exactly.
BINARY_FLAGS = [
    ("gender", "Female"),
    ("partner", "Yes"),
    ("dependents", "Yes"),
    ("phone_service", "Yes"),
    ("paperless_billing", "Yes"),
]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_as_zero(c: str | Column) -> Column:
    """A double with NULL and NaN replaced by 0.0."""
    value = _col(c).cast("double")
    return F.coalesce(F.nanvl(value, F.lit(None).cast("double")), F.lit(0.0))


def not_missing(c: str | Column) -> Column:
    """True when a double is neither NULL nor NaN."""
    value = _col(c).cast("double")
    return value.isNotNull() & ~F.isnan(value)


def tenure_group(tenure: str | Column = "tenure") -> Column:
    """Yearly tenure bucket; bounds are inclusive and NULL falls in the last group."""
    t = _col(tenure)
    expr = F.when(t.isNull(), F.lit(TENURE_GROUP_REST))
    for bound, name in TENURE_GROUPS:
        expr = expr.when(t <= bound, F.lit(name))
    return expr.otherwise(F.lit(TENURE_GROUP_REST))


def equals_flag(c: str | Column, text: str) -> Column:
    """1 when the value equals ``text`` exactly, else 0 (NULL included)."""
    return _col(c).eqNullSafe(F.lit(text)).cast("int")


def service_count(columns: list[str] | None = None, present: list[str] | None = None) -> Column:
    """How many add-on columns are exactly 'Yes'; absent columns are skipped."""
    names = columns or ADD_ONS
    if present is not None:
        names = [c for c in names if c in present]
    if not names:
        return F.lit(0)
    total = equals_flag(names[0], "Yes")
    for name in names[1:]:
        total = total + equals_flag(name, "Yes")
    return total.cast("int")


def avg_monthly_charge(total: str | Column = "total_charges", tenure: str | Column = "tenure") -> Column:
    """Filled total charges over tenure + 1; NULL when tenure is NULL or -1."""
    return F.try_divide(missing_as_zero(total), _col(tenure).cast("double") + F.lit(1.0))


def charge_difference(monthly: str | Column = "monthly_charges", avg: Column | None = None) -> Column:
    """Current monthly charge minus the average monthly charge."""
    average = avg if avg is not None else avg_monthly_charge()
    return _col(monthly) - average


def churn_label(churn: str | Column = "churn") -> Column:
    """1 when churn is exactly 'Yes', else 0."""
    return equals_flag(churn, "Yes")


def churn_prediction(probability: str | Column) -> Column:
    """Predicted class: 1 above 0.5; NULL for a NULL or NaN probability."""
    p = _col(probability).cast("double")
    return F.when(not_missing(p), (p > F.lit(0.5)).cast("int"))


def risk_level(probability: str | Column) -> Column:
    """'High' above 0.6, 'Medium' above 0.3, else 'Low'; NULL for NULL or NaN."""
    p = _col(probability).cast("double")
    return (
        F.when(~not_missing(p), F.lit(None).cast("string"))
        .when(p > F.lit(0.6), F.lit("High"))
        .when(p > F.lit(0.3), F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def wall_clock(value) -> Column:
    """A timestamp-without-zone literal from a naive datetime, independent of any time zone setting."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
