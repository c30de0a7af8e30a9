"""Batch lookups of stored accounts and top-n reports.

A batch of request keys is reduced to distinct keys first (map-side combined,
so a key requested millions of times costs one row), then semi-joined with the
stored table.  Keys are compared as values in a join, never pasted into SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnkit.functions.features import not_missing, risk_level
from churnkit.operators.dedup import latest_scores


def distinct_keys(requests: DataFrame, key: str = "customer_id") -> DataFrame:
    return requests.select(F.col(key).alias("customer_id")).where(F.col("customer_id").isNotNull()).distinct()


def lookup_subscribers(subscribers: DataFrame, requests: DataFrame, key: str = "customer_id") -> DataFrame:
    """Stored rows whose key equals a requested key exactly; one row per matched key."""
    matched = subscribers.join(distinct_keys(requests, key), "customer_id", "left_semi")
    return matched.select(subscribers.columns)


def customer_segment_lookup(subscribers: DataFrame, requests: DataFrame, key: str = "customer_id") -> DataFrame:
    """customer_id and stored segment for requested keys; unknown keys or NULL segments give no row."""
    found = lookup_subscribers(subscribers.where(F.col("segment").isNotNull()), requests, key)
    return found.select("customer_id", "segment")


def top_n_per_group(
    df: DataFrame,
    group: str,
    order: list,
    n: int,
    key: str = "customer_id",
    spread: int = 64,
) -> DataFrame:
    """The first ``n`` rows of each group by ``order``, with ``rank`` 1..n.

    Groups may be few and huge, so ranking runs twice: first inside
    (group, hash(key) mod spread), keeping at most n rows per slice, then over
    the at most spread * n survivors of each group.  Both windows are exact.
    """
    salted = df.withColumn("_slice", F.pmod(F.xxhash64(F.col(key)), F.lit(spread)))
    local = Window.partitionBy(group, "_slice").orderBy(*order)
    survivors = salted.withColumn("_local", F.row_number().over(local)).where(F.col("_local") <= n)
    overall = Window.partitionBy(group).orderBy(*order)
    ranked = survivors.withColumn("rank", F.row_number().over(overall)).where(F.col("rank") <= n)
    return ranked.drop("_slice", "_local")


def retention_targets(
    subscribers: DataFrame,
    scores: DataFrame,
    model_version: str = "churn-2026.09",
    n: int = 100,
) -> DataFrame:
    """Per stored segment, the n accounts with the largest churn probability times predicted value."""
    latest = latest_scores(scores.where(F.col("model_version") == model_version)).where(
        not_missing("churn_probability") & not_missing("predicted_clv")
    )
    stored = subscribers.where(F.col("segment").isNotNull()).select("customer_id", "segment")
    candidates = latest.join(stored, "customer_id").select(
        "segment", "customer_id", "churn_probability", "predicted_clv",
        (F.col("churn_probability") * F.col("predicted_clv")).alias("expected_loss"),
    )
    top = top_n_per_group(candidates, "segment", [F.col("expected_loss").desc(), F.col("customer_id").asc()], n)
    return top.select(
        "segment", F.col("rank").cast("int").alias("rank"), "customer_id",
        "churn_probability", "predicted_clv", "expected_loss",
    )


def customer_overview(subscribers: DataFrame, billed: DataFrame, scored: DataFrame) -> DataFrame:
    """Each stored account with its billing behaviour and latest score in one row.

    ``billed`` has one row per account from ``rfm_metrics`` and ``scored`` one per account from ``latest_scores``, so
    the joins neither repeat nor lose accounts.  Without billing, frequency and monetary are 0; NaN scores are NULL.
    """
    probability, value = (F.when(not_missing(F.col(c)), F.col(c)).alias(c) for c in ("churn_probability", "predicted_clv"))
    scores = scored.select("customer_id", "scored_at", probability, value)
    stored = subscribers.select("customer_id", "segment", "contract", "tenure", "monthly_charges", "churn")
    joined = stored.join(billed, "customer_id", "left").join(scores, "customer_id", "left")
    return joined.select(
        *stored.columns, "last_billed_at", "recency_days",
        F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency"), F.coalesce("monetary", F.lit(0.0)).alias("monetary"),
        "scored_at", "churn_probability", risk_level("churn_probability").alias("risk_level"), "predicted_clv",
    )
