"""Keep one row per key by a stated total order.

Each operator is a single hash aggregate taking ``max``/``min`` of a struct
whose leading fields are the ranking columns.  Unlike ``row_number`` over a
window, the aggregate combines map-side, so a key that holds a third of all
rows is reduced in every task before the shuffle instead of landing whole in
one task.  Struct ordering puts NULL below every value, which is the
tie-breaking the jobs ask for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_by_order(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    pick: str = "max",
    count_as: str | None = None,
) -> DataFrame:
    """One row per ``keys``: the row greatest (or least) by ``order`` then by all other columns.

    ``order`` columns rank rows; the remaining columns break any leftover tie so
    the result is deterministic.  ``count_as`` adds the number of rows per key.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = F.struct(*[F.col(c) for c in order + rest])
    chooser = F.max if pick == "max" else F.min
    aggs = [chooser(ranked).alias("_kept")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = df.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys] + [F.col(f"_kept.{c}").alias(c) for c in order + rest]
    if count_as:
        out.append(F.col(count_as))
    return grouped.select(*out)


def latest_scores(scores: DataFrame) -> DataFrame:
    """Most recent score per account and model version, ties to the larger score_id."""
    kept = keep_by_order(
        scores.select("customer_id", "model_version", "scored_at", "score_id", "churn_probability", "predicted_clv"),
        keys=["customer_id", "model_version"],
        order=["scored_at", "score_id"],
        count_as="score_rows",
    )
    return kept.select(
        "customer_id", "model_version", "score_id", "scored_at", "churn_probability", "predicted_clv", "score_rows"
    )


def deduplicate_billing(billing: DataFrame) -> DataFrame:
    """One row per invoice: latest posting, then billing time, amount, kind and method."""
    kept = keep_by_order(
        billing,
        keys=["invoice_id"],
        order=["posted_at", "billed_at", "amount", "kind", "payment_method"],
        count_as="copies",
    )
    return kept.select(
        "invoice_id", "customer_id", "billed_at", "posted_at", "amount", "kind", "payment_method", "copies"
    )


def deduplicate_extract(conformed: DataFrame) -> DataFrame:
    """One conformed row per key: latest extracted, then received, file name and row."""
    kept = keep_by_order(
        conformed.select(
            "customer_id", "extracted_at", "received_at", "file_name", "row_no",
            "tenure", "monthly_charges", "total_charges", "contract", "churn",
        ),
        keys=["customer_id"],
        order=["extracted_at", "received_at", "file_name", "row_no"],
        count_as="copies",
    )
    return kept.select(
        "customer_id", "file_name", "row_no", "extracted_at",
        "tenure", "monthly_charges", "total_charges", "contract", "churn", "copies",
    )
