"""Exact, repeatable train/test splits.

Each row gets a 52-bit hash of ``seed:customer_id``; a class's test rows are its
rows with the smallest hashes.  The hash cut point is found with range-bucketed
running totals, so the split is exact (``ceil(fraction * n)`` test rows), does
not depend on row order or partitioning, and never sorts a class in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnkit.functions.features import churn_label
from churnkit.operators.ranking import ranges_for, running_totals


def split_hash(key: str, seed: int) -> F.Column:
    """First 13 hex digits of md5('seed:key') as an exactly representable double."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint").cast("double")


def class_quotas(class_sizes: dict[int, int], test_size: int) -> dict[int, int]:
    """Share ``test_size`` among classes by largest remainder, ties to the lower label."""
    n = sum(class_sizes.values())
    if n == 0:
        return {c: 0 for c in class_sizes}
    floors = {c: (test_size * m) // n for c, m in class_sizes.items()}
    remainders = {c: (test_size * m) % n for c, m in class_sizes.items()}
    left = test_size - sum(floors.values())
    for c in sorted(class_sizes, key=lambda c: (-remainders[c], c))[:left]:
        floors[c] += 1
    return floors


def hash_split(
    df: DataFrame,
    key: str = "customer_id",
    stratum: str | None = None,
    test_fraction: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """``df`` with ``is_test``: exactly ``ceil(test_fraction * n)`` rows, shared among strata."""
    strat = F.col(stratum) if stratum else F.lit(0)
    keyed = df.withColumn("_stratum", strat).withColumn("_h", split_hash(key, seed))
    sizes = {r["_stratum"]: r["n"] for r in keyed.groupBy("_stratum").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())
    test_size = math.ceil(round(test_fraction * total, 9))
    quotas = class_quotas(sizes, test_size)

    counts = keyed.groupBy("_stratum", "_h").agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_totals(counts, ["_stratum"], "_h", ["_n"], ranges_for(total))
    quota = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))]) if quotas else F.create_map()
    cuts = {
        r["_stratum"]: (r["_h"], r["take"])
        for r in ranked.withColumn("_q", quota[F.col("_stratum")])
        .where((F.col("_n_below") < F.col("_q")) & (F.col("_n_below") + F.col("_n") >= F.col("_q")))
        .select("_stratum", "_h", (F.col("_q") - F.col("_n_below")).alias("take"))
        .collect()
    }
    cut_h = F.lit(None).cast("double")
    for c, (h, _) in cuts.items():
        cut_h = F.when(F.col("_stratum") == F.lit(c), F.lit(h)).otherwise(cut_h)
    take = F.lit(0)
    for c, (_, t) in cuts.items():
        take = F.when(F.col("_stratum") == F.lit(c), F.lit(t)).otherwise(take)
    marked = keyed.withColumn("_cut", cut_h).withColumn("_take", take)
    clear = marked.where(F.col("_cut").isNull() | (F.col("_h") != F.col("_cut"))).withColumn(
        "is_test", F.coalesce(F.col("_h") < F.col("_cut"), F.lit(False))
    )
    tie_order = Window.partitionBy("_stratum").orderBy(F.col(key))
    tied = marked.where(F.col("_h") == F.col("_cut")).withColumn(
        "is_test", F.row_number().over(tie_order) <= F.col("_take")
    )
    return clear.unionByName(tied).drop("_stratum", "_h", "_cut", "_take")


def stratified_split(subscribers: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """customer_id, churn_label and is_test, keeping each class's share in the test rows."""
    labelled = subscribers.select("customer_id", churn_label("churn").alias("churn_label"))
    return hash_split(labelled, stratum="churn_label", test_fraction=test_fraction, seed=seed).select(
        "customer_id", "churn_label", "is_test"
    )


def random_split(subscribers: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """customer_id and is_test without strata."""
    return hash_split(subscribers.select("customer_id"), test_fraction=test_fraction, seed=seed).select(
        "customer_id", "is_test"
    )
