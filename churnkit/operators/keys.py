"""Account keys that are written differently but mean the same account."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def plain_key(key: str) -> Column:
    """A key without white space at its ends and in lower case, both by Unicode's rules."""
    return F.lower(F.regexp_replace(F.regexp_replace(key, r"(?U)^\s+", ""), r"(?U)(?<!\s)\s+\z", ""))


def reconcile_account_keys(subscribers: DataFrame, extract: DataFrame, billing: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per key as written: the spelling that stands for its account, whether that is stored, and the key's rows.

    Spellings mean the same account if their plain keys are equal.  The stored spelling stands for the account, the first
    in code point order if there are several; if none is stored, the one with most rows in the other tables.
    Keys that are NULL, empty or white space alone are left out.

    Each table is counted by key before the counts meet, so a key with very many rows is one row from then on.
    """
    counted = {"stored_rows": (subscribers, "customer_id"), "extract_rows": (extract, "customerid"), "billing_rows": (billing, "customer_id"), "score_rows": (scores, "customer_id")}

    def counts(name: str, table: DataFrame, key: str) -> DataFrame:
        rows = table.groupBy(F.col(key).alias("customer_id")).agg(F.count(F.lit(1)).alias("rows"))
        return rows.select("customer_id", *[(F.col("rows") if c == name else F.lit(0).cast("long")).alias(c) for c in counted])

    parts = [counts(name, table, key) for name, (table, key) in counted.items()]
    keys = reduce(DataFrame.union, parts).groupBy("customer_id").agg(*[F.sum(c).alias(c) for c in counted])
    keys = keys.withColumn("_plain", plain_key("customer_id")).where("_plain <> ''")
    same = Window.partitionBy("_plain")  # the spellings of one account
    stored = F.col("stored_rows") > 0
    others = F.when(stored, 0).otherwise(-(F.col("extract_rows") + F.col("billing_rows") + F.col("score_rows")))
    stands = F.min(F.struct((~stored).alias("unknown"), others.alias("others"), "customer_id")).over(same)
    return keys.withColumn("_stands", stands).select(
        "customer_id",
        F.col("_stands.customer_id").alias("account_key"),
        (~F.col("_stands.unknown")).alias("is_stored"),
        "extract_rows", "billing_rows", "score_rows",
    )
