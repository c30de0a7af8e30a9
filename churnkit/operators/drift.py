"""How far newly delivered subscribers differ from the stored ones, attribute by attribute and month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.functions.features import missing_as_zero
from churnkit.operators.activity import first_of_month, month_number
from churnkit.operators.ranking import ranges_for, running_totals
from churnkit.operators.refresh import EXTRACTED_COLUMNS

NUMBERS = ["tenure", "monthly_charges", "total_charges"]
CATEGORIES = [c for c in EXTRACTED_COLUMNS if c not in NUMBERS]


def _counts(rows: DataFrame, keys: list[str], columns: dict[str, Column], name: str) -> DataFrame:
    """How often each value of each column occurs: (keys, attribute, value, name)."""
    cells = F.array(*[F.struct(F.lit(c).alias("attribute"), value.alias("value")) for c, value in columns.items()])
    return rows.select(*keys, F.explode(cells).alias("cell")).groupBy(*keys, "cell.attribute", "cell.value").agg(F.count(F.lit(1)).alias(name))


def _category_distance(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Half the summed differences of shares; stored values that a month lacks add what is left of their shares."""
    texts = {c: F.col(c).cast("string") for c in CATEGORIES}
    now, was = _counts(new, ["month"], texts, "new"), _counts(stored, [], texts, "old").withColumnsRenamed({"attribute": "_attribute", "value": "_value"})
    both = now.join(was, (F.col("attribute") == F.col("_attribute")) & F.col("value").eqNullSafe(F.col("_value")), "left")
    both = both.join(new.groupBy("month").agg(F.count(F.lit(1)).alias("new_total")), "month")
    share = F.try_divide(F.coalesce("old", F.lit(0)), F.lit(stored.count()))
    return both.groupBy("month", "attribute").agg(((F.sum(F.abs(F.col("new") / F.col("new_total") - share)) + 1 - F.sum(share)) / 2).alias("distance"))


def _number_distance(new: DataFrame, stored: DataFrame) -> DataFrame:
    """The largest difference of the shares at or below a number.

    Between two new values one side stands still and the other only grows, so the largest difference is at a new value
    or just before it.
    """
    numbers = {c: (missing_as_zero(c) if c == "total_charges" else F.nanvl(F.col(c).cast("double"), F.lit(None))) for c in NUMBERS}
    now = _counts(new, ["month"], numbers, "new").where("value is not null")
    was = _counts(stored, [], numbers, "old").where("value is not null")
    every = was.unionByName(now.select("attribute", "value", F.lit(0).cast("long").alias("old"))).groupBy("attribute", "value").agg(F.sum("old").alias("old"))
    now, every = now.checkpoint(), every.checkpoint()  # read several times to find ranges, totals and ranks
    ranked = running_totals(now, ["month", "attribute"], "value", ["new"], ranges_for(now.count()))
    ranked = ranked.join(running_totals(every, ["attribute"], "value", ["old"], ranges_for(every.count())), ["attribute", "value"])
    ranked = ranked.join(now.groupBy("month", "attribute").agg(F.sum("new").alias("new_total")), ["month", "attribute"])
    ranked = ranked.join(every.groupBy("attribute").agg(F.sum("old").alias("old_total")), "attribute")

    def apart(new_rows: Column, old_rows: Column) -> Column:
        return F.abs(new_rows / F.col("new_total") - F.try_divide(old_rows, F.col("old_total")))

    before = apart(F.col("new_below"), F.col("old_below"))
    return ranked.groupBy("month", "attribute").agg(F.max(F.greatest(before, apart(F.col("new_below") + F.col("new"), F.col("old_below") + F.col("old")))).alias("distance"))


def subscriber_drift(conformed: DataFrame, stored: DataFrame) -> DataFrame:
    """(month, attribute, new_rows, distance): distance is 0 for equal shares and 1 if nothing is in common.

    ``conformed`` has each delivered row once, and belongs to the month of ``extracted_at``.  Numbers are compared by
    their shares at or below each number, without missing ones (0 in total charges); other attributes by the share of
    each value, NULL included.  The distance is NULL if either side has no values.

    Both sides are reduced to counts of distinct values before they meet, and running totals are taken in
    value ranges, so no task sees all values of an attribute.  Needs the session's checkpoint folder.
    """
    new = conformed.select(month_number("extracted_at").alias("month"), *EXTRACTED_COLUMNS)
    found = _category_distance(new, stored).union(_number_distance(new, stored).select("month", "attribute", "distance"))
    months = new.groupBy("month").agg(F.count(F.lit(1)).alias("new_rows"))
    every = months.withColumn("attribute", F.explode(F.array(*map(F.lit, EXTRACTED_COLUMNS))))
    return every.join(found, ["month", "attribute"], "left").select(first_of_month(F.col("month")).alias("month"), "attribute", "new_rows", "distance")
