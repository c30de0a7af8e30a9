"""How long billed accounts stay: retention by the month of an account's first charge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def month_number(time: str) -> Column:
    """Months since the start of year 0, so that differences count calendar months."""
    return F.year(time) * 12 + F.month(time) - 1


def first_of_month(number: Column) -> Column:
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def cohort_retention(billing: DataFrame) -> DataFrame:
    """Per month of first charge and month since: accounts still charged, and their share of the cohort.

    Each account is reduced to the set of its active months, which combines map-side and has at most one entry per
    calendar month, so an account with a large part of all invoices costs no more than others.  After that only
    counts per pair of months are left, and the months without activity are filled in from them.
    """
    charges = billing.where(F.col("kind") == "charge")
    accounts = charges.groupBy("customer_id").agg(F.collect_set(month_number("billed_at")).alias("months"))
    active = accounts.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")).groupBy("cohort", "month").count()
    counts = F.map_from_entries(F.collect_list(F.struct("month", "count")))
    cohorts = active.groupBy("cohort").agg(counts.alias("active"), F.max("month").alias("last"))
    latest = F.max("last").over(Window.partitionBy(F.lit(0)))  # one row per cohort
    grid = cohorts.withColumn("latest", latest).withColumn("month", F.explode(F.sequence("cohort", "latest")))
    size, still = F.col("active")[F.col("cohort")], F.coalesce(F.col("active")[F.col("month")], F.lit(0).cast("bigint"))
    return grid.select(
        first_of_month(F.col("cohort")).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        size.alias("cohort_size"),
        still.alias("active_accounts"),
        (still / size).alias("retention"),
    )


def revenue_movements(invoices: DataFrame) -> DataFrame:
    """Per calendar month: billed revenue, and what explains its change from the month before.

    ``invoices`` has one row per invoice.  Accounts that were never billed before add ``new_revenue``, those that skipped
    the month before ``returning_revenue``, and those no longer billed take ``lost_revenue`` away; accounts billed in both
    months add the increases to ``expansion`` and the decreases to ``contraction``.  The opening revenue and the five changes add up
    to the closing revenue.  Months without invoices between the first and the last are included.

    Invoices are first summed per account and month, so an account with very many of them has no more rows than
    months when its months are put in order.
    """
    month, revenue = F.col("month"), F.col("revenue")
    amount = F.coalesce("amount", F.lit(0.0))
    billed = invoices.groupBy("customer_id", month_number("billed_at").alias("month")).agg(F.sum(amount).alias("revenue"))
    in_order = Window.partitionBy("customer_id").orderBy("month")
    billed = billed.select(
        "month", "revenue",
        F.lag("month").over(in_order).alias("before"),
        F.lag("revenue").over(in_order).alias("was"),
        F.lead("month").over(in_order).alias("after"),
    )
    kind = F.when(F.col("before").isNull(), "new").when(F.col("before") < month - 1, "returning").otherwise("kept")
    change = F.when(kind == "kept", revenue - F.col("was")).otherwise(revenue)
    here = F.struct(month, kind.alias("kind"), change.alias("change"), revenue)
    gone = F.struct((month + 1).alias("month"), F.lit("lost").alias("kind"), (-revenue).alias("change"), F.lit(0.0).alias("revenue"))
    lost = F.col("after").isNull() | (F.col("after") > month + 1)
    moves = billed.select(F.explode(F.when(lost, F.array(here, gone)).otherwise(F.array(here))).alias("move")).select("move.*")

    def total(which: Column) -> Column:
        return F.sum(F.when(which, F.col("change")).otherwise(0.0))

    of = lambda name: F.col("kind") == name
    months = moves.groupBy("month").agg(
        total(of("new")).alias("new_revenue"),
        total(of("returning")).alias("returning_revenue"),
        total(of("kept") & (F.col("change") > 0)).alias("expansion"),
        total(of("kept") & (F.col("change") < 0)).alias("contraction"),
        total(of("lost")).alias("lost_revenue"),
        F.sum("revenue").alias("closing_revenue"),
        *[F.count_if(of(name)).alias(f"{name}_accounts") for name in ("new", "returning", "lost")],
        F.count_if(~of("lost")).alias("billed_accounts"),
    )
    # One row per month is left.  The month after the last invoice only has lost accounts and is not reported.
    by_month = Window.partitionBy(F.lit(0)).orderBy("month")
    months = months.withColumns({"next": F.lead("month").over(by_month), "opening_revenue": F.coalesce(F.lag("closing_revenue").over(by_month), F.lit(0.0))})
    filled = months.where("next is not null").withColumn("at", F.explode(F.sequence("month", F.col("next") - 1)))
    changes = [c for c in months.columns if c not in ("month", "next", "opening_revenue")]
    zero = lambda name: F.when(F.col("at") == month, F.col(name)).otherwise(F.lit(0).cast(months.schema[name].dataType)).alias(name)
    return filled.select(first_of_month(F.col("at")).alias("month"), zero("opening_revenue"), *map(zero, changes))
