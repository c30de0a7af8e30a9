"""Forecast of what each account will be billed in the next twelve months, learned from the billing log alone.

The model sees an account as it was at a past date and learns what was billed in the year after.  Every input is a sum over rows
billed before that date, so the same code describes accounts today and the future cannot leak into the inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.functions.features import wall_clock
from churnkit.operators.metrics import regression_metrics
from churnkit.operators.rfm import cluster_partitions, deterministic_order
from churnkit.operators.sampling import hash_split
from churnkit.plans.models import GBT_SETTINGS
from churnkit.session import work_dir

HORIZON_MONTHS = 12
# How far back, in months, amounts and invoices are summed.
WINDOWS = [1, 3, 6, 12, 24]
FEATURES = [
    *(f"{what}_{months}m" for months in WINDOWS for what in ("amount", "invoices")),
    "amount_before", "invoices_before", "refunds_before", "days_since_first", "days_since_last", "largest_invoice",
]


def months_after(time: dt.datetime, months: int) -> Column:
    return wall_clock(time) + F.make_ym_interval(F.lit(0), F.lit(months))


def account_history(invoices: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each account billed before ``as_of``: its inputs, ``past_amount``, and ``actual_amount`` of the months after.

    ``invoices`` has one row per invoice.  Refunds are negative and NULL amounts 0.  One aggregate that combines map-side gives
    all columns.  Inputs are rounded to cents, so that they don't depend on the order in which amounts are added.
    """
    time, amount = F.col("billed_at"), F.coalesce("amount", F.lit(0.0))
    before = time < wall_clock(as_of)

    def total(when: Column, value: Column = amount) -> Column:
        return F.coalesce(F.sum(F.when(when, value)), F.lit(0.0))

    sums = []
    for months in WINDOWS:
        recent = before & (time >= months_after(as_of, -months))
        sums += [F.round(total(recent), 2).alias(f"amount_{months}m"), F.count_if(recent).cast("double").alias(f"invoices_{months}m")]
    since = lambda edge: F.datediff(F.to_date(wall_clock(as_of)), F.to_date(edge(F.when(before, time)))).cast("double")
    histories = invoices.where(time < months_after(as_of, HORIZON_MONTHS)).groupBy("customer_id").agg(
        *sums,
        F.round(total(before), 2).alias("amount_before"),
        F.count_if(before).cast("double").alias("invoices_before"),
        F.count_if(before & (F.col("kind") == "refund")).cast("double").alias("refunds_before"),
        since(F.min).alias("days_since_first"),
        since(F.max).alias("days_since_last"),
        F.coalesce(F.max(F.when(before, amount)), F.lit(0.0)).alias("largest_invoice"),
        total(before).alias("past_amount"),
        total(~before).alias("actual_amount"),
    )
    return histories.where("invoices_before > 0")


def fit_forecast(invoices: DataFrame, as_of: dt.datetime, trees: int = 100) -> tuple[PipelineModel, DataFrame]:
    """Fit on four fifths of the accounts; returns the model and all accounts with ``is_test``.

    The rows are laid out by key and number alone.  So the fit repeats, and what test accounts were billed later changes nothing.
    """
    work_dir(invoices.sparkSession)
    marked = hash_split(account_history(invoices, as_of).checkpoint()).checkpoint()
    train = marked.where(~F.col("is_test")).withColumn("label", F.round("actual_amount", 2))
    train = deterministic_order(train, "customer_id", cluster_partitions(train.count()))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="history")
    rows = assembler.transform(train).select("history", "label").persist()
    settings = dict(GBT_SETTINGS, maxIter=trees)
    model = GBTRegressor(featuresCol="history", labelCol="label", predictionCol="predicted_amount", **settings).fit(rows)
    rows.unpersist()
    return PipelineModel(stages=[assembler, model]), marked


def forecast(model: PipelineModel, accounts: DataFrame) -> DataFrame:
    """The accounts with ``predicted_amount``."""
    return model.transform(accounts).drop("history")


def forecast_errors(predicted: DataFrame) -> DataFrame:
    """Squared and absolute error and R squared over the test accounts, in one row."""
    rows = predicted.where("is_test").select(F.col("predicted_amount").alias("predicted"), F.col("actual_amount").alias("actual"))
    return regression_metrics(rows, group=[])
