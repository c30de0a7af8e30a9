"""The value forecast: sums against SQL, a future that cannot leak, and ranks that hold on unseen accounts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnkit.operators.dedup import deduplicate_billing
from churnkit.plans.forecast import account_history, fit_forecast, forecast, forecast_errors
from churnkit.sources.tables import read_table
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows

AS_OF = dt.datetime(2025, 12, 1)


@pytest.fixture(scope="module")
def invoices(spark, small):
    return deduplicate_billing(read_table(spark, small, "billing_transactions")).select("customer_id", "billed_at", "amount", "kind").checkpoint()


@pytest.fixture(scope="module")
def fitted(invoices):
    return fit_forecast(invoices, AS_OF, trees=10)


def test_amounts_are_split_at_the_date(spark, data_root):
    sql = """
        WITH kept AS (
          SELECT * FROM billing_transactions QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY posted_at DESC NULLS LAST,
            billed_at DESC, amount DESC NULLS LAST, kind DESC NULLS LAST, payment_method DESC NULLS LAST, customer_id DESC) = 1
        )
        SELECT customer_id, coalesce(sum(amount) FILTER (WHERE billed_at < DATE '2025-12-01'), 0.0),
               coalesce(sum(amount) FILTER (WHERE billed_at >= DATE '2025-12-01' AND billed_at < DATE '2026-12-01'), 0.0),
               coalesce(round(sum(amount) FILTER (WHERE billed_at < DATE '2025-12-01' AND billed_at >= DATE '2025-09-01'), 2), 0.0),
               CAST(count(*) FILTER (WHERE billed_at < DATE '2025-12-01' AND billed_at >= DATE '2024-12-01') AS DOUBLE)
        FROM kept GROUP BY customer_id HAVING min(billed_at) < DATE '2025-12-01'"""
    folder = f"{data_root}/odd"
    found = account_history(deduplicate_billing(read_table(spark, folder, "billing_transactions")), AS_OF)
    assert_same_rows(spark_rows(found.select("customer_id", "past_amount", "actual_amount", "amount_3m", "invoices_12m")), duck_rows(duck(folder), sql))


def test_later_billing_of_test_accounts_changes_no_prediction(invoices, fitted):
    model, accounts = fitted
    before = {r.customer_id: r.predicted_amount for r in forecast(model, accounts).collect()}
    tested = accounts.where("is_test").select("customer_id", F.lit(True).alias("tested"))
    later = F.col("tested").isNotNull() & (F.col("billed_at") >= F.lit(AS_OF))
    changed = invoices.join(tested, "customer_id", "left").withColumn("amount", F.when(later, F.col("amount") * 100 + 7).otherwise(F.col("amount"))).drop("tested")
    again, moved = fit_forecast(changed.repartition(5), AS_OF, trees=10)
    assert {r.customer_id: r.predicted_amount for r in forecast(again, moved).collect()} == before
    assert moved.agg(F.sum("actual_amount")).first() != accounts.agg(F.sum("actual_amount")).first()


def test_predictions_rank_unseen_accounts(fitted):
    model, accounts = fitted
    predicted = forecast(model, accounts)
    held = predicted.where("is_test").toPandas()
    assert len(held) == -(-accounts.count() // 5)
    assert held["predicted_amount"].rank().corr(held["actual_amount"].rank()) >= 0.2
    assert forecast_errors(predicted).first().rows == len(held)
