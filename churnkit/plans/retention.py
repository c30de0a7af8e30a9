"""Recommended retention actions: the one change per subscriber that the churn model rates highest.

Each row is followed by its possible changes, all are scored in one pass, and every run of rows is reduced to its
best change where it lies.  So the table is neither shuffled nor joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.plans.models import churn_probability
from churnkit.sources.schema import ADD_ONS

# What an account can be offered, in order of the written action: a longer contract, or an add-on service that it could have but hasn't.
ACTIONS = [("contract", "One year"), ("contract", "Two year"), *((service, "Yes") for service in sorted(ADD_ONS))]
OFFERED = ["contract", *ADD_ONS]
RESULT = "customer_id string, churn_probability double, action string, new_probability double, reduction double"
RESULT_NAMES = ["customer_id", "churn_probability", "action", "new_probability", "reduction"]


def _options() -> Column:
    """The row as it is, with a NULL action, then each possible change."""

    def row(action: str | None, changed: dict[str, str]) -> Column:
        values = [F.lit(changed[c]) if c in changed else F.col(c) for c in OFFERED]
        return F.struct(F.lit(action).cast("string").alias("action"), *(v.alias(c) for v, c in zip(values, OFFERED)))

    options = [row(None, {})]
    for column, value in ACTIONS:
        possible = F.col(column).eqNullSafe("No") if column in ADD_ONS else ~F.col(column).eqNullSafe(value)
        options.append(F.when(possible, row(f"{column}={value}", {column: value})))
    return F.array_compact(F.array(*options))


def _best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each run of rows, which begins with a NULL action, to the first change with the least probability."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        begins = np.flatnonzero(rows["action"].is_null().to_numpy())
        held = rows.slice(begins[-1])  # the last run may go on in the next batch
        yield _reduced(rows.slice(0, begins[-1]), begins[:-1])
    if held is not None:
        yield _reduced(held, np.array([0]))


def _reduced(rows: pa.Table, begins: np.ndarray) -> pa.RecordBatch:
    probability, first = rows["churn_probability"].to_numpy(), begins
    if len(begins):
        least = np.repeat(np.minimum.reduceat(probability, begins), np.diff([*begins, len(rows)]))
        first = np.minimum.reduceat(np.where(probability == least, np.arange(len(rows)), len(rows)), begins)
    now, new = probability[begins], probability[first]
    keys, actions = rows["customer_id"].take(begins).combine_chunks(), rows["action"].take(first).combine_chunks()
    return pa.RecordBatch.from_arrays([keys, pa.array(now), actions, pa.array(new), pa.array(now - new)], RESULT_NAMES)


def recommend_retention_actions(model: PipelineModel, subscribers: DataFrame) -> DataFrame:
    """customer_id, churn_probability, action, new_probability and reduction, one row per subscriber.

    ``action`` is written like ``contract=Two year``; of equally good ones the first by code point is taken.  It is
    NULL, and the reduction 0, if no change lowers the probability.  Storing the change and scoring again gives ``new_probability``.
    """
    rows = subscribers.withColumn("_option", F.explode(_options()))
    changed = rows.withColumns({c: F.col(f"_option.{c}") for c in ["action", *OFFERED]}).drop("_option")
    return churn_probability(model, changed).select("customer_id", "action", "churn_probability").mapInArrow(_best, RESULT)
