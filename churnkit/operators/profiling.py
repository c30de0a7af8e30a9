"""Column profiles and churn drivers for exploratory analysis.

Distinct counts are exact where asked: cells are unpivoted to (column, value)
and grouped, which combines map-side, so a value that fills a third of a
column is counted in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from churnkit.functions.features import churn_label, missing_as_zero, tenure_group
from churnkit.sources.schema import ADD_ONS

NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)


def _missing(field: T.StructField) -> F.Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: type, rows, missing cells, exact distinct values and numeric min/max/mean."""
    fields = df.schema.fields
    numeric = [f for f in fields if isinstance(f.dataType, NUMERIC)]
    present = {f.name: F.when(~_missing(f), F.col(f.name)) for f in fields}
    stats = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_missing(f)).alias(f"{f.name}__missing") for f in fields],
        *[F.min(present[f.name].cast("double")).alias(f"{f.name}__min") for f in numeric],
        *[F.max(present[f.name].cast("double")).alias(f"{f.name}__max") for f in numeric],
        *[F.avg(present[f.name].cast("double")).alias(f"{f.name}__mean") for f in numeric],
    )
    null = F.lit(None).cast("double")
    per_column = stats.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col("_rows").alias("rows"),
                        F.col(f"{f.name}__missing").cast("bigint").alias("missing"),
                        (F.col(f"{f.name}__min") if f in numeric else null).alias("min_value"),
                        (F.col(f"{f.name}__max") if f in numeric else null).alias("max_value"),
                        (F.col(f"{f.name}__mean") if f in numeric else null).alias("mean_value"),
                    )
                    for f in fields
                ]
            )
        ).alias("p")
    ).select("p.*")
    cells = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(f.name).alias("column_name"), present[f.name].cast("string").alias("value"))
                    for f in fields
                ]
            )
        ).alias("cell")
    ).select("cell.*")
    distinct = (
        cells.where(F.col("value").isNotNull())
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    return per_column.join(distinct, "column_name", "left").select(
        "column_name", "data_type", "rows", "missing",
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
        "min_value", "max_value", "mean_value",
    )


def _epoch_micros(name: str) -> F.Column:
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', CAST(`{name}` AS TIMESTAMP_NTZ))")


def _sketch_key(field: T.StructField) -> F.Column:
    """The value a distinct-count sketch sees: integers and text as they are,
    doubles as their exact text, timestamps as epoch microseconds."""
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.cast("string")
    if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
        return _epoch_micros(field.name)
    if isinstance(field.dataType, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        return c
    return c.cast("string")


def approx_profile_columns(df: DataFrame, lg_config_k: int = 14, accuracy: int = 10000) -> DataFrame:
    """Per column in one pass: exact rows and missing, sketched distinct count, approximate median.

    Distinct counts use Spark's HyperLogLog sketch aggregate (DataSketches, a
    compact binary buffer per column; 2^14 slots give about 0.8% standard
    error).  Medians are for integer, double and timestamp columns
    (timestamps as epoch microseconds); strings get NULL.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    rows = []
    for f in fields:
        c = F.col(f.name)
        present = F.when(~_missing(f), c)
        aggs += [
            F.count_if(_missing(f)).alias(f"{f.name}__missing"),
            F.coalesce(
                F.hll_sketch_estimate(F.hll_sketch_agg(F.when(~_missing(f), _sketch_key(f)), lg_config_k)), F.lit(0)
            ).alias(f"{f.name}__distinct"),
        ]
        if isinstance(f.dataType, NUMERIC):
            aggs.append(F.percentile_approx(present.cast("double"), 0.5, accuracy).alias(f"{f.name}__median"))
            median = F.col(f"{f.name}__median")
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            aggs.append(F.percentile_approx(_epoch_micros(f.name), 0.5, accuracy).alias(f"{f.name}__median"))
            median = F.col(f"{f.name}__median").cast("double")
        else:
            median = F.lit(None).cast("double")
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col("_rows").cast("bigint").alias("rows"),
                F.col(f"{f.name}__missing").cast("bigint").alias("missing"),
                F.col(f"{f.name}__distinct").cast("bigint").alias("approx_distinct"),
                median.cast("double").alias("approx_median"),
            )
        )
    return df.agg(*aggs).select(F.explode(F.array(*rows)).alias("p")).select("p.*")


# Subscriber attributes examined for churn drivers.
DRIVER_ATTRIBUTES = [
    "gender", "senior_citizen", "partner", "dependents", "contract", "paperless_billing",
    "payment_method", "phone_service", "multiple_lines", "internet_service", *ADD_ONS,
    "tenure_group", "segment",
]


def churn_drivers(subscribers: DataFrame) -> DataFrame:
    """Per attribute level: customers, churned, churn rate, lift over the base rate, mean billing.

    NULL is a level of its own.  The base rate comes from each attribute's own
    level totals (every attribute covers all rows), via a window over the small
    grouped result rather than a second pass over the table.
    """
    base = subscribers.withColumn("tenure_group", tenure_group("tenure"))
    long = base.select(
        churn_label("churn").alias("_churned"),
        missing_as_zero("total_charges").alias("_total"),
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("level")) for a in DRIVER_ATTRIBUTES])
        ).alias("a"),
    ).select("a.*", "_churned", "_total")
    grouped = long.groupBy("attribute", "level").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_churned").cast("bigint").alias("churned"),
        F.avg("_total").alias("avg_total_charges"),
    )
    whole = Window.partitionBy("attribute")
    base_rate = F.sum("churned").over(whole) / F.sum("customers").over(whole)
    rate = F.col("churned") / F.col("customers")
    return grouped.select(
        "attribute", "level", "customers", "churned",
        rate.alias("churn_rate"),
        F.when(base_rate > 0, rate / base_rate).alias("lift"),
        "avg_total_charges",
    )
