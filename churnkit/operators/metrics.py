"""Evaluation of churn and value predictions, per model version.

All metrics take a frame of (group, label, score or prediction) and aggregate
it.  Exact ROC figures need the order of scores; they use distinct scores with
class counts and the range-bucketed running totals in ``ranking``, so no step
orders a whole version in one task.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.functions.features import churn_label, churn_prediction, missing_as_zero, not_missing
from churnkit.operators.dedup import latest_scores
from churnkit.operators.ranking import ranges_for, running_totals
from churnkit.session import work_dir

GROUP = "model_version"


def evaluation_rows(scores: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Latest score per (account, version) for stored accounts with a usable probability.

    Adds the stored label (churn exactly 'Yes') and the class (probability > 0.5).
    """
    latest = latest_scores(scores).where(not_missing("churn_probability"))
    labels = subscribers.select("customer_id", churn_label("churn").alias("label"))
    joined = latest.join(labels, "customer_id", "inner")
    return joined.select(
        GROUP, "customer_id", "label",
        F.col("churn_probability").cast("double").alias("score"),
        churn_prediction("churn_probability").alias("prediction"),
    )


def accuracy(rows: DataFrame) -> DataFrame:
    return rows.groupBy(GROUP).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == F.col("prediction")).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("rows"))


def confusion_matrix(rows: DataFrame) -> DataFrame:
    """Counts per (actual, predicted) in {0,1}², empty cells as 0; one aggregate, then unpivot."""
    cells = [(a, p) for a in (0, 1) for p in (0, 1)]
    wide = rows.groupBy(GROUP).agg(
        *[F.count_if((F.col("label") == a) & (F.col("prediction") == p)).alias(f"c{a}{p}") for a, p in cells]
    )
    long = wide.select(
        GROUP,
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c{a}{p}").alias("count")) for a, p in cells])
        ).alias("cell"),
    )
    return long.select(GROUP, "cell.actual", "cell.predicted", F.col("cell.count").cast("bigint").alias("count"))


def _safe_div(a, b):
    return F.when(b == 0, F.lit(0.0)).otherwise(a / b)


def report_from_counts(counts: DataFrame) -> DataFrame:
    """Classification report from confusion counts (columns tn, fp, fn, tp per group)."""
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    p1, r1 = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    p0, r0 = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    f1 = _safe_div(2 * p1 * r1, p1 + r1)
    f0 = _safe_div(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    acc = _safe_div(tn + tp, total)

    def row(label, precision, recall, f, support):
        return F.struct(
            F.lit(label).alias("row_label"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            support.cast("bigint").alias("support"),
        )

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", none, none, acc, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row(
            "weighted avg",
            _safe_div(p0 * s0 + p1 * s1, total),
            _safe_div(r0 * s0 + r1 * s1, total),
            _safe_div(f0 * s0 + f1 * s1, total),
            total,
        ),
    )
    return counts.select(GROUP, F.explode(rows).alias("r")).select(GROUP, "r.*")


def confusion_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(GROUP).agg(
        F.count_if((F.col("label") == 0) & (F.col("prediction") == 0)).alias("tn"),
        F.count_if((F.col("label") == 0) & (F.col("prediction") == 1)).alias("fp"),
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 0)).alias("fn"),
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 1)).alias("tp"),
    )


def classification_report(rows: DataFrame) -> DataFrame:
    return report_from_counts(confusion_counts(rows))


def _score_counts(rows: DataFrame) -> DataFrame:
    """Positives and negatives per distinct score within each version (map-side combined)."""
    return rows.groupBy(GROUP, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"),
    )


def _auc_from_counts(counts: DataFrame, buckets: int) -> DataFrame:
    ranked = running_totals(counts, [GROUP], "score", ["neg"], buckets)
    agg = ranked.groupBy(GROUP).agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("_wins"),
    )
    return agg.select(
        GROUP, "positives", "negatives",
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")),
        ).alias("roc_auc"),
    )


def _stored_counts(rows: DataFrame) -> tuple[DataFrame, int]:
    """Class counts per distinct score, computed once, and the number of value ranges that suits them."""
    work_dir(rows.sparkSession)  # names the checkpoint folder where a local session has none
    counts = _score_counts(rows).checkpoint()
    return counts, ranges_for(counts.count())


def roc_auc(rows: DataFrame, buckets: int | None = None) -> DataFrame:
    """Share of (positive, negative) pairs ranked correctly, ties counting half.

    Without ``buckets``, the number of distinct scores decides how many value ranges there are.
    """
    counts, suited = _stored_counts(rows)
    return _auc_from_counts(counts, buckets or suited)


def approx_roc_auc(rows: DataFrame, bins: int = 2000) -> DataFrame:
    """ROC area from scores in bins of nearly equal row counts, cut at each version's quantiles.

    Class counts stay exact; only scores within one bin become ties, wherever the
    scores crowd.  A score that is itself a quantile has a bin of its own.  The
    bin table has a few thousand rows per version, so it needs no ranges.
    """
    quantiles = F.percentile_approx("score", [k / bins for k in range(1, bins)], 10 * bins)
    cuts = {cut for row in rows.groupBy(GROUP).agg(quantiles.alias("cuts")).collect() for cut in row["cuts"] or ()}
    splits = sorted({-math.inf, math.inf, *cuts, *(math.nextafter(cut, math.inf) for cut in cuts)})
    binned = Bucketizer(splits=splits, inputCol="score", outputCol="_bin").transform(rows)
    return _auc_from_counts(_score_counts(binned.select(GROUP, "label", F.col("_bin").alias("score"))), 1)


def roc_curve(rows: DataFrame) -> DataFrame:
    """(fpr, tpr) at every distinct score per version, plus the (0, 0) start at +Infinity."""
    counts, buckets = _stored_counts(rows)
    totals = counts.groupBy(GROUP).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).where(
        (F.col("P") > 0) & (F.col("N") > 0)
    )
    ranked = running_totals(counts.join(totals.select(GROUP), GROUP, "left_semi"), [GROUP], "score", ["pos", "neg"], buckets)
    points = ranked.join(totals, GROUP).select(
        GROUP,
        F.col("score").alias("threshold"),
        ((F.col("N") - F.col("neg_below")) / F.col("N")).alias("fpr"),
        ((F.col("P") - F.col("pos_below")) / F.col("P")).alias("tpr"),
    )
    start = totals.select(
        GROUP, F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return points.unionByName(start)


def regression_rows(scores: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Latest logged value predictions of stored accounts against filled total charges."""
    latest = latest_scores(scores).where(F.col("predicted_clv").isNotNull())
    actual = subscribers.select("customer_id", missing_as_zero("total_charges").alias("actual"))
    return latest.join(actual, "customer_id").select(
        GROUP, F.col("predicted_clv").cast("double").alias("predicted"), "actual"
    )


def regression_metrics(rows: DataFrame, group: list[str] | None = None) -> DataFrame:
    """MSE, MAE and R² = 1 - SSE/SST per group; R² is NULL when SST is 0.

    One aggregate: SST comes from the sum and sum of squares of the actuals.
    """
    keys = group if group is not None else [GROUP]
    err = F.col("predicted") - F.col("actual")
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop("actual") * F.count(F.lit(1))).alias("_sst"),
    )
    return agg.select(
        *keys, "rows", "mse", "mae",
        F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"),
    )
