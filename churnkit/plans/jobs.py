"""Runnable jobs over a folder of input tables, one function per job.

Every function takes a Spark session and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs that write (table
versions, quarantines, model artifacts) write below the session's work folder
(``spark.checkpoint.dir``).  Model artifacts are kept per subscribers table as it
was when they were trained: scoring jobs load the saved model, and fail when there
is none or the table has been written again since.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import uuid
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.functions.features import churn_label, churn_prediction, missing_as_zero
from churnkit.functions.features import risk_level as risk_band
from churnkit.operators import activity, conform, dedup, drift, encoders, features, history, keys, load, lookups, metrics, profiling, rfm, sampling, segments
from churnkit.plans import forecast, loading, models, retention
from churnkit.plans.segmentation import SegmentModel, train_segments as fit_segments
from churnkit.session import side_by_side, work_dir
from churnkit.sources.schema import SUBSCRIBER_COLUMNS
from churnkit.sources.tables import path_exists, read_table, read_version, table_fingerprint, table_path, write_version
from churnkit.sources.workbooks import parse_workbooks

log = logging.getLogger(__name__)

# Load time stamped on accounts inserted by the batch load jobs.
LOAD_TIME = dt.datetime(2026, 12, 1)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work folder for one run of a job."""
    return work_dir(spark, f"runs/{name}-{uuid.uuid4().hex[:12]}")


def model_path(spark: SparkSession, folder: str, name: str, table: str = "subscribers") -> str:
    """Where the artifact of one model trained on a table of the folder, as it is now, lives."""
    trained_on = table_fingerprint(spark, table_path(folder, table))
    return work_dir(spark, f"models/{hashlib.md5(trained_on.encode()).hexdigest()[:16]}/{name}")


def _artifact_ready(spark: SparkSession, path: str, staged: bool = True) -> bool:
    done = path_exists(spark, f"{path}/metadata/_SUCCESS")
    return done and (not staged or path_exists(spark, f"{path}/stages"))


# ---------------------------------------------------------------- features


def drop_non_features(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers without key, audit and prediction columns (customer_id kept), churn-model variant."""
    return features.drop_non_features(_t(spark, folder, "subscribers"))


def fill_total_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Stored total charges beside a copy with NULL and NaN as 0.0."""
    return features.fill_total_charges(_t(spark, folder, "subscribers"))


def cluster_features(spark: SparkSession, folder: str) -> DataFrame:
    """The four unscaled numbers segmentation clusters on, per subscriber."""
    return features.cluster_features(_t(spark, folder, "subscribers"))


def tenure_group(spark: SparkSession, folder: str) -> DataFrame:
    """Tenure bucketed into yearly groups, upper bounds inclusive."""
    return features.tenure_groups(_t(spark, folder, "subscribers"))


def service_count(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the six add-on services each subscriber has ('Yes' exactly)."""
    return features.service_counts(_t(spark, folder, "subscribers"))


def charge_features(spark: SparkSession, folder: str) -> DataFrame:
    """Average monthly charge over tenure + 1 and its difference from the current charge."""
    return features.charge_features(_t(spark, folder, "subscribers"))


def binary_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Gender and four yes/no columns as 0/1 integers (exact text)."""
    return features.binary_flags(_t(spark, folder, "subscribers"))


def category_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted levels of each one-hot column with counts; the first level is dropped."""
    return encoders.category_levels(_t(spark, folder, "subscribers"))


def scaler_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, population deviation and scale of the six scaled churn features."""
    return encoders.scaler_moments(_t(spark, folder, "subscribers"))


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """New accounts of the extract scaled with moments fitted on the stored subscribers."""
    subscribers = _t(spark, folder, "subscribers")
    fitted = encoders.collect_moments(encoders.scaler_moments(subscribers))
    new_rows = load.insert_if_absent(conform.conform_extract(_t(spark, folder, "subscriber_extract")), subscribers)
    return encoders.standard_scale(new_rows, fitted)


def churn_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The churn model's named inputs per subscriber (encoder fitted on all rows) and the label."""
    subscribers = _t(spark, folder, "subscribers")
    encoder = encoders.SubscriberFeatures(kind="churn").fit(subscribers)
    return encoder.feature_frame(subscribers.withColumn("churn_label", churn_label("churn")), keep=["churn_label"])


def clv_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The value model's named inputs per subscriber and its target, billing to date."""
    subscribers = _t(spark, folder, "subscribers")
    encoder = encoders.SubscriberFeatures(kind="clv").fit(subscribers)
    base = subscribers.withColumn("_target", missing_as_zero("total_charges"))
    return encoder.feature_frame(base, keep=["_target"]).withColumnRenamed("_target", "target")


def export_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write the churn feature matrix as headed CSV without the key, and read it back."""
    matrix = churn_feature_matrix(spark, folder).drop("customer_id")
    location = fresh_location(spark, "features-csv")
    matrix.write.option("header", True).csv(location)
    return spark.read.schema(matrix.schema).option("header", True).csv(location)


def feature_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of the subscribers before and after feature work: stage, rows, columns."""
    stages = {"subscribers": _t(spark, folder, "subscribers"), "features": churn_feature_matrix(spark, folder)}
    before, after = (
        frame.agg(F.lit(stage).alias("stage"), F.count("*").alias("rows"), F.lit(len(frame.columns)).alias("columns"))
        for stage, frame in stages.items()
    )
    return before.unionByName(after)


def feature_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and named columns of the subscribers before feature work and of the churn features after it."""
    stages = {"before": _t(spark, folder, "subscribers"), "after": churn_feature_matrix(spark, folder).drop("customer_id")}
    before, after = (
        frame.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(stage).alias("stage"), F.posexplode(F.array(*map(F.lit, frame.columns))).alias("at", "column_name"), "rows"
        )
        for stage, frame in stages.items()
    )
    return before.unionByName(after).select("stage", (F.col("at") + 1).alias("position"), "column_name", "rows")


def segment_points(spark: SparkSession, folder: str) -> DataFrame:
    """Tenure, charges and stored segment per subscriber, for the segment scatter chart."""
    return features.segment_points(_t(spark, folder, "subscribers"))


# ---------------------------------------------------------------- extract cleaning and loading


def conform_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract rows that pass validation, typed as subscriber columns, with file, row and arrival time."""
    return conform.conform_extract(_t(spark, folder, "subscriber_extract"), carry=["file_name", "row_no", "received_at"])


def reject_extract_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected extract rows, written to a quarantine table and read back from it."""
    rejects = conform.reject_extract_rows(_t(spark, folder, "subscriber_extract"))
    location = fresh_location(spark, "quarantine")
    version = write_version(rejects, location)
    return read_version(spark, location, version)


def parse_total_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Raw total-charges text beside its parsed value (blank or unparsable gives 0.0)."""
    return conform.parse_total_charges_report(_t(spark, folder, "subscriber_extract"))


def normalize_senior(spark: SparkSession, folder: str) -> DataFrame:
    """Raw senior-citizen text beside its 0/1 flag."""
    return conform.normalize_senior_report(_t(spark, folder, "subscriber_extract"))


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed extract rows whose key is not stored yet, first arrival per key."""
    conformed = conform.conform_extract(_t(spark, folder, "subscriber_extract"))
    return load.insert_if_absent(conformed, _t(spark, folder, "subscribers"))


def deduplicate_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Latest conformed extract row per key, with the number of rows per key."""
    return dedup.deduplicate_extract(conform.conform_extract(_t(spark, folder, "subscriber_extract")))


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts a load prints: rows read, rejects by reason, conformed, new keys, inserted."""
    return load.load_report(_t(spark, folder, "subscriber_extract"), _t(spark, folder, "subscribers"))


def extract_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: rows, rejects by reason, accepted, stored-account rows, new keys."""
    return load.extract_file_report(_t(spark, folder, "subscriber_extract"), _t(spark, folder, "subscribers"))


def seed_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """The load job over the extract in 'first' mode, into a new table location.

    The new location adopts the stored subscribers as its first version, then
    the load writes the next version.
    """
    location = fresh_location(spark, "subscribers")
    loading.adopt_table(spark, _t(spark, folder, "subscribers"), location)
    loading.seed_subscribers(
        spark, _t(spark, folder, "subscriber_extract"), location, f"{location}-quarantine", LOAD_TIME, "first"
    )
    return read_version(spark, location)


def ingest_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Raw extract rows read from the workbook files (first sheet, used headers)."""
    rows = parse_workbooks(_t(spark, folder, "extract_workbooks"))
    return rows.drop("received_at")


def seed_from_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The load job fed by workbooks: parse, conform, quarantine, insert, new version."""
    location = fresh_location(spark, "subscribers")
    loading.adopt_table(spark, _t(spark, folder, "subscribers"), location)
    parsed = fresh_location(spark, "workbook-rows")  # the load reads the rows several times
    parse_workbooks(_t(spark, folder, "extract_workbooks")).write.parquet(parsed)
    raw = spark.read.parquet(parsed)
    loading.seed_subscribers(spark, raw, location, f"{location}-quarantine", LOAD_TIME, "first")
    return read_version(spark, location)


def refresh_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Stored accounts brought up to date with their newest extract row, in a new table version."""
    location = fresh_location(spark, "subscribers")
    loading.adopt_table(spark, _t(spark, folder, "subscribers"), location)
    loading.refresh_subscribers(spark, _t(spark, folder, "subscriber_extract"), location, f"{location}-quarantine", LOAD_TIME)
    return read_version(spark, location).select(SUBSCRIBER_COLUMNS)


# ---------------------------------------------------------------- score log evaluation


def latest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Most recent logged score per account and model version."""
    return dedup.latest_scores(_t(spark, folder, "churn_scores"))


def risk_level(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted class and risk band for every logged churn probability."""
    scores = _t(spark, folder, "churn_scores")
    return scores.select(
        "score_id", "churn_probability",
        churn_prediction("churn_probability").alias("churn_prediction"),
        risk_band("churn_probability").alias("risk_level"),
    )


def _evaluation(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.evaluation_rows(_t(spark, folder, "churn_scores"), _t(spark, folder, "subscribers"))


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of correct churn predictions per model version (latest scores of stored accounts)."""
    return metrics.accuracy(_evaluation(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Actual against predicted churn counts per model version, empty cells as 0."""
    return metrics.confusion_matrix(_evaluation(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1 and support per class with averages, per model version."""
    return metrics.classification_report(_evaluation(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC area per model version, ties counting half."""
    return metrics.roc_auc(_evaluation(spark, folder))


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area per model version from scores binned into 2,000 quantile bins."""
    return metrics.approx_roc_auc(_evaluation(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """False and true positive rates at every distinct probability per model version."""
    return metrics.roc_curve(_evaluation(spark, folder))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """MSE, MAE and R squared of logged value predictions against billing to date."""
    rows = metrics.regression_rows(_t(spark, folder, "churn_scores"), _t(spark, folder, "subscribers"))
    return metrics.regression_metrics(rows)


def retention_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored segment, the 100 accounts with the largest expected loss."""
    return lookups.retention_targets(_t(spark, folder, "subscribers"), _t(spark, folder, "churn_scores"))


# ---------------------------------------------------------------- exploration and lookups


def churn_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate, lift and mean billing per level of every subscriber attribute."""
    return profiling.churn_drivers(_t(spark, folder, "subscribers"))


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscriber column: type, rows, missing, exact distinct, numeric min/max/mean."""
    return profiling.profile_columns(_t(spark, folder, "subscribers"))


def approx_profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """One-pass billing profile with sketched distinct counts and approximate medians."""
    return profiling.approx_profile_columns(_t(spark, folder, "billing_transactions"))


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored segment: subscribers, mean tenure and mean monthly charge."""
    return segments.segment_summary(_t(spark, folder, "subscribers"))


def customer_segment_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Stored segment of every account named in the score log; unknown or unsegmented give no row."""
    return lookups.customer_segment_lookup(_t(spark, folder, "subscribers"), _t(spark, folder, "churn_scores"))


def lookup_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows of every account that appears in billing."""
    return lookups.lookup_subscribers(_t(spark, folder, "subscribers"), _t(spark, folder, "billing_transactions"))


# ---------------------------------------------------------------- billing behaviour


def deduplicate_billing(spark: SparkSession, folder: str) -> DataFrame:
    """One billing row per invoice, with the number of copies."""
    return dedup.deduplicate_billing(_t(spark, folder, "billing_transactions"))


def rfm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary value per billed account as of 2026-12-01."""
    return rfm.rfm_metrics(_t(spark, folder, "billing_transactions"))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Exact RFM quintile scores per billed account."""
    return rfm.rfm_segments(rfm.rfm_metrics(_t(spark, folder, "billing_transactions")))


def approx_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """RFM quintile scores from approximate cut points."""
    return rfm.approx_rfm_segments(rfm.rfm_metrics(_t(spark, folder, "billing_transactions")))


def rfm_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Four k-means behaviour clusters on standardised RFM values."""
    return rfm.rfm_clusters(rfm.rfm_metrics(_t(spark, folder, "billing_transactions")))


# ---------------------------------------------------------------- splits and models


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 80/20 split keeping each churn class's share in the test rows."""
    return sampling.stratified_split(_t(spark, folder, "subscribers"))


def random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 80/20 split without strata."""
    return sampling.random_split(_t(spark, folder, "subscribers"))


def train_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and evaluate the churn model; returns hold-out measures."""
    subscribers = _t(spark, folder, "subscribers")
    model, marked = models.fit_churn_model(subscribers)
    path = model_path(spark, folder, "churn")
    models.save_model(model, path)
    return models.churn_holdout_metrics(models.load_model(path), marked)


def train_clv_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and evaluate the value model; returns hold-out errors."""
    subscribers = _t(spark, folder, "subscribers")
    model, marked = models.fit_clv_model(subscribers)
    path = model_path(spark, folder, "clv")
    models.save_model(model, path)
    return models.clv_holdout_metrics(models.load_model(path), marked)


def train_models(spark: SparkSession, folder: str, *names: str) -> None:
    """Train and save the named models ('churn', 'clv') side by side."""
    training = {"churn": train_churn_model, "clv": train_clv_model}
    side_by_side(spark, [partial(training[name], spark, folder) for name in names])


def has_model(spark: SparkSession, folder: str, name: str) -> bool:
    """Whether a model of this name was trained on this input folder and saved whole."""
    return _artifact_ready(spark, model_path(spark, folder, name))


def _saved_model(spark: SparkSession, folder: str, name: str) -> str:
    if not has_model(spark, folder, name):
        raise FileNotFoundError(f"no {name} model is saved for {folder}; train it first")
    return model_path(spark, folder, name)


def churn_model(spark: SparkSession, folder: str):
    """The saved churn model for this input folder; an error when there is none."""
    return models.load_model(_saved_model(spark, folder, "churn"))


def clv_model(spark: SparkSession, folder: str):
    """The saved value model for this input folder; an error when there is none."""
    return models.load_model(_saved_model(spark, folder, "clv"))


def score_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored subscriber scored by the saved churn model."""
    return models.score_churn(churn_model(spark, folder), _t(spark, folder, "subscribers"))


def score_clv(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored subscriber's predicted billing to date from the saved value model."""
    return models.score_clv(clv_model(spark, folder), _t(spark, folder, "subscribers"))


def _extract_requests(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "subscriber_extract").select(F.col("customerid").alias("customer_id"))


def predict_churn_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Churn scores of the stored accounts named in the extract; unknown keys give no row."""
    stored = lookups.lookup_subscribers(_t(spark, folder, "subscribers"), _extract_requests(spark, folder))
    return models.score_churn(churn_model(spark, folder), stored)


def predict_clv_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Value predictions for the stored accounts named in the extract."""
    stored = lookups.lookup_subscribers(_t(spark, folder, "subscribers"), _extract_requests(spark, folder))
    return models.score_clv(clv_model(spark, folder), stored)


def model_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save both models, and score with what a new session loads from the files."""
    train_models(spark, folder, "churn", "clv")
    fresh = spark.newSession()
    reloaded_churn, reloaded_clv = churn_model(fresh, folder), clv_model(fresh, folder)
    subscribers = read_table(fresh, folder, "subscribers")
    both = models.score_both(reloaded_churn, reloaded_clv, subscribers)
    return both.select("customer_id", "churn_probability", "predicted_clv")


def write_back_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers with both predictions filled, written as a new table version."""
    subscribers = _t(spark, folder, "subscribers")
    updated = models.write_back_predictions(churn_model(spark, folder), clv_model(spark, folder), subscribers)
    location = fresh_location(spark, "subscribers")
    version = write_version(updated, location)
    return read_version(spark, location, version)


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted trees, random forest and a linear model per task on one split, ranked."""
    subscribers = _t(spark, folder, "subscribers")
    return models.compare_models(subscribers, churn_model(spark, folder), clv_model(spark, folder))


def select_churn_model(spark: SparkSession, folder: str, folds: int = 3, trees: int = 100) -> DataFrame:
    """Cross-validate the kinds of churn model, and save the best one, fitted on all subscribers, for scoring."""
    model, report = models.select_churn_model(_t(spark, folder, "subscribers"), folds, trees)
    models.save_model(model, model_path(spark, folder, "churn-selected"))
    return report


def score_new_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts a load of the extract would insert, scored by both saved models without refitting.

    customer_id, churn_probability, churn_prediction, risk_level and
    predicted_clv; unseen category levels give zero indicators.
    """
    subscribers = _t(spark, folder, "subscribers")
    new_rows = load.insert_if_absent(conform.conform_extract(_t(spark, folder, "subscriber_extract")), subscribers)
    scored = models.score_both(churn_model(spark, folder), clv_model(spark, folder), new_rows)
    return scored.select(
        "customer_id", "churn_probability",
        churn_prediction("churn_probability").alias("churn_prediction"),
        risk_band("churn_probability").alias("risk_level"),
        "predicted_clv",
    )


def recommend_retention_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscriber, the change of contract or add-on service that lowers the saved model's churn probability most."""
    return retention.recommend_retention_actions(churn_model(spark, folder), _t(spark, folder, "subscribers"))


def top_importances(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen most important churn features, in ascending order of importance."""
    rows = models.top_importances(churn_model(spark, folder))
    return spark.createDataFrame(rows, "feature string, importance double, position int")


def forecast_customer_value(spark: SparkSession, folder: str, as_of: dt.datetime = dt.datetime(2025, 12, 1), trees: int = 100) -> DataFrame:
    """Learn what accounts are billed in the year after ``as_of``, check it on test accounts, and forecast the year after that.

    The model is saved, its hold-out errors are logged, and the new forecast is written as a table of its own.  Returns
    each account billed before ``as_of`` with past, actual and predicted amount.
    """
    location = fresh_location(spark, "value-forecast")
    once = dedup.deduplicate_billing(_t(spark, folder, "billing_transactions"))
    once.select("customer_id", "billed_at", "amount", "kind").write.parquet(f"{location}/invoices")
    invoices = spark.read.parquet(f"{location}/invoices")
    fitted, accounts = forecast.fit_forecast(invoices, as_of, trees)
    path = model_path(spark, folder, "value-forecast", "billing_transactions")
    models.save_model(fitted, path)
    saved = PipelineModel.load(path)
    predicted = forecast.forecast(saved, accounts)
    errors = forecast.forecast_errors(predicted).first()
    following = spark.range(1).select(forecast.months_after(as_of, forecast.HORIZON_MONTHS)).first()[0]
    ahead = forecast.forecast(saved, forecast.account_history(invoices, following))
    version = write_version(ahead.select("customer_id", "past_amount", "predicted_amount"), f"{location}/forecast")
    log.info("%s/forecast, version %d: forecast from %s; hold-out errors %s", location, version, following, errors.asDict())
    return predicted.select("customer_id", "past_amount", "actual_amount", "is_test", "predicted_amount")


# ---------------------------------------------------------------- dashboard


def customer_overview(
    spark: SparkSession, folder: str, as_of: dt.datetime = rfm.DEFAULT_AS_OF, model_version: str = "churn-2026.09"
) -> DataFrame:
    """Each stored account with its segment, billing behaviour and latest scores, written for the dashboard."""
    billed = rfm.rfm_metrics(_t(spark, folder, "billing_transactions"), as_of)
    scored = dedup.latest_scores(_t(spark, folder, "churn_scores").where(F.col("model_version") == model_version))
    location = fresh_location(spark, "customer-overview")
    version = write_version(lookups.customer_overview(_t(spark, folder, "subscribers"), billed, scored), location)
    return read_version(spark, location, version)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's new accounts that is still charged in every later month."""
    return activity.cohort_retention(_t(spark, folder, "billing_transactions"))


def revenue_movements(spark: SparkSession, folder: str) -> DataFrame:
    """What new, returning, growing, shrinking and lost accounts changed in each month's billed revenue."""
    return activity.revenue_movements(dedup.deduplicate_billing(_t(spark, folder, "billing_transactions")))


def reconcile_account_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of an account key in the stored and delivered tables, with the account it means."""
    tables = ("subscribers", "subscriber_extract", "billing_transactions", "churn_scores")
    return keys.reconcile_account_keys(*[_t(spark, folder, name) for name in tables])


def subscriber_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each month's delivered subscribers differ from the stored ones that the models learned from."""
    work_dir(spark)
    delivered = conform.conform_extract(_t(spark, folder, "subscriber_extract").distinct())  # a file may have been sent twice
    return drift.subscriber_drift(delivered, _t(spark, folder, "subscribers"))


def subscriber_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's versions over time, rebuilt from all delivered extracts and written as one table version."""
    location = fresh_location(spark, "subscriber-history")
    version = write_version(history.subscriber_history(conform.conform_extract(_t(spark, folder, "subscriber_extract"))), location)
    return read_version(spark, location, version)


# ---------------------------------------------------------------- segments


def assign_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest given segment centre per subscriber, as a number and a label."""
    return segments.assign_segments(_t(spark, folder, "subscribers"), _t(spark, folder, "segment_centroids"))


def write_back_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers with assigned segment labels, written as a new table version."""
    updated = segments.write_back_segments(_t(spark, folder, "subscribers"), _t(spark, folder, "segment_centroids"))
    location = fresh_location(spark, "subscribers")
    version = write_version(updated, location)
    return read_version(spark, location, version)


def segment_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored segment label: subscribers, how many the given centres now place elsewhere, and the share."""
    return segments.segment_drift(_t(spark, folder, "subscribers"), _t(spark, folder, "segment_centroids"))


def segment_summary_from_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Segments assigned from the given centres, written as a new table version, then summarised."""
    return segments.segment_summary(write_back_segments(spark, folder))


def kmeans_from_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Lloyd iterations from the given centres; final segment per subscriber."""
    points, _ = segments.standardised(
        features.cluster_features(_t(spark, folder, "subscribers")), features.CLUSTER_FEATURES
    )
    points = points.persist()
    start = segments.read_centres(_t(spark, folder, "segment_centroids"), "segment", features.CLUSTER_FEATURES)
    final, _ = segments.lloyd(points, features.CLUSTER_FEATURES, start)
    points.unpersist()  # the last assignment is a projection over the table
    return segments.with_nearest(points, features.CLUSTER_FEATURES, final, "segment").select("customer_id", "segment")


def train_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster, save the segment model, write labels back as a new version; points with segments."""
    subscribers = _t(spark, folder, "subscribers")
    model = fit_segments(subscribers)
    path = model_path(spark, folder, "segments")
    model.write().overwrite().save(path)
    saved = SegmentModel.load(path)
    location = fresh_location(spark, "subscribers")
    write_version(saved.label_subscribers(subscribers), location)
    return saved.transform(subscribers).select(
        "customer_id", "tenure", "monthly_charges", "total_charges", "total_additional_services", "segment"
    )


def chart_data(spark: SparkSession, folder: str) -> DataFrame:
    """Chart series in one long frame: ROC points, confusion cells, importances, scatter points.

    Columns: chart, series, x, y, label.  ROC and confusion use the churn
    model's hold-out rows; the scatter uses the trained segments.
    """
    subscribers = _t(spark, folder, "subscribers")
    model = churn_model(spark, folder)
    marked = models.holdout_frame(subscribers, stratified=True)
    test = models.churn_probability(model, marked.where(F.col("is_test")))
    rows = test.select(
        F.lit("holdout").alias("model_version"),
        churn_label("churn").alias("label"),
        F.col("churn_probability").alias("score"),
        churn_prediction("churn_probability").alias("prediction"),
    )
    roc = metrics.roc_curve(rows).select(
        F.lit("roc").alias("chart"), F.lit("churn").alias("series"), F.col("fpr").alias("x"),
        F.col("tpr").alias("y"), F.col("threshold").cast("string").alias("label"),
    )
    cells = metrics.confusion_matrix(rows).select(
        F.lit("confusion_matrix").alias("chart"), F.lit("churn").alias("series"),
        F.col("actual").cast("double").alias("x"), F.col("predicted").cast("double").alias("y"),
        F.col("count").cast("string").alias("label"),
    )
    imp = top_importances(spark, folder).select(
        F.lit("importance").alias("chart"), F.lit("churn").alias("series"),
        F.col("position").cast("double").alias("x"), F.col("importance").alias("y"), F.col("feature").alias("label"),
    )
    seg_model_path = model_path(spark, folder, "segments")
    if not _artifact_ready(spark, seg_model_path, staged=False):
        fit_segments(subscribers).write().overwrite().save(seg_model_path)
    seg = SegmentModel.load(seg_model_path).transform(subscribers)
    scatter = seg.select(
        F.lit("segments").alias("chart"), F.concat(F.lit("Segment "), F.col("segment").cast("string")).alias("series"),
        F.col("tenure").cast("double").alias("x"), F.col("monthly_charges").alias("y"),
        F.col("customer_id").alias("label"),
    )
    return roc.unionByName(cells).unionByName(imp).unionByName(scatter)
