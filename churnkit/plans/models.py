"""Churn and value models: training jobs, saved artifacts, scoring and comparison.

A model artifact is one MLlib ``PipelineModel`` folder holding the fitted
feature encoder (levels and moments) and the trees, so scoring needs nothing
else and never refits.  Scoring is a projection over the input: one stage, no
shuffle, and one account scores the same alone as in a batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnkit.functions.features import churn_label, churn_prediction, missing_as_zero, risk_level
from churnkit.operators.encoders import SubscriberFeatures, SubscriberFeaturesModel
from churnkit.operators.metrics import classification_report, regression_metrics, roc_auc
from churnkit.operators.ranking import ranges_for, running_totals
from churnkit.operators.rfm import cluster_partitions, deterministic_order
from churnkit.operators.sampling import hash_split, split_hash
from churnkit.session import work_dir
from churnkit.sources.schema import SUBSCRIBER_COLUMNS

# Boosted-tree settings of both models: trees, learning rate, depth, row and feature sampling, seed.
GBT_SETTINGS = {
    "maxIter": 100,
    "stepSize": 0.1,
    "maxDepth": 5,
    "subsamplingRate": 0.8,
    "featureSubsetStrategy": "0.8",
    "seed": 42,
}

# Column names each model writes, kept apart so both can score one frame.
CHURN_COLS = {
    "features": "churn_features", "label": "churn_label_value", "raw": "churn_raw",
    "probability": "churn_probability_vector", "prediction": "churn_class",
}
CLV_COLS = {"features": "clv_features", "label": "clv_target", "prediction": "predicted_clv_value"}


#: Rows that one task reads in each pass of a tree fit.  A fit of 100 trees has about a thousand passes, so that the fixed time of
#: a task soon outweighs its reading.
TREE_ROWS_PER_TASK = 400_000


class MissingLabelError(ValueError):
    """The training frame has no label column."""


def holdout_frame(subscribers: DataFrame, stratified: bool, seed: int = 42) -> DataFrame:
    if stratified:
        labelled = subscribers.withColumn("_stratum", churn_label("churn"))
        return hash_split(labelled, stratum="_stratum", seed=seed).drop("_stratum")
    return hash_split(subscribers, seed=seed)


def tree_tasks(rows: int) -> int:
    """Tasks of each pass of a tree fit, from the number of rows alone."""
    return max(8, -(-rows // TREE_ROWS_PER_TASK))


def _training_rows(encoder: SubscriberFeaturesModel, marked: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Features and label of the training rows, dealt evenly to tasks and stored.

    A tree fit reads its rows hundreds of times, so it takes as long as its fullest task.  Place and order follow from the
    values of a row and the number of rows, not from the files; so the seeded row sampling, and the fit, repeat on equal data.
    Stored rows have no history: each task of a fit would otherwise receive the plan of all features, hundreds of times over.
    """
    work_dir(marked.sparkSession)
    train = marked.where(~F.col("is_test"))
    keys = ["customer_id", *(c for c in SUBSCRIBER_COLUMNS if c in train.columns and c != "customer_id")]
    dealt = train.repartition(tree_tasks(train.count()), *keys).sortWithinPartitions(*keys)
    return encoder.transform(dealt).select(columns["features"], columns["label"]).checkpoint()


def _probability_of_churn() -> Column:
    """The probability of class 1; a model that was fitted without churners knows no such class and gives 0."""
    return F.coalesce(F.get(vector_to_array(CHURN_COLS["probability"]), F.lit(1)), F.lit(0.0))


def churn_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with ``churn_probability``: the model's probability of class 1."""
    scored = model.transform(df)
    return scored.withColumn("churn_probability", _probability_of_churn()).drop(
        CHURN_COLS["features"], CHURN_COLS["raw"], CHURN_COLS["probability"], CHURN_COLS["prediction"],
        CHURN_COLS["label"],
    )


def clv_prediction(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with ``predicted_clv``: the value model's prediction, unrounded and unclipped."""
    scored = model.transform(df)
    return scored.withColumn("predicted_clv", F.col(CLV_COLS["prediction"])).drop(
        CLV_COLS["features"], CLV_COLS["prediction"], CLV_COLS["label"]
    )


def fit_churn_model(subscribers: DataFrame, trees: int = 100) -> tuple[PipelineModel, DataFrame]:
    """Fit the churn pipeline; returns the model and the split-marked training frame.

    Levels and moments are fitted on all stored rows; the trees on the training
    rows of the stratified split.
    """
    if "churn" not in subscribers.columns:
        raise MissingLabelError("the churn label column 'churn' is absent")
    encoder = SubscriberFeatures(kind="churn", outputCol=CHURN_COLS["features"], labelCol=CHURN_COLS["label"]).fit(
        subscribers
    )
    marked = holdout_frame(subscribers, stratified=True)
    train = _training_rows(encoder, marked, CHURN_COLS)
    settings = dict(GBT_SETTINGS, maxIter=trees)
    gbt = (
        GBTClassifier(
            featuresCol=CHURN_COLS["features"], labelCol=CHURN_COLS["label"],
            predictionCol=CHURN_COLS["prediction"], **settings,
        )
        .setRawPredictionCol(CHURN_COLS["raw"])
        .setProbabilityCol(CHURN_COLS["probability"])
        .fit(train)
    )
    return PipelineModel(stages=[encoder, gbt]), marked


def fit_clv_model(subscribers: DataFrame, trees: int = 100) -> tuple[PipelineModel, DataFrame]:
    """Fit the value pipeline on the random split's training rows; target is billing to date."""
    encoder = SubscriberFeatures(kind="clv", outputCol=CLV_COLS["features"], labelCol=CLV_COLS["label"]).fit(subscribers)
    marked = holdout_frame(subscribers, stratified=False)
    train = _training_rows(encoder, marked, CLV_COLS)
    settings = dict(GBT_SETTINGS, maxIter=trees)
    gbt = GBTRegressor(
        featuresCol=CLV_COLS["features"], labelCol=CLV_COLS["label"], predictionCol=CLV_COLS["prediction"], **settings
    ).fit(train)
    return PipelineModel(stages=[encoder, gbt]), marked


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved artifact; a missing or partial artifact raises."""
    try:
        model = PipelineModel.load(path)
    except Exception as exc:
        raise FileNotFoundError(f"no readable model artifact at {path}") from exc
    if len(model.stages) != 2 or not isinstance(model.stages[0], SubscriberFeaturesModel):
        raise FileNotFoundError(f"model artifact at {path} is incomplete")
    return model


def churn_holdout_metrics(model: PipelineModel, marked: DataFrame) -> DataFrame:
    """Hold-out measures of the churn model as (measure, value) rows."""
    test = churn_probability(model, marked.where(F.col("is_test")))
    rows = test.select(
        F.lit("holdout").alias("model_version"),
        churn_label("churn").alias("label"),
        F.col("churn_probability").alias("score"),
        churn_prediction("churn_probability").alias("prediction"),
    )
    work_dir(marked.sparkSession)
    rows = rows.checkpoint()  # scored once for all measures
    classes = classification_report(rows)
    label = F.col("row_label")
    values = [F.struct(F.when(label == "accuracy", "accuracy").alias("measure"), F.col("f1").alias("value"))]
    values += [F.struct(F.when(label.isin("0", "1"), F.concat(F.lit(f"{m}_"), label)).alias("measure"), F.col(m).alias("value")) for m in ("precision", "recall", "f1")]
    counts = {"test_rows": F.col("positives") + F.col("negatives"), "test_positives": F.col("positives"), "roc_auc": F.col("roc_auc")}
    area = [F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value")) for name, value in counts.items()]
    return roc_auc(rows).select(F.inline(F.array(*area))).unionByName(classes.select(F.inline(F.array(*values))).where("measure IS NOT NULL"))


def clv_holdout_metrics(model: PipelineModel, marked: DataFrame) -> DataFrame:
    """Hold-out errors of the value model as (measure, value) rows."""
    test = clv_prediction(model, marked.where(F.col("is_test")))
    rows = test.select(F.col("predicted_clv").alias("predicted"), missing_as_zero("total_charges").alias("actual"))
    m = regression_metrics(rows, group=[])
    return m.select(
        F.explode(
            F.array(
                F.struct(F.lit("test_rows").alias("measure"), F.col("rows").cast("double").alias("value")),
                F.struct(F.lit("mse").alias("measure"), F.col("mse").alias("value")),
                F.struct(F.lit("mae").alias("measure"), F.col("mae").alias("value")),
                F.struct(F.lit("r2").alias("measure"), F.col("r2").alias("value")),
            )
        ).alias("m")
    ).select("m.*")


def score_churn(model: PipelineModel, subscribers: DataFrame) -> DataFrame:
    """customer_id, predicted class, probability of churn and risk band for every row."""
    scored = churn_probability(model, subscribers)
    return scored.select(
        "customer_id",
        churn_prediction("churn_probability").alias("churn_prediction"),
        "churn_probability",
        risk_level("churn_probability").alias("risk_level"),
    )


def score_clv(model: PipelineModel, subscribers: DataFrame) -> DataFrame:
    """customer_id and predicted billing-to-date value for every row."""
    return clv_prediction(model, subscribers).select("customer_id", "predicted_clv")


def score_both(churn_model: PipelineModel, clv_model: PipelineModel, subscribers: DataFrame) -> DataFrame:
    """Both predictions on the same rows: two chained projections, no join."""
    return clv_prediction(clv_model, churn_probability(churn_model, subscribers))


def write_back_predictions(churn_model: PipelineModel, clv_model: PipelineModel, subscribers: DataFrame) -> DataFrame:
    """Subscribers with predicted_churn and predicted_clv filled; other columns unchanged."""
    scored = score_both(churn_model, clv_model, subscribers)
    return scored.withColumn("predicted_churn", F.col("churn_probability")).select(subscribers.columns)


def top_importances(model: PipelineModel, n: int = 15) -> list[tuple[str, float, int]]:
    """The n most important churn features as (feature, importance, position), ascending.

    Reads the fitted trees' importances: one number per model input.
    """
    encoder, trees = model.stages
    names = encoder.feature_names()
    values = trees.featureImportances.toArray().tolist()
    pairs = sorted(zip(names, values), key=lambda p: (-p[1], p[0]))[:n]
    ascending = sorted(pairs, key=lambda p: (p[1], p[0]))
    return [(name, float(value), i + 1) for i, (name, value) in enumerate(ascending)]


def churn_candidates(trees: int = 100) -> dict[str, Estimator]:
    """The kinds of churn model to choose from, in order of their names."""
    columns = {"featuresCol": CHURN_COLS["features"], "labelCol": CHURN_COLS["label"], "predictionCol": CHURN_COLS["prediction"],
               "probabilityCol": CHURN_COLS["probability"], "rawPredictionCol": CHURN_COLS["raw"]}
    boosted = GBTClassifier(featuresCol=columns["featuresCol"], labelCol=columns["labelCol"], predictionCol=columns["predictionCol"],
                            **dict(GBT_SETTINGS, maxIter=trees))
    return {
        "boosted_trees": boosted.setRawPredictionCol(CHURN_COLS["raw"]).setProbabilityCol(CHURN_COLS["probability"]),
        "linear": LogisticRegression(maxIter=100, **columns),
        "random_forest": RandomForestClassifier(numTrees=trees, maxDepth=5, seed=42, **columns),
    }


def _labelled_scores(fitted: Model, rows: DataFrame, version: str) -> DataFrame:
    """Rows as the ROC measures need them: model_version, label and score."""
    return fitted.transform(rows).select(
        F.lit(version).alias("model_version"), F.col(CHURN_COLS["label"]).cast("int").alias("label"),
        _probability_of_churn().alias("score"),
    )


def with_folds(subscribers: DataFrame, folds: int, seed: int = 42) -> DataFrame:
    """``subscribers`` with ``fold``: each churn label's rows are dealt to the folds in the order of their key's hash."""
    keyed = subscribers.withColumn("_label", churn_label("churn")).withColumn("_h", split_hash("customer_id", seed))
    counts = keyed.groupBy("_label", "_h").agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_totals(counts, ["_label"], "_h", ["_n"], ranges_for(keyed.count())).drop("_n")
    same = Window.partitionBy("_label", "_h").orderBy("customer_id")  # one row, unless hashes or keys are equal
    place = F.col("_n_below") + F.row_number().over(same) - 1
    return keyed.join(ranked, ["_label", "_h"]).withColumn("fold", (place % folds).cast("int")).drop("_label", "_h", "_n_below")


def select_churn_model(subscribers: DataFrame, folds: int = 3, trees: int = 100) -> tuple[PipelineModel, DataFrame]:
    """Cross-validate the candidates, and fit the best on all subscribers.

    Returns the fitted pipeline and one row per model and fold: test_rows, test_positives, roc_auc (NULL if the fold has one
    label only), the mean and population deviation over the model's folds, rank, and whether the model was selected.
    """
    if "churn" not in subscribers.columns:
        raise MissingLabelError("the churn label column 'churn' is absent")
    spark = subscribers.sparkSession
    work_dir(spark)
    encoder = SubscriberFeatures(kind="churn", outputCol=CHURN_COLS["features"], labelCol=CHURN_COLS["label"]).fit(subscribers)
    features, label = CHURN_COLS["features"], CHURN_COLS["label"]
    rows = encoder.transform(deterministic_order(with_folds(subscribers, folds), "customer_id", cluster_partitions(subscribers.count())))
    rows = rows.select("fold", features, label).checkpoint()
    candidates = churn_candidates(trees)
    measured = []
    for fold in range(folds):
        others, held = rows.where(F.col("fold") != fold).persist(), rows.where(F.col("fold") == fold)
        for name, candidate in candidates.items():
            scores = _labelled_scores(candidate.fit(others), held, name)
            measured.append(roc_auc(scores).select(F.lit(name).alias("model"), F.lit(fold).alias("fold"), "positives", "negatives", "roc_auc").checkpoint())
        others.unpersist()
    every = spark.range(folds).select(F.explode(F.array(*map(F.lit, candidates))).alias("model"), F.col("id").cast("int").alias("fold"))
    by_model, zero = Window.partitionBy("model"), F.lit(0).cast("bigint")
    report = every.join(reduce(DataFrame.unionByName, measured), ["model", "fold"], "left").select(
        "model", "fold", F.coalesce(F.col("positives") + F.col("negatives"), zero).alias("test_rows"), F.coalesce("positives", zero).alias("test_positives"), "roc_auc",
        F.avg("roc_auc").over(by_model).alias("mean_roc_auc"), F.stddev_pop("roc_auc").over(by_model).alias("sd_roc_auc"),
    )
    means = report.select("model", "mean_roc_auc").distinct()  # one row per candidate
    better = Window.orderBy(F.col("mean_roc_auc").desc_nulls_last())
    ranks = means.select("model", F.rank().over(better).alias("rank"), (F.row_number().over(Window.orderBy(F.col("mean_roc_auc").desc_nulls_last(), "model")) == 1).alias("selected"))
    report = report.join(F.broadcast(ranks), "model").checkpoint()
    best = report.where("selected").first()["model"]
    return PipelineModel(stages=[encoder, candidates[best].fit(rows)]), report


def compare_models(subscribers: DataFrame, churn_model: PipelineModel, clv_model: PipelineModel, trees: int = 100) -> DataFrame:
    """Boosted trees, random forest and a linear model per task on one split, ranked.

    The boosted trees are the saved models; the others are fitted on the same
    training rows with the same encoders.  Churn is ranked by ROC area, value by R².
    """
    work_dir(subscribers.sparkSession)
    churn_encoder, churn_trees = churn_model.stages
    data = churn_encoder.transform(holdout_frame(subscribers, stratified=True)).select(CHURN_COLS["features"], CHURN_COLS["label"], "is_test").checkpoint()
    train, test = data.where(~F.col("is_test")), data.where(F.col("is_test"))
    fitted = {"boosted_trees": churn_trees} | {name: est.fit(train) for name, est in churn_candidates(trees).items() if name != "boosted_trees"}
    churn_rows = reduce(DataFrame.unionByName, [_labelled_scores(model, test, name) for name, model in fitted.items()]).checkpoint()
    churn_result = roc_auc(churn_rows).select(
        F.lit("churn").alias("task"), F.col("model_version").alias("model"), F.lit("roc_auc").alias("metric"),
        F.col("roc_auc").alias("value"),
    )

    clv_encoder, clv_trees = clv_model.stages
    vmarked = holdout_frame(subscribers, stratified=False)
    vdata = clv_encoder.transform(vmarked).select(CLV_COLS["features"], CLV_COLS["label"], "is_test").checkpoint()
    vtrain = vdata.where(~F.col("is_test"))
    vtest = vdata.where(F.col("is_test"))
    fv, lv = CLV_COLS["features"], CLV_COLS["label"]
    value_parts = [
        clv_trees.transform(vtest).select(
            F.lit("boosted_trees").alias("model_version"), F.col(CLV_COLS["prediction"]).alias("predicted"),
            F.col(lv).alias("actual"),
        )
    ]
    for name, est in {
        "random_forest": RandomForestRegressor(featuresCol=fv, labelCol=lv, numTrees=trees, maxDepth=5, seed=42, predictionCol="_y"),
        "linear": LinearRegression(featuresCol=fv, labelCol=lv, predictionCol="_y"),
    }.items():
        fitted = est.fit(vtrain)
        value_parts.append(
            fitted.transform(vtest).select(
                F.lit(name).alias("model_version"), F.col("_y").alias("predicted"), F.col(lv).alias("actual")
            )
        )
    value_rows = value_parts[0]
    for p in value_parts[1:]:
        value_rows = value_rows.unionByName(p)
    value_rows = value_rows.checkpoint()
    clv_result = regression_metrics(value_rows).select(
        F.lit("clv").alias("task"), F.col("model_version").alias("model"), F.lit("r2").alias("metric"),
        F.col("r2").alias("value"),
    )
    both = churn_result.unionByName(clv_result)
    order = Window.partitionBy("task").orderBy(F.col("value").desc_nulls_last())
    return both.withColumn("rank", F.rank().over(order).cast("int"))
