"""Fitted feature encoders: category levels, population moments, and the model input.

The fit runs two distributed aggregates (distinct levels per column, and one
row of means and deviations).  Only those small statistics reach the driver;
they are kept in the model's Params, so a saved pipeline scores new rows the
same way without refitting and without another pass over the training data.

MLlib's own ``OneHotEncoder`` drops the last level and ``StandardScaler`` uses
the sample deviation; the models here drop the first level and divide by the
population deviation, so the encoder is a small custom Estimator/Model pair.
"""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnkit.functions.features import BINARY_FLAGS, churn_label, equals_flag, missing_as_zero
from churnkit.operators.features import CHURN_SCALED, CLV_SCALED, numeric_base
from churnkit.sources.schema import ONE_HOT_COLUMNS

# Source column of each scaled feature in the frame built by numeric_base.
SCALED_SOURCE = {
    "tenure": "tenure",
    "monthly_charges": "monthly_charges",
    "total_charges": "total_charges_filled",
    "total_additional_services": "total_additional_services",
    "avg_monthly_charge": "avg_monthly_charge",
    "charge_difference": "charge_difference",
}


def category_levels(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Sorted distinct non-NULL levels of each one-hot column, with row counts.

    ``level_index`` is the position in code-point order; index 0 is dropped by
    the encoder.  The window runs over distinct levels only, never raw rows.
    """
    names = columns or ONE_HOT_COLUMNS
    base = numeric_base(df) if "tenure_group" in names and "tenure_group" not in df.columns else df
    long = base.select([F.col(c).cast("string").alias(c) for c in names]).unpivot(
        [], names, "column_name", "level"
    )
    counts = long.where(F.col("level").isNotNull()).groupBy("column_name", "level").agg(
        F.count(F.lit(1)).alias("rows")
    )
    position = Window.partitionBy("column_name").orderBy("level")
    return counts.select(
        "column_name",
        "level",
        (F.row_number().over(position) - 1).cast("int").alias("level_index"),
        (F.row_number().over(position) == 1).alias("dropped"),
        "rows",
    )


def moments(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Count, mean and population deviation per column in one aggregate.

    ``columns`` maps a feature name to its source column.  ``scale`` is the
    deviation, or 1.0 when it is 0 or undefined.
    """
    aggs = []
    for name, source in columns.items():
        value = F.col(source).cast("double")
        aggs += [
            F.count(value).alias(f"{name}__n"),
            F.avg(value).alias(f"{name}__mean"),
            F.stddev_pop(value).alias(f"{name}__std"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"{name}__n").alias("n"),
            F.col(f"{name}__mean").alias("mean"),
            F.col(f"{name}__std").alias("std"),
        )
        for name in columns
    ]
    long = wide.select(F.explode(F.array(*rows)).alias("m")).select("m.*")
    return long.withColumn(
        "scale",
        F.when(F.col("std").isNull() | (F.col("std") == 0) | F.isnan("std"), F.lit(1.0)).otherwise(F.col("std")),
    )


def scaler_moments(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Standardisation moments of the scaled churn features over ``df``."""
    names = features or CHURN_SCALED
    return moments(numeric_base(df), {n: SCALED_SOURCE[n] for n in names})


def scaled(value: Column, mean: float | None, scale: float) -> Column:
    centre = F.lit(mean if mean is not None else 0.0).cast("double")
    return (value.cast("double") - centre) / F.lit(float(scale))


def standard_scale(df: DataFrame, fitted: dict[str, tuple[float | None, float]]) -> DataFrame:
    """The scaled churn features of ``df`` using stored (mean, scale) pairs; NULL stays NULL."""
    base = numeric_base(df)
    return base.select(
        "customer_id",
        *[scaled(F.col(SCALED_SOURCE[n]), m, s).alias(n) for n, (m, s) in fitted.items()],
    )


def collect_moments(moment_rows: DataFrame) -> dict[str, tuple[float | None, float]]:
    """The (mean, scale) pairs of a moments frame; one small row per feature."""
    return {r["column_name"]: (r["mean"], r["scale"]) for r in moment_rows.collect()}


class _FeatureParams(Params):
    kind = Param(Params._dummy(), "kind", "'churn' or 'clv' feature layout", typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "feature vector column", typeConverter=TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label column added when its source exists", typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(kind="churn", outputCol="features", labelCol="label")

    def scaled_features(self) -> list[str]:
        return CHURN_SCALED if self.getOrDefault(self.kind) == "churn" else CLV_SCALED


def distinct_names(names: list[str]) -> list[str]:
    """Column names that are unique without regard to case, as files and tables need them.

    A name that was used before, apart from case, gets ``_2`` appended, or the next
    number that makes it unique; levels such as 'Yes' and 'yes' stay apart.
    """
    used: set[str] = set()
    out = []
    for name in names:
        chosen, k = name, 2
        while chosen.lower() in used:
            chosen, k = f"{name}_{k}", k + 1
        used.add(chosen.lower())
        out.append(chosen)
    return out


class SubscriberFeatures(Estimator, _FeatureParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits category levels and population moments for the churn or value model."""

    def __init__(self, kind: str = "churn", outputCol: str = "features", labelCol: str = "label"):
        super().__init__()
        if kind not in ("churn", "clv"):
            raise ValueError("kind must be 'churn' or 'clv'")
        self._set(kind=kind, outputCol=outputCol, labelCol=labelCol)

    def _fit(self, dataset: DataFrame) -> "SubscriberFeaturesModel":
        levels: dict[str, list[str]] = {c: [] for c in ONE_HOT_COLUMNS}
        for row in category_levels(dataset).where(~F.col("dropped")).orderBy("column_name", "level_index").collect():
            levels[row["column_name"]].append(row["level"])
        fitted = collect_moments(scaler_moments(dataset, self.scaled_features()))
        model = SubscriberFeaturesModel(
            kind=self.getOrDefault(self.kind),
            outputCol=self.getOrDefault(self.outputCol),
            labelCol=self.getOrDefault(self.labelCol),
            levels=json.dumps(levels),
            moments=json.dumps({k: list(v) for k, v in fitted.items()}),
        )
        return model


class SubscriberFeaturesModel(Model, _FeatureParams, DefaultParamsReadable, DefaultParamsWritable):
    """Builds the model input: flags, scaled numbers and first-dropped indicators.

    Unseen levels and NULL give all-zero indicators; a NULL scaled number is 0,
    the mean.  ``label`` is added when the source column is present.
    """

    levels = Param(Params._dummy(), "levels", "kept levels per one-hot column (JSON)", typeConverter=TypeConverters.toString)
    moments = Param(Params._dummy(), "moments", "mean and scale per scaled column (JSON)", typeConverter=TypeConverters.toString)

    def __init__(
        self,
        kind: str = "churn",
        outputCol: str = "features",
        labelCol: str = "label",
        levels: str = "{}",
        moments: str = "{}",
    ):
        super().__init__()
        self._set(kind=kind, outputCol=outputCol, labelCol=labelCol, levels=levels, moments=moments)

    def level_map(self) -> dict[str, list[str]]:
        return json.loads(self.getOrDefault(self.levels))

    def moment_map(self) -> dict[str, tuple[float | None, float]]:
        return {k: (v[0], v[1]) for k, v in json.loads(self.getOrDefault(self.moments)).items()}

    def feature_columns(self) -> list[tuple[str, Column]]:
        """(name, expression) of every model input in order."""
        fitted = self.moment_map()
        scaled_names = self.scaled_features()

        def scaled_col(name: str) -> Column:
            mean, scale = fitted[name]
            return F.coalesce(scaled(F.col(SCALED_SOURCE[name]), mean, scale), F.lit(0.0))

        flags = dict(BINARY_FLAGS)
        head = [
            ("gender", equals_flag("gender", flags["gender"]).cast("double")),
            ("senior_citizen", F.coalesce(F.col("senior_citizen").cast("double"), F.lit(0.0))),
            ("partner", equals_flag("partner", "Yes").cast("double")),
            ("dependents", equals_flag("dependents", "Yes").cast("double")),
            ("tenure", scaled_col("tenure")),
            ("paperless_billing", equals_flag("paperless_billing", "Yes").cast("double")),
            ("phone_service", equals_flag("phone_service", "Yes").cast("double")),
            ("monthly_charges", scaled_col("monthly_charges")),
        ]
        head += [(n, scaled_col(n)) for n in scaled_names if n not in ("tenure", "monthly_charges")]
        indicators = []
        for column in ONE_HOT_COLUMNS:
            for level in self.level_map().get(column, []):
                indicators.append((f"{column}_{level}", equals_flag(column, level).cast("double")))
        named = head + indicators
        return list(zip(distinct_names([name for name, _ in named]), [expr for _, expr in named]))

    def feature_names(self) -> list[str]:
        return [name for name, _ in self.feature_columns()]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        base = numeric_base(dataset)
        columns = self.feature_columns()
        internal = [f"_feature_{i}" for i in range(len(columns))]
        extra = {}
        label = self.getOrDefault(self.labelCol)
        if self.getOrDefault(self.kind) == "churn" and "churn" in dataset.columns:
            extra[label] = churn_label("churn").cast("double")
        if self.getOrDefault(self.kind) == "clv" and "total_charges" in dataset.columns:
            extra[label] = missing_as_zero("total_charges")
        wide = base.select(
            *[F.col(c) for c in dataset.columns if c not in extra],
            *[expr.alias(name) for name, (_, expr) in zip(internal, columns)],
            *[expr.alias(name) for name, expr in extra.items()],
        )
        assembler = VectorAssembler(inputCols=internal, outputCol=self.getOrDefault(self.outputCol))
        return assembler.transform(wide).drop(*internal)

    def feature_frame(self, dataset: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """The named feature columns themselves, one row per input row.

        ``keep`` names input columns carried along after the features.
        """
        base = numeric_base(dataset)
        return base.select(
            "customer_id", *[expr.alias(name) for name, expr in self.feature_columns()], *(keep or [])
        )
