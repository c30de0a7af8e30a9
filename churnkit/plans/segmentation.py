"""The segmentation job: cluster stored subscribers, save the model, write segments back.

The saved model is a small MLlib ``Model`` whose Params hold the moments and
the four centres; assigning segments with it is a projection.
"""

from __future__ import annotations

import json

from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.operators.features import CLUSTER_FEATURES, cluster_features
from churnkit.operators.rfm import kmeans_clusters
from churnkit.operators.segments import label_with_centres, with_nearest


class SegmentModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Standardisation moments and segment centres; adds the nearest segment number."""

    moments = Param(Params._dummy(), "moments", "mean and scale per feature (JSON)", typeConverter=TypeConverters.toString)
    centres = Param(Params._dummy(), "centres", "segment number and coordinates (JSON)", typeConverter=TypeConverters.toString)

    def __init__(self, moments: str = "{}", centres: str = "[]"):
        super().__init__()
        self._set(moments=moments, centres=centres)

    def fitted_moments(self) -> dict:
        return {k: tuple(v) for k, v in json.loads(self.getOrDefault(self.moments)).items()}

    def centre_list(self) -> list[tuple[int, list[float]]]:
        return [(int(n), list(c)) for n, c in json.loads(self.getOrDefault(self.centres))]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fitted = self.fitted_moments()
        base = cluster_features(dataset)
        scaled = {
            f: (F.col(f).cast("double") - F.lit(fitted[f][0] if fitted[f][0] is not None else 0.0)) / F.lit(fitted[f][1])
            for f in CLUSTER_FEATURES
        }
        tmp = base.withColumns({f"_s_{f}": e for f, e in scaled.items()})
        tmp = with_nearest(tmp, [f"_s_{f}" for f in CLUSTER_FEATURES], self.centre_list(), "segment")
        return tmp.drop(*[f"_s_{f}" for f in CLUSTER_FEATURES])

    def label_subscribers(self, subscribers: DataFrame) -> DataFrame:
        """Subscribers with 'Segment n' written into segment where it is defined."""
        return label_with_centres(subscribers, self.fitted_moments(), self.centre_list())


def train_segments(subscribers: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 300) -> SegmentModel:
    """k-means on the four standardised cluster features, numbered by ascending centre total_charges."""
    points = cluster_features(subscribers)
    _, centres, fitted = kmeans_clusters(
        points, "customer_id", CLUSTER_FEATURES, k, seed, max_iter, order_by="total_charges"
    )
    return SegmentModel(
        moments=json.dumps({f: list(v) for f, v in fitted.items()}),
        centres=json.dumps([[n, c] for n, c in centres]),
    )
