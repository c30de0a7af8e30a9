"""Segment assignment, k-means laws, RFM clusters and approximate RFM scores."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from churnkit.operators.features import CLUSTER_FEATURES, cluster_features
from churnkit.operators.segments import lloyd, nearest_centre, read_centres, standardised
from churnkit.plans.segmentation import train_segments
from churnkit.sources.tables import read_table


def check_fixed_point(points, features, label, tol=1e-6):
    """Every point sits in its nearest centre's cluster and each centre is its points' mean."""
    means = points.groupBy(label).agg(*[F.avg(f).alias(f) for f in features]).collect()
    centres = sorted((r[label], [r[f] for f in features]) for r in means if r[label] is not None)
    again = points.where(F.col(label).isNotNull()).select(
        F.col(label).alias("have"), nearest_centre(features, centres).alias("want")
    )
    assert again.where(F.col("have") != F.col("want")).count() == 0
    return centres


def test_lloyd_from_given_centres(spark, small):
    subs = read_table(spark, small, "subscribers")
    points, _ = standardised(cluster_features(subs), CLUSTER_FEATURES)
    start = read_centres(read_table(spark, small, "segment_centroids"), "segment", CLUSTER_FEATURES)
    final, iterations = lloyd(points, CLUSTER_FEATURES, start)
    assert iterations < 300
    labelled = points.withColumn("segment", nearest_centre(CLUSTER_FEATURES, final))
    centres = check_fixed_point(labelled, CLUSTER_FEATURES, "segment")
    for (n, c), (m, d) in zip(centres, final):
        assert n == m and all(math.isclose(x, y, abs_tol=1e-6) for x, y in zip(c, d))


def test_train_segments_repeats_and_orders_by_total(spark, small):
    subs = read_table(spark, small, "subscribers")
    first = train_segments(subs)
    second = train_segments(subs)
    assert first.centre_list() == second.centre_list()
    totals = [c[CLUSTER_FEATURES.index("total_charges")] for _, c in first.centre_list()]
    assert totals == sorted(totals)
    labelled = first.transform(subs)
    assert labelled.select("segment").distinct().where(F.col("segment").isNotNull()).count() == 4
    points, _ = standardised(cluster_features(subs), CLUSTER_FEATURES)
    scaled = points.join(labelled.select("customer_id", "segment"), "customer_id")
    check_fixed_point(scaled, CLUSTER_FEATURES, "segment")
