"""Segment assignment, k-means refinement, write-back and the segment summary.

Centres are a handful of numbers, so they travel inside the plan as literals:
assigning a point is a projection (no join, no shuffle), and one k-means
iteration is that projection plus one small aggregate of per-centre sums.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.functions.features import missing_as_zero, service_count
from churnkit.operators.encoders import collect_moments, moments
from churnkit.operators.features import CLUSTER_FEATURES, cluster_features

#: Up to this many centres each distance gets a column of its own, which compiles to fast code.
DISTANCE_COLUMNS = 100


def standardised(points: DataFrame, features: list[str]) -> tuple[DataFrame, dict]:
    """Points with each feature as (x - mean) / scale, population moments over all rows."""
    fitted = collect_moments(moments(points, {f: f for f in features}))
    scaled = points.select(
        *[c for c in points.columns if c not in features],
        *[
            ((F.col(f).cast("double") - F.lit(fitted[f][0] if fitted[f][0] is not None else 0.0)) / F.lit(fitted[f][1])).alias(f)
            for f in features
        ],
    )
    return scaled, fitted


def read_centres(centres: DataFrame, id_col: str, features: list[str]) -> list[tuple[int, list[float]]]:
    """The centre table, one row for each cluster, as (number, coordinates)."""
    rows = centres.select(id_col, *features).collect()
    return sorted((int(r[id_col]), [float(r[f]) for f in features]) for r in rows)


def squared_distance(features: list[str], coords: list[float]) -> Column:
    d = None
    for f, c in zip(features, coords):
        diff = F.col(f) - F.lit(c)
        d = diff * diff if d is None else d + diff * diff
    return d


def nearest_of(distances: list[str], numbers: list[int]) -> Column:
    """Number of the smallest of the named distance columns, ties to the lower number; NULL if any is NULL."""
    best = F.least(*[F.col(d) for d in distances]) if len(distances) > 1 else F.col(distances[0])
    order = sorted(zip(numbers, distances))
    choice = None
    for number, d in order:
        hit = F.col(d) == best
        choice = F.when(hit, F.lit(number)) if choice is None else choice.when(hit, F.lit(number))
    missing = None
    for d in distances:
        m = F.col(d).isNull()
        missing = m if missing is None else missing | m
    return F.when(~missing, choice).cast("int")


def with_nearest(df: DataFrame, features: list[str], centres: list[tuple[int, list[float]]], out: str, tag: str = "") -> DataFrame:
    """``df`` with ``out``: the nearest centre's number.

    Each distance is computed once into its own column, and the choice reads
    those columns, so the projections stay small enough for whole-stage codegen.
    Many centres are searched as one array instead.
    """
    if len(centres) > DISTANCE_COLUMNS:
        table = F.from_json(F.lit(json.dumps([{"n": n, "c": c} for n, c in centres])), "array<struct<n: int, c: array<double>>>")

        def measure(centre: Column) -> Column:
            parts = [(F.col(f) - centre["c"][k]) * (F.col(f) - centre["c"][k]) for k, f in enumerate(features)]
            return F.struct(sum(parts[1:], parts[0]).alias("d"), centre["n"].alias("n"))

        nearest = F.array_min(F.transform(table, measure))
        return df.select("*", F.when(nearest["d"].isNotNull(), nearest["n"]).alias(out))
    names = [f"_dist{tag}_{n}" for n, _ in centres]
    measured = df.select("*", *[squared_distance(features, c).alias(name) for name, (_, c) in zip(names, centres)])
    chosen = measured.select("*", nearest_of(names, [n for n, _ in centres]).alias(out))
    return chosen.drop(*names)


def nearest_centre(features: list[str], centres: list[tuple[int, list[float]]]) -> Column:
    """Number of the nearest centre by Euclidean distance as one expression, ties to the lower number.

    NULL when any feature is NULL.  Prefer ``with_nearest`` on large frames.
    """
    dists = [squared_distance(features, c) for _, c in centres]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    choice = None
    for (number, _), d in sorted(zip(centres, dists), key=lambda p: p[0][0]):
        choice = F.when(d == best, F.lit(number)) if choice is None else choice.when(d == best, F.lit(number))
    missing = None
    for f in features:
        m = F.col(f).isNull()
        missing = m if missing is None else missing | m
    return F.when(~missing, choice).cast("int")


def assign_segments(subscribers: DataFrame, centroids: DataFrame) -> DataFrame:
    """customer_id, nearest segment number and its 'Segment n' label."""
    points, _ = standardised(cluster_features(subscribers), CLUSTER_FEATURES)
    centres = read_centres(centroids, "segment", CLUSTER_FEATURES)
    assigned = with_nearest(points, CLUSTER_FEATURES, centres, "segment")
    segment = F.col("segment")
    return assigned.select(
        "customer_id",
        segment,
        F.when(segment.isNotNull(), F.concat(F.lit("Segment "), segment.cast("string"))).alias("segment_label"),
    )


def lloyd(
    points: DataFrame,
    features: list[str],
    centres: list[tuple[int, list[float]]],
    max_iter: int = 300,
) -> tuple[list[tuple[int, list[float]]], int]:
    """Refine centres until no assignment changes (or ``max_iter``); returns (centres, iterations).

    Each iteration is one distributed job: assign every point with the current
    centres, sum coordinates per centre (a map-side combined aggregate of k
    rows) and, in the same aggregate, count points the previous centres placed
    elsewhere.  When none moved, the returned centres are the means of the
    final assignment.  A centre without points stays where it is.
    """
    present = F.lit(True)
    for f in features:
        present = present & F.col(f).isNotNull()
    usable = points.where(present).select(*features)
    previous = None
    current = centres
    for iteration in range(1, max_iter + 1):
        assigned = with_nearest(usable, features, current, "_now", "n")
        if previous:
            assigned = with_nearest(assigned, features, previous, "_before", "b")
        else:
            assigned = assigned.withColumn("_before", F.lit(-1))
        assigned = assigned.withColumn("_moved", F.col("_now") != F.col("_before"))
        stats = assigned.groupBy("_now").agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if("_moved").alias("_moved"),
            *[F.sum(f).alias(f) for f in features],
        ).collect()
        sums = {r["_now"]: r for r in stats}
        means = [
            (number, [sums[number][f] / sums[number]["_n"] for f in features] if number in sums else coords)
            for number, coords in current
        ]
        if previous is not None and sum(r["_moved"] for r in stats) == 0:
            return means, iteration
        previous, current = current, means
    return current, max_iter


def write_back_segments(subscribers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Subscribers with segment set to the assigned label; unassigned rows keep theirs.

    Assignment is a function of the row and a few literals, so the update is a
    projection over the table; no join with the assignments is needed.
    """
    _, fitted = standardised(cluster_features(subscribers), CLUSTER_FEATURES)
    centres = read_centres(centroids, "segment", CLUSTER_FEATURES)
    return label_with_centres(subscribers, fitted, centres)


def label_with_centres(subscribers: DataFrame, fitted: dict, centres: list[tuple[int, list[float]]]) -> DataFrame:
    """Subscribers with segment replaced by 'Segment n' of the nearest centre where defined."""
    values = {
        "tenure": F.col("tenure").cast("double"),
        "monthly_charges": F.col("monthly_charges").cast("double"),
        "total_charges": missing_as_zero("total_charges"),
        "total_additional_services": service_count(present=subscribers.columns).cast("double"),
    }
    scaled = {
        f: (values[f] - F.lit(fitted[f][0] if fitted[f][0] is not None else 0.0)) / F.lit(fitted[f][1])
        for f in CLUSTER_FEATURES
    }
    tmp = subscribers.withColumns({f"_s_{f}": scaled[f] for f in CLUSTER_FEATURES})
    tmp = with_nearest(tmp, [f"_s_{f}" for f in CLUSTER_FEATURES], centres, "_seg")
    seg = F.col("_seg")
    label = F.when(seg.isNotNull(), F.concat(F.lit("Segment "), seg.cast("string")))
    return tmp.withColumn("segment", F.coalesce(label, F.col("segment"))).select(subscribers.columns)


def segment_summary(subscribers: DataFrame) -> DataFrame:
    """Per non-NULL segment: subscribers, mean tenure and mean monthly charge."""
    return subscribers.where(F.col("segment").isNotNull()).groupBy("segment").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("tenure").alias("avg_tenure"),
        F.avg("monthly_charges").alias("avg_monthly_charges"),
    )


def segment_drift(subscribers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Per stored (non-NULL) segment: subscribers, those the given centres place elsewhere, and their share.

    The stored label rides along through the relabelling projection, so old
    and new labels are compared on the same row: one aggregate, no join.
    """
    carried = subscribers.withColumn("_stored", F.col("segment"))
    relabelled = write_back_segments(carried, centroids)
    return relabelled.where(F.col("_stored").isNotNull()).groupBy(F.col("_stored").alias("segment")).agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count_if(~F.col("segment").eqNullSafe(F.col("_stored"))).alias("moved"),
    ).withColumn("moved_share", F.col("moved") / F.col("subscribers"))
