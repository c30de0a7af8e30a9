"""Exact running totals and rank cut points without a single-task window.

A window ordered over a whole table (or over one large group) runs in one
task.  Here the ordered values are first reduced to distinct values with
counts, split into value ranges chosen from approximate quantiles, and summed
per range.  The per-range totals form a table of at most ``buckets`` rows per
group; their running offsets are joined back, and the exact running sum is
finished by a window inside each range.  Every step is distributed and the
result is exact: approximation only decides where ranges start.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


# Rows one range's window should hold at most, and the bounds on the range count.
ROWS_PER_RANGE = 2_000_000
MIN_RANGES = 64
MAX_RANGES = 20_000


def ranges_for(rows: int) -> int:
    """How many value ranges to use for ``rows`` ordered rows."""
    return max(MIN_RANGES, min(MAX_RANGES, rows // ROWS_PER_RANGE + 1))


def _range_splits(df: DataFrame, value: str, buckets: int) -> list[float]:
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.approxQuantile(value, probs, min(0.001, 0.25 / buckets)) if buckets > 1 else []
    inner = sorted({float(c) for c in cuts if c is not None}) or [0.0]
    return [float("-inf"), *inner, float("inf")]


def running_totals(
    df: DataFrame,
    group: list[str],
    value: str,
    totals: list[str],
    buckets: int = 64,
) -> DataFrame:
    """Add ``<t>_below`` per total: the sum of ``t`` over rows of the same group with a smaller ``value``.

    ``df`` must hold one row per (group, value) and ``value`` must be a double
    without NaN.  Rows with equal value never count each other.
    """
    splits = _range_splits(df, value, buckets)
    bucketed = Bucketizer(splits=splits, inputCol=value, outputCol="_range").transform(df)
    per_range = bucketed.groupBy(*group, "_range").agg(*[F.sum(t).alias(f"_{t}_in_range") for t in totals])
    by_group = Window.partitionBy(*group) if group else Window
    before_range = by_group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        *group,
        "_range",
        *[F.coalesce(F.sum(f"_{t}_in_range").over(before_range), F.lit(0)).alias(f"_{t}_offset") for t in totals],
    )
    within = Window.partitionBy(*group, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    joined = bucketed.join(offsets, [*group, "_range"], "inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[
            (F.col(f"_{t}_offset") + F.coalesce(F.sum(t).over(within), F.lit(0))).alias(f"{t}_below")
            for t in totals
        ],
    )


def exact_tile_cuts(
    values: DataFrame, value: str, tiles: int = 5, buckets: int | None = None
) -> tuple[list[float | None], int]:
    """Cut points for tile scores ``1 + floor(tiles * s / n)``, ``s`` = rows with a strictly smaller value.

    Returns (cuts, n): a row scores at least ``k + 1`` exactly when its value is
    at least ``cuts[k - 1]`` (NULL when no value reaches that score).  Only the
    ``tiles - 1`` cut points and the row count come back to the driver.
    """
    distinct = values.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    distinct = distinct.select(F.col(value).cast("double").alias(value), "_rows")
    sizes = distinct.agg(F.sum("_rows").alias("n"), F.count(F.lit(1)).alias("d")).collect()[0]
    total = sizes["n"] or 0
    if total == 0:
        return [None] * (tiles - 1), 0
    ranked = running_totals(distinct, [], value, ["_rows"], buckets or ranges_for(sizes["d"]))
    cut_row = ranked.agg(
        *[
            F.min(F.when(F.col("_rows_below") * tiles >= F.lit(k * total), F.col(value))).alias(f"cut{k}")
            for k in range(1, tiles)
        ]
    ).collect()[0]
    return [cut_row[f"cut{k}"] for k in range(1, tiles)], int(total)


def score_from_cuts(value, cuts: list[float | None]):
    """1 plus the number of cut points the value reaches; NULL value gives NULL."""
    score = F.lit(1)
    for cut in cuts:
        if cut is not None:
            score = score + (value >= F.lit(float(cut))).cast("int")
    return F.when(value.isNotNull(), score.cast("int"))


def exact_tile_cuts_columns(
    wide: DataFrame, columns: list[str], tiles: int = 5, buckets: int = MIN_RANGES
) -> dict[str, list[float | None]]:
    """``exact_tile_cuts`` for several columns of one frame in two passes.

    One ``approxQuantile`` call picks value ranges for every column; a
    multi-column ``Bucketizer`` tags each value with its range; the values are
    unpivoted to (column, value, range) and counted.  Per-range totals (at most
    ``buckets`` rows per column) give each range's offset and each column's row
    count through small windows; a window inside each range finishes the exact
    count of smaller values, and one grouped aggregate returns the cut points.
    Columns must hold no NULL or NaN.
    """
    probs = [i / buckets for i in range(1, buckets)]
    quantiles = wide.approxQuantile(columns, probs, min(0.001, 0.25 / buckets))
    splits = []
    for cuts in quantiles:
        inner = sorted({float(c) for c in cuts if c is not None}) or [0.0]
        splits.append([float("-inf"), *inner, float("inf")])
    tagged = Bucketizer(
        splitsArray=splits, inputCols=columns, outputCols=[f"_r{i}" for i in range(len(columns))]
    ).transform(wide.select(*[F.col(c).cast("double").alias(c) for c in columns]))
    long = tagged.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("_col"), F.col(c).alias("_v"), F.col(f"_r{i}").alias("_range"))
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("x")
    ).select("x.*")
    distinct = long.groupBy("_col", "_range", "_v").agg(F.count(F.lit(1)).alias("_rows"))
    per_range = distinct.groupBy("_col", "_range").agg(F.sum("_rows").alias("_in_range"))
    by_col = Window.partitionBy("_col")
    offsets = per_range.select(
        "_col", "_range",
        F.coalesce(
            F.sum("_in_range").over(by_col.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.sum("_in_range").over(by_col).alias("_n"),
    )
    within = Window.partitionBy("_col", "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = distinct.join(offsets, ["_col", "_range"]).select(
        "_col", "_v", "_n", (F.col("_offset") + F.coalesce(F.sum("_rows").over(within), F.lit(0))).alias("_below")
    )
    found = ranked.groupBy("_col").agg(
        *[
            F.min(F.when(F.col("_below") * tiles >= F.col("_n") * k, F.col("_v"))).alias(f"cut{k}")
            for k in range(1, tiles)
        ]
    ).collect()
    result = {c: [None] * (tiles - 1) for c in columns}
    for row in found:
        result[row["_col"]] = [row[f"cut{k}"] for k in range(1, tiles)]
    return result
