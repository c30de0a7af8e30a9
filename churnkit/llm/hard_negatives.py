"""Hard negatives for anchors of an embedding table: near rows with another label.

Anchors are joined to trees by short edges.  For a row x, an anchor's score differs from
that of its parent by at most the edge's length times the length of x.  These bounds
run down the tree, and only rows that may fall into an anchor's windows are scored anew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnkit.llm.tables import stored
from churnkit.operators.load import numbered

#: Anchors in one tree, bytes of anchors that tasks get at a time, and rows that are scored together.
TREE = 256
PASS_BYTES = 64_000_000
BLOCK = 16_384
#: Scores of vectors below these squared lengths are exact in 32-bit and 64-bit floating point, and fit into a long with room for percentages.
SINGLE, DOUBLE, LONGEST = 2.0**24, 2.0**53, 2.0**56
#: More than any score.
ANY = 1 << 62


def rounded_vectors(items: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, vector, square): components times ``scale``, rounded down, for the rows that can take part.

    Rows with a null id, label, vector or component, or a component that is not finite, are left out, and so are
    vectors with a squared length of 2^56 or more, whose scores may not fit into a long.  Shorter vectors end in zeros.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = items.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & sound)
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), values.alias("vector"))
    rows = rows.withColumn("square", F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)).where(F.col("square") < LONGEST)
    rows = stored(rows.withColumn("vector", F.transform("vector", lambda x: x.cast("long"))), "vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    return rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))


def matrix(vectors: pa.Array, kind: np.dtype) -> np.ndarray:
    """The vectors of a batch as rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(vectors), -1)


def spanning_tree(points: np.ndarray) -> tuple[list[int], list[int], np.ndarray]:
    """Order, parents and edge lengths of a least spanning tree: each point's nearest one among those before it."""
    n = len(points)
    near, parent = np.full(n, np.inf), np.zeros(n, int)
    order, parents, edges, at = [0], [-1], [0.0], 0
    near[0] = -1
    for _ in range(n - 1):
        length = np.sqrt(((points - points[at]) ** 2).sum(1))
        closer = length < near
        near[closer], parent[closer] = length[closer], at
        at = int(np.where(near >= 0, near, np.inf).argmin())
        order.append(at)
        parents.append(int(parent[at]))
        edges.append(float(near[at]))
        near[at] = -1
    return order, parents, np.array(edges)


def anchor_trees(anchors: DataFrame) -> DataFrame:
    """(anchor, tree, place, parent, edge, vec_id, label, vector): trees of at most ``TREE`` anchors with the same label or the next ones.

    ``place`` counts from a tree's root, and a parent stands before its children.  Vectors whose components have equal signs
    stand together before they are cut into trees.
    """
    signs = F.transform(F.slice("vector", 1, 32), lambda x: (x < 0).cast("int"))
    placed = numbered(anchors.orderBy("label", signs), 0).select(F.col("id").alias("anchor"), F.expr(f"id div {TREE}").alias("tree"), "vec_id", "label", "vector")

    def join(table: pa.Table) -> pa.Table:
        order, parents, edges = spanning_tree(matrix(table["vector"].combine_chunks(), np.float64))
        place = np.empty(len(order), int)
        place[order] = np.arange(len(order))
        joined = table.take(pa.array(order)).append_column("place", pa.array(np.arange(len(order))))
        return joined.append_column("parent", pa.array([place[p] if p >= 0 else -1 for p in parents], pa.int64())).append_column("edge", pa.array(edges))

    schema = "anchor long, tree long, vec_id long, label long, vector array<bigint>, place long, parent long, edge double"
    return stored(placed.groupBy("tree").applyInArrow(join, schema), "trees")


class Tree:
    """A tree of anchors with the windows of scores that are looked for."""

    def __init__(self, anchors: pa.Table, kind: np.dtype) -> None:
        self.ids, self.labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        self.vectors = matrix(anchors["vector"].combine_chunks(), kind)
        self.parent, self.edge = anchors["parent"].to_numpy(), anchors["edge"].to_numpy()
        depth = np.zeros(len(self.parent), int)
        for k, p in enumerate(self.parent.tolist()):
            depth[k] = depth[p] + 1 if p >= 0 else 0
        self.levels = [np.flatnonzero(depth == d) for d in range(depth.max() + 1)]
        length = np.sqrt((self.vectors.astype(np.float64) ** 2).sum(1))
        self.slack = 1e-9 * length.max() + 1e-9  # more than the rounding of bounds

    def scores(self, rows: np.ndarray, lengths: np.ndarray, fits: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each anchor the places of rows that fit it with a score from low to high, and these scores.

        ``fits`` tells for each anchor and row whether labels allow them.
        """
        least, most = np.empty((2, len(self.ids), len(rows)))
        for level in self.levels:
            if self.parent[level[0]] < 0:
                near = np.arange(len(rows))
            else:
                reach = (self.edge[level, None] + self.slack) * lengths + 1
                least[level], most[level] = least[self.parent[level]] - reach, most[self.parent[level]] + reach
                near = np.flatnonzero((fits[level] & (most[level] >= low[level, None]) & (least[level] <= high[level, None])).any(0))
            exact = self.vectors[level] @ rows[near].T
            least[np.ix_(level, near)] = most[np.ix_(level, near)] = exact
            inside = fits[np.ix_(level, near)] & (exact >= low[level, None]) & (exact <= high[level, None])
            for k, anchor in enumerate(level.tolist()):
                found = np.flatnonzero(inside[k])
                if len(found):
                    yield anchor, near[found], exact[k, found].astype(np.int64)


def first_places(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the n largest scores, ties by smaller id, in that order."""
    if len(scores) > 4 * n:
        some = np.flatnonzero(scores >= np.partition(scores, -n)[-n])
        return some[np.lexsort((ids[some], -scores[some]))[:n]]
    return np.lexsort((ids, -scores))[:n]


def best_in_windows(rows: DataFrame, anchors: pa.Table, windows: pa.Table, same_label: bool, n: int, kind: np.dtype) -> DataFrame:
    """(window, score, vec_id): for each window the n best rows of all, as far as each task can tell.

    ``windows`` has (window, anchor, low, high).  Rows have the anchor's label if ``same_label``, else another one.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = []
        for tree in np.unique(anchors["tree"].to_numpy()).tolist():
            part = anchors.filter(pc.equal(anchors["tree"], tree)).sort_by("place")
            place = {a: k for k, a in enumerate(part["anchor"].to_pylist())}
            own = [[] for _ in place]
            for row in windows.filter(pc.is_in(windows["anchor"], part["anchor"].combine_chunks())).to_pylist():
                own[place[row["anchor"]]].append([row["window"], row["low"], row["high"], np.array([], np.int64), np.array([], np.int64)])
            trees.append((Tree(part, kind), own))
        for block in blocks(batches):
            ids, labels, data = block["vec_id"].to_numpy(), block["label"].to_numpy(), matrix(block["vector"].combine_chunks(), kind)
            lengths = np.sqrt(block["square"].to_numpy())
            for tree, own in trees:
                low = np.array([min((w[1] for w in ws), default=ANY) for ws in own], np.int64)
                high = np.array([max((w[2] for w in ws), default=-ANY) for ws in own], np.int64)
                fits = (tree.labels[:, None] == labels) == same_label
                fits &= tree.ids[:, None] != ids
                for anchor, at, scores in tree.scores(data, lengths, fits, low, high):
                    for window in own[anchor]:
                        inside = np.flatnonzero((scores >= window[1]) & (scores <= window[2]))
                        if len(inside):
                            both, names = np.concatenate((window[3], scores[inside])), np.concatenate((window[4], ids[at[inside]]))
                            first = first_places(both, names, n)
                            window[3], window[4] = both[first], names[first]
                            if len(first) == n:
                                window[1] = int(both[first[-1]])
        found = [(w[0], s, i) for _, own in trees for ws in own for w in ws for s, i in zip(w[3].tolist(), w[4].tolist(), strict=True)]
        for k in range(0, len(found), 10_000):
            columns = zip(*found[k : k + 10_000], strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["window", "score", "vec_id"])

    place = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "vec_id"))
    found = rows.select("vec_id", "label", "vector", "square").mapInArrow(search, "window long, score long, vec_id long")
    return stored(found.withColumn("place", place).where(F.col("place") <= n), "best")


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined to tables of about ``BLOCK`` rows."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= BLOCK:
            yield pa.Table.from_batches(held)
            held = []
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)


def hard_negatives(items: DataFrame, every: int = 50, n_positives: int = 5, n_negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score): hard negatives for each anchor and positive.

    ``items`` has vec_id, label and embedding.  Anchors are the rows whose vec_id is divisible by ``every``.  A score is the inner
    product of two rounded vectors, see ``rounded_vectors``, which also tells what rows take no part.  Higher scores come first, ties by smaller vec_id.
    An anchor's positives are its first ``n_positives`` rows with the same label, and a positive's
    negatives the first ``n_negatives`` rows with another label whose score is from ``low`` to ``high`` percent of the positive's.
    So a positive with a score below zero has none.  All rows are searched.

    Rows that share an anchor's vec_id are not its positives; otherwise repeated rows count each.  Other columns are ignored.
    Tasks get the anchors in portions of bounded size, and the rows are read once for each portion's positives and once for its negatives.
    """
    rows = rounded_vectors(items, scale)
    longest, width = rows.agg(F.max("square"), F.max(F.size("vector"))).first()
    kind = np.dtype(np.float32 if (longest or 0) < SINGLE else np.float64 if longest < DOUBLE else np.int64)
    trees = anchor_trees(rows.where(F.col("vec_id") % every == 0))
    passes, found = trees.count() * (width or 0) * 8 // PASS_BYTES + 1, []
    for k in range(passes):
        anchors = trees.where(F.col("tree") % passes == k).toArrow()
        names = anchors["anchor"].combine_chunks()
        limits = [pa.array(np.full(len(names), x)) for x in (-ANY, ANY)]
        positives = best_in_windows(rows, anchors, pa.table([names, names, *limits], ["window", "anchor", "low", "high"]), True, n_positives, kind)
        score = F.col("score")
        windows = positives.where("score >= 0").select(
            (F.col("window") * n_positives + F.col("place") - 1).alias("window"),
            F.col("window").alias("anchor"),
            F.expr(f"(score * {low} + 99) div 100").alias("low"),
            F.expr(f"score * {high} div 100").alias("high"),
            F.col("vec_id").alias("positive_id"),
            score.alias("positive_score"),
        )
        negatives = best_in_windows(rows, anchors, windows.select("window", "anchor", "low", "high").toArrow(), False, n_negatives, kind)
        named = windows.join(trees.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor")
        found.append(negatives.select("window", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), score.alias("negative_score")).join(named, "window"))
    return reduce(DataFrame.union, found).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding; each seventh one counts as mislabelled and has the next label."""
    items = spark.read.parquet(f"{folder}/embeddings.parquet")
    return hard_negatives(items.withColumn("label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))))
