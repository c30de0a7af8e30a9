"""Components of texts whose shingle sets are similar, by blocked products of the incidence matrix.

A text is a row of a sparse matrix with one column for each shingle.  The
product of two rows is the number of shingles that the texts share, and with
the set sizes it gives their exact Jaccard similarity.  Three steps keep the
product to where links can be:

1. Each text gets blocking keys, chosen so that similar texts share one
   (``partition_keys`` guarantees it, MinHash bands make it likely).
2. Texts with shared keys form clusters.  Small clusters are packed together and
   large ones cut into blocks.
3. A task multiplies its rows, drops pairs that their set sizes rule out, and
   returns one edge to a representative for each linked text, not all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.components import components
from churnkit.llm.grams import BASE, mix
from churnkit.llm.tables import discard, stored

#: Gives the blocking keys of a batch of rows, and for each key the node that has it.
Keyed = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

BLOCK_ROWS = 1000
BLOCK_BYTES = 16 << 20
#: Sets of a large cluster, on average, that each of its blocks is compared with at first.
PIVOTS = 16
#: Groups beyond the least number, so that a match seldom rests on groups that are empty in both texts.
SPARE = 2
#: MinHash values in a band, and bands.
ROWS, BANDS = 5, 20
FACTORS = np.random.Generator(np.random.PCG64(13)).integers(1, 2**63, (ROWS * BANDS, 2), dtype=np.uint64) | np.uint64(1)
#: Lower edges of the size classes.
CLASSES = np.unique((1.5 ** np.arange(1, 110)).astype(np.uint64).astype(np.int64))


def most_differing(size: int, percent: int) -> int:
    """How many shingles can differ in a similar pair whose smaller set has ``size``."""
    return (100 - percent) * size // percent


def partition_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two sets with a Jaccard similarity of ``percent`` or more share at least one.

    Such sets differ in at most d shingles.  Shingles are dealt by their number
    into more than d groups, so that at least one group is equal in both; the
    sum of a group's shingles is its key.  d depends on the smaller set, so a set
    is keyed for its own size class and for each class in which a smaller partner
    can be.  Equal sets also share the key of the whole set.
    """
    size = len(grams)
    if not size:
        return grams
    mixed = mix(grams)
    keys = [mix(mixed.sum(dtype=np.uint64, keepdims=True))]
    smallest = -(-percent * size // 100)
    for c in range(np.searchsorted(CLASSES, smallest, "right"), np.searchsorted(CLASSES, size, "right") + 1):
        differing = most_differing(int(CLASSES[c]) - 1, percent)
        if not differing:
            continue
        groups = differing + 1 + SPARE
        group = (grams % np.uint64(groups)).astype(np.int64)
        sums = np.zeros(groups, np.uint64)
        np.add.at(sums, group, mixed)
        full = np.bincount(group, minlength=groups) > 0
        if groups - full.sum() <= SPARE:
            sums, at = sums[full], np.flatnonzero(full)
        else:
            at = np.arange(groups)
        keys.append(mix(sums + mix(at.astype(np.uint64) * np.uint64(BASE) + np.uint64(c))))
    return np.concatenate(keys)


def band_keys(grams: np.ndarray) -> np.ndarray:
    """MinHash keys, of which two sets with a Jaccard similarity of 0.8 share one in 99.96% of cases, and the key of the whole set."""
    if not len(grams):
        return grams
    least = np.array([(grams * a + b).min() for a, b in FACTORS]).reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.T:
        keys = mix(keys * np.uint64(BASE) + column)
    return np.append(keys, mix(mix(grams).sum(dtype=np.uint64, keepdims=True)))


def _fold(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each key once with its least node; and edges to that from the key's other nodes."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    first = np.concatenate(([True], keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, bool)
    least = nodes[first][np.cumsum(first) - 1] if len(keys) else nodes
    other = nodes != least
    return keys[first], nodes[first], np.unique(np.stack((nodes[other], least[other])), axis=1)


def shared_key_clusters(rows: DataFrame, keys_of: Keyed) -> DataFrame:
    """(node, root) for nodes that have a key in common, directly or through others.

    A task first folds its own rows, so a key that very many texts hold reaches
    the shuffle once for each batch of rows.
    """
    ranges = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, least, edges = _fold(*keys_of(batch))
            part = (keys % np.uint64(ranges)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(ranges + 1))
            keys, least = keys[order], least[order]
            spans = [(r, cuts[r], cuts[r + 1]) for r in range(ranges) if cuts[r] < cuts[r + 1]]
            each = -(-edges.shape[1] // max(1, len(spans)))
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array([r for r, _, _ in spans], pa.int32()),
                    "keys": pa.array([keys[i:j].tobytes() for _, i, j in spans], pa.binary()),
                    "nodes": pa.array([least[i:j].tobytes() for _, i, j in spans], pa.binary()),
                    "edges": pa.array([edges[:, k * each : (k + 1) * each].T.tobytes() for k in range(len(spans))], pa.binary()),
                }
            )

    def joined(table: pa.Table) -> pa.Table:
        read = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        _, _, edges = _fold(read("keys", np.uint64), read("nodes", np.int64))
        edges = np.concatenate((edges.T, read("edges", np.int64).reshape(-1, 2)))
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    blocks = rows.mapInArrow(keyed, "part int, keys binary, nodes binary, edges binary")
    return components(blocks.groupBy("part").applyInArrow(joined, "a long, b long"))


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions in all spans, one span after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def linked(sets: list[np.ndarray], percent: int, known: np.ndarray | None = None) -> np.ndarray:
    """For each set, the index of a representative of its component under similarity of ``percent`` or more.

    Sets with equal numbers in ``known`` are in one component from the start.  Overlaps are only
    counted between components, so a large group of near copies costs little more than reading it.
    """
    sizes = np.array([len(x) for x in sets])
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    flat = np.concatenate([sets[k] for k in order])
    owner = np.repeat(np.arange(len(sets)), sizes)
    by = np.argsort(flat, kind="stable")
    first = np.concatenate(([True], flat[by][1:] != flat[by][:-1]))[: len(flat)]
    starts = np.flatnonzero(first)
    lengths = np.diff(np.append(starts, len(flat)))
    column = np.empty(len(flat), np.int64)
    column[by] = np.cumsum(first) - 1
    rows, inside = owner[by], np.zeros(len(starts), bool)
    root, begins = np.arange(len(sets)), np.concatenate(([0], np.cumsum(sizes)))
    if known is not None:
        _, at, which = np.unique(known[order], return_index=True, return_inverse=True)
        root = at[which]
    for x in range(len(sets) - 1):
        last = np.searchsorted(sizes, sizes[x] * 100 // percent, "right")  # larger sets can't be similar
        other = np.flatnonzero(root[x + 1 : last] != root[x]) + x + 1
        mine = column[begins[x] : begins[x + 1]]
        mine = mine[lengths[mine] > 1]
        if not len(other) or not len(mine):
            continue
        many, theirs = lengths[mine], sizes[other]
        if theirs.sum() < many.sum():  # few sets are left: look through them rather than through the columns
            inside[mine] = True
            total = np.concatenate(([0], np.cumsum(inside[column[_spans(begins[other], theirs)]])))
            inside[mine] = False
            ends = np.cumsum(theirs)
            shared = total[ends] - total[ends - theirs]
        else:
            shared = np.bincount(rows[_spans(starts[mine], many)], minlength=len(sets))[other]
        near = other[100 * shared >= percent * (sizes[x] + theirs - shared)]
        if len(near):
            merged = np.unique(root[np.append(near, x)])
            root[np.isin(root, merged)] = merged[0]
    found = np.empty(len(sets), np.int64)
    found[order] = order[root]
    return found


def unpacked(value: bytes) -> np.ndarray:
    """A set that was stored as its sorted numbers, 8 bytes each."""
    return np.frombuffer(value, np.uint64)


def similar_sets(members: DataFrame, percent: int, set_of: Callable[[bytes | str], np.ndarray] = unpacked) -> DataFrame:
    """(node, root) for each set with a similar one in its cluster, directly or through others.

    ``members`` has the columns ``node`` (once each), ``cluster`` and ``data``, from which
    ``set_of`` gives the set's sorted numbers.  ``percent`` is the least Jaccard
    similarity of a link; it is computed exactly.

    A large cluster is first compared within its blocks and with a few pivots that every block
    gets.  That joins most near copies of one text.  Then only the sets outside the cluster's
    largest component are compared across blocks, so the work grows with the cluster and not with
    its square, unless most of its sets are alike in keys only.
    """

    def product(table: pa.Table) -> pa.Table:
        known = table["known"].to_numpy()
        root = known[linked([set_of(x.as_py()) for x in table["data"]], percent, known)]
        edges = np.unique(np.stack((known, root))[:, known != root], axis=1)
        return pa.table({"a": edges[0], "b": edges[1]})

    def compared(blocks: DataFrame) -> DataFrame:
        return blocks.select("cluster", "i", "j", "known", "data").groupBy("cluster", "i", "j").applyInArrow(product, "a long, b long")

    def blocks(rows: Column, size: Column) -> Column:
        return F.ceil(F.greatest(rows / BLOCK_ROWS, size / BLOCK_BYTES)).cast("int")

    members = stored(members.select("node", "cluster", F.octet_length("data").cast("long").alias("size"), "data"), "members")
    total = members.agg(F.count("*"), F.sum("size")).first()
    bins = 1 + max(total[0] // (BLOCK_ROWS // 4), (total[1] or 0) // (BLOCK_BYTES // 4))
    sizes = members.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    large = stored(sizes.select("cluster", "n", blocks(F.col("n"), F.col("size")).alias("parts")).where("parts > 1"), "large-clusters")

    placed = members.join(large, "cluster", "left").withColumn("known", F.col("node"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    packed = placed.where("parts is null").select(F.lit(None).cast("long").alias("cluster"), F.pmod(F.xxhash64("cluster"), F.lit(bins)).cast("int").alias("i"), F.lit(0).alias("j"), "known", "data")
    pivot = F.pmod(F.xxhash64("node", F.lit("pivot")), F.col("n")) < PIVOTS
    everywhere = F.when(pivot, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(part))
    within = placed.where("parts > 1").select("cluster", F.explode(everywhere).alias("i"), F.lit(0).alias("j"), "known", "data")
    joined = components(compared(packed.union(within)))
    if large.isEmpty():
        discard(members, large)
        return joined

    known = members.select("node", "cluster", "size").join(large, "cluster").join(joined, "node", "left")
    known = stored(known.select("node", "cluster", "size", "parts", F.coalesce("root", "node").alias("known")), "known")
    groups = known.groupBy("cluster", "known").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    rest = groups.groupBy("cluster").agg(F.max(F.struct("n", "known", "size")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"))
    rest = rest.select("cluster", F.col("main.known").alias("main"), blocks(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")).alias("rests")).where("rests > 0")

    # Blocks of the rest come first; each meets every other block, and those of the largest component don't meet each other.
    aside = F.col("known") != F.col("main")
    block = F.when(aside, F.pmod(F.xxhash64("node"), F.col("rests"))).otherwise(F.col("rests") + part).cast("int")
    last = F.when(aside, F.col("rests") + F.col("parts") - 1).otherwise(F.col("rests") - 1)
    spots = known.join(rest, "cluster").select("node", "cluster", "known", block.alias("block"), last.alias("last"))
    across = members.select("node", "data").join(spots, "node").select("*", F.explode(F.sequence(F.lit(0), "last")).alias("other")).where("block <> other")
    across = across.select("cluster", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "known", "data")
    roots = components(joined.select(F.col("node").alias("a"), F.col("root").alias("b")).union(compared(across)))
    discard(members, large, known)
    return roots
