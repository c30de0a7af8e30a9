"""Hard negatives against all scores, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnkit.llm import hard_negatives as module
from churnkit.llm.hard_negatives import hard_negatives, spanning_tree

SCHEMA = "vec_id long, embedding array<double>, label int"


def expected(rows, every=5):
    sound = [(i, label, np.floor(256 * np.array(v))) for i, v, label in rows if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    width = max((len(v) for _, _, v in sound), default=0)
    sound = [(i, label, np.concatenate((v, np.zeros(width - len(v)))).astype(int)) for i, label, v in sound]
    found = []
    for anchor, label, vector in sound:
        if anchor % every:
            continue
        scored = sorted((-int(v @ vector), i, other) for i, other, v in sound if i != anchor)
        for positive, name, _ in [x for x in scored if x[2] == label][:5]:
            inside = [x for x in scored if x[2] != label and 50 * -positive <= 100 * -x[0] <= 95 * -positive]
            found += [(anchor, name, k + 1, i, -positive, -s) for k, (s, i, _) in enumerate(inside[:3])]
    return sorted(found)


def found(spark, rows):
    items = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumns({name: F.lit(1) for name in ("vector", "window", "tree", "score", "square")})
    return sorted(map(tuple, hard_negatives(items, every=5).collect()))


@pytest.fixture(scope="module")
def rows():
    """Clusters, ties, vectors that point elsewhere, and cells that are missing or not finite."""
    pick = np.random.Generator(np.random.PCG64(3))
    centres = pick.normal(size=(6, 12))
    rows = [(k, (centres[k % 6] + 0.4 * pick.normal(size=12)).tolist(), k % 4) for k in range(300)]
    rows += [(k, rows[7][1], k % 3) for k in range(300, 360)]
    odd = [None, [], [0.0] * 12, [1.0, None], [float("nan")] * 12, [float("inf")] * 12, [0.5] * 3]
    return rows + [(400 + 5 * k, v, 1) for k, v in enumerate(odd)] + [(None, rows[0][1], 1), (500, rows[0][1], None), (21, rows[21][1], 1), (25, rows[25][1], 1)]


def test_all_windows_match_all_scores(spark, rows):
    assert len(expected(rows)) > 300
    assert found(spark, rows) == expected(rows)


def test_portions_trees_and_blocks_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(module, "PASS_BYTES", 2000)
    monkeypatch.setattr(module, "TREE", 7)
    assert found(spark, rows) == expected(rows)


@pytest.mark.parametrize("scale", [1e3, 1e5])
def test_long_vectors_have_exact_scores(spark, rows, scale):
    longer = [(i, v and [x and x * scale for x in v], label) for i, v, label in rows]
    assert found(spark, longer) == expected(longer)


def test_a_table_without_anchors_or_rows_gives_none(spark, rows):
    assert found(spark, [r for r in rows if r[0] and r[0] % 5]) == []
    assert found(spark, []) == []


def test_spanning_tree_has_the_least_edges():
    points = np.array([[0.0], [10.0], [1.0], [11.0], [3.0]])
    order, parents, edges = spanning_tree(points)
    assert sorted(edges.tolist()) == [0, 1, 1, 2, 7]
    assert order[0] == 0 and all(order.index(p) < k for k, p in enumerate(parents) if k)
