"""Source mixes against plain sums, on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from churnkit.llm import mixing
from churnkit.llm.mixing import mix_shares, mixed_texts


def plain_targets(sizes: dict) -> dict:
    """Share out word by weight until nobody is above twice its size."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    left, target = 1.5 * sum(sizes.values()), {}
    while True:
        level = left / max(1, sum(weight[s] for s in order if s not in target))
        over = [s for s in order if s not in target and weight[s] * level >= 2 * sizes[s]]
        if not over:
            return target | {s: weight[s] * level for s in order if s not in target}
        target |= {s: 2 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)


@pytest.fixture(scope="module")
def rows():
    """A source with most rows, small ones, one long text, empty and null texts, a null source and a repeated row."""
    pick = random.Random(5)
    rows = [(k, " ".join(["word"] * pick.randrange(40)), "big" if k % 3 else f"s{k % 9}") for k in range(600)]
    rows += [(600, "  long\ttext\n" * 900, "é"), (601, None, "big"), (602, "", "empty"), (603, "a b", None), (None, "c\x0bd e", None), (3, *rows[3][1:])]
    return rows


def shares(spark, rows, partitions=3):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(partitions)
    return mix_shares(docs.withColumns({name: F.lit(1) for name in ("size", "key", "range", "target", "id")}))


@pytest.mark.parametrize("range_rows", [100_000, 1])
def test_every_source_meets_its_target(spark, rows, monkeypatch, range_rows):
    monkeypatch.setattr(mixing, "RANGE_ROWS", range_rows)
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    targets, found = plain_targets(sizes), shares(spark, rows).collect()
    assert len(found) == len(rows)
    for source, size in sizes.items():
        own = [r for r in found if r.source == source]
        assert {r.source_size for r in own} == {size}
        assert all(r.target == pytest.approx(targets[source]) for r in own)
        assert sum(r.taken for r in own) == pytest.approx(targets[source], abs=0.51)
        rounds = size and int(targets[source] // size)
        assert all(rounds * r.size <= r.taken <= min(2, rounds + 1) * r.size for r in own)
        assert sum(rounds * r.size < r.taken < (rounds + 1) * r.size for r in own) <= 1


def test_another_run_over_other_partitions_agrees(spark, rows):
    one, other = (sorted(map(str, shares(spark, rows, n).collect())) for n in (1, 7))
    assert one == other


def test_the_mix_holds_the_taken_words(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = {(r.doc_id, r.source, r.size): r.taken for r in mix_shares(docs).where("taken > 0").collect()}
    texts, words = {(d, s, t) for d, t, s in rows}, 0
    for row in mixed_texts(docs).collect():
        words += len(row.text.split())
        assert any(d == row.doc_id and s == row.source and (t or "").startswith(row.text) for d, s, t in texts)
    assert words == sum(taken.values()) + taken[3, "s3", len(rows[3][1].split())]


def test_tables_without_words_or_rows(spark):
    assert [(r.taken, r.target) for r in shares(spark, [(1, "", "a"), (2, None, None)]).collect()] == [(0, 0.0)] * 2
    assert shares(spark, []).collect() == []
