"""Keep-one-per-key and two-level top-n against plain-Python answers on generated rows."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnkit.operators.dedup import keep_by_order
from churnkit.operators.lookups import top_n_per_group

rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c"]),
        st.one_of(st.none(), st.integers(0, 3)),
        st.one_of(st.none(), st.sampled_from(["x", "y"])),
        st.integers(0, 2),
    ),
    min_size=1,
    max_size=30,
)


def null_first(value):
    return (value is not None, value)


def expected(data, pick):
    out = {}
    for key in {r[0] for r in data}:
        group = [r for r in data if r[0] == key]
        order = lambda r: (null_first(r[1]), null_first(r[2]), r[3])
        best = max(group, key=order) if pick == "max" else min(group, key=order)
        out[key] = (best, len(group))
    return out


@settings(max_examples=25, deadline=None)
@given(rows, st.sampled_from(["max", "min"]))
def test_keep_by_order_matches_plain_pick(spark, data, pick):
    df = spark.createDataFrame(data, "k string, o1 int, o2 string, v int")
    got = keep_by_order(df, keys=["k"], order=["o1", "o2"], pick=pick, count_as="n").collect()
    want = expected(data, pick)
    assert {r["k"]: ((r["k"], r["o1"], r["o2"], r["v"]), r["n"]) for r in got} == want


scored_rows = st.lists(
    st.tuples(st.sampled_from(["s1", "s2"]), st.integers(0, 10_000), st.integers(0, 5)),
    min_size=1,
    max_size=60,
    unique_by=lambda r: r[1],
)


@settings(max_examples=20, deadline=None)
@given(scored_rows, st.integers(1, 7))
def test_two_level_top_n_matches_sort(spark, data, n):
    df = spark.createDataFrame([(g, f"c{k:05d}", float(v)) for g, k, v in data], "g string, customer_id string, v double")
    got = top_n_per_group(df, "g", [F.col("v").desc(), F.col("customer_id").asc()], n, spread=3).collect()
    want = []
    for group in {g for g, _, _ in data}:
        members = sorted(((-float(v), f"c{k:05d}") for g, k, v in data if g == group))[:n]
        want += [(group, rank + 1, cid) for rank, (_, cid) in enumerate(members)]
    assert sorted((r["g"], r["rank"], r["customer_id"]) for r in got) == sorted(want)
