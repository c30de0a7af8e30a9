"""The number-text rules, checked against a plain-Python statement of the same rules on generated text."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from churnkit.functions.parsing import normalize_senior, parse_total_charges

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected_total(text):
    if text is None:
        return 0.0
    trimmed = text.strip(" ")
    if NUMBER.fullmatch(trimmed):
        value = float(trimmed)
        return value
    return 0.0


def expected_senior(text):
    if text is None:
        return 0
    if text.lower() == "yes":
        return 1
    trimmed = text.strip(" ")
    if NUMBER.fullmatch(trimmed):
        value = float(trimmed)
        if math.isfinite(value) and abs(value) < 2**31:
            return int(value)
    return 0


pieces = st.sampled_from(["", " ", "1", "0", "12", ".", "5", "e", "E", "+", "-", "3", ",", "$", "d", "yes", "Yes", "YES",
                          "nan", "NaN", "abc", "1,2", " ", "\t", "y", "0.0", "1e1", "7.25"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=5).map("".join))


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_parsers_match_plain_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.orderBy("i").select(parse_total_charges("v").alias("t"), normalize_senior("v").alias("s")).collect()
    for value, row in zip(values, rows):
        want = expected_total(value)
        assert row["t"] == want or (math.isinf(want) and math.isinf(row["t"])), (value, row["t"], want)
        assert row["s"] == expected_senior(value), (value, row["s"])
