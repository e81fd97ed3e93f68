"""The rating parser against a plain statement of the rule, on generated text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forkcast.functions.ratings import parse_rating

_EDGES = " \t\n\r\f\v"


def expected(text):
    if text is None:
        return None
    core = text.strip(_EDGES)
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", core):
        return None
    value = int(core.split(".")[0])
    return value if -(2**31) <= value < 2**31 else None


ratings_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-. \t\nx★", max_size=8),
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
    st.tuples(st.integers(-9, 9), st.integers(0, 999)).map(lambda t: f" {t[0]}.{t[1]} "),
)


@settings(max_examples=1, deadline=None)
@given(st.lists(ratings_text, min_size=200, max_size=200))
def test_parse_rating_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, stars string")
    got = {r.i: r.rating for r in df.select("i", parse_rating(F.col("stars")).alias("rating")).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_examples():
    cases = {"4": 4, "4.0": 4, " 4 ": 4, "4.5": 4, "-3.7": -3, "": None, "n/a": None, "five": None,
             "★★★★": None, "4 stars": None, "NULL": None, "-": None, "4.": None, ".5": None, "99999999999": None}
    assert {k: expected(k) for k in cases} == cases
