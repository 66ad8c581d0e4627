"""The strict text parsers agree with a plain-Python statement of the same rules on generated text.

Digits and white space are the ASCII classes, as in the parsers' patterns.
"""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storewright.functions.parse import instant_text, number_text

NUMBER = re.compile(r"\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*", re.ASCII)
INSTANT = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?", re.ASCII)


def expected_number(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    value = float(text.strip())
    return value if math.isfinite(value) else None


def expected_instant(text):
    if text is None or not INSTANT.fullmatch(text):
        return None
    if not re.search(r"(Z|[+-]\d{2}:\d{2})$", text):
        text += "+00:00"
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc)
    except ValueError:
        return None


number_texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-.eE xNa\t", max_size=12),
    st.from_regex(r"\A\s?[+-]?\d{1,5}(\.\d{0,3})?([eE][+-]?\d{1,3})?\s?\Z"),
)

instant_texts = st.one_of(
    st.none(),
    st.from_regex(
        r"\A20\d\d-[01]\d-[0-3]\d[T ][0-2]\d:[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-][01]\d:[0-5]\d)?\Z"
    ),
    st.text(alphabet="0123456789-:T Z+.", max_size=26),
)


@settings(max_examples=4, deadline=None)
@given(st.lists(number_texts, min_size=50, max_size=200))
def test_number_text_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.v for r in df.select(number_text(F.col("s")).alias("v")).collect()]
    assert got == [expected_number(t) for t in texts]


@settings(max_examples=4, deadline=None)
@given(st.lists(instant_texts, min_size=50, max_size=200))
def test_instant_text_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(F.unix_micros(instant_text(F.col("s"))).alias("v")).collect()
    expected = []
    for t in texts:
        value = expected_instant(t)
        expected.append(None if value is None else round(value.timestamp() * 1_000_000))
    assert [r.v for r in rows] == expected
