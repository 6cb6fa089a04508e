"""Generated texts: the Spark readers against small pure-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sessionlake.functions.parsing import (
    parse_device,
    parse_totals,
    parse_totals_lenient,
    parse_visit_time,
    read_integer_text,
)

_NUMBER = re.compile(r"^[ \t\n\x0b\f\r]*([+-]?)(\d*)(?:\.\d*)?[ \t\n\x0b\f\r]*$")
_LIMITS = {"long": 2 ** 63, "int": 2 ** 31}


def expected_integer(text: str | None, type_name: str) -> int | None:
    """Sign and whole digits of number text, fraction dropped; None when unreadable or out of range."""
    if text is None:
        return None
    match = _NUMBER.match(text)
    if not match or not re.search(r"\d", text):
        return None
    value = int(match.group(1) + (match.group(2) or "0"))
    limit = _LIMITS[type_name]
    return value if -limit <= value < limit else None


def expected_start(text: str | None) -> int | None:
    """Epoch seconds of midnight UTC for exactly eight digits forming a real yyyyMMdd date."""
    if text is None or not re.fullmatch(r"[0-9]{8}", text):
        return None
    try:
        day = dt.datetime(int(text[:4]), int(text[4:6]), int(text[6:]), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    if day.year < 1:
        return None
    return int(day.timestamp())


number_texts = st.one_of(
    st.none(),
    st.text(alphabet=" \t+-.0123456789e", max_size=14),
    st.integers(min_value=-(2 ** 64), max_value=2 ** 64).map(str),
    st.builds(lambda n, f, pad: f"{pad}{n}.{f}{pad}", st.integers(-10 ** 12, 10 ** 12),
              st.integers(0, 999), st.sampled_from(["", " ", "  "])),
)

date_texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789-", min_size=6, max_size=10),
    st.dates(min_value=dt.date(1000, 1, 1)).map(lambda d: d.strftime("%Y%m%d")),
    st.builds(lambda y, m, d: f"{y:04d}{m:02d}{d:02d}", st.integers(1000, 9999), st.integers(0, 13),
              st.integers(0, 32)),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(number_texts, min_size=1, max_size=300))
def test_integer_reader_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(read_integer_text(F.col("t"), "long").alias("as_long"),
                     read_integer_text(F.col("t"), "int").alias("as_int")).collect()
    for text, row in zip(texts, rows):
        assert row.as_long == expected_integer(text, "long"), text
        assert row.as_int == expected_integer(text, "int"), text


@settings(max_examples=8, deadline=None)
@given(st.lists(date_texts, min_size=1, max_size=300))
def test_start_parser_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(F.unix_seconds(parse_visit_time(F.col("t"))).alias("s")).collect()
    for text, row in zip(texts, rows):
        assert row.s == expected_start(text), text


@pytest.mark.parametrize("behind", ["]}", "],[{\"a\":1}", "}", ",{\"hits\":5}", ",\"a\":1", " x", "],[", "]"])
def test_text_behind_an_object_spoils_it(spark, behind):
    rows = spark.createDataFrame([('{"hits":4,"browser":"B"}',), ('{"hits":4,"browser":"B"}' + behind,)], "t string")
    read = rows.select(parse_totals("t")["hits"], parse_totals_lenient("t")["hits"], parse_device("t")["browser"]).collect()
    assert [tuple(row) for row in read] == [(4, 4, "B"), (None, None, None)]
