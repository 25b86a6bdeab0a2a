"""Generated inputs: the column expressions against plain-Python statements of the same rules.

Each property builds one DataFrame from a batch of generated strings, so a
handful of Spark jobs cover thousands of cases.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tradegrid.functions import columns as C
from tradegrid.sources import trade as T

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def java_split(text: str, sep: str) -> list[str]:
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts if text != "" else [""]


def valid_trade_line(line: str) -> bool:
    if line.startswith("column_1"):
        return False
    f = java_split(line, ";")
    return len(f) >= 9 and all(DECIMAL.fullmatch(f[i].strip(" ")) for i in (7, 8))


field = st.text(alphabet="01a .;-+eE", max_size=5)
number = st.from_regex(r"\A ?[+-]?([0-9]{1,3}(\.[0-9]{0,2})?|\.[0-9]{1,2})([eE][+-]?[0-9])? ?\Z")
line = st.one_of(
    st.lists(st.one_of(field, number), min_size=0, max_size=12).map(";".join),
    st.tuples(st.lists(field, min_size=7, max_size=7), number, number, st.lists(field, max_size=3)).map(
        lambda t: ";".join([*t[0], t[1], t[2], *t[3]])
    ),
    st.just("column_1;x;x;x;x;x;x;1;1"),
    st.just("Column_1;x;x;x;x;x;x;1;1"),
)
FAST = settings(max_examples=4, deadline=None)


@FAST
@given(st.lists(line, min_size=50, max_size=300))
def test_one_pattern_equals_the_split_rule(spark, lines):
    df = spark.createDataFrame([(t,) for t in lines], "line string")
    got = [r[0] for r in df.select(T.valid_condition()).collect()]
    assert got == [valid_trade_line(t) for t in lines]


@FAST
@given(st.lists(st.text(alphabet=",ab ", max_size=8), min_size=50, max_size=200))
def test_split_fields_is_string_split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(C.split_fields("s", ",")).collect()]
    want = [[] if t and set(t) == {","} else java_split(t, ",") for t in texts]
    assert got == want


@FAST
@given(st.lists(st.one_of(number, st.text(alphabet="0123456789.eE+- ,na", max_size=6)), min_size=50, max_size=200))
def test_decimal_test_and_value(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(C.is_decimal("s"), C.parse_measure("s")).collect()
    for t, (ok, value) in zip(texts, rows, strict=True):
        want = bool(DECIMAL.fullmatch(t.strip(" ")))
        assert ok == want, t
        assert (value == float(t.strip(" "))) if want else value is None


@FAST
@given(st.lists(st.tuples(st.text(alphabet="0123456789 -", max_size=5), st.text(alphabet="0123456789 -", max_size=3)), min_size=50, max_size=200))
def test_calendar_month(spark, pairs):
    df = spark.createDataFrame(pairs, "y string, m string")
    got = [r[0] for r in df.select(C.calendar_month("y", "m")).collect()]
    for (y, m), g in zip(pairs, got, strict=True):
        ok = re.fullmatch("[0-9]{1,9}", y) and re.fullmatch("[0-9]{1,9}", m) and 1 <= int(m) <= 12 and 1 <= int(y) <= 9999
        assert g == (dt.date(int(y), int(m), 1) if ok else None), (y, m)


@FAST
@given(st.lists(st.from_regex(r"\A[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?\Z"), min_size=50, max_size=200))
def test_minute_parts(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    p = C.minute_parts("t")
    rows = df.select(p["minute"].alias("m"), p["seconds"].alias("s")).collect()
    for t, r in zip(texts, rows, strict=True):
        parts = [int(x) for x in re.split("[-: ]", t)]
        try:
            want = dt.datetime(*parts[:5]) if parts[0] >= 1 else None
        except ValueError:
            want = None
        assert r.m == want, t
        assert r.s == (parts[5] if len(parts) > 5 else 0)
