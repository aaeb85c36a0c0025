"""Random texts from the parsers' alphabet: Spark against a plain-Python statement of the rules."""

import calendar
import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roomcast.functions.dates import MONTH_ABBREVIATIONS, MONTH_NAMES, add_thai_date
from roomcast.functions.times import add_time_range

WS = "\t\n\x0b\x0c\r \x85\xa0                　"
THAI = str.maketrans("๐๑๒๓๔๕๖๗๘๙", "0123456789")


def strip_ws(s: str) -> str:
    return s.strip(WS)


def py_time(s):
    if s is None:
        return None
    parts = strip_ws(s.replace("น.", "").replace("น", "")).split("-")
    if len(parts) != 2:
        return None
    vals = []
    for p in parts:
        p = strip_ws(p).rstrip(".").translate(THAI)
        if not re.fullmatch(r"[0-9]+(\.[0-9]*)?|\.[0-9]+", p):
            return None
        vals.append(float(p))
    start, end = vals
    if end < start:
        end += 24
    return float(math.ceil(end - start)), start, end


MONTHS = {m: i + 1 for i, m in enumerate(MONTH_ABBREVIATIONS)} | {m: i + 1 for i, m in enumerate(MONTH_NAMES)}


def py_date(s):
    if s is None:
        return None
    c = re.sub(r"[. ]", "", strip_ws(s)).translate(THAI)
    m = re.match(r"([0-9]{1,2})([^0-9]+)([0-9]{2,4})", c)
    if not m or m.group(2) not in MONTHS:
        return None
    year = int(m.group(3))
    year = (year + 2500 if year < 100 else year) - 543
    day, month = int(m.group(1)), MONTHS[m.group(2)]
    if not 1 <= year <= 9999 or day < 1 or day > calendar.monthrange(year, month)[1]:
        return None
    return dt.date(year, month, day)


time_text = st.one_of(st.none(), st.text(alphabet="0123456789๐๑๙.-น:  ", max_size=14))
date_text = st.one_of(
    st.none(),
    st.builds(lambda d, m, y, tail: f"{d} {m} {y}{tail}", st.integers(0, 40), st.sampled_from(
        ["ม.ค.", "ก.พ.", "มี.ค.", "ธ.ค.", "มกราคม", "กุมภาพันธ์", "พฤศจิกายน", "ม ค", "มค.", "Jan", "/"]),
        st.integers(0, 3000), st.sampled_from(["", " (เช้า)", ".", "x"])),
    st.text(alphabet="0123456789๕๗ .มคกพ/-", max_size=12),
)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(time_text, min_size=150, max_size=150))
def test_time_parser_agrees(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    for r in add_time_range(df, "t").collect():
        want = py_time(texts[r["i"]])
        got = None if r["duration_hours"] is None else (r["duration_hours"], r["start_time"], r["end_time"])
        assert got == want, texts[r["i"]]


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(date_text, min_size=150, max_size=150))
def test_date_parser_agrees(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    for r in add_thai_date(df, "t", "d").collect():
        assert r["d"] == py_date(texts[r["i"]]), texts[r["i"]]
