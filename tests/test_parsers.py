"""Edge cases of the column parsers, on rows built here (including odd ones)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roomcast.functions.dates import add_thai_date
from roomcast.functions.requests import canonical_period, fit_score, request_id, round_half_even_exact
from roomcast.functions.rooms import add_room_label, room_price, room_seats
from roomcast.functions.text import is_blank, utrim
from roomcast.functions.times import add_time_range

TIME_CASES = [
    ("09.00-12.00 น.", 3.0, 9.0, 12.0, "Morning"),
    ("9.00.-12.00.", 3.0, 9.0, 12.0, "Morning"),
    ("๙.๐๐-๑๒.๐๐", 3.0, 9.0, 12.0, "Morning"),
    ("08.30 - 16.30น", 8.0, 8.3, 16.3, "All Day"),
    ("13.00-16.30", 4.0, 13.0, 16.3, "Afternoon"),
    ("18.00-22.00 น.", 4.0, 18.0, 22.0, "Night"),
    ("18.00-00.00", 6.0, 18.0, 24.0, "Night"),
    ("22.00-01.00", 3.0, 22.0, 25.0, "All Day"),
    ("13.00-13.00", 0.0, 13.0, 13.0, "Morning"),
    ("18.00-18.00", 0.0, 18.0, 18.0, "Afternoon"),
    ("07.30-08.30", 2.0, 7.3, 8.3, "All Day"),
    ("08.00-08.15", 1.0, 8.0, 8.15, "All Day"),
    ("17.00-19.00", 2.0, 17.0, 19.0, "All Day"),
    (" 09.00-12.00　", 3.0, 9.0, 12.0, "Morning"),
    ("9:00-12:00", None, None, None, None),
    ("09.00–12.00", None, None, None, None),
    ("9-12-13", None, None, None, None),
    ("9-", None, None, None, None),
    ("ทั้งวัน", None, None, None, None),
    ("nan-12", None, None, None, None),
    (None, None, None, None, None),
]


def test_time_ranges(spark):
    df = spark.createDataFrame([(i, t[0]) for i, t in enumerate(TIME_CASES)], "i int, t string")
    got = {r["i"]: r for r in add_time_range(df, "t").collect()}
    for i, (_, dur, start, end, period) in enumerate(TIME_CASES):
        r = got[i]
        assert (r["duration_hours"], r["event_period"]) == (dur, period), TIME_CASES[i]
        assert r["start_time"] == start and r["end_time"] == (end if end is None else pytest.approx(end))


DATE_CASES = [
    ("5 ม.ค. 57", dt.date(2014, 1, 5)),
    ("๕ ม.ค. ๕๗", dt.date(2014, 1, 5)),
    ("5 ม.ค. 57 (เช้า)", dt.date(2014, 1, 5)),
    ("15 มกราคม 2560", dt.date(2017, 1, 15)),
    ("1มี.ค.68", dt.date(2025, 3, 1)),
    ("29 ก.พ. 59", dt.date(2016, 2, 29)),
    ("  12 ธ.ค. 2561  ", dt.date(2018, 12, 12)),
    ("15-16 ม.ค. 57", None),
    ("5/1/57", None),
    ("2014-01-05 00:00:00", None),
    ("5 ม.ค.", None),
    ("31 ก.พ. 57", None),
    ("5 มกรา 57", None),
    ("5 ม.ค. 200", None),
    (None, None),
]


def test_thai_dates(spark):
    df = spark.createDataFrame([(i, t[0]) for i, t in enumerate(DATE_CASES)], "i int, t string")
    got = {r["i"]: r["d"] for r in add_thai_date(df, "t", "d").collect()}
    for i, (text, expected) in enumerate(DATE_CASES):
        assert got[i] == expected, text


ROOM_CASES = [
    ("ห้องประชุม สนอ.", "ห้องประชุม สนอ.", 2300, 400),
    ("หอประชุม 1", "หอประชุม", 2500, 700),
    ("อยุธยา - อาเซียน", "อยุธยา-อาเซียน", 1000, 30),
    ("317 บน", "ห้องประชุม 317 บน", 1000, 180),
    ("317 บน-ล่าง", "ห้องประชุม 317", 1000, 300),
    ("317.0", "ห้องประชุม 317", 1000, 300),
    ("ห้องประชุม  1/2", "ห้องประชุม 1", 400, 20),
    ("ห้องประชุม 2", "ห้องประชุม 2", 650, 80),
    ("ตึก 70 ล้าน", "ห้องประชุมบ้านพลูหลวง", 650, 80),
    ("ตึก ๗๐ ล้าน", None, None, None),
    ("โรงอาหารเก่า", "โรงยิม", None, None),
    ("สนามหญ้า อาคาร2", "สนามฟุตบอล", 3000, 1300),
    ("ห้องประชุม 31120", None, None, None),
    ("สนามฟุตบอล", None, None, None),
    ("/", None, None, None),
    (None, None, None, None),
]


def test_room_labels(spark):
    df = spark.createDataFrame([(i, t[0]) for i, t in enumerate(ROOM_CASES)], "i int, t string")
    out = add_room_label(df, "t", "label").withColumns({"p": room_price("label"), "s": room_seats("label")})
    got = {r["i"]: (r["label"], r["p"], r["s"]) for r in out.collect()}
    for i, (text, label, price, seats) in enumerate(ROOM_CASES):
        assert got[i] == (label, price, seats), text


def test_period_words_and_trim(spark):
    words = [("  บ่าย ", "Afternoon"), ("allday", "All Day"), ("\tnight ", "Night"), ("MORNING", None),
             ("All day", None), ("", None), (None, None), ("ค่ำ", "Night")]
    df = spark.createDataFrame(words, "w string, expected string")
    for r in df.select(canonical_period(F.col("w")).alias("p"), "expected").collect():
        assert r["p"] == r["expected"]
    row = spark.createDataFrame([("  a  b 　",)], "s string").select(
        utrim(F.col("s")).alias("t"), is_blank(F.lit("  \t")).alias("b")
    ).first()
    assert row["t"] == "a  b" and row["b"] is True


FIT_CASES = [  # seats, min, max, unrounded, rounded
    (50, 40, 80, 0.875, 0.875),
    (30, 15, 30, 0.5, 0.5),
    (8, 1, 12, 1 - 7 / 12, 0.417),
    (35, 35, 80, 1.0, 1.0),
    (35, 30, 80, 0.9375, 0.938),
    (8, 5, 80, 1 - 3 / 80, 0.963),
    (20, 5, 80, 1 - 15 / 80, 0.812),
    (701, 200, 700, 0.0, 0.0),
    (10, 0, 10, 0.0, 0.0),
]


def test_fit_score_rounding(spark):
    df = spark.createDataFrame([c[:3] for c in FIT_CASES], "s int, lo int, hi int")
    out = df.select(fit_score(F.col("s"), F.col("lo"), F.col("hi")).alias("f")).select(
        "f", round_half_even_exact(F.col("f")).alias("r")
    )
    for (s, lo, hi, f, r), row in zip(FIT_CASES, out.collect()):
        assert row["f"] == pytest.approx(f, abs=1e-15), (s, lo, hi)
        assert row["r"] == r, (s, lo, hi)


def test_request_id_is_stable_hex(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long")
    ids = [r[0] for r in df.select(request_id(F.col("k"))).collect()]
    assert ids[0] == ids[1] != ids[2]
    for x in ids[:3]:
        assert len(x) == 12 and x.startswith("req-") and all(c in "0123456789abcdef" for c in x[4:])
