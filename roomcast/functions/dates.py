"""Thai Buddhist-era date-of-use texts such as ``5 ม.ค. 57`` or ``15 มกราคม 2560``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.functions.text import sql_map, thai_to_ascii_digits, utrim

# Thai month names with dots removed, January first: abbreviations, then full names.
MONTH_ABBREVIATIONS = ["มค", "กพ", "มีค", "เมย", "พค", "มิย", "กค", "สค", "กย", "ตค", "พย", "ธค"]
MONTH_NAMES = [
    "มกราคม", "กุมภาพันธ์", "มีนาคม", "เมษายน", "พฤษภาคม", "มิถุนายน",
    "กรกฎาคม", "สิงหาคม", "กันยายน", "ตุลาคม", "พฤศจิกายน", "ธันวาคม",
]
BUDDHIST_ERA_OFFSET = 543
TWO_DIGIT_YEAR_BASE = 2500

# Day, a run of non-digits (the month), then a 2-4 digit year; trailing text is ignored.
DATE_PREFIX = r"^([0-9]{1,2})([^0-9]+)([0-9]{2,4})"


def month_lookup() -> Column:
    """Literal map from month text to month number."""
    pairs = [(name, number) for names in (MONTH_ABBREVIATIONS, MONTH_NAMES) for number, name in enumerate(names, 1)]
    return F.expr(sql_map(pairs))


def add_thai_date(df: DataFrame, text_col: str, out_col: str = "date") -> DataFrame:
    """Add ``out_col``: the date of a Thai text, null when it does not match or the day does not exist.

    Trim, delete ASCII dots and spaces, read Thai digits, match day / month
    text / year at the start; a year below 100 gains 2500, then 543 is
    subtracted.
    """
    cleaned = thai_to_ascii_digits(F.regexp_replace(utrim(F.col(text_col)), r"[. ]", ""))
    staged = df.withColumns({"_td_text": cleaned})
    t = F.col("_td_text")
    raw = F.regexp_extract(t, DATE_PREFIX, 3).try_cast("int")
    staged = staged.withColumns({
        "_td_ok": t.rlike(DATE_PREFIX),
        "_td_day": F.regexp_extract(t, DATE_PREFIX, 1).try_cast("int"),
        "_td_month": F.try_element_at(month_lookup(), F.regexp_extract(t, DATE_PREFIX, 2)),
        "_td_year": F.when(raw < 100, raw + TWO_DIGIT_YEAR_BASE).otherwise(raw) - BUDDHIST_ERA_OFFSET,
    })
    ts = F.try_make_timestamp_ntz(F.col("_td_year"), F.col("_td_month"), F.col("_td_day"), F.lit(0), F.lit(0), F.lit(0))
    valid = F.col("_td_ok") & F.col("_td_month").isNotNull() & F.col("_td_year").between(1, 9999)
    return staged.withColumns({out_col: F.when(valid, ts.cast("date"))}).drop(
        "_td_text", "_td_ok", "_td_day", "_td_month", "_td_year"
    )
