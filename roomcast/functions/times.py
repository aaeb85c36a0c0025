"""Booking time ranges such as ``09.00-12.00 น.``.

Clock values are decimal numbers (``08.30`` is 8.3, not half past eight as a
fraction), an end before the start means the booking runs past midnight, and
the duration is the ceiling of the difference computed in binary doubles, so
``07.30-08.30`` lasts 2 hours. Every rule is a built-in expression, so the
parse stays inside whole-stage code generation. Intermediate values are
separate columns so that each regular expression runs once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.functions.text import thai_to_ascii_digits, utrim

# A plain decimal number: digits with an optional fraction, or a bare fraction.
PLAIN_DECIMAL = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Day periods, tested in this order; bounds are inclusive.
MORNING, AFTERNOON, NIGHT, ALL_DAY = "Morning", "Afternoon", "Night", "All Day"

TIME_COLUMNS = ["duration_hours", "start_time", "end_time"]


def _clock_text(part: Column) -> Column:
    """A range part with outer white space and trailing dots removed and Thai digits read as ASCII."""
    return thai_to_ascii_digits(F.regexp_replace(utrim(part), r"\.+$", ""))


def add_time_range(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``duration_hours``, ``start_time``, ``end_time`` and ``event_period`` parsed from ``text_col``.

    Remove every ``น.``, then every ``น``, trim, and split on the ASCII hyphen.
    Unless there are exactly two parts that both read as plain decimal numbers,
    all four outputs are null.
    """
    stripped = utrim(F.replace(F.replace(F.col(text_col), F.lit("น."), F.lit("")), F.lit("น"), F.lit("")))
    parts = F.split(stripped, "-", -1)
    staged = df.withColumns({
        "_tr_n": F.size(parts),
        "_tr_a": _clock_text(F.get(parts, 0)),
        "_tr_b": _clock_text(F.get(parts, 1)),
    })
    ok = (F.col("_tr_n") == 2) & F.col("_tr_a").rlike(PLAIN_DECIMAL) & F.col("_tr_b").rlike(PLAIN_DECIMAL)
    staged = staged.withColumns({
        "start_time": F.when(ok, F.col("_tr_a").try_cast("double")),
        "_tr_end": F.when(ok, F.col("_tr_b").try_cast("double")),
    })
    start, raw_end = F.col("start_time"), F.col("_tr_end")
    staged = staged.withColumns({"end_time": F.when(raw_end < start, raw_end + F.lit(24.0)).otherwise(raw_end)})
    end = F.col("end_time")
    return staged.withColumns({
        "duration_hours": F.ceil(end - start).cast("double"),
        "event_period": day_period(start, end),
    }).drop("_tr_n", "_tr_a", "_tr_b", "_tr_end")


def day_period(start: Column, end: Column) -> Column:
    """Bucket a (start, end) pair into Morning, Afternoon, Night or All Day (null when unknown)."""
    return (
        F.when(start.isNull() | end.isNull(), F.lit(None).cast("string"))
        .when(start.between(8.0, 13.0) & end.between(8.3, 13.0), MORNING)
        .when(start.between(13.0, 18.0) & end.between(13.0, 18.0), AFTERNOON)
        .when(start.between(18.0, 24.0) & end.between(18.0, 24.0), NIGHT)
        .otherwise(ALL_DAY)
    )
