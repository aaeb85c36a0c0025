"""Rules applied to room requests: period words, capacity fit, rounding and ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomcast.functions.text import sql_map, utrim

# Accepted period words (Thai and English, case-sensitive) and the canonical period each one means.
PERIOD_WORDS: dict[str, str] = {
    "เช้า": "Morning",
    "morning": "Morning",
    "Morning": "Morning",
    "บ่าย": "Afternoon",
    "afternoon": "Afternoon",
    "Afternoon": "Afternoon",
    "ทั้งวัน": "All Day",
    "all day": "All Day",
    "allday": "All Day",
    "All Day": "All Day",
    "กลางคืน": "Night",
    "ค่ำ": "Night",
    "night": "Night",
    "Night": "Night",
}

REQUEST_ID_PREFIX = "req-"
REQUEST_ID_HEX_DIGITS = 8


def canonical_period(word: Column) -> Column:
    """Canonical period of a request's period word after trimming outer white space; null if unknown."""
    return F.try_element_at(F.expr(sql_map(list(PERIOD_WORDS.items()))), utrim(word))


def fit_score(seats: Column, capacity_min: Column, capacity_max: Column) -> Column:
    """Capacity fit: ``1 - |seats - min| / max`` inside ``[min, max]``, else 0.0 (double arithmetic)."""
    inside = seats.between(capacity_min, capacity_max)
    score = F.lit(1.0) - F.try_divide(
        F.abs(seats.cast("double") - capacity_min.cast("double")), capacity_max.cast("double")
    )
    return F.when(inside, score).otherwise(F.lit(0.0))


def round_half_even_exact(x: Column, places: int = 3) -> Column:
    """Round a double to ``places`` decimals from its exact binary value, exact ties to even.

    ``format_number`` formats the exact binary expansion with half-even rounding;
    ``round``/``bround`` first turn the double into a short decimal and so round
    values such as ``1 - 3/80`` the wrong way.
    """
    return F.regexp_replace(F.format_number(x, places), ",", "").cast("double")


def request_id(request_key: Column) -> Column:
    """Stable display id ``req-xxxxxxxx`` derived from the request key only (never a join key)."""
    digest = F.sha2(request_key.cast("string"), 256)
    return F.concat(F.lit(REQUEST_ID_PREFIX), F.substring(digest, 1, REQUEST_ID_HEX_DIGITS))
