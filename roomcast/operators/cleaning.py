"""Turn aligned sheet rows into typed bookings.

Everything here is a narrow transformation of the rows produced by
``roomcast.sources.sheets.data_rows``: array lookups for the fields, the
parsers of ``roomcast.functions`` and literal-map lookups for room
attributes. No shuffle happens after the (broadcast) header join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.functions.dates import add_thai_date
from roomcast.functions.rooms import add_room_label, room_price, room_seats
from roomcast.functions.text import NON_WHITESPACE_CLASS
from roomcast.functions.times import add_time_range
from roomcast.sources.sheets import cell_at

BOOKING_COLUMNS = [
    "department", "duration_hours", "start_time", "end_time", "event_period",
    "date", "room", "price", "seats",
]
CLEAN_COLUMNS = ["row_id", "manifest_id", *BOOKING_COLUMNS]


def first_room_cell(rows: DataFrame) -> DataFrame:
    """Add ``room_col``/``room_text``: the first listed room column whose cell is not blank."""
    filled = F.filter(
        F.transform(
            "room_slots",
            lambda s: F.struct(s["name"].alias("name"), F.get(F.col("cells"), s["pos"]).alias("text")),
        ),
        lambda s: s["text"].rlike(NON_WHITESPACE_CLASS),
    )
    return (
        rows.withColumns({"_first_room": F.get(filled, 0)})
        .withColumns({"room_col": F.col("_first_room.name"), "room_text": F.col("_first_room.text")})
        .drop("_first_room")
    )


def parse_rows(rows: DataFrame) -> DataFrame:
    """Parse the department, time range, date of use and first room cell of every data row."""
    fields = rows.withColumns({
        "time_text": cell_at("time_pos"),
        "department": cell_at("department_pos"),
        "date_text": cell_at("date_pos"),
    })
    parsed = add_thai_date(add_time_range(fields, "time_text"), "date_text", "date")
    return first_room_cell(parsed)


def by_source_rows(parsed: DataFrame) -> DataFrame:
    """Per-source output: rows with a time text, before room canonicalisation and the null filter."""
    return parsed.where(F.col("time_text").isNotNull()).select(
        "row_id", "manifest_id", "source_file", "sheet_index", "department", "duration_hours",
        "start_time", "end_time", "event_period", "date", "room_text",
    )


def label_rooms(parsed: DataFrame) -> DataFrame:
    """Add the canonical ``room`` label and its fixed ``price`` and ``seats``."""
    return add_room_label(parsed, "room_text", "room").withColumns({
        "price": room_price("room"),
        "seats": room_seats("room"),
    })


def reject_reason() -> F.Column:
    """First reason a labelled row fails cleaning, or null when it survives."""
    c = F.col
    return (
        F.when(c("time_text").isNull(), "no_time")
        .when(c("duration_hours").isNull(), "bad_time")
        .when(c("date").isNull(), "bad_date")
        .when(c("department").isNull(), "no_department")
        .when(c("room_text").isNull(), "no_room")
        .when(c("room").isNull(), "unknown_room")
        .when(c("price").isNull() | c("seats").isNull(), "no_price")
    )


LABELLED_COLUMNS = [
    "row_id", "manifest_id", "source_file", "sheet_index", "row_idx", "year_label", "time_text", "date_text",
    "room_col", "room_text", *BOOKING_COLUMNS, "reason",
]


def evaluate_once(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep ``columns``, computed exactly once per row.

    The parsed fields are long expressions. A later filter on them (``reason
    IS NULL``) would otherwise be pushed down by Catalyst with the expressions
    substituted - as far as the header join's condition, where it would run
    for every candidate pair. Filters are not pushed below a generator, so the
    values are passed through a one-element ``inline``.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in columns]))))


def labelled_rows(rows: DataFrame) -> DataFrame:
    """Parsed and labelled data rows with a ``reason`` column (null for surviving rows)."""
    return evaluate_once(label_rooms(parse_rows(rows)).withColumn("reason", reject_reason()), LABELLED_COLUMNS)


def clean(labelled: DataFrame) -> DataFrame:
    """Rows that survive cleaning, with the clean-bookings columns."""
    return labelled.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def rejects(labelled: DataFrame) -> DataFrame:
    """Rows that cleaning drops, with the first failing reason."""
    return labelled.where(F.col("reason").isNotNull()).select(
        "row_id", "manifest_id", "source_file", "sheet_index", "row_idx", "reason"
    )
