"""Canonical room labels and their fixed price and capacity.

Raw room cells are free text (``317 บน``, ``อยุธยา - อาเซียน``). The text is
reduced to word characters and Thai letters, lower-cased, and the first rule
whose substrings all occur gives the label. The rule list is data; the SQL
expression is generated from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.functions.text import sql_map, sql_string

# Ordered labelling rules: (alternatives, label). A rule matches when every
# substring of any one alternative occurs in the cleaned text.
ROOM_RULES: list[tuple[list[list[str]], str]] = [
    ([["ห้องประชุมสนอ"]], "ห้องประชุม สนอ."),
    ([["หอประชุม"]], "หอประชุม"),
    ([["อยุธยา", "อาเซียน"]], "อยุธยา-อาเซียน"),
    ([["อยุธยา", "ฮอลันดา"]], "อยุธยา-ฮอลันดา"),
    ([["อยุธยา", "โปรตุเกส"]], "อยุธยา-โปรตุเกส"),
    ([["317", "บน", "ล่าง"]], "ห้องประชุม 317"),
    ([["317", "บน"]], "ห้องประชุม 317 บน"),
    ([["317", "ล่าง"]], "ห้องประชุม 317 ล่าง"),
    ([["317"]], "ห้องประชุม 317"),
    ([["ห้องประชุม1"]], "ห้องประชุม 1"),
    ([["ห้องประชุม2"]], "ห้องประชุม 2"),
    ([["70ล้าน"], ["พลูหลวง"]], "ห้องประชุมบ้านพลูหลวง"),
    ([["โรงอาหารเก่า"]], "โรงยิม"),
    ([["สนามหญ้าอาคาร2"]], "สนามฟุตบอล"),
]

# Hourly price and seat capacity per canonical label (label: price, seats).
# The gym label (โรงยิม) is deliberately absent: it has no price.
ROOM_ATTRIBUTES: dict[str, tuple[int, int]] = {
    "ห้องประชุม สนอ.": (2300, 400),
    "หอประชุม": (2500, 700),
    "อยุธยา-อาเซียน": (1000, 30),
    "อยุธยา-ฮอลันดา": (200, 8),
    "อยุธยา-โปรตุเกส": (250, 12),
    "ห้องประชุม 317": (1000, 300),
    "ห้องประชุม 317 บน": (1000, 180),
    "ห้องประชุม 317 ล่าง": (1000, 120),
    "ห้องประชุม 1": (400, 20),
    "ห้องประชุม 2": (650, 80),
    "ห้องประชุมบ้านพลูหลวง": (650, 80),
    "สนามฟุตบอล": (3000, 1300),
}

# Characters kept by the cleaning step: letters, digits, underscore and the Thai block ก..๙.
_DROPPED_CHARACTERS = r"[^\p{L}\p{N}_\x{0E01}-\x{0E59}]"


def clean_room_text(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, _DROPPED_CHARACTERS, ""))


def label_rule_sql(cleaned: str) -> str:
    """The rule list as one SQL CASE expression over the cleaned-text column named ``cleaned``."""
    branches = []
    for alternatives, label in ROOM_RULES:
        conds = [
            "(" + " AND ".join(f"contains(`{cleaned}`, {sql_string(sub)})" for sub in subs) + ")"
            for subs in alternatives
        ]
        branches.append(f"WHEN {' OR '.join(conds)} THEN {sql_string(label)}")
    return "CASE " + " ".join(branches) + " END"


def add_room_label(df: DataFrame, text_col: str, out_col: str = "room") -> DataFrame:
    """Add ``out_col``, the canonical label of ``text_col`` (the cleaned text is computed once)."""
    return (
        df.withColumns({"_rl_clean": clean_room_text(F.col(text_col))})
        .withColumns({out_col: F.expr(label_rule_sql("_rl_clean"))})
        .drop("_rl_clean")
    )


def _attribute_map(position: int) -> str:
    return sql_map([(label, values[position]) for label, values in ROOM_ATTRIBUTES.items()])


def room_price(label_col: str) -> Column:
    return F.expr(f"CAST(try_element_at({_attribute_map(0)}, `{label_col}`) AS INT)")


def room_seats(label_col: str) -> Column:
    return F.expr(f"CAST(try_element_at({_attribute_map(1)}, `{label_col}`) AS INT)")
