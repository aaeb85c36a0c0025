"""Counting bookings that overlap a time slot in the same place on the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE = ["start_time", "end_time"]


def overlap_counts(slots: DataFrame, booked: DataFrame, place: list[str]) -> DataFrame:
    """How many rows of ``booked`` overlap each distinct slot, as ``place``, start_time, end_time and overlaps.

    Both tables have the columns ``place`` (a room and a day, for example),
    start_time and end_time. Two ranges overlap when each starts before the
    other ends, so touching ranges don't. Slots that overlap nothing and rows
    with a null are left out. Rows are folded to distinct clock ranges before
    they meet, so the work in a place depends on how many ranges its day has,
    not on how often each is booked or asked for.
    """
    taken = booked.groupBy(*place, *RANGE).agg(F.count("*").alias("n")).withColumnsRenamed(
        {"start_time": "taken_from", "end_time": "taken_to"})
    met = slots.select(*place, *RANGE).distinct().join(taken, place).where("taken_from < end_time and start_time < taken_to")
    return met.groupBy(*place, *RANGE).agg(F.sum("n").alias("overlaps"))
