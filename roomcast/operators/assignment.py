"""Giving each request the first room that is still free, in order of arrival."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = ["received_at", "request_key"]


def _first_free(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Go through days of bookings and requests in order, keeping only the ranges taken on the day at hand."""
    day, taken = None, {}
    for rows in batches:
        assigned = []
        for use_date, is_request, key, start, end, rooms in zip(*[rows[c] for c in rows.columns]):
            if use_date != day:
                day, taken = use_date, defaultdict(set)
            free = (r for r in rooms if not (is_request and any(a < end and start < b for a, b in taken[r])))
            room = next(free, None)
            if room is not None:
                taken[room].add((start, end))
                if is_request:
                    assigned.append((key, room))
        yield pd.DataFrame(assigned, columns=["request_key", "catalog_pos"])


def assign_in_order(requests: DataFrame, booked: DataFrame, n_rooms: int) -> DataFrame:
    """The rooms that requests get when they are served one after the other, as (request_key, catalog_pos).

    ``requests`` has request_key, received_at, use_date, start_time, end_time
    and rooms (catalog positions, the best first); ``booked`` has use_date,
    start_time, end_time and catalog_pos. Neither holds nulls. Requests are
    served by received_at, then request_key. A room is free when no booking
    and no earlier assignment of the day overlaps the range. Requests that get
    none are left out.

    Of requests for the same range with the same rooms, those after the first
    ``n_rooms`` can't get one, so a task sees at most that many of each kind of
    a day. Requests without duration don't exclude each other; all of them pass.
    """
    same = Window.partitionBy("use_date", "start_time", "end_time", "rooms").orderBy(*ORDER)
    lasting = requests.where("start_time < end_time").withColumn("place", F.row_number().over(same)).where(
        F.col("place") <= n_rooms).drop("place")
    chosen = lasting.unionByName(requests.where("start_time >= end_time"))
    columns = ["use_date", "is_request", "request_key", "start_time", "end_time", "rooms"]
    asked = chosen.withColumn("is_request", F.lit(True)).select(*columns, "received_at")
    taken = booked.select("use_date", "start_time", "end_time", "catalog_pos").distinct().select(
        "use_date", F.lit(False).alias("is_request"), F.lit(0).cast("long").alias("request_key"), "start_time", "end_time",
        F.array("catalog_pos").alias("rooms"), F.lit(None).cast("timestamp").alias("received_at"))
    days = taken.unionByName(asked).repartition("use_date").sortWithinPartitions("use_date", "is_request", *ORDER)
    return days.select(*columns).mapInPandas(_first_free, "request_key long, catalog_pos int")
