import json
import random
from datetime import date, datetime

import pytest

from table_helpers import data_dirs, duck, rows_of, sql_rows
from roomcast.operators.assignment import assign_in_order
from roomcast.operators.overlaps import overlap_counts
from roomcast.plans import cleaning, recommend, schedule, schedule_sql

# Made-up clock ranges: touching, nested, equal, without duration, past midnight and with an end before the start.
RANGES = [(9.0, 12.0), (12.0, 13.0), (9.0, 12.0), (10.0, 11.0), (11.0, 11.0), (11.0, 11.0), (12.0, 12.0), (22.0, 26.0),
          (0.0, 24.0), (99.0, 36.0), (13.0, 13.3), (None, 10.0)]


def test_counts_equal_all_pairs(spark):
    rows = [(room, a, b) for room in ("x", "y", None) for a, b in RANGES[: None if room == "x" else 5]]
    table = spark.createDataFrame(rows, "room string, start_time double, end_time double")
    expected = {}
    for room, a, b in rows:
        n = sum(r == room and c is not None and c < b and a < d for r, c, d in rows) if room and a is not None else 0
        if n:
            expected[room, a, b] = n
    assert {(r.room, r.start_time, r.end_time): r.overlaps for r in overlap_counts(table, table, ["room"]).collect()} == expected
    assert overlap_counts(table, table.limit(0), ["room"]).collect() == []


@pytest.mark.parametrize("data_dir", data_dirs())
def test_conflicts_equal_all_pairs_of_bookings(spark, data_dir):
    found = schedule.booking_conflicts(spark, data_dir)
    assert rows_of(found) == sql_rows(duck(data_dir), schedule_sql.BOOKING_CONFLICTS_SQL, found.columns)


@pytest.mark.parametrize("data_dir", data_dirs())
def test_availability_equals_trying_every_booking(spark, data_dir):
    mapping = json.loads(spark.read.parquet(f"{data_dir}/room_configs.parquet").where(
        "config_name = 'room-mapping.json'").orderBy("updated_at", ascending=False).first().body)["model_to_actual_mapping"]
    bookings = {}
    for b in cleaning.clean_bookings(spark, data_dir).collect():
        bookings.setdefault((mapping.get(b.room, b.room), b.date), []).append((b.start_time, b.end_time))
    slots = {s.request_key: s for s in schedule.request_slots(spark, data_dir).collect()}
    expected = {}
    for r in recommend.recommend_rooms(spark, data_dir).collect():
        s = slots.get(r.request_key)
        day, start, end = (s.use_date, s.start_time, s.end_time) if s else (None, None, None)
        n = None if None in (day, start, end) else sum(a < end and start < b for a, b in bookings.get((r.room_name, day), []))
        expected[r.request_key, r.rank] = (r.room_name, day, start, end, n, None if n is None else n > 0)
    found = schedule.room_availability(spark, data_dir).collect()
    assert len(found) == len(expected)
    assert {(r.request_key, r.rank): tuple(r)[2:] for r in found} == expected


def served_one_by_one(requests, taken):
    """Rooms of requests (key, day, start, end, rooms), which come in order of arrival."""
    got = {}
    for key, day, start, end, rooms in requests:
        for room in rooms:
            ranges = taken.setdefault((room, day), [])
            if not any(a < end and start < b for a, b in ranges):
                ranges.append((start, end))
                got[key] = room
                break
    return got


def test_assignment_equals_serving_one_by_one(spark):
    rng = random.Random(3)
    day = [date(2026, 1, d) for d in (1, 2, 3)]
    # One busy day with many equal requests, made up for the test.
    requests = [(key, datetime(2025, 12, 1, 0, rng.randrange(60)), day[min(2, rng.randrange(9))], *rng.choice(RANGES[:-1]),
                 rng.choice([[2, 1, 3], [1], [3, 2]])) for key in range(400)]
    booked = [(day[0], 9.0, 10.3, 1), (day[2], 10.0, 12.0, 2), (day[2], 10.0, 12.0, 2)]
    table = spark.createDataFrame(requests, "request_key long, received_at timestamp, use_date date, start_time double, "
                                            "end_time double, rooms array<int>").repartition(5)
    bookings = spark.createDataFrame(booked, "use_date date, start_time double, end_time double, catalog_pos int")
    taken = {}
    for d, a, b, room in booked:
        taken.setdefault((room, d), []).append((a, b))
    ordered = [(r[0], *r[2:]) for r in sorted(requests, key=lambda r: (r[1], r[0]))]
    found = assign_in_order(table, bookings, 3).collect()
    assert {r.request_key: r.catalog_pos for r in found} == served_one_by_one(ordered, taken)
    assert assign_in_order(table.limit(0), bookings, 3).collect() == []


@pytest.mark.parametrize("data_dir", data_dirs())
def test_every_valid_request_has_an_outcome(spark, data_dir):
    found = schedule.assign_rooms(spark, data_dir).collect()
    valid = recommend.request_validation(spark, data_dir).where("valid").count()
    assert len(found) == len({r.request_key for r in found}) == valid
    unserviceable = {r.request_key for r in recommend.unserviceable_requests(spark, data_dir).collect()}
    for r in found:
        no_slot = None in (r.use_date, r.start_time, r.end_time)
        assert (r.outcome == "no_slot") == no_slot
        assert (r.outcome == "no_fit") == (not no_slot and r.request_key in unserviceable)
        assert (r.outcome == "assigned") == (r.room_name is not None) == (r.catalog_pos is not None)
