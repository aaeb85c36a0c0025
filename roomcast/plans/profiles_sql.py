"""DuckDB statements for the exact profiles, over the clean bookings statement."""

from roomcast.plans.cleaning_sql import CLEAN_BOOKINGS_SQL, LABELLED_ROWS_SQL

_CB = f"WITH clean_bookings AS ({CLEAN_BOOKINGS_SQL})"

ROOM_FREQUENCIES_SQL = f"{_CB} SELECT room, count(*) AS bookings FROM clean_bookings GROUP BY room"
PERIOD_FREQUENCIES_SQL = f"{_CB} SELECT event_period, count(*) AS bookings FROM clean_bookings GROUP BY event_period"
DURATION_FREQUENCIES_SQL = (
    f"{_CB} SELECT duration_hours, count(*) AS bookings FROM clean_bookings GROUP BY duration_hours"
)
DATASET_SUMMARY_SQL = f"""{_CB}
SELECT count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT room) AS rooms, count(DISTINCT department) AS departments
FROM clean_bookings"""
DISTINCT_DEPARTMENTS_SQL = f"{_CB} SELECT DISTINCT department FROM clean_bookings"
DEPARTMENT_ROOM_USAGE_SQL = f"""{_CB}
SELECT department, room, count(*) AS bookings, sum(duration_hours) AS hours FROM clean_bookings GROUP BY ALL"""
MONTHLY_ROOM_USAGE_SQL = f"""{_CB}
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, room,
       count(*) AS bookings, sum(duration_hours) AS hours
FROM clean_bookings GROUP BY ALL"""
YEARLY_PERIOD_MIX_SQL = f"""{_CB}
SELECT CAST(year(date) AS INTEGER) AS year, event_period, count(*) AS bookings,
       count(*) / sum(count(*)) OVER (PARTITION BY year(date)) AS share
FROM clean_bookings GROUP BY year(date), event_period"""
NUMERIC_PROFILE_SQL = f"""{_CB}
SELECT 'duration_hours' AS "column", count(duration_hours) AS rows, min(duration_hours) AS min_value,
       max(duration_hours) AS max_value, avg(duration_hours) AS mean, stddev_pop(duration_hours) AS stddev
FROM clean_bookings
UNION ALL SELECT 'start_time', count(start_time), min(start_time), max(start_time), avg(start_time),
       stddev_pop(start_time) FROM clean_bookings
UNION ALL SELECT 'end_time', count(end_time), min(end_time), max(end_time), avg(end_time),
       stddev_pop(end_time) FROM clean_bookings
UNION ALL SELECT 'price', count(price), min(price)::DOUBLE, max(price)::DOUBLE, avg(price),
       stddev_pop(price) FROM clean_bookings
UNION ALL SELECT 'seats', count(seats), min(seats)::DOUBLE, max(seats)::DOUBLE, avg(seats),
       stddev_pop(seats) FROM clean_bookings"""
TOP_DEPARTMENTS_SQL = f"""{_CB}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, department) AS INTEGER) AS rank, department,
       count(*) AS bookings
FROM clean_bookings GROUP BY department ORDER BY rank LIMIT 10"""
DUPLICATE_BOOKINGS_SQL = f"""{_CB}
SELECT department, duration_hours, start_time, end_time, event_period, date, room, price, seats,
       count(*) AS copies, min(row_id) AS first_row_id
FROM clean_bookings GROUP BY ALL HAVING count(*) >= 2"""
LATE_ENTRIES_SQL = f"""
SELECT row_id, manifest_id, year_label, date, CAST(year(date) + 543 AS INTEGER) AS year_be
FROM ({LABELLED_ROWS_SQL})
WHERE reason IS NULL
  AND NOT list_contains(list_transform(string_split(year_label, '_'), lambda y: TRY_CAST(y AS INTEGER)),
                        CAST(year(date) + 543 AS INTEGER))"""
