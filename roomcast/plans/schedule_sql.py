"""DuckDB statement for the booking conflicts, which compares all pairs of bookings."""

from roomcast.plans.cleaning_sql import CLEAN_BOOKINGS_SQL

BOOKING_CONFLICTS_SQL = f"""
WITH b AS ({CLEAN_BOOKINGS_SQL})
SELECT x.row_id, x.manifest_id, x.room, x.date, x.start_time, x.end_time, x.department, count(*) AS clashes,
       count(*) FILTER (WHERE (x.department, x.duration_hours, x.start_time, x.end_time, x.event_period, x.price, x.seats)
                            = (y.department, y.duration_hours, y.start_time, y.end_time, y.event_period, y.price, y.seats)) AS repeats
FROM b AS x JOIN b AS y ON x.room = y.room AND x.date = y.date
 AND x.start_time < y.end_time AND y.start_time < x.end_time
 AND (x.row_id, x.manifest_id) <> (y.row_id, y.manifest_id)
GROUP BY ALL
"""
