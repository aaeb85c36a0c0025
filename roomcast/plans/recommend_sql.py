"""DuckDB statements that state what the recommendation queries return.

Written independently of the Spark code; the input tables are views under
their own names. ``printf('%.3f')`` rounds the exact binary value, ties to even.
"""

_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

CATALOG_ROOMS_SQL = """
WITH entries AS (
  SELECT rooms[pos] AS room, pos
  FROM (
    SELECT from_json(body, '[{"uuid":"VARCHAR","room_name":"VARCHAR","location_details":"VARCHAR",
      "capacity_min":"INTEGER","capacity_max":"INTEGER","hourly_rate":"INTEGER","notes":"VARCHAR",
      "notes1":"VARCHAR","notes2":"VARCHAR","is_bookable":"BOOLEAN"}]') AS rooms
    FROM room_configs WHERE config_name = 'meeting-rooms.json'
  ), range(1, len(rooms) + 1) AS t(pos)
),
latest AS (
  SELECT room.room_name AS room_name, CAST(min(pos) AS INTEGER) AS catalog_pos, arg_max(room, pos) AS r
  FROM entries GROUP BY room.room_name
)
SELECT catalog_pos, r.uuid AS uuid, room_name, r.location_details AS location_details,
       r.capacity_min AS capacity_min, r.capacity_max AS capacity_max, r.hourly_rate AS hourly_rate,
       r.notes AS notes, r.notes1 AS notes1, r.notes2 AS notes2, r.is_bookable AS is_bookable
FROM latest
"""

ROOM_ALIAS_ENTRIES_SQL = """
WITH doc AS (
  SELECT json_extract(body, '$.model_to_actual_mapping') AS m
  FROM room_configs WHERE config_name = 'room-mapping.json'
)
SELECT k AS label, json_extract_string(m, '$."' || k || '"') AS catalog_name
FROM doc, unnest(json_keys(m)) AS t(k)
"""

REQUEST_VALIDATION_SQL = rf"""
WITH req AS (
  SELECT DISTINCT ON (request_key) * FROM booking_requests ORDER BY request_key
),
canon AS (
  SELECT *,
    CASE regexp_replace(event_period, '^{_WS}+|{_WS}+$', '', 'g')
      WHEN 'เช้า' THEN 'Morning' WHEN 'morning' THEN 'Morning' WHEN 'Morning' THEN 'Morning'
      WHEN 'บ่าย' THEN 'Afternoon' WHEN 'afternoon' THEN 'Afternoon' WHEN 'Afternoon' THEN 'Afternoon'
      WHEN 'ทั้งวัน' THEN 'All Day' WHEN 'all day' THEN 'All Day' WHEN 'allday' THEN 'All Day'
      WHEN 'All Day' THEN 'All Day'
      WHEN 'กลางคืน' THEN 'Night' WHEN 'ค่ำ' THEN 'Night' WHEN 'night' THEN 'Night' WHEN 'Night' THEN 'Night'
    END AS period_canon
  FROM req
),
checked AS (
  SELECT *,
    list_filter([
      CASE WHEN department IS NULL THEN 'department_missing' END,
      CASE WHEN duration_hours IS NULL THEN 'duration_missing' END,
      CASE WHEN duration_hours IS NOT NULL AND (isnan(duration_hours) OR duration_hours < 0) THEN 'duration_negative' END,
      CASE WHEN event_period IS NULL OR event_period = '' THEN 'period_missing' END,
      CASE WHEN NOT (event_period IS NULL OR event_period = '') AND period_canon IS NULL THEN 'period_unknown' END,
      CASE WHEN seats IS NULL THEN 'seats_missing' END,
      CASE WHEN seats IS NOT NULL AND seats < 1 THEN 'seats_below_1' END
    ], lambda x: x IS NOT NULL) AS errors
  FROM canon
)
SELECT request_key, len(errors) = 0 AS valid, errors, department, duration_hours,
       period_canon AS event_period, seats, received_at
FROM checked
"""

_FIT_CANDIDATES_WIDE_SQL = f"""
WITH v AS (SELECT request_key, seats FROM ({REQUEST_VALIDATION_SQL}) WHERE valid),
c AS ({CATALOG_ROOMS_SQL}),
scored AS (
  SELECT v.request_key, v.seats, c.*,
         1.0 - abs(CAST(v.seats AS DOUBLE) - CAST(c.capacity_min AS DOUBLE)) / CAST(c.capacity_max AS DOUBLE) AS fit_score
  FROM v JOIN c ON v.seats BETWEEN c.capacity_min AND c.capacity_max
)
SELECT request_key, catalog_pos, room_name, fit_score, seats, uuid, location_details, capacity_min, capacity_max,
       hourly_rate
FROM scored WHERE fit_score > 0
"""

ROOM_FIT_CANDIDATES_SQL = f"""
SELECT request_key, catalog_pos, room_name, fit_score FROM ({_FIT_CANDIDATES_WIDE_SQL})
"""

RECOMMEND_ROOMS_SQL = f"""
WITH f AS ({_FIT_CANDIDATES_WIDE_SQL}),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_key ORDER BY fit_score DESC, catalog_pos) AS INTEGER) AS rank
  FROM f
)
SELECT request_key, rank, catalog_pos, uuid AS room_id, room_name, location_details AS location,
       capacity_min, capacity_max, hourly_rate AS price, CAST(printf('%.3f', fit_score) AS DOUBLE) AS fit_score
FROM r WHERE rank <= 3
"""

UNSERVICEABLE_REQUESTS_SQL = f"""
SELECT request_key, seats FROM ({REQUEST_VALIDATION_SQL}) v
WHERE valid AND NOT EXISTS (SELECT 1 FROM ({ROOM_FIT_CANDIDATES_SQL}) f WHERE f.request_key = v.request_key)
"""

CANDIDATES_PER_REQUEST_SQL = f"""
SELECT v.request_key, v.seats, count(f.request_key) AS candidates
FROM ({REQUEST_VALIDATION_SQL}) v LEFT JOIN ({ROOM_FIT_CANDIDATES_SQL}) f ON f.request_key = v.request_key
WHERE v.valid
GROUP BY v.request_key, v.seats
"""

CAPACITY_GAPS_SQL = f"""
WITH c AS ({CATALOG_ROOMS_SQL}),
counts AS (SELECT unnest(range(1, (SELECT max(capacity_max) FROM c) + 1)) AS s),
uncovered AS (
  SELECT s FROM counts
  WHERE NOT EXISTS (
    SELECT 1 FROM c WHERE s BETWEEN c.capacity_min AND c.capacity_max
      AND 1.0 - abs(CAST(s AS DOUBLE) - c.capacity_min) / CAST(c.capacity_max AS DOUBLE) > 0
  )
),
g AS (SELECT s, s - row_number() OVER (ORDER BY s) AS grp FROM uncovered)
SELECT CAST(min(s) AS INTEGER) AS seats_from, CAST(max(s) AS INTEGER) AS seats_to FROM g GROUP BY grp
"""

ROOM_RECOMMEND_COUNTS_SQL = f"""
WITH c AS ({CATALOG_ROOMS_SQL}),
f AS ({ROOM_FIT_CANDIDATES_SQL}),
r AS ({RECOMMEND_ROOMS_SQL})
SELECT c.catalog_pos, c.room_name,
  (SELECT count(*) FROM f WHERE f.catalog_pos = c.catalog_pos) AS fit_count,
  (SELECT count(*) FROM r WHERE r.catalog_pos = c.catalog_pos) AS top3_count,
  (SELECT count(*) FROM r WHERE r.catalog_pos = c.catalog_pos AND r.rank = 1) AS first_count
FROM c
"""

REQUEST_VOLUME_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', r.sent_at)) AS window_start, v.event_period,
       count(*) AS requests, CAST(sum(v.seats) AS BIGINT) AS seats_total
FROM ({REQUEST_VALIDATION_SQL}) v
JOIN (SELECT DISTINCT ON (request_key) request_key, sent_at FROM booking_requests ORDER BY request_key) r
  ON r.request_key = v.request_key
WHERE v.valid
GROUP BY ALL
"""
