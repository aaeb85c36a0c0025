"""DuckDB statements that state what the cleaning queries return.

They are written independently of the Spark code (plain SQL over the input
tables registered as views under their own names) and the tests compare the
Spark results with them. Lists are 1-based in DuckDB.
"""

# Unicode White_Space, as an RE2 character class.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NON_WS = _WS.replace("[", "[^", 1)

LABELLED_ROWS_SQL = rf"""
WITH listing AS (
  SELECT w.manifest_id, w.source_file, w.sheet_index, w.skip_rows, w.room_cols, w.year_label,
         list_transform(h.cells, lambda x: regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g')) AS headers
  FROM workbooks w
  JOIN sheet_rows h
    ON h.source_file = w.source_file AND h.sheet_index = w.sheet_index AND h.row_idx = w.skip_rows
),
data AS (
  SELECT r.row_id, l.manifest_id, r.source_file, r.sheet_index, r.row_idx, l.year_label,
         r.cells[list_position(l.headers, 'เวลา')] AS time_text,
         r.cells[list_position(l.headers, 'หน่วยงานที่ขอใช้')] AS department,
         r.cells[list_position(l.headers, 'ใช้ในวันที่')] AS date_text,
         list_filter(
           list_transform(l.room_cols, lambda c: r.cells[list_position(l.headers, c)]),
           lambda x: regexp_matches(x, '{_NON_WS}'))[1] AS room_text
  FROM sheet_rows r
  JOIN listing l
    ON r.source_file = l.source_file AND r.sheet_index = l.sheet_index AND r.row_idx > l.skip_rows
),
time_parts AS (
  SELECT *,
    string_split(regexp_replace(replace(replace(time_text, 'น.', ''), 'น', ''), '^{_WS}+|{_WS}+$', '', 'g'), '-') AS tparts
  FROM data
),
time_values AS (
  SELECT *,
    translate(regexp_replace(regexp_replace(tparts[1], '^{_WS}+|{_WS}+$', '', 'g'), '\.+$', ''), '๐๑๒๓๔๕๖๗๘๙', '0123456789') AS t1,
    translate(regexp_replace(regexp_replace(tparts[2], '^{_WS}+|{_WS}+$', '', 'g'), '\.+$', ''), '๐๑๒๓๔๕๖๗๘๙', '0123456789') AS t2
  FROM time_parts
),
times AS (
  SELECT *,
    CASE WHEN len(tparts) = 2
          AND regexp_full_match(t1, '[0-9]+(\.[0-9]*)?|\.[0-9]+')
          AND regexp_full_match(t2, '[0-9]+(\.[0-9]*)?|\.[0-9]+')
         THEN CAST(t1 AS DOUBLE) END AS start_time,
    CASE WHEN len(tparts) = 2
          AND regexp_full_match(t1, '[0-9]+(\.[0-9]*)?|\.[0-9]+')
          AND regexp_full_match(t2, '[0-9]+(\.[0-9]*)?|\.[0-9]+')
         THEN CASE WHEN CAST(t2 AS DOUBLE) < CAST(t1 AS DOUBLE) THEN CAST(t2 AS DOUBLE) + 24.0 ELSE CAST(t2 AS DOUBLE) END
    END AS end_time
  FROM time_values
),
date_parts AS (
  SELECT *,
    translate(regexp_replace(regexp_replace(date_text, '^{_WS}+|{_WS}+$', '', 'g'), '[. ]', '', 'g'), '๐๑๒๓๔๕๖๗๘๙', '0123456789') AS dclean
  FROM times
),
date_fields AS (
  SELECT *,
    regexp_matches(dclean, '^([0-9]{{1,2}})([^0-9]+)([0-9]{{2,4}})') AS dmatch,
    TRY_CAST(regexp_extract(dclean, '^([0-9]{{1,2}})([^0-9]+)([0-9]{{2,4}})', 1) AS INTEGER) AS dday,
    CASE regexp_extract(dclean, '^([0-9]{{1,2}})([^0-9]+)([0-9]{{2,4}})', 2)
      WHEN 'มค' THEN 1 WHEN 'กพ' THEN 2 WHEN 'มีค' THEN 3 WHEN 'เมย' THEN 4 WHEN 'พค' THEN 5 WHEN 'มิย' THEN 6
      WHEN 'กค' THEN 7 WHEN 'สค' THEN 8 WHEN 'กย' THEN 9 WHEN 'ตค' THEN 10 WHEN 'พย' THEN 11 WHEN 'ธค' THEN 12
      WHEN 'มกราคม' THEN 1 WHEN 'กุมภาพันธ์' THEN 2 WHEN 'มีนาคม' THEN 3 WHEN 'เมษายน' THEN 4
      WHEN 'พฤษภาคม' THEN 5 WHEN 'มิถุนายน' THEN 6 WHEN 'กรกฎาคม' THEN 7 WHEN 'สิงหาคม' THEN 8
      WHEN 'กันยายน' THEN 9 WHEN 'ตุลาคม' THEN 10 WHEN 'พฤศจิกายน' THEN 11 WHEN 'ธันวาคม' THEN 12
    END AS dmonth,
    TRY_CAST(regexp_extract(dclean, '^([0-9]{{1,2}})([^0-9]+)([0-9]{{2,4}})', 3) AS INTEGER) AS dyear_raw
  FROM date_parts
),
parsed AS (
  SELECT *,
    CASE WHEN start_time IS NOT NULL THEN CAST(ceil(end_time - start_time) AS DOUBLE) END AS duration_hours,
    CASE WHEN start_time IS NULL THEN NULL
         WHEN start_time BETWEEN 8.0 AND 13.0 AND end_time BETWEEN 8.3 AND 13.0 THEN 'Morning'
         WHEN start_time BETWEEN 13.0 AND 18.0 AND end_time BETWEEN 13.0 AND 18.0 THEN 'Afternoon'
         WHEN start_time BETWEEN 18.0 AND 24.0 AND end_time BETWEEN 18.0 AND 24.0 THEN 'Night'
         ELSE 'All Day' END AS event_period,
    CASE WHEN dmatch AND dmonth IS NOT NULL
          AND (CASE WHEN dyear_raw < 100 THEN dyear_raw + 2500 ELSE dyear_raw END) - 543 BETWEEN 1 AND 9999
         THEN TRY_CAST(
           lpad(CAST((CASE WHEN dyear_raw < 100 THEN dyear_raw + 2500 ELSE dyear_raw END) - 543 AS VARCHAR), 4, '0')
           || '-' || lpad(CAST(dmonth AS VARCHAR), 2, '0') || '-' || lpad(CAST(dday AS VARCHAR), 2, '0') AS DATE)
    END AS date,
    lower(regexp_replace(room_text, '[^\p{{L}}\p{{N}}_\x{{0E01}}-\x{{0E59}}]', '', 'g')) AS room_clean
  FROM date_fields
),
labelled AS (
  SELECT *,
    CASE
      WHEN contains(room_clean, 'ห้องประชุมสนอ') THEN 'ห้องประชุม สนอ.'
      WHEN contains(room_clean, 'หอประชุม') THEN 'หอประชุม'
      WHEN contains(room_clean, 'อยุธยา') AND contains(room_clean, 'อาเซียน') THEN 'อยุธยา-อาเซียน'
      WHEN contains(room_clean, 'อยุธยา') AND contains(room_clean, 'ฮอลันดา') THEN 'อยุธยา-ฮอลันดา'
      WHEN contains(room_clean, 'อยุธยา') AND contains(room_clean, 'โปรตุเกส') THEN 'อยุธยา-โปรตุเกส'
      WHEN contains(room_clean, '317') AND contains(room_clean, 'บน') AND contains(room_clean, 'ล่าง') THEN 'ห้องประชุม 317'
      WHEN contains(room_clean, '317') AND contains(room_clean, 'บน') THEN 'ห้องประชุม 317 บน'
      WHEN contains(room_clean, '317') AND contains(room_clean, 'ล่าง') THEN 'ห้องประชุม 317 ล่าง'
      WHEN contains(room_clean, '317') THEN 'ห้องประชุม 317'
      WHEN contains(room_clean, 'ห้องประชุม1') THEN 'ห้องประชุม 1'
      WHEN contains(room_clean, 'ห้องประชุม2') THEN 'ห้องประชุม 2'
      WHEN contains(room_clean, '70ล้าน') OR contains(room_clean, 'พลูหลวง') THEN 'ห้องประชุมบ้านพลูหลวง'
      WHEN contains(room_clean, 'โรงอาหารเก่า') THEN 'โรงยิม'
      WHEN contains(room_clean, 'สนามหญ้าอาคาร2') THEN 'สนามฟุตบอล'
    END AS room
  FROM parsed
),
attributed AS (
  SELECT l.*, a.price, a.seats
  FROM labelled l
  LEFT JOIN (VALUES
    ('ห้องประชุม สนอ.', 2300, 400), ('หอประชุม', 2500, 700), ('อยุธยา-อาเซียน', 1000, 30),
    ('อยุธยา-ฮอลันดา', 200, 8), ('อยุธยา-โปรตุเกส', 250, 12), ('ห้องประชุม 317', 1000, 300),
    ('ห้องประชุม 317 บน', 1000, 180), ('ห้องประชุม 317 ล่าง', 1000, 120), ('ห้องประชุม 1', 400, 20),
    ('ห้องประชุม 2', 650, 80), ('ห้องประชุมบ้านพลูหลวง', 650, 80), ('สนามฟุตบอล', 3000, 1300)
  ) AS a(label, price, seats) ON l.room = a.label
)
SELECT *,
  CASE
    WHEN time_text IS NULL THEN 'no_time'
    WHEN duration_hours IS NULL THEN 'bad_time'
    WHEN date IS NULL THEN 'bad_date'
    WHEN department IS NULL THEN 'no_department'
    WHEN room_text IS NULL THEN 'no_room'
    WHEN room IS NULL THEN 'unknown_room'
    WHEN price IS NULL OR seats IS NULL THEN 'no_price'
  END AS reason
FROM attributed
"""

CLEAN_BOOKINGS_SQL = f"""
SELECT row_id, manifest_id, department, duration_hours, start_time, end_time, event_period,
       date, room, CAST(price AS INTEGER) AS price, CAST(seats AS INTEGER) AS seats
FROM ({LABELLED_ROWS_SQL}) WHERE reason IS NULL
"""

CLEANING_REJECTS_SQL = f"""
SELECT row_id, manifest_id, source_file, sheet_index, row_idx, reason
FROM ({LABELLED_ROWS_SQL}) WHERE reason IS NOT NULL
"""

CLEAN_BOOKINGS_BY_SOURCE_SQL = f"""
SELECT row_id, manifest_id, source_file, sheet_index, department, duration_hours, start_time, end_time,
       event_period, date, room_text
FROM ({LABELLED_ROWS_SQL}) WHERE time_text IS NOT NULL
"""

TIME_RANGES_SQL = f"""
SELECT DISTINCT time_text, duration_hours, start_time, end_time, event_period
FROM ({LABELLED_ROWS_SQL}) WHERE time_text IS NOT NULL
"""

THAI_DATES_SQL = f"""
SELECT DISTINCT date_text, date AS use_date
FROM ({LABELLED_ROWS_SQL}) WHERE date_text IS NOT NULL
"""

ROOM_LABELS_SQL = f"""
SELECT DISTINCT room_text, room AS room_label
FROM ({LABELLED_ROWS_SQL}) WHERE room_text IS NOT NULL
"""

ROOM_ATTRIBUTES_SQL = f"""
SELECT DISTINCT room AS room_label, CAST(price AS INTEGER) AS price, CAST(seats AS INTEGER) AS seats
FROM ({LABELLED_ROWS_SQL}) WHERE room IS NOT NULL
"""

MISSING_SOURCES_SQL = """
SELECT manifest_id, source_file, sheet_index, year_label
FROM workbooks w
WHERE NOT EXISTS (
  SELECT 1 FROM sheet_rows r WHERE r.source_file = w.source_file AND r.sheet_index = w.sheet_index
)
"""

MISSING_ROOM_COLUMNS_SQL = rf"""
WITH listed AS (
  SELECT w.manifest_id, w.source_file, w.sheet_index, w.skip_rows,
         unnest(w.room_cols) AS room_col, unnest(range(1, len(w.room_cols) + 1)) AS position
  FROM workbooks w
  WHERE EXISTS (SELECT 1 FROM sheet_rows r WHERE r.source_file = w.source_file AND r.sheet_index = w.sheet_index)
),
headers AS (
  SELECT w.manifest_id,
         list_transform(h.cells, lambda x: regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g')) AS headers
  FROM workbooks w
  JOIN sheet_rows h
    ON h.source_file = w.source_file AND h.sheet_index = w.sheet_index AND h.row_idx = w.skip_rows
)
SELECT l.manifest_id, CAST(l.position AS INTEGER) AS position, l.room_col
FROM listed l LEFT JOIN headers h ON l.manifest_id = h.manifest_id
WHERE NOT coalesce(list_contains(h.headers, l.room_col), false)
"""

FIRST_ROOM_CELLS_SQL = rf"""
WITH listing AS (
  SELECT w.manifest_id, w.source_file, w.sheet_index, w.skip_rows, w.room_cols,
         list_transform(h.cells, lambda x: regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g')) AS headers
  FROM workbooks w
  JOIN sheet_rows h
    ON h.source_file = w.source_file AND h.sheet_index = w.sheet_index AND h.row_idx = w.skip_rows
),
candidates AS (
  SELECT r.row_id, l.manifest_id,
         list_filter(
           list_transform(l.room_cols, lambda c: {{'name': c, 'text': r.cells[list_position(l.headers, c)]}}),
           lambda x: regexp_matches(x.text, '{_NON_WS}'))[1] AS first_cell
  FROM sheet_rows r
  JOIN listing l
    ON r.source_file = l.source_file AND r.sheet_index = l.sheet_index AND r.row_idx > l.skip_rows
)
SELECT row_id, manifest_id, first_cell.name AS room_col, first_cell.text AS room_text FROM candidates
"""

EXPORT_BOOKINGS_CSV_SQL = f"""
SELECT department, duration_hours, start_time, end_time, event_period, strftime(date, '%Y-%m-%d') AS date,
       room, price, seats
FROM ({CLEAN_BOOKINGS_SQL})
"""
