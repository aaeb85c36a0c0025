"""Spark queries against the DuckDB statements that state their results.

Runs on the smallest scale and on the odd tables (nulls, repeated rows and keys).
"""

import pytest

from table_helpers import data_dirs, duck, rows_of, sql_rows
from roomcast.plans import cleaning, cleaning_sql, profiles, profiles_sql, recommend, recommend_sql

CASES = [
    (cleaning.first_room_cells, cleaning_sql.FIRST_ROOM_CELLS_SQL),
    (cleaning.time_ranges, cleaning_sql.TIME_RANGES_SQL),
    (cleaning.thai_dates, cleaning_sql.THAI_DATES_SQL),
    (cleaning.room_labels, cleaning_sql.ROOM_LABELS_SQL),
    (cleaning.room_attributes, cleaning_sql.ROOM_ATTRIBUTES_SQL),
    (cleaning.clean_bookings, cleaning_sql.CLEAN_BOOKINGS_SQL),
    (cleaning.clean_bookings_by_source, cleaning_sql.CLEAN_BOOKINGS_BY_SOURCE_SQL),
    (cleaning.cleaning_rejects, cleaning_sql.CLEANING_REJECTS_SQL),
    (cleaning.missing_sources, cleaning_sql.MISSING_SOURCES_SQL),
    (cleaning.missing_room_columns, cleaning_sql.MISSING_ROOM_COLUMNS_SQL),
    (profiles.room_frequencies, profiles_sql.ROOM_FREQUENCIES_SQL),
    (profiles.period_frequencies, profiles_sql.PERIOD_FREQUENCIES_SQL),
    (profiles.duration_frequencies, profiles_sql.DURATION_FREQUENCIES_SQL),
    (profiles.dataset_summary, profiles_sql.DATASET_SUMMARY_SQL),
    (profiles.distinct_departments, profiles_sql.DISTINCT_DEPARTMENTS_SQL),
    (profiles.department_room_usage, profiles_sql.DEPARTMENT_ROOM_USAGE_SQL),
    (profiles.monthly_room_usage, profiles_sql.MONTHLY_ROOM_USAGE_SQL),
    (profiles.yearly_period_mix, profiles_sql.YEARLY_PERIOD_MIX_SQL),
    (profiles.numeric_profile, profiles_sql.NUMERIC_PROFILE_SQL),
    (profiles.top_departments, profiles_sql.TOP_DEPARTMENTS_SQL),
    (profiles.duplicate_bookings, profiles_sql.DUPLICATE_BOOKINGS_SQL),
    (profiles.late_entries, profiles_sql.LATE_ENTRIES_SQL),
    (recommend.catalog_rooms, recommend_sql.CATALOG_ROOMS_SQL),
    (recommend.room_alias_entries, recommend_sql.ROOM_ALIAS_ENTRIES_SQL),
    (recommend.request_validation, recommend_sql.REQUEST_VALIDATION_SQL),
    (recommend.room_fit_candidates, recommend_sql.ROOM_FIT_CANDIDATES_SQL),
    (recommend.recommend_rooms, recommend_sql.RECOMMEND_ROOMS_SQL),
    (recommend.unserviceable_requests, recommend_sql.UNSERVICEABLE_REQUESTS_SQL),
    (recommend.candidates_per_request, recommend_sql.CANDIDATES_PER_REQUEST_SQL),
    (recommend.capacity_gaps, recommend_sql.CAPACITY_GAPS_SQL),
    (recommend.room_recommend_counts, recommend_sql.ROOM_RECOMMEND_COUNTS_SQL),
]


@pytest.mark.parametrize("data_dir", data_dirs())
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, data_dir, query, sql):
    df = query(spark, data_dir)
    expected = sql_rows(duck(data_dir), sql, df.columns)
    got = rows_of(df)
    assert got == expected, (list((got - expected).items())[:3], list((expected - got).items())[:3])
