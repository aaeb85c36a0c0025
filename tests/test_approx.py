"""Approximate profiles against exact answers from DuckDB (tolerances stated by the jobs)."""

import math

import pytest

from table_helpers import data_dirs, duck
from roomcast.plans import profiles
from roomcast.plans.cleaning_sql import CLEAN_BOOKINGS_SQL


@pytest.mark.parametrize("data_dir", data_dirs())
def test_distinct_departments_within_five_percent(spark, data_dir):
    exact = dict(duck(data_dir).sql(
        f"SELECT CAST(year(date) AS INTEGER), count(DISTINCT department) FROM ({CLEAN_BOOKINGS_SQL}) GROUP BY 1"
    ).fetchall())
    got = {r.year: r.departments for r in profiles.approx_department_count(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for y, n in exact.items():
        assert got[y] >= 1 and abs(got[y] - n) <= 0.05 * n


@pytest.mark.parametrize("data_dir", data_dirs())
def test_duration_quantiles_within_rank_error(spark, data_dir):
    values = {}
    for room, d in duck(data_dir).sql(f"SELECT room, duration_hours FROM ({CLEAN_BOOKINGS_SQL})").fetchall():
        values.setdefault(room, []).append(d)
    for r in profiles.duration_quantiles_approx(spark, data_dir).collect():
        xs = sorted(values[r.room])
        n = len(xs)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            first = xs.index(v) + 1
            last = n - xs[::-1].index(v)
            assert first - 0.01 * n <= target <= last + 0.01 * n, (r.room, q, v)
