"""Input folders and row comparison shared by the tests."""

import os
from collections import Counter
from datetime import datetime, timezone

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_ROOT, "sf0.001")
ODD = os.path.join(DATA_ROOT, "odd")
INPUT_TABLES = ["workbooks", "sheet_rows", "booking_requests", "room_configs"]


def data_dirs():
    dirs = [SMALL]
    if os.path.isdir(ODD):
        dirs.append(ODD)
    return dirs


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def sql_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql).select(*[f'"{c}"' for c in columns])
    return Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())
