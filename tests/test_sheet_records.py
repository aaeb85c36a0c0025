"""sheet_records against a plain-Python alignment of the small tables (header maps, listings, titles)."""

import pyarrow.parquet as pq

from table_helpers import ODD, SMALL
from roomcast.plans import cleaning

WS = "\t\n\x0b\x0c\r \x85\xa0                　"


def expected(data_dir):
    listings = pq.read_table(f"{data_dir}/workbooks.parquet").to_pylist()
    rows = pq.read_table(f"{data_dir}/sheet_rows.parquet").to_pylist()
    by_sheet = {}
    for r in rows:
        by_sheet.setdefault((r["source_file"], r["sheet_index"]), []).append(r)
    out = {}
    for lst in listings:
        sheet = by_sheet.get((lst["source_file"], lst["sheet_index"]), [])
        header = [r for r in sheet if r["row_idx"] == lst["skip_rows"]]
        if not header:
            continue
        names = [None if h is None else h.strip(WS) for h in header[0]["cells"]]
        for r in sheet:
            if r["row_idx"] <= lst["skip_rows"]:
                continue
            fields = {}
            for i, n in enumerate(names):
                if n and n not in fields:
                    fields[n] = r["cells"][i] if i < len(r["cells"]) else None
            out[(r["row_id"], lst["manifest_id"])] = fields
    return out


def test_sheet_records_align_headers(spark):
    for data_dir in (SMALL, ODD):
        got = {(r.row_id, r.manifest_id): dict(r.fields) for r in cleaning.sheet_records(spark, data_dir).collect()}
        assert got == expected(data_dir)
