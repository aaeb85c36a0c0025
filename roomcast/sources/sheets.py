"""Align raw spreadsheet rows with the header row of their listed sheet.

A *listing* is one manifest row (``workbooks``): a workbook path, a sheet
index, how many title rows sit above the header and the sheet's room columns
in priority order. The header row is found once per listing and reduced to a
small listing-level table of column positions; every data row then only needs
an equi-join on (source_file, sheet_index) and array lookups, so no per-row
map is built unless a caller asks for one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomcast.functions.text import utrim
from roomcast.operators.joins import broadcast_if_small


# Header texts of the fields the cleaning job reads.
DEPARTMENT_HEADER = "หน่วยงานที่ขอใช้"
USE_DATE_HEADER = "ใช้ในวันที่"
TIME_HEADER = "เวลา"

SHEET_KEY = ["source_file", "sheet_index"]


def _position(headers: F.Column, name: str) -> F.Column:
    """0-based position of the leftmost header equal to ``name``; null when absent."""
    pos = F.array_position(headers, F.lit(name))
    return F.when(pos > 0, (pos - 1).cast("int"))


def listing_stats(workbooks: DataFrame) -> tuple[int, int]:
    """(number of listings, largest skip_rows) in one small job."""
    row = workbooks.agg(F.count("*").alias("n"), F.max("skip_rows").alias("m")).first()
    return int(row["n"]), (-1 if row["m"] is None else int(row["m"]))


def listing_headers(workbooks: DataFrame, sheet_rows: DataFrame, stats: tuple[int, int] | None = None) -> DataFrame:
    """One row per listing whose sheet has a header row.

    Columns: the listing's columns, ``headers`` (trimmed header texts),
    ``field_names``/``field_pos`` (distinct non-empty headers, leftmost first,
    and their positions), the positions of the department, date and time
    fields, and ``room_slots`` (listed room columns present in the header, in
    priority order, with their positions).
    """
    listings = workbooks.select(
        "manifest_id", "source_file", "sheet_index", "skip_rows", "room_cols", "year_label"
    )
    n_listings, max_skip = stats or listing_stats(workbooks)
    header_cells = sheet_rows.where(F.col("row_idx") <= F.lit(max_skip)).select(
        *SHEET_KEY, "row_idx", "cells"
    )
    dim = broadcast_if_small(listings, known_rows=n_listings)
    joined = header_cells.join(
        dim,
        (header_cells.source_file == dim.source_file)
        & (header_cells.sheet_index == dim.sheet_index)
        & (header_cells.row_idx == dim.skip_rows),
    ).select(dim["*"], header_cells.cells)
    headers = F.transform("cells", lambda h: utrim(h))
    with_headers = joined.withColumn("headers", headers).drop("cells")
    names = F.array_distinct(F.filter("headers", lambda h: h.isNotNull() & (F.length(h) > 0)))
    return (
        with_headers.withColumn("field_names", names)
        .withColumn("field_pos", F.transform("field_names", lambda n: (F.array_position("headers", n) - 1).cast("int")))
        .withColumn("department_pos", _position(F.col("headers"), DEPARTMENT_HEADER))
        .withColumn("date_pos", _position(F.col("headers"), USE_DATE_HEADER))
        .withColumn("time_pos", _position(F.col("headers"), TIME_HEADER))
        .withColumn(
            "room_slots",
            F.transform(
                F.filter("room_cols", lambda c: F.array_contains("headers", c)),
                lambda c: F.struct(c.alias("name"), (F.array_position("headers", c) - 1).cast("int").alias("pos")),
            ),
        )
    )


def data_rows(workbooks: DataFrame, sheet_rows: DataFrame, header_rows: DataFrame | None = None) -> DataFrame:
    """Every (listing, data row) pair with the listing's header positions attached.

    Title rows and the header row are dropped; blank and repeated rows stay; a
    sheet listed twice yields its rows once per listing. ``header_rows`` is
    where the header rows are looked up (by default ``sheet_rows`` itself; the
    incremental and streaming jobs pass the header rows they have stored).
    """
    stats = listing_stats(workbooks)
    heads = listing_headers(workbooks, sheet_rows if header_rows is None else header_rows, stats)
    dim = broadcast_if_small(heads, known_rows=stats[0])
    rows = sheet_rows.select("row_id", *SHEET_KEY, "row_idx", "cells").alias("r")
    d = dim.alias("d")
    r_, d_ = (lambda c: F.col(f"r.{c}")), (lambda c: F.col(f"d.{c}"))
    return rows.join(
        d,
        (r_("source_file") == d_("source_file")) & (r_("sheet_index") == d_("sheet_index"))
        & (r_("row_idx") > d_("skip_rows")),
    ).select(
        r_("row_id").alias("row_id"),
        d_("manifest_id").alias("manifest_id"),
        r_("source_file").alias("source_file"),
        r_("sheet_index").alias("sheet_index"),
        r_("row_idx").alias("row_idx"),
        r_("cells").alias("cells"),
        *[d_(c).alias(c) for c in (
            "year_label", "field_names", "field_pos", "department_pos", "date_pos", "time_pos", "room_slots")],
    )


def header_rows_of(workbooks: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of ``rows`` that are the header row of some listing (sheet_rows columns)."""
    keys = workbooks.select(*SHEET_KEY, F.col("skip_rows").alias("row_idx")).distinct()
    return rows.join(broadcast_if_small(keys), [*SHEET_KEY, "row_idx"], "left_semi")


def listed_rows(workbooks: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows below a listing's header row, once per listing with its manifest_id, header known or not."""
    listings = broadcast_if_small(workbooks.select(*SHEET_KEY, "skip_rows", "manifest_id"))
    return rows.join(listings, SHEET_KEY).where("row_idx > skip_rows").select(*rows.columns, "manifest_id")


def listings_with_header(workbooks: DataFrame, header_rows: DataFrame) -> DataFrame:
    """manifest_id of every listing whose header row is among ``header_rows``."""
    keys = header_rows.select(*SHEET_KEY, F.col("row_idx").alias("skip_rows"))
    return workbooks.join(keys, [*SHEET_KEY, "skip_rows"], "left_semi").select("manifest_id")


def cell_at(pos: str) -> F.Column:
    """The cell under a header position column (null when the header is absent)."""
    return F.get(F.col("cells"), F.col(pos))


def sheet_records(workbooks: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Data rows with ``fields``: a map from each trimmed header to the cell below it."""
    rows = data_rows(workbooks, sheet_rows)
    fields = F.map_from_arrays(
        F.col("field_names"), F.transform("field_pos", lambda p: F.get(F.col("cells"), p))
    )
    return rows.select(
        "row_id", "manifest_id", "source_file", "sheet_index", "row_idx", fields.alias("fields")
    )


def missing_sources(workbooks: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Listings whose (source_file, sheet_index) has no row at all in the raw data."""
    present = sheet_rows.select(*SHEET_KEY).distinct()
    return workbooks.join(present, SHEET_KEY, "left_anti").select(
        "manifest_id", "source_file", "sheet_index", "year_label"
    )


def missing_room_columns(workbooks: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Listed room columns that the sheet's trimmed header row lacks, one row per listed position."""
    present = sheet_rows.select(*SHEET_KEY).distinct()
    with_rows = workbooks.join(present, SHEET_KEY, "left_semi")
    heads = listing_headers(workbooks, sheet_rows).select("manifest_id", "headers")
    listed = with_rows.select("manifest_id", F.posexplode("room_cols").alias("pos0", "room_col"))
    return (
        listed.join(heads, "manifest_id", "left")
        .where(~F.coalesce(F.array_contains(F.col("headers"), F.col("room_col")), F.lit(False)))
        .select("manifest_id", (F.col("pos0") + 1).cast("int").alias("position"), "room_col")
    )
