"""Cleaning jobs: raw register rows -> typed bookings, plus their diagnostics.

Every public function takes ``(spark, data_dir)`` and reads the input tables
from ``data_dir``; the jobs that must persist results write under a fresh
folder below the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.functions.dates import add_thai_date
from roomcast.functions.rooms import add_room_label, room_price, room_seats
from roomcast.functions.times import add_time_range
from roomcast.operators import cleaning as ops
from roomcast.session import new_work_dir
from roomcast.sources import sheets
from roomcast.sources import tables
from roomcast.sources.sinks import export_csv, write_parquet

EXPORT_COLUMNS = ops.BOOKING_COLUMNS


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.workbooks(spark, data_dir), tables.sheet_rows(spark, data_dir)


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All data rows of listed sheets, parsed and labelled, with a reject reason column."""
    wb, rows = _inputs(spark, data_dir)
    return ops.labelled_rows(sheets.data_rows(wb, rows))


def clean_bookings_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean bookings table as a lazy DataFrame (no files written)."""
    return ops.clean(labelled_rows(spark, data_dir))


# ---------------------------------------------------------------- diagnostics

def sheet_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each data row of every listed sheet with a map from trimmed header to cell."""
    wb, rows = _inputs(spark, data_dir)
    return sheets.sheet_records(wb, rows)


def first_room_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first listed, present, non-blank room cell of every data row."""
    wb, rows = _inputs(spark, data_dir)
    return ops.first_room_cell(sheets.data_rows(wb, rows)).select(
        "row_id", "manifest_id", "room_col", "room_text"
    )


def _distinct_field(spark: SparkSession, data_dir: str, pos_col: str, name: str) -> DataFrame:
    wb, rows = _inputs(spark, data_dir)
    data = sheets.data_rows(wb, rows)
    return data.select(sheets.cell_at(pos_col).alias(name)).where(F.col(name).isNotNull()).distinct()


def time_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct time-range text parsed into duration, start, end and day period."""
    texts = _distinct_field(spark, data_dir, "time_pos", "time_text")
    return add_time_range(texts, "time_text").select(
        "time_text", "duration_hours", "start_time", "end_time", "event_period"
    )


def thai_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct date-of-use text parsed into a calendar date."""
    texts = _distinct_field(spark, data_dir, "date_pos", "date_text")
    return add_thai_date(texts, "date_text", "use_date")


def room_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw room text with its canonical label."""
    wb, rows = _inputs(spark, data_dir)
    cells = ops.first_room_cell(sheets.data_rows(wb, rows))
    texts = cells.select("room_text").where(F.col("room_text").isNotNull()).distinct()
    return add_room_label(texts, "room_text", "room_label")


def room_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each canonical label found in the data with its fixed price and capacity."""
    labels = room_labels(spark, data_dir).select("room_label").where(F.col("room_label").isNotNull()).distinct()
    return labels.select(
        "room_label",
        room_price("room_label").alias("price"),
        room_seats("room_label").alias("seats"),
    )


def missing_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose workbook sheet has no rows, reported instead of failing the run."""
    wb, rows = _inputs(spark, data_dir)
    return sheets.missing_sources(wb, rows)


def missing_room_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed room columns missing from their sheet's header row."""
    wb, rows = _inputs(spark, data_dir)
    return sheets.missing_room_columns(wb, rows)


# ---------------------------------------------------------------- jobs that write

def run_clean_bookings(spark: SparkSession, workbooks: DataFrame, sheet_rows: DataFrame, out_dir: str) -> dict[str, str]:
    """Clean every listed sheet and write all outputs under ``out_dir``.

    Outputs: ``labelled`` (every data row with its reject reason, written once
    and reused so the parse runs a single time), ``by_source`` (partitioned by
    source_file and sheet_index), ``clean`` (the combined table), ``csv`` (the
    spreadsheet copy), ``rejects`` (the quarantine) and ``missing_sources``.
    Returns the path of each output.
    """
    paths = {k: f"{out_dir}/{k}" for k in ("labelled", "by_source", "clean", "csv", "rejects", "missing_sources")}
    labelled = ops.labelled_rows(sheets.data_rows(workbooks, sheet_rows))
    write_parquet(labelled, paths["labelled"])
    stored = spark.read.parquet(paths["labelled"])
    write_by_source(ops.by_source_rows(stored), paths["by_source"])
    write_parquet(ops.clean(stored), paths["clean"])
    write_parquet(ops.rejects(stored), paths["rejects"])
    export_csv(spark.read.parquet(paths["clean"]).select(*EXPORT_COLUMNS), paths["csv"])
    write_parquet(sheets.missing_sources(workbooks, sheet_rows), paths["missing_sources"])
    return paths


def write_by_source(rows: DataFrame, path: str) -> None:
    """One output folder per (source_file, sheet_index).

    Rows are range-partitioned by sheet and row position first, so each task
    holds a contiguous run of sheets and writes into few folders (instead of
    every task writing a small file into every sheet's folder), while a very
    large sheet is still split between tasks by row position.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(n, "source_file", "sheet_index", "row_id")
    write_parquet(ordered, path, partition_by=["source_file", "sheet_index"])


def clean_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return the combined clean bookings table it wrote."""
    wb, rows = _inputs(spark, data_dir)
    paths = run_clean_bookings(spark, wb, rows, new_work_dir(spark, "clean_bookings"))
    return spark.read.parquet(paths["clean"])


def clean_bookings_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-source parsed rows (one output per sheet) and return them."""
    wb, rows = _inputs(spark, data_dir)
    out = new_work_dir(spark, "clean_bookings_by_source")
    parsed = ops.by_source_rows(ops.parse_rows(sheets.data_rows(wb, rows)))
    write_by_source(parsed, out)
    return spark.read.parquet(out).select(
        "row_id", "manifest_id", "source_file", F.col("sheet_index").cast("int").alias("sheet_index"),
        "department", "duration_hours", "start_time", "end_time", "event_period", "date", "room_text",
    )


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every dropped data row with its first failing reason to a quarantine table."""
    out = new_work_dir(spark, "cleaning_rejects")
    write_parquet(ops.rejects(labelled_rows(spark, data_dir)), out)
    return spark.read.parquet(out)


def export_bookings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean bookings as a UTF-8 CSV with a header and ISO dates; return it read back."""
    out = new_work_dir(spark, "export_bookings_csv")
    export_csv(clean_bookings_frame(spark, data_dir).select(*EXPORT_COLUMNS), out)
    from roomcast.sources.sinks import read_exported_csv

    return read_exported_csv(spark, out)
