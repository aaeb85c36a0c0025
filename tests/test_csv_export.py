"""The exported CSV in the eyes of a standard reader."""

import csv
import glob

from roomcast.sources.sinks import EXPORT_SCHEMA, export_csv, read_exported_csv


def test_quotes_commas_breaks_and_backslashes_survive(spark, tmp_path):
    # Department names made up to hold every awkward character.
    names = ['ฝ่าย "ก", ชั้น 2', "two\nlines", "back\\slash", 'ends in \\"', " spaced "]
    rows = spark.createDataFrame([(n, 3.0, 9.0, 12.0, "Morning", "2014-01-05", "r", 1, 2) for n in names], EXPORT_SCHEMA)
    path = str(tmp_path / "csv")
    export_csv(rows.coalesce(1), path)
    with open(glob.glob(f"{path}/*.csv")[0], encoding="utf-8", newline="") as f:
        assert [r["department"] for r in csv.DictReader(f)] == names
    assert [r.department for r in read_exported_csv(spark, path).collect()] == names
