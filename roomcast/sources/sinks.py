"""Writers for the jobs' outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_DATE_FORMAT = "yyyy-MM-dd"

EXPORT_SCHEMA = T.StructType([
    T.StructField("department", T.StringType()),
    T.StructField("duration_hours", T.DoubleType()),
    T.StructField("start_time", T.DoubleType()),
    T.StructField("end_time", T.DoubleType()),
    T.StructField("event_period", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("room", T.StringType()),
    T.StructField("price", T.IntegerType()),
    T.StructField("seats", T.IntegerType()),
])


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """One CSV data set with a header line, UTF-8, dates as ``yyyy-MM-dd``.

    Quotes are doubled, as spreadsheets expect, and backslashes mean nothing.
    Outer spaces of text values are kept (Spark trims them on write by default)
    and an empty text is written as ``""`` so it reads back as empty, not null.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("dateFormat", CSV_DATE_FORMAT)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported bookings CSV back: text columns as text, numbers typed."""
    return (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(EXPORT_SCHEMA)
        .csv(path)
    )
