"""Readers for the input tables, with explicit schemas at the boundary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WORKBOOKS_SCHEMA = T.StructType([
    T.StructField("manifest_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("skip_rows", T.IntegerType()),
    T.StructField("room_cols", T.ArrayType(T.StringType())),
    T.StructField("year_label", T.StringType()),
])

SHEET_ROWS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("loaded_at", T.TimestampType()),
])

BOOKING_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_key", T.LongType()),
    T.StructField("department", T.StringType()),
    T.StructField("duration_hours", T.DoubleType()),
    T.StructField("event_period", T.StringType()),
    T.StructField("seats", T.IntegerType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

ROOM_CONFIGS_SCHEMA = T.StructType([
    T.StructField("config_name", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

SCHEMAS = {
    "workbooks": WORKBOOKS_SCHEMA,
    "sheet_rows": SHEET_ROWS_SCHEMA,
    "booking_requests": BOOKING_REQUESTS_SCHEMA,
    "room_configs": ROOM_CONFIGS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table ``<data_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbooks")


def sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "sheet_rows"))


def booking_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "booking_requests")


def room_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "room_configs")


def spread(df: DataFrame) -> DataFrame:
    """Spread a plain table scan that arrives in fewer partitions than the cluster has cores.

    A large table arrives in many splits and is returned unchanged (no
    shuffle). A small file with a single row group would otherwise put all
    following narrow work in one task, so it is dealt round-robin over
    ``defaultParallelism`` partitions. Only for scans: counting the partitions
    of a plan with a shuffle would run it.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
