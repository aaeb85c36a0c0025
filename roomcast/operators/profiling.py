"""Descriptive statistics over the clean bookings table.

All of these are single aggregations: Spark combines map-side before the
shuffle, so a department or room that holds a large share of the rows does
not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUMERIC_COLUMNS = ["duration_hours", "start_time", "end_time", "price", "seats"]
BOOKING_FIELDS = [
    "department", "duration_hours", "start_time", "end_time", "event_period", "date", "room", "price", "seats",
]
# Relative standard deviation asked of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Rank accuracy parameter of the quantile sketch (relative rank error is 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def frequencies(df: DataFrame, column: str, count_name: str = "bookings") -> DataFrame:
    """Rows per distinct value, most frequent first (ties by value)."""
    return df.groupBy(column).agg(F.count("*").alias(count_name)).orderBy(F.desc(count_name), F.asc(column))


def dataset_summary(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count("*").alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("room").alias("rooms"),
        F.count_distinct("department").alias("departments"),
    )


def usage(df: DataFrame, keys: list) -> DataFrame:
    """Bookings and booked hours per group."""
    return df.groupBy(*keys).agg(F.count("*").alias("bookings"), F.sum("duration_hours").alias("hours"))


def monthly_usage(df: DataFrame) -> DataFrame:
    return usage(
        df.withColumn("year", F.year("date")).withColumn("month", F.month("date")), ["year", "month", "room"]
    ).select(F.col("year").cast("int"), F.col("month").cast("int"), "room", "bookings", "hours")


def yearly_period_mix(df: DataFrame) -> DataFrame:
    counts = df.groupBy(F.year("date").cast("int").alias("year"), "event_period").agg(F.count("*").alias("bookings"))
    # The window runs over the aggregated (year, period) table, a few rows per year.
    per_year = Window.partitionBy("year")
    return counts.withColumn("share", F.col("bookings") / F.sum("bookings").over(per_year))


def numeric_profile(df: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """One pass over the table; one output row per numeric column."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__rows"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_pop(x).alias(f"{c}__std"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__rows").alias("rows"),
            F.col(f"{c}__min").alias("min_value"),
            F.col(f"{c}__max").alias("max_value"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__std").alias("stddev"),
        )
        for c in columns
    ])
    return wide.select(F.inline(rows))


def top_values(df: DataFrame, column: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent values with their rank (ties by value ascending)."""
    counts = df.groupBy(column).agg(F.count("*").alias("bookings"))
    top = counts.orderBy(F.desc("bookings"), F.asc(column)).limit(n)
    # ``n`` rows at most reach this window.
    w = Window.orderBy(F.desc("bookings"), F.asc(column))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), column, "bookings")


def duplicate_groups(df: DataFrame) -> DataFrame:
    """Groups of bookings equal in all nine booking fields, with at least two rows."""
    return (
        df.groupBy(*BOOKING_FIELDS)
        .agg(F.count("*").alias("copies"), F.min("row_id").alias("first_row_id"))
        .where(F.col("copies") >= 2)
    )


def approx_distinct_per_year(df: DataFrame, column: str = "department", rsd: float = DISTINCT_RSD) -> DataFrame:
    return df.groupBy(F.year("date").cast("int").alias("year")).agg(
        F.greatest(F.approx_count_distinct(column, rsd), F.lit(1)).cast("double").alias("departments")
    )


def approx_duration_quantiles(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("duration_hours", [0.5, 0.9], accuracy)
    return df.groupBy("room").agg(F.count("*").alias("rows"), q.alias("q")).select(
        "room", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def late_entries(labelled_clean: DataFrame) -> DataFrame:
    """Clean rows whose date's Buddhist-era year is not one of the register's years."""
    year_be = (F.year("date") + 543).cast("int")
    registers = F.transform(F.split(F.col("year_label"), "_"), lambda y: y.try_cast("int"))
    return labelled_clean.withColumn("year_be", year_be).where(
        ~F.coalesce(F.array_contains(registers, F.col("year_be")), F.lit(False))
    ).select("row_id", "manifest_id", "year_label", "date", "year_be")
