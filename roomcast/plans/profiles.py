"""Profiles of the clean bookings table; each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.operators import profiling as ops
from roomcast.plans.cleaning import clean_bookings_frame, labelled_rows


def room_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bookings per canonical room (the class balance)."""
    return ops.frequencies(clean_bookings_frame(spark, data_dir), "room")


def period_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bookings per day period."""
    return ops.frequencies(clean_bookings_frame(spark, data_dir), "event_period")


def duration_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bookings per booked duration."""
    return ops.frequencies(clean_bookings_frame(spark, data_dir), "duration_hours")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, date range, distinct rooms and departments in one row."""
    return ops.dataset_summary(clean_bookings_frame(spark, data_dir))


def distinct_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct departments exactly as written."""
    return clean_bookings_frame(spark, data_dir).select("department").distinct()


def department_room_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and booked hours per (department, room)."""
    return ops.usage(clean_bookings_frame(spark, data_dir), ["department", "room"])


def monthly_room_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and booked hours per room per calendar month."""
    return ops.monthly_usage(clean_bookings_frame(spark, data_dir))


def yearly_period_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-period counts and shares per year of use."""
    return ops.yearly_period_mix(clean_bookings_frame(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max, mean and population deviation of the numeric columns."""
    return ops.numeric_profile(clean_bookings_frame(spark, data_dir))


def top_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten departments with the most bookings."""
    return ops.top_values(clean_bookings_frame(spark, data_dir), "department", 10)


def duplicate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical bookings (double-entry candidates)."""
    return ops.duplicate_groups(clean_bookings_frame(spark, data_dir))


def late_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bookings dated outside their register's Buddhist-era years."""
    rows = labelled_rows(spark, data_dir).where(F.col("reason").isNull())
    return ops.late_entries(rows)


def approx_department_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct departments per year of use (HyperLogLog++, 1% target error)."""
    return ops.approx_distinct_per_year(clean_bookings_frame(spark, data_dir))


def duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile duration per room."""
    return ops.approx_duration_quantiles(clean_bookings_frame(spark, data_dir))
