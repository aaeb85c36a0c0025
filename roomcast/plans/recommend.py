"""Recommendation jobs: one row of a request table per service call.

Each public function takes ``(spark, data_dir)``. Requests come from the
``booking_requests`` table and the catalog and aliases from ``room_configs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.operators import recommend as ops
from roomcast.session import new_work_dir
from roomcast.sources import configs, tables
from roomcast.sources.sinks import write_parquet


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return configs.catalog_rooms(tables.room_configs(spark, data_dir))


def catalog_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The room catalog, one row per room name."""
    return catalog(spark, data_dir)


def room_alias_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-to-catalog aliases, null targets kept."""
    return configs.room_alias_entries(tables.room_configs(spark, data_dir))


def validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.validate_requests(tables.booking_requests(spark, data_dir))


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every request; rejected ones (with errors) go to a quarantine table."""
    out = new_work_dir(spark, "request_validation")
    write_parquet(validated_requests(spark, data_dir), out)
    stored = spark.read.parquet(out)
    write_parquet(stored.where(~F.col("valid")), out + "_quarantine")
    return stored


def _context(spark: SparkSession, data_dir: str):
    cat = catalog(spark, data_dir)
    valid = ops.valid_requests(validated_requests(spark, data_dir))
    fits = ops.seat_fits(cat)
    return cat, valid, fits


def room_fit_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (valid request, fitting room) pair with the unrounded fit score."""
    _, valid, fits = _context(spark, data_dir)
    return ops.fit_candidates(valid, fits)


def recommend_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three best-fitting rooms per valid request, as flat rows."""
    cat, valid, fits = _context(spark, data_dir)
    return ops.recommendations(valid, ops.rank_seat_fits(fits), cat)


def recommend_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested service response for every servable request."""
    cat, valid, fits = _context(spark, data_dir)
    return ops.responses(valid, ops.rank_seat_fits(fits), cat)


def unserviceable_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests that no room can host."""
    _, valid, fits = _context(spark, data_dir)
    return ops.unserviceable(valid, fits)


def candidates_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of fitting rooms for every valid request, zeros included."""
    _, valid, fits = _context(spark, data_dir)
    return ops.candidate_counts(valid, fits)


def capacity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head counts no catalog room can host, as inclusive ranges."""
    return ops.capacity_gaps(catalog(spark, data_dir))


def room_recommend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each catalog room fits, is recommended, and is ranked first."""
    cat, valid, fits = _context(spark, data_dir)
    return ops.recommend_counts(valid, fits, ops.rank_seat_fits(fits), cat)
