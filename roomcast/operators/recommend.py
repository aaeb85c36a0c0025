"""Room requests: validation, capacity fit, ranking and responses.

The ranking of rooms for a request depends only on its head count, so all
capacity work happens on a *seat table* keyed by head count: one row per
(seats, fitting room). It is derived from the catalog alone, its size is the
sum of the rooms' capacity ranges (checked before it is broadcast), and every
request then needs only a broadcast hash join on ``seats`` - no nested-loop
join and no shuffle of the request table beyond the de-duplication of
redelivered copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomcast.functions.requests import canonical_period, fit_score, request_id, round_half_even_exact
from roomcast.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if_small

TOP_K = 3

VALIDATION_COLUMNS = [
    "request_key", "valid", "errors", "department", "duration_hours", "event_period", "seats", "received_at",
]


def validation_errors(df: DataFrame) -> F.Column:
    """Every failed rule of a request, in a fixed order; empty when the request is valid."""
    c = F.col
    period = canonical_period(c("event_period"))
    period_missing = c("event_period").isNull() | (c("event_period") == "")
    checks = [
        (c("department").isNull(), "department_missing"),
        (c("duration_hours").isNull(), "duration_missing"),
        (c("duration_hours").isNotNull() & (F.isnan("duration_hours") | (c("duration_hours") < 0)), "duration_negative"),
        (period_missing, "period_missing"),
        (~period_missing & period.isNull(), "period_unknown"),
        (c("seats").isNull(), "seats_missing"),
        (c("seats").isNotNull() & (c("seats") < 1), "seats_below_1"),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]))


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct request_key with ``valid``, ``errors`` and the canonical period.

    Redelivered copies are identical in every column, so a plain ``distinct``
    over the columns used leaves one row per key. It runs as a hash aggregate
    that combines map-side first (a key redelivered very many times collapses
    before the shuffle); keeping "any one row per key" instead would need a
    sort-based aggregate over the string columns.
    """
    distinct = requests.select(
        "request_key", "department", "duration_hours", "event_period", "seats", "received_at"
    ).distinct()
    return validate_rows(distinct)


def validate_rows(rows: DataFrame, keep: tuple = ()) -> DataFrame:
    """Validate already de-duplicated request rows (shared by the batch and streaming jobs).

    ``keep`` names extra input columns to carry along (for example ``sent_at``).
    """
    errors = validation_errors(rows)
    return (
        rows.withColumn("errors", errors)
        .withColumn("valid", F.size("errors") == 0)
        .withColumn("event_period", canonical_period(F.col("event_period")))
        .select(*VALIDATION_COLUMNS, *keep)
    )


def valid_requests(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("valid")).select("request_key", "seats")


def seat_fits(catalog: DataFrame) -> DataFrame:
    """Every (seats, catalog room) pair where the room fits that head count, with the unrounded score.

    Each room's capacity range is expanded, so the size follows from the
    catalog alone and never from the number of requests.
    """
    rooms = catalog.select("catalog_pos", "room_name", "capacity_min", "capacity_max")
    lo = F.greatest(F.col("capacity_min"), F.lit(1))
    usable = rooms.where(F.col("capacity_min") <= F.col("capacity_max")).where(F.col("capacity_max") >= 1)
    expanded = usable.select("*", F.explode(F.sequence(lo, F.col("capacity_max"))).alias("seats"))
    scored = expanded.withColumn(
        "fit_score", fit_score(F.col("seats"), F.col("capacity_min"), F.col("capacity_max"))
    )
    return scored.where(F.col("fit_score") > 0).select("seats", "catalog_pos", "room_name", "fit_score")


def rank_seat_fits(fits: DataFrame, k: int = TOP_K) -> DataFrame:
    """The best ``k`` rooms per head count: fit descending, then catalog position."""
    w = Window.partitionBy("seats").orderBy(F.desc("fit_score"), F.asc("catalog_pos"))
    return fits.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def _small(df: DataFrame) -> DataFrame:
    return broadcast_if_small(df, max_rows=BROADCAST_ROW_LIMIT)


def fit_candidates(valid: DataFrame, fits: DataFrame) -> DataFrame:
    """(request, fitting room) pairs with the unrounded fit score."""
    return valid.join(_small(fits), "seats").select("request_key", "catalog_pos", "room_name", "fit_score")


def ranked_rooms(ranked: DataFrame, catalog: DataFrame) -> DataFrame:
    """Top-k rows per head count with the catalog's columns and the score rounded for display."""
    return ranked.join(
        catalog.select(
            "catalog_pos",
            F.col("uuid").alias("room_id"),
            F.col("location_details").alias("location"),
            "capacity_min",
            "capacity_max",
            F.col("hourly_rate").alias("price"),
        ),
        "catalog_pos",
    ).withColumn("fit_score", round_half_even_exact(F.col("fit_score")))


def recommendations(valid: DataFrame, ranked: DataFrame, catalog: DataFrame) -> DataFrame:
    """Flat top-k rows per valid request."""
    return valid.join(_small(ranked_rooms(ranked, catalog)), "seats").select(
        "request_key", "rank", "catalog_pos", "room_id", "room_name", "location",
        "capacity_min", "capacity_max", "price", "fit_score",
    )


def response_table(ranked: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per head count, the nested response list in rank order (at most k entries per group)."""
    room = F.struct(
        F.col("room_id").alias("id"),
        F.col("room_name").alias("name"),
        "location",
        "capacity_min",
        "capacity_max",
        "price",
        "fit_score",
    )
    return ranked_rooms(ranked, catalog).groupBy("seats").agg(
        F.sort_array(F.collect_list(F.struct("rank", room.alias("room")))).alias("recommendations")
    )


def responses(valid: DataFrame, ranked: DataFrame, catalog: DataFrame) -> DataFrame:
    """Nested response per servable request, with a stable display id."""
    table = response_table(ranked, catalog)
    return valid.join(_small(table), "seats").select(
        "request_key", request_id(F.col("request_key")).alias("request_id"), "recommendations"
    )


def unserviceable(valid: DataFrame, fits: DataFrame) -> DataFrame:
    """Valid requests that no catalog room can host."""
    served = fits.select("seats").distinct()
    return valid.join(_small(served), "seats", "left_anti").select("request_key", "seats")


def candidate_counts(valid: DataFrame, fits: DataFrame) -> DataFrame:
    """Number of fitting rooms per valid request, zeros included."""
    per_seat = fits.groupBy("seats").agg(F.count("*").alias("candidates"))
    return valid.join(_small(per_seat), "seats", "left").select(
        "request_key", "seats", F.coalesce(F.col("candidates"), F.lit(0)).cast("long").alias("candidates")
    )


def capacity_gaps(catalog: DataFrame) -> DataFrame:
    """Maximal runs of head counts (1 .. largest capacity_max) that no room fits.

    The gaps lie between the rooms' ranges in order of their lower ends. A room
    whose minimum is 0 or less scores 0 at the top of its range, which is
    therefore not covered.
    """
    low, high = F.col("capacity_min"), F.col("capacity_max")
    ranges = catalog.select(F.greatest(low, F.lit(1)).alias("lo"), F.least(high, high + low - 1).alias("hi"), low.alias("min"))
    ranges = ranges.where("min is not null and lo <= hi").select("lo", "hi")
    end = catalog.agg((F.max("capacity_max") + 1).alias("lo")).where("lo is not null").select("lo", F.col("lo").alias("hi"))
    # One row per room: the window is as small as the catalog.
    before = Window.orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("hi").over(before), F.lit(0))
    return ranges.union(end).select((covered + 1).cast("int").alias("seats_from"), (F.col("lo") - 1).cast("int").alias("seats_to")).where(
        "seats_from <= seats_to")


def recommend_counts(valid: DataFrame, fits: DataFrame, ranked: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog room: how many valid requests it fits, how often it is in the top k and first."""
    per_seat = valid.groupBy("seats").agg(F.count("*").alias("n"))
    fit_counts = fits.join(per_seat, "seats").groupBy("catalog_pos").agg(F.sum("n").alias("fit_count"))
    top = ranked.join(per_seat, "seats").groupBy("catalog_pos").agg(
        F.sum("n").alias("top3_count"),
        F.sum(F.when(F.col("rank") == 1, F.col("n")).otherwise(0)).alias("first_count"),
    )
    return (
        catalog.select("catalog_pos", "room_name")
        .join(fit_counts, "catalog_pos", "left")
        .join(top, "catalog_pos", "left")
        .select(
            "catalog_pos",
            "room_name",
            F.coalesce("fit_count", F.lit(0)).cast("long").alias("fit_count"),
            F.coalesce("top3_count", F.lit(0)).cast("long").alias("top3_count"),
            F.coalesce("first_count", F.lit(0)).cast("long").alias("first_count"),
        )
    )
