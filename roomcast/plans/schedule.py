"""Jobs that compare bookings and requests by the time they take up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.functions.times import add_time_range
from roomcast.operators.assignment import assign_in_order
from roomcast.operators.overlaps import RANGE, overlap_counts
from roomcast.operators.recommend import seat_fits
from roomcast.plans.cleaning import clean_bookings_frame
from roomcast.plans.recommend import recommend_rooms, validated_requests
from roomcast.session import new_work_dir
from roomcast.sources import configs, tables
from roomcast.sources.sinks import write_parquet

BOOKING = ["department", "duration_hours", "start_time", "end_time", "event_period", "date", "room", "price", "seats"]


def booking_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings that overlap others of their room and date, with the number of others.

    ``repeats`` counts those of the others that equal the booking in every
    field, which tells double entries from double bookings.
    """
    out = new_work_dir(spark, "booking_conflicts")
    write_parquet(clean_bookings_frame(spark, data_dir), out)
    bookings = spark.read.parquet(out)
    counts = overlap_counts(bookings, bookings, ["room", "date"])
    copies = bookings.groupBy(*BOOKING).agg(F.count("*").alias("copies"))
    # A booking that takes up time overlaps itself and its own copies; one without duration doesn't.
    itself = (F.col("start_time") < F.col("end_time")).cast("long")
    judged = copies.join(counts, ["room", "date", *RANGE]).select(
        *BOOKING, (F.col("overlaps") - itself).alias("clashes"), (itself * (F.col("copies") - 1)).alias("repeats"))
    return bookings.join(judged.where("clashes > 0"), BOOKING).select(
        "row_id", "manifest_id", "room", "date", *RANGE, "department", "clashes", "repeats")


def catalog_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each catalog room is booked: room_name, use_date, start_time and end_time of every clean booking.

    Labels lead to catalog rooms through the aliases, or by their own name where they have none.
    """
    aliases = configs.room_alias_entries(tables.room_configs(spark, data_dir)).select(
        F.col("label").alias("room"), "catalog_name", F.lit(True).alias("aliased"))
    linked = clean_bookings_frame(spark, data_dir).join(aliases, "room", "left")
    name = F.when(F.col("aliased"), F.col("catalog_name")).otherwise(F.col("room"))
    return linked.select(name.alias("room_name"), F.col("date").alias("use_date"), *RANGE).where("room_name is not null")


def request_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day and clock range that each request wants; what is missing or can't be read is null."""
    slots = tables.read_table(spark, data_dir, "request_slots").select("request_key", "use_date", "time_text")
    return add_time_range(slots, "time_text").select("request_key", "use_date", *RANGE)


def room_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each recommended room is already booked at the time its request asks for.

    ``clashes`` counts the bookings in the way; it and ``booked`` are null for
    requests that don't say when.
    """
    rooms = recommend_rooms(spark, data_dir).select("request_key", "rank", "room_name")
    out = new_work_dir(spark, "wanted_rooms")
    write_parquet(rooms.join(request_slots(spark, data_dir), "request_key", "left"), out)
    wanted = spark.read.parquet(out)
    place = ["room_name", "use_date"]
    counts = overlap_counts(wanted, catalog_bookings(spark, data_dir), place)
    known = F.col("use_date").isNotNull() & F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
    return wanted.join(counts, [*place, *RANGE], "left").select(
        "request_key", "rank", "room_name", "use_date", *RANGE,
        F.when(known, F.coalesce("overlaps", F.lit(0))).alias("clashes"),
        F.when(known, F.col("overlaps").isNotNull()).alias("booked"))


def assign_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve valid requests first come, first served: each gets its best-fitting room that is still free.

    outcome is ``no_slot`` (the request doesn't say when), ``no_fit`` (no room
    has the capacity), ``full`` (none of those that do is free) or ``assigned``.
    """
    catalog = configs.catalog_rooms(tables.room_configs(spark, data_dir))
    best_first = F.sort_array(F.collect_list(F.struct((-F.col("fit_score")).alias("order"), "catalog_pos")))["catalog_pos"]
    rooms = seat_fits(catalog).groupBy("seats").agg(best_first.alias("rooms"))
    valid = validated_requests(spark, data_dir).where("valid").select("request_key", "received_at", "seats")
    out = new_work_dir(spark, "requests_to_assign")
    write_parquet(valid.join(request_slots(spark, data_dir), "request_key", "left").join(rooms, "seats", "left"), out)
    requests = spark.read.parquet(out)
    booked = catalog_bookings(spark, data_dir).join(catalog.select("room_name", "catalog_pos"), "room_name")
    complete = requests.dropna(subset=["use_date", *RANGE, "rooms"])
    assigned = assign_in_order(complete, booked, catalog.count())
    outcome = (F.when(F.col("use_date").isNull() | F.col("start_time").isNull() | F.col("end_time").isNull(), "no_slot")
               .when(F.col("rooms").isNull(), "no_fit").when(F.col("catalog_pos").isNull(), "full").otherwise("assigned"))
    return requests.join(assigned, "request_key", "left").join(catalog.select("catalog_pos", "room_name"), "catalog_pos", "left").select(
        "request_key", "use_date", *RANGE, outcome.alias("outcome"), "catalog_pos", "room_name")
