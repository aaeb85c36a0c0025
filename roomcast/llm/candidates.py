"""From buckets of possibly similar items to the components of those that are.

Pairing all items of a bucket grows with the square of its size. Instead every
item is first compared with up to three hubs of its bucket, which settles small
buckets. What these comparisons connect needs no further comparison. Items that
still share a bucket with another component are then paired by the rarest
elements of their sets, which similar sets must share, so no link between
components is missed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomcast.llm.components import connected_components
from roomcast.llm.tables import stored

BITMAP_WORDS = 8


def _bitmap() -> Column:
    """Aggregate the hashes in column ``element`` into a bitmap in which each flips one bit.

    Two sets differ in at least as many elements as their bitmaps differ in bits.
    """
    word = f"pmod(shiftright(element, 6), {BITMAP_WORDS})"
    bit = "shiftleft(1L, cast(element & 63 as int))"
    return F.array(*[F.expr(f"bit_xor(if({word} = {i}, {bit}, 0L))") for i in range(BITMAP_WORDS)])


def _differing_bits(x: Column, y: Column) -> Column:
    return reduce(add, [F.bit_count(x[i].bitwiseXOR(y[i])) for i in range(BITMAP_WORDS)])


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """Memberships (bucket, id) in buckets of at least two items, with the bucket's ``hubs``.

    ``buckets`` holds every membership once. The first hub is the item that
    meets most others over all of its buckets. In a group of altered copies that
    is the text they derive from, to which they are closer than to each other.
    The items with the smallest and the largest id are hubs too.
    """
    # Dealt by bucket once, for the counts and for the join with them.
    dealt = buckets.select("bucket", "id").repartition("bucket")
    sizes = dealt.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(dealt.join(sizes, "bucket"), "buckets")
    met = shared.groupBy("id").agg(F.sum("n").alias("met"))
    hubs = shared.join(met, "id").groupBy("bucket").agg(
        F.array_distinct(F.array(F.max(F.struct("met", "id"))["id"], F.min("id"), F.max("id"))).alias("hubs"))
    return shared.join(hubs, "bucket").select("bucket", "id", "hubs")


def _contended(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The ids that still share a bucket with an item of another component, with their component as label.

    A bucket's hubs have been compared with all of its items.
    """
    placed = members.where("not array_contains(hubs, id)").join(labels, members.id == labels.node, "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("label"))
    mixed = placed.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    return placed.join(mixed.select("bucket"), "bucket", "left_semi").select("id", "label").distinct()


def _rarest_elements(elements: DataFrame, threshold: float) -> DataFrame:
    """The elements by which each set must meet any similar one, as (element, id, size, bitmap, place).

    With all sets in one common order, rare elements first, two sets of
    similarity ``threshold`` already share one of their first elements.
    ``place`` is an element's position in its set, from 1.
    """
    counts = elements.groupBy("element").count().where("count > 1")
    sizes = elements.groupBy("id").agg(F.count("*").alias("size"), _bitmap().alias("bitmap"))
    shared = elements.join(counts, "element").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("count", "element"))).alias("shared"))
    # Elements that no other set has come before all shared ones.
    alone = F.col("size") - F.size("shared")
    first = F.col("size") - F.ceil(F.col("size") * threshold - 1e-9) + 1
    sets = shared.join(sizes, "id").withColumn("alone", alone).withColumn("left", (first - alone).cast("int"))
    entries = sets.where("left > 0").select(
        "id", "size", "bitmap", "alone", F.posexplode(F.expr("slice(shared, 1, left)")).alias("i", "entry"))
    return entries.select(F.col("entry.element").alias("element"), "id", "size", "bitmap",
                          (F.col("alone") + F.col("i") + 1).alias("place"))


def _across_components(entries: DataFrame, placed: DataFrame, threshold: float) -> DataFrame:
    """Pairs from different components that share an element early enough to be similar.

    The most frequent component of an element is not paired with itself: only
    items outside it are paired with the element's other items. What follows a
    shared element in both sets bounds their overlap, and so do the bitmaps of
    the whole sets; pairs that can't reach the threshold are dropped as they are
    formed.
    """
    entries = stored(entries.join(placed, "id"), "elements")
    sizes = entries.groupBy("element", "label").count()
    main = sizes.groupBy("element").agg(
        F.max(F.struct("count", "label"))["label"].alias("main"), F.count("*").alias("n_labels"))
    entries = entries.join(main.where("n_labels > 1").select("element", "main"), "element")
    outside = entries.where("label <> main").select(
        "element", F.col("id").alias("x"), F.col("label").alias("x_label"), F.col("size").alias("x_size"),
        F.col("place").alias("x_place"), F.col("bitmap").alias("x_bitmap"))
    overlap = F.least(F.col("size") - F.col("place"), F.col("x_size") - F.col("x_place")) + 1
    sizes_sum = F.col("size") + F.col("x_size")
    differing = _differing_bits(F.col("bitmap"), F.col("x_bitmap"))
    return (outside.join(entries, "element")
            .where("label <> x_label and (label = main or x < id)")
            .where(overlap * (1 + threshold) >= threshold * sizes_sum - 1e-6)
            .where(differing * (1 + threshold) <= (1 - threshold) * sizes_sum + 1e-6)
            .select(F.least("x", "id").alias("a"), F.greatest("x", "id").alias("b")).distinct())


def similar_components(
    members: DataFrame,
    contents: Callable[[DataFrame], DataFrame],
    elements: Callable[[DataFrame], DataFrame],
    similar: Callable[[Column, Column], Column],
    threshold: float,
    plausible: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
) -> DataFrame:
    """Components of the items that are truly similar, as (node, component).

    ``members`` comes from ``shared_buckets``. ``contents`` takes the ids that
    share a bucket (column id) and returns their contents (id, content), which
    are fetched once; ``elements`` turns contents into the distinct elements of
    their sets (id, element), whose Jaccard similarity counts; ``similar``
    decides on two contents whether it reaches ``threshold``. ``plausible`` may
    drop pairs (a, b) before their contents are fetched. Items without a link
    do not appear.
    """
    members = stored(members, "buckets")
    tried = members.select("id", F.explode("hubs").alias("hub")).where("id <> hub").select(
        F.least("hub", "id").alias("a"), F.greatest("hub", "id").alias("b")).distinct()
    tried = stored(tried, "pairs")
    items = stored(contents(members.select("id").distinct()), "contents")

    def confirmed(pairs: DataFrame) -> DataFrame:
        left = items.select(F.col("id").alias("a"), F.col("content").alias("content_a"))
        right = items.select(F.col("id").alias("b"), F.col("content").alias("content_b"))
        both = plausible(pairs).join(left, "a").join(right, "b")
        return stored(both.where(similar(F.col("content_a"), F.col("content_b"))).select("a", "b"), "links")

    links = confirmed(tried)
    labels = stored(connected_components(links), "labels")
    placed = stored(_contended(members, labels), "contended")
    sets = stored(elements(items.join(placed, "id", "left_semi")), "elements")
    rest = _across_components(_rarest_elements(sets, threshold), placed, threshold)
    rest = stored(rest.join(tried, ["a", "b"], "left_anti"), "pairs")
    if rest.isEmpty():
        return labels
    known = labels.select(F.col("component").alias("a"), F.col("node").alias("b"))
    return stored(connected_components(known.where("a <> b").union(confirmed(rest))), "labels")
