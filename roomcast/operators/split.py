"""Seeded, stratified splits and folds that do not depend on partitioning.

Every row gets a 64-bit hash of (seed, key columns). Within its class a row's
*class rank* is its position when the class is ordered by that hash. To avoid
a window over a whole class (one class may hold a large share of all rows),
the hash's top bits pick one of ``buckets`` buckets; bucket sizes are counted
per class, turned into offsets, and rows are only ranked inside their
(class, bucket) partition. The rank is then offset + rank in bucket.

A row's choice depends only on its own key, the seed and its class's counts,
so the same input and seed give the same result whatever the row order.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomcast.operators.joins import broadcast_if_small

DEFAULT_SEED = 42
DEFAULT_BUCKETS = 1024
TEST_FRACTION = 0.2


def with_class_rank(df: DataFrame, label: str, key_cols: list[str], seed: int = DEFAULT_SEED,
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``class_rank`` (0-based position of the row within its class in seeded hash order)."""
    bits = max(1, int(math.log2(buckets)))
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    keyed = df.withColumn("_h", h).withColumn("_bucket", F.shiftrightunsigned(F.col("_h"), 64 - bits).cast("int"))
    counts = keyed.groupBy(label, "_bucket").agg(F.count("*").alias("_n"))
    # Offsets per (class, bucket): a small table of at most classes x buckets rows.
    w = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    ranked = keyed.join(broadcast_if_small(offsets), [label, "_bucket"])
    in_bucket = Window.partitionBy(label, "_bucket").orderBy(
        # Buckets are the hash's top bits, so rows are ordered by the hash read as unsigned:
        # flipping the sign bit turns that into Spark's signed order.
        F.col("_h").bitwiseXOR(F.lit(-(2**63))), *[F.col(c) for c in key_cols]
    )
    return ranked.withColumn(
        "class_rank", (F.col("_offset") + F.row_number().over(in_bucket) - 1).cast("long")
    ).drop("_h", "_bucket", "_offset")


def split_quotas(class_counts: dict, test_fraction: float = TEST_FRACTION) -> dict:
    """Test rows per class: ``t = ceil(f * n)`` shared by largest remainder (ties by class)."""
    n = sum(class_counts.values())
    t = math.ceil(Fraction(str(test_fraction)) * n)
    base = {c: (t * k) // n for c, k in class_counts.items()}
    rest = t - sum(base.values())
    order = sorted(class_counts, key=lambda c: (-((t * class_counts[c]) % n), c))
    for c in order[:rest]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, label: str, key_cols: list[str], test_fraction: float = TEST_FRACTION,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``split`` = ``train`` or ``test`` with per-class test counts from ``split_quotas``."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count("*").alias("n")).collect()}
    quotas = split_quotas(counts, test_fraction)
    spark = df.sparkSession
    quota_df = spark.createDataFrame(list(quotas.items()), f"{label} string, _quota long")
    ranked = with_class_rank(df, label, key_cols, seed)
    return ranked.join(F.broadcast(quota_df), label).withColumn(
        "split", F.when(F.col("class_rank") < F.col("_quota"), "test").otherwise("train")
    ).drop("_quota", "class_rank")


def stratified_folds(df: DataFrame, label: str, key_cols: list[str], k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``fold`` in 0..k-1: each class's rows dealt round-robin in seeded hash order."""
    return with_class_rank(df, label, key_cols, seed).withColumn(
        "fold", (F.col("class_rank") % k).cast("int")
    ).drop("class_rank")
