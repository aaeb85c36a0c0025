"""Stratified split and folds: quotas, completeness and independence from partitioning."""

import math

from pyspark.sql import functions as F

from roomcast.operators.split import split_quotas, stratified_folds, stratified_split


def _rows(spark):
    # Made-up classes of very different sizes, with repeated feature values.
    data = [(i, 1, "a") for i in range(500)] + [(i, 2, "b") for i in range(37)] + [(i, 3, "c") for i in range(2)]
    return spark.createDataFrame(data, "row_id long, manifest_id long, room string")


def test_quotas_sum_and_bounds():
    counts = {"a": 500, "b": 37, "c": 2, "d": 1}
    q = split_quotas(counts)
    n = sum(counts.values())
    t = math.ceil(n / 5)
    assert sum(q.values()) == t
    for c, k in counts.items():
        assert math.floor(t * k / n) <= q[c] <= math.ceil(t * k / n)


def test_split_is_complete_and_partition_independent(spark):
    rows = _rows(spark)
    a = {(r.row_id, r.manifest_id): r.split for r in stratified_split(rows, "room", ["row_id", "manifest_id"]).collect()}
    b = {
        (r.row_id, r.manifest_id): r.split
        for r in stratified_split(rows.repartition(7).orderBy(F.rand(3)), "room", ["row_id", "manifest_id"]).collect()
    }
    assert a == b and len(a) == 539
    tests = [k for k, v in a.items() if v == "test"]
    assert len(tests) == math.ceil(539 / 5)
    other_seed = stratified_split(rows, "room", ["row_id", "manifest_id"], seed=7).collect()
    assert {(r.row_id, r.manifest_id) for r in other_seed if r.split == "test"} != set(tests)


def test_folds_are_balanced(spark):
    rows = _rows(spark)
    folds = stratified_folds(rows, "room", ["row_id", "manifest_id"], k=5)
    counts = {(r.room, r.fold): r.n for r in folds.groupBy("room", "fold").agg(F.count("*").alias("n")).collect()}
    for room, n in (("a", 500), ("b", 37)):
        sizes = [counts.get((room, f), 0) for f in range(5)]
        assert sum(sizes) == n and max(sizes) - min(sizes) <= 1
