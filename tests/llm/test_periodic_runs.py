import random

import numpy as np
from pyspark.sql import types as T

from roomcast.llm.periodic_runs import block_occurrences, find_runs, without_periodic_runs


def plain_runs(words):
    """Every maximal stretch of each period, keeping the smallest period of a stretch."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i > start and i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def periodic_texts(seed, n):
    """Rows of numbers with nested and neighbouring repetitions, made up for the test."""
    rng = random.Random(seed)
    for _ in range(n):
        row = []
        for _ in range(rng.randrange(1, 5)):
            unit = [rng.randrange(1, rng.choice([2, 3, 9])) for _ in range(rng.randrange(1, 24))]
            if rng.random() < 0.3:
                unit = unit * rng.randrange(1, 6) + [7]
            row += (unit * rng.randrange(1, 9))[rng.randrange(0, 3):]
        yield row


def test_runs_equal_a_plain_search():
    for row in periodic_texts(seed=5, n=1500):
        assert [tuple(r) for r in find_runs(np.array(row, np.int64)).tolist()] == plain_runs(row), row


def test_blocks_are_found_at_every_scale():
    rng = np.random.default_rng(1)
    for size in (1, 2, 8, 64):
        ids = np.concatenate([rng.integers(1, 3, 40 * size), np.zeros(3 * size, np.int64)]).astype(np.uint64)
        blocks = np.arange(0, 38 * size, size)
        ids[7 * size + 3 * size // 2:][:size] = ids[6 * size:7 * size]
        expected = {(b, d) for b in blocks.tolist() for d in range(size, 2 * size)
                    if (ids[b:b + size] == ids[b + d:b + d + size]).all()}
        found = block_occurrences(ids, blocks, size)
        assert set(zip(found[0].tolist(), found[1].tolist())) == expected


def test_long_uniform_and_nested_texts():
    assert find_runs(np.ones(300_000, np.int64)).tolist() == [[0, 300_000, 1]]
    nested = np.array(([1] * 100 + [2]) * 2000)
    runs = find_runs(nested)
    assert [0, len(nested), 101] in runs.tolist() and len(runs) == 2001


def test_documents_keep_one_period(spark):
    rows = [(1, "a b c " * 5 + "end", 0), (2, None, 0), (3, "", 0), (4, " \n\t", 0), (5, "x " * 5, 0), (6, "x\n" * 6, 0),
            (6, "x\n" * 6, 0), (None, "start " + "né wo\u00a0rd " * 4, 0), (8, "b c a b c a b c", 0)]
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                           T.StructField("runs", T.IntegerType())])
    found = without_periodic_runs(spark.createDataFrame(rows, schema)).collect()
    got = sorted(((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found))
    assert got == [
        (0, 9, [(1, 8, 2)], "start né wo\u00a0rd"), (1, 16, [(0, 15, 3)], "a b c end"), (2, 0, [], ""), (3, 0, [], ""),
        (4, 0, [], ""), (5, 5, [], "x x x x x"), (6, 6, [(0, 6, 1)], "x"), (6, 6, [(0, 6, 1)], "x"),
        (8, 8, [], "b c a b c a b c")]
    assert without_periodic_runs(spark.createDataFrame([], schema)).collect() == []
