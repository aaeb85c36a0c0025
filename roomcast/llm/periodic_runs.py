"""Finding stretches of a text in which the same words repeat over and over.

A run is a stretch of words with a smallest period q (words q apart are equal)
that covers at least four periods and can't be extended. Periods are searched
at dyadic scales. At scale B, which stands for the periods from B to 2B - 1,
the text is cut into blocks of B words. A long enough run holds two or more
neighbouring blocks that occur again q words later. The squared differences
between a block and every place of the window behind it are a convolution,
computed by a number-theoretic transform, so their sums are exact modulo a
prime and zero wherever the block occurs. These distances are then extended
word by word to the ends of the run, which also settles the rare sums that are
zero only modulo the prime.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MIN_LENGTH = 6
MIN_PERIODS = 4
# 3 * 2^30 + 1 is prime and 5 generates its residues, so transforms of up to 2^30 places exist.
PRIME, GENERATOR = 3 * 2**30 + 1, 5
P = np.uint64(PRIME)
# Texts are searched together until they hold this many words; a longer text is searched alone.
CHUNK_WORDS = 200_000
TRANSFORM_PLACES = 1 << 19

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("collapsed", pa.string())])


def _reduced(x: np.ndarray) -> np.ndarray:
    return x - x // P * P


def _wrapped(x: np.ndarray) -> np.ndarray:
    """Values below twice the prime, reduced: subtracting too much wraps around to a larger value."""
    return np.minimum(x, x - P)


@lru_cache(maxsize=64)
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``, as a column."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    if inverse:
        root = pow(root, -1, PRIME)
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate([powers, _reduced(powers * np.uint64(pow(root, len(powers), PRIME)))])
    return powers[:, None]


def _transform(columns: np.ndarray) -> None:
    """Number-theoretic transform of every column in place; the places come out in bit-reversed order."""
    size, n = columns.shape
    half = size // 2
    while half:
        pairs = columns.reshape(-1, 2, half, n)
        x, y = pairs[:, 0], pairs[:, 1]
        difference = _wrapped(x + (P - y))
        pairs[:, 0] = _wrapped(x + y)
        pairs[:, 1] = _reduced(difference * _roots(half, False))
        half //= 2


def _transform_back(columns: np.ndarray) -> None:
    """Undo ``_transform`` but for the factor ``len(columns)``."""
    size, n = columns.shape
    half = 1
    while half < size:
        pairs = columns.reshape(-1, 2, half, n)
        x, y = pairs[:, 0].copy(), _reduced(pairs[:, 1] * _roots(half, True))
        pairs[:, 0] = _wrapped(x + y)
        pairs[:, 1] = _wrapped(x + (P - y))
        half *= 2


def block_occurrences(ids: np.ndarray, blocks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of ``size`` ids occur again, as (block start, distance), for distances below ``2 * size``.

    Distances start at ``size``. ``ids`` must reach three block sizes behind the
    last block start. A sum of squared differences that is a multiple of the
    prime counts as zero, so a returned place may still differ; no occurrence is missing.
    """
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    step = max(1, TRANSFORM_PLACES // (2 * size))
    for at in range(0, len(blocks), step):
        some = blocks[at:at + step]
        block = np.zeros((2 * size, len(some)), np.uint64)
        block[:size] = ids[some + np.arange(size - 1, -1, -1)[:, None]]
        window = np.zeros_like(block)
        window[:-1] = ids[some + np.arange(size, 3 * size - 1)[:, None]]
        block_squares = _reduced(_reduced(block * block).sum(0))
        sums = np.zeros((2 * size + 1, len(some)), np.uint64)
        np.cumsum(_reduced(window * window), axis=0, out=sums[1:])
        squares = _reduced(sums[size:2 * size] - sums[:size] + block_squares)
        _transform(block)
        _transform(window)
        products = _reduced(block * window)
        _transform_back(products)
        twice = np.uint64(2 * pow(2 * size, -1, PRIME) % PRIME)
        distance, column = np.nonzero(_reduced(products[size - 1:2 * size - 1] * twice) == squares)
        found.append((some[column], distance + size))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _nearest_equal(ids: np.ndarray) -> np.ndarray:
    """Distance from every place to the nearest other place with the same id."""
    order = np.argsort(ids, kind="stable")
    gaps = np.where(ids[order[1:]] == ids[order[:-1]], np.diff(order), len(ids))
    nearest = np.full(len(ids), len(ids))
    nearest[order[:-1]] = gaps
    nearest[order[1:]] = np.minimum(nearest[order[1:]], gaps)
    return nearest


def _blocks_to_search(near: np.ndarray, size: int) -> np.ndarray:
    """Starts of the blocks in stretches long enough for a run, all of whose words have an equal one near."""
    edges = np.flatnonzero(np.diff(near, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= max(MIN_LENGTH, MIN_PERIODS * size)
    first, last = -(-starts[long] // size), (ends[long] - 2 * size) // size
    n = last - first + 1
    return (np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())) * size


def _exact_runs(ids: np.ndarray, start: int, end: int, period: int) -> np.ndarray:
    """The runs of a period that begin and end between two places, compared word by word."""
    equal = ids[start:end] == ids[start + period:end + period]
    edges = np.flatnonzero(np.diff(equal, prepend=False, append=False))
    starts, lengths = start + edges[::2], edges[1::2] - edges[::2] + period
    runs = np.stack([starts, lengths, np.full(len(starts), period)], axis=1)
    return runs[lengths >= max(MIN_LENGTH, MIN_PERIODS * period)]


def find_runs(ids: np.ndarray) -> np.ndarray:
    """All runs in a row of ids, as rows (start, length, period) in order of start and period.

    Ids are positive and smaller than the prime.
    """
    n = len(ids)
    nearest = _nearest_equal(ids)
    # Places behind the text are zero, which equals no id.
    ids = np.concatenate([ids.astype(np.uint64), np.zeros(n + 4, np.uint64)])
    runs, size = np.empty((0, 3), np.int64), 1
    while MIN_PERIODS * size <= n:
        blocks, distances = block_occurrences(ids, _blocks_to_search(nearest < 2 * size, size), size)
        # A block that recurs inside a run of a smaller period only shows a multiple of that period.
        if len(runs):
            reach = np.maximum.accumulate(runs[:, 0] + runs[:, 1])
            before = np.searchsorted(runs[:, 0], blocks, "right")
            new = (before == 0) | (reach[before - 1] < blocks + distances + size)
            blocks, distances = blocks[new], distances[new]
        order = np.lexsort((blocks, distances))
        blocks, distances = blocks[order], distances[order]
        # Neighbouring blocks that recur at one distance form a chain. Its run ends less than a block beyond it.
        first = np.flatnonzero((np.diff(blocks, prepend=-1) != size) | (np.diff(distances, prepend=0) != 0))
        covered = np.diff(np.append(first, len(blocks))) * size
        blocks, distances = blocks[first], distances[first]
        long = covered + 2 * size - 2 >= (MIN_PERIODS - 1) * distances
        exact = [_exact_runs(ids, max(0, b - size), b + c + size, d)
                 for b, c, d in zip(blocks[long].tolist(), covered[long].tolist(), distances[long].tolist())]
        runs = np.concatenate([runs, *exact])
        runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
        size *= 2
    return runs


def _searched(doc_ids: list, words: list[list[bytes]]) -> pa.RecordBatch:
    """Runs and remaining words of several texts, which are searched as one row of numbers.

    A number of its own in front of every text keeps runs within their text.
    """
    numbers = defaultdict(count(1).__next__)
    ids = []
    for i, text in enumerate(words):
        ids.append(numbers[i])
        ids += map(numbers.__getitem__, text)
    runs = find_runs(np.array(ids, np.int64))
    lengths = np.array([len(text) for text in words])
    before = np.cumsum(lengths + 1) - lengths
    owner = np.searchsorted(before, runs[:, 0], "right") - 1
    runs[:, 0] -= before[owner]
    bounds = np.searchsorted(owner, np.arange(len(words) + 1))
    for i in np.unique(owner).tolist():
        repeated = np.zeros(lengths[i], bool)
        for start, length, period in runs[bounds[i]:bounds[i + 1]].tolist():
            repeated[start + period:start + length] = True
        words[i] = [w for w, r in zip(words[i], repeated.tolist()) if not r]
    entries = pa.StructArray.from_arrays([pa.array(c) for c in runs.T.copy()], fields=list(RUN))
    return pa.RecordBatch.from_arrays([
        pa.array(doc_ids, pa.int64()), pa.array(lengths, pa.int64()),
        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), entries),
        pa.array([b" ".join(text).decode() for text in words], pa.string())], schema=FOUND)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    doc_ids, words, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            doc_ids.append(doc_id.as_py())
            words.append((text.as_py() or "").encode().split())
            size += len(words[-1])
            if size >= CHUNK_WORDS:
                yield _searched(doc_ids, words)
                doc_ids, words, size = [], [], 0
    if doc_ids:
        yield _searched(doc_ids, words)


def without_periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every document of ``docs`` (doc_id, text), and its text with one period left of each.

    Words are separated by ASCII white space. A run is a stretch of at least
    six words and four periods; start counts words from 0. Returns one row per
    input row, without a shuffle: doc_id, n_words, runs (array of start,
    length, period, in this order) and collapsed, the words that remain when of
    each run all but the first period is dropped, joined by one space. A null
    text has no words and an empty collapsed text. Other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _search, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
