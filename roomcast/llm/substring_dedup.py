"""Removing passages that already stand earlier in the corpus.

Every document is parsed, from left to right, into factors: stretches that can
be copied from earlier text. The earlier text is indexed in blocks, by the
hashes of all its word windows. The smallest hash among the shorter word runs
inside a window decides on its block. Equal windows share it, so a window is
looked up in one block however large the corpus is, and neighbouring windows
mostly do, so a repeated passage meets few blocks. A factor begins
at the first window that is found and reaches as far as the following windows
are found too. Windows across the boundary of two factors are looked up like
all others, so the result doesn't depend on where a factor happens to end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.llm.tables import documents
from roomcast.llm.words import mixed, sequence_hashes, word_hashes

WINDOW_WORDS = 20
CHUNK_BYTES = 12_000_000
BLOCK_BYTES = 4_000_000
ENTRIES = pa.schema([("block", pa.int64()), ("hashes", pa.binary()), ("docs", pa.binary()), ("starts", pa.binary())])
FOUND = pa.schema([("doc_id", pa.int64()), ("starts", pa.list_(pa.int32()))])


def _planes(values: np.ndarray) -> bytes:
    """Differences of ``values``, byte plane by byte plane: planes without content vanish when compressed."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return steps.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _values(planes: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    steps = np.frombuffer(planes, np.uint8).reshape(size, -1).T.copy().view(dtype)
    return np.cumsum(steps.ravel(), dtype=dtype)


def _anchors(words: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` words, the smallest hash among the runs of about half as many words inside it."""
    length = (width + 1) // 2
    smallest, span = sequence_hashes(words, length), 1
    while span < width - length + 1:
        step = min(span, width - length + 1 - span)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        span += step
    return smallest


def _stand_earlier(hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Mask of the windows whose hash comes before them at another place; a repeated row is no other place."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[:len(order)]
    first = np.empty(len(order), np.int64)
    first[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return (ids != ids[first]) | (starts != starts[first])


def _chunk_entries(docs: list[tuple[int, np.ndarray, np.ndarray]], n_blocks: int) -> pa.Table:
    """Index entries of one chunk of documents, split by block.

    Windows that already stand earlier in the chunk are settled here and travel
    without their hash, so a block gets a hash once per chunk at most.
    """
    docs.sort(key=lambda d: d[0])
    hashes = np.concatenate([h for _, h, _ in docs])
    ids = np.repeat(np.array([d for d, _, _ in docs], np.int64), [len(h) for _, h, _ in docs])
    starts = np.concatenate([np.arange(len(h), dtype=np.int32) for _, h, _ in docs])
    first = ~_stand_earlier(hashes, ids, starts)
    # Small hashes are chosen more often as the smallest, so their bits are spread again.
    blocks = (mixed(np.concatenate([a for _, _, a in docs])) >> np.uint64(33)).astype(np.int64) % n_blocks
    rows = []
    for settled in (False, True):
        chosen = np.flatnonzero(first != settled)
        order = chosen[np.argsort(ids[chosen] % n_blocks if settled else blocks[chosen], kind="stable")]
        key = ids[order] % n_blocks if settled else blocks[order]
        for part in np.split(order, np.flatnonzero(np.diff(key)) + 1):
            if len(part):
                block = int(ids[part[0]] % n_blocks if settled else blocks[part[0]])
                rows.append((block, None if settled else hashes[part].tobytes(), _planes(ids[part]), _planes(starts[part])))
    return pa.table([list(c) for c in zip(*rows)], schema=ENTRIES)


def _index_entries(n_blocks: int, width: int):
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py().encode()
                words = word_hashes(text.split())
                hashes = sequence_hashes(words, width)
                if len(hashes):
                    docs.append((doc_id.as_py(), hashes, _anchors(words, width)))
                    size += len(text)
                if size >= CHUNK_BYTES:
                    yield from _chunk_entries(docs, n_blocks).to_batches()
                    docs, size = [], 0
        if docs:
            yield from _chunk_entries(docs, n_blocks).to_batches()

    return entries


def _by_document(ids: np.ndarray, starts: np.ndarray) -> pa.Table:
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    cuts = np.flatnonzero(np.diff(ids)) + 1
    offsets = np.concatenate([[0], cuts, [len(ids)]]).astype(np.int32) if len(ids) else np.zeros(1, np.int32)
    return pa.table([pa.array(ids[offsets[:-1]]), pa.ListArray.from_arrays(pa.array(offsets), pa.array(starts))], schema=FOUND)


def _found_earlier(block: pa.Table) -> pa.Table:
    """Windows of one block that stand earlier as well, as window starts per document."""
    hashes, ids, starts, settled = [], [], [], []
    for h, d, s in zip(*[block.column(c).to_pylist() for c in ("hashes", "docs", "starts")]):
        entry = (_values(d, np.int64), _values(s, np.int32))
        if h is None:
            settled.append(entry)
        else:
            hashes.append(np.frombuffer(h, np.uint64))
            ids.append(entry[0])
            starts.append(entry[1])
    if hashes:
        h, d, s = np.concatenate(hashes), np.concatenate(ids), np.concatenate(starts)
        ordered = np.sort(h)
        shared = np.flatnonzero(np.isin(h, ordered[1:][ordered[1:] == ordered[:-1]]))
        h, d, s = h[shared], d[shared], s[shared]
        order = np.lexsort((s, d))
        later = order[_stand_earlier(h[order], d[order], s[order])]
        settled.append((d[later], s[later]))
    return _by_document(np.concatenate([e[0] for e in settled]), np.concatenate([e[1] for e in settled]))


def repeated_windows(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Windows of ``width`` words that also start earlier, as (doc_id, starts).

    Earlier means in a document with a smaller doc_id, or further left in the
    same one. A document may have several rows.
    """
    texts = docs.where("text is not null and doc_id is not null").select("doc_id", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // BLOCK_BYTES + 1
    entries = texts.mapInArrow(_index_entries(n_blocks, width), "block long, hashes binary, docs binary, starts binary")
    return entries.groupBy("block").applyInArrow(_found_earlier, "doc_id long, starts array<int>")


def removed_words(n_words: int, starts: np.ndarray, width: int = WINDOW_WORDS) -> np.ndarray:
    """Mask of the words covered by windows at ``starts``."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change[:-1]) > 0


def _kept_text(width: int):
    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def kept_text(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, starts in zip(texts, found):
            words = (text or "").encode().split()
            if starts is not None and len(starts):
                gone = removed_words(len(words), np.asarray(starts), width)
                kept = [w for w, g in zip(words, gone.tolist()) if not g]
            else:
                kept = words
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    return kept_text


def without_repeated_passages(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Every document of ``docs`` (doc_id, text) without the passages that stand earlier.

    Words are separated by ASCII white space. Each word that lies in a window
    of ``width`` words which also starts earlier is removed; windows are judged
    on the whole input, not on what is left of it. Returns doc_id, n_words,
    n_removed and kept_text (the remaining words, joined by one space), one row
    per input row. A null text has no words; a row without a doc_id keeps all
    its words and is no source for others. Rows that share a doc_id are taken
    for one document and lose the same positions; a repeated row is no source
    for its own copy.
    """
    found = repeated_windows(docs, width).groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("starts"))
    found = found.select(F.col("doc_id").alias("of_doc"), "starts")
    joined = docs.select("doc_id", "text").join(found, F.col("doc_id") == F.col("of_doc"), "left")
    return joined.select("doc_id", _kept_text(width)("text", "starts").alias("k")).select("doc_id", "k.*")


def substring_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document of the corpus, as word counts and the SHA-256 of the kept words."""
    kept = without_repeated_passages(documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
