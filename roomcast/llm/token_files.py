"""Token-id files: entropy-coded shards of a tokenised corpus.

A shard holds whole documents. Its payload starts with one static frequency
table, which all its blocks share. Every block is an independent asymmetric
numeral system stream of interleaved lanes, so blocks can be decoded in
parallel. The block directory gives each block's place, length and checksum.

Payload, little-endian: number of symbols, bits of the frequency scale and
number of blocks (u32 each); symbols and frequencies (u32 arrays); per block its
number of ids, number of stream words and CRC-32 of the ids (u32 each); then
per block the final lane states (u64) and the stream (u32).
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.llm.bpe import tokenizer_file
from roomcast.llm.tables import documents
from roomcast.session import new_work_dir

END_ID = 2
LANES = 1024
BLOCK_IDS = 1 << 18
SHARD_IDS = 1 << 20
CACHED_WORDS = 600_000
WORDS_AT_ONCE = 1000
DOCUMENTS_AT_ONCE = 500
LOW, WORD_BITS, STATE_BITS = np.uint64(1 << 31), np.uint64(32), 63

SHARDS = "part int, start long, n_ids long, doc_ids array<long>, lengths array<long>, payload binary"
SHARD_SCHEMA = pa.schema([
    ("part", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("payload", pa.binary())])


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Symbols, their frequencies scaled to a power of two, and that power. Every symbol gets at least one."""
    symbols, counts = np.unique(ids, return_counts=True)
    bits = max(12, int(len(symbols)).bit_length() + 2)
    spare = (1 << bits) - len(symbols)
    scaled = 1 + counts.astype(np.uint64) * np.uint64(spare) // np.uint64(max(1, len(ids)))
    if len(symbols):
        scaled[np.argmax(counts)] += np.uint64((1 << bits) - int(scaled.sum()))
    return symbols.astype(np.uint32), scaled.astype(np.uint32), bits


def encode_block(places: np.ndarray, freqs: np.ndarray, starts: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Final lane states and stream of a block, given each id's place in the frequency table."""
    state, stream = np.full(LANES, LOW, np.uint64), []
    shift, room = np.uint64(bits), np.uint64(STATE_BITS - bits)
    for at in range((len(places) - 1) // LANES * LANES, -1, -LANES):
        row = places[at:at + LANES]
        f, x = freqs[row], state[:len(row)]
        full = x >= (f << room)
        stream.append(x[full].astype(np.uint32))
        x = np.where(full, x >> WORD_BITS, x)
        quotient = x // f
        state[:len(row)] = (quotient << shift) + (x - quotient * f) + starts[row]
    return state, np.concatenate(stream[::-1]) if stream else np.empty(0, np.uint32)


def decode_block(n: int, state: np.ndarray, stream: np.ndarray, freqs: np.ndarray, starts: np.ndarray,
                 slots: np.ndarray, bits: int) -> np.ndarray:
    """Places in the frequency table of the ``n`` ids of a block."""
    state, places, at = state.copy(), np.empty(n, slots.dtype), 0
    shift, mask = np.uint64(bits), np.uint64((1 << bits) - 1)
    for first in range(0, n, LANES):
        x = state[:min(LANES, n - first)]
        slot = x & mask
        row = places[first:first + len(x)] = slots[slot]
        x = freqs[row] * (x >> shift) + slot - starts[row]
        low = np.flatnonzero(x < LOW)
        x[low] = (x[low] << WORD_BITS) | stream[at:at + len(low)]
        at += len(low)
        state[:len(x)] = x
    return places


def encode_ids(ids: np.ndarray) -> bytes:
    """The payload of a shard."""
    symbols, freqs, bits = frequency_table(ids)
    wide = freqs.astype(np.uint64)
    starts = np.cumsum(wide) - wide
    places = np.searchsorted(symbols, ids)
    directory, streams = [], []
    for at in range(0, len(ids), BLOCK_IDS):
        state, stream = encode_block(places[at:at + BLOCK_IDS], wide, starts, bits)
        part = ids[at:at + BLOCK_IDS]
        directory += [len(part), len(stream), zlib.crc32(part.astype("<u4").tobytes())]
        streams += [state.astype("<u8").tobytes(), stream.astype("<u4").tobytes()]
    head = np.array([len(symbols), bits, len(directory) // 3], "<u4")
    return b"".join([head.tobytes(), symbols.astype("<u4").tobytes(), freqs.astype("<u4").tobytes(),
                     np.array(directory, "<u4").tobytes(), *streams])


def decode_ids(payload: bytes) -> np.ndarray:
    """The ids of a shard; a block that does not match its checksum is an error."""
    n_symbols, bits, n_blocks = np.frombuffer(payload, "<u4", 3).tolist()
    symbols = np.frombuffer(payload, "<u4", n_symbols, 12)
    freqs = np.frombuffer(payload, "<u4", n_symbols, 12 + 4 * n_symbols).astype(np.uint64)
    directory = np.frombuffer(payload, "<u4", 3 * n_blocks, 12 + 8 * n_symbols).reshape(-1, 3).tolist()
    starts, slots = np.cumsum(freqs) - freqs, np.repeat(np.arange(n_symbols, dtype=np.uint32), freqs.astype(np.int64))
    at, blocks = 12 + 8 * n_symbols + 12 * n_blocks, []
    for n, n_words, checksum in directory:
        state = np.frombuffer(payload, "<u8", LANES, at)
        stream = np.frombuffer(payload, "<u4", n_words, at + 8 * LANES)
        at += 8 * LANES + 4 * n_words
        ids = symbols[decode_block(n, state, stream, freqs, starts, slots, bits)]
        if zlib.crc32(ids.tobytes()) != checksum:
            raise ValueError("a block of token ids does not match its checksum")
        blocks.append(ids)
    return np.concatenate(blocks) if blocks else np.empty(0, np.uint32)


class CachedTokenizer:
    """The tokenizers library, asked once for each distinct word.

    Texts are normalised and split as the vocabulary file states; what is found
    for a word is kept, up to a fixed number of words. Texts that hold the
    string of a special token are given to the library whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            description = json.load(f)
        self.words_of = regex.compile(description["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.specials = re.compile("|".join(re.escape(t["content"]) for t in description["added_tokens"]))
        suffix = description["model"]["end_of_word_suffix"]
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in description["model"]["vocab"].items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}

    def _words(self, text: str) -> list[str] | None:
        """The words of a text, or None where they must be left to the library."""
        normal = unicodedata.normalize("NFC", text)
        # Character by character, since a capital sigma's lower case depends on its neighbours otherwise.
        normal = normal.lower() if "Σ" not in normal else "".join(map(str.lower, normal))
        if self.specials.search(text) or not unicodedata.is_normalized("NFC", normal):
            return None
        return self.words_of(normal)

    def _learn(self, words: list[str]) -> None:
        groups = [words[at:at + WORDS_AT_ONCE] for at in range(0, len(words), WORDS_AT_ONCE)]
        coded = self.tokenizer.encode_batch_fast([" ".join(some) for some in groups], add_special_tokens=False)
        for some, encoding in zip(groups, coded):
            ids = np.array(encoding.ids, np.uint32)
            ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
            if len(ends) != len(some):
                raise ValueError("the vocabulary's words do not end where its pattern splits them")
            found = ids.tobytes()
            self.known.update(zip(some, [found[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text."""
        split = [self._words(text) for text in texts]
        distinct = set().union(*[words for words in split if words])
        missing = distinct - self.known.keys()
        if len(self.known) + len(missing) > CACHED_WORDS:
            self.known.clear()
            missing = distinct
        self._learn(list(missing))
        return [np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32) if words is None
                else np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint32) for text, words in zip(texts, split)]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> CachedTokenizer:
    """One tokenizer for all tasks of a worker process, so that they share the known words."""
    return CachedTokenizer(path)


def _shards(tokenizer_dir: str | None, end_id: int):
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = _tokenizer(tokenizer_file(tokenizer_dir)), TaskContext.get().partitionId()
        start, doc_ids, texts, size = 0, [], [], 0

        def shard() -> pa.RecordBatch:
            ids = np.concatenate(texts)
            row = [part, start, len(ids), doc_ids, [len(t) for t in texts], encode_ids(ids)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, SHARD_SCHEMA)], schema=SHARD_SCHEMA)

        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                rows = batch.slice(at, DOCUMENTS_AT_ONCE)
                found = tokenizer.encode([text or "" for text in rows.column(1).to_pylist()])
                for doc_id, ids in zip(rows.column(0).to_pylist(), found):
                    doc_ids.append(doc_id)
                    texts.append(np.append(ids, np.uint32(end_id)))
                    size += len(texts[-1])
                    if size >= SHARD_IDS:
                        yield shard()
                        start, doc_ids, texts, size = start + size, [], [], 0
        if texts:
            yield shard()

    return shards


def write_token_files(docs: DataFrame, path: str, tokenizer_dir: str | None = None, end_id: int = END_ID) -> None:
    """Tokenise ``docs`` (doc_id, text) and write the ids below ``path`` in ascending doc_id order.

    ``end_id`` is appended to every document; null and empty texts have only
    that. Documents without a doc_id come first; rows that share one are
    ordered by text. ``path`` must not exist yet.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_shards(tokenizer_dir, end_id), SHARDS).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = decode_ids(row["payload"]).astype("<u4", copy=False)
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]), pa.array(row["lengths"], pa.int64()),
                pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of written token files: doc_id, start (ids of all documents before), n_tokens and ids.

    ids are little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARDS).parquet(path)
    # One number for each partition that was written.
    totals = sorted(shards.groupBy("part").agg(F.sum("n_ids")).collect())
    offsets, before = [], 0
    for part, n in totals:
        offsets.append((part, before))
        before += n
    parts = F.broadcast(spark.createDataFrame(offsets, "part int, before long"))
    placed = shards.join(parts, "part").select(
        (F.col("start") + F.col("before")).alias("start"), "doc_ids", "lengths", "payload")
    return placed.mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token-id files, read them back, and return each document's place and checksum."""
    path = new_work_dir(spark, "token-files")
    write_token_files(documents(spark, data_dir), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
