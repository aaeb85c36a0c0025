"""Byte-pair encoding and decoding with a published vocabulary."""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomcast.llm.tables import documents

VOCABULARY_FILE = "word_bpe_49k.json"
# Every worker process keeps so many words, so this number decides on most of its memory.
CACHED_WORDS = 200_000
# Up to so many symbols, looking through all pairs for the next merge takes less time than a queue.
SHORT_WORD = 40
# Results leave a task in batches of this many documents, so that few of them are in memory together.
ROWS_AT_ONCE = 500
CODED = {"ids": pa.binary(), "n_tokens": pa.int64(), "decoded": pa.string()}


def tokenizer_file(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def plain_parts(text: str) -> list[str]:
    """A text cut at spaces and line ends, which separate words in any case; all else is left to the vocabulary's pattern."""
    return text.replace("\n", " ").split(" ")


class Known(dict):
    """What ``find`` gives for a key, kept for up to a fixed number of keys."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find = find

    def __missing__(self, key: str) -> bytes:
        found = self.find(key)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[key] = found
        return found


class WordBPE:
    """Encoder and decoder for a vocabulary with word ends.

    ``path`` is a tokenizer description in JSON: normalisation to composed
    lower-case characters, a split pattern, byte-level symbols and ranked
    merges. Ids equal those of the tokenizers library without special tokens
    added; the special tokens' own strings in a text get their ids.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            description = json.load(f)
        model = description["model"]
        self.ids = model["vocab"]
        self.end = model["end_of_word_suffix"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.specials = {t["content"]: t["id"] for t in description["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.specials.items()]}
        self.pattern = regex.compile(description["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")")
        self.characters = _byte_characters()
        # The same word comes with different capitals and punctuation around it, so both are kept.
        self.parts, self.words = Known(self._encode_part), Known(self._encode_word)

    def merged(self, symbols: list[str]) -> list[str]:
        """Merge neighbours in order of rank, the leftmost first among equals."""
        return self._merged_short(symbols) if len(symbols) <= SHORT_WORD else self._merged_long(symbols)

    def _merged_short(self, symbols: list[str]) -> list[str]:
        rank, never = self.ranks.get, len(self.ranks)
        ranks = [rank(pair, never) for pair in zip(symbols, symbols[1:])]
        while ranks and (lowest := min(ranks)) < never:
            i = ranks.index(lowest)
            symbols[i] += symbols.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = rank((symbols[i - 1], symbols[i]), never)
            if i < len(ranks):
                ranks[i] = rank((symbols[i], symbols[i + 1]), never)
        return symbols

    def _merged_long(self, symbols: list[str]) -> list[str]:
        """Takes time in proportion to the word's length, but for a logarithm.

        The symbols form a doubly linked list. The queue holds every pair that
        arose; an entry is stale, and skipped, once a symbol of its pair has changed.
        """
        n = len(symbols)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        ranks = self.ranks
        queue = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(queue)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            if j < 0 or symbols[i] != left or symbols[j] != right:
                continue
            symbols[i], symbols[j] = left + right, ""
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0:
                    pair = (symbols[k], symbols[after[k]])
                    if pair in ranks:
                        heapq.heappush(queue, (ranks[pair], k, *pair))
        return [s for s in symbols if s]

    def _encode_word(self, word: str) -> bytes:
        symbols = [self.characters[b] for b in word.encode()]
        symbols[-1] += self.end
        return array("I", [self.ids[s] for s in self.merged(symbols)]).tobytes()

    def _encode_plain(self, text: str) -> bytes:
        text = unicodedata.normalize("NFC", text)
        # Character by character, since a capital sigma's lower case depends on its neighbours otherwise.
        text = text.lower() if "Σ" not in text else "".join(map(str.lower, text))
        return b"".join(map(self.words.__getitem__, self.pattern.findall(text)))

    def _encode_part(self, text: str) -> bytes:
        return b"".join([array("I", [self.specials[part]]).tobytes() if part in self.specials else self._encode_plain(part)
                         for part in self.special_pattern.split(text)])

    def decode(self, ids: Iterable[int]) -> str:
        """The vocabulary's strings, word ends included, joined by one space."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def encode(self, text: str) -> tuple[bytes, int, str]:
        """Ids of a text as little-endian 32-bit integers, their number, and the decoded text."""
        ids = b"".join(map(self.parts.__getitem__, plain_parts(text)))
        return ids, len(ids) // 4, self.decode(memoryview(ids).cast("I"))


def _coded(folder: str | None):
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBPE(tokenizer_file(folder))
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                found = [bpe.encode(t or "") for t in rows.column("text").to_pylist()]
                fields = [pa.array([f[i] for f in found], kind) for i, kind in enumerate(CODED.values())]
                struct = pa.StructArray.from_arrays(fields, list(CODED))
                yield pa.RecordBatch.from_arrays([*rows.columns, struct], [*rows.schema.names, "coded"])

    return coded


def encoded(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with its text encoded and decoded again, in a struct column ``coded``.

    coded holds ids (little-endian unsigned 32-bit integers), n_tokens and
    decoded. Null and empty texts have no tokens. A column of ``docs`` that is
    named coded already is replaced. Nothing is shuffled. The vocabulary file
    must be readable at the same path on every executor.
    """
    docs = docs.drop("coded")
    coded = T.StructType([
        T.StructField("ids", T.BinaryType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("decoded", T.StringType())])
    return docs.mapInArrow(_coded(tokenizer_dir), T.StructType([*docs.schema.fields, T.StructField("coded", coded)]))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text for every document of the corpus."""
    coded = encoded(documents(spark, data_dir).select("doc_id", "text"))
    return coded.select("doc_id", "coded.n_tokens", F.sha2("coded.ids", 256).alias("ids_sha256"),
                        F.sha2("coded.decoded", 256).alias("decoded_sha256"))
