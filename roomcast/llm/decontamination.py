"""Finding and removing benchmark passages in training texts.

The benchmark's items go into one generalised suffix automaton over words.
A document's words are streamed through it while the length of the longest
match that ends at each word is tracked.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomcast.llm.tables import documents, stored
from roomcast.sources.tables import read_table

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WINDOW_WORDS = 10
MAX_COVERAGE = 0.5
# Items are matched in blocks of about this many words, so that the automaton on the executors stays small.
BLOCK_WORDS = 100_000


def normal_words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


@dataclass
class Matcher:
    """Suffix automaton of many word sequences, which finds their windows in a text.

    A window is ``width`` consecutive words of an item; an item of fewer words
    is one window.
    """

    width: int = WINDOW_WORDS
    vocabulary: dict[bytes, int] = field(default_factory=dict)
    steps: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    longest: list[int] = field(default_factory=lambda: [0])
    # Items by the state in which one of their windows ends, and that window's length.
    windows: dict[int, dict[int, list[str]]] = field(default_factory=dict)
    shortest: int = WINDOW_WORDS

    @classmethod
    def of(cls, items: list[tuple[str, str]], width: int = WINDOW_WORDS) -> Matcher:
        matcher = cls(width=width, shortest=width)
        texts = [(name, [matcher.vocabulary.setdefault(w, len(matcher.vocabulary)) for w in normal_words(text)])
                 for name, text in items]
        texts = [(name, words) for name, words in texts if words]
        for _, words in texts:
            state = 0
            for word in words:
                state = matcher._extended(state, word)
        for name, words in texts:
            length = min(width, len(words))
            matcher.shortest = min(matcher.shortest, length)
            for end, state, matched in matcher._matches(words):
                if matched >= length and end + 1 >= length:
                    names = matcher.windows.setdefault(matcher._ending(state, length), {}).setdefault(length, [])
                    if not names or names[-1] != name:
                        names.append(name)
        return matcher

    def _new(self, longest: int, steps: dict[int, int], link: int) -> int:
        self.longest.append(longest)
        self.steps.append(steps)
        self.link.append(link)
        return len(self.longest) - 1

    def _split(self, before: int, word: int, state: int) -> int:
        """Give the matches of ``before`` followed by ``word`` a state of their own."""
        copy = self._new(self.longest[before] + 1, dict(self.steps[state]), self.link[state])
        self.link[state] = copy
        while before >= 0 and self.steps[before].get(word) == state:
            self.steps[before][word] = copy
            before = self.link[before]
        return copy

    def _extended(self, last: int, word: int) -> int:
        following = self.steps[last].get(word)
        if following is not None:
            return following if self.longest[following] == self.longest[last] + 1 else self._split(last, word, following)
        new = self._new(self.longest[last] + 1, {}, 0)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.link[last]
        if last >= 0:
            following = self.steps[last][word]
            exact = self.longest[following] == self.longest[last] + 1
            self.link[new] = following if exact else self._split(last, word, following)
        return new

    def _matches(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """(position, state, length) of the longest match that ends at each word."""
        state = length = 0
        for i, word in enumerate(words):
            while state and word not in self.steps[state]:
                state = self.link[state]
                length = self.longest[state]
            if word in self.steps[state]:
                state = self.steps[state][word]
                length += 1
            yield i, state, length

    def _ending(self, state: int, length: int) -> int:
        """The state of the match's last ``length`` words."""
        while self.longest[self.link[state]] >= length:
            state = self.link[state]
        return state

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Mask of the words inside any window's occurrence, and the items with occurring windows."""
        hit, items = np.zeros(len(words), bool), set()
        ids = [self.vocabulary.get(w, -1) for w in words]
        known = np.concatenate([[False], np.array(ids, np.int64) >= 0, [False]])
        edges = np.flatnonzero(known[1:] != known[:-1])
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            # Only runs of words that the benchmark knows can hold a window.
            if end - start < self.shortest:
                continue
            for i, state, length in self._matches(ids[start:end]):
                if length < self.shortest:
                    continue
                state = self._ending(state, self.width) if length >= self.width else state
                while state > 0:
                    for size, names in self.windows.get(state, {}).items():
                        if size <= length:
                            hit[start + i + 1 - size:start + i + 1] = True
                            items.update(names)
                    # Shorter windows can only end here if there are short items.
                    state = self.link[state] if self.shortest < self.width else 0
        return hit, items


def _spans(hit: np.ndarray) -> np.ndarray:
    """First word and end of every run of hit words, one after the other."""
    padded = np.concatenate([[False], hit, [False]])
    return np.flatnonzero(padded[1:] != padded[:-1])


def _search(matcher: Broadcast):
    @F.pandas_udf("n_words long, spans array<int>, items array<string>")
    def search(texts: pd.Series, spans: pd.Series, items: pd.Series) -> pd.DataFrame:
        rows = []
        for text, earlier, names in zip(texts, spans, items):
            words = normal_words(text)
            hit, found = matcher.value.find(words)
            for start, end in zip(earlier[::2], earlier[1::2]):
                hit[start:end] = True
            rows.append((len(words), _spans(hit), sorted(found.union(names))))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return search


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with the benchmark passages found in text, in a struct column ``match``.

    ``benchmark`` has item_id and text; items without words never match, and a
    null item_id counts as an item named "". A to Z are lower-cased; words are
    runs of ASCII letters, digits and characters beyond ASCII. match holds
    n_words, spans (first word and end of every hit stretch, flattened) and
    items (ids of items with an occurring window, sorted as strings). The
    documents are not shuffled. A large benchmark is matched block by block.
    """
    spark = docs.sparkSession
    items = benchmark.where("text is not null").select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").distinct()
    words = F.size(F.split("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    n_blocks = (items.agg(F.sum(words)).first()[0] or 0) // BLOCK_WORDS + 1
    found = docs.withColumn("match", F.struct(
        F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("spans"),
        F.array().cast("array<string>").alias("items")))
    for block in range(n_blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        matcher = spark.sparkContext.broadcast(Matcher.of([(r.item_id, r.text) for r in part], width))
        found = found.withColumn("match", _search(matcher)("text", "match.spans", "match.items"))
        if block + 1 < n_blocks:
            found = stored(found, "benchmark-matches")
    return found


def _hits(spans: str) -> Column:
    """Number of hit words: ends minus starts."""
    return F.aggregate(F.transform(spans, lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0), lambda a, x: a + x)


@F.pandas_udf(T.StringType())
def _cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts without the given stretches of words; what stands between other words stays."""
    def cut(text: str, found: np.ndarray) -> str:
        data = text.encode()
        places = [m.span() for m in WORD.finditer(data.lower())]
        kept, at = [], 0
        for start, end in zip(found[::2], found[1::2]):
            kept.append(data[at:places[start][0]])
            at = places[end - 1][1]
        return b"".join([*kept, data[at:]]).decode()

    return pd.Series([cut(t, s) if len(s) else t for t, s in zip(texts, spans)], dtype=object)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` with benchmark passages cut out of text.

    Documents of which more than ``max_coverage`` is benchmark text go
    altogether. Other columns and documents stay, null and empty texts too.
    """
    matched = benchmark_matches(docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), "text"), benchmark)
    kept = matched.where(_hits("match.spans") <= max_coverage * F.col("match.n_words"))
    text = F.when(F.col("text").isNotNull(), _cut("text", "match.spans"))
    kept = kept.select("row", text.alias("text"))
    return kept.select(*["text" if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much benchmark text every document of the corpus holds, and of which items."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    n_hit = _hits("match.spans").cast("long")
    return found.select(
        "doc_id", "match.n_words", n_hit.alias("n_hit"), F.size("match.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("match.items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
