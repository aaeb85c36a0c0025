"""Language identification with a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.llm.tables import documents

UNKNOWN = "und"
WINDOW_BYTES = 192
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
# Bound on what the network learns from: documents in all, documents of one language, windows of one document.
MAX_SAMPLE = 20_000
SAMPLE_PER_LANGUAGE = 500
WINDOWS_PER_DOCUMENT = 4
EPOCHS = 12
WINDOWS_AT_ONCE = 256
MIN_SCORE = 0.35


def windows_of(text: bytes) -> np.ndarray:
    """The whole text as rows of ``WINDOW_BYTES`` bytes, the last one filled up with zeros."""
    padded = text.ljust(max(1, -(-len(text) // WINDOW_BYTES)) * WINDOW_BYTES, b"\0")
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES)


@dataclass
class ByteNetwork:
    """Embedded bytes, filters of several widths, maximum over the window, softmax."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        w = {"bytes": rng.normal(0, 0.5, (256, EMBEDDING))}
        for width in WIDTHS:
            w[f"filters{width}"] = rng.normal(0, (width * EMBEDDING) ** -0.5, (width * EMBEDDING, FILTERS))
        w["out"] = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages)))
        w["bias"] = np.zeros(len(languages))
        return cls(languages, {k: v.astype(np.float32) for k, v in w.items()})

    def _patches(self, x: np.ndarray, width: int) -> np.ndarray:
        """Embeddings of every run of ``width`` bytes, side by side."""
        embedded = self.weights["bytes"][x].reshape(len(x), -1)
        runs = np.lib.stride_tricks.sliding_window_view(embedded, width * EMBEDDING, axis=1)
        return runs[:, ::EMBEDDING]

    def _pooled(self, x: np.ndarray, width: int) -> np.ndarray:
        return self._patches(x, width) @ self.weights[f"filters{width}"]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([self._pooled(x, w).max(1) for w in WIDTHS], 1)
        return _softmax(np.maximum(pooled, 0) @ self.weights["out"] + self.weights["bias"])

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy; through the maximum they reach one place per filter."""
        responses = [self._pooled(x, w) for w in WIDTHS]
        places = [r.argmax(1) for r in responses]
        top = np.concatenate([np.take_along_axis(r, p[:, None], 1)[:, 0] for r, p in zip(responses, places)], 1)
        hidden = np.maximum(top, 0)
        error = _softmax(hidden @ self.weights["out"] + self.weights["bias"])
        error[np.arange(len(y)), y] -= 1
        error /= len(y)
        back = (error @ self.weights["out"].T) * (top > 0)
        grads = {"out": hidden.T @ error, "bias": error.sum(0), "bytes": np.zeros_like(self.weights["bytes"])}
        for i, width in enumerate(WIDTHS):
            part = back[:, i * FILTERS:(i + 1) * FILTERS]
            at = places[i][:, :, None] + np.arange(width)
            seen = x[np.arange(len(x))[:, None, None], at]
            patches = self.weights["bytes"][seen].reshape(len(x), FILTERS, -1)
            grads[f"filters{width}"] = np.einsum("nf,nfk->kf", part, patches)
            spread = part[:, :, None] * self.weights[f"filters{width}"].T
            np.add.at(grads["bytes"], seen, spread.reshape(*seen.shape, EMBEDDING))
        return grads


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(samples: list[tuple[str, str]], epochs: int = EPOCHS, seed: int = 1) -> ByteNetwork:
    """Train on (text, language) samples with Adam. The order of the samples matters, their number may be zero."""
    rng = np.random.default_rng(seed)
    languages = sorted({language for _, language in samples})
    network = ByteNetwork.untrained(languages, rng)
    if not samples:
        return network
    x = np.concatenate([windows_of(text.encode())[:1] for text, _ in samples])
    y = np.array([languages.index(language) for _, language in samples])
    first = {k: np.zeros_like(v) for k, v in network.weights.items()}
    second = {k: np.zeros_like(v) for k, v in network.weights.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), 64):
            rows = order[at:at + 64]
            step += 1
            for k, g in network.gradients(x[rows], y[rows]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                network.weights[k] -= np.float32(0.005) * change.astype(np.float32)
    return network


def labelled_windows(labelled: DataFrame) -> list[tuple[str, str]]:
    """Pieces of text with their language from a bounded sample of ``labelled`` (doc_id, text, lang).

    Documents are drawn by a hash of doc_id, about equally many of every language.
    """
    labelled = labelled.where("text is not null and lang is not null and doc_id is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    share = F.least(F.lit(1.0), F.lit(SAMPLE_PER_LANGUAGE) / F.col("n"))
    drawn = F.xxhash64(F.lit("sample"), "doc_id")
    sample = labelled.join(F.broadcast(sizes.orderBy(F.desc("n"), "lang").limit(1000)), "lang")
    sample = sample.where(F.pmod(drawn, F.lit(1_000_000)) < share * 1_000_000)
    room = F.greatest(F.length("text") - WINDOW_BYTES, F.lit(0))
    pieces = F.transform(F.sequence(F.lit(0), F.lit(WINDOWS_PER_DOCUMENT - 1)), lambda i: F.substring(
        F.col("text"), (room * i / (WINDOWS_PER_DOCUMENT - 1)).cast("int") + 1, F.lit(WINDOW_BYTES)))
    rows = sample.select(drawn.alias("drawn"), "lang", F.array_distinct(pieces).alias("pieces")).orderBy(
        "drawn", "lang", "pieces").limit(MAX_SAMPLE).collect()
    return [(piece, r.lang) for r in rows for piece in r.pieces if piece]


def _classified(network: Broadcast):
    @F.pandas_udf("lang_pred string, score double")
    def classified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = network.value
        for texts in batches:
            sums, counts = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
            rows, owners, waiting = [], [], 0

            def settle() -> None:
                x, owner = np.concatenate(rows), np.concatenate(owners)
                for at in range(0, len(x), WINDOWS_AT_ONCE):
                    np.add.at(sums, owner[at:at + WINDOWS_AT_ONCE], model.probabilities(x[at:at + WINDOWS_AT_ONCE]))
                np.add.at(counts, owner, 1)

            for i, text in enumerate(texts):
                if text:
                    rows.append(windows_of(text.encode()))
                    owners.append(np.full(len(rows[-1]), i))
                    waiting += len(rows[-1])
                if waiting >= 16 * WINDOWS_AT_ONCE:
                    settle()
                    rows, owners, waiting = [], [], 0
            if rows:
                settle()
            means = sums / np.maximum(counts, 1)[:, None]
            yield pd.DataFrame({"lang_pred": np.array(model.languages, object)[means.argmax(1)],
                                "score": np.clip(means.max(1), 0, 1)})

    return classified


def with_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with the language of text in a struct column ``language`` (lang_pred, score).

    The network learns from a bounded sample of ``labelled`` (doc_id, text,
    lang) and sees nothing but text when it predicts. All windows of the whole
    text are classified; score is the mean probability of the language that is
    the most probable on average. A null text or one without letters is `und`
    with score 0, and so is every text if nothing is labelled.
    """
    network = train(labelled_windows(labelled))
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not network.languages:
        return docs.withColumn("language", unknown)
    letters = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    predicted = _classified(docs.sparkSession.sparkContext.broadcast(network))(letters)
    return docs.withColumn("language", predicted).withColumn(
        "language", F.when(letters.isNotNull(), F.col("language")).otherwise(unknown))


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fourth document, chosen by the CRC-32 of its id, takes no part in training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def in_known_language(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents of ``docs`` whose language can be told; columns stay as they are.

    Documents without letters, and those whose best language scores below
    ``min_score``, go. If no document has a language label, all with letters stay.
    """
    labelled = docs.select("doc_id", "text", "lang").where(~held_out())
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), "text")
    if labelled.where("lang is not null and text is not null").isEmpty():
        kept = rows.where(F.col("text").rlike(r"\p{L}"))
    else:
        kept = with_language(rows, labelled).where(F.col("language.score") >= min_score)
    return kept.select(*[F.col(f"row.`{c}`") for c in docs.columns])


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document of the corpus, learned from three quarters of the labelled ones."""
    docs = documents(spark, data_dir)
    found = with_language(docs.select("doc_id", "text"), docs.select("doc_id", "text", "lang").where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "language.lang_pred", "language.score")
