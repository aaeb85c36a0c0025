"""Near-duplicate documents by bottom-k sketches of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.llm import sets as shingle_sets
from roomcast.llm.candidates import shared_buckets, similar_components
from roomcast.llm.tables import documents, stored
from roomcast.llm.words import sequence_hashes, word_hashes

SHINGLE_WORDS = 5
MIN_PERCENT = 80
SKETCH_SIZE = 64
# Flipped in sketch values, so that they sort as signed numbers in the order of the unsigned hashes.
SIGN_BIT = np.uint64(1 << 63)
# Of two documents at 80 % similarity, the sketches share at least 51 of 64 values on average, with a
# standard deviation of about 3. Both limits below lie almost four deviations lower.
SHARED_PART = 0.61
LEAST_ESTIMATE = 0.61


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles.

    A to Z are lower-cased; words are separated by ASCII white space. A text of
    fewer words than ``width`` is one shingle, one without words has none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(sequence_hashes(word_hashes(words), min(width, len(words))))


def _features(width: int):
    @F.pandas_udf("n_shingles long, set_id binary, sketch array<long>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = [shingle_set(t or "", width) for t in texts]
            yield pd.DataFrame({
                "n_shingles": [len(s) for s in sets],
                "set_id": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "sketch": [(s[:SKETCH_SIZE] ^ SIGN_BIT).view(np.int64) for s in sets],
            })

    return features


def _rarest_values(sketches: DataFrame) -> DataFrame:
    """Inverted lists (bucket, id) of the sketch values by which similar documents must meet.

    Two similar sketches share so many values that, in any common order of all
    values, they already share one among the first few. Ordering by rarity
    keeps the values of passages and phrases that very many documents hold out
    of the lists.
    """
    retained = sketches.select("id", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    frequent = retained.groupBy("value").count().where("count > 1")
    shared = retained.join(frequent, "value").groupBy("id", "size").agg(
        F.sort_array(F.collect_list(F.struct("count", "value"))).alias("shared"))
    first = F.col("size") - F.ceil(F.col("size") * SHARED_PART) + 1
    # Values that no other document has come before all shared ones.
    left = (first - (F.col("size") - F.size("shared"))).cast("int")
    return shared.where(left > 0).select("id", F.explode(F.slice("shared", 1, left)).alias("entry")).select(
        F.col("entry.value").alias("bucket"), "id")


def _plausible(sketches: DataFrame):
    """Keep pairs whose similarity, estimated on the sketch of their union, may reach the limit."""
    def plausible(pairs: DataFrame) -> DataFrame:
        left = sketches.select(F.col("id").alias("a"), F.col("sketch").alias("x"))
        right = sketches.select(F.col("id").alias("b"), F.col("sketch").alias("y"))
        both = pairs.join(left, "a").join(right, "b")
        both = both.withColumn("joint", F.slice(F.array_sort(F.array_union("x", "y")), 1, SKETCH_SIZE))
        common = F.size(F.array_intersect("joint", F.array_intersect("x", "y")))
        return both.where(common >= LEAST_ESTIMATE * F.size("joint")).select("a", "b").distinct()

    return plausible


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """The group of near copies of every document of ``docs`` (doc_id, text).

    Two documents are linked when the Jaccard similarity of their sets of
    ``width``-word shingles is at least ``min_percent`` percent. Candidates
    come from sketches, links are confirmed on the full sets. Returns one row
    per input row: doc_id, n_shingles, component_id (the smallest doc_id that
    links reach) and kept (whether that is the document itself). Documents
    without words are linked with nothing, and neither is a row without a
    doc_id, whose component_id is null; both are kept. Rows that share a doc_id
    are one document.
    """
    features = docs.select("doc_id", _features(width)("text").alias("f")).select("doc_id", "f.*")
    features = stored(features, "sketches")
    # Documents with equal sets are one item, however many there are.
    with_words = features.where("n_shingles > 0 and doc_id is not null")
    sets = stored(with_words.groupBy("set_id").agg(F.min("doc_id").alias("id")), "sets")
    sketches = with_words.join(sets, ["set_id"]).where("doc_id = id").select("id", "sketch").dropDuplicates(["id"])
    sketches = stored(sketches, "sketches")

    def contents(ids: DataFrame) -> DataFrame:
        return docs.select(F.col("doc_id").alias("id"), F.col("text").alias("content")).where(
            "content is not null").join(ids, "id", "left_semi").distinct()

    shingles = partial(shingle_set, width=width)

    def elements(items: DataFrame) -> DataFrame:
        return items.select("id", F.explode(shingle_sets.elements(shingles)("content")).alias("element"))

    labels = similar_components(
        shared_buckets(_rarest_values(sketches)), contents, elements, shingle_sets.similar(shingles, min_percent),
        min_percent / 100, _plausible(sketches))
    groups = sets.join(labels, sets.id == labels.node, "left").select(
        "set_id", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return features.join(groups, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document left of every group of near copies; columns stay as they are."""
    dropped = near_duplicate_groups(docs.select("doc_id", "text")).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies in the corpus, by four-word shingles."""
    return near_duplicate_groups(documents(spark, data_dir), width=4)
