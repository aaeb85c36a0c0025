"""Rule-based document quality with verdicts on whole hosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.llm.tables import documents, stored

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_HOST_FAILURE_RATE = 0.5
# Weight, in documents, of the prior when the hosts' failure rates do not differ.
EVEN_PRIOR_WEIGHT = 20.0


def _repeated_words(sorted_windows: Column) -> Column:
    """Words covered by windows whose fingerprint has an equal neighbour in sorted order."""
    n = F.size(sorted_windows)

    def repeated_start(x: Column, i: Column) -> Column:
        before = (i > 0) & (F.get(sorted_windows, i - 1)["hash"] == x["hash"])
        after = (i + 1 < n) & (F.get(sorted_windows, i + 1)["hash"] == x["hash"])
        return F.when(before | after, x["start"])

    starts = F.sort_array(F.filter(F.transform(sorted_windows, repeated_start), lambda s: s.isNotNull()))
    first = F.struct(F.lit(0).alias("covered"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(starts, first, lambda acc, s: F.struct(
        (acc["covered"] + F.least(F.lit(WINDOW), s - acc["last"])).alias("covered"), s.alias("last")),
        lambda acc: acc["covered"])


def document_measures(docs: DataFrame) -> DataFrame:
    """Counts per document of ``docs`` (doc_id, text, source), in one pass without a shuffle.

    Words are runs of characters other than ASCII white space. Returns doc_id,
    source, n_words, word_chars, n_symbols, n_dup_lines (lines with a word that
    equal an earlier line), n_repeat_words (words inside windows of eight words
    that occur twice or more in the text) and base_failed. A null text counts
    as empty and fails, like any text of under 20 words.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.select("doc_id", "source", text.alias("text"), F.array_remove(F.split(text, SPACES), "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = words.select(
        "doc_id", "source", F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.length(F.regexp_replace("text", SYMBOLS, "")).alias("n_symbols"),
        lines.alias("lines"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = F.when(F.col("n_words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.greatest(F.col("n_words") - WINDOW + 1, F.lit(1))),
        lambda i: F.xxhash64(F.slice("hashes", i, WINDOW)))).otherwise(F.array().cast("array<bigint>"))
    counted = counted.select(
        "doc_id", "source", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"), windows.alias("windows"))
    # Sorting the windows is left to the documents that repeat one.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    counted = counted.withColumn("sorted_windows", F.when(repeats, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))))
    counted = counted.select(
        "doc_id", "source", *[F.col(c).cast("long") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")],
        F.when(F.col("sorted_windows").isNotNull(), _repeated_words(F.col("sorted_windows"))).otherwise(0)
        .cast("long").alias("n_repeat_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def host_verdicts(measures: DataFrame, max_failure_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Judge every host by the shrunken share of its documents that fail the rules.

    The prior is a beta distribution fitted to the hosts' own failure rates by
    the method of moments, so a host with few documents is judged mostly by
    what is usual and a large host by its own documents. Documents without a
    host take no part. Returns source, n_docs, n_failed, failure_rate, host_failed.
    """
    hosts = measures.where("source is not null").groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    hosts = stored(hosts, "hosts")
    moments = hosts.select((F.col("n_failed") / F.col("n_docs")).alias("rate")).agg(
        F.avg("rate").alias("mean"), F.var_pop("rate").alias("variance")).first()
    mean, variance = moments["mean"] or 0.0, moments["variance"] or 0.0
    weight = max(1.0, mean * (1 - mean) / variance - 1) if variance > 0 else EVEN_PRIOR_WEIGHT
    rate = (F.col("n_failed") + F.lit(mean * weight)) / (F.col("n_docs") + F.lit(weight))
    return hosts.withColumn("failure_rate", rate).withColumn("host_failed", rate > max_failure_rate)


def quality_verdicts(docs: DataFrame, max_failure_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Document measures with the verdicts on the document and on its host.

    Reads the columns doc_id, text and source; others are ignored. One row per
    input row, repeated rows included. kept is false when the document fails
    the rules or its host does; a document without a host stands for itself.
    """
    measures = stored(document_measures(docs), "measures")
    hosts = host_verdicts(measures, max_failure_rate).select("source", "failure_rate", "host_failed")
    joined = measures.join(hosts, "source", "left")
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.coalesce("host_failed", F.lit(False))).alias("kept"),
        "source", F.col("failure_rate").alias("host_failure_rate"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict on every document of the corpus."""
    return quality_verdicts(documents(spark, data_dir))
