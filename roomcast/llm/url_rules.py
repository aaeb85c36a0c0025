"""Allowing and blocking web addresses by rules on hosts and folders.

A rule such as ``example.org/en/`` names a host and a folder. It fits all
addresses below that folder, on the host and on its subdomains. Every address
is expanded into the expressions that could be rules for it: each ending of its
host with each leading part of its path. Expressions meet the rules in an equal
join on a short prefix of their digests; the full digests then confirm them.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.sources.tables import read_table

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
DIGEST_PREFIX = 8
DEFAULT_VERDICT = "allow"
RULES = """
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
    AS rules(verdict, host, path)
"""


def _lower(text: Column) -> Column:
    """``text`` with A to Z lower-cased and all other characters kept."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _count(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character), F.lit("")))


def _host_end(host: Column, labels: Column) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -labels)


def _folder(path: Column, depth: Column) -> Column:
    """The first ``depth`` slashes of a path and what stands between them."""
    return F.when(depth > 0, F.concat(F.call_function("substring_index", path, F.lit("/"), depth), F.lit("/"))).otherwise("")


def _digests(rules: DataFrame) -> DataFrame:
    """The rules that can fit an address, as (verdict, rule, rule_digest, short)."""
    rule = F.concat(_lower(F.col("host")), "path")
    rules = rules.where("verdict is not null and host is not null and path like '/%'").select(
        "verdict", F.when(F.col("path").endswith("/"), rule).otherwise(F.concat(rule, F.lit("/"))).alias("rule"))
    return rules.withColumn("rule_digest", F.sha2("rule", 256)).withColumn(
        "short", F.substring("rule_digest", 1, DIGEST_PREFIX))


def _best_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The one of ``rules``, which come from ``_digests``, that decides on each place, as (place, best)."""
    labels = F.sequence(F.lit(1), _count(F.col("host_end"), ".") + 1)
    depths = F.sequence(F.lit(1), _count(F.col("folder"), "/"))
    expressions = F.flatten(F.transform(labels, lambda i: F.transform(
        depths, lambda d: F.concat(_host_end(F.col("host_end"), i), _folder(F.col("folder"), d)))))
    expanded = places.where("folder <> ''").select("place", F.explode(expressions).alias("expression"))
    expanded = expanded.select("place", F.sha2("expression", 256).alias("digest"))
    expanded = expanded.withColumn("short", F.substring("digest", 1, DIGEST_PREFIX))
    fitting = expanded.join(rules, "short").where("digest = rule_digest")
    order = F.struct(F.length("rule").alias("length"), (F.col("verdict") == "block").alias("block"), "rule", "verdict")
    return fitting.groupBy("place").agg(F.max(order).alias("best"))


def judged_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """The verdict on the url of every row of ``pages`` (page_id, url) under ``rules`` (verdict, host, path).

    Of the rules that fit an address the longest decides, and among equally
    long ones a block; without any the verdict is ``default``. A rule's path is
    a folder, with or without its last slash. Rules with a null and rules
    whose path does not start with a slash fit nothing; repeated rules count once.

    Returns page_id, host, path, rule and verdict, one row per input row. The
    host has A to Z lower-cased. A url that is null or lacks ``://`` has an
    empty host and path, and no rule fits it. Other columns are ignored.
    """
    # No rule looks at more of an address than the longest one, so addresses that agree so far are judged once.
    rules = _digests(rules)
    host = F.substring_index("rule", "/", 1)
    n_labels, depth = [F.lit(n or 1) for n in rules.agg(F.max(_count(host, ".")) + 1, F.max(_count(F.col("rule"), "/"))).first()]
    parts = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url")).select(
        "page_id", _lower(F.regexp_extract("url", ADDRESS, 1)).alias("host"), F.regexp_extract("url", ADDRESS, 2).alias("path"))
    parts = parts.withColumn("host_end", _host_end(F.col("host"), n_labels)).withColumn(
        "folder", _folder(F.col("path"), F.least(_count(F.col("path"), "/"), depth)))
    parts = parts.withColumn("place", F.concat("host_end", "folder"))
    best = _best_rules(parts.select("place", "host_end", "folder").distinct(), rules)
    return parts.join(best, "place", "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the address of every web page under the standing rules."""
    return judged_urls(read_table(spark, data_dir, "pages"), spark.sql(RULES))
