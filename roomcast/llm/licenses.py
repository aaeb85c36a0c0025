"""Finding license notices in texts with ordered signature rules."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomcast.llm.tables import documents, stored

# Licenses: label, words that every notice of it contains, names as regular
# expressions over lower-case words, and the versions that exist.
LICENSES = [
    ("afl", "academic free", "academic free", "1 1|1 2|2 0|2 1|3 0"),
    ("agpl", "affero general public", "(gnu )?affero general public", "1 0|3 0|3"),
    ("agpl", "agpl", "(gnu )?agpl", "1 0|3 0|3"),
    ("apache", "apache", "apache( software)?", "1 0|1 1|2 0|2"),
    ("apsl", "apple public source", "apple public source", "1 0|1 1|1 2|2 0"),
    ("artistic", "artistic", "(perl )?artistic", "1 0|2 0"),
    ("blueoak", "blue oak model", "blue oak model", "1 0 0"),
    ("bsd", "bsd", "(original |modified |new |revised |simplified )?bsd", "0 clause|1 clause|2 clause|3 clause|4 clause"),
    ("bsl", "boost software", "boost software", "1 0"),
    ("busl", "business source", "business source", "1 0|1 1"),
    ("cc0", "cc0", "cc0", "1 0"),
    ("cc-by", "cc by", "cc by", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by", "creative commons attribution", "creative commons attribution", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nc", "cc by", "cc by nc", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nc", "creative commons attribution", "creative commons attribution non ?commercial", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nc-nd", "cc by", "cc by nc nd", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nc-nd", "creative commons attribution", "creative commons attribution non ?commercial no ?deriv(ative)?s", "2 0|2 5|3 0|4 0"),
    ("cc-by-nc-sa", "cc by", "cc by nc sa", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nc-sa", "creative commons attribution", "creative commons attribution non ?commercial share ?alike", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nd", "cc by", "cc by nd", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-nd", "creative commons attribution", "creative commons attribution no ?deriv(ative)?s", "2 0|2 5|3 0|4 0"),
    ("cc-by-sa", "cc by", "cc by sa", "1 0|2 0|2 5|3 0|4 0"),
    ("cc-by-sa", "creative commons attribution", "creative commons attribution share ?alike", "1 0|2 0|2 5|3 0|4 0"),
    ("cddl", "development and distribution", "common development and distribution", "1 0|1 1"),
    ("cecill", "cecill", "cecill", "1 0|1 1|2 0|2 1"),
    ("cpl", "common public", "common public", "1 0"),
    ("ecl", "educational community", "educational community", "1 0|2 0"),
    ("elastic", "elastic", "elastic", "1 0|2 0"),
    ("epl", "eclipse public", "eclipse public", "1 0|2 0"),
    ("eupl", "european union public", "european union public", "1 0|1 1|1 2"),
    ("gfdl", "free documentation", "(gnu )?free documentation", "1 1|1 2|1 3"),
    ("gpl", "general public", "(gnu )?general public", "1 0|2 0|3 0|1|2|3"),
    ("gpl", "gpl", "(gnu )?gpl", "1 0|2 0|3 0|1|2|3"),
    ("isc", "isc", "isc", ""),
    ("lgpl", "lesser general public", "(gnu )?lesser general public", "2 1|3 0|3"),
    ("lgpl", "lgpl", "(gnu )?lgpl", "2 0|2 1|3 0|2|3"),
    ("lgpl", "library general public", "(gnu )?library general public", "2 0|2"),
    ("mit", "mit", "mit", ""),
    ("mpl", "mozilla public", "mozilla public", "1 0|1 1|2 0"),
    ("ms-pl", "microsoft public", "microsoft public", ""),
    ("ms-rl", "microsoft reciprocal", "microsoft reciprocal", ""),
    ("mulan", "mulan", "mulan (permissive software|psl)", "1|2"),
    ("ncsa", "university of illinois", "university of illinois ncsa open source", ""),
    ("odbl", "odbl", "odbl", "1 0"),
    ("odbl", "open database", "open database", "1 0"),
    ("ofl", "sil open font", "sil open font", "1 0|1 1"),
    ("openssl", "openssl", "openssl", ""),
    ("osl", "open software", "open software", "1 0|2 0|2 1|3 0"),
    ("php", "php", "php", "3 0|3 01"),
    ("postgresql", "postgresql", "postgresql", ""),
    ("psf", "python software foundation", "python software foundation", "2"),
    ("ruby", "ruby", "ruby", ""),
    ("sspl", "server side public", "server side public", "1"),
    ("unlicense", "unlicense", "unlicense", ""),
    ("upl", "universal permissive", "universal permissive", "1 0"),
    ("w3c", "w3c software", "w3c software( notice)?", ""),
    ("wtfpl", "wtfpl", "wtfpl", "2"),
    ("zlib", "zlib", "zlib( libpng)?", ""),
    ("zpl", "zope public", "zope public", "1 1|2 0|2 1"),
]
# Licenses named like a program or a common word: their names mean the license only next to the word itself, or with a
# version after "licensed under" and the like.
SHARED_NAMES = frozenset(("apache", "artistic", "elastic", "isc", "openssl", "php", "postgresql", "ruby", "zlib"))
# Sentences of the licenses and of the notices they ask for: label, words that the sentence contains, expression.
SENTENCES = [
    ("0bsd", "without fee", "permission to use copy modify and or distribute this software for any purpose with or without fee "
                            "is hereby granted(?! provided)"),
    ("agpl", "affero general public", "modify it under the terms of the gnu affero general public license"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsl", "hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("cc0", "possible under law", "to the extent possible under law .{1,200} waived all copyright"),
    ("gpl", "general public", "modify it under the terms of the gnu general public license"),
    ("isc", "without fee", "permission to use copy modify (and or |and )?distribute this software for any purpose with or without fee "
                           "is hereby granted provided"),
    ("lgpl", "general public", "modify it under the terms of the gnu (lesser|library) general public license"),
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mpl", "mozilla public", "subject to the terms of the mozilla public license"),
    ("unlicense", "unencumbered software", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "public license", "do what the fuck you want to public license"),
    ("zlib", "held liable", "in no event will the authors? be held liable for any damages arising from the use of this software"),
]
# Wordings of a notice: expression around a name, whether it states a version,
# priority (1 goes first) and confidence. {license} is the word "license", optional after names that mean nothing else.
WORDINGS = [
    (r"spdx license identifier {name}( license)?( version| v)? {version}( only| or later)?", True, 1, 1.0),
    (r"spdx license identifier {name}", False, 1, 0.95),
    (r"(licensed|released|distributed|available|published) under (the )?(terms of (the )?)?{name}( public)?( license)?"
     r"( version| v)? {version}( international| unported| or later| or any later version)?", True, 1, 1.0),
    (r"(licensed|released|distributed|available|published) under (the )?(terms of (the )?)?{name}{license}",
     False, 2, 0.9),
    (r"{name}{license}( version| v)? {version}", True, 3, 0.7),
    (r"{name} license", False, 3, 0.6),
]
PRIORITIES = (1, 2, 3)
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Every notice, the base phrases included, holds one of these.
KEYWORDS = sorted({keyword for _, keyword, _, _ in LICENSES} | {keyword for _, keyword, _ in SENTENCES})


def signature_rules() -> list[tuple[str, str, str, int, float]]:
    """(keyword, label, expression, priority, confidence) for every sentence and every license, version and wording."""
    rules = [(keyword, label, f"(?<= ){sentence}(?= )", 1, 0.95) for label, keyword, sentence in SENTENCES]
    for label, keyword, name, versions in LICENSES:
        word = " license" if label in SHARED_NAMES else "( license)?"
        for wording, versioned, priority, confidence in WORDINGS:
            for version in [v for v in versions.split("|") if v] if versioned else [""]:
                full = f"{label}-{version.replace(' clause', '').replace(' ', '.')}" if version else label
                # A higher version is not read as the start of a longer number.
                pattern = f"(?<= ){wording.format(name=f'(?:{name})', version=version, license=word)}(?= )"
                rules.append((keyword, full, pattern, priority, confidence))
    return rules


def _word_spans(text: Column, pattern: Column) -> Column:
    """First word and end (exclusive) of every place where the pattern stands in a text of single-spaced words."""
    def words(part: Column) -> Column:
        return F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))

    found, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern)
    start = F.struct(F.lit(-1).alias("at"), F.array().cast("array<struct<first:int,end:int>>").alias("spans"))

    def add(acc: Column, i: Column) -> Column:
        first = acc["at"] + words(F.get(between, i))
        end = first + words(F.get(found, i)) + 1
        span = F.struct(first.cast("int").alias("first"), end.cast("int").alias("end"))
        return F.struct((end - 1).cast("int").alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(
        F.sequence(F.lit(0), F.size(found) - 1), start, add, lambda acc: acc["spans"]))


def _detections(mentions: DataFrame) -> DataFrame:
    """Rule hits per document that no other hit of the same or a higher priority contains."""
    spark = mentions.sparkSession
    rules = spark.createDataFrame(signature_rules(), "keyword string, label string, pattern string, priority int, score double")
    keywords = F.array(*[F.lit(k) for k in KEYWORDS])
    gated = mentions.select("row", "norm", F.explode(
        F.filter(keywords, lambda k: F.contains("norm", F.concat(F.lit(" "), k, F.lit(" "))))).alias("keyword"))
    # The rule list has a fixed size.
    hits = (gated.join(F.broadcast(rules), "keyword").where(F.rlike("norm", F.col("pattern")))
            .select("row", "label", "priority", "score", F.explode(_word_spans(F.col("norm"), F.col("pattern"))).alias("span"))
            .select("row", "label", "priority", "score", "span.first", "span.end"))
    before = Window.partitionBy("row").orderBy("first", F.desc("end"), "priority", "label").rowsBetween(
        Window.unboundedPreceding, -1)
    covered = F.lit(False)
    for priority in PRIORITIES:
        reach = F.max(F.when(F.col("priority") <= priority, F.col("end"))).over(before)
        covered = covered | ((F.col("priority") == priority) & (F.coalesce(reach, F.lit(0)) >= F.col("end")))
    # Equal starts are ordered by length, so whatever contains a hit stands before it.
    return hits.withColumn("covered", covered).where("not covered").groupBy("row").agg(
        F.collect_set("label").alias("found"), F.max("score").alias("score"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License labels of every document of ``docs`` (doc_id, text).

    A to Z are lower-cased; words are runs of letters, digits and characters
    beyond ASCII. The three base phrases are counted wherever their words stand
    consecutively; the signature rules add labels with versions. Only texts
    that hold a rule's keyword are searched, and each rule only sees texts that
    hold its own. One row per input row; a null text has no words, a
    document without a notice has empty labels and score 0.
    """
    norm = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.translate(
        F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), SEPARATORS, " ")), F.lit(" "))
    mentioned = reduce(or_, [F.contains("norm", F.lit(f" {k} ")) for k in KEYWORDS])
    n_words = F.when(F.col("norm") == "  ", 0).otherwise(F.length("norm") - F.length(F.replace("norm", F.lit(" "), F.lit(""))) - 1)
    counted = stored(docs.select("doc_id", norm.alias("norm")).select(
        "doc_id", n_words.cast("long").alias("n_words"), F.when(mentioned, F.col("norm")).alias("norm"),
        F.expr("uuid()").alias("row")), "license-texts")
    mentions = counted.where("norm is not null").select("row", "norm")
    spans = [F.coalesce(_word_spans(F.col("norm"), F.lit(f"(?<= ){phrase}(?= )")),
                        F.array().cast("array<struct<first:int,end:int>>")) for phrase in PHRASES]
    base = mentions.select("row", *[s.alias(label) for s, label in zip(spans, PHRASES.values())])
    starts = F.concat(*[F.transform(label, lambda s: s["first"]) for label in PHRASES.values()])
    labels = F.array_compact(F.array(*[F.when(F.size(label) > 0, F.lit(label)) for label in PHRASES.values()]))
    base = base.select("row", starts.alias("starts"), labels.alias("base"))
    none = F.array().cast("array<string>")
    return (counted.select("doc_id", "n_words", "row").join(base, "row", "left").join(_detections(mentions), "row", "left")
            .select("doc_id", "n_words", F.coalesce(F.size("starts"), F.lit(0)).cast("long").alias("n_base"),
                    F.array_min("starts").cast("long").alias("first_word"),
                    F.array_max("starts").cast("long").alias("last_word"),
                    F.array_join(F.array_sort(F.coalesce("base", none)), ",").alias("base_labels"),
                    F.array_join(F.array_sort(F.array_union(F.coalesce("base", none), F.coalesce("found", none))), ",")
                    .alias("labels"),
                    F.greatest(F.coalesce("score", F.lit(0.0)), F.when(F.size("base") > 0, 0.6).otherwise(0.0)).alias("score")))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document of the corpus."""
    return scan_licenses(documents(spark, data_dir))
