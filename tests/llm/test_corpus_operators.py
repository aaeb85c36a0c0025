"""Corpus operators against plain statements of their rules, on small texts made up for the tests."""

import random

import pytest
from pyspark.sql import types as T

from roomcast.llm import decontamination, licenses, near_dedup, quality, substring_dedup

VOCABULARY = [f"{a}{b}" for a in ("ba", "ko", "mi", "ru", "tel", "sov") for b in ("na", "lo", "rit", "dus", "pe")]
DOCS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                     T.StructField("source", T.StringType()), T.StructField("component", T.LongType()),
                     T.StructField("id", T.StringType()), T.StructField("match", T.StringType())])


def made_up_texts(seed=3):
    """Random sentences with exact and near copies, shared passages, nulls, and texts without words."""
    rng = random.Random(seed)

    def words(n):
        return " ".join(rng.choice(VOCABULARY) for _ in range(n))

    passage = words(35)
    texts = [words(rng.randrange(1, 90)) + "\n" + words(rng.randrange(1, 30)) for _ in range(25)]
    near = texts[3].split(" ")
    near[2] = "changed"
    texts += [texts[3], " ".join(near), texts[5].upper(), texts[7] + " " + passage, passage + " " + texts[9], passage,
              words(12) + "\n" + words(12), None, "", " \n\t", "one", "one", " ".join(["again and again"] * 30)]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names the operators use inside."""
    rows = [(i, t, f"host{i % 3}" if i % 5 else None, 7, "x", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_dedup.near_duplicate_groups(docs, width=4).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {
        (i, len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert len(set(group.values())) < len(group)


def test_removed_passages_equal_a_scan_for_earlier_windows(docs, texts):
    seen, expected = set(), {}
    for i, text in texts.items():
        words = (text or "").split()
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    found = substring_dedup.without_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected
    assert sum(n for _, n, _ in expected.values()) > 100


def test_benchmark_matches_equal_a_scan_for_windows(spark, docs, texts):
    some = [t for t in texts.values() if t and len(t.split()) > 40][:4]
    items = [(0, " ".join(some[0].split()[5:25])), (1, some[1]), (2, "Again, and"), (3, None), (4, "..."), (5, "one")]
    windows = {}
    for name, text in items:
        words = decontamination.normal_words(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(str(name))
    expected = {}
    for i, text in texts.items():
        words = decontamination.normal_words(text)
        hit, names = set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    names |= owners
        expected[i] = (len(words), len(hit), sorted(names))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_matches(docs.drop("match"), benchmark).select("doc_id", "match.*").collect()
    assert {r.doc_id: (r.n_words, sum(r.spans[1::2]) - sum(r.spans[::2]), r["items"]) for r in found} == expected
    cut = decontamination.without_benchmark(docs, benchmark)
    assert cut.columns == docs.columns
    left = {r.doc_id for r in cut.collect()}
    assert {i for i, (_, hit, _) in expected.items() if not hit} <= left


def test_quality_counts(spark):
    repeated = "a b c d e f g h " * 2 + "new words end it here now"
    rows = [(1, repeated, "x"), (2, "# $5\nline\nline\n \n", None), (3, None, "x"), (4, " ".join(VOCABULARY), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in quality.quality_verdicts(docs).collect()}
    assert (found[1].n_words, found[1].n_repeat_words, found[1].base_failed) == (22, 16, True)
    assert (found[2].n_symbols, found[2].n_dup_lines, found[2].word_chars) == (2, 1, 11)
    assert (found[3].n_words, found[3].base_failed, found[4].base_failed) == (0, True, False)


def test_license_labels(spark):
    rows = [(1, "Released under the MIT License. Then MIT-license again."),
            (2, "Licensed under the Apache License, Version 2.0."), (3, "GNU General\nPublic License, version 3"),
            (4, "see CC BY-NC-SA 4.0 license"), (5, "a summit license"), (6, None), (7, "SPDX-License-Identifier: BSD-3-Clause")]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (2, 3, 6, "mit")
    assert [found[i].labels for i in range(2, 8)] == ["apache,apache-2.0", "gpl,gpl-3", "cc-by-nc-sa-4.0", "", "", "bsd-3"]
    assert (found[6].n_words, found[6].n_base, found[6].first_word, found[6].score) == (0, 0, None, 0.0)
    assert len(licenses.signature_rules()) > 300


def test_altered_copies_of_one_text_are_grouped_as_by_comparing_all_pairs(spark):
    rng = random.Random(3)
    original = [f"word{rng.randrange(10_000)}" for _ in range(120)]
    texts = []
    for _ in range(150):
        words = list(original)
        for place in rng.sample(range(len(words)), rng.randrange(9)):
            words[place] = f"other{rng.randrange(40)}"
        texts.append(" ".join(words))
    sets = [set(zip(*[t.split()[i:] for i in range(5)])) for t in texts]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert found == dict(enumerate(group))
    assert len(set(group)) > 1


def test_texts_and_their_first_four_fifths_are_near_duplicates(spark):
    rng = random.Random(11)
    texts = []
    for length in [83, 84, 85, 86, 87] * 16:
        words = [f"word{rng.randrange(100_000)}" for _ in range(103)]
        texts += [" ".join(words), " ".join(words[:length])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicate_groups(docs, width=4).collect()}
    assert found == {i: i - i % 2 for i in range(len(texts))}
