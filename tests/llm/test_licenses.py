"""Which wordings count as a license notice, and the base phrases against a plain search."""

import random
import re

from roomcast.llm import licenses


def labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.labels for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()]


def test_license_texts_are_known_by_their_own_sentences(spark):
    texts = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
        "Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided": "bsd",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that": "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted.": "0bsd",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "In no event will the authors be held liable for any damages arising from the use of this software.": "zlib",
    }
    assert labels(spark, texts) == list(texts.values())


def test_program_names_are_no_licenses(spark):
    texts = {
        "Requires PHP 3.0 or newer": "", "It was released under Ruby in 2009": "", "Apache 2.0 web server crashed": "",
        "elastic 2.0 bands": "", "Licensed under Apache 2.0": "apache-2.0", "the PHP License 3.01": "php,php-3.01",
        "released under the Ruby license": "ruby",
    }
    found = labels(spark, texts)
    assert found[:5] == list(texts.values())[:5]
    assert "php-3.01" in found[5] and found[6] == "ruby"


def test_base_phrases_equal_a_plain_search(spark):
    draw = random.Random(3)
    words = ["MIT", "license", "License,", "apache", "general", "public", "GNU", "x", "é", "-", "mit-license"]
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 40))) for _ in range(200)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in licenses.scan_licenses(docs).collect():
        split = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[row.doc_id] or "").lower())
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(split))
                  if split[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
            len(split), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))


def test_notices_without_the_word_license_are_found(spark):
    texts = {"Photo: CC BY-SA 4.0": "cc-by-sa-4.0", "BSD 3-Clause": "bsd-3", "Eclipse Public 2.0": "epl-2.0",
             "Boost Software 1.0": "bsl-1.0", "available\nunder the MIT": "mit", "An open question": "", " .": ""}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.labels, r.n_words) for r in licenses.scan_licenses(docs).collect()}
    assert found == dict(enumerate(zip(texts.values(), [6, 3, 4, 4, 4, 3, 0])))


def test_every_name_holds_its_keyword():
    assert all(keyword in name for _, keyword, name, _ in licenses.LICENSES)
    assert all(any(f" {k} " in f" {phrase} " for k in licenses.KEYWORDS) for phrase in licenses.PHRASES)
