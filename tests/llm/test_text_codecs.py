"""Tokenisers, token files, language identification and page texts, on small inputs made up for the tests."""

import os
import random
import tracemalloc

import numpy as np
import pytest

from roomcast.llm import bpe, html_text, language, token_files

ODD_TEXTS = ["", " ", "Hello, world's 2nd test!", "ÀÉ é é  ΣΑΣ İstanbul", "<|endoftext|>x<|startoftext|> y", "ห้องประชุม 317",
             "tab\tand\x1cseparator space wide", "😀👩‍👩‍👧 ok", "we'll've don't 'S", "aaaaaaaaaaaaaaaaaaaaaaaaa", "a̸ ̸b"]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(bpe.tokenizer_file())


def test_bpe_equals_the_library(library):
    own, cached = bpe.WordBPE(bpe.tokenizer_file()), token_files.CachedTokenizer(bpe.tokenizer_file())
    rng = random.Random(5)
    letters = "aàbcdefß ghi\n1²٣,.'-ΣéñกàT"
    for text in ODD_TEXTS + ["".join(rng.choices(letters, k=60)) for _ in range(200)]:
        expected = library.encode(text, add_special_tokens=False).ids
        ids, n, decoded = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == expected and n == len(expected)
        assert decoded == library.decode(expected, skip_special_tokens=False)
        assert cached.encode([text])[0].tolist() == expected


def test_kept_words_fit_into_100_mb():
    own, rng = bpe.WordBPE(bpe.tokenizer_file()), random.Random(7)
    words = {"".join(rng.choices("abcdefghijkl", k=9)) for _ in range(20_000)}
    text = " ".join(words)
    tracemalloc.start()
    try:
        own.encode(text)
        kept = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert kept / len(words) * bpe.CACHED_WORDS < 100e6


def test_short_and_long_words_are_merged_alike():
    own, rng = bpe.WordBPE(bpe.tokenizer_file()), random.Random(8)
    for n in range(1, 60):
        symbols = rng.choices("aeinrstlh", k=n)
        symbols[-1] += own.end
        assert own._merged_short(symbols[:]) == own._merged_long(symbols[:])


@pytest.mark.parametrize("n, symbols", [(0, 1), (1, 1), (1000, 1), (5000, 40), (300_000, 9000)])
def test_token_payload_round_trip(n, symbols):
    ids = (np.random.default_rng(n).zipf(1.3, n) % symbols).astype(np.uint32) * 7
    assert token_files.decode_ids(token_files.encode_ids(ids)).tolist() == ids.tolist()


def test_damaged_payload_is_an_error():
    payload = bytearray(token_files.encode_ids(np.arange(5000, dtype=np.uint32) % 50))
    payload[-3] ^= 1
    with pytest.raises(ValueError):
        token_files.decode_ids(bytes(payload))


def test_token_files_keep_every_document(spark, tmp_path, library):
    rows = [(i * 3, t) for i, t in enumerate(ODD_TEXTS + [None])]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string").repartition(3)
    token_files.write_token_files(docs, str(tmp_path / "tokens"))
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "tokens")).collect())
    start = 0
    for row, (doc_id, text) in zip(found, rows, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_language_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    found = language.with_language(docs.where(language.held_out()), docs.where(~language.held_out()))
    right = found.select((found.lang == found["language.lang_pred"]).cast("int").alias("right")).agg({"right": "avg"}).first()[0]
    assert right >= 0.97


def test_documents_without_letters_have_no_language(spark):
    # Invented labels for two made-up languages.
    labelled = spark.createDataFrame([(i, ("kala mano " if i % 2 else "xyzzy qwrt ") * 9, f"l{i % 2}") for i in range(40)],
                                     "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, None), (2, "12 + 3"), (3, "kala kala mano")], "doc_id long, text string")
    found = {r.doc_id: r.language for r in language.with_language(docs, labelled).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["und", "und", "l1"]
    unlabelled = language.with_language(docs, labelled.limit(0)).collect()
    assert {r.language.lang_pred for r in unlabelled} == {"und"}


PAGE = """<html><head><title>No</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href="/">Home</a><li><a>More</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<main><article><h1>Title &amp; more</h1><p>First   <b>bold</b>
text.<p>Second &lt;p&gt; paragraph with several more words.<div class="ad">Buy now</div><script>var t = "</p>";</script>
<ul><li>One<li>Two</ul><p>End.</p><section id="comments"><p>Nice post, thanks a lot for it!</p></section></article></main>
<aside>Side</aside><form>Name <input></form><footer>&copy; us</footer></body></html>"""


def test_main_text():
    weights = html_text.learned_weights(*html_text._token_counts(PAGE))
    expected = "Title & more\nFirst bold text.\nSecond <p> paragraph with several more words.\nOne\nTwo\nEnd."
    assert html_text.main_text(PAGE, weights) == expected
    assert html_text.main_text(PAGE, html_text.DEFAULT_WEIGHTS) == expected
    assert html_text.main_text("", weights) == html_text.main_text("<nav>Menu</nav>", weights) == ""


def test_best_run():
    assert html_text.best_run([-1, 2, -1, 3, -5, 4]) == (1, 4)
    assert html_text.best_run([-1, -2]) == html_text.best_run([]) == (0, 0)


def test_encoded_rows_keep_their_columns(spark, library):
    texts = [None, "", " \n", "Plain words, twice. Plain words!", "Σας ÀÉ́ ไทย", "long " * 20_000]
    rows = [(i, t, "old", i % 2) for i, t in enumerate(texts * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, coded string, ids int").coalesce(1)
    found = bpe.encoded(docs).drop("text").orderBy("doc_id").collect()
    assert [(r.doc_id, r.ids) for r in found] == [(r[0], r[3]) for r in rows]
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    for row in found:
        ids = expected[row.doc_id % len(texts)]
        assert row.coded.n_tokens == len(ids)
        assert row.coded.ids == b"".join(i.to_bytes(4, "little") for i in ids)
        assert row.coded.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encoded(docs.where("false")).collect() == []
