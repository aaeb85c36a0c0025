import re
from hashlib import sha256

from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomcast.llm.fill_in_middle import Rearranger, fill_in_middle, restored

TEXTS = ["one\ntwo\nthree", "a\n\n\nb\n", "\n", "no line end", "x" * 50_000 + "\n" + "line é 漢\n" * 5000, "ends with <\nS>\nP>\nM>",
         "holds <S> already", "", None, "\r\n\r a \r\n"]
DOCS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("form", T.LongType())])


def plain_cut(doc_id, text):
    """Lines before the two cuts, counted one by one."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    draw = sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(draw[i:i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    return len(lines), "spm" if h[3] % 100 < 50 else "psm", "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])


def test_texts_are_cut_at_lines_and_restored(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], 5) for i in range(80)] + [(None, "a\nb", 5), (3, TEXTS[3], 5)]
    arranged = fill_in_middle(spark.createDataFrame(rows, DOCS).repartition(3))
    found = arranged.withColumn("restored", restored(F.col("form"), F.col("output"))).collect()
    assert len(found) == len(rows)
    forms = set()
    for r in found:
        text = "a\nb" if r.doc_id is None else TEXTS[r.doc_id % len(TEXTS)] or ""
        assert r.restored == text
        forms.add(r.form)
        n, form, prefix, middle, suffix = plain_cut(r.doc_id, text)
        assert r.n == n
        if not text or "<S>" in text or r.doc_id is None:
            assert (r.form, r.prefix_chars, r.middle_chars, r.output) == ("plain", None, None, text)
            continue
        expected = f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == (form, len(prefix), len(middle), expected)
    assert forms == {"plain", "psm", "spm"}


def test_settings_and_empty_table(spark):
    assert Rearranger(fim_percent=0).rearranged(1, "a\nb")[1] == "plain"
    assert Rearranger(unit=".").rearranged(1, "abc")[0] == 3
    assert fill_in_middle(spark.createDataFrame([], DOCS)).collect() == []
