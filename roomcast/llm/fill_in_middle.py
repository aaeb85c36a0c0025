"""Rearranging texts so that a model learns to fill in their middle.

A text is matched once, as a whole, by a repeated group that stands for one
unit. The regex module keeps every repetition of a group, so the match itself
holds the number of units and the place of every possible cut.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomcast.llm.tables import documents

LINE = r"[^\n]*\n|[^\n]+"
SEED = 7
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = "<[PSM]>"
ROWS_AT_ONCE = 500
COLUMNS = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                     ("middle_chars", pa.int64()), ("output", pa.string())])


class Rearranger:
    """Cuts texts at unit ends that follow from the seed and the document's id.

    ``fim_percent`` of the texts are rearranged, and ``spm_percent`` of those put the suffix first.
    """

    def __init__(self, unit: str = LINE, seed: int = SEED, fim_percent: int = 100, spm_percent: int = 50):
        self.units = regex.compile(f"({unit})*")
        self.seed, self.fim_percent, self.spm_percent = seed, fim_percent, spm_percent

    def rearranged(self, doc_id: int | None, text: str) -> tuple[int, str, int | None, int | None, str]:
        """Number of units, form, lengths of prefix and middle, and the new text."""
        ends = self.units.fullmatch(text).ends(1)
        h1, h2, h3, h4 = struct.unpack(">4I", sha256(f"{self.seed}:{doc_id}".encode()).digest()[:16])
        if not text or doc_id is None or regex.search(MARKERS, text) or h3 % 100 >= self.fim_percent:
            return len(ends), "plain", None, None, text
        cuts = [0, *ends]
        a, b = sorted((cuts[h1 % len(cuts)], cuts[h2 % len(cuts)]))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if h4 % 100 < self.spm_percent:
            form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
        else:
            form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
        return len(ends), form, a, b - a, output


def fill_in_middle(docs: DataFrame, rearranger: Rearranger | None = None) -> DataFrame:
    """Every document of ``docs`` (doc_id, text) as a training text for filling in its middle.

    Prefix, middle and suffix are whole lines and may be empty. Returns one row
    per input row, without a shuffle: doc_id, n (lines), form, prefix_chars,
    middle_chars and output. form is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle) or ``plain``: a text that is null or empty, that
    holds a marker already or whose row has no doc_id stays as it is, null as
    an empty text. Rows that share a doc_id are cut by the same draw. Other
    columns are ignored.
    """
    rearranger = rearranger or Rearranger()

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                found = [(i, *rearranger.rearranged(i, text or "")) for i, text in zip(*[c.to_pylist() for c in rows.columns])]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), COLUMNS)], schema=COLUMNS)

    return docs.select("doc_id", "text").mapInArrow(
        arrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(form: Column, output: Column) -> Column:
    """The original text of an output of ``fill_in_middle``."""
    parts = F.split(output, MARKERS, -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def middles_to_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of the rearranged text of every document of the corpus, and of the text restored from it."""
    arranged = fill_in_middle(documents(spark, data_dir))
    return arranged.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"))
