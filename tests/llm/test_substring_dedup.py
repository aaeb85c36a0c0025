import random

import numpy as np

from roomcast.llm.substring_dedup import _anchors, without_repeated_passages
from roomcast.llm.words import sequence_hashes, word_hashes


def test_windows_share_the_smallest_run_inside_them():
    words = word_hashes([str(random.Random(i).random()).encode() for i in range(60)])
    for width in (1, 2, 5, 20):
        length = (width + 1) // 2
        runs = sequence_hashes(words, length)
        expected = [min(runs[i:i + width - length + 1].tolist()) for i in range(len(words) - width + 1)]
        assert _anchors(words, width).tolist() == expected
    assert len(_anchors(np.empty(0, np.uint64), 20)) == 0


def test_a_repeated_row_keeps_its_text(spark):
    text = " ".join(f"word{i}" for i in range(30))
    rows = [(1, text), (1, text), (2, "before " + text), (2, "before " + text)]
    found = without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in found) == [(1, 30, 0, text)] * 2 + [(2, 31, 30, "before")] * 2
