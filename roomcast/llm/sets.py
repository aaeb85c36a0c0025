"""Column functions on texts whose similarity is that of their sets of shingles."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

ShingleSet = Callable[[str], np.ndarray]


@lru_cache(maxsize=64)
def _recent_set(shingles: ShingleSet, text: str) -> np.ndarray:
    return shingles(text)


def elements(shingles: ShingleSet):
    """Function of a text column that returns the distinct hashes of each text's shingles."""
    @F.pandas_udf("array<long>")
    def elements(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(t).view(np.int64) for t in texts], dtype=object)

    return elements


def similar(shingles: ShingleSet, min_percent: int):
    """Function of two text columns: whether the exact Jaccard similarity reaches ``min_percent`` percent."""
    @F.pandas_udf("boolean")
    def similar(x: pd.Series, y: pd.Series) -> pd.Series:
        def linked(a: str, b: str) -> bool:
            s, t = _recent_set(shingles, a), _recent_set(shingles, b)
            if 100 * min(len(s), len(t)) < min_percent * max(len(s), len(t)):
                return False
            common = len(np.intersect1d(s, t, assume_unique=True))
            return 100 * common >= min_percent * (len(s) + len(t) - common)

        return pd.Series([linked(a, b) for a, b in zip(x, y)], dtype=bool)

    return similar
