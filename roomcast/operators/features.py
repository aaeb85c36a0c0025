"""Training rows, labels, class weights and the feature encoding of the room classifiers.

The encoding is fitted on a training table and kept as a small plain object
(numeric means and scales, the sorted category vocabularies). It produces
Column expressions, so encoding runs inside Spark's generated code; the
category vocabularies are literal maps, so the expression size does not grow
with the number of departments.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomcast.operators.joins import broadcast_if_small

LABEL = "room"
KEY_COLUMNS = ["row_id", "manifest_id"]
CATEGORICAL = ["department", "event_period"]
NUMERIC = ["duration_hours", "seats"]
NUMERIC_WITH_PRICE = ["duration_hours", "price", "seats"]
MIN_CLASS_ROWS = 2


def trainable(clean: DataFrame, label: str = LABEL, min_rows: int = MIN_CLASS_ROWS,
              max_classes: int | None = None) -> DataFrame:
    """Clean rows whose class has at least ``min_rows`` rows (repeated rows count).

    ``max_classes`` is a known bound on the number of classes (the labelling
    rules produce a fixed set); with it the class counts are broadcast without
    a separate counting job.
    """
    counts = clean.groupBy(label).agg(F.count("*").alias("_n")).where(F.col("_n") >= min_rows).select(label)
    return clean.join(broadcast_if_small(counts, known_rows=max_classes), label, "left_semi").select(
        *KEY_COLUMNS, "department", "duration_hours", "event_period", "seats", "price", label
    )


def class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Balanced weights ``n / (k * n_c)`` per class, with the class row counts."""
    counts = df.groupBy(label).agg(F.count("*").alias("rows"))
    everything = Window.partitionBy()  # the table has one row per class
    return counts.withColumn(
        "weight",
        F.sum("rows").over(everything).cast("double") / (F.count("*").over(everything) * F.col("rows")),
    )


def sorted_labels(df: DataFrame, label: str = LABEL) -> list[str]:
    """Distinct labels in code-point order (the classes' index order)."""
    return sorted(r[0] for r in df.select(label).distinct().collect())


@dataclass
class FeatureEncoder:
    """Fitted encoding: scaled numerics, then one indicator per category value."""

    numeric: list[str]
    means: list[float]
    scales: list[float]
    categories: dict[str, list[str]] = field(default_factory=dict)

    @staticmethod
    def fit(df: DataFrame, use_price: bool = False) -> "FeatureEncoder":
        numeric = NUMERIC_WITH_PRICE if use_price else NUMERIC
        aggs = []
        for c in numeric:
            aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
        for c in CATEGORICAL:
            aggs.append(F.array_sort(F.collect_set(c)).alias(f"v_{c}"))
        row = df.agg(*aggs).first()
        means = [float(row[f"m_{c}"]) for c in numeric]
        scales = [float(row[f"s_{c}"]) if row[f"s_{c}"] else 1.0 for c in numeric]
        cats = {c: sorted(row[f"v_{c}"] or []) for c in CATEGORICAL}
        return FeatureEncoder(list(numeric), means, scales, cats)

    # -- vocabulary -------------------------------------------------------
    def feature_names(self) -> list[str]:
        names = [f"num__{c}" for c in self.numeric]
        for c in CATEGORICAL:
            names += [f"cat__{c}_{v}" for v in self.categories[c]]
        return names

    def describe_feature(self, index: int) -> tuple[str, str, object]:
        """(kind, column, value) of a feature: ``("num", col, None)`` or ``("cat", col, category)``."""
        if index < len(self.numeric):
            return "num", self.numeric[index], None
        i = index - len(self.numeric)
        for c in CATEGORICAL:
            vals = self.categories[c]
            if i < len(vals):
                return "cat", c, vals[i]
            i -= len(vals)
        raise IndexError(index)

    def n_features(self) -> int:
        return len(self.numeric) + sum(len(v) for v in self.categories.values())

    # -- expressions ------------------------------------------------------
    def scaled(self, c: str) -> Column:
        i = self.numeric.index(c)
        return (F.col(c).cast("double") - F.lit(self.means[i])) / F.lit(self.scales[i])

    def category_index(self, c: str) -> Column:
        vals = self.categories[c]
        if not vals:
            return F.lit(None).cast("int")
        pairs = []
        for i, v in enumerate(vals):
            pairs += [F.lit(v), F.lit(i)]
        return F.try_element_at(F.create_map(*pairs), F.col(c))

    def vector(self) -> Column:
        """The feature vector as ``array<double>`` (unseen categories encode as all zeros)."""
        parts = [F.array(*[self.scaled(c) for c in self.numeric])]
        for c in CATEGORICAL:
            n = len(self.categories[c])
            if n == 0:
                continue
            # The indicators are cut from a row of zeros with a single one, so that it falls on the category's place
            # or, for an unseen category, before the cut.
            zeros_and_one = F.concat(F.array_repeat(F.lit(0.0), n), F.array(F.lit(1.0)), F.array_repeat(F.lit(0.0), n))
            idx = F.coalesce(self.category_index(c), F.lit(-1))
            parts.append(F.slice(zeros_and_one, F.lit(n + 1) - idx, F.lit(n)))
        return F.concat(*parts)

    # -- persistence ------------------------------------------------------
    def to_json(self) -> str:
        return json.dumps(asdict(self), ensure_ascii=False)

    @staticmethod
    def from_json(text: str) -> "FeatureEncoder":
        return FeatureEncoder(**json.loads(text))
