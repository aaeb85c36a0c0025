"""Repeated benchmark rows."""

from roomcast.llm import decontamination


def test_repeated_benchmark_rows_are_collected_once(spark, monkeypatch):
    collected, build = [], decontamination.Matcher.of

    def recorded(items, width):
        collected.extend(items)
        return build(items, width)

    monkeypatch.setattr(decontamination.Matcher, "of", staticmethod(recorded))
    docs = spark.createDataFrame([(1, "some words here")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "some words")] * 20 + [(2, "others")], "item_id long, text string")
    found = decontamination.benchmark_matches(docs, benchmark).select("match.items").first()
    assert found["items"] == ["1"]
    assert sorted(collected) == [("1", "some words"), ("2", "others")]
