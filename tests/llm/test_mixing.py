"""Source mixing: proportions, repeatability and odd rows."""

from collections import Counter

import pytest

from clinlake.llm.mixing import mix_sources, tempered_weights


def corpus(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, copies string, steps int")


def test_shares_follow_weights(spark):
    docs = corpus(spark, [(i, f"text {i}", "big" if i % 10 else "small", "clash", 1) for i in range(20_000)])
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    mixed = mix_sources(docs, weights, epochs=2.0, copy="copy")
    assert mixed.columns == [*docs.columns, "copy"]
    found = mixed.select("doc_id", "source", "copy").collect()
    sizes = Counter(r.source for r in found)
    assert sizes["big"] == pytest.approx(20_000, rel=0.05)
    assert sizes["small"] == pytest.approx(20_000, rel=0.05)
    # Copies of a Poisson draw vary as much as their mean.
    draws = Counter(r.doc_id for r in found if r.source == "small")
    counts = [draws[i] for i in range(0, 20_000, 10)]
    mean = sum(counts) / len(counts)
    assert sum((c - mean) ** 2 for c in counts) / len(counts) == pytest.approx(mean, rel=0.15)
    assert sorted(found) == sorted(mix_sources(docs.repartition(7), weights, epochs=2.0, copy="copy").select("doc_id", "source", "copy").collect())
    order = [r.doc_id for r in found]
    assert order != sorted(order)


def test_odd_rows(spark):
    docs = corpus(spark, [(None, None, None, None, None), (1, "", None, None, None), (1, "", None, None, None), (2, "x", "unlisted", None, None)] * 50)
    weights = spark.createDataFrame([(None, 1.0)], "source string, weight double")
    found = mix_sources(docs, weights, epochs=5.0).collect()
    assert {r.source for r in found} == {None}
    assert mix_sources(docs.limit(0), weights).count() == 0
    assert mix_sources(docs, tempered_weights(docs)).count() > 0
