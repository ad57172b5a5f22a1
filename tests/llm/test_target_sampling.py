"""Importance resampling against a plain count of every feature."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from clinlake.llm.target_sampling import draw_documents, rank_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def features(text, words):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return [zlib.crc32(" ".join(found[i:i + n]).encode()) % 50 for n in range(1, words + 1) for i in range(len(found) - n + 1)], len(found)


def expected(docs, target, words, percent, least):
    corpus = [features(t, words) for _, t in docs]
    s, t = Counter(b for f, _ in corpus for b in f), Counter(b for x in target for b in features(x, words)[0])
    all_s, all_t = sum(s.values()), sum(t.values())
    out = []
    for (key, _), (found, n) in zip(docs, corpus):
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 50) / ((s[b] + 1) * (all_t + 50)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'null' if key is None else key}".encode()).hexdigest()[:8], 16)
        out.append([key, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in out if r[1] >= least), key=lambda r: (-r[4], r[0]))
    for place, r in enumerate(able[:percent * len(able) // 100]):
        r[5] = place + 1
    return sorted(map(tuple, out), key=repr)


# Texts made up for the test: scripts, digits, control characters, one long text.
TEXTS = ["The cat, the CAT and the hat", "Ünïcode Über alles 123abc x_y", "", None, " .,; ", "une deux\x00trois\nquatre", "猫 が 好き", "solo", "a b " * 5_000]


@pytest.mark.parametrize("words", [1, 3])
def test_equals_plain_count(spark, words):
    docs = [(i, TEXTS[i % len(TEXTS)] if i % 7 else f"row {i} of the cat") for i in range(300)]
    target = ["the cat and the dog", None, "", "Über die Katze"]
    table = spark.createDataFrame([(k, t, 1, 2) for k, t in docs], "doc_id long, text string, score int, rank int").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    ranked = rank_documents(table, wanted, words=words, buckets=50, percent=30, least_words=2, seed=7)
    assert sorted((tuple(r) for r in ranked.collect()), key=repr) == expected(docs, target, words, 30, 2)
    drawn = draw_documents(table, wanted, words=words, buckets=50, percent=30, least_words=2, seed=7)
    assert drawn.columns == table.columns and drawn.count() == ranked.filter("rank IS NOT NULL").count()


def test_likeness_decides(spark):
    docs = spark.createDataFrame([(i, ("engine wheel road " if i % 10 else "leaf root flower ") * 10) for i in range(2_000)], "doc_id long, text string")
    target = spark.createDataFrame([("flower leaf root",)] * 50, "text string")
    drawn = draw_documents(docs, target).collect()
    assert len(drawn) == 200 and sum(r.text.startswith("leaf") for r in drawn) > 100


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (1, "one two"), (1, "one two"), (None, "x")], "doc_id long, text string")
    ranked = rank_documents(docs, docs, percent=100, least_words=1)
    assert ranked.count() == 4 and sorted(r.rank for r in ranked.filter("rank IS NOT NULL").collect()) == [1, 2, 3]
    assert rank_documents(docs.limit(0), docs).count() == 0
    assert rank_documents(docs, docs.limit(0)).count() == 4
