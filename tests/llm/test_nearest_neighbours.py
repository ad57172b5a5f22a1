"""Nearest neighbours against brute force, with copies and odd vectors."""

import numpy as np
import pytest

from clinlake.llm.nearest_neighbours import build_index, scan_block, search_index, _rotation

KINDS = "vec_id long, embedding array<float>, score string, list int"


def exact(keys, vectors, query, k):
    """The k best (score, key) among all others, ties to the smaller key."""
    scores = vectors.astype(np.float64) @ vectors[query].astype(np.float64)
    order = [i for i in np.lexsort((keys, -np.round(scores, 12))) if keys[i] != keys[query]]
    return [int(keys[i]) for i in order[:k]]


@pytest.mark.parametrize("scales", [False, True])
def test_recall_against_brute_force(spark, scales):
    random = np.random.default_rng(3)
    centres = random.normal(size=(20, 32))
    vectors = (centres[random.integers(0, 20, 4_000)] + random.normal(size=(4_000, 32))).astype(np.float32)
    if scales:
        vectors *= random.lognormal(0, 1, (4_000, 1)).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist(), "clash", 1) for i, v in enumerate(vectors)], KINDS)
    index = build_index(rows, k=10)
    found = search_index(rows.filter("vec_id % 20 = 0"), index, k=10).collect()
    assert len(found) == 2_000 and {r.rank for r in found} == set(range(1, 11))
    keys, hits = np.arange(4_000), 0
    for q in range(0, 4_000, 20):
        hits += len(set(exact(keys, vectors, q, 10)) & {r.vec_id for r in found if r.query_id == q})
    assert hits >= 0.9 * 2_000
    for r in found[:200]:
        assert r.score == pytest.approx(float(vectors[r.query_id].astype(float) @ vectors[r.vec_id].astype(float)), rel=1e-12)


def test_dropped_candidates_do_not_reach_the_bar():
    random = np.random.default_rng(5)
    vectors, queries = random.normal(size=(2_000, 256)).astype(np.float32), random.normal(size=(50, 256)).astype(np.float32)
    scores = queries.astype(float) @ vectors.T.astype(float)
    bars = np.sort(scores, axis=1)[:, -5] - 1e-9
    q, c, found = scan_block(queries, bars, np.arange(2_000), vectors, _rotation(256), 10)
    assert len(q) >= 0.98 * 250 and (found >= bars[q]).all()


def test_copies_and_odd_vectors(spark):
    same, other = [1.0, 2.0, 2.0], [0.0, 1.0, 0.0]
    rows = spark.createDataFrame(
        [(i, same, None, None) for i in range(100, 0, -1)]
        + [(200, other, None, None), (200, other, None, None), (201, None, None, None), (202, [0.0, 0.0, 0.0], None, None), (203, [1.0, None, 1.0], None, None),
           (204, [float("nan"), 1.0, 1.0], None, None), (205, [float("inf"), 1.0, 1.0], None, None), (206, [1.0], None, None), (207, [], None, None), (None, same, None, None)],
        KINDS)
    index = build_index(rows, k=5)
    found = [(r.query_id, r.rank, r.vec_id, r.score) for r in search_index(rows, index, k=5).filter("query_id IN (3, 50) OR query_id >= 200").orderBy("query_id", "rank").collect()]
    assert found == [(3, i + 1, v, 9.0) for i, v in enumerate([1, 2, 4, 5, 6])] + [(50, i, i, 9.0) for i in range(1, 6)] + [(200, i, i, 2.0) for i in range(1, 6)]
    assert search_index(rows, build_index(rows.limit(0))).count() == 0
    few = rows.filter("vec_id IN (1, 2, 200)")
    assert search_index(few, build_index(few)).filter("query_id = 1").count() == 3
