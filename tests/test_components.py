"""Connected components against a brute-force union-find."""

from __future__ import annotations

import random

import pytest

from clinlake.operators.components import connected_components


def union_find_labels(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


@pytest.fixture()
def save(spark, tmp_path):
    def _save(df, name):
        path = str(tmp_path / name)
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    return _save


def run(spark, save, edges):
    df = spark.createDataFrame(edges, "u string, v string")
    return {r["node"]: r["label"] for r in connected_components(df, save).collect()}


def test_long_chain(spark, save):
    # A path of 300 nodes: label propagation would need 300 rounds.
    nodes = [f"n{i:04d}" for i in range(300)]
    edges = list(zip(nodes[1:], nodes[:-1]))
    assert run(spark, save, edges) == union_find_labels(edges)


def test_hub_and_random_graph(spark, save):
    rnd = random.Random(7)
    edges = [(f"h", f"r{i:04d}") for i in range(0, 400, 3)]  # one hub linked to a third of the nodes
    edges += [(f"r{rnd.randrange(400):04d}", f"r{rnd.randrange(400):04d}") for _ in range(250)]
    edges += [("x1", "x2"), ("x2", "x3"), ("y", "y")]
    assert run(spark, save, edges) == {n: l for n, l in union_find_labels(edges).items()}
