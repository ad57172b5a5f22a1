"""Approximate nearest neighbours by largest inner product.

All vectors are dealt into lists around directions found on a sample, and
stored in blocks.  A search visits each query's most promising lists.  Within a
block the vectors are turned by a random rotation and scanned a few columns at
a time: after each step a hypothesis test on the partial inner products drops
the candidates that are very unlikely to reach the query's k-th best score.
The first lists of a query are scanned first, and the score found there is the
bar for all others.  Survivors are scored on the original vectors in doubles.

How many lists a search visits is measured: for ``TRIAL_QUERIES`` vectors the
exact neighbours among all rows are found, and enough lists are visited to hold
``coverage`` of them.  Data without structure thus costs more, not recall.

Of equal vectors only the k + 1 with the smallest keys can appear in any
result, so only these are kept, before anything else is done with them.

Defined results: vectors that are NULL, zero, or hold NULL or non-finite
components take no part, nor do those whose length isn't the most common one;
equal scores are ordered by key; rows that repeat a key are separate
candidates, but a query never finds its own key; columns other than key and
vector are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.llm.tables import stored

SAMPLE_ROWS = 16_384
MOST_LISTS = 4_096
TRIAL_QUERIES = 256
BLOCK_ROWS = 2_048
BLOCK_QUERIES = 256
COLUMNS = 16
# Standard errors by which an estimate may miss the bar before it is dropped.
CAUTION = 3.0


class Index(NamedTuple):
    """Stored blocks ``list, keys, vectors`` and what is needed to search them."""

    blocks: DataFrame
    directions: np.ndarray
    visited: int
    kind: str


def _usable(vector: Column, length: int) -> Column:
    numbers = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) == length) & numbers & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches short enough to compare every row with every direction."""
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            yield batch.slice(start, BLOCK_ROWS)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def find_directions(sample: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means: unit vectors that many sample vectors are close to."""
    points = _unit(sample)
    centres = points[np.random.default_rng(7).choice(len(points), min(count, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = (points @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1e-300), centres)
    return centres


def _rotation(length: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(11).normal(size=(length, length)))[0].astype(np.float32)


def _exact(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of paired rows in doubles, each summed in the same way."""
    return (queries.astype(np.float64) * vectors.astype(np.float64)).sum(1)


def _best(owners: np.ndarray, keys: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each owner's k best scores, ties by key."""
    order = np.lexsort((keys, -scores, owners))
    sorted_owners = owners[order]
    nth = np.arange(len(order)) - np.searchsorted(sorted_owners, sorted_owners)
    return order[nth < k]


def scan_block(queries: np.ndarray, bars: np.ndarray, keys: np.ndarray, vectors: np.ndarray, rotation: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query numbers, positions and scores of the vectors of one block that are
    among a query's k best and reach its bar."""
    length = vectors.shape[1]
    turned, columns = queries.astype(np.float32) @ rotation, np.ascontiguousarray((vectors.astype(np.float32) @ rotation).T)
    spread = np.linalg.norm(turned, axis=1)[:, None] * np.linalg.norm(columns, axis=0)[None, :]
    bar = bars.astype(np.float32)[:, None]
    partial, pairs = np.zeros((len(queries), len(vectors)), np.float32), None
    for start in range(0, length, COLUMNS):
        end = min(start + COLUMNS, length)
        # Standard error of an inner product estimated from ``end`` columns.
        error = CAUTION * math.sqrt((1 - end / length) / end) + 1e-5
        if pairs is None:
            partial += turned[:, start:end] @ columns[start:end]
            likely = partial * (length / end) + error * spread >= bar
            if end == length and len(vectors) > k:
                # What lies below the k-th estimate by more than rounding can explain is out.
                kth = np.partition(partial, -k, axis=1)[:, -k][:, None]
                likely &= partial >= kth - 2e-5 * spread
            if end == length or likely.mean() < 0.1:
                pairs = np.nonzero(likely)
                partial, spread = partial[pairs], spread[pairs]
        else:
            q, c = pairs
            partial = partial + np.einsum("ij,ji->i", turned[q, start:end], columns[start:end, c])
            likely = partial * (length / end) + error * spread >= bar[q, 0]
            pairs, partial, spread = (q[likely], c[likely]), partial[likely], spread[likely]
    q, c = pairs
    scores = _exact(queries[q], vectors[c])
    reached = scores >= bars[q]
    q, c, scores = q[reached], c[reached], scores[reached]
    top = _best(q, keys[c], scores, k)
    return q[top], c[top], scores[top]


def build_index(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 20, coverage: float = 0.96) -> Index:
    """Index every usable vector of ``rows`` for searches of up to ``k``."""
    given = rows.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector")).filter("key IS NOT NULL")
    kind = "float32" if given.schema["vector"].dataType.elementType.simpleString() == "float" else "float64"
    sizes = given.filter(F.size("vector") > 0).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = sizes["n"] if sizes else 1
    given = given.filter(_usable(F.col("vector"), length)).withColumn("vector", F.col("vector").cast(f"array<{'float' if kind == 'float32' else 'double'}>"))
    copies = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("key")
    kept = stored(given.withColumn("nth", F.row_number().over(copies)).filter(F.col("nth") <= k + 1).drop("nth"), "vectors")
    total = kept.count()
    # The sample is bounded by SAMPLE_ROWS; hashes pick it, so reruns agree.
    sample = kept.orderBy(F.xxhash64("key", "vector")).limit(SAMPLE_ROWS).toArrow()["vector"].combine_chunks()
    points = _matrix(sample, length) if total else np.ones((1, length))
    directions = find_directions(points, max(1, min(MOST_LISTS, len(points) // 4, round(math.sqrt(total) / 4))))
    shared = kept.sparkSession.sparkContext.broadcast(directions)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            nearest = (_matrix(batch.column(1), length) @ shared.value.T).argmax(1)
            yield pa.RecordBatch.from_arrays([pa.array(nearest, pa.int32()), *batch.columns], names=["list", "key", "vector"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def packed() -> pa.RecordBatch:
            keys, vectors = np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held])
            return pa.RecordBatch.from_arrays([pa.array([held[0][0]], pa.int32()), pa.array([keys.tobytes()]), pa.array([vectors.tobytes()])], names=["list", "keys", "vectors"])

        for batch in batches:
            lists, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            vectors = _matrix(batch.column(2), length)
            at = 0
            while at < len(lists):
                size = sum(len(h[1]) for h in held)
                if held and (held[0][0] != lists[at] or size == BLOCK_ROWS):
                    yield packed()
                    held, size = [], 0
                end = min(int(np.searchsorted(lists, lists[at], "right")), at + BLOCK_ROWS - size)
                held.append((lists[at], keys[at:end].copy(), vectors[at:end].copy()))
                at = end
        if held:
            yield packed()

    # Long lists are spread over several tasks; blocks never mix lists.
    parts = max(1, total // (len(directions) * BLOCK_ROWS))
    dealt = kept.mapInArrow(deal, f"list int, key bigint, vector {kept.schema['vector'].dataType.simpleString()}")
    spread = dealt.repartition("list", F.pmod(F.xxhash64("key"), F.lit(parts))).sortWithinPartitions("list")
    blocks = stored(spread.mapInArrow(pack, "list int, keys binary, vectors binary"), "vector-blocks")
    index = Index(blocks, directions, len(directions), kind)
    return index._replace(visited=_lists_needed(index, points[:TRIAL_QUERIES], k, coverage)) if total else index


def _lists_needed(index: Index, trials: np.ndarray, k: int, coverage: float) -> int:
    """How many lists hold ``coverage`` of the exact neighbours of the trials,
    and more than k vectors, whichever lists they are."""
    shared = index.blocks.sparkSession.sparkContext.broadcast(trials)
    length, kind = trials.shape[1], index.kind

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trials, rotation = shared.value, _rotation(length)
        bars = np.full(len(trials), -np.inf)
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int32))
        for batch in batches:
            for name, keys, vectors in zip(*(c.to_pylist() for c in batch.columns)):
                keys = np.frombuffer(keys, np.int64)
                q, c, scores = scan_block(trials, bars, keys, np.frombuffer(vectors, kind).reshape(-1, length), rotation, k + 1)
                merged = [np.concatenate(pair) for pair in zip(best, (q, keys[c], scores, np.full(len(q), name, np.int32)))]
                top = _best(*merged[:3], k + 1)
                best = tuple(m[top] for m in merged)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(trials)) > k)
                bars[full] = best[2][np.searchsorted(best[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(b) for b in best], names=["trial", "key", "score", "list"])

    found = index.blocks.mapInArrow(search, "trial bigint, key bigint, score double, list int")
    nth = F.row_number().over(Window.partitionBy("trial").orderBy(F.desc("score"), "key"))
    rows = found.withColumn("nth", nth).filter(F.col("nth") <= k + 1).select("trial", "list").toArrow()
    order = np.argsort(-(trials @ index.directions.T), axis=1, kind="stable")
    places = np.argsort(order, axis=1)[rows["trial"].to_numpy(), rows["list"].to_numpy()]
    sizes = index.blocks.groupBy("list").agg(F.sum(F.octet_length("keys") / 8).alias("n")).toArrow()["n"].to_numpy()
    smallest = np.cumsum(np.sort(np.concatenate([np.zeros(len(index.directions) - len(sizes)), sizes])))
    filled = int(np.searchsorted(smallest, k, "right")) + 1
    return min(max(int(np.quantile(places, coverage, method="higher")) + 1, filled), len(index.directions))


def _routed(queries: DataFrame, index: Index, first: int, last: int) -> DataFrame:
    """Queries (key, vector, bar) packed by the lists they visit, from their
    ``first`` best to before the ``last``."""
    shared = queries.sparkSession.sparkContext.broadcast(index.directions)
    length = index.directions.shape[1]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            keys, bars = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 2))
            vectors = _matrix(batch.column(1), length)
            lists = np.argsort(-(vectors @ shared.value.T), axis=1, kind="stable")[:, first:last]
            owners = np.repeat(np.arange(len(keys)), lists.shape[1])
            order = np.argsort(lists.ravel(), kind="stable")
            lists, owners = lists.ravel()[order], owners[order]
            for name in np.unique(lists):
                mine = owners[np.searchsorted(lists, name):np.searchsorted(lists, name, "right")]
                for at in range(0, len(mine), BLOCK_QUERIES):
                    some = mine[at:at + BLOCK_QUERIES]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name], pa.int32()), *(pa.array([a[some].tobytes()]) for a in (keys, vectors, bars))],
                        names=["list", "query_keys", "queries", "bars"])

    return queries.select("key", "vector", "bar").mapInArrow(route, "list int, query_keys binary, queries binary, bars binary")


def _scanned(queries: DataFrame, index: Index, first: int, last: int, k: int) -> DataFrame:
    """``query, key, score``: what each query's lists from ``first`` to ``last``
    hold above its bar, at most k per block."""
    length, kind = index.directions.shape[1], index.kind

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation = _rotation(length)
        for batch in batches:
            for columns in zip(*(batch.column(i) for i in range(5))):
                names, queries, bars, keys, vectors = (np.frombuffer(c.as_buffer(), t) for c, t in zip(columns, ("int64", kind, "float64", "int64", kind)))
                q, c, scores = scan_block(queries.reshape(-1, length), bars, keys, vectors.reshape(-1, length), rotation, k)
                yield pa.RecordBatch.from_arrays([pa.array(names[q]), pa.array(keys[c]), pa.array(scores)], names=["query", "key", "score"])

    pairs = _routed(queries, index, first, last).join(index.blocks, "list").select("query_keys", "queries", "bars", "keys", "vectors")
    return pairs.mapInArrow(scan, "query bigint, key bigint, score double")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    nth = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
    return found.withColumn("rank", nth).filter(F.col("rank") <= k)


def search_index(queries: DataFrame, index: Index, key: str = "vec_id", vector: str = "embedding", k: int = 20) -> DataFrame:
    """``query_id, rank, key, score``: the k nearest found for every query, fewer
    only if there aren't more vectors in the lists it visits."""
    length = index.directions.shape[1]
    kind = "float" if index.kind == "float32" else "double"
    asked = queries.select(F.col(key).cast("long").alias("key"), F.col(vector).cast(f"array<{kind}>").alias("vector")).filter(_usable(F.col("vector"), length) & F.col("key").isNotNull())
    # A repeated key asks once.
    asked = asked.groupBy("key").agg(F.min("vector").alias("vector"))
    soon = -(-index.visited // 8)
    # One more than k, since a query may find itself.
    near = stored(_ranked(_scanned(asked.withColumn("bar", F.lit(float("-inf"))), index, 0, soon, k + 1), k + 1), "first-neighbours")
    found = near.drop("rank")
    if soon < len(index.directions):
        bars = near.filter(F.col("rank") == k + 1).select(F.col("query").alias("key"), F.col("score").alias("bar"))
        aware = asked.join(bars, "key", "left").withColumn("bar", F.coalesce("bar", F.lit(float("-inf"))))
        found = found.unionByName(_scanned(aware, index, soon, index.visited, k + 1))
    others = _ranked(found.filter(F.col("key") != F.col("query")), k)
    return others.select(F.col("query").alias("query_id"), F.col("rank").cast("int").alias("rank"), F.col("key").alias(key), "score")
