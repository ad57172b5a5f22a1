"""Importance resampling: draw the documents most like a target text collection.

Every run of up to ``words`` consecutive words is a feature and falls into one
of a fixed number of buckets.  A bucket's gain is the logarithm of how much
more often the target uses it than the corpus does; a document's weight is the
mean gain of its features.  Adding Gumbel noise, seeded by the document's key,
and taking the highest scores draws without replacement in proportion to the
exponential of the weights.

Texts are handled as whole Arrow columns: lower-cased, split, flattened and
dictionary-encoded; shifted dictionary indices name the longer runs, so a
checksum is computed once per distinct run and batch.  Counts are summed per
task before anything is shuffled.

Defined results: a NULL, empty or wordless text has no features and weight 0;
documents with fewer than ``least_words`` words are scored but never drawn;
repeated rows get the same score and different ranks; a NULL key is hashed as
``null``; an empty corpus or target is a collection of no features; only key
and text are read.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.llm.tables import stored
from clinlake.llm.vectors import slices

# What stands between words, once A-Z are lower-cased: ASCII without 0-9 and a-z.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SLICE_BYTES = 8_000_000


def _checksums(texts: pa.Array) -> np.ndarray:
    values = texts.cast(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()).to_pylist()
    return np.fromiter(map(zlib.crc32, values), np.int64, len(values))


def run_buckets(texts: pa.Array, words: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each run length from 1: the text number and the bucket of every run."""
    lists = pc.split_pattern_regex(pc.ascii_lower(texts), SEPARATORS)
    flat, owners = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.greater(pc.binary_length(flat), 0)
    encoded = flat.filter(real).dictionary_encode()
    owners = owners.filter(real).to_numpy(zero_copy_only=False)
    vocabulary, ids = encoded.dictionary, encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    starts, runs, names = np.arange(len(ids)), ids, vocabulary
    for length in range(1, words + 1):
        yield owners[starts], (_checksums(names) % buckets)[runs] if len(runs) else runs
        if length == words:
            break
        longer = starts + length < len(ids)
        starts, runs = starts[longer], runs[longer]
        within = owners[starts] == owners[starts + length]
        starts, runs = starts[within], runs[within]
        # A longer run is named by the shorter one it extends and its last word.
        pairs = pa.array(runs * len(vocabulary) + ids[starts + length]).dictionary_encode()
        distinct = pairs.dictionary.to_numpy(zero_copy_only=False)
        names = pc.binary_join_element_wise(names.take(pa.array(distinct // max(len(vocabulary), 1))),
                                            vocabulary.take(pa.array(distinct % max(len(vocabulary), 1))), " ")
        runs = pairs.indices.to_numpy(zero_copy_only=False).astype(np.int64)


def _sliced(texts: pa.Array) -> Iterator[pa.Array]:
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    for start, end in slices(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), SLICE_BYTES):
        yield texts.slice(start, end - start)


def bucket_counts(docs: DataFrame, text: str = "text", words: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts fall into each bucket.

    Each task returns at most one row per bucket, and the driver one number
    per bucket, whatever the size of the table.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in _sliced(batch.column(0)):
                for _, found in run_buckets(part, words, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "bucket bigint, n bigint")
    out = np.zeros(buckets, np.int64)
    for r in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed share in the target
    to its share in the corpus, rounded down."""
    size, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, key: str = "doc_id", text: str = "text", words: int = 1) -> DataFrame:
    """``key, n_words, n_features, weight``: the mean gain of each document's
    features, rounded down."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in batches:
            start = 0
            for part in _sliced(batch.column(1)):
                n_words, features, total = None, np.zeros(len(part), np.int64), np.zeros(len(part), np.int64)
                for owners, found in run_buckets(part, words, len(gains)):
                    sizes = np.bincount(owners, minlength=len(part))
                    n_words = sizes if n_words is None else n_words
                    features += sizes
                    # Sums of whole numbers below 2**53 are exact in doubles.
                    total += np.bincount(owners, gains[found], len(part)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(part)), pa.array(n_words), pa.array(features), pa.array(total // np.maximum(features, 1))],
                    names=["key", "n_words", "n_features", "weight"])
                start += len(part)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(
        weigh, f"key {kind}, n_words bigint, n_features bigint, weight bigint").withColumnRenamed("key", key)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate drawn by the key's hash, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("null"))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def rank_documents(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", words: int = 1,
                   buckets: int = 10_000, percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """``key, n_words, n_features, weight, score, rank`` for every document.

    ``rank`` counts the drawn documents from 1, highest score first and ties by
    key: ``percent`` of those with ``least_words`` words or more.
    """
    gains = bucket_gains(bucket_counts(docs, text, words, buckets), bucket_counts(target, text, words, buckets))
    weighed = document_weights(docs, gains, key, text, words)
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col(key), seed)), "scored-documents")
    eligible = F.col("n_words") >= least_words
    # Scores are whole numbers between the lowest and the highest gain plus
    # noise of at most 26,000: some ten thousand values for any corpus.
    sizes = sorted(((r["score"], r["count"]) for r in scored.filter(eligible).groupBy("score").count().collect()), reverse=True)
    left = percent * sum(n for _, n in sizes) // 100
    drawn, before = left, []
    for score, n in sizes:
        if left <= 0:
            break
        before.append((score, drawn - left))
        left -= n
    if not before:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    high = eligible & (F.col("score") >= before[-1][0])
    places = docs.sparkSession.createDataFrame(before, "score bigint, before bigint")
    nth = F.row_number().over(Window.partitionBy("score").orderBy(key))
    top = scored.filter(high).join(F.broadcast(places), "score").withColumn("rank", F.col("before") + nth)
    top = top.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return top.select(*scored.columns, "rank").unionByName(scored.filter(~high).withColumn("rank", F.lit(None).cast("long")))


def draw_documents(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """The rows of ``docs`` whose key is drawn, with all their columns."""
    drawn = rank_documents(docs, target, key, text, **settings).filter("rank IS NOT NULL").select(F.col(key).alias("_drawn")).distinct()
    return docs.join(drawn, docs[key].eqNullSafe(drawn["_drawn"]), "left_semi")
