"""Token counts by a two-tier lookup on the map side.

A compact table of the corpus's most frequent pre-tokens and their lengths in
tokens is broadcast.  Spark's frequent-items sketch finds them in one pass over
all texts: tasks send sketches of bounded size, never the pre-tokens
themselves.  Every other pre-token is encoded once per worker and then served
from the worker's cache.  The table changes only the speed, never a count.

Defined results: a NULL text counts as empty (0 bytes, 0 tokens); repeated
rows are counted one by one; only key and text are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.tokens import PieceCodes, load_tokenizer, read_tokenizer, text_groups


FREQUENT_WORDS = 4000
#: Words that a sketch tracks, and sketches merged by one task at first.
TRACKED_WORDS = 16_384
SKETCH_GROUPS = 256
#: Longer words are left to the caches, so that a sketch stays small.
LONGEST_WORD = 40


def frequent_words(docs: DataFrame, text: str = "text") -> list[str]:
    """About the ``FREQUENT_WORDS`` most frequent words between spaces."""
    words = docs.select(F.explode(F.split(F.col(text), " ")).alias("word"), (F.spark_partition_id() % SKETCH_GROUPS).alias("part")).filter(
        F.length("word").between(1, LONGEST_WORD))
    sketches = words.groupBy("part").agg(F.expr(f"approx_top_k_accumulate(word, {TRACKED_WORDS})").alias("sketch"))
    # Grouped, since the sketch functions fail on a table without rows.
    top = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_WORDS}), {FREQUENT_WORDS})").alias("top"))
    return [r["item"] for row in top.collect() for r in row["top"]]


def frequent_lengths(definition: str, words: list[str]) -> dict[str, int]:
    """The pre-tokens of ``words``, as they stand after a space, and how many
    tokens each has."""
    codes = PieceCodes(load_tokenizer(definition), spaced=True, value=len, join=sum)
    codes.of([f" {w}" for w in words])
    return codes.pieces


def count_tokens(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_bytes, n_tokens``: UTF-8 bytes and tokens of each whole text,
    without added begin or end tokens.  For byte-level tokenizers."""
    definition = read_tokenizer(tokenizer_path)
    shared = docs.sparkSession.sparkContext.broadcast((definition, frequent_lengths(definition, frequent_words(docs, text))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, known = shared.value
        lengths = PieceCodes(load_tokenizer(definition), spaced=True, value=len, join=sum, known=known)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            tokens = [n for group in text_groups(texts) for n in lengths.of(group)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(tokens, pa.int64())], names=["key", "n_bytes", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("long").alias("n_bytes"))
    return rows.mapInArrow(count, f"key {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("key", key)
