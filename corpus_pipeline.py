"""The corpus pipeline: from raw documents to stored token ids.

Each stage takes (spark, docs, source_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clinlake.llm import decontamination, mixing, near_duplicates, quality, token_store
from clinlake.llm.queries import END_ID
from clinlake.llm.tables import read_table, stored
from clinlake.session import new_work_dir


def drop_poor_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without an item of the benchmark table."""
    return decontamination.drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One epoch with source sizes flattened by a square root, shuffled."""
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def store_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids in addressable codes; returns where each document stands."""
    path = new_work_dir(spark, "pipeline-tokens")
    token_store.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID)
    return token_store.read_documents(spark, path, with_ids=False).withColumnRenamed("key", "doc_id")


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mixing", mix_to_weights),
    ("token store", store_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last one's result."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
