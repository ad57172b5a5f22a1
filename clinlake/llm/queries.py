"""The corpus operators applied to whole tables with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm import decontamination, language_id, mixing, quality, repeated_text, target_sampling, token_counts, token_store, url_filter, warc
from clinlake.llm import near_duplicates as near_duplicate_search
from clinlake.llm import nearest_neighbours as neighbour_search
from clinlake.llm.tables import read_table
from clinlake.session import new_work_dir

MAX_TOKENS = 1024
END_ID = 2
URL_RULES = (
    url_filter.UrlRule("com", "/", "allow"),
    url_filter.UrlRule("example.com", "/en/", "block"),
    url_filter.UrlRule("www.example.com", "/en/", "allow"),
    url_filter.UrlRule("net", "/es/", "block"),
    url_filter.UrlRule("net", "/fr/", "block"),
)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One epoch of documents with source sizes flattened by a square root."""
    docs = read_table(spark, source_dir, "documents")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs), copy="copy")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule and verdict of every crawled page's address."""
    weights = url_filter.train(url_filter.labelled_urls(spark))
    return url_filter.judge_urls(read_table(spark, source_dir, "pages"), URL_RULES, weights)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a third is held out of learning."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    learnt = language_id.learn_languages(docs.filter(~held_out))
    return language_id.identify_languages(docs, learnt).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    counts = token_counts.count_tokens(read_table(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages written to WARC archives and read back, one row per capture."""
    path = new_work_dir(spark, "warc")
    warc.write_captures(read_table(spark, source_dir, "pages"), path)
    captures = warc.assemble(warc.read_records(spark, path, with_payload=False))
    whole = F.col("response.warc_type") == "response"
    return captures.select(
        F.col("capture_id").cast("long").alias("page_id"),
        F.when(whole, F.col("response.payload_bytes")).otherwise(F.col("response.full_length")).alias("payload_bytes"),
        F.when(whole, F.col("response.payload_digest")).otherwise(F.col("response.stated_digest")).alias("payload_digest"),
        F.col("response.warc_type").alias("record_type"),
        F.regexp_extract("response.refers_to", r":(-?\d+)>$", 1).try_cast("long").alias("refers_to"))


def stored_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of all documents written as addressable codes and read back."""
    path = new_work_dir(spark, "tokens")
    token_store.write_tokens(read_table(spark, source_dir, "documents"), path, _tokenizer("word_bpe_49k.json"), END_ID)
    return token_store.read_documents(spark, path, with_ids=False).withColumnRenamed("key", "doc_id")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judge_quality(read_table(spark, source_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *[f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")])


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their two-word shingles."""
    found = near_duplicate_search.find_near_duplicates(read_table(spark, source_dir, "documents"), words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, exactly or slightly edited."""
    return decontamination.find_passages(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def repeated_text_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without 100-byte strings seen earlier."""
    cut = repeated_text.cut_repeats(read_table(spark, source_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


def nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding among all others."""
    vectors = read_table(spark, source_dir, "embeddings")
    index = neighbour_search.build_index(vectors)
    return neighbour_search.search_index(vectors.filter(F.col("vec_id") % 20 == 0), index)


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark's texts."""
    ranked = target_sampling.rank_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
