"""Token ids as directly addressable codes.

Ids are split into chunks of eight bits.  Level 0 holds the lowest chunk of
every id, level 1 the next chunk of the ids that have one, and so on.  A
bitmap beside each level tells which ids continue, and a rank directory counts
the set bits before every 512th position.  Any single id is read by a few
array accesses, without decoding what stands before it.

A store is a Parquet table of segments in document order: each row holds the
codes of whole documents, with their ids and ends.  Spark's writer commits
them, so any store that Spark reaches will do and a lost task leaves nothing
behind.

Defined results: a NULL or empty text has the end id alone; NULL document ids
come first; equal document ids stand next to each other; an empty table gives
an empty store; only key and text are read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clinlake.llm.tokens import PieceCodes, load_tokenizer, read_tokenizer, text_groups

RANK_STEP = 512
SEGMENT_TOKENS = 1_000_000


class AddressableCodes:
    """Codes of a sequence of ids: ``levels`` of chunks, ``bitmaps`` and ``ranks``."""

    def __init__(self, levels: list[bytes], bitmaps: list[bytes], ranks: list[bytes]):
        self.levels = [np.frombuffer(x, np.uint8) for x in levels]
        self.bitmaps = [np.frombuffer(x, np.uint8) for x in bitmaps]
        self.ranks = [np.frombuffer(x, "<u4") for x in ranks]

    @staticmethod
    def encode(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
        levels, bitmaps, ranks = [], [], []
        rest = ids.astype(np.uint32)
        while len(rest) or not levels:
            levels.append(rest.astype(np.uint8).tobytes())
            rest = rest >> np.uint32(8)
            more = rest > 0
            bits = np.packbits(more, bitorder="little")
            steps = np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype=np.uint32) if len(more) else np.zeros(0, np.uint32)
            bitmaps.append(bits.tobytes())
            ranks.append((np.cumsum(steps, dtype=np.uint32) - steps).astype("<u4").tobytes())
            rest = rest[more]
            if not len(rest):
                break
        return levels, bitmaps, ranks

    def __len__(self) -> int:
        return len(self.levels[0])

    def __getitem__(self, i: int) -> int:
        """The id at position ``i``."""
        value = 0
        for k, (level, bits, ranks) in enumerate(zip(self.levels, self.bitmaps, self.ranks)):
            value |= int(level[i]) << 8 * k
            if not bits[i >> 3] >> (i & 7) & 1:
                return value
            start = i // RANK_STEP * RANK_STEP
            before = np.unpackbits(bits[start >> 3:(i >> 3) + 1], bitorder="little")[:i - start]
            i = int(ranks[i // RANK_STEP]) + int(before.sum())
        return value

    def all(self) -> np.ndarray:
        """Every id, level by level."""
        ids = self.levels[0].astype(np.uint32)
        at = np.arange(len(ids))
        for k in range(1, len(self.levels)):
            more = np.unpackbits(self.bitmaps[k - 1], count=len(at), bitorder="little").astype(bool)
            at = at[more]
            ids[at] |= self.levels[k].astype(np.uint32) << np.uint32(8 * k)
        return ids


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, append ``end_id``, and write the store.

    Texts are put in document order first, so each task encodes one range of
    documents and writes its segments as they come.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    end = np.array([end_id], "<u4").tobytes()
    fields = [("part", pa.int32()), ("segment", pa.int32()), ("n_tokens", pa.int64()), ("keys", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
              ("levels", pa.list_(pa.binary())), ("bitmaps", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary()))]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = PieceCodes(load_tokenizer(shared.value), spaced=False, value=lambda ids: np.array(ids, "<u4").tobytes(), join=b"".join)
        part, segment, keys, texts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def packed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            ends = np.cumsum([len(t) // 4 for t in texts])
            row = (part, segment, len(ids), keys, ends, *AddressableCodes.encode(ids))
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, (_, t) in zip(row, fields)], names=[n for n, _ in fields])

        for batch in batches:
            ids_of = iter(batch.column(0).to_pylist())
            for group in text_groups([t or "" for t in batch.column(1).to_pylist()]):
                for coded in codes.of(group):
                    keys.append(next(ids_of))
                    texts.append(coded + end)
                    size += len(texts[-1]) // 4
                    if size >= SEGMENT_TOKENS:
                        yield packed()
                        segment, keys, texts, size = segment + 1, [], [], 0
        if texts:
            yield packed()

    schema = "part int, segment int, n_tokens bigint, keys array<bigint>, ends array<bigint>, levels array<binary>, bitmaps array<binary>, ranks array<binary>"
    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(encode, schema).write.parquet(path)


def segment_starts(segments: DataFrame) -> DataFrame:
    """``part, segment, start``: ids before each segment.  Totals per part come
    first, so no task sees all segments."""
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n")).withColumn(
        "before", F.sum("n").over(W.orderBy("part")) - F.col("n")).select("part", "before")
    inside = F.sum("n_tokens").over(W.partitionBy("part").orderBy("segment")) - F.col("n_tokens")
    return segments.select("part", "segment", inside.alias("inside"), "n_tokens").join(parts, "part").select(
        "part", "segment", (F.col("before") + F.col("inside")).alias("start"), "n_tokens")


def read_documents(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Every document of the store: ``key, start, n_tokens, ids_crc32`` and,
    if asked for, its ``ids``.  The checksum is taken over the ids as
    little-endian unsigned 32-bit integers."""
    segments = spark.read.parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = AddressableCodes(row["levels"], row["bitmaps"], row["ranks"]).all().astype("<u4")
                ends = np.array(row["ends"])
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                columns = [pa.array(np.full(len(ends), row["part"], np.int32)), pa.array(np.full(len(ends), row["segment"], np.int32)),
                           pa.array(row["keys"], pa.int64()), pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(starts, ends[-1]), pa.int32()), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=["part", "segment", "key", "inside", "n_tokens", "ids_crc32", "ids"][:len(columns)])

    schema = "part int, segment int, key bigint, inside bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    documents = segments.drop("n_tokens").mapInArrow(decode, schema)
    starts = segment_starts(segments.select("part", "segment", "n_tokens")).drop("n_tokens")
    return documents.join(starts, ["part", "segment"]).select(
        "key", (F.col("start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)


def token_at(spark: SparkSession, path: str, position: int) -> int:
    """One id of the whole store, read from its segment alone."""
    segments = spark.read.parquet(path)
    where = segment_starts(segments.select("part", "segment", "n_tokens")).filter(
        (F.col("start") <= position) & (F.col("start") + F.col("n_tokens") > position)).first()
    if where is None:
        raise IndexError(position)
    row = segments.filter((F.col("part") == where["part"]) & (F.col("segment") == where["segment"])).select("levels", "bitmaps", "ranks").first()
    return AddressableCodes(*map(list, row))[position - where["start"]]
