"""Long byte strings that occur earlier in the corpus.

Every window of ``LENGTH`` bytes is owned by its smallest ``GRAM``-byte hash, so
equal windows always have the same owner.  Consecutive windows with one owner
form a passage of the document.  Passages go to the task of their owner, where

* of equal passages only the first can hold a first occurrence;
* passages that share an owner but differ are compared by suffix ranks: prefix
  doubling sorts their suffixes by the first ``LENGTH`` bytes, and windows of
  equal rank are the same string.

Passages that one task has seen before are settled there, so a passage common
to many documents reaches its owner's task once per sending task.  An owner with
very many different passages (the edge of such a passage) is split into single
windows, which Spark groups with partial aggregation.

Defined results: a NULL text is empty; texts shorter than ``LENGTH`` bytes are
left whole; rows that repeat a key count as one document; an empty table gives
no rows; only key and text are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.tables import stored
from clinlake.llm.vectors import byte_sums, mix, slices, text_bytes

LENGTH, GRAM = 100, 24
#: Bytes of text whose passages meet in one task, and the same for passages
#: that have to be compared byte by byte.
TEXT_PER_SHARD, COMPARED_PER_SHARD = 32_000_000, 2_000_000
#: Different passages of one owner that a task compares.
PASSAGES_PER_OWNER = 20_000

_PASSAGE = np.dtype([("owner", "u8"), ("content", "u8"), ("doc", "i8"), ("start", "u4"), ("n", "u1"), ("gone", "?")])
_FOUND = "doc bigint, start bigint, n bigint, owner bigint, state int"
_GONE, _COMPARE, _SPLIT = 0, 1, 2


def owned_passages(data: np.ndarray, offsets: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The passages of all texts: first window and number of windows each."""
    width = LENGTH - GRAM + 1
    if len(data) < LENGTH:
        return np.zeros(0, _PASSAGE)
    total, shift = byte_sums(data)
    grams = mix((total[GRAM:] - total[:-GRAM]) * shift[:len(data) - GRAM + 1])
    # The smallest of every ``width`` hashes, the leftmost if equal.
    ranked = np.full(-(-len(grams) // width) * width, 2**64 - 1, np.uint64)
    ranked[:len(grams)] = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    blocks = ranked.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    count = len(data) - LENGTH + 1
    place = (np.minimum(behind[:count], ahead[width - 1:width - 1 + count]) & np.uint64(0xFFFFFFFF)).astype(np.int64)

    ends = np.repeat(offsets[1:], np.diff(offsets))[:count]
    windows = np.flatnonzero(np.arange(count) + LENGTH <= ends)
    if not len(windows):
        return np.zeros(0, _PASSAGE)
    heads = np.flatnonzero(np.concatenate([[True], (np.diff(windows) != 1) | (np.diff(place[windows]) != 0)]))
    first, n = windows[heads], np.diff(np.append(heads, len(windows)))
    text = np.searchsorted(offsets, first, "right") - 1
    out = np.zeros(len(first), _PASSAGE)
    out["owner"], out["n"], out["doc"], out["start"] = grams[place[first]], n, docs[text], first - offsets[text]
    out["content"] = mix((total[first + n - 1 + LENGTH] - total[first]) * shift[first] + n.astype(np.uint64))
    return out


def _settle(p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``p`` sorted by owner, content and position, and which of its passages
    equal an earlier one."""
    p = p[np.lexsort((p["start"], p["doc"], p["content"], p["owner"]))]
    new = np.concatenate([[True], (p["owner"][1:] != p["owner"][:-1]) | (p["content"][1:] != p["content"][:-1])])
    first = p[np.flatnonzero(new)[np.cumsum(new) - 1]]
    return p, (p["doc"] != first["doc"]) | (p["start"] != first["start"])


def _passages(rows: DataFrame, shards: int) -> DataFrame:
    """Passages packed per shard and task: ``shard, packed``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            p, gone = _settle(np.concatenate(held))
            p["gone"] = gone
            # What is settled already goes anywhere, so no shard fills up with it.
            shard = (np.where(gone, mix(p["doc"].astype(np.uint64)), p["owner"]) % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            present, at = np.unique(shard[order], return_index=True)
            return pa.RecordBatch.from_arrays([pa.array(present), pa.array([x.tobytes() for x in np.split(p[order], at[1:])], pa.binary())], names=["shard", "packed"])

        for batch in batches:
            docs = batch.column(0).to_numpy(zero_copy_only=False)
            data, offsets = text_bytes(batch.column(1))
            for a, b in slices(offsets, 2_000_000):
                held.append(owned_passages(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], docs[a:b]))
                size += len(held[-1])
                if size > 2_000_000:
                    yield flush()
                    held, size = [], 0
        if size:
            yield flush()

    return rows.mapInArrow(find, "shard bigint, packed binary")


def _judge_owners(table: pa.Table) -> pa.Table:
    """Passages of a shard that are gone, or must still be compared."""
    p = np.frombuffer(b"".join(x.as_py() for x in table.column("packed")), _PASSAGE)
    before, (p, gone) = p[p["gone"]], _settle(p[~p["gone"]]) if (~p["gone"]).any() else (p[:0], np.zeros(0, bool))
    left = p[~gone]
    _, owner, contents = np.unique(left["owner"], return_inverse=True, return_counts=True)
    many = contents[owner] if len(left) else np.zeros(0, int)
    compare = left[many > 1]
    state = np.where(many[many > 1] > PASSAGES_PER_OWNER, _SPLIT, _COMPARE)
    out = np.concatenate([before, p[gone], compare])
    states = np.concatenate([np.full(len(before) + int(gone.sum()), _GONE), state]).astype(np.int32)
    return pa.table({"doc": out["doc"], "start": out["start"].astype(np.int64), "n": out["n"].astype(np.int64), "owner": np.ascontiguousarray(out["owner"]).view(np.int64), "state": states})


def string_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """A number per position that is equal where the next ``length`` bytes are.

    Prefix doubling: ranks of 8 bytes give ranks of 16, of 32 and so on; two
    overlapping ranks cover the last step.
    """
    padded = np.concatenate([data, np.zeros(length, np.uint8)])
    packed = np.zeros(len(data), np.uint64)
    for k in range(8):
        packed = (packed << np.uint64(8)) | padded[k:k + len(data)]
    rank, covered = np.unique(packed, return_inverse=True)[1].astype(np.uint64), 8
    while covered < length:
        step = min(covered, length - covered)
        later = np.concatenate([rank[step:], np.zeros(min(step, len(rank)), np.uint64)])[:len(rank)]
        rank = np.unique((rank << np.uint64(32)) | later, return_inverse=True)[1].astype(np.uint64)
        covered += step
    return rank


def _compare(table: pa.Table) -> pa.Table:
    """Windows of a shard's passages that occur earlier in another passage."""
    doc, start, n = (table.column(c).to_numpy() for c in ("doc", "start", "n"))
    data, offsets = np.frombuffer(b"".join(x.as_py() for x in table.column("bytes")), np.uint8), np.concatenate([[0], np.cumsum(n + LENGTH - 1)])
    inside = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
    rank = string_ranks(data, LENGTH)[np.repeat(offsets[:-1], n) + inside]
    docs, starts = np.repeat(doc, n), np.repeat(start, n) + inside
    order = np.lexsort((starts, docs, rank))
    new = np.concatenate([[True], np.diff(rank[order]) != 0])
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    gone = order[(docs[order] != docs[first]) | (starts[order] != starts[first])]
    docs, starts = docs[gone], starts[gone]
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    heads = np.flatnonzero(np.concatenate([[True], (np.diff(docs) != 0) | (np.diff(starts) > 1)])) if len(docs) else np.zeros(0, int)
    last = np.append(heads[1:], len(docs)) - 1 if len(docs) else heads
    return pa.table({"doc": docs[heads].astype(np.int64), "start": starts[heads].astype(np.int64), "n": (starts[last] - starts[heads] + 1).astype(np.int64)})


def _texts_of(passages: DataFrame, rows: DataFrame) -> DataFrame:
    """``passages`` with their bytes, cut out of the documents."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, places in zip(*(batch.column(i).to_pylist() for i in range(3))):
                data = (text or "").encode()
                out += [(doc, p["start"], p["n"], p["owner"], data[p["start"]:p["start"] + p["n"] + LENGTH - 1]) for p in places]
            for at in range(0, len(out), 50_000):
                columns = zip(*out[at:at + 50_000])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.binary()])], names=["doc", "start", "n", "owner", "bytes"])

    places = passages.groupBy("doc").agg(F.collect_list(F.struct("start", "n", "owner")).alias("places"))
    cuts = rows.join(places, rows["id"] == places["doc"]).select("doc", "text", "places")
    return cuts.mapInArrow(cut, "doc bigint, start bigint, n bigint, owner bigint, bytes binary")


def _split_windows(passages: DataFrame) -> DataFrame:
    """Repeated windows of owners with too many passages for one task."""
    single = passages.select("doc", F.posexplode(F.transform(
        F.sequence(F.lit(1), "n"), lambda i: F.sha2(F.substring("bytes", i.cast("int"), F.lit(LENGTH)), 256))).alias("at", "window"), "start").select(
        "window", "doc", (F.col("start") + F.col("at")).alias("start"))
    first = single.groupBy("window").agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("k")).filter("k > 1")
    return single.join(first, "window").filter(F.struct("doc", "start") != F.col("first")).select("doc", "start", F.lit(1).cast("long").alias("n"))


def find_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc, start, n``: the ``n`` windows from byte ``start`` on occur earlier
    in the corpus (in a smaller key, or before in the same text)."""
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = stored(_passages(rows, size // TEXT_PER_SHARD + 8).groupBy("shard").applyInArrow(_judge_owners, _FOUND), "repeated-passages")
    gone = found.filter(F.col("state") == _GONE).select("doc", "start", "n")
    n_compare, n_split = found.agg(F.count_if(F.col("state") == _COMPARE), F.count_if(F.col("state") == _SPLIT)).first()
    if n_compare:
        shards = n_compare * (LENGTH + 35) // COMPARED_PER_SHARD + 8
        texts = _texts_of(found.filter(F.col("state") == _COMPARE), rows).withColumn("shard", F.pmod("owner", F.lit(shards)))
        gone = gone.unionByName(stored(texts.groupBy("shard").applyInArrow(_compare, "doc bigint, start bigint, n bigint"), "compared-passages"))
    if n_split:
        gone = gone.unionByName(_split_windows(stored(_texts_of(found.filter(F.col("state") == _SPLIT), rows), "split-passages")))
    return gone


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_bytes, removed, kept_bytes``: the removed byte ranges (start,
    end) of every document and what is left of its text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, places in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data, ranges = (text or "").encode(), []
                for start, end in sorted((p["start"], p["start"] + p["n"] + LENGTH - 1) for p in places or ()):
                    if ranges and start <= ranges[-1][1]:
                        ranges[-1] = (ranges[-1][0], max(end, ranges[-1][1]))
                    else:
                        ranges.append((start, end))
                edges = [0, *(x for r in ranges for x in r), len(data)]
                sizes.append(len(data))
                removed.append([{"start": a, "end": b} for a, b in ranges])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                names=["id", "n_bytes", "removed", "kept_bytes"])

    places = find_repeats(docs, key, text).groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("places"))
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.join(places, rows["id"] == places["doc"], "left").select("id", "text", "places").mapInArrow(
        cut, "id bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept_bytes binary").withColumnRenamed("id", key)
