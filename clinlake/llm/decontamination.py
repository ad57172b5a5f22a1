"""Benchmark passages in training documents, found by CGK embedding.

A CGK random walk reads a sequence of words and repeats each one a random
number of times, decided by the word itself.  After an edit the walks over two
similar passages soon fall into step again, so a small edit distance becomes a
small Hamming distance.  Locality-sensitive hashing then samples some positions
of the walks and looks them up in a table of the benchmark's; every repetition
uses new walks and samples.  Each hit is confirmed by the exact edit distance,
counted in words, between item and document.

A walk covers half of the shortest item that may be edited, and starts at every
word of items and documents, so longer items are covered by many windows.  The
repetitions are chosen for a recall above 99% at every item length with a fifth
of the words edited.

Defined results: words are runs of letters and digits, without case of A-Z; a
NULL or empty text holds no passage; an item of fewer than ``LEAST_WORDS``
words is found only word for word; one of fewer than ``TELLING_WORDS`` can't be
told from common phrases, so it isn't looked up: a warning counts these items
and ``items_too_short`` lists them; repeated items are found each, repeated rows
are judged one by one; empty tables match nothing.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from clinlake.llm.vectors import mix, slices, text_bytes, word_hashes

REPETITIONS, STEPS, SAMPLES = 8, 12, 6
# A walk that dwells on fewer words than this would match common phrases.
WALKED_WORDS = 4
LEAST_WORDS, TELLING_WORDS = 12, 4
# Shorter items also stand in clean documents: they are reported, but no
# document is dropped for them.
DECISIVE_WORDS = 8
EDITED_SHARE = 0.2
#: Benchmark text held by an executor at once; larger benchmarks go in blocks.
BLOCK_BYTES = 16_000_000
#: Document text looked up at once, so that its arrays stay in the processor's cache.
SLICE_BYTES = 200_000

_SEPARATORS = np.ones(128, bool)
_SEPARATORS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False
_SEPARATORS = np.concatenate([_SEPARATORS, np.zeros(128, bool)])
_random = np.random.default_rng(2)
_SAMPLED = [np.sort(_random.choice(STEPS, SAMPLES, replace=False)).tolist() for _ in range(REPETITIONS)]


def edits_allowed(n_words: int) -> int:
    """How many words of an item may be edited."""
    return int(n_words * EDITED_SHARE) if n_words >= LEAST_WORDS else 0


def run_keys(words: np.ndarray, length: int) -> np.ndarray:
    """One number for each run of ``length`` successive words."""
    n = max(0, len(words) - length + 1)
    keys = np.full(n, length, np.uint64)
    for k in range(length):
        keys = mix(keys ^ words[k:k + n])
    return keys


def walk_keys(words: np.ndarray, repetition: int) -> tuple[np.ndarray, np.ndarray]:
    """The sampled positions of the walks from every word as one number each,
    and the last word that each of them sampled."""
    padded = np.append(words, np.zeros(STEPS, np.uint64))  # no walk leaves these
    moves = mix(padded + np.uint64(repetition + 1))
    at = np.arange(len(words))
    keys = np.full(len(words), repetition + 1, np.uint64)
    sampled = _SAMPLED[repetition]
    for step in range(sampled[-1] + 1):
        if step in sampled:
            keys ^= padded[at]
            keys *= np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(29)
        if step < sampled[-1]:
            at += ((moves >> np.uint64(step)) & np.uint64(1)).view(np.int64)[at]
    return keys, at


class LookupTable:
    """Keys in order, with the item and the place in it that each stands for."""

    def __init__(self, keys: np.ndarray, items: np.ndarray, places: np.ndarray):
        order = np.argsort(keys, kind="stable")
        self.keys, self.items, self.places = keys[order], items[order], places[order]
        # Most keys are ruled out by their first bits; about one in 32 of the places is taken.
        bits = len(keys).bit_length() + 5
        self.shift, self.seen = np.uint64(64 - bits), np.zeros(1 << bits, bool)
        self.seen[keys >> self.shift] = True

    def hits(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``index into keys, item, place`` of every equal pair of keys."""
        likely = np.flatnonzero(self.seen[keys >> self.shift])
        low, high = np.searchsorted(self.keys, keys[likely], "left"), np.searchsorted(self.keys, keys[likely], "right")
        n = high - low
        found = np.repeat(high - np.cumsum(n), n) + np.arange(n.sum())
        return np.repeat(likely, n), self.items[found], self.places[found]


def edit_distance(item: np.ndarray, region: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn ``item`` into some part of ``region``, and
    where that part ends."""
    steps = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for i, word in enumerate(item, 1):
        new = np.minimum(row + 1, np.concatenate([[i], row[:-1] + (region != word)]))
        row = np.minimum.accumulate(new - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


class Passages:
    """The lookup table of a block of benchmark items."""

    def __init__(self, texts: list[str]):
        data, offsets = text_bytes(pa.array(texts, pa.string()))
        words, ends = word_hashes(data, offsets, _SEPARATORS)
        self.items = [words[a:b] for a, b in zip(ends[:-1], ends[1:])]
        self.words = [set(item.tolist()) for item in self.items]
        lengths = np.diff(ends)
        item_of, place_of = np.repeat(np.arange(len(lengths)), lengths), np.arange(len(words)) - np.repeat(ends[:-1], lengths)
        #: One table for each repetition, of the items that may be edited.
        self.walks = []
        editable = lengths[item_of] >= LEAST_WORDS
        owner = np.append(item_of, np.full(STEPS, -1))
        for r in range(REPETITIONS if editable.any() else 0):
            keys, last = walk_keys(words, r)
            # Walks that sampled words behind their item are left out.
            whole = np.flatnonzero(editable & (owner[last] == item_of) & (last - np.arange(len(words)) >= WALKED_WORDS - 1))
            self.walks.append(LookupTable(keys[whole], item_of[whole], place_of[whole]))
        #: By length: the shorter items, as whole runs of words.
        self.runs = {}
        for n in range(TELLING_WORDS, LEAST_WORDS):
            short = np.flatnonzero(lengths == n)
            if len(short):
                self.runs[n] = LookupTable(np.concatenate([run_keys(self.items[i], n) for i in short]), short, np.zeros(len(short), np.int64))

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """``text, item, edits, end word`` of every passage found, once per
        text and item."""
        data, offsets = text_bytes(texts)
        for a, b in slices(offsets, SLICE_BYTES):
            words, ends = word_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], _SEPARATORS)
            for text, item, edits, end in self._find(words, ends) if len(words) else ():
                yield a + text, item, edits, end

    def _find(self, words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        hits = [table.hits(walk_keys(words, r)[0]) for r, table in enumerate(self.walks)]
        hits += [table.hits(run_keys(words, n)) for n, table in self.runs.items()]
        if not hits:
            return
        word, item, place = map(np.concatenate, zip(*hits))
        text, begin = np.searchsorted(ends, word, "right") - 1, word - place
        # Hits of a passage lie on nearly the same diagonal: one test will do.
        tests = np.unique(np.stack([text, item, begin // 4], 1), axis=0)
        done = set()
        for t, i, diagonal in tests.tolist():
            if (t, i) in done:
                continue
            passage = self.items[i]
            allowed = edits_allowed(len(passage))
            start = max(int(ends[t]), diagonal * 4 - allowed)
            region = words[start:min(int(ends[t + 1]), diagonal * 4 + 4 + len(passage) + allowed)]
            if len(self.words[i].difference(region.tolist())) > allowed:
                continue  # more words missing than may be edited
            edits, end = edit_distance(passage, region)
            if edits <= allowed:
                done.add((t, i))
                yield t, i, edits, start + end - int(ends[t])


def items_too_short(benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``benchmark`` that have words, but too few to be looked up."""
    n_words = F.size(F.regexp_extract_all(F.col(text), F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"), F.lit(0)))
    return benchmark.filter(n_words.between(1, TELLING_WORDS - 1))


def _warn_of_short_items(benchmark: DataFrame, text: str) -> None:
    n = items_too_short(benchmark, text).count()
    if n:
        warnings.warn(f"{n} benchmark items of fewer than {TELLING_WORDS} words are not looked up; items_too_short lists them", stacklevel=3)


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[tuple[list, list[str]]]:
    """The benchmark's ids and texts, in blocks of bounded size."""
    rows = benchmark.filter(F.col(text).isNotNull()).select(F.col(item).alias("item"), F.col(text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = total // BLOCK_BYTES + 1
    for k in range(n):
        block = rows.filter(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k).orderBy("item").collect() if total else []
        yield [r["item"] for r in block], [r["text"] for r in block]


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """``key, item, edits, end_word``: every benchmark item that stands in a
    document with at most a fifth of its words edited, short items unedited."""
    _warn_of_short_items(benchmark, text)
    found = None
    kinds = f"key {docs.schema[key].dataType.simpleString()}, item {benchmark.schema[item].dataType.simpleString()}, edits bigint, end_word bigint"
    kind = to_arrow_type(benchmark.schema[item].dataType)
    for ids, texts in _blocks(benchmark, item, text):
        shared = docs.sparkSession.sparkContext.broadcast((ids, texts))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, texts = shared.value
            passages = Passages(texts)
            for batch in batches:
                rows = list(passages.find(batch.column(1)))
                if rows:
                    at, items, edits, ends = zip(*rows)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), pa.array([ids[i] for i in items], kind), pa.array(edits, pa.int64()), pa.array(ends, pa.int64())],
                                                     names=["key", "item", "edits", "end_word"])

        part = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(search, kinds)
        found = part if found is None else found.unionByName(part)
    return found.select(F.col("key").alias(key), F.col("item").alias(item), "edits", "end_word")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item of ``DECISIVE_WORDS`` words
    or more, with unchanged columns."""
    _warn_of_short_items(benchmark, text)
    column = docs.columns.index(text)
    for _, texts in _blocks(benchmark, item, text):
        shared = docs.sparkSession.sparkContext.broadcast(texts)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            passages = Passages(shared.value)
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[[t for t, i, *_ in passages.find(batch.column(column)) if len(passages.items[i]) >= DECISIVE_WORDS]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
