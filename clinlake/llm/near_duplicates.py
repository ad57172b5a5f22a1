"""Near-duplicate documents by MinHash bands and odd sketches.

A document is the set of its distinct word shingles.  Its MinHash samples form
bands: documents that agree on a whole band are compared.  The samples are also
folded into an odd sketch, a parity bitmap; the bits in which two sketches
differ tell the size of the difference of the samples, which discards pairs
that only share a band by chance.  What remains is confirmed on the full sets.

Groups of copies are never expanded into pairs.  Equal sets are one document
from the start.  Every band has a hub, the member that shares most bands with
others, and each member is first compared with the hubs of its bands only; the
links found settle most groups.  Where a band still joins different groups, its
members are described by their differences from the hub.  Two similar members
that are not both similar to the hub must differ from it in the same places, so
only members that share one of their rarest differences are compared.  This
spares a crowd of loosely similar texts its pairs and loses no link.

Defined results: a NULL, empty or blank text has an empty set and links with
nothing; a text shorter than a shingle is one shingle; repeated rows have equal
sets and are linked; only key and text are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.llm.tables import stored
from clinlake.llm.vectors import mix, slices, text_bytes, word_hashes
from clinlake.operators.components import connected_components

ROWS, BANDS = 5, 36
SKETCH_BITS = 512
#: Chance that a band misses every band, or its sketch, at the threshold.
MISSED = 1e-6

_random = np.random.default_rng(5)
_FUNCTIONS = ROWS * BANDS
_FLIPS = _random.integers(0, 2**32, _FUNCTIONS, dtype=np.uint64).astype(np.uint32)
_FACTORS = _random.integers(0, 2**32, _FUNCTIONS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def most_differing_bits(similarity: float, samples: int = _FUNCTIONS, bits: int = SKETCH_BITS) -> int:
    """Sketch bits that two sets of this similarity may differ in, but for a
    chance below ``MISSED``: 5 standard deviations of samples and of bits."""
    apart = samples * (1 - similarity) + 5 * math.sqrt(samples * similarity * (1 - similarity))
    share = (1 - math.exp(-4 * apart / bits)) / 2
    return math.ceil(bits * share + 5 * math.sqrt(bits * share * (1 - share)) / 2)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, offsets = text_bytes(texts)
    for a, b in slices(offsets, 4_000_000):
        hashes, ends = word_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        rolled = hashes.copy()
        for k in range(1, words):
            rolled[:-k or None] = mix(rolled[:-k or None] + np.uint64(k)) ^ hashes[k:]
        for start, end in zip(ends[:-1], ends[1:]):
            if end - start >= words:
                yield np.unique(mix(rolled[start:end - words + 1]))
            elif end > start:
                short = np.uint64(end - start)
                for h in hashes[start:end]:
                    short = mix(np.array([short]) * np.uint64(31) + h)[0]
                yield np.array([short])
            else:
                yield hashes[:0]


def minhash(shingles: np.ndarray, functions: int = _FUNCTIONS) -> np.ndarray:
    """One sample per hash function: the smallest scrambled shingle."""
    low, flips, factors = shingles.astype(np.uint32), _FLIPS[:functions, None], _FACTORS[:functions, None]
    best = np.full(functions, 2**32 - 1, np.uint32)
    step = 400_000 // functions
    for at in range(0, len(low), step):
        np.minimum(best, ((low[at:at + step] ^ flips) * factors).min(1), out=best)
    return best


def band_keys(samples: np.ndarray, bands: int) -> np.ndarray:
    """One number for each band of consecutive samples."""
    keys = np.arange(bands, dtype=np.uint64)
    for column in samples.reshape(bands, -1).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def odd_sketch(samples: np.ndarray, bits: int) -> np.ndarray:
    """For each bit, whether an odd number of samples falls on it; packed."""
    places = mix(samples + (np.arange(len(samples), dtype=np.uint64) << np.uint64(32))) % np.uint64(bits)
    return np.packbits((np.bincount(places.astype(np.int64), minlength=bits) & 1).astype(np.uint8)).view(np.int64)


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """``id, n, same, sketch, bands`` per row of ``docs`` (id, text)."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, same, sketches, bands = [], [], [], []
            for s in shingle_sets(batch.column(1), words):
                sizes.append(len(s))
                same.append(np.array([mix(s).sum(), mix(s ^ _FACTORS[:1]).sum()], np.uint64).tobytes())
                if not len(s):
                    sketches.append(None)
                    bands.append(None)
                    continue
                samples = minhash(s)
                sketches.append(odd_sketch(samples, SKETCH_BITS))
                bands.append(band_keys(samples, BANDS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()), pa.array(sketches, pa.list_(pa.int64())), pa.array(bands, pa.list_(pa.int64()))],
                names=["id", "n", "same", "sketch", "bands"])

    return docs.mapInArrow(sign, "id bigint, n bigint, same binary, sketch array<bigint>, bands array<bigint>")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.view(np.int64) for s in shingle_sets(batch.column(1), words)], pa.list_(pa.int64()))], names=["id", "shingles"])

    return docs.mapInArrow(sets, "id bigint, shingles array<bigint>")


def _differing_bits(a: Column, b: Column, bits: int = SKETCH_BITS) -> Column:
    return reduce(lambda x, y: x + y, [F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(bits // 64)])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``u, v`` pairs whose full sets are similar enough."""
    both = pairs.join(sets.select(F.col("id").alias("u"), F.col("shingles").alias("a")), "u").join(
        sets.select(F.col("id").alias("v"), F.col("shingles").alias("b")), "v")
    shared = F.size(F.array_intersect("a", "b"))
    return both.filter(100 * shared >= percent * (F.size("a") + F.size("b") - shared)).select("u", "v")


def find_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``key, n_shingles, component_id`` per document: the size of its set and
    the smallest key reachable over links of at least ``percent`` similarity."""
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stored(_signatures(rows, words), "signatures")
    groups = signed.filter("n > 0").groupBy("same", "n").agg(
        F.min("id").alias("rep"), F.first("sketch").alias("sketch"), F.first("bands").alias("bands"))
    distinct = stored(groups, "distinct-sets")
    least = most_differing_bits(percent / 100)

    # Members of every band that several different sets share, with its hub.
    band_rows = distinct.select(F.col("rep").alias("id"), F.explode("bands").alias("band"))
    crowds = band_rows.groupBy("band").agg(F.count("*").alias("members")).filter("members > 1")
    placed = stored(band_rows.join(crowds, "band"), "band-rows")
    standing = placed.groupBy("id").agg(F.sum("members").alias("standing"))
    hubs = placed.join(standing, "id").groupBy("band").agg(F.max(F.struct("standing", "id"))["id"].alias("hub"))
    members = stored(placed.join(hubs, "band"), "band-members")
    sketches = distinct.select(F.col("rep").alias("id"), "sketch", "n")

    def close(pairs: DataFrame) -> DataFrame:
        """Pairs that the sketches and sizes allow."""
        s = sketches.select(F.col("id").alias("u"), F.col("sketch").alias("su"), F.col("n").alias("nu"))
        t = sketches.select(F.col("id").alias("v"), F.col("sketch").alias("sv"), F.col("n").alias("nv"))
        return pairs.join(s, "u").join(t, "v").filter(
            (_differing_bits(F.col("su"), F.col("sv")) <= least) & (100 * F.least("nu", "nv") >= percent * F.greatest("nu", "nv"))).select("u", "v")

    wanted = members.select("id").distinct()
    sets = stored(_sets(rows.join(wanted, "id", "left_semi"), words), "shingle-sets")
    starred = close(members.filter("id != hub").select(F.col("id").alias("u"), F.col("hub").alias("v")).distinct())
    links = stored(_confirmed(starred, sets, percent), "links")
    labels = stored(_merged(wanted.select("id", F.col("id").alias("label")), links), "labels")
    late = stored(_confirmed(_across(members, labels, sets, percent), sets, percent), "late-links")
    labels = stored(_merged(labels, late), "labels")

    merged = distinct.select("same", "n", "rep").join(labels, distinct["rep"] == labels["id"], "left").select(
        "same", "n", F.coalesce("label", "rep").alias("component"))
    # The label is the smallest key: of equal sets the smallest stands for all.
    return signed.select("id", "n", "same").join(merged, ["same", "n"], "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def _across(members: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that share a band and may be similar enough.

    Let ``a`` and ``b`` be the numbers of differences of two sets from their
    hub.  Similar sets differ from each other in at most ``apart`` shingles, so
    they share at least ``common = (a + b - apart) / 2`` of these differences.
    With the rarest first, one of those is among the first ``a - common + 1``
    and the first ``b - common + 1``.  ``common`` is above 0 unless both sets
    are similar to the hub, and then they are in one group already.
    """
    placed = members.filter("members > 2").select("band", "hub", "id").join(labels, "id")
    joining = placed.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low != high").select("band")
    crowd = placed.join(joining, "band").select("hub", "id", "label").distinct()
    hub_sets = sets.select(F.col("id").alias("hub"), F.col("shingles").alias("core"))
    apart = stored(crowd.join(sets, "id").join(hub_sets, "hub").select(
        "hub", "id", "label", F.size("shingles").alias("n"),
        F.concat(F.array_except("shingles", "core"), F.array_except("core", "shingles")).alias("differences")), "differences")

    each = apart.select("hub", "id", "label", "n", F.size("differences").alias("size"), F.explode("differences").alias("difference"))
    # A difference that no other member has is rarest, and pairs it with nobody.
    known = each.groupBy("hub", "difference").agg(F.count("*").alias("holders")).filter("holders > 1")
    member = Window.partitionBy("hub", "id")
    ranked = each.join(known, ["hub", "difference"]).withColumn(
        "place", F.col("size") - F.count("*").over(member) + F.row_number().over(member.orderBy("holders", "difference")))
    first = stored(ranked.filter(F.col("place") <= 1 + _most_apart(F.col("n"), F.col("n") * 100 / percent, percent)), "rare-differences")

    u = first.select("hub", "difference", *[F.col(c).alias(f"{c}_u") for c in ("id", "label", "n", "size", "place")])
    v = first.select("hub", "difference", *[F.col(c).alias(f"{c}_v") for c in ("id", "label", "n", "size", "place")])
    common = F.ceil((F.col("size_u") + F.col("size_v") - _most_apart(F.col("n_u"), F.col("n_v"), percent)) / 2)
    near = F.expr("id_u < id_v AND label_u != label_v") & (
        F.col("place_u") <= F.col("size_u") - common + 1) & (F.col("place_v") <= F.col("size_v") - common + 1)
    return u.join(v, ["hub", "difference"]).filter(near).select(F.col("id_u").alias("u"), F.col("id_v").alias("v")).distinct()


def _most_apart(n: Column, m: Column, percent: int) -> Column:
    """Shingles that only one of two similar sets of ``n`` and ``m`` can hold."""
    return F.floor((100 - percent) * (n + m) / (100 + percent))


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (id, label) after joining the groups that ``links`` connect."""
    u, v = labels.select(F.col("id").alias("u"), F.col("label").alias("lu")), labels.select(F.col("id").alias("v"), F.col("label").alias("lv"))
    groups = links.join(u, "u").join(v, "v").select(F.col("lu").alias("u"), F.col("lv").alias("v")).distinct()
    found = connected_components(groups, stored).select(F.col("node").alias("label"), F.col("label").alias("smallest"))
    return labels.join(found, "label", "left").select("id", F.coalesce("smallest", "label").alias("label"))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each near-duplicate group.

    Rows are told apart by key; of rows that repeat the kept key one stays.
    Rows without a key can't repeat one and all stay.
    """
    gone = find_near_duplicates(docs, key, text, words, percent).filter(F.col(key) != F.col("component_id")).select(F.col(key).alias("_gone"))
    left = docs.join(gone, F.col(key) == F.col("_gone"), "left_anti")
    # A sort-merge join has dealt out and sorted the rows by key already.
    nth = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return left.withColumn("_nth", nth).filter((F.col("_nth") == 1) | F.col(key).isNull()).drop("_nth")
