"""Language identification by cross-parsing entropy.

A text is cut greedily into the longest phrases that occur in a language's
labelled text.  Text in that language needs few, long phrases; the language
with the fewest phrases, normalised by the size of its labelled text, wins.
A suffix automaton per language answers whether a phrase can grow by one more
character.  Automata are laid out as transition tables, and many texts advance
through all languages together, one character at a time.

Defined results: a NULL text or one without a letter is ``und`` with score 0;
equally good languages go to the first in alphabetical order; a labelled row
with a NULL language or text is not learnt from; repeated rows are judged one by
one; without any labelled text everything is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of labelled text learnt per language.
LEARNT_CHARS = 60_000
#: Labelled rows read per language; the rest of the labelled rows only count.
LEARNT_ROWS = 400
#: Texts are parsed in blocks of so many characters; a phrase ends with its block.
BLOCK = 1024
LAST_CODE_POINT = 0x10FFFF
_FAIL = np.int32(1 << 30)


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> dict[str, str]:
    """A bounded sample of labelled text per language.

    Rows are taken by a hash, with a rate per language that yields about
    ``LEARNT_ROWS`` of them, so no language's rows are gathered.  Each gives a
    slice from a hashed position, so openings count no more than the rest.
    """
    usable = labelled.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = usable.groupBy(F.col(lang).alias("lang")).count().collect()
    chance = F.abs(F.xxhash64(F.col(key), F.lit("sample"))) / F.lit(float(2**63))
    rates = F.map_from_arrays(F.lit([r["lang"] for r in counts]), F.lit([LEARNT_ROWS / r["count"] for r in counts])) if counts else None
    if rates is None:
        return {}
    found: dict[str, list[str]] = {}
    size = LEARNT_CHARS // LEARNT_ROWS
    place = F.pmod(F.xxhash64(F.col(key), F.lit("place")), F.greatest(F.length(text) - size, F.lit(0)) + 1).cast("int") + 1
    sampled = usable.filter(chance < F.element_at(rates, F.col(lang))).select(
        F.col(lang).alias("lang"), F.substr(F.col(text), place, F.lit(size)).alias("text"), chance.alias("chance")).orderBy("chance")
    for r in sampled.collect():
        found.setdefault(r["lang"], []).append(r["text"])
    return {k: "\n".join(v)[:LEARNT_CHARS] for k, v in sorted(found.items())}


def _letters(texts: str) -> np.ndarray:
    """Code points with letters lower-cased and all else as single spaces."""
    points = np.frombuffer(texts.lower().encode("utf-32-le", "replace"), np.uint32)
    letters = np.where(_letter_table()[np.minimum(points, LAST_CODE_POINT)], points, np.uint32(32))
    return letters


@lru_cache(1)
def _letter_table() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(LAST_CODE_POINT + 1)])


class SuffixAutomaton:
    """Accepts exactly the substrings of a sequence of small integers."""

    def __init__(self, symbols: list[int]):
        self.next: list[dict[int, int]] = [{}]
        link, length, last = [-1], [0], 0
        for c in symbols:
            new = len(self.next)
            self.next.append({})
            length.append(length[last] + 1)
            link.append(0)
            p = last
            while p >= 0 and c not in self.next[p]:
                self.next[p][c] = new
                p = link[p]
            if p >= 0:
                q = self.next[p][c]
                if length[q] == length[p] + 1:
                    link[new] = q
                else:
                    copy = len(self.next)
                    self.next.append(dict(self.next[q]))
                    length.append(length[p] + 1)
                    link.append(link[q])
                    while p >= 0 and self.next[p].get(c) == q:
                        self.next[p][c] = copy
                        p = link[p]
                    link[q] = link[new] = copy
            last = new


class CrossParser:
    """Phrase counts of many texts under every language at once."""

    def __init__(self, learnt: dict[str, str]):
        self.names = list(learnt)
        texts = [_letters(t) for t in learnt.values()]
        alphabet = np.unique(np.concatenate(texts))
        self.codes = np.zeros(LAST_CODE_POINT + 1, np.int32)  # 0: unknown to every language
        self.codes[np.minimum(alphabet, LAST_CODE_POINT)] = np.arange(1, len(alphabet) + 1)
        self.width = len(alphabet) + 1
        tables, base = [], 0
        self.roots, self.scale = [], []
        for t in texts:
            automaton = SuffixAutomaton(self.codes[_squeezed(t)].tolist())
            table = np.full((len(automaton.next), self.width), -1, np.int32)
            for state, edges in enumerate(automaton.next):
                for c, to in edges.items():
                    table[state, c] = (base + to) * self.width
            # Where a phrase can't grow, the next one starts with this character.
            start = np.where(table[0] >= 0, table[0], base * self.width) | _FAIL
            table = np.where(table >= 0, table, start)
            tables.append(table)
            self.roots.append(base * self.width)
            self.scale.append(np.log2(max(len(t), 2)))
            base += len(automaton.next)
        self.table = np.concatenate(tables).ravel()

    def phrases(self, blocks: list[np.ndarray]) -> np.ndarray:
        """Normalised phrases of each block (rows) under each language."""
        order = np.argsort([-len(b) for b in blocks], kind="stable")
        lengths = np.array([len(blocks[i]) for i in order])
        grid = np.zeros((int(lengths[0]), len(blocks)), np.int32)
        for column, i in enumerate(order):
            grid[:len(blocks[i]), column] = blocks[i]
        out = np.zeros((len(blocks), len(self.names)))
        active = np.searchsorted(-lengths, -np.arange(len(grid)), "left")
        for k, root in enumerate(self.roots):
            state, count = np.full(len(blocks), root, np.int32), np.ones(len(blocks), np.int32)
            for row, n in zip(grid, active):
                now = self.table[state[:n] + row[:n]]
                count[:n] += now >> 30
                state[:n] = now & (_FAIL - 1)
            out[order, k] = count * self.scale[k]
        return out

    def best(self, texts: list[str]) -> tuple[list[str], list[float]]:
        blocks, owners, sizes = [], [], np.zeros(len(texts), np.int64)
        for i, t in enumerate(texts):
            letters = _squeezed(_letters(t)) if t else np.zeros(0, np.uint32)
            if (letters != 32).any():
                coded = self.codes[np.minimum(letters, LAST_CODE_POINT)]
                cuts = [coded[a:a + BLOCK] for a in range(0, len(coded), BLOCK)]
                blocks += cuts
                owners += [i] * len(cuts)
                sizes[i] = len(coded)
        langs, scores = ["und"] * len(texts), [0.0] * len(texts)
        if not blocks:
            return langs, scores
        totals = np.zeros((len(texts), len(self.names)))
        np.add.at(totals, np.array(owners), self.phrases(blocks))
        for i in np.flatnonzero(sizes):
            first, *others = np.sort(totals[i])
            langs[i] = self.names[int(np.argmin(totals[i]))]
            scores[i] = float(1 - first / others[0]) if others else 1.0
        return langs, scores


def _squeezed(letters: np.ndarray) -> np.ndarray:
    """Runs of spaces as one."""
    space = letters == 32
    return letters[~(space & np.concatenate([[False], space[:-1]]))]


@lru_cache(2)
def _parser(learnt: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(dict(learnt))


def identify_languages(docs: DataFrame, learnt: dict[str, str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, lang_pred, score``: the score is the share of phrases saved
    against the second-best language.  Only key and text are read."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(learnt.items()))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _parser(shared.value) if shared.value else None
        for batch in batches:
            texts = batch.column(1).to_pylist()
            langs, scores = [], []
            start = 0
            while start < len(texts):
                end, size = start, 0
                while end < len(texts) and size < 4_000_000:
                    size += len(texts[end] or "")
                    end += 1
                found = parser.best(texts[start:end]) if parser else (["und"] * (end - start), [0.0] * (end - start))
                langs += found[0]
                scores += found[1]
                start = end
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["key", "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        judge, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)
