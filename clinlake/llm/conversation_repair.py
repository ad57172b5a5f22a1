"""Repair of conversations by the cheapest edits that restore their structure.

A sound conversation is an optional system turn followed by user and assistant
turns in alternation, ending with the assistant; an empty one is sound too.
Turns may be kept (free), given the other role (1), deleted (2, required for
blank and repeated turns) or inserted empty (5); keeping a truncated turn costs
5 more.  Among the cheapest repairs the one whose string of edits (D, I, K, R)
comes first in ASCII order is taken.

The search runs backwards over one letter per turn and keeps the vector of
costs only at every square-root-th turn; the blocks between are computed again
while walking forward.  Each conversation passes through its task twice in
one sorted stream: first as letters, then with its texts, so no task ever holds
a conversation's texts.

Defined results: NULL roles and texts count as empty; turns are taken in order,
NULL turns first, and rows of one turn by role and text; roles are told apart
by their first letter; an empty table gives an empty result; columns other than
the four named ones are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from math import inf, isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

BLANKS = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
# What was put out last: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
MUST_GO = "-"
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPORT = f"struct<{','.join(f'{c}:bigint' for c in COUNTS)},audit:string>"
ROWS_OUT = 2_000


def _with_inserts(costs: list[float]) -> tuple[float, ...]:
    """Costs when an empty turn may be put in first."""
    start, system, user, assistant = costs
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(start, INSERT + user), min(system, INSERT + user), user, assistant


END = _with_inserts([0, inf, inf, 0])


def _keeps(letter: str, state: int) -> int | None:
    """The state after keeping a turn, or None where it doesn't fit."""
    role = letter.lower()
    if role == "s":
        return SYSTEM if state == START else None
    following = FOLLOWING[state]
    return following if role == NAMES[following][0] else None


def _before(letter: str, after: tuple[float, ...]) -> tuple[float, ...]:
    """Costs to the end from before a turn, given those from behind it."""
    costs = [DELETE + c for c in after]
    if letter != MUST_GO:
        extra = TRUNCATED if letter.isupper() else 0
        for state in range(4):
            costs[state] = min(costs[state], REROLE + extra + after[FOLLOWING[state]])
            kept = _keeps(letter, state)
            if kept is not None:
                costs[state] = min(costs[state], extra + after[kept])
    return _with_inserts(costs)


def cheapest_edits(letters: str) -> tuple[int, str]:
    """Cost and string of edits for turns given as letters: the first letter of
    a turn's role (``o`` for others), in upper case if the turn is truncated,
    or ``-`` if it has to go."""
    n = len(letters)
    step = max(isqrt(n), 1)
    checkpoints, costs = {}, END
    for i in range(n - 1, -1, -1):
        if (i + 1) % step == 0:
            checkpoints[i + 1] = costs
        costs = _before(letters[i], costs)
    total, state, edits = costs[START], START, []
    for start in range(0, n, step):
        block = letters[start:start + step]
        vectors = [checkpoints.get(start + len(block), END)]
        for letter in reversed(block):
            vectors.append(_before(letter, vectors[-1]))
        vectors.reverse()
        for i, letter in enumerate(block):
            here, after = vectors[i], vectors[i + 1]
            while here[state] != DELETE + after[state] and here[state] == INSERT + here[FOLLOWING[state]]:
                edits.append("I")
                state = FOLLOWING[state]
            kept = _keeps(letter, state) if letter != MUST_GO else None
            if here[state] == DELETE + after[state]:
                edits.append("D")
            elif kept is not None and here[state] == (TRUNCATED if letter.isupper() else 0) + after[kept]:
                edits.append("K")
                state = kept
            else:
                edits.append("R")
                state = FOLLOWING[state]
    while END[state]:
        edits.append("I")
        state = FOLLOWING[state]
    return int(total), "".join(edits)


class _Turns:
    """What is known of one conversation while its letters stream by."""

    def __init__(self) -> None:
        self.letters: list[str] = []
        self.blank = self.duplicate = self.truncated = self.illegal = self.distinct = 0
        self.first = self.last = self.initial = None
        self.new_text = False

    def add(self, turn: int | None, role: str, end: str) -> None:
        initial = role[:1]
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        if turn is not None and turn != self.last:
            self.first, self.last = turn if self.first is None else self.first, turn
            self.distinct += 1
        if not end or not self.new_text:
            self.blank += not end
            self.duplicate += bool(end)
            self.letters.append(MUST_GO)
        else:
            letter = initial if initial and initial in "sua" else "o"
            self.truncated += end not in ".!?"
            self.letters.append(letter if end in ".!?" else letter.upper())
            self.new_text = False

    def report(self) -> dict:
        cost, audit = cheapest_edits("".join(self.letters))
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return {"gaps": gaps, "blank": self.blank, "duplicate": self.duplicate, "truncated": self.truncated,
                "illegal": self.illegal, "cost": cost, "audit": audit}


# Kinds of rows in the stream of a conversation, in this order for its letters.
_NEW_TEXT, _LETTER, _TEXT = range(3)


def _repaired(conversation, rows: Iterator[tuple]) -> Iterator[tuple]:
    """The output rows of one conversation from its stream of
    ``(kind, turn, role, end, text)``."""
    turns, audit, place, at, state = _Turns(), None, 0, 0, START
    for kind, turn, role, end, text in rows:
        if kind == _NEW_TEXT:
            turns.new_text = True
            continue
        if kind == _LETTER:
            turns.add(turn, role, end)
            continue
        if audit is None:
            report = turns.report()
            audit = report["audit"]
            yield conversation, 0, None, None, report
        while audit[at] == "I":
            state, place, at = FOLLOWING[state], place + 1, at + 1
            yield conversation, place, NAMES[state], "", None
        edit, at = audit[at], at + 1
        if edit == "D":
            continue
        state = SYSTEM if edit == "K" and role[:1] == "s" else FOLLOWING[state]
        place += 1
        yield conversation, place, role if edit == "K" else NAMES[state], text, None
    for _ in audit[at:]:
        state, place = FOLLOWING[state], place + 1
        yield conversation, place, NAMES[state], "", None


def repair_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """The repaired conversations as ``conversation, place, role, text, report``.

    Each conversation starts with a row of place 0 that carries its ``report``
    (faults found, cost and string of edits); its turns follow from place 1, in
    order and within one partition.
    """
    kind_of_key = rows.schema[conversation].dataType.simpleString()
    texts = rows.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("same", F.md5("text"))
    ends = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    # The earliest turn with a role and text; all its later rows are repeats.
    firsts = texts.filter(ends != "").groupBy("conversation", "role", "same").agg(
        F.min(F.struct(F.col("turn").isNotNull().alias("given"), "turn")).alias("first"))
    none = F.lit("")
    columns = ["conversation", "phase", "turn", "role", "same", "kind", "end", "text"]
    marks = firsts.select("conversation", F.lit(0).alias("phase"), "first.turn", "role", "same", F.lit(_NEW_TEXT).alias("kind"), none.alias("end"), none.alias("text"))
    both = F.inline(F.array(
        F.struct(F.lit(0).alias("phase"), F.lit(_LETTER).alias("kind"), ends.alias("end"), none.alias("text")),
        F.struct(F.lit(1).alias("phase"), F.lit(_TEXT).alias("kind"), none.alias("end"), F.col("text"))))
    stream = marks.unionByName(texts.select("conversation", "turn", "role", "same", both).select(*columns))
    ordered = stream.repartition("conversation").sortWithinPartitions(*columns[:6]).select("conversation", "kind", "turn", "role", "end", "text")
    key_type = _arrow_type(ordered)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((out for name, group in _grouped(batches) for out in _repaired(name, group)), key_type)

    return ordered.mapInArrow(repair, f"conversation {kind_of_key}, place bigint, role string, text string, report {REPORT}")


def _arrow_type(df: DataFrame) -> pa.DataType:
    return to_arrow_type(df.schema["conversation"].dataType)


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Runs of rows with the same first column, across batches, lazily."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for name, group in groupby(rows, key=lambda row: row[0]):
        yield name, (row[1:] for row in group)


def _batches(rows: Iterator[tuple], key_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    report = pa.struct([*((c, pa.int64()) for c in COUNTS), ("audit", pa.string())])
    types = [key_type, pa.int64(), pa.string(), pa.string(), report]
    while chunk := list(islice(rows, ROWS_OUT)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*chunk), types)], names=["conversation", "place", "role", "text", "report"])


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: its key, the fields
    of its report, and the SHA-256 of its turns as ``role:text`` lines.

    Reads the rows in the order in which the repair puts them out, so it is to
    be applied to that DataFrame directly."""
    key_type = _arrow_type(repaired)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for name, group in _grouped(batches):
                _, _, _, report = next(group)
                lines = hashlib.sha256()
                for place, role, text, _ in group:
                    lines.update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode())
                yield name, None, lines.hexdigest(), None, report
        for batch in _batches(rows(), key_type):
            yield batch.select(["conversation", "role", "report"])

    kind = repaired.schema["conversation"].dataType.simpleString()
    digests = repaired.mapInArrow(digest, f"conversation {kind}, role string, report {REPORT}")
    return digests.select("conversation", "report.*", F.col("role").alias("repaired_sha256"))
