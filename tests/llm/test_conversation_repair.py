"""Conversation repair against an exhaustive search, and on odd rows.

All turns are made up for the tests.
"""

import hashlib
from itertools import product

from clinlake.llm.conversation_repair import cheapest_edits, repair_conversations, summarise_repairs

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


def searched(letters: str) -> tuple[int, str]:
    """Cheapest edits found by trying them all, turn by turn."""
    def keep(found, state, cost, edits):
        found[state] = min(found.get(state, (cost, edits)), (cost, edits))

    def inserted(found):
        found = dict(found)
        for _ in range(3):
            for state, (cost, edits) in list(found.items()):
                keep(found, NEXT[state], cost + 5, edits + "I")
        return found

    found = {"": (0, "")}
    for letter in letters:
        then = {}
        for state, (cost, edits) in inserted(found).items():
            keep(then, state, cost + 2, edits + "D")
            if letter != "-":
                extra = 5 * letter.isupper()
                if letter.lower() == NEXT[state] or (letter.lower() == "s" and not state):
                    keep(then, letter.lower(), cost + extra, edits + "K")
                keep(then, NEXT[state], cost + extra + 1, edits + "R")
        found = then
    return min(v for state, v in inserted(found).items() if state in ("", "a"))


def test_edits_equal_exhaustive_search():
    for n in range(6):
        for letters in product("suaoU-", repeat=n):
            assert cheapest_edits("".join(letters)) == searched("".join(letters)), letters
    long = "suauuaaU-auoAa" * 40
    assert cheapest_edits(long) == searched(long)


def conversations(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int, report string")


def test_repaired_turns(spark):
    rows = conversations(spark, [
        (1, 0, "system", "Be brief.", 9, "x"), (1, 1, "user", "Hi.", 9, "x"), (1, 2, "assistant", "Hello!", 9, "x"),
        (1, 2, "assistant", "Hello!", 9, "x"), (1, 5, "user", "Why?", 9, "x"), (1, 6, "user", "So", 9, "x"), (1, 7, "user", "Because.", 9, "x"),
        (2, None, None, None, None, None), (2, 3, "user", " \n", None, None),
        (None, 0, "user", "Alone?", None, None), (None, 1, "tool", "Yes.", None, None),
    ])
    repaired = repair_conversations(rows)
    turns = [(r.conversation, r.role, r.text) for r in repaired.filter("place > 0").orderBy("conversation", "place").collect()]
    assert turns == [(None, "user", "Alone?"), (None, "assistant", "Yes."), (1, "system", "Be brief."), (1, "user", "Hi."),
                     (1, "assistant", "Hello!"), (1, "user", "Why?"), (1, "assistant", "Because.")]
    found = {r.conversation: r for r in summarise_repairs(repair_conversations(rows)).collect()}
    assert tuple(found[1])[1:8] == (2, 0, 1, 1, 3, 5, "KKKDKDR")
    assert tuple(found[2])[1:] == (0, 2, 0, 0, 1, 4, "DD", hashlib.sha256(b"").hexdigest())
    assert found[None].repaired_sha256 == hashlib.sha256(b"user:Alone?\nassistant:Yes.").hexdigest()
    assert summarise_repairs(repair_conversations(rows.limit(0))).count() == 0


def test_one_long_conversation_among_short_ones(spark):
    # More turns than one Arrow batch holds, every text different.
    rows = spark.range(25_000).selectExpr("if(id < 24000, -1, id) AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
                                          "concat('text ', id, '.') AS text")
    found = {r.conversation: r for r in summarise_repairs(repair_conversations(rows)).collect()}
    assert len(found) == 1_001 and found[-1].audit == "K" * 24_000 and found[-1].cost == 0
    lines = "\n".join(f"{'assistant' if i % 2 else 'user'}:text {i}." for i in range(24_000))
    assert found[-1].repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert found[24_001].audit == "D"
