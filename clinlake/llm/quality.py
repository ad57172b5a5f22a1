"""Quality rules compiled into one projection.

``text_measures`` computes the lengths, symbol, stop-word, line and
repetition figures of a text with built-in functions; ``RULES`` is a table of
thresholds on their ratios, and ``rule_verdict`` turns such a table into a
single boolean column.  Nothing is shuffled and no user function runs.

Few stop words are no fault by themselves: the text may be short or in a
language without a list.  They reject a text only with another sign of junk.

Defined results: a NULL, empty or blank text has zero words and fails the base
rule; repeated rows are judged one by one; other columns are never read.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.tables import let

SYMBOLS = "#*$%&|<>"
BLANK = r"\x20\x09-\x0D"
WINDOW = 5

# Very common words of English, Spanish, French and German: running text in
# any of them holds several per hundred words, menus and word lists hardly any.
# Words are compared in lower case and without the punctuation around them.
STOP_WORDS = (
    "the of and to in is that for with was on are by as it this be from or an at "
    "de la que el en y los se del las un por con una su para es no al lo "
    "le les des et du une est dans qui pour pas au sur ne ce il "
    "der die und den von zu das mit sich des auf ist im dem nicht ein eine er"
).split()
PUNCTUATION = string.punctuation + "«»‹›“”„‘’‚¿¡…–—"


class Rule(NamedTuple):
    """Keep a text while ``low <= numerator / denominator <= high``.

    With ``signs``, a ratio out of bounds rejects a text only if one of these
    rules fails too.
    """

    numerator: str
    denominator: str
    low: float
    high: float
    signs: tuple[Rule, ...] = ()


RULES = (
    # Scripts that put no spaces between words have three bytes a character.
    Rule("word_chars", "n_words", 2.0, 15.0, signs=(Rule("n_bytes", "word_chars", 2.0, float("inf")),)),
    Rule("n_symbols", "n_words", 0.0, 0.25),
    Rule("n_dup_lines", "n_lines", 0.0, 0.5),
    Rule("n_stop_words", "n_words", 0.02, 1.0, signs=(
        Rule("n_symbols", "n_words", 0.0, 0.125),
        Rule("n_dup_lines", "n_lines", 0.0, 0.25),
    )),
)


def _repeated_words(words: Column) -> Column:
    """Words inside five-word windows that occur at least twice in the text.

    Windows are compared by a 64-bit hash.  Sorting (hash, position) brings
    equal windows together, so the cost is n log n for any text length.
    """

    def covered(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(ranked, lambda s: F.filter(
            s, lambda x, j: F.coalesce(x["h"] == F.get(s, j - 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(s, j + 1)["h"], F.lit(False))))
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        # A window adds the words up to the next repeated window, five at most.
        return let(starts, lambda p: F.aggregate(
            F.transform(p, lambda x, j: F.least(F.coalesce(F.get(p, j + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0).cast("long"), lambda a, x: a + x))

    def from_windows(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(covered(windows))

    def from_hashes(hashes: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(hashes) - WINDOW),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))
        return F.when(F.size(hashes) <= WINDOW, F.lit(0).cast("long")).otherwise(let(windows, from_windows))

    return let(F.transform(words, lambda w: F.xxhash64(w)), from_hashes)


def text_measures(text: Column) -> Column:
    """A struct with every measure of ``text`` (bigint each).

    A word is a run of characters other than space, tab and the line and page
    breaks; a line is what stands between ``\\n`` and counts if it has a word.
    """
    text = F.coalesce(text, F.lit(""))

    def of_pieces(pieces: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{BLANK}]"))
        return let(F.filter(pieces, lambda w: w != ""), lambda words: let(lines, lambda rows: F.struct(
            F.size(words).cast("long").alias("n_words"),
            # Every cut between pieces is one blank character.
            (F.length(text) - F.size(pieces) + 1).cast("long").alias("word_chars"),
            (F.size(F.split(text, f"[{SYMBOLS}]")) - 1).cast("long").alias("n_symbols"),
            (F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"),
            F.size(rows).cast("long").alias("n_lines"),
            F.octet_length(text).cast("long").alias("n_bytes"),
            F.size(F.filter(words, lambda w: F.btrim(F.lower(w), F.lit(PUNCTUATION)).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        )))

    return let(F.split(text, f"[{BLANK}]"), of_pieces)


def base_failed(m: Column) -> Column:
    """Too short, or more than a fifth of the words repeated."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def rule_verdict(m: Column, rules: Sequence[Rule] = RULES) -> Column:
    """True where the measures ``m`` meet every rule; a ratio with an empty
    denominator fails."""

    def met(r: Rule) -> Column:
        within = F.coalesce(F.try_divide(m[r.numerator], m[r.denominator]).between(r.low, r.high), F.lit(False))
        return within | rule_verdict(m, r.signs) if r.signs else within

    return reduce(lambda a, b: a & b, map(met, rules), F.lit(True))


def judge_quality(docs: DataFrame, text: str = "text", measures: str = "measures",
                  rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with the struct column ``measures``, which also holds
    ``base_failed`` and ``kept``."""
    return docs.withColumn(measures, let(text_measures(F.col(text)), lambda m: m.withField("base_failed", base_failed(m)).withField(
        "kept", ~base_failed(m) & rule_verdict(m, rules))))


def keep_good_documents(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass, with unchanged columns."""
    measured = judge_quality(docs.select(F.struct("*").alias("row"), F.col(text).alias("text")), rules=rules)
    return measured.filter(F.col("measures.kept")).select("row.*")
