"""Joins of the clinical models.

All are equi-joins left to Catalyst and adaptive execution: a side that
turns out small at run time (the vocabulary) is broadcast by AQE, and big
sides are sort-merge joined, with skewed partitions split by AQE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_concept(conditions: DataFrame, concepts: DataFrame, vocabulary: str | None = None,
                   code_col: str = "condition_source_value") -> DataFrame:
    """Left join of each condition's code to every concept with that exact
    ``concept_code`` (adds ``concept_name``).  Unmatched codes get a NULL
    name; a code held by several concepts gives several rows.
    ``vocabulary`` restricts the concepts to one vocabulary first."""
    c = concepts
    if vocabulary is not None:
        c = c.filter(F.col("vocabulary_id") == F.lit(vocabulary))
    c = c.select(F.col("concept_code").alias("_code"), "concept_name")
    return conditions.join(c, conditions[code_col] == c["_code"], "left").drop("_code")


def attach_person(conditions: DataFrame, persons: DataFrame, cols: tuple[str, ...] = ("gender_source_value",),
                  how: str = "left") -> DataFrame:
    """Join of conditions to every person row with the same ``person_id``;
    with ``how='left'`` orphan conditions stay with NULL person columns."""
    p = persons.select(F.col("person_id").alias("_pid"), *cols)
    return conditions.join(p, conditions["person_id"] == p["_pid"], how).drop("_pid")


def new_rows(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Rows of ``source`` whose key the target lacks (``NOT EXISTS``).  NULL
    keys and keys repeated within the source all pass."""
    t = target.select(F.col(key).alias("_k")).filter(F.col("_k").isNotNull())
    return source.join(t, source[key] == t["_k"], "left_anti")


def first_match(rows: DataFrame, codes: str, lookup: DataFrame, code: str, value: str) -> DataFrame:
    """Adds ``value`` of the first element of the array ``codes`` that the lookup
    holds, the lowest one if it holds the element several times, else NULL.

    Every distinct array is looked up once and the result joined back, so no
    row is ever multiplied and repeated rows stay apart."""
    lowest = lookup.filter(F.col(code).isNotNull()).groupBy(F.col(code).alias("_code")).agg(F.min(value).alias(value))
    elements = rows.select(codes).distinct().select(codes, F.posexplode(codes).alias("_place", "_code"))
    found = elements.join(lowest, "_code").groupBy(codes).agg(F.min_by(value, "_place").alias(value))
    return rows.join(found, codes, "left")
