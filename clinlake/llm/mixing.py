"""Mixing sources to target weights by Poisson replication.

Every source gets a mean repetition rate: its target share of the mixture
divided by its share of the corpus.  A document's number of copies is drawn
from the Poisson distribution with that mean by inverting its cumulative
distribution at a hash of the document, so a rerun, a retried task or another
partitioning gives the same mixture.  The copies are then shuffled globally.

Defined results: a NULL source is a source of its own; a source without a
weight is left out of the mixture (its target share is zero); repeated rows
draw the same count; NULL ids and texts are hashed like any value; an empty
table gives an empty mixture.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SOURCES = 100_000


def tempered_weights(docs: DataFrame, source: str = "source", exponent: float = 0.5) -> DataFrame:
    """Weights that flatten source sizes: rows ** exponent, per source."""
    return docs.groupBy(F.col(source).alias("source")).agg(F.pow(F.count("*"), F.lit(exponent)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, source: str = "source", epochs: float = 1.0) -> list[tuple]:
    """``(source, rate)``: mean copies per row, so that the expected mixture has
    ``epochs`` times the corpus rows in the proportions of ``weights``."""
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("n")).alias("s")
    rows = sizes.join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left").select(
        "s.source", "n", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight")).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    per_weight = epochs * sum(r["n"] for r in rows) / (sum(r["weight"] for r in rows) or 1)
    return [(r["source"], per_weight * r["weight"] / r["n"]) for r in rows]


def _poisson_steps(rate: float) -> list[float]:
    """The cumulative distribution up to a tail below 1e-15."""
    steps, term, total = [], -rate, 0.0
    for k in range(int(rate + 12 * math.sqrt(rate) + 30)):
        total += math.exp(term)
        steps.append(min(total, 1.0))
        term += math.log(rate) - math.log(k + 1)
    return steps


def mix_sources(docs: DataFrame, weights: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                epochs: float = 1.0, seed: int = 42, copy: str | None = None) -> DataFrame:
    """The mixture: rows of ``docs`` repeated by their draw, in random order.

    ``copy`` names an added column with the number of the copy, from 1.
    ``weights`` (source, weight) holds one row per source; it is a small
    table of settings, checked against ``MAX_SOURCES``.
    """
    table = docs.sparkSession.createDataFrame(
        [(name, _poisson_steps(rate)) for name, rate in repetition_rates(docs, weights, source, epochs) if rate > 0],
        f"source {docs.schema[source].dataType.simpleString()}, steps array<double>")
    # 53 hash bits make a uniform number in [0, 1).
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(f"row.{key}"), F.col(f"row.{text}")), 11) * F.lit(2.0**-53)
    drawn = (
        docs.select(F.struct("*").alias("row"))
        .join(F.broadcast(table), F.col(f"row.{source}").eqNullSafe(F.col("source")))
        .withColumn("copies", _copies(uniform))
        .filter("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    )
    place = F.xxhash64(F.lit(seed + 1), F.col(f"row.{key}"), F.col(f"row.{text}"), "copy")
    mixed = drawn.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    return mixed.select("row.*", *([F.col("copy").alias(copy)] if copy else []))


def _copies(uniform: Column) -> Column:
    """The smallest count whose cumulative probability exceeds ``uniform``."""
    return F.aggregate("steps", F.lit(0), lambda n, c: n + (c <= uniform).cast("int"))
