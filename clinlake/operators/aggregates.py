"""Grouping, counting and ordering building blocks.

Every aggregate here is decomposable (count, min, max, sum) or an exact
distinct count, so Spark runs a partial aggregate before the shuffle and a
hot key costs one partial row per task, not one row per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str | Column, name: str = "count") -> DataFrame:
    """Row count per key combination; NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_distinct_by(df: DataFrame, keys: list[str | Column], col: str, distinct_name: str,
                      rows_name: str) -> DataFrame:
    """Exact distinct count of non-NULL ``col`` next to the row count."""
    return df.groupBy(*keys).agg(
        F.count_distinct(F.col(col)).alias(distinct_name), F.count(F.lit(1)).alias(rows_name)
    )


def histogram(df: DataFrame, expr: Column, name: str, count_name: str = "count") -> DataFrame:
    """Row count per value of a computed expression; empty buckets are absent."""
    return df.groupBy(expr.alias(name)).agg(F.count(F.lit(1)).alias(count_name))


def sort_by(df: DataFrame, key: str, descending: bool, tie_breakers: tuple[str, ...] = ()) -> DataFrame:
    """Total order on one key: descending puts NULL first, ascending last (as
    in PostgreSQL); the tie breakers make the order deterministic."""
    first = F.col(key).desc_nulls_first() if descending else F.col(key).asc_nulls_last()
    return df.orderBy(first, *[F.col(c).asc_nulls_last() for c in tie_breakers])


def sort_within(df: DataFrame, group: str, measure: str, tie_breakers: tuple[str, ...] = ()) -> DataFrame:
    """Group ascending (NULL last), then the measure descending."""
    return df.orderBy(
        F.col(group).asc_nulls_last(), F.col(measure).desc(), *[F.col(c).asc_nulls_last() for c in tie_breakers]
    )


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k.

    Meant for already-aggregated rows (one per group and item), so a window
    partition holds one group's distinct items, not its raw rows."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)
