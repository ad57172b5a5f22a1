"""Linking patient records across providers into identity clusters.

A record is one landed Patient (batch, id).  Two records are linked when
they share the id or an identifier entry (same non-empty system and value).
Instead of pairing records, every record is linked to a hub node per id
and per identifier, so a hub shared by millions of records adds one edge
per record, and the clusters are the connected components of this graph.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.functions.json import get_text
from clinlake.operators.components import connected_components

# Record nodes sort before hub nodes, so a component's smallest node, its
# label, is always a record.
RECORD_PREFIX = "0"
HUB_PREFIX = "1"


def record_links(patients: DataFrame) -> DataFrame:
    """Edges ``(u, v)`` from each record node to its id and identifier hubs.

    ``patients``: ``batch_name, resource_id, resource`` (one row per record)."""
    record = F.concat(F.lit(RECORD_PREFIX), F.col("batch_name"), F.lit("/"), F.col("resource_id"))
    by_id = patients.select(record.alias("u"), F.concat(F.lit(HUB_PREFIX + "id\u0000"), F.col("resource_id")).alias("v"))
    idents = patients.select(
        record.alias("u"), F.explode(F.try_variant_get("resource", "$.identifier", "array<variant>")).alias("ident")
    ).select("u", get_text("ident", "system").alias("system"), get_text("ident", "value").alias("value"))
    by_ident = idents.filter((F.col("system") != "") & (F.col("value") != "")).select(
        "u", F.concat(F.lit(HUB_PREFIX + "identifier\u0000"), F.col("system"), F.lit("\u0000"), F.col("value")).alias("v")
    )
    return by_id.unionByName(by_ident)


def identity_clusters(patients: DataFrame, save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """One row per record: ``batch_name, resource_id, cluster_id`` (the
    smallest ``batch_name/resource_id`` in its cluster) and ``cluster_size``."""
    labels = connected_components(record_links(patients), save)
    records = labels.filter(F.col("node").startswith(RECORD_PREFIX)).select(
        F.substring("node", 2, 1 << 30).alias("record"), F.substring("label", 2, 1 << 30).alias("cluster_id")
    )
    sizes = records.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    keyed = patients.select("batch_name", "resource_id", F.concat_ws("/", "batch_name", "resource_id").alias("record"))
    return keyed.join(records, "record").join(sizes, "cluster_id").select(
        "batch_name", "resource_id", "cluster_id", "cluster_size"
    )
