"""The landing zone: one stored object per (batch, kind, resource id).

Landing keeps the first copy of a resource within a batch: the copy in the
lowest file path, then the lowest entry position, so the result never
depends on listing order.  The same id in two batches gives two objects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.functions.codes import batch_of_key, id_of_key, kind_of_key, resource_key
from clinlake.functions.json import canonical_json, get_text, objects_in

LANDING_KEY = ("batch_name", "kind", "resource_id")


def land_resources(entries: DataFrame, order: tuple[str, ...] = ("path", "position")) -> DataFrame:
    """One object per (batch_name, kind, resource_id) from kept entries.

    The winner is the copy with the smallest ``order`` tuple.  ``min_by`` is
    a partial aggregate, so copies are reduced before the shuffle and only
    one body per key per task crosses the network.
    Returns ``object_key, batch_name, kind, resource_id, resource_type,
    resource`` (VARIANT), ``body`` (JSON text) plus the ``order`` columns of
    the winning copy.
    """
    winner = F.min_by(
        F.struct("resource_type", "resource", *order), F.struct(*[F.col(c) for c in order])
    )
    won = entries.groupBy(*LANDING_KEY).agg(winner.alias("w"))
    return won.select(
        resource_key("batch_name", "w.resource_type", "resource_id").alias("object_key"),
        *LANDING_KEY,
        F.col("w.resource_type").alias("resource_type"),
        F.col("w.resource").alias("resource"),
        canonical_json("w.resource").alias("body"),
        *[F.col(f"w.{c}").alias(c) for c in order],
    )


def landed_view(objects: DataFrame) -> DataFrame:
    """Landed objects with their key split and their body parsed.

    Adds ``batch_name`` (the key before its last two parts), ``kind``,
    ``key_id``, ``resource`` (the body as a VARIANT when it is one JSON
    object, else NULL), ``readable``, ``resource_type`` and ``resource_id``.
    Columns already present are kept as they are.
    """
    cols = set(objects.columns)
    out = objects
    if "batch_name" not in cols:
        out = out.withColumn("batch_name", batch_of_key("object_key"))
    if "kind" not in cols:
        out = out.withColumn("kind", kind_of_key("object_key"))
    out = out.drop("resource").select("*", F.explode_outer(objects_in("body")).alias("resource"))
    return (
        out.withColumn("readable", F.col("resource").isNotNull())
        .withColumn("resource_type", get_text("resource", "resourceType"))
        .withColumn("resource_id", get_text("resource", "id"))
        .withColumn("key_id", id_of_key("object_key"))
    )
