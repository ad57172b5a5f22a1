"""Bringing landed batches up to date after their files were added or changed.

Ingest skips a batch once it is marked landed.  A refresh finds the landed
batches with later files, lands each again from all its present files and
merges the result into what is stored: objects are inserted, updated or
removed, and the raw rows of loaded batches are replaced.

Any step can be repeated.  The merge is written aside first and then replaces
the partitions of the batches.  A batch is marked as not loaded before its
landing time moves, and as loaded after its raw rows are written: a crash leaves
either late files, for the next refresh, or a batch to load, for the next
ingest.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.operators import bundles, landing
from clinlake.operators.ledger import LANDED, LOADED
from clinlake.plans.diagnostics import content_hash, late_files
from clinlake.plans.ingest import Store, in_batches, load_stage

CHANGES = ("inserted", "updated", "unchanged", "removed")


def merge_objects(current: DataFrame, stored: DataFrame, run_id: str) -> DataFrame:
    """Landing rows after a merge, each with its ``change``.

    ``current`` are freshly landed objects, ``stored`` the landed ones of the
    same batches.  Objects equal as parsed JSON keep the time and run that wrote
    them; those that the files no longer give stay as removed rows."""
    view = landing.landed_view(stored)
    before = view.groupBy("object_key").agg(
        F.max(F.when(F.col("readable"), content_hash(F.to_json("resource")))).alias("_hash"),
        F.min(F.struct("written_at", "run_id")).alias("_written"),
        *[F.min(c).alias(f"_{c}") for c in ("resource_id", "kind", "batch_name")], F.lit(True).alias("_stored"))
    now = current.select("object_key", "resource_id", "body", "kind", "batch_name")
    change = (
        F.when(F.col("_stored").isNull(), "inserted").when(F.col("body").isNull(), "removed")
        .when(F.col("_hash") == content_hash(F.col("body")), "unchanged").otherwise("updated"))
    merged = now.join(before, "object_key", "full_outer").withColumn("change", change)
    kept = F.col("change").isin("unchanged", "removed")
    return merged.select(
        "object_key", *[F.coalesce(c, f"_{c}").alias(c) for c in ("resource_id",)], "body",
        F.when(kept, F.col("_written.written_at")).otherwise(F.localtimestamp()).alias("written_at"),
        F.when(kept, F.col("_written.run_id")).otherwise(F.lit(run_id)).alias("run_id"),
        F.when(F.col("change") == "removed", F.lit(True)).alias("removed"),
        *[F.coalesce(c, f"_{c}").alias(c) for c in ("kind", "batch_name")], "change")


def refresh(store: Store, files: DataFrame, listing: DataFrame) -> DataFrame:
    """Refresh every landed batch with late files.

    Returns ``batch_name, refreshed, late_files`` and the number of objects per
    change.  A batch holding a file that is not one JSON document stays as it
    was.  Batches without late files aren't read."""
    run_id = uuid.uuid4().hex
    batch_files = bundles.select_batches(files, listing)
    # The time of the look at the files, or of a file dated later than that.
    late = store.save_run_table(run_id, "late", late_files(batch_files, store.ledger.state()).groupBy("batch_name").agg(
        F.count(F.lit(1)).alias("late_files"), F.max("loaded").alias("loaded"),
        F.greatest(F.localtimestamp(), F.max("modified_at")).cast("timestamp_ntz").alias("seen_at")))
    parsed = bundles.parse_bundles(batch_files.join(late.select("batch_name"), "batch_name", "left_semi"))
    failed = store.save_run_table(run_id, "failed", bundles.malformed_batches(parsed).select("batch_name"))
    good = store.save_run_table(run_id, "good", late.join(failed, "batch_name", "left_anti"))
    entries = bundles.filter_resources(bundles.explode_entries(parsed.join(good.select("batch_name"), "batch_name", "left_semi")))
    stored = in_batches(store.read_landing(), good)
    merged = store.save_run_table(run_id, "merged", merge_objects(landing.land_resources(entries), stored, run_id))
    merged.drop("change").hint("rebalance", "kind", "batch_name").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("kind", "batch_name").parquet(store.landing)

    seen_at = good.agg(F.max("seen_at").cast("string")).first()[0]
    if seen_at is not None:
        to_load = good.filter("loaded").select("batch_name")
        store.ledger.mark(to_load, LOADED, done=False)
        store.ledger.mark(good, LANDED, F.lit(seen_at))
        load_stage(store, to_load)
    counts = merged.groupBy("batch_name").agg(*[F.count_if(F.col("change") == c).alias(c) for c in CHANGES])
    return late.join(good.select("batch_name", F.lit(True).alias("refreshed")), "batch_name", "left").join(counts, "batch_name", "left").select(
        "batch_name", F.coalesce("refreshed", F.lit(False)).alias("refreshed"), "late_files", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in CHANGES])
