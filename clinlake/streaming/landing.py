"""Landing bundle files continuously with Structured Streaming.

Files arrive as a stream of ``(path, body, modified_at)`` rows.  Each
micro-batch lands the kept resources of its files: per key (batch, kind,
id) the copy from the earliest file by ``(modified_at, path)``, then the
lowest entry position, wins, and keys landed by earlier micro-batches are
skipped.  A file that does not parse is skipped and counted instead of
failing its batch.

Exactly once: a micro-batch writes only the partition of its own epoch
(``epoch=<id>``), with dynamic partition overwrite, and compares against epochs
before its own.  When Spark replays a micro-batch after a crash it rewrites the same
partition with the same rows, so a restart never lands anything twice.

Batches are no folders here: each epoch would add one per kind and batch, and
every later one would have to list them all.  The rows of a file are sorted by
batch instead, so that readers of some batches skip the rest.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinlake.functions.codes import first_code
from clinlake.functions.json import get_variant
from clinlake.operators import bundles, landing
from clinlake.plans.ingest import in_batches
from clinlake.sources.tables import spread

log = logging.getLogger(__name__)

STREAM_LANDING_SCHEMA = (
    "object_key string, batch_name string, kind string, resource_id string, body string, "
    "arrived_at timestamp_ntz, epoch long"
)
SKIPPED_SCHEMA = "path string, batch_name string, modified_at timestamp_ntz, epoch long"
EPOCH_COUNTS_SCHEMA = "snomed_code string, count long, epoch long"
ARRIVAL_ORDER = ("modified_at", "path", "position")


Listing = DataFrame | Callable[[], DataFrame]


def _listed(listing: Listing) -> DataFrame:
    return listing() if callable(listing) else listing


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and len(fs.listStatus(p)) > 0


def landed_before(spark: SparkSession, landing_path: str, epoch_id: int, batches: DataFrame) -> DataFrame:
    """Keys (with their batch) landed by micro-batches before ``epoch_id``.

    The landing's files are sorted by batch: only the parts that may hold
    ``batches`` are read, and no bodies."""
    if not _exists(spark, landing_path):
        return spark.createDataFrame([], "batch_name string, object_key string")
    before = spark.read.schema(STREAM_LANDING_SCHEMA).parquet(landing_path).filter(F.col("epoch") < epoch_id)
    return in_batches(before, batches).select("batch_name", "object_key")


def land_micro_batch(files: DataFrame, listing: DataFrame, landing_path: str, skipped_path: str,
                     epoch_id: int) -> DataFrame:
    """Land one micro-batch of arriving files; returns the rows written."""
    spark = files.sparkSession
    # What arrives at once may be one large file, which a single task would parse.
    batch_files = bundles.select_batches(spread(files), listing)
    parsed = bundles.parse_bundles(batch_files)
    entries = bundles.filter_resources(bundles.explode_entries(parsed))
    won = landing.land_resources(entries, ARRIVAL_ORDER)
    new = won.join(landed_before(spark, landing_path, epoch_id, bundles.select_batches(files, listing)), ["batch_name", "object_key"], "left_anti").select(
        "object_key", "batch_name", "kind", "resource_id", "body",
        F.col("modified_at").cast("timestamp_ntz").alias("arrived_at"), F.lit(epoch_id).cast("long").alias("epoch"),
    )
    new.hint("rebalance", "kind", "batch_name").sortWithinPartitions("kind", "batch_name").write.mode("overwrite").partitionBy(
        "epoch").parquet(landing_path)
    skipped = parsed.filter(~F.col("is_document")).select(
        "path", "batch_name", F.col("modified_at").cast("timestamp_ntz"), F.lit(epoch_id).cast("long").alias("epoch")
    )
    skipped.write.mode("overwrite").partitionBy("epoch").parquet(skipped_path)
    return spark.read.schema(STREAM_LANDING_SCHEMA).parquet(landing_path).filter(F.col("epoch") == epoch_id)


def start_landing(files_stream: DataFrame, listing: Listing, landing_path: str, checkpoint: str,
                  skipped_path: str | None = None, trigger: dict | None = None,
                  after_batch=None) -> StreamingQuery:
    """Start landing a stream of arriving files.

    ``listing`` may be a function that lists the root anew, called for each
    micro-batch: batch folders created after the start then count as well.
    ``after_batch(files, landed_rows, epoch_id)``, when given, runs after each
    micro-batch is landed (for example to load the batches it touched)."""
    skipped_path = skipped_path or landing_path.rstrip("/") + "_skipped"

    def run(batch: DataFrame, epoch_id: int) -> None:
        landed = land_micro_batch(batch, _listed(listing), landing_path, skipped_path, epoch_id)
        if after_batch is not None:
            after_batch(batch, landed, epoch_id)

    writer = files_stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_stream_landing(spark: SparkSession, landing_path: str) -> DataFrame:
    """The landed objects of a landing stream."""
    return spark.read.schema(STREAM_LANDING_SCHEMA).parquet(landing_path)


def read_skipped(spark: SparkSession, skipped_path: str) -> DataFrame:
    """Files the landing stream skipped because they do not parse."""
    if not _exists(spark, skipped_path):
        return spark.createDataFrame([], SKIPPED_SCHEMA)
    return spark.read.schema(SKIPPED_SCHEMA).parquet(skipped_path)


def condition_code_counts(landed: DataFrame) -> DataFrame:
    """Per first diagnosis code of landed Condition objects: their count."""
    conditions = landed.filter(F.col("kind") == "condition")
    code = first_code(get_variant(F.parse_json("body"), "code", "coding"))
    return conditions.groupBy(code.alias("snomed_code")).agg(F.count(F.lit(1)).alias("count"))


def count_epochs(spark: SparkSession, landing_path: str, counts_path: str, epochs: list[int]) -> None:
    """Count the landed conditions of the given epochs and replace what was
    stored for them.  An epoch without any gets a count of 0."""
    landed = read_stream_landing(spark, landing_path).filter(F.col("epoch").isin(epochs))
    code = first_code(get_variant(F.parse_json("body"), "code", "coding"))
    is_condition = F.col("kind") == "condition"
    counts = landed.groupBy(F.when(is_condition, code).alias("snomed_code"), "epoch").agg(F.count_if(is_condition).alias("count"))
    counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(counts_path)


def start_condition_summary(spark: SparkSession, landing_path: str, output_path: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Keep a running count of landed conditions per first diagnosis code.

    New files of the landing table only tell which of its epochs to count: the
    counts are stored per epoch, next to the output, and replace earlier ones of
    the same epoch.  So an epoch that the landing writes again after a crash,
    under new file names, isn't counted twice.  The sums over all epochs replace
    the output table after every micro-batch."""
    # A landing that is written again may have replaced a file seen before.
    arrived = spark.readStream.schema(STREAM_LANDING_SCHEMA).option("ignoreMissingFiles", "true").parquet(landing_path)
    counts_path = output_path.rstrip("/") + "_by_epoch"

    def write(rows: DataFrame, _: int) -> None:
        epochs = [r["epoch"] for r in rows.select("epoch").distinct().collect()]
        count_epochs(spark, landing_path, counts_path, epochs)
        counts = spark.read.schema(EPOCH_COUNTS_SCHEMA).parquet(counts_path)
        counts.filter("count > 0").groupBy("snomed_code").agg(F.sum("count").alias("count")).write.mode("overwrite").parquet(output_path)

    writer = arrived.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_ingest(files_stream: DataFrame, listing: Listing, store, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Streaming land-and-load: each micro-batch lands its files, adds the
    objects landed just now to the raw tables and marks the batches its files
    belong to landed and loaded in the store's ledger.  A landed object never
    changes, so those of earlier micro-batches aren't loaded again.  Replays
    rewrite the same rows and marks.  A batch folder no file has arrived from
    stays unmarked."""
    from clinlake.operators.ledger import LANDED
    from clinlake.plans.ingest import load_arrived

    landing_path = f"{store.root}/stream_landing"
    spark = files_stream.sparkSession

    def load(files: DataFrame, landed_now: DataFrame, epoch_id: int) -> None:
        # Every batch a file of this micro-batch belongs to is marked, new keys or not.
        touched = bundles.select_batches(files, _listed(listing)).select("batch_name").distinct()
        path = f"{store.root}/runs/epoch-{epoch_id}/batches"
        touched.write.mode("overwrite").parquet(path)
        touched = spark.read.parquet(path)
        store.ledger.mark(touched, LANDED)
        load_arrived(store, touched, landed_now, epoch_id)

    store.ledger.create()
    return start_landing(files_stream, listing, landing_path, checkpoint, trigger=trigger, after_batch=load)
