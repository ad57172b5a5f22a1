"""Resumable, gated ingest: land, then load, each stage marked per batch.

The store is one folder:

* ``landing/``  - landed objects, Parquet partitioned by ``kind`` and
  ``batch_name``: ``object_key, resource_id, body, written_at, run_id``;
* ``ledger/``   - the batch ledger as a log of stage marks;
* ``raw/raw_patients/``, ``raw/raw_conditions/`` - raw tables, Parquet
  partitioned by ``batch_name``;
* ``raw/raw_patients_columns/`` and its like - the columns of a raw table in the
  order in which loads added them, so that no reader has to open old files to
  learn the schema;
* ``raw/raw_patients_arrived/<epoch>/`` and its like - raw rows added by the
  micro-batches of a stream, one folder each.  They count until a load of the
  whole batch takes their place.

A partition can only be replaced, not emptied: what a refresh takes away is
marked as removed (``removed`` in landed objects, ``row_removed`` in raw rows)
and skipped by every reader.

Landing appends only keys the landing zone lacks, so it never rewrites an
object and a rerun after a crash lands nothing twice.  Loading overwrites
the partitions of the batches it loads (dynamic partition overwrite), so a
crash between the write and the ledger mark cannot duplicate raw rows.
All batches go through each stage together, as set operations; the driver
only sees batch names and schemas.
"""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.functions.codes import batch_of_key, id_of_key, kind_of_key
from clinlake.operators import bundles, landing
from clinlake.operators.flatten import FlatColumn, evolve_schema
from clinlake.operators.ledger import LANDED, LOADED, Ledger
from clinlake.plans import raw
from clinlake.plans.warehouse import run_concurrently

log = logging.getLogger(__name__)

LANDING_SCHEMA = (
    "object_key string, resource_id string, body string, written_at timestamp_ntz, run_id string, removed boolean, "
    "kind string, batch_name string"
)
COLUMNS_SCHEMA = "name string, type string, load long, place int"

# Up to so many batches are named in a partition filter; beyond that a join
# alone selects them, and every partition is listed.
MOST_NAMED_BATCHES = 10_000


def in_batches(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """The rows of the listed batches.  A table partitioned by ``batch_name`` is
    read only where these batches are stored."""
    names = [r[0] for r in batches.select("batch_name").distinct().limit(MOST_NAMED_BATCHES + 1).collect()]
    if len(names) <= MOST_NAMED_BATCHES:
        return rows.filter(F.col("batch_name").isin(names))
    return rows.join(batches, "batch_name", "left_semi")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and len(fs.globStatus(jvm.org.apache.hadoop.fs.Path(path + "/*"))) > 0


class Store:
    """Paths of one warehouse store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.landing = f"{self.root}/landing"
        self.ledger = Ledger(spark, f"{self.root}/ledger")

    def raw_path(self, table: str) -> str:
        return f"{self.root}/raw/{table}"

    def model_path(self, table: str) -> str:
        return f"{self.root}/models/{table}"

    def read_landing(self) -> DataFrame:
        if not _exists(self.spark, self.landing):
            return self.spark.createDataFrame([], LANDING_SCHEMA)
        return self.spark.read.schema(LANDING_SCHEMA).parquet(self.landing).filter("removed IS NULL").drop("removed")

    def raw_schema(self, table: str) -> T.StructType | None:
        """The columns of a raw table, from its catalog alone."""
        path = f"{self.raw_path(table)}_columns"
        if not _exists(self.spark, path):
            return None
        rows = self.spark.read.schema(COLUMNS_SCHEMA).parquet(path).orderBy("load", "place").collect()
        # A crashed load may have listed its columns before; the first type stays.
        first = {}
        for r in rows:
            first.setdefault(r["name"], r["type"])
        return T.StructType([T.StructField(name, T._parse_datatype_json_string(kind)) for name, kind in first.items()])

    def add_raw_columns(self, table: str, schema: T.StructType) -> None:
        """List the columns that the raw table doesn't have yet."""
        known = self.raw_schema(table)
        new = [f for f in schema.fields if known is None or f.name not in known.names]
        if new:
            rows = [(f.name, f.dataType.json(), time.time_ns(), i) for i, f in enumerate(new)]
            self.spark.createDataFrame(rows, COLUMNS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.raw_path(table)}_columns")

    def arrived_path(self, table: str) -> str:
        return f"{self.raw_path(table)}_arrived"

    def read_loaded(self, table: str) -> DataFrame | None:
        """The raw rows of batches that were loaded whole."""
        path, schema = self.raw_path(table), self.raw_schema(table)
        if schema is None or not _exists(self.spark, path):
            return None
        return self.spark.read.schema(schema).parquet(path).filter("row_removed IS NULL").drop("row_removed")

    def read_raw(self, table: str) -> DataFrame | None:
        loaded = self.read_loaded(table)
        if not _exists(self.spark, self.arrived_path(table)):
            return loaded
        arrived = self.spark.read.schema(self.raw_schema(table)).option("recursiveFileLookup", "true").parquet(
            self.arrived_path(table)).drop("row_removed")
        if loaded is None:
            return arrived
        return loaded.unionByName(arrived.join(loaded.select("batch_name").distinct(), "batch_name", "left_anti"))

    def save_run_table(self, run_id: str, name: str, df: DataFrame) -> DataFrame:
        """Write a small per-run table (such as a batch set) and read it back."""
        path = f"{self.root}/runs/{run_id}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def seed_landing(self, objects: DataFrame, run_id: str = "seed") -> None:
        """Import existing landed objects (``object_key, body, written_at``)."""
        objects.select(
            "object_key",
            id_of_key("object_key").alias("resource_id"),
            "body",
            F.col("written_at").cast("timestamp_ntz").alias("written_at"),
            F.lit(run_id).alias("run_id"),
            kind_of_key("object_key").alias("kind"),
            batch_of_key("object_key").alias("batch_name"),
        ).write.mode("append").partitionBy("kind", "batch_name").parquet(self.landing)


def land_stage(store: Store, files: DataFrame, listing: DataFrame, to_land: DataFrame, run_id: str,
               batch: str | None = None) -> DataFrame:
    """Land the resources of the listed batches and mark them landed.

    A batch holding a file that is not one JSON document lands nothing and is
    not marked.  The failed batches are found once and kept as a small run
    table, used both to drop their files and to leave them unmarked.  With
    ``batch``, only that batch's files are scanned.
    Returns the landed batch names."""
    batch_files = bundles.select_batches(files, listing, batch).join(to_land, "batch_name", "left_semi")
    parsed = bundles.parse_bundles(batch_files)
    failed = store.save_run_table(run_id, "failed", bundles.malformed_batches(parsed).select("batch_name"))
    good = parsed.join(failed, "batch_name", "left_anti")
    entries = bundles.filter_resources(bundles.explode_entries(good))
    won = landing.land_resources(entries)
    existing = in_batches(store.read_landing(), to_land).select("object_key")
    new = won.join(existing, "object_key", "left_anti").select(
        "object_key", "resource_id", "body", F.localtimestamp().alias("written_at"), F.lit(run_id).alias("run_id"),
        "kind", "batch_name",
    )
    # Rebalancing lets adaptive execution split a batch holding a large share
    # of the objects across several writers and merge tiny batches.
    new.hint("rebalance", "kind", "batch_name").write.mode("append").partitionBy("kind", "batch_name").parquet(
        store.landing
    )
    landed = to_land.join(failed, "batch_name", "left_anti")
    store.ledger.mark(landed, LANDED)
    return landed


def _clear_emptied(store: Store, table: str, rows: DataFrame, to_load: DataFrame) -> None:
    """Batches that had raw rows and have none now get one row marked as removed
    in their place, since a write replaces no partition it has no rows for."""
    stored = store.read_loaded(table)
    had = None if stored is None else in_batches(stored, to_load).select("batch_name").distinct()
    if had is None or had.isEmpty():
        return
    had.join(rows.select("batch_name").distinct(), "batch_name", "left_anti").select(F.lit(True).alias("row_removed"), "batch_name").write.mode(
        "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_name").parquet(store.raw_path(table))


def _new_raw_rows(store: Store, objects: DataFrame, kind: str, columns: list[FlatColumn]) -> DataFrame:
    """The raw rows of one kind, as the stored table has its columns; columns it
    lacks are listed."""
    table = raw.RAW_TABLES[kind]
    rows = evolve_schema(raw.raw_table(objects, kind, columns), store.raw_schema(table))
    store.add_raw_columns(table, T.StructType([*rows.schema.fields, T.StructField("row_removed", T.BooleanType())]))
    return rows


def load_arrived(store: Store, batches: DataFrame, arrived: DataFrame, epoch_id: int) -> None:
    """Add the objects that one micro-batch of a stream landed to the raw tables
    and mark its batches loaded.  A replay replaces the rows of its epoch."""
    objects = landing.landed_view(arrived.select("object_key", "body", "kind", "batch_name"))
    columns = raw.raw_columns(objects)
    writes = []
    for kind, table in raw.RAW_TABLES.items():
        # From now on the stream supplies these batches.
        _clear_emptied(store, table, batches.limit(0), batches)
        if columns[kind]:
            writer = _new_raw_rows(store, objects, kind, columns[kind]).write.mode("overwrite")
            writes.append(lambda w=writer, path=f"{store.arrived_path(table)}/{epoch_id}": w.parquet(path))
    run_concurrently(writes)
    store.ledger.mark(batches, LOADED)


def load_stage(store: Store, to_load: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """Load every landed object of the listed batches into the raw tables and
    mark the batches loaded.  Unreadable objects are skipped; returns their
    number per batch that has any (``batch_name, skipped``).

    ``landed`` (``object_key, body, kind, batch_name``) defaults to the
    store's landing zone."""
    source = store.read_landing() if landed is None else landed
    objects = landing.landed_view(
        in_batches(source, to_load).select("object_key", "body", "kind", "batch_name")
    )
    columns = raw.raw_columns(objects)
    writes = []
    for kind, table in raw.RAW_TABLES.items():
        _clear_emptied(store, table, objects.filter((F.col("kind") == kind) & F.col("readable")), to_load)
        if not columns[kind]:
            continue
        writer = _new_raw_rows(store, objects, kind, columns[kind]).hint("rebalance", "batch_name").write.mode("overwrite").partitionBy("batch_name")
        writes.append(lambda w=writer, path=store.raw_path(table): w.parquet(path))
    # The two raw tables are independent writes.
    run_concurrently(writes)
    skipped = store.spark.createDataFrame([], "batch_name string, skipped long")
    if columns[raw.UNREADABLE]:
        # Skipped objects are logged per batch as a table, never collected.
        path = f"{store.root}/runs/skipped-{uuid.uuid4().hex}"
        objects.filter(~F.col("readable")).groupBy("batch_name").agg(F.count(F.lit(1)).alias("skipped")).write.parquet(path)
        skipped = store.spark.read.parquet(path)
        log.warning("skipped %d unreadable landed objects; counts per batch in %s", skipped.agg(F.sum("skipped")).first()[0], path)
    store.ledger.mark(to_load, LOADED)
    return skipped


def ingest(store: Store, files: DataFrame, listing: DataFrame, batch: str | None = None) -> DataFrame:
    """Run the gated ingest over every batch folder (or one named batch).

    Landing runs for batches not marked landed; loading for batches landed
    but not loaded.  Returns one row per batch folder considered:
    ``batch_name, landed, loaded, new_objects, patient_rows, condition_rows,
    skipped`` where the counts cover this run only."""
    run_id = uuid.uuid4().hex
    dirs = bundles.batch_directories(listing)
    if batch is not None:
        dirs = dirs.filter(F.col("batch_name") == F.lit(batch))
    store.ledger.create()
    # The batch sets of this run are written before any mark changes the
    # ledger they were computed from.
    dirs = store.save_run_table(run_id, "batches", dirs)
    state = store.ledger.state()
    to_land = store.save_run_table(
        run_id, "to_land", dirs.join(state.filter(F.col(LANDED)).select("batch_name"), "batch_name", "left_anti")
    )
    land_stage(store, files, listing, to_land, run_id, batch)

    state = store.ledger.state()
    to_load = store.save_run_table(
        run_id, "to_load",
        dirs.join(state.filter(F.col(LANDED) & ~F.col(LOADED)).select("batch_name"), "batch_name", "left_semi"),
    )
    skipped = load_stage(store, to_load)
    return ingest_report(store, dirs, to_land, to_load, run_id, skipped)


def ingest_report(store: Store, dirs: DataFrame, landed_now: DataFrame, loaded_now: DataFrame, run_id: str,
                  skipped: DataFrame) -> DataFrame:
    """Per batch folder: ledger flags now and what run ``run_id`` added: new
    landed objects, raw rows written (only for the batches this run loaded) and
    the unreadable objects that its loading ``skipped``."""
    state = store.ledger.state()
    landed = store.read_landing()
    new_objects = in_batches(landed, landed_now).filter(F.col("run_id") == run_id).groupBy("batch_name").agg(
        F.count(F.lit(1)).alias("new_objects")
    )
    report = dirs.join(state, "batch_name", "left").join(new_objects, "batch_name", "left")
    for kind, table in raw.RAW_TABLES.items():
        name = f"{kind}_rows"
        t = store.read_raw(table)
        if t is None:
            report = report.withColumn(name, F.lit(None).cast("long"))
            continue
        counts = in_batches(t, loaded_now).groupBy("batch_name").agg(F.count(F.lit(1)).alias(name))
        report = report.join(counts, "batch_name", "left")
    report = report.join(skipped, "batch_name", "left")
    zero = F.lit(0).cast("long")
    return report.select(
        "batch_name",
        F.coalesce("landed", F.lit(False)).alias("landed"),
        F.coalesce("loaded", F.lit(False)).alias("loaded"),
        F.coalesce("new_objects", zero).alias("new_objects"),
        F.coalesce("patient_rows", zero).alias("patient_rows"),
        F.coalesce("condition_rows", zero).alias("condition_rows"),
        F.coalesce("skipped", zero).alias("skipped"),
    )
