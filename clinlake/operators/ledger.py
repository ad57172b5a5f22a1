"""The batch ledger as an append-only log of stage marks.

Plain Parquet has no in-place update, so the ledger is a log of marks
``(batch_name, stage, done, marked_at, seq)``: marking appends rows and the
current state of a batch is, per stage, its mark with the highest ``seq``.
Appends never rewrite earlier marks, so a crash mid-way leaves the previous
state readable, and replaying a mark is harmless.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators.bundles import batch_directories

LANDED = "landed"
LOADED = "loaded"
STAGES = (LANDED, LOADED)

MARK_SCHEMA = "batch_name string, stage string, done boolean, marked_at timestamp_ntz, seq long"
STATE_SCHEMA = "batch_name string, landed boolean, landed_at timestamp_ntz, loaded boolean, loaded_at timestamp_ntz"


def marks_from_state(state: DataFrame, seq: int = 0) -> DataFrame:
    """Marks that reproduce a ledger table of one row per batch."""
    pairs = F.array(
        F.struct(F.lit(LANDED).alias("stage"), F.col("landed").alias("done"), F.col("landed_at").alias("marked_at")),
        F.struct(F.lit(LOADED).alias("stage"), F.col("loaded").alias("done"), F.col("loaded_at").alias("marked_at")),
    )
    return state.select("batch_name", F.inline(pairs)).select(
        "batch_name", "stage", F.coalesce("done", F.lit(False)).alias("done"),
        F.col("marked_at").cast("timestamp_ntz"), F.lit(seq).cast("long").alias("seq"),
    )


def ledger_state(marks: DataFrame) -> DataFrame:
    """One row per batch with both stages' latest flag and time; a stage
    never marked reads as not done with no time."""
    def latest(stage: str, field: str):
        return F.max_by(F.col(field), F.when(F.col("stage") == stage, F.col("seq")))

    agg = marks.groupBy("batch_name").agg(
        latest(LANDED, "done").alias("landed"),
        latest(LANDED, "marked_at").alias("landed_at"),
        latest(LOADED, "done").alias("loaded"),
        latest(LOADED, "marked_at").alias("loaded_at"),
    )
    return agg.select(
        "batch_name",
        F.coalesce("landed", F.lit(False)).alias("landed"),
        F.when(F.col("landed").isNotNull(), F.col("landed_at")).alias("landed_at"),
        F.coalesce("loaded", F.lit(False)).alias("loaded"),
        F.when(F.col("loaded").isNotNull(), F.col("loaded_at")).alias("loaded_at"),
    )


def new_marks(batches: DataFrame, stage: str, at, seq: int | None = None, done: bool = True) -> DataFrame:
    """Marks setting one stage of each listed batch (``batch_name``) at ``at``."""
    if stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}")
    seq = time.time_ns() if seq is None else seq
    return batches.select("batch_name").distinct().select(
        "batch_name", F.lit(stage).alias("stage"), F.lit(done).alias("done"),
        F.lit(at).cast("timestamp_ntz").alias("marked_at"), F.lit(seq).cast("long").alias("seq"),
    )


class Ledger:
    """A ledger stored as a mark log under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def create(self, initial_state: DataFrame | None = None) -> "Ledger":
        """Create the ledger if absent, seeded from a ledger table if given."""
        if not self._exists():
            marks = (
                marks_from_state(initial_state)
                if initial_state is not None
                else self.spark.createDataFrame([], MARK_SCHEMA)
            )
            marks.write.mode("append").parquet(self.path)
        return self

    def marks(self) -> DataFrame:
        if not self._exists():
            return self.spark.createDataFrame([], MARK_SCHEMA)
        return self.spark.read.schema(MARK_SCHEMA).parquet(self.path)

    def state(self) -> DataFrame:
        return ledger_state(self.marks())

    def mark(self, batches: DataFrame, stage: str, at=None, done: bool = True) -> None:
        """Set one stage's flag and time for the listed batches; the other
        stage and unlisted batches are left alone."""
        when = F.localtimestamp() if at is None else at
        self.create()
        new_marks(batches, stage, when, done=done).write.mode("append").parquet(self.path)


def batch_ledger(state: DataFrame, listing: DataFrame) -> DataFrame:
    """Every known batch (a root folder or a ledger row) with its flags,
    defaulting to not done, and whether it is under the root."""
    dirs = batch_directories(listing).withColumn("in_root", F.lit(True))
    j = dirs.join(state, "batch_name", "full_outer")
    return j.select(
        "batch_name",
        F.coalesce("landed", F.lit(False)).alias("landed"),
        "landed_at",
        F.coalesce("loaded", F.lit(False)).alias("loaded"),
        "loaded_at",
        F.coalesce("in_root", F.lit(False)).alias("in_root"),
    )


def pending_batches(state: DataFrame, listing: DataFrame, stages: tuple[str, ...] = STAGES) -> DataFrame:
    """Per stage, the root folders whose ledger row is absent or not done."""
    dirs = batch_directories(listing)
    out = None
    for stage in stages:
        done = state.filter(F.col(stage)).select("batch_name")
        part = dirs.join(done, "batch_name", "left_anti").select("batch_name", F.lit(stage).alias("stage"))
        out = part if out is None else out.unionByName(part)
    return out


def mark_state(state: DataFrame, batches: DataFrame, stage: str, at) -> DataFrame:
    """The ledger table after marking one stage of the listed batches."""
    marks = marks_from_state(state, 0).unionByName(new_marks(batches, stage, at, seq=1))
    return ledger_state(marks)
