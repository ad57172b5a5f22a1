"""Session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# SQL settings every job needs:
# - JSON objects with repeated keys are valid JSON; the last value wins, as in
#   Python's json module.
# - Batch names such as "007" must stay text when read back from partition
#   folders, so partition values are never type-inferred.
# - JSON keys that differ only in case are different columns.
# - Overwriting a partitioned table replaces only the partitions written.
REQUIRED_SQL_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.caseSensitive": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Settings that are good defaults but left alone when the user chose otherwise.
DEFAULT_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library depends on to a session."""
    for key, value in REQUIRED_SQL_CONF.items():
        spark.conf.set(key, value)
    for key, value in DEFAULT_SQL_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and stream checkpoints.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``).  Executors may be lost at any time, so
    lineage is cut by writing to this shared folder, never to a disk local to
    one machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # In local mode every executor runs in this process, so a folder on
        # this machine is shared by all of them.
        path = tempfile.mkdtemp(prefix="clinlake-work-")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared work folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
