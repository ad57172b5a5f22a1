"""Input tables of a source snapshot.

A snapshot folder holds one Parquet table per input:

* ``bundle_files``   - ``path`` (``<batch>/<file>`` relative to the source
  root), ``body`` (the file's text) and ``modified_at``;
* ``root_listing``   - ``entry_name`` and ``is_dir`` for every entry directly
  under the source root;
* ``landed_objects`` - ``object_key``, ``body`` and ``written_at`` of the
  landing zone;
* ``batch_tracking`` - the batch ledger;
* ``concept_seed``   - the concept vocabulary.

``sources.files`` produces the first two from a real folder of bundle files,
so every job runs the same way on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BUNDLE_FILES = "bundle_files"
ROOT_LISTING = "root_listing"
LANDED_OBJECTS = "landed_objects"
BATCH_TRACKING = "batch_tracking"
CONCEPT_SEED = "concept_seed"


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One input table of a snapshot folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A table of large JSON texts can arrive as a few fat row groups; parsing
    them is CPU-bound, so a thin scan is redistributed round-robin once.  A
    scan with enough splits (any large input) is returned unchanged, so no
    shuffle is added at scale."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Full scan of a stored raw or modelled table."""
    return spark.read.format(fmt).load(path)
