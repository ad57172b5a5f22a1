"""Reading a source root of bundle files straight from a file system.

The root holds one folder per provider batch; each file in a batch folder is
one bundle.  These readers return the same columns as the ``bundle_files``
and ``root_listing`` tables, so the rest of the library does not care where
the files came from.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTING_SCHEMA = T.StructType(
    [T.StructField("entry_name", T.StringType(), False), T.StructField("is_dir", T.BooleanType(), False)]
)


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_root(spark: SparkSession, root: str) -> DataFrame:
    """One row per entry directly under the root: its name and whether it is a
    folder (a batch).  Only names reach the driver, never file contents."""
    hpath, hadoop = _filesystem(spark, root)
    entries = [(s.getPath().getName(), bool(s.isDirectory())) for s in hadoop.listStatus(hpath)]
    return spark.createDataFrame(entries, LISTING_SCHEMA)


def read_source_files(spark: SparkSession, root: str, batches: list[str] | None = None) -> DataFrame:
    """The files of the batch folders as ``(path, body, modified_at)``.

    ``path`` is relative to the root.  Files are read whole, in parallel, one
    task per group of files; ``batches`` limits the read to those folders.
    A file whose bytes aren't UTF-8 has a NULL body, so its batch fails as
    malformed and no other does.
    """
    root = root.rstrip("/")
    hroot, hadoop = _filesystem(spark, root)
    if batches is None:
        batches = [s.getPath().getName() for s in hadoop.listStatus(hroot) if s.isDirectory()]
    if not batches:
        return spark.createDataFrame(
            [], "path string, body string, modified_at timestamp_ntz"
        )
    qualified_root = hadoop.makeQualified(hroot).toString().rstrip("/")
    dirs = [f"{qualified_root}/{b}" for b in batches]
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(dirs)
    # The reader reports plain (not percent-encoded) paths.
    rel = F.substr(F.col("path"), F.lit(len(qualified_root) + 2))
    text = F.col("content").cast("string")
    files = raw.select(
        rel.alias("path"),
        F.when(F.is_valid_utf8(text), text).alias("body"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )
    return files.unionByName(hidden_files(spark, qualified_root, batches))


def hidden_files(spark: SparkSession, root: str, batches: list[str]) -> DataFrame:
    """The files whose names start with ``_`` or ``.``, which Spark's file
    sources skip.  Tasks list the batch folders and read such files one at a
    time; ``root`` is a full address that pyarrow can open."""
    def read(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, folder = _open_address(root)
        for group in groups:
            for batch in group.column(0).to_pylist():
                for info in filesystem.get_file_info(fs.FileSelector(f"{folder}/{batch}")):
                    if info.type != fs.FileType.File or not info.base_name.startswith(("_", ".")):
                        continue
                    with filesystem.open_input_file(info.path) as stream:
                        content = stream.read()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([f"{batch}/{info.base_name}"]), pa.array([content], pa.binary()), pa.array([info.mtime_ns // 1000], pa.int64())], names=["path", "content", "micros"])

    tasks = max(1, min(len(batches), spark.sparkContext.defaultParallelism))
    found = spark.createDataFrame([(b,) for b in batches], "batch string").repartition(tasks).mapInArrow(read, "path string, content binary, micros bigint")
    text = F.col("content").cast("string")
    return found.select("path", F.when(F.is_valid_utf8(text), text).alias("body"), F.timestamp_micros("micros").cast("timestamp_ntz").alias("modified_at"))


def _open_address(root: str) -> tuple[fs.FileSystem, str]:
    if root.startswith("file:"):
        return fs.LocalFileSystem(), "/" + root[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(root)
