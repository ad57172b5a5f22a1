"""Batches, bundles and their entries.

A source root holds one folder per provider batch and each file in it is one
JSON bundle.  These operators select the files of the batches, parse them
once into VARIANTs, flag the files that are not one JSON document, and turn
bundles into one row per kept resource.  All of it is narrow, per-file work
except the per-batch failure check, which aggregates one flag per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions.codes import KEPT_RESOURCE_TYPES, resource_kind
from clinlake.functions.json import BROKEN, STRICT, get_text, is_json_document, is_object, is_single_value, object_head, variant_to_text

# '<batch>/<file>': exactly one '/', so loose root files and nested files drop.
_BATCH_FILE_PATTERN = r"^([^/]*)/([^/]+)$"


def batch_directories(listing: DataFrame) -> DataFrame:
    """The batch names of a root listing: its folders, names kept exactly."""
    return listing.filter(F.col("is_dir")).select(F.col("entry_name").alias("batch_name")).distinct()


def select_batches(files: DataFrame, listing: DataFrame, batch: str | None = None) -> DataFrame:
    """The files of every batch folder, or of one named batch, tagged by batch.

    Files directly in the root are ignored, whatever their names; a file counts
    only if its folder is a folder of the root listing.  Every other file
    column (``body``, ``modified_at``) is kept.
    """
    if batch is not None:
        # Pushed down to the scan as a prefix filter on the path.
        files = files.filter(F.col("path").startswith(batch + "/"))
    tagged = files.filter(F.col("path").rlike(_BATCH_FILE_PATTERN)).select(
        "path",
        F.regexp_extract("path", _BATCH_FILE_PATTERN, 1).alias("batch_name"),
        F.regexp_extract("path", _BATCH_FILE_PATTERN, 2).alias("file_name"),
        *[c for c in files.columns if c != "path"],
    )
    if batch is not None:
        tagged = tagged.filter(F.col("batch_name") == F.lit(batch))
    return tagged.join(batch_directories(listing), "batch_name", "left_semi")


# Only these top-level fields of a bundle are read.  Each entry becomes its
# own VARIANT, so a bundle larger than one VARIANT can hold still parses.
BUNDLE_SCHEMA = f"struct<type: variant, entry: array<variant>, {BROKEN}: string>"


def parse_bundles(batch_files: DataFrame) -> DataFrame:
    """Adds ``is_document`` (the body is exactly one JSON document) and
    ``bundle`` (``type`` and ``entry`` of the parsed body; NULL when the body
    is not a document).  A non-array ``entry`` reads as NULL.

    One strict parse gives both; only a text that doesn't fit a bundle's schema
    is looked at again, to tell other JSON from no JSON."""
    parsed = batch_files.withColumn("bundle", F.from_json("body", BUNDLE_SCHEMA, STRICT))
    fits = F.col("bundle").isNotNull() & F.col(f"bundle.{BROKEN}").isNull()
    is_document = F.when(fits, F.coalesce(is_single_value("body"), F.lit(False))).otherwise(is_json_document("body"))
    return parsed.withColumn("is_document", is_document).withColumn("bundle", F.when(F.col("is_document"), F.col("bundle")))


def describe_bundles(parsed: DataFrame) -> DataFrame:
    """One row per parseable file: its bundle type, number of entries and how
    many entries hold a ``resource`` object."""
    entries = F.col("bundle.entry")
    holds_resource = F.transform(entries, lambda e: is_object(F.try_variant_get(e, "$.resource", "variant")))
    return parsed.filter("is_document").select(
        "path",
        "batch_name",
        get_text("bundle.type").alias("bundle_type"),
        F.coalesce(F.size(entries), F.lit(0)).cast("long").alias("entries"),
        F.coalesce(
            F.aggregate(holds_resource, F.lit(0).cast("long"), lambda acc, x: acc + x.cast("long")), F.lit(0)
        ).cast("long").alias("resources"),
    )


def _bad_file_counts(parsed: DataFrame) -> DataFrame:
    """Per batch: files that are not one JSON document and the lowest such
    path.  The check runs inside a partial aggregate (one row per batch per
    task), so it is evaluated where the files are, never pushed into a scan
    filter ahead of any redistribution."""
    bad = ~F.col("is_document")
    return parsed.groupBy("batch_name").agg(
        F.count_if(bad).alias("bad_files"), F.min(F.when(bad, F.col("path"))).alias("first_bad_path")
    )


def malformed_batches(parsed: DataFrame) -> DataFrame:
    """Batches holding at least one file that is not one JSON document, with
    how many such files and the lowest such path."""
    return _bad_file_counts(parsed).filter(F.col("bad_files") > 0)


def without_failed_batches(parsed: DataFrame) -> DataFrame:
    """Drops every file of a batch that holds a malformed file: such a batch
    fails as a whole and contributes nothing."""
    bad = malformed_batches(parsed).select("batch_name")
    return parsed.join(bad, "batch_name", "left_anti")


def _entry_item(resource: Column) -> Column:
    """An entry's resource as ``struct(resource, resource_type, id)``: the
    resource when it is an object, its ``resourceType`` as text and its ``id`` as
    a VARIANT (so that the id's JSON type can be checked)."""
    head = object_head(resource, "resourceType", "id")
    return F.struct(
        F.when(head.isNotNull(), resource).alias("resource"),
        variant_to_text(head["resourceType"]).alias("resource_type"),
        head["id"].alias("id_value"),
    )


def explode_entries(parsed: DataFrame) -> DataFrame:
    """One row per element of ``entry`` of every parsed bundle, with its 0-based
    position; a bundle without ``entry`` (or not a document) gives no rows.

    Each entry is described inside one array transform and then exploded
    with the outer generator followed by a filter on the position: the parse
    of the bundle is then evaluated once per file, after any spreading
    exchange, instead of being copied into filters that Spark would infer
    for a plain explode and push down to the scan."""
    resources = F.transform(F.col("bundle.entry"), lambda e: F.try_variant_get(e, "$.resource", "variant"))
    items = F.transform(resources, _entry_item)
    keep = [c for c in parsed.columns if c not in ("bundle", "body", "is_document")]
    exploded = parsed.select(*keep, F.posexplode_outer(items).alias("position", "item"))
    return exploded.filter(F.col("position").isNotNull()).select(
        *keep,
        F.col("position").cast("int").alias("position"),
        F.col("item.resource").alias("resource"),
        F.col("item.resource_type").alias("resource_type"),
        F.col("item.id_value").alias("id_value"),
    )


def has_id(id_value: Column | str = "id_value") -> Column:
    """True when an entry's ``id`` is a non-empty JSON string."""
    v = F.col(id_value) if isinstance(id_value, str) else id_value
    return F.coalesce((F.schema_of_variant(v) == "STRING") & (variant_to_text(v) != ""), F.lit(False))


def filter_resources(entries: DataFrame, types: tuple[str, ...] = KEPT_RESOURCE_TYPES) -> DataFrame:
    """Keeps entries whose resource type is one of ``types`` (exact case) and
    whose id is a non-empty string; adds ``resource_id`` and ``kind``."""
    kept = entries.filter(F.col("resource_type").isin(list(types)) & has_id())
    return kept.select(
        *[c for c in entries.columns if c != "id_value"],
        variant_to_text("id_value").alias("resource_id"),
        resource_kind("resource_type").alias("kind"),
    )


def kept_entries(files: DataFrame, listing: DataFrame, batch: str | None = None,
                 types: tuple[str, ...] = KEPT_RESOURCE_TYPES) -> DataFrame:
    """Kept entries (Patients and Conditions) of every batch that does not fail:
    ``path, position, batch_name, resource_type, resource_id, kind, resource``
    plus the other file columns.  Copies across files and batches all stay."""
    parsed = parse_bundles(select_batches(files, listing, batch))
    return filter_resources(explode_entries(without_failed_batches(parsed)), types)

