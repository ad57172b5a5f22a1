"""Validation and drift reports over source files, landing and raw tables.

They answer the operational questions of a resumable ingest: which batches
will fail, what the bundles carry, which copies landing kept, which dates
will turn NULL, how the raw schema drifts by batch, and whether the landing
zone still matches the source files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.functions.codes import KEPT_RESOURCE_TYPES, strip_reference
from clinlake.functions.dates import is_full_date, is_full_timestamp, parse_local_timestamp, utc_offset_minutes
from clinlake.functions.json import get_text, get_variant, variant_to_text
from clinlake.operators.bundles import batch_directories, has_id
from clinlake.operators.flatten import FlatColumn, field_presence
from clinlake.functions.json import get_string

log = logging.getLogger(__name__)


def content_hash(body) -> F.Column:
    """A fixed-size fingerprint of canonical JSON text, so that comparing
    copies needs only min and max of a short value per group."""
    return F.sha2(body, 256)


def cross_batch_patients(landed: DataFrame) -> DataFrame:
    """Patient ids landed by two or more batches and whether the copies agree."""
    patients = landed.filter(F.col("kind") == "patient")
    h = content_hash(F.col("body"))
    return (
        patients.groupBy("resource_id")
        .agg(
            F.count_distinct("batch_name").alias("batches"),
            F.array_sort(F.collect_set("batch_name")).alias("batch_names"),
            (F.min(h) == F.max(h)).alias("same_content"),
        )
        .filter(F.col("batches") >= 2)
    )


def batch_load_summary(parsed_files: DataFrame, landed: DataFrame, listing: DataFrame) -> DataFrame:
    """Per batch folder: files, bad files, landed patients and conditions,
    conditions whose patient is landed nowhere, and the file time range."""
    files = parsed_files.groupBy("batch_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(~F.col("is_document"), F.lit(1))).alias("bad_files"),
        F.min("modified_at").alias("first_modified"),
        F.max("modified_at").alias("last_modified"),
    )
    patient_ids = landed.filter(F.col("kind") == "patient").select(F.col("resource_id").alias("_pid")).distinct()
    conditions = landed.filter(F.col("kind") == "condition").select(
        "batch_name", strip_reference(get_text("resource", "subject", "reference")).alias("_subject")
    )
    orphans = (
        conditions.join(patient_ids, F.col("_subject") == F.col("_pid"), "left_anti")
        .groupBy("batch_name")
        .agg(F.count(F.lit(1)).alias("orphan_conditions"))
    )
    counts = landed.groupBy("batch_name").agg(
        F.count(F.when(F.col("kind") == "patient", F.lit(1))).alias("patients"),
        F.count(F.when(F.col("kind") == "condition", F.lit(1))).alias("conditions"),
    )
    zero = F.lit(0).cast("long")
    return (
        batch_directories(listing)
        .join(files, "batch_name", "left")
        .join(counts, "batch_name", "left")
        .join(orphans, "batch_name", "left")
        .select(
            "batch_name",
            F.coalesce("files", zero).alias("files"),
            F.coalesce("bad_files", zero).alias("bad_files"),
            F.coalesce("patients", zero).alias("patients"),
            F.coalesce("conditions", zero).alias("conditions"),
            F.coalesce("orphan_conditions", zero).alias("orphan_conditions"),
            "first_modified",
            "last_modified",
        )
    )


# Date fields checked per resource type, and whether a time is allowed.
CHECKED_DATE_FIELDS = (
    ("patient", "birthDate", False),
    ("condition", "onsetDateTime", True),
    ("condition", "recordedDate", True),
    ("condition", "abatementDateTime", True),
)


def unparseable_dates(landed: DataFrame) -> DataFrame:
    """Date fields present in landed resources that are not full dates or
    timestamps, and so turn NULL in staging; the value is reported as given
    (non-text values as JSON text)."""
    checks = []
    for kind, field, with_time in CHECKED_DATE_FIELDS:
        value = get_variant("resource", field)
        text = variant_to_text(value)
        valid = is_full_timestamp(get_string("resource", field)) if with_time else is_full_date(get_string("resource", field))
        checks.append(
            F.when(
                (F.col("kind") == kind) & value.isNotNull() & ~F.coalesce(valid, F.lit(False)),
                F.struct(F.lit(field).alias("field"), text.alias("value")),
            )
        )
    bad = landed.select("object_key", "batch_name", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("b"))
    return bad.select("object_key", "batch_name", "b.field", "b.value")


def unparseable_date_counts(bad_dates: DataFrame) -> DataFrame:
    """Counts of unparseable dates per batch and field."""
    return bad_dates.groupBy("batch_name", "field").agg(F.count(F.lit(1)).alias("values"))


def timezone_shifted_onsets(landed: DataFrame) -> DataFrame:
    """Conditions whose onset, written with a non-zero UTC offset, falls on a
    different calendar day in UTC than in local wall-clock time."""
    text = get_string("resource", "onsetDateTime")
    offset = utc_offset_minutes(text)
    local = parse_local_timestamp(text)
    explicit = text.rlike(r"[+-]\d{2}:\d{2}$") & ~text.endswith("+00:00") & text.contains("T")
    rows = landed.filter(F.col("kind") == "condition").select(
        "object_key", text.alias("onset_text"), local.alias("_local"), offset.alias("_offset"), explicit.alias("_explicit")
    )
    utc = F.col("_local") - F.make_dt_interval(F.lit(0), F.lit(0), F.col("_offset"), F.lit(0))
    return (
        rows.filter(F.col("_explicit") & F.col("_local").isNotNull())
        .select("object_key", "onset_text", F.col("_local").cast("date").alias("local_date"), utc.cast("date").alias("utc_date"))
        .filter(F.col("local_date") != F.col("utc_date"))
    )


def resource_type_profile(entries: DataFrame) -> DataFrame:
    """Entries per batch and resource type as written, with ids, kept entries
    and distinct ids (entries of every parseable bundle, failing batches too)."""
    rid = variant_to_text("id_value")
    with_id = has_id("id_value")
    return entries.groupBy("batch_name", "resource_type").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(with_id, F.lit(1))).alias("with_id"),
        F.count(F.when(with_id & F.col("resource_type").isin(list(KEPT_RESOURCE_TYPES)), F.lit(1))).alias("kept"),
        F.count_distinct(F.when(with_id, rid)).alias("distinct_ids"),
    )


def duplicate_resources_in_batch(kept: DataFrame) -> DataFrame:
    """Resources occurring more than once in one batch: copies, files, whether
    they differ, and the path of the copy landing keeps."""
    h = content_hash(F.to_json("resource"))
    return (
        kept.groupBy("batch_name", "kind", "resource_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("path").alias("files"),
            (F.min(h) != F.max(h)).alias("differing"),
            F.min("path").alias("winner_path"),
        )
        .filter(F.col("copies") >= 2)
    )


def raw_column_catalog(columns: dict[str, list[FlatColumn]], presence: DataFrame) -> DataFrame:
    """Every flattened column of the raw tables: whether it holds JSON and how
    many batches supply a non-NULL value.  ``columns`` is the discovered,
    schema-sized column list per raw table; ``presence`` the per-batch counts."""
    spark = presence.sparkSession
    rows = [(table, c.name, c.is_json) for table, cols in columns.items() for c in cols]
    catalog = spark.createDataFrame(rows, "table_name string, column_name string, is_json boolean")
    batches = presence.groupBy("table_name", "column_name").agg(F.count_distinct("batch_name").alias("batches"))
    return catalog.join(batches, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "is_json", F.coalesce("batches", F.lit(0).cast("long")).alias("batches")
    )


def batch_field_presence(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Per batch, raw table and column: rows carrying a value and rows in the batch."""
    out = None
    for name, table in raw_tables.items():
        part = field_presence(table, name)
        out = part if out is None else out.unionByName(part)
    return out


def late_files(batch_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files modified after their batch was marked landed."""
    marked = ledger.filter(F.col("landed") & F.col("landed_at").isNotNull()).select("batch_name", "landed_at", "loaded")
    return batch_files.join(marked, "batch_name").filter(F.col("modified_at") > F.col("landed_at")).select(
        "path", "batch_name", "modified_at", "landed_at", "loaded"
    )


def landing_zone_reconcile(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Keys that do not match between expected landing (from the source files)
    and the landing zone: missing, unexpected, unreadable or different.

    ``expected``: ``object_key, batch_name, body``; ``actual``: the landed
    view (``object_key, batch_name, readable, resource``)."""
    e = expected.select("object_key", F.col("batch_name").alias("_eb"), content_hash(F.col("body")).alias("_eh"))
    a = actual.select(
        "object_key",
        F.col("batch_name").alias("_ab"),
        "readable",
        content_hash(F.to_json("resource")).alias("_ah"),
    )
    j = e.join(a, "object_key", "full_outer")
    issue = (
        F.when(F.col("_ab").isNull(), F.lit("missing"))
        .when(F.col("_eb").isNull(), F.lit("unexpected"))
        .when(~F.col("readable"), F.lit("unreadable"))
        .when(F.col("_eh") != F.col("_ah"), F.lit("different"))
    )
    return j.select("object_key", F.coalesce("_eb", "_ab").alias("batch_name"), issue.alias("issue")).filter(
        F.col("issue").isNotNull()
    )
