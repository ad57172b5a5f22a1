"""Job entry points: one function per job, taking ``(spark, source_dir)``.

``source_dir`` is a snapshot folder of input tables (see
``clinlake.sources.tables``).  Every job reads whole tables and returns a
DataFrame; jobs that store tables write them under a fresh folder inside the
session's shared work folder (``spark.checkpoint.dir``).
Reports that depend on the run date use ``REPORT_DATE`` so that they can be
reproduced; pass another ``as_of`` to move it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.codes import ENCOUNTER, KEPT_RESOURCE_TYPES
from clinlake.session import configure, new_work_dir
from clinlake.sources import tables as src
from clinlake.operators import bundles, landing, ledger, quality
from clinlake.operators.aggregates import sort_by, sort_within
from clinlake.plans import analytics, diagnostics, epidemiology, marts, models, raw, warehouse
from clinlake.plans import ingest as ingest_plan
from clinlake.plans import refresh as refresh_plan

log = logging.getLogger(__name__)

# Run date pinned for reproducible age and activity reports.
REPORT_DATE = "2026-01-01"


def _files(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    files = src.spread(src.read_input(spark, source_dir, src.BUNDLE_FILES))
    return files, src.read_input(spark, source_dir, src.ROOT_LISTING)


def _landed_objects(spark: SparkSession, source_dir: str) -> DataFrame:
    return src.spread(src.read_input(spark, source_dir, src.LANDED_OBJECTS))


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Writes a DataFrame to a fresh folder in the shared work folder and reads
    it back: the lineage is cut, so a lost executor never forces the work
    before it to run again, and later steps read it instead of recomputing."""
    path = new_work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def landed_resources(spark: SparkSession, source_dir: str, batch: str | None = None,
                     types: tuple[str, ...] = KEPT_RESOURCE_TYPES) -> DataFrame:
    """The landed objects of every kept resource of every non-failing batch,
    stored once in the shared work folder and read back with each body parsed
    as ``resource``.  Reports share this; ``land_resources`` runs the full
    landing stage with a ledger."""
    files, listing = _files(spark, source_dir)
    entries = bundles.kept_entries(files, listing, batch, types)
    stored = materialize(spark, landing.land_resources(entries).drop("resource"), "landed")
    # Bodies are canonical JSON written by landing, so they always parse.
    return stored.withColumn("resource", F.parse_json("body")).withColumn("readable", F.lit(True))


def warehouse_tables(spark: SparkSession, source_dir: str, as_of: str | None = REPORT_DATE) -> dict[str, DataFrame]:
    """The ten models of a full refresh over every batch, plus the raw rows with
    the columns that staging reads, and ``conditions_by_batch`` (condition
    occurrences carrying the batch that landed them)."""
    landed = landed_resources(spark, source_dir)
    raws = {raw.RAW_TABLES[k]: raw.raw_table(landed, k, raw.staged_columns(k)) for k in raw.KINDS}
    concept = src.read_input(spark, source_dir, src.CONCEPT_SEED)
    tables = warehouse.model_tables(raws["raw_patients"], raws["raw_conditions"], concept, as_of)
    tables["conditions_by_batch"] = models.omop_condition_occurrence(
        models.stg_conditions(raws["raw_conditions"], keep=("batch_name",)), keep=("batch_name",)
    )
    return tables


def whole_raw_tables(spark: SparkSession, source_dir: str) -> tuple[dict[str, DataFrame], dict[str, list]]:
    """Both raw tables with every column that any batch supplies, and the columns."""
    landed = landed_resources(spark, source_dir)
    columns = raw.raw_columns(landed)
    tables = {raw.RAW_TABLES[k]: raw.raw_table(landed, k, columns[k]) for k in raw.KINDS}
    return tables, {raw.RAW_TABLES[k]: columns[k] for k in raw.KINDS}


# ---- sources and bundles -------------------------------------------------

def select_batches(spark: SparkSession, source_dir: str, batch: str | None = None) -> DataFrame:
    """Input files of every batch folder (or one), tagged by batch."""
    files, listing = _files(spark, source_dir)
    return bundles.select_batches(files, listing, batch).select("path", "batch_name", "file_name")


def read_bundles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each parseable batch file described: bundle type, entries, resources."""
    files, listing = _files(spark, source_dir)
    return bundles.describe_bundles(bundles.parse_bundles(bundles.select_batches(files, listing)))


def malformed_bundles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batches holding files that are not one JSON document."""
    files, listing = _files(spark, source_dir)
    return bundles.malformed_batches(bundles.parse_bundles(bundles.select_batches(files, listing)))


def bundle_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept Patient and Condition entries of non-failing batches, copies kept."""
    files, listing = _files(spark, source_dir)
    return bundles.kept_entries(files, listing).select("path", "position", "batch_name", "resource_type", "resource_id")


def land_resources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every batch into a fresh landing zone, partitioned by kind and
    batch and marked in a fresh ledger; returns the landed objects, one per
    batch, kind and id."""
    files, listing = _files(spark, source_dir)
    store = _fresh_store(spark, "landing")
    store.ledger.create()
    ingest_plan.land_stage(store, files, listing, bundles.batch_directories(listing), "landing")
    return store.read_landing().select("object_key", "batch_name", "kind", "resource_id", "body")


def read_landed(spark: SparkSession, source_dir: str, batch: str | None = None, kind: str | None = None) -> DataFrame:
    """The landing zone read back, each object with batch, kind and readability."""
    configure(spark)
    objects = landing.landed_view(_landed_objects(spark, source_dir))
    if batch is not None:
        objects = objects.filter(F.col("batch_name") == batch)
    if kind is not None:
        objects = objects.filter(F.col("kind") == kind)
    return objects.select("object_key", "batch_name", "kind", "readable", "resource_type", "resource_id")


# ---- models --------------------------------------------------------------

def raw_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw patient rows of a fresh ingest of every batch."""
    return whole_raw_tables(spark, source_dir)[0]["raw_patients"]


def raw_conditions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw condition rows of a fresh ingest of every batch."""
    return whole_raw_tables(spark, source_dir)[0]["raw_conditions"]


#: How the sorted marts are read back.
_MODEL_ORDER = {
    "mart_condition_summary": lambda df: sort_by(df, "count", True, ("snomed_code", "concept_name")),
    "mart_condition_prevalence": lambda df: sort_by(df, "patient_count", True, ("snomed_code", "concept_name")),
    "mart_condition_by_gender": lambda df: sort_within(df, "gender", "count", ("snomed_code", "concept_name")),
    "mart_patient_age_distribution": lambda df: sort_by(df, "age", False),
}


def _stored_model(name: str, model: DataFrame, path: str | None) -> DataFrame:
    path = path or f"{new_work_dir(model.sparkSession, 'model')}/{name}"
    warehouse.write_table(model, path)
    stored = model.sparkSession.read.schema(model.schema).parquet(path)
    return _MODEL_ORDER.get(name, lambda df: df)(stored)


def _model(name: str):
    def job(spark: SparkSession, source_dir: str, as_of: str | None = REPORT_DATE, path: str | None = None) -> DataFrame:
        return _stored_model(name, warehouse_tables(spark, source_dir, as_of)[name], path)

    job.__name__ = name
    job.__doc__ = f"""The ``{name}`` model of a full refresh over every batch.

    The table at ``path`` (by default a new one in the work folder) is replaced,
    and the stored rows are returned."""
    return job


def stg_patients(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Staged patients of a full refresh over every batch.

    The table at ``path`` (by default a new one in the work folder) is replaced,
    and the stored rows are returned.  Birth dates that aren't full dates are
    counted while it is written; the log has their number."""
    watched, partial = warehouse.watch_birth_dates(warehouse_tables(spark, source_dir)["raw_patients"])
    stored = _stored_model("stg_patients", models.stg_patients(watched), path)
    warehouse.log_partial_birth_dates(partial)
    return stored


stg_conditions = _model("stg_conditions")
omop_person = _model("omop_person")
omop_condition_occurrence = _model("omop_condition_occurrence")
mart_condition_summary = _model("mart_condition_summary")
mart_condition_prevalence = _model("mart_condition_prevalence")
mart_condition_by_gender = _model("mart_condition_by_gender")
mart_patient_demographics = _model("mart_patient_demographics")
mart_patient_age_distribution = _model("mart_patient_age_distribution")


def omop_concept(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """The vocabulary with typed validity dates, stored at ``path`` and read back."""
    configure(spark)
    return _stored_model("omop_concept", models.omop_concept(src.read_input(spark, source_dir, src.CONCEPT_SEED)), path)


def omop_condition_occurrence_clinical_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Condition occurrences with the status read from the clinical-status coding."""
    t = warehouse_tables(spark, source_dir)
    return models.omop_condition_occurrence(t["stg_conditions"], models.STATUS_FROM_CLINICAL_STATUS)


def mart_condition_prevalence_snomed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Condition prevalence joined to SNOMED concepts only."""
    t = warehouse_tables(spark, source_dir)
    return marts.mart_condition_prevalence_snomed(t["omop_condition_occurrence"], t["omop_concept"])


def map_condition_concepts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The standard vocabulary concept of every condition, 0 if none."""
    t = warehouse_tables(spark, source_dir)
    return models.map_condition_concepts(t["stg_conditions"], t["omop_concept"])


def omop_visit_occurrence(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Visits from Encounter resources with the conditions diagnosed in them.

    Encounters are landed together with the other kinds, from one parse of each
    bundle; the table at ``path`` (by default a new one) is replaced."""
    landed = landed_resources(spark, source_dir, types=(*KEPT_RESOURCE_TYPES, ENCOUNTER))
    conditions = raw.raw_table(landed, "condition", raw.staged_columns("condition"))
    visits = models.omop_visit_occurrence(landed.filter(F.col("kind") == "encounter"), models.stg_conditions(conditions))
    return _stored_model("omop_visit_occurrence", visits, path)


# ---- reports over the models ----------------------------------------------

def gender_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons per original gender text with its concept."""
    return analytics.gender_distribution(warehouse_tables(spark, source_dir)["omop_person"])


def condition_prevalence_by_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients and occurrences per provider batch and code."""
    return analytics.condition_prevalence_by_batch(warehouse_tables(spark, source_dir)["conditions_by_batch"])


def condition_prevalence_by_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients and occurrences per age at onset and code."""
    t = warehouse_tables(spark, source_dir)
    return analytics.condition_prevalence_by_age(t["omop_condition_occurrence"], t["omop_person"])


def condition_counts_by_onset_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly trend of new conditions per code."""
    return analytics.condition_counts_by_onset_year(warehouse_tables(spark, source_dir)["omop_condition_occurrence"])


def patient_condition_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient: conditions, distinct codes, first and last onset, ended."""
    return analytics.patient_condition_profile(warehouse_tables(spark, source_dir)["omop_condition_occurrence"])


def condition_duration_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per code: ended occurrences and their durations in days."""
    return analytics.condition_duration_stats(warehouse_tables(spark, source_dir)["omop_condition_occurrence"])


def active_conditions_as_of(spark: SparkSession, source_dir: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Conditions open on ``as_of`` per code."""
    return analytics.active_conditions_as_of(warehouse_tables(spark, source_dir)["omop_condition_occurrence"], as_of)


def top_conditions_per_age(spark: SparkSession, source_dir: str, as_of: str = REPORT_DATE) -> DataFrame:
    """The five most frequent codes per current age."""
    t = warehouse_tables(spark, source_dir, as_of)
    return analytics.top_conditions_per_age(t["omop_condition_occurrence"], t["omop_person"], as_of)


def condition_recording_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of days between onset and recording."""
    return analytics.condition_recording_lag(warehouse_tables(spark, source_dir)["stg_conditions"])


def status_source_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conditions by status read from the code against the clinical status."""
    return analytics.status_source_comparison(warehouse_tables(spark, source_dir)["stg_conditions"])


def unmapped_condition_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diagnosis codes no concept carries."""
    t = warehouse_tables(spark, source_dir)
    return analytics.unmapped_condition_codes(t["omop_condition_occurrence"], t["omop_concept"])


def concept_code_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Concept codes held by several vocabulary rows."""
    return analytics.concept_code_collisions(omop_concept(spark, source_dir))


def condition_eras(spark: SparkSession, source_dir: str, gap_days: int = epidemiology.ERA_GAP_DAYS) -> DataFrame:
    """Continuous eras of each patient's diagnoses."""
    return epidemiology.condition_eras(warehouse_tables(spark, source_dir)["omop_condition_occurrence"], gap_days)


def condition_incidence_by_age(spark: SparkSession, source_dir: str, as_of: str = REPORT_DATE) -> DataFrame:
    """New patients per code and age against those still at risk."""
    t = warehouse_tables(spark, source_dir, as_of)
    return epidemiology.condition_incidence_by_age(t["omop_condition_occurrence"], t["omop_person"], as_of)


def condition_comorbidity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of codes that occur in the same patients, with their lift."""
    return epidemiology.condition_comorbidity(warehouse_tables(spark, source_dir)["omop_condition_occurrence"])


def approx_patients_per_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct patients per code."""
    return analytics.approx_patients_per_code(warehouse_tables(spark, source_dir)["omop_condition_occurrence"])


def approx_distinct_patients_by_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct patients with conditions per batch."""
    return analytics.approx_distinct_patients_by_batch(warehouse_tables(spark, source_dir)["conditions_by_batch"])


def approx_age_quantiles(spark: SparkSession, source_dir: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Approximate age quantiles of persons."""
    return analytics.approx_age_quantiles(warehouse_tables(spark, source_dir, as_of)["omop_person"], as_of)


# ---- validation and drift --------------------------------------------------

def cross_batch_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients landed by several batches and whether the copies agree."""
    return diagnostics.cross_batch_patients(landed_resources(spark, source_dir))


def batch_load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch folder: files, bad files, landed resources and orphans."""
    files, listing = _files(spark, source_dir)
    parsed = bundles.parse_bundles(bundles.select_batches(files, listing))
    return diagnostics.batch_load_summary(parsed, landed_resources(spark, source_dir), listing)


def unparseable_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date fields that are present but not full dates or timestamps.  Their
    counts per batch and field are written next to the run as a table."""
    bad = diagnostics.unparseable_dates(landed_resources(spark, source_dir))
    counts_path = new_work_dir(spark, "unparseable-date-counts")
    diagnostics.unparseable_date_counts(bad).write.parquet(counts_path)
    log.info("unparseable date counts per batch and field: %s", counts_path)
    return bad


def timezone_shifted_onsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Onsets that fall on another calendar day in UTC."""
    return diagnostics.timezone_shifted_onsets(landed_resources(spark, source_dir))


def resource_type_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries per batch and resource type, with ids and kept counts."""
    files, listing = _files(spark, source_dir)
    entries = bundles.explode_entries(bundles.parse_bundles(bundles.select_batches(files, listing)))
    return diagnostics.resource_type_profile(entries)


def duplicate_resources_in_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resources occurring more than once within one batch."""
    files, listing = _files(spark, source_dir)
    return diagnostics.duplicate_resources_in_batch(bundles.kept_entries(files, listing))


def raw_column_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every flattened raw column, whether it holds JSON and how many batches supply it."""
    tables, columns = whole_raw_tables(spark, source_dir)
    return diagnostics.raw_column_catalog(columns, diagnostics.batch_field_presence(tables))


def batch_field_presence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch, raw table and column: rows carrying a value."""
    return diagnostics.batch_field_presence(whole_raw_tables(spark, source_dir)[0])


# ---- quality ---------------------------------------------------------------

# Models the data tests scan several times (not-null, unique, accepted values
# and the relationship between them); the others are scanned once.
REPEATEDLY_CHECKED = ("omop_person", "omop_condition_occurrence")


def checked_models(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The tested models.  Those scanned several times are written once
    (concurrently) to the shared work folder, because reading stored columns
    is far cheaper than deriving them from the landed JSON for every check."""
    t = warehouse_tables(spark, source_dir)
    work = new_work_dir(spark, "checked-models")
    warehouse.run_concurrently(
        [lambda n=n: warehouse.write_table(t[n], f"{work}/{n}") for n in REPEATEDLY_CHECKED]
    )
    out = {n: t[n] for n in ("stg_patients", "stg_conditions", "omop_concept")}
    out.update({n: spark.read.parquet(f"{work}/{n}") for n in REPEATEDLY_CHECKED})
    return out


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure count of each of the 24 declared data tests."""
    return quality.quality_report(checked_models(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking a declared not-null test, one per row and column."""
    return quality.not_null_failures(checked_models(spark, source_dir))


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values held by several rows of a keyed OMOP table."""
    return quality.duplicate_keys(checked_models(spark, source_dir))


def unaccepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Concept ids outside their accepted lists."""
    return quality.unaccepted_values(warehouse_tables(spark, source_dir))


def orphan_conditions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Condition occurrences whose person does not exist."""
    t = warehouse_tables(spark, source_dir)
    return quality.orphan_conditions(t["omop_condition_occurrence"], t["omop_person"])


# ---- batch ledger ------------------------------------------------------------

def _seeded_ledger(spark: SparkSession, source_dir: str) -> ledger.Ledger:
    """A ledger store created from the snapshot's ledger table."""
    configure(spark)
    store = ledger.Ledger(spark, new_work_dir(spark, "ledger"))
    return store.create(src.read_input(spark, source_dir, src.BATCH_TRACKING))


def batch_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every known batch, defaulting to not done."""
    state = _seeded_ledger(spark, source_dir).state()
    return ledger.batch_ledger(state, src.read_input(spark, source_dir, src.ROOT_LISTING))


def pending_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batches still to be landed and still to be loaded."""
    state = _seeded_ledger(spark, source_dir).state()
    return ledger.pending_batches(state, src.read_input(spark, source_dir, src.ROOT_LISTING))


# Mark applied by ``mark_batches`` unless told otherwise.
DEFAULT_MARK_STAGE = ledger.LANDED
DEFAULT_MARK_TIME = "2027-01-01 00:00:00"


def mark_batches(spark: SparkSession, source_dir: str, batches: list[str] | None = None,
                 stage: str = DEFAULT_MARK_STAGE, at: str = DEFAULT_MARK_TIME) -> DataFrame:
    """Mark one stage of a set of batches (default: every root folder) and
    return the whole persisted ledger after the mark."""
    store = _seeded_ledger(spark, source_dir)
    listing = src.read_input(spark, source_dir, src.ROOT_LISTING)
    chosen = bundles.batch_directories(listing)
    if batches is not None:
        chosen = chosen.filter(F.col("batch_name").isin(batches))
    store.mark(chosen, stage, F.lit(at).cast("timestamp_ntz"))
    return store.state()


def late_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files changed after their batch was landed."""
    files, listing = _files(spark, source_dir)
    state = _seeded_ledger(spark, source_dir).state()
    return diagnostics.late_files(bundles.select_batches(files, listing), state)


def landing_zone_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys of landed batches that differ between source files and landing zone."""
    files, listing = _files(spark, source_dir)
    state = _seeded_ledger(spark, source_dir).state()
    checked = state.filter(F.col("landed")).select("batch_name", "landed_at").join(
        bundles.batch_directories(listing), "batch_name", "left_semi"
    )
    batch_files = bundles.select_batches(files, listing).join(checked, "batch_name").filter(
        F.col("landed_at").isNull() | (F.col("modified_at") <= F.col("landed_at"))
    ).drop("landed_at")
    expected = landing.land_resources(
        bundles.filter_resources(bundles.explode_entries(bundles.without_failed_batches(bundles.parse_bundles(batch_files))))
    )
    actual = landing.landed_view(_landed_objects(spark, source_dir)).join(
        checked.select("batch_name"), "batch_name", "left_semi"
    )
    return diagnostics.landing_zone_reconcile(expected, actual)


# ---- ingest and warehouse runs -------------------------------------------------

def _fresh_store(spark: SparkSession, name: str) -> ingest_plan.Store:
    configure(spark)
    return ingest_plan.Store(spark, new_work_dir(spark, name))


def _resumed_store(spark: SparkSession, source_dir: str, name: str) -> ingest_plan.Store:
    """A store holding the snapshot's landing zone and ledger."""
    store = _fresh_store(spark, name)
    store.seed_landing(_landed_objects(spark, source_dir))
    store.ledger.create(src.read_input(spark, source_dir, src.BATCH_TRACKING))
    return store


def ingest_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fresh gated ingest of every batch: land, load, mark."""
    files, listing = _files(spark, source_dir)
    store = _fresh_store(spark, "ingest")
    report = ingest_plan.ingest(store, files, listing)
    return report.select("batch_name", "landed", "loaded", "patient_rows", "condition_rows")


def resume_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest resumed from the snapshot's landing zone and ledger."""
    files, listing = _files(spark, source_dir)
    store = _resumed_store(spark, source_dir, "resume")
    return ingest_plan.ingest(store, files, listing)


def refresh_changed_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed batches with files added or changed since, brought up to date in
    the snapshot's landing zone, raw tables and ledger; what changed in each."""
    files, listing = _files(spark, source_dir)
    return refresh_plan.refresh(_resumed_store(spark, source_dir, "refresh"), files, listing)


def reingest_single_batch(spark: SparkSession, source_dir: str, batch: str | None = None) -> DataFrame:
    """Resumed ingest of one named batch only.  Without a name, the first
    batch folder in binary order is used."""
    files, listing = _files(spark, source_dir)
    if batch is None:
        first = bundles.batch_directories(listing).agg(F.min("batch_name")).first()
        batch = first[0] if first else ""
    store = _resumed_store(spark, source_dir, "reingest")
    return ingest_plan.ingest(store, files, listing, batch=batch)


def load_landed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every landed object of the snapshot into raw tables (ledger
    ignored) and report objects, skips and rows per batch and kind."""
    store = _fresh_store(spark, "load")
    store.seed_landing(_landed_objects(spark, source_dir))
    batches = store.read_landing().select("batch_name").distinct()
    ingest_plan.load_stage(store, batches)
    view = landing.landed_view(store.read_landing().drop("resource_id"))
    return view.groupBy("batch_name", "kind").agg(
        F.count(F.lit(1)).alias("objects"),
        F.count(F.when(~F.col("readable"), F.lit(1))).alias("skipped"),
        F.count(F.when(F.col("readable"), F.lit(1))).alias("rows"),
    )


def _built_store(spark: SparkSession, source_dir: str, as_of: str | None, name: str):
    files, listing = _files(spark, source_dir)
    store = _fresh_store(spark, name)
    concept_path = store.model_path("concept")
    warehouse.write_table(src.read_input(spark, source_dir, src.CONCEPT_SEED), concept_path)
    ingest_plan.ingest(store, files, listing)
    paths = warehouse.transform(store, spark.read.parquet(concept_path), as_of)
    return store, paths


def build_warehouse(spark: SparkSession, source_dir: str, as_of: str | None = REPORT_DATE) -> DataFrame:
    """Full refresh: vocabulary, ingest of every batch, the ten models written;
    rows per written table."""
    store, paths = _built_store(spark, source_dir, as_of, "warehouse")
    counts = warehouse.table_counts(spark, paths)
    for table in raw.RAW_TABLES.values():
        rows = store.read_raw(table)
        # No batch held such a resource: the table is empty and has no files.
        rows = spark.range(0) if rows is None else rows
        counts = counts.unionByName(rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table_name"), "rows"))
    return counts


def transform_models(spark: SparkSession, source_dir: str, as_of: str | None = REPORT_DATE) -> DataFrame:
    """The scheduled model run: the ten tables rebuilt from the raw tables in
    dependency order; rows per table."""
    store, paths = _built_store(spark, source_dir, as_of, "transform")
    return warehouse.table_counts(spark, paths)


def publish_tables(spark: SparkSession, source_dir: str, as_of: str | None = REPORT_DATE) -> DataFrame:
    """Copy the ten modelled tables to a warehouse target; rows written per table."""
    store, paths = _built_store(spark, source_dir, as_of, "publish")
    tables = {name: spark.read.parquet(path) for name, path in paths.items()}
    return warehouse.publish_tables(tables, f"{store.root}/published")


def incremental_build(spark: SparkSession, source_dir: str, as_of: str | None = REPORT_DATE) -> DataFrame:
    """Stored keyed models built from the batches the ledger marks loaded, then
    an insert-only run over every batch; per model the stored, inserted and
    total row counts."""
    configure(spark)
    files, listing = _files(spark, source_dir)
    work = new_work_dir(spark, "incremental")
    concept = src.read_input(spark, source_dir, src.CONCEPT_SEED)
    loaded = src.read_input(spark, source_dir, src.BATCH_TRACKING).filter(F.col("loaded")).select("batch_name")

    def inputs_for(entries: DataFrame, name: str) -> dict[str, DataFrame]:
        objects = materialize(spark, landing.land_resources(entries), name)
        cols = raw.raw_columns(objects)
        out = {raw.RAW_TABLES[k]: raw.raw_table(objects, k, cols[k]) for k in raw.KINDS}
        out["concept"] = concept
        return out

    all_entries = bundles.kept_entries(files, listing)
    before = inputs_for(all_entries.join(loaded, "batch_name", "left_semi"), "incremental-before")
    paths = {name: f"{work}/{name}" for name in warehouse.MODEL_KEYS}
    stored = {}
    for name in warehouse.MODEL_ORDER:
        if name in warehouse.MODEL_KEYS:
            warehouse.write_table(warehouse.build_model(name, before, as_of), paths[name])
            before[name] = spark.read.parquet(paths[name])
            stored[name] = before[name]
    stored_counts = {name: stored[name].count() for name in stored}
    after = inputs_for(all_entries, "incremental-after")
    added = warehouse.incremental_update(stored, after, as_of, paths)
    out = None
    for name, (added_path, _) in added.items():
        part = spark.read.parquet(added_path).agg(F.count(F.lit(1)).alias("inserted_rows")).select(
            F.lit(name).alias("model"),
            F.lit(stored_counts[name]).cast("long").alias("stored_rows"),
            F.col("inserted_rows").cast("long"),
            (F.lit(stored_counts[name]) + F.col("inserted_rows")).cast("long").alias("total_rows"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def patient_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient records linked across providers by shared ids and identifiers."""
    from clinlake.plans.identity import identity_clusters

    landed = landed_resources(spark, source_dir)
    patients = landed.filter(F.col("kind") == "patient").select("batch_name", "resource_id", "resource")
    work = new_work_dir(spark, "identity")

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    return identity_clusters(patients, save)


def patients_without_conditions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons no condition occurrence refers to."""
    t = warehouse_tables(spark, source_dir)
    return analytics.patients_without_conditions(t["omop_person"], t["omop_condition_occurrence"])


def first_condition_per_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each patient's earliest recorded condition."""
    return analytics.first_condition_per_patient(warehouse_tables(spark, source_dir)["omop_condition_occurrence"])
