"""The model graph: raw tables to staging, OMOP tables and marts.

``model_tables`` wires the ten models lazily in dependency order; the jobs
decide which of them to materialise and where.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from clinlake.functions.dates import parse_date
from clinlake.plans import marts, models

log = logging.getLogger(__name__)

MODEL_ORDER = (
    "stg_patients",
    "stg_conditions",
    "omop_person",
    "omop_condition_occurrence",
    "omop_concept",
    "mart_condition_summary",
    "mart_condition_prevalence",
    "mart_condition_by_gender",
    "mart_patient_demographics",
    "mart_patient_age_distribution",
)

# The key of each incrementally maintained model.
MODEL_KEYS = {
    "stg_patients": "id",
    "stg_conditions": "id",
    "omop_person": "person_id",
    "omop_condition_occurrence": "condition_occurrence_id",
    "omop_concept": "concept_id",
}


def build_model(name: str, inputs: dict[str, DataFrame], as_of: str | None) -> DataFrame:
    """One model from the tables it depends on (raw tables, the vocabulary
    seed as ``concept``, or models built before it)."""
    t = inputs
    if name == "stg_patients":
        return models.stg_patients(t["raw_patients"])
    if name == "stg_conditions":
        return models.stg_conditions(t["raw_conditions"])
    if name == "omop_person":
        return models.omop_person(t["stg_patients"])
    if name == "omop_condition_occurrence":
        return models.omop_condition_occurrence(t["stg_conditions"])
    if name == "omop_concept":
        return models.omop_concept(t["concept"])
    if name == "mart_condition_summary":
        return marts.mart_condition_summary(t["omop_condition_occurrence"], t["omop_concept"])
    if name == "mart_condition_prevalence":
        return marts.mart_condition_prevalence(t["omop_condition_occurrence"], t["omop_concept"])
    if name == "mart_condition_by_gender":
        return marts.mart_condition_by_gender(t["omop_condition_occurrence"], t["omop_concept"], t["omop_person"])
    if name == "mart_patient_demographics":
        return marts.mart_patient_demographics(t["omop_person"], as_of)
    if name == "mart_patient_age_distribution":
        return marts.mart_patient_age_distribution(t["omop_person"], as_of)
    raise KeyError(name)


def model_tables(raw_patients: DataFrame, raw_conditions: DataFrame, concept: DataFrame,
                 as_of: str | None = None) -> dict[str, DataFrame]:
    """All ten models, lazily, each built from the ones before it."""
    tables: dict[str, DataFrame] = {"raw_patients": raw_patients, "raw_conditions": raw_conditions, "concept": concept}
    for name in MODEL_ORDER:
        tables[name] = build_model(name, tables, as_of)
    return tables


# ---- materialised runs -----------------------------------------------------

def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a stored table with a model's result."""
    df.write.mode("overwrite").format(fmt).save(path)


def table_counts(spark, paths: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """One row per stored table: ``table_name`` and its row count, read from
    the stored data."""
    out = None
    for name, path in paths.items():
        reader = spark.read.format(fmt)
        if fmt == "parquet":
            reader = reader.option("mergeSchema", "true")
        part = reader.load(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows").cast("long")
        )
        out = part if out is None else out.unionByName(part)
    return out


# Models whose inputs are all built once the previous levels are; the models
# of one level are independent and are written concurrently.
MODEL_LEVELS = (
    ("stg_patients", "stg_conditions", "omop_concept"),
    ("omop_person", "omop_condition_occurrence"),
    ("mart_condition_summary", "mart_condition_prevalence", "mart_condition_by_gender",
     "mart_patient_demographics", "mart_patient_age_distribution"),
)

# Spark jobs submitted at once from one run (each from its own thread).
MODEL_THREADS = 4


def run_concurrently(tasks, threads: int = MODEL_THREADS) -> list:
    """Runs independent Spark actions from a small thread pool, so that small
    jobs overlap instead of leaving the cluster idle between them."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=threads) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def transform(store, concept: DataFrame, as_of: str | None, models: tuple[str, ...] = MODEL_ORDER) -> dict[str, str]:
    """Rebuild the models in dependency order, each read from the stored
    tables written before it; the models of one level are written
    concurrently.  A raw table that no batch has created yet reads as an
    empty table, so its staging model is empty, not an error.  Returns the
    stored path of each model."""
    spark = store.spark
    inputs: dict[str, DataFrame] = {"concept": concept}
    for table in ("raw_patients", "raw_conditions"):
        t = store.read_raw(table)
        inputs[table] = t if t is not None else spark.createDataFrame([], "batch_name string")
    paths = {}
    watched, partial = watch_birth_dates(inputs["raw_patients"])
    inputs["raw_patients"] = watched
    for level in MODEL_LEVELS:
        names = [n for n in level if n in models]
        built = {n: build_model(n, inputs, as_of) for n in names}
        run_concurrently([lambda n=n: write_table(built[n], store.model_path(n)) for n in names])
        for n in names:
            inputs[n] = spark.read.parquet(store.model_path(n))
            paths[n] = store.model_path(n)
    if "stg_patients" in paths:
        log_partial_birth_dates(partial)
    return {n: paths[n] for n in MODEL_ORDER if n in paths}


def watch_birth_dates(raw_patients: DataFrame) -> tuple[DataFrame, Observation | None]:
    """The raw patients, and what counts their birth dates that aren't full dates
    (and so are NULL in staging) while the first job reads them."""
    if "birthDate" not in raw_patients.columns:
        return raw_patients, None
    text = models.raw_column(raw_patients, "birthDate", "string")
    seen = Observation()
    return raw_patients.observe(seen, F.count_if(text.isNotNull() & parse_date(text).isNull()).alias("partial")), seen


def log_partial_birth_dates(seen: Observation | None) -> int:
    """Log and return the count, once the watched rows have been written."""
    partial = seen.get.get("partial", 0) if seen else 0
    log.info("stg_patients: %d birth dates are present but not full dates", partial)
    return partial


def publishable(df: DataFrame) -> DataFrame:
    """A table with its VARIANT columns as JSON text, for targets without a
    JSON type."""
    from pyspark.sql import types as T

    return df.select(
        *[
            F.to_json(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.VariantType) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def publish_tables(tables: dict[str, DataFrame], target: str, fmt: str = "parquet",
                   jdbc_options: dict[str, str] | None = None) -> DataFrame:
    """Copy tables to a warehouse target, replacing each whole with all its rows
    and columns; the target schema follows the data.  ``fmt='jdbc'`` writes
    ``<target>`` tables through JDBC with ``jdbc_options`` (url, driver...).
    The copies are independent and run concurrently.  Returns rows written
    per table, counted from the target."""
    spark = next(iter(tables.values())).sparkSession
    opts = dict(jdbc_options or {})

    def copy(name: str, df: DataFrame) -> None:
        data = publishable(df)
        if fmt == "jdbc":
            data.write.mode("overwrite").format("jdbc").options(**opts).option("dbtable", name).save()
        else:
            data.write.mode("overwrite").format(fmt).save(f"{target.rstrip('/')}/{name}")

    run_concurrently([lambda n=n, d=d: copy(n, d) for n, d in tables.items()])
    out = None
    for name in tables:
        if fmt == "jdbc":
            back = spark.read.format("jdbc").options(**opts).option("dbtable", name).load()
        else:
            back = spark.read.format(fmt).load(f"{target.rstrip('/')}/{name}")
        part = back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), F.col("rows").cast("long"))
        out = part if out is None else out.unionByName(part)
    return out


def incremental_update(stored: dict[str, DataFrame], fresh_inputs: dict[str, DataFrame], as_of: str | None,
                       paths: dict[str, str]) -> dict[str, tuple[str, str]]:
    """Insert-only maintenance of the keyed models.

    For each keyed model in dependency order: compute it from its updated
    inputs, keep the rows whose key the stored table lacks (NULL keys and
    keys repeated among the new rows all pass) and append them to the stored
    table.  Stored rows are never updated or deleted.  Returns, per model,
    the paths of the appended rows and of the whole table."""
    from clinlake.operators.relational import new_rows

    spark = next(iter(stored.values())).sparkSession
    inputs = dict(fresh_inputs)
    out = {}
    for name in MODEL_ORDER:
        if name not in MODEL_KEYS:
            continue
        computed = build_model(name, inputs, as_of)
        inserted = new_rows(computed, stored[name], MODEL_KEYS[name])
        added_path = paths[name] + "_inserted"
        inserted.write.mode("overwrite").parquet(added_path)
        added = spark.read.parquet(added_path)
        added.write.mode("append").parquet(paths[name])
        inputs[name] = spark.read.parquet(paths[name])
        out[name] = (added_path, paths[name])
    return out
