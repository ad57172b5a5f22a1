"""Clinical reports beyond the five standard marts.

All are aggregations over the OMOP-style tables.  Exact distinct counts use
Spark's two-phase distinct aggregation; the approximate ones use
HyperLogLog++ and Greenwald-Khanna sketches, whose partial states merge
across tasks, for very large condition sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.functions.codes import first_code, status_concept
from clinlake.functions.dates import calendar_age
from clinlake.operators.aggregates import top_k_per_group
from clinlake.operators.relational import attach_person



def _code():
    """The diagnosis code column under its report name."""
    return F.col("condition_source_value").alias("snomed_code")


def gender_distribution(persons: DataFrame) -> DataFrame:
    """Persons per original gender text with the concept it maps to."""
    return persons.groupBy("gender_source_value").agg(
        F.max("gender_concept_id").alias("gender_concept_id"), F.count(F.lit(1)).alias("persons")
    )


def condition_prevalence_by_batch(conditions: DataFrame) -> DataFrame:
    """Patients and occurrences per provider batch and code (conditions carry
    ``batch_name``); no vocabulary join."""
    return conditions.groupBy("batch_name", _code()).agg(
        F.count_distinct("person_id").alias("patient_count"), F.count(F.lit(1)).alias("total_occurrences")
    )


def condition_prevalence_by_age(conditions: DataFrame, persons: DataFrame) -> DataFrame:
    """Patients and occurrences per age at onset and code.  Every person row
    with the id joins, so a person in two batches doubles the rows."""
    joined = attach_person(conditions, persons, ("year_of_birth",))
    age = (F.year("condition_start_date") - F.col("year_of_birth")).cast("int")
    return joined.groupBy(age.alias("age_at_onset"), _code()).agg(
        F.count_distinct("person_id").alias("patient_count"), F.count(F.lit(1)).alias("total_occurrences")
    )


def condition_counts_by_onset_year(conditions: DataFrame) -> DataFrame:
    """Occurrences and patients per onset year and code, as a yearly trend."""
    out = conditions.groupBy(F.year("condition_start_date").cast("int").alias("onset_year"), _code()).agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("person_id").alias("patients")
    )
    return out.orderBy(F.col("onset_year").asc_nulls_last(), F.col("occurrences").desc(), F.col("snomed_code").asc_nulls_last())


def patient_condition_profile(conditions: DataFrame) -> DataFrame:
    """Per person id (orphans included): occurrences, distinct codes, first
    and last onset and how many have ended."""
    return (
        conditions.filter(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("condition_source_value").alias("distinct_codes"),
            F.min("condition_start_date").alias("first_onset"),
            F.max("condition_start_date").alias("last_onset"),
            F.count("condition_end_date").alias("ended"),
        )
    )


def condition_duration_stats(conditions: DataFrame) -> DataFrame:
    """Per code, over ended occurrences: count, mean and longest duration in
    days, and how many end before they start."""
    ended = conditions.filter(F.col("condition_start_date").isNotNull() & F.col("condition_end_date").isNotNull())
    days = F.datediff("condition_end_date", "condition_start_date")
    return ended.groupBy(_code()).agg(
        F.count(F.lit(1)).alias("ended"),
        F.avg(days).cast("double").alias("mean_days"),
        F.max(days).cast("int").alias("max_days"),
        F.count(F.when(days < 0, F.lit(1))).alias("negative"),
    )


def active_conditions_as_of(conditions: DataFrame, as_of: str) -> DataFrame:
    """Occurrences open on ``as_of`` (started on or before it, not ended by
    it) and their patients, per code."""
    day = F.lit(as_of).cast("date")
    open_ = (F.col("condition_start_date") <= day) & (
        F.col("condition_end_date").isNull() | (F.col("condition_end_date") > day)
    )
    return conditions.filter(open_).groupBy(_code()).agg(
        F.count(F.lit(1)).alias("active_occurrences"), F.count_distinct("person_id").alias("active_patients")
    )


def top_conditions_per_age(conditions: DataFrame, persons: DataFrame, as_of: str | None, k: int = 5) -> DataFrame:
    """The ``k`` most frequent codes per current age of patient; ties go to
    the lower code.  Counts are aggregated before ranking, so each window
    partition holds one age's distinct codes."""
    joined = attach_person(conditions, persons, ("year_of_birth",), how="inner")
    age = calendar_age("year_of_birth", as_of)
    counts = (
        joined.select(age.alias("age"), _code())
        .filter(F.col("age").isNotNull() & F.col("snomed_code").isNotNull())
        .groupBy("age", "snomed_code")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    ranked = top_k_per_group(counts, "age", [F.col("occurrences").desc(), F.col("snomed_code").asc()], k)
    return ranked.select("age", F.col("rank").cast("int").alias("rank"), "snomed_code", "occurrences")


def condition_recording_lag(stg_conditions: DataFrame) -> DataFrame:
    """Distribution of whole days between onset and recording (wall-clock dates)."""
    lag = F.datediff(F.col("recorded_date").cast("date"), F.col("onset_date_time").cast("date"))
    return (
        stg_conditions.filter(F.col("onset_date_time").isNotNull() & F.col("recorded_date").isNotNull())
        .groupBy(lag.cast("int").alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("conditions"))
    )


def status_source_comparison(stg_conditions: DataFrame) -> DataFrame:
    """Conditions counted by the status read from the diagnosis code against
    the status read from the clinical-status coding."""
    return stg_conditions.groupBy(
        status_concept(first_code("code_coding")).alias("code_status"),
        status_concept(first_code("clinical_status_coding")).alias("clinical_status"),
    ).agg(F.count(F.lit(1)).alias("conditions"))


def unmapped_condition_codes(conditions: DataFrame, concepts: DataFrame) -> DataFrame:
    """Codes no concept carries, by occurrences descending."""
    codes = concepts.select(F.col("concept_code").alias("snomed_code"))
    # Counted before the join, so a frequent code meets the vocabulary as one row.
    counts = conditions.filter(F.col("condition_source_value").isNotNull()).groupBy(_code()).agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("person_id").alias("patients")
    )
    return counts.join(codes, "snomed_code", "left_anti").orderBy(F.col("occurrences").desc(), F.col("snomed_code"))


def concept_code_collisions(concepts: DataFrame) -> DataFrame:
    """Codes held by two or more vocabulary rows.  The vocabulary list per code
    is a set of vocabulary names, so it stays small whatever the data."""
    return (
        concepts.groupBy("concept_code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("concept_id").alias("concepts"),
            F.count_distinct("concept_name").alias("names"),
            F.array_sort(F.collect_set("vocabulary_id")).alias("vocabularies"),
        )
        .filter(F.col("rows") >= 2)
    )


# Relative standard deviation of the HyperLogLog++ estimates: about 1%, so
# estimates stay well inside a 5% error bound.
APPROX_RSD = 0.01
# Rank accuracy of the quantile sketch: error about 1/10000 of the rows.
QUANTILE_ACCURACY = 10000
AGE_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_patients_per_code(conditions: DataFrame) -> DataFrame:
    """Exact occurrences and estimated distinct patients per code."""
    return conditions.groupBy(_code()).agg(
        F.count(F.lit(1)).alias("total_occurrences"),
        F.approx_count_distinct("person_id", APPROX_RSD).cast("double").alias("patients_estimate"),
    )


def approx_distinct_patients_by_batch(conditions: DataFrame) -> DataFrame:
    """Exact conditions and estimated distinct patients per provider batch."""
    return conditions.groupBy("batch_name").agg(
        F.count(F.lit(1)).alias("conditions"),
        F.approx_count_distinct("person_id", APPROX_RSD).cast("double").alias("patients_estimate"),
    )


def approx_age_quantiles(persons: DataFrame, as_of: str | None, quantiles: tuple[float, ...] = AGE_QUANTILES) -> DataFrame:
    """Approximate quantiles of calendar age; each is an age that occurs."""
    ages = persons.filter(F.col("year_of_birth").isNotNull()).select(calendar_age("year_of_birth", as_of).alias("age"))
    qs = ages.agg(F.percentile_approx("age", list(quantiles), QUANTILE_ACCURACY).alias("a"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("a").alias("age"))
    return qs.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("age").cast("int"))


def patients_without_conditions(persons: DataFrame, conditions: DataFrame) -> DataFrame:
    """Person rows whose id no condition occurrence refers to (exact text),
    for example patients whose conditions were never exported."""
    referenced = conditions.select(F.col("person_id").alias("_pid")).filter(F.col("_pid").isNotNull()).distinct()
    return persons.join(referenced, persons["person_id"] == referenced["_pid"], "left_anti").select(
        "person_id", "gender_source_value", "year_of_birth"
    )


def first_condition_per_patient(conditions: DataFrame) -> DataFrame:
    """Each person id's earliest condition by onset date (ties: lowest
    occurrence id, then lowest code, NULL first), from occurrences with a
    person and an onset date.  A
    partial ``min_by`` aggregate, so a patient with many conditions sends one
    candidate per task through the shuffle."""
    dated = conditions.filter(F.col("person_id").isNotNull() & F.col("condition_start_date").isNotNull())
    first = dated.groupBy("person_id").agg(
        F.min_by(
            F.struct("condition_occurrence_id", "condition_source_value", "condition_start_date"),
            F.struct("condition_start_date", "condition_occurrence_id", "condition_source_value"),
        ).alias("f")
    )
    return first.select(
        "person_id",
        F.col("f.condition_occurrence_id").alias("condition_occurrence_id"),
        F.col("f.condition_source_value").alias("snomed_code"),
        F.col("f.condition_start_date").alias("condition_start_date"),
    )
