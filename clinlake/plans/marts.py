"""Reporting marts over the OMOP-style tables, rebuilt on every run.

Ages are calendar ages relative to ``as_of`` (default: today), ignoring
birthdays, by the definition of these reports; pass ``as_of`` for reproducible
results.  Sorted marts use a total order: the documented key first, then
the group keys as tie breakers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.functions.dates import calendar_age
from clinlake.operators.aggregates import count_by, count_distinct_by, histogram, sort_by, sort_within
from clinlake.operators.relational import attach_concept, attach_person


def mart_condition_summary(conditions: DataFrame, concepts: DataFrame) -> DataFrame:
    """Occurrences per diagnosis code and concept name, most frequent first.

    Codes are counted before the vocabulary is joined, here and below, so a
    frequent code reaches the join as a single row.
    """
    counted = count_by(conditions, "condition_source_value")
    out = attach_concept(counted, concepts).groupBy(F.col("condition_source_value").alias("snomed_code"), "concept_name").agg(
        F.sum("count").alias("count"))
    return sort_by(out, "count", True, ("snomed_code", "concept_name"))


def condition_prevalence(conditions: DataFrame, concepts: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Distinct patients and occurrences per code and concept name, by patient
    count descending.  Orphan person ids count as patients."""
    counted = count_distinct_by(conditions, ["condition_source_value"], "person_id", "patient_count", "total_occurrences")
    # Concepts with equal code and name repeat the occurrences, not the patients.
    out = attach_concept(counted, concepts, vocabulary).groupBy(F.col("condition_source_value").alias("snomed_code"), "concept_name").agg(
        F.max("patient_count").alias("patient_count"), F.sum("total_occurrences").alias("total_occurrences"))
    return sort_by(out, "patient_count", True, ("snomed_code", "concept_name"))


def mart_condition_prevalence(conditions: DataFrame, concepts: DataFrame) -> DataFrame:
    """Prevalence over every vocabulary: a code shared by several concepts
    gives one row per name, and equal names inflate the occurrences."""
    return condition_prevalence(conditions, concepts)


SNOMED = "SNOMED"


def mart_condition_prevalence_snomed(conditions: DataFrame, concepts: DataFrame) -> DataFrame:
    """Prevalence joined to SNOMED concepts only, so codes shared with other
    vocabularies neither split nor inflate the counts."""
    return condition_prevalence(conditions, concepts, SNOMED)


def mart_condition_by_gender(conditions: DataFrame, concepts: DataFrame, persons: DataFrame) -> DataFrame:
    """Occurrences per original gender text, code and concept name; a person
    id present in two batches doubles its rows, by design of this report."""
    per_person = attach_person(count_by(conditions, "person_id", "condition_source_value"), persons)
    per_code = per_person.groupBy("gender_source_value", "condition_source_value").agg(F.sum("count").alias("count"))
    out = attach_concept(per_code, concepts).groupBy(
        F.col("gender_source_value").alias("gender"), F.col("condition_source_value").alias("snomed_code"), "concept_name"
    ).agg(F.sum("count").alias("count"))
    return sort_within(out, "gender", "count", ("snomed_code", "concept_name"))


def mart_patient_demographics(persons: DataFrame, as_of: str | None = None) -> DataFrame:
    """One row per person with gender text, birth year and calendar age."""
    return persons.select(
        "person_id", "gender_source_value", "year_of_birth", calendar_age("year_of_birth", as_of).alias("age")
    )


def mart_patient_age_distribution(persons: DataFrame, as_of: str | None = None) -> DataFrame:
    """Persons per calendar age, youngest first, NULL age last."""
    out = histogram(persons, calendar_age("year_of_birth", as_of), "age", "patient_count")
    return sort_by(out, "age", False)
