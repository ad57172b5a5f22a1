"""Staging and OMOP-style models.

Each model is a function from DataFrames to a DataFrame with a fixed schema.
Staging reads the raw tables, whose column sets grow as batches add fields:
a column that no batch has supplied yet becomes a typed NULL, and a text
column becomes the type the model needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.functions.codes import (
    EHR_RECORD_TYPE_CONCEPT,
    first_code,
    gender_concept,
    status_concept,
    strip_reference,
)
from clinlake.functions.dates import date_parts, parse_compact_date, parse_date, parse_local_timestamp, split_timestamp
from clinlake.functions.json import get_text
from clinlake.operators.relational import first_match


def raw_column(raw: DataFrame, name: str, to: str) -> Column:
    """A raw column as type ``to``: a typed NULL when the column is absent,
    VARIANT values converted by path, text cast (NULL when it does not fit)."""
    fields = {f.name: f.dataType for f in raw.schema.fields}
    if name not in fields:
        return F.lit(None).cast(to)
    src = fields[name]
    col = F.col(f"`{name}`")
    if isinstance(src, T.VariantType):
        if to == "variant":
            return col
        return F.try_variant_get(col, "$", to)
    if to == "variant":
        return F.when(col.isNotNull(), F.expr(f"cast(`{name}` as variant)"))
    if to == "string":
        return col.cast("string")
    return col.try_cast(to)


def stg_patients(raw_patients: DataFrame) -> DataFrame:
    """One renamed, typed row per raw patient.  ``birth_date`` is NULL when
    the text is not a full calendar date; ``multiple_birth_integer`` also
    accepts numeric text."""
    def r(name: str, to: str) -> Column:
        return raw_column(raw_patients, name, to)

    return raw_patients.select(
        r("resourceType", "string").alias("resource_type"),
        r("id", "string").alias("id"),
        r("name", "variant").alias("name"),
        r("telecom", "variant").alias("telecom"),
        r("gender", "string").alias("gender"),
        parse_date(r("birthDate", "string")).alias("birth_date"),
        r("address", "variant").alias("address"),
        r("multipleBirthBoolean", "boolean").alias("multiple_birth_boolean"),
        r("contact", "variant").alias("contact"),
        r("communication", "variant").alias("communication"),
        r("maritalStatus_coding", "variant").alias("marital_status_coding"),
        r("maritalStatus_text", "string").alias("marital_status_text"),
        r("multipleBirthInteger", "int").alias("multiple_birth_integer"),
    )


def stg_conditions(raw_conditions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One renamed, typed row per raw condition: timestamps in local
    wall-clock time, references without ``urn:uuid:``.  ``keep`` columns of
    the raw table (such as ``batch_name``) are carried along in front."""
    def r(name: str, to: str) -> Column:
        return raw_column(raw_conditions, name, to)

    return raw_conditions.select(
        *keep,
        r("resourceType", "string").alias("resource_type"),
        r("id", "string").alias("id"),
        parse_local_timestamp(r("onsetDateTime", "string")).alias("onset_date_time"),
        parse_local_timestamp(r("recordedDate", "string")).alias("recorded_date"),
        r("clinicalStatus_coding", "variant").alias("clinical_status_coding"),
        r("verificationStatus_coding", "variant").alias("verification_status_coding"),
        r("code_coding", "variant").alias("code_coding"),
        r("code_text", "string").alias("code_text"),
        strip_reference(r("subject_reference", "string")).alias("subject_reference"),
        strip_reference(r("encounter_reference", "string")).alias("encounter_reference"),
        parse_local_timestamp(r("abatementDateTime", "string")).alias("abatement_date_time"),
    )


def omop_person(stg: DataFrame) -> DataFrame:
    """Persons: gender concept, birth-date parts and the original gender text."""
    year, month, day = date_parts("birth_date")
    return stg.select(
        F.col("id").alias("person_id"),
        gender_concept("gender").alias("gender_concept_id"),
        year.alias("year_of_birth"),
        month.alias("month_of_birth"),
        day.alias("day_of_birth"),
        "birth_date",
        F.col("gender").alias("gender_source_value"),
    )


STATUS_FROM_CODE = "code_coding"
STATUS_FROM_CLINICAL_STATUS = "clinical_status_coding"


def omop_condition_occurrence(stg: DataFrame, status_from: str = STATUS_FROM_CODE,
                              keep: tuple[str, ...] = ()) -> DataFrame:
    """Condition occurrences.  Onset is the start and abatement the end, each
    split into a date and a time-of-day text; the type concept is 32840; the
    concept id is NULL; the source value is the first diagnosis code.

    ``status_from`` picks the coding the status concept is read from.  The
    default reads it from the diagnosis coding, as the established model defines it,
    which gives 0 for every real diagnosis code; ``clinical_status_coding``
    gives the documented meaning (active / resolved).
    """
    start_date, start_time = split_timestamp("onset_date_time")
    end_date, end_time = split_timestamp("abatement_date_time")
    source_value = first_code("code_coding")
    return stg.select(
        *keep,
        F.col("id").alias("condition_occurrence_id"),
        F.col("subject_reference").alias("person_id"),
        F.lit(None).cast("int").alias("condition_concept_id"),
        start_date.alias("condition_start_date"),
        start_time.alias("condition_start_date_time"),
        end_date.alias("condition_end_date"),
        end_time.alias("condition_end_date_time"),
        F.lit(EHR_RECORD_TYPE_CONCEPT).cast("int").alias("condition_type_concept_id"),
        status_concept(first_code(status_from)).alias("condition_status_concept_id"),
        source_value.alias("condition_source_value"),
    )


def omop_concept(concept: DataFrame) -> DataFrame:
    """The vocabulary with typed validity dates; invalid and non-standard
    concepts are kept, and so are repeated rows."""
    return concept.select(
        F.col("concept_id").cast("long").alias("concept_id"),
        F.col("concept_name").cast("string").alias("concept_name"),
        F.col("domain_id").cast("string").alias("domain_id"),
        F.col("vocabulary_id").cast("string").alias("vocabulary_id"),
        F.col("concept_class_id").cast("string").alias("concept_class_id"),
        F.col("standard_concept").cast("string").alias("standard_concept"),
        F.col("concept_code").cast("string").alias("concept_code"),
        parse_compact_date("valid_start_date").alias("valid_start_date"),
        parse_compact_date("valid_end_date").alias("valid_end_date"),
        F.col("invalid_reason").cast("string").alias("invalid_reason"),
    )


UNMAPPED_CONCEPT = 0


def map_condition_concepts(stg: DataFrame, concept: DataFrame) -> DataFrame:
    """The standard concept of every staged condition.

    The diagnosis codings are tried in their order, whatever their code system;
    the first code that a standard concept carries decides, and 0 stands for
    none.  A code that several standard concepts carry gives the lowest id."""
    codings = F.try_variant_get("code_coding", F.lit("$"), "array<variant>")
    coded = stg.select(
        F.col("id").alias("condition_occurrence_id"), F.col("subject_reference").alias("person_id"),
        first_code("code_coding").alias("condition_source_value"),
        F.transform(codings, lambda c: F.try_variant_get(c, F.lit("$.code"), "string")).alias("_codes"))
    standard = concept.filter(F.col("standard_concept") == "S").select("concept_code", "concept_id")
    mapped = first_match(coded, "_codes", standard, "concept_code", "concept_id")
    return mapped.select("condition_occurrence_id", "person_id", "condition_source_value",
                         F.coalesce("concept_id", F.lit(UNMAPPED_CONCEPT)).cast("long").alias("condition_concept_id"))


def omop_visit_occurrence(encounters: DataFrame, stg_conditions: DataFrame) -> DataFrame:
    """Visits from landed Encounter resources (``batch_name, resource``), each
    with the number of staged conditions that refer to it.

    References are counted before the join, so an encounter with many conditions
    and an id landed by several batches multiply nothing."""
    def text(*keys: str) -> Column:
        return get_text("resource", *keys)

    visits = encounters.select(
        "batch_name", text("id").alias("visit_occurrence_id"), strip_reference(text("subject", "reference")).alias("person_id"),
        parse_local_timestamp(text("period", "start")).alias("visit_start"), parse_local_timestamp(text("period", "end")).alias("visit_end"),
        text("class", "code").alias("visit_source_value"))
    referring = stg_conditions.filter(F.col("encounter_reference").isNotNull()).groupBy(
        F.col("encounter_reference").alias("visit_occurrence_id")).agg(F.count(F.lit(1)).alias("conditions"))
    return visits.join(referring, "visit_occurrence_id", "left").select(
        *visits.columns, F.coalesce("conditions", F.lit(0)).cast("long").alias("conditions"))
