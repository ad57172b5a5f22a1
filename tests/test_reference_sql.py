"""Each job equals its DuckDB statement on the small and the odd tables."""

from __future__ import annotations

import pytest

from clinlake import jobs
from clinlake.plans import reference_sql as ref
from compare import assert_same_rows

CASES = {
    "select_batches": (jobs.select_batches, ref.SELECT_BATCHES),
    "read_bundles": (jobs.read_bundles, ref.READ_BUNDLES),
    "malformed_bundles": (jobs.malformed_bundles, ref.MALFORMED_BUNDLES),
    "bundle_entries": (jobs.bundle_entries, ref.BUNDLE_ENTRIES),
    "land_resources": (jobs.land_resources, ref.LAND_RESOURCES),
    "stg_patients": (jobs.stg_patients, ref.STG_PATIENTS),
    "stg_conditions": (jobs.stg_conditions, ref.STG_CONDITIONS),
    "omop_person": (jobs.omop_person, ref.OMOP_PERSON),
    "omop_condition_occurrence": (jobs.omop_condition_occurrence, ref.OMOP_CONDITION_OCCURRENCE),
    "omop_concept": (jobs.omop_concept, ref.OMOP_CONCEPT),
    "mart_condition_summary": (jobs.mart_condition_summary, ref.MART_CONDITION_SUMMARY),
    "mart_condition_prevalence": (jobs.mart_condition_prevalence, ref.MART_CONDITION_PREVALENCE),
    "mart_condition_by_gender": (jobs.mart_condition_by_gender, ref.MART_CONDITION_BY_GENDER),
    "mart_patient_demographics": (jobs.mart_patient_demographics, ref.MART_PATIENT_DEMOGRAPHICS),
    "mart_patient_age_distribution": (jobs.mart_patient_age_distribution, ref.MART_PATIENT_AGE_DISTRIBUTION),
    "read_landed": (jobs.read_landed, ref.READ_LANDED),
    "omop_condition_occurrence_clinical_status": (
        jobs.omop_condition_occurrence_clinical_status, ref.OMOP_CONDITION_OCCURRENCE_CLINICAL_STATUS),
    "mart_condition_prevalence_snomed": (jobs.mart_condition_prevalence_snomed, ref.MART_CONDITION_PREVALENCE_SNOMED),
    "gender_distribution": (jobs.gender_distribution, ref.GENDER_DISTRIBUTION),
    "condition_prevalence_by_batch": (jobs.condition_prevalence_by_batch, ref.CONDITION_PREVALENCE_BY_BATCH),
    "condition_prevalence_by_age": (jobs.condition_prevalence_by_age, ref.CONDITION_PREVALENCE_BY_AGE),
    "condition_counts_by_onset_year": (jobs.condition_counts_by_onset_year, ref.CONDITION_COUNTS_BY_ONSET_YEAR),
    "patient_condition_profile": (jobs.patient_condition_profile, ref.PATIENT_CONDITION_PROFILE),
    "condition_duration_stats": (jobs.condition_duration_stats, ref.CONDITION_DURATION_STATS),
    "active_conditions_as_of": (jobs.active_conditions_as_of, ref.ACTIVE_CONDITIONS_AS_OF),
    "top_conditions_per_age": (jobs.top_conditions_per_age, ref.TOP_CONDITIONS_PER_AGE),
    "condition_recording_lag": (jobs.condition_recording_lag, ref.CONDITION_RECORDING_LAG),
    "status_source_comparison": (jobs.status_source_comparison, ref.STATUS_SOURCE_COMPARISON),
    "unmapped_condition_codes": (jobs.unmapped_condition_codes, ref.UNMAPPED_CONDITION_CODES),
    "concept_code_collisions": (jobs.concept_code_collisions, ref.CONCEPT_CODE_COLLISIONS),
    "cross_batch_patients": (jobs.cross_batch_patients, ref.CROSS_BATCH_PATIENTS),
    "batch_load_summary": (jobs.batch_load_summary, ref.BATCH_LOAD_SUMMARY),
    "unparseable_dates": (jobs.unparseable_dates, ref.UNPARSEABLE_DATES),
    "timezone_shifted_onsets": (jobs.timezone_shifted_onsets, ref.TIMEZONE_SHIFTED_ONSETS),
    "resource_type_profile": (jobs.resource_type_profile, ref.RESOURCE_TYPE_PROFILE),
    "duplicate_resources_in_batch": (jobs.duplicate_resources_in_batch, ref.DUPLICATE_RESOURCES_IN_BATCH),
    "late_files": (jobs.late_files, ref.LATE_FILES),
    "batch_ledger": (jobs.batch_ledger, ref.BATCH_LEDGER),
    "pending_batches": (jobs.pending_batches, ref.PENDING_BATCHES),
    "mark_batches": (jobs.mark_batches, ref.MARK_BATCHES),
    "quality_report": (jobs.quality_report, ref.QUALITY_REPORT),
    "check_not_null": (jobs.check_not_null, ref.CHECK_NOT_NULL),
    "duplicate_keys": (jobs.duplicate_keys, ref.DUPLICATE_KEYS),
    "unaccepted_values": (jobs.unaccepted_values, ref.UNACCEPTED_VALUES),
    "orphan_conditions": (jobs.orphan_conditions, ref.ORPHAN_CONDITIONS),
    "ingest_batches": (jobs.ingest_batches, ref.INGEST_BATCHES),
    "load_landed": (jobs.load_landed, ref.LOAD_LANDED),
    "landing_zone_reconcile": (jobs.landing_zone_reconcile, ref.LANDING_ZONE_RECONCILE),
    "patients_without_conditions": (jobs.patients_without_conditions, ref.PATIENTS_WITHOUT_CONDITIONS),
    "first_condition_per_patient": (jobs.first_condition_per_patient, ref.FIRST_CONDITION_PER_PATIENT),
    "refresh_changed_batches": (jobs.refresh_changed_batches, ref.REFRESH_CHANGED_BATCHES),
    "map_condition_concepts": (jobs.map_condition_concepts, ref.MAP_CONDITION_CONCEPTS),
    "condition_eras": (jobs.condition_eras, ref.CONDITION_ERAS),
    "condition_incidence_by_age": (jobs.condition_incidence_by_age, ref.CONDITION_INCIDENCE_BY_AGE),
    "condition_comorbidity": (jobs.condition_comorbidity, ref.CONDITION_COMORBIDITY),
    "omop_visit_occurrence": (jobs.omop_visit_occurrence, ref.OMOP_VISIT_OCCURRENCE),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)
