"""DuckDB SQL that states what the core jobs return, used to test them.

Each constant computes one job's result straight from the input tables
(``bundle_files``, ``root_listing``, ``landed_objects``, ``batch_tracking``,
``concept_seed``), registered as views under those names.  The SQL works on
the JSON text directly, without the Spark code's flattening, so the two are
independent statements of the same rules.  Report dates are pinned to
2026-01-01.
"""

from __future__ import annotations

# Files of batch folders, the per-file JSON check, kept entries and the
# landing winner per (batch, kind, id).  ``{file_filter}`` restricts the
# files (for instance to those written before a batch was landed).
_LANDING_TEMPLATE = r"""
WITH dirs AS (
    SELECT DISTINCT entry_name AS batch_name FROM root_listing WHERE is_dir
),
batch_files AS (
    SELECT f.path,
           regexp_extract(f.path, '^([^/]*)/([^/]+)$', 1) AS batch_name,
           regexp_extract(f.path, '^([^/]*)/([^/]+)$', 2) AS file_name,
           f.body, f.modified_at,
           coalesce(json_valid(f.body), false) AS is_document
    FROM bundle_files f
    WHERE regexp_matches(f.path, '^[^/]*/[^/]+$')
      AND regexp_extract(f.path, '^([^/]*)/([^/]+)$', 1) IN (SELECT batch_name FROM dirs)
      AND {file_filter}
),
bad_batches AS (
    SELECT DISTINCT batch_name FROM batch_files WHERE NOT is_document
),
entry_lists AS (
    SELECT path, batch_name, modified_at,
           CASE WHEN json_type(body, '$.entry') = 'ARRAY' THEN json_extract(body, '$.entry[*]') ELSE [] END AS entries
    FROM batch_files
    WHERE is_document
),
all_entries AS (
    SELECT path, batch_name, modified_at,
           unnest(entries) AS entry,
           generate_subscripts(entries, 1) - 1 AS position
    FROM entry_lists
),
resources AS (
    SELECT path, batch_name, modified_at, CAST(position AS INTEGER) AS position,
           CASE WHEN json_type(entry, '$.resource') = 'OBJECT' THEN json_extract(entry, '$.resource') END AS resource
    FROM all_entries
),
kept AS (
    SELECT path, position, batch_name, modified_at, resource,
           json_extract_string(resource, '$.resourceType') AS resource_type,
           json_extract_string(resource, '$.id') AS resource_id
    FROM resources
    WHERE resource IS NOT NULL
      AND json_extract_string(resource, '$.resourceType') IN ('Patient', 'Condition')
      AND json_type(resource, '$.id') = 'VARCHAR'
      AND json_extract_string(resource, '$.id') <> ''
      AND batch_name NOT IN (SELECT batch_name FROM bad_batches)
),
landed AS (
    SELECT batch_name || '/' || lower(resource_type) || '/' || resource_id || '.json' AS object_key,
           batch_name, lower(resource_type) AS kind, resource_id, resource
    FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_name, resource_type, resource_id
                                     ORDER BY path, position) AS rn
        FROM kept
    )
    WHERE rn = 1
)
"""

_LANDING_CTES = _LANDING_TEMPLATE.replace("{file_filter}", "TRUE")

# Staging and OMOP rows computed straight from the landed JSON.
_MODEL_CTES = _LANDING_CTES + r"""
, stg_patients AS (
    SELECT json_extract_string(resource, '$.resourceType') AS resource_type,
           json_extract_string(resource, '$.id') AS id,
           json_extract(resource, '$.name') AS name,
           json_extract(resource, '$.telecom') AS telecom,
           json_extract_string(resource, '$.gender') AS gender,
           CASE WHEN regexp_matches(json_extract_string(resource, '$.birthDate'), '^\d{4}-\d{2}-\d{2}$')
                THEN CAST(try_strptime(json_extract_string(resource, '$.birthDate'), '%Y-%m-%d') AS DATE) END AS birth_date,
           json_extract(resource, '$.address') AS address,
           TRY_CAST(json_extract_string(resource, '$.multipleBirthBoolean') AS BOOLEAN) AS multiple_birth_boolean,
           json_extract(resource, '$.contact') AS contact,
           json_extract(resource, '$.communication') AS communication,
           json_extract(resource, '$.maritalStatus.coding') AS marital_status_coding,
           json_extract_string(resource, '$.maritalStatus.text') AS marital_status_text,
           TRY_CAST(json_extract_string(resource, '$.multipleBirthInteger') AS INTEGER) AS multiple_birth_integer
    FROM landed WHERE kind = 'patient'
),
condition_text AS (
    SELECT resource, batch_name,
           json_extract_string(resource, '$.onsetDateTime') AS onset_text,
           json_extract_string(resource, '$.recordedDate') AS recorded_text,
           json_extract_string(resource, '$.abatementDateTime') AS abatement_text
    FROM landed WHERE kind = 'condition'
),
stg_conditions AS (
    SELECT json_extract_string(resource, '$.resourceType') AS resource_type,
           json_extract_string(resource, '$.id') AS id,
           CASE WHEN regexp_matches(onset_text, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$')
                THEN TRY_CAST(replace(regexp_extract(onset_text, '^(\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?)', 1), 'T', ' ') AS TIMESTAMP) END AS onset_date_time,
           CASE WHEN regexp_matches(recorded_text, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$')
                THEN TRY_CAST(replace(regexp_extract(recorded_text, '^(\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?)', 1), 'T', ' ') AS TIMESTAMP) END AS recorded_date,
           json_extract(resource, '$.clinicalStatus.coding') AS clinical_status_coding,
           json_extract(resource, '$.verificationStatus.coding') AS verification_status_coding,
           json_extract(resource, '$.code.coding') AS code_coding,
           json_extract_string(resource, '$.code.text') AS code_text,
           replace(json_extract_string(resource, '$.subject.reference'), 'urn:uuid:', '') AS subject_reference,
           replace(json_extract_string(resource, '$.encounter.reference'), 'urn:uuid:', '') AS encounter_reference,
           CASE WHEN regexp_matches(abatement_text, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$')
                THEN TRY_CAST(replace(regexp_extract(abatement_text, '^(\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?)', 1), 'T', ' ') AS TIMESTAMP) END AS abatement_date_time,
           batch_name
    FROM condition_text
),
omop_person AS (
    SELECT id AS person_id,
           CAST(CASE lower(gender) WHEN 'male' THEN 8507 WHEN 'female' THEN 8532 ELSE 0 END AS INTEGER) AS gender_concept_id,
           CAST(year(birth_date) AS INTEGER) AS year_of_birth,
           CAST(month(birth_date) AS INTEGER) AS month_of_birth,
           CAST(day(birth_date) AS INTEGER) AS day_of_birth,
           birth_date,
           gender AS gender_source_value
    FROM stg_patients
),
omop_condition_occurrence AS (
    SELECT id AS condition_occurrence_id,
           subject_reference AS person_id,
           CAST(NULL AS INTEGER) AS condition_concept_id,
           CAST(onset_date_time AS DATE) AS condition_start_date,
           strftime(onset_date_time, '%H:%M:%S.%f') AS condition_start_date_time,
           CAST(abatement_date_time AS DATE) AS condition_end_date,
           strftime(abatement_date_time, '%H:%M:%S.%f') AS condition_end_date_time,
           32840 AS condition_type_concept_id,
           CAST(CASE json_extract_string(code_coding, '$[0].code') WHEN 'active' THEN 9181
                WHEN 'resolved' THEN 37109701 ELSE 0 END AS INTEGER) AS condition_status_concept_id,
           json_extract_string(code_coding, '$[0].code') AS condition_source_value,
           CAST(CASE json_extract_string(clinical_status_coding, '$[0].code') WHEN 'active' THEN 9181
                WHEN 'resolved' THEN 37109701 ELSE 0 END AS INTEGER) AS clinical_status_concept_id,
           batch_name
    FROM stg_conditions
),
omop_concept AS (
    SELECT concept_id, concept_name, domain_id, vocabulary_id, concept_class_id, standard_concept, concept_code,
           CAST(strptime(CAST(valid_start_date AS VARCHAR), '%Y%m%d') AS DATE) AS valid_start_date,
           CAST(strptime(CAST(valid_end_date AS VARCHAR), '%Y%m%d') AS DATE) AS valid_end_date,
           invalid_reason
    FROM concept_seed
)
"""

SELECT_BATCHES = _LANDING_CTES + "SELECT path, batch_name, file_name FROM batch_files"

READ_BUNDLES = _LANDING_CTES + r"""
SELECT b.path, b.batch_name,
       json_extract_string(b.body, '$.type') AS bundle_type,
       CAST(coalesce(len(e.entries), 0) AS BIGINT) AS entries,
       CAST((SELECT count(*) FROM resources r WHERE r.path = b.path AND r.resource IS NOT NULL) AS BIGINT) AS resources
FROM batch_files b JOIN entry_lists e USING (path)
"""

MALFORMED_BUNDLES = _LANDING_CTES + """
SELECT batch_name, count(*) AS bad_files, min(path) AS first_bad_path
FROM batch_files WHERE NOT is_document GROUP BY batch_name
"""

BUNDLE_ENTRIES = _LANDING_CTES + "SELECT path, position, batch_name, resource_type, resource_id FROM kept"

LAND_RESOURCES = _LANDING_CTES + "SELECT object_key, batch_name, kind, resource_id, resource AS body FROM landed"

STG_PATIENTS = _MODEL_CTES + "SELECT * FROM stg_patients"

STG_CONDITIONS = _MODEL_CTES + "SELECT * EXCLUDE (batch_name) FROM stg_conditions"

OMOP_PERSON = _MODEL_CTES + "SELECT * FROM omop_person"

OMOP_CONDITION_OCCURRENCE = _MODEL_CTES + """
SELECT * EXCLUDE (clinical_status_concept_id, batch_name) FROM omop_condition_occurrence
"""

OMOP_CONDITION_OCCURRENCE_CLINICAL_STATUS = _MODEL_CTES + """
SELECT condition_occurrence_id, person_id, condition_concept_id, condition_start_date, condition_start_date_time,
       condition_end_date, condition_end_date_time, condition_type_concept_id,
       clinical_status_concept_id AS condition_status_concept_id, condition_source_value
FROM omop_condition_occurrence
"""

OMOP_CONCEPT = _MODEL_CTES + "SELECT * FROM omop_concept"

_CONCEPT_JOIN = """
FROM omop_condition_occurrence o
LEFT JOIN omop_concept c ON c.concept_code = o.condition_source_value
"""

MART_CONDITION_SUMMARY = _MODEL_CTES + f"""
SELECT o.condition_source_value AS snomed_code, c.concept_name, count(*) AS count
{_CONCEPT_JOIN}
GROUP BY 1, 2
"""

MART_CONDITION_PREVALENCE = _MODEL_CTES + f"""
SELECT o.condition_source_value AS snomed_code, c.concept_name,
       count(DISTINCT o.person_id) AS patient_count, count(*) AS total_occurrences
{_CONCEPT_JOIN}
GROUP BY 1, 2
"""

MART_CONDITION_PREVALENCE_SNOMED = _MODEL_CTES + """
SELECT o.condition_source_value AS snomed_code, c.concept_name,
       count(DISTINCT o.person_id) AS patient_count, count(*) AS total_occurrences
FROM omop_condition_occurrence o
LEFT JOIN (SELECT * FROM omop_concept WHERE vocabulary_id = 'SNOMED') c ON c.concept_code = o.condition_source_value
GROUP BY 1, 2
"""

MART_CONDITION_BY_GENDER = _MODEL_CTES + f"""
SELECT p.gender_source_value AS gender, o.condition_source_value AS snomed_code, c.concept_name, count(*) AS count
{_CONCEPT_JOIN}
LEFT JOIN omop_person p ON p.person_id = o.person_id
GROUP BY 1, 2, 3
"""

MART_PATIENT_DEMOGRAPHICS = _MODEL_CTES + """
SELECT person_id, gender_source_value, year_of_birth, CAST(2026 - year_of_birth AS INTEGER) AS age
FROM omop_person
"""

MART_PATIENT_AGE_DISTRIBUTION = _MODEL_CTES + """
SELECT CAST(2026 - year_of_birth AS INTEGER) AS age, count(*) AS patient_count
FROM omop_person GROUP BY 1
"""

READ_LANDED = r"""
SELECT object_key,
       regexp_extract(object_key, '^(.*)/([^/]*)/([^/]*)$', 1) AS batch_name,
       regexp_extract(object_key, '^(.*)/([^/]*)/([^/]*)$', 2) AS kind,
       coalesce(json_type(TRY_CAST(body AS JSON)) = 'OBJECT', false) AS readable,
       CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN json_extract_string(TRY_CAST(body AS JSON), '$.resourceType') END AS resource_type,
       CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN json_extract_string(TRY_CAST(body AS JSON), '$.id') END AS resource_id
FROM landed_objects
"""

GENDER_DISTRIBUTION = _MODEL_CTES + """
SELECT gender_source_value, max(gender_concept_id) AS gender_concept_id, count(*) AS persons
FROM omop_person GROUP BY 1
"""

CONDITION_PREVALENCE_BY_BATCH = _MODEL_CTES + """
SELECT batch_name, condition_source_value AS snomed_code,
       count(DISTINCT person_id) AS patient_count, count(*) AS total_occurrences
FROM omop_condition_occurrence GROUP BY 1, 2
"""

CONDITION_PREVALENCE_BY_AGE = _MODEL_CTES + """
SELECT CAST(year(o.condition_start_date) - p.year_of_birth AS INTEGER) AS age_at_onset,
       o.condition_source_value AS snomed_code,
       count(DISTINCT o.person_id) AS patient_count, count(*) AS total_occurrences
FROM omop_condition_occurrence o LEFT JOIN omop_person p ON p.person_id = o.person_id
GROUP BY 1, 2
"""

CONDITION_COUNTS_BY_ONSET_YEAR = _MODEL_CTES + """
SELECT CAST(year(condition_start_date) AS INTEGER) AS onset_year, condition_source_value AS snomed_code,
       count(*) AS occurrences, count(DISTINCT person_id) AS patients
FROM omop_condition_occurrence GROUP BY 1, 2
"""

PATIENT_CONDITION_PROFILE = _MODEL_CTES + """
SELECT person_id, count(*) AS occurrences, count(DISTINCT condition_source_value) AS distinct_codes,
       min(condition_start_date) AS first_onset, max(condition_start_date) AS last_onset,
       count(condition_end_date) AS ended
FROM omop_condition_occurrence WHERE person_id IS NOT NULL GROUP BY 1
"""

CONDITION_DURATION_STATS = _MODEL_CTES + """
SELECT condition_source_value AS snomed_code, count(*) AS ended,
       avg(condition_end_date - condition_start_date) AS mean_days,
       CAST(max(condition_end_date - condition_start_date) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE condition_end_date - condition_start_date < 0) AS negative
FROM omop_condition_occurrence
WHERE condition_start_date IS NOT NULL AND condition_end_date IS NOT NULL
GROUP BY 1
"""

ACTIVE_CONDITIONS_AS_OF = _MODEL_CTES + """
SELECT condition_source_value AS snomed_code, count(*) AS active_occurrences,
       count(DISTINCT person_id) AS active_patients
FROM omop_condition_occurrence
WHERE condition_start_date <= DATE '2026-01-01'
  AND (condition_end_date IS NULL OR condition_end_date > DATE '2026-01-01')
GROUP BY 1
"""

TOP_CONDITIONS_PER_AGE = _MODEL_CTES + """
, counted AS (
    SELECT CAST(2026 - p.year_of_birth AS INTEGER) AS age, o.condition_source_value AS snomed_code, count(*) AS occurrences
    FROM omop_condition_occurrence o JOIN omop_person p ON p.person_id = o.person_id
    WHERE p.year_of_birth IS NOT NULL AND o.condition_source_value IS NOT NULL
    GROUP BY 1, 2
)
SELECT age, CAST(rank AS INTEGER) AS rank, snomed_code, occurrences FROM (
    SELECT *, row_number() OVER (PARTITION BY age ORDER BY occurrences DESC, snomed_code) AS rank FROM counted
) WHERE rank <= 5
"""

CONDITION_RECORDING_LAG = _MODEL_CTES + """
SELECT CAST(CAST(recorded_date AS DATE) - CAST(onset_date_time AS DATE) AS INTEGER) AS lag_days, count(*) AS conditions
FROM stg_conditions WHERE onset_date_time IS NOT NULL AND recorded_date IS NOT NULL GROUP BY 1
"""

STATUS_SOURCE_COMPARISON = _MODEL_CTES + """
SELECT condition_status_concept_id AS code_status, clinical_status_concept_id AS clinical_status, count(*) AS conditions
FROM omop_condition_occurrence GROUP BY 1, 2
"""

UNMAPPED_CONDITION_CODES = _MODEL_CTES + """
SELECT condition_source_value AS snomed_code, count(*) AS occurrences, count(DISTINCT person_id) AS patients
FROM omop_condition_occurrence
WHERE condition_source_value IS NOT NULL
  AND condition_source_value NOT IN (SELECT concept_code FROM omop_concept WHERE concept_code IS NOT NULL)
GROUP BY 1
"""

CONCEPT_CODE_COLLISIONS = _MODEL_CTES + """
SELECT concept_code, count(*) AS rows, count(DISTINCT concept_id) AS concepts, count(DISTINCT concept_name) AS names,
       list_sort(list_distinct(list(vocabulary_id))) AS vocabularies
FROM omop_concept GROUP BY 1 HAVING count(*) >= 2
"""

APPROX_PATIENTS_PER_CODE_EXACT = _MODEL_CTES + """
SELECT condition_source_value AS snomed_code, count(*) AS total_occurrences,
       CAST(count(DISTINCT person_id) AS DOUBLE) AS patients_estimate
FROM omop_condition_occurrence GROUP BY 1
"""

CROSS_BATCH_PATIENTS = _LANDING_CTES + """
SELECT resource_id, count(DISTINCT batch_name) AS batches, list_sort(list_distinct(list(batch_name))) AS batch_names,
       count(DISTINCT CAST(resource AS VARCHAR)) = 1 AS same_content
FROM landed WHERE kind = 'patient' GROUP BY 1 HAVING count(DISTINCT batch_name) >= 2
"""

BATCH_LOAD_SUMMARY = _LANDING_CTES + """
, patient_ids AS (SELECT DISTINCT resource_id FROM landed WHERE kind = 'patient'),
conditions AS (
    SELECT batch_name, replace(json_extract_string(resource, '$.subject.reference'), 'urn:uuid:', '') AS subject
    FROM landed WHERE kind = 'condition'
),
file_counts AS (
    SELECT batch_name, count(*) AS files, count(*) FILTER (WHERE NOT is_document) AS bad_files,
           min(modified_at) AS first_modified, max(modified_at) AS last_modified
    FROM batch_files GROUP BY 1
),
landed_counts AS (
    SELECT batch_name, count(*) FILTER (WHERE kind = 'patient') AS patients,
           count(*) FILTER (WHERE kind = 'condition') AS conditions
    FROM landed GROUP BY 1
),
orphans AS (
    SELECT batch_name, count(*) AS orphan_conditions FROM conditions
    WHERE subject IS NULL OR subject NOT IN (SELECT resource_id FROM patient_ids)
    GROUP BY 1
)
SELECT d.batch_name, coalesce(f.files, 0) AS files, coalesce(f.bad_files, 0) AS bad_files,
       coalesce(l.patients, 0) AS patients, coalesce(l.conditions, 0) AS conditions,
       coalesce(o.orphan_conditions, 0) AS orphan_conditions, f.first_modified, f.last_modified
FROM dirs d LEFT JOIN file_counts f USING (batch_name) LEFT JOIN landed_counts l USING (batch_name)
LEFT JOIN orphans o USING (batch_name)
"""

UNPARSEABLE_DATES = _LANDING_CTES + r"""
, checked AS (
    SELECT object_key, batch_name, 'birthDate' AS field, json_extract(resource, '$.birthDate') AS v, false AS with_time
    FROM landed WHERE kind = 'patient'
    UNION ALL
    SELECT object_key, batch_name, f.field, json_extract(resource, '$.' || f.field), true
    FROM landed, (VALUES ('onsetDateTime'), ('recordedDate'), ('abatementDateTime')) f(field)
    WHERE kind = 'condition'
)
SELECT object_key, batch_name, field,
       CASE WHEN json_type(v) = 'VARCHAR' THEN json_extract_string(v, '$') ELSE CAST(v AS VARCHAR) END AS value
FROM checked
WHERE v IS NOT NULL AND json_type(v) <> 'NULL'
  AND NOT coalesce(
      json_type(v) = 'VARCHAR' AND CASE WHEN with_time
          THEN regexp_matches(json_extract_string(v, '$'), '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$')
               AND TRY_CAST(replace(regexp_extract(json_extract_string(v, '$'), '^(\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?)', 1), 'T', ' ') AS TIMESTAMP) IS NOT NULL
          ELSE regexp_matches(json_extract_string(v, '$'), '^\d{4}-\d{2}-\d{2}$')
               AND try_strptime(json_extract_string(v, '$'), '%Y-%m-%d') IS NOT NULL END, false)
"""

TIMEZONE_SHIFTED_ONSETS = _LANDING_CTES + r"""
, onsets AS (
    SELECT object_key, json_extract_string(resource, '$.onsetDateTime') AS onset_text
    FROM landed WHERE kind = 'condition' AND json_type(resource, '$.onsetDateTime') = 'VARCHAR'
),
shifted AS (
    SELECT object_key, onset_text,
           TRY_CAST(replace(regexp_extract(onset_text, '^(.*)([+-]\d{2}:\d{2})$', 1), 'T', ' ') AS TIMESTAMP) AS local_ts,
           (CASE WHEN substr(regexp_extract(onset_text, '([+-]\d{2}:\d{2})$', 1), 1, 1) = '-' THEN -1 ELSE 1 END)
             * (CAST(substr(regexp_extract(onset_text, '([+-]\d{2}:\d{2})$', 1), 2, 2) AS INTEGER) * 60
                + CAST(substr(regexp_extract(onset_text, '([+-]\d{2}:\d{2})$', 1), 5, 2) AS INTEGER)) AS offset_minutes
    FROM onsets
    WHERE regexp_matches(onset_text, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}:\d{2}$')
      AND NOT suffix(onset_text, '+00:00')
)
SELECT object_key, onset_text, CAST(local_ts AS DATE) AS local_date,
       CAST(local_ts - offset_minutes * INTERVAL 1 MINUTE AS DATE) AS utc_date
FROM shifted
WHERE local_ts IS NOT NULL AND CAST(local_ts AS DATE) <> CAST(local_ts - offset_minutes * INTERVAL 1 MINUTE AS DATE)
"""

RESOURCE_TYPE_PROFILE = _LANDING_CTES + """
, typed AS (
    SELECT batch_name, json_extract_string(resource, '$.resourceType') AS resource_type,
           resource IS NOT NULL AND json_type(resource, '$.id') = 'VARCHAR'
             AND json_extract_string(resource, '$.id') <> '' AS with_id,
           json_extract_string(resource, '$.id') AS rid
    FROM resources
)
SELECT batch_name, resource_type, count(*) AS entries, count(*) FILTER (WHERE with_id) AS with_id,
       count(*) FILTER (WHERE with_id AND resource_type IN ('Patient', 'Condition')) AS kept,
       count(DISTINCT rid) FILTER (WHERE with_id) AS distinct_ids
FROM typed GROUP BY 1, 2
"""

DUPLICATE_RESOURCES_IN_BATCH = _LANDING_CTES + """
SELECT batch_name, lower(resource_type) AS kind, resource_id, count(*) AS copies, count(DISTINCT path) AS files,
       count(DISTINCT CAST(resource AS VARCHAR)) > 1 AS differing, min(path) AS winner_path
FROM kept GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

LATE_FILES = _LANDING_CTES + """
SELECT b.path, b.batch_name, b.modified_at, t.landed_at, t.loaded
FROM batch_files b JOIN batch_tracking t ON t.batch_name = b.batch_name
WHERE t.landed AND t.landed_at IS NOT NULL AND b.modified_at > t.landed_at
"""

BATCH_LEDGER = """
WITH dirs AS (SELECT DISTINCT entry_name AS batch_name FROM root_listing WHERE is_dir)
SELECT coalesce(d.batch_name, t.batch_name) AS batch_name, coalesce(t.landed, false) AS landed, t.landed_at,
       coalesce(t.loaded, false) AS loaded, t.loaded_at, d.batch_name IS NOT NULL AS in_root
FROM dirs d FULL OUTER JOIN batch_tracking t ON t.batch_name = d.batch_name
"""

PENDING_BATCHES = """
WITH dirs AS (SELECT DISTINCT entry_name AS batch_name FROM root_listing WHERE is_dir)
SELECT d.batch_name, s.stage
FROM dirs d CROSS JOIN (VALUES ('landed'), ('loaded')) s(stage)
LEFT JOIN batch_tracking t ON t.batch_name = d.batch_name
WHERE NOT coalesce(CASE s.stage WHEN 'landed' THEN t.landed ELSE t.loaded END, false)
"""

MARK_BATCHES = """
WITH dirs AS (SELECT DISTINCT entry_name AS batch_name FROM root_listing WHERE is_dir)
SELECT coalesce(d.batch_name, t.batch_name) AS batch_name,
       CASE WHEN d.batch_name IS NOT NULL THEN true ELSE coalesce(t.landed, false) END AS landed,
       CASE WHEN d.batch_name IS NOT NULL THEN TIMESTAMP '2027-01-01 00:00:00' ELSE t.landed_at END AS landed_at,
       coalesce(t.loaded, false) AS loaded, t.loaded_at
FROM dirs d FULL OUTER JOIN batch_tracking t ON t.batch_name = d.batch_name
"""

QUALITY_REPORT = _MODEL_CTES + """
SELECT 'stg_patients' AS model, 'id' AS column_name, 'not_null' AS check_name, count(*) FILTER (WHERE id IS NULL) AS failures FROM stg_patients
UNION ALL SELECT 'stg_patients', 'name', 'not_null', count(*) FILTER (WHERE name IS NULL) FROM stg_patients
UNION ALL SELECT 'stg_patients', 'gender', 'not_null', count(*) FILTER (WHERE gender IS NULL) FROM stg_patients
UNION ALL SELECT 'stg_patients', 'birth_date', 'not_null', count(*) FILTER (WHERE birth_date IS NULL) FROM stg_patients
UNION ALL SELECT 'stg_conditions', 'id', 'not_null', count(*) FILTER (WHERE id IS NULL) FROM stg_conditions
UNION ALL SELECT 'omop_person', 'person_id', 'not_null', count(*) FILTER (WHERE person_id IS NULL) FROM omop_person
UNION ALL SELECT 'omop_person', 'gender_concept_id', 'not_null', count(*) FILTER (WHERE gender_concept_id IS NULL) FROM omop_person
UNION ALL SELECT 'omop_person', 'year_of_birth', 'not_null', count(*) FILTER (WHERE year_of_birth IS NULL) FROM omop_person
UNION ALL SELECT 'omop_person', 'month_of_birth', 'not_null', count(*) FILTER (WHERE month_of_birth IS NULL) FROM omop_person
UNION ALL SELECT 'omop_person', 'day_of_birth', 'not_null', count(*) FILTER (WHERE day_of_birth IS NULL) FROM omop_person
UNION ALL SELECT 'omop_person', 'birth_date', 'not_null', count(*) FILTER (WHERE birth_date IS NULL) FROM omop_person
UNION ALL SELECT 'omop_condition_occurrence', 'condition_occurrence_id', 'not_null', count(*) FILTER (WHERE condition_occurrence_id IS NULL) FROM omop_condition_occurrence
UNION ALL SELECT 'omop_condition_occurrence', 'person_id', 'not_null', count(*) FILTER (WHERE person_id IS NULL) FROM omop_condition_occurrence
UNION ALL SELECT 'omop_condition_occurrence', 'condition_concept_id', 'not_null', count(*) FILTER (WHERE condition_concept_id IS NULL) FROM omop_condition_occurrence
UNION ALL SELECT 'omop_condition_occurrence', 'condition_start_date', 'not_null', count(*) FILTER (WHERE condition_start_date IS NULL) FROM omop_condition_occurrence
UNION ALL SELECT 'omop_condition_occurrence', 'condition_type_concept_id', 'not_null', count(*) FILTER (WHERE condition_type_concept_id IS NULL) FROM omop_condition_occurrence
UNION ALL SELECT 'omop_condition_occurrence', 'condition_status_concept_id', 'not_null', count(*) FILTER (WHERE condition_status_concept_id IS NULL) FROM omop_condition_occurrence
UNION ALL SELECT 'omop_concept', 'concept_id', 'not_null', count(*) FILTER (WHERE concept_id IS NULL) FROM omop_concept
UNION ALL SELECT 'omop_person', 'person_id', 'unique', count(*) FROM (SELECT person_id FROM omop_person WHERE person_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'omop_condition_occurrence', 'condition_occurrence_id', 'unique', count(*) FROM (SELECT condition_occurrence_id FROM omop_condition_occurrence WHERE condition_occurrence_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'omop_concept', 'concept_id', 'unique', count(*) FROM (SELECT concept_id FROM omop_concept WHERE concept_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'omop_person', 'gender_concept_id', 'accepted_values', count(DISTINCT gender_concept_id) FROM omop_person WHERE gender_concept_id NOT IN (0, 8507, 8532)
UNION ALL SELECT 'omop_condition_occurrence', 'condition_status_concept_id', 'accepted_values', count(DISTINCT condition_status_concept_id) FROM omop_condition_occurrence WHERE condition_status_concept_id NOT IN (0, 9181, 37109701)
UNION ALL SELECT 'omop_condition_occurrence', 'person_id', 'relationships', count(*) FROM omop_condition_occurrence WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT person_id FROM omop_person WHERE person_id IS NOT NULL)
"""

CHECK_NOT_NULL = _MODEL_CTES + """
SELECT 'stg_patients' AS model, 'id' AS column_name, id AS row_id FROM stg_patients WHERE id IS NULL
UNION ALL SELECT 'stg_patients', 'name', id FROM stg_patients WHERE name IS NULL
UNION ALL SELECT 'stg_patients', 'gender', id FROM stg_patients WHERE gender IS NULL
UNION ALL SELECT 'stg_patients', 'birth_date', id FROM stg_patients WHERE birth_date IS NULL
UNION ALL SELECT 'stg_conditions', 'id', id FROM stg_conditions WHERE id IS NULL
UNION ALL SELECT 'omop_person', 'person_id', person_id FROM omop_person WHERE person_id IS NULL
UNION ALL SELECT 'omop_person', 'gender_concept_id', person_id FROM omop_person WHERE gender_concept_id IS NULL
UNION ALL SELECT 'omop_person', 'year_of_birth', person_id FROM omop_person WHERE year_of_birth IS NULL
UNION ALL SELECT 'omop_person', 'month_of_birth', person_id FROM omop_person WHERE month_of_birth IS NULL
UNION ALL SELECT 'omop_person', 'day_of_birth', person_id FROM omop_person WHERE day_of_birth IS NULL
UNION ALL SELECT 'omop_person', 'birth_date', person_id FROM omop_person WHERE birth_date IS NULL
UNION ALL SELECT 'omop_condition_occurrence', 'condition_occurrence_id', condition_occurrence_id FROM omop_condition_occurrence WHERE condition_occurrence_id IS NULL
UNION ALL SELECT 'omop_condition_occurrence', 'person_id', condition_occurrence_id FROM omop_condition_occurrence WHERE person_id IS NULL
UNION ALL SELECT 'omop_condition_occurrence', 'condition_concept_id', condition_occurrence_id FROM omop_condition_occurrence WHERE condition_concept_id IS NULL
UNION ALL SELECT 'omop_condition_occurrence', 'condition_start_date', condition_occurrence_id FROM omop_condition_occurrence WHERE condition_start_date IS NULL
UNION ALL SELECT 'omop_condition_occurrence', 'condition_type_concept_id', condition_occurrence_id FROM omop_condition_occurrence WHERE condition_type_concept_id IS NULL
UNION ALL SELECT 'omop_condition_occurrence', 'condition_status_concept_id', condition_occurrence_id FROM omop_condition_occurrence WHERE condition_status_concept_id IS NULL
UNION ALL SELECT 'omop_concept', 'concept_id', CAST(concept_id AS VARCHAR) FROM omop_concept WHERE concept_id IS NULL
"""

DUPLICATE_KEYS = _MODEL_CTES + """
SELECT 'omop_person' AS model, person_id AS key_value, count(*) AS rows FROM omop_person WHERE person_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'omop_condition_occurrence', condition_occurrence_id, count(*) FROM omop_condition_occurrence WHERE condition_occurrence_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'omop_concept', CAST(concept_id AS VARCHAR), count(*) FROM omop_concept WHERE concept_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
"""

UNACCEPTED_VALUES = _MODEL_CTES + """
SELECT 'omop_person' AS model, 'gender_concept_id' AS column_name, gender_concept_id AS value, count(*) AS rows
FROM omop_person WHERE gender_concept_id NOT IN (0, 8507, 8532) GROUP BY 3
UNION ALL
SELECT 'omop_condition_occurrence', 'condition_status_concept_id', condition_status_concept_id, count(*)
FROM omop_condition_occurrence WHERE condition_status_concept_id NOT IN (0, 9181, 37109701) GROUP BY 3
"""

ORPHAN_CONDITIONS = _MODEL_CTES + """
SELECT condition_occurrence_id, person_id FROM omop_condition_occurrence
WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT person_id FROM omop_person WHERE person_id IS NOT NULL)
"""

INGEST_BATCHES = _LANDING_CTES + """
SELECT d.batch_name,
       d.batch_name NOT IN (SELECT batch_name FROM bad_batches) AS landed,
       d.batch_name NOT IN (SELECT batch_name FROM bad_batches) AS loaded,
       (SELECT count(*) FROM landed l WHERE l.batch_name = d.batch_name AND l.kind = 'patient') AS patient_rows,
       (SELECT count(*) FROM landed l WHERE l.batch_name = d.batch_name AND l.kind = 'condition') AS condition_rows
FROM dirs d
"""

LOAD_LANDED = r"""
WITH v AS (
    SELECT regexp_extract(object_key, '^(.*)/([^/]*)/([^/]*)$', 1) AS batch_name,
           regexp_extract(object_key, '^(.*)/([^/]*)/([^/]*)$', 2) AS kind,
           coalesce(json_type(TRY_CAST(body AS JSON)) = 'OBJECT', false) AS readable
    FROM landed_objects
)
SELECT batch_name, kind, count(*) AS objects, count(*) FILTER (WHERE NOT readable) AS skipped,
       count(*) FILTER (WHERE readable) AS rows
FROM v GROUP BY 1, 2
"""

LANDING_ZONE_RECONCILE = _LANDING_TEMPLATE.replace(
    "{file_filter}",
    "f.modified_at <= (SELECT t.landed_at FROM batch_tracking t WHERE t.landed AND "
    "t.batch_name = regexp_extract(f.path, '^([^/]*)/([^/]+)$', 1))",
) + r"""
, checked AS (
    SELECT t.batch_name FROM batch_tracking t JOIN dirs d USING (batch_name) WHERE t.landed
),
expected AS (
    SELECT object_key, batch_name, CAST(resource AS VARCHAR) AS body FROM landed
    WHERE batch_name IN (SELECT batch_name FROM checked)
),
actual AS (
    SELECT object_key, regexp_extract(object_key, '^(.*)/([^/]*)/([^/]*)$', 1) AS batch_name,
           coalesce(json_type(TRY_CAST(body AS JSON)) = 'OBJECT', false) AS readable,
           CAST(json_extract(TRY_CAST(body AS JSON), '$') AS VARCHAR) AS body
    FROM landed_objects
    WHERE regexp_extract(object_key, '^(.*)/([^/]*)/([^/]*)$', 1) IN (SELECT batch_name FROM checked)
)
SELECT coalesce(e.object_key, a.object_key) AS object_key, coalesce(e.batch_name, a.batch_name) AS batch_name,
       CASE WHEN a.object_key IS NULL THEN 'missing'
            WHEN e.object_key IS NULL THEN 'unexpected'
            WHEN NOT a.readable THEN 'unreadable'
            ELSE 'different' END AS issue
FROM expected e FULL OUTER JOIN actual a ON a.object_key = e.object_key
WHERE a.object_key IS NULL OR e.object_key IS NULL OR NOT a.readable OR e.body <> a.body
"""

PATIENTS_WITHOUT_CONDITIONS = _MODEL_CTES + """
SELECT person_id, gender_source_value, year_of_birth FROM omop_person p
WHERE NOT EXISTS (SELECT 1 FROM omop_condition_occurrence o WHERE o.person_id = p.person_id)
"""

FIRST_CONDITION_PER_PATIENT = _MODEL_CTES + """
SELECT person_id, condition_occurrence_id, condition_source_value AS snomed_code, condition_start_date FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY condition_start_date, condition_occurrence_id,
                                                      condition_source_value NULLS FIRST) AS rn
    FROM omop_condition_occurrence
    WHERE person_id IS NOT NULL AND condition_start_date IS NOT NULL
) WHERE rn = 1
"""

MAP_CONDITION_CONCEPTS = _MODEL_CTES + """
, numbered AS (
    SELECT row_number() OVER () AS n, id, subject_reference, code_coding,
           CASE WHEN json_type(code_coding) = 'ARRAY' THEN json_extract(code_coding, '$[*]') ELSE [] END AS codings
    FROM stg_conditions
),
codes AS (
    SELECT n, unnest(codings) AS coding, generate_subscripts(codings, 1) AS place FROM numbered
),
matches AS (
    SELECT n, place, concept_id FROM codes JOIN omop_concept ON concept_code = json_extract_string(coding, '$.code') AND standard_concept = 'S'
)
SELECT id AS condition_occurrence_id, subject_reference AS person_id, json_extract_string(code_coding, '$[0].code') AS condition_source_value,
       CAST(coalesce((SELECT concept_id FROM matches m WHERE m.n = c.n ORDER BY place, concept_id LIMIT 1), 0) AS BIGINT) AS condition_concept_id
FROM numbered c
"""

CONDITION_ERAS = _MODEL_CTES + """
, occurrences AS (
    SELECT person_id, condition_source_value AS snomed_code, condition_start_date AS starts,
           greatest(condition_start_date, coalesce(condition_end_date, condition_start_date)) AS ends
    FROM omop_condition_occurrence
    WHERE person_id IS NOT NULL AND condition_source_value IS NOT NULL AND condition_start_date IS NOT NULL
),
-- An era opens on each start date that no earlier occurrence reaches.
opening AS (
    SELECT DISTINCT person_id, snomed_code, starts FROM occurrences o
    WHERE NOT EXISTS (SELECT 1 FROM occurrences e WHERE e.person_id = o.person_id AND e.snomed_code = o.snomed_code
                      AND e.starts < o.starts AND e.ends + 30 >= o.starts)
)
SELECT o.person_id, o.snomed_code, p.starts AS era_start, max(o.ends) AS era_end, count(*) AS occurrences
FROM occurrences o ASOF JOIN opening p ON p.person_id = o.person_id AND p.snomed_code = o.snomed_code AND o.starts >= p.starts
GROUP BY 1, 2, 3
"""

CONDITION_INCIDENCE_BY_AGE = _MODEL_CTES + """
, born AS (
    SELECT person_id, min(year_of_birth) AS born FROM omop_person WHERE person_id IS NOT NULL AND year_of_birth IS NOT NULL GROUP BY 1
),
onsets AS (
    SELECT person_id, condition_source_value AS snomed_code, CAST(min(year(condition_start_date)) - any_value(born) AS INTEGER) AS age
    FROM omop_condition_occurrence JOIN born USING (person_id)
    WHERE condition_source_value IS NOT NULL AND condition_start_date <= DATE '2026-01-01' AND year(condition_start_date) >= born
    GROUP BY 1, 2
),
new AS (SELECT snomed_code, age, count(*) AS new_patients FROM onsets GROUP BY 1, 2),
counted AS (
    SELECT snomed_code, age, new_patients,
           (SELECT count(*) FROM born WHERE 2026 - born >= n.age)
           - (SELECT count(*) FROM onsets o JOIN born b USING (person_id)
              WHERE o.snomed_code = n.snomed_code AND o.age < n.age AND 2026 - b.born >= n.age) AS at_risk
    FROM new n
)
SELECT snomed_code, age, new_patients, at_risk, new_patients / at_risk AS incidence FROM counted
"""

CONDITION_COMORBIDITY = _MODEL_CTES + """
, has AS (
    SELECT DISTINCT person_id, condition_source_value AS code FROM omop_condition_occurrence
    WHERE person_id IS NOT NULL AND condition_source_value IS NOT NULL
),
patients AS (SELECT code, count(*) AS n FROM has GROUP BY 1),
pairs AS (
    SELECT a.code AS code_a, b.code AS code_b, count(*) AS patients_both
    FROM has a JOIN has b ON a.person_id = b.person_id AND a.code < b.code GROUP BY 1, 2
)
SELECT code_a, code_b, a.n AS patients_a, b.n AS patients_b, patients_both,
       CAST(patients_both AS DOUBLE) * (SELECT count(DISTINCT person_id) FROM has) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN patients a ON a.code = code_a JOIN patients b ON b.code = code_b
"""

OMOP_VISIT_OCCURRENCE = _LANDING_TEMPLATE.replace("{file_filter}", "TRUE").replace("('Patient', 'Condition')", "('Patient', 'Condition', 'Encounter')") + r"""
, referring AS (
    SELECT replace(json_extract_string(resource, '$.encounter.reference'), 'urn:uuid:', '') AS id, count(*) AS n
    FROM landed WHERE kind = 'condition' GROUP BY 1
),
texts AS (
    SELECT *, json_extract_string(resource, '$.period.start') AS starts, json_extract_string(resource, '$.period.end') AS ends
    FROM landed WHERE kind = 'encounter'
)
SELECT batch_name, resource_id AS visit_occurrence_id, replace(json_extract_string(resource, '$.subject.reference'), 'urn:uuid:', '') AS person_id,
       CASE WHEN regexp_matches(starts, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$')
            THEN TRY_CAST(replace(regexp_extract(starts, '^(\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?)', 1), 'T', ' ') AS TIMESTAMP) END AS visit_start,
       CASE WHEN regexp_matches(ends, '^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$')
            THEN TRY_CAST(replace(regexp_extract(ends, '^(\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?)', 1), 'T', ' ') AS TIMESTAMP) END AS visit_end,
       json_extract_string(resource, '$.class.code') AS visit_source_value, CAST(coalesce(n, 0) AS BIGINT) AS conditions
FROM texts LEFT JOIN referring ON referring.id = resource_id
"""

REFRESH_CHANGED_BATCHES = _LANDING_CTES + r"""
, late AS (
    SELECT b.batch_name, count(*) AS late_files
    FROM batch_files b JOIN batch_tracking t ON t.batch_name = b.batch_name
    WHERE t.landed AND b.modified_at > t.landed_at GROUP BY 1
),
before AS (
    SELECT object_key, regexp_extract(object_key, '^(.*)/([^/]*)/([^/]*)$', 1) AS batch_name,
           CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN CAST(json_extract(TRY_CAST(body AS JSON), '$') AS VARCHAR) END AS body
    FROM landed_objects
),
changes AS (
    SELECT coalesce(l.batch_name, b.batch_name) AS batch_name,
           CASE WHEN b.object_key IS NULL THEN 'inserted' WHEN l.object_key IS NULL THEN 'removed'
                WHEN b.body = CAST(l.resource AS VARCHAR) THEN 'unchanged' ELSE 'updated' END AS change
    FROM landed l FULL OUTER JOIN before b ON b.object_key = l.object_key
)
SELECT l.batch_name, l.batch_name NOT IN (SELECT batch_name FROM bad_batches) AS refreshed, l.late_files,
       count(*) FILTER (refreshed AND change = 'inserted') AS inserted, count(*) FILTER (refreshed AND change = 'updated') AS updated,
       count(*) FILTER (refreshed AND change = 'unchanged') AS unchanged, count(*) FILTER (refreshed AND change = 'removed') AS removed
FROM late l LEFT JOIN changes c ON c.batch_name = l.batch_name
GROUP BY 1, 2, 3
"""
