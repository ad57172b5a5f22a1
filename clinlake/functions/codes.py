"""Code and identifier expressions of the clinical models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinlake.functions.json import ColumnOrName, _col

# OMOP concept ids used by the models.
MALE_CONCEPT = 8507
FEMALE_CONCEPT = 8532
UNKNOWN_CONCEPT = 0
ACTIVE_STATUS_CONCEPT = 9181
RESOLVED_STATUS_CONCEPT = 37109701
EHR_RECORD_TYPE_CONCEPT = 32840

ACCEPTED_GENDER_CONCEPTS = (UNKNOWN_CONCEPT, MALE_CONCEPT, FEMALE_CONCEPT)
ACCEPTED_STATUS_CONCEPTS = (UNKNOWN_CONCEPT, ACTIVE_STATUS_CONCEPT, RESOLVED_STATUS_CONCEPT)

# Prefix removed from FHIR references to turn them into plain ids.
UUID_REFERENCE_PREFIX = "urn:uuid:"

# Resource types kept by ingest, and the landing folder ("kind") of each.
KEPT_RESOURCE_TYPES = ("Patient", "Condition")
ENCOUNTER = "Encounter"


def strip_reference(c: ColumnOrName) -> Column:
    """Remove every ``urn:uuid:`` from a reference; other forms such as
    ``Patient/123`` are left unchanged."""
    return F.replace(_col(c), F.lit(UUID_REFERENCE_PREFIX), F.lit(""))


def first_code(coding: ColumnOrName) -> Column:
    """The ``code`` of the first element of a coding array (a VARIANT), as
    text, whatever its code system.  NULL when missing or empty."""
    return F.try_variant_get(_col(coding), "$[0].code", "string")


def gender_concept(gender: ColumnOrName) -> Column:
    """male 8507 and female 8532, ignoring case; anything else or NULL 0."""
    g = F.lower(_col(gender))
    return (
        F.when(g == "male", F.lit(MALE_CONCEPT))
        .when(g == "female", F.lit(FEMALE_CONCEPT))
        .otherwise(F.lit(UNKNOWN_CONCEPT))
        .cast("int")
    )


def status_concept(code: ColumnOrName) -> Column:
    """Case-sensitive: active 9181, resolved 37109701, anything else or NULL 0."""
    c = _col(code)
    return (
        F.when(c == "active", F.lit(ACTIVE_STATUS_CONCEPT))
        .when(c == "resolved", F.lit(RESOLVED_STATUS_CONCEPT))
        .otherwise(F.lit(UNKNOWN_CONCEPT))
        .cast("int")
    )


def resource_kind(resource_type: ColumnOrName) -> Column:
    """The landing folder of a resource type: its name in lower case."""
    return F.lower(_col(resource_type))


def resource_key(batch: ColumnOrName, resource_type: ColumnOrName, resource_id: ColumnOrName) -> Column:
    """Landing key ``<batch>/<lower-case type>/<id>.json``."""
    return F.concat_ws("/", _col(batch), resource_kind(resource_type), F.concat(_col(resource_id), F.lit(".json")))


# A landing key split into batch (which may itself hold '/'), kind and file.
_KEY_PATTERN = r"^(.*)/([^/]*)/([^/]*)$"


def batch_of_key(key: ColumnOrName) -> Column:
    """The batch part of a landing key: everything before its last two parts."""
    return F.regexp_extract(_col(key), _KEY_PATTERN, 1)


def kind_of_key(key: ColumnOrName) -> Column:
    """The kind part of a landing key (``patient`` or ``condition``)."""
    return F.regexp_extract(_col(key), _KEY_PATTERN, 2)


def id_of_key(key: ColumnOrName) -> Column:
    """The resource id of a landing key (the file name without ``.json``)."""
    return F.regexp_replace(F.regexp_extract(_col(key), _KEY_PATTERN, 3), r"\.json$", "")
