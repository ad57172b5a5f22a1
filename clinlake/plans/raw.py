"""Loading landed objects into the raw patient and condition tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.operators.flatten import SEPARATOR, FlatColumn, discover_columns, flatten_objects

RAW_TABLES = {"patient": "raw_patients", "condition": "raw_conditions"}
KINDS = tuple(RAW_TABLES)
# In place of a kind: objects whose body isn't a JSON object.
UNREADABLE = None

# The raw columns that staging reads, by kind: those with JSON values and those
# with text.  ``a_b`` is the field b of the object a, or a field named a_b.
STAGED_JSON = {
    "patient": ("name", "telecom", "address", "contact", "communication", "maritalStatus_coding"),
    "condition": ("clinicalStatus_coding", "verificationStatus_coding", "code_coding"),
}
STAGED_TEXT = {
    "patient": ("resourceType", "id", "gender", "birthDate", "multipleBirthBoolean", "multipleBirthInteger", "maritalStatus_text"),
    "condition": ("resourceType", "id", "onsetDateTime", "recordedDate", "abatementDateTime", "code_text", "subject_reference", "encounter_reference"),
}


def staged_columns(kind: str) -> list[FlatColumn]:
    """The raw columns that staging reads, known without looking at the data."""
    return [
        FlatColumn(tuple(name.split(SEPARATOR)), name, is_json, ((name,),) if SEPARATOR in name else (), opened=True)
        for names, is_json in ((STAGED_JSON[kind], True), (STAGED_TEXT[kind], False)) for name in names
    ]


def raw_columns(objects: DataFrame) -> dict[str, list[FlatColumn]]:
    """The flattened columns of each kind's readable objects (one job).

    Under ``UNREADABLE`` there is a column only if some objects are unreadable:
    a stand-in takes their place, so that nobody has to parse all bodies again
    to find out."""
    readable = F.col("readable") if "readable" in objects.columns else F.col("resource").isNotNull()
    seen = objects.select(
        F.when(readable, F.col("kind")).alias("kind"),
        F.when(readable, F.col("resource")).otherwise(F.parse_json(F.lit('{"unreadable": true}'))).alias("resource"))
    found = discover_columns(seen, "resource", by="kind")
    return {kind: found.get(kind, []) for kind in (*KINDS, UNREADABLE)}


def raw_table(objects: DataFrame, kind: str, columns: list[FlatColumn]) -> DataFrame:
    """The raw rows of one kind: ``batch_name`` then the flattened columns.

    ``objects`` holds ``batch_name``, ``kind`` and ``resource`` (a VARIANT,
    NULL for an unreadable object, which is skipped).  A ``readable`` column,
    when present, says which objects parse, so the parse is not repeated in
    a filter."""
    readable = F.col("readable") if "readable" in objects.columns else F.col("resource").isNotNull()
    rows = objects.filter((F.col("kind") == kind) & readable)
    return flatten_objects(rows, columns, "resource", keep=("batch_name",))


def raw_tables(objects: DataFrame) -> dict[str, DataFrame]:
    """Both raw tables, keyed ``raw_patients`` and ``raw_conditions``."""
    cols = raw_columns(objects)
    return {RAW_TABLES[k]: raw_table(objects, k, cols[k]) for k in KINDS}
