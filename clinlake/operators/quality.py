"""Declarative data tests over the modelled tables.

Each check returns its violating rows (no rows is a pass); ``quality_report``
runs the declared suite and returns one failure count per test.  NULL
handling follows the usual data-test rules: ``unique`` and
``accepted_values`` ignore NULLs and ``relationships`` ignores NULL keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.functions.codes import ACCEPTED_GENDER_CONCEPTS, ACCEPTED_STATUS_CONCEPTS


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values seen more than once, with their row counts."""
    return df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def check_accepted_values(df: DataFrame, col: str, values: tuple) -> DataFrame:
    """Non-NULL values outside the accepted list, with their row counts."""
    return (
        df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows with a non-NULL key that no parent row carries."""
    keys = parent.select(F.col(field).alias("_parent_key")).filter(F.col("_parent_key").isNotNull()).distinct()
    return child.filter(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    kind: str
    values: tuple = ()
    parent: str = ""
    parent_field: str = ""


# The declared tests of the staging and OMOP models.
NOT_NULL_COLUMNS = {
    "stg_patients": ("id", "name", "gender", "birth_date"),
    "stg_conditions": ("id",),
    "omop_person": ("person_id", "gender_concept_id", "year_of_birth", "month_of_birth", "day_of_birth", "birth_date"),
    "omop_condition_occurrence": (
        "condition_occurrence_id", "person_id", "condition_concept_id", "condition_start_date",
        "condition_type_concept_id", "condition_status_concept_id",
    ),
    "omop_concept": ("concept_id",),
}
UNIQUE_COLUMNS = {
    "omop_person": "person_id",
    "omop_condition_occurrence": "condition_occurrence_id",
    "omop_concept": "concept_id",
}
DECLARED_CHECKS = (
    *[Check(m, c, "not_null") for m, cols in NOT_NULL_COLUMNS.items() for c in cols],
    *[Check(m, c, "unique") for m, c in UNIQUE_COLUMNS.items()],
    Check("omop_person", "gender_concept_id", "accepted_values", ACCEPTED_GENDER_CONCEPTS),
    Check("omop_condition_occurrence", "condition_status_concept_id", "accepted_values", ACCEPTED_STATUS_CONCEPTS),
    Check("omop_condition_occurrence", "person_id", "relationships", parent="omop_person", parent_field="person_id"),
)

# Column holding each model's row identity, for row-level reports.
ROW_ID_COLUMNS = {
    "stg_patients": "id",
    "stg_conditions": "id",
    "omop_person": "person_id",
    "omop_condition_occurrence": "condition_occurrence_id",
    "omop_concept": "concept_id",
}

REPORT_SCHEMA = "model string, column_name string, check_name string, failures long"


def _one(model: str, column: str, check: str, failures) -> list:
    return [F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(check).alias("check_name"),
            failures.cast("long").alias("failures")]


def quality_report(tables: dict[str, DataFrame], checks: tuple[Check, ...] = DECLARED_CHECKS) -> DataFrame:
    """One row per declared test with its failure count.

    All not-null tests of a table run as one aggregation (one scan); each
    other test is one aggregation of its own; the rows are unioned."""
    parts = []
    by_model: dict[str, list[str]] = {}
    for c in checks:
        if c.kind == "not_null":
            by_model.setdefault(c.model, []).append(c.column)
    for model, cols in by_model.items():
        counts = tables[model].agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("failures")) for i, c in enumerate(cols)])
        parts.append(counts.select(F.inline(pairs)).select(
            F.lit(model).alias("model"), "column_name", F.lit("not_null").alias("check_name"), F.col("failures").cast("long")
        ))
    for c in checks:
        if c.kind == "unique":
            failing = check_unique(tables[c.model], c.column)
        elif c.kind == "accepted_values":
            failing = check_accepted_values(tables[c.model], c.column, c.values)
        elif c.kind == "relationships":
            failing = check_relationship(tables[c.model], c.column, tables[c.parent], c.parent_field)
        else:
            continue
        parts.append(failing.agg(F.count(F.lit(1)).alias("f")).select(*_one(c.model, c.column, c.kind, F.col("f"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_null_failures(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (row, tested column) whose value is NULL, with the row id."""
    out = None
    for model, cols in NOT_NULL_COLUMNS.items():
        t = tables[model]
        rid = F.col(ROW_ID_COLUMNS[model]).cast("string")
        flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
        part = t.select(rid.alias("row_id"), F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("column_name"))
        part = part.select(F.lit(model).alias("model"), "column_name", "row_id")
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows of a keyed OMOP table."""
    out = None
    for model, key in UNIQUE_COLUMNS.items():
        part = check_unique(tables[model], key).select(
            F.lit(model).alias("model"), F.col(key).cast("string").alias("key_value"), "rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


def unaccepted_values(tables: dict[str, DataFrame], checks: tuple[Check, ...] = DECLARED_CHECKS) -> DataFrame:
    """Values outside their accepted lists, with their row counts."""
    out = None
    for c in checks:
        if c.kind != "accepted_values":
            continue
        part = check_accepted_values(tables[c.model], c.column, c.values).select(
            F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"),
            F.col(c.column).cast("int").alias("value"), "rows",
        )
        out = part if out is None else out.unionByName(part)
    return out


def orphan_conditions(conditions: DataFrame, persons: DataFrame) -> DataFrame:
    """Condition occurrences whose person id no person row carries."""
    return check_relationship(conditions, "person_id", persons, "person_id").select("condition_occurrence_id", "person_id")
