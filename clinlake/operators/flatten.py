"""Flattening resources into raw tables whose columns grow over time.

Nested objects become columns named by their key path joined with ``_``
(case kept, so ``maritalStatus.coding`` becomes ``maritalStatus_coding``);
arrays and everything inside them stay whole as JSON.  A column is a JSON
column when any of its values is a list or object; other columns hold text.
Top-level ``extension``, ``identifier``, ``text_status`` and ``text_div`` are
dropped; an ``extension`` inside ``address`` stays inside it.

The column set is discovered with one distributed pass: every object is
unfolded into (path, value) rows level by level with ``explode_outer`` over
its field map, and the distinct paths are aggregated.  Only the catalog of
paths, which is as small as the schema, reaches the driver; the wide table
is then one narrow ``select`` of ``try_variant_get`` per column, without any
shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.functions.json import as_object_map, is_json_container, is_object, value_at, variant_to_text

# Top-level flattened columns the raw tables never keep.
IGNORED_FIELDS = ("extension", "identifier", "text_status", "text_div")

# Object nesting levels unfolded in one pass; deeper objects trigger a wider pass.
DEFAULT_MAX_DEPTH = 4

SEPARATOR = "_"

# Columns that the raw tables add themselves; a key of that name gets a suffix.
RESERVED_NAMES = ("batch_name", "row_removed")


@dataclass(frozen=True)
class FlatColumn:
    """One flattened column: its key path, name and whether it holds JSON.

    ``others`` are further key paths with the same name (a key may hold ``_``):
    an object's first value under these paths fills the column, its second one
    a column of its own (``nth`` 1) and so on, so none is lost.  ``opened``: some
    rows hold an object here, whose fields are columns of their own.
    """

    path: tuple[str, ...]
    name: str
    is_json: bool
    others: tuple[tuple[str, ...], ...] = ()
    opened: bool = False
    nth: int = 0


def unfold_paths(objects: DataFrame, resource_col: str = "resource", keep: tuple[str, ...] = (),
                 max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """One row per leaf (path, value) of every object.

    Objects are opened level by level; any other value (scalar, array, JSON
    null) is a leaf.  An empty object has no leaves, so it adds no column.
    Rows still holding an object after ``max_depth`` levels keep
    ``open = true``; callers retry with more depth when they see one.
    Returns ``keep`` columns plus ``path`` (array<string>), ``value``
    (VARIANT) and ``open``.
    """
    cur = objects.select(
        *keep,
        F.array().cast("array<string>").alias("path"),
        F.col(resource_col).alias("value"),
        F.lit(True).alias("open"),
    ).filter(F.col("value").isNotNull())
    for _ in range(max_depth):
        fields = F.when(F.col("open"), as_object_map("value"))
        step = cur.select(*keep, "path", "value", "open", F.explode_outer(fields).alias("k", "v"))
        # An opened object with no fields left an empty row: it adds nothing.
        step = step.filter(~(F.col("open") & F.col("k").isNull()))
        cur = step.select(
            *keep,
            F.when(F.col("open"), F.concat("path", F.array("k"))).otherwise(F.col("path")).alias("path"),
            F.when(F.col("open"), F.col("v")).otherwise(F.col("value")).alias("value"),
            F.when(F.col("open"), is_object("v")).otherwise(F.lit(False)).alias("open"),
        )
    return cur


def column_name(path: tuple[str, ...] | list[str]) -> str:
    """The flattened column name of a key path."""
    return SEPARATOR.join(path)


def path_catalog(objects: DataFrame, resource_col: str = "resource", by: tuple[str, ...] = (),
                 batch_col: str | None = None, max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """Aggregated leaf paths: per ``by`` group and path, whether any value is a
    list or object (``is_json``), how many values are not NULL, and — given a
    batch column — how many distinct batches supply a non-NULL value.
    Also returns rows with ``open = true`` when ``max_depth`` was too small."""
    keep = tuple(by) + ((batch_col,) if batch_col else ())
    leaves = unfold_paths(objects, resource_col, keep, max_depth)
    present = ~F.is_variant_null("value")
    aggs = [
        F.max(F.when(present, is_json_container("value").cast("int")).otherwise(F.lit(0))).cast("boolean").alias("is_json"),
        F.count(F.when(present, F.lit(1))).alias("non_null"),
        F.max(F.col("open").cast("int")).cast("boolean").alias("open"),
    ]
    if batch_col:
        aggs.append(F.count_distinct(F.when(present, F.col(batch_col))).alias("batches"))
    return leaves.groupBy(*by, "path").agg(*aggs)


def discover_columns(objects: DataFrame, resource_col: str = "resource", by: str | None = None,
                     max_depth: int = DEFAULT_MAX_DEPTH) -> dict[str | None, list[FlatColumn]]:
    """The flattened columns of a set of objects, per value of ``by``.

    Runs one aggregation job; the result is schema-sized.  Ignored fields are
    removed and the columns are sorted by name.
    """
    group = (by,) if by else ()
    while True:
        catalog = path_catalog(objects, resource_col, group, None, max_depth)
        rows = catalog.select(*group, "path", "is_json", "open").collect()
        if not any(r["open"] for r in rows):
            break
        max_depth *= 2
    out: dict[str | None, dict[str, FlatColumn]] = {}
    parents = {(r[by] if by else None, tuple(r["path"][:n])) for r in rows for n in range(1, len(r["path"]))}
    for r in sorted(rows, key=lambda r: tuple(r["path"])):
        key = r[by] if by else None
        path = tuple(r["path"])
        name = column_name(path)
        if len(path) == 0 or name in IGNORED_FIELDS:
            continue
        if name in RESERVED_NAMES:
            name += SEPARATOR
        cols = out.setdefault(key, {})
        opened = (key, path) in parents
        prev = cols.get(name)
        if prev is None:
            cols[name] = FlatColumn(path, name, bool(r["is_json"]), (), opened)
        else:
            cols[name] = FlatColumn(prev.path, name, prev.is_json or bool(r["is_json"]), (*prev.others, path), prev.opened or opened)
    for cols in out.values():
        for c in [c for c in cols.values() if c.others]:
            name = c.name
            for nth in range(1, len(c.others) + 1):
                while name in cols:
                    name += SEPARATOR
                cols[name] = replace(c, name=name, nth=nth)
    return {k: sorted(v.values(), key=lambda c: c.name) for k, v in out.items()}


def flatten_objects(objects: DataFrame, columns: list[FlatColumn], resource_col: str = "resource",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """The wide table: ``keep`` columns, then one column per flattened path.

    JSON columns are VARIANT (a JSON null becomes NULL); the others are text,
    with numbers and booleans as their JSON text.  Narrow: no shuffle.
    """
    exprs = []
    for c in columns:
        values = []
        for path in (c.path, *c.others):
            v = value_at(resource_col, path)
            present = ~F.is_variant_null(v)
            v = F.when(present & ~is_object(v) if c.opened else present, v)
            values.append(v if c.is_json else variant_to_text(v))
        filled = F.get(F.filter(F.array(*values), lambda v: v.isNotNull()), F.lit(c.nth)) if c.others else values[0]
        exprs.append(filled.alias(c.name))
    return objects.select(*keep, *exprs)


def evolve_schema(incoming: DataFrame, existing: T.StructType | None) -> DataFrame:
    """Conform new raw rows to a stored table's schema without retyping it.

    Columns the table has keep the table's type (JSON text for a VARIANT
    column stored as text, a VARIANT for text stored as JSON); new columns are
    added with their own type, so older rows read NULL for them.  Columns the
    new rows lack are left out; a merged read gives NULL there.
    """
    if existing is None:
        return incoming
    stored = {f.name: f.dataType for f in existing.fields}
    exprs = []
    for f in incoming.schema.fields:
        want = stored.get(f.name)
        col = F.col(f"`{f.name}`")
        if want is None or want == f.dataType:
            exprs.append(col)
        elif isinstance(want, T.StringType) and isinstance(f.dataType, T.VariantType):
            exprs.append(F.to_json(col).alias(f.name))
        elif isinstance(want, T.VariantType):
            exprs.append(F.expr(f"cast(`{f.name}` as variant)").alias(f.name))
        else:
            exprs.append(col.try_cast(want).alias(f.name))
    return incoming.select(*exprs)


def field_presence(wide: DataFrame, table_name: str, batch_col: str = "batch_name") -> DataFrame:
    """Per (batch, column) of a wide raw table: rows with a non-NULL value and
    rows in the batch.  One partial aggregation counts every column at once;
    the counts are then unpivoted, so the result has one row per batch and
    column that is present in at least one of the batch's rows."""
    value_cols = [c for c in wide.columns if c != batch_col]
    counts = wide.groupBy(batch_col).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(value_cols)]
    )
    if not value_cols:
        return counts.select(batch_col, F.lit(table_name).alias("table_name"), F.lit(None).cast("string").alias("column_name"),
                             F.lit(0).cast("long").alias("rows_with_value"), F.col("_rows").alias("rows_in_batch")).filter("false")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("rows_with_value")) for i, c in enumerate(value_cols)])
    return (
        counts.select(batch_col, F.col("_rows").alias("rows_in_batch"), F.inline(pairs))
        .filter(F.col("rows_with_value") > 0)
        .select(batch_col, F.lit(table_name).alias("table_name"), "column_name", "rows_with_value", "rows_in_batch")
    )
