"""Helpers that compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime
import decimal
import json
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("bundle_files", "root_listing", "landed_objects", "batch_tracking", "concept_seed")

# Columns whose text is JSON and compared as parsed values.
JSON_TEXT_COLUMNS = {"body"}


def _norm(value, as_json: bool = False):
    if value is None:
        return None
    if as_json:
        value = json.loads(value) if isinstance(value, str) else value
        return json.dumps(value, sort_keys=True)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    exprs, json_cols = [], set()
    for f in df.schema.fields:
        if isinstance(f.dataType, T.VariantType):
            exprs.append(F.to_json(F.col(f"`{f.name}`")).alias(f.name))
            json_cols.add(f.name)
        else:
            exprs.append(F.col(f"`{f.name}`"))
    out = df.select(*exprs)
    cols = out.columns
    rows = [
        tuple(_norm(r[c], c in json_cols or c in JSON_TEXT_COLUMNS) for c in cols) for r in out.collect()
    ]
    return cols, rows


def duckdb_rows(sql: str, table_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(table_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    json_cols = {c for c, t in zip(cols, rel.types) if str(t) == "JSON"} | (JSON_TEXT_COLUMNS & set(cols))
    rows = [tuple(_norm(v, c in json_cols) for c, v in zip(cols, r)) for r in rel.fetchall()]
    return cols, rows


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def assert_same_rows(df: DataFrame, sql: str, table_dir: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, table_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    s_sorted, d_sorted = sorted(s_rows, key=_key), sorted(d_rows, key=_key)
    if s_sorted != d_sorted:
        only_s = [r for r in s_sorted if r not in d_sorted][:5]
        only_d = [r for r in d_sorted if r not in s_sorted][:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows\nonly spark: {only_s}\nonly duckdb: {only_d}"
        )
