"""Identity clusters against a brute-force grouping of the landed patients."""

from __future__ import annotations

import json

from clinlake import jobs
from clinlake.plans import reference_sql as ref
from compare import duckdb_rows
from test_components import union_find_labels


def expected_clusters(table_dir):
    cols, rows = duckdb_rows(ref.LAND_RESOURCES, table_dir)
    records = {}
    edges = []
    for row in rows:
        r = dict(zip(cols, row))
        if r["kind"] != "patient":
            continue
        key = f"{r['batch_name']}/{r['resource_id']}"
        records[key] = (r["batch_name"], r["resource_id"])
        edges.append((key, "~id" + r["resource_id"]))
        body = json.loads(r["body"])
        for ident in body.get("identifier") or []:
            if not isinstance(ident, dict):
                continue
            system, value = ident.get("system"), ident.get("value")
            if isinstance(system, str) and isinstance(value, str) and system and value:
                edges.append((key, f"~ident{system}\x00{value}"))
    labels = union_find_labels(edges)
    sizes = {}
    for key in records:
        sizes[labels[key]] = sizes.get(labels[key], 0) + 1
    return sorted((b, i, labels[k], sizes[labels[k]]) for k, (b, i) in records.items())


def test_identity_clusters_small(spark, small_dir):
    got = sorted(tuple(r) for r in jobs.patient_identity_clusters(spark, small_dir).collect())
    assert got == expected_clusters(small_dir)


def test_identity_clusters_odd(spark, odd_dir):
    got = sorted(tuple(r) for r in jobs.patient_identity_clusters(spark, odd_dir).collect())
    assert got == expected_clusters(odd_dir)
