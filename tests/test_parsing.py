"""Texts are parsed once, however many columns and filters use them."""

from __future__ import annotations

from clinlake.operators import bundles, landing
from clinlake.plans.ingest import Store, load_stage
from snapshots import bundle, patient


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_landed_body_is_parsed_once(spark):
    bodies = ['{"id": "p1", "resourceType": "Patient"}', '{"id": 1} x', '{"id": 1},0]', '{"id": 1}}', "[1]", "null", "", None]
    objects = spark.createDataFrame([(f"A/patient/{i}.json", b) for i, b in enumerate(bodies)], "object_key string, body string")
    view = landing.landed_view(objects)
    assert [r["readable"] for r in view.orderBy("object_key").collect()] == [True] + [False] * 7
    readable = view.filter("readable").select("resource", "resource_type")
    assert optimized(readable).count('{"document":') == 1


def test_resource_of_an_entry_is_looked_up_once(spark):
    files = spark.createDataFrame([("A", "A/1.json", bundle(patient("p1")))], "batch_name string, path string, body string")
    entries = bundles.explode_entries(bundles.parse_bundles(files))
    assert entries.count() == 1
    assert optimized(entries).count("$.resource,") == 1


def test_loading_tells_what_it_skipped(spark, tmp_path):
    # Made-up objects, one of them cut short.
    objects = spark.createDataFrame([("A/patient/p1.json", '{"id": "p1"}'), ("A/patient/p2.json", '{"id": "p'), ("B/patient/p3.json", '{"id": "p3"}')],
                                    "object_key string, body string").selectExpr("*", "timestamp_ntz'2026-01-01' AS written_at")
    store = Store(spark, str(tmp_path / "store"))
    store.seed_landing(objects)
    skipped = load_stage(store, spark.createDataFrame([("A",), ("B",)], "batch_name string"))
    assert [tuple(r) for r in skipped.collect()] == [("A", 1)]
    assert store.read_raw("raw_patients").count() == 2
