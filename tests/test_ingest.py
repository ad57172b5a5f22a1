"""Landing and ingest rules on small made-up batches."""

from __future__ import annotations

import json

import pytest

from clinlake import jobs
from clinlake.operators.ledger import LOADED, Ledger
from clinlake.plans import ingest as ingest_plan
from clinlake.sources import tables as src
from snapshots import bundle, concept_rows, condition, patient, write_snapshot


@pytest.fixture(scope="module")
def edge(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    p1_first = patient("p1", "male", "2011-05-01")
    p1_later = patient("p1", "female", "2011-05-01")
    files = {
        "A B/1.json": bundle(p1_first, condition("c1", "Patient/p1", "111")),
        "A B/2.json": bundle(p1_later, patient("", "male"), {"resourceType": "patient", "id": "lower"},
                             {"resourceType": "Organization", "id": "org", "name": "Clinic"},
                             extra_entries=[{"fullUrl": "x"}]),
        "A B/3.json": json.dumps({"resourceType": "Bundle", "type": "collection"}),
        "a+b/good.json": bundle(patient("p5", "male", "2012-01-01")),
        "a+b/bad.json": '{"resourceType": "Bundle", "entry": [',
        "007/_hidden.json": bundle(patient("p1", "male", "2011-05-01"), patient("p7", "other", "2019-02-01")),
        "007/noext": bundle(patient("p8", " female", "2018-07")),
        "empty dir/nested/x.json": bundle(patient("nested", "male")),
        "readme.txt": "not a bundle",
    }
    return write_snapshot(folder, files, ["A B", "a+b", "007", "empty dir", "Zed"], loose=["readme.txt"],
                          concepts=concept_rows((1, "Alpha", "111")))


def test_land_resources_rules(spark, edge):
    landed = {r["object_key"]: r for r in jobs.land_resources(spark, edge).collect()}
    assert sorted(landed) == [
        "007/patient/p1.json", "007/patient/p7.json", "007/patient/p8.json",
        "A B/condition/c1.json", "A B/patient/p1.json",
    ]
    # The first copy (lowest path) wins within a batch.
    assert json.loads(landed["A B/patient/p1.json"]["body"])["gender"] == "male"


def test_select_batches_keeps_names_and_ignores_loose_and_nested(spark, edge):
    got = sorted((r["batch_name"], r["file_name"]) for r in jobs.select_batches(spark, edge).collect())
    assert got == [("007", "_hidden.json"), ("007", "noext"), ("A B", "1.json"), ("A B", "2.json"),
                   ("A B", "3.json"), ("a+b", "bad.json"), ("a+b", "good.json")]
    one = [r["path"] for r in jobs.select_batches(spark, edge, "a+b").collect()]
    assert sorted(one) == ["a+b/bad.json", "a+b/good.json"]


def test_ingest_marks_and_rerun_changes_nothing(spark, edge, tmp_path):
    files = src.read_input(spark, edge, src.BUNDLE_FILES)
    listing = src.read_input(spark, edge, src.ROOT_LISTING)
    store = ingest_plan.Store(spark, str(tmp_path / "store"))
    first = {r["batch_name"]: r for r in ingest_plan.ingest(store, files, listing).collect()}
    assert set(first) == {"A B", "a+b", "007", "empty dir", "Zed"}
    assert (first["a+b"]["landed"], first["a+b"]["loaded"]) == (False, False)
    for name in ("A B", "007", "empty dir", "Zed"):
        assert first[name]["landed"] and first[name]["loaded"]
    assert (first["007"]["patient_rows"], first["007"]["condition_rows"]) == (3, 0)
    assert (first["A B"]["patient_rows"], first["A B"]["condition_rows"]) == (1, 1)
    raw_before = store.read_raw("raw_patients").count()
    second = {r["batch_name"]: r for r in ingest_plan.ingest(store, files, listing).collect()}
    assert all(r["new_objects"] == 0 and r["patient_rows"] == 0 for r in second.values())
    assert store.read_raw("raw_patients").count() == raw_before
    names = {r["batch_name"] for r in store.read_raw("raw_patients").select("batch_name").distinct().collect()}
    assert names == {"A B", "007"}


def test_crash_between_write_and_mark_does_not_duplicate(spark, edge, tmp_path, monkeypatch):
    files = src.read_input(spark, edge, src.BUNDLE_FILES)
    listing = src.read_input(spark, edge, src.ROOT_LISTING)
    store = ingest_plan.Store(spark, str(tmp_path / "store"))
    original = Ledger.mark

    def failing_mark(self, batches, stage, at=None, done=True):
        if stage == LOADED:
            raise RuntimeError("crash after the raw write")
        return original(self, batches, stage, at, done)

    monkeypatch.setattr(Ledger, "mark", failing_mark)
    with pytest.raises(RuntimeError):
        ingest_plan.ingest(store, files, listing)
    monkeypatch.setattr(Ledger, "mark", original)
    ingest_plan.ingest(store, files, listing)
    counts = {r["batch_name"]: r["count"] for r in store.read_raw("raw_patients").groupBy("batch_name").count().collect()}
    assert counts == {"A B": 1, "007": 3}


def test_new_field_in_later_batch_adds_column(spark, tmp_path):
    folder = str(tmp_path / "drift")
    married = patient("q2", "male", "2015-01-01", maritalStatus={"coding": [{"code": "M"}], "text": "Married"})
    write_snapshot(folder, {"one/a.json": bundle(patient("q1", "male", "2015-01-01")),
                            "two/b.json": bundle(married)}, ["one", "two"])
    files = src.read_input(spark, folder, src.BUNDLE_FILES)
    listing = src.read_input(spark, folder, src.ROOT_LISTING)
    store = ingest_plan.Store(spark, str(tmp_path / "store"))
    ingest_plan.ingest(store, files, listing, batch="one")
    assert "maritalStatus_text" not in store.read_raw("raw_patients").columns
    ingest_plan.ingest(store, files, listing, batch="two")
    raw = {r["id"]: r for r in store.read_raw("raw_patients").collect()}
    assert raw["q1"]["maritalStatus_text"] is None and raw["q2"]["maritalStatus_text"] == "Married"


def test_reingest_single_batch_touches_only_it(spark, edge):
    report = jobs.reingest_single_batch(spark, edge, "007").collect()
    assert [r["batch_name"] for r in report] == ["007"]
    assert jobs.reingest_single_batch(spark, edge, "no such batch").count() == 0


def test_staging_handles_partial_dates_and_spaces(spark, edge):
    persons = {r["person_id"]: r for r in jobs.omop_person(spark, edge).collect()}
    assert persons["p8"]["birth_date"] is None and persons["p8"]["gender_concept_id"] == 0
    orphans = [r["person_id"] for r in jobs.orphan_conditions(spark, edge).collect()]
    assert orphans == ["Patient/p1"]


def test_odd_keys_stop_no_batch(spark, tmp_path):
    # Keys made up to collide: by case, with the batch column, by joined path,
    # and with both quote characters; one field is a list here, an object there.
    odd = [
        patient("p1", "male", Gender="M", batch_name="x", maritalStatus={"text": "nested"}, contact=[{"a": 1}]),
        patient("p2", "male", maritalStatus_text="flat", contact={"n": "one"}, **{"a'b\"c": "quoted"}),
        patient("p4", "male", maritalStatus={"text": "nested"}, maritalStatus_text="flat"),
    ]
    folder = write_snapshot(str(tmp_path), {"odd/1.json": bundle(*odd), "good/1.json": bundle(patient("p3", "female"))}, ["odd", "good"],
                            concepts=concept_rows((1, "Alpha", "111")))
    rows = {r["id"]: r for r in jobs.raw_patients(spark, folder).collect()}
    assert set(rows) == {"p1", "p2", "p3", "p4"}
    assert (rows["p1"]["gender"], rows["p1"]["Gender"], rows["p1"]["batch_name"], rows["p1"]["batch_name_"]) == ("male", "M", "odd", "x")
    assert (rows["p1"]["maritalStatus_text"], rows["p2"]["maritalStatus_text"]) == ("nested", "flat")
    # One patient fills both key paths: the second value has its own column.
    assert (rows["p4"]["maritalStatus_text"], rows["p4"]["maritalStatus_text_"]) == ("nested", "flat")
    assert rows["p2"]["a'b\"c"] == "quoted"
    assert rows["p1"]["contact"] is not None and rows["p2"]["contact"] is None and rows["p2"]["contact_n"] == "one"
    written = {r["table_name"]: r["rows"] for r in jobs.build_warehouse(spark, folder).collect()}
    assert len(written) == 12 and written["raw_patients"] == 4 and written["raw_conditions"] == 0


def test_model_is_stored_and_replaced(spark, edge, tmp_path):
    path = str(tmp_path / "stg_patients")
    for _ in range(2):
        returned = jobs.stg_patients(spark, edge, path=path)
        assert sorted(map(str, spark.read.parquet(path).collect())) == sorted(map(str, returned.collect()))
