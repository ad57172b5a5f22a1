"""Refreshing landed batches whose files changed, on small made-up batches."""

from __future__ import annotations

import datetime
import json

import pytest

from clinlake.operators.ledger import LANDED, LOADED, Ledger
from clinlake.plans import ingest as ingest_plan
from clinlake.plans.refresh import refresh
from snapshots import bundle, condition, patient

FILES = "path string, body string, modified_at timestamp_ntz"
EARLY, LATE = datetime.datetime(2020, 1, 1), datetime.datetime(2090, 1, 1)
LOADED_STATE = {"a": (True, True), "quiet": (True, True), "broken": (True, True), "unloaded": (True, False)}


def arrivals(spark, rows):
    return spark.createDataFrame(rows, FILES)


@pytest.fixture
def ingested(spark, tmp_path):
    listing = spark.createDataFrame([(b, True) for b in LOADED_STATE], "entry_name string, is_dir boolean")
    before = [("a/1.json", bundle(patient("same"), patient("edited", "male"), patient("gone"), condition("c1", "same", "1")), EARLY),
              ("quiet/1.json", bundle(patient("q")), EARLY), ("broken/1.json", bundle(patient("b")), EARLY), ("unloaded/1.json", bundle(patient("u")), EARLY)]
    store = ingest_plan.Store(spark, str(tmp_path / "store"))
    ingest_plan.ingest(store, arrivals(spark, before), listing)
    store.ledger.mark(spark.createDataFrame([("unloaded",)], "batch_name string"), LOADED, done=False)
    after = [("a/1.json", bundle(patient("same"), patient("edited", "female")), LATE), ("a/2.json", bundle(patient("new")), LATE),
             before[1], before[2], ("broken/2.json", '{"entry": [', LATE), ("unloaded/1.json", bundle(patient("u"), patient("u2")), LATE)]
    return store, arrivals(spark, after), listing


def rows_of(store, table="raw_patients"):
    return sorted((r["batch_name"], r["id"], r["gender"] if "gender" in r else None) for r in store.read_raw(table).collect())


EXPECTED_PATIENTS = [("a", "edited", "female"), ("a", "new", None), ("a", "same", None), ("broken", "b", None), ("quiet", "q", None), ("unloaded", "u", None)]


def test_inserts_updates_and_removes(spark, ingested):
    store, files, listing = ingested
    times = {r["batch_name"]: r["landed_at"] for r in store.ledger.state().collect()}
    assert sorted(tuple(r) for r in refresh(store, files, listing).collect()) == [
        ("a", True, 2, 1, 1, 1, 2), ("broken", False, 1, 0, 0, 0, 0), ("unloaded", True, 1, 1, 0, 1, 0)]
    landed = {r["object_key"]: json.loads(r["body"]) for r in store.read_landing().filter("batch_name = 'a'").collect()}
    assert sorted(landed) == ["a/patient/edited.json", "a/patient/new.json", "a/patient/same.json"]
    assert landed["a/patient/edited.json"]["gender"] == "female"
    # The last condition of the batch is gone from the raw table as well.
    assert rows_of(store) == EXPECTED_PATIENTS and store.read_raw("raw_conditions").count() == 0
    state = {r["batch_name"]: r for r in store.ledger.state().collect()}
    assert {b: (r["landed"], r["loaded"]) for b, r in state.items()} == LOADED_STATE
    assert {b for b in times if state[b]["landed_at"] != times[b]} == {"a", "unloaded"}
    assert [r["batch_name"] for r in refresh(store, files, listing).collect()] == ["broken"]


@pytest.mark.parametrize("stage, done", [(LOADED, False), (LANDED, True), (LOADED, True)])
def test_crash_before_any_mark_is_made_good(spark, ingested, monkeypatch, stage, done):
    store, files, listing = ingested
    original = Ledger.mark

    def failing_mark(self, batches, at_stage, at=None, done_now=True, **named):
        if (at_stage, named.get("done", done_now)) == (stage, done):
            raise RuntimeError("crash between the write and the mark")
        return original(self, batches, at_stage, at, named.get("done", done_now))

    monkeypatch.setattr(Ledger, "mark", failing_mark)
    with pytest.raises(RuntimeError):
        refresh(store, files, listing)
    monkeypatch.setattr(Ledger, "mark", original)
    refresh(store, files, listing)
    ingest_plan.ingest(store, files, listing, batch="a")
    assert rows_of(store) == EXPECTED_PATIENTS and store.read_raw("raw_conditions").count() == 0
    assert store.ledger.state().filter("batch_name = 'a' AND landed AND loaded").count() == 1


def test_readers_open_only_the_batches_asked_for(spark, ingested):
    store, _, _ = ingested
    one = spark.createDataFrame([("quiet",)], "batch_name string")
    for rows in (ingest_plan.in_batches(store.read_landing(), one), ingest_plan.in_batches(store.read_raw("raw_patients"), one)):
        assert len(rows.inputFiles()) > 1
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(batch_name" in plan and "(batch_name" in plan.split("= quiet")[0]
        assert rows.count() == 1
