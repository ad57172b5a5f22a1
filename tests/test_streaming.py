"""Streaming landing: first arrival wins, bad files are skipped, restarts and
replayed micro-batches land nothing twice.  All bundles are made up."""

from __future__ import annotations

import datetime
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clinlake.plans.ingest import Store, load_arrived, load_stage
from clinlake.streaming import landing as stream
from snapshots import bundle, condition, patient

SCHEMA = "path string, body string, modified_at timestamp_ntz"
T0 = datetime.datetime(2026, 5, 1)


def arrive(source, name, rows, mtime):
    os.makedirs(source, exist_ok=True)
    table = pa.table({"path": [r[0] for r in rows], "body": [r[1] for r in rows],
                      "modified_at": pa.array([r[2] for r in rows], pa.timestamp("us"))})
    path = os.path.join(source, name)
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


def run_once(spark, source, listing, work):
    files = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    query = stream.start_landing(files, listing, f"{work}/landing", f"{work}/checkpoint")
    query.processAllAvailable()
    query.stop()


def test_first_arrival_wins_across_restarts(spark, tmp_path):
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    listing = spark.createDataFrame([("A", True), ("B", True)], "entry_name string, is_dir boolean")
    first = patient("p1", "male", "2010-01-01")
    later = patient("p1", "female", "2010-01-01")
    arrive(source, "c1.parquet", [("A/1.json", bundle(first), T0)], 1_000_000)
    run_once(spark, source, listing, work)
    arrive(source, "c2.parquet", [("A/0.json", bundle(later, patient("p2")), T0 + datetime.timedelta(hours=1)),
                                  ("A/bad.json", '{"entry": [', T0 + datetime.timedelta(hours=1))], 1_000_100)
    arrive(source, "c3.parquet", [("B/x.json", bundle(first, condition("c9", "urn:uuid:p1", "111")),
                                   T0 + datetime.timedelta(hours=2))], 1_000_200)
    run_once(spark, source, listing, work)
    landed = {r["object_key"]: r for r in stream.read_stream_landing(spark, f"{work}/landing").collect()}
    assert sorted(landed) == ["A/patient/p1.json", "A/patient/p2.json", "B/condition/c9.json", "B/patient/p1.json"]
    # The earlier file wins even though the later one has the lower path.
    assert json.loads(landed["A/patient/p1.json"]["body"])["gender"] == "male"
    assert landed["A/patient/p1.json"]["arrived_at"] == T0
    skipped = stream.read_skipped(spark, f"{work}/landing_skipped").collect()
    assert [r["path"] for r in skipped] == ["A/bad.json"]
    counts = stream.condition_code_counts(stream.read_stream_landing(spark, f"{work}/landing")).collect()
    assert [(r["snomed_code"], r["count"]) for r in counts] == [("111", 1)]


def test_replayed_micro_batch_rewrites_the_same_rows(spark, tmp_path):
    listing = spark.createDataFrame([("A", True)], "entry_name string, is_dir boolean")
    files = spark.createDataFrame([("A/1.json", bundle(patient("p1"), patient("p2")), T0)], SCHEMA)
    landing_path, skipped_path = str(tmp_path / "landing"), str(tmp_path / "skipped")
    stream.land_micro_batch(files, listing, landing_path, skipped_path, 0)
    stream.land_micro_batch(files, listing, landing_path, skipped_path, 0)  # replay after a crash
    stream.land_micro_batch(files, listing, landing_path, skipped_path, 1)  # same files again later
    landed = stream.read_stream_landing(spark, landing_path)
    assert landed.count() == 2
    assert landed.select(F.max("epoch")).first()[0] == 0


def test_replay_after_the_summary_read_it_changes_no_count(spark, tmp_path):
    listing = spark.createDataFrame([("A", True)], "entry_name string, is_dir boolean")
    paths = [str(tmp_path / p) for p in ("landing", "skipped")]
    files = [spark.createDataFrame([(f"A/{i}.json", bundle(condition(f"c{i}", "p", "111"), condition(f"d{i}", "p"), patient(f"p{i}")), T0)], SCHEMA) for i in range(2)]

    def counts():
        query = stream.start_condition_summary(spark, paths[0], str(tmp_path / "summary"), str(tmp_path / "checkpoint"))
        query.processAllAvailable()
        query.stop()
        return {r["snomed_code"]: r["count"] for r in spark.read.parquet(str(tmp_path / "summary")).collect()}

    stream.land_micro_batch(files[0], listing, *paths, 0)
    assert counts() == {"111": 1, None: 1}
    stream.land_micro_batch(files[0], listing, *paths, 0)  # replayed after a crash, under new file names
    assert counts() == {"111": 1, None: 1}
    stream.land_micro_batch(files[1], listing, *paths, 1)
    assert counts() == {"111": 2, None: 2}


def test_folders_created_after_the_start_count(spark, tmp_path):
    source, folders = str(tmp_path / "source"), ["A"]

    def listing():
        return spark.createDataFrame([(f, True) for f in folders], "entry_name string, is_dir boolean")

    arrive(source, "c1.parquet", [("A/1.json", bundle(patient("p1")), T0)], 1_000_000)
    stream_files = spark.readStream.schema(SCHEMA).parquet(source)
    query = stream.start_landing(stream_files, listing, str(tmp_path / "landing"), str(tmp_path / "checkpoint"))
    query.processAllAvailable()
    folders.append("late")
    arrive(source, "c2.parquet", [("late/1.json", bundle(patient("p2")), T0)], 1_000_100)
    query.processAllAvailable()
    query.stop()
    assert {r["batch_name"] for r in stream.read_stream_landing(spark, str(tmp_path / "landing")).collect()} == {"A", "late"}


def test_each_landed_object_is_loaded_once(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    source = str(tmp_path / "source")
    listing = spark.createDataFrame([("A", True), ("B", True), ("idle", True)], "entry_name string, is_dir boolean")

    def run():
        files = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
        query = stream.start_ingest(files, listing, store, str(tmp_path / "checkpoint"))
        query.processAllAvailable()
        query.stop()

    def rows():
        return sorted((r["batch_name"], r["id"]) for r in store.read_raw("raw_patients").collect())

    arrive(source, "c1.parquet", [("A/1.json", bundle(patient("p1")), T0)], 1_000_000)
    run()
    first = spark.read.option("recursiveFileLookup", "true").parquet(store.arrived_path("raw_patients")).inputFiles()
    arrive(source, "c2.parquet", [("A/2.json", bundle(patient("p1"), patient("p2"), condition("c1", "p1", "111")), T0),
                                  ("B/1.json", bundle(patient("p1")), T0)], 1_000_100)
    run()
    assert rows() == [("A", "p1"), ("A", "p2"), ("B", "p1")]
    assert store.read_raw("raw_conditions").count() == 1
    assert {r["batch_name"] for r in store.ledger.state().filter("landed AND loaded").collect()} == {"A", "B"}
    # The rows of the first micro-batch stay as they were written.
    again = spark.read.option("recursiveFileLookup", "true").parquet(store.arrived_path("raw_patients")).inputFiles()
    assert set(first) < set(again)

    # A replayed micro-batch replaces its own rows; a load of the whole batch all of them.
    landed = stream.read_stream_landing(spark, f"{store.root}/stream_landing")
    batches = spark.createDataFrame([("A",)], "batch_name string")
    load_arrived(store, batches, landed.filter("epoch = 1"), 1)
    assert rows() == [("A", "p1"), ("A", "p2"), ("B", "p1")]
    load_stage(store, batches, landed.filter("resource_id = 'p2'"))
    assert rows() == [("A", "p2"), ("B", "p1")]


def test_landing_adds_no_folder_per_batch(spark, tmp_path):
    names = [f"b{i}" for i in range(12)]
    listing = spark.createDataFrame([(n, True) for n in names], "entry_name string, is_dir boolean")
    files = spark.createDataFrame([(f"{n}/1.json", bundle(patient("p1"), condition("c1", "p1")), T0) for n in names], SCHEMA)
    stream.land_micro_batch(files, listing, str(tmp_path / "landing"), str(tmp_path / "skipped"), 0)
    assert [f for f in os.listdir(tmp_path / "landing") if "=" in f] == ["epoch=0"]
    assert not [f for f in os.listdir(tmp_path / "landing" / "epoch=0") if "=" in f]
    assert stream.read_stream_landing(spark, str(tmp_path / "landing")).count() == 24


def test_one_large_arrival_is_parsed_by_many_tasks(spark, tmp_path, monkeypatch):
    seen, parse = [], stream.bundles.parse_bundles
    monkeypatch.setattr(stream.bundles, "parse_bundles", lambda files: seen.append(files.rdd.getNumPartitions()) or parse(files))
    listing = spark.createDataFrame([("A", True)], "entry_name string, is_dir boolean")
    files = spark.createDataFrame([(f"A/{i}.json", bundle(patient(f"p{i}")), T0) for i in range(40)], SCHEMA).coalesce(1)
    stream.land_micro_batch(files, listing, str(tmp_path / "landing"), str(tmp_path / "skipped"), 0)
    assert seen == [spark.sparkContext.defaultParallelism]
    assert stream.read_stream_landing(spark, str(tmp_path / "landing")).count() == 40
