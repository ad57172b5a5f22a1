"""Readers of a source root on a file system and of the vocabulary CSV."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clinlake.functions.json import is_json_document
from clinlake.operators import bundles
from clinlake.sources.files import list_root, read_source_files
from clinlake.sources.vocabulary import read_vocabulary

BATCHES = ["A B", "a+b", "007", "Zoë's Clinic", "pct%20x"]
FILES = ["x.json", "name (1).json", "noext", "é.JSON"]


def test_source_root_round_trip(spark, tmp_path):
    root = tmp_path / "root"
    for b in BATCHES:
        os.makedirs(root / b)
        for f in FILES:
            (root / b / f).write_text('{"b": "%s/%s"}' % (b, f), encoding="utf-8")
    (root / "loose.txt").write_text("not a batch")
    files = read_source_files(spark, str(root))
    rows = files.collect()
    assert sorted(r["path"] for r in rows) == sorted(f"{b}/{f}" for b in BATCHES for f in FILES)
    assert all(r["body"] == '{"b": "%s"}' % r["path"] for r in rows)
    listing = list_root(spark, str(root))
    assert sorted(tuple(r) for r in listing.collect()) == sorted([(b, True) for b in BATCHES] + [("loose.txt", False)])
    selected = bundles.select_batches(files, listing).select("batch_name").distinct().collect()
    assert sorted(r["batch_name"] for r in selected) == sorted(BATCHES)


def test_unreadable_files_fail_only_their_batch(spark, tmp_path):
    for name in ("good", "hidden", "bytes"):
        os.makedirs(tmp_path / name)
        (tmp_path / name / "ok.json").write_text('{"entry": []}')
    (tmp_path / "hidden" / "_h.json").write_text('{"entry": [{}, {}]}')
    (tmp_path / "hidden" / ".dot").write_text("{}")
    (tmp_path / "bytes" / "latin.json").write_bytes('{"a": "é"}'.encode("latin-1"))  # deliberately not UTF-8
    files = read_source_files(spark, str(tmp_path))
    bodies = {r["path"]: r["body"] for r in files.collect()}
    assert len(bodies) == 6
    assert {p for p, b in bodies.items() if b is None} == {"bytes/latin.json"} and bodies["hidden/_h.json"] == '{"entry": [{}, {}]}'
    valid = files.select("path", is_json_document("body").alias("ok")).collect()
    assert {r["path"].split("/")[0] for r in valid if not r["ok"]} == {"bytes"}


def test_only_one_json_document_counts(spark):
    texts = {'{"entry": []}': True, '{"entry": {"a": 1}}': True, "[1, 2]": True, " 5 ": True, "null": True, '"x"': True, '{"entry": []} ': True,
             '{"entry": []} {}': False, '{"entry": []}]': False, '{"entry": [': False, "{'entry': []}": False, "": False, "1, 2": False, "1} {": False,
             "1,0] [": False, "NaN": False, "{entry: []}": False, '{"entry": [NaN]}': False, '{"entry": []}, "x": 1': False}
    files = spark.createDataFrame([(t,) for t in texts], "body string")
    parsed = bundles.parse_bundles(files).select("body", "is_document", is_json_document("body").alias("plain"), F.size("bundle.entry").alias("n")).collect()
    assert {r["body"]: r["is_document"] for r in parsed} == {r["body"]: r["plain"] for r in parsed} == texts


def test_bundle_larger_than_a_variant(spark, tmp_path):
    # 14 entries of 10 MB each: one VARIANT holds at most 128 MB.
    body = '{"entry":[' + ",".join(['{"resource":{"x":"' + "y" * 10_000_000 + '"}}'] * 14) + "]}"
    pq.write_table(pa.table({"body": [body]}), tmp_path / "files.parquet")
    parsed = bundles.parse_bundles(spark.read.parquet(str(tmp_path))).select("is_document", F.size("bundle.entry").alias("n"))
    assert tuple(parsed.first()) == (True, 14)


def test_vocabulary_keeps_codes_as_text(spark, tmp_path):
    path = tmp_path / "concept.csv"
    path.write_text(
        "concept_id,concept_name,domain_id,vocabulary_id,concept_class_id,standard_concept,concept_code,"
        "valid_start_date,valid_end_date,invalid_reason\n"
        "1,Local thing,Condition,LOCAL,Finding,,007,19700101,20991231,\n"
    )
    row = read_vocabulary(spark, str(path)).first()
    assert row["concept_code"] == "007" and row["valid_end_date"] == 20991231
