"""An incremental run over new batches equals a full build when keys are unique."""

from __future__ import annotations

import datetime

from clinlake import jobs
from snapshots import bundle, concept_rows, condition, patient, write_snapshot


def test_incremental_equals_full_build(spark, tmp_path):
    folder = str(tmp_path / "incremental")
    files = {
        "A/p1.json": bundle(patient("p1", "male", "2010-12-31"), condition("c1", "urn:uuid:p1", "111"),
                            condition("c2", "urn:uuid:p1", "111")),
        "A/p2.json": bundle(patient("p2", "FEMALE", "2010-01-01"), condition("c3", "urn:uuid:p2", "111")),
        "B/p3.json": bundle(patient("p3", "other", "2020-02-29"), condition("c4", "urn:uuid:p3", "222"),
                            condition("c5", "urn:uuid:p9")),
    }
    marked = datetime.datetime(2026, 3, 2)
    write_snapshot(folder, files, ["A", "B"], concepts=concept_rows((1, "Alpha", "111")),
                   tracking=[dict(batch_name="A", landed=True, landed_at=marked, loaded=True, loaded_at=marked)])
    got = {r["model"]: (r["stored_rows"], r["inserted_rows"], r["total_rows"])
           for r in jobs.incremental_build(spark, folder).collect()}
    assert got == {
        "stg_patients": (2, 1, 3),
        "stg_conditions": (3, 2, 5),
        "omop_person": (2, 1, 3),
        "omop_condition_occurrence": (3, 2, 5),
        "omop_concept": (1, 0, 1),
    }
    full = {r["table_name"]: r["rows"] for r in jobs.build_warehouse(spark, folder).collect()}
    assert all(full[model] == total for model, (_, _, total) in got.items())
