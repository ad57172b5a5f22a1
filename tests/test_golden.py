"""The hand-worked case: three patients, five conditions, one concept.

Expected values are worked out by hand from the model definitions, with the
report date pinned to 2026-01-01.  All records are made up for the test.
"""

from __future__ import annotations

import datetime

import pytest

from clinlake import jobs
from snapshots import bundle, concept_rows, condition, patient, write_snapshot


@pytest.fixture(scope="module")
def golden(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    files = {
        "A/p1.json": bundle(
            patient("p1", "male", "2010-12-31"),
            condition("c1", "urn:uuid:p1", "111", "active", "2021-03-01T23:30:00-07:00"),
            condition("c2", "urn:uuid:p1", "111", "resolved", "2022-05-05T08:00:00-06:00"),
        ),
        "A/p2.json": bundle(
            patient("p2", "FEMALE", "2010-01-01"),
            condition("c3", "urn:uuid:p2", "111", "active", "2022-06-01T09:00:00-06:00"),
        ),
        "B/p3.json": bundle(
            patient("p3", "other", "2020-02-29"),
            condition("c4", "urn:uuid:p3", "222", "active", "2023-01-01T10:00:00Z"),
            condition("c5", "urn:uuid:p9", None, "active", "2023-02-01T10:00:00Z"),
        ),
    }
    return write_snapshot(folder, files, ["A", "B"], concepts=concept_rows((1, "Alpha", "111")))


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_condition_occurrence(spark, golden):
    occ = {r["condition_occurrence_id"]: r for r in jobs.omop_condition_occurrence(spark, golden).collect()}
    assert occ["c1"]["condition_start_date"] == datetime.date(2021, 3, 1)
    assert occ["c1"]["condition_start_date_time"] == "23:30:00.000000"
    assert {r["condition_status_concept_id"] for r in occ.values()} == {0}
    documented = {r["condition_occurrence_id"]: r["condition_status_concept_id"]
                  for r in jobs.omop_condition_occurrence_clinical_status(spark, golden).collect()}
    assert documented == {"c1": 9181, "c2": 37109701, "c3": 9181, "c4": 9181, "c5": 9181}


def test_marts(spark, golden):
    assert rows(jobs.mart_condition_summary(spark, golden), "snomed_code", "concept_name", "count") == sorted(
        [("111", "Alpha", 3), ("222", None, 1), (None, None, 1)], key=repr)
    assert rows(jobs.mart_condition_prevalence(spark, golden), "snomed_code", "concept_name", "patient_count",
                "total_occurrences") == sorted([("111", "Alpha", 2, 3), ("222", None, 1, 1), (None, None, 1, 1)], key=repr)
    by_gender = [tuple(r) for r in jobs.mart_condition_by_gender(spark, golden).collect()]
    assert by_gender == [("FEMALE", "111", "Alpha", 1), ("male", "111", "Alpha", 2), ("other", "222", None, 1),
                         (None, None, None, 1)]
    ages = [tuple(r) for r in jobs.mart_patient_age_distribution(spark, golden).collect()]
    assert ages == [(6, 1), (16, 2)]


def test_quality_report(spark, golden):
    report = {(r["model"], r["column_name"], r["check_name"]): r["failures"]
              for r in jobs.quality_report(spark, golden).collect()}
    assert len(report) == 24
    failing = {k: v for k, v in report.items() if v}
    assert failing == {
        ("omop_condition_occurrence", "condition_concept_id", "not_null"): 5,
        ("omop_condition_occurrence", "person_id", "relationships"): 1,
    }


def test_sorted_marts_order(spark, golden):
    counts = [r["count"] for r in jobs.mart_condition_summary(spark, golden).collect()]
    assert counts == sorted(counts, reverse=True)
    prevalence = [r["patient_count"] for r in jobs.mart_condition_prevalence(spark, golden).collect()]
    assert prevalence == sorted(prevalence, reverse=True)
