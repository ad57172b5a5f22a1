"""Eras, risk sets, pairs and concept mapping on small made-up rows."""

from __future__ import annotations

import datetime
from collections import Counter
from itertools import combinations
from random import Random

from pyspark.sql import functions as F

from clinlake.plans import epidemiology, models

OCCURRENCES = "person_id string, condition_source_value string, condition_start_date date, condition_end_date date"


def day(n):
    return datetime.date(2020, 1, 1) + datetime.timedelta(days=n)


def test_eras_follow_the_latest_end(spark):
    rows = spark.createDataFrame([
        ("p", "a", day(0), day(100)), ("p", "a", day(5), day(10)), ("p", "a", day(130), None),   # nested, then 30 days after the outer end
        ("p", "a", day(161), day(150)), ("p", "a", day(161), day(165)), ("p", "b", day(3), None),  # 31 days later; an end before its start
        (None, "a", day(0), None), ("p", None, day(0), None), ("p", "a", None, day(9)),
    ], OCCURRENCES)
    eras = sorted(tuple(r) for r in epidemiology.condition_eras(rows).collect())
    assert eras == [("p", "a", day(0), day(130), 3), ("p", "a", day(161), day(165), 2), ("p", "b", day(3), day(3), 1)]
    assert len(epidemiology.condition_eras(rows, gap_days=31).filter("snomed_code = 'a'").collect()) == 1
    assert epidemiology.condition_eras(rows.limit(0)).count() == 0


def test_incidence_equals_a_count_of_every_person_and_age(spark):
    random = Random(5)
    persons = [(f"p{i}", 2000 + random.randrange(24)) for i in range(200)] + [("p0", 1999), ("late", 2030), (None, 2001), ("unborn", None)]
    occurrences = [(f"p{random.randrange(230)}", random.choice("abc"), datetime.date(random.randrange(1995, 2029), 6, 1), None) for _ in range(500)]
    found = {(r.snomed_code, r.age): (r.new_patients, r.at_risk, r.incidence) for r in epidemiology.condition_incidence_by_age(
        spark.createDataFrame(occurrences * 2, OCCURRENCES), spark.createDataFrame(persons, "person_id string, year_of_birth int"), "2026-01-01").collect()}
    born = {}
    for person, year in persons:
        if person and year:
            born[person] = min(year, born.get(person, year))
    expected = {}
    for code in "abc":
        onset = {}
        for person, c, start, _ in occurrences:
            if c == code and person in born and start <= datetime.date(2026, 1, 1) and start.year >= born[person]:
                onset[person] = min(start.year - born[person], onset.get(person, 999))
        for age, new in Counter(onset.values()).items():
            at_risk = sum(2026 - year >= age and onset.get(person, 999) >= age for person, year in born.items())
            expected[code, age] = (new, at_risk, new / at_risk)
    assert found == expected


def test_comorbidity_equals_pairs_of_every_patient(spark):
    random = Random(7)
    sets = {f"p{i}": {random.choice("abcdeF") for _ in range(random.randrange(1, 5))} for i in range(100)}
    rows = [(p, c, None, None) for p, codes in sets.items() for c in codes] * 2 + [(None, "a", None, None), ("p1", None, None, None)]
    found = {(r.code_a, r.code_b): (r.patients_a, r.patients_b, r.patients_both, round(r.lift, 9)) for r in epidemiology.condition_comorbidity(spark.createDataFrame(rows, OCCURRENCES)).collect()}
    one = Counter(c for codes in sets.values() for c in codes)
    two = Counter(pair for codes in sets.values() for pair in combinations(sorted(codes), 2))
    assert found == {(a, b): (one[a], one[b], n, round(n * len(sets) / (one[a] * one[b]), 9)) for (a, b), n in two.items()}


def test_first_standard_coding_gives_the_concept(spark):
    # Codings made up for the test; NULL stands for an absent coding.
    codings = ['[{"code":"x"},{"code":"07"},{"code":"7"}]', '[{"code":"7"}]', '[{"code":"7"}]', "[]", '{"code":"7"}', None, '[{"system":"s"},{"code":"A"}]']
    stg = spark.createDataFrame([("c", "p", c) for c in codings], "id string, subject_reference string, text string").select(
        "id", "subject_reference", F.parse_json("text").alias("code_coding"))
    concept = spark.createDataFrame([(5, "7", "S"), (4, "7", "S"), (3, "7", None), (9, "07", "S"), (1, "x", "C"), (2, "a", "S")],
                                    "concept_id long, concept_code string, standard_concept string")
    mapped = models.map_condition_concepts(stg, concept)
    assert sorted(r.condition_concept_id for r in mapped.collect()) == [0, 0, 0, 0, 4, 4, 9]
