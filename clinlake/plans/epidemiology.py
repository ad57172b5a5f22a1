"""How conditions persist, spread over ages and occur together.

All reports read the condition-occurrence table (and persons).  Each first
reduces its rows to as few as the question needs, by partial aggregation, so a
patient or code that holds a large share of all rows costs no task more than
the distinct dates, ages or codes it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ERA_GAP_DAYS = 30


def merge_intervals(rows: DataFrame, keys: tuple[str, ...], start: str, end: str, gap_days: int) -> DataFrame:
    """Merge date intervals of the same keys into continuous ones.

    An interval joins the one before it if it starts at most ``gap_days`` after
    the latest end so far, which may belong to a much earlier interval that
    encloses the others.  Returns ``keys, start, end, n`` with the number of
    rows merged.  Intervals that start on the same day are reduced to one
    before the window, so a window partition holds at most one row per day.
    """
    days = rows.groupBy(*keys, start).agg(F.max(end).alias(end), F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy(*keys).orderBy(start)
    latest = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col(start) > F.date_add(latest, gap_days), F.lit(True))
    numbered = days.withColumn("_opens", opens).withColumn("_era", F.sum(F.col("_opens").cast("long")).over(in_order))
    return numbered.groupBy(*keys, "_era").agg(F.min(start).alias(start), F.max(end).alias(end), F.sum("n").alias("n")).drop("_era")


def condition_eras(occ: DataFrame, gap_days: int = ERA_GAP_DAYS) -> DataFrame:
    """Continuous eras of each person's diagnoses.

    An occurrence without an end, or with one before its start, lasts one day.
    Occurrences without a person, code or start date are left out."""
    known = occ.filter(F.col("person_id").isNotNull() & F.col("condition_source_value").isNotNull() & F.col("condition_start_date").isNotNull())
    lasting = known.select(
        "person_id", F.col("condition_source_value").alias("snomed_code"), F.col("condition_start_date").alias("era_start"),
        F.greatest("condition_start_date", "condition_end_date").alias("era_end"))
    return merge_intervals(lasting, ("person_id", "snomed_code"), "era_start", "era_end", gap_days).withColumnRenamed("n", "occurrences")


def condition_incidence_by_age(occ: DataFrame, persons: DataFrame, as_of: str) -> DataFrame:
    """New patients per diagnosis and age, and the persons still at risk then.

    At an age, a person is at risk while followed that long and free of the
    diagnosis at all lower ages.  Both are running sums over ages: persons by
    the age they are followed to, less those who had the diagnosis before, so no
    row per person and age is ever made.
    """
    last_year = F.year(F.lit(as_of).cast("date"))
    born = persons.filter(F.col("person_id").isNotNull() & F.col("year_of_birth").isNotNull()).groupBy("person_id").agg(F.min("year_of_birth").alias("born"))
    years = occ.filter(F.col("condition_source_value").isNotNull() & (F.col("condition_start_date") <= F.lit(as_of).cast("date"))).select(
        "person_id", F.col("condition_source_value").alias("snomed_code"), F.year("condition_start_date").alias("year")).distinct()
    onsets = years.join(born, "person_id").filter(F.col("year") >= F.col("born")).groupBy("person_id", "snomed_code", "born").agg(
        (F.min("year") - F.col("born")).alias("age"))
    patients = onsets.groupBy("snomed_code", "age", (last_year - F.col("born")).alias("followed")).agg(F.count(F.lit(1)).alias("n"))

    # A patient leaves those at risk at the age after onset; from the age after
    # the last one followed, the person isn't counted there any more anyway.
    changes = patients.select("snomed_code", F.inline(F.array(
        F.struct(F.col("age").alias("age"), F.col("n").alias("new"), F.lit(0).cast("long").alias("past")),
        F.struct((F.col("age") + 1).alias("age"), F.lit(0).cast("long").alias("new"), F.col("n").alias("past")),
        F.struct((F.col("followed") + 1).alias("age"), F.lit(0).cast("long").alias("new"), (-F.col("n")).alias("past"))))).groupBy(
        "snomed_code", "age").agg(F.sum("new").alias("new_patients"), F.sum("past").alias("past"))
    had_before = F.sum("past").over(Window.partitionBy("snomed_code").orderBy("age"))
    # One row per birth year: small however many persons there are.
    followed = born.groupBy((last_year - F.col("born")).alias("followed")).agg(F.count(F.lit(1)).alias("n")).filter("followed >= 0")
    ages = followed.select("n", F.explode(F.sequence(F.lit(0), "followed")).alias("age")).groupBy("age").agg(F.sum("n").alias("persons"))
    at_risk = F.col("persons") - F.col("had_before")
    return changes.withColumn("had_before", had_before).filter("new_patients > 0").join(ages, "age").select(
        "snomed_code", F.col("age").cast("int").alias("age"), "new_patients", at_risk.alias("at_risk"), (F.col("new_patients") / at_risk).alias("incidence"))


def condition_comorbidity(occ: DataFrame) -> DataFrame:
    """Pairs of diagnoses that at least one patient has, and their lift.

    Patients are reduced to their sets of codes, and equal sets are counted
    once: pairs are made per distinct set, never by joining rows of a patient.
    """
    sets = occ.filter(F.col("person_id").isNotNull() & F.col("condition_source_value").isNotNull()).groupBy("person_id").agg(
        F.sort_array(F.collect_set("condition_source_value")).alias("codes")).groupBy("codes").agg(F.count(F.lit(1)).alias("n"))
    # Each code with those after it in its set; codes are in binary order.
    heads = sets.select("n", "codes", F.posexplode("codes").alias("place", "code_a"))
    pairs = heads.select("n", "code_a", F.explode(F.slice("codes", F.col("place") + 2, F.size("codes"))).alias("code_b"))
    both = pairs.groupBy("code_a", "code_b").agg(F.sum("n").alias("patients_both"))
    each = heads.groupBy(F.col("code_a").alias("code")).agg(F.sum("n").alias("patients"))
    everyone = sets.agg(F.sum("n")).scalar()
    return (
        both.join(each.select(F.col("code").alias("code_a"), F.col("patients").alias("patients_a")), "code_a")
        .join(each.select(F.col("code").alias("code_b"), F.col("patients").alias("patients_b")), "code_b")
        .select("code_a", "code_b", "patients_a", "patients_b", "patients_both",
                (F.col("patients_both").cast("double") * everyone / (F.col("patients_a").cast("double") * F.col("patients_b"))).alias("lift"))
    )
