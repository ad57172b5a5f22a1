"""Physical plans: pruning, pushdown, no Python in the hot path; estimates."""

from __future__ import annotations

from clinlake import jobs
from clinlake.plans import reference_sql as ref
from compare import duckdb_rows


def formatted_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_marts_have_no_python_and_prune_columns(spark, small_dir):
    text = formatted_plan(jobs.warehouse_tables(spark, small_dir)["mart_condition_by_gender"])
    assert "Python" not in text and "ArrowEval" not in text
    # Only the kind and the JSON body of the landed objects are scanned, and
    # the kind filter reaches the scan.
    assert "ReadSchema: struct<kind:string,body:string>" in text
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,condition)]" in text


def test_codes_are_counted_before_the_vocabulary_is_joined(spark, small_dir):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tables = jobs.warehouse_tables(spark, small_dir)
        for name in ("mart_condition_summary", "mart_condition_prevalence"):
            tree = formatted_plan(tables[name]).split("\n\n")[0]
            assert tree.index("Join") < tree.rindex("HashAggregate")
            assert "HashAggregate" in tree[tree.index("Join"):]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_single_batch_pushes_path_prefix(spark, small_dir):
    text = formatted_plan(jobs.select_batches(spark, small_dir, "00003"))
    assert "StringStartsWith(path,00003/)" in text


def test_approximate_patients_per_code_within_five_percent(spark, small_dir):
    exact = {r[0]: r[2] for r in duckdb_rows(ref.APPROX_PATIENTS_PER_CODE_EXACT, small_dir)[1]}
    got = jobs.approx_patients_per_code(spark, small_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r["patients_estimate"] - exact[r["snomed_code"]]) <= 0.05 * exact[r["snomed_code"]]


def test_approximate_patients_per_batch_within_five_percent(spark, small_dir):
    sql = ref._MODEL_CTES + """
    SELECT batch_name, count(*) AS conditions, count(DISTINCT person_id) AS patients
    FROM omop_condition_occurrence GROUP BY 1"""
    exact = {r[0]: (r[1], r[2]) for r in duckdb_rows(sql, small_dir)[1]}
    got = jobs.approx_distinct_patients_by_batch(spark, small_dir).collect()
    assert {r["batch_name"] for r in got} == set(exact)
    for r in got:
        conditions, patients = exact[r["batch_name"]]
        assert r["conditions"] == conditions
        assert abs(r["patients_estimate"] - patients) <= 0.05 * patients


def test_age_quantiles_bracket_ranks(spark, small_dir):
    ages = [r["age"] for r in jobs.mart_patient_demographics(spark, small_dir).collect() if r["age"] is not None]
    n = len(ages)
    got = jobs.approx_age_quantiles(spark, small_dir).collect()
    assert [r["q"] for r in got] == [0.1, 0.25, 0.5, 0.75, 0.9]
    for r in got:
        at_or_below = sum(1 for a in ages if a <= r["age"])
        below = sum(1 for a in ages if a < r["age"])
        assert below - 0.01 * n <= r["q"] * n <= at_or_below + 0.01 * n
