"""Column expressions: JSON documents, FHIR dates, codes and references."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from clinlake.functions import codes, dates
from clinlake.functions.json import is_json_document


def one_column(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_json_document(spark):
    # Texts made up for the test: valid, truncated, trailing, empty, lenient forms.
    values = ['{"a": 1}', '[1, 2]', "null", '{"a": 1} {"b": 2}', '{"a": [1,', "", "   ", "abc",
              "{'a': 1}", '{"a": 1, "a": 2}', '{"a": 1}\n']
    assert one_column(spark, values, is_json_document) == [
        True, True, True, False, False, False, False, False, False, True, True]


def test_local_timestamps(spark):
    values = ["2019-03-01T23:30:00-07:00", "2019-03-01T23:30:00.123Z", "2019-03-01", "2019-03",
              "2019-02-30", "2019-03-01T23:30", None]
    got = one_column(spark, values, dates.parse_local_timestamp)
    assert got == [datetime.datetime(2019, 3, 1, 23, 30), datetime.datetime(2019, 3, 1, 23, 30, 0, 123000),
                   datetime.datetime(2019, 3, 1), None, None, None, None]


def test_full_dates(spark):
    got = one_column(spark, ["2010-12-31", "2011-05", "2020-02-29", "2021-02-29", " 2010-01-01"], dates.parse_date)
    assert got == [datetime.date(2010, 12, 31), None, datetime.date(2020, 2, 29), None, None]


def test_utc_offsets(spark):
    got = one_column(spark, ["2019-03-01T23:30:00-07:00", "2019-03-01T10:00:00Z", "2019-03-01T10:00:00+05:30",
                             "2019-03-01T10:00:00"], dates.utc_offset_minutes)
    assert got == [-420, 0, 330, None]


def test_concepts_and_references(spark):
    assert one_column(spark, ["male", "FEMALE", " female", "other", None], codes.gender_concept) == [
        8507, 8532, 0, 0, 0]
    assert one_column(spark, ["active", "resolved", "Active", None], codes.status_concept) == [9181, 37109701, 0, 0]
    assert one_column(spark, ["urn:uuid:p1", "Patient/p1", None], codes.strip_reference) == ["p1", "Patient/p1", None]
    assert one_column(spark, ["a/b c/patient/p1.json"], codes.batch_of_key) == ["a/b c"]
    assert one_column(spark, [19700101, 20991231], dates.parse_compact_date, "int") == [
        datetime.date(1970, 1, 1), datetime.date(2099, 12, 31)]


def test_json_document_rule_is_the_same_at_every_size(spark):
    from clinlake.functions.json import is_json_document

    small = [("{'a': 1}", False), ('{"a":1},0]garbage', False), ('{"a":1}}garbage', False), ('{"a":1} x', False), ('{"a":1}\n ', True), ("", False), (None, False)]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(small)], "i int, t string")
    assert [r[1] for r in df.select("i", is_json_document("t")).orderBy("i").collect()] == [ok for _, ok in small]
    filler = F.repeat(F.lit("x"), F.lit(17 * 1024 * 1024))
    large = spark.range(1).select(is_json_document(F.concat(F.lit("{'a': '"), filler, F.lit("'}"))), is_json_document(F.concat(F.lit('{"a": "'), filler, F.lit('"}'))))
    assert tuple(large.first()) == (False, True)
