"""Publishing copies tables whole; a target reads back equal to its source."""

from __future__ import annotations

from pyspark.sql import functions as F

from clinlake.plans.warehouse import publish_tables


def test_publish_round_trip_and_replace(spark, tmp_path):
    source = spark.createDataFrame(
        [("p1", '{"family": "Made", "given": ["Up"]}', 3), ("p2", None, None), ("p2", "[1, 2]", 5)],
        "id string, name string, n int",
    ).withColumn("name", F.try_parse_json("name"))
    target = str(tmp_path / "warehouse")
    counts = {r["table_name"]: r["rows"] for r in publish_tables({"people": source}, target).collect()}
    assert counts == {"people": 3}
    expected = sorted(
        ((r["id"], r["name"], r["n"]) for r in source.select("id", F.to_json("name").alias("name"), "n").collect()),
        key=repr,
    )
    back = spark.read.parquet(f"{target}/people")
    assert dict(back.dtypes)["name"] == "string"
    assert sorted((tuple(r) for r in back.collect()), key=repr) == expected
    # Publishing again replaces the target instead of appending.
    publish_tables({"people": source.limit(1)}, target).collect()
    assert spark.read.parquet(f"{target}/people").count() == 1
