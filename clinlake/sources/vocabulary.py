"""The concept vocabulary, read from its CSV seed with a fixed schema.

Codes stay text: inferring types would turn a local code ``007`` into 7 and
break the join to diagnosis codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CONCEPT_SCHEMA = T.StructType(
    [
        T.StructField("concept_id", T.LongType()),
        T.StructField("concept_name", T.StringType()),
        T.StructField("domain_id", T.StringType()),
        T.StructField("vocabulary_id", T.StringType()),
        T.StructField("concept_class_id", T.StringType()),
        T.StructField("standard_concept", T.StringType()),
        T.StructField("concept_code", T.StringType()),
        T.StructField("valid_start_date", T.IntegerType()),
        T.StructField("valid_end_date", T.IntegerType()),
        T.StructField("invalid_reason", T.StringType()),
    ]
)


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """The ten-column concept CSV (with header) under an explicit schema."""
    return spark.read.csv(path, header=True, schema=CONCEPT_SCHEMA, mode="FAILFAST")
