"""URL filter: explicit host rules first, then a logistic regression.

The model sees character n-grams of host and path, hashed into a fixed number
of slots, and is trained from a small labelled URL table.  Scoring is one
projection of built-in functions.

Defined results: a NULL url or one without ``://`` has an empty host and path
and is scored on them alone; repeated rows are judged one by one; a
training table without both labels gives a model that allows everything.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.tables import let

SLOTS = 4096
NGRAM = 4

# A starting table of made-up addresses: subjects of sites that a text corpus
# does without, and of sites that it wants, in the same surroundings.
UNWANTED_SUBJECTS = (
    "casino poker slots roulette jackpot betting lottery gambling sportsbook viagra cialis pills steroids porn xxx "
    "adult escort webcam nudes hookup warez keygen cracked torrents malware phishing spam adserver popup clickbait "
    "payday loans replica counterfeit doorway linkfarm"
).split()
WANTED_SUBJECTS = (
    "news weather library museum university science history garden kitchen recipes travel music athletics archive "
    "journal encyclopedia forum documentation maps health school council theatre bridge harbour mountain river "
    "astronomy chemistry grammar poetry painting railway farming fishing carpentry parliament hospital orchestra "
    "newspaper textbook dictionary geology sailing cycling chess knitting birds forest bakery pottery lighthouse "
    "translation mathematics philosophy engineering architecture photography volunteers neighbourhood"
).split()
SURROUNDINGS = (
    "http://{}.test", "https://{}.test/about", "https://the{}.test/index.php", "http://my-{}.test/list/spring", "https://{}online.test/articles/first-steps",
    "http://best{}.test/offers", "https://shop.test/{}", "http://pages.test/{}/introduction", "https://{}-guide.test/questions", "http://{}24.test/home")


class UrlRule(NamedTuple):
    """``host`` covers itself and its subdomains; ``prefix`` starts the path."""

    host: str
    prefix: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.prefix


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The starting table as ``url, unwanted`` (1 or 0)."""
    rows = [(around.format(subject), label) for label, subjects in ((1, UNWANTED_SUBJECTS), (0, WANTED_SUBJECTS)) for subject in subjects for around in SURROUNDINGS]
    return spark.createDataFrame(rows, "url string, unwanted int")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL, both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def ngram_slots(host: Column, path: Column) -> Column:
    """The distinct hashed slots of the n-grams of ``host`` and ``path``."""
    text = F.concat(F.lit("^"), F.lower(host), F.lit("$"), F.lower(path), F.lit("$$"))
    return F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text) - (NGRAM - 1), F.lit(1))),
        lambda i: F.pmod(F.xxhash64(F.substr(text, i, F.lit(NGRAM))), F.lit(SLOTS)).cast("int")))


def train(labelled: DataFrame, url: str = "url", label: str = "unwanted", penalty: float = 1e-4, share: float = 0.05) -> list[float]:
    """Weights of the slots, and the intercept last.

    ``share`` is the expected share of unwanted pages: the intercept is moved
    from the table's share to it, so that hosts unlike any labelled one pass.
    The labelled table is small by definition; only the weight vector, whose
    length is fixed, comes back to the driver.
    """
    host, path = host_and_path(F.col(url))
    dense = let(ngram_slots(host, path), lambda slots: F.transform(
        F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda i: F.array_contains(slots, i).cast("double")))
    rows = labelled.filter(F.col(label).isNotNull()).select(array_to_vector(dense).alias("features"), F.col(label).cast("double").alias("label")).cache()
    try:
        found = rows.agg(F.avg("label")).first()[0]
        if not found or found == 1:
            return [0.0] * SLOTS + [-1.0]
        model = LogisticRegression(regParam=penalty, maxIter=100, standardization=False).fit(rows)
    finally:
        rows.unpersist()
    return [*map(float, model.coefficients), float(model.intercept) + math.log(share / (1 - share) / (found / (1 - found)))]


def unwanted_probability(host: Column, path: Column, weights: Sequence[float]) -> Column:
    """The model's probability that the page is unwanted."""
    table = F.from_json(F.lit(json.dumps(list(weights))), "array<double>")
    total = F.aggregate(ngram_slots(host, path), F.lit(float(weights[-1])), lambda s, i: s + F.get(table, i))
    return 1 / (1 + F.exp(-total))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Name and verdict of the longest rule that covers the URL, else NULL."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.prefix)
        found = F.when(fits, F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], weights: Sequence[float], key: str = "page_id",
               url: str = "url", threshold: float = 0.5) -> DataFrame:
    """``key, host, path, rule, verdict, unwanted`` (the model's probability)."""
    host, path = host_and_path(F.col(url))
    parts = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    scored = parts.select(key, "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("found"),
                          unwanted_probability(F.col("host"), F.col("path"), weights).alias("unwanted"))
    verdict = F.when(F.col("unwanted") >= threshold, F.lit("block")).otherwise(F.lit("allow"))
    return scored.select(key, "host", "path", F.col("found.name").alias("rule"), F.coalesce("found.verdict", verdict).alias("verdict"), "unwanted")
