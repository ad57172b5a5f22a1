"""URL filter and WARC transactions on small made-up pages."""

import base64
import hashlib

from pyspark.sql import functions as F

from clinlake.llm import url_filter, warc
from clinlake.llm.url_filter import UrlRule

RULES = (UrlRule("com", "/", "allow"), UrlRule("site.com", "/en/", "block"), UrlRule("www.site.com", "/en/", "allow"))


def test_urls(spark):
    cases = {
        "https://www.Site.COM/en/x?q#f": ("www.site.com", "/en/x", "www.site.com/en/", "allow"),
        "https://m.site.com/en/x": ("m.site.com", "/en/x", "site.com/en/", "block"),
        "http://notsite.com/en/": ("notsite.com", "/en/", "com/", "allow"),
        "http://site.com?x=/": ("site.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://best-casino.example/win": ("best-casino.example", "/win", None, "block"),
        "http://history-museum.example/opening": ("history-museum.example", "/opening", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(cases)], "page_id long, url string, host string")
    weights = url_filter.train(url_filter.labelled_urls(spark))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, RULES, weights).collect()}
    assert found == dict(enumerate(cases.values()))
    assert url_filter.judge_urls(pages.limit(0), RULES, weights).count() == 0


def test_error_on_held_out_urls(spark):
    labelled = url_filter.labelled_urls(spark)
    held_out = F.crc32("url") % 5 == 0
    weights = url_filter.train(labelled.filter(~held_out))
    asked = labelled.filter(held_out).withColumnRenamed("unwanted", "label")
    judged = url_filter.judge_urls(asked, (), weights, key="label").toArrow()
    labels, verdicts = judged["label"].to_pylist(), judged["verdict"].to_pylist()
    blocked = [sum(v == "block" for x, v in zip(labels, verdicts) if x == label) / labels.count(label) for label in (0, 1)]
    assert blocked[0] <= 0.02 and blocked[1] >= 0.9, blocked


def test_captures_round_trip(spark, tmp_path):
    bodies = ["<p>a</p>", None, "", "<p>a</p>", "x\r\n\r\nWARC/1.1\r\n\r\n", "é" * 9000, "<p>a</p>", "line\nbreak\r\n"]
    pages = spark.createDataFrame([(i + 5, f"http://h/{i}", b, "clash") for i, b in enumerate(bodies)], "page_id long, url string, html string, digest string").repartition(3)
    warc.write_captures(pages, f"{tmp_path}/w")
    found = {int(r.capture_id): r for r in warc.assemble(warc.read_records(spark, f"{tmp_path}/w")).collect()}
    assert set(found) == set(range(5, 13))
    for i, body in enumerate(bodies):
        data = (body or "").encode()
        first = next(k for k, b in enumerate(bodies) if (b or "") == (body or ""))
        r = found[i + 5].response
        assert r.stated_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r.full_length == len(data)
        assert (r.warc_type, r.refers_to) == (("response", None) if first == i else ("revisit", found[first + 5].response.record_id))
        assert r.record_id.endswith(f":{i + 5}>")
        assert found[i + 5].request.target_uri == f"http://h/{i}"
        if first == i:
            assert bytes(r.payload) == data
    warc.write_captures(pages.limit(0), f"{tmp_path}/none")
    assert warc.read_records(spark, f"{tmp_path}/none").count() == 0


def test_captures_with_repeated_and_missing_keys(spark, tmp_path):
    # Made-up rows: key 1 three times (once as a copy of 0), two rows without a key, one row twice.
    rows = [(0, "u", "same"), (1, "u", "same"), (1, "u", "own"), (1, "v", "own"), (None, "u", "same"), (None, "w", "alone"), (7, "x", "twice"), (7, "x", "twice")]
    warc.write_captures(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), f"{tmp_path}/w")
    found = warc.assemble(warc.read_records(spark, f"{tmp_path}/w")).collect()
    digest = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    assert sorted((r.capture_id or "", r.target_uri, r.response.stated_digest) for r in found) == sorted({(str(k) if k is not None else "", u, digest(t)) for k, u, t in rows})
    stored = {r.response.record_id: bytes(r.response.payload) for r in found if r.response.warc_type == "response"}
    assert sorted(stored.values()) == [b"alone", b"own", b"same", b"twice"]
    for r in found:
        if r.response.warc_type == "revisit":
            assert digest(stored[r.response.refers_to].decode()) == r.response.stated_digest
    assert next(r for r in found if r.capture_id == "0").response.warc_type == "response"
