"""WARC archives: writing captures, reading records, assembling transactions.

A capture becomes three records: the request, the response (or a revisit of
an earlier identical payload) and metadata.  The request and metadata name
their capture in ``WARC-Concurrent-To``, and ``assemble`` joins them back into
one nested row per capture.

Spark's text writer produces the archives: a record ends with two line breaks,
so that pair is the line separator of the files.  They go through Spark's
committer to any store it can write, and a failed task leaves no half file.

Defined results: a NULL payload is an empty one; a NULL url is an empty target
address; rows that repeat a key with another url or payload are captures of
their own, and rows equal in all three are one; a NULL key comes after all others
and is read back as NULL; an empty table gives archives without records; other
columns are ignored.  A record whose partner records are missing still yields a
row, with NULL in their place.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = "\r\n"
RECORDS_PER_FILE = 6000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "record_id string, warc_type string, concurrent_to string, refers_to string, target_uri string, "
    "capture_id string, full_length bigint, stated_digest string, payload_bytes bigint, payload_digest string, payload binary"
)


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers carry it.

    ``conv`` writes base 32 with the digits 0-9A-V; 60 bits fit one call.
    """
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, n), 16, 32), n * 4 // 5, "0") for at, n in ((1, 15), (16, 15), (31, 10))]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, record_id: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    lines = [F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), record_id),
             F.lit("WARC-Date: 2026-01-01T00:00:00Z")]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat_ws(BREAK, *lines, F.lit(""), block)


def _identifier(kind: str, capture: Column) -> Column:
    return F.concat(F.lit(f"<urn:capture:{kind}:"), capture, F.lit(">"))


def write_captures(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   least_revisit_bytes: int = 0) -> None:
    """Write every row of ``pages`` as a transaction of three records.

    Of captures with equal payloads of at least ``least_revisit_bytes``, that
    with the smallest key holds the payload; the others only refer to it.
    Equal payloads are found by digest and size alone, so no group of copies
    is ever gathered with its payloads.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    address = F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\r\n]", "")
    captures = pages.select(F.col(key).alias("key"), address.alias("url"), body.alias("body"), F.octet_length(body).cast("long").alias("size"),
                            payload_digest(body.cast("binary")).alias("digest"))
    # Keys may repeat or be missing, so a capture is named by its contents as well.
    captures = captures.withColumn("capture", F.concat_ws(":", F.lower(F.hex(F.xxhash64("url", "digest"))), F.coalesce(F.col("key").cast("string"), F.lit(""))))
    ranked = captures.select("digest", "size", "capture", F.struct(F.col("key").isNull(), "key", "capture").alias("place"))
    first = ranked.groupBy("digest", "size").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter(
        (F.col("n") > 1) & (F.col("size") >= least_revisit_bytes)).drop("n")
    revisits = ranked.join(first, ["digest", "size"]).filter("place > first").groupBy("capture").agg(F.min("first.capture").alias("first"))
    placed = captures.join(revisits, "capture", "left")

    response_id, target = _identifier("response", F.col("capture")), ("WARC-Target-URI", F.col("url"))
    full = [("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"))]
    http = F.concat_ws(BREAK, F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"),
                       F.concat(F.lit("Content-Length: "), F.col("size").cast("string")), F.lit(""), F.lit(""))
    response = F.when(F.col("first").isNull(), _record("response", response_id, [target, *full], F.concat(http, "body"))).otherwise(
        _record("revisit", response_id, [target, *full, ("WARC-Refers-To", _identifier("response", F.col("first"))), ("WARC-Profile", F.lit(PROFILE))], http))
    request = _record("request", _identifier("request", F.col("capture")), [target, ("WARC-Concurrent-To", response_id)],
                      F.concat_ws(BREAK, F.concat(F.lit("GET "), "url", F.lit(" HTTP/1.1")), F.lit(""), F.lit("")))
    metadata = _record("metadata", _identifier("metadata", F.col("capture")), [target, ("WARC-Concurrent-To", response_id)],
                       F.coalesce(F.concat(F.lit("captureKey: "), F.col("key").cast("string"), F.lit(BREAK)), F.lit("")))
    (placed.select(F.explode(F.array(request, response, metadata)).alias("value"))
     .write.option("lineSep", BREAK * 2).option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(path))


def _records(data: bytes, with_payload: bool) -> Iterator[tuple]:
    """The records of one archive; the block length decides where each ends."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        headers = dict(line.split(": ", 1) for line in data[at:end].decode().split(BREAK)[1:])
        length = int(headers["Content-Length"])
        block, at = data[end + 4:end + 4 + length], end + 8 + length
        kind, payload, full, key = headers["WARC-Type"], None, None, None
        if kind in ("response", "revisit"):
            head, _, payload = block.partition(b"\r\n\r\n")
            full = int(dict(x.split(": ", 1) for x in head.decode().split(BREAK)[1:])["Content-Length"])
        elif kind == "metadata":
            key = dict(x.split(": ", 1) for x in block.decode().split(BREAK) if x).get("captureKey")
        yield (headers["WARC-Record-ID"], kind, headers.get("WARC-Concurrent-To"), headers.get("WARC-Refers-To"), headers.get("WARC-Target-URI"),
               key, full, headers.get("WARC-Payload-Digest", "sha1:")[5:] or None,
               None if payload is None else len(payload), None if payload is None else _base32_sha1(payload),
               payload if with_payload else None)


def _base32_sha1(payload: bytes) -> str:
    import base64

    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives under ``path``.

    ``payload_bytes`` and ``payload_digest`` are computed from the stored
    bytes; ``full_length`` and ``stated_digest`` are what the headers say.
    Without payloads, only these figures leave the reader.
    """
    names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
    types = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(x.split()[0], types[x.split()[1]]) for x in RECORD_SCHEMA.split(", ")])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data = content.as_py()
                rows, size = [], 0
                for row in _records(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data, with_payload):
                    rows.append(row)
                    size += len(row[-1] or b"")
                    if len(rows) >= 5000 or size > 16_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], names=names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(parse, RECORD_SCHEMA)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id, target_uri, response, request,
    metadata`` (structs), joined through the concurrent-to identifiers."""
    whole = F.struct(*[c for c in records.columns])
    keyed = records.select(F.coalesce("concurrent_to", "record_id").alias("transaction"), "warc_type", whole.alias("record"))

    def of(*kinds: str) -> Column:
        return F.first(F.when(F.col("warc_type").isin(*kinds), F.col("record")), ignorenulls=True)

    return keyed.groupBy("transaction").agg(
        of("response", "revisit").alias("response"), of("request").alias("request"), of("metadata").alias("metadata")
    ).select(F.col("metadata.capture_id").alias("capture_id"), F.coalesce("response.target_uri", "request.target_uri").alias("target_uri"),
             "response", "request", "metadata")
