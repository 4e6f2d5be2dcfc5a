"""WARC archives of web pages: write captures as linked records, and read them back as one row per capture.

Each page becomes a transaction of three records: the request, the response (or
a revisit, when another page has the same payload) and a metadata record, tied
together by WARC-Concurrent-To.  Reading parses the archives record by record
and joins the three through those identifiers.

Archives are gzip files that Spark's text writer makes, with the blank lines
that end a record as line separator, so writing works on any storage that
Spark reaches.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = "\r\n"
MIN_REVISIT_BYTES = 1000
PAGES_PER_FILE = 2000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, payload_digest string, "
    "payload_bytes long, payload binary, fields map<string,string>"
)


def _urn(kind: str, page_id: Column) -> Column:
    """A name-based UUID for one record of a page."""
    h = F.md5(F.concat(F.lit(f"{kind}:"), page_id.cast("string")))
    return F.concat(F.lit("<urn:uuid:"), *[x for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12)) for x in (F.substring(h, a, n), F.lit("-" if a < 21 else ">"))])


def _record(headers: list[tuple[str, Column | str]], block: Column) -> Column:
    """Record text up to its closing blank lines; headers with a null value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value) for name, value in headers]
    return F.concat(
        F.concat_ws(LINE, F.lit("WARC/1.1"), *lines, F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))), F.lit(LINE * 2), block
    )


def find_revisits(pages: DataFrame) -> DataFrame:
    """Rows (page_id, refers_to) for pages whose payload of at least 1000 bytes equals that of a page with a larger id.

    ``refers_to`` is the largest such id.  Only ids and digests are shuffled.
    """
    html = F.coalesce("html", F.lit(""))
    digests = pages.where(F.octet_length(html) >= MIN_REVISIT_BYTES).select("page_id", F.unhex(F.sha1(html.cast("binary"))).alias("digest"))
    last = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to").drop("least")
    return digests.join(last, "digest").where("page_id < refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write one transaction per page (page_id, url, html) to gzip WARC files under ``path``, which must not exist yet.

    A null html is an empty payload; a null url leaves the target URI out.  A row that
    repeats is written again under the same record ids; a page without an id gets none.
    Different pages are taken to have different ids.
    """
    html, pid = F.coalesce("html", F.lit("")), F.col("page_id")
    rows = pages.select("page_id", F.regexp_replace("url", r"[\r\n]+", "").alias("url"), html.alias("html")).join(find_revisits(pages), "page_id", "left")
    digest = F.concat(F.lit("sha1:"), F.sha1(F.col("html").cast("binary")))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.octet_length("html").cast("string"), F.lit(LINE * 2))
    response_id, again = _urn("response", pid), F.col("refers_to").isNotNull()
    common = [("WARC-Date", date), ("WARC-Target-URI", F.col("url"))]
    request = _record(
        [("WARC-Type", "request"), ("WARC-Record-ID", _urn("request", pid)), ("WARC-Concurrent-To", response_id), *common, ("Content-Type", "application/http; msgtype=request")],
        F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{LINE * 2}")),
    )
    response = _record(
        [
            ("WARC-Type", F.when(again, "revisit").otherwise("response")),
            ("WARC-Record-ID", response_id),
            *common,
            ("WARC-Payload-Digest", digest),
            ("WARC-Refers-To", F.when(again, _urn("response", F.col("refers_to")))),
            ("WARC-Profile", F.when(again, IDENTICAL)),
            ("Content-Type", "application/http; msgtype=response"),
        ],
        F.when(again, http).otherwise(F.concat(http, "html")),
    )
    metadata = _record(
        [("WARC-Type", "metadata"), ("WARC-Record-ID", _urn("metadata", pid)), ("WARC-Concurrent-To", response_id), *common, ("Content-Type", "application/warc-fields")],
        F.concat(F.lit("page-id: "), pid.cast("string"), F.lit(LINE)),
    )
    (
        rows.select(F.explode(F.array(request, response, metadata)).alias("value"))
        .write.option("lineSep", LINE * 2)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", 3 * PAGES_PER_FILE)
        .text(path)
    )


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n"))
    return {name.strip().lower().decode("utf-8", "replace"): value.strip().decode("utf-8", "replace") for name, colon, value in pairs if colon}


def parse_archive(data: bytes) -> Iterator[dict]:
    """Records of one archive, by their Content-Length; ``data`` may be gzip-compressed, as a whole or record by record."""
    data, at = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data, 0
    while (begin := data.find(b"WARC/", at)) >= 0 and (body := data.find(b"\r\n\r\n", begin)) >= 0:
        headers = _fields(data[begin:body])
        at = body + 4 + int(headers.get("content-length", 0))
        block, kind, payload, fields = data[body + 4 : at], headers.get("warc-type"), None, {}
        digest, size = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None, None
        if kind in ("response", "revisit"):
            http, _, payload = block.partition(b"\r\n\r\n")
            size = int(_fields(http).get("content-length", len(payload))) if kind == "revisit" else len(payload)
            if kind == "response":
                digest = hashlib.sha1(payload).hexdigest()
        elif headers.get("content-type") == "application/warc-fields":
            fields = _fields(block)
        yield {
            "record_id": headers.get("warc-record-id"),
            "record_type": kind,
            "concurrent_to": headers.get("warc-concurrent-to"),
            "refers_to": headers.get("warc-refers-to"),
            "target_uri": headers.get("warc-target-uri"),
            "payload_digest": digest,
            "payload_bytes": size,
            "payload": payload if kind == "response" else None,
            "fields": list(fields.items()),
        }


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``, one row each; the payload's digest is computed from what was read."""
    schema = pa.schema(
        [(n, pa.string()) for n in ("record_id", "record_type", "concurrent_to", "refers_to", "target_uri", "payload_digest")]
        + [("payload_bytes", pa.int64()), ("payload", pa.binary()), ("fields", pa.map_(pa.string(), pa.string()))]
    )

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                held: list[dict] = []
                for record in parse_archive(content.as_py()):
                    held.append(record)
                    if len(held) == 500:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held = []
                yield pa.RecordBatch.from_pylist(held, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parsed, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit, with the request and metadata concurrent to it (null where missing).

    Requests and metadata that repeat are taken once, so a capture written twice gives two rows.
    """
    own = [F.col(c) for c in ("record_id", "record_type", "refers_to", "target_uri", "payload_digest", "payload_bytes", "payload")]
    main = records.where(F.col("record_type").isin("response", "revisit")).select("record_id", F.struct(*own).alias("response"))
    part = lambda kind: records.where(F.col("record_type") == kind).select(
        F.col("concurrent_to").alias("record_id"), F.struct("record_id", "target_uri", "fields").alias(kind)
    ).dropDuplicates(["record_id"])
    return main.join(part("request"), "record_id", "left").join(part("metadata"), "record_id", "left")
