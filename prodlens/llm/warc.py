"""Write pages to WARC archives and assemble captures from their records.

Archives are written with Spark's own text writer, so they can lie in any store and a
repeated task leaves no half-written file. Each file is one gzip stream of complete
records.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A payload shorter than this is always stored again, never referred to.
SHORTEST_SHARED = 100
#: Captures in one archive file, which bounds what a reader holds.
CAPTURES_PER_FILE = 2000

RECORD = ("record_id string, type string, concurrent_to string, refers_to string, uri string, date string, "
          "payload_bytes long, payload_digest string, payload binary")


def record(kind: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """The text of one record; headers without value are left out."""
    named = [F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("") for name, value in headers]
    return F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), kind, F.lit("\r\n"), *named, F.lit("Content-Length: "),
                    F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block, F.lit("\r\n\r\n"))


def write_archives(pages: DataFrame, path: str, *, page_id: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "2026-01-01T00:00:00Z") -> None:
    """Write a request, a response or revisit, and a metadata record for every page.

    Of pages with equal payloads of at least ``SHORTEST_SHARED`` bytes, that with the
    smallest id is stored as response; the others become revisits that refer to it. A null
    payload is empty, a null address is left out, and control characters in an address
    are percent-encoded. Rows without id are left out.
    """
    payload = F.coalesce(F.col(f"`{html}`"), F.lit(""))
    rows = pages.where(F.col(f"`{page_id}`").isNotNull()).select(
        F.col(f"`{page_id}`").alias("id"), F.col(f"`{url}`").alias("url"), payload.alias("payload"),
        F.sha2(payload.cast("binary"), 256).alias("digest"))
    shared = rows.where(F.octet_length("payload") >= SHORTEST_SHARED).groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(shared, "digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("id"), F.lit(False))
    name = lambda part, of=F.col("id"): F.concat(F.lit(f"<urn:capture:{part}:"), of.cast("string"), F.lit(">"))
    uri = F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    common = [("WARC-Date", F.lit(date)), ("WARC-Target-URI", uri)]
    answer = record(F.when(revisit, "revisit").otherwise("response"), [
        ("WARC-Record-ID", name("answer")), *common, ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        ("WARC-Refers-To", F.when(revisit, name("answer", F.col("first")))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", F.lit("application/http;msgtype=response"))], F.concat(http, F.when(revisit, "").otherwise(F.col("payload"))))
    request = record(F.lit("request"), [("WARC-Record-ID", name("request")), *common, ("WARC-Concurrent-To", name("answer")),
                                        ("Content-Type", F.lit("application/http;msgtype=request"))],
                     F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n")))
    metadata = record(F.lit("metadata"), [("WARC-Record-ID", name("metadata")), *common, ("WARC-Concurrent-To", name("answer")),
                                          ("Content-Type", F.lit("application/warc-fields"))],
                      F.concat(F.lit("page-id: "), F.col("id").cast("string"), F.lit("\r\n")))
    # The writer ends each row with the last line break of its last record.
    text = F.concat(request, answer, metadata)
    rows.select(F.substring(text, F.lit(1), F.length(text) - 2).alias("value")).write.option("lineSep", "\r\n").option(
        "compression", "gzip").option("maxRecordsPerFile", CAPTURES_PER_FILE).text(path)


def parse_records(stream: io.BufferedIOBase, payloads: bool) -> Iterator[dict]:
    """The records of one archive, one at a time."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.partition(b":")
            fields[name.strip().lower()] = value.strip().decode("utf-8", "replace")
        block = stream.read(int(fields.get(b"content-length", 0)))
        kind, digest = fields.get(b"warc-type"), fields.get(b"warc-payload-digest", "").rpartition(":")[2] or None
        body, size = block, len(block)
        if fields.get(b"content-type", "").startswith("application/http"):
            head, _, body = block.partition(b"\r\n\r\n")
            size = len(body)
            if kind == "revisit":  # the payload lies elsewhere; its length is in the HTTP header
                lengths = [int(x.partition(b":")[2]) for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
                size = lengths[0] if lengths else None
        yield {"record_id": fields.get(b"warc-record-id"), "type": kind, "concurrent_to": fields.get(b"warc-concurrent-to"),
               "refers_to": fields.get(b"warc-refers-to"), "uri": fields.get(b"warc-target-uri"), "date": fields.get(b"warc-date"),
               "payload_bytes": size, "payload_digest": digest if kind == "revisit" else hashlib.sha256(body).hexdigest(),
               "payload": body if payloads or kind == "metadata" else None}


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the gzip or plain archives under ``path``.

    Lengths and SHA-256 digests are taken from what was read; a revisit gives those it
    states. Without ``payloads`` only those of metadata records are returned.
    """
    schema = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("concurrent_to", pa.string()), ("refers_to", pa.string()),
                        ("uri", pa.string()), ("date", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data, rows, held = content.as_buffer(), [], 0
                stream = pa.BufferReader(data)
                if data.size > 1 and data[0:2].to_pybytes() == b"\x1f\x8b":
                    stream = gzip.GzipFile(fileobj=stream)
                for row in parse_records(io.BufferedReader(stream) if isinstance(stream, gzip.GzipFile) else io.BytesIO(data), payloads):
                    rows.append(row)
                    held += len(row["payload"] or b"")
                    if len(rows) >= 5000 or held > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: its ``response`` (or revisit), ``requests`` and ``metadata``.

    Requests and metadata name the response they belong to as concurrent. Records whose
    response is missing still make a capture, with a null response; repeated records
    count once. Records of other types are left out.
    """
    fields = [F.col(c) for c in records.columns if c not in ("concurrent_to",)]
    row, kind = F.struct(*fields), F.col("type")
    return records.where(kind.isin("request", "response", "revisit", "metadata")).groupBy(
        F.coalesce("concurrent_to", "record_id").alias("capture")).agg(
        F.max(F.when(kind.isin("response", "revisit"), row)).alias("response"),
        F.collect_set(F.when(kind == "request", row)).alias("requests"),
        F.collect_set(F.when(kind == "metadata", row)).alias("metadata"))
