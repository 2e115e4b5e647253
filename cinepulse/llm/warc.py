"""Write web pages as WARC archives without repeated payloads, and read such archives."""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinepulse.session import run_folder
from cinepulse.sources.tables import read_table

#: Records given back to Spark at a time while archives are read.
BATCH = 64

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def resolve_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages (``page_id``, ``payload_sha1``) that repeat another's payload, with the page they refer to.

    Only narrow headers are shuffled by digest. The page with the smallest id keeps the payload; rows that
    repeat its id and payload keep it too, and so do pages without an id where no page has one.
    """
    headers = pages.where(F.coalesce(F.octet_length("html"), F.lit(0)) >= least_bytes).select("page_id", "payload_sha1")
    originals = headers.groupBy("payload_sha1").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
    return (
        headers.join(originals.where("copies > 1 and refers_to is not null").drop("copies"), "payload_sha1")
        .where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
        .distinct()
    )


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: an HTTP response, or a revisit without a body."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date,
        "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{digest}", "X-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    block = HTTP_HEAD + (payload if refers_to is None else b"")
    lines = "".join(f"{k}: {v}\r\n" for k, v in (head | {"Content-Length": len(block)}).items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def records(stream: BinaryIO) -> Iterator[tuple]:
    """The records of an archive, one at a time, as rows of ``RECORDS``."""
    page = lambda text: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", text or "")) else None
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(": ")
            head[name] = value
        payload = stream.read(int(head["Content-Length"])).partition(b"\r\n\r\n")[2]
        original = head["WARC-Type"] == "response"
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if original and f"sha1:{digest}" != head["WARC-Payload-Digest"]:
            raise ValueError(f"{head['WARC-Record-ID']}: the payload does not match its digest")
        yield (page(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), int(head["X-Payload-Length"]),
               head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"], page(head.get("WARC-Refers-To")), payload if original else None)


def write_warc(pages: DataFrame, folder: str, least_bytes: int = 0, written_at: dt.datetime | None = None) -> DataFrame:
    """Write each page (``page_id``, ``url``, ``html``; null: empty) as a record of a gzipped archive.

    Payloads of ``least_bytes`` or more are stored once; other pages with the same one become revisits.
    Repeated rows are all written, and other columns are not. Returns the table of archives; an attempt
    that failed or ran twice leaves a file that no row of this table names.
    """
    date = f"{written_at or dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, count, out = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
        for row in (dict(zip(b.schema.names, x, strict=True)) for b in batches for x in zip(*(c.to_pylist() for c in b.columns), strict=True)):
            out = out or store.open_output_stream(f"{path}/{name}", compression=None)
            out.write(gzip.compress(record(row["page_id"], row["url"], (row["html"] or "").encode(), row["refers_to"], date), 6))
            count += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"name": [name], "records": [count]})

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    pages = pages.select(F.col("page_id").cast("long"), "url", "html").withColumn("payload_sha1", F.sha1(F.coalesce("html", F.lit("")).cast("binary")))
    revisits = resolve_revisits(pages, least_bytes).withColumnsRenamed({"page_id": "__page", "payload_sha1": "__sha1"})
    same = F.col("page_id").eqNullSafe(F.col("__page")) & (F.col("payload_sha1") == F.col("__sha1"))
    archives = pages.join(revisits, same, "left").select("page_id", "url", "html", "refers_to").mapInArrow(write, "name string, records long")
    archives.write.parquet(f"{folder}/archives")
    return pages.sparkSession.read.parquet(f"{folder}/archives")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """All records of a folder's archives; a revisit has the size and digest of its payload, but no payload."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        names = [x.partition(" ")[0] for x in RECORDS.split(", ")]
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        for name in (x for b in batches for x in b.column(0).to_pylist()):
            with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                found = []
                for row in records(stream):
                    found.append(row)
                    if len(found) == BATCH:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names)
                        found = []
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names)

    archives = spark.read.parquet(f"{folder}/archives")
    return archives.select("name").repartition(max(1, archives.count())).mapInArrow(read, RECORDS)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold for each."""
    folder = run_folder(spark, "warc")
    write_warc(read_table(spark, tables_dir, "pages"), folder)
    return read_warc(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
