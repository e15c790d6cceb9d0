"""WARC records as a table of chunks.

Every page becomes a WARC record. A record is stored as rows of (record,
chunk number, bytes): the header first, then the payload in pieces of
``CHUNK`` bytes. The bytes of a record's chunks in order are the record as WARC
defines it. Each row carries the SHA-256 of the payload up to its end, so that
a reader checks a long record while it streams, without ever holding it whole.

Of pages with equal payloads only the first stores it; the others are revisit
records that refer to it. Short payloads are always stored.

Defined cases: a null page body is an empty payload; a null URL is written as
``about:blank``; repeated rows give a record each; a page without id gets a
record, but no revisit refers to it. Columns of the input may have any names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from shelfwise.llm.common import python_ready, saved, table
from shelfwise.session import work_dir

CHUNK = 1 << 20
#: Payloads below this size are stored even if an equal one exists.
LEAST_SHARED = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CHUNKS = StructType([
    StructField("part", IntegerType()), StructField("record", LongType()), StructField("chunk", IntegerType()),
    StructField("data", BinaryType()), StructField("sha256", StringType())])
_RECORDS = StructType([
    StructField("page_id", LongType()), StructField("payload_bytes", LongType()), StructField("payload_digest", StringType()),
    StructField("record_type", StringType()), StructField("refers_to", LongType())])


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(name: str) -> int | None:
    number = name.rpartition(":")[2].rstrip(">")
    return int(number) if number else None


def header(page: dict, date: str) -> bytes:
    """The WARC header and the HTTP header of a page's record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _name(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http) + (0 if revisit else page["size"])),
    }
    if revisit:
        fields |= {"WARC-Refers-To": _name(page["refers_to"]), "WARC-Profile": PROFILE}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n" + http).encode()


def _write(date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, record, rows, held = TaskContext.get().partitionId(), 0, [], 0

        def flushed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("part", pa.int32()), ("record", pa.int64()), ("chunk", pa.int32()), ("data", pa.binary()), ("sha256", pa.string())]))

        for batch in batches:
            bodies = batch["html"].cast(pa.binary())
            for i, page in enumerate(batch.drop_columns(["html"]).to_pylist()):
                sha, body = hashlib.sha256(), bodies[i].as_buffer() if page["refers_to"] is None else None
                whole = memoryview(body) if body is not None else memoryview(b"")
                pieces = [header(page, date), *(whole[at : at + CHUNK] for at in range(0, len(whole), CHUNK)), b"\r\n\r\n"]
                for chunk, piece in enumerate(pieces):
                    if 0 < chunk < len(pieces) - 1:
                        sha.update(piece)
                    rows.append({"part": part, "record": record, "chunk": chunk, "data": bytes(piece), "sha256": sha.hexdigest()})
                    held += len(piece)
                    if held > 8 * CHUNK:
                        yield flushed()
                        rows, held = [], 0
                record += 1
        if rows:
            yield flushed()

    return write


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from chunks that arrive in order; only the header and the running digest are kept."""
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])
    fields, left, sha, size = {}, 0, hashlib.sha256(), 0
    for batch in batches:
        done = []
        for chunk, data, digest in zip(*(batch[c].to_pylist() for c in ("chunk", "data", "sha256")), strict=True):
            if chunk == 0:
                head, _, http = data.partition(b"\r\n\r\n")
                lines = (head + b"\r\n" + http.partition(b"\r\n")[2].replace(b"Content-Length", b"Payload-Length")).decode().split("\r\n")
                fields = dict(line.split(": ", 1) for line in lines if ": " in line)
                left, sha, size = int(fields["Content-Length"]) - len(http), hashlib.sha256(), 0
            elif left > 0:
                sha.update(data)
                size, left = size + len(data), left - len(data)
                if sha.hexdigest() != digest:
                    raise ValueError(f"{fields['WARC-Record-ID']}: chunk {chunk} is damaged")
            else:
                revisit = fields["WARC-Type"] == "revisit"
                done.append({
                    "page_id": _page_of(fields["WARC-Record-ID"]),
                    "payload_bytes": int(fields["Payload-Length"]) if revisit else size,
                    "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else sha.hexdigest(),
                    "record_type": fields["WARC-Type"],
                    "refers_to": _page_of(fields["WARC-Refers-To"]) if revisit else None,
                })
        yield pa.RecordBatch.from_pylist(done, schema=schema)


def write_archive(pages: DataFrame, path: str) -> None:
    """Write a record for each row of ``pages(page_id, url, html)``."""
    python_ready(pages.sparkSession)
    body = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", body.alias("html"), F.sha2(body.cast("binary"), 256).alias("digest"),
                         F.octet_length(body).cast("long").alias("size"))
    # only payloads that occur more than once: a short table, which Spark can broadcast instead of moving pages
    first = saved(pages.filter(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"), "repeated-payloads")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    records = pages.join(first, "digest", "left").select("page_id", "url", "html", "digest", "size", refers_to.alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records.mapInArrow(_write(date), _CHUNKS).write.parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record, its size and digest taken from the stored payload as it streams by."""
    python_ready(spark)
    chunks = spark.read.schema(_CHUNKS).parquet(path)
    ordered = chunks.repartition("part", "record").sortWithinPartitions("part", "record", "chunk")
    return ordered.mapInArrow(_read, _RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in the shared work folder and read the archive back."""
    path = f"{work_dir(spark, 'archive')}/chunks"
    write_archive(table(spark, tables_dir, "pages"), path)
    return read_archive(spark, path)
