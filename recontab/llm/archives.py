"""Web archives (WARC): writing pages and reading them back whole.

Archive files have a size limit.  A record that meets it goes on in the next
file, as continuation records that name their origin.  The reader groups these
by origin, orders them by segment number, checks the total length, and then
decodes the chunked transfer framing of the HTTP message.

A payload that was archived under another page is not stored again: its record is
a revisit that refers to that page.
"""

from __future__ import annotations

import gzip
import io
import re
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recontab.llm.files import write_file
from recontab.llm.storage import stored, table
from recontab.plans.store import new_store_root

FILE_BYTES = 8 << 20  # of records in one archive file, before compression
CHUNK_BYTES = 1 << 16  # of one transfer chunk
REVISIT_BYTES = 1000  # smaller payloads are always stored
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"  # the standard's name for such revisits

_CHUNKED = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_LENGTH = re.compile(rb"\r\nContent-Length: *(\d+)", re.I)
_FIELDS = {"origin": pa.string(), "number": pa.int32(), "total": pa.int64(), "page_id": pa.int64(), "url": pa.string(),
           "record_type": pa.string(), "refers_to": pa.int64(), "digest": pa.string(), "block": pa.binary()}
_RECORDS = ("origin string, number int, total long, page_id long, url string, record_type string, refers_to long, "
            "digest string, block binary")


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = [payload[k:k + CHUNK_BYTES] for k in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload in a chunked body.  Chunk extensions and trailers are skipped.
    Raises ValueError if the body ends early."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = end + 2 + size
        if body[at:at + 2] != b"\r\n":
            raise ValueError("a transfer chunk is cut off")
        parts.append(body[end + 2:at])
        at += 2


def http_payload(message: bytes) -> bytes:
    """The payload of an HTTP message, with or without chunked framing."""
    head, _, body = message.partition(b"\r\n\r\n")
    return unchunked(body) if re.search(rb"\r\nTransfer-Encoding: *chunked", head, re.I) else body


def _record(fields: dict, block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) in ``folder`` and return the
    written files with their number of pages.

    Null html is an empty payload.  Of equal payloads of REVISIT_BYTES or more,
    the largest page_id's is stored, also each time that its row is repeated.  Columns besides
    these three are not read, and an empty table gives no archive.  All records carry the time at
    which the archives were begun."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit("")).cast("binary")
    payloads = pages.select(F.col("page_id").cast("long"), F.regexp_replace("url", r"\s", "%20").alias("url"),
                            html.alias("html")).withColumn("digest", F.sha1("html"))
    kept = (pages.select(F.col("page_id").cast("long"), F.regexp_replace("url", r"\s", "%20").alias("url"), html.alias("html"))
            .where(F.octet_length("html") >= REVISIT_BYTES).groupBy(F.sha1("html").alias("digest"))
            .agg(F.max("page_id").alias("kept"), F.max(F.struct("page_id", "url"))["url"].alias("kept_url"), F.count("*").alias("n"))
            .where("n > 1").drop("n"))
    again = F.col("kept").isNotNull() & ~F.col("kept").eqNullSafe(F.col("page_id"))
    rows = payloads.join(kept, "digest", "left").select(
        "page_id", "url", "digest", F.when(again, F.col("kept")).alias("refers_to"), F.when(again, F.col("kept_url")).alias("kept_url"),
        F.octet_length("html").alias("length"), F.when(~again, F.col("html")).alias("html"))

    def write(batches):
        part, files, room, pages_here = TaskContext.get().partitionId(), [], file_bytes, 0
        held: list[bytes] = []

        def close():
            nonlocal room, pages_here
            name = f"pages-{part:06d}-{len(files):06d}.warc.gz"
            write_file(f"{folder}/archives", name, b"".join(held))
            files.append((name, pages_here))
            held.clear()
            room, pages_here = file_bytes, 0

        count = 0
        for batch in batches:
            for page_id, url, digest, refers_to, kept_url, length, html in zip(*(c.to_pylist() for c in batch.columns)):
                origin = f"<urn:page:{page_id}:{part}-{count}>"
                count += 1
                about = {"WARC-Page-ID": page_id, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest}"}
                if html is None:
                    kind = {"WARC-Type": "revisit", "WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To-Target-URI": kept_url,
                            "WARC-Refers-To-Date": date, "WARC-Refers-To-Page-ID": refers_to}
                    block = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % length
                else:
                    kind, block = {"WARC-Type": "response"}, _CHUNKED + chunked(html)
                number, at = 1, 0
                while True:
                    piece = block[at:at + room]
                    at += len(piece)
                    fields = (kind | {"WARC-Record-ID": origin, "Content-Type": "application/http;msgtype=response"} | about
                              if number == 1 else
                              {"WARC-Type": "continuation", "WARC-Record-ID": f"{origin[:-1]}:{number}>",
                               "WARC-Segment-Origin-ID": origin, "WARC-Target-URI": url})
                    fields["WARC-Date"] = date
                    if number > 1 or at < len(block):
                        fields["WARC-Segment-Number"] = number
                    if number > 1 and at == len(block):
                        fields["WARC-Segment-Total-Length"] = len(block)
                    held.append(gzip.compress(_record(fields, piece), 4, mtime=0))
                    pages_here += number == 1
                    room -= len(piece)
                    number += 1
                    if room <= 0:
                        close()
                    if at == len(block):
                        break
        if held:
            close()
        names, counts = zip(*files) if files else ((), ())
        yield pa.record_batch([pa.array(names, pa.string()), pa.array(counts, pa.int64())], ["file", "pages"])

    write_file(f"{folder}/archives", "_begun", b"")  # makes the folder, also for an empty table
    return stored(rows.mapInArrow(write, "file string, pages long"), "archive-list")


def _parse(content: bytes, segments: bool):
    """The records of one archive that are segments, or those that are whole."""
    data, at = memoryview(gzip.GzipFile(fileobj=io.BytesIO(content)).read()), 0
    while at < len(data):
        size = 1024
        while (end := bytes(data[at:at + size]).find(b"\r\n\r\n")) < 0 and at + size < len(data):
            size *= 4
        lines = bytes(data[at:at + end]).decode().split("\r\n")[1:]
        fields = dict(line.split(": ", 1) for line in lines)
        begin = at + end + 4
        stop = begin + int(fields["Content-Length"])
        at = stop + 4
        number = fields.get("WARC-Segment-Number")
        if (number is not None) != segments:
            continue
        whole = lambda name: int(fields[name]) if name in fields else None
        yield (fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]), whole("WARC-Segment-Number"),
               whole("WARC-Segment-Total-Length"), whole("WARC-Page-ID"), fields.get("WARC-Target-URI"),
               fields["WARC-Type"], whole("WARC-Refers-To-Page-ID"),
               fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None, bytes(data[begin:stop]))


def _records(spark: SparkSession, folder: str, segments: bool) -> DataFrame:
    def read(batches):
        for batch in batches:
            for content in batch.column(0):
                rows = list(_parse(content.as_py(), segments))
                for k in range(0, len(rows), 500):
                    yield pa.record_batch([pa.array(list(c), t) for c, t in zip(zip(*rows[k:k + 500]), _FIELDS.values())],
                                          list(_FIELDS))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(f"{folder}/archives")
    return files.select("content").mapInArrow(read, _RECORDS)


def _decode(batches):
    """HTTP messages -> payloads.  A revisit's payload is null, and its length is stated in its header."""
    for batch in batches:
        message, kind = batch.column(5), batch.column(3).to_pylist()
        payloads, lengths = [], []
        for text, record_type in zip(message, kind):
            text = text.as_py()
            if text is None or record_type == "revisit":
                stated = _LENGTH.search(text or b"")
                payloads.append(None)
                lengths.append(int(stated[1]) if stated else None)
            else:
                payloads.append(http_payload(text))
                lengths.append(len(payloads[-1]))
        yield pa.record_batch([*batch.columns[:5], pa.array(payloads, pa.binary()), pa.array(lengths, pa.int64())],
                              ["page_id", "url", "digest", "record_type", "refers_to", "payload", "payload_bytes"])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per archived page: page_id, url, digest, record_type, refers_to,
    payload and payload_bytes.  A record that lacks segments, or whose segments
    don't add up to the stated length, has a null payload and length."""
    columns = ["page_id", "url", "digest", "record_type", "refers_to"]
    whole = _records(spark, folder, False).select(*columns, F.col("block").alias("message"))
    first = lambda name: F.max(F.when(F.col("number") == 1, F.col(name))).alias(name)
    joined = (_records(spark, folder, True).groupBy("origin")
              .agg(*[first(c) for c in columns], F.max("total").alias("total"), F.max("number").alias("last"),
                   F.array_sort(F.collect_list(F.struct("number", "block"))).alias("segments")))
    blocks = F.aggregate("segments", F.lit(b""), lambda done, s: F.concat(done, s["block"]))
    complete = (F.size("segments") == F.col("last")) & (F.octet_length("message") == F.col("total"))
    joined = joined.withColumn("message", blocks).select(*columns, F.when(complete, F.col("message")).alias("message"))
    return whole.unionByName(joined).mapInArrow(
        _decode, "page_id long, url string, digest string, record_type string, refers_to long, payload binary, "
                 "payload_bytes long")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages, read the archives back, and give the length and digest
    of each page's payload."""
    folder = new_store_root(spark, "archives")
    write_archives(table(spark, base, "pages", "page_id", "url", "html"), folder)
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", F.coalesce(F.sha1("payload"), "digest").alias("payload_digest"),
        "record_type", "refers_to")
