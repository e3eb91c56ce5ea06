"""Writing pages to WARC archives and reading them back whole.

Equal payloads are stored once: the other pages become revisit records.  A
response travels in chunked transfer framing, and a long one is split into
segments, so no record is larger than SEGMENT_BYTES and files stay small enough
to be read as one row each.  The reader groups continuation records by their
origin, orders them by segment number, verifies the total length and decodes the
chunks.
"""

from __future__ import annotations

import zlib
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import slices
from shelfwise.session import fresh_work_dir

SEGMENT_BYTES = 64 << 10
CHUNK_BYTES = 16 << 10
RECORDS_PER_FILE = 500
LEAST_SHARED_BYTES = 1000
BREAK = b"\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             b"Transfer-Encoding: chunked\r\n\r\n")


def chunked(payload: bytes) -> bytes:
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in [*parts, b""])


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; extensions after a chunk size are skipped."""
    parts, at = [], 0
    while True:
        line_end = body.index(BREAK, at)
        size = int(body[at:line_end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line_end + 2
        if body[at + size:at + size + 2] != BREAK:
            raise ValueError("chunk does not end where its size says")
        parts.append(body[at:at + size])
        at += size + 2


def http_payload(block: bytes) -> bytes:
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def record(kind: str, record_id: str, block: bytes, **fields) -> bytes:
    """One archive record without the blank lines that end it."""
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", **fields,
             "Content-Length": len(block)}
    head = "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in lines.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + BREAK + block


def page_records(page_id, url, uid: int, payload: bytes, digest: str, original, date: str) -> list[bytes]:
    """The records of one page: a revisit, or a response and its continuations."""
    name = f"urn:page:{uid}"
    response = "application/http; msgtype=response"
    fields = {"WARC_Date": date, "WARC_Target_URI": quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else None,
              "Page_ID": page_id, "WARC_Payload_Digest": f"sha1:{digest}"}
    if original is not None:
        return [record("revisit", name, b"", WARC_Profile=REVISIT_PROFILE, WARC_Refers_To=f"<urn:page:{original}>", **fields)]
    block = HTTP_HEAD + chunked(payload)
    parts = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    if len(parts) == 1:
        return [record("response", name, block, Content_Type=response, **fields)]
    records = [record("response", name, parts[0], Content_Type=response, WARC_Segment_Number=1, **fields)]
    for number, part in enumerate(parts[1:], 2):
        total = len(block) if number == len(parts) else None
        records.append(record("continuation", f"{name}:{number}", part, WARC_Date=date,
                              WARC_Segment_Origin_ID=f"<{name}>", WARC_Segment_Number=number,
                              WARC_Segment_Total_Length=total))
    return records


def write_archives(pages: DataFrame, path: str, date: str | None = None) -> None:
    """Write (page_id, url, html) rows as gzip-compressed archive files.

    Null html is an empty payload, null urls and page ids are left out of the
    record.  Among equal payloads of LEAST_SHARED_BYTES or more, the largest
    page_id keeps the payload; repeated rows are separate pages.  All records carry
    ``date`` (like 2006-06-30T12:00:00Z), by default the time of writing.  Records are rows
    of Spark's text writer, whose line separator is the blank lines between records.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = (pages.select("page_id", "url", payload.alias("payload"))
            .withColumn("uid", F.monotonically_increasing_id())
            .withColumn("digest", F.sha1("payload")))
    # Only payloads that repeat need a look-up; partial sums keep a hot one small.
    shared = (rows.where(F.length("payload") >= LEAST_SHARED_BYTES).groupBy("digest")
              .agg(F.max(F.struct("page_id", "uid")).alias("_first"), F.count("*").alias("_n"))
              .where("_n > 1").select("digest", F.col("_first.uid").alias("_uid")))
    rows = rows.join(shared, "digest", "left").select(
        "page_id", "url", "uid", "payload", "digest",
        F.when(F.col("_uid") != F.col("uid"), F.col("_uid")).alias("original"))

    def write(batches):
        for batch in slices(batches, "payload"):
            records = [r for row in batch.to_pylist() for r in page_records(**row, date=date)]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    (rows.mapInArrow(write, "record binary").select(F.col("record").cast("string"))
     .write.options(lineSep="\r\n\r\n", compression="gzip", maxRecordsPerFile=RECORDS_PER_FILE)
     .text(path))


def records_in(data: bytes):
    """(headers with lower-case names, block) of every record in an archive."""
    at = 0
    while at < len(data):
        head_end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:head_end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record begins at byte {at}")
        headers = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        start = head_end + 4
        end = start + int(headers["content-length"])
        yield headers, data[start:end]
        at = end + 4


def gunzip(data: bytes) -> bytes:
    """All members of a gzip file."""
    parts = []
    while data:
        member = zlib.decompressobj(31)
        parts.append(member.decompress(data))
        data = member.unused_data
    return b"".join(parts)


RECORD_SCHEMA = ("record_id string, record_type string, page_id long, url string, "
                 "refers_to string, segment int, total_length long, block binary")


def read_records(spark: SparkSession, path: str, segmented: bool) -> DataFrame:
    """Records of all archives under ``path``: those split into segments, named
    by their origin, or the others."""
    names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]

    def parse(batches):
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for h, block in records_in(gunzip(content.as_py())):
                    number = h.get("warc-segment-number")
                    if (number is not None) != segmented:
                        continue
                    page, total = h.get("page-id"), h.get("warc-segment-total-length")
                    rows.append((
                        h.get("warc-segment-origin-id", h["warc-record-id"]), h["warc-type"],
                        page and int(page), h.get("warc-target-uri"), h.get("warc-refers-to"),
                        number and int(number), total and int(total), block))
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], pa.schema([
                    ("record_id", pa.string()), ("record_type", pa.string()),
                    ("page_id", pa.int64()), ("url", pa.string()), ("refers_to", pa.string()),
                    ("segment", pa.int32()), ("total_length", pa.int64()),
                    ("block", pa.binary())]))

    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
            .select("content").mapInArrow(parse, RECORD_SCHEMA))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, url, record_type, payload, record_id, refers_to) of every page.

    ``payload`` is null for revisits.  Fails on missing segments, a wrong total
    length or broken chunks.
    """
    first = F.expr("filter(parts, p -> p.segment = 1)[0]")
    whole = (read_records(spark, path, segmented=True)
             .groupBy("record_id")
             .agg(F.sort_array(F.collect_list(F.struct(
                 "segment", "page_id", "url", "total_length", "block"))).alias("parts"))
             .withColumn("block", F.expr("array_join(transform(parts, p -> hex(p.block)), '')"))
             .withColumn("block", F.unhex("block"))
             .select("record_id", F.lit("response").alias("record_type"),
                     first["page_id"].alias("page_id"), first["url"].alias("url"),
                     F.lit(None).cast("string").alias("refers_to"),
                     F.expr("element_at(parts, -1).total_length").alias("total_length"), "block"))
    records = read_records(spark, path, segmented=False).drop("segment").unionByName(whole)

    def decode(batches):
        for batch in slices(batches, "block"):
            payloads = []
            for kind, total, block in zip(*(batch[c].to_pylist() for c in
                                            ("record_type", "total_length", "block"))):
                if total is not None and total != len(block):
                    raise ValueError(f"segments hold {len(block)} bytes of {total}")
                payloads.append(http_payload(block) if kind == "response" else None)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("page_id", "url", "record_type", "record_id", "refers_to")),
                 pa.array(payloads, pa.binary())],
                ["page_id", "url", "record_type", "record_id", "refers_to", "payload"])

    return records.mapInArrow(decode, "page_id long, url string, record_type string, "
                                      "record_id string, refers_to string, payload binary")


def archived_page_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and describe every payload."""
    path = fresh_work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet"), path)
    # Payloads are digested in the task that reads them, before the join.
    pages = read_archives(spark, path).select(
        "page_id", "record_type", "record_id", "refers_to",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"))
    originals = pages.where("record_type = 'response'").select(
        F.col("record_id").alias("_id"), F.col("page_id").alias("_page"),
        F.col("payload_bytes").alias("_bytes"), F.col("payload_digest").alias("_digest"))
    return pages.join(originals, F.col("refers_to") == F.col("_id"), "left").select(
        "page_id", F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "_digest").alias("payload_digest"),
        "record_type", F.col("_page").alias("refers_to"))
