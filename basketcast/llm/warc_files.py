"""Web archives: write page captures as WARC records and assemble the records of archives into captures.

A capture is a transaction of three records: the request, the response and a metadata record.  Request and
metadata name the response they belong to in ``WARC-Concurrent-To``.  A page whose payload equals that of
another page is stored as a revisit record, which refers to the full response and carries no payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcast.llm.files import new_file, one_file_per_task, open_stream
from basketcast.session import new_work_dir

FILE_BYTES = 64 << 20
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, record_id: str, date: str, url: str, block: bytes, content_type: str, **more: str) -> bytes:
    """One gzip member with one WARC record."""
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{record_id}>", "WARC-Date": date,
              "WARC-Target-URI": url, **{k.replace("_", "-"): v for k, v in more.items()},
              "Content-Type": content_type, "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Add to each page its capture id and, for all but one page of every payload, the capture it revisits.

    The page with the largest page_id keeps its payload.  Of rows that repeat page_id and payload, the first
    counts as the page and the others revisit it.  Payloads are compared by digest on narrow rows; the pages
    themselves move once, by page_id, so that a payload shared by very many pages meets in no single task.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    keyed = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"),
                         F.sha1(F.encode(html, "UTF-8")).alias("digest"))
    kept = keyed.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    revisits = (keyed.select("page_id", "digest").join(kept, "digest")
                .groupBy("page_id", "digest").agg(F.first("original").alias("original")))
    copy = F.row_number().over(Window.partitionBy("page_id", "digest").orderBy("url"))
    revisit = F.col("revisit")

    def capture(page, number):
        return F.md5(F.concat_ws("/", page, "digest", number))

    return (keyed.join(revisits, ["page_id", "digest"], "left").withColumn("copy", copy)
            .withColumn("revisit", (F.col("original") != F.col("page_id")) | (F.col("copy") > 1))
            .select("page_id", "url", "html", capture(F.col("page_id"), F.col("copy")).alias("capture_id"),
                    F.when(revisit, F.col("original")).alias("original"),
                    F.when(revisit, capture(F.col("original"), F.lit(1))).alias("original_id")))


def write_archives(pages: DataFrame, out_dir: str, date: datetime | None = None) -> DataFrame:
    """Store ``pages`` (page_id, url, html) as compressed WARC files in ``out_dir``; return the list of files.

    A null page counts as empty.  The metadata record keeps the page_id.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def capture(row: dict) -> bytes:
        payload = row["html"].encode()
        url = "".join((row["url"] or "").split())
        response, text = str(uuid.UUID(row["capture_id"])), "application/http; msgtype="
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
        digest = {"WARC_Payload_Digest": f"sha1:{_digest(payload)}"}
        if row["original_id"]:
            main = _record("revisit", response, stamp, url, http.encode(), text + "response", WARC_Profile=IDENTICAL,
                           WARC_Refers_To=f"<urn:uuid:{uuid.UUID(row['original_id'])}>", **digest)
        else:
            main = _record("response", response, stamp, url, http.encode() + payload, text + "response", **digest)
        link = {"WARC_Concurrent_To": f"<urn:uuid:{response}>"}
        request = _record("request", str(uuid.uuid4()), stamp, url, b"GET / HTTP/1.1\r\n\r\n", text + "request", **link)
        notes = f"pageId: {row['page_id']}\r\n" + (f"originalPageId: {row['original']}\r\n" if row["original_id"] else "")
        return request + main + _record("metadata", str(uuid.uuid4()), stamp, url, notes.encode(),
                                        "application/warc-fields", **link)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for part in range(0, batch.num_rows, 100)
                for row in batch.slice(part, 100).to_pylist())
        row = next(rows, None)
        while row is not None:
            size = records = 0
            with new_file(out_dir, ".warc.gz") as (uri, stream):
                while row is not None and size < FILE_BYTES:
                    data = capture(row)
                    stream.write(data)
                    size, records = size + len(data), records + 3
                    row = next(rows, None)
            yield pa.RecordBatch.from_pydict({"file": [uri], "n_records": [records], "n_bytes": [size]})

    path = new_work_dir(pages.sparkSession, "archive-list")
    mark_revisits(pages).mapInArrow(write, "file string, n_records long, n_bytes long").write.parquet(path)
    return pages.sparkSession.read.parquet(path)


def _members(stream) -> Iterator[bytes]:
    """The gzip members of a stream, one by one."""
    rest = b""
    while rest := rest or stream.read(1 << 16):
        unpacker, parts = zlib.decompressobj(wbits=31), []
        while not unpacker.eof:
            if not rest:
                raise EOFError("the archive ends inside a record")
            parts.append(unpacker.decompress(rest))
            rest = unpacker.unused_data if unpacker.eof else stream.read(1 << 16)
        yield b"".join(parts)


def read_records(files: DataFrame) -> DataFrame:
    """All records of the listed archives.

    Columns: type, record_id, concurrent_to, refers_to, url, digest (as the record states it) and block.
    """
    names = {"warc-type": "type", "warc-record-id": "record_id", "warc-concurrent-to": "concurrent_to",
             "warc-refers-to": "refers_to", "warc-target-uri": "url", "warc-payload-digest": "digest"}

    def parse(record: bytes) -> dict:
        head, _, rest = record.partition(b"\r\n\r\n")
        fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}
        return {name: fields.get(key) for key, name in names.items()} | {"block": rest[:int(fields["content-length"])]}

    schema = pa.schema([*((name, pa.string()) for name in names.values()), ("block", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("file").to_pylist():
                with open_stream(uri) as stream:
                    rows, size = [], 0
                    for record in _members(stream):
                        rows.append(parse(record))
                        size += len(record)
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    return one_file_per_task(files.select("file"), "file").mapInArrow(
        read, ", ".join(f"{name} string" for name in names.values()) + ", block binary")


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join the records of each transaction: one row per response or revisit.

    Columns: record_id, url, response (type, refers_to, stated_digest, payload_bytes, payload_digest, payload),
    request (record_id, block) and metadata (record_id, block).  ``payload_digest`` is the hex SHA-1 of the
    bytes found in the archive; a revisit has no payload, and its length is what its HTTP header states.  A
    capture without request or metadata keeps a null there.
    """
    cut = F.expr("instr(decode(block, 'ISO-8859-1'), '\r\n\r\n')")
    stated = F.regexp_extract(F.decode("head", "ISO-8859-1"), r"(?i)\r\nContent-Length: *(\d+)", 1).cast("long")
    revisit = F.col("type") == "revisit"
    responses = (
        records.where(F.col("type").isin("response", "revisit"))
        .withColumn("cut", cut)
        .withColumn("head", F.expr("substring(block, 1, cut + 1)"))
        .withColumn("payload", F.when(~revisit, F.expr("substring(block, cut + 4)")))
        .select("record_id", "url", F.struct(
            "type", "refers_to", F.col("digest").alias("stated_digest"),
            F.when(revisit, stated).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"), "payload").alias("response")))

    def part(kind: str) -> DataFrame:
        return (records.where(F.col("type") == kind)
                .select(F.col("concurrent_to").alias("record_id"), F.struct("record_id", "block").alias(kind)))

    return responses.join(part("request"), "record_id", "left").join(part("metadata"), "record_id", "left")


def archive_pages(pages: DataFrame, out_dir: str) -> DataFrame:
    """Write ``pages`` to archives, read them back and describe each capture.

    Returns page_id, payload_bytes, payload_digest (base32 SHA-1 of the full payload), record_type and
    refers_to (page_id of the response that a revisit repeats).
    """
    captures = assemble_captures(read_records(write_archives(pages, out_dir)))

    def note(name: str):
        notes = F.col("metadata.block").cast("string")
        return F.regexp_extract(notes, rf"(?m)^{name}: (-?\d+)", 1).try_cast("long")

    return captures.select(note("pageId").alias("page_id"), "response.payload_bytes",
                           F.substring("response.stated_digest", 6, 32).alias("payload_digest"),
                           F.col("response.type").alias("record_type"), note("originalPageId").alias("refers_to"))
