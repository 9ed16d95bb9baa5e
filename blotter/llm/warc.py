"""WARC archives of crawled pages, written and read as streams of bounded chunks.

Archives hold one gzip member per record, so any standard tool reads them.
Reading yields a chunked record table: a payload of any size becomes rows of
record identifier and chunk number, each with the payload's length and digest
up to and including that chunk. No step holds more of an archived payload than
one chunk.

Archives go to a folder that every worker can open: a shared mount, or a store
such as S3 or HDFS that pyarrow can reach from the workers. A task that is run
again writes a new file; only files that the returned list names count.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import cut, read_table
from blotter.session import run_dir

CHUNK = 1 << 20
ARCHIVE_BYTES = 1 << 30
NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard's namespace for URLs
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_SCHEMA = ("record_id string, page_id long, url string, record_type string, refers_to long, chunk long, data binary, "
                "payload_bytes long, payload_digest string, last boolean, intact boolean")


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'page:{page_id}')}>"


def chunks(payload: memoryview) -> Iterator[memoryview]:
    for start in range(0, len(payload), CHUNK):
        yield payload[start:start + CHUNK]


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(page_id, url, payload, first_id): first_id is the smallest page with the same payload.

    A payload is the page's html in UTF-8, empty where null. first_id is null
    for the page that keeps the payload and for payloads under ``min_bytes``.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    digest = F.sha2("payload", 256)
    copies = (rows.where(F.length("payload") >= min_bytes).groupBy(digest.alias("digest"))
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    joined = rows.withColumn("digest", digest).join(cut(copies), "digest", "left")
    first = F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id"))
    return joined.select("page_id", "url", "payload", first.alias("first_id"))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write one record per page into new archives under ``folder``; return (archive, records) per archive.

    Pages with the payload of another page become revisit records, which name
    that page and hold no payload. Null ids and addresses are left out of the
    record; an empty table gives no archive; other columns are ignored.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def head(page_id: int | None, url: str | None, first_id: int | None, size: int, digest: str) -> bytes:
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
        lines = ["WARC/1.1", f"WARC-Type: {'response' if first_id is None else 'revisit'}", f"WARC-Record-ID: {record_id(page_id)}",
                 f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest}",
                 f"Content-Length: {len(http) + (size if first_id is None else 0)}"]
        if url is not None:
            # A control character would end the field.
            lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
        if page_id is not None:
            lines.append(f"Page-ID: {page_id}")
        if first_id is not None:
            lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {record_id(first_id)}", f"Refers-To-Page-ID: {first_id}"]
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + http

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, records = None, "", 0

        def finished() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([records])], ["archive", "records"])

        for batch in batches:
            for row in range(batch.num_rows):
                if out is None:
                    name, records = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                page_id, url, first_id = (batch.column(i)[row].as_py() for i in (0, 1, 3))
                payload = memoryview(batch.column(2)[row].as_buffer() or b"")
                digest = hashlib.sha1()
                for chunk in chunks(payload):
                    digest.update(chunk)
                member = zlib.compressobj(5, wbits=31)
                out.write(member.compress(head(page_id, url, first_id, len(payload), base64.b32encode(digest.digest()).decode())))
                for chunk in chunks(payload) if first_id is None else ():
                    out.write(member.compress(chunk))
                out.write(member.compress(b"\r\n\r\n") + member.flush())
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    yield finished()
                    out = None
        if out is not None:
            yield finished()

    return cut(mark_revisits(pages, min_bytes).mapInArrow(write, "archive string, records long"))


def fields(stream: gzip.GzipFile) -> dict[str, str]:
    """Header fields up to the blank line, names in lower case; the first line is under the empty name."""
    found: dict[str, str] = {}
    while (line := stream.readline()) and (text := line.decode("utf-8", "replace").rstrip("\r\n")):
        name, colon, value = text.partition(":")
        found.setdefault(name.strip().lower() if colon and found else "", (value if colon and found else text).strip())
    return found


def number(text: str | None) -> int | None:
    return None if text is None else int(text)


def record_chunks(stream: gzip.GzipFile) -> Iterator[tuple]:
    """Rows of CHUNK_SCHEMA for every record of an open archive."""
    while True:
        warc = fields(stream)
        if not warc:
            if not stream.peek(1):
                return
            continue
        start = stream.tell()
        http = fields(stream)
        left = int(warc["content-length"]) - (stream.tell() - start)
        known = (warc["warc-record-id"], number(warc.get("page-id")), warc.get("warc-target-uri"), warc["warc-type"],
                 number(warc.get("refers-to-page-id")))
        stated = warc.get("warc-payload-digest", "").removeprefix("sha1:")
        if warc["warc-type"] == "revisit":
            # The payload is elsewhere; the record states its length and digest.
            yield *known, 0, None, int(http.get("content-length", 0)), stated, True, None
            continue
        digest, size, chunk = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(CHUNK, left))
            if left and not data:
                raise EOFError(f"archive ends inside record {known[0]}")
            left, size = left - len(data), size + len(data)
            digest.update(data)
            so_far = base64.b32encode(digest.digest()).decode()
            yield *known, chunk, data, size, so_far, left == 0, so_far == stated if left == 0 else None
            if not left:
                break
            chunk += 1


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The chunked record table of the named archives under ``folder``.

    payload_bytes and payload_digest cover the payload up to each chunk; on the
    row marked last they cover all of it, and intact tells whether the digest
    is the one the record states. An empty payload gives one empty chunk.
    """
    # One task for each archive; left to itself, Spark would give so short a list to a single one.
    names = archives.select("archive")
    names = names.repartition(max(1, names.count()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        held, size = [], 0
        types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.string(),
                 pa.bool_(), pa.bool_()]
        columns = [part.split()[0] for part in CHUNK_SCHEMA.split(", ")]

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], columns)

        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in record_chunks(stream):
                        held.append(row)
                        size += 500 + len(row[6] or b"")
                        if size >= 4 * CHUNK:
                            yield table()
                            held, size = [], 0
        if held:
            yield table()

    return names.mapInArrow(read, CHUNK_SCHEMA)


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to archives, read them back, and list each record's type, length and digest."""
    where = run_dir(spark, "warc")
    table = read_archives(write_archives(read_table(spark, folder, "pages"), where), where)
    return table.where("last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")
