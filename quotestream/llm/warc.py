"""Web archives in WARC format: written with segmented records, read back and reassembled.

A page's record holds an HTTP response in chunked transfer coding. Long responses are split
into segments: a first record, then ``continuation`` records that name it as their origin.
Pages whose payload was archived before become ``revisit`` records without a body.

Files are written by Spark's text writer: a record is one value, and the blank lines that end
it are the line separator. So archives can go to any file system that Spark reaches, and a lost
task leaves no half-written file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.llm.storage import read_table, saved
from quotestream.session import run_folder

SEGMENT_BYTES, CHUNK_BYTES = 64 << 10, 8 << 10
RECORDS_PER_FILE = 2000
"""Keeps an archive file below 2000 segments (130 MB); a reading task holds one file at a time."""

LEAST_REVISIT_BYTES = 100
_END = b"\r\n"
_RECORD_START = b"WARC/1.1\r\n"


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked transfer coding."""
    pieces = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(piece), piece) for piece in [*pieces, b""])


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer coding; chunk extensions and trailers are skipped."""
    pieces, at = [], 0
    while True:
        line = body.index(_END, at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(pieces)
        pieces.append(body[line + 2 : line + 2 + size])
        if len(pieces[-1]) != size or body[line + 2 + size : line + 4 + size] != _END:
            raise ValueError("a chunk is shorter or longer than its size line says")
        at = line + 4 + size


def http_payload(message: bytes) -> bytes:
    """Body of an HTTP response, decoded from chunked transfer coding where its header says so."""
    header, _, body = message.partition(b"\r\n\r\n")
    return unchunked(body) if re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", header) else body


def _record(kind: str, fields: dict[str, object], block: bytes) -> bytes:
    fields = {"WARC-Type": kind, **fields, "Content-Length": len(block)}
    return _RECORD_START + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None).encode() + _END + block


def page_records(page_id: int | None, record_id: str, url: str | None, date: str, digest: str, first: int | None, payload: bytes) -> Iterator[bytes]:
    """The records of one page; ``first`` is the page that holds the same payload, if it is another one."""
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else None
    common = {"WARC-Date": date, "WARC-Record-ID": f"<urn:uuid:{record_id}>"}
    about = common | {"WARC-Target-URI": url, "WARC-Payload-Digest": f"sha256:{digest}", "Page-ID": page_id}
    status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if first is not None:
        profile = {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "Refers-To-Page-ID": first}
        yield _record("revisit", about | profile, status + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = status + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= SEGMENT_BYTES:
        yield _record("response", about, block)
        return
    yield _record("response", about | {"WARC-Segment-Number": 1}, block[:SEGMENT_BYTES])
    for number, at in enumerate(range(SEGMENT_BYTES, len(block), SEGMENT_BYTES), 2):
        total = len(block) if at + SEGMENT_BYTES >= len(block) else None
        ids = {"WARC-Date": date, "WARC-Record-ID": f"<urn:uuid:{record_id[:-4]}{number % 65536:04x}>"}
        origin = {"WARC-Segment-Origin-ID": common["WARC-Record-ID"], "WARC-Segment-Number": number, "WARC-Segment-Total-Length": total}
        yield _record("continuation", ids | origin, block[at : at + SEGMENT_BYTES])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one response or revisit for every row of ``pages (page_id, url, html)`` to files under ``path``.

    The payload is the html in UTF-8; a null is an empty payload. Of equal payloads of at
    least 100 bytes the smallest ``page_id`` keeps the body, and the others refer to it. Rows
    without ``page_id``, and rows that repeat the smallest one, keep a body of their own.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("payload"), F.sha2(html, 256).alias("digest"))
    first = pages.where(F.length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    # Written first, so that Spark knows the size when it chooses the join: a small table spares shuffling the pages.
    pages = pages.join(saved(first.where("n > 1").drop("n"), "repeated-payloads"), "digest", "left").withColumn("record_id", F.expr("uuid()"))
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    pages = pages.select("page_id", "record_id", "url", date.alias("date"), "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("first"), "payload")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = zip(*(column.to_pylist() for column in batch.slice(at, 256).columns), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array([record for row in rows for record in page_records(*row)], pa.binary())], ["record"])

    written = pages.mapInArrow(records, "record binary").select(F.col("record").cast("string").alias("value"))
    written.write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of an archive."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        if not archive.startswith(b"WARC/", at):
            raise ValueError(f"no record starts at byte {at}")
        lines = archive[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start, size = end + 4, int(fields["content-length"])
        if start + size > len(archive):
            raise ValueError("the last record is cut off")
        yield fields, archive[start : start + size]
        at = start + size + 4


_PARSED = "page_id long, record_type string, refers_to long, payload_digest string, origin string, segment int, total long, block binary"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, record_type, refers_to, payload_digest, payload_bytes, payload`` of every page under ``path``.

    Segments are joined in the order of their numbers, and the total length is verified. For a
    revisit, size and digest are those its record states, and ``payload`` is null.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for fields, block in parse_records(content.as_py()):
                    segment = fields.get("warc-segment-number")
                    numbers = [int(fields[name]) if name in fields else None for name in ("page-id", "refers-to-page-id", "warc-segment-total-length")]
                    origin = fields.get("warc-segment-origin-id", fields["warc-record-id"]) if segment else None
                    rows.append((numbers[0], fields["warc-type"], numbers[1], fields.get("warc-payload-digest", "").removeprefix("sha256:") or None, origin, segment and int(segment), numbers[2], block))
                    size += len(block)
                    if size > 16 << 20:
                        yield _batch(rows)
                        rows, size = [], 0
                yield _batch(rows)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = batch.column("record_type").to_pylist()
            payloads = [None if kind == "revisit" else http_payload(block) for kind, block in zip(kinds, batch.column("block").to_pylist(), strict=True)]
            stated = [int(re.search(rb"(?i)content-length: *(\d+)", block.as_py())[1]) if kind == "revisit" else len(payload) for kind, block, payload in zip(kinds, batch.column("block"), payloads, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("page_id", "record_type", "refers_to", "payload_digest")), pa.array(stated, pa.int64()), pa.array(payloads, pa.binary())],
                ["page_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"])

    parsed = spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, _PARSED)
    columns = ["page_id", "record_type", "refers_to", "payload_digest", "block"]
    parts = F.array_sort(F.collect_list(F.struct("segment", F.col("block").cast("string").alias("block"))))
    whole = parsed.where("segment is not null").groupBy("origin").agg(
        *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in columns[:-1]], F.max("total").alias("total"), parts.alias("parts"))
    whole = whole.withColumn("block", F.array_join("parts.block", "").cast("binary"))
    broken = (F.length("block") != F.col("total")) | F.col("total").isNull()
    whole = whole.withColumn("block", F.when(broken, F.raise_error(F.concat(F.lit("segments are missing of "), "origin")).cast("binary")).otherwise(F.col("block")))
    return parsed.where("segment is null").select(columns).union(whole.select(columns)).mapInArrow(
        decode, "page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.binary()]
    columns = zip(*rows, strict=True) if rows else [[] for _ in kinds]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], [field.split()[0] for field in _PARSED.split(", ")])


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its archive record gives it back: kind, size and digest of the payload, and what a revisit refers to."""
    path = run_folder(spark, "web-archive")
    write_archives(read_table(spark, folder, "pages"), path)
    pages = read_archives(spark, path)
    digest = F.when(F.col("payload").isNull(), F.col("payload_digest")).otherwise(F.sha2("payload", 256))
    return pages.select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")
