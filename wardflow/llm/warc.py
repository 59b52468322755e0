"""Zstandard-compressed web archives: writing pages as WARC records, and reading them back.

An archive (``.warc.zst``) opens with a skippable frame that holds the compression dictionary, followed
by one frame per record. Of pages with equal payloads the one with the smallest ``page_id`` is stored as a
``response``; the others become ``revisit`` records, which repeat its headers and digest but not its
payload. Each task writes archives of bounded size under names of its own and reports them when it
has finished, so a repeated task leaves no half-written or double archive among those that are read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path, stage_table
from .common import read_table

#: Magic number of the skippable frame that carries a web archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
ARCHIVE_BYTES = 64_000_000
NO_PAGE = 2**63 - 1
ID = "urn:x-page:"


def train_dictionary(samples: list[bytes], size: int = 32_768) -> bytes:
    """A dictionary for pages like the samples; empty if there are too few to train one."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, copy: int, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC/1.1 record. A revisit ends after the HTTP headers, whose length field still tells
    the size of the full payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = lambda p, n: f"<{ID}{'' if p is None else p}:{n}>"
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name(page_id, copy),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(c if c > " " else f"%{ord(c):02X}" for c in url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": name(refers_to, 1) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def frames(stream, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The records of an open archive, one frame at a time."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    content = stream.read(size)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content) if size else None)
    data = stream.read(chunk)
    while data:
        frame, out = reader.decompressobj(), []
        while not frame.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            out.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else stream.read(chunk)
        yield b"".join(out)
        data = data or stream.read(chunk)


def headers(lines: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.decode().split("\r\n")[1:])}


def parse_record(data: bytes) -> dict:
    """Check a record's version, lengths and digest and return its page, payload and kind."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = headers(head)
    length = int(fields.get("content-length", -1))
    if not head.startswith(b"WARC/1.") or rest[length:] != b"\r\n\r\n" or length < 0:
        raise ValueError(f"malformed record {fields.get('warc-record-id')}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size, digest = int(headers(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"damaged payload in record {fields['warc-record-id']}")
    page = lambda name: int(p) if (p := fields[name].removeprefix(f"<{ID}").partition(":")[0]) else None
    return {
        "page_id": page("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "payload": None if revisit else payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["warc-type"],
        "refers_to": page("warc-refers-to") if revisit else None,
    }


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) as a record below ``folder``, a
    shared folder; returns the written archives (``path``, ``records``).

    A NULL html is an empty payload. Payloads under ``least_bytes`` are stored whole each time. Of
    repeated rows with the smallest ``page_id`` one is the response; NULL page ids come last.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.coalesce(F.col("page_id").cast("long"), F.lit(NO_PAGE)).alias("page"), F.col("url").cast("string"), html.alias("html"), F.sha1(html.cast("binary")).alias("sha"))
    kept = rows.where(F.octet_length("html") >= least_bytes)
    pages_of = stage_table(spark, kept.groupBy("sha", "page").count(), "payloads")
    first = pages_of.groupBy("sha").agg(F.min("page").alias("first"), F.sum("count").alias("n")).where("n > 1").drop("n")
    # One payload may have very many pages: they meet its first page in 16 places.
    salt = F.pmod(F.xxhash64("page"), F.lit(16))
    known = pages_of.withColumn("salt", salt).join(first.withColumn("salt", F.explode(F.expr("sequence(0L, 15L)"))), ["sha", "salt"]).select("sha", "page", "first")
    copy = F.row_number().over(Window.partitionBy("sha", "page").orderBy("url"))
    ready = rows.join(known, ["sha", "page"], "left").withColumn("copy", copy).select("page", "copy", "url", "html", "first")
    samples = [r["html"].encode() for r in rows.select("html").limit(300).collect()]
    shared = spark.sparkContext.broadcast((train_dictionary(samples), datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")))

    def write(batches):
        dictionary, date = shared.value
        packer = zstandard.ZstdCompressor(level=6, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out = path = None
        written = records = 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    path = f"{uuid.uuid4().hex}.warc.zst"
                    out = store.open_output_stream(f"{root}/{path}")
                    written, records = out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary) or 0, 0
                page, first = (None if row[k] in (None, NO_PAGE) else row[k] for k in ("page", "first"))
                revisit = row["first"] is not None and (row["page"], row["copy"]) != (row["first"], 1)
                frame = packer.compress(record(page, row["copy"], row["url"], row["html"].encode(), first, revisit, date))
                out.write(frame)
                written, records = written + len(frame), records + 1
                if written >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([records], pa.int64())})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([records], pa.int64())})

    return stage_table(spark, ready.mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the listed archives, checked: ``page_id``, ``url``, ``payload`` (NULL for
    revisits), ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.

    Archives are streamed, one record in memory at a time. A damaged one raises an error.
    """
    kinds = {"page_id": pa.int64(), "url": pa.string(), "payload": pa.binary(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}

    def read(batches):
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for archive in batch.to_pylist():
                rows, size, seen = [], 0, 0
                with store.open_input_stream(f"{root}/{archive['path']}") as stream:
                    for data in frames(stream):
                        rows.append(parse_record(data))
                        size, seen = size + len(data), seen + 1
                        if size > 8_000_000:
                            yield pa.RecordBatch.from_pylist(rows, pa.schema(list(kinds.items())))
                            rows, size = [], 0
                if seen != archive["records"]:
                    raise ValueError(f"{archive['path']} holds {seen} records, not {archive['records']}")
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema(list(kinds.items())))

    n = max(1, archives.count())
    return archives.repartition(n).mapInArrow(read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Archive all pages and read the archives back: one row per page with its record."""
    folder = scratch_path(spark, "warc")
    archives = write_archives(read_table(spark, location, "pages"), folder)
    return read_archives(archives, folder).drop("url", "payload")
