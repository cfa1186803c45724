"""Web archives of individually compressed records that share a dictionary.

A Zstandard dictionary is trained on a bounded sample of records.  Every archive starts with it
in a skippable frame, then holds one compressed frame for each record, so any record can be read
alone.  Tasks write archives straight to the shared folder; only the files of tasks that ended well
are listed, so a lost executor leaves no half-written archive in use.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwarden.llm.store import saved, shared_folder

DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def with_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """(page_id, url, payload binary, refers_to) of ``pages`` (page_id, url, html).

    Of pages with equal payloads of at least ``least_bytes`` the one with the largest page_id is the
    original; the others refer to it.  Null html is an empty payload.  Rows that share a page_id are
    told apart by their payloads, and none of these is lost.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    digests = pages.select("page_id", payload.alias("p")).select("page_id", F.sha2("p", 256).alias("digest"), F.octet_length("p").alias("size"))
    digests = saved(digests.where((F.col("size") >= least_bytes) & F.col("page_id").isNotNull()), "digests")
    originals = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("other"))
    originals = saved(originals.where("refers_to <> other").drop("other"), "originals")
    revisits = digests.join(originals, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    return rows.join(revisits, ["page_id", "digest"], "left").drop("digest")


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the headers only."""
    name = lambda page: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}').urn}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-ID": page_id,
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": name(refers_to), "Refers-To-Page-ID": refers_to}
    head = "".join(f"{key}: {value}\r\n" for key, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def train_dictionary(records: list[bytes], size: int = 112_640) -> bytes:
    """A dictionary of at most ``size`` bytes; empty if the records are too few or too small for one."""
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, records)) // 10), records, k=1024, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def open_folder(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub("^file:/*", "file:///", path))


def write_archives(pages: DataFrame, folder: str, dictionary: bytes, date: str, archive_bytes: int = 1 << 30) -> DataFrame:
    """Write (page_id, url, payload, refers_to) rows as archives; (path, records) of every archive written."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        store.create_dir(root)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=6, dict_data=shared)
        out, name, count, number = None, "", 0, 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if out is None:
                    name, number = f"{TaskContext.get().taskAttemptId()}-{number}.warc.zst", number + 1
                    out, count = store.open_output_stream(f"{root}/{name}"), 0
                    if dictionary:
                        out.write(DICTIONARY_MAGIC + len(dictionary).to_bytes(4, "little") + dictionary)
                out.write(compressor.compress(record(*row, date)))
                count += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [name], "records": pa.array([count], pa.int64())})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [name], "records": pa.array([count], pa.int64())})

    return saved(pages.select("page_id", "url", "payload", "refers_to").mapInArrow(write, "path string, records long"), "archives")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(fields, block) of every record of an archive opened as a binary file."""
    head = stream.read(8)
    shared = None
    if head[:4] == DICTIONARY_MAGIC:
        shared, head = zstandard.ZstdCompressionDict(stream.read(int.from_bytes(head[4:], "little"))), b""
    stream = stream if not head else _Rest(head, stream)
    reader = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=shared).stream_reader(stream, read_across_frames=True), 1 << 20)
    while reader.readline():
        fields = {}
        while (line := reader.readline()) not in (b"\r\n", b""):
            key, _, value = line.decode().rstrip("\r\n").partition(": ")
            fields[key] = value
        block = reader.read(int(fields["Content-Length"]))
        if reader.read(4) != b"\r\n\r\n":
            raise ValueError("a record does not end where its length says")
        yield fields, block


class _Rest:
    """A stream whose first bytes have been read already."""

    def __init__(self, head: bytes, stream):
        self.head, self.stream = head, stream

    def read(self, size: int = -1) -> bytes:
        head, self.head = self.head, b""
        return head or self.stream.read(size)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records (RECORDS) of the archives (path) in a folder; a payload that its digest doesn't fit is an error.

    For revisits, size and digest are those of the payload that they refer to.
    """
    names = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    schema = pa.schema(list(zip(names, (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()), strict=True)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        number = lambda text: None if text is None else int(text)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                with store.open_input_stream(f"{root}/{path}") as stream:
                    for fields, block in read_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
                        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        if fields["WARC-Type"] == "response" and (len(payload), hashlib.sha1(payload).digest()) != (size, digest):
                            raise ValueError(f"a payload in {path} is damaged")
                        rows.append((number(fields.get("Page-ID")), size, digest.hex(), fields["WARC-Type"], number(fields.get("Refers-To-Page-ID"))))
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    # One partition for each archive, as archives are large.
    return archives.select("path").repartition(max(1, archives.count()), "path").mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame, sample: int = 500, least_bytes: int = 1000) -> tuple[DataFrame, str]:
    """Archive ``pages`` (page_id, url, html) with a dictionary trained on ``sample`` of them; (archives, folder)."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    # A cutoff leaves about twice as many pages as are wanted, so few of them meet in one task.
    draw, cutoff = F.pmod(F.xxhash64("page_id"), F.lit(1 << 40)), (1 << 40) * (2 * sample + 100) // max(1, pages.count())
    drawn = pages.where(draw < cutoff).orderBy(draw, "page_id").limit(sample).select("page_id", "url", F.coalesce("html", F.lit("")))
    dictionary = train_dictionary([record(page, url, html.encode(), None, date) for page, url, html in drawn.collect()])
    folder = shared_folder(pages, "warc")
    return write_archives(with_revisits(pages, least_bytes), folder, dictionary, date), folder
