"""WARC archives of web pages, with one gzip member per record and an offset index.

Archives compressed as one long gzip stream cannot be entered in the middle.
The normaliser inflates such a stream once, writes every record as a member of
its own and lists the members' offsets in a sidecar file, so that any record can
be read alone. Pages whose payload is stored already become revisit records.

Archives live in a folder that all workers reach by its URI. Each task writes
under a name of its own and renames the finished file, so a repeated task
replaces its file and never leaves half of one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.session import materialize, scratch_path

# Payloads shorter than this are always stored in full.
LEAST_SHARED = 1000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ = 1 << 20
GZIP = 31  # window bits that ask zlib for a gzip wrapper


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                revisit: bool, date: str) -> bytes:
    """One response record, or a revisit that has the HTTP head but no payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if revisit else head + payload
    address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {address}", f"WARC-Payload-Digest: sha1:{digest}"]
    if revisit:
        lines += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(data: bytes | bytearray | memoryview, start: int = 0) -> tuple[Record, int] | None:
    """The record at ``start`` and where it ends, or None if ``data`` ends before it does."""
    body = data.find(b"\r\n\r\n", start)
    if body < 0:
        return None
    headers = dict(line.split(": ", 1) for line in bytes(data[start:body]).decode().split("\r\n")[1:])
    end = body + 4 + int(headers["Content-Length"])
    return (Record(headers, bytes(data[body + 4:end])), end + 4) if end + 4 <= len(data) else None


def inflated_records(stream) -> Iterator[bytes]:
    """The records of a gzip stream of one or many members; holds one record and one read."""
    unpack, data = zlib.decompressobj(GZIP), bytearray()
    while chunk := stream.read(READ):
        while chunk:
            data += unpack.decompress(chunk)
            chunk = unpack.unused_data
            if unpack.eof:
                unpack = zlib.decompressobj(GZIP)
        start = 0
        while found := read_record(data, start):
            yield bytes(data[start:found[1]])
            start = found[1]
        del data[:start]
    if data:
        raise ValueError(f"the archive ends inside a record, {len(data)} bytes after its start")


class _Written:
    """A file that appears under its name only when it is complete."""

    def __init__(self, folder: str, name: str):
        self.system, root = fs.FileSystem.from_uri(folder)
        self.system.create_dir(root, recursive=True)
        self.path, self.draft = f"{root}/{name}", f"{root}/.{name}.{TaskContext.get().taskAttemptId()}"

    def __enter__(self):
        self.stream = self.system.open_output_stream(self.draft, compression=None)
        return self.stream

    def __exit__(self, kind, error, trace):
        self.stream.close()
        if kind is None:
            self.system.move(self.draft, self.path)


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Writes ``pages`` (page_id, url, payload, digest, refers_to, revisit) and returns the archives' names.

    Each partition becomes one archive, compressed as a single stream.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        pack = zlib.compressobj(1, zlib.DEFLATED, GZIP)
        with _Written(folder, name) as out:
            for batch in batches:
                for row in zip(*(column.to_pylist() for column in batch.columns)):
                    out.write(pack.compress(page_record(*row, date)))
            out.write(pack.flush())
        yield pa.RecordBatch.from_arrays([pa.array([name])], ["archive"])

    columns = pages.select("page_id", "url", "payload", "digest", "refers_to", "revisit")
    return materialize(columns.mapInArrow(write, "archive string"), "warc_archives")


def normalise_archives(archives: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrites each named archive of ``source`` into ``target`` and returns (archive, records).

    The result has one gzip member per record, and beside it ``<archive>.index``
    with a JSON line (archive, offset, length) per member.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(source)
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            offset = records = 0
            with (system.open_input_stream(f"{root}/{name}", compression=None) as stream, _Written(target, name) as out,
                  _Written(f"{target}/index", f"{name}.index") as index):
                for record in inflated_records(stream):
                    member = zlib.compress(record, 6, GZIP)
                    out.write(member)
                    index.write(json.dumps({"archive": name, "offset": offset, "length": len(member)}).encode() + b"\n")
                    offset, records = offset + len(member), records + 1
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([records])], ["archive", "records"])

    spread = archives.select("archive").repartition(max(1, archives.count()), "archive")
    return materialize(spread.mapInArrow(rewrite, "archive string, records long"), "warc_normalised")


def read_archives(spark, folder: str, archives: int) -> DataFrame:
    """Every record of the normalised archives in ``folder``, read alone at its offset in the index.

    Columns: record_id, type, refers_to, url, digest, payload_bytes, payload
    (null for revisits). A payload that does not match its digest is an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        name, stream = None, None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(*(column.to_pylist() for column in batch.columns)):
                if archive != name:
                    name, stream = archive, system.open_input_file(f"{root}/{archive}")
                (headers, block), _ = read_record(zlib.decompress(stream.read_at(length, offset), GZIP))
                head, _, payload = block.partition(b"\r\n\r\n")
                full = headers["WARC-Type"] == "response"
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                if full and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"damaged payload in {archive} at {offset}")
                rows.append({"record_id": headers["WARC-Record-ID"], "type": headers["WARC-Type"],
                             "refers_to": headers.get("WARC-Refers-To"), "url": headers["WARC-Target-URI"], "digest": digest,
                             "payload_bytes": int(head.rpartition(b"Content-Length: ")[2]), "payload": payload if full else None})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("record_id", pa.string()), ("type", pa.string()), ("refers_to", pa.string()), ("url", pa.string()),
                ("digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]))

    index = spark.read.schema("archive string, offset long, length long").json(f"{folder}/index")
    return index.repartition(max(1, archives), "archive").sortWithinPartitions("archive", "offset").mapInArrow(
        read, "record_id string, type string, refers_to string, url string, digest string, payload_bytes long, payload binary")


def with_revisits(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Pages as write_archives takes them; of equal long payloads the largest page_id keeps the content.

    A null html is an empty payload. Rows that repeat both id and payload are
    all stored in full.
    """
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = materialize(rows.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"), "shared_payloads")
    again = F.col("refers_to").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("refers_to"))
    return rows.join(shared, "digest", "left").withColumn("revisit", again)


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Writes ``pages`` to normalised archives in ``folder`` and reads them back (see read_archives)."""
    spark = pages.sparkSession
    folder = folder or scratch_path(spark, "warc")
    streams = scratch_path(spark, "warc_streams")
    archives = write_archives(with_revisits(pages), streams)
    count = normalise_archives(archives, streams, folder).count()
    system, root = fs.FileSystem.from_uri(streams)
    system.delete_dir(root)
    return read_archives(spark, folder, count)
