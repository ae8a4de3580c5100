"""WARC archives: writing, normalising one-stream gzip files, and random reads.

Crawlers often deliver an archive as one gzip stream, which can only be read
from its start.  ``normalise`` inflates each such file once, writes every
record as a gzip member of its own, and keeps the offset and length of each in
a sidecar index, so that any record can be read without the ones before it.

Archives live in a folder that all executors share.  Every attempt of a task
writes files under names of its own and reports them only when they are
complete, so a repeated task leaves nothing half-written behind.

Defined results: a NULL payload is an empty one; a NULL URL is written as an
empty target and a NULL id as ``none``; records with equal ids are all kept; other columns are not
read; an empty table gives no archives and no records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPRESSION = 3
CHUNK = 1 << 20
# Copies of one payload are joined in so many groups, to spread a common one.
SPREAD = 16
# Stands for a NULL id in record headers.
NO_ID = "none"
_FILES = "path string, records bigint"
_INDEX_ENTRY = "<QQ"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or a plain path."""
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit that holds only the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    header = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{NO_ID if page_id is None else page_id}>",
        f"WARC-Target-URI: {' '.join(url.split())}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        header.insert(2, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        header.insert(3, f"WARC-Refers-To: <urn:page:{refers_to}>")
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_header(raw: bytes) -> dict[str, str]:
    """Fields of a WARC or HTTP header by lower-case name."""
    lines = raw.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def with_originals(pages: DataFrame, key: str, payload: str, least_bytes: int) -> DataFrame:
    """Rows with ``refers_to``: the largest key among equal payloads, if it is another row's."""
    content = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(key).cast("bigint").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), content.alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    repeated = (
        rows.where(F.length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "original", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    )
    part = F.pmod(F.hash("page_id"), F.lit(SPREAD))
    refers = F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original"))
    return (
        rows.withColumn("part", part)
        .join(repeated, ["digest", "part"], "left")
        .select("page_id", "url", "payload", refers.alias("refers_to"))
    )


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", payload: str = "html", least_bytes: int = 0) -> DataFrame:
    """Write one archive per task, as one gzip stream; returns path and records of each.

    Of equal payloads of at least ``least_bytes`` bytes only that with the
    largest key is stored; the other records revisit it.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, n = None, 0
        for batch in batches:
            for row in zip(*[batch.column(i) for i in range(4)], strict=True):
                if out is None:
                    files, base = open_folder(folder)
                    files.create_dir(base, recursive=True)
                    path = f"{base}/{uuid.uuid4().hex}.warc.gz"
                    out = files.open_output_stream(path, compression=None)
                    gzip = zlib.compressobj(COMPRESSION, zlib.DEFLATED, 31)
                out.write(gzip.compress(record(*[value.as_py() for value in row])))
                n += 1
        if out is not None:
            out.write(gzip.flush())
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

    return with_originals(pages, key, payload, least_bytes).mapInArrow(write, _FILES).checkpoint()


class GzipStream:
    """Bytes of a gzip file of one or more members, inflated as they are asked for."""

    def __init__(self, source: BinaryIO):
        self.source, self.gzip, self.ready = source, zlib.decompressobj(31), bytearray()

    def _fill(self) -> bool:
        raw = self.gzip.unused_data if self.gzip.eof else self.gzip.unconsumed_tail
        raw = raw or self.source.read(CHUNK)
        if not raw:
            return False
        if self.gzip.eof:
            self.gzip = zlib.decompressobj(31)
        self.ready += self.gzip.decompress(raw, CHUNK)
        return True

    def until(self, mark: bytes) -> bytes:
        """Everything up to and with ``mark``; empty at the end of the file."""
        seen = 0
        while (at := self.ready.find(mark, seen)) < 0:
            seen = max(0, len(self.ready) - len(mark))
            if not self._fill():
                if self.ready.strip():
                    raise ValueError("the archive ends inside a record")
                return b""
        return self.take(at + len(mark))

    def take(self, n: int) -> bytes:
        while len(self.ready) < n:
            if not self._fill():
                raise ValueError("the archive ends inside a record")
        taken = bytes(self.ready[:n])
        del self.ready[:n]
        return taken


def records(stream: GzipStream) -> Iterator[tuple[bytes, bytes]]:
    """Header and block of each WARC record."""
    while header := stream.until(b"\r\n\r\n"):
        header = header.lstrip(b"\r\n")
        block = stream.take(int(parse_header(header)["content-length"]))
        stream.take(4)
        yield header, block


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite gzip archives with one member per record and an index beside each.

    The index ``<archive>.idx`` holds offset and length of every record, as
    two unsigned 64-bit little-endian numbers.  Returns path and records.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = open_folder(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files.create_dir(base, recursive=True)
                to, offset, n = f"{base}/{uuid.uuid4().hex}.warc.gz", 0, 0
                with (
                    files.open_input_stream(path, compression=None) as source,
                    files.open_output_stream(to, compression=None) as out,
                    files.open_output_stream(f"{to}.idx", compression=None) as index,
                ):
                    for header, block in records(GzipStream(source)):
                        gzip = zlib.compressobj(COMPRESSION, zlib.DEFLATED, 31)
                        member = gzip.compress(header + block + b"\r\n\r\n") + gzip.flush()
                        out.write(member)
                        index.write(struct.pack(_INDEX_ENTRY, offset, len(member)))
                        offset, n = offset + len(member), n + 1
                yield pa.RecordBatch.from_pydict({"path": [to], "records": [n]})

    return archives.mapInArrow(rewrite, _FILES).checkpoint()


def read_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC header, HTTP header and payload of one record's gzip member."""
    header, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = parse_header(header)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    return fields, parse_header(http), payload


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of normalised archives, found through their indexes.

    Columns: page_id, url, payload_bytes and payload_digest (of the full
    payload, also for revisits), record_type, refers_to and payload (NULL for
    revisits, and if ``payloads`` aren't asked for).  Stored payloads are measured;
    one that differs from its header in size or digest is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = open_folder(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with files.open_input_stream(f"{path}.idx", compression=None) as index:
                    entries = list(struct.iter_unpack(_INDEX_ENTRY, index.read()))
                with files.open_input_file(path) as archive:
                    for first in range(0, len(entries), 100):
                        rows = []
                        for offset, length in entries[first : first + 100]:
                            archive.seek(offset)
                            rows.append(_row(*read_record(archive.read(length)), payloads))
                        yield pa.RecordBatch.from_pylist(rows, schema=_RECORDS)

    return archives.mapInArrow(
        read,
        "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string,"
        " refers_to bigint, payload binary",
    )


_RECORDS = pa.schema(
    [
        ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
    ]
)


def _row(warc: dict[str, str], http: dict[str, str], payload: bytes, keep: bool) -> dict:
    def page(name: str) -> int | None:
        number = warc.get(name, NO_ID).strip("<>").rpartition(":")[2]
        return None if number == NO_ID else int(number)

    kind = warc["warc-type"]
    size, digest = int(http["content-length"]), warc["warc-payload-digest"].removeprefix("sha1:")
    if kind == "response" and (size, digest) != (len(payload), payload_digest(payload)):
        raise ValueError(f"the payload of {warc['warc-record-id']} doesn't match its header")
    return {
        "page_id": page("warc-record-id"),
        "url": warc["warc-target-uri"],
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": kind,
        "refers_to": page("warc-refers-to"),
        "payload": payload if keep and kind == "response" else None,
    }
