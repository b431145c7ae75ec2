"""WARC archives as a Spark data source, and revisit records for payloads stored already.

``register(spark)`` adds the format ``warc``. The reader plans partitions of whole files, parses
the headers of each record first, drops records by the filters pushed down, and inflates a payload
only when the schema asks for it. Records are gzip members of their own. Members written here name
their compressed length in an extra field, so that the reader can step over the rest of one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In,
                                    InputPartition, WriterCommitMessage)
from pyspark.sql.types import StructType

SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, "
          "refers_to string, payload_bytes long, intact boolean, payload binary")
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
FILE_BYTES = 1 << 28
PARTITION_BYTES = 1 << 27
GZIP = b"\x1f\x8b"
SKIP_FIELD = b"sl"  # gzip extra field: compressed length of the member
CHUNK = 1 << 16


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the plain path of a folder given as a path or URI."""
    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(), path.rstrip("/")
    path = re.sub("^s3[an]://", "s3://", re.sub("^file:/+", "file:///", path))
    found, plain = fs.FileSystem.from_uri(path)
    return found, plain.rstrip("/")


def member(data: bytes, level: int = 6) -> bytes:
    """``data`` as one gzip member that names its own length."""
    pack = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = pack.compress(data) + pack.flush()
    head = 10 + 2 + 8
    extra = SKIP_FIELD + struct.pack("<HI", 4, head + len(body) + 8)
    return (GZIP + b"\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H", len(extra)) + extra + body
            + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


def record(headers: dict[str, str | None], block: bytes) -> bytes:
    """One WARC record; line breaks inside header values are percent-encoded."""
    lines = ["WARC/1.1"]
    for name, value in headers.items():
        if value is not None:
            lines.append(f"{name}: " + value.replace("\r", "%0D").replace("\n", "%0A"))
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@dataclass
class Files(WriterCommitMessage):
    names: list[tuple[str, str]]  # as written, as published


class WarcWriter(DataSourceArrowWriter):
    """Each task writes hidden files; the commit gives those of successful tasks their names."""

    def __init__(self, options: dict):
        self.path, self.date = options["path"], options.get("date", "1970-01-01T00:00:00Z")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Files:
        folder, path = open_folder(self.path)
        folder.create_dir(path, recursive=True)
        names, out, size = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or size > FILE_BYTES:
                    if out is not None:
                        out.close()
                    name = f"part-{uuid.uuid4().hex}.warc.gz"
                    names.append((f"{path}/.{name}", f"{path}/{name}"))
                    out, size = folder.open_output_stream(names[-1][0], compression=None), 0
                    size += out.write(member(record({
                        "WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": self.date,
                        "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")))
                size += out.write(member(self._record(row)))
        if out is not None:
            out.close()
        return Files(names)

    def _record(self, row: dict) -> bytes:
        revisit = row["record_type"] == "revisit"
        payload = row["payload"] or b""
        http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                f"Content-Length: {len(payload)}\r\n\r\n").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return record({
            "WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": self.date,
            "WARC-Target-URI": row["target_uri"], "WARC-Payload-Digest": f"sha1:{digest}",
            "WARC-Refers-To": row["refers_to"] and f"<{row['refers_to']}>",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
            "Content-Type": "application/http; msgtype=response"}, http if revisit else http + payload)

    def commit(self, messages: list[Files | None]) -> None:
        folder, _ = open_folder(self.path)
        for message in messages:
            for hidden, name in message.names if message else []:
                folder.move(hidden, name)

    def abort(self, messages: list[Files | None]) -> None:
        folder, _ = open_folder(self.path)
        for message in messages:
            for hidden, _name in message.names if message else []:
                folder.delete_file(hidden)


@dataclass
class FileGroup(InputPartition):
    paths: list[str]


class _Buffer:
    """A forward reader that keeps the bytes from the current position on."""

    def __init__(self, file):
        self.file, self.held = file, b""

    def more(self) -> bool:
        data = self.file.read(CHUNK)
        self.held += data
        return bool(data)

    def need(self, n: int) -> bool:
        while len(self.held) < n and self.more():
            pass
        return len(self.held) >= n

    def skip(self, n: int) -> None:
        if n > len(self.held):
            self.file.seek(n - len(self.held), 1)
            self.held = b""
        else:
            self.held = self.held[n:]


class _Record:
    """The content of the record at the start of a buffer, inflated as far as asked for."""

    def __init__(self, buffer: _Buffer):
        self.buffer, self.at, self.data, self.length = buffer, 0, b"", None
        self.inflate = zlib.decompressobj(31) if buffer.held[:2] == GZIP else None
        if self.inflate and buffer.held[3] & 4 and buffer.need(20) and buffer.held[12:14] == SKIP_FIELD:
            self.length = struct.unpack("<I", buffer.held[16:20])[0]

    def more(self, n: int = 2048) -> bool:
        if self.inflate is None:
            enough = self.buffer.need(len(self.data) + n)
            new = self.buffer.held[len(self.data):len(self.data) + n]
            self.data += new
            return enough or bool(new)
        if self.inflate.eof or not self.buffer.need(self.at + 1):
            return False
        source = self.buffer.held[self.at:self.at + n]
        self.data += self.inflate.decompress(source)
        self.at += len(source) - len(self.inflate.unused_data)
        return True

    def headers(self, start: int) -> tuple[dict[str, str], int]:
        """Header fields from ``start`` to the next empty line, and where that ends."""
        while (end := self.data.find(b"\r\n\r\n", start)) < 0:
            if not self.more():
                raise ValueError("a WARC record ends within its headers")
        lines = self.data[start:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = (line.partition(":") for line in lines)
        return {name.strip().lower(): value.strip() for name, _, value in fields}, end + 4

    def block(self, start: int, end: int) -> bytes:
        while len(self.data) < end:
            if not self.more(max(CHUNK, end - len(self.data) if self.inflate is None else 0)):
                raise ValueError("a WARC record is cut short")
        return self.data[start:end]

    def leave(self, end: int) -> None:
        """Move the buffer to the next record; ``end`` is where this one's block ends."""
        if self.inflate is None:
            self.buffer.skip(end + 4)
        elif self.length:
            self.buffer.skip(self.length)
        else:
            while not self.inflate.eof and self.more(CHUNK):
                self.data = b""
            self.buffer.skip(self.at)


class WarcReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.path, self.schema, self.wanted = options["path"], schema, {}

    def pushFilters(self, filters):  # the name is Spark's
        """Take over equality and membership tests on header columns; leave the rest to Spark."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and f.attribute[0] in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                name = f.attribute[0]
                self.wanted[name] = self.wanted[name] & values if name in self.wanted else values
            else:
                yield f

    def partitions(self) -> list[FileGroup]:
        folder, path = open_folder(self.path)
        groups, size = [], PARTITION_BYTES
        for info in sorted(folder.get_file_info(fs.FileSelector(path)), key=lambda i: i.path):
            if not re.search(r"/[^./_][^/]*\.warc(\.gz)?$", info.path):
                continue
            if size + info.size > PARTITION_BYTES:
                groups.append(FileGroup([]))
                size = 0
            groups[-1].paths.append(info.path)
            size += info.size
        return groups or [FileGroup([])]

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        folder, _ = open_folder(self.path)
        kind = {"string": pa.string(), "bigint": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
        schema = pa.schema([(f.name, kind[f.dataType.simpleString()]) for f in self.schema])
        rows, size = [], 0
        for path in partition.paths:
            with folder.open_input_file(path) as file:
                for row in self._records(_Buffer(file)):
                    rows.append(row)
                    size += 200 + len(row.get("payload") or b"")
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, buffer: _Buffer) -> Iterator[dict]:
        names = set(self.schema.names)
        while buffer.need(20) or buffer.held.strip():
            now = _Record(buffer)
            fields, start = now.headers(0)
            end = start + int(fields["content-length"])
            row = {column: fields.get(name) for column, name in HEADERS.items()}
            for name in ("record_id", "refers_to"):
                row[name] = row[name] and row[name].strip("<>")
            row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
            if all(row[name] in values for name, values in self.wanted.items()):
                http, body = {}, start
                if fields.get("content-type", "").startswith("application/http"):
                    http, body = now.headers(start)
                row["payload_bytes"] = int(http.get("content-length", end - body))
                if row["record_type"] != "revisit" and names & {"payload", "intact"}:
                    payload = now.block(body, end)
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    row |= {"payload": payload, "intact": row["payload_digest"] in (None, digest)}
                yield {name: row.get(name) for name in self.schema.names}
            now.leave(end)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("WARC archives are only appended to")
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session, with filters handed to its reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def with_revisits(pages: DataFrame, payload: Column, min_bytes: int = 0) -> DataFrame:
    """WARC records of ``pages`` (``page_id``, ``url``): of equal payloads of at least ``min_bytes``
    bytes, the page with the largest id keeps the payload and the others refer to it.

    Null payloads are empty ones. Repeated rows of the page that keeps a payload keep it as well. A
    page without an id refers to others, but is referred to only by pages without an id.
    """
    rows = pages.select("page_id", F.col("url").alias("target_uri"), F.coalesce(payload, F.lit(b"")).alias("payload"))
    digest = F.unhex(F.sha1("payload"))
    seen = rows.where(F.length("payload") >= min_bytes).groupBy(digest.alias("digest")).agg(
        F.max("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    # The small id table meets the groups of copies; payloads are only dealt out by page.
    refers = (rows.where(F.length("payload") >= min_bytes).select("page_id", digest.alias("digest"))
              .join(seen, "digest").where("page_id is null and first is not null or page_id < first").distinct()
              .withColumnsRenamed({"page_id": "own", "digest": "own_digest"}))

    def urn(name: str) -> Column:
        return F.concat(F.lit("urn:page:"), F.coalesce(F.col(name).cast("string"), F.lit("")))

    joined = rows.join(refers, F.col("page_id").eqNullSafe(F.col("own")) & (digest == F.col("own_digest")), "left")
    return joined.select(
        urn("page_id").alias("record_id"), "target_uri", "payload",
        F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.when(F.col("first").isNotNull(), urn("first")).alias("refers_to"))
