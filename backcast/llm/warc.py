"""WARC archives as a Spark data source, with pages of equal content stored once.

``write_archive`` writes one gzip file per partition and a gzip member per
record. ``read_archive`` plans one partition per file. Per record it first
inflates only the headers and tests the pushed-down predicates on them; the
payload is decoded only if the record is wanted and the ``payload`` column is
in the schema asked for. Members written here state their compressed length
in the gzip header (the public ``sl`` extra field), so the reader seeks past
payloads it does not want. Members without it, and uncompressed files, are read too.

Null payloads are written as empty ones. A record without an id gets a random
one. Repeated rows are written as often as they occur. An empty table gives no
files, and reading its folder gives no rows.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import StructType

from backcast.llm.storage import open_store

SCHEMA = ("record_type string, record_id string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes bigint, headers map<string, string>, payload binary")
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LENGTHS = "<2sHII"  # the extra field: name, size, compressed and plain length of the member
GZIP_START = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff"
HEAD_BYTES = 4096


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to else http + payload
    headers = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
               "WARC-Payload-Digest": f"sha1:{digest_of(payload)}", "Content-Type": "application/http; msgtype=response",
               "Content-Length": str(len(body))}
    if uri:
        headers["WARC-Target-URI"] = quote(uri, safe="%/:=&?~#+!$,;'@()*[]")
    if refers_to:
        headers |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": IDENTICAL}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    packed = packer.compress(data) + packer.flush()
    size = len(GZIP_START) + 2 + struct.calcsize(LENGTHS) + len(packed) + 8
    extra = struct.pack(LENGTHS, b"sl", 8, size, len(data)) if max(size, len(data)) < 2**32 else b""
    return GZIP_START + struct.pack("<H", len(extra)) + extra + packed + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def parse_headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    pairs = (line.partition(":") for line in lines if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(file, wanted: Callable[[dict], bool], payloads: bool) -> Iterator[tuple[dict, dict, bytes | None]]:
    """Headers, HTTP headers and payload of each wanted record of an open file."""
    at, size = 0, file.size()
    while at < size:
        file.seek(at)
        first = file.read(HEAD_BYTES)
        rest: Callable[[], bytes]
        if first[:2] == b"\x1f\x8b":
            stream = zlib.decompressobj(31)
            data = stream.decompress(first, HEAD_BYTES)
            while b"\r\n\r\n" not in data and not stream.eof and (more := stream.unconsumed_tail or file.read(HEAD_BYTES)):
                data += stream.decompress(more, HEAD_BYTES)
            stated = len(first) > 24 and first[3] == 4 and struct.unpack_from(LENGTHS, first, 12)
            after = at + stated[2] if stated and stated[0] == b"sl" else None

            def rest(stream=stream) -> bytes:
                parts = []
                while not stream.eof and (more := stream.unconsumed_tail or file.read(1 << 20)):
                    parts.append(stream.decompress(more))
                return b"".join(parts)
        else:
            data, after = first, None
            while b"\r\n\r\n" not in data and (more := file.read(HEAD_BYTES)):
                data += more
        head, _, body = data.partition(b"\r\n\r\n")
        headers = parse_headers(head)
        length = int(headers.get("content-length", 0))
        if first[:2] != b"\x1f\x8b":
            after = at + len(head) + 4 + length + 4

            def rest(missing=length - len(body)) -> bytes:
                return file.read(max(0, missing))
        want = wanted(headers)
        if after is None or want and (payloads or b"\r\n\r\n" not in body):
            body += rest()
        if after is None:
            after = file.tell() - len(stream.unused_data)
        at = after
        if want:
            body = body[:length]
            http, _, payload = body.partition(b"\r\n\r\n") if headers.get("content-type", "").startswith("application/http") else (b"", b"", body)
            yield headers, parse_headers(http), payload if payloads else None


@dataclass
class ArchiveFile(InputPartition, WriterCommitMessage):
    path: str


class ArchiveReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.columns = path, schema.names
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equality, membership, prefix and presence tests on the columns that are WARC headers."""
        kinds = {EqualTo: "is", In: "in", StringStartsWith: "starts", IsNotNull: "known"}
        for f in filters:
            if type(f) in kinds and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.tests.append((f.attribute[0], kinds[type(f)], getattr(f, "value", None)))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, folder = open_store(self.path)
        files = store.get_file_info(fs.FileSelector(folder, recursive=True, allow_not_found=True))
        return [ArchiveFile(f.path) for f in files if f.is_file and f.path.endswith((".warc", ".warc.gz"))] or [ArchiveFile("")]

    def _wanted(self, headers: dict[str, str]) -> bool:
        for column, kind, value in self.tests:
            found = _column(headers, column)
            if found is None or (kind == "is" and found != value or kind == "in" and found not in value
                                 or kind == "starts" and not found.startswith(value)):
                return False
        return True

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        if not partition.path:
            return
        store, _ = open_store(self.path)
        with store.open_input_file(partition.path) as file:
            for headers, http, payload in read_records(file, self._wanted, "payload" in self.columns):
                stated = _column(headers, "payload_digest")
                if payload is not None and headers.get("warc-type") == "response" and stated and stated != digest_of(payload):
                    raise ValueError(f"the payload of {headers.get('warc-record-id')} does not match its digest")
                values = {name: _column(headers, name) for name in HEADERS} | {
                    "payload_bytes": int(http["content-length"]) if "content-length" in http else None, "headers": headers, "payload": payload}
                yield tuple(values[name] for name in self.columns)


def _column(headers: dict[str, str], column: str) -> str | None:
    value = headers.get(HEADERS[column])
    return value and value.removeprefix("sha1:").removeprefix("<").removesuffix(">")


class ArchiveWriter(DataSourceWriter):
    """Writes a file under a hidden name per task; commit makes those of finished tasks visible."""

    def __init__(self, path: str):
        self.path, self.date = path, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[Row]) -> ArchiveFile:
        store, folder = open_store(self.path)
        store.create_dir(folder, recursive=True)
        name, out = f"{folder}/.{uuid.uuid4().hex}.warc.gz.part", None
        for row in iterator:
            out = out or store.open_output_stream(name, compression=None)
            out.write(gzip_member(record_bytes(row.record_id or f"urn:uuid:{uuid.uuid4()}", row.target_uri, bytes(row.payload or b""), row.refers_to, self.date)))
        if out:
            out.close()
        return ArchiveFile(name if out else "")

    def commit(self, messages: list[ArchiveFile | None]) -> None:
        store, _ = open_store(self.path)
        for m in messages:
            if m and m.path:
                folder, _, name = m.path.rpartition("/")
                store.move(m.path, f"{folder}/{name[1:].removesuffix('.part')}")

    def abort(self, messages: list[ArchiveFile | None]) -> None:
        store, _ = open_store(self.path)
        for m in messages:
            if m and m.path:
                store.delete_file(m.path)


class WarcArchive(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> ArchiveReader:
        return ArchiveReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> ArchiveWriter:
        return ArchiveWriter(self.options["path"])


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and ``refers_to``: of equal payloads, the smallest page_id that the others revisit.

    Payloads of fewer than ``least_bytes`` are stored each time. Pages without
    a page_id are, too. Only digests meet by payload; the payloads themselves
    are joined by page, so a page with a million copies stays spread out.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha2(payload, 256).alias("_digest")).where(F.length(payload) >= least_bytes)
    firsts = digests.groupBy("_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("_copies")).where("_copies > 1")
    revisits = digests.distinct().join(firsts, "_digest").where("page_id <> refers_to").drop("_copies")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("_digest"))
    return rows.join(revisits, ["page_id", "_digest"], "left").drop("_digest")


def write_archive(records: DataFrame, path: str) -> None:
    """Write rows of ``record_id``, ``target_uri``, ``payload`` and ``refers_to`` (a record_id, null for a response)."""
    records.sparkSession.dataSource.register(WarcArchive)
    records.select("record_id", "target_uri", "payload", "refers_to").write.format("warc").mode("append").save(path)


def read_archive(spark: SparkSession, path: str, schema: str = SCHEMA) -> DataFrame:
    """Read archives; leave ``payload`` out of the schema to skip decoding it.

    Turns on the session's setting for filter push-down to Python sources.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcArchive)
    return spark.read.format("warc").schema(schema).load(path)
