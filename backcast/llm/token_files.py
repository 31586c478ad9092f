"""Token-id files that readers can enter anywhere: a Spark data source.

``df.write.format("token_frames").save(path)`` writes rows of ``doc_id
bigint`` and ``ids binary`` (little-endian unsigned 32-bit ids), one file per
partition, in the order of the rows. A file is a valid zstandard stream:

* frames that decompress on their own, each with the ids of whole documents
  and a checksum; a frame closes after about a megabyte, and a longer document
  has a frame to itself;
* a skippable frame with the documents' ids and lengths;
* the seek table of the public seekable format: compressed size, decompressed
  size and checksum of every frame before it.

``manifest.json`` lists the files of the finished write in order. Files that a
lost or repeated task left behind are not in it, and nobody reads them.

``spark.read.format("token_frames").load(path)`` returns ``doc_id``, ``start``
(ids of all documents before this one), and ``ids``. The option ``doc_ids``
(comma-separated) reads only those documents, and decompresses only their
frames. A document without ids and a null ``doc_id`` come back as they were;
null ``ids`` come back empty. Repeated rows stay. An empty table has no files.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from backcast.llm.encoding import text_encoder
from backcast.llm.storage import open_store

FRAME_BYTES = 1 << 20
SKIPPABLE = 0x184D2A50
SEEK_TABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
MANIFEST = "manifest.json"
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
DOCUMENT = np.dtype([("doc_id", "<i8"), ("known", "<u1"), ("bytes", "<u8"), ("frame", "<u4")])


class FrameFile:
    """Writes one file; ``add`` takes documents in order."""

    def __init__(self, stream):
        self.stream = stream
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.frames: list[tuple[int, int, int]] = []
        self.documents: list[tuple[int, int, int, int]] = []
        self.open: list[bytes] = []
        self.held = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        if self.held and self.held + len(ids) > FRAME_BYTES:
            self._close_frame()
        self.documents.append((doc_id or 0, doc_id is not None, len(ids), len(self.frames)))
        self.open.append(ids)
        self.held += len(ids)

    def _close_frame(self) -> None:
        data = b"".join(self.open)
        packed = self.compressor.compress(data)
        self.stream.write(packed)
        self.frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.open, self.held = [], 0

    def finish(self) -> None:
        self._close_frame()
        index = self.compressor.compress(np.array(self.documents, DOCUMENT).tobytes())
        self.stream.write(struct.pack("<II", SKIPPABLE, len(index)) + index)
        entries = np.array([*self.frames, (len(index) + 8, 0, 0)], ENTRY).tobytes()
        footer = struct.pack("<IBI", len(self.frames) + 1, HAS_CHECKSUMS, SEEKABLE)
        self.stream.write(struct.pack("<II", SEEK_TABLE, len(entries) + len(footer)) + entries + footer)


def read_documents(file, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """``(doc_id, ids before it in the file, ids)`` per document; only the frames of wanted ones are decompressed."""
    size = file.size()
    file.seek(size - 9)
    frames, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the file does not end with a seek table")
    file.seek(size - 9 - frames * ENTRY.itemsize)
    table = np.frombuffer(file.read(frames * ENTRY.itemsize), ENTRY)
    starts = np.concatenate([[0], np.cumsum(table["packed"], dtype=np.int64)])
    unpack = zstandard.ZstdDecompressor().decompress
    file.seek(int(starts[-2]) + 8)
    documents = np.frombuffer(unpack(file.read(int(table["packed"][-1]) - 8)), DOCUMENT)
    before = np.cumsum(documents["bytes"], dtype=np.int64) - documents["bytes"].astype(np.int64)
    if wanted is None:
        chosen = np.arange(len(documents))
    else:
        chosen = np.flatnonzero(np.isin(documents["doc_id"], list(wanted)) & (documents["known"] == 1))
    frame, data, first = -1, b"", 0
    for row in chosen.tolist():
        doc = documents[row]
        if doc["frame"] != frame:
            frame = int(doc["frame"])
            file.seek(int(starts[frame]))
            data = unpack(file.read(int(table["packed"][frame]))) if table["size"][frame] else b""
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != table["checksum"][frame]:
                raise ValueError(f"frame {frame} does not match its checksum")
            first = int(before[np.searchsorted(documents["frame"], frame)])
        at = int(before[row]) - first
        yield int(doc["doc_id"]) if doc["known"] else None, int(before[row]) // 4, data[at:at + int(doc["bytes"])]


@dataclass
class WrittenFile(WriterCommitMessage):
    partition: int
    name: str
    documents: int
    ids: int


@dataclass
class FilePart(InputPartition):
    name: str
    start: int


class TokenFrameWriter(DataSourceArrowWriter):
    def __init__(self, path: str, overwrite: bool):
        self.path, self.overwrite = path, overwrite

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        from pyspark import TaskContext

        partition = TaskContext.get().partitionId()
        store, folder = open_store(self.path)
        store.create_dir(folder, recursive=True)
        name, out, ids = f"part-{partition:06d}-{uuid.uuid4().hex}.zst", None, 0
        for batch in iterator:
            for doc_id, coded in zip(batch.column("doc_id"), batch.column("ids")):
                if out is None:
                    stream = store.open_output_stream(f"{folder}/{name}", compression=None)
                    out = FrameFile(stream)
                coded = coded.as_py() or b""
                out.add(doc_id.as_py(), coded)
                ids += len(coded) // 4
        if out is None:
            return WrittenFile(partition, "", 0, 0)
        out.finish()
        stream.close()
        return WrittenFile(partition, name, len(out.documents), ids)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        store, folder = open_store(self.path)
        manifest, files = f"{folder}/{MANIFEST}", []
        store.create_dir(folder, recursive=True)
        if not self.overwrite and store.get_file_info(manifest).is_file:
            with store.open_input_file(manifest) as file:
                files = json.loads(file.read())
        for m in sorted((m for m in messages if m and m.documents), key=lambda m: m.partition):
            files.append({"name": m.name, "documents": m.documents, "ids": m.ids})
        with store.open_output_stream(manifest) as out:
            out.write(json.dumps(files).encode())

    def abort(self, messages: list[WrittenFile | None]) -> None:
        store, folder = open_store(self.path)
        for m in messages:
            if m and m.name:
                store.delete_file(f"{folder}/{m.name}")


class TokenFrameReader(DataSourceReader):
    def __init__(self, path: str, doc_ids: str | None):
        self.path = path
        self.wanted = None if doc_ids is None else {int(x) for x in doc_ids.split(",") if x.strip()}

    def partitions(self) -> list[FilePart]:
        store, folder = open_store(self.path)
        with store.open_input_file(f"{folder}/{MANIFEST}") as file:
            files = json.loads(file.read())
        starts = np.cumsum([0, *(f["ids"] for f in files)]).tolist()
        return [FilePart(f["name"], start) for f, start in zip(files, starts)] or [FilePart("", 0)]

    def read(self, partition: FilePart) -> Iterator[pa.RecordBatch]:
        if not partition.name:
            return
        store, folder = open_store(self.path)
        rows: list[tuple] = []
        held = 0
        with store.open_input_file(f"{folder}/{partition.name}") as file:
            for doc_id, start, ids in read_documents(file, self.wanted):
                rows.append((doc_id, partition.start + start, ids))
                held += len(ids)
                if held > 8 * FRAME_BYTES:
                    yield _batch(rows)
                    rows, held = [], 0
        if rows:
            yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*rows)
    return pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64()), "start": pa.array(starts, pa.int64()), "ids": pa.array(ids, pa.binary())})


class TokenFrames(DataSource):
    @classmethod
    def name(cls) -> str:
        return "token_frames"

    def schema(self) -> str:
        return "doc_id bigint, start bigint, ids binary"

    def reader(self, schema: StructType) -> TokenFrameReader:
        return TokenFrameReader(self.options["path"], self.options.get("doc_ids"))

    def writer(self, schema: StructType, overwrite: bool) -> TokenFrameWriter:
        return TokenFrameWriter(self.options["path"], overwrite)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode the texts of ``docs``, each followed by the end id, and write them in ascending order of ``doc_id``."""

    def encode(texts: pa.Array) -> pa.Array:
        encoder, end = text_encoder(tokenizer_path), end_id.to_bytes(4, "little")
        return pa.array([encoder.encode(text.as_py()) + end for text in texts], pa.binary())

    docs.sparkSession.dataSource.register(TokenFrames)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.select("doc_id", F.arrow_udf(encode, "binary")("text").alias("ids")).write.format("token_frames").mode("append").save(path)


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Read the files back, or only the frames that hold the documents asked for."""
    spark.dataSource.register(TokenFrames)
    reader = spark.read.format("token_frames")
    if doc_ids is not None:
        reader = reader.option("doc_ids", ",".join(map(str, doc_ids)))
    return reader.load(path)
