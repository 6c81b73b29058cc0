"""Web archives (WARC 1.1) written from DataFrames and read back as a data source.

Each record is a gzip member of its own.  An extra field in the member's header
(``sl``) holds its compressed and plain length, so a reader can step over a
record after its headers without unpacking the rest.  Members without that field
are read through to their end.
"""

from __future__ import annotations

import base64
import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import dataset, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, GreaterThanOrEqual, In,
                                    InputPartition, LessThan, StringStartsWith)
from pyspark.sql.types import StructType

from tidemark.llm.storage import open_store
from tidemark.workspace import new_folder

SCHEMA = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload_bytes long, http_headers string, payload binary")
INDEX = pa.schema([("file", pa.string()), ("bytes", pa.int64())])
_FIXED = struct.Struct("<4sIBBH")
_EXTRA = struct.Struct("<2sHII")
_MAGIC = b"\x1f\x8b\x08\x04"
_HEADS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
          "date": "WARC-Date", "refers_to": "WARC-Refers-To"}
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _line(value: str | None) -> str:
    """Header values can't hold line breaks."""
    return re.sub(r"[\r\n]+", " ", value or "")


def record_bytes(row: dict) -> bytes:
    """One record as a gzip member; revisits have the HTTP headers alone."""
    body = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    block = http.encode() + (b"" if revisit else body)
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    heads = [f"{name}: {_line(row[field])}" for field, name in _HEADS.items() if row[field] is not None]
    heads += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
              f"Content-Length: {len(block)}", *([f"WARC-Profile: {IDENTICAL}"] if revisit else [])]
    plain = "\r\n".join(["WARC/1.1", *heads, "", ""]).encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    packed = packer.compress(plain) + packer.flush()
    size = _FIXED.size + _EXTRA.size + len(packed) + 8
    return (_FIXED.pack(_MAGIC, 0, 0, 255, _EXTRA.size) + _EXTRA.pack(b"sl", 8, size, len(plain) & 0xFFFFFFFF)
            + packed + struct.pack("<II", zlib.crc32(plain), len(plain) & 0xFFFFFFFF))


def write_warc(records: DataFrame, folder: str, file_bytes: int = 1 << 28, index: str | None = None) -> DataFrame:
    """Write ``records`` into ``.warc.gz`` files and return their names and sizes.

    ``records`` has ``record_id``, ``record_type``, ``target_uri``, ``date``,
    ``refers_to``, ``payload_digest`` (hexadecimal SHA-1), ``payload_bytes`` and
    ``payload``.  A task starts a new file after ``file_bytes``.  The result is
    stored as a Parquet table, in the new folder ``index`` if given: a task that runs
    again writes new files, and only those of the tasks that counted are listed.
    """
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size, uri = None, 0, ""
        done: list[tuple[str, int]] = []
        for batch in batches:
            for low in range(0, len(batch), 200):
                for row in batch.slice(low, 200).to_pylist():
                    if out is None:
                        uri, size = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                        target, place = open_store(uri)
                        out = target.open_output_stream(place, compression=None)
                    size += out.write(record_bytes(row))
                    if size >= file_bytes:
                        out.close()
                        done.append((uri, size))
                        out = None
        if out is not None:
            out.close()
            done.append((uri, size))
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.string()),
                                          pa.array([d[1] for d in done], pa.int64())], ["file", "bytes"])

    columns = [*_HEADS, "payload_digest", "payload_bytes", "payload"]
    schema, index = "file string, bytes long", index or new_folder(records.sparkSession, "archives")
    records.select(*columns).mapInArrow(write, schema).write.parquet(index)
    return records.sparkSession.read.schema(schema).parquet(index)


class WarcPartition(InputPartition):
    """Files that one task reads."""

    def __init__(self, files: list[str]):
        super().__init__(files)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``: the records of all archives in a folder.

    Options: ``payload`` (``false``: leave payloads null and unread),
    ``partitionBytes`` (archive bytes for each task, 64 MB) and ``index`` (folder
    of the table that ``write_warc`` returns: only the archives that it names are
    read, not what failed or repeated tasks left beside them).  With
    ``spark.sql.python.filterPushdown.enabled`` (see ``register``) filters on
    header fields are applied before a payload is unpacked.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options)


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to a session and let filters reach it."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


_TESTS = {
    EqualTo: lambda found, value: found == value,
    In: lambda found, value: found in value,
    StringStartsWith: lambda found, value: found.startswith(value),
    GreaterThanOrEqual: lambda found, value: found >= value,
    LessThan: lambda found, value: found < value,
}


class WarcReader(DataSourceReader):
    """Plans tasks by file size and reads record by record, headers first."""

    def __init__(self, options: dict):
        self.folder = options["path"]
        self.index = options.get("index")
        self.payload = options.get("payload", "true").lower() != "false"
        self.partition_bytes = int(options.get("partitionBytes", 64 << 20))
        self.tests: list[tuple[str, type, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for wanted in filters:
            if type(wanted) in _TESTS and len(wanted.attribute) == 1 and wanted.attribute[0] in _HEADS:
                self.tests.append((wanted.attribute[0], type(wanted), wanted.value))
            else:
                yield wanted

    def archives(self) -> list[tuple[str, int]]:
        """Address and size of every archive to read."""
        if self.index:
            store, path = open_store(self.index)
            listed = dataset.dataset(path, filesystem=store, format="parquet", schema=INDEX).to_table()
            return sorted(zip(listed["file"].to_pylist(), listed["bytes"].to_pylist(), strict=True))
        store, path = open_store(self.folder)
        found = store.get_file_info(fs.FileSelector(path, recursive=True, allow_not_found=True))
        return [(f"{self.folder.rstrip('/')}{info.path[len(path.rstrip('/')):]}", info.size)
                for info in sorted(found, key=lambda f: f.path) if info.is_file and info.path.endswith(".warc.gz")]

    def partitions(self) -> list[WarcPartition]:
        tasks, room = [], 0
        for uri, size in self.archives():
            if size > room or not tasks:
                tasks.append([])
                room = self.partition_bytes
            tasks[-1].append(uri)
            room -= size
        return [WarcPartition(files) for files in tasks] or [WarcPartition([])]

    def read(self, partition: WarcPartition) -> Iterator[tuple]:
        for uri in partition.value:
            store, path = open_store(uri)
            with store.open_input_file(path) as file:
                yield from self.records(file)

    def wanted(self, fields: dict) -> bool:
        return all(fields[name] is not None and _TESTS[kind](fields[name], value) for name, kind, value in self.tests)

    def records(self, file: pa.NativeFile) -> Iterator[tuple]:
        """The records of an archive that pass the pushed filters."""
        place, size = 0, file.size()
        while place < size:
            member = _Member(file, place)
            heads = member.until(b"\r\n\r\n").decode("utf-8", "replace").split("\r\n")[1:]
            values = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in heads)}
            fields = {field: values.get(name.lower()) for field, name in _HEADS.items()}
            if self.wanted(fields):
                length = int(values.get("content-length", 0))
                http = b""
                if values.get("content-type", "").startswith("application/http"):
                    http = member.until(b"\r\n\r\n")
                    length -= len(http) + 4
                digest = values.get("warc-payload-digest", "")
                if digest.startswith("sha1:"):
                    digest = base64.b32decode(digest[5:]).hex()
                said = re.search(rb"(?im)^content-length:\s*(\d+)", http)
                payload = member.take(length) if self.payload and fields["record_type"] != "revisit" else None
                yield (*fields.values(), digest or None, int(said[1]) if said else length,
                       http.decode("utf-8", "replace"), payload)
            place = member.end()


class _Member:
    """A gzip member that is unpacked no further than asked for."""

    def __init__(self, file: pa.NativeFile, place: int, step: int = 1 << 14):
        self.file, self.place, self.step = file, place, step
        head = file.read_at(_FIXED.size + _EXTRA.size, place)
        self.size = 0
        if head[:4] == _MAGIC and head[_FIXED.size:_FIXED.size + 2] == b"sl":
            self.size = _EXTRA.unpack_from(head, _FIXED.size)[2]
        self.unpacker, self.read, self.plain = zlib.decompressobj(31), place, b""

    def more(self) -> bool:
        if self.unpacker.eof:
            return False
        packed = self.file.read_at(self.step, self.read)
        self.read += len(packed)
        self.plain += self.unpacker.decompress(packed)
        self.step = min(4 * self.step, 1 << 22)
        if not packed and not self.unpacker.eof:
            raise EOFError("the archive ends within a record")
        return True

    def until(self, mark: bytes) -> bytes:
        while (at := self.plain.find(mark)) < 0:
            if not self.more():
                raise ValueError("a record has no end of headers")
        found, self.plain = self.plain[:at], self.plain[at + len(mark):]
        return found

    def take(self, length: int) -> bytes:
        while len(self.plain) < length and self.more():
            pass
        found, self.plain = self.plain[:length], self.plain[length:]
        return found

    def end(self) -> int:
        """Where the next member starts."""
        if self.size:
            return self.place + self.size
        while self.more():
            self.plain = b""
        return self.read - len(self.unpacker.unused_data)
