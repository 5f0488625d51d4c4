"""Read and write web archives (WARC 1.1) as a Spark data source.

Reading plans partitions from the folder's file sizes: small archives share a
task, a large one has a task of its own.  Filters on the record's type and other headers are
taken over by the reader, which parses a record's headers first and skips the
payload of every record that fails them; the same holds for all payloads if
the requested schema has no ``payload``.

Records are compressed one by one, as the format's conventions ask, so a
reader can begin at any record.  Files are opened with PyArrow's file systems,
so the folder may be on any store that those reach.  A write first puts each
task's file into a staging folder; the driver moves files of successful tasks
into place.

Defined results: an empty folder has no records; a record without a header has
null in its column; a truncated record ends its archive with an error.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter,
                                    GreaterThan, GreaterThanOrEqual, In, InputPartition, IsNotNull,
                                    LessThan, LessThanOrEqual, WriterCommitMessage)
from pyspark.sql.types import StructType

from portlake.session import ship_package

SCHEMA = ("record_id string, record_type string, target_uri string, date string, payload_digest string, "
          "refers_to string, payload_bytes long, payload binary")

#: The header of each string column.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "date": "warc-date", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}

#: Archives are dealt to tasks in shares of about this many bytes.
PARTITION_BYTES = 128 << 20
_BATCH_BYTES = 8 << 20
_READ_BYTES = 1 << 20
_UNPACK_BYTES = 1 << 14


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if re.match(r"\w+:/", path) else (fs.LocalFileSystem(), path)


def format_record(headers: dict[str, str], http: bytes, payload: bytes | None) -> bytes:
    """One compressed record; ``http`` is the response's own header block."""
    body = http + (payload or b"")
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    head = f"WARC/1.1\r\n{lines}Content-Length: {len(body)}\r\n\r\n".encode()
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + body + b"\r\n\r\n") + packer.flush()


class RecordStream:
    """The decompressed bytes of an archive, with skipping."""

    def __init__(self, source):
        self._source, self._held, self._at = source, b"", 0
        self._raw, self._next = source.read(2), 0
        self._unpack = zlib.decompressobj(31) if self._raw == b"\x1f\x8b" else None

    def _more(self) -> bool:
        """Decompress a little more; records are small, so what follows one is handed over in small parts."""
        if self._next == len(self._raw):
            self._raw, self._next = self._source.read(_READ_BYTES), 0
        if not self._raw:
            if self._unpack and not self._unpack.eof:
                raise EOFError("the archive ends within a record")
            return False
        data = self._raw[self._next:self._next + _UNPACK_BYTES]
        self._next += len(data)
        if self._unpack:
            if self._unpack.eof:
                self._unpack = zlib.decompressobj(31)
            data = self._unpack.decompress(data)
            self._next -= len(self._unpack.unused_data)
        self._held, self._at = self._held[self._at:] + data, 0
        return True

    def line(self) -> bytes | None:
        """The next line without its end, or None after the last."""
        while (end := self._held.find(b"\n", self._at)) < 0:
            if not self._more():
                return None
        line, self._at = self._held[self._at:end], end + 1
        return line.rstrip(b"\r")

    def take(self, n: int) -> bytes:
        parts = []
        while n:
            part = self._held[self._at:self._at + n]
            self._at += len(part)
            n -= len(part)
            parts.append(part)
            if n and not self._more():
                raise EOFError("the archive ends within a record")
        return b"".join(parts)

    def skip(self, n: int) -> None:
        """Pass over bytes without keeping them."""
        while n > len(self._held) - self._at:
            n -= len(self._held) - self._at
            self._at = len(self._held)
            if not self._more():
                raise EOFError("the archive ends within a record")
        self._at += n


def _header_block(stream: RecordStream, most: int | None = None) -> tuple[dict[str, str], int]:
    """Headers up to a blank line, and the bytes they took."""
    headers, used = {}, 0
    while (most is None or used < most) and (line := stream.line()) is not None:
        used += len(line) + 2
        if not line:
            break
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            headers[name.strip().lower()] = value.strip()
    return headers, used


def read_records(source, accept: Callable[[dict], bool], payloads: bool) -> Iterator[dict]:
    """The records of one archive whose headers ``accept`` takes."""
    stream = RecordStream(source)
    while (line := stream.line()) is not None:
        if not line.startswith(b"WARC/"):
            continue
        headers, _ = _header_block(stream)
        length = int(headers.get("content-length", 0))
        row = {c: headers.get(h) for c, h in HEADERS.items()}
        if not accept(row):
            stream.skip(length)
            continue
        http, used = {}, 0
        if headers.get("content-type", "").startswith("application/http"):
            http, used = _header_block(stream, length)
        row["payload_bytes"] = int(http.get("content-length", length - used))
        keep = payloads and row["record_type"] != "revisit"
        row["payload"] = stream.take(length - used) if keep else None
        if not keep:
            stream.skip(length - used)
        yield row


_TESTS = {EqualTo: lambda x, v: x == v, In: lambda x, v: x in v, GreaterThan: lambda x, v: x > v,
          GreaterThanOrEqual: lambda x, v: x >= v, LessThan: lambda x, v: x < v,
          LessThanOrEqual: lambda x, v: x <= v}


@dataclass
class Archives(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.schema, self.filters = path, schema, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over every comparison of a header with a value; give back the rest."""
        for f in filters:
            if len(f.attribute) == 1 and f.attribute[0] in HEADERS and (type(f) in _TESTS or isinstance(f, IsNotNull)):
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[Archives]:
        store, folder = _open(self.path)
        files = [f for f in store.get_file_info(fs.FileSelector(folder, recursive=True))
                 if re.search(r"\.warc(\.gz)?$", f.path) and "/_" not in f.path[len(folder):]]
        shares: list[Archives] = []
        held = 0
        for f in sorted(files, key=lambda f: f.path):
            if not shares or held + f.size > PARTITION_BYTES:
                shares.append(Archives([]))
                held = 0
            shares[-1].paths.append(f.path)
            held += f.size
        return shares or [Archives([])]

    def _accept(self, row: dict) -> bool:
        return all(row[f.attribute[0]] is not None and
                   (isinstance(f, IsNotNull) or _TESTS[type(f)](row[f.attribute[0]], f.value)) for f in self.filters)

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        store, _ = _open(self.path)
        names = self.schema.names
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(n, kinds.get(n, pa.string())) for n in names])
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_stream(path, compression=None) as source:
                for row in read_records(source, self._accept, "payload" in names):
                    rows.append(row)
                    size += 500 + len(row["payload"] or b"")
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    """Writes rows of the source's schema; a revisit's payload is left out."""

    def __init__(self, path: str):
        self.path, self.staging = path.rstrip("/"), f"_staging-{uuid.uuid4().hex}"

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        store, folder = _open(self.path)
        store.create_dir(f"{folder}/{self.staging}")
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{folder}/{self.staging}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    out.write(self._record(row))
        return Written(name)

    @staticmethod
    def _record(row: dict) -> bytes:
        headers = {"WARC-Type": row["record_type"], "WARC-Record-ID": row["record_id"], "WARC-Date": row["date"],
                   "WARC-Target-URI": row["target_uri"], "WARC-Payload-Digest": row["payload_digest"],
                   "WARC-Refers-To": row["refers_to"], "Content-Type": "application/http; msgtype=response"}
        if row["record_type"] == "revisit":
            headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
        return format_record({k: v and re.sub(r"[\r\n]", " ", v) for k, v in headers.items()}, http.encode(),
                             row["payload"])

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = _open(self.path)
        store.create_dir(folder)        # also where there was no record to write
        for m in messages:
            if m:
                store.move(f"{folder}/{self.staging}/{m.name}", f"{folder}/{m.name}")
        self._clear(store, folder)

    def abort(self, messages: list[Written | None]) -> None:
        self._clear(*_open(self.path))

    def _clear(self, store: fs.FileSystem, folder: str) -> None:
        """Remove this write's own staging folder."""
        if store.get_file_info(f"{folder}/{self.staging}").type != fs.FileType.NotFound:
            store.delete_dir(f"{folder}/{self.staging}")


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)`` and ``df.write.format("warc").mode("append").save(folder)``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("a WARC folder can only be appended to")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to a session and let Spark hand it filters."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The records below a folder.  Without ``payload`` in ``columns`` no payload is decoded."""
    register(spark)
    fields = [f for f in SCHEMA.split(", ") if columns is None or f.split()[0] in columns]
    return spark.read.format("warc").schema(", ".join(fields)).load(path)


def write_warc(records: DataFrame, path: str) -> None:
    """Append records with the columns of ``SCHEMA`` to a folder of archives."""
    register(records.sparkSession)
    names = [f.split()[0] for f in SCHEMA.split(", ")]
    records.select(*names).write.format("warc").mode("append").save(path)

