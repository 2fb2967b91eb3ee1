"""WARC archives as a Spark data source, and web pages written to them without repeated payloads.

``spark.read.format("warc").load(folder)`` gives one row per record. Files are planned as one
partition each. A record's headers are parsed first: filters on the header columns (``=``, ``IN``,
prefix, null tests) are applied to them, and the payload is decompressed only for records that pass
and only if the schema asks for ``payload``. Archives this module writes carry the compressed length
of each record in the gzip "sl" extra field, so rejected records are skipped without decompressing;
other gzip and plain archives are read as well.

Paths may be local or any file system that ``pyarrow.fs`` opens; executors must reach them. Call
``register(spark)`` once per session.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, IsNotNull, IsNull, StringStartsWith, WriterCommitMessage)

from civload.session import new_work_dir
from civload.sources.tables import read_table

SCHEMA = ("record_id string, record_type string, target_uri string, date string, payload_digest string, "
          "refers_to string, payload_bytes bigint, payload binary")
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "date": "warc-date", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 1 << 30
GZIP_START = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _gzip_record(record: bytes) -> bytes:
    """One gzip member whose extra field holds its compressed and uncompressed lengths."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    total = len(GZIP_START) + 8 + len(body) + 8
    return (GZIP_START + struct.pack("<II", total & 0xFFFFFFFF, len(record) & 0xFFFFFFFF) + body
            + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF))


def format_record(record_id: str, uri: str | None, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """A response record, or with ``refers_to`` a revisit that keeps only the HTTP headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if uri is not None:
        head.append("WARC-Target-URI: " + quote(uri, safe="%/:?#[]@!$&'()*+,;=~"))
    if refers_to:
        head += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <{refers_to}>"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(head: str) -> dict[str, str]:
    """Header fields after the first line, by lower-case name."""
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.split("\r\n")[1:] if x)}


class _Record:
    """A record whose bytes are produced on demand."""

    def __init__(self, stream: _Stream):
        self._stream = stream
        head = stream.until(b"\r\n\r\n").decode("utf-8", "replace")
        self.headers = _fields(head)
        self.left = int(self.headers.get("content-length", 0))

    def block(self) -> bytes:
        said, self.left = self._stream.take(self.left), 0
        return said

    def http_head(self) -> dict[str, str]:
        """HTTP headers of a response or revisit block."""
        if "application/http" not in self.headers.get("content-type", "") or not self.left:
            return {}
        head = self._stream.until(b"\r\n\r\n", self.left)
        self.left -= len(head)
        return _fields(head.decode("latin-1"))


class _Stream:
    """Bytes of one archive file, from plain or gzip-compressed records."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.raw, self.ready = file, b"", b""
        self.inflater = None
        self.packed_left: int | None = None
        self.gzip = self._peek(2) == b"\x1f\x8b"

    def _peek(self, n: int) -> bytes:
        while len(self.raw) < n and (more := self.file.read(1 << 20)):
            self.raw += more
        return self.raw[:n]

    def _more(self) -> bool:
        """Produce more bytes of the current record; False at its or the file's end."""
        if not self.gzip:
            said = self._peek(1) and self.raw
            self.raw = b""
            self.ready += said
            return bool(said)
        if self.inflater is None or self.inflater.eof or not self._peek(1):
            return False
        size = min(len(self.raw), 1 << 16)
        chunk, self.raw = self.raw[:size], self.raw[size:]
        self.ready += self.inflater.decompress(chunk)
        self.raw = self.inflater.unused_data + self.raw
        if self.packed_left is not None:
            self.packed_left -= len(chunk) - len(self.inflater.unused_data)
        return True

    def until(self, mark: bytes, limit: int | None = None) -> bytes:
        while (at := self.ready.find(mark)) < 0 and (limit is None or len(self.ready) < limit) and self._more():
            pass
        return self.take(at + len(mark) if at >= 0 else len(self.ready) if limit is None else min(limit, len(self.ready)))

    def take(self, n: int) -> bytes:
        parts, have = [self.ready], len(self.ready)
        while have < n:
            self.ready = b""
            if not self._more():
                break
            parts.append(self.ready)
            have += len(self.ready)
        whole = b"".join(parts)
        self.ready = whole[n:]
        return whole[:n]

    def records(self) -> Iterator[_Record]:
        while self.ready.strip(b"\r\n") or self._peek(1):
            if self.gzip:
                self.ready = b""
                start = self._peek(len(GZIP_START) + 8)
                self.packed_left = (struct.unpack("<I", start[len(GZIP_START):][:4])[0]
                                    if start.startswith(GZIP_START) else None)
                self.inflater = zlib.decompressobj(31)
            else:
                while not self.ready.lstrip(b"\r\n") and self._more():
                    self.ready = self.ready.lstrip(b"\r\n")
                self.ready = self.ready.lstrip(b"\r\n")
                if not self.ready:
                    return
            record = _Record(self)
            yield record
            self._skip(record)

    def _skip(self, record: _Record) -> None:
        """Move to the next record without decoding what is left of this one."""
        if not self.gzip:
            drop = min(record.left, len(self.ready))
            self.ready, left = self.ready[drop:], record.left - drop
            while left and self._peek(1):
                drop = min(left, len(self.raw))
                self.raw, left = self.raw[drop:], left - drop
            return
        if self.packed_left is None:
            while not self.inflater.eof and self._more():
                self.ready = b""
        self.ready = b""
        while self.packed_left and self._peek(1):  # a length of None: read to the end above
            drop = min(self.packed_left, len(self.raw))
            self.raw = self.raw[drop:]
            self.packed_left -= drop


def _passes(row: dict[str, str | None], filters: list[Filter]) -> bool:
    for f in filters:
        said = row[f.attribute[0]]
        match f:
            case EqualTo(value=v):
                ok = said == v
            case In(value=v):
                ok = said in v
            case StringStartsWith(value=v):
                ok = said is not None and said.startswith(v)
            case IsNull():
                ok = said is None
            case _:
                ok = said is not None
        if not ok:
            return False
    return True


def _plain(header: str | None) -> str | None:
    return None if header is None else header.removeprefix("sha1:").strip("<>")


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns, self.filters = path, columns, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith, IsNull, IsNotNull)) and f.attribute[0] in HEADERS:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        files, root = fs.FileSystem.from_uri(self.path)
        found = files.get_file_info(fs.FileSelector(root, recursive=True))
        return [ArchiveFile(f.path) for f in sorted(found, key=lambda f: f.path)
                if f.is_file and f.path.endswith((".warc", ".warc.gz")) and "/_" not in f.path[len(root):]]

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        if not isinstance(partition, ArchiveFile):  # Spark plans one empty partition for an empty folder
            return
        files, _ = fs.FileSystem.from_uri(self.path)
        with files.open_input_stream(partition.path, compression=None) as file:
            for record in _Stream(file).records():
                row = {c: _plain(record.headers.get(h)) for c, h in HEADERS.items()}
                if not _passes(row, self.filters):
                    continue
                if {"payload", "payload_bytes"} & set(self.columns):
                    size = record.http_head().get("content-length")
                    row["payload_bytes"] = record.left if size is None else int(size)
                    row["payload"] = record.block() if "payload" in self.columns and row["record_type"] != "revisit" else None
                yield tuple(row[c] for c in self.columns)


@dataclass
class WrittenFiles(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes under ``_unfinished`` and moves a task's files in place when the whole job succeeds, so
    repeated or lost tasks leave no records."""

    def __init__(self, path: str):
        self.path = path

    def write(self, batches: Iterator[pa.RecordBatch]) -> WrittenFiles:
        files, root = fs.FileSystem.from_uri(self.path)
        files.create_dir(f"{root}/_unfinished", recursive=True)
        names: list[str] = []
        out = None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None or out.tell() > FILE_BYTES:
                    if out:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = files.open_output_stream(f"{root}/_unfinished/{names[-1]}", compression=None)
                out.write(_gzip_record(format_record(row["record_id"], row["target_uri"], row["date"],
                                                     row["payload"] or b"", row["refers_to"])))
        if out:
            out.close()
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        files, root = fs.FileSystem.from_uri(self.path)
        for name in [name for m in messages if m for name in m.names]:
            files.move(f"{root}/_unfinished/{name}", f"{root}/{name}")

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        """Unfinished files are never read; they stay for inspection."""


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder, never replaced")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known and let Spark hand filters to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def write_pages(pages: DataFrame, path: str, date: str, id_col: str = "page_id", url_col: str = "url",
                html_col: str = "html", min_revisit_bytes: int = 0) -> None:
    """Write one record per page: of pages with equal content of at least ``min_revisit_bytes`` bytes
    the smallest id is stored in full, the others as revisits of it.

    Null content is an empty payload; a null url gives a record without one. Ids must be unique and
    not null. Only ids and digests are grouped, so a page repeated very often gathers nowhere.
    """
    html = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    prints = pages.select(F.col(id_col).alias("_id"), F.sha1(html).alias("_print"), F.octet_length(html).alias("_size"))
    firsts = (prints.filter(F.col("_size") >= min_revisit_bytes).groupBy("_print")
              .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_copies")).filter("_copies > 1"))
    revisits = prints.join(firsts, "_print").filter("_id <> _first and _size >= " + str(int(min_revisit_bytes)))
    urn = lambda c: F.concat(F.lit("urn:record:"), F.col(c).cast("string"))
    register(pages.sparkSession)
    (pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("target_uri"), html.alias("payload"))
     .join(revisits.select("_id", "_first"), "_id", "left")
     .select(urn("_id").alias("record_id"), "target_uri", F.lit(date).alias("date"), "payload",
             urn("_first").alias("refers_to"))
     .write.format("warc").mode("append").save(path))


def page_archive(spark: SparkSession, root: str, date: str = "2027-01-01T00:00:00Z") -> DataFrame:
    """Archive every page and list the records as read back from the archives."""
    path = new_work_dir(spark, "warc")
    write_pages(read_table(spark, root, "pages"), path, date)
    records = spark.read.format("warc").schema(SCHEMA.rpartition(",")[0]).load(path)
    number = lambda c: F.substring_index(c, ":", -1).cast("bigint")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          number("refers_to").alias("refers_to"))
