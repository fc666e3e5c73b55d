"""WARC archives as a Spark data source, for reading and writing.

``spark.read.format("warc").load(folder)`` plans one partition per archive
file.  Filters on record type and other header columns are pushed into the
scan: headers are parsed first, and the content of records that fail them is
skipped without being decoded or handed to Spark.

``df.write.format("warc").mode("append").save(folder)`` writes one file per
task, each record compressed on its own.  Files carry a temporary name until
the whole write has succeeded, so a lost or repeated task leaves nothing
that a reader would see.

Archives may lie in any file system that pyarrow knows by its address.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import IO

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualNullSafe,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    IsNull,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from tarmac.llm.storage import stored
from tarmac.sources.store import new_run_dir

HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "warc_date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
SCHEMA = ", ".join([*(f"{name} string" for name in HEADERS), "payload_bytes long", "payload binary"])
ARROW_SCHEMA = pa.schema([*((name, pa.string()) for name in HEADERS), ("payload_bytes", pa.int64()),
                          ("payload", pa.binary())])
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COMMITTED = "_committed-"
OWN_PART = re.compile(r"part-[0-9a-f]{32}-\d{5}-")
READ_BYTES = 1 << 20
BATCH_BYTES = 16 << 20


def payload_digest(payload: bytes) -> str:
    """The bare base-32 SHA-1 of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# How clusters spell addresses, and what Arrow's file systems call them.
SCHEMES = {"s3a://": "s3://", "s3n://": "s3://", "wasbs://": "abfss://", "wasb://": "abfs://", "dbfs:/": "/dbfs/",
           "file://": "", "file:": ""}


def plain_address(path: str) -> str:
    """The address of a folder as Arrow's file systems understand it."""
    for scheme, known in SCHEMES.items():
        if path.startswith(scheme):
            return known + path.removeprefix(scheme)
    return path


def _file_system(path: str) -> tuple[pafs.FileSystem, str]:
    path = plain_address(path)
    return pafs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (pafs.LocalFileSystem(), path)


class _Stream:
    """Reads plain or compressed archives by lines and lengths, in bounded memory."""

    def __init__(self, file: IO[bytes]) -> None:
        self.file, self.held, self.ended = file, bytearray(), False
        start = file.read(READ_BYTES)
        self.packed = start[:2] == b"\x1f\x8b"
        self.inflate = zlib.decompressobj(31)
        self._take(start)

    def _take(self, raw: bytes) -> None:
        self.ended = not raw
        while self.packed and raw:
            self.held += self.inflate.decompress(raw)
            raw = self.inflate.unused_data
            if self.inflate.eof:
                self.inflate = zlib.decompressobj(31)
        self.held += raw

    def line(self) -> bytes:
        """The next line without its end, or b"" at the end of the file."""
        seen = 0
        while (at := self.held.find(b"\n", seen)) < 0 and not self.ended:
            seen = len(self.held)
            self._take(self.file.read(READ_BYTES))
        at = len(self.held) if at < 0 else at + 1
        out = bytes(self.held[:at])
        del self.held[:at]
        return out

    def take(self, n: int) -> bytes:
        while len(self.held) < n and not self.ended:
            self._take(self.file.read(READ_BYTES))
        out = bytes(self.held[:n])
        del self.held[:n]
        return out

    def skip(self, n: int) -> None:
        while n > 0 and not (self.ended and not self.held):
            cut = min(n, len(self.held))
            del self.held[:cut]
            n -= cut
            if n:
                self._take(self.file.read(READ_BYTES))


def _headers(stream: _Stream) -> dict[str, str]:
    """Header fields up to the empty line, names in lower case; a folded line continues its field."""
    out, last = {}, ""
    while (line := stream.line().rstrip(b"\r\n")):
        text = line.decode("utf-8", "replace")
        if text[0] in " \t" and last:
            out[last] += " " + text.strip()
            continue
        name, _, value = text.partition(":")
        last = name.strip().lower()
        out[last] = value.strip()
    return out


@dataclass
class _File(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    """Reads the archives of a folder, or one archive.

    Parts that ``WarcWriter`` wrote count only if their job committed them; other archives always do.
    """

    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]
        self.payloads = options.get("payloads", "true").lower() != "false"
        self.filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Keep tests on header columns; give all others back to Spark."""
        for f in filters:
            simple = isinstance(f, (EqualTo, EqualNullSafe, In, IsNull, IsNotNull, StringStartsWith))
            if simple and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.filters.append(f)
            else:
                yield f

    def _wanted(self, record: dict[str, str | None]) -> bool:
        for f in self.filters:
            value = record[f.attribute[0]]
            if isinstance(f, IsNull):
                good = value is None
            elif isinstance(f, IsNotNull):
                good = value is not None
            elif isinstance(f, EqualNullSafe):
                good = value == f.value
            elif isinstance(f, StringStartsWith):
                good = value is not None and value.startswith(f.value)
            else:
                good = value is not None and value in (f.value if isinstance(f, In) else (f.value,))
            if not good:
                return False
        return True

    def partitions(self) -> Sequence[InputPartition]:
        fs, path = _file_system(self.path)
        info = fs.get_file_info(path)
        if info.type == pafs.FileType.File:
            return [_File(self.path)]
        found = fs.get_file_info(pafs.FileSelector(path, recursive=True))
        files = [f for f in found if f.type == pafs.FileType.File]
        committed: set[str] = set()
        for f in files:
            if f.base_name.startswith(COMMITTED):
                with fs.open_input_stream(f.path) as listed:
                    committed |= set(listed.read().decode().split("\n"))
        names = sorted(f.path for f in files if f.base_name.endswith((".warc", ".warc.gz")) and f.base_name[0] not in "._"
                       and (f.base_name in committed or not OWN_PART.match(f.base_name)))
        return [_File(self.path.rstrip("/") + name[len(path.rstrip("/")):]) for name in names]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        fs, path = _file_system(partition.path)
        rows, held = [], 0
        with fs.open_input_stream(path, compression=None) as file:
            stream = _Stream(file)
            while (line := stream.line()):
                if not line.strip():
                    continue
                if not line.startswith(b"WARC/"):
                    raise ValueError(f"{partition.path}: expected a record, found {line[:40]!r}")
                fields = _headers(stream)
                length = int(fields["content-length"])
                record = {name: fields.get(field.lower()) for name, field in HEADERS.items()}
                if record["payload_digest"]:
                    record["payload_digest"] = record["payload_digest"].rpartition(":")[2]
                if not self._wanted(record):
                    stream.skip(length)
                    continue
                rows.append(self._content(stream, fields, record, length))
                held += length + 500
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=ARROW_SCHEMA)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=ARROW_SCHEMA)

    def _content(self, stream: _Stream, fields: dict[str, str], record: dict, length: int) -> dict:
        payload, size = None, length
        if fields.get("content-type", "").replace(" ", "").startswith("application/http"):
            block = _Stream(_Part(stream, length))
            block.line()
            size = int(_headers(block).get("content-length", 0))
            if record["record_type"] == "revisit":
                block.skip(length)
            elif self.payloads:
                payload = block.take(length)
                size = len(payload)
            else:
                block.skip(length)
        elif self.payloads:
            payload = stream.take(length)
        else:
            stream.skip(length)
        if payload is not None and record["payload_digest"] not in (None, payload_digest(payload)):
            raise ValueError(f"payload of {record['record_id']} does not match its digest")
        return record | {"payload_bytes": size, "payload": payload}


class _Part:
    """The next ``n`` bytes of a stream as a file."""

    def __init__(self, stream: _Stream, n: int) -> None:
        self.stream, self.left = stream, n

    def read(self, n: int) -> bytes:
        out = self.stream.take(min(n, self.left))
        self.left -= len(out)
        return out


@dataclass
class _Written(WriterCommitMessage):
    path: str | None


class WarcWriter(DataSourceArrowWriter):
    """Writes rows with the columns record_id, target_uri, refers_to, payload; others are left out.

    A row with ``refers_to`` becomes a revisit record: it keeps the payload's digest and length but
    not the payload.  Every other row becomes a response record.

    Tasks write their parts under final names, and committing a job lists them in one small file.  So nothing
    is renamed, which on object stores would copy all data, and parts of failed tasks are never read.
    """

    def __init__(self, path: str) -> None:
        self.job = uuid.uuid4().hex
        self.path, self.date = path, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def _record(self, row: dict) -> bytes:
        payload = row["payload"] or b""
        http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                f"Content-Length: {len(payload)}\r\n\r\n").encode()
        revisit = row.get("refers_to") is not None
        block = http if revisit else http + payload
        fields = {
            "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": row["record_id"],
            "WARC-Date": self.date, "WARC-Target-URI": row.get("target_uri"),
            "WARC-Refers-To": row.get("refers_to"), "WARC-Profile": REVISIT_PROFILE if revisit else None,
            "WARC-Payload-Digest": "sha1:" + payload_digest(payload),
            "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
        # A line break inside a value would end the field.
        lines = [f"{k}: {v.replace(chr(13), '%0D').replace(chr(10), '%0A')}" for k, v in fields.items()
                 if v is not None]
        head = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()
        pack = zlib.compressobj(2, zlib.DEFLATED, 31)
        return pack.compress(head + block + b"\r\n\r\n") + pack.flush()

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        fs, folder = _file_system(self.path)
        name = f"{folder}/part-{self.job}-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        file = None
        for batch in iterator:
            for row in batch.to_pylist():
                if file is None:
                    fs.create_dir(folder, recursive=True)
                    file = fs.open_output_stream(name, compression=None)
                file.write(self._record(row))
        if file is None:
            return _Written(None)
        file.close()
        return _Written(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        fs, folder = _file_system(self.path)
        fs.create_dir(folder, recursive=True)
        names = [m.path.rpartition("/")[2] for m in messages if m is not None and m.path]
        with fs.open_output_stream(f"{folder}/{COMMITTED}{self.job}", compression=None) as file:
            file.write("\n".join(names).encode())

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        fs, _ = _file_system(self.path)
        for m in messages:
            if m is not None and m.path:
                fs.delete_file(m.path)


class WarcDataSource(DataSource):
    """``format("warc")``; the option ``payloads=false`` leaves payloads out."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError('archives are only added to: use mode("append")')
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session and let Spark push filters into Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 0, id_column: str = "page_id",
                  url_column: str = "url", html_column: str = "html") -> None:
    """Write each page as a record named ``urn:page:<id>``, storing equal payloads once.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest id keeps
    the payload and the others become revisits of it.  A null payload counts as empty, a null url
    leaves the field out.  Pages of one id and payload are each written.

    Only ids and payload hashes take part in finding equal payloads.  Payloads then meet the list of
    revisits by id, so a payload shared by very many pages is spread over all tasks.
    """
    register(pages.sparkSession)
    payload = F.coalesce(F.encode(F.col(html_column), "utf-8"), F.lit(b""))
    source = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("target_uri"),
                          payload.alias("payload"))
    keys = stored(source.where(F.length("payload") >= least_bytes)
                  .select("id", F.sha2("payload", 256).alias("key")), "payload-keys")
    newest = stored(keys.groupBy("key").agg(F.max("id").alias("newest"), F.min("id").alias("oldest"))
                    .where("newest <> oldest").drop("oldest"), "payload-newest")
    revisits = keys.join(newest, "key").where("id <> newest").select("id", "key", "newest").distinct()
    name = F.lit("urn:page:")
    least = F.length("payload") >= least_bytes
    records = (source.withColumn("key", F.when(least, F.sha2("payload", 256)))
               .join(revisits, ["id", "key"], "left")
               .select(F.concat(name, F.coalesce(F.col("id").cast("string"), F.lit(""))).alias("record_id"),
                       "target_uri", F.concat(name, F.col("newest").cast("string")).alias("refers_to"),
                       "payload"))
    records.write.format("warc").mode("append").save(folder)


def archived_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` under the shared folder and list the records read back from there.

    One row per page: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``
    (response or revisit) and ``refers_to`` (the page whose payload a revisit repeats).
    """
    spark = pages.sparkSession
    folder = new_run_dir(spark, "warc")
    archive_pages(pages, folder, least_bytes)
    number = "try_cast(substring({}, 10) as long)"
    return (spark.read.format("warc").load(folder)
            .where(F.col("record_type").isin("response", "revisit"))
            .select(F.expr(number.format("record_id")).alias("page_id"), "payload_bytes", "payload_digest",
                    "record_type", F.expr(number.format("refers_to")).alias("refers_to")))
