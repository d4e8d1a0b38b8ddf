"""Web archives (WARC) as a Spark data source.

    register(spark)
    records.write.format("warc").mode("append").save("hdfs:///archives/june")
    spark.read.format("warc").option("record_type", "response").load("hdfs:///archives/june")

A folder, or a single file, of any .warc and .warc.gz archives can be read.  Every record
written here is a gzip member of its own that states its compressed length, so a
reader that has seen the headers can jump over a payload without unpacking it.  Other
archives are read from front to back.
The options record_type, record_id, target_uri, refers_to and payload_digest choose
records by their headers; those that differ stay packed.  They are options because
Spark keeps filters that it passes to a Python source with the loaded table, so a
second use of the table without them would lose rows.  where() works as on any table,
after reading.  The option payload=false leaves all payloads packed.

payload is the body of a response as it was stored, and the whole block of records other
than responses and revisits.

A task writes one file.  A manifest that is written when all tasks are done names them.
In a folder with manifests, files written here that none of them names are not read: a
failed or repeated task leaves no records behind.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage)

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string,"
          " payload_bytes bigint, payload binary")
FILTERED = ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")
ROWS = 1000
#: Length of a gzip header with the extra field "sl": the lengths of the packed and the plain record.
GZIP_HEAD = 24
#: Names that tasks give to their files.
OWN_NAME = re.compile(r"records-[0-9a-f]{32}\.warc\.gz")
HTTP_LENGTH = re.compile(rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE)


def register(spark: SparkSession) -> None:
    """Makes the format known to a session."""
    spark.dataSource.register(WarcSource)


class WarcFile(InputPartition):
    """An archive, by its path in the file system of the folder."""

    def __init__(self, path: str):
        self.path = path


class Written(WriterCommitMessage):
    def __init__(self, name: str | None):
        self.name = name


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        wanted = {name: self.options[name] for name in FILTERED if name in self.options}
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false", wanted)

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        if overwrite:
            raise ValueError("archives are only added to; use mode('append')")
        return WarcWriter(self.options["path"])


class WarcReader(DataSourceReader):
    """Plans one partition for each archive of a folder."""

    def __init__(self, path: str, payload: bool, wanted: dict[str, str]):
        self.path, self.payload, self.wanted = path.rstrip("/"), payload, wanted

    def partitions(self) -> list[WarcFile]:
        files, folder = _open(self.path)
        if files.get_file_info(folder).type == fs.FileType.File:
            return [WarcFile(folder)]
        found = files.get_file_info(fs.FileSelector(folder, recursive=True))
        named, finished = set(), False
        for info in found:
            if info.base_name.endswith(".manifest"):
                finished = True
                with files.open_input_stream(info.path) as file:
                    named.update(json.loads(file.read()))
        archives = [i for i in found if i.type == fs.FileType.File and i.base_name.endswith((".warc", ".warc.gz"))]
        return [WarcFile(i.path) for i in sorted(archives, key=lambda i: i.path)
                if not finished or i.base_name in named or not OWN_NAME.fullmatch(i.base_name)]

    def read(self, partition: WarcFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # Spark's only partition of a folder without archives
            return
        files = _open(self.path)[0]
        rows: list[tuple] = []
        for headers, block in read_records(files, partition.path, self._wants if self.wanted else None, self.payload):
            row = _row(headers, block, self.payload)
            if all(row[FIELDS.index(k)] == v for k, v in self.wanted.items()):
                rows.append(row)
            if len(rows) == ROWS:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    def _wants(self, headers: dict[str, str]) -> bool:
        return all(_named(headers, k) == v for k, v in self.wanted.items())


FIELDS = [part.split()[0] for part in SCHEMA.split(",")]
HEADER_OF = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
             "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}


def _named(headers: dict[str, str], field: str) -> str | None:
    value = headers.get(HEADER_OF[field])
    if value is not None and field in ("record_id", "refers_to", "target_uri"):
        return value.strip("<>")
    return value


def _row(headers: dict[str, str], block: bytes, payload: bool) -> tuple:
    kind, size, body = headers.get("warc-type"), int(headers["content-length"]), block
    if kind in ("response", "revisit") and headers.get("content-type", "").lower().startswith("application/http"):
        http, end, body = block.partition(b"\r\n\r\n")
        size -= len(http) + len(end)
        if kind == "revisit":  # the payload is elsewhere; its length may be stated
            stated = HTTP_LENGTH.search(http)
            size = int(stated[1]) if stated else None
    return (*(_named(headers, f) for f in FILTERED), size, body if payload and kind != "revisit" else None)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], FIELDS)


def _headers(text: bytes) -> dict[str, str]:
    """A record's named fields, by name in lower case."""
    lines = re.sub(r"\r?\n[ \t]+", " ", text.decode(errors="replace")).splitlines()  # a field may go on in the next line
    fields = (line.partition(":") for line in lines[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def read_records(files: fs.FileSystem, name: str, wants=None,
                 payload: bool = True) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record; of a record that wants(headers) refuses, only the headers are kept.

    Without payload, a block may end after its own headers.
    """
    with files.open_input_file(name) as file:
        end, at = file.size(), 0
        while at < end:
            file.seek(at)
            head = file.read(min(4096, end - at))
            if head[:4] != b"\x1f\x8b\x08\x04" or head[10:16] != b"\x0c\x00sl\x08\x00":
                file.seek(at)
                yield from _records_in_order(file, head[:2] == b"\x1f\x8b", name, wants)
                return
            packed, _ = struct.unpack("<II", head[16:GZIP_HEAD])
            unpack = zlib.decompressobj(-15)
            plain = unpack.decompress(head[GZIP_HEAD:packed])
            while b"\r\n\r\n" not in plain and file.tell() < at + packed:
                plain += unpack.decompress(file.read(min(4096, at + packed - file.tell())))
            text, _, block = plain.partition(b"\r\n\r\n")
            headers = _headers(text)
            if wants is None or wants(headers):
                while file.tell() < at + packed and (payload or b"\r\n\r\n" not in block):
                    block += unpack.decompress(file.read(min(1 << 20, at + packed - file.tell())))
                yield headers, block[:int(headers["content-length"])]
            at += packed


def _records_in_order(file: pa.NativeFile, packed: bool, name: str, wants) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records from here to the end of a plain archive, or of one in any number of gzip members."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=file) if packed else file, 1 << 20)
    while line := stream.readline():
        if not line.strip():  # empty lines end a record
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name} holds something other than WARC records")
        text = [line]
        while (line := stream.readline()).strip():
            text.append(line)
        headers = _headers(b"".join(text))
        left = int(headers["content-length"])
        if wants is None or wants(headers):
            block = stream.read(left)
            left -= len(block)
            if not left:
                yield headers, block
        else:
            while left and (skipped := len(stream.read(min(left, 1 << 20)))):
                left -= skipped
        if left:
            raise EOFError(f"{name} ends within a record")


def record_bytes(row) -> bytes:
    """One packed record of a row with the columns of SCHEMA."""
    http = row["record_type"] in ("response", "revisit")
    block = bytes(row["payload"] or b"") if row["record_type"] != "revisit" else b""
    if http:
        block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                 f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode() + block
    headers = {"WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id']}>",
               "WARC-Target-URI": row["target_uri"] and quote(row["target_uri"], safe=";/?:@&=+$,#%!*'()~[]"),
               "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": row["payload_digest"],
               "WARC-Refers-To": row["refers_to"] and f"<{row['refers_to']}>",
               "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
               if row["record_type"] == "revisit" else None,
               "Content-Type": "application/http; msgtype=response" if http else "application/octet-stream",
               "Content-Length": str(len(block))}
    text = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    plain = b"WARC/1.1\r\n" + text.encode() + b"\r\n" + block + b"\r\n\r\n"
    pack = zlib.compressobj(3, zlib.DEFLATED, -15)
    body = pack.compress(plain) + pack.flush()
    size = GZIP_HEAD + len(body) + 8
    head = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H", 12) + b"sl" + struct.pack("<HII", 8, size, len(plain))
    return head + body + struct.pack("<II", zlib.crc32(plain), len(plain) & 0xFFFFFFFF)


class WarcWriter(DataSourceWriter):
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, iterator) -> Written:
        files, folder = _open(self.path)
        files.create_dir(folder, recursive=True)
        name, out = f"records-{uuid.uuid4().hex}.warc.gz", None
        for row in iterator:
            out = out or files.open_output_stream(f"{folder}/{name}", compression=None)
            out.write(record_bytes(row))
        if out:
            out.close()
        return Written(name if out else None)

    def commit(self, messages) -> None:
        files, folder = _open(self.path)
        files.create_dir(folder, recursive=True)
        manifest = f"{folder}/{uuid.uuid4().hex}"
        with files.open_output_stream(manifest) as file:
            file.write(json.dumps([m.name for m in messages if m and m.name]).encode())
        files.move(manifest, f"{manifest}.manifest")  # readers never see half a list

    def abort(self, messages) -> None:
        files, folder = _open(self.path)
        for message in messages:
            if message and message.name:
                files.delete_file(f"{folder}/{message.name}")


def archive_records(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
                    least_bytes: int = 1000) -> DataFrame:
    """The records (columns of SCHEMA) of a table of pages, equal payloads stored once.

    Of pages with equal payloads of at least least_bytes, the one with the largest key
    is a response; the others are revisits that refer to it.  A NULL html is an empty
    payload, a NULL url leaves out the target.  Keys should be unique.
    """
    payload = F.coalesce(html, F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("target_uri"), payload.alias("payload")).withColumns(
        {"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("bigint")})
    kept = rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(
        F.max("key").alias("first"), F.count("*").alias("n")).where("n > 1").select(F.col("digest").alias("again"), "first")
    joined = rows.join(kept, F.col("digest") == F.col("again"), "left")
    revisit = F.col("first").isNotNull() & (F.col("first") != F.col("key"))
    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    return joined.select(
        name("key").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(revisit, name("first")).alias("refers_to"), F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.col("size").alias("payload_bytes"), F.when(~revisit, F.col("payload")).alias("payload"))
