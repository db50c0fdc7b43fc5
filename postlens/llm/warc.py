"""WARC archives as a Spark data source, for reading and writing.

Archives are gzip files with one member per record. The writer notes each
member's length in the gzip header (an extra field that other readers ignore), so
this reader can decode a record's headers, test the pushed-down predicates on
them, and jump over a payload that nobody asked for. Archives by other writers
read the same, only without the jump.

Register the source once per session with ``register(spark)``; then
``spark.read.format("warc").load(path)`` and ``df.write.format("warc").save(path)``
work on any file system that pyarrow can open.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload binary"
#: Column, WARC header and the marks around its value.
HEADERS = {
    "record_id": ("WARC-Record-ID", "<urn:record:", ">"),
    "record_type": ("WARC-Type", "", ""),
    "target_uri": ("WARC-Target-URI", "", ""),
    "refers_to": ("WARC-Refers-To", "<urn:record:", ">"),
    "payload_digest": ("WARC-Payload-Digest", "sha256:", ""),
}
#: What a revisit record says about the record that it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP = struct.Struct("<4sIBBHccHI")
_KEPT = "!#$&'()*+,/:;=?@[]-._~"


def encode_record(row) -> bytes:
    """One record as a gzip member that names its own length; null fields have no header."""
    payload = bytes(row["payload"] or b"")
    lines = ["WARC/1.1", "WARC-Date: 1970-01-01T00:00:00Z"]
    for column, (name, before, after) in HEADERS.items():
        if row[column] is not None:
            lines.append(f"{name}: {before}{quote(row[column], _KEPT)}{after}")
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
    lines += ["Content-Type: application/octet-stream", f"Content-Length: {len(payload)}", "", ""]
    record = "\r\n".join(lines).encode() + payload + b"\r\n\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    head = _GZIP.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 8, b"S", b"L", 4, _GZIP.size + len(body) + 8)
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _unmarked(value: str, before: str, after: str) -> str:
    """``value`` without this library's marks, or without the angle brackets of other writers' ids."""
    for first, last in ((before, after), ("<", ">") if after else ("", "")):
        if value.startswith(first) and value.endswith(last):
            return value[len(first) : len(value) - len(last)]
    return value


def parse_headers(head: bytes) -> dict[str, str | None]:
    """The columns that a record's headers hold; names count in any case."""
    pairs = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}
    row: dict[str, str | None] = {}
    for column, (name, before, after) in HEADERS.items():
        value = fields.get(name.lower())
        row[column] = None if value is None else unquote(_unmarked(value, before, after))
    return row


class Member:
    """One gzip member of an archive, unpacked piece by piece."""

    def __init__(self, file, ahead: bytes, name: str):
        self.file, self.ahead, self.name = file, ahead, name
        self.start, self.unpack = file.tell() - len(ahead), zlib.decompressobj(31)

    def pieces(self, size: int) -> Iterator[bytes]:
        """Up to ``size`` unpacked bytes at a time, until the member ends; an archive that is cut off is an error."""
        while not self.unpack.eof:
            packed = self.ahead or self.file.read(1 << 16)
            if not packed:
                raise ValueError(f"{self.name}: the archive ends inside the record at byte {self.start}")
            piece = self.unpack.decompress(packed, size)
            self.ahead = self.unpack.unused_data if self.unpack.eof else self.unpack.unconsumed_tail
            yield piece

    def head(self) -> tuple[bytes, bytes]:
        """The record's headers and what was unpacked beyond them."""
        text = b""
        for piece in self.pieces(1 << 12):
            text += piece
            if b"\r\n\r\n" in text:
                head, _, rest = text.partition(b"\r\n\r\n")
                return head, rest
        raise ValueError(f"{self.name}: the headers of the record at byte {self.start} have no end")

    def leave(self, length: int) -> bytes:
        """Jump to the end of the member, ``length`` bytes from its start; returns what is read beyond it."""
        beyond = self.file.tell() - self.start - length
        if beyond <= 0:
            self.file.seek(self.start + length)
        return self.ahead[-beyond:] if beyond > 0 else b""


def read_records(file, wanted, with_payload: bool, name: str = "archive") -> Iterator[tuple[dict, bytes | None]]:
    """Headers and payloads of the records whose headers pass ``wanted``; other payloads are not kept."""
    ahead = b""
    while ahead := ahead or file.read(1 << 16):
        if len(ahead) < _GZIP.size:
            ahead += file.read(_GZIP.size)
        length = _GZIP.unpack_from(ahead)[-1] if len(ahead) >= _GZIP.size and ahead[3] & 4 and ahead[12:14] == b"SL" else None
        member = Member(file, ahead, name)
        head, rest = member.head()
        row = parse_headers(head)
        keep = wanted(row)
        if length and not (keep and with_payload):
            ahead = member.leave(length)
        elif keep and with_payload:
            rest = b"".join([rest, *member.pieces(1 << 20)])
            ahead = member.ahead
        else:
            for _ in member.pieces(1 << 16):
                pass
            ahead = member.ahead
        if keep:
            yield row, rest[:-4] if with_payload else None


def _open_fs(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


@dataclass
class Archives(InputPartition):
    paths: tuple[str, ...]


@dataclass
class Written(WriterCommitMessage):
    name: str | None


class WarcReader(DataSourceReader):
    """Plans one partition per archive and tests equality filters on the headers."""

    def __init__(self, options: dict):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true") == "true"
        self.allowed: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, EqualTo | In) and f.attribute[0] in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.allowed[f.attribute[0]] = self.allowed.get(f.attribute[0], values) & values
            else:
                yield f

    def partitions(self) -> list[Archives]:
        system, path = _open_fs(self.path)
        files = system.get_file_info(fs.FileSelector(path, recursive=True))
        return [Archives((f.path,)) for f in files if f.path.endswith(".warc.gz")] or [Archives(())]

    def read(self, partition: Archives) -> Iterator[tuple]:
        system, _ = _open_fs(self.path)
        wanted = lambda row: all(row[c] in values for c, values in self.allowed.items())
        for path in partition.paths:
            with system.open_input_file(path) as file:
                for row, payload in read_records(file, wanted, self.with_payload, path):
                    yield (*(row[c] for c in HEADERS), payload)


class WarcWriter(DataSourceWriter):
    """One archive per task. Its final name appears only when the whole job commits."""

    def __init__(self, options: dict):
        self.path = options["path"].rstrip("/")

    def write(self, rows: Iterator) -> Written:
        system, path = _open_fs(self.path)
        name, first = uuid.uuid4().hex, next(rows, None)
        if first is None:
            return Written(None)
        system.create_dir(path)
        with system.open_output_stream(f"{path}/{name}.part", compression=None) as out:
            out.write(encode_record(first))
            for row in rows:
                out.write(encode_record(row))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        system, path = _open_fs(self.path)
        system.create_dir(path)
        for name in (m.name for m in messages if m and m.name):
            system.move(f"{path}/{name}.part", f"{path}/{name}.warc.gz")

    def abort(self, messages: list[Written | None]) -> None:
        system, path = _open_fs(self.path)
        for name in (m.name for m in messages if m and m.name):
            system.delete_file(f"{path}/{name}.part")


class WarcSource(DataSource):
    """``format("warc")``; option ``payload`` set to ``false`` leaves payloads undecoded and null."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session, with filter push-down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def capture_records(pages: DataFrame, min_bytes: int = 100, id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> DataFrame:
    """Pages as WARC records, with equal payloads stored once.

    Of pages with equal payloads of at least ``min_bytes``, the one with the
    smallest id is the ``response``; the others become ``revisit`` records without
    payload that refer to it. A null body is an empty payload. Rows that repeat
    the smallest id are responses too, and null ids never revisit others.
    """
    body = F.encode(F.coalesce(F.col(body_col), F.lit("")), "UTF-8")
    page_id, large = F.col(id_col), F.octet_length(body) >= min_bytes
    digest = F.sha2(body, 256)
    narrow = pages.where(large).select(page_id.alias("id"), digest.alias("same"))
    first = narrow.groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    known = pages.select(page_id.alias("id"), F.col(url_col).alias("target_uri"), body.alias("payload"), digest.alias("payload_digest"))
    joined = known.join(first, known.payload_digest == first.same, "left")
    revisit = F.coalesce(F.col("id") > F.col("first"), F.lit(False))
    return joined.select(
        F.col("id").cast("string").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.when(revisit, F.col("first").cast("string")).alias("refers_to"),
        "payload_digest",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
