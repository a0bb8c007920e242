"""Web archives (WARC 1.1) as a Spark source and sink, and pages stored without repeated payloads.

`spark.dataSource.register(WarcSource)` makes the format `warc` known to a
session.  Every record is a gzip member of its own.  The reader goes through an
archive from start to end: it inflates a member piece by piece, takes as many
bytes as the record's header announces, and computes the digests on the way, so
a task holds one payload at most, and none when payloads are not asked for.

Archives lie in a folder that all workers reach: a mounted path, or an address
that pyarrow's file systems know.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from tidemark.session import read_table, store, work_dir

COLUMNS = {
    "record_id": "string", "record_type": "string", "target_uri": "string", "captured_at": "timestamp", "refers_to": "string",
    "payload_digest": "string", "payload_bytes": "bigint", "digest_ok": "boolean", "payload": "binary",
}
PIECE = 1 << 20
BATCH_BYTES = 8 << 20
#: A record's own header and the HTTP header in its block are each at most this long.
MAX_HEADER = 1 << 20
SUFFIX = ".warc.gz"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "urn:page:"
#: A payload that more than one in so many repeated pages share is joined apart from the others.
LARGE_SHARE = 1000


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def header_text(value: str) -> str:
    """A value that keeps to its header line: white space and control characters as percent escapes."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def record_bytes(row: dict) -> bytes:
    """One WARC record; a revisit has the HTTP header of the page, but not its payload."""
    payload, revisit = row["payload"] or b"", row["record_type"] == "revisit"
    size = row["payload_bytes"] if revisit else len(payload)
    digest = row["payload_digest"] if revisit else base32_sha1(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + (b"" if revisit else payload)
    captured = row["captured_at"] or dt.datetime.now(dt.timezone.utc)
    fields = {
        "WARC-Type": row["record_type"], "WARC-Record-ID": f"<{header_text(row['record_id'] or uuid.uuid4().urn)}>",
        "WARC-Date": captured.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
        "WARC-Target-URI": row["target_uri"] and header_text(row["target_uri"]),
        "WARC-Profile": SAME_PAYLOAD if revisit else None, "WARC-Refers-To": row["refers_to"] and f"<{header_text(row['refers_to'])}>",
        "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


class Member:
    """The next gzip member of a file, inflated a piece at a time; `rest` is what was read of the file but not used."""

    def __init__(self, file, rest: bytes):
        self.file, self.rest, self.inflate, self.ready = file, rest, zlib.decompressobj(31), b""

    def more(self) -> bool:
        """Add a piece to `ready`; False at the member's end."""
        if self.inflate.eof:
            return False
        data = self.inflate.unconsumed_tail or self.rest or self.file.read(PIECE)
        if not data:
            raise ValueError("the archive ends inside a record")
        self.ready += self.inflate.decompress(data, PIECE)
        self.rest = self.inflate.unused_data
        return True

    def header(self, limit: int | None = None) -> tuple[str, dict[str, str], int]:
        """First line, fields and size of a header block of at most `limit` bytes."""
        limit = MAX_HEADER if limit is None else min(limit, MAX_HEADER)
        while (end := self.ready.find(b"\r\n\r\n", 0, limit)) < 0:
            if len(self.ready) >= limit or not self.more():
                raise ValueError("a header does not end")
        lines = self.ready[:end].decode("utf-8", "replace").split("\r\n")
        self.ready = self.ready[end + 4 :]
        return lines[0], {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}, end + 4

    def take(self, size: int) -> Iterator[bytes]:
        """Exactly `size` bytes, in pieces."""
        while size:
            if not self.ready and not self.more():
                raise ValueError("a record is shorter than its header says")
            piece, self.ready = self.ready[:size], self.ready[size:]
            size -= len(piece)
            yield piece


def digest_matches(stated: str | None, found) -> bool | None:
    """Whether a digest field agrees with a SHA-1; None where it is absent or of another kind."""
    kind, _, value = (stated or "").partition(":")
    return base64.b32encode(found.digest()).decode() == value.upper() if kind.lower() == "sha1" else None


def read_record(member: Member, with_payload: bool) -> dict:
    version, fields, _ = member.header()
    if not version.startswith("WARC/"):
        raise ValueError("a record does not start with its version")
    left, kind = int(fields["content-length"]), fields.get("warc-type")
    block, payload, kept = hashlib.sha1(), hashlib.sha1(), []
    http, size = {}, 0
    if fields.get("content-type", "").startswith("application/http") and left:
        while len(member.ready) < min(left, MAX_HEADER) and b"\r\n\r\n" not in member.ready[:left] and member.more():
            pass
        head = member.ready[: member.ready.find(b"\r\n\r\n", 0, left) + 4]
        _, http, used = member.header(left)
        block.update(head)
        left -= used
    for piece in member.take(left):
        block.update(piece)
        payload.update(piece)
        size += len(piece)
        if with_payload:
            kept.append(piece)
    if b"".join(member.take(4)) != b"\r\n\r\n" or member.ready or member.more() and member.ready:
        raise ValueError("a record is longer than its header says")
    revisit = kind == "revisit"
    checks = [digest_matches(fields.get("warc-block-digest"), block), None if revisit else digest_matches(fields.get("warc-payload-digest"), payload)]
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    return {
        "record_id": bare("warc-record-id"), "record_type": kind, "target_uri": bare("warc-target-uri"),
        "captured_at": dt.datetime.fromisoformat(fields["warc-date"]) if "warc-date" in fields else None, "refers_to": bare("warc-refers-to"),
        "payload_digest": fields.get("warc-payload-digest", "").rpartition(":")[2] or None,
        "payload_bytes": int(http.get("content-length", 0)) if revisit else size,
        "digest_ok": None if checks == [None, None] else False not in checks, "payload": b"".join(kept) if with_payload and not revisit else None,
    }


def read_archive(file, with_payload: bool = True) -> Iterator[dict]:
    """The records of an open archive, in order."""
    rest, number = b"", 0
    while rest or (rest := file.read(PIECE)):
        member, number = Member(file, rest), number + 1
        try:
            yield read_record(member, with_payload)
            while member.more():
                pass
        except (ValueError, KeyError, zlib.error) as e:
            raise ValueError(f"record {number}: {e}") from e
        rest = member.rest


@dataclass
class Archive(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcReader(DataSourceReader):
    """One task for each archive of the folder."""

    def __init__(self, path: str, columns: list[str], schema: pa.Schema):
        self.path, self.columns, self.schema = path, columns, schema

    def partitions(self) -> list[Archive]:
        files, root = fs.FileSystem.from_uri(self.path)
        found = files.get_file_info(fs.FileSelector(root))
        return [Archive(f.base_name) for f in sorted(found, key=lambda f: f.path) if f.base_name.endswith(SUFFIX) and f.base_name[0] not in "._"]

    def read(self, partition: Archive | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # an empty folder
            return
        files, root = fs.FileSystem.from_uri(self.path)
        with files.open_input_stream(f"{root}/{partition.path}", compression=None) as file:
            rows, size = [], 0
            try:
                for row in read_archive(file, "payload" in self.columns):
                    rows.append({c: row[c] for c in self.columns})
                    size += 500 + len(row["payload"] or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, self.schema)
                        rows, size = [], 0
            except ValueError as e:
                raise ValueError(f"{partition.path}, {e}") from e
            yield pa.RecordBatch.from_pylist(rows, self.schema)


class WarcWriter(DataSourceArrowWriter):
    """One archive for each task, under a hidden name until the whole write has succeeded."""

    def __init__(self, path: str):
        self.path, self.run = path, uuid.uuid4().hex[:12]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, root = fs.FileSystem.from_uri(self.path)
        files.create_dir(root, recursive=True)
        task = TaskContext.get()
        name = f"{self.run}-{task.partitionId():05d}-{task.taskAttemptId()}{SUFFIX}"
        with files.open_output_stream(f"{root}/_{name}", compression=None) as out:
            for batch in iterator:
                for i in range(batch.num_rows):
                    member = zlib.compressobj(wbits=31)
                    out.write(member.compress(record_bytes(batch.slice(i, 1).to_pylist()[0])) + member.flush())
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        files, root = fs.FileSystem.from_uri(self.path)
        for m in filter(None, messages):
            files.move(f"{root}/_{m.name}", f"{root}/{m.name}")

    def abort(self, messages: list[Written | None]) -> None:
        files, root = fs.FileSystem.from_uri(self.path)
        for m in filter(None, messages):
            files.delete_file(f"{root}/_{m.name}")


class WarcSource(DataSource):
    """Format `warc`: reads all archives of a folder, or adds archives to it.

    With the option `payload` set to false, reading leaves the payloads out.
    `digest_ok` tells whether a record's content agrees with its digests; it is
    null where a record has none.  A damaged archive fails the read with its
    name and the record's number.  Writing takes the columns that reading
    returns; `digest_ok` is ignored, and a missing record id or time is made up.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def columns(self) -> list[str]:
        return [c for c in COLUMNS if c != "payload" or self.options.get("payload", "true").lower() != "false"]

    def schema(self) -> str:
        return ", ".join(f"{c} {COLUMNS[c]}" for c in self.columns())

    def reader(self, schema) -> WarcReader:
        kinds = {"string": pa.string(), "timestamp": pa.timestamp("us", "UTC"), "bigint": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
        return WarcReader(self.options["path"], self.columns(), pa.schema([(c, kinds[COLUMNS[c]]) for c in self.columns()]))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder: use mode append")
        return WarcWriter(self.options["path"])


def sha1_text(payload: Column) -> Column:
    """SHA-1 of a text in upper-case base32: five hexadecimal digits at a time make four characters."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """WARC records of pages, in which each payload stands once.

    Of the pages with equal payloads of at least `least_bytes` bytes, the one
    with the smallest id is a response and the others are revisits of it.  A
    null payload is an empty one.  Repeated rows of the smallest id are all
    responses, and so are pages without an id, which nothing can refer to.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    known = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("target_uri"), payload.alias("text"),
        sha1_text(payload).alias("payload_digest"), F.octet_length(payload).cast("bigint").alias("payload_bytes"),
    )
    shared = known.where(F.col("id").isNotNull() & (F.col("payload_bytes") >= least_bytes)).groupBy("payload_digest")
    groups = store(shared.agg(F.min("id").alias("first"), F.count("*").alias("pages")).where("pages > 1"), "repeated_payloads")
    total = groups.agg(F.coalesce(F.sum("pages"), F.lit(0))).first()[0]
    is_large = F.col("pages") * LARGE_SHARE > total
    # Fewer than LARGE_SHARE rows.  Their pages match nothing in the second join, each under a key of its own.
    large = groups.where(is_large).select("payload_digest", F.col("first").alias("first_of_large"))
    marked = known.join(F.broadcast(large), "payload_digest", "left")
    own_key = F.concat_ws(" ", "payload_digest", F.monotonically_increasing_id().cast("string"))
    keyed = marked.withColumn("key", F.when(F.col("first_of_large").isNull(), F.col("payload_digest")).otherwise(own_key))
    joined = keyed.join(groups.where(~is_large).select(F.col("payload_digest").alias("key"), "first"), "key", "left")
    first = F.coalesce("first_of_large", "first")
    refers_to = F.when((first != F.col("id")) & (F.col("payload_bytes") >= least_bytes), F.concat(F.lit(PAGE_ID), first.cast("string")))
    return joined.withColumn("refers_to", refers_to).select(
        F.concat(F.lit(PAGE_ID), F.col("id").cast("string")).alias("record_id"),
        F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"), "target_uri",
        F.current_timestamp().alias("captured_at"), "refers_to", "payload_digest", "payload_bytes", F.lit(None).cast("boolean").alias("digest_ok"),
        F.when(F.col("refers_to").isNull(), F.col("text").cast("binary")).alias("payload"),
    )


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every page to archives, read them back, and tell for each page what its record holds."""
    spark.dataSource.register(WarcSource)
    folder = work_dir(spark, "archives")
    pages = read_table(spark, base_dir, "pages")
    page_records(pages).write.format("warc").mode("append").save(folder)
    records = spark.read.format("warc").option("payload", "false").load(folder)
    number = lambda c: F.substring(c, len(PAGE_ID) + 1, 100).cast(pages.schema["page_id"].dataType)
    return records.select(
        number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number(F.col("refers_to")).alias("refers_to"), "digest_ok",
    )
