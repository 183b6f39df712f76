"""WARC archives: parallel writing with revisit records, and a sequential reader.

Each task writes its rows to archive files of its own in a shared folder, one
gzip member per record, and returns one manifest row per file. Only files in
the stored manifest count, so files of failed or repeated attempts
are never read. The reader goes through a file once, member by member,
with incremental decompression: it holds a chunk of a record at a time unless
payloads are asked for, and checks each record's length and digest.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, run_folder, ship_package

CHUNK = 1 << 18
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "path string, records bigint, bytes bigint"
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, payload_bytes bigint, "
           "payload_digest string, payload binary, problem string")


def record(record_id: str, uri: str | None, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """One record: the page as an HTTP response, or for a revisit the response's head alone."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to else head + payload
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date),
              ("WARC-Target-URI", uri and "".join(uri.split())), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("WARC-Refers-To", refers_to and f"<{refers_to}>"), ("WARC-Profile", refers_to and REVISIT_PROFILE),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    named = "".join(f"{k}: {v}\r\n" for k, v in fields if v)
    return f"WARC/1.1\r\n{named}\r\n".encode() + block + b"\r\n\r\n"


def gzip_member(data: bytes, level: int = 4) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def with_originals(pages: DataFrame, id_col: str, payload_col: str, least_bytes: int = 0) -> DataFrame:
    """Add ``original``: for all but the largest id of equal payloads, that largest id; else null.

    Only digests and ids are shuffled to find repeated payloads. Payloads
    shorter than ``least_bytes`` are never linked. Rows that share the largest id
    are all originals, and so are rows without an id in a group that has none.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    digest = F.sha1(payload)
    repeated = (pages.filter(F.octet_length(payload) >= least_bytes).groupBy(digest.alias("_digest"))
                .agg(F.max(id_col).alias("_largest"), F.count(F.lit(1)).alias("_n")).filter("_n > 1 and _largest is not null"))
    repeated = materialize(repeated.drop("_n"), "repeated-payloads")  # stored, so that Spark knows its size
    other = F.col("_largest") != F.coalesce(F.col(id_col), F.col("_largest") - 1)
    return (pages.withColumn("_digest", digest).join(repeated, "_digest", "left")
            .withColumn("original", F.when(other, F.col("_largest"))).drop("_digest", "_largest"))


def write_archives(pages: DataFrame, id_col: str, uri_col: str, payload_col: str, folder: str | None = None,
                   date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0, file_bytes: int = 1 << 30) -> DataFrame:
    """Write one record per row into ``folder`` and return the stored manifest (path, records, bytes).

    A null payload is an empty one. Of records with equal payloads one is
    a response, the others revisit it. A file is closed once it reaches ``file_bytes``.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = folder or run_folder(spark, "warc")
    name = lambda value: F.concat(F.lit("urn:page:"), value.cast("string"))
    rows = with_originals(pages, id_col, payload_col, least_bytes).select(
        F.coalesce(name(F.col(id_col)), F.lit("urn:page:")).alias("id"), F.col(uri_col).alias("uri"),
        F.col(payload_col).alias("payload"), name(F.col("original")).alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        store.create_dir(base, recursive=True)
        out, done = None, []
        for batch in batches:
            for values in zip(*batch.columns):
                page, uri, payload, original = (v.as_py() for v in values)
                if out is None:
                    path, count, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{base}/{path}", compression=None)
                member = gzip_member(record(page, uri, date, (payload or "").encode("utf-8", "surrogatepass"), original))
                out.write(member)
                count, size = count + 1, size + len(member)
                if size >= file_bytes:
                    out.close()
                    done.append((path, count, size))
                    out = None
        if out is not None:
            out.close()
            done.append((path, count, size))
        if done:
            paths, counts, sizes = zip(*done)
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{p}" for p in paths]), pa.array(counts, pa.int64()),
                                              pa.array(sizes, pa.int64())], ["path", "records", "bytes"])

    return materialize(rows.mapInArrow(write, MANIFEST), "warc-manifest")


class _Member:
    """The decompressed bytes of one gzip member, read on demand."""

    def __init__(self, stream, rest: bytes):
        self.stream, self.rest, self.ready = stream, rest, b""
        self.unpack = zlib.decompressobj(31)

    def more(self) -> bool:
        """Decompress up to a chunk; False at the member's end."""
        while not self.unpack.eof:
            data = self.unpack.unconsumed_tail or self.rest or self.stream.read(CHUNK)
            self.rest = b""
            if not data:
                raise EOFError("the file ends within a record")
            got = self.unpack.decompress(data, CHUNK)
            if got:
                self.ready += got
                return True
        self.rest = self.unpack.unused_data or self.rest
        return False

    def until(self, mark: bytes, most: int = 1 << 20) -> bytes:
        """The bytes before ``mark``, which is skipped."""
        while (at := self.ready.find(mark)) < 0:
            if len(self.ready) > most or not self.more():
                raise ValueError("a record's head has no end")
        found, self.ready = self.ready[:at], self.ready[at + len(mark):]
        return found

    def chunks(self, size: int) -> Iterator[bytes]:
        """Exactly ``size`` bytes, in pieces."""
        while size:
            if not self.ready and not self.more():
                raise ValueError("a record is shorter than its length says")
            piece, self.ready = self.ready[:size], self.ready[size:]
            size -= len(piece)
            yield piece

    def finish(self) -> bytes:
        """Read to the member's end; the first of the bytes that were left over."""
        while self.more():
            self.ready = self.ready[:8]
        return self.ready


def _fields(head: bytes) -> dict[str, str]:
    lines = (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in lines}


def read_records(stream, keep_payload: bool = False) -> Iterator[dict]:
    """The records of one archive in order.

    ``problem`` says what is wrong with a record and is null if all is well.
    Reading goes on with the next gzip member after a record with a wrong head or length. After a
    broken member nothing more can be located, so that record is the last.
    """
    rest = b""
    while rest := rest or stream.read(CHUNK):
        row = dict.fromkeys(("record_id", "record_type", "target_uri", "refers_to", "payload_bytes", "payload_digest", "payload", "problem"))
        try:
            member = _Member(stream, rest)
            try:
                head = _fields(member.until(b"\r\n\r\n"))
                row |= {"record_id": head.get("warc-record-id", "").strip("<>"), "record_type": head.get("warc-type"),
                        "target_uri": head.get("warc-target-uri"), "refers_to": head.get("warc-refers-to", "").strip("<>") or None,
                        "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None}
                _read_block(member, int(head["content-length"]), head, row, keep_payload)
            except (KeyError, ValueError) as error:
                row["problem"] = str(error)
            if member.finish() != b"\r\n\r\n":
                row["problem"] = row["problem"] or "a record is longer than its length says"
            rest = member.rest
            yield row
        except (EOFError, zlib.error) as error:
            yield row | {"problem": str(error)}
            return


def _read_block(member: _Member, size: int, head: dict, row: dict, keep_payload: bool) -> None:
    """Read a record's block; of an HTTP response, the payload is what follows its head."""
    if head.get("content-type", "").startswith("application/http"):
        http = member.until(b"\r\n\r\n")
        size -= len(http) + 4
        row["payload_bytes"] = int(_fields(http).get("content-length", size))
    else:
        row["payload_bytes"] = size
    if row["record_type"] == "revisit":
        for _ in member.chunks(size):
            pass
        return
    digest, kept, length = hashlib.sha1(), [], 0
    for piece in member.chunks(size):
        digest.update(piece)
        length += len(piece)
        if keep_payload:
            kept.append(piece)
    found = base64.b32encode(digest.digest()).decode()
    if length != row["payload_bytes"] or row["payload_digest"] not in (None, found):
        row["problem"] = "the payload doesn't match its digest or length"
    row |= {"payload_bytes": length, "payload_digest": found, "payload": b"".join(kept) if keep_payload else None}


def read_archives(spark: SparkSession, manifest: DataFrame, keep_payload: bool = False) -> DataFrame:
    """The records of all files in ``manifest`` (column ``path``), one task per file."""
    ship_package(spark)
    schema = pa.schema([(f.split()[0], {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[f.split()[1]])
                        for f in RECORDS.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, at = fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)
                with store.open_input_stream(at, compression=None) as stream:
                    rows, size = [], 0
                    for row in read_records(stream, keep_payload):
                        rows.append(row)
                        size += 1 + len(row["payload"] or b"") // 4096
                        if size >= 4096:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    paths = manifest.select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(read, RECORDS)
