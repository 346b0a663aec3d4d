"""WARC archives: a writer with revisit records and a salvage reader.

The reader never gives up on an archive. When a record fails its checks it
searches ahead for the next gzip member or version line that starts a valid
record, carries on from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrflow.llm.tables import kept, read_table, scratch_root

VERSION = b"WARC/1.1\r\n"
STARTS = (b"\x1f\x8b\x08", b"WARC/1.")
HEADER_BYTES = 1 << 16


def located(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path and the path's name there; a path without a scheme is a local one."""
    return pafs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def pack_record(page_id: int | None, uri: str | None, payload: bytes, digest: str, first: int | None) -> bytes:
    """One gzip member holding a response, or a revisit of `first` that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if first is None else b"")
    head = [f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Target-URI: {' '.join((uri or '').split())}", f"WARC-Payload-Digest: sha1:{digest}",
            f"WARC-Block-Digest: sha1:{sha1_base32(block)}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if first is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{first}>"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(VERSION + "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


@dataclass
class Record:
    """A checked record, or a gap (type 'gap', with the reason in `headers`)."""

    offset: int
    length: int
    type: str
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""


class _Bytes:
    """Random access to an archive through one moving buffer, so memory doesn't grow with its size."""

    def __init__(self, source, step: int = 1 << 20) -> None:
        self.source, self.size, self.step, self.at, self.buffer = source, source.size(), step, 0, b""

    def get(self, start: int, length: int) -> bytes:
        if start < self.at or start + length > self.at + len(self.buffer):
            self.source.seek(start)
            self.at, self.buffer = start, self.source.read(max(length, self.step))
        return self.buffer[start - self.at:start - self.at + length]

    def find_start(self, start: int) -> int:
        """The next place where a member or version line could start; the archive's size if there is none."""
        while start < self.size:
            chunk = self.get(start, min(self.step, self.size - start))
            found = [i for i in (chunk.find(s) for s in STARTS) if i >= 0]
            if found:
                return start + min(found)
            start += max(1, len(chunk) - 6)
            if self.size - start <= 6:
                break
        return self.size


def _parse(data: bytes) -> tuple[dict[str, str], int, int]:
    """Headers, and where the block starts and ends; raises ValueError with the failed check."""
    if not data.startswith(b"WARC/1."):
        raise ValueError("no version line")
    end = data.find(b"\r\n\r\n")
    if end < 0:
        raise ValueError("header without end")
    lines = data[:end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = [(k.strip().lower(), v.strip()) for k, _, v in (x.partition(":") for x in lines)]
    headers = dict(fields)
    if any(sum(k == name for k, _ in fields) > 1 for name in ("warc-type", "warc-record-id", "content-length")):
        raise ValueError("header runs into the next record")
    if not headers.get("content-length", "").isdigit() or "warc-type" not in headers:
        raise ValueError("required header missing")
    return headers, end + 4, end + 4 + int(headers["content-length"])


def _header(data: _Bytes, at: int) -> bytes:
    """An unpacked record's bytes up to its header's end at least, however long the header is.

    The search also ends at the next version line, so a damaged header doesn't reach over later records.
    """
    size = HEADER_BYTES
    while True:
        found = data.get(at, min(size, data.size - at))
        if not found.startswith(STARTS[1]) or b"\r\n\r\n" in found or b"\nWARC/1." in found or at + size >= data.size:
            return found
        size *= 4


def _checked(headers: dict[str, str], block: bytes, tail: bytes) -> bytes:
    if tail != b"\r\n\r\n":
        raise ValueError("record end missing")
    said = headers.get("warc-block-digest", "")
    if said.startswith("sha1:") and said[5:] != sha1_base32(block):
        raise ValueError("block digest differs")
    return block


def _read_at(data: _Bytes, at: int) -> Record:
    if data.get(at, 3) == STARTS[0]:
        unpacker, parts, pos = zlib.decompressobj(31), [], at
        while not unpacker.eof:
            chunk = data.get(pos, min(data.step, data.size - pos))
            if not chunk:
                raise ValueError("member cut off")
            try:
                parts.append(unpacker.decompress(chunk))
            except zlib.error as e:
                raise ValueError("member damaged") from e
            if pos == at and parts[0] and not parts[0].startswith(b"WARC/1."[:len(parts[0])]):
                raise ValueError("no version line")
            pos += len(chunk) - len(unpacker.unused_data)
        whole = b"".join(parts)
        headers, start, end = _parse(whole)
        return Record(at, pos - at, headers["warc-type"], headers, _checked(headers, whole[start:end], whole[end:]))
    headers, start, end = _parse(_header(data, at))
    if at + end + 4 > data.size:
        raise ValueError("record cut off")
    whole = data.get(at + start, end - start + 4)
    return Record(at, end + 4, headers["warc-type"], headers, _checked(headers, whole[:-4], whole[-4:]))


def salvage(source) -> Iterator[Record]:
    """Every valid record of a seekable archive, and a gap for each stretch of bytes between them."""
    data = _Bytes(source)
    at, gap, reason = 0, None, ""
    while at < data.size:
        try:
            record = _read_at(data, at)
        except ValueError as e:
            if gap is None:
                gap, reason = at, str(e)
            at = data.find_start(at + 1)
            continue
        if gap is not None:
            yield Record(gap, at - gap, "gap", {"reason": reason})
            gap = None
        yield record
        at += record.length
    if gap is not None:
        yield Record(gap, data.size - gap, "gap", {"reason": reason})


def write_archives(pages: DataFrame, folder: str, min_dedup_bytes: int = 0, archive_bytes: int = 128 << 20) -> DataFrame:
    """Writes a record per row of pages(page_id, url, html) and returns the archives' paths and record counts.

    Of rows with equal payloads of at least `min_dedup_bytes`, that with the
    smallest page_id becomes a response and the others revisit it; repeated rows
    of that page_id are responses too. A NULL html is an empty payload. A NULL
    page_id never comes first unless its group has no other.

    Each task attempt writes files of its own name, and the caller reads only
    the archives in the returned rows, so a repeated attempt adds nothing twice.
    The rows must be stored before they are used.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", body.alias("payload"), F.sha1(body).alias("digest"))
    repeated = (rows.where(F.octet_length("payload") >= min_dedup_bytes).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 AND first IS NOT NULL").drop("n"))
    joined = rows.join(repeated, "digest", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = located(folder)
        store.create_dir(base, recursive=True)
        out, path, n, size = None, "", 0, 0
        done: list[tuple[str, int]] = []
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, n, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    path, out = f"{folder}/{name}", store.open_output_stream(f"{base}/{name}", compression=None)
                first = row["first"] if row["first"] != row["page_id"] else None
                digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                record = pack_record(row["page_id"], row["url"], row["payload"], digest, first)
                out.write(record)
                n, size = n + 1, size + len(record)
                if size >= archive_bytes:
                    out.close()
                    out = None
                    done.append((path, n))
        if out is not None:
            out.close()
            done.append((path, n))
        yield pa.RecordBatch.from_pydict({"archive": [d[0] for d in done], "records": [d[1] for d in done]},
                                         pa.schema([("archive", pa.string()), ("records", pa.int64())]))

    return joined.mapInArrow(write, "archive string, records long")


RECORD_SCHEMA = ("archive string, offset long, length long, record_type string, page_id long, uri string, "
                 "payload binary, payload_bytes long, payload_digest string, refers_to long, gap_reason string")


def read_archives(archives: DataFrame) -> DataFrame:
    """Reads the archives named in column `archive`, one task per archive.

    Gives a row per record and a row of record_type 'gap' per quarantined stretch
    of bytes, with its offset, length and reason. A revisit has no payload of its
    own; payload_bytes is the full payload's length all the same.
    """
    schema = pa.schema([
        ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_type", pa.string()),
        ("page_id", pa.int64()), ("uri", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("gap_reason", pa.string())])

    def number(header: str | None) -> int | None:
        tail = (header or "").strip("<>").rpartition(":")[2]
        return int(tail) if tail.lstrip("-").isdigit() else None

    def row(path: str, r: Record) -> dict:
        h = r.headers
        if r.type == "gap":
            return {"archive": path, "offset": r.offset, "length": r.length, "record_type": "gap", "gap_reason": h["reason"]}
        http, _, payload = r.block.partition(b"\r\n\r\n")
        said = [x.split(b":")[1] for x in http.lower().split(b"\r\n") if x.startswith(b"content-length:")]
        return {"archive": path, "offset": r.offset, "length": r.length, "record_type": r.type,
                "page_id": number(h.get("warc-record-id")), "uri": h.get("warc-target-uri"),
                "payload": payload if r.type != "revisit" else None, "payload_bytes": int(said[0]) if said else len(payload),
                "payload_digest": h.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                "refers_to": number(h.get("warc-refers-to"))}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = located(path)
                rows, size = [], 0
                with store.open_input_file(name) as source:
                    for r in salvage(source):
                        rows.append(row(path, r))
                        size += len(r.block) + 200
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("archive").repartition(max(1, archives.count()), "archive").mapInArrow(read, RECORD_SCHEMA)


def undamaged(records: DataFrame) -> DataFrame:
    """The records of archives that must be whole: a gap among them is an error that names its archive and reason."""
    gap = F.concat(F.lit("damaged archive "), "archive", F.lit(": "), "gap_reason")
    return records.where(F.when(F.col("record_type") == "gap", F.raise_error(gap).cast("boolean")).otherwise(True))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives every row of `pages`, reads the archives back and lists their records."""
    folder = scratch_root(spark, "warc-archives")
    archives = kept(spark, write_archives(read_table(spark, root, "pages"), folder), "warc-manifest")
    return undamaged(read_archives(archives)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "archive", "offset", "length")
