"""Web archives: write pages as WARC files, and read such files in parallel byte ranges.

Every record is a gzip member of its own. A reading task scans its byte range for the start of a gzip
member, takes a candidate as a record only if it decodes to a WARC header, and owns the records that
start inside its range; it reads past the end of the range to finish the last one. So one large
archive is read by many tasks, without an index.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwatch.llm.part_files import create_part, open_part, spread

#: Payloads from this size on are stored once; later copies refer to the first.
SHARED_BYTES = 100
RANGE_BYTES = 8 << 20
READ_BYTES = 1 << 16
#: Records are handed to Spark together until they hold so many bytes.
BATCH_BYTES = 4 << 20

_MAGIC = b"\x1f\x8b\x08"
_RECORDS = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def _record(page: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One compressed record. A revisit has the HTTP header of the first copy, but not its body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {quote(url, safe=''':/?#[]@!$&'()*+,;=%''')}"] if url else []),
        *([f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if refers_to is not None else []),
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    pack = zlib.compressobj(4, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write one record for each row into WARC files under ``folder``; returns ``path, bytes`` of the files.

    Of equal payloads of at least SHARED_BYTES, the one with the smallest id is a response and the
    others are revisits that refer to it. A null payload is empty. A row without an id, or a repeat of
    the row with the smallest id, is a response. Other columns are not written. The returned table is
    stored beside the files, so reading it writes nothing again.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    narrow = rows.filter((F.length("payload") >= SHARED_BYTES) & F.col("id").isNotNull()).select("id", "digest")
    first = narrow.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    revisits = narrow.join(first, "digest").filter("id <> refers_to").select("id", "digest", "refers_to").distinct()
    records = rows.join(revisits, ["id", "digest"], "left").select(
        F.col("id").cast("string"), "url", "payload", "digest", F.col("refers_to").cast("string"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = None, 0
        for batch in batches:
            for i in range(len(batch)):
                if out is None:
                    path, out = create_part(folder, ".warc.gz")
                page, url, data, digest, refers_to = (column[i].as_py() for column in batch.columns)
                record = _record(page, url, data, digest, refers_to, date)
                out.write(record)
                size += len(record)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size]})

    listing = f"{folder}/_files"
    records.mapInArrow(write, "path string, bytes long").write.parquet(listing)
    return pages.sparkSession.read.parquet(listing)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _member(file: pa.NativeFile, start: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at ``start`` and the place after it; None if it is no record."""
    file.seek(start)
    unpack, parts, read, size = zlib.decompressobj(31), [], 0, 0
    while not unpack.eof:
        data = file.read(READ_BYTES)
        if not data:
            return None
        read += len(data)
        try:
            parts.append(unpack.decompress(data))
        except zlib.error:
            return None
        size += len(parts[-1])
        if size >= 7 and not (parts[0][:7] or b"".join(parts)[:7]).startswith(b"WARC/"):
            return None
    content = b"".join(parts)
    return (content, start + read - len(unpack.unused_data)) if content.startswith(b"WARC/") else None


def _owned(file: pa.NativeFile, start: int, stop: int) -> Iterator[bytes]:
    """Contents of the records that start in [start, stop)."""
    at = start
    while at < stop:
        file.seek(at)
        window = file.read(min(READ_BYTES, stop - at) + len(_MAGIC) - 1)
        place = window.find(_MAGIC)
        if place < 0:
            at += max(1, len(window) - len(_MAGIC) + 1)
            continue
        if at + place >= stop:
            return
        found = _member(file, at + place)
        if found:
            yield found[0]
        at = found[1] if found else at + place + 1


def _parsed(content: bytes) -> tuple | None:
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[: int(fields.get("content-length") or 0)]

    def name(key: str) -> str | None:
        found = re.fullmatch(r"<urn:page:(.+)>", fields.get(key, ""))
        return found and found[1]

    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields.get("warc-type") == "revisit"
    size = int(_fields(http).get("content-length") or 0) if revisit else len(payload)
    return (name("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"), name("warc-refers-to"), size,
            fields.get("warc-payload-digest", "").removeprefix("sha256:") or None, None if revisit else payload)


def read_archives(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of WARC files, given as ``path, bytes``.

    Returns ``record_id, record_type, target_uri, refers_to, payload_bytes, payload_digest, payload``.
    A revisit has no payload of its own: its size and digest are those of the record it refers to.
    """
    names = _RECORDS.replace(",", "").split()[::2]
    ranges = files.select("path", "bytes", F.explode(F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes))).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                held, size = [], 0
                with open_part(row["path"]) as file:
                    for content in _owned(file, row["start"], min(row["start"] + range_bytes, row["bytes"])):
                        held.append(_parsed(content))
                        size += len(content)
                        if size >= BATCH_BYTES:
                            yield _batch(held)
                            held, size = [], 0
                if held:
                    yield _batch(held)

    def _batch(records: list[tuple]) -> pa.RecordBatch:
        types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        columns = zip(*records, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, types.get(n, pa.string())) for n, c in zip(names, columns, strict=True)], names=names)

    return spread(ranges).mapInArrow(read, _RECORDS)
