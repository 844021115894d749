"""Legacy ARC archives converted to WARC files.

An ARC file starts with a version block that names the fields of its record header lines; version 1
has five fields and version 2 ten.  Each record is one header line and as many bytes as the line
declares.  The converter gives every record the WARC fields that ARC lacks: identifier, ISO 8601
date, type, digests and, for a payload stored before, a reference to the record that holds it.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Header fields after the address, by ARC version.
FIELDS = {1: ("ip", "date", "type", "length"), 2: ("ip", "date", "type", "status", "checksum", "location", "offset", "file", "length")}
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

PARSED = "source_id long, record int, url string, ip string, date string, type string, http binary, payload binary, payload_digest string"
HEADERS = "record_id string, record_type string, source_id long, refers_to long, payload_bytes long, payload_digest string, payload binary"


class ArcRecord(NamedTuple):
    url: str
    fields: dict[str, str]
    block: bytes


def digest(payload: bytes) -> str:
    """Base32 SHA-1, the usual form in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_arc(archive: bytes) -> Iterator[ArcRecord]:
    """Records of one ARC file, after its version block.

    Addresses may hold spaces, so a header line is split from its end.  A record whose declared
    length runs past the file keeps the bytes there are; a line that is no header ends the file.
    """
    at, version = 0, 0
    while at < len(archive):
        end = archive.find(b"\n", at)
        if end < 0:
            return
        line = archive[at:end].decode("utf-8", "replace").rstrip("\r")
        if not line:  # records are separated by an empty line
            at = end + 1
            continue
        names = FIELDS[version or 1]
        url, *values = line.rsplit(" ", len(names))
        if len(values) != len(names) or not values[-1].isdigit():
            return
        stop = end + 1 + int(values[-1])
        block = archive[end + 1 : stop]
        if version:
            yield ArcRecord(url, dict(zip(names, values, strict=True)), block)
        else:
            version = 2 if block[:2] == b"2 " else 1
        at = stop


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP head, with its closing empty line, and payload; a block without a head is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, gap, payload = block.partition(b"\r\n\r\n")
    return head + gap, payload


def iso_date(date: str) -> str:
    """ARC's ``yyyyMMddHHmmss`` as ISO 8601 in UTC; anything else becomes the epoch."""
    try:
        return dt.datetime.strptime(date[:14].ljust(14, "0"), "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return "1970-01-01T00:00:00Z"


def parse_archives(archives: DataFrame) -> DataFrame:
    """One row per record of ``archives(source_id, arc)``; a null archive has no record."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source_id, arc in zip(batch.column("source_id").to_pylist(), batch.column("arc"), strict=True):
                rows = []
                for k, record in enumerate(read_arc(arc.as_py() or b"")):
                    http, payload = split_http(record.block)
                    fields = record.fields
                    rows.append((source_id, k, record.url, fields["ip"], fields["date"], fields["type"], http, payload, digest(payload)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), _KINDS, strict=True)], names=_NAMES)

    return archives.select(F.col("source_id").cast("long"), F.col("arc").cast("binary")).mapInArrow(parse, PARSED)


_NAMES = [c.split()[0] for c in PARSED.split(", ")]
_KINDS = [{"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]] for c in PARSED.split(", ")]


def warc_record(source_id, record, url, ip, date, kind, http, payload, payload_digest, refers_to) -> bytes:
    """One WARC record; ``refers_to`` makes it a revisit, which leaves the payload out."""
    revisit = refers_to is not None
    # A record's identifier depends on nothing but its place in its source, so a rerun gives the same.
    identifier = uuid.uuid5(uuid.NAMESPACE_URL, f"arc:{source_id}/{record}")
    http = http or f"HTTP/1.0 200 OK\r\nContent-Type: {kind}\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{identifier}>",
        "WARC-Date": iso_date(date),
        "WARC-Target-URI": url,
        "WARC-IP-Address": ip,
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "WARC-Source-ID": source_id,
        "WARC-Source-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To-Source-ID": refers_to}
    return b"".join([b"WARC/1.1\r\n", *[f"{k}: {v}\r\n".encode() for k, v in head.items()], b"\r\n", block])


def convert_archives(archives: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write the records of ``archives(source_id, arc)`` as gzipped WARC files under ``path``, a new folder.

    Of records with equal payloads of at least ``min_revisit_bytes``, the one with the largest
    ``source_id`` is a response and the others revisit it; smaller payloads are all responses.
    Spark's text writer puts the records into files, so a lost executor leaves no half-written file.
    """
    records = parse_archives(archives)
    # Digests are counted apart from the payloads, combined before the shuffle.
    long_enough = F.octet_length("payload") >= min_revisit_bytes
    place = F.struct("source_id", "record")
    newest = records.where(long_enough).groupBy("payload_digest").agg(F.max(place).alias("holder"), F.count("*").alias("copies"))
    shared = newest.where("copies > 1").drop("copies")
    joined = records.join(shared, "payload_digest", "left")
    refers_to = F.when(long_enough & (place != F.col("holder")), F.col("holder.source_id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in (*_NAMES, "refers_to")]
            for row in zip(*columns, strict=True):
                yield pa.RecordBatch.from_arrays([pa.array([warc_record(*[v.as_py() for v in row])], pa.binary())], names=["value"])

    warc = joined.select(*_NAMES, refers_to.alias("refers_to")).mapInArrow(write, "value binary")
    # Each record ends with two empty lines, which the writer adds as its line separator.
    lines = warc.select(F.col("value").cast("string"))
    lines.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", 10_000).text(path)


def read_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record in an unzipped WARC file, by declared lengths."""
    at = 0
    while (end := data.find(b"\r\n\r\n", at)) >= 0:
        version, *lines = data[at:end].decode("utf-8").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        head = dict(line.split(": ", 1) for line in lines)
        start = end + 4
        stop = start + int(head["Content-Length"])
        yield head, data[start:stop]
        at = stop + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files under ``path``.

    Length and digest of a response are taken from its stored payload; those of a revisit, which
    stores none, from its header.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for head, block in read_warc(gzip.decompress(content.as_py())):
                    source, refers_to = head["WARC-Source-ID"], head.get("WARC-Refers-To-Source-ID")
                    _, payload = split_http(block)
                    row = {"record_id": head["WARC-Record-ID"], "record_type": head["WARC-Type"]}
                    row |= {"source_id": None if source == "None" else int(source), "refers_to": refers_to and int(refers_to)}
                    if refers_to is None:
                        row |= {"payload_bytes": len(payload), "payload_digest": digest(payload), "payload": payload}
                    else:
                        stated = head["WARC-Payload-Digest"].removeprefix("sha1:")
                        row |= {"payload_bytes": int(head["WARC-Source-Payload-Length"]), "payload_digest": stated, "payload": None}
                    rows.append(row)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema=_READ)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=_READ)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(records, HEADERS)


_READ = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("source_id", pa.int64()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])
