"""Converter from legacy ARC web archives to WARC 1.1.

An ARC file names its version in a `filedesc://` record; each version has its own header line, whose
last field is the length of the content that follows. The converter reads by these declared lengths and
writes the equivalent WARC records: an identifier derived from the capture, the capture date in ISO form,
the record type, and SHA-1 digests. Captures with a payload that is stored already become `revisit`
records, which keep their HTTP headers and point at the stored one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of a record's header line by ARC version.
HEADER_FIELDS = {
    "1": ("url", "ip", "date", "mime", "length"),
    "2": ("url", "ip", "date", "mime", "code", "checksum", "location", "offset", "file", "length"),
}
CAPTURE = "url string, ip string, date string, mime string, number long, record_id string, digest string, payload_bytes long, head binary, payload binary"
RECORD = "record_type string, record_id string, refers_to_id string, date string, url string, number long, payload_digest string, payload_bytes long, payload binary"
#: Rows and bytes handed to Spark at once.
BATCH_ROWS, BATCH_BYTES = 500, 8_000_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP status line and headers with their blank line, and the payload; a block without them is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, blank, payload = block.partition(b"\r\n\r\n")
    return head + blank, payload


def header(head: bytes, name: str, default: str = "") -> str:
    """A header field's value, whatever the case of its name."""
    for line in head.split(b"\r\n"):
        key, colon, value = line.partition(b":")
        if colon and key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return default


def iso_date(date: str) -> str:
    """A 14-digit (or older, shorter) ARC date as a WARC date; missing parts take their least value."""
    digits = (date if date.isdigit() else "") + "00010101000000"[len(date) if date.isdigit() else 0 :]
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:14]}Z"


def arc_captures(stream: io.BufferedIOBase, number_header: str) -> Iterator[dict]:
    """Captures of an open ARC file, each version's header line read by its own fields."""
    fields = HEADER_FIELDS["1"]
    while line := stream.readline():
        if not line.strip():
            continue
        parts = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        length = int(parts[-1])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"the archive ends inside the record of {parts[0]}")
        if parts[0].startswith("filedesc://"):
            version = block.split(b" ", 1)[0].strip().decode()
            if version not in HEADER_FIELDS:
                raise ValueError(f"unknown ARC version {version}")
            fields = HEADER_FIELDS[version]
            continue
        if len(parts) != len(fields):
            raise ValueError(f"a header line of {len(parts)} fields where the version has {len(fields)}")
        found = dict(zip(fields, parts, strict=True))
        head, payload = split_http(block)
        digest, number = sha1_base32(payload), header(head, number_header)
        name = uuid.uuid5(uuid.NAMESPACE_URL, f"{found['url']} {found['date']} {number} {digest}")
        yield {
            "url": found["url"], "ip": found["ip"], "date": iso_date(found["date"]), "mime": found["mime"], "number": int(number) if number.isdigit() else None,
            "record_id": f"<urn:uuid:{name}>", "digest": digest, "payload_bytes": len(payload), "head": head, "payload": payload}


def warc_records(stream: io.BufferedIOBase, number_header: str) -> Iterator[dict]:
    """Records of an open WARC file, read by their declared lengths."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a WARC record does not start with its version")
        head = b""
        while (line := stream.readline()).strip():
            head += line
        block = stream.read(int(header(head, "Content-Length")))
        http, payload = split_http(block)
        kind, digest = header(head, "WARC-Type"), header(head, "WARC-Payload-Digest").removeprefix("sha1:")
        if kind == "response" and sha1_base32(payload) != digest:
            raise ValueError(f"the payload of {header(head, 'WARC-Record-ID')} differs from its digest")
        number = header(http, number_header)
        yield {
            "record_type": kind, "record_id": header(head, "WARC-Record-ID"), "refers_to_id": header(head, "WARC-Refers-To") or None, "date": header(head, "WARC-Date"),
            "url": header(head, "WARC-Target-URI"), "number": int(number) if number.isdigit() else None, "payload_digest": digest,
            "payload_bytes": int(header(head, "X-Payload-Length")), "payload": payload if kind == "response" else None}


def _read(spark: SparkSession, path: str, parse, schema: str, number_header: str) -> DataFrame:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    arrow = pa.schema([(n, kinds[k]) for n, k in (f.split() for f in schema.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                raw = io.BytesIO(content.as_py())
                rows, size = [], 0
                for row in parse(gzip.GzipFile(fileobj=raw) if raw.getvalue()[:2] == b"\x1f\x8b" else raw, number_header):
                    rows.append(row)
                    size += row["payload_bytes"]
                    if len(rows) >= BATCH_ROWS or size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, schema)


def read_arc(spark: SparkSession, path: str, number_header: str = "X-Record-Number") -> DataFrame:
    """Captures of a folder of ARC files, plain or compressed. `number` comes from the named HTTP header."""
    return _read(spark, path, arc_captures, CAPTURE, number_header)


def read_warc(spark: SparkSession, path: str, number_header: str = "X-Record-Number") -> DataFrame:
    """Records of a folder of WARC files; revisits report the length and digest of the payload they stand for."""
    return _read(spark, path, warc_records, RECORD, number_header)


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, number_header: str = "X-Record-Number", least_bytes: int = 0) -> None:
    """Write a WARC record for every capture of the ARC files.

    Among captures with equal payloads of at least `least_bytes`, the one with the highest number (then
    date, then identifier) is stored and the others revisit it. Damaged archives stop the job.
    """
    captures = read_arc(spark, arc_path, number_header)
    stored = (
        captures.filter(F.col("payload_bytes") >= least_bytes).groupBy("digest")
        .agg(F.max(F.struct("number", "date", "record_id")).alias("_last")).select("digest", F.col("_last.record_id").alias("stored_id")))
    rows = captures.join(stored, "digest", "left")
    revisit = F.coalesce(F.col("stored_id") != F.col("record_id"), F.lit(False))
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    text = F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")), field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Date", F.col("date")), field("WARC-Target-URI", F.col("url")), field("WARC-IP-Address", F.col("ip")),
        F.when(revisit, F.concat(field("WARC-Refers-To", F.col("stored_id")), field("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), field("X-Payload-Length", F.col("payload_bytes").cast("string")),
        field("Content-Type", F.lit("application/http; msgtype=response")), field("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    rows.select(F.concat(text, block.cast("string")).alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(warc_path)


def converted_captures(spark: SparkSession, arc_path: str, warc_path: str, number_header: str = "X-Record-Number") -> DataFrame:
    """Convert the ARC files, read the WARC files back and report every record.

    Returns number, payload_bytes, payload_digest, record_type and refers_to, the number of the record that
    a revisit points at.
    """
    convert_archives(spark, arc_path, warc_path, number_header)
    records = read_warc(spark, warc_path, number_header).drop("payload")
    stored = records.filter("record_type = 'response'").select(F.col("record_id").alias("refers_to_id"), F.col("number").alias("refers_to"))
    return records.join(stored, "refers_to_id", "left").select("number", "payload_bytes", "payload_digest", "record_type", "refers_to")
