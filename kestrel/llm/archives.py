"""Web archives: reads legacy ARC files, converts them to WARC and reads WARC files.

An ARC file starts with a version block that names the fields of its record headers; the last field is
the length of the record. Conversion keeps every record's content and makes up what WARC adds: a type,
an id that only depends on the record, an ISO date and digests. Of records with equal payloads the
latest capture is kept in full, the others become revisit records that refer to it.

Files are read whole into one task each, so they should stay below a few hundred megabytes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.joins import broadcast_if_small

_ROWS, _BYTES = 1000, 16 << 20  # records and bytes that a task hands on at a time
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_BROADCAST = 100_000        # repeated payloads (about 150 bytes each) that every task may hold

CAPTURES = ("record_id string, type string, uri string, ip string, date string, content_type string, "
            "payload_digest string, payload_length long, header binary, payload binary")
RECORDS = ("record_id string, type string, uri string, date string, payload_digest string, payload_length long, "
           "refers_to string, refers_to_date string, payload binary")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _http_parts(content: bytes) -> tuple[bytes, bytes]:
    """HTTP headers with the blank line after them, and the payload; no headers if it is no response."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    ends = [(i, gap) for gap in (b"\r\n\r\n", b"\n\n") if (i := content.find(gap)) >= 0]
    if not ends:
        return content, b""
    at = min(ends)[0] + len(min(ends)[1])
    return content[:at], content[at:]


def arc_captures(file: BinaryIO) -> Iterator[dict]:
    """The records of an ARC file of version 1 or 2, with the fields that WARC needs.

    Version 1 headers are URL, IP, date, type and length; version 2 adds result code, checksum,
    location, offset and file name before the length. Fields are counted from the right, so spaces in
    a URL do no harm. The file's own description becomes a warcinfo record.
    """
    fields = ["url", "ip", "date", "type", "length"]
    while line := file.readline():
        if not line.strip():
            continue
        values = dict(zip(fields, line.decode(errors="replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)))
        if len(values) != len(fields) or not values["length"].isdigit():
            raise ValueError(f"not an ARC record header: {line[:200]!r}")
        content = file.read(int(values["length"]))
        if len(content) != int(values["length"]):
            raise ValueError(f"record of {values['url'][:200]} is shorter than its declared length")
        about = values["url"].startswith("filedesc://")
        if about:
            lines = content.split(b"\n")
            if lines[0].split(b" ")[0] == b"2":
                fields = ["url", "ip", "date", "type", "code", "checksum", "location", "offset", "file", "length"]
        header, payload = _http_parts(content)
        digest, date = sha1_base32(payload), (values["date"] + "00000101000000"[len(values["date"]):])[:14]
        iso = f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:]}Z"
        name = uuid.uuid5(uuid.NAMESPACE_URL, f"{values['url']} {date} {digest}")
        yield {"record_id": f"<urn:uuid:{name}>", "type": "warcinfo" if about else "response" if header else "resource",
               "uri": values["url"], "ip": values["ip"], "date": iso,
               "content_type": "application/http;msgtype=response" if header else values["type"],
               "payload_digest": digest, "payload_length": len(payload), "header": header, "payload": payload}


def warc_records(file: BinaryIO) -> Iterator[dict]:
    """The records of a WARC file. Digest and length are those of the full payload, also for revisits."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:200]!r}")
        named = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode().partition(":")
            named[name.lower()] = value.strip()
        header, payload = _http_parts(file.read(int(named["content-length"])))
        revisit = named["warc-type"] == "revisit"
        yield {"record_id": named["warc-record-id"], "type": named["warc-type"], "uri": named.get("warc-target-uri"),
               "date": named["warc-date"],
               "payload_digest": named["warc-payload-digest"].removeprefix("sha1:") if revisit else sha1_base32(payload),
               "payload_length": int(named["warc-payload-length"]) if revisit else len(payload),
               "refers_to": named.get("warc-refers-to"), "refers_to_date": named.get("warc-refers-to-date"),
               "payload": None if revisit else payload}


def _read(spark: SparkSession, path: str, records: Callable[[BinaryIO], Iterator[dict]], fields: str,
          columns: list[str] | None) -> DataFrame:
    kept = [f for f in fields.split(", ") if columns is None or f.split()[0] in columns]
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(f.split()[0], types[f.split()[1]]) for f in kept])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data = content.as_buffer()
                file = io.BufferedReader(pa.BufferReader(data))
                rows, held = [], 0
                for record in records(gzip.GzipFile(fileobj=file) if data.slice(0, 2).to_pybytes() == b"\x1f\x8b" else file):
                    rows.append({name: record[name] for name in schema.names})
                    held += record["payload_length"]
                    if len(rows) == _ROWS or held > _BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, ", ".join(kept))


def read_arc(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Captures in the ARC files of a folder, plain or gzipped; ``columns`` picks some of CAPTURES."""
    return _read(spark, path, arc_captures, CAPTURES, columns)


def read_warc(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Records in the WARC files of a folder, plain or gzipped; ``columns`` picks some of RECORDS."""
    return _read(spark, path, warc_records, RECORDS, columns)


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, least_revisit: int = 0,
                records_per_file: int = 20_000) -> None:
    """Write the captures of ``arc_path`` as gzipped WARC files to the new folder ``warc_path``.

    Of captures with equal payloads of at least ``least_revisit`` bytes, the latest (then the last by
    id) is a response and the others are revisits of it. Empty payloads count as equal.
    """
    latest = (read_arc(spark, arc_path, ["record_id", "type", "date", "payload_digest", "payload_length"])
              .where((F.col("type") == "response") & (F.col("payload_length") >= least_revisit)).groupBy("payload_digest")
              .agg(F.max(F.struct("date", "record_id")).alias("kept"), F.count(F.lit(1)).alias("captures"))
              .where("captures > 1").select("payload_digest", "kept").checkpoint())
    captures = read_arc(spark, arc_path).join(broadcast_if_small(latest, _MAX_BROADCAST), "payload_digest", "left")
    revisit = (F.col("type") == "response") & (F.col("record_id") != F.col("kept.record_id"))

    def line(name: str, value) -> list:
        return [F.lit(f"{name}: "), value, F.lit("\r\n")]

    refers = F.concat(*line("WARC-Refers-To", F.col("kept.record_id")), *line("WARC-Refers-To-Date", F.col("kept.date")),
                      *line("WARC-Profile", F.lit(_IDENTICAL)))
    length = F.octet_length("header") + F.when(revisit, 0).otherwise(F.octet_length("payload"))
    head = F.concat(F.lit("WARC/1.1\r\n"), *line("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("type"))),
                    *line("WARC-Record-ID", F.col("record_id")), *line("WARC-Date", F.col("date")),
                    *line("WARC-Target-URI", F.col("uri")), *line("WARC-IP-Address", F.col("ip")),
                    *line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
                    *line("WARC-Payload-Length", F.col("payload_length").cast("string")),
                    F.when(revisit, refers).otherwise(""), *line("Content-Type", F.col("content_type")),
                    *line("Content-Length", length.cast("string")), F.lit("\r\n"))
    record = F.concat(head.cast("binary"), F.col("header"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    (captures.select(record.cast("string")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("zlib.compress.level", "BEST_SPEED").option("maxRecordsPerFile", records_per_file).text(warc_path))
