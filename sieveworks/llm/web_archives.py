"""Conversion of legacy ARC archives to WARC, and a WARC reader.

An ARC file starts with a version block that says how the header lines of its
records are built.  Each record is one header line and as many bytes as it declares.
The converter gives every record what WARC asks for and ARC lacks: an identifier
made from the archive's path and the record's offset, an ISO timestamp, a record
type, and the SHA-1 digest of the payload.  Of equal payloads only one is stored;
the other records revisit it.

WARC files are written by Spark's text writer with the record end as line end, which
makes each output file a sequence of whole records, committed like any other output.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieveworks.llm.storage import stored

RECORD_END = "\r\n\r\n"

# Fields after the URL in the header lines of both ARC versions.
ARC_FIELDS = {
    "1": ("ip", "date", "mime", "length"),
    "2": ("ip", "date", "mime", "status", "checksum", "location", "offset", "file", "length"),
}

# What a header line must look like to be found after damage.
ARC_HEADERS = {
    "1": re.compile(rb"(?m)^[a-zA-Z][\w+.-]*:[^\n]* [\da-fA-F.:]+ \d{8,14} \S+ \d+\r?\n"),
    "2": re.compile(rb"(?m)^[a-zA-Z][\w+.-]*:[^\n]* [\da-fA-F.:]+ \d{8,14} \S+ \S+ \S+ \S+ \S+ \S+ \d+\r?\n"),
}

GZIP_START = b"\x1f\x8b\x08"
GZIP_CHUNK = 1 << 16

RECORDS_PER_FILE = 5000

CONVERTED = ("serial long, record_id string, url string, date string, ip string, type string, mime string, "
             "digest string, payload_bytes long, head binary, payload binary")


def unzipped(content: bytes) -> tuple[bytes, int]:
    """An archive without its compression, if any, and the size of its damaged gzip members."""
    if not content.startswith(GZIP_START):
        return content, 0
    parts, damaged, at = [], 0, 0
    while 0 <= at < len(content):
        member, fed = zlib.decompressobj(31), at
        try:
            while not member.eof and fed < len(content):
                parts.append(member.decompress(content[fed : fed + GZIP_CHUNK]))
                fed += GZIP_CHUNK
            intact = member.eof
        except zlib.error:
            intact = False
        end = min(fed, len(content)) - len(member.unused_data) if intact else at + 1
        following = content.find(GZIP_START, end)
        if not intact:
            parts.append(b"\n")
            damaged += (following if following >= 0 else len(content)) - at
        at = following
    return b"".join(parts), damaged


def _arc_header(content: bytes, at: int, version: str) -> tuple[dict[str, str], int] | None:
    """Fields of the header line at ``at`` and the start of its block, if it is one."""
    end = content.find(b"\n", at)
    fields = ARC_FIELDS[version]
    values = content[at : max(end, at)].decode("utf-8", "replace").rstrip("\r").rsplit(" ", len(fields))
    starts_line = at == 0 or content[at - 1 : at] in (b"\n", b"\r")
    if not starts_line or len(values) != len(fields) + 1 or ":" not in values[0] or not values[-1].isdecimal():
        return None
    return dict(zip(("url", *fields), values)), end + 1


def _after_breaks(content: bytes, at: int) -> int:
    while content[at : at + 1] in (b"\n", b"\r"):
        at += 1
    return at


def read_arc(content: bytes) -> Iterator[tuple[int, dict[str, str] | None, bytes]]:
    """Offset, header fields and block of each record after the version block.

    Where no header line follows a record, reading goes on at the next line that
    is one.  If that lies within the record, its length was wrong and it ends
    there.  Skipped bytes come as a block without header fields.  What a truncated
    last record still has is returned.
    """
    at = _after_breaks(content, 0)
    first = _arc_header(content, at, "1")
    version = content[first[1] : first[1] + 1].decode("ascii", "replace") if first else ""
    described = version in ARC_FIELDS
    if not described:
        version = "2" if ARC_HEADERS["2"].search(content) else "1"
    while at < len(content):
        found = _arc_header(content, at, "1" if described else version)
        start, end = at, at
        if found:
            header, start = found
            end = start + int(header["length"])
        following = _after_breaks(content, end)
        if not found or end > len(content) or following < len(content) and not _arc_header(content, following, version):
            later = ARC_HEADERS[version].search(content, start)
            following = later.start() if later else max(len(content), end)
            end = min(end, following)
        if found and not described:
            yield at, header, content[start:end]
        described = False
        skipped = _after_breaks(content, end)
        if skipped < following:
            yield skipped, None, content[skipped:following]
        at = following


def iso_date(date: str) -> str:
    """An ARC date (digits from year to second, the last ones optional) as a WARC date; the epoch if unreadable."""
    parts = re.fullmatch(r"(\d{4})(\d\d)(\d\d)(\d\d)?(\d\d)?(\d\d)?", date)
    if not parts:
        return "1970-01-01T00:00:00Z"
    year, month, day, *time = (p or "00" for p in parts.groups())
    return f"{year}-{month}-{day}T{':'.join(time)}Z"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP head, with its blank line, and payload; all payload if it is no HTTP response."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[: end.end()], block[end.end() :]) if end else (block, b"")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def arc_records(archives: DataFrame, serial_header: str) -> DataFrame:
    """Records of ARC files (``path``, ``content``) with all that their WARC records need.

    ``serial_header`` names the HTTP header that numbers the captures; of equal
    payloads the one with the lowest number is stored.  Captures without it have
    a null ``serial`` and come last.
    """
    serial = re.compile(rb"(?im)^" + re.escape(serial_header.encode()) + rb":\s*(-?\d+)\s*$")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[t])
                            for n, t in (c.split() for c in CONVERTED.split(", "))])
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, held = [], 0
                for at, header, block in read_arc(unzipped(content.as_py() or b"")[0]):
                    if header is None:
                        continue
                    head, payload = split_http(block)
                    number = serial.search(head)
                    rows.append({
                        "serial": int(number[1]) if number else None,
                        "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{at}')}>",
                        "url": header["url"], "date": iso_date(header["date"]), "ip": header["ip"],
                        "type": "response" if head else "resource", "mime": header["mime"],
                        "digest": payload_digest(payload), "payload_bytes": len(payload), "head": head, "payload": payload,
                    })
                    held += len(block)
                    if held > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path", "content").mapInArrow(parse, CONVERTED)


def skipped_bytes(archives: DataFrame) -> DataFrame:
    """Per ARC file (``path``) the bytes that belong to no readable record; damaged gzip members count as stored."""
    def count(contents: pa.Array) -> pa.Array:
        sizes = []
        for content in contents:
            plain, damaged = unzipped(content.as_py() or b"")
            sizes.append(damaged + sum(len(block) for _, header, block in read_arc(plain) if header is None))
        return pa.array(sizes, pa.int64())

    return archives.select("path", F.arrow_udf(count, "long")("content").alias("skipped_bytes"))


def convert_arc(archives: DataFrame, path: str, serial_header: str, least_bytes: int = 0) -> None:
    """Write ARC files as gzipped WARC files into the new folder ``path``.

    Payloads of at least ``least_bytes`` that occur again become revisit records,
    which keep the HTTP head and refer to the stored record.
    """
    records = arc_records(archives, serial_header)
    first = F.min(F.struct(F.col("serial").isNull().alias("unnumbered"), "serial", "record_id", "url", "date")).alias("first")
    repeated = stored(
        records.where(F.col("payload_bytes") >= least_bytes).groupBy("digest").agg(first, F.count("*").alias("n"))
        .where("n > 1").select(F.col("digest").alias("of"), "first.record_id", "first.url", "first.date")
        .toDF("of", "first_id", "first_url", "first_date"), "repeated-payloads")
    matched = records.join(repeated, F.col("digest") == F.col("of"), "left")
    revisits = F.coalesce(F.col("first_id") != F.col("record_id"), F.lit(False))
    crlf = "\r\n"
    block = F.concat("head", F.when(revisits, F.lit(b"")).otherwise(F.col("payload")))
    header = F.concat_ws(
        crlf, F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisits, "revisit").otherwise(F.col("type"))),
        F.concat(F.lit("WARC-Record-ID: "), "record_id"),
        F.concat(F.lit("WARC-Date: "), "date"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisits, F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            F.lit(f"{crlf}WARC-Refers-To: "), "first_id", F.lit(f"{crlf}WARC-Refers-To-Target-URI: "), "first_url",
            F.lit(f"{crlf}WARC-Refers-To-Date: "), "first_date")),
        F.concat(F.lit("Content-Type: "), F.when(F.col("type") == "response", "application/http; msgtype=response").otherwise(F.col("mime"))),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
        F.lit(crlf),
    )
    # The text writer copies bytes as they are.
    record = F.concat(header.cast("binary"), block).cast("string").alias("value")
    (matched.select(record).write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def read_warc(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, names in lower case, and block of each record."""
    while line := file.readline():
        if not line.strip():
            continue
        header = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            header[name.strip().lower()] = value.strip()
        yield header, file.read(int(header["content-length"]))


def warc_records(spark: SparkSession, path: str, serial_header: str) -> DataFrame:
    """The records of a folder of gzipped WARC files, without their payloads.

    Size and digest of a stored payload are taken from its bytes; those of a
    revisited one from the record's headers.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("serial", "record_id", "record_type", "payload_bytes", "payload_digest", "refers_to_id")
        types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string())
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for header, block in read_warc(gzip.GzipFile(fileobj=io.BytesIO(content.as_py()))):
                    head, payload = split_http(block)
                    fields = {n.strip().lower(): v.strip() for n, _, v in (x.partition(":") for x in head.decode("latin-1").splitlines())}
                    size, digest = len(payload), payload_digest(payload)
                    if header["warc-type"] == "revisit":
                        size = int(fields["content-length"]) if fields.get("content-length", "").isdecimal() else None
                        digest = header["warc-payload-digest"].removeprefix("sha1:")
                    serial = fields.get(serial_header.lower())
                    rows.append((int(serial) if serial else None, header["warc-record-id"], header["warc-type"], size, digest,
                                 header.get("warc-refers-to")))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(
        parse, "serial long, record_id string, record_type string, payload_bytes long, payload_digest string, refers_to_id string")


def archived_pages(records: DataFrame) -> DataFrame:
    """WARC records with ``refers_to``: the serial number of the record that a revisit refers to."""
    stored_ones = records.where("record_type <> 'revisit'").select(F.col("record_id").alias("stored_id"), F.col("serial").alias("of"))
    # A stored record meets itself: without a key of its own it would meet all others in one task.
    met = records.join(stored_ones, F.coalesce("refers_to_id", "record_id") == F.col("stored_id"), "left")
    return met.select("serial", "payload_bytes", "payload_digest", "record_type",
                      F.when(F.col("refers_to_id").isNotNull(), F.col("of")).alias("refers_to"))
