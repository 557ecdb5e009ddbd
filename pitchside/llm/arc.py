"""Convert legacy ARC web archives to WARC, storing repeated payloads once.

ARC files start with a version block that names the fields of every later header line; each record's length is
declared at the end of that line. One task streams through one archive at a time, holding one record. A first scan
digests all payloads; of equal ones a single record stays a full response and the others become revisits of it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.store import Workspace, create, open_file

# Number of space-separated fields in a record's header line, by the version in the file's first record.
FIELDS = {b"1": 5, b"2": 10}
CONTENT_TYPES = {"warcinfo": "application/warc-fields", "response": "application/http; msgtype=response"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


@dataclass
class Capture:
    """One ARC record: its header fields and the network document."""

    uri: str
    address: str
    date: str
    content_type: str
    content: bytes

    @property
    def is_http(self) -> bool:
        return self.content.startswith(b"HTTP/")

    @property
    def payload_start(self) -> int:
        """Where the body begins: after the blank line that ends an HTTP header, or at once."""
        end = re.search(rb"\r?\n\r?\n", self.content) if self.is_http else None
        return end.end() if end else len(self.content) if self.is_http else 0


def plain_stream(file) -> io.BufferedIOBase:
    """Unpack gzip members on the fly if the file starts like gzip."""
    zipped = file.read(2) == b"\x1f\x8b"
    file.seek(0)
    return gzip.GzipFile(fileobj=file) if zipped else io.BufferedReader(file)


def read_arc(stream) -> Iterator[Capture]:
    """The records after the version block. A record cut short by the end of the file is an error."""
    header = stream.readline().rstrip(b"\r\n")
    block = stream.read(int(header.rpartition(b" ")[2])) if header else b""
    fields = FIELDS.get(block.split(b" ", 1)[0])
    if header and fields is None:
        raise ValueError(f"unknown ARC version: {block[:40]!r}")
    while line := stream.readline():
        line = line.rstrip(b"\r\n")
        if not line:
            continue
        # Old crawlers left spaces in addresses, so the other fields are counted from the right.
        parts = line.rsplit(b" ", fields - 1)
        content = stream.read(int(parts[-1]))
        if len(parts) != fields or len(content) != int(parts[-1]):
            raise ValueError(f"damaged ARC record: {line[:200]!r}")
        uri, address, date, kind = (p.decode("utf-8", "replace") for p in parts[:4])
        yield Capture(uri, address, date, kind, content)


def warc_date(date: str) -> str:
    """``yyyymmddhhmmss``, possibly cut short, as a WARC timestamp; missing parts take their first value."""
    digits = (date if date.isdigit() and len(date) >= 4 else "1970").ljust(14, "x")[:14]
    full = "".join(d if d != "x" else f for d, f in zip(digits, "19700101000000"))
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:]}Z"


def digest(content: bytes | memoryview) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def record_id(capture: Capture, payload_digest: str, number: int) -> str:
    """An identifier that depends on the record alone, so converting again gives the same one."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"{capture.uri} {capture.date} {payload_digest} {number}").urn


def _record(kind: str, block: bytes, fields: dict[str, str]) -> bytes:
    fields = {"WARC-Type": kind, **fields, "Content-Length": str(len(block))}
    head = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def warc_record(capture: Capture, number: int, refers_to: str | None) -> bytes:
    """The equivalent WARC record. A revisit of ``refers_to`` (an address) keeps the HTTP header only."""
    start = capture.payload_start
    payload = memoryview(capture.content)[start:]
    payload_digest = digest(payload)
    fields = {
        "WARC-Record-ID": f"<{record_id(capture, payload_digest, number)}>",
        "WARC-Date": warc_date(capture.date),
        "WARC-Target-URI": capture.uri,
        "WARC-IP-Address": capture.address,
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
    }
    if refers_to is not None:
        head = re.sub(rb"(?im)^content-length:[^\n]*\n", b"", capture.content[:start]) or b"HTTP/1.0 200 OK\r\n\r\n"
        first, _, rest = head.partition(b"\n")
        block = first + b"\nContent-Length: %d\r\n" % len(payload) + rest
        more = {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To-Target-URI": refers_to}
        return _record("revisit", block, {**fields, **more, "Content-Type": CONTENT_TYPES["response"]})
    kind = "response" if capture.is_http else "resource"
    content_type = CONTENT_TYPES["response"] if capture.is_http else capture.content_type
    return _record(kind, capture.content, {**fields, "Content-Type": content_type})


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["path", "number", "uri", "date", "payload_bytes", "payload_digest"]
    for batch in batches:
        for path in batch.column("path").to_pylist():
            with open_file(path) as file:
                rows = []
                for number, c in enumerate(read_arc(plain_stream(file))):
                    payload = memoryview(c.content)[c.payload_start :]
                    rows.append((path, number, c.uri, c.date, len(payload), digest(payload)))
                    if len(rows) == 5_000:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names)


def convert(
    spark: SparkSession, archives: DataFrame, prefer: Column | None = None, min_revisit_bytes: int = 0
) -> DataFrame:
    """Convert the ARC files listed in ``archives`` (column ``path``) and return the ``path`` of each WARC file.

    Records with equal payloads of at least ``min_revisit_bytes`` bytes are stored once: the record with the largest
    ``prefer`` (an expression over ``uri``, ``date``) is the response, by default the earliest capture; ties go to the
    largest address. An archive without records gives a file with its description only.
    """
    space = Workspace(spark, "arc-conversion")
    n = max(1, archives.count())
    prefer = -F.col("date").cast("long") if prefer is None else prefer
    paths = space.saved(archives.select("path"))
    schema = "path string, number long, uri string, date string, payload_bytes long, payload_digest string"
    index = space.saved(paths.repartition(n).mapInArrow(_scan, schema))
    ranked = F.struct(prefer.alias("rank"), F.col("uri"), F.col("path"), F.col("number"))
    firsts = space.saved(
        index.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.max(ranked).alias("first"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("payload_digest", "first.*")
        .withColumnsRenamed({"uri": "first_uri", "path": "first_path", "number": "first_number"})
        .drop("rank")
    )
    is_first = (F.col("path") == F.col("first_path")) & (F.col("number") == F.col("first_number"))
    revisits = (
        index.where(F.col("payload_bytes") >= min_revisit_bytes)
        .join(firsts, "payload_digest")
        .where(~is_first)
        .select("path", "number", "first_uri")
    )
    # Every archive has a row of its own, so that one without revisits is converted too.
    plan = revisits.unionByName(paths.select("path", F.lit(-1).cast("long").alias("number"), F.lit("").alias("first_uri")))
    folder = f"{space.folder}/warc"

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("path", "number", "first_uri"))))
        row = next(rows, None)
        while row:
            source = row[0]
            row = next(rows, None)
            out, path = create(folder, ".warc.gz")
            with out, open_file(source) as file:
                info = f"software: pitchside\r\nformat: WARC File Format 1.0\r\ndescription: converted from {source}\r\n"
                name = {"WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, source).urn}>", "WARC-Date": warc_date("1970")}
                out.write(_record("warcinfo", info.encode(), {**name, "Content-Type": CONTENT_TYPES["warcinfo"]}))
                for number, capture in enumerate(read_arc(plain_stream(file))):
                    refers_to = None
                    if row and row[:2] == (source, number):
                        refers_to = row[2]
                        row = next(rows, None)
                    out.write(warc_record(capture, number, refers_to))
            yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    ordered = plan.repartition(n, "path").sortWithinPartitions("path", "number").select("path", "number", "first_uri")
    return space.saved(ordered.mapInArrow(write, "path string"))


def _warc_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    while line := stream.readline():
        if line.strip() == b"":
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.partition(b":")
            fields[name.decode().lower()] = value.strip().decode("utf-8", "replace")
        yield fields, stream.read(int(fields["content-length"]))


def _captures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["record_id", "record_type", "uri", "date", "payload_bytes", "payload_digest", "refers_to_uri"]
    for batch in batches:
        for path in batch.column("path").to_pylist():
            with open_file(path) as file:
                rows = []
                for fields, block in _warc_records(plain_stream(file)):
                    kind = fields["warc-type"]
                    if kind == "warcinfo":
                        continue
                    body = Capture("", "", "", "", block)
                    stored = fields["warc-payload-digest"].removeprefix("sha1:")
                    size = len(block) - body.payload_start
                    if kind == "revisit":
                        size = int(re.search(rb"(?im)^content-length:\s*(\d+)", block)[1])
                    elif digest(memoryview(block)[body.payload_start :]) != stored:
                        raise ValueError(f"{fields['warc-record-id']} in {path} does not match its digest")
                    date, refers = fields["warc-date"], fields.get("warc-refers-to-target-uri")
                    rows.append((fields["warc-record-id"], kind, fields["warc-target-uri"], date, size, stored, refers))
                columns = list(zip(*rows)) or [()] * len(names)
                kinds = [pa.int64() if n == "payload_bytes" else pa.string() for n in names]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def read_warc(archives: DataFrame) -> DataFrame:
    """The captures in the WARC files listed in ``archives`` (column ``path``), each checked against its digest.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also for revisits, which do not hold it.
    """
    schema = "record_id string, record_type string, uri string, date string, payload_bytes long, payload_digest string"
    n = max(1, archives.count())
    return archives.select("path").repartition(n).mapInArrow(_captures, f"{schema}, refers_to_uri string")
