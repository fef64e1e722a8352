"""Converting legacy ARC archives to WARC, and reading both.

An ARC file begins with a version block that says which fields the header line of every record
has; each line is followed by as many bytes as it declares. The conversion reads every archive twice: once
for what identifies its records (``arc_records``), from which equal payloads are found across
all archives, and once to write the WARC records. Only those few fields are ever shuffled, never
payloads. The first record of each payload becomes a ``response``, the others become a ``revisit`` that
refers to it and leaves the payload out.

Archives may be compressed with gzip, as a whole or record by record; WARC files are written
compressed record by record. A table of the finished files is written last, through Spark's
commit, so a file left by a task that failed or ran twice is never read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm.storage import file_at
from staylake.session import stored

# Fields of a record's header line after the URL, by the version that the archive declares.
ARC_FIELDS = {
    "1": ("ip", "date", "mime", "length"),
    "2": ("ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:staylake:arc-record")
_CHUNK = 1 << 20


class Record(NamedTuple):
    """One record of an archive: its header fields and its content, an HTTP response with its head or any other document."""

    number: int
    fields: dict[str, str]
    content: bytes


class _Unpacked:
    """A byte stream with gzip compression, if any, taken off; one or more members."""

    def __init__(self, source: BinaryIO):
        self.source, self.buffer, self.at = source, b"", 0
        head = source.read(2)
        self.inflate = zlib.decompressobj(31) if head == b"\x1f\x8b" else None
        self.rest, self.over = head, False
        if self.inflate is None:
            self.buffer, self.rest = head, b""

    def _more(self) -> bool:
        """Add to the buffer; False at the end of the source."""
        while not self.over:
            data = self.rest or self.source.read(_CHUNK)
            self.rest = b""
            if not data:
                self.over = True
                return False
            if self.inflate is not None:
                if self.inflate.eof:
                    self.inflate = zlib.decompressobj(31)
                plain = self.inflate.decompress(data)
                self.rest = self.inflate.unused_data
                if not plain:
                    continue
                data = plain
            self.buffer, self.at = self.buffer[self.at :] + data, 0
            return True
        return False

    def line(self) -> bytes | None:
        """The next line without its end; None at the end of the stream."""
        while (end := self.buffer.find(b"\n", self.at)) < 0:
            if not self._more():
                rest, self.at = self.buffer[self.at :], len(self.buffer)
                return rest or None
        line, self.at = self.buffer[self.at : end], end + 1
        return line

    def take(self, n: int) -> bytes:
        if len(self.buffer) - self.at >= n:
            self.at += n
            return self.buffer[self.at - n : self.at]
        parts = [self.buffer[self.at :]]
        held = len(parts[0])
        self.at = len(self.buffer)
        while held < n and self._more():
            part = self.buffer[: n - held]
            parts.append(part)
            self.at, held = len(part), held + len(part)
        return b"".join(parts)


def arc_file(source: BinaryIO) -> Iterator[Record]:
    """The records of an ARC file of version 1 or 2, the version block not counted."""
    stream, number, names = _Unpacked(source), 0, None
    while (line := stream.line()) is not None:
        if not line.strip():
            continue  # what separates records
        text = line.rstrip(b"\r").decode("utf-8", "replace")
        if names is None:  # the version block: its header line has the fields of version 1, or those of 2 with the last alone in use
            declared = stream.take(int(text.rsplit(" ", 1)[1])).decode("utf-8", "replace")
            version = declared.split(" ", 1)[0].strip()
            if version not in ARC_FIELDS:
                raise ValueError(f"ARC version {version!r} is not known")
            names = ARC_FIELDS[version]
            continue
        values = text.rsplit(" ", len(names))  # a careless URL may hold spaces; the other fields can't
        if len(values) != len(names) + 1:
            raise ValueError(f"an ARC header line of {len(values)} fields: {text[:200]!r}")
        fields = dict(zip(("url", *names), values))
        content = stream.take(int(fields["length"]))
        if len(content) < int(fields["length"]):
            raise ValueError(f"the archive ends within the record of {fields['url'][:200]!r}")
        yield Record(number, fields, content)
        number += 1


def http_parts(content: bytes) -> tuple[bytes, bytes]:
    """The head of an HTTP response with the empty line after it, and the payload; no head for other documents."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    ends = [(i + len(mark)) for mark in (b"\r\n\r\n", b"\n\n") if (i := content.find(mark)) >= 0]
    cut = min(ends, default=len(content))
    return content[:cut], content[cut:]


def http_headers(head: bytes) -> list[tuple[str, str]]:
    """Names in small letters and values of an HTTP head; of repeated names the last."""
    lines = (x.split(":", 1) for x in head.decode("latin-1").splitlines()[1:] if ":" in x)
    return list({k.strip().lower(): v.strip() for k, v in lines}.items())


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def archive_files(spark: SparkSession, path: str) -> DataFrame:
    """The files under ``path``, one row each (file). Only their names are read here."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return found.select(F.col("path").alias("file"))


def _spread(files: DataFrame) -> DataFrame:
    """Deal rows out by file. The number of parts is given because Spark would put these few small rows into one task."""
    return files.repartition(4 * int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file")


def _open(file: str) -> BinaryIO:
    fs, where = file_at(file)
    return fs.open_input_stream(where, compression=None)


_ARC_SCHEMA = pa.schema(
    [("file", pa.string()), ("number", pa.int64()), ("url", pa.string()), ("date", pa.string()),
     ("headers", pa.map_(pa.string(), pa.string())), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
)


def arc_records(files: DataFrame) -> DataFrame:
    """What identifies each record of the ARC ``files``: file, number, url, date, headers, payload_bytes, payload_digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                rows = []
                with _open(file) as source:
                    for r in arc_file(source):
                        head, payload = http_parts(r.content)
                        rows.append((file, r.number, r.fields["url"], r.fields["date"], http_headers(head), len(payload), sha1_base32(payload)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARC_SCHEMA)], schema=_ARC_SCHEMA)

    return _spread(files).mapInArrow(
        run, "file string, number long, url string, date string, headers map<string,string>, payload_bytes long, payload_digest string"
    )


def record_id(file: str, number: int) -> str:
    """A WARC identifier that every conversion of the same archive gives to the record."""
    return f"<urn:uuid:{uuid.uuid5(_NAMESPACE, file.rsplit('/', 1)[-1] + '#' + str(number))}>"


def warc_date(date: str) -> str:
    """The ARC date (YYYYMMDDhhmmss, or shorter in old archives) as WARC writes it."""
    d = (date + "00000101000000"[len(date) :]) if len(date) < 14 else date[:14]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z"


def _warc_record(fields: list[tuple[str, str]], block: bytes) -> bytes:
    """One record, compressed by itself."""
    lines = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", str(len(block)))])
    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
    return pack.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + pack.flush()


def converted(record: Record, file: str, original: dict | None) -> bytes:
    """The WARC record of an ARC record; a revisit of ``original`` (file, number, url, date) if that is given."""
    head, payload = http_parts(record.content)
    kind = "revisit" if original else "response" if head else "resource"
    block = head if original else record.content
    fields = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", record_id(file, record.number)),
        ("WARC-Date", warc_date(record.fields["date"])),
        ("WARC-Target-URI", record.fields["url"]),
        ("WARC-Payload-Digest", f"sha1:{sha1_base32(payload)}"),
        ("WARC-Block-Digest", f"sha1:{sha1_base32(block)}"),
        ("Content-Type", "application/http; msgtype=response" if head else record.fields["mime"]),
    ]
    if record.fields["ip"] not in ("", "-", "0.0.0.0"):
        fields.append(("WARC-IP-Address", record.fields["ip"]))
    if original:
        fields += [
            ("WARC-Profile", REVISIT_PROFILE),
            ("WARC-Refers-To", record_id(original["file"], original["number"])),
            ("WARC-Refers-To-Target-URI", original["url"]),
            ("WARC-Refers-To-Date", warc_date(original["date"])),
            ("WARC-Truncated", "length"),
        ]
    return _warc_record(fields, block)


def convert_archives(archives: DataFrame, warc_path: str, first_by: Column | None = None, revisit_bytes: int = 0) -> None:
    """Convert the ARC files named in ``archives`` (column file; see :func:`archive_files`) to WARC files under ``warc_path``.

    Of records with equal payloads of at least ``revisit_bytes`` bytes, the first becomes the original and the
    others its revisits. ``first_by`` orders them, a column over those of :func:`arc_records`; by default the oldest
    comes first. Ties go to the first file and record.
    """
    records = stored(arc_records(archives), "arc-records")
    order = F.struct((first_by if first_by is not None else F.col("date")).alias("first"), "file", "number", "url", "date")
    large = records.where(F.col("payload_bytes") >= revisit_bytes).withColumn("order", order)
    originals = large.groupBy("payload_digest").agg(F.min("order").alias("original"), F.count("*").alias("times"))
    repeated = large.join(originals.where("times > 1"), "payload_digest").where("order <> original")
    revisits = repeated.select("file", "number", "original.*")
    revisits = revisits.toDF("file", "number", "first", "original_file", "original_number", "original_url", "original_date").drop("first")
    files = records.select("file").distinct()

    def write(key: tuple, given: pa.Table, revisits: pa.Table) -> pa.Table:
        file = key[0].as_py()
        originals = {
            r["number"]: {k: r[f"original_{k}"] for k in ("file", "number", "url", "date")} for r in revisits.to_pylist()
        }
        name = f"{warc_path}/{file.rsplit('/', 1)[-1].split('.arc')[0]}-{uuid.uuid4().hex}.warc.gz"
        fs, where = file_at(name)
        fs.create_dir(where.rsplit("/", 1)[0])
        n = 0
        with _open(file) as source, fs.open_output_stream(where, compression=None) as sink:
            about = f"software: staylake\r\nformat: WARC File Format 1.1\r\nconverted-from: {file.rsplit('/', 1)[-1]}\r\n".encode()
            sink.write(_warc_record([("WARC-Type", "warcinfo"), ("WARC-Record-ID", record_id(file, -1)), ("WARC-Date", "1970-01-01T00:00:00Z"), ("Content-Type", "application/warc-fields")], about))
            for record in arc_file(source):
                sink.write(converted(record, file, originals.get(record.number)))
                n += 1
        return pa.table({"file": [name], "records": pa.array([n], pa.int64())})

    # One group is one archive: the numbers of its revisits, never payloads.
    made = _spread(files).groupBy("file").cogroup(_spread(revisits).groupBy("file")).applyInArrow(write, "file string, records long")
    made.write.parquet(f"{warc_path}/files")


_WARC_SCHEMA = pa.schema(
    [("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("date", pa.string()), ("refers_to_id", pa.string()),
     ("payload_digest", pa.string()), ("headers", pa.map_(pa.string(), pa.string())), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def read_warc(spark: SparkSession, warc_path: str, with_payload: bool = True) -> DataFrame:
    """The records that :func:`convert_archives` wrote: identifiers, dates, HTTP headers and payloads.

    A payload's digest is computed from its bytes and must equal the one declared. A revisit has the digest of
    the payload it leaves out, and null for payload_bytes and payload; see :func:`resolved`.
    """
    files = spark.read.schema("file string, records long").parquet(f"{warc_path}/files").select("file")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                rows, held = [], 0
                with _open(file) as source:
                    stream = _Unpacked(source)
                    while (line := stream.line()) is not None:
                        if not line.startswith(b"WARC/"):
                            continue
                        fields = {}
                        while (line := stream.line()) not in (None, b"\r", b""):
                            k, _, v = line.decode().rstrip("\r").partition(": ")
                            fields[k] = v
                        block = stream.take(int(fields["Content-Length"]))
                        kind = fields["WARC-Type"]
                        if kind == "warcinfo":
                            continue
                        head, payload = http_parts(block) if kind != "resource" else (b"", block)
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        own = kind != "revisit"
                        if own and sha1_base32(payload) != digest:
                            raise ValueError(f"{file}: the payload of {fields['WARC-Record-ID']} is damaged")
                        rows.append(
                            (fields["WARC-Record-ID"], kind, fields["WARC-Target-URI"], fields["WARC-Date"], fields.get("WARC-Refers-To"), digest,
                             http_headers(head), len(payload) if own else None, payload if own and with_payload else None)
                        )
                        held += len(payload) * with_payload
                        if len(rows) >= 10_000 or held > 8 * _CHUNK:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _WARC_SCHEMA)], schema=_WARC_SCHEMA)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _WARC_SCHEMA)], schema=_WARC_SCHEMA)

    return _spread(files).mapInArrow(
        run,
        "record_id string, record_type string, target_uri string, date string, refers_to_id string, payload_digest string, "
        "headers map<string,string>, payload_bytes long, payload binary",
    )


def resolved(records: DataFrame, *columns: str) -> DataFrame:
    """``records`` with ``columns`` of the record that each revisit refers to, named original_<column>."""
    originals = records.where("record_type <> 'revisit'").select(
        F.col("record_id").alias("refers_to_id"), *(F.col(c).alias(f"original_{c}") for c in columns)
    )
    own = [F.lit(None).cast(records.schema[c].dataType).alias(f"original_{c}") for c in columns]
    revisits = records.where("record_type = 'revisit'").join(originals, "refers_to_id", "left").select(*records.columns, *(f"original_{c}" for c in columns))
    return revisits.unionByName(records.where("record_type <> 'revisit'").select("*", *own))
