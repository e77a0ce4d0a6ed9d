"""Legacy ARC archives converted to WARC.

An ARC file starts with a version block. Each record is a header line, whose fields depend
on the version, and as many bytes as the line declares. The converter gives each record
what WARC asks for: an identifier made from the record's key, a W3C timestamp, a record type
and a payload digest. Of records with equal payloads, the one with the largest key is
the response, and the others are revisits that refer to it and carry only their HTTP head.

A record with an HTTP head is an HTTP response. Others, such as ``dns:`` records, are resources with the
content type that the ARC line gives. The line's address is kept.

Archives are read and written by Spark in one task per file, so a file should fit a task's
memory; written ones hold about FILE_BYTES. Gzip and plain files are read. In written files each record
is a gzip member of its own, so that readers can seek to it.

Defined results: an empty payload is a response of 0 bytes. Lines that aren't a record
header of the file's version are skipped up to the next one that is. An archive or folder
without records gives no records. Records with equal keys and payloads are all responses if
they have the largest key.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of a record's header line by version. The first is the URL and the last the length.
FIELDS = {1: 5, 2: 10}
ARC_SCHEMA = "archive string, offset long, url string, ip string, date string, mime string, head binary, payload binary"
WARC_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to": "WARC-Refers-To",
    "url": "WARC-Target-URI",
    "ip": "WARC-IP-Address",
    "date": "WARC-Date",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "Payload-Length",
}
WARC_SCHEMA = ", ".join(f"{name} string" for name in WARC_FIELDS) + ", head binary, payload binary"
#: Payloads from this size on are stored once; smaller ones cost less than a revisit.
REVISIT_BYTES = 1000
#: Parts that the records of one payload are spread over when they meet their response.
SALTS = 16
BATCH_BYTES = 16_000_000
#: Bytes of records, before compression, from which on a written file is full.
FILE_BYTES = 64_000_000
#: Says that a revisit's payload equals that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP head with its empty line, if there is one, and the payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, gap, payload = block.partition(b"\r\n\r\n")
    return head + gap, payload


def parse_arc(archive: str, data: bytes) -> Iterator[tuple]:
    """The records of one ARC file, without its version block."""
    at, fields = 0, 0
    while at < len(data):
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        line = data[at:end].split(b" ")
        if line[0].startswith(b"filedesc://") and line[-1].isdigit():
            version = data[end + 1 : end + 2]
            fields = FIELDS.get(int(version), 0) if version.isdigit() else 0
            at = end + 1 + int(line[-1])
        elif len(line) == fields and line[-1].isdigit() and line[2].isdigit():
            stop = end + 1 + int(line[-1])
            about = (x.decode("utf-8", "replace") for x in line[:4])
            yield archive, at, *about, *_split_http(data[end + 1 : stop])
            at = stop
        else:
            at = end + 1


def parse_warc(archive: str, data: bytes) -> Iterator[tuple]:
    """The records of one WARC file."""
    at = 0
    while (end := data.find(b"\r\n\r\n", at)) >= 0:
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = dict(line.split(": ", 1) for line in lines if ": " in line)
        stop = end + 4 + int(fields["Content-Length"])
        yield *(fields.get(f) for f in WARC_FIELDS.values()), *_split_http(data[end + 4 : stop])
        at = stop + 4


def _read(spark: SparkSession, folder: str, parse, schema: str) -> DataFrame:
    names = [f.split(" ")[0] for f in schema.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    target = pa.schema([(f.split(" ")[0], kinds[f.split(" ")[1]]) for f in schema.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = content.as_buffer().to_pybytes()
                data = gzip.GzipFile(fileobj=io.BytesIO(data)).read() if data[:2] == b"\x1f\x8b" else data
                rows, size = [], 0
                for row in parse(path, data):
                    rows.append(row)
                    size += len(row[-1])
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], target)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], target)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(run, schema)


def read_arcs(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all ARC files of a folder."""
    return _read(spark, folder, parse_arc, ARC_SCHEMA)


def read_warcs(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all WARC files of a folder, with a revisit's own head and no payload."""
    return _read(spark, folder, parse_warc, WARC_SCHEMA)


def record_id(key: Column) -> Column:
    """The identifier of the record with a key."""
    return F.concat(F.lit("<urn:x-arc-record:"), key.cast("string"), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """One header line; nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def _files(batches: Iterator[pa.RecordBatch], file_bytes: int) -> Iterator[pa.RecordBatch]:
    """The contents of files, each as one value, from the records in the first column."""
    members, size = [], 0

    def content() -> pa.RecordBatch:
        # A member ends with the highest byte of its length, which is 0 below 16 MB. The writer ends each value with a
        # zero byte, so that one is left out here. After a larger record it is padding, which gzip readers skip.
        return pa.RecordBatch.from_pydict({"value": pa.array([b"".join(members).removesuffix(b"\0")], pa.binary())})

    for batch in batches:
        for record in batch.column(0):
            members.append(gzip.compress(record.as_buffer(), 6, mtime=0))
            size += len(record.as_buffer())
            if size >= file_bytes:
                yield content()
                members, size = [], 0
    if members:
        yield content()


def write_warcs(records: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> None:
    """Writes ARC records with a numeric column ``key`` as WARC files into a new folder.

    A file is full once its records have ``file_bytes`` before compression.
    """
    sized = records.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload")})
    copies = (
        sized.where(F.col("size") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("key").alias("kept"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "kept", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    salted = sized.withColumn("salt", F.pmod(F.hash("key"), F.lit(SALTS)))
    joined = salted.join(copies, ["digest", "salt"], "left")
    again = F.coalesce(F.col("kept") != F.col("key"), F.lit(False))
    block = F.concat(F.col("head"), F.when(again, F.lit(b"")).otherwise(F.col("payload")))
    taken = F.try_to_timestamp(F.rpad("date", 14, "0"), F.lit("yyyyMMddHHmmss"))
    http = F.octet_length("head") > 0
    values = {
        "record_type": F.when(again, "revisit").when(http, "response").otherwise("resource"),
        "record_id": record_id(F.col("key")),
        "refers_to": F.when(again, record_id(F.col("kept"))),
        "url": F.col("url"),
        "ip": F.nullif(F.col("ip"), F.lit("-")),
        "profile": F.when(again, SAME_PAYLOAD),
        "content_type": F.when(http, "application/http; msgtype=response").otherwise(F.col("mime")),
        "date": F.date_format(taken, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "payload_digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "payload_bytes": F.col("size"),
    }
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        *[_field(field, values[name]) for name, field in WARC_FIELDS.items()],
        _field("Content-Length", F.octet_length(block)),
        F.lit("\r\n"),
    )
    record = F.concat(header.cast("binary"), block, F.lit(b"\r\n\r\n"))
    files = joined.select(record.alias("record")).mapInArrow(lambda b: _files(b, file_bytes), "value binary").select(F.col("value").cast("string"))
    files.write.options(lineSep="\0", maxRecordsPerFile=1).text(folder)
