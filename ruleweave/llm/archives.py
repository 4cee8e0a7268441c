"""Legacy ARC archives to WARC: conversion, writing and reading back.

An ARC file opens with a version block and holds records of one header line, a
declared number of bytes and a line end. Version 1 header lines have five
fields, version 2 has ten. WARC records carry more, so identifiers, timestamps,
types and digests are made from what an ARC record has.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ruleweave.llm.text import saved
from ruleweave.session import ship_package

ARC_FIELDS = {
    "1": ("url", "ip", "date", "content_type", "length"),
    "2": ("url", "ip", "date", "content_type", "result", "checksum", "location", "offset", "filename", "length"),
}
#: Payloads with fewer bytes are stored again rather than referred to.
LEAST_SHARED = 100
#: Records read from WARC files leave a task in batches of about this many bytes.
BATCH_BYTES = 16_000_000
RECORD_SQL = ("record_id string, url string, ip string, date string, type string, content_type string, "
              "head binary, payload binary, payload_digest string")


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of each record in an ARC file, its version
    block first. Gzip, in one or many members, is unpacked. A file that ends
    inside a record raises ``ValueError``."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at, fields = 0, ARC_FIELDS["1"]
    while at < len(content):
        end = content.find(b"\n", at)
        if end == at:
            at += 1
            continue
        line = content[at : end if end >= 0 else len(content)].decode("utf-8", "replace").rstrip("\r")
        if line.startswith("filedesc:"):
            values = dict(zip(ARC_FIELDS["1"], line.rsplit(" ", 4) if line.count(" ") < 9 else line.split(" ")))
            values["length"] = line.rsplit(" ", 1)[1]
        else:
            values = dict(zip(fields, line.rsplit(" ", len(fields) - 1)))
        if end < 0 or not values.get("length", "").isdigit() or end + 1 + int(values["length"]) > len(content):
            raise ValueError(f"no whole ARC record at byte {at}: {line[:200]!r}")
        body = content[end + 1 : end + 1 + int(values["length"])]
        if line.startswith("filedesc:"):
            fields = ARC_FIELDS.get(body[:1].decode("latin-1"), ARC_FIELDS["1"])
        yield values, body
        at = end + 1 + len(body)


def warc_fields(name: str, number: int, values: dict[str, str], body: bytes) -> tuple:
    """The WARC counterpart of an ARC record, as ``RECORD_SQL``. The identifier
    depends on the archive's name and the record's number in it alone."""
    url, date = values["url"], values["date"].ljust(14, "0")
    iso = f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"
    head, payload, kind, content = b"", body, "resource", values["content_type"]
    if url.startswith("filedesc:"):
        kind, content = "warcinfo", "application/warc-fields"
    elif body.startswith(b"HTTP/"):
        top, gap, rest = body.partition(b"\r\n\r\n")
        head, payload, kind, content = top + gap, rest, "response", "application/http; msgtype=response"
    identifier = f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{number}')}"
    return identifier, url, values["ip"], iso, kind, content, head, payload, hashlib.sha256(payload).hexdigest()


def convert(archives: DataFrame) -> DataFrame:
    """The records of ARC files as WARC fields (``RECORD_SQL``). ``archives``
    has ``path`` and ``content``, as Spark's ``binaryFile`` source reads them.
    NULL and empty files have no records."""
    ship_package()

    def records(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORD_SQL.split(", ")]
        kinds = [pa.binary() if n in ("head", "payload") else pa.string() for n in names]
        for batch in source:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows = [warc_fields(path or "", k, *record) for k, record in enumerate(arc_records(content.as_py() or b""))]
                for start in range(0, len(rows), 500):
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows[start : start + 500]), kinds)], names)

    return archives.select("path", "content").mapInArrow(records, RECORD_SQL)


def refer_to_first(records: DataFrame, order: str) -> DataFrame:
    """Turn responses that repeat a payload of ``LEAST_SHARED`` bytes or more
    into revisits of the one with the smallest ``order``. Adds ``refers_to``
    (its ``record_id``) and ``refers_to_order``; both NULL for the others.

    Repeats are found by digests alone. Payloads only move by their record's
    identifier, so a page that is stored everywhere doesn't meet in one task."""
    shared = (F.col("type") == "response") & (F.octet_length("payload") >= LEAST_SHARED)
    digests = saved(records.where(shared).select("record_id", "payload_digest", F.col(order).alias("place")), "payload_digests")
    first = (digests.groupBy("payload_digest").agg(F.min(F.struct("place", "record_id")).alias("first"), F.count("*").alias("times"))
             .where("times > 1").select("payload_digest", "first"))
    again = digests.join(first, "payload_digest").where("first.record_id <> record_id").select(
        "record_id", F.col("first.record_id").alias("refers_to"), F.col("first.place").alias("refers_to_order")).dropDuplicates(["record_id"])
    return records.join(again, "record_id", "left").withColumn("type", F.when(F.col("refers_to").isNotNull(), "revisit").otherwise(F.col("type")))


def write_warc(records: DataFrame, path: str, per_file: int = 20_000) -> None:
    """Write records as gzipped WARC 1.1 files of at most ``per_file`` records.
    A revisit keeps the HTTP head and leaves the payload out."""
    block = F.when(F.col("type") == "revisit", F.col("head")).otherwise(F.concat("head", "payload"))

    def line(name: str, value) -> F.Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.col("type")), line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Date", F.col("date")), line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")), line("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        line("WARC-Profile", F.when(F.col("type") == "revisit", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("Content-Type", F.col("content_type")), line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    # Text rows are written byte by byte, and the line end given here is the one that closes a WARC record.
    records.select(F.concat(header.cast("binary"), block).cast("string").alias("value")).write.option("lineSep", "\r\n\r\n").option(
        "compression", "gzip").option("maxRecordsPerFile", per_file).text(path)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record in a WARC
    file, plain or gzipped. Most archives have a gzip member for each record;
    they are unpacked one after the other, never the whole file at once. A file
    that ends inside a record raises ``ValueError``."""
    packed = content[:2] == b"\x1f\x8b"
    stream = gzip.GzipFile(fileobj=io.BytesIO(content)) if packed else io.BytesIO(content)
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"the WARC file ends inside record {fields.get('warc-record-id')}")
        yield fields, block


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``(record_id, type, date, url, payload_digest, refers_to, head, payload)``
    of every record in the WARC files under ``path``."""
    ship_package()
    names = ("warc-record-id", "warc-type", "warc-date", "warc-target-uri", "warc-payload-digest", "warc-refers-to")
    columns = ("record_id", "type", "date", "url", "payload_digest", "refers_to", "head", "payload")

    def read(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.string() if k < 6 else pa.binary()) for k, c in enumerate(zip(*rows))], columns)

        for batch in source:
            for content in batch.column("content"):
                rows, size = [], 0
                for fields, block in warc_records(content.as_py()):
                    http = "application/http" in fields.get("content-type", "")
                    top, gap, rest = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
                    rows.append((*((fields.get(n) or "").strip("<>").removeprefix("sha256:") or None for n in names), top + gap, rest))
                    size += len(block)
                    if len(rows) == 500 or size >= BATCH_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    schema = ", ".join(f"{c} {'string' if k < 6 else 'binary'}" for k, c in enumerate(columns))
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.{txt,txt.gz,warc,warc.gz}").load(path).select("content").mapInArrow(read, schema)
