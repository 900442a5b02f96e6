"""A content-addressed web archive in WARC files.

Every page becomes one WARC record.  The bytes of a payload are stored once, in
the ``response`` record of the page with the smallest id; pages with the same
payload become ``revisit`` records that hold headers only.  Records name their
payload by its SHA-256 digest.

Reading takes the archive apart again: exact record headers on one side,
payloads under the digest of the bytes that were actually read on the other.
Joining both restores every record, so a damaged payload is noticed instead of
being passed on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.runtime import fresh_dir
from cartlens.sources.tables import read_table

# A blank line ends a record's header, and another one its block.
BLANK_LINE = "\r\n\r\n"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Pages carry no time of their own.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
# Payloads of fewer bytes are stored with every record.
LEAST_SHARED_BYTES = 0
RECORDS_PER_FILE = 10_000


def sha1_base32(data: Column) -> Column:
    """The SHA-1 digest in upper-case base32, as WARC headers give it."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, 10 * k + 1, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_records(pages: DataFrame, date: str = UNKNOWN_DATE, least_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """One WARC record (column ``value``, without its closing blank line) per row of ``pages``.

    Reads ``page_id``, ``url`` and ``html``.  A null html is an empty payload, a
    null url gives no target header, and control characters in a url are
    percent-encoded.  Of rows equal in id and payload, one is the response.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("sha256", F.sha2("html", 256))
    shared = (
        rows.where(F.octet_length("html") >= least_bytes)
        .groupBy("sha256")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
    )
    rows = rows.join(shared, "sha256", "left")
    revisit = F.col("copies").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    payload = F.when(revisit, F.lit("")).otherwise(F.col("html"))
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), sha1_base32(F.col("html"))),
        F.concat(F.lit("Payload-SHA256: "), F.col("sha256")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.octet_length(payload) + len(HTTP_HEADER)).cast("string")),
    ]
    return rows.select(F.concat(F.concat_ws("\r\n", *fields), F.lit(BLANK_LINE + HTTP_HEADER), payload).alias("value"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC files, one or more per task."""
    options = {"lineSep": BLANK_LINE, "compression": "gzip", "maxRecordsPerFile": RECORDS_PER_FILE}
    records.write.options(**options).text(path)


def split_records(chunks: Iterator[str]) -> Iterator[tuple[str, bytes]]:
    """(header, block) of each record in a WARC stream that was cut at its blank lines.

    Blocks may hold blank lines themselves: their ends are found by length.
    """
    held: list[bytes] = []
    size, header, length = 0, None, 0
    for chunk in chunks:
        held.append(chunk.encode() + BLANK_LINE.encode())
        size += len(held[-1])
        while size and (header is None or size >= length + len(BLANK_LINE)):
            data = b"".join(held)
            if header is None:
                head, _, data = data.partition(BLANK_LINE.encode())
                header = head.decode()
                length = int(re.search(r"(?im)^Content-Length: *(\d+)", header)[1])
            else:
                yield header, data[:length]
                # A file may end within a blank line that the reader completed.
                header, data = None, data[length + len(BLANK_LINE) :].lstrip(b"\r\n")
            held, size = [data], len(data)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """(``header``, ``payload``) of every record; a revisit's payload is null.

    Gzipped files are read as a stream by one task each, so a task holds one
    record at a time.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for header, block in split_records(value.as_py() for batch in batches for value in batch.column(0)):
            revisit = "\nWARC-Type: revisit" in header
            rows.append((header, None if revisit else block.partition(BLANK_LINE.encode())[2]))
            size += len(block)
            if size > 1 << 23:
                yield to_batch(rows)
                rows, size = [], 0
        yield to_batch(rows)

    def to_batch(rows: list[tuple[str, bytes | None]]) -> pa.RecordBatch:
        columns = [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["header", "payload"])

    chunks = spark.read.option("lineSep", BLANK_LINE).text(path)
    return chunks.mapInArrow(parse, "header string, payload binary")


def header_field(name: str) -> Column:
    """The value of a header field, null if the header lacks it."""
    return F.nullif(F.regexp_extract("header", rf"\n{name}: ([^\r]*)", 1), F.lit(""))


def restore_records(archive: DataFrame) -> DataFrame:
    """(``header``, ``payload``) of every record with its whole payload.

    Payloads are found under the SHA-256 digest of their stored bytes.  A record
    whose payload is missing or damaged ends the job with an error.
    """
    payloads = archive.where("payload is not null").select(F.sha2("payload", 256).alias("sha256"), "payload")
    payloads = payloads.groupBy("sha256").agg(F.first("payload").alias("payload"))
    headers = archive.select("header", header_field("Payload-SHA256").alias("sha256"))
    missing = F.raise_error(F.concat(F.lit("no intact payload for the record "), F.col("header")))
    return headers.join(payloads, "sha256", "left").select(
        "header", F.coalesce("payload", missing.cast("binary")).alias("payload")
    )


def page_archive_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC files, read these back and describe every record."""
    path = fresh_dir(spark, "warc")
    write_warc(page_records(read_table(spark, root, "pages")), path)
    records = restore_records(read_warc(spark, path))
    page = r"<urn:page:(\d*)>"
    number = lambda field: F.nullif(F.regexp_extract(header_field(field), page, 1), F.lit("")).cast("long")
    return records.select(
        number("WARC-Record-ID").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"),
    )
