"""Write pages as WARC archives with an index, and read chosen records back by byte range.

The index comes first: record sizes follow from header and payload lengths, so the place of every
record is known before a byte is written.  Spark's text writer then writes the archives (a record
ends in an empty line, which is the writer's line separator), so any storage that Spark writes to
will do, and a lost executor's archives are simply written again.  Pages with equal payloads are
stored once: the one with the largest key is the response, the others are revisits of it.

Reading sorts the chosen records by archive and offset and joins neighbouring byte ranges into few
larger reads.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parley.session import work_dir

ARCHIVE_BYTES = 64 << 20
READ_BYTES = 8 << 20
GAP_BYTES = 64 << 10
_END = "\r\n\r\n"
RECORDS = "key long, record_type string, refers_to long, url string, payload_bytes long, digest string, payload binary"


def base32_sha1(data: Column) -> Column:
    """SHA-1 of binary data in upper-case base 32, as WARC digests are written."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html", captured: str = "1970-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write one record per row of ``pages`` under ``path`` and return the index.

    The index has one row per record: key, archive, file, start, length, url, digest.  A null
    payload is empty.  Control characters are taken out of urls; a null url is left out.  Rows that
    share the largest key of a payload are all responses.  Other columns of ``pages`` are ignored;
    an empty table gives no archive and an empty index.
    """
    rows = pages.select(
        F.col(key).cast("long").alias("key"),
        F.regexp_replace(F.col(url), r"[\x00-\x20\x7F]", "").alias("url"),
        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"),
    ).select("*", F.octet_length("payload").cast("long").alias("size"), base32_sha1(F.col("payload")).alias("digest"))
    total = pages.agg(F.sum(F.coalesce(F.octet_length(F.col(payload)), F.lit(0)) + 600)).first()[0] or 0
    n = int(total) // archive_bytes + 1
    # Which pages are revisits is found without payloads and sent to each page's archive, so payloads move once.
    sizes = rows.select("key", "digest", "size")
    same = sizes.groupBy("digest", "size").agg(F.max("key").alias("response"), F.count("*").alias("n")).filter("n > 1").drop("n")
    revisits = sizes.join(same, ["digest", "size"]).filter("key < response").select("key", "digest", "response")
    rows = rows.withColumn("page", F.lit(True)).unionByName(revisits, allowMissingColumns=True)
    rows = rows.withColumn("archive", F.pmod(F.xxhash64("key"), F.lit(n)).cast("int")).repartition(n, "archive")
    rows = rows.withColumn("response", F.max("response").over(Window.partitionBy("archive", "key", "digest"))).filter("page")
    revisit = F.col("response").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(_END))
    block = F.octet_length("http") + F.when(revisit, 0).otherwise(F.col("size"))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.col("key"), F.lit(f">\r\nWARC-Date: {captured}"),
        F.when(F.col("url").isNull(), "").otherwise(F.concat(F.lit("\r\nWARC-Target-URI: "), F.col("url"))),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"), F.col("response"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), block, F.lit(_END), F.col("http"),
    )
    rows = rows.withColumn("http", http).withColumn("head", head)
    length = F.octet_length("head") + F.when(revisit, 0).otherwise(F.col("size")) + len(_END)
    rows = rows.withColumn("length", length.cast("long"))
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    records = rows.select("archive", "key", "length", F.concat(F.col("head").cast("binary"), body).cast("string").alias("record"))
    records = records.sortWithinPartitions("archive", "key", "length")
    records.select("archive", "record").write.partitionBy("archive").option("lineSep", _END).text(path)

    before = Window.partitionBy("archive").orderBy("key", "length").rowsBetween(Window.unboundedPreceding, -1)
    index = rows.select("key", "archive", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("start"), "length", "url", "digest")
    files = pages.sparkSession.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(F.col("path").alias("file"))
    files = files.withColumn("archive", F.regexp_extract("file", r"/archive=(\d+)/", 1).cast("int")) if total else None
    return index.join(files, "archive") if files is not None else index.withColumn("file", F.lit(""))


def _parse(record: bytes) -> tuple:
    """Key, type, key referred to, url, payload size, digest and payload of one record."""
    head, http, payload = record.split(_END.encode(), 2)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(re.search(r"-?\d+", fields[name])[0]) if name in fields else None
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return (number("WARC-Record-ID"), fields["WARC-Type"], number("WARC-Refers-To"), fields.get("WARC-Target-URI"), size, fields["WARC-Payload-Digest"].removeprefix("sha1:"), payload[: -len(_END)])


def _ranges(starts: list[int], lengths: list[int]) -> Iterator[tuple[int, int]]:
    """Runs (first, past last) of records that one read covers: close together, and not too long."""
    first = 0
    for k in range(1, len(starts) + 1):
        if k == len(starts) or starts[k] - starts[k - 1] - lengths[k - 1] > GAP_BYTES or starts[k] < starts[k - 1] or starts[k] + lengths[k] - starts[first] > READ_BYTES:
            yield first, k
            first = k


def read_records(chosen: DataFrame) -> DataFrame:
    """The records that rows of an index point to, read by byte range (columns: see RECORDS).

    Payloads of revisits are empty; their size and digest are those of the full payload.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            files, starts, lengths = (batch.column(c).to_pylist() for c in ("file", "start", "length"))
            at = 0
            while at < len(files):
                end = at
                while end < len(files) and files[end] == files[at]:
                    end += 1
                store, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", files[at]))
                with store.open_input_file(name) as source:
                    for a, b in _ranges(starts[at:end], lengths[at:end]):
                        a, b = at + a, at + b
                        data = source.read_at(starts[b - 1] + lengths[b - 1] - starts[a], starts[a])
                        found = [_parse(data[s - starts[a] : s - starts[a] + n]) for s, n in zip(starts[a:b], lengths[a:b], strict=True)]
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), _TYPES, strict=True)], names=_NAMES)
                at = end

    places = chosen.select("archive", "file", "start", "length").repartition("archive").sortWithinPartitions("archive", "start")
    return places.mapInArrow(run, RECORDS)


_NAMES = [c.split()[0] for c in RECORDS.split(", ")]
_TYPES = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()]


def archive_pages(spark: SparkSession, pages: DataFrame, path: str | None = None) -> DataFrame:
    """Write all pages to archives in a new folder, read every record back and describe it.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.  For responses, size
    and digest are taken from the payload as it was read.
    """
    path = path or f"{work_dir(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
    found = read_records(write_archives(pages, path))
    full = F.col("record_type") == "response"
    return found.select(
        F.col("key").alias("page_id"),
        F.when(full, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(full, base32_sha1(F.col("payload"))).otherwise(F.col("digest")).alias("payload_digest"),
        "record_type", "refers_to",
    )
