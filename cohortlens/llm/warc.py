"""WARC archives: web captures written once per payload, and read back as a table of bounded chunks.

No row holds a whole record. A long payload is written in segments, which the format
has for this ("continuation" records), and is read as rows of record id and chunk number.
Each chunk carries the length and SHA-1 digest of its payload up to there, so the last one has
those of the whole; a running digest makes them, and nothing is gathered again.

Of captures with equal payloads of ``min_bytes`` or more, the one with the largest id is
written in full; the others are "revisit" records that refer to it. Archives are written
and read by Spark's own text source, so any store that Spark reaches will do.

A null payload is an empty one. Rows that share id and payload are captures of their own. A null
id is read back as null. Line breaks in a URL are written as %0D and %0A.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tables import read_table, use_small_batches
from cohortlens.session import fresh_folder, materialize

MIN_BYTES = 1_000  # a shorter payload is written each time
SEGMENT_BYTES = 2**20
CHUNK_BYTES = 2**20
BATCH_BYTES = 2**23
ID = "urn:capture:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNKS = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
    ("chunk", pa.int64()), ("data", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("last", pa.bool_())])
CHUNK_COLUMNS = ("record_id string, record_type string, url string, refers_to string, chunk long, data binary, "
                 "payload_bytes long, payload_digest string, last boolean")


def _base32(digest: Column) -> Column:
    """A hexadecimal SHA-1 digest as archives write it."""
    parts = [F.lpad(F.conv(F.substring(digest, 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def revisits(captures: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """(id, digest, refers_to): the captures whose payload another one with a larger id has."""
    own = captures.select("id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("n")).where(F.col("n") >= min_bytes)
    # Copies are counted before they are joined, and payloads without copies are not joined at all.
    largest = own.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    return own.join(largest.drop("copies"), "digest").where("id < refers_to").select("id", "digest", "refers_to").distinct()


def _head(**fields: Column | str | None) -> Column:
    """The head of a record; fields that are NULL are left out."""
    lines = [F.concat(F.lit(f"{name.replace('_', '-')}: "), F.lit(value), F.lit("\r\n")) for name, value in fields.items()]
    return F.concat(F.lit("WARC/1.1\r\n"), F.concat_ws("", *lines), F.lit("\r\n"))


def write_archives(captures: DataFrame, folder: str, min_bytes: int = MIN_BYTES, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write captures (id long, url, payload as text or bytes) as compressed archives, one per task."""
    captures = captures.select("id", "url", F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"))
    found = materialize(revisits(captures, min_bytes))
    rows = captures.withColumn("digest", F.sha1("payload")).join(found, ["id", "digest"], "left")
    name = lambda x: F.concat(F.lit(f"<{ID}"), x.cast("string"), F.lit(">"))
    again, size = F.col("refers_to").isNotNull(), F.octet_length("payload")
    reply = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit("\r\n\r\n"))
    count = F.when(again, 1).otherwise(F.greatest(F.lit(1), F.ceil(size / segment_bytes))).cast("int")
    rows = rows.select(
        "url", "digest", "refers_to", name(F.coalesce(F.col("id").cast("string"), F.lit(""))).alias("name"), reply.alias("reply"),
        size.alias("size"), count.alias("count"), F.posexplode(F.transform(
            F.sequence(F.lit(1), count), lambda k: F.when(again, F.lit(b"")).otherwise(
                F.substr("payload", (k - 1) * segment_bytes + 1, F.lit(segment_bytes))))).alias("segment", "data"))
    number, several = F.col("segment") + 1, F.col("count") > 1
    now = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    first = _head(
        WARC_Type=F.when(again, "revisit").otherwise("response"), WARC_Record_ID=F.col("name"), WARC_Date=now,
        WARC_Target_URI=F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")),
        WARC_Refers_To=name(F.col("refers_to")), WARC_Profile=F.when(again, PROFILE),
        WARC_Payload_Digest=F.concat(F.lit("sha1:"), _base32(F.col("digest"))), WARC_Segment_Number=F.when(several, "1"),
        Content_Type="application/http; msgtype=response", Content_Length=F.octet_length("reply") + F.octet_length("data"))
    later = _head(
        WARC_Type="continuation", WARC_Record_ID=F.concat(F.expr("left(name, length(name) - 1)"), F.lit(":"), number, F.lit(">")),
        WARC_Date=now, WARC_Segment_Origin_ID=F.col("name"), WARC_Segment_Number=number,
        WARC_Segment_Total_Length=F.when(number == F.col("count"), F.octet_length("reply") + F.col("size")),
        Content_Length=F.octet_length("data"))
    start = F.when(F.col("segment") == 0, F.concat(first, F.col("reply"))).otherwise(later)
    # A record ends with two line breaks; the writer adds the last character.
    record = F.concat(start.cast("binary"), F.col("data"), F.lit(b"\r\n\r"))
    rows.select(record.cast("string").alias("value")).write.option("lineSep", "\n").option("compression", "gzip").text(folder)


class _Stream:
    """Bytes from blocks that arrive one by one."""

    def __init__(self, blocks: Iterator[bytes]):
        self.blocks, self.data, self.at = blocks, b"", 0

    def more(self) -> bool:
        block = next(self.blocks, b"")
        self.data, self.at = self.data[self.at :] + block, 0
        return bool(block)

    def head(self) -> bytes:
        """What comes before the next empty line; nothing at the end."""
        while (end := self.data.find(b"\r\n\r\n", self.at)) < 0:
            if not self.more():
                if self.data[self.at :].strip():
                    raise ValueError("the archive ends inside a record")
                return b""
        head, self.at = self.data[self.at : end], end + 4
        return head

    def take(self, n: int) -> bytes:
        """The next ``n`` bytes."""
        parts = []
        while n:
            if self.at == len(self.data) and not self.more():
                raise ValueError("the archive ends inside a record")
            parts.append(self.data[self.at : self.at + n])
            self.at += len(parts[-1])
            n -= len(parts[-1])
        return b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    lines = (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}


def _hex(digest: str | None) -> str | None:
    """A digest of an archive as hexadecimal digits; base32 is usual."""
    value = (digest or "").rpartition(":")[2]
    return base64.b32decode(value).hex() if len(value) == 32 else value.lower() or None


def chunks(blocks: Iterator[bytes], chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """The rows of CHUNKS for one archive. Segments of a record must follow each other."""
    stream, record, digest, size, chunk = _Stream(blocks), None, hashlib.sha1(), 0, 0
    while head := stream.head():
        fields = _fields(head)
        kind, left = fields.get("warc-type"), int(fields["content-length"])
        reply: dict[str, str] = {}
        if kind == "continuation":
            if not record or fields.get("warc-segment-origin-id") != record[0]:
                raise ValueError(f"a segment is apart from its record: {fields.get('warc-record-id')}")
            last = "warc-segment-total-length" in fields
        else:
            record = fields.get("warc-record-id"), kind, fields.get("warc-target-uri"), fields.get("warc-refers-to")
            digest, size, chunk, last = hashlib.sha1(), 0, 0, "warc-segment-number" not in fields
            if left and fields.get("content-type", "").startswith("application/http"):
                head = stream.head()
                left -= len(head) + 4
                reply = _fields(head)
        if kind == "revisit" and "content-length" in reply:
            # Such a record holds no payload; its heads tell the length and digest of the one it stands for.
            yield *record, 0, b"", int(reply["content-length"]), _hex(fields.get("warc-payload-digest")), True
        else:
            while True:
                data = stream.take(min(left, chunk_bytes))
                left -= len(data)
                digest.update(data)
                size += len(data)
                yield *record, chunk, data, size, digest.hexdigest(), last and not left
                chunk += 1
                if not left:
                    break
        stream.take(4)  # the line breaks after a record


def read_archives(spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """All records of the compressed archives in ``folder`` as chunks (see CHUNKS), in order within a record."""
    use_small_batches(spark)
    lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.gz").text(folder)
    lines = lines.select(F.xxhash64("_metadata.file_path").alias("file"), F.concat("value", F.lit("\n")).cast("binary").alias("line"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
        for batch in batches:
            for file, own in groupby(zip(*batch.to_pydict().values()), itemgetter(0)):
                yield file, b"".join(line for _, line in own)

    def in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        table = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), CHUNKS.types)], schema=CHUNKS)
        for _, own in groupby(blocks(batches), itemgetter(0)):
            for row in chunks((data for _, data in own), chunk_bytes):
                rows.append(row)
                size += len(row[5])
                if size > BATCH_BYTES or len(rows) >= 10_000:
                    yield table()
                    rows, size = [], 0
        if rows:
            yield table()

    return lines.mapInArrow(in_task, CHUNK_COLUMNS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages of ``folder`` as archives and read back each one's length, digest and kind of record."""
    out = fresh_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages").select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload")), out)
    number = lambda x: F.regexp_extract(x, r"(-?\d+)>$", 1).try_cast("long")
    return read_archives(spark, out).where("last").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
