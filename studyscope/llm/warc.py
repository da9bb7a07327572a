"""Web archives: write captures as WARC records, read archives back, and join each capture's records.

Writing and reading go through Spark's text files, so any storage that Spark knows will do, archives are streamed, and a
task holds one record at a time. Archives must be compressed as a whole or per record with gzip, as is usual; then one
task reads a file in order. Reading cuts them at the name of the format, with which every record begins. Where a payload
contains it, the parts are joined again by the record's Content-Length.

Results for odd input: a null payload is written as empty; a record that ends before its Content-Length, because the
next one or the next file begins, keeps what there is and is marked ``truncated``; requests and metadata without a link to a capture in the archives are dropped by
:func:`assemble`; a capture without them has empty lists; an empty folder of archives gives no rows.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import deque
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyscope.operators.joins import join_small
from studyscope.session import new_work_folder

BREAK = "\r\n"
BETWEEN = "\r\n\r\n"

#: Begins every record. No part of it repeats its start, which Spark's reader of lines needs at the edges of its buffers.
SEPARATOR = "WARC/"
#: What follows it there.
VERSION = re.compile(rb"\d+\.\d+\r\n[\w-]+:")

#: Equal payloads from this size on are written once.
MIN_REVISIT_BYTES = 1000

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = ("record_id string, record_type string, concurrent_to array<string>, refers_to string, target_uri string, date string, "
          "http_header string, payload binary, payload_bytes bigint, payload_digest string, truncated boolean")


def record_id(kind: str, capture_id: Column) -> Column:
    """The URI of a capture's record of one kind."""
    return F.concat(F.lit(f"<urn:{kind}:"), capture_id.cast("string"), F.lit(">"))


def revisits(captures: DataFrame) -> DataFrame:
    """``capture_id`` and ``original``: captures whose payload also stands in the one with the largest id."""
    digests = captures.select("capture_id", F.octet_length("payload").alias("n"), F.sha1("payload").alias("digest"))
    folder = new_work_folder(captures.sparkSession, "digests")
    digests.where(F.col("n") >= MIN_REVISIT_BYTES).write.parquet(folder)
    digests = captures.sparkSession.read.parquet(folder)
    originals = digests.groupBy("digest").agg(F.max("capture_id").alias("original"), F.count("*").alias("copies"))
    return digests.join(originals.where("copies > 1"), "digest").where("capture_id <> original").select("capture_id", "original")


def write_archives(captures: DataFrame, folder: str) -> None:
    """Write a response (or revisit), a request and a metadata record for each capture.

    ``captures`` has ``capture_id``, ``url``, ``date`` (as it shall stand in the records), ``payload``, ``request``
    and ``metadata`` (text).
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload")
    captures = captures.select("capture_id", "url", "date", payload, "request", "metadata")
    found = new_work_folder(captures.sparkSession, "revisits")
    revisits(captures).write.parquet(found)
    known = join_small(captures, captures.sparkSession.read.parquet(found), "capture_id", "left")
    again = F.col("original").isNotNull()
    response = record_id("response", F.col("capture_id"))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20")

    def field(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit(BREAK))

    def record(kind: Column | str, identity: Column, content_type: str, fields: list[Column], block: Column) -> Column:
        header = [F.lit(f"WARC/1.1{BREAK}"), field("WARC-Type", kind), field("WARC-Record-ID", identity),
                  field("WARC-Date", F.col("date")), field("WARC-Target-URI", url), *fields,
                  field("Content-Type", content_type), field("Content-Length", F.octet_length(block).cast("string"))]
        return F.concat(*header, F.lit(BREAK), block)

    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}"),
        field("Content-Length", F.octet_length("payload").cast("string")), F.lit(BREAK),
    )
    original = F.when(again, F.concat(
        field("WARC-Refers-To", record_id("response", F.col("original"))), field("WARC-Profile", REVISIT_PROFILE)
    )).otherwise("")
    payload = F.when(again, F.lit("")).otherwise(F.col("payload").cast("string"))
    with_response = field("WARC-Concurrent-To", response)
    records = F.array(
        record(F.when(again, "revisit").otherwise("response"), response, "application/http; msgtype=response",
               [field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1("payload"))), original], F.concat(http, payload)),
        record("request", record_id("request", F.col("capture_id")), "application/http; msgtype=request", [with_response],
               F.coalesce("request", F.lit(""))),
        record("metadata", record_id("metadata", F.col("capture_id")), "application/warc-fields", [with_response],
               F.coalesce("metadata", F.lit(""))),
    )
    known.select(F.explode(records).alias("value")).write.option("lineSep", BETWEEN).option("compression", "gzip").text(folder)


def parsed(header: bytes, block: bytes, truncated: bool) -> dict:
    """One record as a row."""
    fields, concurrent_to = {}, []
    for line in header.decode("utf-8", "replace").split(BREAK)[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
        if name.strip().lower() == "warc-concurrent-to":  # the one field that a record may repeat
            concurrent_to.append(value.strip())
    http, payload = None, block
    if fields.get("content-type", "").startswith("application/http"):
        start, _, payload = block.partition(BETWEEN.encode())
        http = start.decode("utf-8", "replace")
    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    if fields.get("warc-type") == "revisit":
        declared = [line.partition(":")[2] for line in (http or "").split(BREAK) if line.lower().startswith("content-length:")]
        size = int(declared[0]) if declared else None
        digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
        if digest and len(digest) == 32:  # base32, the other common spelling
            digest = base64.b32decode(digest.upper()).hex()
    return {
        "record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
        "concurrent_to": concurrent_to, "refers_to": fields.get("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"), "http_header": http,
        "payload": payload, "payload_bytes": size, "payload_digest": digest, "truncated": truncated,
    }


class Record:
    """A record put together from the pieces between two names of the format."""

    def __init__(self, piece: bytes):
        self.pieces, self.size, self.header, self.length, self.is_cut = [piece], len(piece), None, 0, False
        self.find_header()

    def find_header(self) -> None:
        """Read the length of the block once the header is there as a whole."""
        header, end, _ = SEPARATOR.encode().join(self.pieces).partition(BETWEEN.encode())
        if end:
            self.header = header
            sizes = [line.partition(b":")[2] for line in header.split(b"\r\n") if line.lower().startswith(b"content-length:")]
            self.length = int(sizes[0]) if sizes and sizes[0].strip().isdigit() else 0

    def add(self, piece: bytes) -> None:
        """The next piece, which may or may not belong to the record."""
        self.pieces.append(piece)
        self.size += len(SEPARATOR) + len(piece)
        if self.header is None:
            self.is_cut = bool(VERSION.match(piece))
            if not self.is_cut:
                self.find_header()

    def finished(self) -> bool:
        """Whether all that the record may have is there; without a whole header, it ends where the next one begins."""
        if self.header is None:
            return self.is_cut
        return self.size >= len(self.header) + len(BETWEEN) + self.length

    def parse(self) -> tuple[dict, list[bytes]]:
        """The record as a row, and the pieces that belong to later ones."""
        data = SEPARATOR.encode().join(self.pieces)
        header, _, block = data.partition(BETWEEN.encode())
        rest = []
        if self.header is None or block[self.length :].strip(b"\r\n") or len(block) < self.length:
            # The stated length doesn't end where a record does, so the next record begins earlier, if there is one.
            cut = next((i for i, piece in enumerate(self.pieces) if i and VERSION.match(piece)), len(self.pieces))
            rest = self.pieces[cut:]
            header, _, block = SEPARATOR.encode().join(self.pieces[:cut]).partition(BETWEEN.encode())
        return parsed(header, block[: self.length], self.header is None or len(block) < self.length), rest


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """A row per record; sizes and digests are those of the whole payload, also where ``payload`` is left out."""
    pieces = spark.read.option("lineSep", SEPARATOR).text(folder).select(F.col("value").cast("binary"))
    rows = spark.createDataFrame([], RECORD).toArrow().schema
    dropped = {} if with_payload else {"payload": None}

    def records(batches):
        record = None
        for batch in chain(batches, [None]):
            found, ahead = [], deque(() if batch is None else batch.column(0).to_pylist())
            while ahead or (batch is None and record):
                if ahead and record:
                    record.add(ahead.popleft())
                elif ahead:
                    piece = ahead.popleft()
                    record = Record(piece) if VERSION.match(piece) else None  # nothing else begins a record
                if record and (record.finished() or (batch is None and not ahead)):
                    row, rest = record.parse()
                    found.append(row | dropped)
                    ahead.extendleft(reversed(rest))
                    record = None
            yield pa.RecordBatch.from_pylist(found, schema=rows)

    return pieces.mapInArrow(records, RECORD)


def memberships(records: DataFrame) -> DataFrame:
    """``record_id`` and ``capture``: the responses (or revisits) that other records are concurrent to.

    Either record of a link may name the other, and links are followed through records that aren't responses.
    """
    spark, folder = records.sparkSession, new_work_folder(records.sparkSession, "memberships")
    is_capture = F.col("record_type").isin("response", "revisit").alias("is_capture")
    records.select("record_id", is_capture, F.explode_outer("concurrent_to").alias("other")).write.parquet(f"{folder}/named")
    named = spark.read.parquet(f"{folder}/named")
    captures = named.where("is_capture").select("record_id").distinct()
    links = named.where("other is not null").select("record_id", "other")
    links = links.union(links.select("other", "record_id")).distinct()
    links.join(captures.withColumn("capture", F.col("record_id")), "record_id", "left").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    found = new = links.where("capture is not null").select(F.col("other").alias("record_id"), "capture")
    between = links.where("capture is null").select("record_id", "other")
    between.join(captures.withColumnRenamed("record_id", "other"), "other", "left_anti").write.parquet(f"{folder}/between")
    between, turn = spark.read.parquet(f"{folder}/between"), 0
    while not between.isEmpty() and not new.isEmpty():
        reached = between.join(new, "record_id").select(F.col("other").alias("record_id"), "capture").distinct()
        reached.join(found, ["record_id", "capture"], "left_anti").write.parquet(f"{folder}/{turn}")
        new, turn = spark.read.parquet(f"{folder}/{turn}"), turn + 1
        found = found.union(new)
    return found


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: its ``response`` (or revisit) record, and lists of its ``requests`` and ``metadata``.

    Records belong to the response that they are concurrent to, directly or through other records.
    """
    record = F.struct("*").alias("record")
    responses = records.where(F.col("record_type").isin("response", "revisit")).select("record_id", record)
    others = records.where(F.col("record_type").isin("request", "metadata")).select("record_id", record)
    joined = others.join(memberships(records), "record_id")
    kinds = {"requests": "request", "metadata": "metadata"}
    lists = [F.collect_list(F.when(F.col("record.record_type") == kind, F.col("record"))).alias(name) for name, kind in kinds.items()]
    grouped = joined.groupBy(F.col("capture").alias("record_id")).agg(*lists)
    empty = F.array().cast(grouped.schema["requests"].dataType)
    return responses.join(grouped, "record_id", "left").select(
        "record_id", F.col("record").alias("response"), *[F.coalesce(name, empty).alias(name) for name in kinds]
    )
