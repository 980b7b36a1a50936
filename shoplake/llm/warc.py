"""Write pages as WARC archives and read archives back in parallel.

A record says how long it is, so each leads to the next; only the chain from a file's start tells where records
really begin, as a payload may hold what looks like one. Tasks look for record starts in blocks of a file and find where
the chain from each would leave the block. Pointer jumping over these exits then gives the one real entry into
every block, from which its records are read.
"""

from __future__ import annotations

import base64
import hashlib
import re
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.ranges import file_blocks, open_file
from shoplake.session import run_dir

MAGIC, LINE, END = b"WARC/1.", "\r\n", b"\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: So much is read behind a block at first; longer headers are read on to their end.
HEADER_BYTES = 1 << 16
_START = re.compile(rb"WARC/1\.\d+\r\n")
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 digest in base 32: five hex digits make four characters."""
    digest = F.sha1(payload)
    parts = [F.conv(F.substring(digest, 1 + 5 * k, 5), 16, 10).cast("int") for k in range(8)]
    return F.concat(*[F.substring(F.lit(_BASE32), F.shiftright(p, shift).bitwiseAND(31) + 1, F.lit(1))
                      for p in parts for shift in (15, 10, 5, 0)])


def write_archives(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z", least: int = 0) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to WARC files under ``path``.

    Of equal payloads of at least ``least`` bytes, that with the smallest page_id is written whole; the others are revisit
    records that refer to it. A null html is an empty payload, a null url an empty one. Line breaks in a url become spaces.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", sha1_base32(html).alias("digest"), F.octet_length(html).alias("size"))
    firsts = digests.where(F.col("size") >= least).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # Written and read again, so that the planner knows how many digests repeat before it moves any payload.
    copies = f"{run_dir(spark, 'warc')}/copies"
    firsts.select("digest", "first").write.parquet(copies)
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ").alias("url"), html.alias("html"),
                        sha1_base32(html).alias("digest")).join(spark.read.parquet(copies), "digest", "left")
    revisit = F.col("first") != F.col("page_id")
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    content = F.when(revisit, F.lit(HTTP)).otherwise(F.concat(F.lit(HTTP), "html"))
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", name(F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
        ("WARC-Date", F.lit(date)), ("WARC-Target-URI", F.col("url")), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Refers-To", F.when(revisit, name(F.col("first")))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("X-Payload-Length", F.when(revisit, F.octet_length("html"))),
        ("Content-Type", F.lit("application/http; msgtype=response")), ("Content-Length", F.octet_length("content"))]
    lines = [F.when(value.isNotNull(), F.concat(F.lit(f"{key}: "), value.cast("string"), F.lit(LINE))).otherwise("") for key, value in fields]
    record = F.concat(F.lit(f"WARC/1.1{LINE}"), *lines, F.lit(LINE), "content")
    rows.withColumn("content", content).select(record.alias("value")).write.option("lineSep", END.decode()).text(path)


class _Part:
    """The bytes of a file from ``start`` on, as far as they were needed."""

    def __init__(self, file: BinaryIO, start: int, end: int):
        self.file, self.start, self.data = file, start, b""
        self.reach(end - start)

    def reach(self, size: int) -> bool:
        """Read on until there are ``size`` bytes or the file ends; tells whether that gave any."""
        had = len(self.data)
        if size > had:
            self.file.seek(self.start + had)
            self.data += self.file.read(size - had)
        return len(self.data) > had


def _header(part: _Part, at: int) -> tuple[dict[str, str], int, int] | None:
    """Fields of the record that starts at ``at``, where its content starts, and where the next record does."""
    if not (first := _START.match(part.data, at)):
        return None
    fields, line = {}, first.end()
    while (stop := part.data.find(b"\r\n", line)) != line:
        if stop < 0:
            if not part.reach(2 * len(part.data) + HEADER_BYTES):
                return None
            continue
        if part.data.startswith(MAGIC, line):  # no field starts so: the first line was part of a payload
            return None
        name, colon, value = part.data[line:stop].decode("utf-8", "replace").partition(": ")
        if colon:
            fields[name] = value
        line = stop + 2
    if not (length := fields.get("Content-Length", "")).isdecimal():
        return None
    return fields, line + 2, line + 2 + int(length) + len(END)


def _exits(batches):
    """For each possible record start in a block, where the chain of records from it leaves the block."""
    for batch in batches:
        rows = []
        for block in batch.to_pylist():
            with open_file(block["path"]) as file:
                part = _Part(file, block["start"], block["end"] + HEADER_BYTES)
                size, at, nexts = block["end"] - block["start"], 0, {}
                while 0 <= (at := part.data.find(MAGIC, at)) < size:
                    # Records start on a new line; what is before the block's first bytes isn't known here.
                    if (at < 2 or part.data.startswith(b"\r\n", at - 2)) and (found := _header(part, at)):
                        nexts[at] = found[2]
                    at += 1
            exits: dict[int, int] = {}
            for at in sorted(nexts, reverse=True):
                exits[at] = exits.get(nexts[at], -1) if nexts[at] < size else nexts[at]
            rows += [(block["path"], block["start"] + a, block["start"] + e) for a, e in exits.items() if e >= 0]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 3, (pa.string(), pa.int64(), pa.int64()))],
                              ["path", "at", "exit"])


def _entries(blocks: DataFrame, exits: DataFrame) -> DataFrame:
    """(path, at): the starts of records that the chain from each file's start enters blocks by, by pointer jumping."""
    reached = blocks.select("path", F.lit(0).cast("long").alias("at")).distinct()
    longest = blocks.groupBy("path").count().agg(F.max("count")).first()[0] or 1
    for _ in range((longest - 1).bit_length()):
        step = reached.join(exits, ["path", "at"]).select("path", F.col("exit").alias("at"))
        reached = reached.union(step).distinct().checkpoint()
        onward = exits.select("path", F.col("at").alias("exit"), F.col("exit").alias("further"))
        exits = exits.join(onward, ["path", "exit"]).select("path", "at", F.col("further").alias("exit")).checkpoint()
    return reached


def _records(batches):
    """The records of a block from its entry on."""
    names = ("path", "at", "type", "record_id", "uri", "refers_to", "payload_bytes", "payload_digest", "payload")
    types = (pa.string(), pa.int64(), *[pa.string()] * 4, pa.int64(), pa.string(), pa.binary())
    for batch in batches:
        for block in batch.to_pylist():
            rows, at = [], 0
            with open_file(block["path"]) as file:
                part = _Part(file, block["entry"], block["end"] + HEADER_BYTES)
                while at < block["end"] - block["entry"]:
                    if not (found := _header(part, at)):
                        raise ValueError(f"{block['path']}: no record starts at byte {block['entry'] + at}, before the end of the file")
                    fields, content, after = found
                    part.reach(after)
                    if len(part.data) < after - len(END):
                        raise ValueError(f"{block['path']}: the file ends within the record at byte {block['entry'] + at}")
                    payload = part.data[content:after - len(END)].partition(END)[2]
                    revisit = fields.get("WARC-Type") == "revisit"
                    digest = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    rows.append((block["path"], block["entry"] + at, fields.get("WARC-Type"), fields.get("WARC-Record-ID"), fields.get("WARC-Target-URI"),
                                 fields.get("WARC-Refers-To"), int(fields.get("X-Payload-Length", 0)) if revisit else len(payload), digest, payload))
                    at = after
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(names), types)], names)


def read_archives(spark: SparkSession, path: str, block_bytes: int = 1 << 24) -> DataFrame:
    """One row for every record of the uncompressed WARC files under ``path``.

    Returns path, at (its place in the file), type, record_id, uri, refers_to, payload_bytes, payload_digest (base-32 SHA-1)
    and payload. Length and digest are those of the full payload, also for revisit records, which hold none. A file
    whose chain of records breaks off before its end raises an error. Empty files have no records.
    """
    blocks = file_blocks(spark, path, block_bytes)
    exits = blocks.mapInArrow(_exits, "path string, at long, exit long").checkpoint()
    entries = _entries(blocks, exits).withColumnRenamed("at", "entry").withColumn(
        "start", F.col("entry") - F.col("entry") % block_bytes)
    return blocks.join(entries, ["path", "start"]).mapInArrow(
        _records, "path string, at long, type string, record_id string, uri string, refers_to string, payload_bytes long, payload_digest string, payload binary")
