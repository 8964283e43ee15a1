"""Write web pages to WARC archives, and read archives even if they are damaged.

Each record is a gzip member of its own.  The reader checks a member's checksum
and its record's lengths and digest.  Where a check fails it looks for the next
gzip member or version line that holds a valid record, goes on from there, and
reports the bytes in between as a gap.

Payloads that several pages share are stored once, in the record of the page
with the largest id; the others are revisits that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import materialize

#: Shared payloads of fewer bytes are stored again each time.
MIN_REVISIT = 0
#: Usual size of an archive before compression; readers hold one archive in memory.
ARCHIVE_BYTES = 100_000_000
#: Compressed bytes that are unpacked at a time.
PIECE = 1 << 16

#: What revisit records have in common with the record that they refer to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = "path string, start long, length long, fault string, headers map<string,string>, payload binary"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One record as a gzip member; control characters in the url are dropped."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest(payload)}", f"Payload-Length: {len(payload)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x1f\x7f]", "", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, path: str, min_revisit: int = MIN_REVISIT, date: str | None = None) -> None:
    """Write ``pages`` (page_id, url, payload) to archives under ``path``.

    ``date`` says when the pages were fetched, as in 2030-01-31T00:00:00Z; without
    it, it is the time of writing.  Null payloads count as empty.  Pages without an id are never referred to.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("payload", F.lit("").cast("binary")).alias("payload"))
    hashed = pages.withColumn("hash", F.sha1("payload"))
    shared = materialize(
        hashed.filter(F.length("payload") >= min_revisit).groupBy("hash").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
        .filter("n > 1 AND holder IS NOT NULL").select(F.col("hash").alias("_hash"), "holder"), "shared_payloads")
    refers_to = F.when(F.col("page_id") != F.col("holder"), F.col("holder"))

    @F.pandas_udf("binary")
    def member(ids: pd.Series, urls: pd.Series, payloads: pd.Series, holders: pd.Series) -> pd.Series:
        out = []
        for page, url, payload, holder in zip(ids.astype("Int64"), urls, payloads, holders.astype("Int64")):
            data = record(None if pd.isna(page) else page, url, payload, None if pd.isna(holder) else holder, date)
            # A member ends with its length, so with a zero byte unless it is
            # very long; an empty member after it then does.  The writer below
            # puts that byte between records.
            data += gzip.compress(b"", mtime=0) if data[-1] else b""
            out.append(data[:-1])
        return pd.Series(out, dtype=object)
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    mean = pages.agg(F.avg(F.length("payload"))).first()[0] or 0
    rows = hashed.join(shared, F.col("hash") == F.col("_hash"), "left")
    (rows.select(member("page_id", "url", "payload", refers_to).cast("string").alias("value"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", int(ARCHIVE_BYTES / (mean + 1000)) + 1).text(path))


def unpack(data: bytes, start: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at ``start`` and where it ends, or None."""
    member, found, view = zlib.decompressobj(31), [], memoryview(data)
    while not member.eof and start < len(data):
        try:
            found.append(member.decompress(view[start:start + PIECE]))
        except zlib.error:
            return None
        start += PIECE
    return (b"".join(found), min(start, len(data)) - len(member.unused_data)) if member.eof else None


def parse(data: bytes, start: int) -> tuple[int, dict, bytes] | None:
    """(end, headers, payload) of the valid record at ``start``, or None."""
    member = data[start:start + 2] == b"\x1f\x8b"
    if member:
        if not (found := unpack(data, start)):
            return None
        text, end = found
        if not text:
            return end, {}, b""
        at = 0
    else:
        text, at, end = data, start, 0
    top = text.find(b"\r\n\r\n", at)
    if text[at:at + 5] != b"WARC/" or top < 0:
        return None
    pairs = (line.partition(":") for line in text[at:top].decode("utf-8", "replace").split("\r\n")[1:])
    headers = {k.strip(): v.strip() for k, _, v in pairs}
    if not headers.get("Content-Length", "").isdecimal():
        return None
    last = top + 4 + int(headers["Content-Length"])
    if text[last:last + 4] != b"\r\n\r\n" or member and last + 4 != len(text):
        return None
    payload = text[top + 4:last].partition(b"\r\n\r\n")[2] if "http" in headers.get("Content-Type", "") else text[top + 4:last]
    told = headers.get("WARC-Payload-Digest", "")
    if headers.get("WARC-Type") == "response" and told.startswith("sha1:") and told[5:] != digest(payload):
        return None
    return end or last + 4, headers, payload


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, dict, bytes | None]]:
    """(start, length, fault, headers, payload) of records and gaps, in order."""
    begin, at = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n"), 0
    while at < len(data):
        if found := parse(data, at):
            if found[1]:
                yield at, found[0] - at, None, found[1], found[2]
            at = found[0]
            continue
        gap = at
        while (following := begin.search(data, at + 1)) and not parse(data, following.start()):
            at = following.start()
        at = following.start() if following else len(data)
        yield gap, at - gap, "no valid record", {}, None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and, with a ``fault``, gaps of all archives under ``path``."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for name, data in zip(files.path, files.content):
                rows = [(name, *found) for found in salvage(bytes(data))]
                yield pd.DataFrame(rows, columns=["path", "start", "length", "fault", "headers", "payload"])
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(read, RECORD)
