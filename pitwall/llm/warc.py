"""Web archives: writing WARC files and reading damaged ones.

An archive is a file of gzip members, one record each.  Records whose payload
was stored before are written as revisits without it.  The reader checks every
record (gzip checksum, version line, header block, length, payload digest).
After a failed check it searches for the next place where a valid gzip member
or a version line starts, goes on from there and reports the bytes between as
a quarantined gap, so one damaged record costs only itself.
"""

from __future__ import annotations

import base64
import hashlib
import logging
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import fresh_table_dir
from pitwall.llm.common import written

_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_PADDING = re.compile(rb"[\0\n]*+\Z")
_PIECE = 1 << 14
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = ("archive string, start long, length long, problem string, record_type string, "
                 "headers map<string,string>, payload binary")


class Found(NamedTuple):
    """A record, or a gap of unreadable bytes if ``problem`` says why."""

    start: int
    length: int
    problem: str | None
    headers: dict[str, str]
    payload: bytes


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(headers: dict[str, str], payload: bytes) -> bytes:
    """One record as a gzip member."""
    lines = "".join(f"{name}: {_one_line(value)}\r\n" for name, value in headers.items())
    plain = f"WARC/1.1\r\n{lines}Content-Length: {len(payload)}\r\n\r\n".encode() + payload + b"\r\n\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(plain) + packer.flush()


def _one_line(value: str) -> str:
    return re.sub(r"[\r\n]+", " ", value)


def parse_record(data: bytes, start: int) -> tuple[Found | None, str]:
    """The plain record at ``start``, or None and the check that failed."""
    version = _VERSION.match(data, start)
    if not version:
        return None, "no version line"
    end = data.find(b"\r\n\r\n", version.end() - 2)
    if end < 0:
        return None, "header block without an end"
    headers = {}
    for line in data[version.end():end].decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if line and not colon:
            return None, "malformed header line"
        headers[name.strip().lower()] = value.strip()
    size = headers.get("content-length", "")
    if not re.fullmatch(r"[0-9]{1,18}", size):
        return None, "no valid length"
    body, stop = end + 4, end + 4 + int(size)
    if data[stop:stop + 4] != b"\r\n\r\n":
        return None, "length does not lead to the record's end"
    payload = data[body:stop]
    stated = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") != "revisit" and stated.startswith("sha1:") \
            and stated[5:] != payload_digest(payload):
        return None, "payload differs from its digest"
    return Found(start, stop + 4 - start, None, headers, payload), ""


def _member(data: bytes, start: int) -> tuple[Found | None, str]:
    """The record in the gzip member at ``start``, if member and record are valid."""
    unpacker, parts, at = zlib.decompressobj(31), [], start
    # Small pieces: what follows the member is copied at most once.
    while not unpacker.eof:
        if at >= len(data):
            return None, "member without an end"
        piece = data[at:at + _PIECE]
        try:
            parts.append(unpacker.decompress(piece))
        except zlib.error as problem:
            return None, f"damaged member: {problem}"
        at += len(piece)
    plain = b"".join(parts)
    record, why = parse_record(plain, 0)
    if record is None:
        return None, why
    if record.length != len(plain):
        return None, "member holds more than a record"
    return record._replace(start=start, length=at - start - len(unpacker.unused_data)), ""


def salvage(data: bytes) -> Iterator[Found]:
    """Every record that can be read from an archive's bytes, and every gap, in order."""
    at, gap, why = 0, None, ""
    while at < len(data):
        record, problem = (_member if data[at] == 0x1F else parse_record)(data, at)
        if record:
            if gap is not None:
                yield Found(gap, at - gap, why, {}, b"")
                gap = None
            yield record
            at += record.length
            continue
        if gap is None:
            if _PADDING.match(data, at):
                return
            gap, why = at, problem
        following = _START.search(data, at + 1)
        at = following.start() if following else len(data)
    if gap is not None:
        yield Found(gap, len(data) - gap, why, {}, b"")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and quarantined gaps of all archives below ``path`` (see RECORD_SCHEMA).

    Gaps have a ``problem`` and no record type, and each is logged where it is
    found.  Archives are read whole, one after the other, through Spark's own
    file access.
    """
    def parsed(batches):
        for batch in batches:
            for name, data in zip(batch.column(0), batch.column(1)):
                rows, held = [], 0
                for r in salvage(data.as_py()):
                    if r.problem:
                        logging.getLogger(__name__).warning(
                            "%s: bytes %d to %d quarantined: %s", name, r.start, r.start + r.length, r.problem)
                    kind = r.headers.get("warc-type")
                    rows.append((name.as_py(), r.start, r.length, r.problem, kind,
                                 list(r.headers.items()), r.payload))
                    held += len(r.payload)
                    if held > 4_000_000:
                        yield _batch(rows)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows)

    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .where("length > 0").select("path", "content"))
    return files.mapInArrow(parsed, RECORD_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(),
             pa.map_(pa.string(), pa.string()), pa.binary()]
    names = ["archive", "start", "length", "problem", "record_type", "headers", "payload"]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)


def write_archives(pages: DataFrame, path: str, archive_bytes: int = 8_000_000) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) into archives below ``path``.

    Of pages with equal payloads, that with the smallest page_id is stored as
    a response and all others as revisits that refer to it; a null html is an
    empty payload.  Of rows that repeat a page_id, each gets a record.  An
    archive holds about ``archive_bytes``, however large a partition is.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha1(payload).alias("digest"))
    # Only payloads that occur more than once need a lookup; the written table's size tells
    # Spark whether it can be broadcast, which spares shuffling the pages.
    firsts = written(digests.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
                     .where("n > 1").select("digest", "first_id"), "repeated-payloads")
    rows = (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"),
                         F.sha1(payload).alias("digest"))
            .join(firsts, "digest", "left").select("page_id", "url", "payload", "digest", "first_id"))

    def packed(batches):
        members, held = [], 0
        for batch in batches:
            for page_id, url, data, digest, first_id in zip(*(c for c in batch.columns)):
                member = _page_record(page_id.as_py(), url.as_py(), data.as_py(), digest.as_py(), first_id.as_py())
                members.append(member)
                held += len(member)
                if held >= archive_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], ["archive"])
                    members, held = [], 0
        if members:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], ["archive"])

    # Spark's text writer puts a string's bytes out as they are; gzip readers skip the closing zero byte.
    (rows.mapInArrow(packed, "archive binary").select(F.col("archive").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path))


def _page_record(page_id, url, payload: bytes, digest: str, first_id) -> bytes:
    revisit = first_id is not None and first_id != page_id
    name = "" if page_id is None else str(page_id)
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{name}')}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": url or "about:blank",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Page-ID": name,
        "Payload-Length": str(len(payload)),
    }
    if revisit:
        headers |= {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To-Page": str(first_id)}
    return record_bytes(headers, b"" if revisit else payload)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared folder, read them back and describe each record.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.
    A revisit's length and digest are those of the full payload.  Quarantined
    gaps, of which fresh archives have none, are logged by ``read_archives``
    and are not among the rows.
    """
    spark = pages.sparkSession
    path = fresh_table_dir(spark, "archives")
    write_archives(pages, path)
    header = lambda name: F.col("headers")[name]
    return read_archives(spark, path).where("problem is null").select(
        F.expr("try_cast(headers['page-id'] as bigint)").alias("page_id"),
        header("payload-length").cast("long").alias("payload_bytes"),
        F.regexp_replace(header("warc-payload-digest"), "^sha1:", "").alias("payload_digest"),
        "record_type", header("warc-refers-to-page").cast("long").alias("refers_to"))
