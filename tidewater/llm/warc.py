"""Write pages as WARC archives on any storage Spark can reach, and read damaged ones back.

Every record is a gzip member of its own. The reader checks each member (its CRC and length)
and each record (block length and digests). Where a check fails, it goes on at the nearest
member or version line that holds a valid record, and reports the bytes passed over. Of a
damaged member, it keeps the records that can still be decompressed and pass their checks.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

VERSION = b"WARC/1.1"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER = b"\x1f\x8b\x08"
_MEMBER_OR_LINE = re.compile(re.escape(_MEMBER) + b"|" + _VERSION_LINE.pattern)
_END = b"\r\n\r\n"
_STEP = 1 << 14
SEGMENT_BYTES = 1 << 20  # records are handed to the writer in runs of about this size
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class Record:
    """A record of an archive and where it, or the gzip member that holds it, begins.

    It is ``doubtful`` if that member is damaged and no digest shows that the block is not.
    """

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""
    doubtful: bool = False


@dataclass
class Gap:
    """Bytes of an archive that hold no valid record.

    With ``inner``, they are bytes that the gzip member at ``offset`` decompresses to, from
    that position on.
    """

    offset: int
    length: int
    inner: int | None = None


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(headers: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in {**headers, "Content-Length": str(len(block))}.items())
    return gzip.compress(VERSION + b"\r\n" + lines.encode() + b"\r\n" + block + _END, 5, mtime=0)


def _parse(data: bytes, at: int) -> tuple[Record, int] | None:
    """The record that begins at ``at``, and where it ends; None if any check fails."""
    if not _VERSION_LINE.match(data, at) or (head := data.find(_END, at)) < 0:
        return None
    headers = {}
    for line in data[at:head].split(b"\r\n")[1:]:
        name, found, value = line.partition(b":")
        if not found:
            return None
        headers[name.decode("utf-8", "replace").strip().lower()] = value.decode("utf-8", "replace").strip()
    size = headers.get("content-length", "")
    if not (size.isascii() and size.isdigit()):
        return None
    begin = head + len(_END)
    end = begin + int(size)
    block = data[begin:end]
    if data[end : end + len(_END)] != _END:
        return None
    said = headers.get("warc-block-digest")
    if said and said != f"sha1:{payload_digest(block)}":
        return None
    return Record(at, headers, block), end + len(_END)


def _decompress(data: bytes, at: int) -> tuple[bytes, int, bool]:
    """What the gzip member at ``at`` holds, where reading it ended, and whether it is intact."""
    member, pieces, read = zlib.decompressobj(31), [], at
    try:
        while not member.eof and read < len(data):  # what follows a member is copied, so read on in steps
            pieces.append(member.decompress(data[read : read + _STEP]))
            read = min(read + _STEP, len(data))
        return b"".join(pieces), read - len(member.unused_data), member.eof
    except zlib.error:
        member = zlib.decompressobj(31)
    pieces = [member.decompress(data[x : x + _STEP]) for x in range(at, read, _STEP)]
    try:
        while read < len(data):  # a step that fails returns nothing, so take its bytes one by one
            pieces.append(member.decompress(data[read : read + 1]))
            read += 1
    except zlib.error:
        pass
    return b"".join(pieces), read, False


def _read_member(plain: bytes, offset: int, intact: bool) -> list[Record | Gap]:
    """Records in the decompressed bytes of a member, and the gaps between; nothing if it has no record."""
    found: list[Record | Gap] = []
    at = lost = 0
    while 0 <= at < len(plain):
        if parsed := _parse(plain, at):
            if lost < at:
                found.append(Gap(offset, at - lost, lost))
            record, at = parsed
            lost = at
            found.append(Record(offset, record.headers, record.block, not intact and "warc-block-digest" not in record.headers))
        else:
            following = _VERSION_LINE.search(plain, at + 1)
            at = following.start() if following else -1
    if found and lost < len(plain):
        found.append(Gap(offset, len(plain) - lost, lost))
    return found


def read_archive(data: bytes) -> Iterator[Record | Gap]:
    """Records of a whole archive in order, and the gaps between them."""
    at = lost = 0
    while 0 <= at < len(data):
        found: list[Record | Gap] = []
        end, intact = None, True
        if data.startswith(_MEMBER, at):
            plain, stop, intact = _decompress(data, at)
            found = _read_member(plain, at, intact)
            if found or (intact and not plain):
                end = stop
        elif parsed := _parse(data, at):
            found, end = [parsed[0]], parsed[1]
        if end:
            if lost < at:
                yield Gap(lost, at - lost)
            yield from found
            lost = end
            if intact:
                at = end
                continue
        # Reading a damaged member may have run into the next one, so members are searched from
        # its beginning. Version lines up to where it ended are those of records found already.
        starts = _MEMBER_OR_LINE.finditer(data, at + 1)
        at = next((x.start() for x in starts if x[0] == _MEMBER or x.start() >= lost), -1)
    if lost < len(data):
        yield Gap(lost, len(data) - lost)


def write_pages(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """One record per row, with the html in UTF-8 as payload; null counts as empty.

    Of equal payloads, the page with the largest id is stored as a ``response``; the others
    become ``revisit`` records that name it and carry no payload. Rows with a null id, and
    all but one of the rows that repeat an id and payload, are responses of their own. All
    records carry the time of this call as their date.
    """
    written = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(html), F.lit("")).alias("html")).withColumn("sha1", F.sha1("html"))
    groups = rows.groupBy("sha1").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    refers = F.when(F.col("page_id") < F.col("first"), F.col("first"))
    linked = rows.join(groups, "sha1", "left").select("page_id", "url", refers.alias("refers_to"), "html")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        for batch in batches:
            for row in batch.to_pylist():
                payload = row["html"].encode()
                digest = payload_digest(payload)
                revisit = row["refers_to"] is not None
                block = b"" if revisit else payload
                headers = {
                    "WARC-Type": "revisit" if revisit else "response",
                    "WARC-Record-ID": f"<urn:page:{row['page_id']}>",
                    "WARC-Date": written,
                    "Content-Type": "text/html; charset=utf-8",
                    "WARC-Target-URI": re.sub(r"\s+", "%20", row["url"] or ""),
                    "WARC-Payload-Digest": f"sha1:{digest}",
                    "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
                    "X-Payload-Length": str(len(payload)),
                }
                if revisit:
                    headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{row['refers_to']}>"}
                held.append(encode_record(headers, block))
            if sum(map(len, held)) > SEGMENT_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)])], ["records"])
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)])], ["records"])

    # The text writer puts bytes out as they are. What it adds after each row is an empty
    # gzip member, which readers of gzip files pass over.
    (
        linked.mapInArrow(encode, "records binary").select(F.col("records").cast("string"))
        .write.option("encoding", "ISO-8859-1").option("lineSep", gzip.compress(b"", mtime=0).decode("latin-1")).text(path)
    )


ARCHIVE_COLUMNS = "file string, offset long, length long, headers map<string,string>, block binary, doubtful boolean, inner long"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archives under a folder, with the columns of ``ARCHIVE_COLUMNS``.

    A gap has null ``headers`` and ``block``; ``length`` is that of the gap or of the block.
    :class:`Record` explains ``doubtful``, and :class:`Gap` ``inner``.
    One archive is read by one task. Empty files have neither.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.map_(pa.string(), pa.string()), pa.binary(), pa.bool_(), pa.int64()]
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows: list[tuple] = []
                size = 0
                for x in read_archive(content.as_py()):
                    if isinstance(x, Gap):
                        rows.append((file, x.offset, x.length, None, None, None, x.inner))
                    else:
                        rows.append((file, x.offset, len(x.block), list(x.headers.items()), x.block, x.doubtful, None))
                        size += len(x.block)
                    if size > 4 * SEGMENT_BYTES:
                        yield _batch(rows, kinds)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, kinds)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, ARCHIVE_COLUMNS)


def _batch(rows: list[tuple], kinds: list[pa.DataType]) -> pa.RecordBatch:
    names = ["file", "offset", "length", "headers", "block", "doubtful", "inner"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
