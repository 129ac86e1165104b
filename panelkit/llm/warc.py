"""Write pages to WARC 1.1 archives and read them back.

Each record is a separate gzip member, so it can be read given only its file offset. File I/O goes
through Spark, so it works on any file system Spark supports and uses Spark's task failure handling.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.errors import DataError
from panelkit.llm.batches import Columns, map_chunks, map_partitions
from panelkit.llm.rows import KeyedRows, ScratchSpace, broadcast_if_small
from panelkit.session import run_concurrently
from panelkit.sources.filesystem import Folder

MIN_REVISIT_BYTES = 1000
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=timezone.utc)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "file string, offset long, length long, record_type string, record_id string, url string, date string, "
    "page_id string, refers_to string, payload_bytes long, payload_digest string, payload binary"
)

# Each chunk holds about 0.5 MB of pages. Capping the chunks per file bounds the memory needed to read it.
_CHUNKS_PER_FILE = 128
_BATCH_BYTES = 2**22
_READ_BYTES = 2**14
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


def _record_id(key: int, date: str, digest: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{key} {date} {digest.hex()}').urn}>"


def _escape_uri(url: str | None) -> str:
    """Percent-encode whitespace and control characters, which would break the header."""
    return _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def _record(page: dict) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = hashlib.sha1(payload).digest()
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["key"], page["date"], digest),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Page-ID": page["id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["key"], original["date"], digest),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["id"],
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + _BLANK_LINE


def _build_gzip_members(level: int, pages: pa.RecordBatch) -> Columns:
    """Compress pages into gzip members, omitting the final zero byte that the text writer adds as its line separator.

    A member ends with the most significant byte of its uncompressed size. If that is nonzero for the
    last member, an empty member is appended.
    """
    members = b"".join(
        zlib.compress(_record(page), level, wbits=31) for page in pages.to_pylist()
    )
    return [[(members + gzip.compress(b"", mtime=0) if members[-1] else members)[:-1]]]


def _find_revisits(
    pages: DataFrame, min_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``key`` and ``original`` capture of each duplicate page to be written as a revisit record."""
    eligible_df = pages.filter(F.length("payload") >= min_bytes)
    capture = F.struct(
        F.col("id").isNotNull().alias("has_id"), "key", "id", "url", "date"
    )
    captures_df = scratch.store(
        eligible_df.select(
            F.sha2("payload", 256).alias("digest"), capture.alias("capture")
        )
    )
    originals_df = captures_df.groupBy("digest").agg(
        F.max("capture").alias("original"), F.count(F.lit(1)).alias("count")
    )
    duplicates_df = captures_df.join(
        scratch.store(originals_df.filter("count > 1")), "digest"
    ).filter("capture.key != original.key")
    return scratch.store(duplicates_df.select("capture.key", "original"))


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    time_column: str | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression_level: int = 1,
) -> None:
    """Write one record per row to ``*.warc.gz`` files in ``folder``, which must not already exist.

    Payloads of at least ``min_revisit_bytes`` are deduplicated by SHA-256: the page with the largest
    id becomes the response record and the others become revisit records. Duplicate rows are treated
    as separate pages, and null ids rank last when choosing the response. Null HTML becomes an empty
    payload, a null or empty URL becomes ``about:blank``, and a missing time becomes ``UNKNOWN_TIME``.
    Empty input produces no records, and other columns are ignored.
    """
    columns = {"id": id_column, "url": url_column, "html": html_column} | (
        {"time": time_column} if time_column else {}
    )
    timestamp = F.coalesce(
        F.col("time").cast("timestamp") if time_column else F.lit(None),
        F.lit(UNKNOWN_TIME),
    )
    utc_timestamp = F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    keyed_df = (
        KeyedRows.of(pages, id_column)
        .select(**columns)
        .select(
            "key",
            F.url_encode(F.col("id").cast("string")).alias("id"),
            F.make_valid_utf8("url").alias("url"),
            F.date_format(utc_timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
            F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
        )
    )
    with ScratchSpace(pages.sparkSession) as scratch:
        revisits_df = _find_revisits(keyed_df, min_revisit_bytes, scratch)
        # Rows with a URL are wide, so estimate the broadcast size as an equivalent count of narrow numeric rows.
        n_equivalent_rows = (
            revisits_df.agg(
                F.sum(4 + F.coalesce(F.octet_length("original.url"), F.lit(0)) / 32)
            ).first()[0]
            or 0
        )
        joined_df = keyed_df.join(
            broadcast_if_small(revisits_df, n_equivalent_rows), "key", "left"
        )
        members_df = map_chunks(
            joined_df, partial(_build_gzip_members, compression_level), "members binary"
        )
        writer = members_df.select(F.col("members").cast("string")).write
        writer.options(
            lineSep="\0", compression="none", maxRecordsPerFile=_CHUNKS_PER_FILE
        ).text(folder)
    output_folder = Folder(pages.sparkSession, folder)
    stems = [
        name.removesuffix(".txt")
        for name in output_folder.names()
        if name.endswith(".txt")
    ]
    renames = {
        stem: partial(output_folder.rename, f"{stem}.txt", f"{stem}.warc.gz")
        for stem in stems
    }
    run_concurrently(pages.sparkSession, renames)


def _fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the first line into a dict keyed by lowercase name."""
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _decompress_members(content: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    pos = 0
    while pos < len(content):
        start = pos
        decompressor = zlib.decompressobj(wbits=31)
        chunks = []
        while not decompressor.eof:
            if not (chunk := content[pos : pos + _READ_BYTES]):
                raise ValueError("the last gzip member is cut off")
            chunks.append(decompressor.decompress(chunk))
            pos += len(chunk) - len(decompressor.unused_data)
        yield start, pos - start, b"".join(chunks)


def _split_records(data: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Yield the offset, length, header fields and content block of each record."""
    pos = 0
    while pos < len(data):
        header_end = data.index(_BLANK_LINE, pos)
        fields = _fields(data[pos:header_end])
        start = header_end + len(_BLANK_LINE)
        end = start + int(fields["content-length"])
        if not (
            data.startswith(b"WARC/", pos)
            and end >= start
            and data.startswith(_BLANK_LINE, end)
        ):
            raise ValueError("a record is cut off or has the wrong length")
        yield pos, end + len(_BLANK_LINE) - pos, fields, data[start:end]
        pos = end + len(_BLANK_LINE)


def _build_record_row(fields: dict[str, str], block: bytes) -> tuple:
    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    field_names = (
        "warc-type",
        "warc-record-id",
        "warc-target-uri",
        "warc-date",
        "page-id",
        "refers-to-page-id",
    )
    if fields.get("warc-type") != "revisit":
        return (
            *map(fields.get, field_names),
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            payload,
        )
    size = _fields(http_header).get("content-length", "")
    digest_match = re.fullmatch(
        "sha1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "")
    )
    payload_metadata = (
        int(size) if size.isdecimal() else None
    ), digest_match and base64.b32decode(digest_match[1]).hex()
    return *map(fields.get, field_names), *payload_metadata, None


def _parse_archive(content: memoryview) -> Iterator[tuple]:
    if bytes(content[:2]) != b"\x1f\x8b":
        yield from (
            (offset, length, *_build_record_row(*record))
            for offset, length, *record in _split_records(bytes(content))
        )
        return
    for offset, length, member in _decompress_members(content):
        yield from (
            (offset, length, *_build_record_row(*record))
            for _, _, *record in _split_records(member)
        )


def _read_files(payloads: bool, parts: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows, n_bytes = [], 0
    for path, content in (
        file
        for part in parts
        for file in zip(part["path"].to_pylist(), part["content"])
    ):
        try:
            for *record, payload in _parse_archive(memoryview(content.as_buffer())):
                rows.append((path, *record, payload if payloads else None))
                n_bytes += 500 + len(rows[-1][-1] or b"")
                if n_bytes > _BATCH_BYTES:
                    yield list(map(list, zip(*rows)))
                    rows, n_bytes = [], 0
        except (ValueError, KeyError, zlib.error) as error:
            raise DataError(f"{path} is not a whole WARC file: {error}") from error
    if rows:
        yield list(map(list, zip(*rows)))


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files in ``folder`` into one row per record; see ``RECORD_SCHEMA``.

    Size and digest (hexadecimal SHA-1) are computed from the payload as read. Revisit records have no
    payload and report the original's values from their headers. If ``payloads`` is false, the payload
    column is null. Each task loads one file at a time, which must be under 2 GB. A corrupt file fails
    the job instead of silently dropping records.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    records_df = map_partitions(
        files_df.select("path", "content"),
        partial(_read_files, payloads),
        RECORD_SCHEMA,
    )
    decoded_ids = {name: F.try_url_decode(name) for name in ("page_id", "refers_to")}
    return records_df.withColumns(
        {**decoded_ids, "date": F.col("date").try_cast("timestamp")}
    )
