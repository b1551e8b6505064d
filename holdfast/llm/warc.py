"""Read and write WARC 1.1 archives of web pages, with payload deduplication.

Each record is a separate gzip member, so it can be fetched by file, offset and length. I/O uses
Spark's built-in writer and reader, so any file system works and failed tasks leave no output.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.functions.times import timestamp_literal
from holdfast.llm.arrays import Batches, rows_to_batches
from holdfast.llm.corpus import materialize_for_join, staging_config, deduplicate_by_key
from holdfast.llm.words import iter_text_chunks
from holdfast.operators.relational import splittable_join
from holdfast.sources.folders import Folder

# WARC format constants.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DOUBLE_CRLF = b"\r\n\r\n"

_SUFFIX = ".warc.gz"
_PAGE_ID = re.compile(r"<urn:holdfast:page:(-?\d+):")
_COMPRESSION_LEVEL = 3
_READ_BYTES = 16 * 2**10
_CAPTURE_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("fetched_at", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)


def write_archives(
    pages: DataFrame,
    folder: Folder,
    fetched_at: datetime | Column,
    min_revisit_bytes: int = 100,
    records_per_archive: int = 10_000,
) -> None:
    """Atomically write ``pages`` (``page_id``, ``url``, ``html``) to archives in a new ``folder``.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages sharing a payload of at
    least ``min_revisit_bytes``, the smallest id becomes a ``response`` and the rest become
    ``revisit`` records that refer to it. ``fetched_at`` is either one timestamp for all pages or a
    column of timezone-naive UTC timestamps, where null defaults to the Unix epoch.

    A null URL omits the target URI; spaces and control characters in URLs are percent-encoded.
    Rows with a null id are dropped, duplicate ids keep the row with the greatest ``html``, and
    extra columns are ignored. Empty input produces a folder with no records.
    """
    timestamp = (
        timestamp_literal(fetched_at)
        if isinstance(fetched_at, datetime)
        else fetched_at
    )
    timestamp = F.coalesce(
        timestamp.cast("timestamp_ntz"), timestamp_literal(datetime(1970, 1, 1))
    )
    pages = deduplicate_by_key(
        pages.select(
            F.col("page_id").cast("long").alias("page_id"),
            "url",
            F.concat(F.translate(timestamp.cast("string"), " ", "T"), F.lit("Z")).alias(
                "date"
            ),
            F.coalesce("html", F.lit("")).alias("text"),
        ),
        "page_id",
    )
    members = (
        pages.join(_find_revisits(pages, min_revisit_bytes), "page_id", "left")
        .withColumn("text", F.col("text").cast("binary"))
        .mapInArrow(_encode_pages, "member binary")
    )
    with staging_config(folder.spark), folder.publishing() as staging:
        # Spark's text writer copies bytes unchanged. The NUL separator completes each gzip member.
        writer = members.selectExpr("string(member)").write.mode("append")
        writer = writer.option("maxRecordsPerFile", records_per_archive)
        writer.text(staging.path, compression="none", lineSep="\0")
        staging.change_suffixes(".txt", _SUFFIX)


def read_archives(folder: Folder, with_payloads: bool = False) -> DataFrame:
    """Read one row per response or revisit record. Each archive is read by a single task.

    ``payload_bytes`` and the hex SHA-256 ``payload_digest`` describe the full payload, even for a
    revisit, whose ``refers_to`` is the original response's ``page_id``. ``file``, ``offset`` and
    ``length`` locate the record. ``with_payloads`` adds each response's ``payload``. The read fails
    on a truncated archive or a payload digest mismatch.
    """
    files = folder.spark.read.format("binaryFile").load(
        folder.path, pathGlobFilter=f"*{_SUFFIX}"
    )
    captures = files.select("_metadata.file_name", "content").mapInArrow(
        partial(_decode_archives, with_payloads=with_payloads),
        from_arrow_schema(_CAPTURE_SCHEMA),
    )
    captures = captures.withColumn(
        "fetched_at", F.col("fetched_at").cast("timestamp_ntz")
    )
    return captures if with_payloads else captures.drop("payload")


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map pages with duplicate payloads to their ``original``, shuffling digests, not payloads."""
    digests = pages.where(F.octet_length("text") >= min_bytes).selectExpr(
        "unhex(sha2(text, 256)) AS digest", "page_id", "url", "date"
    )
    originals = digests.groupBy("digest").agg(
        F.expr("min(struct(page_id, url, date)) AS original"),
        F.expr("count(*) AS copies"),
    )
    duplicates = splittable_join(digests, originals.where("copies > 1"), ["digest"])
    revisits = duplicates.where("page_id > original.page_id")
    return materialize_for_join(revisits.select("page_id", "original"), "revisits")


def _encode_pages(batches: Batches) -> Batches:
    for chunk in iter_text_chunks(batches):
        members = [
            _compress_record(_build_record(**page)) for page in chunk.to_pylist()
        ]
        yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _build_record(
    page_id: int, url: str | None, date: str, text: bytes, original: dict | None
) -> bytes:
    """Build a WARC record containing an HTTP response. Revisits include only the HTTP headers."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(text),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else text
    )
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(url),
        "WARC-Payload-Digest": f"sha256:{sha256(text).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], original["date"]),
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": original["date"],
        }
    return _format_headers(_VERSION, warc_headers) + block + _DOUBLE_CRLF


def _record_id(page_id: int, date: str) -> str:
    return f"<urn:holdfast:page:{page_id}:{date}>"


def _escape_url(url: str | None) -> str | None:
    return url and re.sub(r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url)


def _format_headers(first_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _DOUBLE_CRLF


def _compress_record(record: bytes) -> bytes:
    """Compress a record into a gzip member, omitting the trailing zero byte.

    That byte is the most significant byte of the uncompressed size. It is nonzero for records of
    16 MiB or more, so an empty member is appended to provide the trailing zero.
    """
    member = gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _decode_archives(batches: Batches, with_payloads: bool) -> Batches:
    captures = (
        (*capture, file_name.as_py(), offset, length)
        for batch in batches
        for file_name, content in zip(*batch.columns, strict=True)
        for offset, length, record in _iter_gzip_members(
            memoryview(content.as_buffer())
        )
        if record and (capture := _parse_capture(record, with_payloads))
    )
    return rows_to_batches(captures, _CAPTURE_SCHEMA, 1024)


def _iter_gzip_members(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    end = 0
    while end < len(archive):
        start = end
        decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
        parts = []
        while not decompressor.eof:
            if not (chunk := archive[end : end + _READ_BYTES]):
                raise ValueError(
                    f"the archive is cut off in the record at byte {start}"
                )
            parts.append(decompressor.decompress(chunk))
            end += len(chunk) - len(decompressor.unused_data)
        yield start, end - start, b"".join(parts)


def _parse_capture(record: bytes, with_payload: bool) -> tuple | None:
    """Parse a response or revisit into the columns through ``payload``; otherwise return None."""
    warc_headers, body = _split_headers(record)
    if len(body) != int(warc_headers["content-length"]) + len(_DOUBLE_CRLF):
        raise ValueError(
            f"{warc_headers['warc-record-id']} is not one whole record in one gzip member"
        )
    if warc_headers["warc-type"] not in ("response", "revisit"):
        return None
    http_headers, payload = _split_headers(body[: -len(_DOUBLE_CRLF)])
    algorithm, _, expected_digest = warc_headers.get(
        "warc-payload-digest", ""
    ).partition(":")
    digest = expected_digest if algorithm == "sha256" else None
    if warc_headers["warc-type"] == "revisit":
        size = (
            int(http_headers["content-length"])
            if "content-length" in http_headers
            else None
        )
        payload = None
    else:
        size = len(payload)
        digest = sha256(payload).hexdigest()
        if algorithm == "sha256" and expected_digest != digest:
            raise ValueError(
                f"the payload of {warc_headers['warc-record-id']} is damaged"
            )
    page_id, refers_to = (
        (match := _PAGE_ID.match(warc_headers.get(name, ""))) and int(match[1])
        for name in ("warc-record-id", "warc-refers-to")
    )
    url, date, record_type = map(
        warc_headers.get, ("warc-target-uri", "warc-date", "warc-type")
    )
    return (
        page_id,
        url,
        date,
        record_type,
        refers_to,
        size,
        digest,
        payload if with_payload else None,
    )


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    header_block, _, body = message.partition(_DOUBLE_CRLF)
    lines = (
        line.partition(":")
        for line in header_block.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body
