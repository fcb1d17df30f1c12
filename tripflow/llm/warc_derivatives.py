"""Derive WAT metadata records and WET plain-text conversion records from the responses in a crawl."""

import json
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from tripflow.llm.html_tree import parse_page
from tripflow.llm.tables import text_or_empty
from tripflow.llm.warc import (
    CORRUPT_RECORD_TYPE,
    RECORD_SCHEMA,
    Record,
    digest,
    verify_digest,
    first_value_by_field,
    parse_header_fields,
    read_archives,
    to_record_batches,
    record_id,
    write_archives,
)

_WARCINFO_FIELDS = {
    "software": "tripflow",
    "format": "WARC File Format 1.1",
    "description": "Metadata and plain text derived from the responses of a crawl",
}
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/\S+ +(\d{3})")
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
# The HTML standard requires a page to declare its encoding within this many bytes.
_CHARSET_SNIFF_BYTES = 1024
# Guard against decompression bombs: crawler traps serve a few megabytes that expand to gigabytes.
_MAX_UNPACKED_BYTES = 256 << 20


class _Response(NamedTuple):
    status: int | None
    headers: list[tuple[str, str]]
    body: bytes


def derive_records(records: DataFrame) -> DataFrame:
    """Convert the responses in ``records`` (header, block) to derived records with schema ``warc.RECORD_SCHEMA``.

    Each response produces a ``metadata`` record whose JSON contains all WARC and HTTP header fields in order, the
    digest verification results, and the page's title and links. HTML and plain-text responses also produce a
    ``conversion`` record with all visible text in UTF-8, one text block per line. Both reference the response in
    WARC-Refers-To and inherit its target URI, date and digests. IDs are deterministic, so reruns give the same records.

    A null or empty block, or a payload that cannot be decompressed within 256 MB, produces only the metadata record.
    Corrupt-file records pass through. Records of other types or without a header are dropped, and responses are not
    deduplicated. A response without an ID is referenced by an ID generated from its content.
    Extra columns are ignored, empty input gives empty output, and no shuffle is needed.
    """

    def derive_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair for batch in batches for pair in zip(batch["header"], batch["block"])
        )
        sources = (
            Record.parse(header.as_py(), block.as_py() or b"")
            for header, block in pairs
        )
        yield from to_record_batches(_iter_derived_records(sources))

    header = make_valid_utf8(text_or_empty("header")).alias("header")
    return records.select(header, col("block").cast("binary")).mapInArrow(
        derive_partition, RECORD_SCHEMA
    )


def write_derivatives(records: DataFrame, output_dir: str) -> DataFrame:
    """Write the derivatives of ``records`` to a new directory as WAT and WET files, then read them back.

    Each file starts with a ``warcinfo`` record, which is excluded from the result.
    """
    write_archives(derive_records(records), output_dir, info=_WARCINFO_FIELDS)
    return read_archives(records.sparkSession, output_dir).filter(
        col("record_type") != "warcinfo"
    )


def convert_crawl(
    spark: SparkSession, crawl_path: str, output_dir: str, salvage: bool = False
) -> DataFrame:
    """Run ``write_derivatives`` on a crawl's WARC files. With ``salvage``, corrupt files are reported in the output."""
    return write_derivatives(read_archives(spark, crawl_path, salvage), output_dir)


def convert_response(source: Record) -> list[Record]:
    """Return a response's metadata record, plus a conversion record if it contains text."""
    warc_headers = source.fields
    response = _parse_response(source.block)
    http_headers = first_value_by_field(response.headers)
    payload = (
        _decode_chunked_body(response.body)
        if "chunked" in http_headers.get("transfer-encoding", "").lower()
        else response.body
    )
    block_digest = warc_headers.get("warc-block-digest") or digest(source.block)
    source_id = warc_headers.get("warc-record-id") or record_id(
        source.header, block_digest
    )
    payload_digest = warc_headers.get("warc-payload-digest")
    # Crawlers differ in whether they compute the payload digest before or after dechunking.
    payload_digest_valid = verify_digest(payload_digest, payload) or verify_digest(
        payload_digest, response.body
    )
    metadata = {
        "warc_headers": parse_header_fields(source.header),
        "http_status": response.status,
        "http_headers": response.headers,
        "payload_length": len(payload),
        "block_digest_holds": verify_digest(
            warc_headers.get("warc-block-digest"), source.block
        ),
        "payload_digest_holds": payload_digest_valid,
    }
    text, content_metadata = (
        _extract_content(payload, http_headers if response.status else warc_headers)
        if source.block
        else (None, {})
    )
    inherited_fields = {
        "WARC-Refers-To": source_id,
        "WARC-Target-URI": warc_headers.get("warc-target-uri"),
        "WARC-Date": warc_headers.get("warc-date") or "1970-01-01T00:00:00Z",
        "WARC-Source-Block-Digest": block_digest,
        "WARC-Source-Payload-Digest": payload_digest or digest(payload),
    }

    def build_record(
        record_type: str, content: str, fields: dict[str, str | None]
    ) -> Record:
        id_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id(record_type, source_id, block_digest),
        }
        return Record.build(
            id_fields | inherited_fields | fields, content.encode(errors="replace")
        )

    text_fields = {
        "Content-Type": "text/plain; charset=utf-8",
        "WARC-Truncated": warc_headers.get("warc-truncated"),
    }
    conversions = (
        [] if text is None else [build_record("conversion", text, text_fields)]
    )
    metadata["conversion_id"] = (
        conversions[0].fields["warc-record-id"] if conversions else None
    )
    return [
        build_record(
            "metadata",
            json.dumps(metadata | content_metadata),
            {"Content-Type": "application/json"},
        ),
        *conversions,
    ]


def _iter_derived_records(sources: Iterable[Record]) -> Iterator[Record]:
    for source in sources:
        if (record_type := source.fields.get("warc-type")) == "response":
            yield from convert_response(source)
        elif record_type == CORRUPT_RECORD_TYPE:
            yield source


def _parse_response(block: bytes) -> _Response:
    """Parse an HTTP response. For non-HTTP content, such as an FTP download, the whole block is the body."""
    if not (status_match := _STATUS_LINE_PATTERN.match(block)):
        return _Response(None, [], block)
    header_end = _HEADER_END_PATTERN.search(block)
    return _Response(
        int(status_match[1]),
        parse_header_fields(block[: header_end.start()].decode("latin-1")),
        block[header_end.end() :],
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body, tolerating truncation.

    Some crawlers dechunk the body but keep the Transfer-Encoding header, so an unchunked body is returned as is.
    """
    if not _CHUNK_SIZE_PATTERN.match(body):
        return body
    chunks, offset = [], 0
    while (chunk_header := _CHUNK_SIZE_PATTERN.match(body, offset)) and (
        size := int(chunk_header[1], 16)
    ):
        offset = min(chunk_header.end() + size, len(body))
        chunks.append(body[chunk_header.end() : offset])
    return b"".join(chunks)


def _extract_content(
    payload: bytes, headers: dict[str, str]
) -> tuple[str | None, dict]:
    """Return the payload's text (None if it has no extractable text) and its content metadata."""
    content_type = headers.get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain", ""):
        return None, {}
    if (content_encoding := headers.get("content-encoding", "").lower()) not in (
        "",
        "identity",
    ):
        if (payload := _decompress(payload)) is None:
            return None, {
                "problem": f"cannot unpack content encoding {content_encoding}"
            }
    if not media_type and not payload.lstrip().startswith(b"<"):
        return None, {}
    if media_type == "text/plain":
        return _decode_text(payload, content_type.encode()), {}
    page = parse_page(
        _decode_text(
            payload, content_type.encode() + b" " + payload[:_CHARSET_SNIFF_BYTES]
        )
    )
    return "\n".join(page.blocks()), {"title": page.title, "links": page.links()}


def _decompress(payload: bytes) -> bytes | None:
    """Decompress gzip, zlib or raw deflate data, tolerating truncation. Return None if invalid or over the limit."""
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        with suppress(zlib.error):
            content = zlib.decompressobj(wbits).decompress(
                payload, _MAX_UNPACKED_BYTES + 1
            )
            return content if len(content) <= _MAX_UNPACKED_BYTES else None
    return None


def _decode_text(payload: bytes, charset_hints: bytes) -> str:
    """Decode using the byte order mark, falling back to the first supported declared charset and then UTF-8."""
    if payload.startswith((b"\xff\xfe", b"\xfe\xff")):
        return payload.decode("utf-16", errors="replace")
    if not payload.startswith(b"\xef\xbb\xbf"):
        for charset in _CHARSET_PATTERN.findall(charset_hints):
            with suppress(LookupError, UnicodeError):
                return payload.decode(charset.decode(), errors="replace")
    return payload.decode("utf-8-sig", errors="replace")
