"""Derive WAT and WET records, the inputs for corpus building, from a crawl's WARC responses.

A *metadata* record (the WAT series) holds a response's WARC and HTTP headers, title and links as
JSON. A *conversion* record (the WET series) holds its plain text. Both reference their response in
``WARC-Refers-To`` and each other in ``WARC-Concurrent-To``, and copy its URI, date and digests.
Record ids are derived from the response, so task retries and reruns produce byte-identical output.
"""

import codecs
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import DataFrame

from waitline.llm.html_pages import parse_page
from waitline.llm.tasks import map_rows, text_or_empty
from waitline.llm.warc import verify_digest, compute_digest, make_header, parse_fields

_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE = re.compile(r"HTTP/\S+ +([0-9]{3})")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_HTML_TYPES = frozenset(["text/html", "application/xhtml+xml"])


class HttpResponse(NamedTuple):
    """An HTTP response's status code, header fields and raw body."""

    status: int | None
    fields: list[tuple[str, str]]
    body: bytes


def build_derivatives(
    records_df: DataFrame, max_decompressed_bytes: int = 1 << 28
) -> DataFrame:
    """Map ``header`` and ``block`` to derived records with a ``series`` column, ready for ``write_archives``.

    Every response, including duplicates, produces a metadata record. Successful HTML or other text
    responses also produce a conversion record, even if empty; otherwise the metadata records the
    reason. A body that expands beyond ``max_decompressed_bytes`` is treated as a decompression bomb
    and reported. Declared digests are verified and preserved, and missing ones are computed. Other
    record types and rows without a header are skipped, and a null block is treated as empty. No
    shuffle is required.
    """

    def derive_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for header, block in rows:
            yield from derive_records(header, block or b"", max_decompressed_bytes)

    responses_df = records_df.select(text_or_empty("header").alias("header"), "block")
    return map_rows(
        responses_df, derive_partition, "series string, header string, block binary"
    )


def derive_records(
    header: str, block: bytes, max_decompressed_bytes: int
) -> Iterator[tuple[str, str, bytes]]:
    """Yield the series, header and block of each record derived from one source record."""
    fields = parse_fields(header)
    warc_headers = _headers_to_dict(fields)
    if warc_headers.get("warc-type", "").lower() != "response":
        return
    response = parse_response(block)
    text, content_metadata = _extract_content(response, max_decompressed_bytes)
    declared_block_digest = warc_headers.get("warc-block-digest")
    declared_payload_digest = warc_headers.get("warc-payload-digest")
    block_digest = declared_block_digest or compute_digest(block)
    id_namespace = uuid.uuid5(uuid.NAMESPACE_URL, header + block_digest)
    metadata_id, conversion_id = (
        f"<{uuid.uuid5(id_namespace, warc_type).urn}>"
        for warc_type in ("metadata", "conversion")
    )
    inherited_fields = [
        ("WARC-Date", warc_headers.get("warc-date")),
        ("WARC-Target-URI", warc_headers.get("warc-target-uri")),
        ("WARC-Refers-To", warc_headers.get("warc-record-id")),
        ("WARC-Truncated", warc_headers.get("warc-truncated")),
        ("WARC-Source-Block-Digest", block_digest),
        (
            "WARC-Source-Payload-Digest",
            declared_payload_digest or compute_digest(_dechunk_body(response)),
        ),
    ]

    def build_record(
        series: str,
        warc_type: str,
        record_id: str,
        concurrent_id: str | None,
        content_type: str,
        content: bytes,
    ) -> tuple:
        record_fields = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", record_id),
            ("WARC-Concurrent-To", concurrent_id),
        ]
        return (
            series,
            make_header(
                [*record_fields, *inherited_fields, ("Content-Type", content_type)],
                content,
            ),
            content,
        )

    metadata = {
        "warc_headers": fields,
        "block_digest_holds": verify_digest(declared_block_digest, block),
        # Crawlers differ on whether the payload digest is computed before or after dechunking.
        "payload_digest_holds": verify_digest(declared_payload_digest, response.body)
        or verify_digest(declared_payload_digest, _dechunk_body(response)),
        "http_status": response.status,
        "http_headers": response.fields,
        **content_metadata,
    }
    content = json.dumps(metadata, separators=(",", ":")).encode()
    concurrent_id = None if text is None else conversion_id
    yield build_record(
        "warc.wat", "metadata", metadata_id, concurrent_id, "application/json", content
    )
    if text is not None:
        content = text.encode(errors="replace")
        yield build_record(
            "warc.wet",
            "conversion",
            conversion_id,
            metadata_id,
            "text/plain; charset=utf-8",
            content,
        )


def parse_response(block: bytes) -> HttpResponse:
    """Parse an HTTP response. If there is no status line, the whole block is treated as the body."""
    if not block.startswith(b"HTTP/"):
        return HttpResponse(None, [], block)
    header, *body = _HEADER_TERMINATOR.split(block, maxsplit=1)
    header = header.decode("latin-1")
    status_match = _STATUS_LINE.match(header)
    return HttpResponse(
        int(status_match[1]) if status_match else None,
        parse_fields(header),
        b"".join(body),
    )


def _extract_content(
    response: HttpResponse, max_decompressed_bytes: int
) -> tuple[str | None, dict]:
    """Return the plain text (None if it cannot be extracted) and the content metadata."""
    http_headers = _headers_to_dict(response.fields)
    content_type = http_headers.get("content-type", "text/html")
    media_type = content_type.partition(";")[0].strip().lower()
    if response.status is None or response.status // 100 != 2:
        return None, {"not_converted": "not a successful HTTP response"}
    if media_type not in _HTML_TYPES and not media_type.startswith("text/"):
        return None, {"not_converted": "not text"}
    try:
        content = _decompress(
            _dechunk_body(response),
            http_headers.get("content-encoding", "").lower(),
            max_decompressed_bytes,
        )
    except ValueError as error:
        return None, {"not_converted": str(error)}
    text = _decode_text(content, content_type)
    if media_type not in _HTML_TYPES:
        return text, {}
    page = parse_page(text)
    links = [{"url": url, "text": anchor_text} for url, anchor_text in page.links()]
    return "\n".join(block.text for block in page.blocks), {
        "title": page.title,
        "links": links,
    }


def _dechunk_body(response: HttpResponse) -> bytes:
    """Decode chunked transfer encoding. Some crawlers dechunk but keep the header, so the body is checked too."""
    body = response.body
    if "chunked" not in _headers_to_dict(response.fields).get(
        "transfer-encoding", ""
    ).lower() or not _CHUNK_SIZE.match(body):
        return body
    chunks, offset = [], 0
    while (size_match := _CHUNK_SIZE.match(body, offset)) and (
        length := int(size_match[1], 16)
    ):
        offset = size_match.end() + length
        chunks.append(body[size_match.end() : offset])
    return b"".join(chunks)


def _decompress(payload: bytes, encoding: str, max_bytes: int) -> bytes:
    if encoding in ("", "identity") or not payload:
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content encoding {encoding}")
    # Try gzip or zlib framing first, then fall back to raw deflate.
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        with suppress(zlib.error):
            content = zlib.decompressobj(window_bits).decompress(payload, max_bytes + 1)
            if len(content) > max_bytes:
                raise ValueError(f"inflates to over {max_bytes} bytes")
            return content
    raise ValueError(f"damaged {encoding} content")


def _decode_text(content: bytes, content_type: str) -> str:
    """Decode using, in priority order, the byte-order mark, the header charset, the page's declared charset or UTF-8."""
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16", "replace")
    if not content.startswith(codecs.BOM_UTF8):
        for declaration in (content_type, content[:1024].decode("latin-1")):
            if charset_match := _CHARSET.search(declaration):
                with suppress(LookupError, UnicodeError):
                    return content.decode(charset_match[1], "replace")
    return content.decode("utf-8-sig", "replace")


def _headers_to_dict(fields: list[tuple[str, str]]) -> dict[str, str]:
    return {name.lower(): value for name, value in reversed(fields)}
