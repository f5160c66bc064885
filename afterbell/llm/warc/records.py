"""Serialize and parse individual WARC records."""

import base64
import re
from typing import NamedTuple
from urllib.parse import quote

PAGE_URN = "urn:afterbell:page:"
WARC_MAGIC = b"WARC/1."

_HEADER_TERMINATOR = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")


class CorruptArchiveError(ValueError):
    """Raised when bytes cannot be read as a valid compressed WARC record."""


class Record(NamedTuple):
    """A WARC record. A revisit has no ``payload``, only the original's digest and size."""

    record_type: str
    record_id: str | None
    refers_to: str | None
    url: str | None
    captured_at: str | None
    payload_sha1: str | None
    payload_bytes: int | None
    payload: bytes | None


def _format_headers(start_line: str, headers: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR


def to_bytes(record: Record) -> bytes:
    """Serialize a response or revisit record for an HTML page to uncompressed bytes."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (record.payload or b"")
    digest = base64.b32encode(bytes.fromhex(record.payload_sha1)).decode()
    warc_headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": f"<{record.record_id}>",
        "WARC-Date": record.captured_at,
        # Percent-encode the URL so that line breaks in it cannot inject extra headers.
        "WARC-Target-URI": quote(record.url or "about:blank", safe=_URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": record.refers_to and _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": record.refers_to and f"<{record.refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", warc_headers) + block + _HEADER_TERMINATOR


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(_HEADER_TERMINATOR)
    lines = _HEADER_FOLD_PATTERN.sub(" ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _length(headers: dict[str, str]) -> int | None:
    content_length = headers.get("content-length", "")
    return int(content_length) if content_length.isdecimal() else None


def _parse_sha1_digest(digest: str) -> str | None:
    if re.fullmatch("sha1:[A-Z2-7]{32}", digest):
        return base64.b32decode(digest[5:]).hex()
    return digest[5:].lower() if re.fullmatch("sha1:[0-9A-Fa-f]{40}", digest) else None


def from_bytes(content: bytes) -> Record:
    """Parse a record of any type. For an HTTP message, the payload is the raw, undecoded body."""
    warc_headers, body = _parse_headers(content)
    length = _length(warc_headers)
    if (
        "warc-type" not in warc_headers
        or length is None
        or body[length:] != _HEADER_TERMINATOR
    ):
        raise CorruptArchiveError("a gzip member is not one whole WARC record")
    http_headers, payload = {}, body[:length]
    if warc_headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = _parse_headers(payload)
    is_revisit = warc_headers["warc-type"] == "revisit"
    record_id, refers_to, url = (
        warc_headers.get(name, "").strip("<>") or None
        for name in ("warc-record-id", "warc-refers-to", "warc-target-uri")
    )
    return Record(
        record_type=warc_headers["warc-type"],
        record_id=record_id,
        refers_to=refers_to,
        url=url,
        captured_at=warc_headers.get("warc-date"),
        payload_sha1=_parse_sha1_digest(warc_headers.get("warc-payload-digest", "")),
        payload_bytes=_length(http_headers) if is_revisit else len(payload),
        payload=None if is_revisit else payload,
    )
