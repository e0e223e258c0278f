"""Serialise and parse WARC 1.1 records: responses, which store a payload, and revisits, which reference one."""

import base64
import hashlib
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# The WARC profile URI for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters allowed unescaped in a URI, in addition to letters, digits and `-._~`.
_URI_CHARACTERS = "%:/?#[]@!$&'()*+,;="
_RECORD_SEPARATOR = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when an archive's contents do not match its headers or manifest."""


class Capture(NamedTuple):
    """The fields that identify a page's record. `sha1` is the payload digest."""

    page_id: int | None
    url: str
    sha1: bytes

    def record_id(self, duplicate_index: int = 0) -> str:
        return _record_id(
            f"{self.page_id} {self.sha1.hex()} {duplicate_index} {self.url}"
        )


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record that starts every file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{date} {file_name}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        headers, b"software: plumbline\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Capture,
    payload: bytes,
    date: str,
    original: Capture | None = None,
    duplicate_index: int = 0,
) -> bytes:
    """Build a response record, or a revisit of `original` if given. A revisit has HTTP headers but no payload."""
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
        + _RECORD_SEPARATOR
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(duplicate_index),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page.url, _URI_CHARACTERS),
        "WARC-Payload-Digest": _format_digest(page.sha1),
        "Page-ID": page.page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if not original:
        return _build_record(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(),
        "WARC-Refers-To-Target-URI": quote(original.url, _URI_CHARACTERS),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _build_record(headers | revisit_headers, http_headers)


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield response and revisit records from an uncompressed stream, verifying lengths and digests."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError("A record does not start with the WARC version.")
        header_lines = []
        while line := stream.readline().rstrip():
            header_lines.append(line)
        headers = _fields(header_lines)
        block = stream.read(int(headers.get("Content-Length", 0)))
        if stream.read(len(_RECORD_SEPARATOR)) != _RECORD_SEPARATOR or _digest(
            block
        ) != headers.get("WARC-Block-Digest"):
            raise CorruptArchiveError(
                f"Record {headers.get('WARC-Record-ID')} is cut off or altered."
            )
        if headers["WARC-Type"] in ("response", "revisit"):
            yield _parse_page(headers, block)


def _parse_page(headers: Mapping[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(_RECORD_SEPARATOR)
    is_response = headers["WARC-Type"] == "response"
    if is_response and _digest(payload) != headers["WARC-Payload-Digest"]:
        raise CorruptArchiveError(
            f"The payload of record {headers['WARC-Record-ID']} does not match its digest."
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "refers_to": refers_to,
        "refers_to_record": headers.get("WARC-Refers-To"),
        "payload_bytes": int(_fields(http_headers.splitlines()[1:])["Content-Length"]),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload if is_response else None,
    }


def _build_record(headers: dict[str, object], block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return b"".join(
        ["\r\n".join(lines).encode(), _RECORD_SEPARATOR, block, _RECORD_SEPARATOR]
    )


def _fields(lines: list[bytes]) -> dict[str, str]:
    return {
        name: value.strip()
        for name, _, value in (line.decode().partition(":") for line in lines)
    }


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _digest(data: bytes) -> str:
    return _format_digest(hashlib.sha1(data).digest())


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"
