"""Build deterministic WARC 1.1 records (ISO 28500) from pages and validate them on read."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

VERSION = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Extension header fields that link a record to its source row.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"


def build_page_record(
    page_id: int,
    url: str | None,
    payload: bytes,
    date: str,
    original: tuple[int, str | None] | None,
) -> bytes:
    """Build a gzipped response record, or a revisit record if ``original`` (id, URL) is given."""
    payload_digest = labelled_digest(payload)
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(
            page_id, _target_uri(page_id, url), payload_digest, date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page_id, url),
        "WARC-Payload-Digest": payload_digest,
        PAGE_ID: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _build_gzip_member(fields, http_headers + payload)
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            original[0], _target_uri(*original), payload_digest, date
        ),
        "WARC-Refers-To-Target-URI": _target_uri(*original),
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID: original[0],
    }
    return _build_gzip_member(fields, http_headers)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields and block from a decompressed archive, raising on corruption."""
    while version := stream.readline():
        if version != VERSION:
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        if (
            stream.read(4) != BLANK_LINE
            or labelled_digest(block) != fields["WARC-Block-Digest"]
        ):
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
        yield fields, block


def record_to_page(fields: dict[str, str], block: bytes) -> dict:
    """Convert a response or revisit to a row. A revisit has only the payload's size and digest."""
    http_headers, _, payload = block.partition(BLANK_LINE)
    is_response = fields["WARC-Type"] == "response"
    if is_response and labelled_digest(payload) != fields["WARC-Payload-Digest"]:
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is damaged")
    return {
        "page_id": int(fields[PAGE_ID]),
        "payload_bytes": int(http_headers.rpartition(b"Content-Length: ")[2]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": fields["WARC-Type"],
        "refers_to": None if is_response else int(fields[REFERS_TO_PAGE_ID]),
        "record_id": fields["WARC-Record-ID"],
        "url": fields["WARC-Target-URI"],
        "html": payload.decode(errors="replace") if is_response else None,
    }


def labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _build_gzip_member(fields: dict, block: bytes) -> bytes:
    fields = fields | {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(f"{name}: {value}" for name, value in fields.items()).encode()
    return gzip.compress(
        VERSION + header + BLANK_LINE + block + BLANK_LINE, compresslevel=6, mtime=0
    )


def _target_uri(page_id: int, url: str | None) -> str:
    """Build the target URI, percent-encoding whitespace, control and non-ASCII characters."""
    return quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"


def _record_id(*parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts))).urn}>"
