"""Serialize and parse WARC 1.1 (ISO 28500) response and revisit records."""

import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Standard WARC profile for a revisit record whose payload duplicates an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
NO_URL = "about:blank"

_BLANK_LINE = b"\r\n\r\n"


class Page(NamedTuple):
    """The ID and URL that identify a page."""

    page_id: int | None
    url: str | None


class Record(NamedTuple):
    """A parsed WARC record. A revisit has no payload and references the original record."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str
    payload_digest: str
    refers_to_record: str | None
    payload: bytes | None


def format_record(
    page: Page, duplicate_index: int, payload: bytes, date: str, original: Page | None
) -> bytes:
    """Serialize a response record, or a revisit record if ``original`` is given.

    ``duplicate_index`` is the number of earlier identical rows, and keeps record IDs unique.
    """
    digest = _sha256(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b" % (len(payload), b"" if original else payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, duplicate_index),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{_sha256(block)}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, 0),
            "WARC-Refers-To-Target-URI": _format_target_uri(original),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join((b"WARC/1.1", header.encode(), _BLANK_LINE, block, _BLANK_LINE))


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the response and revisit records of an uncompressed stream.

    Raises ``ValueError`` if a record is corrupt or truncated.
    """
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot start with {version[:20]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        _verify_digest(block, fields, "warc-block-digest")
        if fields["warc-type"] == "response":
            payload = block.partition(_BLANK_LINE)[2]
            digest = _verify_digest(payload, fields, "warc-payload-digest")
        elif fields["warc-type"] == "revisit":
            payload = None
            digest = fields["warc-payload-digest"].removeprefix("sha256:")
        else:
            continue
        yield Record(
            fields["warc-record-id"],
            fields["warc-type"],
            int(fields["page-id"]) if "page-id" in fields else None,
            fields["warc-target-uri"],
            digest,
            fields.get("warc-refers-to"),
            payload,
        )


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _verify_digest(data: bytes, fields: dict[str, str], field: str) -> str:
    """Return the SHA-256 of ``data``, validating it against any SHA-256 in the header field."""
    digest = _sha256(data)
    algorithm, _, expected_digest = fields.get(field, "").partition(":")
    if algorithm == "sha256" and expected_digest != digest:
        raise ValueError(
            f"record {fields.get('warc-record-id')} does not match its {field}"
        )
    return digest


def _record_id(page: Page, digest: str, duplicate_index: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii((*page, digest, duplicate_index))).urn}>"


def _format_target_uri(page: Page) -> str:
    """Percent-encode the URL's spaces, line breaks and non-ASCII characters for a header line."""
    return quote(page.url, safe=string.punctuation) if page.url else NO_URL
