"""Executor-side serialization and parsing of WARC 1.1 records (ISO 28500) and their HTTP messages."""

from __future__ import annotations

import base64
import binascii
import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

_CHUNK_HEAD = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_IS_CHUNKED = re.compile(rb"\ntransfer-encoding:[^\n]*chunked", re.IGNORECASE)
_GZIP_MAGIC = b"\x1f\x8b"


def record_id(*key_parts: object) -> str:
    """Return a deterministic record ID for `key_parts` that is stable across task attempts."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting `fields` that are None and percent-encoding control characters in values."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    lines.append(f"Content-Length: {len(block)}")
    lines = [
        (
            line
            if line.isprintable()
            else re.sub(r"[\x00-\x1f\x7f]", lambda m: quote(m[0]), line)
        )
        for line in lines
    ]
    return b"WARC/1.1\r\n%b\r\n\r\n%b\r\n\r\n" % ("\r\n".join(lines).encode(), block)


def format_segments(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield one record, or a first segment and its continuation records if the block exceeds `segment_bytes`."""
    is_segmented = len(block) > segment_bytes
    yield format_record(
        {**fields, "WARC-Segment-Number": 1 if is_segmented else None},
        block[:segment_bytes],
    )
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(fields["WARC-Record-ID"], segment_number),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield format_record(continuation, block[start : start + segment_bytes])


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield (fields, block) for each record in a plain or gzipped archive, with field names lowercased.

    If the archive is truncated or corrupt, the last result's block is None.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    fields = {}
    try:
        for version_line in filter(bytes.strip, stream):
            if not version_line.startswith(b"WARC/"):
                raise ValueError("No record begins here.")
            name = ""
            while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
                if line[0] in " \t":
                    fields[name] = f"{fields[name]} {line.strip()}".strip()
                else:
                    name, _, value = line.partition(":")
                    fields[name := name.lower()] = value.strip(" \t")
            length = int(fields["content-length"])
            if not 0 <= length < 2**31 or len(block := stream.read(length)) < length:
                raise ValueError("The block does not have its stated length.")
            yield fields, block
            fields = {}
    except (ValueError, KeyError, EOFError, gzip.BadGzipFile, zlib.error):
        yield fields, None


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Apply HTTP chunked transfer encoding to a payload."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the body of an HTTP message with any chunked encoding removed, or None if the framing is malformed."""
    header_end = _HEAD_END.search(message)
    if not header_end:
        return None
    position, chunks = header_end.end(), []
    if not _IS_CHUNKED.search(message, 0, position):
        return message[position:]
    while chunk_header := _CHUNK_HEAD.match(message, position):
        chunk_end = min(chunk_header.end() + int(chunk_header[1], 16), len(message) + 1)
        if chunk_end == chunk_header.end():
            return b"".join(chunks)
        if not (line_end := _LINE_END.match(message, chunk_end)):
            break
        chunks.append(message[chunk_header.end() : chunk_end])
        position = line_end.end()
    return None


def sha1_hex(digest_field: str | None) -> str | None:
    """Convert a Base32 or Base16 SHA-1 digest field to lowercase hex, or return None for any other value."""
    algorithm, _, value = (digest_field or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    try:
        return (base64.b32decode if len(value) == 32 else base64.b16decode)(
            value.encode(), casefold=True
        ).hex()
    except binascii.Error:
        return None
