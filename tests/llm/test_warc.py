"""Tests for reading and writing WARC files. The archives are synthetic, and some are deliberately corrupted."""

import gzip
import hashlib
import random
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm.warc import read_archives, resolve_revisits, write_archives
from airshed.llm.warc_format import encode_chunked, extract_http_payload, parse_records
from airshed.operators.frames import create_small_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import with_clashing_columns

SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2025, 4, 8, 12, tzinfo=UTC)
CHUNKED = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
MESSAGE = (
    CHUNKED
    + b"4;note=x\r\n\xff\x00\xc3\n\r\nA\r\n0123456789\r\n0\r\nTrailer: 1\r\n\r\n"
)
PAYLOAD = b"\xff\x00\xc3\n0123456789"


def record(block, **fields):
    lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.0\r\n{lines}Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def segments(record_id, total=len(MESSAGE)):
    """Split `MESSAGE` into more than ten segments, so that lexicographic and numeric segment order differ."""
    first, *middle, last = (
        MESSAGE[start : start + 7] for start in range(0, len(MESSAGE), 7)
    )
    continuation_fields = {
        "Type": "continuation",
        "Record_ID": record_id,
        "Segment_Origin_ID": record_id,
    }
    return [
        record(first, Type="response", Record_ID=record_id, Segment_Number=1),
        *(
            record(block, **continuation_fields, Segment_Number=number)
            for number, block in enumerate(middle, 2)
        ),
        record(
            last,
            **continuation_fields,
            Segment_Number=len(middle) + 2,
            Segment_Total_Length=total,
        ),
    ]


def test_pages_round_trip_with_duplicate_payloads_as_revisits(spark, folder):
    large, small = "é" * 500, "x" * 999
    long = (
        "".join(random.Random(1).choices("ab😀\r\n\0", k=1_500_000))
        + "\r\n\r\nWARC/1.1\r\n0\r\n\r\n"
    )
    rows = [
        (1, "u", large),
        (9, "v", large),
        (9, "a", large),
        (None, None, large),
        (2, "u", small),
        (3, "u", small),
    ]
    rows += [
        (4, "u", None),
        (5, "u", ""),
        (6, "w", long),
        (6, "w", long),
        (-(2**63), "u\r\nWARC-Type: é", "y"),
    ]
    write_archives(
        with_clashing_columns(create_small_df(spark, rows, SCHEMA)),
        folder,
        NOON,
        records_per_file=50,
    )

    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 9) if html == large and url != "v" else ("response", None)
        )
        escaped_url = url and url.replace("\r\n", "%0D%0A")
        expected.append(
            (
                page_id,
                escaped_url,
                payload,
                hashlib.sha1(payload).hexdigest(),
                *type_and_ref,
                "ok",
            )
        )
    records_df = resolve_revisits(read_archives(spark, folder), "payload")
    columns = (
        "page_id",
        "url",
        "payload",
        "payload_digest",
        "record_type",
        "refers_to",
        "status",
    )
    assert_same_rows(collect_rows(records_df, *columns), expected)

    archives = list(Path(folder).glob("*.warc.gz"))
    assert len(archives) > 4
    remaining = b"".join(archive.read_bytes() for archive in archives)
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        ((fields, block),) = parse_records(decompressor.decompress(remaining))
        assert len(block) <= 16 << 10 and fields["warc-date"] == "2025-04-08T12:00:00Z"
        remaining = decompressor.unused_data


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    records = [
        *segments("sound"),
        segments("sound")[3],
        *segments("short", total=5),
        *segments("no end")[:-1],
    ]
    records += [
        *segments("no start")[1:],
        *segments("gap")[:4],
        *segments("gap")[5:],
        *segments("torn"),
    ]
    records += [
        record(
            b"other",
            Type="continuation",
            Record_ID="torn",
            Segment_Origin_ID="torn",
            Segment_Number=2,
        )
    ]
    records += [record(MESSAGE[:-22], Type="response", Record_ID="cut chunk")]
    records += [
        record(
            MESSAGE,
            Type="response",
            Record_ID="altered",
            Payload_Digest="sha1:" + "0" * 40,
        )
    ]
    records += [
        record(b"HTTP/1.0 200 OK\n\nplain", Type="response", Record_ID="\r\n folded")
    ]
    random.Random(2).shuffle(records)
    (tmp_path / "a.warc").write_bytes(
        b"".join(records[::2]) + record(MESSAGE, Record_ID="cut file")[:-30]
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))
    (tmp_path / "c.warc.gz").write_bytes(b"\x1f\x8bnot really")

    assert collect_rows(
        read_archives(spark, str(tmp_path)), "record_id", "status", "payload"
    ) == [
        ("altered", "wrong_digest", None),
        ("cut chunk", "bad_framing", None),
        ("cut file", "unreadable", None),
        ("folded", "ok", b"plain"),
        ("gap", "missing_segment", None),
        ("no end", "missing_segment", None),
        ("no start", "missing_segment", None),
        ("short", "wrong_total_length", None),
        ("sound", "ok", PAYLOAD),
        ("torn", "conflicting_segments", None),
        (None, "unreadable", None),
    ]
    size_limited_df = read_archives(spark, str(tmp_path), max_record_bytes=50)
    assert ("sound", "too_long") in collect_rows(size_limited_df, "record_id", "status")


def test_writes_empty_archive_and_refuses_to_overwrite(spark, folder):
    write_archives(create_small_df(spark, [], SCHEMA), folder, NOON)
    assert collect_rows(read_archives(spark, folder)) == []
    with pytest.raises(Exception, match="already exists"):
        write_archives(create_small_df(spark, [], SCHEMA), folder, NOON)


@settings(deadline=None)
@given(st.binary(max_size=200), st.integers(1, 40))
def test_chunked_encoding_round_trips_and_detects_truncation(payload, chunk_size):
    encoded = encode_chunked(payload, chunk_size)
    assert extract_http_payload(CHUNKED + encoded) == payload
    assert extract_http_payload(CHUNKED + encoded[:-5]) is None
