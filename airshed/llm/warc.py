"""Write pages to WARC archives, and read archives with segmented and chunked records.

All I/O uses Spark's built-in readers and writers, so any file system available to the session is supported, and
failed or duplicate task attempts leave no orphaned files.
"""

from __future__ import annotations

import base64
import gzip
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    dense_rank,
    expr,
    lag,
    length,
    octet_length,
    sha1,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from airshed.llm.warc_format import (
    encode_chunked,
    format_segments,
    extract_http_payload,
    parse_records,
    record_id,
    sha1_hex,
)
from airshed.llm.words import text_or_empty
from airshed.operators.frames import broadcast_if_small, join_group_aggregates
from airshed.workspace import hadoop_path, glob_paths

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Map column names to WARC header fields. Page-ID is an extension field.
_TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "refers_to_record": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
}
_NUMBER_FIELDS = {
    "page_id": "page-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys([*_TEXT_FIELDS, "stated_digest", "file"], pa.string())
    | dict.fromkeys(_NUMBER_FIELDS, pa.int64())
    | {"block": pa.binary()}
)
_HEADER_COLUMNS = [
    "page_id",
    *(name for name in _TEXT_FIELDS if name != "origin_id"),
    "stated_digest",
    "file",
]
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 8 << 10,
    records_per_file: int = 10_000,
) -> None:
    """Write a record for each page to `.warc.gz` files in `folder`, which must not exist yet.

    The payload is the UTF-8 HTML, framed as a chunked HTTP response. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the highest `page_id` is written as a response and the rest as
    revisits of it. Blocks larger than `segment_bytes` are split into continuation records, which may span files, so
    no file holds more than `segment_bytes` times `records_per_file` of block data. Each record is its own gzip member.

    Null HTML becomes an empty payload, and pages are never truncated. A null ID or URL is omitted from the record,
    and null IDs sort lowest. Ties on ID go to the greatest URL, and duplicate rows produce duplicate records. Empty
    input produces an empty archive. Extra columns are ignored.
    """
    if min(segment_bytes, chunk_bytes, records_per_file) < 1:
        raise ValueError("Segments, chunks and files must have room for something.")
    payloads = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("digest", unhex(sha1("payload")))
    originals = (
        payloads.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    originals = broadcast_if_small(
        originals, octet_length(text_or_empty("original.url")) + 96
    )
    with_originals = payloads.join(originals, "digest", "left")

    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    members = with_originals.mapInArrow(
        partial(_encode_gzip_members, date, segment_bytes, chunk_bytes), "member binary"
    )
    # The text writer copies bytes unchanged, and its line separator restores each member's stripped trailing NUL byte.
    writer = members.select(col("member").cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(folder, compression="none", lineSep="\0")
    for part_file in glob_paths(pages.sparkSession, f"{folder}/part-*.txt"):
        file_system, path = hadoop_path(pages.sparkSession, part_file)
        file_system.rename(
            path,
            hadoop_path(pages.sparkSession, part_file.removesuffix("txt") + "warc.gz")[
                1
            ],
        )


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = 256 << 20
) -> DataFrame:
    """Read the plain or gzipped archives under `path`, reassembling segments and removing HTTP framing.

    Each row has `record_id`, `record_type`, `page_id`, `url`, `date`, `content_type`, `refers_to_record`, `file`, the
    number of `segments`, `payload`, its SHA-1 `payload_digest` and a `status`. A revisit has a digest but no payload.
    Segments may be spread across files in any order. Duplicate continuations are dropped; duplicate records are kept.

    Corrupt input never fails the job. It produces a row with a null payload and one of these statuses instead of `ok`:
    `unreadable` (the rest of a truncated or corrupt file), `missing_segment`, `conflicting_segments`,
    `wrong_total_length`, `too_long` (segments total more than `max_record_bytes`), `bad_framing` or `wrong_digest`.
    Each task holds one compressed file in memory at a time.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "content")
    )
    unsegmented, segments = (
        files.mapInArrow(
            partial(_parse_record_batches, segmented), from_arrow_schema(_RECORD_SCHEMA)
        )
        for segmented in (False, True)
    )
    unsegmented = unsegmented.selectExpr(
        *_HEADER_COLUMNS,
        "1 AS segments",
        "block",
        "if(block IS NULL, 'unreadable', NULL) AS flaw",
    )

    @arrow_udf("binary")
    def extract_payloads(blocks: pa.Array, is_http: pa.Array) -> pa.Array:
        pairs = zip(blocks.to_pylist(), is_http.to_pylist())
        return pa.array(
            [
                extract_http_payload(block) if http and block else block
                for block, http in pairs
            ],
            pa.binary(),
        )

    status_expr = """CASE WHEN flaw IS NOT NULL THEN flaw WHEN record_type = 'revisit' THEN 'ok'
        WHEN payload IS NULL THEN 'bad_framing' WHEN payload_digest != stated_digest THEN 'wrong_digest'
        ELSE 'ok' END"""
    block = expr("if(record_type <=> 'revisit', NULL, block)")
    return (
        unsegmented.unionByName(_reassemble_segments(segments, max_record_bytes))
        .withColumn(
            "payload",
            extract_payloads(block, col("content_type").ilike("application/http%")),
        )
        .withColumn("payload_digest", coalesce(sha1("payload"), "stated_digest"))
        .withColumn("status", expr(status_expr))
        .withColumn("payload", expr("if(status = 'ok', payload, NULL)"))
        .drop("block", "flaw", "stated_digest")
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` from the response it references, and add that response's page ID as `refers_to`.

    These columns are null if the response is missing from `records`.
    """
    responses = records.where("record_type = 'response'").groupBy(
        col("record_id").alias("refers_to_record")
    )
    responses = responses.agg(
        F.max("page_id").alias("refers_to"),
        *(F.max(name).alias(name) for name in columns),
    )
    is_revisit = expr("record_type <=> 'revisit'")
    revisits = join_group_aggregates(
        records.where(is_revisit).drop(*columns),
        responses,
        ["refers_to_record"],
        "left",
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _encode_gzip_members(
    date: str, segment_bytes: int, chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each record as a gzip member with its trailing NUL byte stripped.

    If a member does not end in NUL, an empty member, which does, is appended first.
    """
    for batch in batches:
        for pages in pa.table(batch).to_batches(256):
            records = (
                _build_page_record(page, date, chunk_bytes)
                for page in pages.to_pylist()
            )
            segments = (
                segment
                for record in records
                for segment in format_segments(*record, segment_bytes)
            )
            members = (
                gzip.compress(segment, compresslevel=1, mtime=0) for segment in segments
            )
            stripped = [
                (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
                for member in members
            ]
            yield pa.record_batch({"member": pa.array(stripped, pa.binary())})


def _build_page_record(
    page: dict, date: str, chunk_bytes: int
) -> tuple[dict[str, object], bytes]:
    warc_id = record_id(page["page_id"], page["url"], page["digest"], date)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": warc_id,
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']).decode()}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    original = page["original"]
    if (
        original
        and (
            original_id := record_id(
                original["page_id"], original["url"], page["digest"], date
            )
        )
        != warc_id
    ):
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
        }
        revisit_fields |= {
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": date,
        }
        return fields | revisit_fields, _HTTP_HEAD
    return fields, _HTTP_HEAD + encode_chunked(page["payload"], chunk_bytes)


def _parse_record_batches(
    segmented: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield record segments if `segmented` is true, otherwise unsegmented records.

    Reading the files twice is cheaper than also shuffling the unsegmented records.
    """
    for path, content in (
        file
        for batch in batches
        for file in zip(batch["path"].to_pylist(), batch["content"])
    ):
        rows, buffered_bytes = [], 0
        for fields, block in parse_records(content.as_py()):
            is_segment = (
                "warc-segment-number" in fields
                or fields.get("warc-type") == "continuation"
            )
            if (is_segment and block is not None) == segmented:
                row = {
                    "file": path,
                    "block": block,
                    "stated_digest": sha1_hex(fields.get("warc-payload-digest")),
                }
                row |= {
                    column: fields.get(name) for column, name in _TEXT_FIELDS.items()
                }
                rows.append(
                    row
                    | {
                        column: _parse_int64(fields.get(name))
                        for column, name in _NUMBER_FIELDS.items()
                    }
                )
                buffered_bytes += len(block or b"") + 512
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_int64(value: str | None) -> int | None:
    is_number = value and len(value) <= 20 and value.removeprefix("-").isdecimal()
    return int(value) if is_number and -(2**63) <= int(value) < 2**63 else None


def _reassemble_segments(segments: DataFrame, max_record_bytes: int) -> DataFrame:
    """Concatenate each record's segments in order, validating first so only valid records' blocks are collected."""
    origin = expr(
        "coalesce(if(record_type = 'continuation', origin_id, record_id), record_id, file)"
    )
    deduplicated = segments.groupBy(
        origin.alias("origin"), "segment", "total_length", "block"
    ).agg(F.min(struct(*_HEADER_COLUMNS)).alias("head"), count("*").alias("copies"))
    record_window = Window.partitionBy("origin")
    ordered_window = record_window.orderBy("segment")
    is_last = col("segment") == F.max("segment").over(record_window)
    actual_length = F.sum(length("block")).over(record_window)
    error_code = (
        when(
            col("segment") == lag("segment").over(ordered_window),
            "conflicting_segments",
        )
        .when(
            ~col("segment").eqNullSafe(dense_rank().over(ordered_window)),
            "missing_segment",
        )
        .when(is_last & col("total_length").isNull(), "missing_segment")
        .when(col("total_length") != actual_length, "wrong_total_length")
        .when(actual_length > max_record_bytes, "too_long")
    )
    validated = deduplicated.withColumn("flaw", error_code).withColumn(
        "flaw", F.min("flaw").over(record_window)
    )
    aggregated = validated.groupBy("origin", "flaw").agg(
        expr("min(struct(segment, copies, head)) AS first"),
        count("*").alias("segments"),
        expr(
            "sort_array(collect_list(struct(segment, block)) FILTER (WHERE flaw IS NULL)).block AS blocks"
        ),
    )
    # Casting to string preserves the bytes and allows array_join, which does not accept binary values.
    block = expr(
        "if(flaw IS NULL, binary(array_join(CAST(blocks AS array<string>), '')), NULL) AS block"
    )
    copy_index = expr("explode(sequence(1, if(flaw IS NULL, first.copies, 1))) AS copy")
    return aggregated.select(
        "first.head.*", "segments", block, "flaw", copy_index
    ).drop("copy")
