"""Write web pages to WARC archives and read archives back as reassembled records.

A large record is stored as a first segment plus continuation records, which may be in any file. The reader
partitions segments by origin record, sorts them by segment number, validates them against the declared total
length, and then decodes the HTTP chunked encoding. All I/O uses Spark's own readers and committers, so any
storage backend works and task retries do not create duplicates.
"""

import datetime as dt
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, repeat
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    length,
    md5,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)

from marketloom.llm.corpus import arrow_schema, id_sort_key, slice_batches, utf8_bytes
from marketloom.llm.scratch import low_footprint_writes
from marketloom.llm.warc_format import (
    RECORD_END,
    format_record,
    extract_http_payload,
    build_http_response,
    parse_records,
    parse_int64,
)
from marketloom.operators.joins import join_lookup

_BATCH_BYTES, _BATCH_ROWS = 1 << 22, 10_000
_URI_UNSAFE_PATTERN = re.compile(r"[\s\x00-\x1f\x7f]")
_HEADER_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, date string, refers_to_record string, "
    "declared_digest string"
)
_SEGMENT_SCHEMA = f"{_HEADER_SCHEMA}, origin string, number bigint, total_length bigint, is_whole boolean, block binary"
_RECORD_SCHEMA = f"{_HEADER_SCHEMA}, n_segments bigint, status string, payload binary"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: dt.datetime | None = None,
    min_revisit_bytes: int = 100,
    segment_bytes: int = 1 << 14,
    chunk_bytes: int = 1 << 12,
    file_bytes: int = 1 << 28,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to gzipped files in a new folder.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the lowest id (nulls last) is a ``response`` and each other page is a
    ``revisit`` of it. Rows that match on all three columns are written as copies with the same record id. The
    header field for a null id or URL is omitted, and whitespace in a URL is percent-encoded. Blocks larger than
    ``segment_bytes`` are segmented, and each file holds at most ``file_bytes`` of blocks.
    """
    if min(segment_bytes, chunk_bytes) < 1 or file_bytes < segment_bytes:
        raise ValueError("sizes must be positive, and a file must hold a segment")
    df = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        utf8_bytes("html").alias("payload"),
    )
    df = df.withColumn("digest", sha2("payload", 256)).withColumn(
        "record_id", _record_id()
    )
    first_record_id = F.min(struct(id_sort_key("page_id"), "record_id")).record_id
    by_digest = df.where(length("payload") >= min_revisit_bytes).groupBy("digest")
    originals = (
        by_digest.agg(first_record_id.alias("original"), count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )

    date = (
        (captured_at or dt.datetime.now(dt.UTC))
        .astimezone(dt.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    serialize = partial(
        _serialize_pages,
        date=date,
        segment_bytes=segment_bytes,
        chunk_bytes=chunk_bytes,
    )
    records = _map_rows(
        join_lookup(df, originals, ["digest"], "left"),
        "payload",
        serialize,
        "record binary",
    )
    # The text writer outputs a string's bytes unchanged, even if they are not valid UTF-8.
    writer = records.select(col("record").cast("string")).write.option(
        "zlib.compress.level", "BEST_SPEED"
    )
    with low_footprint_writes(pages.sparkSession):
        writer.option("maxRecordsPerFile", file_bytes // segment_bytes).text(
            folder, "gzip", RECORD_END
        )


def read_archives(spark: SparkSession, path: str, each_copy: bool = False) -> DataFrame:
    """Read plain or gzipped WARC files from a folder, file or glob, returning one row per logical record.

    Each record has its header fields plus ``n_segments``, ``status`` and ``payload``. The status is ``ok``,
    ``truncated``, ``missing_segment``, ``length_mismatch`` or ``bad_chunking``; only ``ok`` has a payload.
    Records and segments are deduplicated, but with ``each_copy`` a record is returned once per stored copy
    of its first segment. Each compressed file is read in full by a single task.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    segments = _map_rows(files, "content", _parse_segments, _SEGMENT_SCHEMA)
    ordered = segments.repartition("origin").sortWithinPartitions(
        "origin", "number", desc("is_whole")
    )
    return _map_rows(
        ordered,
        "block",
        partial(_reassemble_records, each_copy=each_copy),
        _RECORD_SCHEMA,
    )


def resolve_revisits(
    records: DataFrame, inherited_columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Copy ``inherited_columns`` to each revisit from its response, and add that response's page id as ``refers_to``.

    These columns are null for a revisit whose response is missing from ``records``.
    """
    responses = records.where(col("record_type") == "response").select(
        col("record_id").alias("target"),
        struct("page_id", *inherited_columns).alias("response"),
    )
    is_revisit = col("record_type") == "revisit"
    # Non-revisit records join on their own id to avoid skew from a null join key.
    keyed_records = records.withColumn(
        "target", when(is_revisit, col("refers_to_record")).otherwise(col("record_id"))
    )
    resolved_columns = {
        name: when(is_revisit, col("response")[name]).otherwise(col(name))
        for name in inherited_columns
    }
    resolved_columns["refers_to"] = when(is_revisit, col("response.page_id"))
    joined = join_lookup(
        keyed_records,
        responses.dropna(subset="target").dropDuplicates(["target"]),
        ["target"],
        "left",
    )
    return joined.withColumns(resolved_columns).drop("target", "response")


def _record_id() -> Column:
    """Derive a deterministic UUID from the row's content, so task retries write identical records."""
    hex_digest = md5(to_json(struct("page_id", "url", "digest")))
    return regexp_replace(
        hex_digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>"
    )


def _serialize_pages(
    pages: Iterable[dict], date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[dict]:
    for page in pages:
        record_id = page["record_id"]
        uri = page["url"] and _URI_UNSAFE_PATTERN.sub(
            lambda match: quote(match[0]), page["url"]
        )
        common_fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        fields = common_fields | {
            "WARC-Page-ID": page["page_id"],
            "WARC-Payload-Digest": f"sha256:{page['digest']}",
        }
        if page["original"] not in (None, record_id):
            fields["WARC-Profile"] = (
                "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
            )
            yield {
                "record": format_record(
                    fields
                    | {"WARC-Type": "revisit", "WARC-Refers-To": page["original"]},
                    b"",
                )
            }
            continue
        fields["Content-Type"] = "application/http; msgtype=response"
        block = build_http_response(page["payload"], chunk_bytes)
        for segment_number, start in enumerate(range(0, len(block), segment_bytes), 1):
            if segment_number > 1:
                fields = common_fields | {
                    "WARC-Type": "continuation",
                    "WARC-Record-ID": f"{record_id[:-1]}#{segment_number}>",
                }
                fields["WARC-Segment-Origin-ID"] = record_id
                fields["WARC-Segment-Total-Length"] = (
                    len(block) if start + segment_bytes >= len(block) else None
                )
            fields["WARC-Segment-Number"] = (
                segment_number if len(block) > segment_bytes else None
            )
            yield {
                "record": format_record(fields, block[start : start + segment_bytes])
            }


def _parse_segments(files: Iterable[dict]) -> Iterator[dict]:
    for file in files:
        for record_index, (fields, block, is_complete) in enumerate(
            parse_records(file["content"])
        ):
            record_id = fields.get("warc-record-id")
            segment_number = parse_int64(fields.get("warc-segment-number"))
            yield {
                "record_id": record_id,
                "record_type": fields.get("warc-type"),
                "page_id": parse_int64(fields.get("warc-page-id")),
                "url": fields.get("warc-target-uri"),
                "date": fields.get("warc-date"),
                "refers_to_record": fields.get("warc-refers-to"),
                "declared_digest": fields.get("warc-payload-digest"),
                "origin": fields.get("warc-segment-origin-id")
                or record_id
                or f"{file['path']}#{record_index}",
                "number": 1 if segment_number is None else segment_number,
                "total_length": (
                    len(block)
                    if segment_number is None
                    else parse_int64(fields.get("warc-segment-total-length"))
                ),
                "is_whole": is_complete,
                "block": block,
            }


def _reassemble_records(ordered: Iterable[dict], each_copy: bool) -> Iterator[dict]:
    for _, origin_segments in groupby(ordered, itemgetter("origin")):
        by_number = groupby(origin_segments, itemgetter("number"))
        segments, n_copies = zip(
            *((next(copies), 1 + sum(1 for _ in copies)) for _, copies in by_number)
        )
        block = b"".join(segment["block"] for segment in segments)
        total_length = segments[-1]["total_length"]
        payload = None
        if not all(segment["is_whole"] for segment in segments):
            status = "truncated"
        elif total_length is None or (
            segments[0]["number"],
            segments[-1]["number"],
        ) != (1, len(segments)):
            status = "missing_segment"
        elif total_length != len(block):
            status = "length_mismatch"
        else:
            is_http = segments[0]["record_type"] == "response" and block.startswith(
                b"HTTP/"
            )
            payload = extract_http_payload(block) if is_http else block
            status = "bad_chunking" if payload is None else "ok"
        record = segments[0] | {
            "n_segments": len(segments),
            "status": status,
            "payload": payload,
        }
        yield from repeat(record, n_copies[0] if each_copy else 1)


def _map_rows(
    df: DataFrame, payload_column: str, transform: Callable, schema: str
) -> DataFrame:
    """Stream each partition's rows through the ``transform`` generator in size-limited batches.

    Input batches are sized by the bytes in ``payload_column``, and output batches by the last column of ``schema``.
    """
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending, n_bytes = [], 0
        for row in transform(
            row
            for batch in slice_batches(batches, payload_column)
            for row in batch.to_pylist()
        ):
            pending.append(row)
            n_bytes += len(row[output_schema[-1].name] or b"")
            if n_bytes >= _BATCH_BYTES or len(pending) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(pending, output_schema)
                pending, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pending, output_schema)

    return df.mapInArrow(process_partition, schema)
