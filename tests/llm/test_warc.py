"""Tests for WARC round trips and for reading synthetic archives that are deliberately fragmented or corrupt."""

import gzip

import pytest
from pyspark.sql.functions import lit

from marketloom.llm.corpus import SCHEMAS
from marketloom.llm.warc import read_archives, resolve_revisits, write_archives
from marketloom.llm.warc_format import extract_http_payload, parse_records
from tests.compare import assert_rows
from tests.llm.samples import EDGE_CASE_CORPUS_ROWS, random_text

_CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding:  Chunked\r\n\r\n"
_RESPONSE = (
    _CHUNKED_HEADERS
    + b"5;note=x\r\nhello\r\nB\r\n, 0\r\n\r\nend.\r\n0\r\nTrailer: yes\r\n\r\n"
)
_BODY = b"hello, 0\r\n\r\nend."


def _record(block, **fields):
    headers = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    return (
        f"WARC/1.0\r\n{headers}content-length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def _segments(name, block=_RESPONSE, total=None):
    continuation = {"Type": "continuation", "Segment_Origin_ID": name}
    return [
        _record(block[:50], Type="response", Record_ID=name, Segment_Number=1),
        _record(block[50:60], Record_ID=f"{name}2", Segment_Number=2, **continuation),
        _record(
            block[60:],
            Record_ID=f"{name}3",
            Segment_Number=3,
            Segment_Total_Length=total or len(block),
            **continuation,
        ),
    ]


def test_pages_round_trip_across_segment_chunk_and_file_boundaries(
    spark, rows, scattered, tmp_path
):
    text = random_text(1, 100)
    pages = [
        *EDGE_CASE_CORPUS_ROWS["pages"],
        (9, "https://a.example/", text),
        (8, "https://b.example/", text),
        (None, None, text),
    ]
    pages_df = rows(SCHEMAS["pages"], *pages, *pages[-3:]).withColumns(
        dict.fromkeys(["digest", "payload"], lit(1))
    )
    write_archives(
        pages_df,
        str(tmp_path / "warc"),
        segment_bytes=301,
        chunk_bytes=17,
        file_bytes=30_000,
    )
    assert gzip.decompress(
        max((tmp_path / "warc").glob("part-*")).read_bytes()
    ).startswith(b"WARC/1.1\r\n")

    records = resolve_revisits(read_archives(spark, str(tmp_path / "warc")))
    revisits = {-3: -4, 9: 8, None: 8}
    expected = [
        (page_id, "ok", (html or "").encode(), revisits.get(page_id))
        for page_id, _, html in pages
    ]
    assert_rows(records.select("page_id", "status", "payload", "refers_to"), expected)


def test_reassembles_segments_across_files_and_reports_error_status(spark, tmp_path):
    complete, missing_middle, missing_last, missing_first = map(
        _segments, ["whole", "gap", "endless", "headless"]
    )
    unsegmented = _record(
        b"HTTP/1.0 200 OK\n\nas it is", Type="response", Record_ID="plain"
    )
    first_file = [
        complete[2],
        b"stray bytes\n",
        *missing_middle[::2],
        *missing_last[:2],
        *missing_first[1:],
        *_segments("long", total=999),
        unsegmented,
    ]
    second_file = [
        complete[1],
        complete[0],
        complete[1],
        *_segments("unframed", _RESPONSE.replace(b"B\r", b"A\r")),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join([*first_file, _record(b"x" * 50, Record_ID="cut")[:-20]])
    )
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [*second_file, _record(b"info", Type="warcinfo")]))
    )
    assert_rows(
        read_archives(spark, str(tmp_path)).select(
            "record_id", "n_segments", "status", "payload"
        ),
        [
            ("whole", 3, "ok", _BODY),
            ("plain", 1, "ok", b"as it is"),
            (None, 1, "ok", b"info"),
            *(
                (name, 2, "missing_segment", None)
                for name in ("gap", "endless", "headless2")
            ),
            ("long", 3, "length_mismatch", None),
            ("unframed", 3, "bad_chunking", None),
            ("cut", 1, "truncated", None),
        ],
    )


@pytest.mark.parametrize(
    "body",
    [b"", b"5\r\nhel", b"5\r\nhello\r\n", b"zz\r\nhello\r\n0\r\n\r\n", b"-1\r\n\r\n"],
)
def test_malformed_chunked_encoding_returns_no_payload(body):
    assert extract_http_payload(_CHUNKED_HEADERS + body) is None


def test_truncated_file_preserves_earlier_records():
    archive = (
        gzip.compress(_record(b"one", Record_ID="\r\n  folded"))
        + gzip.compress(_record(b"two" * 99))[:-15]
    )
    first, last = parse_records(archive)
    assert (first[0]["warc-record-id"], first[1:], last[2]) == (
        "folded",
        (b"one", True),
        False,
    )


def test_empty_input_writes_empty_archive_and_overwrite_is_rejected(
    spark, rows, tmp_path
):
    write_archives(rows(SCHEMAS["pages"]), str(tmp_path / "warc"))
    assert resolve_revisits(read_archives(spark, str(tmp_path / "warc"))).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        write_archives(rows(SCHEMAS["pages"]), str(tmp_path / "warc"))


def test_duplicate_rows_round_trip_without_revisit_fan_out(spark, rows, tmp_path):
    text = random_text(1, 100)
    pages = [
        *[(1, "https://a.example/", text)] * 3,
        *[(2, None, text)] * 2,
        *[(None, None, None)] * 2,
    ]
    write_archives(
        rows(SCHEMAS["pages"], *pages), str(tmp_path / "warc"), segment_bytes=301
    )
    records = resolve_revisits(
        read_archives(spark, str(tmp_path / "warc"), each_copy=True)
    )
    expected = [
        (page_id, (html or "").encode(), {2: 1}.get(page_id))
        for page_id, _, html in pages
    ]
    assert_rows(records.select("page_id", "payload", "refers_to"), expected)
