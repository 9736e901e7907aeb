"""Tests for landing zone reads and writes."""

from pathlib import Path

import pandas as pd
import pytest

from marketloom.plans.silver import refresh_dataset
from marketloom.session import session_settings
from marketloom.sources import landing
from marketloom.sources.landing import (
    DOCUMENT_FILE_SCHEMA,
    write_delivery,
    land_documents,
    land_payload,
    landed_document_source,
    landed_download_source,
    read_landed_documents,
    read_landed_downloads,
)
from tests.builders import day, instant
from tests.compare import assert_rows


def _price_download(closes):
    """Build a price download as DataFrame libraries return it, with a date index and two-level columns."""
    fields = ["Adj Close", "Close", "High", "Low", "Open"]
    columns = {(field, "^A.B"): list(closes.values()) for field in fields} | {
        ("Volume", "^A.B"): 10
    }
    return pd.DataFrame(columns, index=pd.DatetimeIndex(list(closes), name="Date"))


def test_reload_overwrites_only_its_own_day_partition(spark, rows, tmp_path):
    landing_dir = str(tmp_path / "filed")
    initial_rows = [
        (1, "a", "2020-05-06 12:00", "old"),
        (2, "a", "2020-05-07", "next day"),
        (3, "A", "2020-05-06", "{"),
    ]
    reload = rows(
        DOCUMENT_FILE_SCHEMA,
        (4, "a", "2020-05-06 23:59", " néw "),
        (5, "a", "2020-05-07", ""),
    )
    land_documents(rows(DOCUMENT_FILE_SCHEMA, *initial_rows), landing_dir)
    for _ in range(2):
        land_documents(reload, landing_dir)
        assert_rows(
            read_landed_documents(spark, landing_dir).select("folder", "body"),
            [
                ("a/year=2020/month=05/day=06", " néw "),
                ("a/year=2020/month=05/day=07", "next day"),
                ("A/year=2020/month=05/day=06", "{"),
            ],
        )


def test_document_partitions_are_written_and_listed_on_executors(spark, rows, tmp_path):
    land_documents(
        rows(
            DOCUMENT_FILE_SCHEMA,
            *((n, f"d{n}", "2020-05-06", f"[{n}]") for n in range(40)),
        ),
        str(tmp_path),
    )
    landed = read_landed_documents(spark, str(tmp_path))
    assert_rows(
        landed.select("dataset", "body"), [(f"d{n}", f"[{n}]") for n in range(40)]
    )
    assert len(list(tmp_path.glob("*/*/*/day=06/*"))) == 40
    assert not landed.inputFiles()


def test_mounted_and_remote_storage_use_same_partition_layout(
    spark, rows, tmp_path, monkeypatch
):
    names = [
        "",
        " ",
        "..",
        "a/b",
        "A=b",
        "100%",
        "%41",
        "^x:y",
        "a+b c",
        "é",
        "_x",
        "007",
        "[*?]{}#'\"\\\t",
    ]
    documents = rows(
        DOCUMENT_FILE_SCHEMA,
        *((n, name, "2020-05-06", f" {n}é ") for n, name in enumerate(names)),
    )
    expected = [(name, f" {n}é ") for n, name in enumerate(names)]
    mounted = tmp_path / "mounted %20"
    remote = tmp_path / "remote"
    land_documents(documents, f"file://{mounted}")
    with monkeypatch.context() as patched:
        patched.setattr(landing, "mounted_path", lambda *_: None)
        land_documents(documents, str(remote))
        assert_rows(
            read_landed_documents(spark, str(mounted)).select("dataset", "body"),
            expected,
        )
    assert_rows(
        read_landed_documents(spark, str(remote)).select("dataset", "body"), expected
    )
    assert {path.name for path in mounted.glob("dataset=*")} == {
        path.name for path in remote.glob("dataset=*")
    }


def test_partial_partition_from_failed_task_is_completed(spark, rows, tmp_path):
    partition_dir = tmp_path / "dataset=a/year=2020/month=05/day=06"
    partition_dir.mkdir(parents=True)
    # Simulate a partially written file.
    (partition_dir / ".part-1.txt").write_text("{")
    land_documents(
        rows(DOCUMENT_FILE_SCHEMA, (1, "a", "2020-05-06", "{}")), str(tmp_path)
    )
    assert_rows(read_landed_documents(spark, str(tmp_path)).select("body"), [("{}",)])


def test_blank_documents_are_skipped(spark, rows, tmp_path):
    land_documents(
        rows(DOCUMENT_FILE_SCHEMA, (1, "a", "2020-05-06", None)), str(tmp_path)
    )
    assert_rows(
        read_landed_documents(spark, str(tmp_path)).select("folder", "body"), []
    )


def test_landed_document_is_loaded_into_silver(spark, rows, lake, tmp_path):
    document = {"observations": [{"date": "2020-05-01", "value": "1.5"}]}
    land_payload(spark, document, str(tmp_path), "RATE", instant("2020-05-06 12:00"))
    assert (tmp_path / "dataset=RATE/year=2020/month=05/day=06").is_dir()
    catalog = rows("symbol string, frequency string, geo string")
    source = landed_document_source(str(tmp_path))
    silver = refresh_dataset(
        lake, "list", "observations", source=source, catalog=catalog
    )
    assert_rows(
        silver.select("symbol", "value", "landed_at"),
        [("RATE", 1.5, instant("2020-05-06"))],
    )


def test_landed_download_overwrites_day_partition_and_is_loaded_into_silver(
    spark, lake, tmp_path
):
    landing_dir = str(tmp_path)
    land_payload(
        spark,
        _price_download({"2021-08-05": 1.0, "2021-08-06": 2.0}),
        landing_dir,
        "^A.B",
        instant("2021-08-09 08:00"),
    )
    land_payload(
        spark,
        _price_download({"2021-08-06": 2.5}),
        landing_dir,
        "^A.B",
        instant("2021-08-09 09:00"),
    )
    landed = read_landed_downloads(spark, landing_dir).select(
        "folder", "Date", "Adj_Close"
    )
    assert_rows(landed, [("^A.B/year=2021/month=08/day=09", day("2021-08-06"), 2.5)])
    silver = refresh_dataset(
        lake, "prices", "daily_bars", source=landed_download_source(landing_dir)
    )
    assert_rows(
        silver.select("symbol", "adj_close", "volume", "day"), [("^A.B", 2.5, 10, 6)]
    )


def test_executors_write_one_file_per_price_partition_and_both_readers_match(
    spark, rows, tmp_path, monkeypatch
):
    schema = "load_id bigint, ingested_at timestamp, symbol string, date date, Close double, Volume int"
    bars = [
        (1, "2021-08-09 23:59:59", symbol, f"2021-08-0{n}", None, n)
        for symbol in ("^A.B", "C")
        for n in range(1, 6)
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        landing.land_downloads(rows(schema, *bars, bars[0]), str(tmp_path))
    assert len(list(tmp_path.glob("*/*/*/day=09/*"))) == 2
    landed = read_landed_downloads(spark, str(tmp_path))
    assert not landed.inputFiles()
    assert_rows(landed.select(rows(schema).columns), rows(schema, *bars))
    monkeypatch.setattr(landing, "mounted_path", lambda *_: None)
    assert_rows(read_landed_downloads(spark, str(tmp_path)), landed)


def test_rejects_unsupported_payload_type(spark, tmp_path):
    with pytest.raises(TypeError, match="int"):
        land_payload(spark, 12345, str(tmp_path), "A")


def test_delivery_write_is_idempotent_and_preserves_other_deliveries(
    spark, rows, tmp_path
):
    for delivery, value in [("monday", 1), ("tuesday", 2), ("monday", 3)]:
        write_delivery(rows("n int", (value,)), str(tmp_path), delivery)
    assert_rows(spark.read.parquet(f"{tmp_path}/*"), [(1,), (2,)])
    with pytest.raises(ValueError, match="plain folder name"):
        write_delivery(rows("n int"), str(tmp_path), "../elsewhere")


def test_interrupted_delivery_resumes_without_duplicates(spark, tmp_path, monkeypatch):
    def publish_one_file_then_fail(_spark, staging_dir, target_dir):
        Path(target_dir).mkdir()
        first_file = min(Path(staging_dir).glob("part-*"))
        first_file.rename(Path(target_dir, first_file.name))
        raise OSError("made-up crash while publishing")

    df = spark.range(5, numPartitions=3)
    with session_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        with monkeypatch.context() as patched, pytest.raises(OSError):
            patched.setattr(landing, "publish_files", publish_one_file_then_fail)
            write_delivery(df, str(tmp_path), "monday")
        for _ in range(2):
            write_delivery(df, str(tmp_path), "monday")
            assert_rows(spark.read.parquet(str(tmp_path), recursiveFileLookup=True), df)
