"""Tests for incremental ingestion with explicit schemas and schema evolution."""

import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from marketloom.plans.bronze import land, run_bronze
from marketloom.sources.lakehouse import BRONZE
from marketloom.sources.landing import (
    DOCUMENT_FILE_SCHEMA,
    PRICE_FILE_SCHEMA,
    RECORD_FILE_SCHEMA,
)
from marketloom.sources.streams import StreamSource, topic_source
from marketloom.sources.tables import Table
from tests.builders import cube, day, observation_list, trade_message
from tests.compare import assert_rows

_ARRIVAL = "2025-12-31 23:59:59.999999"
_SINGLE_ROW_INPUTS = {
    "list": (
        DOCUMENT_FILE_SCHEMA,
        (1, "A", _ARRIVAL, observation_list(("2025-01-01", "1"))),
    ),
    "cube": (
        DOCUMENT_FILE_SCHEMA,
        (1, "A", _ARRIVAL, cube({"time": ["2025-01"]}, {"0": 1})),
    ),
    "prices": (PRICE_FILE_SCHEMA, (1, _ARRIVAL, "2020-01-01")),
    "live": (RECORD_FILE_SCHEMA, (None, trade_message(), "topic", 0, 5, _ARRIVAL)),
}


def _documents(rows, first_id, *bodies):
    texts = (body if isinstance(body, str) else json.dumps(body) for body in bodies)
    return rows(
        DOCUMENT_FILE_SCHEMA,
        *((n, "A", _ARRIVAL, text) for n, text in enumerate(texts, start=first_id))
    )


@pytest.mark.parametrize("feed", _SINGLE_ROW_INPUTS)
def test_each_delivery_is_ingested_once_with_lineage(lake, rows, feed):
    lineage_col = "_offset" if feed == "live" else "_source_file"
    for delivery, expected_count in [(None, 0), ("first", 1), (None, 1), ("second", 2)]:
        if delivery:
            land(lake, feed, "items", rows(*_SINGLE_ROW_INPUTS[feed]), delivery)
        assert not run_bronze(lake, feed, "items").isActive
        bronze = lake.read(layer=BRONZE, feed=feed, dataset="items")
        has_lineage = col("_ingested_at").isNotNull() & col(lineage_col).isNotNull()
        assert_rows(
            bronze.select("_landed_date", has_lineage),
            [(day("2025-12-31"), True)] * expected_count,
        )
    assert all("/_ingested_date=" in path for path in bronze.inputFiles())


@pytest.mark.parametrize(
    "job, message",
    [
        ({"feed": "list", "dataset": None}, "no dataset"),
        ({"feed": "news", "dataset": "items"}, "unknown feed"),
        (
            {"feed": "prices", "dataset": "items", "run_mode": "nightly"},
            "unknown run mode",
        ),
        (
            {"feed": "live", "dataset": "items", "value_format": "avro"},
            "unsupported value format",
        ),
    ],
)
def test_rejects_invalid_job_config(lake, job, message):
    with pytest.raises(ValueError, match=message):
        run_bronze(lake, **job)


def test_sources_validate_arguments_and_forward_options():
    with pytest.raises(ValueError, match="unknown source format"):
        StreamSource("pigeon", "folder", "n int")
    with pytest.raises(ValueError, match="path and a schema"):
        StreamSource("json", "folder")
    # The broker address is a placeholder; no connection is made.
    options = topic_source(
        "broker.invalid:9092", "trades", {"maxOffsetsPerTrigger": "9"}
    ).options
    expected = {
        "startingOffsets": "earliest",
        "subscribe": "trades",
        "maxOffsetsPerTrigger": "9",
    }
    assert options.items() >= expected.items()


def test_streaming_query_failure_is_propagated(lake, tmp_path):
    (tmp_path / "broken.parquet").write_text("made up, and not Parquet")
    with pytest.raises(StreamingQueryException):
        run_bronze(
            lake,
            "prices",
            "items",
            source=StreamSource("parquet", str(tmp_path), PRICE_FILE_SCHEMA),
        )
