"""Bronze layer: raw data, parsed but not validated, ingested exactly once with lineage columns.

A *feed* is a payload format. A *dataset* is a named collection within a feed that has its own landing
folder and tables; it may hold one series or all of them, since each row carries its own identifiers.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, month, year
from pyspark.sql.streaming import StreamingQuery

from marketloom.functions.dates import utc_date
from marketloom.operators.cubes import CUBE_SCHEMA
from marketloom.operators.documents import OBSERVATION_LIST_SCHEMA, parse_documents
from marketloom.operators.messages import decode_records
from marketloom.sources.folders import ensure_folder
from marketloom.sources.lakehouse import BRONZE, Lakehouse
from marketloom.sources.landing import (
    DOCUMENT_FILE_SCHEMA,
    PRICE_FILE_SCHEMA,
    RECORD_FILE_SCHEMA,
    write_delivery,
    delivery_source,
)
from marketloom.sources.streams import StreamSource
from marketloom.streaming.sinks import AVAILABLE_NOW, append_stream


@dataclass(frozen=True)
class Feed:
    """Landing and parsing configuration for a payload format."""

    file_format: str
    file_schema: str
    arrival: str
    """Name of the parsed column that holds the arrival timestamp."""
    parse: Callable[..., DataFrame] | None = None
    names_files: bool = True
    """Whether to record the source file for lineage. Broker records use their offset instead."""
    members: str | None = None
    """For JSON document feeds, the fields that silver reads, as a DDL field list."""


def _make_document_feed(members: str) -> Feed:
    return Feed(
        "json",
        DOCUMENT_FILE_SCHEMA,
        "landed_at",
        partial(parse_documents, members=members),
        members=members,
    )


FEEDS = {
    "list": _make_document_feed(OBSERVATION_LIST_SCHEMA),
    "cube": _make_document_feed(CUBE_SCHEMA),
    "prices": Feed("parquet", PRICE_FILE_SCHEMA, "ingested_at"),
    "live": Feed(
        "parquet", RECORD_FILE_SCHEMA, "_timestamp", decode_records, names_files=False
    ),
}


def get_feed(feed: str, dataset: str) -> Feed:
    """Return a feed's configuration. Raise ``ValueError`` for an unknown feed or a missing dataset name."""
    if feed not in FEEDS:
        raise ValueError(f"unknown feed {feed!r}; expected one of {list(FEEDS)}")
    if not dataset:
        raise ValueError(f"no dataset given for feed {feed!r}")
    return FEEDS[feed]


def land(
    lake: Lakehouse, feed: str, dataset: str, df: DataFrame, delivery_name: str
) -> None:
    """Write rows to the dataset's landing folder as a named delivery for bronze ingestion."""
    file_format = get_feed(feed, dataset).file_format
    write_delivery(df, lake.landing(feed, dataset), delivery_name, file_format)


def landed_source(lake: Lakehouse, feed: str, dataset: str) -> StreamSource:
    """Return a streaming source over the dataset's landing folder, creating the folder if needed."""
    feed_config = get_feed(feed, dataset)
    folder = lake.landing(feed, dataset)
    ensure_folder(lake.spark, folder)
    return delivery_source(folder, feed_config.file_schema, feed_config.file_format)


def build_lineage_columns(arrival_col: str, ingested_at: Column) -> dict[str, Column]:
    """Build the ingestion time and arrival date columns. Selective runs filter on the arrival date."""
    landed_date = utc_date(arrival_col)
    return {
        "_landed_date": landed_date,
        "_landed_year": year(landed_date),
        "_landed_month": month(landed_date),
        "_ingested_at": ingested_at,
        "_ingested_date": utc_date(ingested_at),
    }


def run_bronze(
    lake: Lakehouse,
    feed: str,
    dataset: str,
    *,
    source: StreamSource | None = None,
    run_mode: str = AVAILABLE_NOW,
    **parse_options: object,
) -> StreamingQuery:
    """Append a dataset's new data to its bronze table, partitioned by ingestion date.

    Reads the dataset's landing folder unless given another ``source``, such as a broker topic. The
    checkpoint tracks what has been ingested, so a run without new input appends nothing.
    """
    feed_config = get_feed(feed, dataset)
    df = (source or landed_source(lake, feed, dataset)).stream(
        lake.spark, name_files=feed_config.names_files
    )
    if feed_config.parse:
        df = feed_config.parse(df, **parse_options)
    lake.create_namespaces()
    table = lake.table(BRONZE, feed, dataset, partition_by=["_ingested_date"])
    return append_stream(
        df.withColumns(build_lineage_columns(feed_config.arrival, current_timestamp())),
        table,
        run_mode,
    )
