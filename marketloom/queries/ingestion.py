"""Queries that write archived feeds to the landing zone and ingest them into bronze."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2, when
from pyspark.sql.types import StructType

from marketloom.functions.dates import utc_date
from marketloom.operators.bars import BAR_FIELDS
from marketloom.operators.cubes import PUBLICATION_COLUMNS, cube_counts
from marketloom.operators.documents import has_body
from marketloom.operators.members import member
from marketloom.operators.series import tagged_union
from marketloom.plans.bronze import land, run_bronze
from marketloom.plans.evolving import run_evolving_bronze
from marketloom.sources.archive import Archive
from marketloom.sources.lakehouse import BRONZE, Lakehouse
from marketloom.sources.landing import land_documents, read_landed_documents
from marketloom.streaming.relay import TRADE_TOPIC, relay_frames
from marketloom.streaming.replay import Cutoffs, split_by_arrival

_DOCUMENT_COLUMNS = ("doc_id", "dataset", "_landed_date", "is_corrupt")

# Observation list metadata fields returned by the schema evolution query.
_LIST_HEADER_SCHEMA = "units string, sort_order string, count bigint, release string, revision bigint, error_code bigint"


def land_json_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Land raw indicator documents partitioned by feed, dataset and arrival date, and list each folder's contents."""
    archive = Archive(spark, folder)
    landing_path = Lakehouse.scratch(spark).landing("filed")
    feeds = [archive.read("observation_docs"), archive.read("cube_docs")]
    documents = tagged_union(
        feeds, ["list", "cube"], ["doc_id", "dataset", "landed_at", "body"], "feed"
    )
    land_documents(documents, landing_path, ["feed", "dataset"])
    return read_landed_documents(spark, landing_path, ["feed", "dataset"]).select(
        "feed",
        "dataset",
        "folder",
        octet_length("body").cast("bigint").alias("body_bytes"),
        sha2("body", 256).alias("body_sha256"),
    )


def relay_trade_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Relay live trade frames to a Parquet sink in place of the broker, and return the written records."""
    lake = Lakehouse.scratch(spark)
    topic_path = lake.landing("topics", TRADE_TOPIC)
    relay_frames(
        lake,
        Archive(spark, folder).source("socket_frames").stream(spark),
        "parquet",
        {"path": topic_path},
    )
    return spark.read.parquet(topic_path).select(
        "frame_id",
        "topic",
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        "trade_count",
        utc_date("received_at").alias("landed_date"),
    )


def _ingest_incrementally(
    df: DataFrame,
    arrival: str,
    cuts: Cutoffs,
    feed: str,
    dataset: str,
    bronze_job: Callable = run_bronze,
) -> DataFrame:
    """Land rows in batches by arrival time, run the bronze job after each batch, and return the bronze table."""
    lake = Lakehouse.scratch(df.sparkSession)
    for delivery_id, batch_df in split_by_arrival(df, arrival, cuts):
        land(lake, feed, dataset, batch_df, delivery_id)
        bronze_job(lake, feed, dataset)
    return lake.read(layer=BRONZE, feed=feed, dataset=dataset)


def bronze_observation_ingest(
    spark: SparkSession, folder: str, cuts: Cutoffs = ("2026-01-01",)
) -> DataFrame:
    """Incrementally ingest observation lists into bronze, retaining and flagging corrupt documents."""
    documents = Archive(spark, folder).documents("observation_docs").where(has_body())
    return _ingest_incrementally(
        documents, "landed_at", cuts, "list", "observations"
    ).select(*_DOCUMENT_COLUMNS, "observations")


def bronze_cube_ingest(
    spark: SparkSession, folder: str, cuts: Cutoffs = ("2026-01-01",)
) -> DataFrame:
    """Incrementally ingest cubes into bronze and return each cube's dimensions, value count and period count."""
    documents = Archive(spark, folder).documents("cube_docs").where(has_body())
    count_columns = (
        when(~col("is_corrupt"), count).alias(name)
        for name, count in cube_counts().items()
    )
    bronze = _ingest_incrementally(documents, "landed_at", cuts, "cube", "series")
    return bronze.select(
        *_DOCUMENT_COLUMNS, "id", "size", *PUBLICATION_COLUMNS, *count_columns
    )


def bronze_price_ingest(
    spark: SparkSession, folder: str, cuts: Cutoffs = ("2025-07-01",)
) -> DataFrame:
    """Incrementally ingest price files into bronze, loading each landed row exactly once."""
    bronze = _ingest_incrementally(
        Archive(spark, folder).read("daily_bars"),
        "ingested_at",
        cuts,
        "prices",
        "daily_bars",
    )
    return bronze.select("load_id", "symbol", "_landed_date", "date", *BAR_FIELDS)


def bronze_trade_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the trade topic into bronze, storing each record's broker metadata, raw bytes and parsed payload."""
    lake = Lakehouse.scratch(spark)
    run_bronze(lake, "live", "trades", source=Archive(spark, folder).broker_source())
    return lake.read(layer=BRONZE, feed="live", dataset="trades").select(
        "_topic",
        "_partition",
        "_offset",
        "_timestamp",
        "_key",
        "_value",
        "_headers",
        "type",
        "data",
    )


def bronze_evolving_ingest(
    spark: SparkSession, folder: str, cuts: Cutoffs = ("2025-12-15", "2026-01-01")
) -> DataFrame:
    """Ingest observation lists with schema inference and evolution, and return their metadata fields."""
    documents = Archive(spark, folder).documents("observation_docs").where(has_body())
    bronze = _ingest_incrementally(
        documents, "landed_at", cuts, "list", "observations", run_evolving_bronze
    )
    header_columns = (
        member(bronze, field.name, field.dataType)
        for field in StructType.fromDDL(_LIST_HEADER_SCHEMA)
    )
    return bronze.where(~col("is_corrupt")).select("doc_id", "dataset", *header_columns)
