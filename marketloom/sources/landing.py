"""Landing zone for raw payloads.

There are two ways to land data:

* A *delivery* is a named batch of any number of payloads in a few large files. Deliveries never
  overwrite each other, and bronze jobs read them by default.
* *Date-partitioned* landing gives each dataset a browsable directory per arrival date,
  ``year=YYYY/month=MM/day=DD``. A reload overwrites that day's partition.
"""

import datetime as dt
import json
import re
import uuid
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    desc,
    format_string,
    lit,
    make_date,
    nullif,
    rank,
    timestamp_seconds,
    unix_date,
    unix_micros,
)
from pyspark.sql.types import StructType

from marketloom.functions.dates import DAY, calendar_parts, utc_date, utc_instant
from marketloom.operators.bars import clean_headers
from marketloom.operators.documents import has_body
from marketloom.operators.versions import LOAD_ORDER, latest_per_key
from marketloom.session import session_settings
from marketloom.sizing import estimate_task_count
from marketloom.sources.folders import (
    has_data,
    list_names,
    mounted_path,
    path_exists,
    publish_files,
    write_text,
)
from marketloom.sources.small_files import read_partitions, write_new_partitions
from marketloom.sources.streams import StreamSource

DOCUMENT_FILE_SCHEMA = "doc_id bigint, dataset string, landed_at timestamp, body string"
PRICE_FILE_SCHEMA = (
    "load_id bigint, ingested_at timestamp, Date date, Adj_Close double, Close double, High double, "
    "Low double, Open double, Volume bigint, Dividend double, symbol string"
)
RECORD_FILE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int, headers array<struct<key: string, value: binary>>"
)

DATE_PARTITION_COLUMNS = ("year", "month", "day")

_COMPLETION_MARKER = ".complete"

# The JSON writer truncates timestamps to milliseconds by default.
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_delivery(
    df: DataFrame, folder: str, delivery: str, file_format: str = "parquet"
) -> None:
    """Write a DataFrame as the named delivery. The write is idempotent and safe to retry after a failure.

    Files are written to a hidden staging directory and published only after it is marked complete.
    A retry that finds the completion marker skips the write and publishes any remaining files.
    """
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", delivery):
        raise ValueError(
            f"a delivery's name must be a plain folder name, not {delivery!r}"
        )
    spark = df.sparkSession
    attempts_dir = f"{folder}/_staging/{delivery}"
    completed_attempts = [
        name.removesuffix(_COMPLETION_MARKER)
        for name in list_names(spark, attempts_dir)
        if name.endswith(_COMPLETION_MARKER)
    ]
    staging_dir = (
        f"{attempts_dir}/{completed_attempts[0]}"
        if completed_attempts
        else f"{attempts_dir}/_{uuid.uuid4().hex}"
    )
    if not completed_attempts:
        df.write.format(file_format).options(**_MICROSECOND_TIMESTAMP_OPTIONS).save(
            staging_dir
        )
        write_text(spark, staging_dir + _COMPLETION_MARKER, "")
    publish_files(spark, staging_dir, f"{folder}/{delivery}")


def delivery_source(
    folder: str, schema: StructType | str, file_format: str = "parquet"
) -> StreamSource:
    """Return a stream source for all existing and future deliveries in a directory."""
    return StreamSource(file_format, folder, schema, {"recursiveFileLookup": "true"})


def date_partition_values(arrival: str) -> dict[str, Column]:
    """Return zero-padded year, month and day partition values for the UTC date of the ``arrival`` column."""
    date_parts = calendar_parts(utc_date(arrival))
    return {
        name: format_string("%04d" if name == "year" else "%02d", part)
        for name, part in date_parts.items()
    }


def land_documents(
    documents: DataFrame, folder: str, keys: Sequence[str] = ("dataset",)
) -> None:
    """Write the latest non-blank document for each dataset and day as a single unmodified line."""
    dated_df = documents.where(has_body()).withColumns(
        date_partition_values("landed_at")
    )
    latest_df = latest_per_key(
        _repartition_by_day(dated_df, keys),
        [*keys, *DATE_PARTITION_COLUMNS],
        ["landed_at", "doc_id"],
    )
    _overwrite_day_partitions(
        latest_df.select("body", *keys, *DATE_PARTITION_COLUMNS), folder, keys, "text"
    )


def land_downloads(downloads: DataFrame, folder: str) -> None:
    """Write the latest price download for each symbol and day as Parquet, with normalized column names."""
    dated_df = _repartition_by_day(
        clean_headers(downloads).withColumns(date_partition_values("ingested_at")),
        ["symbol"],
    ).distinct()
    recency_window = Window.partitionBy("symbol", *DATE_PARTITION_COLUMNS).orderBy(
        *map(desc, LOAD_ORDER)
    )
    latest_df = (
        dated_df.withColumn("_age", rank().over(recency_window))
        .where(col("_age") == 1)
        .drop("_age")
    )
    _overwrite_day_partitions(latest_df, folder, ["symbol"], "parquet")


def _repartition_by_day(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cast the keys to string partition values and colocate each day partition's rows in one task."""
    spark = df.sparkSession
    # Directory creation, not data volume, dominates the cost, so spread even small batches across all cores.
    num_partitions = max(
        estimate_task_count(spark, df.count()),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    normalized_df = df.withColumns(
        {key: nullif(col(key).cast("string"), lit("")) for key in keys}
    )
    return normalized_df.repartition(num_partitions, *keys, "year", "month")


def _overwrite_day_partitions(
    df: DataFrame, folder: str, keys: Sequence[str], file_format: str
) -> None:
    """Write colocated rows as one file per day partition, overwriting only those partitions."""
    spark = df.sparkSession
    partition_columns = [*keys, *DATE_PARTITION_COLUMNS]
    if local_root := mounted_path(spark, folder):
        df = write_new_partitions(df, local_root, partition_columns, file_format)
    writer = df.write.format(file_format).partitionBy(*partition_columns)
    # Dynamic overwrite swaps partitions one at a time. An initial load using only Spark's writer can append instead.
    mode = "overwrite" if local_root or path_exists(spark, folder) else "append"
    writer.mode(mode).option("partitionOverwriteMode", "dynamic").save(folder)


def land_payload(
    spark: SparkSession,
    payload: object,
    folder: str,
    dataset: str,
    arrival: dt.datetime | None = None,
) -> None:
    """Write a fetched payload to the partition for its arrival date, which defaults to today.

    A mapping is treated as a JSON document, and a Spark or pandas DataFrame as a price download. Any other
    type raises ``TypeError``.
    """
    arrival = utc_instant(arrival or dt.datetime.now(dt.UTC))
    payload_id = int(arrival.timestamp() * 1000)
    if isinstance(payload, Mapping):
        document_rows = [(payload_id, dataset, arrival, json.dumps(dict(payload)))]
        land_documents(
            spark.createDataFrame(document_rows, DOCUMENT_FILE_SCHEMA), folder
        )
        return
    if isinstance(payload, pd.DataFrame):
        flat_pdf = payload.reset_index(drop=payload.index.name is None)
        flat_pdf = flat_pdf.set_axis(
            [str(header) for header in flat_pdf.columns], axis=1
        )
        # Extract trading dates in pandas, since converting through a Spark timestamp could shift them.
        date_columns = {
            name: timestamps.dt.date
            for name, timestamps in flat_pdf.select_dtypes(
                ["datetime", "datetimetz"]
            ).items()
        }
        payload = spark.createDataFrame(flat_pdf.assign(**date_columns))
    if not isinstance(payload, DataFrame):
        raise TypeError(f"cannot land a payload of type {type(payload).__name__}")
    download_df = clean_headers(payload)
    date_columns = {
        name: col(name).cast("date")
        for name in download_df.columns
        if name.lower() == "date"
    }
    load_metadata = {
        "symbol": lit(dataset),
        "load_id": lit(payload_id).cast("bigint"),
        "ingested_at": lit(arrival),
    }
    land_downloads(download_df.withColumns(date_columns | load_metadata), folder)


def read_landed_documents(
    spark: SparkSession, folder: str, keys: Sequence[str] = ("dataset",)
) -> DataFrame:
    """Read date-partitioned documents, returning ``body``, the key columns and the partition ``folder``."""
    schema = ", ".join(f"{name} string" for name in ["body", *keys])
    return _read_landed(spark, folder, "text", schema, keys)


def read_landed_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read date-partitioned price rows, including their ``symbol`` and partition ``folder``."""
    return _read_landed(spark, folder, "parquet", PRICE_FILE_SCHEMA, ["symbol"])


def _read_landed(
    spark: SparkSession, folder: str, file_format: str, schema: str, keys: Sequence[str]
) -> DataFrame:
    if not has_data(spark, folder):
        return spark.createDataFrame([], f"{schema}, folder string")
    if local_root := mounted_path(spark, folder):
        df = read_partitions(
            spark,
            local_root,
            [*keys, *DATE_PARTITION_COLUMNS],
            file_format,
            _with_date_partition_columns(schema),
        )
    else:
        # Cap partition discovery parallelism; by default Spark launches a listing task per dataset directory.
        parallelism = str(spark.sparkContext.defaultParallelism)
        with session_settings(
            spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        ):
            df = (
                spark.read.format(file_format)
                .schema(_with_date_partition_columns(schema))
                .load(folder)
            )
    # Empty partition values are stored as null. Keys are never null, so restore the empty strings.
    filled_df = df.fillna("", list(keys))
    date_segments = [concat(lit(f"{name}="), name) for name in DATE_PARTITION_COLUMNS]
    return filled_df.withColumn("folder", concat_ws("/", *keys, *date_segments)).drop(
        *DATE_PARTITION_COLUMNS
    )


def _with_date_partition_columns(schema: str) -> str:
    return ", ".join([schema, *(f"{name} string" for name in DATE_PARTITION_COLUMNS)])


def landed_document_source(folder: str) -> StreamSource:
    """Return a bronze stream source for date-partitioned documents.

    ``landed_at`` is derived from the partition date and ``doc_id`` from the file modification time.
    """

    def add_document_metadata(lines_df: DataFrame) -> DataFrame:
        partition_date = make_date(
            *(col(name).cast("int") for name in DATE_PARTITION_COLUMNS)
        )
        metadata_columns = {
            "doc_id": unix_micros("_metadata.file_modification_time"),
            "landed_at": timestamp_seconds(
                unix_date(partition_date).cast("bigint") * DAY
            ),
        }
        return lines_df.withColumns(metadata_columns).drop(*DATE_PARTITION_COLUMNS)

    return StreamSource(
        "text",
        folder,
        _with_date_partition_columns("body string, dataset string"),
        adapt=add_document_metadata,
    )


def landed_download_source(folder: str) -> StreamSource:
    """Return a bronze stream source for date-partitioned price downloads."""
    return StreamSource(
        "parquet",
        folder,
        _with_date_partition_columns(PRICE_FILE_SCHEMA),
        adapt=lambda df: df.drop(*DATE_PARTITION_COLUMNS),
    )
