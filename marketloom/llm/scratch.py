"""Materialize intermediate tables in the cluster's shared storage so that they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from marketloom.session import scratch_folder, session_settings
from marketloom.sources.folders import get_fs_and_path

Materializer = Callable[[DataFrame], DataFrame]


def low_footprint_writes(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark uses small Arrow batches and deletes shuffle files right after each write."""
    settings = {
        "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    return session_settings(spark, settings)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back. The files are retained so the result can be read lazily."""
    return _write_and_read(df, scratch_folder(df.sparkSession))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` that writes to a temporary folder, which is deleted on exit."""
    temp_folder = scratch_folder(spark)
    try:
        yield lambda df: _write_and_read(df, f"{temp_folder}/{uuid.uuid4().hex}")
    finally:
        filesystem, hadoop_path = get_fs_and_path(spark, temp_folder)
        filesystem.delete(hadoop_path, True)


def broadcast_if_small(materialized_df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if the table has at most ``max_rows`` rows; larger tables are left to a shuffle join."""
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    with low_footprint_writes(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
