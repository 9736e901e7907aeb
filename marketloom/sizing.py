"""Task sizing by row count. Time series compress so well that Spark's byte-based sizing creates oversized tasks."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    pmod,
    xxhash64,
    zeroifnull,
)

from marketloom.session import session_settings

ROWS_PER_TASK = 250_000
TASK_COLUMN = "_task"


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks needed for a row count, with the default parallelism as the minimum."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def estimate_slice_count(rows: Column) -> Column:
    """Return the number of slices needed to split a group into at most ``ROWS_PER_TASK`` rows each."""
    return ceil(rows / ROWS_PER_TASK)


def limit_scan_partition_size(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that reduces the input split size, for jobs that sort or buffer their input."""
    scan_settings = {
        "spark.sql.files.maxPartitionBytes": "4m",
        "spark.sql.files.openCostInBytes": "128k",
    }
    return session_settings(spark, scan_settings)


def repartition_balanced(
    rows: DataFrame, partition_by: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Repartition into balanced tasks that each cover few table partitions, adding the task ID as ``TASK_COLUMN``.

    Partitions are assigned by cumulative row count. Small ones stay intact; large ones are split by hashing ``keys``.
    """
    spark = rows.sparkSession
    hashed_df = rows.withColumn("_part", xxhash64(*partition_by))
    partition_counts = (
        hashed_df.groupBy("_part")
        .agg(count("*").alias("_size"))
        .toArrow()
        .sort_by("_part")
    )
    sizes = partition_counts["_size"].to_numpy()
    offsets_df = spark.createDataFrame(
        partition_counts.append_column("_start", pa.array(np.cumsum(sizes) - sizes))
    )
    total_rows = max(1, int(sizes.sum()))
    task_count = estimate_task_count(spark, total_rows)
    slice_count = ceil(col("_size") / ROWS_PER_TASK)
    slice_midpoint = (
        col("_start")
        + (pmod(xxhash64(*keys), slice_count) + 0.5) * col("_size") / slice_count
    )
    return (
        hashed_df.join(broadcast(offsets_df), "_part", "left")
        .withColumn(
            TASK_COLUMN,
            zeroifnull(slice_midpoint / total_rows * task_count).cast("int"),
        )
        .drop(*offsets_df.columns)
        .repartitionById(task_count, TASK_COLUMN)
    )
