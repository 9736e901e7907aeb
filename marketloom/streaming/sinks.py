"""Helpers for starting streaming queries: run modes, and append and ``foreachBatch`` table sinks."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketloom.functions.nested import quoted
from marketloom.session import is_local_mode, session_settings
from marketloom.sources.tables import Table

AVAILABLE_NOW = "available_now"
"""Process all available data, block until the query terminates and raise any failure."""
CONTINUOUS = "continuous"
"""Run indefinitely with a one-minute micro-batch trigger, without blocking the caller."""

_TRIGGERS = {
    AVAILABLE_NOW: {"availableNow": True},
    CONTINUOUS: {"processingTime": "1 minute"},
}

_STATE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_PARTITIONS_PER_WRITER = 8

# RocksDB stores state on executor disks. Spark's default state store keeps it all on the executor heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def validate_run_mode(run_mode: str) -> None:
    """Raise ``ValueError`` for an unknown run mode."""
    if run_mode not in _TRIGGERS:
        raise ValueError(
            f"unknown run mode {run_mode!r}; expected one of {list(_TRIGGERS)}"
        )


def default_state_conf(spark: SparkSession) -> dict[str, str]:
    """Return state store defaults for config keys not already set in the session.

    Local mode uses one state partition per core, since adaptive query execution cannot coalesce them.
    Clusters use RocksDB to keep state on disk.
    """
    local_conf = {_STATE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism)}
    defaults = local_conf if is_local_mode(spark) else ROCKSDB_STATE_CONF
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def start_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    name: str,
    checkpoint_location: str,
    run_mode: str,
    conf: Mapping[str, str] | None = None,
    *,
    to_table: bool = False,
) -> StreamingQuery:
    """Start a named, checkpointed query in the given run mode. If ``to_table`` is set, write to table ``name``.

    ``conf`` applies only to this query. The state partition count and state store provider are fixed
    when the checkpoint is first created.
    """
    validate_run_mode(run_mode)
    writer = (
        writer.queryName(name)
        .option("checkpointLocation", checkpoint_location)
        .trigger(**_TRIGGERS[run_mode])
    )
    with session_settings(spark, default_state_conf(spark) | dict(conf or {})):
        query = writer.toTable(name) if to_table else writer.start()
    if run_mode == AVAILABLE_NOW:
        query.awaitTermination()
    return query


def append_stream(
    rows: DataFrame,
    table: Table,
    run_mode: str = AVAILABLE_NOW,
    conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Append a stream to a table with exactly-once semantics across restarts. It must be the table's only writer."""
    validate_run_mode(run_mode)
    rows = table.admit(rows)
    table.declare(rows.schema)
    writer = (
        rows.writeStream.format(table.format)
        .options(**table.options)
        .partitionBy(*table.partition_by)
    )
    return start_stream(
        rows.sparkSession,
        writer,
        table.name,
        table.checkpoint,
        run_mode,
        conf,
        to_table=True,
    )


def start_foreach_batch(
    rows: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, int], None],
    run_mode: str = AVAILABLE_NOW,
    conf: Mapping[str, str] | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that updates the table by calling ``process_batch`` with each micro-batch and its ID.

    An interrupted batch is retried after a restart, so ``process_batch`` must be idempotent.
    For aggregations, output mode ``update`` emits only changed rows and ``complete`` emits all rows.
    """
    writer = rows.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start_stream(
        rows.sparkSession, writer, table.name, table.checkpoint, run_mode, conf
    )


def repartition_for_write(rows: DataFrame, table: Table) -> DataFrame:
    """Repartition a stateful stream's output to avoid every state task writing to every table partition.

    Adaptive query execution is disabled for stateful streams, so a hash salt spreads each partition across writers.
    The writer count scales with the state partition count, since few executors may be up when the stream starts.
    """
    if not table.partition_by:
        return rows
    spark = rows.sparkSession
    num_state_partitions = int(
        default_state_conf(spark).get(_STATE_PARTITIONS_KEY)
        or spark.conf.get(_STATE_PARTITIONS_KEY)
    )
    num_writers = math.ceil(num_state_partitions / _STATE_PARTITIONS_PER_WRITER)
    return rows.repartition(
        *table.partition_by,
        pmod(xxhash64(*map(quoted, rows.columns)), lit(num_writers)),
    )
