"""Catalog tables and their batch write operations: append, overwrite, merge and upsert.

Tables are created, written and read through the catalog, in the format specified by the caller.
Overwrites are fully computed before any existing file is modified, so a failed transform leaves
the table unchanged. Plain file formats are not transactional, though: the final file swap is not
atomic, and a table should have only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from marketloom.functions.nested import quoted
from marketloom.operators.selection import (
    FilterSpec,
    filter_by_keys,
    filter_by_spec,
    require_columns,
)
from marketloom.operators.versions import latest_per_key
from marketloom.session import cut_lineage, session_settings
from marketloom.sizing import (
    TASK_COLUMN,
    repartition_balanced,
    limit_scan_partition_size,
)
from marketloom.sources.folders import (
    ensure_folder,
    has_data,
    path_exists,
    qualify_path,
    read_text,
    write_text,
)

# Spark's built-in file formats. Other formats manage their own partition and streaming metadata.
_NON_TRANSACTIONAL_FORMATS = ("parquet", "orc", "json", "csv", "text", "xml", "avro")

# Creating a file has a fixed cost regardless of row count, so parallelize even small writes across cores.
_SMALL_WRITE_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}
# Registering partitions in the catalog only needs their directories. Gathering stats would list every file.
_DISABLE_FAST_STATS_CONF = {"spark.sql.hive.gatherFastStats": "false"}


class MissingTableError(LookupError):
    """Raised when reading a table that has not been created yet."""


class EmptyBatchError(ValueError):
    """Raised when a partition overwrite receives an empty batch."""


def create_namespace(spark: SparkSession, namespace: str, folder: str) -> None:
    """Create a catalog namespace located at ``folder`` if it does not exist."""
    sql_args = {"name": namespace, "path": qualify_path(spark, folder)}
    spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name) LOCATION :path", sql_args)


@dataclass(frozen=True)
class Table:
    """A catalog table stored at ``path`` and created on first write.

    Writes resolve columns by name. New columns are added to the schema, and existing rows return
    null for them without being rewritten. ``format`` and ``options`` are passed to Spark unchanged, so
    the write fails if the format is not installed.
    """

    spark: SparkSession
    name: str
    path: str
    partition_by: Sequence[str] = ()
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    regroup: bool = True
    """Rebalance rows by partition columns before writing. Not needed for tables with a few large partitions."""

    @property
    def checkpoint(self) -> str:
        """Checkpoint location of the streaming query that writes to this table."""
        return self._beside("_checkpoints")

    def exists(self) -> bool:
        """Return whether the table exists, re-registering it in the catalog if needed.

        The table definition is also saved next to the data directory, so a session without a persistent
        catalog can recover tables created by earlier sessions.
        """
        if self.spark.catalog.tableExists(self.name):
            return True
        if not path_exists(self.spark, self._beside("_definitions")):
            return False
        definition = json.loads(read_text(self.spark, self._beside("_definitions")))
        restored_table = replace(
            self, partition_by=definition["partition_by"], format=definition["format"]
        )
        restored_table._create(StructType.fromJson(definition["schema"]))
        if (
            restored_table.partition_by
            and restored_table.format.lower() in _NON_TRANSACTIONAL_FORMATS
        ):
            with session_settings(self.spark, _DISABLE_FAST_STATS_CONF):
                self._sql("REPAIR TABLE IDENTIFIER(:name)")
        return True

    def stored_format(self) -> str:
        """Return the table format recorded in the catalog, in lowercase."""
        return self._catalog_entry()["provider"].lower()

    def read(self, where: FilterSpec | None = None) -> DataFrame:
        """Refresh and read the table, applying the optional ``where`` filter."""
        self._catalog_entry()
        self.spark.catalog.refreshTable(self.name)
        return filter_by_spec(self.spark.read.table(self.name), where)

    def partitions_of(self, rows: DataFrame) -> set[tuple]:
        """Collect the distinct partition keys of ``rows``. Writing them tracks the same list for the commit."""
        return set(
            map(
                tuple, rows.select(*map(quoted, self.partition_by)).distinct().collect()
            )
        )

    def read_partitions(self, partitions: Collection[tuple]) -> DataFrame:
        """Read the given partitions, using simple predicates that allow partition pruning in the catalog."""
        return filter_by_keys(self.read(), self.partition_by, partitions)

    def stream(self, where: FilterSpec | None = None) -> DataFrame:
        """Read appended rows as a stream. The table must never be overwritten."""
        self._catalog_entry()
        return filter_by_spec(self.spark.readStream.table(self.name), where)

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        self._write(rows)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        if self.exists():
            # Spark clears the directory before computing the new rows, so checkpoint them first.
            self._write(cut_lineage(rows), overwrite="static")
        else:
            self._write(rows)

    def overwrite_partitions(
        self, rows: DataFrame, *, allow_empty: bool = False
    ) -> None:
        """Overwrite only the partitions present in ``rows``, including those with null keys.

        An empty batch usually means a broken extract, so it raises ``EmptyBatchError`` unless ``allow_empty`` is set.
        """
        if not self.partition_by:
            raise ValueError(f"{self.name} has no partitions to overwrite")
        require_columns(rows, self.partition_by, "partition")
        if not allow_empty and rows.isEmpty():
            raise EmptyBatchError(
                f"an empty batch names no partition of {self.name} to overwrite"
            )
        self._write(rows, overwrite="dynamic")

    def copy_partitions(self, rows: DataFrame) -> None:
        """Overwrite partitions without a shuffle, using rows read directly from an identically partitioned table."""
        with limit_scan_partition_size(rows.sparkSession):
            replace(self, regroup=False).overwrite_partitions(rows, allow_empty=True)

    def rewrite_partitions(
        self, partitions: Collection[tuple], rows: DataFrame
    ) -> None:
        """Replace the contents of the given partitions with ``rows``.

        Partitions absent from ``rows`` are truncated. Spark only supports this for partition keys without nulls.
        """
        rows = cut_lineage(rows)
        partitions_to_truncate = set(partitions) - self.partitions_of(rows)
        if any(None in partition for partition in partitions_to_truncate):
            raise ValueError(
                f"a partition of {self.name} with a null key cannot be emptied"
            )
        self.overwrite_partitions(rows, allow_empty=True)
        empty_df = self.spark.createDataFrame(
            [], self.read().drop(*self.partition_by).schema
        )
        for partition in partitions_to_truncate:
            self._insert(empty_df, "static", partition)

    def merge(
        self, batch: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions present in ``batch`` with ``merge_fn(existing, batch)``.

        Other partitions are neither read nor written. If the table does not exist, the batch is written as is.
        """
        require_columns(batch, self.partition_by, "partition")
        if not self.exists():
            self._write(batch)
        elif not self.partition_by:
            self.overwrite(merge_fn(self.read(), batch))
        else:
            with _persisted(batch):
                if affected_partitions := self.partitions_of(batch):
                    self._write(
                        merge_fn(self.read_partitions(affected_partitions), batch),
                        overwrite="dynamic",
                    )

    def upsert(
        self, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        """Upsert a batch, keeping the latest row per key by ``order_by``. Incoming rows win ties.

        The keys must determine the partition. Replaying or reordering batches does not change the result.
        All versions of a key are shuffled to one task, so deduplicate a heavily skewed batch first.
        """

        def merge_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            combined = existing.unionByName(
                incoming.withColumn("_is_new", lit(True)), allowMissingColumns=True
            )
            return self._latest(combined, keys, [*order_by, "_is_new"]).drop("_is_new")

        if not self.exists():
            self.overwrite_latest(batch, keys, order_by)
            return
        with limit_scan_partition_size(self.spark):
            replace(self, regroup=False).merge(batch, merge_latest)

    def overwrite_latest(
        self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        """Overwrite the table with the latest row per key by ``order_by``. The keys must determine the partition."""
        require_columns(rows, self.partition_by, "partition")
        with limit_scan_partition_size(rows.sparkSession), _persisted(rows):
            replace(self, regroup=False).overwrite(self._latest(rows, keys, order_by))

    def replace_groups(self, batch: DataFrame, keys: Sequence[str]) -> None:
        """Replace all existing rows that match the batch on ``keys``, such as a date column."""
        require_columns(batch, keys, "replacement")
        if set(keys) == set(self.partition_by):
            self.overwrite_partitions(batch, allow_empty=True)
            return

        def replace_matching_rows(
            existing: DataFrame, incoming: DataFrame
        ) -> DataFrame:
            return _exclude_matching_keys(existing, incoming, keys).unionByName(
                incoming, allowMissingColumns=True
            )

        self.merge(batch, replace_matching_rows)

    def delete_groups(self, batch: DataFrame, keys: Sequence[str]) -> None:
        """Delete existing rows that match the batch on ``keys``, within the batch's partitions."""
        if affected_partitions := self.partitions_of(batch):
            self.rewrite_partitions(
                affected_partitions,
                _exclude_matching_keys(
                    self.read_partitions(affected_partitions), batch, keys
                ),
            )

    def admit(self, rows: DataFrame) -> DataFrame:
        """Validate the write and align ``rows`` to the table schema, casting types and null-filling missing columns.

        A new table requires an empty directory, so a write never mixes with or overwrites unrelated files.
        Plain file formats cannot mix streaming and batch writes, since readers would see only the stream's files.
        """
        require_columns(rows, self.partition_by, "partition")
        if not self.exists():
            if has_data(self.spark, self.path):
                raise ValueError(
                    f"{self.path} holds files that do not belong to a table {self.name}"
                )
            return rows
        if (
            partition_columns := self._catalog_entry().get("partition_columns", [])
        ) != list(self.partition_by):
            raise ValueError(
                f"{self.name} is partitioned by {partition_columns}, not {list(self.partition_by)}"
            )
        has_stream_log = path_exists(self.spark, self._stream_log)
        writer_mismatch = (
            has_stream_log != rows.isStreaming
            and self.format.lower() in _NON_TRANSACTIONAL_FORMATS
        )
        if writer_mismatch and (has_stream_log or has_data(self.spark, self.path)):
            raise ValueError(
                f"{self.name} cannot be written both by a stream and by batches"
            )

        input_types = {name.lower(): dtype for name, dtype in rows.dtypes}
        casts = {}
        for column in self.spark.read.table(self.name).schema:
            dtype = input_types.get(column.name.lower())
            if dtype != column.dataType.simpleString():
                casts[column.name] = (
                    col(quoted(column.name)) if dtype else lit(None)
                ).cast(column.dataType)
        return rows.withColumns(casts)

    def declare(self, schema: StructType) -> None:
        """Register the table and its namespace in the catalog, or add missing columns to an existing table."""
        schema = schema.toNullable()
        if self.exists():
            existing_columns = {
                name.lower() for name in self.spark.read.table(self.name).columns
            }
            new_columns = StructType(
                [
                    column
                    for column in schema
                    if column.name.lower() not in existing_columns
                ]
            )
            if not new_columns:
                return
            self._sql(
                f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({new_columns.toDDL()})"
            )
        else:
            self._create(schema)
        self._keep_definition()

    def _latest(
        self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        """Return the latest row per key, sharing one shuffle and sort between deduplication and the write."""
        if not self.partition_by:
            return latest_per_key(rows, keys, order_by)
        partition_columns = [quoted(name) for name in self.partition_by]
        return latest_per_key(
            repartition_balanced(rows, partition_columns, keys),
            [*partition_columns, TASK_COLUMN, *keys],
            order_by,
        ).drop(TASK_COLUMN)

    def _keep_definition(self) -> None:
        schema_json = self.spark.read.table(self.name).schema.jsonValue()
        definition = {
            "format": self.format,
            "partition_by": list(self.partition_by),
            "schema": schema_json,
        }
        write_text(self.spark, self._beside("_definitions"), json.dumps(definition))

    def _create_namespace(self) -> None:
        if namespace := self.name.rpartition(".")[0]:
            create_namespace(self.spark, namespace, self.path.rpartition("/")[0])

    def _create(self, schema: StructType) -> None:
        ensure_folder(self.spark, self.path)
        self._create_namespace()
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, self.partition_by))})"
            if self.partition_by
            else ""
        )
        using_clause = f"USING {self.format}" + (
            f" OPTIONS {_format_sql_options(self.options)}" if self.options else ""
        )
        create_sql = f"CREATE TABLE IDENTIFIER(:name) ({schema.toDDL()}) {using_clause} {partition_clause} LOCATION :path"
        if self.partition_by and path_exists(self.spark, self._stream_log):
            # Spark discards the columns of a partitioned table created over existing streaming output.
            replace(self, path=self._stream_log)._sql(create_sql)
            self._sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :path")
        else:
            self._sql(create_sql)

    def _write(self, rows: DataFrame, overwrite: str | None = None) -> None:
        rows = self.admit(rows)
        conf = _DISABLE_FAST_STATS_CONF
        if self.partition_by and self.regroup:
            # Rebalance to write one file per small partition and split large partitions across tasks.
            rows = rows.hint("rebalance", *self.partition_by)
            conf = conf | _SMALL_WRITE_TASKS_CONF
        with session_settings(rows.sparkSession, conf):
            if self.exists():
                self.declare(rows.schema)
                self._insert(rows, overwrite)
            else:
                self._create_namespace()
                writer = rows.write.format(self.format).options(
                    **self.options, path=qualify_path(self.spark, self.path)
                )
                writer.saveAsTable(self.name, partitionBy=list(self.partition_by))
                self._keep_definition()

    def _insert(
        self, rows: DataFrame, overwrite: str | None, partition: tuple = ()
    ) -> None:
        """Insert by column name. The partition overwrite mode is set per statement, overriding the session config."""
        options = _format_sql_options(
            {**self.options, "partitionOverwriteMode": overwrite or "static"}
        )
        partition_spec = ", ".join(
            f"{quoted(name)} = {_sql_literal(value)}"
            for name, value in zip(self.partition_by, partition)
        )
        target = f"IDENTIFIER(:name) WITH {options}" + (
            f" PARTITION ({partition_spec})" if partition else ""
        )
        # A micro-batch runs in its own session, which may have stale table metadata cached.
        session = rows.sparkSession
        view = f"batch_{uuid.uuid4().hex}"
        session.catalog.refreshTable(self.name)
        rows.createTempView(view)
        try:
            insert_mode = "OVERWRITE" if overwrite else "INTO"
            session.sql(
                f"INSERT {insert_mode} {target} BY NAME SELECT * FROM {view}",
                {"name": self.name},
            )
        finally:
            session.catalog.dropTempView(view)
            self.spark.catalog.refreshTable(self.name)

    @property
    def _stream_log(self) -> str:
        return f"{self.path}/_spark_metadata"

    def _beside(self, metadata_dir: str) -> str:
        parent, _, folder = self.path.rstrip("/").rpartition("/")
        return f"{parent}/{metadata_dir}/{folder}"

    def _catalog_entry(self) -> dict:
        """Return the table's catalog metadata, validating that it exists and its location matches ``path``."""
        if not self.exists():
            raise MissingTableError(f"table {self.name} does not exist")
        metadata = json.loads(
            self._sql("DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON").collect()[0][0]
        )
        if qualify_path(self.spark, metadata["location"]) != qualify_path(
            self.spark, self.path
        ):
            raise ValueError(
                f"{self.name} lies at {metadata['location']}, not {self.path}"
            )
        return metadata

    def _sql(self, statement: str) -> DataFrame:
        return self.spark.sql(
            statement, {"name": self.name, "path": qualify_path(self.spark, self.path)}
        )


@contextmanager
def _persisted(rows: DataFrame) -> Iterator[None]:
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def _exclude_matching_keys(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    batch_keys = batch.select(struct(*keys).alias("_group")).distinct()
    return existing.join(batch_keys, struct(*keys) == col("_group"), "left_anti")


def _sql_literal(value: object) -> str:
    return (
        "NULL"
        if value is None
        else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def _format_sql_options(options: Mapping[str, str]) -> str:
    return (
        "("
        + ", ".join(
            f"{_sql_literal(key)} = {_sql_literal(value)}"
            for key, value in options.items()
        )
        + ")"
    )
