"""Distributed I/O for many partitions of one small file each, on a mounted file system.

On such file systems, Spark's writer may spawn a ``chmod`` process for every directory and file, and the driver then
commits and lists them all. This module creates, lists and reads the directories in executor tasks instead. It uses
the Hive-style ``name=value`` layout, so the data stays compatible with Spark's readers and writers.
"""

import os
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_BATCH_BYTES = 8 << 20
_BATCH_FILES = 1000


def write_new_partitions(
    df: DataFrame, root: str, levels: Sequence[str], file_format: str
) -> DataFrame:
    """Lazily write one file per new partition and return the rows whose partition already exists.

    The write runs when the result is evaluated. All rows of a partition must be in the same task. Files are
    published atomically, and a retried task returns the rows of any partitions its earlier attempt created, so
    overwriting with the result always completes the write.
    """
    write_batches = partial(
        _write_partition_batches,
        root=root,
        levels=list(levels),
        file_format=file_format,
    )
    return df.sortWithinPartitions(*levels).mapInArrow(write_batches, df.schema)


def read_partitions(
    spark: SparkSession, root: str, levels: Sequence[str], file_format: str, schema: str
) -> DataFrame:
    """Read all partitions, listing each directory level in parallel. Partition columns (``levels``) are strings."""
    num_tasks = spark.sparkContext.defaultParallelism
    paths_df = spark.sql("SELECT :root AS path", {"root": root})
    for level in levels[:-1]:
        paths_df = paths_df.mapInArrow(
            partial(_list_partition_level, level=level), "path string"
        ).repartition(num_tasks, "path")
    spark_schema = StructType.fromDDL(schema)
    read_batches = partial(
        _read_partition_batches,
        levels=list(levels),
        file_format=file_format,
        schema=to_arrow_schema(spark_schema),
    )
    return paths_df.mapInArrow(read_batches, spark_schema)


def _format_partition_dir(level: str, value: str | None) -> str:
    def escape(text: str) -> str:
        return _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)

    return f"{escape(level)}={escape(value) if value else _HIVE_DEFAULT_PARTITION}"


def _parse_partition_value(folder_name: str) -> str | None:
    value = folder_name.partition("=")[2]
    return None if value == _HIVE_DEFAULT_PARTITION else unquote(value)


def _split_by_partition(
    batches: Iterable[pa.RecordBatch], levels: list[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches at partition boundaries, yielding ``(partition_values, batch_slice)`` pairs."""
    for batch in batches:
        offset = 0
        for partition_values, group in groupby(
            zip(*(batch[level].to_pylist() for level in levels))
        ):
            length = sum(1 for _ in group)
            yield partition_values, batch.slice(offset, length)
            offset += length


def _write_partition_batches(
    batches: Iterable[pa.RecordBatch], root: str, levels: list[str], file_format: str
) -> Iterator[pa.RecordBatch]:
    suffix, write_file, _ = _FORMATS[file_format]
    file_name = f"part-{uuid.uuid4()}.{suffix}"
    for partition_values, group in groupby(
        _split_by_partition(batches, levels), itemgetter(0)
    ):
        partition_dir, partition_batches = "/".join(
            [root, *map(_format_partition_dir, levels, partition_values)]
        ), map(itemgetter(1), group)
        try:
            os.makedirs(partition_dir)
        except FileExistsError:
            yield from partition_batches
        else:
            write_file(
                (batch.drop_columns(levels) for batch in partition_batches),
                f"{partition_dir}/.{file_name}",
            )
            os.rename(f"{partition_dir}/.{file_name}", f"{partition_dir}/{file_name}")


def _iter_partition_dirs(
    batches: Iterable[pa.RecordBatch], level: str
) -> Iterator[str]:
    prefix = _format_partition_dir(level, None).removesuffix(_HIVE_DEFAULT_PARTITION)
    for batch in batches:
        for parent in batch["path"].to_pylist():
            with os.scandir(parent) as entries:
                yield from (
                    entry.path for entry in entries if entry.name.startswith(prefix)
                )


def _list_partition_level(
    batches: Iterable[pa.RecordBatch], level: str
) -> Iterator[pa.RecordBatch]:
    partition_dirs = _iter_partition_dirs(batches, level)
    while paths := list(islice(partition_dirs, _BATCH_FILES)):
        yield pa.record_batch({"path": paths})


def _read_partition_batches(
    parents: Iterable[pa.RecordBatch],
    levels: list[str],
    file_format: str,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    *_, read_file = _FORMATS[file_format]
    data_schema = pa.schema([field for field in schema if field.name not in levels])
    tables, partition_segments, buffered_bytes = [], [], 0

    def build_batches() -> list[pa.RecordBatch]:
        combined = pa.concat_tables(tables)
        file_indices = np.repeat(
            np.arange(len(tables)), [len(table) for table in tables]
        )
        for level, dir_names in zip(levels, zip(*partition_segments)):
            combined = combined.append_column(
                level,
                pa.array(map(_parse_partition_value, dir_names), pa.string()).take(
                    file_indices
                ),
            )
        return combined.select(schema.names).combine_chunks().to_batches()

    for partition_dir in _iter_partition_dirs(parents, levels[-1]):
        for file_name in os.listdir(partition_dir):
            if not file_name.startswith(("_", ".")):
                tables.append(read_file(f"{partition_dir}/{file_name}", data_schema))
                partition_segments.append(partition_dir.split("/")[-len(levels) :])
                buffered_bytes += tables[-1].get_total_buffer_size()
        if buffered_bytes >= _BATCH_BYTES or len(tables) >= _BATCH_FILES:
            yield from build_batches()
            tables, partition_segments, buffered_bytes = [], [], 0
    if tables:
        yield from build_batches()


def _write_text(pieces: Iterator[pa.RecordBatch], path: str) -> None:
    with open(path, "wb") as file:
        for batch in pieces:
            file.writelines(
                f"{line}\n".encode() for line in batch.column(0).to_pylist()
            )


def _read_text(path: str, schema: pa.Schema) -> pa.Table:
    with open(path, "rb") as file:
        lines = [line.decode(errors="replace") for line in file.read().splitlines()]
    return pa.Table.from_arrays([pa.array(lines, pa.string())], schema=schema)


def _write_parquet(pieces: Iterator[pa.RecordBatch], path: str) -> None:
    first_batch = next(pieces)
    with pq.ParquetWriter(
        path,
        first_batch.schema,
        LocalFileSystem(),
        use_dictionary=False,
        store_schema=False,
    ) as writer:
        for batch in chain([first_batch], pieces):
            writer.write_batch(batch)


def _read_parquet(path: str, schema: pa.Schema) -> pa.Table:
    """Read a Parquet file as Spark does, matching names case-insensitively and filling missing columns with nulls."""
    with pa.OSFile(path) as file:
        table = pq.ParquetFile(file, coerce_int96_timestamp_unit="us").read(
            use_threads=False
        )
    columns_by_name = dict(zip(map(str.lower, table.column_names), table.columns))
    columns = [
        (
            columns_by_name[field.name.lower()]
            if field.name.lower() in columns_by_name
            else pa.nulls(len(table))
        )
        for field in schema
    ]
    return pa.Table.from_arrays(columns, schema=schema)


_FORMATS = {
    "text": ("txt", _write_text, _read_text),
    "parquet": ("snappy.parquet", _write_parquet, _read_parquet),
}
