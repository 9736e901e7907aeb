"""Utilities for reading corpus tables and joining results back to their source documents."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    replace,
    split,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

DOC_KEY_COLUMNS = ["doc_key", "doc_hash"]
DOC_KEY_SCHEMA = "doc_key bigint, doc_hash bigint"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NULL_ID_SENTINEL = 2**63 - 1


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from a corpus directory using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{corpus_dir}/{table_name}.parquet"
    )


def id_sort_key(column: str) -> Column:
    """Build a non-null sort key from an id column, ordering null ids last."""
    return coalesce(col(column).cast("bigint"), lit(_NULL_ID_SENTINEL))


def document_key() -> list[Column]:
    """Build ``DOC_KEY_COLUMNS``, which sort by ``doc_id`` and distinguish texts with a duplicate or null id."""
    return [
        id_sort_key("doc_id").alias("doc_key"),
        xxhash64("doc_id", "text").alias("doc_hash"),
    ]


def utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace; null yields an empty array. Twice as fast as matching ``WORD_PATTERN``."""
    normalized = coalesce(text, lit(""))
    for whitespace_char in "\t\n\v\f\r":
        normalized = replace(normalized, lit(whitespace_char), lit(" "))
    return array_remove(split(normalized, " "), "")


def nest_with_document_key(docs: DataFrame) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS`` and the original row, nested in a ``document`` struct to avoid name collisions."""
    return docs.select(*document_key(), struct("*").alias("document"))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches at row boundaries into about ``max_bytes`` of ``column`` each, to limit working memory."""
    for batch in batches:
        _release_memory()
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1),
            batch.num_rows,
        ]
        yield from (
            batch.slice(start, stop - start)
            for start, stop in zip(boundaries, boundaries[1:])
            if stop > start
        )
    _release_memory()


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous row in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash mixer to uint64 values, so that every output bit depends on every input bit."""
    mixed = (values ^ (values >> 32)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 29
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 32
    return mixed
