"""Remove lines that repeat across documents, such as menus, notices and signatures.

Duplicate detection shuffles line hashes rather than text. The hashes are range-partitioned and sorted by hash,
document and position to avoid skew: a line found in a third of all documents is spread over many tasks. Each task
streams through its partition and only needs a hash's first occurrences to decide which lines to drop. The result
is one run-length encoded keep bitmap per document.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    col,
    collect_set,
    dense_rank,
    flatten,
    lit,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from marketloom.functions.nested import let
from marketloom.llm.corpus import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    document_key,
    slice_batches,
    nest_with_document_key,
    mark_run_starts,
    utf8_bytes,
)
from marketloom.llm.scratch import materialize, temporary_tables

_HASH_COLUMNS = ["hash_high", "hash_low"]
_SORT_COLUMNS = [*_HASH_COLUMNS, *DOC_KEY_COLUMNS, "position"]
_LINE_SCHEMA = f"hash_high bigint, hash_low bigint, {DOC_KEY_SCHEMA}, position int"


def build_keep_bitmaps(
    docs: DataFrame, min_documents: int = 1, keep_first: bool = True, min_chars: int = 1
) -> DataFrame:
    """Return each document's ``DOC_KEY_COLUMNS``, ``n_lines`` and ``keep_runs``, the (start, length) runs to keep.

    Text is split on ``\\n``; null or empty text counts as one empty line. Lines are compared after stripping
    ASCII whitespace and lowercasing A-Z. A normalized line of at least ``min_chars`` code points that appears in
    at least ``min_documents`` documents is dropped everywhere. With ``keep_first``, its first occurrence is kept:
    the earliest position in the document with the lowest id. Rows with the same id and text count as one document.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be at least 1")
    texts = docs.select(*document_key(), utf8_bytes().alias("text"))
    with temporary_tables(docs.sparkSession) as materialize_temp:
        lines = materialize_temp(
            texts.mapInArrow(
                partial(_hash_lines, min_chars=min_chars),
                f"{_LINE_SCHEMA}, is_end boolean",
            )
        )
        sorted_lines = (
            lines.where(~col("is_end"))
            .select(_SORT_COLUMNS)
            .repartitionByRange(*_SORT_COLUMNS)
            .sortWithinPartitions(_SORT_COLUMNS)
        )
        find_duplicates = partial(
            _find_duplicates_in_range,
            min_documents=min_documents,
            keep_first=keep_first,
        )
        candidates = materialize_temp(
            sorted_lines.mapInArrow(
                find_duplicates, f"{_LINE_SCHEMA}, undecided boolean"
            )
        )
        run_stops = [
            candidates.where(~col("undecided")),
            _find_duplicates_across_ranges(
                candidates.where("undecided"), min_documents, keep_first
            ),
            lines.where("is_end"),
        ]
        duplicates, boundary_duplicates, end_markers = (
            df.select(*DOC_KEY_COLUMNS, "position") for df in run_stops
        )
        return materialize(
            _build_keep_runs(duplicates.union(boundary_duplicates).union(end_markers))
        )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row as a ``document`` struct with ``n_lines``, ``n_dropped`` and the ``\\n``-joined ``kept_text``."""
    kept_lines = let(
        split(coalesce("document.text", lit("")), "\n"),
        lambda lines: flatten(
            transform(
                "keep_runs", lambda run: F.slice(lines, run.start + 1, run.length)
            )
        ),
    )
    n_kept = aggregate("keep_runs", lit(0), lambda acc, run: acc + run.length)
    return (
        nest_with_document_key(docs)
        .join(bitmaps, DOC_KEY_COLUMNS)
        .select(
            "document",
            "n_lines",
            (col("n_lines") - n_kept).alias("n_dropped"),
            array_join(kept_lines, "\n").alias("kept_text"),
        )
    )


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 1, keep_first: bool = True
) -> DataFrame:
    """Remove the repeated lines identified by ``build_keep_bitmaps`` from each document.

    Documents with no dropped lines are unchanged, including null text. Those reduced to whitespace are removed.
    """
    deduplicated = apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_documents, keep_first)
    )
    is_unchanged = col("n_dropped") == 0
    text = when(is_unchanged, col("document.text")).otherwise(col("kept_text"))
    remaining = deduplicated.where(is_unchanged | col("kept_text").rlike(r"\S"))
    return remaining.select(
        col("document").withField("text", text).alias("document")
    ).select("document.*")


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    """Emit a row with a 128-bit hash per line of at least ``min_chars``, plus an end marker per document."""
    for batch in slice_batches(batches, "text"):
        digests, doc_indices, positions = [], [], []
        for doc_idx, text in enumerate(batch["text"].to_pylist()):
            # On bytes, lower() and strip() only affect ASCII characters.
            keys = [line.strip() for line in text.lower().split(b"\n")]
            eligible_positions = [
                pos
                for pos, key in enumerate(keys)
                if len(key.decode(errors="replace")) >= min_chars
            ]
            digests += [
                *(xxhash.xxh3_128_digest(keys[pos]) for pos in eligible_positions),
                bytes(16),
            ]
            positions += [*eligible_positions, len(keys)]
            doc_indices += [doc_idx] * (len(eligible_positions) + 1)
        hash_halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
        is_end = np.diff(doc_indices, append=-1) != 0
        columns = [
            *hash_halves.T,
            *batch.select(DOC_KEY_COLUMNS).take(doc_indices).columns,
            np.array(positions, np.int32),
            is_end,
        ]
        yield pa.record_batch(columns, [*_SORT_COLUMNS, "is_end"])


def _find_duplicates_in_range(
    batches: Iterator[pa.RecordBatch], min_documents: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Emit the lines to drop from one sorted range partition.

    Only a hash's *head*, its occurrences in its first ``min_documents`` documents, is buffered, since later
    occurrences are always dropped. The partition's first and last hash may span other partitions, so their heads
    are emitted as ``undecided``.
    """

    def add_undecided_flag(rows: pa.RecordBatch, undecided: bool) -> pa.RecordBatch:
        return rows.append_column(
            "undecided", pa.array(np.full(rows.num_rows, undecided))
        )

    buffered, first_hash_is_open = None, True
    for batch in batches:
        rows = batch if buffered is None else pa.concat_batches([buffered, batch])
        columns = [rows[name].to_numpy() for name in _SORT_COLUMNS]
        is_new_hash = mark_run_starts(*columns[:2])
        is_new_doc = mark_run_starts(*columns[:4])
        is_distinct = mark_run_starts(*columns)
        rows, is_new_hash, is_new_doc = (
            rows.filter(is_distinct),
            is_new_hash[is_distinct],
            is_new_doc[is_distinct],
        )

        hash_group = np.cumsum(is_new_hash) - 1
        doc_rank = np.cumsum(is_new_doc)
        in_head = doc_rank - doc_rank[is_new_hash][hash_group] < min_documents
        is_frequent = np.bincount(hash_group[is_new_doc])[hash_group] >= min_documents
        should_buffer = in_head & (hash_group == hash_group[-1])
        undecided = in_head & (hash_group == 0) & first_hash_is_open & ~should_buffer
        yield add_undecided_flag(
            rows.filter(
                is_frequent & ~(is_new_hash & keep_first) & ~should_buffer & ~undecided
            ),
            False,
        )
        yield add_undecided_flag(rows.filter(undecided), True)
        buffered = rows.filter(should_buffer)
        first_hash_is_open = first_hash_is_open and hash_group[-1] == 0
    if buffered is not None:
        yield add_undecided_flag(buffered, True)


def _find_duplicates_across_ranges(
    undecided_lines: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the undecided lines to drop. Each range partition contributes at most one head per hash."""
    hash_window = Window.partitionBy(_HASH_COLUMNS)
    ranked = undecided_lines.withColumns(
        {
            "document": dense_rank().over(hash_window.orderBy(DOC_KEY_COLUMNS)),
            "occurrence": row_number().over(
                hash_window.orderBy(*DOC_KEY_COLUMNS, "position")
            ),
        }
    ).withColumn("n_documents", F.max("document").over(hash_window))
    return ranked.where(
        (col("n_documents") >= min_documents) & (col("occurrence") > int(keep_first))
    )


def _build_keep_runs(run_stops: DataFrame) -> DataFrame:
    """Build the runs of kept lines from each document's dropped positions and end marker."""
    stops_by_doc = run_stops.groupBy(DOC_KEY_COLUMNS).agg(
        sort_array(collect_set("position")).alias("stops")
    )
    starts = array_prepend(transform("stops", lambda stop: stop + 1), 0)
    runs = zip_with(
        starts,
        "stops",
        lambda start, stop: struct(
            start.alias("start"), (stop - start).alias("length")
        ),
    )
    return stops_by_doc.select(
        *DOC_KEY_COLUMNS,
        array_max("stops").cast("bigint").alias("n_lines"),
        F.filter(runs, lambda run: run.length > 0).alias("keep_runs"),
    )
