"""Exact removal of repeated substrings from a corpus, using distributed prefix doubling.

Ranking a suffix at every byte would shuffle the corpus hundreds of times over, so the suffix array is sparse.
Each window of ``min_bytes`` selects one content-defined *anchor* (a minimizer), so identical windows always
select the same offset. Only the suffixes that start at anchors are ranked:

1. By their *head*, a prefix one quarter of a window long. An anchor with a unique head is in no repeated window.
2. By their *phrase*, the bytes through the next anchor's head, and then by pairs of ranks 1, 2, 4, ... anchors
   apart. Spark sorts the pairs and reranks them until each suffix is unique or shares a prefix of ``min_bytes``.
3. Those shared prefixes cover repeats up to their outermost anchors. Windows that extend beyond them are
   compared byte for byte with the other windows that have the same head, which makes the result exact.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from marketloom.llm.corpus import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    document_key,
    slice_batches,
    mark_run_starts,
    utf8_bytes,
)
from marketloom.llm.scratch import Materializer, materialize, temporary_tables
from marketloom.operators.joins import join_lookup

# Maximum anchors per head to compare in a single task. Larger groups fall back to a distributed window count.
MAX_GROUP_ANCHORS = 20_000

_STRIDE = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Windows starting at offsets ``first`` through ``last`` select the anchor at ``start``.
_ANCHOR_SCHEMA = "head bigint, start int, first int, last int"
_SPAN_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, stop int"


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans`` as sorted (start, stop), and ``kept`` bytes.

    Text is processed as UTF-8 bytes, with null treated as empty. A byte is removed if it lies in a substring of
    ``min_bytes`` that also occurs elsewhere, in the same document or another. All occurrences are removed,
    including overlapping ones. Rows with the same id and text count as one document. A span may end inside a
    multibyte character, so ``kept`` is binary.
    """
    if min_bytes < 4:
        raise ValueError("min_bytes must be at least 4")
    texts = docs.select(
        *document_key(), col("doc_id").cast("bigint"), utf8_bytes().alias("text")
    )
    spans = _find_repeated_spans(texts, min_bytes)
    spans_by_doc = spans.groupBy(DOC_KEY_COLUMNS).agg(
        sort_array(collect_list(struct("start", "stop"))).alias("spans")
    )
    return texts.join(spans_by_doc, DOC_KEY_COLUMNS, "left").mapInArrow(
        _remove_spans,
        "doc_id bigint, n_bytes bigint, spans array<struct<start: int, stop: int>>, kept binary",
    )


def _find_repeated_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    schema = f"{DOC_KEY_SCHEMA}, {_ANCHOR_SCHEMA}, skipped int, number int, length int, phrase_high bigint, phrase_low bigint"
    with temporary_tables(texts.sparkSession) as materialize_temp:
        with temporary_tables(texts.sparkSession) as materialize_staging:
            unique_docs = texts.repartition(*DOC_KEY_COLUMNS).dropDuplicates(
                DOC_KEY_COLUMNS
            )
            anchors = materialize_staging(
                unique_docs.mapInArrow(
                    partial(_extract_anchors, min_bytes=min_bytes), schema
                )
            )
            # Materialized join inputs have no partitioning to preserve, so Spark can split a skewed head.
            heads = materialize_staging(
                anchors.groupBy("head")
                .agg(count("*").alias("n_anchors"))
                .where("n_anchors > 1")
            )
            anchors = materialize_temp(anchors.join(heads, "head"))
        last = col("last")
        periodic_spans = anchors.where("skipped > 0").select(
            *DOC_KEY_COLUMNS, last + 1, last + col("skipped") + min_bytes
        )
        confirmed_spans = materialize(
            _merge_spans(
                _find_spans_by_prefix_doubling(
                    anchors, min_bytes, materialize_temp
                ).union(periodic_spans)
            )
        )
        unresolved_heads = materialize_temp(
            _find_uncovered_anchors(anchors, confirmed_spans, min_bytes)
            .select("head")
            .distinct()
        )
        candidates = materialize(
            anchors.join(unresolved_heads, "head").select(
                *DOC_KEY_COLUMNS, "head", "start", "first", "last", "n_anchors"
            )
        )

    is_hot_key = col("n_anchors") > MAX_GROUP_ANCHORS
    sorted_contexts = (
        _with_anchor_context(texts, candidates.where(~is_hot_key), min_bytes)
        .repartition("head")
        .sortWithinPartitions("head")
    )
    compared_spans = sorted_contexts.mapInArrow(
        partial(_compare_anchor_groups, min_bytes=min_bytes), _SPAN_SCHEMA
    )
    hot_key_spans = _find_spans_by_window_count(
        _with_anchor_context(texts, candidates.where(is_hot_key), min_bytes), min_bytes
    )
    return _merge_spans(confirmed_spans.union(compared_spans).union(hot_key_spans))


def _find_spans_by_prefix_doubling(
    anchors: DataFrame, min_bytes: int, materialize_temp: Materializer
) -> DataFrame:
    """Return the spans of prefixes of at least ``min_bytes`` shared by two or more anchored suffixes."""
    suffixes = anchors.select(
        *DOC_KEY_COLUMNS, "number", "start", "length", "phrase_high", "phrase_low"
    )
    ranked = materialize_temp(_rerank_suffixes(suffixes, ["phrase_high", "phrase_low"]))
    passes, offset = [ranked], 1
    while not (short_matches := ranked.where(col("length") < min_bytes)).isEmpty():
        successors = ranked.select(
            *DOC_KEY_COLUMNS,
            (col("number") - offset).alias("number"),
            col("rank").alias("next_rank"),
            (col("start") + col("length")).alias("stop"),
        )
        # A suffix with no match in this join extends into a unique suffix, so it is also unique.
        pairs = short_matches.join(successors, [*DOC_KEY_COLUMNS, "number"]).withColumn(
            "length", col("stop") - col("start")
        )
        ranked = materialize_temp(_rerank_suffixes(pairs, ["rank", "next_rank"]))
        passes.append(ranked)
        offset *= 2
    long_matches = reduce(DataFrame.union, passes).where(col("length") >= min_bytes)
    return long_matches.select(
        *DOC_KEY_COLUMNS, "start", (col("start") + col("length")).alias("stop")
    )


def _rerank_suffixes(suffixes: DataFrame, key_columns: list[str]) -> DataFrame:
    """Rank suffixes in ``key_columns`` order, dropping those whose key is unique.

    Keys are aggregated before the sort, so a hot key becomes a single row. Because the keys are distinct and
    sorted, their ranks are deterministic across task retries.
    """
    duplicate_keys = (
        suffixes.groupBy(key_columns).count().where("count > 1").orderBy(key_columns)
    )
    ranks = duplicate_keys.select(
        *key_columns, monotonically_increasing_id().alias("new_rank")
    )
    return suffixes.join(ranks, key_columns).select(
        *DOC_KEY_COLUMNS, "number", "start", "length", col("new_rank").alias("rank")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy(DOC_KEY_COLUMNS).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_starts = spans.withColumn(
        "opening", when(coalesce(prev_max_stop, lit(-1)) < col("start"), col("start"))
    )
    runs = with_run_starts.select(
        *DOC_KEY_COLUMNS, F.max("opening").over(doc_window).alias("start"), "stop"
    )
    return runs.groupBy(*DOC_KEY_COLUMNS, "start").agg(F.max("stop").alias("stop"))


def _find_uncovered_anchors(
    anchors: DataFrame, spans: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the anchors whose windows are not fully covered by the merged ``spans``."""
    extents = anchors.select(
        *DOC_KEY_COLUMNS,
        col("first").alias("start"),
        (col("last") + min_bytes).alias("end"),
        "head",
    )
    covered_to = F.max("stop").over(
        Window.partitionBy(DOC_KEY_COLUMNS).orderBy("start")
    )
    combined = extents.unionByName(spans, allowMissingColumns=True).withColumn(
        "covered_to", covered_to
    )
    return combined.where(col("end") > coalesce("covered_to", lit(0)))


def _with_anchor_context(
    texts: DataFrame, anchors: DataFrame, min_bytes: int
) -> DataFrame:
    """Add each anchor's ``context``: the bytes spanned by all the windows that select it."""

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            anchor_batch = pa.RecordBatch.from_struct_array(batch["anchors"].flatten())
            doc_indices = np.repeat(
                np.arange(batch.num_rows), batch["anchors"].value_lengths()
            )
            doc_texts = batch["text"].to_pylist()
            window_ranges = zip(
                doc_indices.tolist(),
                anchor_batch["first"].to_numpy().tolist(),
                anchor_batch["last"].to_numpy().tolist(),
            )
            contexts = pa.array(
                [
                    doc_texts[doc_index][first : last + min_bytes]
                    for doc_index, first, last in window_ranges
                ],
                pa.binary(),
            )
            columns = [
                *batch.select(DOC_KEY_COLUMNS).take(doc_indices).columns,
                *anchor_batch.columns,
                contexts,
            ]
            yield pa.record_batch(
                columns, [*DOC_KEY_COLUMNS, *anchor_batch.column_names, "context"]
            )

    anchors_by_doc = anchors.groupBy(DOC_KEY_COLUMNS).agg(
        collect_list(struct("head", "start", "first", "last")).alias("anchors")
    )
    unique_docs = texts.join(anchors_by_doc, DOC_KEY_COLUMNS).dropDuplicates(
        DOC_KEY_COLUMNS
    )
    return unique_docs.mapInArrow(
        extract_contexts, f"{DOC_KEY_SCHEMA}, {_ANCHOR_SCHEMA}, context binary"
    )


def _find_spans_by_window_count(contexts: DataFrame, min_bytes: int) -> DataFrame:
    """Find the repeated windows of very frequent heads, using a count with map-side aggregation."""
    starts = contexts.select(
        *DOC_KEY_COLUMNS,
        "context",
        posexplode(sequence("first", "last")).alias("offset", "start"),
    )
    content = substring("context", col("offset") + 1, lit(min_bytes))
    windows = starts.select(
        *DOC_KEY_COLUMNS,
        "start",
        unhex(substring(sha2(content, 256), 1, 32)).alias("window"),
    )
    repeated = windows.groupBy("window").count().where("count > 1")
    return join_lookup(windows, repeated, ["window"]).select(
        *DOC_KEY_COLUMNS, "start", (col("start") + min_bytes).alias("stop")
    )


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    head_bytes = min_bytes // 4
    for batch in slice_batches(batches, "text"):
        head_hashes = []
        phrase_hashes = []
        anchor_fields = []
        for doc_index, text in enumerate(batch["text"].to_pylist()):
            if len(text) < min_bytes:
                continue
            starts, firsts, lasts, skipped = _skip_periodic_anchors(
                text, *_select_minimizers(text, min_bytes, head_bytes), min_bytes
            )
            stops = np.append(starts[1:] + head_bytes, len(text))
            numbers = np.arange(len(starts))
            anchor_fields.append(
                [
                    np.full_like(numbers, doc_index),
                    starts,
                    firsts,
                    lasts,
                    skipped,
                    numbers,
                    stops - starts,
                ]
            )
            for start, stop in zip(starts.tolist(), stops.tolist()):
                head_hashes.append(
                    xxhash.xxh3_64_digest(text[start : start + head_bytes])
                )
                phrase_hashes.append(xxhash.xxh3_128_digest(text[start:stop]))
        if anchor_fields:
            doc_indices, *fields = np.hstack(anchor_fields).astype(np.int32)
            hash_halves = np.frombuffer(b"".join(phrase_hashes), "<i8").reshape(-1, 2).T
            yield pa.record_batch(
                [
                    *batch.select(DOC_KEY_COLUMNS).take(doc_indices).columns,
                    np.frombuffer(b"".join(head_hashes), "<i8"),
                    *fields,
                    *hash_halves,
                ],
                [
                    *DOC_KEY_COLUMNS,
                    "head",
                    "start",
                    "first",
                    "last",
                    "skipped",
                    "number",
                    "length",
                    "phrase_high",
                    "phrase_low",
                ],
            )


def _select_minimizers(
    text: bytes, min_bytes: int, head_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor offsets and the first window that selects each.

    A window selects the head with the smallest hash, taking the leftmost on ties.
    """
    heads_per_window = min_bytes - head_bytes + 1
    minimizers = []
    for base in range(0, len(text) - min_bytes + 1, _STRIDE):
        chunk = text[base : base + _STRIDE + min_bytes - 1]
        # Hash each head's first and last eight bytes. Using only one end would cause ties throughout a repeated word.
        packed = np.ndarray(len(chunk), "<u8", chunk + bytes(7), strides=1) << 8 * max(
            0, 8 - head_bytes
        )
        prefixes = packed[: len(chunk) - head_bytes + 1]
        hashes = (
            prefixes * _HASH_MULTIPLIER
            ^ packed[max(0, head_bytes - 8) :][: len(prefixes)]
        ) * _HASH_MULTIPLIER
        rolling_min = hashes >> 32 << 32 | np.arange(
            base, base + len(hashes), dtype=np.uint64
        )
        width = 1
        while width < heads_per_window:
            step = min(width, heads_per_window - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        minimizers.append(rolling_min.astype(np.int32))
    anchor_by_window = np.hstack(minimizers)
    firsts = np.flatnonzero(mark_run_starts(anchor_by_window))
    return anchor_by_window[firsts], firsts


def _skip_periodic_anchors(
    text: bytes, starts: np.ndarray, firsts: np.ndarray, min_bytes: int
) -> list[np.ndarray]:
    """Return the anchors to rank, each with its first and last window and the number of windows skipped after it.

    Periodic text produces an anchor in every period, all with identical windows. Only the first two are kept,
    since the windows of the rest are already known to be duplicates.
    """
    lasts = np.append(firsts[1:] - 1, len(text) - min_bytes)
    matches_previous = np.zeros(len(starts), bool)
    for i in np.flatnonzero(np.diff(lasts - firsts) == 0) + 1:
        matches_previous[i] = text.startswith(
            text[firsts[i] : lasts[i] + min_bytes], firsts[i - 1]
        )
    keep_mask = ~(matches_previous & np.append(False, matches_previous[:-1]))
    next_firsts = np.append(firsts[keep_mask][1:], lasts[-1] + 1)
    return [
        starts[keep_mask],
        firsts[keep_mask],
        lasts[keep_mask],
        next_firsts - lasts[keep_mask] - 1,
    ]


def _compare_anchor_groups(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Run ``_compare_anchors`` over rows sorted by head, keeping each group together across batch boundaries."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = np.flatnonzero(mark_run_starts(rows["head"].to_numpy()))[-1]
        if last_group_start:
            yield _compare_anchors(rows.slice(0, last_group_start), min_bytes)
        pending = rows.slice(last_group_start)
    if pending is not None:
        yield _compare_anchors(pending, min_bytes)


def _compare_anchors(batch: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Return the span covered by each anchor's repeated windows.

    Two windows that start ``offset`` bytes before their anchors are equal if they match for that many bytes to
    the left of the anchor and for the remainder to the right. One sort in each direction gives these equivalence
    classes for every ``offset``.
    """
    starts, firsts, lasts = (
        batch[name].to_numpy() for name in ("start", "first", "last")
    )
    contexts = list(zip(batch["context"].to_pylist(), (starts - firsts).tolist()))
    left_ranks, left_lcp = _compute_ranks_and_lcp(
        [context[:anchor_pos][::-1] for context, anchor_pos in contexts], min_bytes
    )
    right_ranks, right_lcp = _compute_ranks_and_lcp(
        [context[anchor_pos:] for context, anchor_pos in contexts], min_bytes
    )
    span_starts, span_stops = np.zeros((2, batch.num_rows), np.int32)
    for offset in range((starts - firsts).max() + 1):
        candidates = np.flatnonzero(
            (firsts <= starts - offset) & (starts - offset <= lasts)
        )
        left_classes = np.cumsum(left_lcp < offset)[left_ranks[candidates]]
        right_classes = np.cumsum(right_lcp < min_bytes - offset)[
            right_ranks[candidates]
        ]
        _, inverse, counts = np.unique(
            left_classes << 32 | right_classes, return_inverse=True, return_counts=True
        )
        repeated = candidates[counts[inverse] > 1]
        span_starts[repeated] = starts[repeated] - offset
        span_stops[repeated] = np.maximum(
            span_stops[repeated], span_starts[repeated] + min_bytes
        )
    spans = pa.record_batch(
        [*batch.select(DOC_KEY_COLUMNS).columns, span_starts, span_stops],
        [*DOC_KEY_COLUMNS, "start", "stop"],
    )
    return spans.filter(span_stops > 0)


def _compute_ranks_and_lcp(
    strings: list[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each string's sort rank and, by rank, its longest common prefix (LCP) length with the previous string."""
    padded = np.array(strings, f"S{width}")
    order = np.argsort(padded)
    matrix = padded[order].view(np.uint8).reshape(-1, width)
    mismatches = matrix[1:] != matrix[:-1]
    return np.argsort(order), np.append(
        0, np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width)
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        texts = batch["text"].to_pylist()
        spans = batch["spans"].fill_null([])
        deduped_texts = []
        for text, doc_spans in zip(texts, spans.to_pylist()):
            boundaries = [
                0,
                *(offset for span in doc_spans for offset in span.values()),
                len(text),
            ]
            deduped_texts.append(
                b"".join(
                    text[start:stop]
                    for start, stop in zip(boundaries[::2], boundaries[1::2])
                )
            )
        columns = [
            batch["doc_id"],
            pa.array(map(len, texts), pa.int64()),
            spans,
            pa.array(deduped_texts, pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])
