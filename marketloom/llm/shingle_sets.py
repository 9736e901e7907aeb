"""Build each distinct text's word shingle set, sorted rarest first by corpus-wide frequency.

Texts are deduplicated and hash-partitioned into shards that each fit in one task. A shard sends its shingles as
packed arrays to ``n_shards`` buckets and receives their frequencies in the same order. This exchange shuffles no
document references, and even a shingle found in every text is sent only once per shard.
"""

from collections import Counter
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    lit,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from marketloom.llm.corpus import arrow_schema, mark_run_starts, mix_hash64, utf8_bytes
from marketloom.llm.set_filters import suffix_length

SHINGLE_SET_SCHEMA = "digest binary, copies bigint, n_shingles bigint, tokens binary"

# A token packs a shingle's rarity class ahead of the top bits of its hash, so that tokens sort rarest first.
_HASH_BITS = 58
_NUM_ANCHORS = 8
_MAX_HELD_TEXTS = 1 << 20
_MAX_HELD_BYTES = 1 << 25


def text_digest(text: Column) -> Column:
    """Return the ``digest`` column used as the deduplication key for identical texts."""
    return unhex(substring(sha2(text, 256), 1, 32)).alias("digest")


def build_rarity_ordered_sets(
    docs: DataFrame, n_shards: int, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return one ``SHINGLE_SET_SCHEMA`` row per distinct text, with its ``anchors`` and ``centrality``.

    ``tokens`` holds the shingles that may occur in another text, sorted and packed. It is null if there are too
    few of them for the set to meet the threshold with any other set.
    """
    output_ddl = f"{SHINGLE_SET_SCHEMA}, anchors array<bigint>, centrality double"
    schema = arrow_schema(output_ddl)

    def build_frequency_keys(sets: list[np.ndarray]) -> np.ndarray:
        # The bucket id plus 32 hash bits. A collision can only overestimate a shingle's frequency, which is safe.
        shingles = np.hstack(sets)
        return (shingles >> 32) % np.uint64(n_shards) << 32 | shingles & 0xFFFFFFFF

    def count_shingles(shard: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            build_frequency_keys(_hash_shingles(shard["text"], shingle_words)),
            return_counts=True,
        )
        starts = np.flatnonzero(mark_run_starts(keys >> 32))
        return pa.table(
            {
                "shard": pa.repeat(shard["shard"][0], len(starts)),
                "bucket": (keys[starts] >> 32).astype(np.int64),
                "keys": _pack_segments(keys.astype(np.uint32), starts),
                "counts": _pack_segments(counts.clip(max=255).astype(np.uint8), starts),
            }
        )

    def order_by_rarity(shard: pa.Table, shard_rarities: pa.Table) -> pa.Table:
        sets = _hash_shingles(shard["text"], shingle_words)
        classes = np.frombuffer(
            b"".join(shard_rarities.sort_by("bucket")["classes"].to_pylist()), np.uint8
        )
        rarity = classes[
            np.unique(build_frequency_keys(sets), return_inverse=True)[1]
        ].astype(np.uint64)
        tokens = rarity << _HASH_BITS | np.hstack(sets) >> (64 - _HASH_BITS)
        sizes = list(map(len, sets))
        summaries = (
            _summarize_shared_tokens(set_tokens, threshold)
            for set_tokens in np.split(tokens.view(np.int64), np.cumsum(sizes)[:-1])
        )
        return pa.table(
            [shard["digest"], shard["copies"], sizes, *zip(*summaries)], schema=schema
        )

    def repartition_evenly(df: DataFrame, id_column: str) -> DataFrame:
        # With only a few shards per task, hash partitioning would leave some tasks with twice the work.
        n_partitions = min(
            n_shards, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        return df.withColumn(id_column, col(id_column).cast("int")).repartitionById(
            n_partitions, id_column
        )

    text_counts = docs.select(utf8_bytes().alias("text")).mapInArrow(
        _deduplicate_texts, "text binary, copies bigint"
    )
    sharded_texts = text_counts.select(
        "*",
        text_digest(col("text")),
        pmod(xxhash64("text"), lit(n_shards)).alias("shard"),
    )
    texts_by_digest = repartition_evenly(sharded_texts, "shard").groupBy(
        "shard", "digest"
    )
    shards = texts_by_digest.agg(
        first("text").alias("text"), F.sum("copies").alias("copies")
    ).groupBy("shard")
    partial_counts = shards.applyInArrow(
        count_shingles, "shard int, bucket bigint, keys binary, counts binary"
    )
    buckets = repartition_evenly(partial_counts, "bucket").groupBy("bucket")
    rarities = buckets.applyInArrow(
        _rarity_classes, "shard int, bucket int, classes binary"
    )
    return shards.cogroup(
        repartition_evenly(rarities, "shard").groupBy("shard")
    ).applyInArrow(order_by_rarity, output_ddl)


def _deduplicate_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate texts within a task: emit each once, plus a row with the duplicate count if it repeats."""
    seen, duplicate_counts = set(), Counter()
    for batch in batches:
        is_new = []
        for text in (value.as_py() for value in batch["text"]):
            fingerprint = xxhash.xxh3_64_intdigest(text)
            is_new.append(fingerprint not in seen)
            if fingerprint in seen:
                duplicate_counts[text] += 1
            seen.add(fingerprint)
        yield pa.record_batch(
            [batch["text"].filter(is_new), np.ones(sum(is_new), np.int64)],
            ["text", "copies"],
        )
        if (
            len(seen) > _MAX_HELD_TEXTS
            or sum(map(len, duplicate_counts)) > _MAX_HELD_BYTES
        ):
            yield _build_text_count_batch(duplicate_counts)
            seen, duplicate_counts = set(), Counter()
    yield _build_text_count_batch(duplicate_counts)


def _build_text_count_batch(text_counts: Counter) -> pa.RecordBatch:
    columns = [
        pa.array(list(text_counts), pa.binary()),
        pa.array(list(text_counts.values()), pa.int64()),
    ]
    return pa.record_batch(columns, ["text", "copies"])


def _hash_shingles(texts: pa.ChunkedArray, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(
            texts.cast(pa.large_binary()).combine_chunks().view("large_utf8")
        )
    )
    words = word_lists.flatten().cast(pa.large_binary())
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    text_indices = word_lists.value_parent_indices().to_numpy()[is_non_empty]
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )

    # Zero-pad each text so that a short text still yields one shingle and no shingle spans two texts.
    padded = np.zeros(len(text_indices) + len(texts) * shingle_words, np.uint64)
    padded[np.arange(len(text_indices)) + text_indices * shingle_words] = hashes[
        encoded.indices.to_numpy()[is_non_empty]
    ]
    shingles = padded[: len(padded) - shingle_words + 1]
    for offset in range(1, shingle_words):
        shingles = mix_hash64(shingles) + padded[offset : offset + len(shingles)]

    n_words = np.bincount(text_indices, minlength=len(texts))
    starts = np.cumsum(n_words + shingle_words) - n_words - shingle_words
    stops = starts + np.maximum(n_words - shingle_words + 1, n_words > 0)
    sorted_shingles = (
        np.sort(shingles[start:stop]) for start, stop in zip(starts, stops)
    )
    return [
        text_shingles[mark_run_starts(text_shingles)]
        for text_shingles in sorted_shingles
    ]


def _pack_segments(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split an array at ``starts`` and pack each segment into one binary value."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _rarity_classes(bucket: pa.Table) -> pa.Table:
    """Return the rarity class, floor(log2(frequency)), of each shard's keys. Class 0 keys occur in only one text."""
    packed_counts = bucket["counts"].to_pylist()
    key_indices = np.unique(
        np.frombuffer(b"".join(bucket["keys"].to_pylist()), np.uint32),
        return_inverse=True,
    )[1]
    frequencies = np.bincount(
        key_indices, np.frombuffer(b"".join(packed_counts), np.uint8)
    )
    classes = np.log2(frequencies).clip(max=31).astype(np.uint8)[key_indices]
    starts = np.cumsum([0, *map(len, packed_counts[:-1])])
    return bucket.select(["shard", "bucket"]).append_column(
        "classes", _pack_segments(classes, starts)
    )


def _summarize_shared_tokens(tokens: np.ndarray, threshold: Fraction) -> tuple:
    """Return a set's sorted tokens above rarity class 0, its anchors and its centrality.

    *Typical* tokens are within one class of the median rarity, which excludes both local edits and boilerplate.
    Anchors are their smallest hashes, which near-duplicates mostly share. Centrality is the fraction of the set
    that is typical, and is highest for the original text. Both only affect how work is organized, not the result.
    """
    shared_tokens = tokens[tokens >= 1 << _HASH_BITS]
    if not len(tokens) or len(shared_tokens) <= suffix_length(len(tokens), threshold):
        return None, None, None
    shared_tokens.sort()
    classes = shared_tokens >> _HASH_BITS
    typical_tokens = shared_tokens[np.abs(classes - classes[len(classes) // 2]) <= 1]
    return (
        shared_tokens.tobytes(),
        np.sort(typical_tokens & (1 << _HASH_BITS) - 1)[:_NUM_ANCHORS],
        len(typical_tokens) / len(tokens),
    )
