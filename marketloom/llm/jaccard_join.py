"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. ``shingle_sets`` sorts each distinct text's shingles rarest first. Similar sets must share a prefix shingle, so a
   set whose prefix shingles occur nowhere else is pruned. This eliminates most of a corpus.
2. The remaining sets are packed into bounded blocks of similar sets, and the blocks are joined on the prefix
   shingles that pass the length and positional filters. Each pair of sets belongs to one block pair, where
   ``set_filters`` filters and verifies it once.
3. Each block pair returns link counts and a spanning forest, so individual pairs are never materialized as rows.

A large group of near-duplicates has quadratically many links. Unless link counts are requested, its members are
first verified against one central *hub*. Those that match form the hub's cluster (the ``circle`` column). They are
already connected, so they are compared only with sets outside the cluster, and the work is linear in the group size.
Texts that share a template but have too much unique content to link are pruned by the positional filter before
their blocks are paired.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    length,
    lit,
    size,
    struct,
)

from marketloom.llm.corpus import (
    DOC_KEY_COLUMNS,
    arrow_schema,
    document_key,
    nest_with_document_key,
    utf8_bytes,
)
from marketloom.llm.scratch import Materializer, materialize, temporary_tables
from marketloom.llm.set_filters import (
    Block,
    label_connected_components,
    find_similar_pairs,
)
from marketloom.llm.shingle_sets import (
    SHINGLE_SET_SCHEMA,
    build_rarity_ordered_sets,
    text_digest,
)
from marketloom.operators.components import connected_components
from marketloom.operators.joins import join_lookup

SHARD_BYTES = 4 << 20
BLOCK_SETS = 256
BLOCK_TOKENS = 1 << 17

_SET_COLUMNS = ["digest", "copies", "n_shingles", "tokens"]
_POSTING_COLUMNS = ["token", "smallest", "reach"]
_BLOCK_SCHEMA = (
    "block binary, circle binary, token array<bigint>, smallest array<bigint>, reach array<bigint>, "
    f"sets array<struct<{SHINGLE_SET_SCHEMA}>>"
)


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and, if ``count_links`` is set, ``n_links``.

    Text is split on ASCII whitespace and A-Z is lowercased. A document's set holds its distinct shingles, or its
    whole word sequence if that is shorter than one shingle. Two rows are linked if their Jaccard similarity is at
    least ``threshold``, using exact arithmetic on 58-bit shingle hashes. ``component_id`` is the lowest id in the
    connected component, and ``n_links`` is the number of other directly linked rows, including duplicates. Text that
    is null or has no words has an empty set and no links.

    A task needs about twenty times ``shard_bytes`` of memory. Larger shards reduce shuffle size on a large corpus.
    """
    doc_components = _compute_components(
        docs, shingle_words, threshold, count_links, shard_bytes
    )
    return doc_components.select(
        "doc_id", "n_shingles", "component_id", *["n_links"] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Deduplicate to one row per ``jaccard_components`` component, keeping the lowest id (nulls last)."""
    canonical_keys = (
        _compute_components(docs, shingle_words, threshold, False, shard_bytes)
        .where("leads")
        .select(DOC_KEY_COLUMNS)
    )
    return (
        nest_with_document_key(docs)
        .join(canonical_keys, DOC_KEY_COLUMNS, "left_semi")
        .dropDuplicates(DOC_KEY_COLUMNS)
        .select("document.*")
    )


def _compute_components(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    count_links: bool,
    shard_bytes: int,
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    with temporary_tables(docs.sparkSession) as materialize_temp:
        members = materialize_temp(
            docs.select(
                "doc_id",
                *document_key(),
                text_digest(utf8_bytes()),
                length(utf8_bytes()).alias("n_bytes"),
            )
        )
        n_shards = 1 + (members.agg(F.sum("n_bytes")).first()[0] or 0) // shard_bytes
        sets = materialize_temp(
            build_rarity_ordered_sets(docs, n_shards, shingle_words, exact_threshold)
        )
        candidate_sets = sets.where(col("centrality").isNotNull())
        hub_links = materialize_temp(
            _verified(
                _hub_pairs(candidate_sets.where(lit(not count_links))), exact_threshold
            ).distinct()
        )
        blocks = materialize_temp(
            _build_blocks(candidate_sets, hub_links, exact_threshold)
        )
        links = materialize_temp(
            _verified(_block_pairs(blocks, materialize_temp), exact_threshold)
        )
        return materialize(
            _assign_components(members, sets, links.union(hub_links), materialize_temp)
        )


def _hub_pairs(sets: DataFrame) -> DataFrame:
    """Pair each set that has an anchor shared by more than ``BLOCK_SETS`` sets with the most central of those sets."""
    anchor_members = sets.select(
        explode("anchors").alias("anchor"),
        struct("centrality", "digest").alias("member"),
    )
    anchor_groups = anchor_members.groupBy("anchor").agg(
        F.max("member").alias("hub"), count("*").alias("size")
    )
    large_group_members = join_lookup(
        anchor_members, anchor_groups.where(col("size") > BLOCK_SETS), ["anchor"]
    )
    hub_assignments = large_group_members.groupBy(
        col("member.digest").alias("partner")
    ).agg(F.max("hub").digest.alias("block"))
    return _join_block_contents(
        hub_assignments, sets.select("digest", array(struct(_SET_COLUMNS)))
    )


def _build_blocks(
    sets: DataFrame, hub_links: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pack sets into blocks by hub, falling back to first anchor. Range partitioning splits even one skewed group."""

    def build_block_record(rows: list[dict]) -> dict:
        members = [{name: row[name] for name in _SET_COLUMNS} for row in rows]
        return {
            "block": rows[0]["digest"],
            "circle": rows[0]["hub"] or rows[0]["digest"],
            **dict(zip(_POSTING_COLUMNS, Block.of(members, threshold).postings())),
            "sets": members,
        }

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_tokens = [], 0
        for batch in batches:
            completed_blocks = []
            for row in batch.to_pylist():
                n_tokens += row["n_shingles"]
                if rows and (
                    row["group"] != rows[0]["group"]
                    or len(rows) == BLOCK_SETS
                    or n_tokens > BLOCK_TOKENS
                ):
                    completed_blocks.append(build_block_record(rows))
                    rows, n_tokens = [], row["n_shingles"]
                rows.append(row)
            yield pa.RecordBatch.from_pylist(completed_blocks, schema)
        if rows:
            yield pa.RecordBatch.from_pylist([build_block_record(rows)], schema)

    schema = arrow_schema(_BLOCK_SCHEMA)
    sort_columns = ["group", "n_shingles", "digest"]
    hubs = hub_links.groupBy("digest").agg(F.max("root").alias("hub"))
    group_key = coalesce(F.hex("hub"), F.hex(get("anchors", 0))).alias("group")
    keyed_sets = sets.join(hubs, "digest", "left").select(
        *_SET_COLUMNS, "hub", group_key
    )
    return (
        keyed_sets.repartitionByRange(*sort_columns)
        .sortWithinPartitions(sort_columns)
        .mapInArrow(pack_blocks, _BLOCK_SCHEMA)
    )


def _block_pairs(blocks: DataFrame, keep: Materializer) -> DataFrame:
    """Generate candidate block pairs across clusters, plus each multi-set block for comparison with itself.

    Paired blocks must satisfy each other's size bounds at a shared prefix shingle. Postings are first pruned against
    the loosest bounds of any block at that shingle, which needs only a partial aggregate and no pairs. They are then
    joined to clusters before blocks, so pairs of blocks from the same cluster are never generated.
    """
    within_size_bounds = (col("reach") >= col("other_smallest")) & (
        col("other_reach") >= col("smallest")
    )
    all_postings = blocks.select(
        "circle", "block", inline(arrays_zip(*_POSTING_COLUMNS))
    )
    token_bounds = all_postings.groupBy("token").agg(
        F.min("smallest").alias("other_smallest"),
        F.max("reach").alias("other_reach"),
        count("*").alias("n_blocks"),
    )
    postings = keep(
        join_lookup(all_postings, token_bounds.where("n_blocks > 1"), ["token"])
        .where(within_size_bounds)
        .select(all_postings.columns)
    )
    other_postings = postings.toDF(
        "other_circle", "partner", "token", "other_smallest", "other_reach"
    )
    token_clusters = other_postings.select("token", "other_circle").distinct()
    block_cluster_pairs = join_lookup(postings, token_clusters, ["token"]).where(
        "circle < other_circle"
    )
    candidate_pairs = block_cluster_pairs.join(
        other_postings, ["token", "other_circle"]
    ).where(within_size_bounds)
    pairs_with_sets = _join_block_contents(
        candidate_pairs.select("block", "partner").distinct(),
        blocks.select("block", "sets"),
    )
    return pairs_with_sets.unionByName(
        blocks.where(size("sets") > 1).select("sets"), allowMissingColumns=True
    )


def _join_block_contents(pairs: DataFrame, block_contents: DataFrame) -> DataFrame:
    """Look up the contents of each ``block`` and its ``partner``, returned as ``sets`` and ``others``."""
    with_partner_sets = join_lookup(
        pairs, block_contents.toDF("partner", "others"), ["partner"]
    )
    return join_lookup(
        with_partner_sets, block_contents.toDF("block", "sets"), ["block"]
    ).select("sets", "others")


def _verified(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    return pairs.mapInArrow(
        partial(_link_blocks, threshold=threshold),
        "digest binary, root binary, n_links bigint",
    )


def _link_blocks(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield each linked text's component root and number of linked rows, both local to the block pair."""
    for batch in batches:
        link_records = []
        for left_block, right_block in zip(batch["sets"], batch["others"]):
            sets, other_sets = left_block.as_py(), right_block.as_py() or []
            left, right = find_similar_pairs(
                Block.of(sets, threshold),
                Block.of(other_sets, threshold) if other_sets else None,
            )
            right = right + (len(sets) if other_sets else 0)
            sets += other_sets
            src = np.append(left, right)
            dst = np.append(right, left)
            copy_counts = np.array([shingle_set["copies"] for shingle_set in sets])
            n_links = np.bincount(src, copy_counts[dst], len(sets)).astype(np.int64)
            roots = label_connected_components(src, dst, len(sets))
            link_records += [
                {
                    "digest": sets[idx]["digest"],
                    "root": sets[roots[idx]]["digest"],
                    "n_links": n_links[idx],
                }
                for idx in np.flatnonzero(n_links)
            ]
        if link_records:
            yield pa.RecordBatch.from_pylist(link_records)


def _assign_components(
    members: DataFrame, sets: DataFrame, links: DataFrame, keep: Materializer
) -> DataFrame:
    """Compute components and link counts for the distinct texts and join them back to all rows."""
    components = connected_components(links.select("digest", "root")).toDF(
        "digest", "component"
    )
    degrees = links.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
    texts = (
        sets.where("n_shingles > 0")
        .join(components, "digest", "left")
        .join(degrees, "digest", "left")
    )
    texts = keep(
        texts.select(
            "digest",
            "n_shingles",
            coalesce("component", "digest").alias("component"),
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    row_key = struct(*DOC_KEY_COLUMNS, "doc_id")
    canonical_by_digest = members.groupBy("digest").agg(F.min(row_key).alias("leader"))
    canonical_by_component = (
        canonical_by_digest.join(texts, "digest")
        .groupBy("component")
        .agg(F.min("leader").alias("leader"))
    )
    doc_components = join_lookup(
        members,
        join_lookup(texts, canonical_by_component, ["component"]),
        ["digest"],
        "left",
    )
    canonical_key = coalesce("leader", row_key)
    return doc_components.select(
        *DOC_KEY_COLUMNS,
        "doc_id",
        "n_shingles",
        canonical_key.doc_id.alias("component_id"),
        "n_links",
        (canonical_key == row_key).alias("leads"),
    ).fillna(0, ["n_shingles", "n_links"])
