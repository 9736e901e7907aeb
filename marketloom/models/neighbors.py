"""Approximate nearest neighbour search over all return profiles, using locality-sensitive hashing (LSH).

A profile's *signature* has one bit per random hyperplane, recording which side it lies on, so similar profiles
match in most bits (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002). Symbols are sorted
in multiple rounds, each keyed on a different subset of bits, and each signature is compared with adjacent ones.
Unlike hash bucketing, this avoids skewed buckets however similar the symbols are. The number of rounds, and so of
comparisons per symbol, grows with the square root of the symbol count.

A symbol's candidates are its top matches and their top matches. Return histories are joined only for these
candidates, and the reported similarities are always exact.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    exists,
    lit,
    posexplode,
    shiftright,
    struct,
)

from marketloom.models.profiles import (
    MIN_RETURNS,
    SCORE_DECIMALS,
    merge_top_k,
    iter_tiles,
    build_return_profiles,
    to_matrix,
)
from marketloom.operators.joins import join_lookup
from marketloom.session import cut_lineage
from marketloom.sizing import estimate_task_count

SIGNATURE_BITS = 2048
NEIGHBOR_WINDOW = 8
"""Number of adjacent symbols compared on each side of a symbol in each sort round."""
MAX_BROADCAST_SIGNATURES = 500_000
"""Maximum number of signatures (256 bytes each) to broadcast. Above this, they are shuffled with each sort round."""

_KEY_BITS = 60
_SYMBOLS_PER_RUN = 4096
_CANDIDATES_PER_NEIGHBOR = 4


def count_sort_rounds(symbols: int, effort: float = 1.0) -> int:
    """Return the number of sort rounds for the given symbol count."""
    return max(1, math.ceil(effort * math.sqrt(symbols)))


def candidate_pairs(profiles: DataFrame, places: int, effort: float = 1.0) -> DataFrame:
    """Return a bounded set of ``other`` symbols for each ``symbol``, as candidates for exact scoring."""
    signatures = cut_lineage(
        profiles.mapInPandas(_compute_signatures, "symbol string, signature binary")
    )
    candidates = _select_top_candidates(
        signatures,
        _CANDIDATES_PER_NEIGHBOR * places,
        max(NEIGHBOR_WINDOW, places),
        effort,
    )
    nearest = candidates.where(col("place") <= places).select("symbol", "other")
    two_hop_pairs = join_lookup(
        nearest.toDF("symbol", "via"), nearest.toDF("via", "other"), ["via"]
    ).drop("via")
    return (
        candidates.select("symbol", "other")
        .union(two_hop_pairs)
        .where("symbol != other")
        .distinct()
    )


def similar_instruments(
    bars: DataFrame,
    places: int = 5,
    effort: float = 1.0,
    min_returns: int = MIN_RETURNS,
) -> DataFrame:
    """Find each instrument's nearest neighbours by cosine similarity of daily returns, with missing days as 0.

    A higher ``effort`` runs more sort rounds, which improves recall where similarities are weak.
    """
    has_nonzero_return = exists("returns", lambda daily_return: daily_return != 0)
    profiles = cut_lineage(
        build_return_profiles(bars, min_returns).where(has_nonzero_return)
    )
    histories = profiles.select(
        col("symbol").alias("other"), struct(*profiles.columns).alias("history")
    )
    candidates = join_lookup(
        candidate_pairs(profiles, places, effort), histories, ["other"]
    )
    cogrouped = (
        candidates.select("symbol", "history")
        .groupBy("symbol")
        .cogroup(profiles.groupBy("symbol"))
    )
    top_k = merge_top_k(
        cogrouped.applyInPandas(
            _cosine_similarities, "symbol string, other string, score double"
        ),
        places,
    )
    return top_k.select(
        "symbol",
        "place",
        col("other").alias("neighbor"),
        col("score").alias("similarity"),
    )


def _select_top_candidates(
    signed: DataFrame, k: int, reach: int, effort: float
) -> DataFrame:
    """Return each symbol's top ``k`` matches across all sort rounds.

    The first few rounds build an initial top ``k``. Its lowest score becomes the symbol's ``floor``: a match below
    it cannot reach the top ``k``, so the remaining rounds prune such matches before they are shuffled.
    """
    num_symbols = signed.count()
    rounds = range(count_sort_rounds(num_symbols, effort))
    initial_rounds = rounds[: math.isqrt(len(rounds))]
    remaining_rounds = rounds[math.isqrt(len(rounds)) :]
    matches = _matches(
        signed.withColumn("floor", lit(0)), num_symbols, initial_rounds, reach
    )
    initial_top_k = cut_lineage(merge_top_k(matches.distinct(), k))
    if not remaining_rounds:
        return initial_top_k
    min_scores = initial_top_k.where(col("place") == k).select(
        "symbol", col("score").alias("floor")
    )
    matches = _matches(
        signed.join(min_scores, "symbol", "left").fillna(0, "floor"),
        num_symbols,
        remaining_rounds,
        reach,
    )
    return cut_lineage(
        merge_top_k(matches.union(initial_top_k.select(matches.columns)).distinct(), k)
    )


def _matches(signed: DataFrame, symbols: int, sorts: range, reach: int) -> DataFrame:
    """Pair each symbol with adjacent symbols in the given sort rounds whose ``score`` is at least its ``floor``."""
    num_partitions = estimate_task_count(signed.sparkSession, symbols * len(sorts))
    # Split each sort round into runs by key prefix so that large inputs are distributed across tasks.
    run_id = shiftright("key", _KEY_BITS - (symbols // _SYMBOLS_PER_RUN).bit_length())
    keyed = (
        signed.repartition(num_partitions, "symbol")
        .mapInPandas(
            partial(_with_sort_keys, sorts=sorts),
            f"{signed.schema.toNullable().toDDL()}, keys array<bigint>",
        )
        .select(*signed.columns, posexplode("keys").alias("sort", "key"))
        .withColumn("run", run_id)
    )
    if symbols <= MAX_BROADCAST_SIGNATURES:
        partitioned_keys = keyed.drop("signature", "floor").repartition(
            num_partitions, "sort", "run"
        )
        runs = join_lookup(partitioned_keys, broadcast(signed), ["symbol"], "left")
    else:
        runs = keyed.repartition(num_partitions, "sort", "run")
    sorted_runs = runs.sortWithinPartitions("sort", "key", "symbol")
    return sorted_runs.mapInPandas(
        partial(_compare_adjacent, reach=reach),
        "symbol string, other string, score bigint",
    )


def _compute_signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compute LSH signatures. Hyperplane coordinates are seeded by day, so all tasks agree without a broadcast."""
    for tile in iter_tiles(batches):
        days = np.unique(np.concatenate(tile["days"].to_list())).astype(np.int64)
        planes = np.stack(
            [
                np.random.default_rng([1, day % 2**32]).normal(size=SIGNATURE_BITS)
                for day in days
            ]
        )
        sign_bits = to_matrix(tile, days) @ planes > 0
        yield tile[["symbol"]].assign(
            signature=list(map(bytes, np.packbits(sign_bits, axis=1)))
        )


def _with_sort_keys(
    batches: Iterator[pd.DataFrame], sorts: range
) -> Iterator[pd.DataFrame]:
    """Add one key per sort round, built from a random sample of signature bits seeded by the round."""
    key_bits = [
        np.random.default_rng([0, round_id]).choice(SIGNATURE_BITS, _KEY_BITS, False)
        for round_id in sorts
    ]
    for tile in iter_tiles(batches):
        sign_bits = np.unpackbits(
            np.frombuffer(b"".join(tile["signature"]), np.uint8).reshape(len(tile), -1),
            axis=1,
        )
        keys = np.column_stack(
            [
                sign_bits[:, indices] @ (1 << np.arange(_KEY_BITS))
                for indices in key_bits
            ]
        )
        yield tile.assign(keys=list(keys))


def _compare_adjacent(
    batches: Iterator[pd.DataFrame], reach: int
) -> Iterator[pd.DataFrame]:
    """Count matching bits between each row and the ``reach`` preceding rows in its run, emitting both directions."""
    previous_tail = None
    for batch in batches:
        rows = pd.concat([previous_tail, batch], ignore_index=True)
        signatures = np.frombuffer(b"".join(rows["signature"]), np.uint64).reshape(
            len(rows), -1
        )
        symbols = rows["symbol"].to_numpy()
        min_scores = rows["floor"].to_numpy()
        runs = rows[["sort", "run"]].to_numpy()
        for lag in range(1, reach + 1):
            indices = np.arange(max(lag, len(rows) - len(batch)), len(rows))
            indices = indices[(runs[indices] == runs[indices - lag]).all(axis=1)]
            scores = np.bitwise_count(
                ~(signatures[indices] ^ signatures[indices - lag])
            ).sum(axis=1, dtype=np.int64)
            for left, right in (indices, indices - lag), (indices - lag, indices):
                mask = scores >= min_scores[left]
                yield pd.DataFrame(
                    {
                        "symbol": symbols[left[mask]],
                        "other": symbols[right[mask]],
                        "score": scores[mask],
                    }
                )
        previous_tail = rows.tail(reach)


def _cosine_similarities(candidates: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
    profiles = pd.DataFrame([own.iloc[0].to_dict(), *candidates["history"]])
    matrix = to_matrix(profiles)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    scores = np.round(matrix[1:] @ matrix[0], SCORE_DECIMALS)
    return pd.DataFrame(
        {
            "symbol": own["symbol"].iloc[0],
            "other": profiles["symbol"][1:],
            "score": scores,
        }
    )
